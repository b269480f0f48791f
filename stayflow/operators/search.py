"""Substring search between two tables, implemented as an equi-join on n-grams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import contains, lower, substring

from stayflow.operators.joins import tiled_join

_GRAM_LENGTH = 3


def substring_matches(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the distinct (text, term) pairs where the text contains the term, ignoring case.

    Both inputs must have a single column. Texts are indexed by n-grams of up to three characters, and each full term
    is compared only with the texts indexed by its prefix. An empty term matches every text, and null matches nothing.
    """
    (text_col,), (term_col,) = texts.columns, terms.columns
    substrings = (
        f"transform(sequence(0, {_GRAM_LENGTH}), size -> substring(_text, start, size))"
    )
    ngrams = f"array_distinct(flatten(transform(sequence(1, length(_text) + 1), start -> {substrings})))"
    index = (
        texts.dropna()
        .distinct()
        .withColumn("_text", lower(text_col))
        .selectExpr("*", f"explode({ngrams}) AS _gram")
    )
    probes = terms.dropna().distinct().withColumn("_term", lower(term_col))
    probes = probes.withColumn("_gram", substring("_term", 1, _GRAM_LENGTH))
    return (
        tiled_join(index, probes, ["_gram"])
        .where(contains("_text", "_term"))
        .select(text_col, term_col)
    )
