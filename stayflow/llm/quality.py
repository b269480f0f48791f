"""Filter out documents that are statistical outliers for their language and source. No Python runs on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from stayflow.llm.columns import (
    let,
    alias_columns,
    repartition_small_input,
    text_key_columns,
    sanitize_text,
)
from stayflow.llm.robust_covariance import RobustCovariance, chi_square_quantile
from stayflow.llm.text_statistics import text_statistics
from stayflow.operators.joins import lookup
from stayflow.scratch import frees_scratch, materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_GROUP_DOCS = 30
OUTLIER_PROBABILITY = 1e-6

# Maps each feature expression to its minimum standard deviation, which applies even in the most uniform group. Square
# root and log transforms make the ratios approximately normal. The constants smooth each ratio with 40 typical words,
# so that a phone number in a short text does not make it an outlier.
FEATURES = {
    "ln((word_chars + 200) / (n_words + 40))": 0.06,
    "sqrt(n_symbols / (word_chars + 200))": 0.03,
    "sqrt((n_capitals + 4) / (word_chars + 200))": 0.05,
    "sqrt((n_marks + 6) / (word_chars + 200))": 0.03,
    "sqrt(n_dup_lines / (n_words + 40))": 0.05,
    "sqrt(n_repeat_words / (n_words + 40))": 0.12,
}

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@frees_scratch
def judge_quality(
    docs: DataFrame,
    outlier_probability: float = OUTLIER_PROBABILITY,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return a quality verdict for each row of ``doc_id``, ``text``, ``lang`` and ``source``.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts), or if more
    than ``MAX_REPEAT_PERCENT`` percent of its words are in repeated n-grams. The remaining texts are used to fit a
    minimum covariance determinant model of ``FEATURES`` per language and source. A text is rejected if the tail
    probability of its distance, assuming normality, is below ``outlier_probability``. A source with fewer than
    ``min_group_docs`` remaining texts falls back to the language-level model, and a language with too few falls back
    to the corpus-level model, regardless of corpus size. A null language or source forms its own group. Duplicate rows
    are counted separately, and ids may be null.

    Returns ``doc_id``, ``STATISTIC_COLUMNS``, ``base_failed``, ``kept``, the Mahalanobis ``distance`` (null only if
    the text fails the base rules), ``lang``, ``source`` and ``text_hash``.
    """
    key_columns = _verdict_key_columns()
    doc_stats = repartition_small_input(docs).select(
        *alias_columns(key_columns),
        inline(array(let(sanitize_text(), text_statistics))),
    )
    base_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words AS base_failed"
    points = materialize(doc_stats).selectExpr(
        "*",
        base_rules,
        "xxhash64(doc_id, text_hash) AS row_id",
        "struct(lang, source) AS origin",
        *(f"{feature} AS x_{axis}" for axis, feature in enumerate(FEATURES)),
    )
    stratified = materialize(
        lookup(
            points,
            _assign_strata(points, min_group_docs),
            ["origin"],
            spread_by=["row_id"],
        )
    )

    estimator = RobustCovariance(list(FEATURES.values()))
    models = estimator.fit(
        stratified.where("NOT base_failed").withColumn("stratum", explode("strata"))
    )
    scoring_stratum = when(~col("base_failed"), get("strata", 0))
    scored = estimator.with_distance(
        stratified.withColumn("stratum", scoring_stratum), models, "left"
    )
    threshold = chi_square_quantile(1 - outlier_probability, len(FEATURES))
    return scored.selectExpr(
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        f"NOT base_failed AND squared_distance <= {threshold}D AS kept",
        "sqrt(squared_distance) AS distance",
        *(name for name in key_columns if name != "doc_id"),
    )


def drop_outliers(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``judge_quality``, preserving all input columns."""
    key_columns = _verdict_key_columns()
    rejected = (
        judge_quality(docs, **options)
        .where("NOT kept")
        .select(struct(*key_columns).alias("identity"))
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), struct(*alias_columns(key_columns)).alias("identity")
    )
    return keyed_docs.join(rejected, "identity", "left_anti").select("row.*")


def _verdict_key_columns() -> dict[str, Column]:
    """Return the key columns that uniquely determine a row's verdict."""
    return {
        "lang": col("lang").cast("string"),
        "source": col("source").cast("string"),
        **text_key_columns(),
    }


def _assign_strata(points: DataFrame, min_group_docs: int) -> DataFrame:
    """Map each ``origin`` to the ``strata`` whose models are fitted on its texts. The first is used for scoring."""
    source_counts = (
        points.where("NOT base_failed")
        .groupBy("origin")
        .agg(count("*").alias("n_docs"))
    )
    source_counts = source_counts.withColumn("language", struct("origin.lang"))
    language_flags = source_counts.groupBy("language").agg(
        expr(
            f"sum(n_docs) >= {min_group_docs} AND min(n_docs) < {min_group_docs} AS is_pooled"
        ),
        expr(f"sum(n_docs) < {min_group_docs} AS is_rare"),
    )
    has_rare_language = language_flags.agg(bool_or("is_rare")).scalar()
    source_stratum = when(
        col("n_docs") >= min_group_docs, to_json(array("origin.lang", "origin.source"))
    )
    language_stratum = when(col("is_pooled"), to_json(array("origin.lang")))
    corpus_stratum = when(has_rare_language, lit("[]"))
    strata = array_compact(
        array(source_stratum, language_stratum, corpus_stratum)
    ).alias("strata")
    return materialize(
        lookup(source_counts, language_flags, ["language"]).select("origin", strata)
    )
