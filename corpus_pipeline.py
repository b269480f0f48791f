"""Corpus preprocessing pipeline: quality filtering, line/document/substring deduplication, and sequence packing.

Each stage takes the Spark session, the previous stage's output, and the input directory. All stages except the last
preserve the documents schema and keep ``n_chars`` in sync with the text. A document whose text is entirely removed by
deduplication is retained with empty text, but is not assigned to a batch. See the operator docstrings for how nulls
and duplicate rows are handled.

Usage: ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stayflow.llm.bpe import count_tokens, load_tokenizer
from stayflow.llm.columns import repartition_small_input
from stayflow.llm.line_dedup import dedup_lines
from stayflow.llm.minhash_dedup import drop_near_duplicates
from stayflow.llm.packing import plan_batches
from stayflow.llm.quality import drop_outliers
from stayflow.llm.session import prepare, read_table
from stayflow.llm.substring_dedup import mark_repeats, remaining_text
from stayflow.scratch import scratch_path
from stayflow.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers in their language and source."""
    return drop_outliers(docs).select(*DOCUMENT_COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the first document that contains it."""
    prepare(spark)
    return _recompute_n_chars(dedup_lines(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    prepare(spark)
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def remove_repeated_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 100 bytes or more that occur earlier in the corpus."""
    prepare(spark)
    return _recompute_n_chars(mark_repeats(docs).withColumn("text", remaining_text()))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into length-bucketed batches and return one row per sequence."""
    return plan_batches(
        count_tokens(repartition_small_input(docs), load_tokenizer(prepare(spark)))
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_shared_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_substrings),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet for the next stage to read. It goes to a new subdirectory named after the stage, under
    ``output_dir`` if given and in scratch storage otherwise.
    """
    docs = read_table(spark, sf_dir, "documents")
    base_dir = output_dir or scratch_path(spark, "stages")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="holds documents.parquet")
    parser.add_argument("output", help="gets a folder for each stage")
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
