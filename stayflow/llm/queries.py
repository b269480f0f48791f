"""Predefined corpus jobs. Each applies one operator to full tables in an input folder and returns per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    expr,
    lit,
    md5,
    nullif,
    octet_length,
    replace,
    sha2,
    size,
    unhex,
)

from stayflow.llm import bpe
from stayflow.llm.columns import repartition_small_input, sanitize_text
from stayflow.llm.embedding_dedup import embedding_duplicates
from stayflow.llm.html_text import extract_text
from stayflow.llm.line_dedup import dedup_lines
from stayflow.llm.minhash_dedup import near_duplicate_classes
from stayflow.llm.packing import plan_batches
from stayflow.llm.quality import judge_quality
from stayflow.llm.session import read_table
from stayflow.llm.substring_dedup import mark_repeats, remaining_bytes
from stayflow.llm.url_rules import Rule
from stayflow.llm.url_templates import filter_urls
from stayflow.operators.joins import lookup
from stayflow.scratch import materialize

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def length_bucket_batches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each token sequence in the documents to a length bucket, batch and slot."""
    docs = repartition_small_input(read_table(spark, input_dir, "documents"))
    return plan_batches(bpe.count_tokens(docs, bpe.load_tokenizer(spark)))


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics, Mahalanobis distance for its language and source, and ``kept`` flag."""
    return judge_quality(read_table(spark, input_dir, "documents")).drop("text_hash")


def shared_line_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's lines that duplicate an earlier document's, and hash the remaining text."""
    return dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    ).select("doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256"))


def repeated_substring_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's bytes that duplicate earlier text, and hash the remaining bytes."""
    return mark_repeats(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(repeated_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to templates learned from labelled pages."""
    tables = (
        read_table(spark, input_dir, name) for name in ("pages", "documents", "labels")
    )
    verdicts = filter_urls(label_pages(*tables), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_purity"
    )


def token_digests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer(spark)
    encoded = bpe.encode(
        repartition_small_input(read_table(spark, input_dir, "documents")), tokenizer
    )
    return bpe.decode(encoded.select("doc_id", "token_ids"), tokenizer).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def embedding_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each vector's count of near duplicates with the same label, and its duplicate cluster."""
    return embedding_duplicates(read_table(spark, input_dir, "embeddings"))


def document_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster."""
    return near_duplicate_classes(read_table(spark, input_dir, "documents"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_text(
        repartition_small_input(read_table(spark, input_dir, "pages"))
    ).select("page_id", "url", "text", "n_chars")


def label_pages(pages: DataFrame, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``is_bad``: whether the page matches a document labelled toxic or low quality.

    Labels belong to documents, which share no id with pages, so the join key is a content hash. A page matches a
    document if its main text after the title line is identical, ignoring spaces and newlines. ``is_bad`` is null for
    unmatched pages.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        expr("bool_or(quality = 0 OR toxic = 1) AS is_bad")
    )
    labelled_docs = documents.select(
        "doc_id", _hash_without_whitespace(sanitize_text()).alias("wording")
    ).join(doc_labels, "doc_id")
    labels_by_hash = labelled_docs.groupBy("wording").agg(
        bool_or("is_bad").alias("is_bad")
    )
    body = expr(r"substring(text, instr(text, '\n') + 1)")
    page_hashes = materialize(
        extract_text(repartition_small_input(pages)).select(
            "page_id", "url", _hash_without_whitespace(body).alias("wording")
        )
    )
    return lookup(page_hashes, labels_by_hash, ["wording"]).drop("wording")


def _hash_without_whitespace(text: Column) -> Column:
    """Return the MD5 digest of ``text`` with spaces and newlines removed, or null if nothing remains."""
    return unhex(md5(nullif(replace(replace(text, lit(" ")), lit("\n")), lit(""))))
