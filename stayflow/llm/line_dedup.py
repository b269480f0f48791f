"""Cross-document line deduplication, backed by an index that supports adding and removing documents.

A line's key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased. Keys of at least
``MIN_KEY_CHARS`` code points are indexed by a 128-bit cryptographic digest. A line whose key appears in two or more
documents is kept only in the document with the smallest id.
"""

from dataclasses import dataclass
from hashlib import blake2b
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    least,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
)

from stayflow.llm.columns import (
    TEXT_KEY,
    left_join_on_computed_key,
    let,
    alias_columns,
    repartition_small_input,
    text_key_columns,
    sanitize_text,
    with_struct_fields,
)
from stayflow.llm.cuckoo import DIGEST_BYTES, ShardedFilter
from stayflow.operators.joins import lookup
from stayflow.scratch import frees_scratch, materialize

MIN_KEY_CHARS = 10
_MIN_SHARED_DOCS = 2
_TABLES = ("references", "counts", "filters")
# Each update adds a join that every later read recomputes, so the exact tables are rematerialized after this many.
CHANGES_PER_COMPACTION = 4


@dataclass(frozen=True)
class LineIndex:
    """Immutable index from line digests to documents. Updates return a new index and never modify document text.

    The filters store one copy of a key found in a single document, and two copies of a key found in several. This
    identifies most incoming keys as new and most lines as unshared, so only the remainder needs a lookup in the exact
    tables. The exact counts in turn determine when a copy can be removed from a filter, which makes deletion safe.

    Attributes:
        references: Distinct (``digest``, ``doc_id``) pairs.
        counts: Document count (``n_docs``) and smallest document id (``owner``) for each ``digest``.
        filters: The sharded cuckoo filters.
        n_pending: Number of updates since the exact tables were last compacted.
    """

    references: DataFrame
    counts: DataFrame
    filters: ShardedFilter
    n_pending: int = 0

    @classmethod
    def build(cls, docs: DataFrame) -> Self:
        """Build an index from ``doc_id`` and ``text`` rows. Rows with the same id count as one document."""
        return cls.of_lines(extract_line_digests(docs))

    @classmethod
    def of_lines(cls, lines: DataFrame) -> Self:
        """Build an index from the output of ``extract_line_digests``."""
        references = materialize(lines.select("digest", "doc_id").distinct())
        counts = materialize(_count_references(references))
        return cls(
            references, counts, ShardedFilter.build(_build_filter_entries(counts))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``."""
        n_shards = spark.read.parquet(f"{path}/layout").first().n_shards
        references, counts, shards = (
            spark.read.parquet(f"{path}/{name}") for name in _TABLES
        )
        return cls(references, counts, ShardedFilter(shards, n_shards))

    def save(self, path: str) -> None:
        """Write the index to a new directory. A partially written index cannot be loaded."""
        for name, table in zip(
            _TABLES, (self.references, self.counts, self.filters.shards)
        ):
            table.write.parquet(f"{path}/{name}")
        layout = self.counts.sparkSession.range(1).select(
            lit(self.filters.n_shards).alias("n_shards")
        )
        layout.write.parquet(f"{path}/layout")

    def add(self, docs: DataFrame) -> Self:
        """Return a new index with these documents added. Idempotent; to replace a document, remove it first."""
        incoming_refs = materialize(
            extract_line_digests(docs).select("digest", "doc_id").distinct()
        )
        candidates = materialize(self.filters.may_hold(incoming_refs, copies=1))
        existing_refs = self.references.join(
            candidates, ["digest", "doc_id"], "left_semi"
        )
        new_refs = materialize(
            incoming_refs.join(existing_refs, ["digest", "doc_id"], "left_anti")
        )

        old_counts = materialize(
            self.counts.join(
                candidates.select("digest").distinct(), "digest", "left_semi"
            )
        )
        agg_exprs = F.sum("n_docs").alias("n_docs"), F.min("owner").alias("owner")
        new_counts = (
            _count_references(new_refs)
            .unionByName(old_counts)
            .groupBy("digest")
            .agg(*agg_exprs)
        )
        return self._changed(
            self.references.unionByName(new_refs), old_counts, materialize(new_counts)
        )

    def remove(self, docs: DataFrame) -> Self:
        """Return a new index as if these ``doc_id`` values had never been added. Unknown ids are ignored."""
        doc_ids = materialize(docs.select(col("doc_id").cast("long")).distinct())
        affected_digests = (
            self.references.join(doc_ids, "doc_id", "left_semi")
            .select("digest")
            .distinct()
        )
        old_counts = materialize(
            self.counts.join(affected_digests, "digest", "left_semi")
        )
        remaining_refs = self.references.join(doc_ids, "doc_id", "left_anti").select(
            "digest", "doc_id"
        )
        new_counts = _count_references(
            lookup(
                remaining_refs, old_counts, ["digest"], "left_semi", frequency="n_docs"
            )
        )
        return self._changed(remaining_refs, old_counts, materialize(new_counts))

    def drop_shared_lines(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the ``text`` of indexed documents, adding ``n_lines`` (the original count) and ``n_dropped``."""
        return _drop_lines(
            docs, self.lost_lines(materialize(extract_line_digests(docs)))
        )

    def lost_lines(self, lines: DataFrame) -> DataFrame:
        """Return the line numbers to drop (``dropped_lines``) per affected text, given ``extract_line_digests`` rows."""
        candidates = self.filters.may_hold(lines, copies=_MIN_SHARED_DOCS)
        shared_digests = self.counts.where(col("n_docs") >= _MIN_SHARED_DOCS)
        duplicates = lookup(
            candidates, shared_digests, ["digest"], "inner", frequency="n_docs"
        ).where("doc_id != owner")
        return duplicates.groupBy(*TEXT_KEY).agg(
            collect_set("line_number").alias("dropped_lines")
        )

    def _changed(
        self, references: DataFrame, old_counts: DataFrame, new_counts: DataFrame
    ) -> Self:
        """Return a new index over ``references``, with ``old_counts`` replaced by ``new_counts``."""
        counts = self.counts.join(old_counts, "digest", "left_anti").unionByName(
            new_counts
        )
        n_pending = (self.n_pending + 1) % CHANGES_PER_COMPACTION
        if not n_pending:
            references = materialize(references)
            counts = materialize(counts)
        deltas = _build_filter_entries(new_counts).union(
            _build_filter_entries(old_counts).selectExpr("digest", "-copies")
        )
        filters = self.filters.changed(
            deltas.groupBy("digest").agg(F.sum("copies").alias("copies"))
        )
        if filters is None:
            filters = ShardedFilter.build(
                _build_filter_entries(counts), least_shards=2 * self.filters.n_shards
            )
        return type(self)(references, counts, filters, n_pending)


def dedup_lines(docs: DataFrame) -> DataFrame:
    """Deduplicate lines across a corpus, rewriting ``text`` and adding ``n_lines`` and ``n_dropped``.

    All rows and all other columns are preserved. Null or empty text counts as one empty line and is returned as an
    empty string. Rows with the same id count as one document, so they are not deduplicated against each other. Rows
    with a null id are not compared.
    """
    return _drop_lines(docs, _find_dropped_lines(docs))


@frees_scratch
def _find_dropped_lines(docs: DataFrame) -> DataFrame:
    lines = materialize(extract_line_digests(docs))
    return LineIndex.of_lines(lines).lost_lines(lines)


def extract_line_digests(docs: DataFrame) -> DataFrame:
    """Return ``TEXT_KEY``, a zero-based ``line_number`` and ``digest`` for each line meeting the minimum key length."""

    def hash_lines(texts: pa.Array) -> pa.Array:
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        keys = pc.ascii_trim_whitespace(lines.flatten())
        is_short = np.asarray(pc.utf8_length(keys)) < MIN_KEY_CHARS
        encoded_keys = keys.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = [
            blake2b(key, digest_size=DIGEST_BYTES).digest() for key in encoded_keys
        ]
        return pa.ListArray.from_arrays(
            lines.offsets, pa.array(digests, pa.binary(), mask=is_short)
        )

    docs_with_id = repartition_small_input(docs).where("doc_id IS NOT NULL")
    exploded_digests = posexplode(
        arrow_udf(hash_lines, "array<binary>")(sanitize_text())
    ).alias("line_number", "digest")
    return (
        docs_with_id.select(*alias_columns(text_key_columns()), "text")
        .select(*TEXT_KEY, exploded_digests)
        .where("digest IS NOT NULL")
    )


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy("digest").agg(
        count("*").alias("n_docs"), F.min("doc_id").alias("owner")
    )


def _build_filter_entries(counts: DataFrame) -> DataFrame:
    return counts.select(
        "digest", least("n_docs", lit(_MIN_SHARED_DOCS)).alias("copies")
    )


def _drop_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    dropped_indices = coalesce("dropped_lines", array())

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_indices
        )
        return struct(
            array_join(
                transform(retained_indices, lambda index: lines[index]), "\n"
            ).alias("text"),
            size(lines).cast("long").alias("n_lines"),
            size(dropped_indices).cast("long").alias("n_dropped"),
        )

    result_struct = let(split(sanitize_text(), "\n"), rebuild_text)
    return with_struct_fields(
        left_join_on_computed_key(docs, lines_to_drop, text_key_columns()),
        result_struct,
        ["text", "n_lines", "n_dropped"],
    ).drop("dropped_lines")
