"""Deduplicate long substrings across a corpus using a distributed suffix array, keeping the first occurrence.

Spark partitions the suffixes into shards (``suffix_shards``), each shard is sorted by the difference-cover algorithm,
and adjacent suffixes are compared byte by byte. Hashes are only used for partitioning, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    sort_array,
)

from stayflow.llm.columns import (
    TEXT_KEY,
    left_join_on_computed_key,
    alias_columns,
    text_key_columns,
    sanitize_text,
)
from stayflow.llm.difference_cover import MAX_SYMBOLS, build_suffix_array
from stayflow.llm.groups import find_group_bounds, map_groups, lengths_to_offsets
from stayflow.llm.suffix_shards import (
    POSITION_KEY,
    find_candidate_segments,
    split_skewed_anchors,
)
from stayflow.scratch import frees_scratch

MIN_LENGTH = 100
MAX_ANCHOR_BYTES = 1 << 20

# Anchors are batched into shards of about this many bytes for sorting, so that a shard's arrays fit in the CPU cache.
_SHARD_BYTES = 32_768


def mark_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Add ``repeated_spans``, the sorted maximal ranges of repeated bytes, to rows of ``doc_id`` and ``text``.

    A byte of the UTF-8 text is repeated if it is in a substring of ``min_length`` bytes that also occurs earlier, in
    the same text or in one with a smaller id. Each span has a zero-based ``start`` and an exclusive ``end``.
    ``max_anchor_bytes`` limits memory usage per task and does not affect the result.

    All input rows and other columns are preserved. Null, empty and short texts have no spans, and rows with a null id
    are not compared. Duplicate rows count as one text, so they do not match each other. Different texts with the same
    id are ordered by hash.
    """
    if min_length < 1 or max_anchor_bytes > MAX_SYMBOLS - _SHARD_BYTES:
        raise ValueError(
            f"min_length must be positive, and max_anchor_bytes at most {MAX_SYMBOLS - _SHARD_BYTES}"
        )
    docs_with_spans = left_join_on_computed_key(
        docs,
        _find_repeated_spans(docs, min_length, max_anchor_bytes),
        text_key_columns(),
    )
    return docs_with_spans.withColumn(
        "repeated_spans", coalesce("repeated_spans", array())
    )


def remaining_bytes() -> Column:
    """Return the bytes of ``text`` with its ``repeated_spans`` removed."""

    def remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [b"".join(chunks) for chunks in _iter_remaining_chunks(contents, spans)],
            pa.binary(),
        )

    return arrow_udf(remove_spans, "binary")(
        sanitize_text().cast("binary"), "repeated_spans"
    )


def remaining_text() -> Column:
    """Return ``text`` with its ``repeated_spans`` removed. Characters split by a span boundary are dropped entirely."""

    def remove_spans(contents: pa.Array, spans: pa.Array) -> pa.Array:
        chunk_lists = _iter_remaining_chunks(contents, spans)
        return pa.array(
            [
                "".join(chunk.decode(errors="ignore") for chunk in chunks)
                for chunks in chunk_lists
            ],
            pa.string(),
        )

    return arrow_udf(remove_spans, "string")(
        sanitize_text().cast("binary"), "repeated_spans"
    )


@frees_scratch
def _find_repeated_spans(
    docs: DataFrame, min_length: int, max_anchor_bytes: int
) -> DataFrame:
    texts = docs.where("doc_id IS NOT NULL").select(
        *alias_columns(text_key_columns()),
        sanitize_text().cast("binary").alias("content"),
    )
    segments, duplicates = split_skewed_anchors(
        find_candidate_segments(texts, min_length), min_length, max_anchor_bytes
    )
    find_repeats = partial(_find_segment_repeats, min_length=min_length)
    spans = map_groups(
        segments,
        ["anchor"],
        find_repeats,
        "doc_id long, text_hash long, start int, end int",
        order=POSITION_KEY,
    )
    return _merge_spans(
        spans.union(duplicates.selectExpr(*POSITION_KEY, "start + length(content)"))
    )


def _find_segment_repeats(segments: pa.Table, min_length: int) -> dict:
    """Find the spans covered by duplicate windows. Expects complete anchor groups, sorted by anchor and position."""
    content = np.frombuffer(b"".join(segments["content"].to_numpy()), np.uint8)
    sizes = pc.binary_length(segments["content"]).to_numpy()
    offsets = lengths_to_offsets(sizes)
    mask_run_lengths = np.column_stack(
        [sizes - min_length + 1, np.full(len(sizes), min_length - 1)]
    )
    is_window_start = np.tile([True, False], len(sizes)).repeat(
        mask_run_lengths.ravel()
    )

    anchor_offsets = offsets[find_group_bounds(segments, ["anchor"])]
    _, first_anchor_indices = np.unique(
        anchor_offsets[:-1] // _SHARD_BYTES, return_index=True
    )
    is_repeat = np.zeros(len(content) + 1, bool)
    for start, end in pairwise([*anchor_offsets[first_anchor_indices], len(content)]):
        is_repeat[
            start
            + _find_duplicate_windows(
                content[start:end], is_window_start[start:end], min_length
            )
        ] = True

    continues_run = np.concatenate([[False], is_repeat[1:] & is_repeat[:-1]])
    continues_run[offsets] = False
    run_starts = np.flatnonzero(is_repeat & ~continues_run)
    run_ends = np.flatnonzero(is_repeat[:-1] & ~continues_run[1:])
    segment_indices = np.searchsorted(offsets, run_starts, side="right") - 1
    shift = segments["start"].to_numpy()[segment_indices] - offsets[segment_indices]
    text_keys = {name: segments[name].take(segment_indices) for name in TEXT_KEY}
    return {
        **text_keys,
        "start": run_starts + shift,
        "end": run_ends + shift + min_length,
    }


def _find_duplicate_windows(
    content: np.ndarray, is_window_start: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the offsets of windows that duplicate an earlier one. Equal windows are adjacent in the suffix array."""
    suffixes = build_suffix_array(content.astype(np.int64) + 1)
    suffixes = suffixes.compress(is_window_start[suffixes])
    all_prefixes = np.ndarray(
        len(content) - min_length + 1, f"V{min_length}", content, strides=1
    )
    prefixes = all_prefixes[suffixes]
    is_group_start = np.concatenate([[True], prefixes[1:] != prefixes[:-1]])
    first_occurrences = np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))
    return suffixes[suffixes != first_occurrences[np.cumsum(is_group_start) - 1]]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per text. A text has fewer spans than bytes, so they fit in one task."""
    text_window = Window.partitionBy(*TEXT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn("after_gap", col("start") > prev_max_end)
    runs = runs.withColumn("run", count_if("after_gap").over(text_window))
    merged = runs.groupBy(*TEXT_KEY, "run").agg(
        expr("struct(min(start) AS start, max(end) AS end) AS span")
    )
    return merged.groupBy(*TEXT_KEY).agg(
        sort_array(collect_list("span")).alias("repeated_spans")
    )


def _iter_remaining_chunks(
    contents: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes]]:
    for content, spans in zip(
        contents.to_numpy(zero_copy_only=False), span_lists.to_pylist()
    ):
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(content)]
        yield [content[start:end] for start, end in zip(starts, ends)]
