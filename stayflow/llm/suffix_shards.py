"""Partition the suffixes of a corpus into small shards, so that suffixes with a common prefix share a shard.

A suffix's window is its first ``min_length`` bytes, and its anchor (minimizer) is the minimum hash over the short
substrings of that window. Equal windows always have the same anchor, and adjacent windows usually do. Consecutive
windows with the same anchor are shuffled as one segment: the byte range they cover. A segment whose anchor occurs only
once cannot contain duplicates, so its content is never shuffled.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, inline, lit, sort_array, struct

from stayflow.llm.columns import TEXT_KEY, repartition_small_input
from stayflow.llm.groups import lengths_to_offsets
from stayflow.operators.joins import lookup
from stayflow.scratch import materialize

# Identifies a segment's position in the corpus; earlier positions sort first.
POSITION_KEY = (*TEXT_KEY, "start")

# Texts are scanned in chunks of this many windows to limit memory usage and segment size.
_WINDOWS_PER_CHUNK = 16_384
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SEGMENT_BOUNDS_SCHEMA = (
    "array<struct<anchor: long, offset: int, size: int, recurs: boolean>>"
)


def find_candidate_segments(texts: DataFrame, min_length: int) -> DataFrame:
    """Find the segments that may contain duplicates, given rows of ``TEXT_KEY`` and ``content``.

    Returns ``anchor``, ``POSITION_KEY`` and ``content``.
    """
    bounds_expr = inline(
        _compute_segment_bounds(
            col("content"), min_length, anchor_length=max(min_length // 3, 1)
        )
    )
    bounds = materialize(repartition_small_input(texts).select(*TEXT_KEY, bounds_expr))
    anchor_counts = bounds.groupBy("anchor").agg(
        expr("count(*) + count_if(recurs) AS n_occurrences")
    )
    repeated_anchors = materialize(anchor_counts.where("n_occurrences > 1"))
    candidate_bounds = lookup(
        bounds, repeated_anchors, ["anchor"], "left_semi", frequency="n_occurrences"
    )
    bounds_by_text = materialize(
        candidate_bounds.groupBy(*TEXT_KEY).agg(
            expr("collect_set(struct(offset, size, anchor)) AS cuts")
        )
    )

    candidate_texts = texts.join(bounds_by_text, list(TEXT_KEY)).dropDuplicates(
        list(TEXT_KEY)
    )
    exploded = candidate_texts.select(
        *TEXT_KEY, "content", lit(0).alias("start"), inline(sort_array("cuts"))
    )
    return materialize(_extract_segments(exploded))


def split_skewed_anchors(
    segments: DataFrame, min_length: int, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return segments totalling at most ``max_bytes`` per anchor, and the removed exact duplicates of earlier bytes.

    A skewed anchor's segments are deduplicated, keeping the first occurrence, then split again using longer anchors,
    which are more selective. The longest anchor is the full window, where a segment only has multiple windows if it is
    a run of one repeated byte. Truncating those runs to their first window makes them identical, so no skew remains.
    """
    unskewed_segments = segments.limit(0)
    duplicates = segments.limit(0)
    for anchor_length in (max(min_length * 5 // 6, 1), min_length, None):
        anchor_sizes = segments.groupBy("anchor").agg(
            expr("sum(length(content)) AS n_bytes"), expr("count(*) AS n_rows")
        )
        skewed_anchors = materialize(anchor_sizes.where(col("n_bytes") > max_bytes))
        if skewed_anchors.isEmpty():
            break
        unskewed_segments = unskewed_segments.unionByName(
            lookup(
                segments,
                skewed_anchors,
                ["anchor"],
                "left_anti",
                POSITION_KEY,
                "n_rows",
            )
        )
        skewed_segments = materialize(
            lookup(
                segments,
                skewed_anchors,
                ["anchor"],
                "left_semi",
                POSITION_KEY,
                "n_rows",
            )
        )
        if not anchor_length:
            skewed_segments, run_tails = _truncate_byte_runs(
                skewed_segments, min_length
            )
            duplicates = duplicates.unionByName(run_tails)
        first_occurrences = skewed_segments.groupBy("anchor", "content").agg(
            F.min(struct(*POSITION_KEY)).alias("place")
        )
        segments = materialize(first_occurrences.select("anchor", "place.*", "content"))
        duplicates = duplicates.unionByName(
            skewed_segments.join(segments, list(POSITION_KEY), "left_anti")
        )
        if anchor_length:
            bounds_expr = inline(
                _compute_segment_bounds(col("content"), min_length, anchor_length)
            )
            segments = materialize(
                _extract_segments(
                    segments.select(*POSITION_KEY, "content", bounds_expr)
                )
            )
    return unskewed_segments.unionByName(segments), duplicates


def _truncate_byte_runs(
    segments: DataFrame, min_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the segments with single-byte runs truncated to one window, and those runs without their first byte.

    Each later window in a run duplicates the previous one. Runs are detected by content, since anchors may collide.
    """
    tail = "substring(content, 2)"
    is_run = f"length(content) > {min_length} AND {tail} = substring(content, 1, length(content) - 1)"
    truncated = segments.withColumn(
        "content", expr(f"IF({is_run}, substring(content, 1, {min_length}), content)")
    )
    return truncated, segments.where(is_run).selectExpr(
        "anchor", *TEXT_KEY, "start + 1 AS start", f"{tail} AS content"
    )


def _extract_segments(bounds: DataFrame) -> DataFrame:
    return bounds.selectExpr(
        "anchor",
        *TEXT_KEY,
        "start + offset AS start",
        "substring(content, offset + 1, size) AS content",
    )


def _compute_segment_bounds(
    content: Column, min_length: int, anchor_length: int
) -> Column:
    """Compute the segment bounds of a binary column. ``recurs`` flags anchors that repeat within their own segment."""

    def compute_bounds(contents: pa.Array) -> pa.Array:
        run_arrays = [np.empty((4, 0), np.int64)]
        segment_counts = np.zeros(len(contents), np.int64)
        for row_index, value in enumerate(contents.to_numpy(zero_copy_only=False)):
            for runs in _iter_anchor_runs(
                np.frombuffer(value, np.uint8), min_length, anchor_length
            ):
                run_arrays.append(runs)
                segment_counts[row_index] += runs.shape[1]
        anchor, offset, size, recurs = np.hstack(run_arrays)
        fields = {
            "anchor": anchor,
            "offset": offset.astype("i4"),
            "size": size.astype("i4"),
            "recurs": recurs > 0,
        }
        return pa.ListArray.from_arrays(
            lengths_to_offsets(segment_counts),
            pa.record_batch(fields).to_struct_array(),
        )

    return arrow_udf(compute_bounds, _SEGMENT_BOUNDS_SCHEMA)(content)


def _iter_anchor_runs(
    content: np.ndarray, min_length: int, anchor_length: int
) -> Iterator[np.ndarray]:
    hashes_per_window = min_length - anchor_length + 1
    for chunk_start in range(0, len(content) - min_length + 1, _WINDOWS_PER_CHUNK):
        chunk = content[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + min_length - 1]
        hashes = _reduce_sliding_windows(
            chunk.astype(np.uint64), anchor_length, _mix_hashes
        ).view(np.int64)
        anchors = _reduce_sliding_windows(hashes, hashes_per_window, np.minimum)
        continues_run = np.concatenate([[False], anchors[1:] == anchors[:-1], [False]])
        bounds = np.flatnonzero(~continues_run)
        starts = bounds[:-1]
        recurs = np.logical_or.reduceat(
            continues_run[:-1] & (hashes[hashes_per_window - 1 :] == anchors), starts
        )
        yield np.array(
            [
                anchors[starts],
                chunk_start + starts,
                bounds[1:] - starts + min_length - 1,
                recurs,
            ]
        )


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, doubling the covered width on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(_HASH_MULTIPLIER)
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
