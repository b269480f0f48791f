"""Build training batches with minimal padding, using optimal length buckets and a per-batch token budget."""

from collections.abc import Mapping
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stayflow.operators.ranking import number_rows
from stayflow.scratch import frees_scratch, materialize

MAX_LENGTH = 4096
N_BUCKETS = 16
TOKEN_BUDGET = 65_536

_SEQUENCE_COLUMNS = ("doc_id", "token_start", "n_tokens")


@frees_scratch
def plan_batches(
    docs: DataFrame,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Assign every document's tokens to padded batches, given ``doc_id`` and ``n_tokens`` rows.

    Documents are split into sequences of at most ``max_length`` tokens, each padded to its bucket's upper boundary.
    The boundaries minimize total padding across the corpus. Each batch holds as many sequences from one bucket as
    ``token_budget`` allows, in a deterministic pseudo-random order, so only a bucket's last batch can be partial.

    Returns one row per sequence: ``doc_id``, ``token_start``, ``n_tokens``, ``bucket``, ``padded_length``,
    ``batch_id`` and ``slot``. All indices are zero-based. A document with a null or non-positive token count gets one
    row with 0 tokens and null bucket and batch columns. Duplicate rows and rows with a null id are batched as usual.
    """
    _validate_limits(max_length, n_buckets, token_budget)
    token_counts = docs.selectExpr(
        "CAST(doc_id AS long)", "greatest(CAST(n_tokens AS long), 0) AS total"
    )
    starts = token_counts.selectExpr(
        "*",
        f"explode(sequence(0, greatest(total - 1, 0), {max_length})) AS token_start",
    )
    length_expr = f"least(total - token_start, {max_length}) AS n_tokens"
    sequences = materialize(starts.selectExpr("doc_id", "token_start", length_expr))
    assignments = _assign_batches(
        sequences.where("n_tokens > 0"), n_buckets, token_budget
    )
    return assignments.unionByName(
        sequences.where("n_tokens = 0"), allowMissingColumns=True
    )


@frees_scratch
def padded_batches(
    encoded: DataFrame,
    pad_id: int,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Build padded token batches from ``doc_id`` and ``token_ids`` rows, using the same layout as ``plan_batches``.

    Returns one row per batch, each within the token budget: ``batch_id``, plus ``input_ids``, ``lengths`` and
    ``doc_ids`` in slot order. Tokens are shuffled with their sequence rather than joined back by id, so duplicate rows
    and rows with a shared or null id are each packed exactly once. Null or empty token lists are skipped.
    """
    _validate_limits(max_length, n_buckets, token_budget)
    starts_expr = f"sequence(0L, greatest(size(token_ids) - 1, 0), {max_length})"
    chunk_expr = f"struct(start AS token_start, slice(token_ids, start + 1, {max_length}) AS ids)"
    chunks = materialize(
        encoded.selectExpr(
            "CAST(doc_id AS long)",
            f"inline(transform({starts_expr}, start -> {chunk_expr}))",
        )
    )
    sequences = chunks.selectExpr(
        "doc_id", "token_start", "CAST(size(ids) AS long) AS n_tokens", "ids"
    )
    assignments = _assign_batches(
        sequences.where("n_tokens > 0"), n_buckets, token_budget
    )

    padding = array_repeat(lit(pad_id), expr("CAST(padded_length - n_tokens AS int)"))
    padded_sequence = struct(
        "slot", "doc_id", "n_tokens", concat("ids", padding).alias("ids")
    )
    batches = assignments.groupBy("batch_id").agg(
        sort_array(collect_list(padded_sequence)).alias("members")
    )
    return batches.selectExpr(
        "batch_id",
        "members.ids AS input_ids",
        "members.n_tokens AS lengths",
        "members.doc_id AS doc_ids",
    )


def find_optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` upper bucket boundaries that minimize total padding.

    Uses dynamic programming: ``cost[end]`` is the minimum padded size of the sequences with the ``end`` shortest
    lengths, and each pass allows one more bucket. The optimal start of the last bucket is non-decreasing in ``end``,
    so each pass can use divide and conquer.
    """
    lengths = sorted(histogram)
    prefix_sums = np.array(
        [0, *accumulate(histogram[length] for length in lengths)], np.int64
    )
    cost = prefix_sums * [0, *lengths]
    backpointers = [np.zeros_like(cost)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_cost, cost, best_start = cost, np.zeros_like(cost), np.zeros_like(cost)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                starts = np.arange(min_start, min(max_start + 1, end))
                totals = (
                    prev_cost[starts]
                    + (prefix_sums[end] - prefix_sums[starts]) * lengths[end - 1]
                )
                cost[end], best_start[end] = totals.min(), starts[totals.argmin()]
                stack += [
                    (low, end - 1, min_start, best_start[end]),
                    (end + 1, high, best_start[end], max_start),
                ]
        backpointers.append(best_start)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _validate_limits(max_length: int, n_buckets: int, token_budget: int) -> None:
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "There must be a bucket, and max_length must be from 1 to token_budget"
        )


def _assign_batches(
    sequences: DataFrame, n_buckets: int, token_budget: int
) -> DataFrame:
    """Assign batches and slots using row numbers from a distributed sort and bucket offsets from a length histogram."""
    # Safe to collect: at most one row per possible sequence length, regardless of corpus size.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, n_buckets) or [token_budget]

    buckets = []
    first_row_number = 1
    first_batch_id = 0
    for prev_boundary, boundary in pairwise([0, *boundaries]):
        n_sequences = sum(
            count
            for length, count in histogram.items()
            if prev_boundary < length <= boundary
        )
        batch_size = token_budget // boundary
        fields = {
            "length": boundary,
            "capacity": batch_size,
            "first_number": first_row_number,
            "first_batch": first_batch_id,
        }
        buckets.append(
            struct(
                *(lit(value).cast("long").alias(name) for name, value in fields.items())
            )
        )
        first_row_number += n_sequences
        first_batch_id += -(-n_sequences // batch_size)

    bucket = size(
        F.filter(lit(boundaries), lambda boundary: boundary < col("n_tokens"))
    )
    sort_keys = ["bucket", xxhash64(*_SEQUENCE_COLUMNS), *sequences.columns]
    numbered = number_rows(sequences.withColumn("bucket", bucket), sort_keys, "number")
    return numbered.withColumn("layout", array(*buckets)[col("bucket")]).selectExpr(
        *sequences.columns,
        "bucket",
        "layout.length AS padded_length",
        "layout.first_batch + (number - layout.first_number) DIV layout.capacity AS batch_id",
        "(number - layout.first_number) % layout.capacity AS slot",
    )
