import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stayflow.llm import queries
from stayflow.llm.packing import (
    TOKEN_BUDGET,
    find_optimal_boundaries,
    padded_batches,
    plan_batches,
)
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import read_table_rows, with_conflicting_columns


def total_padding(histogram, boundaries) -> int:
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


def make_token_counts_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, n_tokens long")
    )


def make_token_ids_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=11),
    st.integers(1, 5),
)
@settings(max_examples=300, deadline=None)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, [*candidate, max_length]) for candidate in candidates
    )


def test_plan_fills_batches_and_assigns_each_token_once(spark, nothing_fits_broadcast):
    rng = random.Random(0)
    token_counts = {
        doc_id: 40 if doc_id % 3 == 0 else int(rng.lognormvariate(4, 1)) + 1
        for doc_id in range(3000)
    }
    docs_df = make_token_counts_df(spark, token_counts.items())
    plan = plan_batches(
        docs_df, max_length=128, n_buckets=5, token_budget=1000
    ).collect()

    offsets_by_doc = defaultdict(list)
    batches = defaultdict(list)
    for row in plan:
        offsets_by_doc[row.doc_id] += range(
            row.token_start, row.token_start + row.n_tokens
        )
        batches[row.batch_id].append(row)
    assert {doc_id: sorted(offsets) for doc_id, offsets in offsets_by_doc.items()} == {
        k: list(range(n)) for k, n in token_counts.items()
    }
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch_rows in batches.values():
        ((bucket, length),) = {(row.bucket, row.padded_length) for row in batch_rows}
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) * length <= 1000
        partial_batch_counts[bucket] += len(batch_rows) < 1000 // length
    assert max(partial_batch_counts.values()) <= 1
    histogram = Counter(row.n_tokens for row in plan)
    assert sum(row.padded_length - row.n_tokens for row in plan) == total_padding(
        histogram, find_optimal_boundaries(histogram, 5)
    )
    assert sorted(
        plan_batches(docs_df.repartition(3), 128, 5, 1000).collect()
    ) == sorted(plan)


def test_plan_batches_handles_edge_cases(spark):
    plan_df = plan_batches(
        make_token_counts_df(spark, [(1, None), (2, 0), (3, 4), (3, 4), (None, 2)]),
        4,
        2,
        8,
    )
    unassigned_rows = [(doc_id, 0, 0, None, None, None, None) for doc_id in (1, 2)]
    assert_same_rows(
        rows_of(plan_df),
        [
            *unassigned_rows,
            (None, 0, 2, 0, 2, 0, 0),
            (3, 0, 4, 1, 4, 1, 0),
            (3, 0, 4, 1, 4, 1, 1),
        ],
    )
    assert plan_batches(make_token_counts_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="token_budget"):
        plan_batches(make_token_counts_df(spark, []), max_length=10, token_budget=9)


def test_padded_batches_splits_and_pads_sequences(spark):
    (batch,) = padded_batches(
        make_token_ids_df(spark, [(1, [1, 2, 3, 4, 5]), (2, [6])]), 0, 3, 1, 9
    ).collect()
    sequences = sorted(zip(batch.input_ids, batch.lengths, batch.doc_ids))
    assert sequences == [([1, 2, 3], 3, 1), ([4, 5, 0], 2, 1), ([6, 0, 0], 1, 2)]
    assert padded_batches(make_token_ids_df(spark, []), pad_id=0).isEmpty()


def test_padded_batches_matches_plan_and_preserves_tokens_on_edge_cases(spark):
    rows = [
        (1, [1, 2, 3]),
        (1, [1, 2, 3]),
        (1, [4, 5, 6]),
        (None, [7, 8]),
        (2, None),
        (3, []),
        (4, [*range(9, 5000)]),
    ]
    encoded_df = make_token_ids_df(spark, rows)
    batches = padded_batches(encoded_df, 0, 4, 2, 8).collect()
    packed_token_counts = Counter(
        token for batch in batches for ids in batch.input_ids for token in ids if token
    )
    assert packed_token_counts == Counter(
        token for _, ids in rows for token in ids or ()
    )
    assert max(sum(map(len, batch.input_ids)) for batch in batches) <= 8

    plan_df = plan_batches(
        encoded_df.selectExpr("doc_id", "size(token_ids) AS n_tokens"), 4, 2, 8
    ).where("n_tokens > 0")
    slot_assignments = [
        (batch.batch_id, slot, doc_id, length, len(ids))
        for batch in batches
        for slot, (doc_id, length, ids) in enumerate(
            zip(batch.doc_ids, batch.lengths, batch.input_ids)
        )
    ]
    assert_same_rows(
        slot_assignments,
        rows_of(
            plan_df.select("batch_id", "slot", "doc_id", "n_tokens", "padded_length")
        ),
    )


def test_padding_overhead_is_low_on_full_table(spark, medium_dir, library_tokenizer):
    plan = queries.length_bucket_batches(spark, medium_dir).collect()
    n_tokens = sum(
        len(library_tokenizer.encode(text))
        for (text,) in read_table_rows(medium_dir, "documents", "text")
    )
    assert sum(row.n_tokens for row in plan) == n_tokens
    assert sum(row.padded_length for row in plan) < 1.12 * n_tokens
    assert max((row.slot + 1) * row.padded_length for row in plan) <= TOKEN_BUDGET
