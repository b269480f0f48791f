import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stayflow.llm import queries
from stayflow.llm.difference_cover import MAX_SYMBOLS, build_suffix_array
from stayflow.llm.substring_dedup import mark_repeats, remaining_text
from stayflow.llm.suffix_shards import find_candidate_segments, split_skewed_anchors
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import documents, generate_text, read_table_rows


def reference_spans(
    rows: list[tuple[int, str]], min_length: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(rows):
        content = text.encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            window = content[start : start + min_length]
            if window in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(window)
        spans[doc_id] = [run.span() for run in re.finditer(b"x+", duplicate_mask)]
    return spans


@given(st.lists(st.integers(1, 3), min_size=1, max_size=120))
@settings(max_examples=500, deadline=None)
def test_suffix_array_matches_naive_sort(symbols):
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@pytest.mark.parametrize(
    ("min_length", "max_anchor_bytes"), [(100, 1 << 20), (24, 300)]
)
def test_repeated_spans_match_brute_force(
    spark, nothing_fits_broadcast, min_length, max_anchor_bytes
):
    rng = random.Random(min_length)
    passages = [generate_text(seed, 40) for seed in range(4)] + [
        "ab" * 150,
        "é" * 120,
        "a" * 101,
    ]

    def generate_fragment() -> str:
        passage = rng.choice(passages)
        filler = generate_text(rng.getrandbits(30), rng.randint(0, 9))
        return passage[rng.randint(0, 30) : rng.randint(0, 330)] + filler

    ids = rng.sample(range(-99, 999), 150)
    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randint(0, 4))))
        for doc_id in ids
    ]
    rows += [
        (1000, "z" * (min_length + 1)),
        (1001, "y" * min_length),
        (1002, "xw" * 20_000),
    ]
    spans_df = mark_repeats(
        documents(spark, rows), min_length, max_anchor_bytes
    ).select("doc_id", "repeated_spans")
    assert dict(spans_df.collect()) == reference_spans(rows, min_length)


def test_substring_dedup_handles_known_examples_and_edge_cases(spark):
    passage, other_passage = (
        generate_text(seed, 60).encode("ascii", "ignore").decode()[:100]
        for seed in (1, 2)
    )
    long_text = generate_text(3, 100_000)
    cases = [
        (1, f"{passage}é", f"{passage}é"),
        (2, f"<{passage}>", "<>"),
        (3, f"[{passage[:99]}]", f"[{passage[:99]}]"),
        (4, f"{passage}è!", "!"),
        (5, other_passage[:50], other_passage[:50]),
        (6, other_passage[50:], other_passage[50:]),
        *[(7, f"{other_passage}+{passage}", f"{other_passage}+")] * 2,
        (None, passage, passage),
        (8, None, ""),
        (9, "", ""),
        (10, long_text, long_text),
        (11, f"({long_text})", "()"),
    ]
    result_df = mark_repeats(documents(spark, [case[:2] for case in cases])).select(
        "doc_id", remaining_text(), "content"
    )
    assert_same_rows(
        rows_of(result_df),
        [(doc_id, expected_text, "extra") for doc_id, _, expected_text in cases],
    )
    assert mark_repeats(documents(spark, [])).isEmpty()


def test_skewed_anchors_are_split_when_all_documents_share_a_passage(spark):
    rows = [
        (
            n,
            0,
            f"{generate_text(n, 20)} {generate_text(0, 16)} {generate_text(-n - 500, 20)}".encode(),
        )
        for n in range(1, 400)
    ]
    texts_df = spark.createDataFrame(
        rows, "doc_id long, text_hash long, content binary"
    )

    def get_max_anchor_bytes(df) -> int:
        return (
            df.groupBy("anchor")
            .agg(F.sum(F.length("content")).alias("size"))
            .agg(F.max("size"))
            .first()[0]
        )

    segments_df = find_candidate_segments(texts_df, 100)
    assert (
        get_max_anchor_bytes(split_skewed_anchors(segments_df, 100, 5000)[0])
        <= 5000
        < get_max_anchor_bytes(segments_df)
    )


def test_mark_repeats_handles_single_byte_runs_whose_total_exceeds_shard_capacity(
    spark,
):
    lengths = random.Random(0).sample(range(7800, 8200), 400)
    assert sum(lengths) > MAX_SYMBOLS
    rows = [
        (n, f"{generate_text(n, 3)}{'=' * length}{generate_text(n + 500, 3)}")
        for n, length in enumerate(lengths)
    ]
    rows += [(400, "=" * 99), (401, "=" * 100), (402, "=" * 101), (403, "=" * 40_000)]
    spans_df = mark_repeats(documents(spark, rows)).select("doc_id", "repeated_spans")
    assert dict(spans_df.collect()) == reference_spans(rows, 100)


def test_skewed_single_byte_runs_keep_only_earliest_window(spark):
    rows = [
        (n, byte, bytes([byte]) * (300 - n))
        for byte in (0, 32, 255)
        for n in range(201)
    ]
    texts_df = spark.createDataFrame(
        rows, "doc_id long, text_hash long, content binary"
    )
    segments_df, _ = split_skewed_anchors(
        find_candidate_segments(texts_df, 100), 100, 5000
    )
    remaining_segments = sorted(
        (row.doc_id, row.start, bytes(row.content)) for row in segments_df.collect()
    )
    assert remaining_segments == [(0, 0, bytes([byte]) * 100) for byte in (0, 32, 255)]


def test_repeated_substring_report_matches_reference_on_full_table(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    spans, expected = reference_spans(rows, 100), []
    for doc_id, text in rows:
        deduped_bytes = bytearray(text.encode())
        for start, end in reversed(spans[doc_id]):
            del deduped_bytes[start:end]
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(deduped_bytes),
                len(spans[doc_id]),
                sha256(deduped_bytes).hexdigest(),
            )
        )
    assert_same_rows(
        rows_of(queries.repeated_substring_report(spark, medium_dir)), expected
    )
