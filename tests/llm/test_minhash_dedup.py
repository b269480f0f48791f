import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array_intersect, col, size

from stayflow.llm import queries
from stayflow.llm.minhash import sketch
from stayflow.llm.minhash_dedup import SimilarityConfig, near_duplicate_classes
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import (
    documents,
    generate_text,
    reference_connected_components,
    read_table_rows,
    words,
)


def shingles(text: str) -> set[tuple]:
    tokens = text.encode().lower().split()
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def brute_force_dedup(rows: list[tuple[int, str]]) -> list[tuple]:
    shingle_sets = {doc_id: set(map(hash, shingles(text))) for doc_id, text in rows}

    def is_near_duplicate(left: set, right: set) -> bool:
        close_in_size = 4 * min(len(left), len(right)) >= 3 * max(
            len(left), len(right), 1
        )
        return close_in_size and 7 * len(left & right) >= 3 * (len(left) + len(right))

    canonical_ids = reference_connected_components(
        pair
        for pair in combinations(shingle_sets, 2)
        if is_near_duplicate(*map(shingle_sets.get, pair))
    )
    return [
        (
            doc_id,
            len(hashes),
            canonical_ids.get(doc_id, doc_id),
            canonical_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, hashes in shingle_sets.items()
    ]


def test_minhash_collision_rate_matches_jaccard_similarity(spark):
    # Each pair shares 60 of 80 shingles.
    pairs = [
        (" ".join(tokens[:74]), " ".join(tokens[10:]))
        for tokens in (words(seed, 84) for seed in range(2000))
    ]
    signatures = (sketch(col(name), 5, 128).signature for name in "ab")
    collisions_df = spark.createDataFrame(pairs, "a string, b string").select(
        size(array_intersect(*signatures))
    )
    collisions = np.array(rows_of(collisions_df))
    assert collisions.mean() == pytest.approx(96, abs=0.5)
    assert collisions.std() == pytest.approx((128 * 0.75 * 0.25) ** 0.5, rel=0.1)
    assert collisions.min() >= SimilarityConfig().min_matches > 64


def test_clusters_match_brute_force_with_skew_chains_and_boilerplate(
    spark, nothing_fits_broadcast
):
    rng = random.Random(0)

    def replace_random_words(original: list[str], n_edits: int) -> list[str]:
        positions = rng.sample(range(len(original)), n_edits)
        return [
            f"w{rng.getrandbits(30)}" if pos in positions else word
            for pos, word in enumerate(original)
        ]

    texts = [replace_random_words(words(1, 150), rng.randint(0, 6)) for _ in range(200)]
    texts += [replace_random_words(words(2, 150), rng.randint(2, 3)) for _ in range(60)]
    texts += [words(3, 700)[start : start + 74] for start in range(0, 600, 10)]
    texts += [words(4, 60) + words(100 + n, rng.randint(5, 30)) for n in range(150)]
    texts += [
        replace_random_words(words(500 + n // 3, 100), rng.randint(0, 3))
        for n in range(150)
    ]
    rows = list(zip(rng.sample(range(-1000, 10**12), len(texts)), map(" ".join, texts)))
    result_df = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_shingles=100_000)
    )
    assert_same_rows(rows_of(result_df), brute_force_dedup(rows))


def test_near_duplicate_classes_handles_known_examples_and_edge_cases(spark):
    long_text = generate_text(1, 100_000)
    n_shingles = len(shingles(long_text))
    cases = [
        ((1, "a b c d e f g h"), (4, 1, True)),
        ((2, " A\tB\nC  d e f g\r"), (3, 1, False)),
        ((3, "a b c d e f"), (2, 3, True)),
        *[((4, "two words"), (1, 4, True))] * 2,
        ((5, "Two  Words"), (1, 4, False)),
        ((6, "É"), (1, 6, True)),
        ((7, "é"), (1, 7, True)),
        ((None, "two words"), (1, None, True)),
        *[
            ((doc_id, text), (0, doc_id, True))
            for doc_id, text in enumerate([None, None, "", "", " \n"], start=10)
        ],
        ((21, long_text), (n_shingles, 20, False)),
        ((20, long_text + " more"), (n_shingles + 1, 20, True)),
    ]
    result_df = near_duplicate_classes(documents(spark, [row for row, _ in cases]))
    assert_same_rows(
        rows_of(result_df), [(row[0], *expected) for row, expected in cases]
    )


def test_document_classes_match_brute_force_on_full_table(spark, medium_dir):
    expected = brute_force_dedup(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(rows_of(queries.document_classes(spark, medium_dir)), expected)
