import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from stayflow.llm import queries
from stayflow.llm.quality import STATISTIC_COLUMNS, drop_outliers, judge_quality
from stayflow.llm.robust_covariance import RobustCovariance, chi_square_quantile
from stayflow.llm.text_statistics import text_statistics
from stayflow.scratch import materialize
from tests.comparison import assert_same_rows, rows_of
from tests.llm.corpora import documents, generate_text, read_table_rows


def reference_statistics(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r",
        "\t",
        "\v",
        "\xa0",
        "#",
        "<é>",
        "🙂",
        " ",
    ]
    texts = [
        "",
        generate_text(1, 100_000) * 2,
        *("".join(rng.choices(fragments, k=n % 90)) for n in range(600)),
    ]
    stats_df = spark.createDataFrame([(text,) for text in texts], "text string").select(
        text_statistics(col("text"))
    )
    assert [tuple(row[0])[:5] for row in stats_df.collect()] == [
        reference_statistics(text) for text in texts
    ]


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.975, 1) == pytest.approx(5.0239, abs=1e-3)
    assert chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-3)


def test_robust_covariance_tolerates_one_third_contamination(
    spark, nothing_fits_broadcast
):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 1.8], [1.8, 4]])
    # The outliers are not extreme in either feature alone, and are numerous enough to be masked in a non-robust estimate.
    samples = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 4000),
            rng.normal([2, -3], 0.3, (2000, 2)),
        ]
    )
    rows = [
        (stratum, n, x + shift, y)
        for stratum, shift in (("a", 0), ("b", 50))
        for n, (x, y) in enumerate(samples.tolist())
    ]
    points_df = materialize(
        spark.createDataFrame(
            rows, "stratum string, row_id long, x_0 double, x_1 double"
        )
    )
    estimator = RobustCovariance([1e-3, 1e-3])
    models_df = estimator.fit(points_df)

    for model in models_df.collect():
        cholesky_factor = np.array([[model.l_0_0, 0], [model.l_1_0, model.l_1_1]])
        assert [model.m_0, model.m_1] == pytest.approx(
            [50 * (model.stratum == "b"), 0], abs=0.1
        )
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(
            covariance, rel=0.15
        )
    distances = dict(
        estimator.with_distance(points_df, models_df)
        .select("row_id", "squared_distance")
        .collect()
    )
    true_distances = (samples @ np.linalg.inv(covariance) * samples).sum(axis=1)
    assert np.sqrt([distances[n] for n in range(6000)]) == pytest.approx(
        np.sqrt(true_distances), rel=0.08, abs=0.1
    )


def test_drop_outliers_stratifies_by_language_and_source_and_handles_edge_cases(spark):
    def generate_table_text(seed: int) -> str:
        return generate_text(seed).replace(" ", " | ")

    baseline_rows = [(n, generate_text(n), "en", "web") for n in range(60)] + [
        (n, generate_table_text(n), None, None) for n in range(60, 100)
    ]
    duplicate_rows = [(n, generate_text(1000), "de", "mirror") for n in range(100, 140)]
    valid_rows = [
        (None, generate_text(200)),
        (201, generate_text(201)),
        (201, generate_text(201)),
        (202, generate_text(202, 100_000)),
    ]
    valid_rows += [
        (203, generate_text(203), "en", "rare"),
        (206, generate_text(206), "rare", "web"),
        (205, generate_text(205), "de", "mirror"),
    ]
    rejected_rows = [
        (300, generate_table_text(300)),
        (301, generate_text(301).upper()),
        (302, generate_table_text(302), "en", "rare"),
        (None, generate_table_text(303)),
    ]
    rejected_rows += [
        (304, generate_text(304), None, None),
        (305, None),
        (306, ""),
        (307, "too short"),
        (308, generate_text(308) * 2),
    ]
    rejected_rows += [(204, generate_table_text(204), "rare", "web")]
    filtered_df = drop_outliers(
        documents(spark, baseline_rows + duplicate_rows + valid_rows + rejected_rows)
    )
    assert_same_rows(
        rows_of(filtered_df.select("doc_id", "text")),
        [row[:2] for row in baseline_rows + duplicate_rows + valid_rows],
    )


@pytest.mark.parametrize("n_usual", [8, 60])
def test_rare_languages_fall_back_to_global_model_regardless_of_corpus_size(
    spark, n_usual
):
    clean_rows = [(n, generate_text(n)) for n in range(n_usual)] + [
        (100, generate_text(100), "fr", "web"),
        (101, generate_text(101), None, None),
    ]
    # The symbol-heavy documents are synthetic. One of the languages has no other documents.
    low_quality_rows = [
        (n, generate_text(n).replace(" ", " #$ "), lang, "web")
        for n, lang in enumerate(["fr", "enn", None], start=200)
    ]
    results = judge_quality(documents(spark, clean_rows + low_quality_rows)).collect()
    assert all(row.distance is not None for row in results)
    assert {row.doc_id: row.kept for row in results} == {
        row[0]: row in clean_rows for row in clean_rows + low_quality_rows
    }


def test_judge_quality_handles_empty_input(spark):
    assert judge_quality(documents(spark, [])).isEmpty()


def test_quality_verdicts_agree_with_labels_on_full_table(spark, medium_dir):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        row, expected_stats = results[doc_id], reference_statistics(text)
        assert tuple(row[name] for name in STATISTIC_COLUMNS) == expected_stats
        assert row.base_failed == (
            expected_stats[0] < 10 or 100 * expected_stats[4] > 20 * expected_stats[0]
        )
        assert not (row.base_failed and row.kept)

    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, results[doc_id].kept)
        for doc_id, label in labels
        if not results[doc_id].base_failed
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
