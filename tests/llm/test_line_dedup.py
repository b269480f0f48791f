import numpy as np
from pyspark.sql.functions import spark_partition_id

from stayflow.llm import queries, queries_sql
from stayflow.llm.cuckoo import BUCKET_SLOTS, SHARD_BUCKETS, CuckooFilter, ShardedFilter
from stayflow.llm.line_dedup import CHANGES_PER_COMPACTION, LineIndex, dedup_lines
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of
from tests.llm.corpora import documents, generate_text

CAPACITY = SHARD_BUCKETS * BUCKET_SLOTS


def random_digests(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**16, size=(count, 8), dtype=np.uint16)


def count_stored_fingerprints(index: LineIndex) -> int:
    return sum(
        np.count_nonzero(CuckooFilter(row.slots).slots)
        for row in index.filters.shards.collect()
    )


def test_cuckoo_filter_insert_lookup_and_delete_at_high_load():
    members = random_digests(0, int(0.9 * CAPACITY))
    non_members = random_digests(1, 200_000)
    cuckoo = CuckooFilter()
    assert cuckoo.insert(members) and cuckoo.insert(members[:100])
    assert (cuckoo.copies(members) >= 1).all() and (
        cuckoo.copies(members[:100]) >= 2
    ).all()
    assert (cuckoo.copies(non_members) > 0).mean() < 3e-4

    cuckoo.delete(members)
    assert (cuckoo.copies(members[:100]) >= 1).all()
    cuckoo.delete(members[:100])
    assert not cuckoo.slots.any()
    assert not cuckoo.insert(non_members[: CAPACITY + 1])


def test_hot_digest_probes_are_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    probes_df = spark.range(400_000).selectExpr(
        "unhex(md5(IF(id % 100 = 0, 'rare', 'hot'))) AS digest", "id"
    )
    filters = ShardedFilter.build(
        spark.sql("SELECT unhex(md5('hot')) AS digest, 2L AS copies")
    )
    partition_sizes = [
        row["count"]
        for row in filters.may_hold(probes_df, 2)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 396_000 and max(partition_sizes) <= 200_000


def test_dedup_lines_handles_known_examples_and_edge_cases(spark):
    long_text = generate_text(1, 100_000)
    cases = [
        (
            1,
            "Shared Line Here\nshort\nShared Line Here",
            "Shared Line Here\nshort\nShared Line Here",
            3,
            0,
        ),
        (
            2,
            "short\n \tshared line HERE\r\nits own line\nits own line\n",
            "short\nits own line\nits own line\n",
            5,
            1,
        ),
        (3, "shared line here", "", 1, 1),
        (4, "ÉÉÉÉÉÉÉÉÉÉ\nééééééééé", "ÉÉÉÉÉÉÉÉÉÉ\nééééééééé", 2, 0),
        (5, "éééééééééé\nééééééééé\nÉÉÉÉÉÉÉÉÉÉ", "éééééééééé\nééééééééé", 3, 1),
        (6, None, "", 1, 0),
        (7, "", "", 1, 0),
        (None, "shared line here", "shared line here", 1, 0),
        *[(8, "a repeated row\nshared line here", "a repeated row", 2, 1)] * 2,
        (8, "shared line here\na repeated row", "a repeated row", 2, 1),
        (9, long_text, long_text, 2778, 0),
        (10, long_text + "\nend", "end", 2779, 2778),
    ]
    result_df = dedup_lines(documents(spark, [case[:2] for case in cases]))
    expected = [
        (doc_id, *expected_values, "extra") for doc_id, _, *expected_values in cases
    ]
    assert_same_rows(
        rows_of(result_df.select("doc_id", "text", "n_lines", "n_dropped", "digest")),
        expected,
    )
    assert dedup_lines(documents(spark, [])).isEmpty()


def test_adding_and_removing_documents_is_reversible(
    spark, tmp_path, nothing_fits_broadcast
):
    initial_rows = [
        (5, "the common line\nonly in five"),
        (6, "the common line\nsix and three"),
    ]
    # Add enough distinct lines to exceed the capacity of the single initial shard.
    new_rows = [
        (3, "six and three\nthe common line"),
        (9, "\n".join(f"line number {n}" for n in range(CAPACITY))),
    ]

    def dedup_texts(index: LineIndex, rows: list) -> dict:
        return dict(
            rows_of(
                index.drop_shared_lines(documents(spark, rows)).select("doc_id", "text")
            )
        )

    initial_index = LineIndex.build(documents(spark, initial_rows))
    initial_index.add(documents(spark, new_rows + initial_rows[:1])).save(
        str(tmp_path / "grown")
    )
    updated_index = LineIndex.load(spark, str(tmp_path / "grown"))
    assert updated_index.filters.n_shards > initial_index.filters.n_shards
    assert_same_rows(
        rows_of(updated_index.counts),
        rows_of(LineIndex.build(documents(spark, initial_rows + new_rows)).counts),
    )
    assert dedup_texts(updated_index, initial_rows) == {5: "only in five", 6: ""}

    reverted_index = updated_index.remove(
        documents(spark, [*new_rows, (77, "never added")])
    )
    assert_same_rows(rows_of(reverted_index.counts), rows_of(initial_index.counts))
    assert (
        count_stored_fingerprints(reverted_index)
        == count_stored_fingerprints(initial_index)
        == 4
    )
    assert dedup_texts(reverted_index, initial_rows) == {
        5: "the common line\nonly in five",
        6: "six and three",
    }
    assert dedup_texts(
        reverted_index.add(documents(spark, [(1, "only in five")])), initial_rows[:1]
    ) == {5: "the common line"}


def test_index_is_compacted_after_repeated_updates(spark):
    rows = [
        (doc_id, f"the common line\nonly in number {doc_id}")
        for doc_id in range(CHANGES_PER_COMPACTION)
    ]
    index = LineIndex.build(documents(spark, rows[:1]))
    for row in rows[1:]:
        index = index.add(documents(spark, [row]))
    index = index.remove(documents(spark, rows[:1]))
    for df in (index.references, index.counts):
        assert len({file.rpartition("/")[0] for file in df.inputFiles()}) == 1
    assert_same_rows(
        rows_of(index.counts),
        rows_of(LineIndex.build(documents(spark, rows[1:])).counts),
    )


def test_shared_line_report_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.shared_line_report(spark, medium_dir),
        queries_sql.SHARED_LINE_REPORT,
        medium_dir,
    )
