import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from stayflow.llm.components import connected_components
from stayflow.llm.groups import (
    find_group_bounds,
    map_groups,
    is_compared_in_tile,
    replicate_to_tiles,
)
from tests.llm.corpora import reference_connected_components


def test_connected_components_match_reference_on_path_star_and_random_graphs(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(0)
    edges = [*pairwise(rng.sample(range(400), 400)), (7, 7), (1, None)]
    edges += [(2**62, leaf) for leaf in range(1000, 2000)]
    edges += [(rng.randrange(-900, 0), rng.randrange(-900, 0)) for _ in range(500)]
    rng.shuffle(edges)
    expected = reference_connected_components(
        edge for edge in edges if None not in edge
    )
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_tiling_compares_each_pair_once_and_limits_tile_size(spark):
    rows_by_tile = defaultdict(list)
    for row in replicate_to_tiles(
        spark.range(210).selectExpr("id", "id < 200 AS is_large"),
        ["is_large"],
        "id",
        25,
    ).collect():
        rows_by_tile[row.is_large, row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        (first.id, second.id)
        for (_, low, high), rows in rows_by_tile.items()
        for first, second in combinations(sorted(rows), 2)
        if is_compared_in_tile(first.block, second.block, low == high)
    )
    assert pair_counts == Counter(
        [*combinations(range(200), 2), *combinations(range(200, 210), 2)]
    )
    assert max(map(len, rows_by_tile.values())) < 80


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")

    def compute_group_sizes(table):
        bounds = find_group_bounds(table, ["key"])
        return {"key": table["key"].take(bounds[:-1]), "size": bounds[1:] - bounds[:-1]}

    result_df = map_groups(
        spark.range(900).selectExpr("floor(sqrt(id)) AS key"),
        ["key"],
        compute_group_sizes,
        "key long, size long",
    )
    assert sorted(result_df.collect()) == [(key, 2 * key + 1) for key in range(30)]
