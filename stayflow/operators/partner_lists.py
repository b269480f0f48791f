"""Top partners per item, computed from partner arrays to avoid shuffling and sorting one row per pair."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from stayflow.operators.joins import lookup, deterministic_salt
from stayflow.session import shuffle_partitions

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_PER_GROUP = 1 << 21
_GROUPS_PER_TASK = 8


def top_partner_candidates(
    lists_df: DataFrame, hot_items: DataFrame, top_n: int, max_pairs: int
) -> DataFrame:
    """Return ``(item, partner, shared)`` rows that include each item's ``top_n`` partners by shared basket count.

    Each row of ``lists_df`` holds an ``item`` and its co-occurring ``partners``; ``max_pairs`` is an approximate upper
    bound on the total number of co-occurrences. A pair's ``shared`` count is its maximum ``signed`` value, plus one
    for each co-occurrence where ``signed`` is 0. Partners of ``hot_items`` are salted across all tasks; those of any
    other item are counted in a single task.
    """
    n_tasks = max(
        shuffle_partitions(lists_df.sparkSession),
        max_pairs // (PAIRS_PER_GROUP * _GROUPS_PER_TASK),
    )
    salted = (
        lookup(lists_df, hot_items.withColumn("is_crowded", lit(True)), ["item"])
        .withColumn("partner", expr("explode_outer(IF(is_crowded, partners, NULL))"))
        .withColumn(
            "group",
            deterministic_salt(lit(n_tasks * _GROUPS_PER_TASK), ["item", "partner"]),
        )
        .selectExpr(
            "group",
            "item",
            "IF(is_crowded, array(partner), partners) AS partners",
            "signed",
        )
    )
    schema = lists_df.selectExpr(
        "item", "item AS partner", "0L AS shared"
    ).schema.toNullable()
    return (
        salted.repartition(n_tasks, "group")
        .groupBy("group")
        .applyInArrow(lambda table: _first(table, top_n), schema)
    )


def _group_start_indices(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1))


def _first(table: pa.Table, top_n: int) -> pa.Table:
    partners = table["partners"].combine_chunks()
    encoded = pa.concat_arrays(
        [table["item"].combine_chunks(), partners.flatten()]
    ).dictionary_encode()
    ids = encoded.dictionary.sort()
    id_ranks = (
        pc.rank(encoded.dictionary)
        .to_numpy()
        .astype(np.int64)[encoded.indices.to_numpy()]
        - 1
    )
    row_indices = pc.list_parent_indices(partners).to_numpy()
    item = id_ranks[row_indices]
    partner = id_ranks[len(table) :]
    overlap = table["signed"].to_numpy()
    overlap_bits = int(overlap.max()).bit_length()

    # Pack each co-occurrence into one integer, because sorting integers is several times faster than sorting rows.
    packed = np.sort(
        ((item * len(ids) + partner) << overlap_bits | overlap[row_indices])[
            item != partner
        ]
    )
    pair_keys = packed >> overlap_bits
    overlap = packed & (1 << overlap_bits) - 1
    starts = _group_start_indices(pair_keys)
    shared = np.add.reduceat(
        overlap == 0, starts, dtype=np.int64
    ) + np.maximum.reduceat(overlap, starts)
    item, partner = np.divmod(pair_keys[starts], len(ids))

    # The stable sort breaks ties in favor of the smaller partner ID.
    ranked = np.argsort(item * (shared.max(initial=0) + 1) - shared, kind="stable")
    starts = _group_start_indices(item)
    top_idx = ranked[
        np.arange(len(item)) - np.repeat(starts, np.diff(starts, append=len(item)))
        < top_n
    ]
    return pa.table(
        {
            "item": ids.take(item[top_idx]),
            "partner": ids.take(partner[top_idx]),
            "shared": shared[top_idx],
        }
    )
