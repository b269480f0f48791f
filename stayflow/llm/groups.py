"""Helpers for applying NumPy functions to grouped rows and splitting groups that are too large for one task."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayflow.operators.joins import (
    explode_salts,
    lookup,
    deterministic_salt,
    repartition_before_explode,
)
from stayflow.scratch import materialize

TILE_KEY = ("low_block", "high_block")


def count_blocks(
    df: DataFrame, key: Sequence[str], block_size: int, weight: Column | None = None
) -> DataFrame:
    """Return ``n_blocks`` and ``n_rows`` for groups larger than one block. ``weight`` defaults to 1 per row."""
    size = count("*") if weight is None else F.sum(weight)
    group_sizes = df.groupBy(*key).agg(
        ceil(size / block_size).alias("n_blocks"), count("*").alias("n_rows")
    )
    return materialize(group_sizes.where("n_blocks > 1"))


def with_block_count(
    df: DataFrame, block_counts: DataFrame, key: Sequence[str], row_id: Sequence[str]
) -> DataFrame:
    """Add each group's ``n_blocks`` from the output of ``count_blocks``, defaulting to 1."""
    joined = lookup(df, block_counts, key, spread_by=row_id, frequency="n_rows")
    return joined.select(*df.columns, expr("coalesce(n_blocks, 1) AS n_blocks"))


def replicate_to_tiles(
    df: DataFrame,
    key: Sequence[str],
    row_id: str,
    block_size: int,
    weight: Column | None = None,
) -> DataFrame:
    """Salt each group into blocks and replicate every row to each tile (block pair) that includes its ``block``.

    A tile is identified by ``TILE_KEY`` and holds at most two blocks. Each pair of rows in a group is compared in
    exactly one tile, as determined by ``is_compared_in_tile``.
    """
    with_counts = with_block_count(
        df, count_blocks(df, key, block_size, weight), key, [row_id]
    )
    n_blocks = col("n_blocks")
    replicated = with_counts.select(
        "*",
        deterministic_salt(n_blocks, [row_id]).alias("block"),
        explode_salts(n_blocks).alias("other"),
    )
    tile_key_exprs = (
        "least(block, other) AS low_block",
        "greatest(block, other) AS high_block",
    )
    return replicated.selectExpr(*df.columns, "block", *tile_key_exprs)


def is_compared_in_tile(
    block: np.ndarray, other_block: np.ndarray, is_diagonal: bool
) -> np.ndarray:
    """Return a mask of the row pairs to compare in this tile: cross-block pairs, or all pairs in a diagonal tile."""
    return (block != other_block) | is_diagonal


def find_group_bounds(table: pa.Table, key: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count.

    The table must be non-empty and its keys non-null.
    """
    key_changed = np.zeros(len(table) - 1, bool)
    for name in key:
        key_changed |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(table)]])


def map_groups(
    df: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.Table], dict],
    schema: str,
    order: Sequence[str] = (),
    min_rows: int = 1,
) -> DataFrame:
    """Apply ``func`` to Arrow tables of complete groups, sorted by ``key`` and ``order``.

    ``func`` must return the columns of ``schema``. Unlike ``applyInArrow``, each call receives many groups, which
    reduces overhead when there are billions of small ones. The caller is responsible for bounding group size.
    """
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, key, min_rows):
            yield from pa.table(func(table), result_schema).to_batches()

    return (
        repartition_before_explode(df, key)
        .sortWithinPartitions(*key, *order)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: Sequence[str], min_rows: int
) -> Iterator[pa.Table]:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered, batch])
        last_group_start = find_group_bounds(table, key)[-2]
        if last_group_start >= min_rows:
            yield table[:last_group_start]
            table = table[last_group_start:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def flatten_list_column(
    column: pa.ChunkedArray | pa.Array,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column. Null lists are treated as empty."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
