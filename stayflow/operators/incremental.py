"""Incremental load operators: high-water marks, upserts and change detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, isnull, lit, struct, when

from stayflow.operators.joins import join_null_safe, quoted

# Default watermark for a table that exists but has no non-null timestamps yet.
MIN_WATERMARK = "1900-01-01 00:00:00Z"


def high_watermark(max_timestamp: Column) -> Column:
    """Return ``max_timestamp`` as the high-water mark, or ``MIN_WATERMARK`` if it is null."""
    return coalesce(max_timestamp, lit(MIN_WATERMARK).cast("timestamp"))


def high_water_mark(target: DataFrame, time_col: str = "created_at") -> DataFrame:
    """Return a single-row DataFrame with the high-water mark of ``target``."""
    return target.agg(high_watermark(F.max(time_col)).alias("high_water_mark"))


def filter_after_watermark(
    source: DataFrame, target: DataFrame | None, time_col: str = "created_at"
) -> DataFrame:
    """Return source rows strictly after the target's watermark, or all rows (even null timestamps) without a target.

    The watermark is a scalar subquery, whose value Spark pushes down to the Parquet reader to skip old row groups.
    """
    return (
        source
        if target is None
        else source.where(col(time_col) > high_water_mark(target, time_col).scalar())
    )


def upsert(target: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``target``, replacing rows with a matching key and inserting the rest."""
    return join_null_safe(target, changes.select(*key), key, "left_anti").unionByName(
        changes
    )


def hash_rows(df: DataFrame) -> DataFrame:
    """Replace each row of scalar values with a 128-bit hash, to count duplicates without shuffling full rows."""
    # xxhash64 skips nulls, so prefix each value with a null flag.
    hash_args = ", ".join(f"isnull({name}), {name}" for name in map(quoted, df.columns))
    return df.selectExpr(
        f"xxhash64(1, {hash_args}) AS _high", f"xxhash64(2, {hash_args}) AS _low"
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str], null_keys: bool = True
) -> DataFrame:
    """Return one row for each key that differs between two snapshots of a table.

    Columns: the key, ``change_type`` (``insert``, ``update`` or ``delete``), and ``old`` and ``new`` structs of the
    non-key columns, null where that snapshot lacks the key. If keys are never null, pass ``null_keys=False`` so Spark
    can avoid shuffling snapshots that are already partitioned by the key.
    """
    values = struct(*(name for name in new.columns if name not in key))
    join_fn = join_null_safe if null_keys else DataFrame.join
    joined = join_fn(
        old.select(*key, values.alias("old")),
        new.select(*key, values.alias("new")),
        list(key),
        "full",
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return joined.where(~equal_null("old", "new")).select(
        *key, change_type.alias("change_type"), "old", "new"
    )
