"""Sorting, ranking and top-k selection without shuffling an entire table or group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from stayflow.operators.joins import lookup, quoted
from stayflow.scratch import materialize

DEFAULT_TOP_N = 5

# Largest rank limit that Spark pushes down to map tasks by default. Larger limits use a distributed sort.
WINDOW_GROUP_LIMIT = 999


def validate_top_n(top_n: int) -> None:
    """Raise ``ValueError`` if ``top_n`` is negative."""
    if top_n < 0:
        raise ValueError(f"top_n must not be negative, got {top_n}")


def sort_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort with null as the largest value, so subtotals follow their detail rows. ``-name`` sorts descending."""
    order = (
        (
            desc_nulls_first(quoted(key[1:]))
            if key[0] == "-"
            else asc_nulls_last(quoted(key))
        )
        for key in keys
    )
    return df.orderBy(*order)


def top_k(
    df: DataFrame,
    score_col: str,
    top_n: int = DEFAULT_TOP_N,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return the ``top_n`` rows by ``score_col``, sorted, with ``rank`` as the first column.

    Ties are broken by ``tie_break``, nulls last. ``top_n`` can be arbitrarily large: Spark allocates memory for the
    full size of a ``limit``, so one is used only when ``top_n`` is small.
    """
    validate_top_n(top_n)
    order = [
        desc(quoted(score_col)),
        *(asc_nulls_last(quoted(name)) for name in tie_break),
    ]
    if top_n <= WINDOW_GROUP_LIMIT:
        return (
            df.orderBy(*order)
            .limit(top_n)
            .select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")
        )
    top_rows = number_rows(df, order, "_number").where(col("_number") <= top_n)
    return top_rows.selectExpr(
        "int(_number) AS rank", *map(quoted, df.columns)
    ).orderBy("rank")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, ranked from 1.

    For a small ``top_n``, Spark also applies the limit map-side, so a skewed group sends only ``top_n`` rows per task
    to its reducer. Otherwise, rows are sorted and numbered globally, then ranked relative to their group's first row.
    """
    validate_top_n(top_n)
    keys = list(map(quoted, group_cols))
    if top_n <= WINDOW_GROUP_LIMIT:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn(rank_col, rank).where(col(rank_col) <= top_n)
    numbered = number_rows(df, [*keys, *order_by], "_number").withColumn(
        "_group", struct(*keys)
    )
    group_stats = numbered.groupBy("_group").agg(
        F.min("_number").alias("_first"), count("*").alias("_size")
    )
    joined = lookup(
        numbered,
        materialize(group_stats),
        ["_group"],
        "inner",
        ["_number"],
        frequency="_size",
    )
    rank = col("_number") - col("_first") + 1
    return joined.where(rank <= top_n).select(
        *map(quoted, df.columns), rank.cast("int").alias(rank_col)
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the greatest ``order_by`` values.

    Nulls sort lowest and ties are broken by the remaining columns from left to right, so the result is independent of
    row order. Using an aggregate enables partial aggregation before the shuffle, and lets the optimizer eliminate a
    left join to the result when none of its columns is used.
    """
    ordering = ", ".join(
        map(
            quoted,
            [
                *order_by,
                *(name for name in df.columns if name not in (*key, *order_by)),
            ],
        )
    )
    latest = df.groupBy(*map(quoted, key)).agg(
        expr(f"max(struct({ordering})) AS _latest")
    )
    return latest.selectExpr(
        *(
            quoted(name) if name in key else f"_latest.{quoted(name)}"
            for name in df.columns
        )
    )


def rank_by_count(df: DataFrame, count_col: str, rank_col: str = "rank") -> DataFrame:
    """Add a rank column equal to 1 plus the number of rows with a greater ``count_col``.

    Only the histogram is sorted in a single task: counts that sum to N have fewer than sqrt(2N) + 1 distinct values.
    """
    preceding = Window.orderBy(desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = df.groupBy(count_col).agg(count("*").alias("_rows"))
    ranks = histogram.select(
        count_col,
        (coalesce(F.sum("_rows").over(preceding), lit(0)) + 1).alias(rank_col),
    )
    return lookup(df, ranks, [count_col])


def number_runs(
    df: DataFrame, group_cols: Sequence[str], run_col: str, output_col: str
) -> DataFrame:
    """Assign 1-based row numbers within each group, using the existing row order instead of a shuffle and sort.

    Each group consists of runs ordered by ``run_col``; a run is a contiguous block of rows within one partition.
    Computing the offsets requires only one summary row per run.
    """
    indexed = materialize(df.withColumn("_position", monotonically_increasing_id()))
    runs = indexed.groupBy(*group_cols, run_col).agg(
        count("*").alias("_rows"), F.max("_position").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(run_col)
    )
    offsets = materialize(
        runs.select(
            *group_cols, run_col, (cumulative_count - col("_last")).alias("_shift")
        )
    )
    numbered = lookup(indexed, offsets, [*group_cols, run_col], "inner")
    return numbered.select(
        *map(quoted, df.columns), expr("_position + _shift").alias(output_col)
    ).drop(run_col)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global 1-based row numbers in the given order, using a distributed sort."""
    return number_runs(
        df.orderBy(*order_by).withColumn("_run", spark_partition_id()),
        [],
        "_run",
        output_col,
    )
