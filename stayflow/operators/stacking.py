"""Unions and per-table aggregations over multiple named tables."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, lit


def union_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, prepending the table name as ``label_col``. Missing columns are filled with null."""
    labelled = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def summarize_each(
    tables: Mapping[str, DataFrame], label_col: str, count_col: str, *aggregates: Column
) -> DataFrame:
    """Return one summary row per table, with its row count in ``count_col``, using a single shuffle.

    Each table is padded with a row of nulls so that empty tables are included, so ``aggregates`` must ignore nulls.
    """
    combined = union_tables(tables, label_col).withColumn("_counted", lit(True))
    table_names = combined.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(tables))).alias(label_col)
    )
    grouped = combined.unionByName(table_names, allowMissingColumns=True).groupBy(
        label_col
    )
    return grouped.agg(count("_counted").alias(count_col), *aggregates)
