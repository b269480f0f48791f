"""Helpers for reading input columns and adding result columns, regardless of the rest of the caller's schema."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from stayflow.operators.joins import estimate_size_bytes

# Key texts by both id and hash so that rows with duplicate ids are never joined to each other's results.
TEXT_KEY = ("doc_id", "text_hash")

# Minimum input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 1 << 20
_SMALL_INPUT_BYTES = 64 << 20


def sanitize_text(col_name: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def text_key_columns() -> dict[str, Column]:
    """Return the expressions that compute a document's ``TEXT_KEY`` columns."""
    return {
        "doc_id": col("doc_id").cast("long"),
        "text_hash": xxhash64(col("text").cast("string")),
    }


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its name in the mapping, for use in a ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row. Spark would re-evaluate it per element in a lambda."""
    return transform(array(value), body)[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns with the same names."""
    temp_col = field_names[0]
    return df.withColumn(temp_col, struct_col).withColumns(
        {name: col(temp_col)[name] for name in field_names}
    )


def left_join_on_computed_key(
    df: DataFrame, right_df: DataFrame, key: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``right_df`` on a join key computed from ``df``. Non-key right columns replace same-named left columns."""
    right_cols = [name for name in right_df.columns if name not in key]
    left_cols = [
        col("_row")[name].alias(name)
        for name in df.columns
        if name.lower() not in right_cols
    ]
    return (
        df.select(struct("*").alias("_row"), *alias_columns(key))
        .join(right_df, list(key), "left")
        .select(*left_cols, *right_cols)
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input, which Spark would scan in only a few tasks, to parallelize expensive per-row work."""
    size_bytes = estimate_size_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < _SMALL_INPUT_BYTES
        else df
    )
