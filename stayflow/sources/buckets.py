"""Read and write bucketed Parquet datasets, which can be joined and grouped on the bucket key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so each dataset is registered as an external table just long enough
to write it or resolve a read. Dropping the table leaves the data files intact.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayflow.files import qualify_path
from stayflow.operators.joins import quoted


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.stayflow_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    rows: DataFrame, path: str, key: Sequence[str], n_buckets: int, **options: str
) -> None:
    """Write a new bucketed dataset. No shuffle is needed if the input partitioning already matches the bucketing."""
    spark = rows.sparkSession
    writer = (
        rows.repartition(n_buckets, *map(quoted, key))
        .write.bucketBy(n_buckets, *key)
        .sortBy(*key)
    )
    with _temporary_table(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(spark, path), **options
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: Sequence[str],
    n_buckets: int,
) -> DataFrame:
    """Read a dataset written by ``write_buckets`` with the same ``key`` and ``n_buckets``."""
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    storage_clause = f"CLUSTERED BY ({', '.join(map(quoted, key))}) INTO {n_buckets} BUCKETS LOCATION '{location}'"
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {storage_clause}"
        )
        rows = spark.table(table_name)
    # Spark 4.1 plans a union of bare bucketed scans as partitioned but executes it as unpartitioned, which splits
    # groups. A projection on the scan prevents that, and the metadata keeps the optimizer from removing it.
    for column in key:
        rows = rows.withMetadata(column, {"bucketed": True})
    return rows
