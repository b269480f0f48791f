"""Shared components for streaming jobs: sources, job lifecycle, version changes and incremental aggregation."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stayflow.operators.joins import join_null_safe
from stayflow.scratch import short_lived_scratch
from stayflow.session import configure
from stayflow.sources.tables import KeyedTable, Table

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in ``folder`` or its subdirectories."""
    reader = (
        configure(spark).readStream.schema(schema).option("recursiveFileLookup", "true")
    )
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    ).parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables under one directory.

    Tables are written with the batch id as their version. A batch that Spark replays after a failure reads the
    snapshots from before that batch and skips committed writes, so every batch takes effect exactly once.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, output: Table) -> None:
        self.spark = configure(spark)
        self.folder = folder
        self.output = output

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to ``store``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. ``output`` must be written last."""

    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""
        return self.output.read()

    def tables(self) -> list[Table]:
        """Return the tables that the job writes."""
        return [self.output]

    def superseded_paths(self) -> list[str]:
        """Return the directories of all ``tables()`` that a retention job can expire, even while the job runs."""
        return [path for table in self.tables() for path in table.superseded_paths()]

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. It stops once caught up unless ``trigger_interval`` (e.g. ``"1 minute"``) is set."""
        # Without a watermark, state is never evicted, so keep it on disk in RocksDB rather than on the heap.
        if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
            for name, value in _ROCKSDB_SETTINGS.items():
                self.spark.conf.set(name, value)
        for table in self.tables():
            table.track_writes()
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._apply)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream).awaitTermination()

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        next_batch_id = self.output.next_version()
        if batch_id not in (next_batch_id - 1, next_batch_id):
            raise RuntimeError(
                f"The checkpoint under {self.folder} is at batch {batch_id}, the tables at {next_batch_id}"
            )
        if batch_id < next_batch_id:
            # The tables already contain this batch, but Spark's state store advances only if the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(self.spark):
            self.store(batch, batch_id)


def compute_version_changes(
    table: KeyedTable, latest_df: DataFrame, batch_id: int
) -> DataFrame:
    """Compute the changelog from applying ``latest_df``, a batch's latest valid version per key, to ``table``.

    A newer version has ``weight`` 1, and the stored version it supersedes is retracted with ``weight`` -1. Stale and
    duplicate versions produce no rows.
    """
    if not table.exists(before=batch_id):
        return latest_df.withColumn("weight", lit(1))
    existing_df = table.read_for(latest_df, batch_id)
    version = struct(
        "created_at",
        *(name for name in latest_df.columns if name not in (*table.key, "created_at")),
    )
    return (
        latest_df.select(*table.key, version.alias("new"))
        .join(existing_df.select(*table.key, version.alias("old")), table.key, "left")
        .where("old IS NULL OR new > old")
        .selectExpr(
            *table.key,
            "inline(array((new AS version, 1 AS weight), (old AS version, -1 AS weight)))",
        )
        .where("version IS NOT NULL")
        .select(*table.key, "version.*", "weight")
        .select(*latest_df.columns, "weight")
    )


def current_versions(changes: DataFrame) -> DataFrame:
    """Return the rows to upsert from the output of ``compute_version_changes``."""
    return changes.where("weight = 1").drop("weight")


def add_to_totals(
    table: KeyedTable,
    deltas: DataFrame,
    count_col: str,
    batch_id: int,
    null_keys: bool = True,
) -> None:
    """Add ``deltas`` to the running totals for their keys, deleting any key whose ``count_col`` drops to 0.

    Pass ``null_keys=False`` if keys are never null, so a bucketed table can be joined without being shuffled.
    """
    if null_keys and table.exists(before=batch_id):
        affected_keys = deltas.select(*table.key)
        existing_df = table.read(
            batch_id,
            keep=lambda df: join_null_safe(df, affected_keys, table.key, "left_semi"),
        )
        deltas = deltas.unionByName(existing_df)
    measures = [name for name in deltas.columns if name not in table.key]
    totals = deltas.groupBy(*table.key).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    if not null_keys and table.exists(before=batch_id):
        prior_totals = table.read_for(totals, batch_id).select(
            *table.key, struct(*measures).alias("_held")
        )
        sum_exprs = (
            f"coalesce({name} + _held.{name}, {name}, _held.{name}) AS {name}"
            for name in measures
        )
        totals = totals.join(prior_totals, table.key, "left").selectExpr(
            *table.key, *sum_exprs
        )
    table.merge(totals, batch_id, delete_where=col(count_col) == 0)
