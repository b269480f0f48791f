"""Streaming jobs that maintain silver, wide and history tables from record versions that may arrive out of order."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from stayflow.operators.history import build_version_history
from stayflow.operators.incremental import diff_snapshots
from stayflow.operators.joins import lookup
from stayflow.plans.gold import wide_table
from stayflow.plans.silver import BOOKINGS, ENTITIES, HOSTS, Entity
from stayflow.scratch import materialize
from stayflow.session import run_in_parallel
from stayflow.sources.tables import KeyedTable, Table
from stayflow.streaming.base import StreamJob, current_versions, compute_version_changes


class SilverStream(StreamJob):
    """Maintains one entity's silver table.

    Spark's state store holds the latest version received for each key, so a batch's cost depends only on the keys it
    updates, and the table is never read.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        entity: Entity = BOOKINGS,
        as_of: date | None = None,
    ) -> None:
        super().__init__(
            spark, folder, KeyedTable(spark, f"{folder}/silver", [entity.key])
        )
        self._entity = entity
        self._as_of = as_of

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._entity.silver(stream, self._as_of)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.output.merge(batch, batch_id)


def interleave(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named streams, with one struct column for each, so that they share a single checkpoint."""
    struct_dfs = [
        df.select(struct(*ENTITIES[name].fields).alias(name))
        for name, df in streams.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


class WideTableStream(StreamJob):
    """Maintains the wide table from the ``bookings``, ``listings`` and ``hosts`` streams, combined by ``interleave``.

    Each batch rewrites only the bookings that changed, or whose listing or host changed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, as_of: date | None = None
    ) -> None:
        super().__init__(
            spark,
            folder,
            KeyedTable(
                spark, f"{folder}/obt", ["booking_id"], bucket_by=["booking_id"]
            ),
        )
        self._as_of = as_of
        self.latest = {
            name: KeyedTable(
                spark, f"{folder}/latest_{name}", [entity.key], bucket_by=[entity.key]
            )
            for name, entity in ENTITIES.items()
        }

    def tables(self) -> list[Table]:
        return [*self.latest.values(), self.output]

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        upsert_tasks = [
            partial(self._advance, entity, batch, batch_id)
            for entity in ENTITIES.values()
        ]
        changes = dict(zip(ENTITIES, run_in_parallel(self.spark, *upsert_tasks)))
        versions = (
            self._affected_by(changes)
            if self.output.exists(before=batch_id)
            else changes
        )
        silver = {
            name: ENTITIES[name].enrich(df, self._as_of)
            for name, df in versions.items()
        }
        self.output.merge(wide_table(silver), batch_id)

    def _advance(self, entity: Entity, batch: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one entity's latest versions into its table and return the inserted or updated rows."""
        table = self.latest[entity.name]
        versions = entity.latest(batch.select(f"{entity.name}.*"))
        table.merge(
            current_versions(compute_version_changes(table, versions, batch_id)),
            batch_id,
        )
        return table.read(since=batch_id)

    def _affected_by(self, changes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return the bookings whose wide rows must be rebuilt, and only the listings and hosts needed to do so."""
        host_listings = self._matching("listings", changes["hosts"].select("host_id"))
        affected_ids = materialize(_listing_ids(changes["listings"], host_listings))
        unmatched_df = lookup(
            changes["bookings"],
            affected_ids,
            ["listing_id"],
            "left_anti",
            spread_by=["booking_id"],
        )
        listings = materialize(
            self._matching("listings", _listing_ids(affected_ids, changes["bookings"]))
        )
        return {
            "bookings": unmatched_df.unionByName(
                self._matching("bookings", affected_ids)
            ),
            "listings": listings,
            "hosts": self._matching("hosts", listings.select("host_id").distinct()),
        }

    def _matching(self, name: str, keys: DataFrame) -> DataFrame:
        primary_key = [ENTITIES[name].key]
        return self.latest[name].read(
            keep=lambda df: lookup(df, keys, keys.columns, "left_semi", primary_key)
        )


def _listing_ids(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.select("listing_id").union(right_df.select("listing_id")).distinct()


class HostHistoryStream(StreamJob):
    """Maintains the full SCD Type 2 history of hosts. A late version splits the validity interval that it falls in.

    The table stores raw versions, because ties between them are broken on the raw values.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            folder,
            KeyedTable(spark, f"{folder}/history", ["host_id", "created_at"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return HOSTS.valid(stream).select(*HOSTS.fields)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def build_history(df: DataFrame) -> DataFrame:
            return build_version_history(
                HOSTS.versions(df), "host_id", "created_at"
            ).select(*HOSTS.fields, "valid_to")

        batch = materialize(batch)
        if not self.output.exists(before=batch_id):
            self.output.merge(build_history(batch), batch_id)
            return
        host_ids = batch.select("host_id").distinct()
        filter_by_host = partial(
            lookup, table=host_ids, key=["host_id"], how="left_semi"
        )
        existing_df = materialize(self.output.read(batch_id, keep=filter_by_host))
        changes = diff_snapshots(
            existing_df,
            build_history(batch.unionByName(existing_df.drop("valid_to"))),
            self.output.key,
        )
        self.output.merge(changes.select(*self.output.key, "new.*"), batch_id)

    def result(self) -> DataFrame:
        versions = HOSTS.enrich(self.output.read(), None)
        attributes = [
            name
            for name in versions.columns
            if name not in ("years_as_host", "created_at", "valid_to")
        ]
        return versions.selectExpr(*attributes, "created_at AS valid_from", "valid_to")
