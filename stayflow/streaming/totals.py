"""Streaming aggregates over the latest version of each booking. A new version retracts the old one's contribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, when

from stayflow.functions.bookings import CONFIRMED, has_status, total_amount
from stayflow.operators.joins import lookup, tiled_join
from stayflow.operators.ranking import latest_per_key
from stayflow.plans.silver import BOOKINGS, fill_missing_guest_ids
from stayflow.scratch import materialize
from stayflow.sources.tables import KeyedTable, Table
from stayflow.streaming.base import (
    StreamJob,
    add_to_totals,
    current_versions,
    compute_version_changes,
)


class ConfirmedRevenue(StreamJob):
    """Aggregates confirmed bookings and revenue by city and property type.

    The silver ``listings`` are read when the job is constructed. Each booking is stored with the group it was added to
    and is retracted from that same group, so the job can be resumed with newer listings.
    """

    def __init__(self, spark: SparkSession, folder: str, listings: DataFrame) -> None:
        super().__init__(
            spark,
            folder,
            KeyedTable(spark, f"{folder}/revenue", ["city", "property_type"]),
        )
        self.bookings = KeyedTable(
            spark, f"{folder}/bookings", ["booking_id"], bucket_by=["booking_id"]
        )
        self._groups = materialize(listings.select("listing_id", *self.output.key))

    def tables(self) -> list[Table]:
        return [self.bookings, self.output]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return BOOKINGS.valid(stream).select(*BOOKINGS.fields)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        enriched_df = lookup(
            BOOKINGS.latest(batch),
            self._groups,
            ["listing_id"],
            spread_by=["booking_id"],
        )
        versions = enriched_df.select(*BOOKINGS.fields, *self.output.key)
        changes = self.bookings.stage(
            compute_version_changes(self.bookings, versions, batch_id)
        )
        self.bookings.merge(current_versions(changes), batch_id)

        amount = total_amount("nights_booked", "booking_amount")
        weight = col("weight")
        deltas = (
            changes.where(has_status(CONFIRMED))
            .groupBy(*self.output.key)
            .agg(
                F.sum(weight).alias("total_bookings"),
                F.sum(when(amount.isNotNull(), weight)).alias("amounts"),
                F.sum(weight * amount).alias("revenue"),
            )
        )
        add_to_totals(self.output, deltas, "total_bookings", batch_id)

    def result(self) -> DataFrame:
        total_revenue = when(col("amounts") > 0, col("revenue")).alias("total_revenue")
        return self.output.read().select(
            *self.output.key, "total_bookings", total_revenue
        )


class CoBookingCounts(StreamJob):
    """Counts the distinct guests shared by each pair of listings.

    Each batch joins only the guest-listing edges that it adds or removes to the other edges of the same guests. Every
    resulting pair corresponds to a stored count that changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        pair_key = ["listing_a", "listing_b"]
        super().__init__(
            spark,
            folder,
            KeyedTable(spark, f"{folder}/pairs", pair_key, bucket_by=pair_key),
        )
        self.bookings = KeyedTable(
            spark, f"{folder}/bookings", ["booking_id"], bucket_by=["booking_id"]
        )

    def tables(self) -> list[Table]:
        return [self.bookings, self.output]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return BOOKINGS.valid(stream).select(
            "booking_id", "listing_id", "guest_id", "created_at"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        latest_df = latest_per_key(batch, ["booking_id"], ["created_at"])
        changes = self.bookings.stage(
            compute_version_changes(self.bookings, latest_df, batch_id)
        )
        self.bookings.merge(current_versions(changes), batch_id)

        edges = materialize(self._links_before_and_after(changes, batch_id))
        other_edges = edges.toDF("guest_id", "other", "other_before", "other_after")
        deltas = (
            tiled_join(edges.where("before != after"), other_edges, ["guest_id"])
            # If both edges changed, the self-join emits the pair twice; count it only once.
            .where("other_before = other_after OR listing_id < other")
            .groupBy(
                least("listing_id", "other").alias("listing_a"),
                greatest("listing_id", "other").alias("listing_b"),
            )
            .agg(
                F.sum(
                    expr("int(after AND other_after) - int(before AND other_before)")
                ).alias("shared_guests")
            )
        )
        add_to_totals(
            self.output,
            deltas.where("shared_guests != 0"),
            "shared_guests",
            batch_id,
            null_keys=False,
        )

    def _links_before_and_after(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return all edges of guests in ``changes``, and whether each exists ``before`` and ``after`` the batch."""
        edges = fill_missing_guest_ids(changes).selectExpr(
            "guest_id", "listing_id", "0 AS held", "weight"
        )
        if self.bookings.exists(before=batch_id):
            guest_ids = edges.select("guest_id").distinct()
            existing_df = self.bookings.read(
                batch_id,
                keep=lambda df: lookup(
                    fill_missing_guest_ids(df), guest_ids, ["guest_id"], "left_semi"
                ),
            )
            edges = edges.union(
                existing_df.selectExpr("guest_id", "listing_id", "1", "1")
            )
        return edges.groupBy("guest_id", "listing_id").agg(
            (F.sum("held") > 0).alias("before"), (F.sum("weight") > 0).alias("after")
        )
