"""Streaming counts of deduplicated booking events.

There is no watermark: late events are always counted under their event date.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    collect_set,
    concat,
    count,
    date_sub,
    desc,
    explode,
    flatten,
    isnotnull,
    lit,
    size,
    to_date,
    transform,
    trunc,
)

from stayflow.operators.ranking import DEFAULT_TOP_N, top_k_per_group
from stayflow.plans.silver import BOOKINGS
from stayflow.sources.tables import KeyedTable, Table
from stayflow.streaming.base import StreamJob, add_to_totals


def _valid_booking_events(stream: DataFrame) -> DataFrame:
    return BOOKINGS.valid(stream).where(isnotnull("created_at"))


class DailyActivity(StreamJob):
    """Counts distinct booking events by day and status. Every version of a booking is an event.

    Deduplication and aggregation state is kept in Spark's state store, so a batch's cost depends only on its size.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(
            spark,
            folder,
            KeyedTable(spark, f"{folder}/days", ["event_date", "booking_status"]),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = (
            _valid_booking_events(stream)
            .select("booking_id", "created_at", "booking_status")
            .dropDuplicates()
        )
        return events.groupBy(
            to_date("created_at").alias("event_date"), "booking_status"
        ).agg(
            count("*").alias("n_events"),
            F.min("created_at").alias("first_event_at"),
            F.max("created_at").alias("last_event_at"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.output.merge(batch, batch_id)


class TrendingListings(StreamJob):
    """Ranks listings by distinct active bookings in sliding windows of ``weeks`` weeks that start every Monday.

    One table tracks the windows in which each booking has been counted for a listing, and another holds the counts.
    Each batch scans both once and writes only the changed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weeks: int = 4,
        top_n: int = DEFAULT_TOP_N,
    ) -> None:
        super().__init__(spark, folder, Table(spark, f"{folder}/leaderboard"))
        self._weeks = weeks
        self._top_n = top_n
        booking_key = ["booking_id", "listing_id"]
        period_key = ["period_start", "listing_id"]
        self.counted = KeyedTable(
            spark, f"{folder}/counted", booking_key, bucket_by=booking_key
        )
        self.counts = KeyedTable(
            spark, f"{folder}/counts", period_key, bucket_by=period_key
        )

    def tables(self) -> list[Table]:
        return [self.counted, self.counts, self.output]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _valid_booking_events(stream).select(
            *self.counted.key, trunc("created_at", "week").alias("week")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        new_periods = self._count_once(batch, batch_id).select(
            explode("entered").alias("period_start"), "listing_id"
        )
        deltas = new_periods.withColumn("active_bookings", lit(1))
        add_to_totals(self.counts, deltas, "active_bookings", batch_id, null_keys=False)

        # Counts never decrease, so the new top N comes from the previous top N and the top N updated by this batch.
        order_by = [desc("active_bookings"), "listing_id"]
        candidates = top_k_per_group(
            self.counts.read(since=batch_id), ["period_start"], order_by, self._top_n
        )
        if self.output.exists(before=batch_id):
            candidates = candidates.unionByName(self.output.read(before=batch_id))
        counts = candidates.groupBy("period_start", "listing_id").agg(
            F.max("active_bookings").alias("active_bookings")
        )
        top_listings = top_k_per_group(counts, ["period_start"], order_by, self._top_n)
        self.output.replace(
            top_listings.select(
                "period_start", "rank", "listing_id", "active_bookings"
            ),
            batch_id,
        )

    def _count_once(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Upsert each booking's ``periods`` and return the changed rows, with newly added periods in ``entered``."""
        key = self.counted.key

        def get_period_starts(week_start: Column) -> Column:
            return array(
                *(date_sub(week_start, 7 * offset) for offset in range(self._weeks))
            )

        df = batch.groupBy(*key).agg(
            flatten(transform(collect_set("week"), get_period_starts)).alias("arrived")
        )
        prior_periods = array().cast("array<date>")
        if self.counted.exists(before=batch_id):
            df = df.join(
                self.counted.read_for(batch, batch_id).select(*key, "periods"),
                key,
                "left",
            )
            prior_periods = coalesce("periods", prior_periods)
        changes = df.select(
            *key,
            prior_periods.alias("periods"),
            array_except("arrived", prior_periods).alias("entered"),
        )
        changes = changes.where(size("entered") > 0).withColumn(
            "periods", concat("periods", "entered")
        )
        self.counted.merge(changes, batch_id)
        return self.counted.read(since=batch_id)
