"""Offline evaluation of recommendations using a temporal holdout of bookings."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from stayflow.functions.common import safe_divide
from stayflow.operators.ranking import DEFAULT_TOP_N
from stayflow.recommend.co_booking import recommend_for_guests
from stayflow.scratch import materialize

Recommender = Callable[[DataFrame, int], DataFrame]


def holdout_metrics(
    booked: DataFrame,
    split_date: date,
    max_k: int = DEFAULT_TOP_N,
    recommender: Recommender = recommend_for_guests,
) -> DataFrame:
    """Compute hit rate, precision and recall at each k from 1 to ``max_k``.

    ``recommender`` receives only the guest links from before ``split_date``, and returns ``guest_id``, ``rank`` and
    ``listing_id``. A hit is a recommended listing that the guest first books on or after that date. Every guest with
    both training and holdout links is evaluated, including guests with no recommendations.
    """
    grouped_bookings = booked.where(isnotnull("booking_date")).groupBy(
        "guest_id", "listing_id"
    )
    links = materialize(
        grouped_bookings.agg((F.min("booking_date") >= split_date).alias("is_new"))
    )
    recommendations = recommender(
        links.where("NOT is_new").drop("is_new"), max_k
    ).select("guest_id", "listing_id", "rank")

    is_new = col("is_new")
    k_values = range(1, max_k + 1)
    guest_hits = (
        links.join(recommendations, ["guest_id", "listing_id"], "left")
        .groupBy("guest_id")
        .agg(
            count_if(is_new).alias("new"),
            count_if(~is_new).alias("past"),
            *(
                count_if(is_new & (col("rank") <= k)).alias(f"hits_{k}")
                for k in k_values
            ),
        )
        .where("new > 0 AND past > 0")
    )

    def metrics_at_k(k: int):
        hits, n_guests = col(f"hits_{k}"), count("*")
        return struct(
            lit(k).alias("k"),
            n_guests.alias("n_guests"),
            coalesce(F.sum(hits), lit(0)).alias("n_hits"),
            safe_divide(count_if(hits > 0), n_guests).alias("hit_rate"),
            safe_divide(F.sum(hits), k * n_guests).alias("mean_precision"),
            avg(safe_divide(hits, "new")).alias("mean_recall"),
        )

    return guest_hits.agg(array(*map(metrics_at_k, k_values)).alias("metrics")).select(
        inline("metrics")
    )
