"""Item-based collaborative filtering of guest preferences.

For each listing, the model stores the probability that its guests also book each of its nearest neighbours, and its
popularity as a fraction of all guests. Only the neighbours of a guest's booked listings are scored, so scoring stays
linear, whereas a latent factor model would need a cross join of guests and listings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, desc, lit

from stayflow.functions.common import safe_divide
from stayflow.operators.joins import lookup
from stayflow.operators.overlap import Overlaps
from stayflow.operators.ranking import DEFAULT_TOP_N, number_rows, top_k_per_group
from stayflow.recommend.co_booking import top_co_booked, exclude_booked
from stayflow.scratch import materialize
from stayflow.sources.tables import Table

N_NEIGHBOURS = 10

# Pseudo-count added to each denominator so that a single co-booking of a rarely booked listing is not overweighted.
_SHRINKAGE = 3

_SLOTS_PER_ROW = 1024


class CollaborativeFilteringModel:
    """A recommender stored as neighbour and popularity tables under one path.

    ``links`` must be materialized, distinct ``(guest_id, listing_id)`` rows.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._neighbours = Table(spark, f"{path}/neighbours")
        self._popularity = Table(spark, f"{path}/popularity")

    def fit(self, links: DataFrame, n_neighbours: int = N_NEIGHBOURS) -> None:
        """Compute and save each listing's popularity and nearest neighbours. ``n_neighbours`` sets the model size."""
        guest_counts = materialize(
            links.groupBy("listing_id").agg(count("*").alias("guests"))
        )
        popularity = safe_divide(
            "guests", links.agg(count_distinct("guest_id")).scalar()
        )
        ranked = number_rows(guest_counts, [desc("guests"), "listing_id"], "place")
        self._popularity.replace(
            ranked.select("place", "listing_id", popularity.alias("score"))
        )

        neighbours = top_co_booked(Overlaps(links), n_neighbours)
        joined = neighbours.join(
            guest_counts.withColumnRenamed("listing_id", "target_listing_id"),
            "target_listing_id",
        )
        weight = safe_divide("shared_guests", col("guests") + _SHRINKAGE)
        self._neighbours.replace(
            joined.select("target_listing_id", "listing_id", weight.alias("weight"))
        )

    def recommend(self, links: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
        """Return the ``top_n`` unbooked listings for each guest in ``links``.

        A neighbour's score is 1 plus the sum of its weights. Short lists are padded with the most popular listings,
        which are scored by their fraction of all guests and therefore rank last.
        """
        booked = links.withColumnRenamed("listing_id", "target_listing_id")
        candidates = lookup(
            booked, self._neighbours.read(), ["target_listing_id"], "inner"
        )
        scored = candidates.groupBy("guest_id", "listing_id").agg(
            (1 + F.sum("weight")).alias("score")
        )
        personalized = materialize(
            self._best(exclude_booked(scored, links), top_n).drop("rank")
        )
        excluded = links.withColumn("is_listed", lit(False)).union(
            personalized.selectExpr("guest_id", "listing_id", "true")
        )
        return self._best(
            personalized.unionByName(
                exclude_booked(self._fillers(excluded, top_n), excluded)
            ),
            top_n,
        )

    def _fillers(self, excluded: DataFrame, top_n: int) -> DataFrame:
        """Return enough popular fallback listings to pad each short list to ``top_n`` after removing ``excluded``."""
        counts_per_guest = excluded.groupBy("guest_id").agg(
            count_if("is_listed").alias("listed"),
            (count_if(~col("is_listed")) + top_n).alias("depth"),
        )
        fallback_ranks = (
            counts_per_guest.where(col("listed") < top_n)
            .selectExpr(
                "guest_id",
                "depth",
                f"explode(sequence(1, depth, {_SLOTS_PER_ROW})) AS start",
            )
            .repartition("guest_id", "start")
            .selectExpr(
                "guest_id",
                f"explode(sequence(start, least(depth, start + {_SLOTS_PER_ROW - 1}))) AS place",
            )
        )
        return lookup(fallback_ranks, self._popularity.read(), ["place"], "inner").drop(
            "place"
        )

    @staticmethod
    def _best(scored: DataFrame, top_n: int) -> DataFrame:
        # Floating-point sums are order-dependent; round them to keep tie-breaking deterministic.
        rounded = scored.withColumn("score", F.round("score", 10))
        ranked = top_k_per_group(
            rounded, ["guest_id"], [desc("score"), "listing_id"], top_n
        )
        return ranked.select("guest_id", "rank", "listing_id", "score")
