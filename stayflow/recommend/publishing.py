"""Publish recommendations for downstream services as JSON documents and a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    from_json,
    isnull,
    size,
    sort_array,
    struct,
    to_json,
)

from stayflow.graph.lookups import RECOMMENDATION_COLUMNS
from stayflow.operators.incremental import diff_snapshots
from stayflow.scratch import materialize
from stayflow.sources.tables import KeyedTable

KEEP_JSON_NULLS = {"ignoreNullFields": "false"}


def to_documents(recommendations: DataFrame) -> DataFrame:
    """Serialize ``recommend_all`` rows to one JSON line per target listing, in the ``value`` column."""
    entry = struct("listing_id", *RECOMMENDATION_COLUMNS, "shared_guests").alias(
        "entry"
    )
    ranked_lists = recommendations.groupBy("target_listing_id").agg(
        sort_array(collect_list(struct("rank", entry))).alias("ranked")
    )
    document = struct(
        col("target_listing_id").alias("listing_id"),
        size("ranked").alias("count"),
        col("ranked.entry").alias("recommendations"),
    )
    return ranked_lists.select(to_json(document, KEEP_JSON_NULLS).alias("value"))


def index_documents(documents: DataFrame) -> DataFrame:
    """Return each document with its target listing id, recommendation count and recommended ids."""
    schema = "listing_id string, count int, recommendations array<struct<listing_id: string>>"
    return documents.select(from_json("value", schema).alias("parsed"), "value").select(
        "parsed.listing_id",
        col("parsed.count").alias("n_recommendations"),
        array_join("parsed.recommendations.listing_id", ",").alias("recommended_ids"),
        col("value").alias("document"),
    )


class RecommendationTable(KeyedTable):
    """Table of ``top_co_booked`` rows, keyed by target listing and rank."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["target_listing_id", "rank"])

    def refresh(self, ranked: DataFrame) -> DataFrame:
        """Sync the table to ``ranked`` by merging only the changed rows, and return the changes."""
        changes = materialize(
            diff_snapshots(
                self.read() if self.exists() else ranked.limit(0), ranked, self.key
            )
        )
        self.merge(
            changes.select(*self.key, "new.*"), delete_where=isnull("listing_id")
        )
        change_cols = [
            f"{state}.{name} AS {state}_{name}"
            for state in ("old", "new")
            for name in ("listing_id", "shared_guests")
        ]
        return changes.selectExpr(*self.key, "change_type", *change_cols)
