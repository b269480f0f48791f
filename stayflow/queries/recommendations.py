"""Batch jobs that compute recommendations and booking patterns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayflow.operators.overlap import Overlaps
from stayflow.operators.ranking import DEFAULT_TOP_N
from stayflow.queries import inputs
from stayflow.recommend import co_booking, patterns, requests
from stayflow.recommend.evaluation import holdout_metrics
from stayflow.recommend.publishing import (
    RecommendationTable,
    index_documents,
    to_documents,
)
from stayflow.recommend.requests import RequestHandler
from stayflow.session import run_in_parallel
from stayflow.sources.staging import Staging
from stayflow.sources.tables import Table


def _serving_path(spark: SparkSession, output: str | None, name: str) -> str:
    return f"{inputs.output_folder(spark, output)}/serving/{name}"


def recommend_all(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write the top recommendations for each listing to a serving table for lookup by listing ID."""
    recommendations_df = co_booking.recommend_all(
        inputs.build_traversal_graph(spark, data_dir), top_n
    )
    return Table(spark, _serving_path(spark, output, "by_listing")).replace(
        recommendations_df.orderBy("target_listing_id", "rank")
    )


def recommend_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export recommendations as JSON Lines, with one document per listing."""
    documents_df = to_documents(
        co_booking.recommend_all(inputs.build_traversal_graph(spark, data_dir))
    )
    return index_documents(
        Table(spark, _serving_path(spark, output, "documents"), "text").replace(
            documents_df
        )
    )


def recommend_for_guests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write personalized recommendations for each guest to a serving table for lookup by guest ID."""
    recommendations_df = co_booking.recommend_for_guests(inputs.links(spark, data_dir))
    return Table(spark, _serving_path(spark, output, "by_guest")).replace(
        recommendations_df.orderBy("guest_id", "rank")
    )


def recommend_refresh_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the previous run's stored recommendations and return the changes by target listing and rank."""
    table = RecommendationTable(spark, _serving_path(spark, output, "ranked"))
    previous_links_df, current_links_df = inputs.load_previous_and_current_links(
        spark, data_dir, inputs.PREVIOUS_RUN_DATE
    )
    _, ranked_df = run_in_parallel(
        spark,
        lambda: table.replace(co_booking.top_co_booked(Overlaps(previous_links_df))),
        lambda: co_booking.top_co_booked(Overlaps(current_links_df)),
    )
    return table.refresh(ranked_df)


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recommendations, falling back to popular same-city listings for new or rarely booked listings."""
    return co_booking.recommend_with_fallback(
        inputs.stays(spark, data_dir), inputs.listings(spark, data_dir)
    )


def recommend_holdout_eval(
    spark: SparkSession, data_dir: str, split_date: date = inputs.SPLIT_DATE
) -> DataFrame:
    """Evaluate guest recommendations built from bookings before ``split_date`` against the held-out bookings."""
    return holdout_metrics(inputs.stays(spark, data_dir), split_date)


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's most similar listings by Jaccard similarity of their guest sets."""
    return co_booking.similar_listings(inputs.links(spark, data_dir))


def city_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared guest counts and lift for city pairs."""
    return patterns.city_affinity(inputs.wide_table(spark, data_dir, hosts=False))


def frequent_listing_sets(
    spark: SparkSession, data_dir: str, min_support: int = 5
) -> DataFrame:
    """Mine association rules from frequently co-booked pairs and triples of listings."""
    return patterns.mine_association_rules(inputs.links(spark, data_dir), min_support)


def approx_similar_guests(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.5
) -> DataFrame:
    """Find guest pairs whose booked listings have a Jaccard similarity of at least ``min_jaccard``."""
    return patterns.similar_guests(inputs.links(spark, data_dir), min_jaccard)


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for each logged recommendation request."""
    return RequestHandler(
        inputs.build_traversal_graph(spark, data_dir)
    ).recommendations(Staging(spark, data_dir).requests())


def listing_details_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result for each logged listing details request."""
    handler = RequestHandler(inputs.build_inventory_graph(spark, data_dir, hosts=True))
    return handler.listing_details(Staging(spark, data_dir).requests())


def city_search_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for each logged city search request."""
    handler = RequestHandler(inputs.build_inventory_graph(spark, data_dir))
    return handler.city_searches(Staging(spark, data_dir).requests())


def top_listings_for_cities(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most booked listings for each logged city search term, for warming a service's cache."""
    graph = inputs.build_inventory_graph(spark, data_dir)
    return requests.top_listings_for_cities(
        graph, Staging(spark, data_dir).requests(), top_n
    )
