"""Batch processing of lookup requests. Each distinct query is computed once and reused across requests."""

from collections.abc import Callable
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, struct, to_json, when

from stayflow.graph import lookups
from stayflow.graph.lookups import HOST_COLUMNS, cast_ids_to_string
from stayflow.graph.model import Graph
from stayflow.operators.joins import lookup, tiled_join
from stayflow.operators.overlap import Overlaps
from stayflow.operators.ranking import (
    DEFAULT_TOP_N,
    WINDOW_GROUP_LIMIT,
    top_k,
    top_k_per_group,
)
from stayflow.operators.search import substring_matches
from stayflow.recommend.co_booking import (
    add_listing_details,
    build_guest_overlaps,
    top_co_booked,
)
from stayflow.recommend.publishing import KEEP_JSON_NULLS
from stayflow.scratch import materialize
from stayflow.session import run_in_parallel

# Routes that accept ``top_n``, and routes that report an empty result as ``not_found``.
_SIZED_ROUTES = ("recommend", "city", "hosts")
_SEARCHING_ROUTES = ("recommend", "listing", "city")


def _get_route_requests(
    requests: DataFrame, route: str, *select_exprs: str
) -> DataFrame:
    """Return the deduplicated requests for a route, filling null ``top_n`` values with the default."""
    route_requests = requests.where(col("route") == route).fillna(
        {"top_n": DEFAULT_TOP_N}
    )
    return route_requests.selectExpr("request_id", *select_exprs).distinct()


def _answer_ranked_requests(
    requests: DataFrame, key_col: str, rank_fn: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Join each request to the ranking for its ``key_col`` value, limited to the request's ``top_n``.

    ``rank_fn`` receives the distinct keys with the maximum ``top_n`` per key, and the maximum across those keys.
    Requests with a very large ``top_n`` are processed separately with a tiled join, so they neither increase the cost
    of other requests nor send an entire ranking through a single task.
    """
    requests = requests.where(f"{key_col} IS NOT NULL AND top_n > 0")
    requests = requests.withColumn("outsized", col("top_n") > WINDOW_GROUP_LIMIT)
    queries = materialize(
        requests.groupBy(key_col, "outsized").agg(F.max("top_n").alias("top_n"))
    )
    max_regular_top_n, max_top_n = queries.selectExpr(
        "max(if(outsized, 0, top_n))", "max(top_n)"
    ).first()

    def compute_rankings(condition: str, top_n: int) -> DataFrame:
        return materialize(rank_fn(queries.where(condition).drop("outsized"), top_n))

    regular_rankings = compute_rankings("NOT outsized", max_regular_top_n or 0)
    results = lookup(
        requests.where("NOT outsized"),
        regular_rankings,
        [key_col],
        "inner",
        spread_by=["request_id"],
    )
    if max_top_n != max_regular_top_n:
        results = results.unionByName(
            tiled_join(
                requests.where("outsized"),
                compute_rankings("outsized", max_top_n),
                [key_col],
            )
        )
    return cast_ids_to_string(
        results.where("rank <= top_n").drop(key_col, "top_n", "outsized")
    )


def top_listings_for_cities(
    graph: Graph, terms: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """For each ``city_term`` in ``terms``, return the most booked listings in cities whose name contains it."""
    searchable = lookups.get_searchable_listings(graph)
    order_by = [desc("total_bookings"), "listing_id"]
    # Prune first: a listing can be in a search's top N only if it is in its own city's top N.
    top_by_city = materialize(
        top_k_per_group(
            searchable.where(isnotnull("city")), ["city"], order_by, top_n
        ).drop("rank")
    )
    matches = substring_matches(top_by_city.select("city"), terms.select("city_term"))
    ranked = top_k_per_group(
        lookup(matches, top_by_city, ["city"], "inner"), ["city_term"], order_by, top_n
    )
    return cast_ids_to_string(ranked.select("city_term", "rank", *searchable.columns))


class RequestHandler:
    """Serves requests (``request_id``, ``route``, ``listing_id``, ``city_term``, ``top_n``) from a static graph.

    Request-independent data is computed lazily and cached, so a handler can be reused across batches.
    Requests are deduplicated, and invalid requests produce no results and do not affect other requests.
    """

    def __init__(self, graph: Graph) -> None:
        self._graph = graph

    def prepare(self) -> None:
        """Warm the caches for all routes instead of populating them on first use."""
        cached_attrs = ("_overlaps", "_details", "_host_totals", "_stats")
        run_in_parallel(
            self._graph.booked.sparkSession,
            *(partial(getattr, self, attr) for attr in cached_attrs),
        )

    def recommendations(self, requests: DataFrame) -> DataFrame:
        """Return the ranked recommendations for each ``recommend`` request."""
        route_requests = _get_route_requests(
            requests, "recommend", "listing_id AS target_listing_id", "top_n"
        )

        def rank_listings(targets: DataFrame, top_n: int) -> DataFrame:
            ranked = top_co_booked(self._overlaps, top_n, targets.drop("top_n"))
            return add_listing_details(
                ranked.join(targets, "target_listing_id").where("rank <= top_n"),
                self._graph.listings,
            )

        return _answer_ranked_requests(
            route_requests, "target_listing_id", rank_listings
        )

    def listing_details(self, requests: DataFrame) -> DataFrame:
        """Return one row per ``listing`` request, with the listing's details and a ``found`` flag."""
        details = self._details.withColumn("found", lit(True))
        results = lookup(
            _get_route_requests(requests, "listing", "listing_id"),
            details,
            ["listing_id"],
        ).fillna({"found": False})
        return cast_ids_to_string(
            results.select(
                "request_id", "listing_id", "found", *self._details.columns[1:]
            )
        )

    def city_searches(self, requests: DataFrame) -> DataFrame:
        """Return the ranked listings for each ``city`` request."""
        route_requests = _get_route_requests(requests, "city", "city_term", "top_n")
        return _answer_ranked_requests(
            route_requests, "city_term", partial(top_listings_for_cities, self._graph)
        )

    def host_rankings(self, requests: DataFrame) -> DataFrame:
        """Return the ranked hosts for each ``hosts`` request."""

        def rank_hosts(routes: DataFrame, top_n: int) -> DataFrame:
            return top_k(
                self._host_totals, "total_bookings", top_n, HOST_COLUMNS
            ).withColumn("route", lit("hosts"))

        return _answer_ranked_requests(
            _get_route_requests(requests, "hosts", "route", "top_n"),
            "route",
            rank_hosts,
        )

    def statistics(self, requests: DataFrame) -> DataFrame:
        """Return the graph size statistics for each ``stats`` request."""
        counts = {name: lit(count).cast("long") for name, count in self._stats.items()}
        return _get_route_requests(requests, "stats").withColumns(counts)

    def responses(self, requests: DataFrame) -> DataFrame:
        """Return the full response to every request: one row per result, with ``rank`` and a JSON ``result``.

        A request with no results gets one row with both columns null. ``outcome`` is ``invalid`` for an unknown route
        or a negative ``top_n``, ``not_found`` for a search with no matches, and ``ok`` otherwise.
        """
        handlers = {
            "recommend": self.recommendations,
            "listing": lambda df: self.listing_details(df).where("found").drop("found"),
            "city": self.city_searches,
            "hosts": self.host_rankings,
            "stats": self.statistics,
        }

        def serialize_results(route: str, df: DataFrame) -> DataFrame:
            payload = struct(
                *(name for name in df.columns if name not in ("request_id", "rank"))
            )
            return df.select(
                "request_id",
                lit(route).alias("route"),
                lit("ok").alias("outcome"),
                (col("rank") if "rank" in df.columns else lit(1)).alias("rank"),
                to_json(payload, KEEP_JSON_NULLS).alias("result"),
            )

        route_results = run_in_parallel(
            requests.sparkSession,
            *(partial(handler, requests) for handler in handlers.values()),
        )
        results = materialize(
            reduce(
                DataFrame.unionByName, map(serialize_results, handlers, route_results)
            )
        )
        route = col("route")
        outcome = (
            when(
                ~route.isin(*handlers)
                | (route.isin(*_SIZED_ROUTES) & (col("top_n") < 0)),
                "invalid",
            )
            .when(route.isin(*_SEARCHING_ROUTES), "not_found")
            .otherwise("ok")
        )
        # Join only rank 1 rows to avoid shuffling all rows of a large response to a single task.
        unmatched_requests = requests.join(
            results.where("rank = 1"), "request_id", "left_anti"
        )
        empty_responses = unmatched_requests.select(
            "request_id", "route", outcome.alias("outcome")
        ).distinct()
        return results.unionByName(empty_responses, allowMissingColumns=True)

    @cached_property
    def _overlaps(self) -> Overlaps:
        return build_guest_overlaps(self._graph.booked)

    @cached_property
    def _details(self) -> DataFrame:
        return materialize(lookups.join_listings_with_hosts(self._graph))

    @cached_property
    def _host_totals(self) -> DataFrame:
        return materialize(lookups.aggregate_host_bookings(self._graph))

    @cached_property
    def _stats(self) -> dict[str, int]:
        return lookups.graph_stats(self._graph).first().asDict()


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return one row per request in ``responses``, with its outcome and result count."""
    return responses.groupBy("request_id", "route", "outcome").agg(
        F.count("rank").alias("n_results")
    )
