"""Jobs that persist, query and analyse the graph. ``listing_id`` defaults to the most booked listing."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stayflow.graph import communities, lookups, model, structure, walks
from stayflow.graph.model import EDGES, VERTICES, Graph, GraphStore
from stayflow.operators.ranking import DEFAULT_TOP_N
from stayflow.plans.gold import inventory_from_wide_table
from stayflow.queries import inputs
from stayflow.recommend.co_booking import build_guest_links
from stayflow.scratch import materialize
from stayflow.session import run_in_parallel
from stayflow.sources.tables import Table


def _reload_graph(store: GraphStore, wide: DataFrame) -> Graph:
    return store.replace(Graph.from_wide_table(materialize(model.graph_extract(wide))))


def graph_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the wide-table columns used to load the graph."""
    return model.graph_extract(inputs.wide_table(spark, data_dir))


def check_unique_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rows, distinct ids and duplicates per label in the graph under ``output``, building it if missing."""
    store = inputs.warehouse(spark, output).graph
    if store.version() < 0:
        _reload_graph(store, inputs.wide_table(spark, data_dir))
    return model.check_unique_keys(store.read())


def graph_vertices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the wide table's guest, listing and host vertices, stored separately from the full graph."""
    store = GraphStore(
        spark, f"{inputs.output_folder(spark, output)}/vertices", VERTICES
    )
    return store.replace(
        inputs.build_traversal_graph(spark, data_dir, hosts=True)
    ).vertices()


def graph_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the wide table's booking and ownership edges, stored separately from the full graph."""
    store = GraphStore(spark, f"{inputs.output_folder(spark, output)}/edges", EDGES)
    return _reload_graph(store, inputs.wide_table(spark, data_dir, hosts=False)).edges()


def graph_lookup_by_id(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and index the graph for id lookups, then fetch the highest-degree guest, listing and host."""
    store = inputs.warehouse(spark, output).graph
    graph = _reload_graph(store, inputs.wide_table(spark, data_dir))
    labels = [vertex_type.label for vertex_type in VERTICES]
    store.index_other_ends()
    vertex_ids = run_in_parallel(
        spark, *(partial(lookups.busiest_vertex, graph, label) for label in labels)
    )
    return reduce(
        DataFrame.union,
        map(partial(lookups.vertex_with_edges, store), labels, vertex_ids),
    )


def graph_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the previous run's graph with the current one, and count the stored, added and removed keys."""
    store = inputs.warehouse(spark, output).graph
    previous_graph = _reload_graph(
        store, inputs.wide_table(spark, data_dir, loaded_by=inputs.PREVIOUS_RUN_DATE)
    )
    _reload_graph(store, inputs.wide_table(spark, data_dir))
    return model.compare_graphs(previous_graph, store.read())


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the guests, listings, hosts and bookings in the graph."""
    return lookups.graph_stats(inputs.build_traversal_graph(spark, data_dir))


def recommend_listing(
    spark: SparkSession,
    data_dir: str,
    listing_id: int | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Recommend listings co-booked by guests of the target listing."""
    graph = inputs.build_traversal_graph(spark, data_dir)
    return lookups.recommend(graph, inputs.target(graph.listings, listing_id), top_n)


def recommend_brief(
    spark: SparkSession,
    data_dir: str,
    listing_id: int | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Recommend listings co-booked by guests of the target listing, omitting the capacity column."""
    graph = inputs.build_traversal_graph(spark, data_dir)
    return lookups.recommend_brief(
        graph, inputs.target(graph.listings, listing_id), top_n
    )


def listing_details(
    spark: SparkSession, data_dir: str, listing_id: int | None = None
) -> DataFrame:
    """Return the details of the target listing and its host."""
    graph = inputs.build_inventory_graph(spark, data_dir, hosts=True)
    return lookups.listing_details(graph, inputs.target(graph.listings, listing_id))


def top_listings_in_city(
    spark: SparkSession, data_dir: str, city: str = "PORT", top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the most booked listings in cities whose name contains ``city``."""
    return lookups.top_listings_in_city(
        inputs.build_inventory_graph(spark, data_dir), city, top_n
    )


def top_hosts(
    spark: SparkSession,
    data_dir: str,
    top_n: int = DEFAULT_TOP_N,
    by_host_id: bool = False,
) -> DataFrame:
    """Return the top hosts by booking count."""
    return lookups.top_hosts(
        inputs.build_inventory_graph(spark, data_dir, hosts=True), top_n, by_host_id
    )


def top_hosts_by_id(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top host accounts by booking count, keeping accounts with identical profiles separate."""
    return lookups.get_top_host_accounts(
        inputs.build_inventory_graph(spark, data_dir, hosts=True), top_n
    )


def listing_details_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the details of every booked listing to a serving table for id lookups."""
    table = Table(
        spark, f"{inputs.output_folder(spark, output)}/serving/listing_details"
    )
    records = lookups.listing_details_all(
        inputs.build_inventory_graph(spark, data_dir, hosts=True)
    )
    return table.replace(records.orderBy("listing_id"))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the guest-listing graph. Recommendations never span components."""
    return structure.components(inputs.links(spark, data_dir))


def graph_hop_distances(
    spark: SparkSession, data_dir: str, listing_id: int | None = None
) -> DataFrame:
    """Compute the hop distance from the target listing to every vertex."""
    graph = inputs.build_traversal_graph(spark, data_dir)
    return structure.compute_hop_distances(
        graph, inputs.target(graph.listings, listing_id)
    )


def graph_dense_core(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Compute the k-core: the subgraph in which every guest and listing has degree at least ``k``."""
    return structure.compute_k_core(inputs.links(spark, data_dir), k)


def listing_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's PageRank in the guest-listing graph."""
    return walks.listing_pagerank(inputs.links(spark, data_dir))


def recommend_by_random_walk(
    spark: SparkSession, data_dir: str, listing_id: int | None = None
) -> DataFrame:
    """Score each listing's multi-hop proximity to the target listing using a random walk."""
    booking_edges = materialize(
        inputs.stays(spark, data_dir).select("guest_id", "listing_id")
    )
    return walks.find_related_by_random_walk(
        build_guest_links(booking_edges),
        inputs.target(inventory_from_wide_table(booking_edges), listing_id),
    )


def listing_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a community (submarket) to each listing that shares at least two guests with another."""
    return communities.listing_communities(inputs.links(spark, data_dir))
