"""The property graph ``(Guest)-[BOOKED]->(Listing)-[HOSTED_BY]->(Host)``, stored as five tables."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from stayflow.functions.common import to_graph_string
from stayflow.operators.incremental import hash_rows
from stayflow.operators.stacking import union_tables, summarize_each
from stayflow.plans.gold import inventory_from_wide_table
from stayflow.scratch import materialize
from stayflow.session import run_in_parallel
from stayflow.sources.tables import Table


class Element(NamedTuple):
    """A vertex or edge type: its label, table name, key columns, and mapping of properties to wide-table columns."""

    label: str
    table: str
    key: tuple[str, ...]
    properties: dict[str, str]

    def project(self, wide_df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the key, the available properties and ``extra_cols``, dropping rows with a null in any key column."""
        properties = [
            f"{column} AS {name}"
            for name, column in self.properties.items()
            if column in wide_df.columns
        ]
        has_key = " AND ".join(f"{name} IS NOT NULL" for name in self.key)
        return wide_df.selectExpr(*self.key, *properties, *extra_cols).where(has_key)


GUEST = Element("Guest", "guest_vertices", ("guest_id",), {})
LISTING = Element(
    "Listing",
    "listing_vertices",
    ("listing_id",),
    {
        "property_type": "property_type",
        "room_type": "room_type",
        "city": "city",
        "country": "country",
        "price_per_night": "price_per_night",
        "price_tag": "price_per_night_tag",
        "capacity": "capacity_category",
    },
)
HOST = Element(
    "Host",
    "host_vertices",
    ("host_id",),
    {
        "name": "host_name",
        "is_superhost": "is_superhost",
        "tier": "host_tier",
        "years_as_host": "years_as_host",
    },
)
BOOKED = Element(
    "BOOKED",
    "booked_edges",
    ("guest_id", "listing_id", "booking_id"),
    {
        "booking_date": "booking_date",
        "status": "booking_status",
        "duration": "booking_duration_category",
        "total_amount": "total_amount",
    },
)
HOSTED_BY = Element("HOSTED_BY", "hosted_by_edges", ("listing_id", "host_id"), {})

VERTICES = (GUEST, LISTING, HOST)
EDGES = (BOOKED, HOSTED_BY)
ELEMENTS = (*VERTICES, *EDGES)

# Every edge has a listing as one endpoint. Maps each edge label to the vertex type of the other endpoint.
OTHER_VERTEX_BY_EDGE = {BOOKED.label: GUEST, HOSTED_BY.label: HOST}


class DuplicateVertexError(ValueError):
    """Raised when a vertex ID is not unique within its label."""


def graph_extract(wide_df: DataFrame) -> DataFrame:
    """Select the wide-table columns needed to build the graph."""
    graph_cols = {
        name
        for element in ELEMENTS
        for name in (*element.key, *element.properties.values())
    }
    return wide_df.selectExpr(*(name for name in wide_df.columns if name in graph_cols))


class Graph(NamedTuple):
    """The vertex and edge DataFrames, in ``ELEMENTS`` order.

    IDs keep their native types to allow predicate pushdown; query results cast them to strings.

    The graph contains only booked listings and their hosts. Bookings are included regardless of status, and repeat
    stays are parallel edges. A booked listing without a valid record has null properties and no host. Listings also
    store a precomputed ``total_bookings``, so rankings do not need to scan the edges.
    """

    guests: DataFrame
    listings: DataFrame
    hosts: DataFrame
    booked: DataFrame
    hosted_by: DataFrame

    @classmethod
    def from_wide_table(cls, wide_df: DataFrame) -> "Graph":
        """Build the graph from the bookings in a wide table."""
        projected = graph_extract(wide_df)
        return cls.from_edges(
            BOOKED.project(projected), materialize(inventory_from_wide_table(projected))
        )

    @classmethod
    def from_edges(cls, booked: DataFrame, inventory: DataFrame) -> "Graph":
        """Build the graph from ``booked`` edges and the ``build_booked_inventory`` output for the same bookings."""
        return cls(
            guests=GUEST.project(booked).distinct(),
            listings=LISTING.project(inventory, "total_bookings"),
            hosts=HOST.project(inventory).distinct(),
            booked=booked,
            hosted_by=HOSTED_BY.project(inventory),
        )

    def vertices(self) -> DataFrame:
        """Union all vertex tables, keyed by ``label`` and ``vertex_id``. Properties of other labels are null."""
        vertices_by_label = {
            element.label: df.select(
                to_graph_string(*element.key).alias("vertex_id"), *element.properties
            )
            for element, df in zip(VERTICES, self)
        }
        return union_tables(vertices_by_label, "label")

    def edges(self) -> DataFrame:
        """Union all edge tables, with ``edge_type``, ``source_id`` and ``target_id`` columns."""

        def project(element: Element, df: DataFrame) -> DataFrame:
            source, target, *extra_keys = element.key
            endpoints = to_graph_string(source).alias("source_id"), to_graph_string(
                target
            ).alias("target_id")
            return df.select(*endpoints, *extra_keys, *element.properties)

        edges = {
            element.label: project(element, df)
            for element, df in zip(ELEMENTS, self)
            if element not in VERTICES
        }
        return union_tables(edges, "edge_type").withColumn(
            "booking_date", to_graph_string("booking_date")
        )


def _summarize_key_counts(
    counts_by_label: dict[str, DataFrame], label_col: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate per-key row counts (``copies``) into row, distinct key and duplicate counts for each label."""
    n_rows = coalesce(F.sum("copies"), lit(0))
    n_keys = count_if(col("copies") > 0)
    counts = (
        n_rows.alias("n_rows"),
        n_keys.alias("n_keys"),
        (n_rows - n_keys).alias("n_duplicates"),
    )
    return summarize_each(
        counts_by_label, label_col, "keys_seen", *counts, *extra_aggs
    ).drop("keys_seen")


def check_unique_keys(graph: Graph) -> DataFrame:
    """Return ``n_rows``, ``n_keys`` and ``n_duplicates`` for each vertex label."""
    counts_by_label = {
        vertex.label: df.groupBy(*vertex.key).agg(count("*").alias("copies"))
        for vertex, df in zip(VERTICES, graph)
    }
    return _summarize_key_counts(counts_by_label, "label")


def compare_graphs(old: Graph, new: Graph) -> DataFrame:
    """Count the rows, keys and duplicates in ``new``, and the keys added and removed, per vertex and edge type."""

    def count_by_key(
        element: Element, old_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        old_keys = old_df.select(*element.key)
        new_keys = new_df.select(*element.key)
        if element == BOOKED:
            old_keys = hash_rows(old_keys)
            new_keys = hash_rows(new_keys)
        keys = union_tables({"old": old_keys, "new": new_keys}, "graph").groupBy(
            *old_keys.columns
        )
        return keys.agg(
            expr("count_if(graph = 'new') AS copies"),
            expr("count_if(graph = 'old') AS old_copies"),
        )

    change_counts = expr("count_if(old_copies = 0) AS n_added"), expr(
        "count_if(copies = 0) AS n_removed"
    )
    return _summarize_key_counts(
        {e.label: count_by_key(e, *dfs) for e, *dfs in zip(ELEMENTS, old, new)},
        "element",
        *change_counts,
    )


class GraphStore:
    """Versioned storage for a graph or a subset of its ``elements``.

    All tables are written under the same version, and readers see the latest complete version. Vertices are globally
    sorted by ID and edges by listing, so lookups can use Parquet statistics for data skipping.
    """

    def __init__(
        self, spark: SparkSession, folder: str, elements: Sequence[Element] = ELEMENTS
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.tables = {
            element.table: Table(spark, f"{folder}/{element.table}")
            for element in elements
        }
        self._by_other_end = {
            edge.table: Table(spark, f"{folder}/{edge.table}_by_other_end")
            for edge in EDGES
        }

    def replace(self, graph: Graph) -> Graph:
        """Write ``graph`` as a new version and return the stored graph. Raises on duplicate vertex IDs."""
        if any(vertex.table in self.tables for vertex in VERTICES):
            graph = Graph(
                *run_in_parallel(
                    self.spark, *(partial(materialize, df) for df in graph[:3])
                ),
                *graph[3:],
            )
            violation = check_unique_keys(graph).where("n_duplicates > 0").first()
            if violation:
                raise DuplicateVertexError(
                    f"{violation.n_duplicates} {violation.label} vertices repeat an id"
                )
        version = max(table.next_version() for table in self.tables.values())

        def write_table(element: Element, df: DataFrame) -> DataFrame | None:
            table = self.tables.get(element.table)
            return table and table.replace(
                _sort_by_vertex(df, element, LISTING if element in EDGES else element),
                version,
            )

        return Graph(
            *run_in_parallel(
                self.spark,
                *(partial(write_table, *args) for args in zip(ELEMENTS, graph)),
            )
        )

    def index_other_ends(self) -> None:
        """Write secondary indexes: copies of the current edges sorted by guest or host, to speed up their lookups."""
        version = self.version()

        def write_index(edge: Element) -> None:
            df = _sort_by_vertex(
                self.tables[edge.table].read(version + 1),
                edge,
                OTHER_VERTEX_BY_EDGE[edge.label],
            )
            self._by_other_end[edge.table].replace(df, version)

        run_in_parallel(self.spark, *(partial(write_index, edge) for edge in EDGES))

    def version(self) -> int:
        """Return the latest version committed to all tables, or -1 if there is none."""
        versions = [
            {write.version for write in table.writes()}
            for table in self.tables.values()
        ]
        return max(set.intersection(*versions), default=-1)

    def read(self, by_other_end: bool = False) -> Graph:
        """Read the latest complete version. With ``by_other_end``, use the ``index_other_ends`` edges if up to date."""
        version = self.version()
        if version < 0:
            raise FileNotFoundError(f"No graph has been written to {self.folder}")
        indexes = self._by_other_end.items() if by_other_end else ()
        tables = self.tables | {
            name: index
            for name, index in indexes
            if index.next_version() == version + 1
        }
        return Graph(
            *(
                tables[e.table].read(version + 1) if e.table in tables else None
                for e in ELEMENTS
            )
        )

    def superseded_paths(self) -> list[str]:
        """Return the paths of versions older than the latest complete one, for a retention job to expire."""
        current_version = self.version()
        tables = [*self.tables.values(), *self._by_other_end.values()]
        return [
            write.path
            for table in tables
            for write in table.writes()
            if write.version < current_version
        ]


def _sort_by_vertex(df: DataFrame, element: Element, vertex: Element) -> DataFrame:
    """Sort by vertex ID, then by the remaining key columns so a high-degree vertex's edges can span partitions."""
    return df.orderBy(
        *vertex.key, *(name for name in element.key if name not in vertex.key)
    )
