"""The persisted warehouse tables and their refresh job."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnotnull, lit

from stayflow.files import path_exists
from stayflow.graph.model import BOOKED, Graph, GraphStore
from stayflow.operators.history import is_current_version
from stayflow.operators.incremental import diff_snapshots, filter_after_watermark
from stayflow.operators.joins import fits_broadcast, lookup
from stayflow.operators.ranking import latest_per_key
from stayflow.operators.stacking import summarize_each
from stayflow.plans import gold
from stayflow.plans.loading import FileLoader
from stayflow.plans.silver import BOOKINGS, ENTITIES
from stayflow.scratch import freeing_disk, materialize
from stayflow.session import configure, run_in_parallel
from stayflow.sources.bookmarks import Bookmark
from stayflow.sources.csv_files import scan_lines
from stayflow.sources.tables import KeyedTable, Table


class Warehouse:
    """All tables under one root, with a folder for each layer: staging, quarantine, bronze, silver, gold and graph.

    Every step derives its state from persisted tables only, so runs are restartable and idempotent: rerunning
    completes an interrupted run, and unchanged input is a no-op. The ``bookmarks`` folder is only an optimization;
    without it, the next snapshot compares all keys.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = root
        self.files = {name: FileLoader(spark, root, name) for name in ENTITIES}
        self.bronze = {name: Table(spark, f"{root}/bronze/{name}") for name in ENTITIES}
        self.silver = {
            name: KeyedTable(
                spark, f"{root}/silver/{name}", [entity.key], bucket_by=[entity.key]
            )
            for name, entity in ENTITIES.items()
        }
        self.wide = Table(spark, f"{root}/gold/obt")
        self.history = {
            dim: KeyedTable(
                spark,
                f"{root}/gold/{dim.name}",
                [dim.key, "scd_id"],
                bucket_by=[dim.key],
            )
            for dim in gold.DIMENSIONS
        }
        self.fact = Table(spark, f"{root}/gold/fact")
        self.graph = GraphStore(spark, f"{root}/graph")

    def refresh(
        self,
        sources: Mapping[str, DataFrame],
        run_date: date | None = None,
        with_graph: bool = True,
    ) -> None:
        """Refresh every layer from the ``bookings``, ``listings`` and ``hosts`` sources."""
        self.ingest(sources, run_date)
        self._derive_from_silver(with_graph)

    def refresh_from_folders(
        self, folders: Sequence[str], run_date: date | None = None
    ) -> None:
        """Load new files from the landing folders, then refresh. File names may repeat across folders."""
        self.refresh(self.load_folders(folders), run_date)

    def rebuild(
        self,
        sources: Mapping[str, DataFrame],
        run_date: date | None = None,
        with_graph: bool = True,
    ) -> None:
        """Rebuild bronze and silver from all source rows, including late arrivals, and refresh downstream layers.

        History tables retain every version and take one more snapshot. Later refreshes resume from the rebuilt tables.
        """

        def rebuild_source(name: str) -> None:
            self.silver[name].replace(
                ENTITIES[name].silver(
                    self.bronze[name].replace(sources[name]), run_date
                )
            )

        self._together(*(partial(rebuild_source, name) for name in sources))
        self._derive_from_silver(with_graph)

    def _derive_from_silver(self, with_graph: bool) -> None:
        def snapshot_inventory_and_replace_fact() -> None:
            self.snapshot_inventory(inventory=inventory)
            self.replace_fact()

        with freeing_disk(self.spark):
            wide = self.replace_wide_table()
            inventory = materialize(gold.inventory_from_wide_table(wide))
            steps = [self.snapshot_bookings, snapshot_inventory_and_replace_fact]
            if with_graph:
                steps.append(
                    partial(
                        self.graph.replace,
                        Graph.from_edges(BOOKED.project(wide), inventory),
                    )
                )
            self._together(*steps)

    def load_folders(self, folders: Sequence[str]) -> dict[str, DataFrame]:
        """Run ``load_files`` on ``bookings*.csv``, ``listings*.csv`` and ``hosts*.csv`` in the given folders."""
        for folder in folders:
            if not path_exists(self.spark, folder):
                raise FileNotFoundError(f"There is no delivery folder {folder}")

        def scan_source_lines(source: str) -> DataFrame:
            patterns = (f"{folder}/{source}*.csv" for folder in folders)
            return scan_lines(
                self.spark,
                *(pattern for pattern in patterns if path_exists(self.spark, pattern)),
            )

        source_lines = run_in_parallel(
            self.spark, *(partial(scan_source_lines, name) for name in ENTITIES)
        )
        return self.load_files(dict(zip(ENTITIES, source_lines)))

    def load_files(self, lines: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage the CSV lines of each named source, and return the staging tables as sources for ``refresh``."""
        self._together(
            *(partial(self.files[name].load, df) for name, df in lines.items())
        )
        return {name: self.files[name].as_source() for name in lines}

    def ingest(
        self, sources: Mapping[str, DataFrame], run_date: date | None = None
    ) -> None:
        """Append each named source to bronze, then upsert it into silver."""

        def ingest_source(name: str) -> None:
            self.append_bronze(name, sources[name])
            self.upsert_silver(name, run_date)

        self._together(*(partial(ingest_source, name) for name in sources))

    def append_bronze(self, name: str, source: DataFrame) -> None:
        """Append source rows newer than the bronze watermark, skipping late arrivals and null timestamps."""
        table = self.bronze[name]
        # Each batch is newer than all earlier ones, so the last batch determines the watermark.
        table.append(
            filter_after_watermark(
                source, table.last_written_rows() if table.exists() else None
            )
        )

    def upsert_silver(self, name: str, run_date: date | None = None) -> None:
        """Upsert bronze rows newer than the silver watermark. An invalid update leaves the existing row unchanged."""
        table = self.silver[name]
        new_rows = filter_after_watermark(
            self.bronze[name].read(),
            table.every_written_row() if table.exists() else None,
        )
        table.merge(ENTITIES[name].silver(new_rows, run_date))

    def backfill_silver(
        self, name: str, source: DataFrame, run_date: date | None = None
    ) -> DataFrame:
        """Backfill silver from all of ``source``, including late arrivals, and return the applied snapshot diff."""
        table = self.silver[name]
        rebuilt = ENTITIES[name].silver(source, run_date)
        changes = materialize(
            diff_snapshots(table.read(), rebuilt, table.key, null_keys=False).where(
                isnotnull("new")
            )
        )
        table.merge(changes.select(*table.key, "new.*"))
        return changes

    def read_silver(self, *names: str) -> dict[str, DataFrame]:
        """Read the named silver tables (all three by default), keyed by name."""
        return {name: self.silver[name].read() for name in names or self.silver}

    def replace_wide_table(self) -> DataFrame:
        """Rebuild the wide table from silver."""
        return self.wide.replace(gold.wide_table(self.read_silver()))

    def snapshot_bookings(self) -> None:
        """Update the booking history. It shares silver's version numbers, so only new silver versions are read."""
        silver = self.silver["bookings"]
        dimension = gold.DIM_BOOKINGS
        history = self.history[dimension]
        changed_rows = dimension.project(silver.read(since=history.next_version()))
        existing_rows = None
        if history.exists():
            versions = history.every_written_row().join(
                changed_rows.select(dimension.key), dimension.key, "left_semi"
            )
            existing_rows = latest_per_key(versions, [dimension.key], ["updated_at"])
        history.merge(
            dimension.changes(changed_rows, existing_rows),
            version=silver.next_version() - 1,
        )

    def snapshot_inventory(
        self, *dimensions: gold.Dimension, inventory: DataFrame | None = None
    ) -> None:
        """Update the history tables of booked listings and their hosts, or only those of ``dimensions``.

        If a history table is too large to broadcast, only keys affected by silver changes since its last snapshot are
        compared. Pass the full current ``inventory``, if already materialized, to avoid repeating its joins.
        """
        dimensions = dimensions or (gold.DIM_LISTINGS, gold.DIM_HOSTS)
        self._together(
            *(partial(self._snapshot, dimension, inventory) for dimension in dimensions)
        )

    def _snapshot(self, dimension: gold.Dimension, inventory: DataFrame | None) -> None:
        history = self.history[dimension]
        bookmark = Bookmark(self.spark, f"{self.root}/bookmarks/{dimension.name}")
        sources = (
            tuple(self.silver)
            if dimension == gold.DIM_HOSTS
            else ("bookings", "listings")
        )
        next_versions = {name: self.silver[name].next_version() for name in sources}
        existing_rows = history.read() if history.exists() else None
        if existing_rows is None or fits_broadcast(existing_rows):
            full_inventory = (
                gold.build_booked_inventory(self.read_silver(*sources))
                if inventory is None
                else inventory
            )
            snapshot_rows = dimension.project(full_inventory).distinct()
        else:
            affected_ids = self._touched_listings(
                dict.fromkeys(sources, 0) | bookmark.versions()
            )
            affected_inventory = (
                self._inventory_of(affected_ids, sources)
                if inventory is None
                else _make_key_filter(affected_ids)(inventory)
            )
            snapshot_rows = materialize(
                dimension.project(affected_inventory).distinct()
            )
            existing_rows = history.read(
                keep=_make_key_filter(snapshot_rows.select(dimension.key))
            )
        history.merge(dimension.changes(snapshot_rows, existing_rows))
        bookmark.move(next_versions)

    def _touched_listings(self, since: Mapping[str, int]) -> DataFrame:
        """Return the ids of listings whose own record, bookings or host changed since the given silver versions."""
        changes = {
            name: self.silver[name].read(since=version)
            for name, version in since.items()
        }
        if "hosts" in changes:
            changes["hosts"] = self.silver["listings"].read(
                keep=_make_key_filter(changes["hosts"].select("host_id"))
            )
        return materialize(
            reduce(
                DataFrame.union, (df.select("listing_id") for df in changes.values())
            ).distinct()
        )

    def _inventory_of(
        self, listing_ids: DataFrame, sources: Sequence[str]
    ) -> DataFrame:
        """Run ``gold.build_booked_inventory`` for ``listing_ids`` only, filtering the silver tables at scan time."""
        silver = {
            name: self.silver[name].read(keep=_make_key_filter(listing_ids))
            for name in ("bookings", "listings")
        }
        if "hosts" in sources:
            host_ids = materialize(silver["listings"].select("host_id").distinct())
            silver["hosts"] = self.silver["hosts"].read(keep=_make_key_filter(host_ids))
        return gold.build_booked_inventory(silver)

    def replace_fact(self) -> DataFrame:
        """Rebuild the fact table from the wide table and the listing and host history tables."""
        histories = (
            self.history[gold.DIM_LISTINGS].read(),
            self.history[gold.DIM_HOSTS].read(),
        )
        return self.fact.replace(gold.build_fact_table(self.wide.read(), *histories))

    def replace_graph(self) -> Graph:
        """Reload the graph from the wide table."""
        return self.graph.replace(Graph.from_wide_table(self.wide.read()))

    def tables(self) -> dict[str, Table]:
        """Return every bronze, silver, gold and graph table, keyed by name."""
        return {
            **{f"bronze_{name}": table for name, table in self.bronze.items()},
            **{f"silver_{name}": table for name, table in self.silver.items()},
            "obt": self.wide,
            **{dimension.name: table for dimension, table in self.history.items()},
            "fact": self.fact,
            **self.graph.tables,
        }

    def scan_model(self, name: str) -> DataFrame:
        """Read one of ``tables()`` by name. Graph tables are read as of the last completed reload."""
        return self.tables()[name].read(
            self.graph.version() + 1 if name in self.graph.tables else None
        )

    def contents(self) -> dict[str, DataFrame]:
        """Read every existing table as in ``scan_model``. Later writes do not affect the returned DataFrames."""
        end_versions = dict.fromkeys(self.graph.tables, self.graph.version() + 1)
        existing_tables = {
            name: table
            for name, table in self.tables().items()
            if table.exists(end_versions.get(name))
        }
        return {
            name: table.read(end_versions.get(name))
            for name, table in existing_tables.items()
        }

    def status(self) -> DataFrame:
        """Return each existing table's current ``row_count`` and, for bronze and silver, its ``high_water_mark``."""
        null_watermark = lit(None).cast("timestamp").alias("created_at")
        timestamps_by_table = {
            name: df.select(
                "created_at"
                if name.startswith(("bronze_", "silver_"))
                else null_watermark
            )
            for name, df in self.contents().items()
        }
        return summarize_each(
            timestamps_by_table,
            "table_name",
            "row_count",
            F.max("created_at").alias("high_water_mark"),
        )

    def key_audit(self) -> DataFrame:
        """Count rows, distinct keys and open versions per bronze, silver and gold table to detect loss or duplicates."""

        def count_rows_per_key(name: str, table: Table) -> DataFrame:
            entity = ENTITIES.get(name.rpartition("_")[2], BOOKINGS)
            n_open = (
                [count_if(is_current_version()).alias("n_open")]
                if name.startswith("dim_")
                else []
            )
            counts = (
                table.read()
                .groupBy(entity.key)
                .agg(count("*").alias("n_rows"), *n_open)
            )
            return counts.withColumn("has_key", isnotnull(entity.key)).drop(entity.key)

        key_counts = {
            name: count_rows_per_key(name, table)
            for name, table in self.tables().items()
            if name not in self.graph.tables
        }
        agg_exprs = (
            "coalesce(sum(n_rows), 0) AS row_count",
            "count_if(has_key) AS key_count",
            "IF(startswith(table_name, 'dim_'), coalesce(sum(n_open), 0), NULL) AS open_versions",
        )
        return summarize_each(
            key_counts, "table_name", "_keys", *map(expr, agg_exprs)
        ).drop("_keys")

    def superseded_paths(self) -> list[str]:
        """Return the superseded folders of all ``tables()``, which a retention job may expire."""
        tables = [
            table
            for name, table in self.tables().items()
            if name not in self.graph.tables
        ]
        return [
            path for store in (*tables, self.graph) for path in store.superseded_paths()
        ]

    def _together(self, *steps: Callable) -> None:
        with freeing_disk(self.spark):
            run_in_parallel(self.spark, *steps)


def _make_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a semi-join filter on ``keys``. Skewed keys are salted by the first column, which is the row id."""
    return lambda df: lookup(
        df, keys, keys.columns, "left_semi", df.columns[:1]
    ).select(*df.columns)
