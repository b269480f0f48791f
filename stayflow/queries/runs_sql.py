"""DuckDB SQL for the expected results of the jobs that replay three incremental runs.

Each run only appends rows that are newer than those already in bronze. After a run, silver therefore holds the latest
valid version in bronze, and a history table holds every version that has appeared in any run's wide table.
"""

from stayflow.queries.inputs_sql import (
    booking_snapshots,
    fact,
    host_snapshots,
    layer_ctes,
    listing_snapshots,
)
from stayflow.sources.schemas import SOURCES

RUNS = (1, 2, 3)


def watermark_before_run(source: str, run: int) -> str:
    return f"(SELECT coalesce(max(created_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM bronze_{source}_{run - 1})"


def _bronze_ctes(source: str) -> str:
    return f"""
bronze_{source}_1 AS (SELECT *, 2023 AS run_year FROM raw_{source} WHERE load_date <= DATE '2023-12-31'),
bronze_{source}_2 AS (
    FROM bronze_{source}_1 UNION ALL
    SELECT *, 2024 FROM raw_{source} WHERE load_date <= DATE '2024-06-30' AND created_at > {watermark_before_run(source, 2)}),
bronze_{source}_3 AS (
    FROM bronze_{source}_2 UNION ALL SELECT *, 2025 FROM raw_{source} WHERE created_at > {watermark_before_run(source, 3)})"""


def _gold_ctes(run: int) -> str:
    return f"""{layer_ctes(f"_{run}", f"bronze_{{}}_{run}", year="run_year")},
shown_{run} AS ({" UNION ALL ".join(f"FROM wide_{run_no}" for run_no in RUNS[:run])}),
dim_bookings_{run} AS ({booking_snapshots(f"shown_{run}")}),
dim_listings_{run} AS ({listing_snapshots(f"shown_{run}")}),
dim_hosts_{run} AS ({host_snapshots(f"shown_{run}")}),
fact_{run} AS ({fact(f"wide_{run}", f"FROM dim_listings_{run}", f"FROM dim_hosts_{run}")})"""


REPLAY_CTES = "WITH " + ",".join([*map(_bronze_ctes, SOURCES), *map(_gold_ctes, RUNS)])

BRONZE_BOOKINGS_APPEND = (
    f"{REPLAY_CTES} SELECT * EXCLUDE (run_year) FROM bronze_bookings_3"
)
BRONZE_LISTINGS_APPEND = (
    f"{REPLAY_CTES} SELECT * EXCLUDE (run_year) FROM bronze_listings_3"
)
BRONZE_HOSTS_APPEND = f"{REPLAY_CTES} SELECT * EXCLUDE (run_year) FROM bronze_hosts_3"
SILVER_BOOKINGS_UPSERT = f"{REPLAY_CTES} SELECT * FROM bookings_3"
SILVER_LISTINGS_UPSERT = f"{REPLAY_CTES} SELECT * FROM listings_3"
SILVER_HOSTS_UPSERT = f"{REPLAY_CTES} SELECT * FROM hosts_3"
DIM_BOOKINGS_HISTORY = f"{REPLAY_CTES} SELECT * FROM dim_bookings_3"
DIM_LISTINGS_HISTORY = f"{REPLAY_CTES} SELECT * FROM dim_listings_3"
DIM_HOSTS_HISTORY = f"{REPLAY_CTES} SELECT * FROM dim_hosts_3"
GOLD_FACT = f"{REPLAY_CTES} SELECT * FROM fact_3"

SILVER_LATE_BACKFILL = f"""{REPLAY_CTES}, {layer_ctes()}
SELECT fresh.*, if(stored.booking_id IS NULL, 'insert', 'update') AS change_type,
       stored.created_at AS previous_created_at, stored.booking_status AS previous_status
FROM (FROM bookings EXCEPT FROM bookings_3) fresh LEFT JOIN bookings_3 stored ON stored.booking_id = fresh.booking_id"""


def _table_status_sql(run: int) -> str:
    watermarked_tables = {f"bronze_{name}": f"bronze_{name}_{run}" for name in SOURCES}
    watermarked_tables |= {f"silver_{name}": f"{name}_{run}" for name in SOURCES}
    other_tables = {
        "obt": f"wide_{run}",
        **{f"dim_{name}": f"dim_{name}_{run}" for name in SOURCES},
        "fact": f"fact_{run}",
        "guest_vertices": f"(SELECT DISTINCT guest_id FROM wide_{run})",
        "listing_vertices": f"(SELECT DISTINCT listing_id FROM wide_{run})",
        "host_vertices": f"(SELECT DISTINCT host_id FROM wide_{run} WHERE host_id NOT NULL)",
        "booked_edges": f"wide_{run}",
        "hosted_by_edges": f"(SELECT DISTINCT listing_id, host_id FROM wide_{run} WHERE host_id NOT NULL)",
    }
    return " UNION ALL ".join(
        f"""
SELECT {run} AS run_no, '{name}' AS table_name, count(*) AS row_count,
       {"max(created_at)" if name in watermarked_tables else "NULL"} AS high_water_mark FROM {relation}"""
        for name, relation in (watermarked_tables | other_tables).items()
    )


WAREHOUSE_REFRESH = REPLAY_CTES + " UNION ALL ".join(map(_table_status_sql, RUNS))


def _table_diff_sql(table_name: str, before: str, after: str) -> str:
    return f"""
SELECT '{table_name}' AS table_name, (SELECT count(*) FROM {before}) AS rows_before, count(*) AS rows_after,
       (SELECT count(*) FROM (FROM {after} EXCEPT ALL FROM {before})) AS n_added,
       (SELECT count(*) FROM (FROM {before} EXCEPT ALL FROM {after})) AS n_removed FROM {after}"""


def _first_seen_versions_sql(key: str, timestamp_col: str) -> str:
    """Return SQL for all runs' wide rows, plus rebuilt rows whose version of ``key`` did not appear in any run."""
    seen_subquery = f"FROM shown_3 s WHERE s.{key} = w.{key} AND s.{timestamp_col} IS NOT DISTINCT FROM w.{timestamp_col}"
    return f"(FROM shown_3 UNION ALL FROM wide w WHERE NOT EXISTS ({seen_subquery}))"


_REBUILD_CTES = f"""{REPLAY_CTES}, {layer_ctes()},
dim_bookings AS ({booking_snapshots(_first_seen_versions_sql("booking_id", "created_at"))}),
dim_listings AS ({listing_snapshots(_first_seen_versions_sql("listing_id", "listing_created_at"))}),
dim_hosts AS ({host_snapshots(_first_seen_versions_sql("host_id", "host_created_at"))}),
fact AS ({fact("wide", "FROM dim_listings", "FROM dim_hosts")})"""

WAREHOUSE_REBUILD = _REBUILD_CTES + " UNION ALL ".join(
    [
        *(
            _table_diff_sql(
                f"bronze_{name}",
                f"(SELECT * EXCLUDE (run_year) FROM bronze_{name}_3)",
                f"raw_{name}",
            )
            for name in SOURCES
        ),
        *(_table_diff_sql(f"silver_{name}", f"{name}_3", name) for name in SOURCES),
        *(
            _table_diff_sql(f"dim_{name}", f"dim_{name}_3", f"dim_{name}")
            for name in SOURCES
        ),
        _table_diff_sql("obt", "wide_3", "wide"),
        _table_diff_sql("fact", "fact_3", "fact"),
    ]
)

REVENUE_RESTATEMENT = f"""{REPLAY_CTES},
totals AS (
    SELECT run_no, country, date_trunc('month', booking_date)::DATE AS month_start, count(*) AS bookings,
           sum(total_amount) AS revenue
    FROM ({" UNION ALL ".join(f"SELECT {run} AS run_no, * FROM wide_{run}" for run in RUNS)})
    WHERE booking_status = 'confirmed' GROUP BY ALL)
SELECT coalesce(a.run_no, b.run_no + 1) AS run_no, coalesce(a.country, b.country) AS country,
       coalesce(a.month_start, b.month_start) AS month_start,
       coalesce(a.bookings, 0) AS total_bookings, coalesce(a.revenue, 0) AS total_revenue,
       total_bookings - coalesce(b.bookings, 0) AS bookings_change,
       total_revenue - coalesce(b.revenue, 0) AS revenue_change
FROM totals a FULL JOIN (FROM totals WHERE run_no < 3) b
  ON a.run_no = b.run_no + 1 AND a.country IS NOT DISTINCT FROM b.country
 AND a.month_start IS NOT DISTINCT FROM b.month_start"""
