"""DuckDB reference queries for the data quality jobs."""

from stayflow.queries.inputs_sql import (
    CURRENT_CTES,
    VALID_BOOKING,
    VALID_HOST,
    VALID_LISTING,
)
from stayflow.queries.runs_sql import REPLAY_CTES, watermark_before_run

_KEYS = {"bookings": "booking_id", "listings": "listing_id", "hosts": "host_id"}
_VALIDATION_RULES = {
    "bookings": VALID_BOOKING,
    "listings": VALID_LISTING,
    "hosts": VALID_HOST,
}
_LOAD_DATE_FILTERS = {
    2: "BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'",
    3: "> DATE '2024-06-30'",
}


def _failed_columns_sql(source: str) -> str:
    return ", ".join(
        f"if({rule}, NULL, '{rule.split()[0]}')"
        for rule in _VALIDATION_RULES[source].split(" AND ")
    )


SILVER_REJECTS = " UNION ALL ".join(
    f"""
SELECT '{source}' AS source, {key}::VARCHAR AS record_key, concat_ws(',', {_failed_columns_sql(source)}) AS failed_columns,
       created_at, load_date
FROM raw_{source} WHERE ({_VALIDATION_RULES[source]}) IS NOT TRUE"""
    for source, key in _KEYS.items()
)

STAGING_KEY_CHECK = " UNION ALL ".join(f"""(
WITH keyed AS (SELECT * EXCLUDE (load_date) FROM raw_{source} WHERE {key} NOT NULL),
versions AS (SELECT {key}, created_at, count(*) AS variants FROM (SELECT DISTINCT * FROM keyed) GROUP BY ALL)
SELECT '{source}' AS source, count(*) AS n_rows, count(*) - count({key}) AS n_null_keys,
       count(DISTINCT {key}) AS n_keys,
       count({key}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM keyed)) AS n_repeated_rows,
       (SELECT count(*) FROM (SELECT {key} FROM versions GROUP BY 1 HAVING count(*) > 1)) AS n_versioned_keys,
       (SELECT count(*) FROM versions WHERE variants > 1) AS n_conflicts,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM keyed GROUP BY {key})) AS max_rows_per_key
FROM raw_{source})""" for source, key in _KEYS.items())

LATE_ROWS_REPORT = REPLAY_CTES + " UNION ALL ".join(
    f"""
SELECT '{source}' AS source, {run_no} AS run_no, {watermark_before_run(source, run_no)} AS high_water_mark, count(*) AS n_arrived,
       count(*) FILTER (created_at > mark) AS n_loaded, count(*) FILTER (created_at = mark) AS n_at_mark,
       count(*) FILTER (created_at < mark) AS n_before_mark, count(*) FILTER (created_at IS NULL) AS n_no_time,
       min(created_at) FILTER (created_at <= mark) AS oldest_dropped
FROM (SELECT created_at, {watermark_before_run(source, run_no)} AS mark FROM raw_{source} WHERE load_date {load_date_filter})"""
    for source in _KEYS
    for run_no, load_date_filter in _LOAD_DATE_FILTERS.items()
)

UNMATCHED_REFERENCES = f"""{CURRENT_CTES},
of_listings AS (
    SELECT 'missing_listing' AS kind, listing_id AS entity_id, count(*) AS n_references
    FROM bookings ANTI JOIN listings USING (listing_id) GROUP BY ALL
    UNION ALL SELECT 'unbooked_listing', listing_id, 0 FROM listings ANTI JOIN bookings USING (listing_id)),
of_hosts AS (
    SELECT 'missing_host' AS kind, host_id AS entity_id, count(*) AS n_references
    FROM listings ANTI JOIN hosts USING (host_id) GROUP BY ALL
    UNION ALL SELECT 'unbooked_host', host_id, count(listing_id)
    FROM hosts ANTI JOIN wide USING (host_id) LEFT JOIN listings USING (host_id) GROUP BY ALL)
SELECT *, EXISTS (FROM raw_listings WHERE listing_id = entity_id) AS in_staging FROM of_listings
UNION ALL SELECT *, EXISTS (FROM raw_hosts WHERE host_id = entity_id) FROM of_hosts"""

HIGH_WATER_MARK = " UNION ALL ".join(f"""
SELECT '{source}' AS source, coalesce(max(created_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS high_water_mark
FROM raw_{source}""" for source in _KEYS)
