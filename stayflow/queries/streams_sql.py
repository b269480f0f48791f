"""DuckDB SQL for the expected contents of each stream's table after all micro-batches are processed."""

from stayflow.queries import inputs_sql, layers_sql, recommendations_sql, reports_sql
from stayflow.queries.inputs_sql import CURRENT_CTES, VALID_BOOKING, utc_date

STREAM_SILVER_BOOKINGS = layers_sql.SILVER_BOOKINGS
STREAM_WIDE_TABLE = layers_sql.GOLD_WIDE_TABLE
STREAM_CONFIRMED_REVENUE = reports_sql.OLAP_SLICE

STREAM_HOST_HISTORY = f"""
SELECT * EXCLUDE (years_as_host, created_at)
FROM ({inputs_sql.history(inputs_sql.hosts(per="host_id, created_at"), "host_id", "created_at")})"""

_EVENTS = f"(SELECT *, {utc_date('created_at')} AS day FROM raw_bookings WHERE {VALID_BOOKING} AND created_at NOT NULL)"

STREAM_DAILY_ACTIVITY = f"""
SELECT day AS event_date, booking_status, count(DISTINCT (booking_id, created_at)) AS n_events,
       min(created_at) AS first_event_at, max(created_at) AS last_event_at
FROM {_EVENTS} GROUP BY ALL"""

STREAM_TRENDING_LISTINGS = f"""
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY count(DISTINCT booking_id) DESC, listing_id)::INT AS rank,
       listing_id, count(DISTINCT booking_id) AS active_bookings
FROM (SELECT *, date_trunc('week', day)::DATE - unnest([0, 7, 14, 21]) AS period_start FROM {_EVENTS})
GROUP BY period_start, listing_id QUALIFY rank <= 5"""

STREAM_CO_BOOKING_COUNTS = f"""{CURRENT_CTES}
SELECT target AS listing_a, listing_id AS listing_b, shared_guests FROM pairs WHERE target < listing_id"""

STREAM_REQUEST_ANSWERS = f"""{CURRENT_CTES},
results AS (
    SELECT request_id FROM ({recommendations_sql.RECOMMEND_FOR_REQUESTS})
    UNION ALL SELECT request_id FROM ({recommendations_sql.CITY_SEARCH_FOR_REQUESTS})
    UNION ALL SELECT request_id FROM ({recommendations_sql.LISTING_DETAILS_FOR_REQUESTS}) WHERE found),
profiles AS (SELECT DISTINCT host_name, host_tier, is_superhost, years_as_host FROM wide WHERE host_id NOT NULL),
sized AS (
    SELECT *, CASE route WHEN 'stats' THEN 1
                         WHEN 'hosts' THEN least(greatest(coalesce(top_n, 5), 0), (SELECT count(*) FROM profiles))
                         ELSE (SELECT count(*) FROM results WHERE results.request_id = r.request_id) END AS n_results
    FROM (SELECT DISTINCT * FROM api_requests) r)
SELECT request_id, route,
       CASE WHEN route NOT IN ('recommend', 'listing', 'city', 'hosts', 'stats') THEN 'invalid'
            WHEN route IN ('recommend', 'city', 'hosts') AND top_n < 0 THEN 'invalid'
            WHEN route <> 'hosts' AND n_results = 0 THEN 'not_found' ELSE 'ok' END AS outcome,
       n_results
FROM sized"""
