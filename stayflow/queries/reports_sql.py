"""DuckDB reference queries for the exact reports, and exact baselines for the approximate reports."""

from stayflow.queries.inputs_sql import CURRENT_CTES

_TOTALS = "count(*) AS total_bookings, sum(total_amount) AS total_revenue"
_CONFIRMED = "booking_status = 'confirmed'"
_CUBE_KEYS = "city, property_type, host_tier"


def _revenue_sql(condition: str) -> str:
    return f"coalesce(sum(total_amount) FILTER ({condition}), 0)"


OLAP_ROLLUP = f"""{CURRENT_CTES}
SELECT country, city, grouping(country, city)::INT AS grouping_level, sum(total_amount) AS total_revenue,
       count(*) AS total_bookings, avg(price_per_night)::DOUBLE AS avg_price
FROM wide GROUP BY GROUPING SETS ((country, city), (country), ()) HAVING count(*) > 0"""

OLAP_DRILL_DOWN = f"""{CURRENT_CTES}
SELECT property_type, room_type, {_TOTALS}, avg(total_amount)::DOUBLE AS avg_booking_value FROM wide GROUP BY ALL"""

OLAP_SLICE = f"{CURRENT_CTES} SELECT city, property_type, {_TOTALS} FROM wide WHERE {_CONFIRMED} GROUP BY ALL"

OLAP_DICE = f"""{CURRENT_CTES}
SELECT city, host_tier, capacity_category, {_TOTALS}
FROM wide WHERE {_CONFIRMED} AND booking_duration_category = 'LONG_STAY' AND is_superhost GROUP BY ALL"""

OLAP_CUBE = f"""{CURRENT_CTES}
SELECT {_CUBE_KEYS}, grouping({_CUBE_KEYS})::INT AS grouping_level, {_TOTALS}
FROM wide GROUP BY CUBE ({_CUBE_KEYS}) HAVING count(*) > 0"""

OLAP_PIVOT = f"""{CURRENT_CTES}
SELECT property_type,
       sum(total_amount) FILTER (booking_duration_category = 'SHORT_STAY') AS short_stay,
       sum(total_amount) FILTER (booking_duration_category = 'MEDIUM_STAY') AS medium_stay,
       sum(total_amount) FILTER (booking_duration_category = 'LONG_STAY') AS long_stay
FROM wide GROUP BY ALL"""

MONTHLY_CITY_REVENUE = f"""{CURRENT_CTES},
months AS (
    SELECT country, city, date_trunc('month', booking_date)::DATE AS month_start, count(*) AS total_bookings,
           {_revenue_sql("true")} AS total_revenue
    FROM wide WHERE {_CONFIRMED} AND booking_date NOT NULL GROUP BY ALL)
SELECT m.*, m.total_revenue::DOUBLE / nullif(sum(m.total_revenue) OVER peers, 0)::DOUBLE AS country_share,
       rank() OVER (peers ORDER BY m.total_revenue DESC)::INT AS country_rank,
       m.total_revenue - earlier.total_revenue AS revenue_change
FROM months m LEFT JOIN months earlier
  ON earlier.country IS NOT DISTINCT FROM m.country AND earlier.city IS NOT DISTINCT FROM m.city
 AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
WINDOW peers AS (PARTITION BY m.country, m.month_start)"""

CANCELLATIONS_BY_SEGMENT = f"""{CURRENT_CTES}
SELECT host_tier, booking_duration_category, price_per_night_tag, count(*) AS total_bookings,
       count(*) FILTER (booking_status = 'cancelled') AS cancelled_bookings,
       cancelled_bookings / total_bookings AS cancellation_rate, {_revenue_sql(_CONFIRMED)} AS confirmed_revenue,
       {_revenue_sql("booking_status = 'cancelled'")} AS cancelled_revenue,
       {_revenue_sql("booking_status NOT IN ('confirmed', 'cancelled')")} AS other_revenue
FROM wide GROUP BY 1, 2, 3"""

HOST_SCORECARD = f"""{CURRENT_CTES}
SELECT host_id, host_name, host_tier, count(*) AS total_bookings, count(DISTINCT listing_id) AS total_listings,
       count(DISTINCT guest_id) AS total_guests, count(DISTINCT guest_id) FILTER (visits > 1) AS repeat_guests,
       {_revenue_sql(_CONFIRMED)} AS confirmed_revenue, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM (SELECT *, count(*) OVER (PARTITION BY host_id, guest_id) AS visits FROM wide WHERE host_id NOT NULL)
GROUP BY 1, 2, 3"""


def _guest_mode_sql(column: str) -> str:
    return f"""(SELECT guest_id, {column} AS top_{column} FROM wide WHERE {column} NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY guest_id ORDER BY count(*) DESC, {column}) = 1)"""


GUEST_PROFILES = f"""{CURRENT_CTES}
SELECT * FROM (
    SELECT guest_id, count(*) AS total_bookings, count(DISTINCT listing_id) AS n_listings,
           count(DISTINCT host_id) AS n_hosts, {_revenue_sql(_CONFIRMED)} AS confirmed_spend,
           min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date
    FROM wide GROUP BY 1)
LEFT JOIN {_guest_mode_sql("city")} USING (guest_id) LEFT JOIN {_guest_mode_sql("property_type")} USING (guest_id)"""

EXACT_GUEST_CUBE = f"""{CURRENT_CTES}
SELECT {_CUBE_KEYS}, grouping({_CUBE_KEYS})::INT AS grouping_level, count(*) AS total_bookings, count(DISTINCT guest_id) AS guests
FROM wide GROUP BY CUBE ({_CUBE_KEYS}) HAVING count(*) > 0"""

EXACT_ROLLING_GUESTS = f"""{CURRENT_CTES}
SELECT d.country, d.booking_date, count(*) AS bookings_28d, count(DISTINCT w.guest_id) AS guests
FROM (SELECT DISTINCT country, booking_date FROM wide) d JOIN wide w
  ON w.country IS NOT DISTINCT FROM d.country AND w.booking_date BETWEEN d.booking_date - 27 AND d.booking_date
GROUP BY ALL"""

SORTED_BOOKING_VALUES = f"""{CURRENT_CTES}
SELECT property_type, booking_duration_category, list(total_amount ORDER BY total_amount) AS amounts
FROM wide WHERE {_CONFIRMED} AND total_amount NOT NULL GROUP BY ALL"""

APPROX_HEAVY_KEYS = CURRENT_CTES + " UNION ALL ".join(
    f"""
SELECT '{column}' AS dimension, {column}::VARCHAR AS key_value, count(*) AS approx_bookings,
       (SELECT count(*) FROM wide) AS all_bookings
FROM wide WHERE {column} NOT NULL GROUP BY {column} HAVING count(*) >= 0.004::DOUBLE * (SELECT count(*) FROM wide)"""
    for column in ("listing_id", "host_id", "guest_id", "city")
)
