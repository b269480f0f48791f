"""DuckDB reference queries for the full-refresh layer jobs."""

from stayflow.queries import inputs_sql
from stayflow.queries.inputs_sql import CURRENT_CTES, history, utc_date

SILVER_BOOKINGS = inputs_sql.bookings()
SILVER_LISTINGS = inputs_sql.listings()
SILVER_HOSTS = inputs_sql.hosts()
GOLD_WIDE_TABLE = f"{CURRENT_CTES} SELECT * FROM wide"

VALID_BOOKINGS = f"SELECT * FROM raw_bookings WHERE {inputs_sql.VALID_BOOKING}"
VALID_LISTINGS = f"SELECT * FROM raw_listings WHERE {inputs_sql.VALID_LISTING}"
VALID_HOSTS = f"SELECT * FROM raw_hosts WHERE {inputs_sql.VALID_HOST}"

PROJECT_BOOKINGS = (
    f"{CURRENT_CTES} SELECT {inputs_sql.TRACKED_BOOKING_COLUMNS}, created_at FROM wide"
)
PROJECT_LISTINGS = f"{CURRENT_CTES} SELECT {inputs_sql.TRACKED_LISTING_COLUMNS}, listing_created_at FROM wide"
PROJECT_HOSTS = f"{CURRENT_CTES} SELECT {inputs_sql.TRACKED_HOST_COLUMNS}, host_created_at FROM wide"

BOOKINGS_BY_NIGHTS = "SELECT (nights_booked > 1)::INT AS flag, * FROM raw_bookings WHERE nights_booked >= 1"

NORMALIZED_LISTING_LABELS = f"""{CURRENT_CTES},
labels AS (SELECT listing_id, [city, country, property_type, room_type] AS given FROM listings),
both_forms AS (SELECT *, [upper(trim(label, ' ')) FOR label IN given] AS tidy FROM labels)
SELECT listing_id, tidy[1] AS city, tidy[2] AS country, tidy[3] AS property_type, tidy[4] AS room_type,
       tidy IS DISTINCT FROM given AS changed
FROM both_forms"""

_LISTING_VERSIONS = inputs_sql.listings(per="listing_id, created_at")
_HOST_VERSIONS = inputs_sql.hosts(per="host_id, created_at")

LISTING_FULL_HISTORY = f"""
SELECT listing_id, row_number() OVER (PARTITION BY listing_id ORDER BY created_at NULLS FIRST)::INT AS version_no,
       * EXCLUDE (listing_id, created_at)
FROM ({history(_LISTING_VERSIONS, "listing_id", "created_at")})"""

LISTING_PRICE_CHANGES = f"""
SELECT listing_id, created_at AS changed_at, lag(price_per_night) OVER versions AS old_price,
       price_per_night AS new_price, new_price::DOUBLE / old_price::DOUBLE AS change_ratio,
       lag(price_per_night_tag) OVER versions AS old_tag, price_per_night_tag AS new_tag
FROM ({_LISTING_VERSIONS})
WINDOW versions AS (PARTITION BY listing_id ORDER BY created_at NULLS FIRST)
QUALIFY old_price <> new_price"""

HOST_TIER_MOVES = f"""
SELECT date_trunc('month', {utc_date("created_at")})::DATE AS month_start, from_tier, host_tier AS to_tier,
       count(*) AS n_moves, count(DISTINCT host_id) AS n_hosts
FROM (SELECT *, lag(host_tier) OVER (PARTITION BY host_id ORDER BY created_at NULLS FIRST) AS from_tier
      FROM ({_HOST_VERSIONS}))
WHERE from_tier <> host_tier GROUP BY ALL"""

BOOKINGS_AS_OF_VERSIONS = f"""{CURRENT_CTES},
with_listing AS (
    SELECT b.booking_id, b.listing_id, b.booking_date, b.total_amount,
           l.host_id, l.price_per_night, l.price_per_night_tag, l.created_at AS listing_valid_from
    FROM bookings b LEFT JOIN ({_LISTING_VERSIONS}) l
      ON l.listing_id = b.listing_id AND coalesce({utc_date("l.created_at")}, b.booking_date) <= b.booking_date
    QUALIFY row_number() OVER (PARTITION BY b.booking_id ORDER BY l.created_at DESC NULLS LAST) = 1)
SELECT b.*, h.is_superhost, h.host_tier, h.created_at AS host_valid_from
FROM with_listing b LEFT JOIN ({_HOST_VERSIONS}) h
  ON h.host_id = b.host_id AND coalesce({utc_date("h.created_at")}, b.booking_date) <= b.booking_date
QUALIFY row_number() OVER (PARTITION BY b.booking_id ORDER BY h.created_at DESC NULLS LAST) = 1"""


def _handover_host_join_sql(prefix: str) -> str:
    return f"""LEFT JOIN LATERAL (
    SELECT host_name AS {prefix}_host_name, host_tier AS {prefix}_host_tier FROM host_versions
    WHERE host_id = {prefix}_host_id AND (created_at IS NULL OR created_at <= changed_at)
    ORDER BY created_at DESC NULLS LAST LIMIT 1) ON true"""


LISTING_HANDOVERS = f"""{CURRENT_CTES},
host_versions AS ({_HOST_VERSIONS}),
changes AS (
    SELECT listing_id, created_at AS changed_at, host_id AS new_host_id,
           lag(host_id) OVER (PARTITION BY listing_id ORDER BY created_at NULLS FIRST) AS old_host_id
    FROM ({_LISTING_VERSIONS}) QUALIFY old_host_id <> new_host_id),
tenures AS (SELECT *, lead(changed_at) OVER (PARTITION BY listing_id ORDER BY changed_at) AS held_until FROM changes)
SELECT t.listing_id, changed_at, held_until, old_host_id, old_host_name, old_host_tier, new_host_id, new_host_name,
       new_host_tier, count(booking_id) AS total_bookings,
       coalesce(sum(total_amount) FILTER (booking_status = 'confirmed'), 0) AS confirmed_revenue
FROM tenures t {_handover_host_join_sql("old")} {_handover_host_join_sql("new")}
LEFT JOIN bookings b ON b.listing_id = t.listing_id AND booking_date >= {utc_date("changed_at")}
                    AND (held_until IS NULL OR booking_date < {utc_date("held_until")})
GROUP BY ALL"""
