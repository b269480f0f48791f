"""Shared DuckDB SQL expressions and CTEs used to build the reference query for each job."""

VALID_BOOKING = (
    "booking_id IS NOT NULL AND listing_id IS NOT NULL AND booking_status IS NOT NULL"
)
VALID_LISTING = "listing_id IS NOT NULL AND host_id IS NOT NULL AND price_per_night > 0"
VALID_HOST = "host_id IS NOT NULL AND host_name IS NOT NULL"

TRACKED_BOOKING_COLUMNS = """booking_id, listing_id, guest_id, booking_date, nights_booked, total_amount, total_fees,
    booking_status, booking_duration_category"""
TRACKED_LISTING_COLUMNS = """listing_id, host_id, property_type, room_type, city, country, accommodates, bedrooms, bathrooms,
    price_per_night, price_per_night_tag, price_per_person, capacity_category, bedroom_bathroom_ratio"""
TRACKED_HOST_COLUMNS = """host_id, host_name, host_since, is_superhost, response_rate, response_rate_quality, host_tier,
    years_as_host"""

OPEN_END_TIMESTAMP = "'9999-12-31 00:00:00.000000'"


def format_utc_timestamp(timestamp_expr: str) -> str:
    return f"strftime({timestamp_expr} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f')"


def utc_date(timestamp_expr: str) -> str:
    return f"CAST({timestamp_expr} AT TIME ZONE 'UTC' AS DATE)"


def _latest_per_key_sql(source: str, predicate: str, per: str, tiebreakers: str) -> str:
    order_by = ", ".join(
        f"{column} DESC NULLS LAST" for column in ["created_at", *tiebreakers.split()]
    )
    return f"(SELECT * FROM {source} WHERE {predicate} QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {order_by}) = 1)"


def _rounded_quotient(dividend: str, divisor: str) -> str:
    """Build SQL for integer division, rounding half away from zero, because DuckDB divides decimals as doubles."""
    abs_divisor = f"abs({divisor}::HUGEINT)"
    return f"(sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + {abs_divisor}) // nullif(2 * {abs_divisor}, 0)))::BIGINT"


def bookings(source: str = "raw_bookings") -> str:
    tiebreakers = "listing_id guest_id booking_date nights_booked booking_amount service_fee cleaning_fee booking_status"
    return f"""
    SELECT booking_id, listing_id,
           coalesce(guest_id, printf('GUEST_%04d', ('0x' || left(md5(booking_id), 15))::BIGINT % 500)) AS guest_id,
           booking_date, nights_booked, booking_amount,
           (booking_amount::DECIMAL(23, 2) * nights_booked)::DECIMAL(23, 2) AS total_amount,
           service_fee, cleaning_fee, (service_fee + cleaning_fee)::DECIMAL(13, 2) AS total_fees, booking_status,
           if(nights_booked <= 2, 'SHORT_STAY', if(nights_booked <= 7, 'MEDIUM_STAY', 'LONG_STAY'))
               AS booking_duration_category,
           created_at
    FROM {_latest_per_key_sql(source, VALID_BOOKING, "booking_id", tiebreakers)}"""


def listings(source: str = "raw_listings", per: str = "listing_id") -> str:
    tiebreakers = "host_id property_type room_type city country accommodates bedrooms bathrooms price_per_night"
    return f"""
    SELECT listing_id, {", ".join(tiebreakers.split())},
           if(price_per_night < 99.5, 'low', if(price_per_night < 199.5, 'medium', 'high')) AS price_per_night_tag,
           ({_rounded_quotient("(price_per_night * 100)::HUGEINT", "accommodates")} * 0.01)::DECIMAL(12, 2)
               AS price_per_person,
           CASE accommodates WHEN 1 THEN 'SOLO' WHEN 2 THEN 'COUPLE'
                ELSE if(accommodates <= 4, 'SMALL_GROUP', 'LARGE_GROUP') END AS capacity_category,
           ({_rounded_quotient("bedrooms::HUGEINT * 10", "bathrooms")} * 0.1)::DECIMAL(12, 1) AS bedroom_bathroom_ratio,
           created_at
    FROM {_latest_per_key_sql(source, VALID_LISTING, per, tiebreakers)}"""


def hosts(source: str = "raw_hosts", per: str = "host_id", year: str = "2025") -> str:
    return f"""
    SELECT host_id, replace(host_name, ' ', '_') AS host_name, host_since, is_superhost, response_rate,
           ({year} - year(host_since))::INT AS years_as_host,
           if(response_rate > 95, 'VERY_GOOD', if(response_rate > 80, 'GOOD', if(response_rate > 60, 'FAIR', 'POOR')))
               AS response_rate_quality,
           if(is_superhost, if(response_rate > 90, 'ELITE', 'SUPERHOST'),
              if(response_rate > 80, 'PROFESSIONAL', 'STANDARD')) AS host_tier,
           created_at
    FROM {_latest_per_key_sql(source, VALID_HOST, per, "host_name host_since is_superhost response_rate")}"""


def layer_ctes(suffix: str = "", source: str = "raw_{}", year: str = "2025") -> str:
    """Build the ``bookings``, ``listings``, ``hosts`` and ``wide`` CTEs.

    ``suffix`` is appended to each CTE name. ``source`` is a format string for the input relations.
    """
    return f"""
bookings{suffix} AS ({bookings(source.format("bookings"))}),
listings{suffix} AS ({listings(source.format("listings"))}),
hosts{suffix} AS ({hosts(source.format("hosts"), year=year)}),
wide{suffix} AS (
    SELECT b.*, l.* EXCLUDE (listing_id, created_at), l.created_at AS listing_created_at,
           h.* EXCLUDE (host_id, years_as_host, created_at), h.years_as_host, h.created_at AS host_created_at
    FROM bookings{suffix} b
    LEFT JOIN listings{suffix} l ON l.listing_id = b.listing_id
    LEFT JOIN hosts{suffix} h ON h.host_id = l.host_id)"""


def co_booking(suffix: str = "") -> str:
    """Build the ``links``, ``pairs``, ``ranked`` and ``busiest`` CTEs from the ``bookings`` CTE.

    ``suffix`` is appended to each CTE name. ``pairs`` contains each listing pair in both directions.
    """
    return f"""
links{suffix} AS (SELECT DISTINCT guest_id, listing_id FROM bookings{suffix}),
pairs{suffix} AS (
    SELECT a.listing_id AS target, b.listing_id, count(*) AS shared_guests
    FROM links{suffix} a JOIN links{suffix} b ON a.guest_id = b.guest_id AND a.listing_id <> b.listing_id
    GROUP BY ALL),
ranked{suffix} AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY shared_guests DESC, listing_id)::INT AS rank
    FROM pairs{suffix}),
busiest{suffix} AS (SELECT listing_id FROM bookings{suffix} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def history(versions_sql: str, key: str, timestamp_col: str) -> str:
    """Build SQL that adds SCD Type 2 ``valid_from`` and ``valid_to`` columns to ``versions_sql``."""
    valid_to = format_utc_timestamp(
        f"lead({timestamp_col}) OVER (PARTITION BY {key} ORDER BY {timestamp_col} NULLS FIRST)"
    )
    return f"SELECT *, {timestamp_col} AS valid_from, coalesce({valid_to}, {OPEN_END_TIMESTAMP}) AS valid_to FROM ({versions_sql})"


def fact(wide_table: str, listing_versions_sql: str, host_versions_sql: str) -> str:
    """Build the fact table query, assuming a single current version per listing and host."""
    return f"""
SELECT w.booking_id, w.listing_id, w.guest_id, w.host_id, w.booking_date, w.nights_booked, w.total_amount, w.total_fees,
       w.service_fee, w.cleaning_fee, w.booking_status, w.booking_duration_category, w.price_per_night, w.response_rate,
       l.property_type, l.room_type, l.city, l.country, l.accommodates, l.price_per_night_tag, l.price_per_person,
       l.capacity_category, l.valid_from AS listing_valid_from, l.valid_to AS listing_valid_to,
       h.host_name, h.is_superhost, h.host_tier, h.years_as_host, h.response_rate_quality,
       h.valid_from AS host_valid_from, h.valid_to AS host_valid_to
FROM {wide_table} w
LEFT JOIN ({listing_versions_sql}) l ON l.listing_id = w.listing_id AND l.valid_to = {OPEN_END_TIMESTAMP}
LEFT JOIN ({host_versions_sql}) h ON h.host_id = w.host_id AND h.valid_to = {OPEN_END_TIMESTAMP}"""


def booking_snapshots(wide_table: str) -> str:
    """Build SQL for the SCD Type 2 history of the bookings in ``wide_table``."""
    return _snapshots(wide_table, TRACKED_BOOKING_COLUMNS, "booking_id", "created_at")


def listing_snapshots(wide_table: str) -> str:
    """Build SQL for the SCD Type 2 history of the listings in ``wide_table``."""
    return _snapshots(
        wide_table, TRACKED_LISTING_COLUMNS, "listing_id", "listing_created_at"
    )


def host_snapshots(wide_table: str) -> str:
    """Build SQL for the SCD Type 2 history of the hosts in ``wide_table``."""
    return _snapshots(wide_table, TRACKED_HOST_COLUMNS, "host_id", "host_created_at")


def _snapshots(wide_table: str, columns: str, key: str, timestamp_col: str) -> str:
    scd_id = (
        f"md5({key} || '|' || coalesce(epoch_us({timestamp_col})::VARCHAR, 'undated'))"
    )
    versions_sql = f"SELECT DISTINCT {columns}, {timestamp_col}, {scd_id} AS scd_id, {timestamp_col} AS updated_at FROM {wide_table}"
    return history(f"{versions_sql} WHERE {key} IS NOT NULL", key, timestamp_col)


# CTEs as of the latest run, and as of the previous run (suffixed with ``_before``).
CURRENT_CTES = f"WITH RECURSIVE {layer_ctes()}, {co_booking()}"
CURRENT_AND_PREVIOUS_CTES = f"""{CURRENT_CTES},
{layer_ctes("_before", "(SELECT * FROM raw_{} WHERE load_date <= DATE '2024-06-30')")}, {co_booking("_before")}"""
