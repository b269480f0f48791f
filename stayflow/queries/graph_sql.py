"""DuckDB reference queries for the graph load and lookup jobs."""

from stayflow.queries.inputs_sql import CURRENT_CTES, CURRENT_AND_PREVIOUS_CTES

GRAPH_EXTRACT = f"""{CURRENT_CTES}
SELECT booking_id, listing_id, guest_id, booking_date, total_amount, booking_status, booking_duration_category,
       host_id, property_type, room_type, city, country, price_per_night, price_per_night_tag, capacity_category,
       host_name, is_superhost, host_tier, years_as_host
FROM wide"""

CHECK_UNIQUE_KEYS = CURRENT_CTES + " UNION ALL ".join(f"""
SELECT '{label}' AS label, count(DISTINCT {label}_id) AS n_rows, n_rows AS n_keys, 0::BIGINT AS n_duplicates
FROM wide""" for label in ("Guest", "Listing", "Host"))

GRAPH_VERTICES = f"""{CURRENT_CTES}
SELECT DISTINCT 'Guest' AS label, guest_id AS vertex_id FROM wide
UNION ALL BY NAME
SELECT DISTINCT 'Listing' AS label, listing_id::VARCHAR AS vertex_id, property_type, room_type, city, country,
       price_per_night, price_per_night_tag AS price_tag, capacity_category AS capacity FROM wide
UNION ALL BY NAME
SELECT DISTINCT 'Host' AS label, host_id::VARCHAR AS vertex_id, host_name AS name, is_superhost, host_tier AS tier,
       years_as_host FROM wide WHERE host_id NOT NULL"""

GRAPH_EDGES = f"""{CURRENT_CTES}
SELECT 'BOOKED' AS edge_type, guest_id AS source_id, listing_id::VARCHAR AS target_id, booking_id,
       booking_date::VARCHAR AS booking_date, booking_status AS status, booking_duration_category AS duration,
       total_amount FROM wide
UNION ALL BY NAME
SELECT DISTINCT 'HOSTED_BY' AS edge_type, listing_id::VARCHAR AS source_id, host_id::VARCHAR AS target_id
FROM wide WHERE host_id NOT NULL"""

_KEYS = {
    "Guest": "guest_id",
    "Listing": "listing_id",
    "Host": "host_id",
    "BOOKED": "guest_id, listing_id, booking_id",
    "HOSTED_BY": "listing_id, host_id",
}


def _keys(key: str, table_name: str) -> str:
    return f"SELECT DISTINCT {key} FROM {table_name} WHERE {key.split()[-1]} NOT NULL"


GRAPH_RELOAD = CURRENT_AND_PREVIOUS_CTES + " UNION ALL ".join(f"""
SELECT '{element}' AS element, count(*) AS n_rows, count(*) AS n_keys, 0::BIGINT AS n_duplicates,
       (SELECT count(*) FROM ({_keys(key, "wide")} EXCEPT {_keys(key, "wide_before")})) AS n_added,
       (SELECT count(*) FROM ({_keys(key, "wide_before")} EXCEPT {_keys(key, "wide")})) AS n_removed
FROM ({_keys(key, "wide")})""" for element, key in _KEYS.items())

GRAPH_STATS = f"""{CURRENT_CTES}
SELECT count(DISTINCT guest_id) AS guests, count(DISTINCT listing_id) AS listings, count(DISTINCT host_id) AS hosts,
       count(*) AS bookings FROM wide"""

LISTING_RESULT_COLUMNS = "listing_id::VARCHAR AS listing_id, city, property_type, room_type, price_per_night_tag AS price_tag"
RECOMMENDATION_COLUMNS = (
    f"{LISTING_RESULT_COLUMNS}, capacity_category AS capacity, shared_guests"
)

RECOMMEND_LISTING = f"""{CURRENT_CTES}
SELECT rank, {RECOMMENDATION_COLUMNS}
FROM ranked LEFT JOIN listings USING (listing_id) WHERE target = (FROM busiest) AND rank <= 5"""

RECOMMEND_BRIEF = f"SELECT * EXCLUDE (capacity) FROM ({RECOMMEND_LISTING})"

TOP_LISTINGS_IN_CITY = f"""{CURRENT_CTES}
SELECT rank, {LISTING_RESULT_COLUMNS}, total_bookings
FROM (SELECT listing_id, count(*) AS total_bookings, row_number() OVER (ORDER BY count(*) DESC, listing_id)::INT AS rank
      FROM wide WHERE contains(lower(city), 'port') GROUP BY 1)
JOIN listings USING (listing_id) WHERE rank <= 5"""

_HOST_PROFILE_COLUMNS = "host_name, host_tier, is_superhost, years_as_host"

TOP_HOSTS = f"""{CURRENT_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, {_HOST_PROFILE_COLUMNS})::INT AS rank, {_HOST_PROFILE_COLUMNS}, count(*) AS total_bookings,
       count(DISTINCT listing_id) AS total_listings
FROM wide WHERE host_id NOT NULL GROUP BY {_HOST_PROFILE_COLUMNS} QUALIFY rank <= 5"""

LISTING_DETAILS_ALL = f"""{CURRENT_CTES}
SELECT DISTINCT listing_id::VARCHAR AS listing_id, city, country, property_type, room_type, price_per_night,
       price_per_night_tag AS price_tag, capacity_category AS capacity, {_HOST_PROFILE_COLUMNS}
FROM wide WHERE host_id NOT NULL"""

LISTING_DETAILS = f"{LISTING_DETAILS_ALL} AND wide.listing_id = (FROM busiest)"

TOP_HOSTS_BY_ID = f"""{CURRENT_CTES}
SELECT row_number() OVER (ORDER BY count(*) DESC, wide.host_id)::INT AS rank, wide.host_id::VARCHAR AS host_id,
       {_HOST_PROFILE_COLUMNS}, count(*) AS total_bookings, count(DISTINCT listing_id) AS total_listings
FROM wide WHERE wide.host_id NOT NULL GROUP BY wide.host_id, {_HOST_PROFILE_COLUMNS} QUALIFY rank <= 5"""

GRAPH_LOOKUP_BY_ID = f"""
WITH edges AS (
    SELECT *, if(edge_type = 'BOOKED', 'Guest', 'Listing') AS source,
           if(edge_type = 'BOOKED', 'Listing', 'Host') AS target
    FROM ({GRAPH_EDGES})),
ends AS (
    SELECT source AS label, source_id AS vertex_id, target AS neighbour_label, target_id AS neighbour_id, * FROM edges
    UNION ALL SELECT target, target_id, source, source_id, * FROM edges),
wanted AS (
    SELECT label, vertex_id FROM ends GROUP BY label, vertex_id
    QUALIFY row_number() OVER (
        PARTITION BY label ORDER BY count(*) DESC, if(label = 'Guest', 0, TRY_CAST(vertex_id AS BIGINT)), vertex_id
    ) = 1)
SELECT label, vertex_id, city, price_tag, name, tier, edge_type, neighbour_label, neighbour_id, booking_id,
       booking_date, status, total_amount
FROM wanted JOIN ends USING (label, vertex_id) JOIN ({GRAPH_VERTICES}) USING (label, vertex_id)"""
