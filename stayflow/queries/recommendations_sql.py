"""DuckDB reference queries for the recommendation and pattern mining jobs, using brute-force pair enumeration."""

from stayflow.queries.graph_sql import (
    LISTING_RESULT_COLUMNS,
    LISTING_DETAILS_ALL,
    RECOMMENDATION_COLUMNS,
)
from stayflow.queries.inputs_sql import (
    CURRENT_CTES,
    CURRENT_AND_PREVIOUS_CTES,
    co_booking,
)

_GUEST_COUNTS_CTE = (
    "audiences AS (SELECT listing_id, count(*) AS guests FROM links GROUP BY 1)"
)

RECOMMEND_ALL = f"""{CURRENT_CTES}
SELECT target::VARCHAR AS target_listing_id, rank, {RECOMMENDATION_COLUMNS}
FROM ranked LEFT JOIN listings USING (listing_id) WHERE rank <= 5"""


def _guest_recommendations_sql(suffix: str) -> str:
    return f"""
SELECT guest_id, row_number() OVER (PARTITION BY guest_id ORDER BY score DESC, listing_id)::INT AS rank,
       listing_id, score, n_sources
FROM (SELECT guest_id, r.listing_id, sum(shared_guests)::BIGINT AS score, count(*) AS n_sources
      FROM links{suffix} l JOIN ranked{suffix} r ON r.target = l.listing_id AND r.rank <= 5 GROUP BY ALL)
ANTI JOIN links{suffix} USING (guest_id, listing_id) QUALIFY rank <= 5"""


RECOMMEND_FOR_GUESTS = f"{CURRENT_CTES} {_guest_recommendations_sql('')}"

RECOMMEND_HOLDOUT_EVAL = f"""{CURRENT_CTES},
bookings_past AS (FROM bookings WHERE booking_date < DATE '2024-07-01'), {co_booking("_past")},
lists AS ({_guest_recommendations_sql("_past")}),
discovered AS (
    SELECT guest_id, listing_id FROM bookings SEMI JOIN links_past USING (guest_id)
    WHERE booking_date >= DATE '2024-07-01' EXCEPT FROM links_past),
guests AS (
    SELECT k, guest_id, count(*) FILTER (rank <= k) AS hits, count(*) AS discoveries
    FROM (SELECT *, unnest(range(1, 6)) AS k FROM discovered LEFT JOIN lists USING (guest_id, listing_id)) GROUP BY ALL)
SELECT k::INT AS k, count(guest_id) AS n_guests, coalesce(sum(hits), 0)::BIGINT AS n_hits,
       avg((hits > 0)::INT) AS hit_rate, avg(hits / k) AS mean_precision, avg(hits / discoveries) AS mean_recall
FROM range(1, 6) lengths(k) LEFT JOIN guests USING (k) GROUP BY k"""

RECOMMEND_REFRESH_CHANGES = f"""{CURRENT_AND_PREVIOUS_CTES}
SELECT target AS target_listing_id, rank,
       if(a.listing_id IS NULL, 'insert', if(b.listing_id IS NULL, 'delete', 'update')) AS change_type,
       a.listing_id AS old_listing_id, a.shared_guests AS old_shared_guests,
       b.listing_id AS new_listing_id, b.shared_guests AS new_shared_guests
FROM ranked_before a FULL JOIN ranked b USING (target, rank)
WHERE rank <= 5 AND [a.listing_id, a.shared_guests] IS DISTINCT FROM [b.listing_id, b.shared_guests]"""

RECOMMEND_WITH_FALLBACK = f"""{CURRENT_CTES},
co_booked AS (
    SELECT target, listing_id, 'co_booking' AS basis, shared_guests AS score
    FROM ranked WHERE rank <= 5 AND target IN (SELECT listing_id FROM listings)),
nearby AS (
    SELECT t.listing_id AS target, p.listing_id, 'city' AS basis, score
    FROM listings t JOIN (SELECT listing_id, country, city, count(*) AS score FROM wide GROUP BY ALL) p
      ON p.country = t.country AND p.city = t.city AND p.listing_id <> t.listing_id)
SELECT target AS target_listing_id,
       row_number() OVER (PARTITION BY target ORDER BY basis = 'city', score DESC, listing_id)::INT AS rank,
       listing_id, basis, score
FROM (FROM co_booked UNION ALL FROM nearby ANTI JOIN co_booked USING (target, listing_id)) QUALIFY rank <= 5"""

SIMILAR_LISTINGS = f"""{CURRENT_CTES}, {_GUEST_COUNTS_CTE},
scored AS (
    SELECT p.*, shared_guests / (a.guests + b.guests - shared_guests) AS jaccard
    FROM pairs p JOIN audiences a ON a.listing_id = p.target JOIN audiences b ON b.listing_id = p.listing_id)
SELECT target AS listing_id,
       row_number() OVER (PARTITION BY target ORDER BY jaccard DESC, shared_guests DESC, s.listing_id)::INT AS rank,
       s.listing_id AS similar_listing_id, shared_guests, jaccard
FROM scored s QUALIFY rank <= 5"""

CITY_AFFINITY = f"""{CURRENT_CTES},
visits AS (
    SELECT *, count(*) OVER (PARTITION BY country, city) AS guests
    FROM (SELECT DISTINCT guest_id, country, city FROM wide WHERE country NOT NULL AND city NOT NULL))
SELECT a.country AS country_a, a.city AS city_a, b.country AS country_b, b.city AS city_b, a.guests AS guests_a,
       b.guests AS guests_b, count(*) AS shared_guests,
       count(*) * (SELECT count(DISTINCT guest_id) FROM visits) / (a.guests * b.guests) AS lift
FROM visits a JOIN visits b ON a.guest_id = b.guest_id AND [a.country, a.city] < [b.country, b.city]
GROUP BY 1, 2, 3, 4, 5, 6"""

FREQUENT_LISTING_SETS = f"""{CURRENT_CTES}, {_GUEST_COUNTS_CTE},
frequent AS (FROM pairs WHERE shared_guests >= 5),
rules AS (
    SELECT target::VARCHAR AS if_listing_ids, f.listing_id, shared_guests AS support, guests AS given
    FROM frequent f JOIN audiences a ON a.listing_id = f.target
    UNION ALL
    SELECT f.target || ',' || f.listing_id, c.listing_id, count(*), f.shared_guests
    FROM frequent f JOIN links a ON a.listing_id = f.target
    JOIN links b ON b.listing_id = f.listing_id AND b.guest_id = a.guest_id
    JOIN links c ON c.guest_id = a.guest_id AND c.listing_id NOT IN (f.target, f.listing_id)
    WHERE f.target < f.listing_id GROUP BY ALL HAVING count(*) >= 5)
SELECT if_listing_ids, listing_id AS then_listing_id, support, support / given AS confidence,
       confidence * (SELECT count(DISTINCT guest_id) FROM links) / guests AS lift
FROM rules JOIN audiences USING (listing_id)"""

APPROX_SIMILAR_GUESTS = f"""{CURRENT_CTES},
sets AS (SELECT *, count(*) OVER (PARTITION BY guest_id) AS size FROM links QUALIFY size >= 3)
SELECT a.guest_id AS guest_a, b.guest_id AS guest_b, count(*) AS shared_listings,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.listing_id = b.listing_id AND a.guest_id < b.guest_id
GROUP BY a.guest_id, b.guest_id, a.size, b.size HAVING jaccard >= 0.5"""


def _route_requests_sql(route: str, param_expr: str) -> str:
    columns = f"request_id, {param_expr}, coalesce(top_n, 5) AS n"
    return f"(SELECT DISTINCT {columns} FROM api_requests WHERE route = '{route}')"


RECOMMEND_FOR_REQUESTS = f"""{CURRENT_CTES}
SELECT request_id, rank, {RECOMMENDATION_COLUMNS}
FROM {_route_requests_sql("recommend", "listing_id AS target")} JOIN ranked USING (target) LEFT JOIN listings USING (listing_id)
WHERE rank <= n"""

LISTING_DETAILS_FOR_REQUESTS = f"""
SELECT request_id, asked AS listing_id, details.listing_id IS NOT NULL AS found, details.* EXCLUDE (listing_id)
FROM {_route_requests_sql("listing", "listing_id::VARCHAR AS asked")}
LEFT JOIN ({LISTING_DETAILS_ALL}) details ON details.listing_id = asked"""

_CITY_SEARCH_CTES = f"""{CURRENT_CTES},
counts AS (SELECT listing_id, count(*) AS total_bookings FROM bookings GROUP BY 1),
found AS (
    SELECT *, row_number() OVER (PARTITION BY city_term ORDER BY total_bookings DESC, listing_id)::INT AS rank
    FROM listings JOIN counts USING (listing_id)
    JOIN (SELECT DISTINCT city_term FROM api_requests) ON contains(lower(city), lower(city_term)))"""

CITY_SEARCH_FOR_REQUESTS = f"""{_CITY_SEARCH_CTES}
SELECT request_id, rank, {LISTING_RESULT_COLUMNS}, total_bookings
FROM {_route_requests_sql("city", "city_term")} JOIN found USING (city_term) WHERE rank <= n"""

TOP_LISTINGS_FOR_CITIES = f"""{_CITY_SEARCH_CTES}
SELECT city_term, rank, {LISTING_RESULT_COLUMNS}, total_bookings FROM found WHERE rank <= 5"""
