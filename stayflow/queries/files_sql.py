"""DuckDB reference queries for the CSV ingestion jobs."""

from stayflow.queries.inputs_sql import (
    co_booking,
    fact,
    host_snapshots,
    layer_ctes,
    listing_snapshots,
)
from stayflow.sources.schemas import SOURCES, file_schema

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TYPES = {
    "int": ("INT", r"-?\d+"),
    "bigint": ("BIGINT", r"-?\d+"),
    "decimal(12,2)": ("DECIMAL(12, 2)", r"-?\d+(\.\d\d?)?"),
    "boolean": ("BOOLEAN", "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]"),
    "date": ("DATE", _DATE_PATTERN),
    "timestamp": ("TIMESTAMP", _DATE_PATTERN + r" ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"),
}


def _cast_sql(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    sql_type, pattern = _TYPES[data_type]
    year_check = (
        f" AND NOT starts_with({expr}, '0000')"
        if data_type in ("date", "timestamp")
        else ""
    )
    cast_expr = f"if(regexp_full_match({expr}, '{pattern}'){year_check}, TRY_CAST({expr} AS {sql_type}), NULL)"
    return (
        f"({cast_expr} AT TIME ZONE 'UTC')" if data_type == "timestamp" else cast_expr
    )


def _parse_source_ctes(source: str) -> str:
    """Build the CTEs ``checked_<source>`` (rejection reason per line) and ``staged_<source>`` (valid records)."""
    fields = [
        (f"texts[{index}]", field)
        for index, field in enumerate(file_schema(source), start=1)
    ]
    cast_exprs = ", ".join(
        f"{_cast_sql(expr, field.dataType.simpleString())} AS {field.name}"
        for expr, field in fields
    )
    cast_failure_cases = " ".join(
        f"WHEN {expr} NOT NULL AND {field.name} IS NULL THEN '{field.name}'"
        for expr, field in fields
    )
    return f"""
split_{source} AS (
    SELECT *, regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') AS well_quoted,
           [nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1)] AS texts
    FROM {source}_csv WHERE line_no <> 1 AND line_text <> ''),
checked_{source} AS (
    SELECT *, CASE WHEN NOT well_quoted THEN 'quoting' WHEN len(texts) <> {len(fields)} THEN 'field_count'
                   WHEN misfit NOT NULL THEN 'value' END AS reason
    FROM (SELECT *, CASE {cast_failure_cases} END AS misfit FROM (SELECT *, {cast_exprs} FROM split_{source}))),
staged_{source} AS (SELECT {", ".join(file_schema(source).fieldNames())} FROM checked_{source} WHERE reason IS NULL)"""


STAGING_CTES = "WITH " + ",".join(map(_parse_source_ctes, SOURCES))
_PIPELINE_CTES = f"{STAGING_CTES}, {layer_ctes(source='(SELECT *, NULL::VARCHAR AS guest_id FROM staged_{})')}, {co_booking()}"

LOAD_BOOKINGS_CSV = f"{STAGING_CTES} SELECT * FROM staged_bookings"
LOAD_LISTINGS_CSV = f"{STAGING_CTES} SELECT * FROM staged_listings"
LOAD_HOSTS_CSV = f"{STAGING_CTES} SELECT * FROM staged_hosts"

CSV_REJECTED_LINES = STAGING_CTES + " UNION ALL ".join(f"""
SELECT '{source}' AS source, file_name, line_no, reason, if(reason = 'value', misfit, NULL) AS bad_column, line_text
FROM checked_{source} WHERE reason NOT NULL""" for source in SOURCES)

FILES_TO_FACT = f"{_PIPELINE_CTES} {fact('wide', listing_snapshots('wide'), host_snapshots('wide'))}"

FILES_TO_RECOMMENDATIONS = f"""{_PIPELINE_CTES}
SELECT rank, listing_id::VARCHAR AS listing_id, city, property_type, room_type, price_per_night_tag AS price_tag,
       shared_guests
FROM ranked LEFT JOIN listings USING (listing_id) WHERE target = (FROM busiest) AND rank <= 5"""
