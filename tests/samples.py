"""Sample input data for the tests. All names, places and malformed lines are synthetic."""

import io
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stayflow.sources import schemas


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.fieldNames(), row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(list(rows), schema), schema)


def make_links_df(spark: SparkSession, links) -> DataFrame:
    return make_df(spark, sorted(links), "guest_id string, listing_id long")


def records(spark: SparkSession, source: str, csv_text: str) -> DataFrame:
    """Parse CSV text into a DataFrame with the source's schema. Empty fields become null."""
    schema = to_arrow_schema(schemas.RECORD_SCHEMAS[source])
    types = {**dict(zip(schema.names, schema.types)), "created_at": pa.timestamp("us")}
    table = pyarrow.csv.read_csv(
        io.BytesIO(
            "".join(
                f"{line.strip()}\n" for line in csv_text.strip().splitlines()
            ).encode()
        ),
        pyarrow.csv.ReadOptions(column_names=schema.names),
        convert_options=pyarrow.csv.ConvertOptions(
            column_types=types, strings_can_be_null=True, null_values=[""]
        ),
    )
    return spark.createDataFrame(table.cast(schema), schemas.RECORD_SCHEMAS[source])


# A dataset small enough to verify by hand, covering the boundary values of every business rule.
BOUNDARY_RECORDS = {
    "hosts": """
        1,Ana de Lis,2023-12-31,true,96,2024-01-01
        2,Bo Ek,2020-06-15,true,90,2024-01-01
        3,Cy Oh,2020-01-01,false,95,2024-01-01
        4,Cy Oh,2020-12-31,false,81,2024-01-01
        5,Di Wu,2018-03-01,,,2024-01-01
        6,,2019-01-01,false,60,2024-01-01
        7,Ed Ng,2015-05-05,false,80,2024-01-02""",
    "listings": """
        10,1,Condo,Private room,Paris,France,1,1,1,99.49,2024-01-01
        11,1,Condo,Entire home,Paris,France,2,2,0,99.50,2024-01-01
        12,2,House,Entire home,New Parisville,USA,4,5,4,199.50,2024-01-01
        13,3,House,Private room,Austin,USA,0,2,3,150.00,2024-01-01
        14,4,Loft,Entire home,,USA,,1,,200.00,2024-01-01
        15,6,Loft,Entire home,Lyon,France,2,1,1,2.01,2024-01-01
        16,5,Loft,Entire home,Lyon,France,5,3,2,0.00,2024-01-03
        17,7,House,Entire home,Austin,USA,5,3,2,300.00,2024-01-02
        18,,House,Entire home,Austin,USA,3,1,1,80.00,2024-01-01""",
    "bookings": """
        B1,10,G1,2024-02-01,1,100.00,10.00,5.00,confirmed,2024-02-01
        B2,10,G1,2024-02-02,2,100.00,10.00,,cancelled,2024-02-02
        B3,11,G2,2024-02-03,3,50.25,10.00,5.00,confirmed,2024-02-03
        B4,11,G1,2024-02-04,8,50.00,10.00,5.00,confirmed,2024-02-04
        B5,12,G2,2024-02-05,7,200.00,10.00,5.00,confirmed,2024-02-05
        B6,12,G0,2024-02-06,,200.00,10.00,5.00,confirmed,2024-02-06
        B7,13,G0,2024-02-07,10,150.00,10.00,5.00,confirmed,2024-02-07
        B8,14,G2,2024-02-08,2,200.00,10.00,5.00,Confirmed,2024-02-08
        B9,15,G0,2024-02-09,1,2.01,10.00,5.00,confirmed,2024-02-09
        B10,16,G1,2024-02-10,4,10.00,10.00,5.00,confirmed,2024-02-10
        B11,10,G0,2024-02-11,1,100.00,10.00,5.00,,2024-02-11
        B12,,G0,2024-02-01,1,100.00,10.00,5.00,confirmed,2024-02-01
        ,10,G0,2024-02-01,1,100.00,10.00,5.00,confirmed,2024-02-01""",
}


def make_boundary_sources(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        source: records(spark, source, csv_text)
        for source, csv_text in BOUNDARY_RECORDS.items()
    }


def _parse_decimals(text: str) -> list[Decimal]:
    return [Decimal(amount) for amount in text.split()]


_TIMES = [
    utc("2023-01-01") + timedelta(days=19 * step, minutes=minute)
    for step in range(38)
    for minute in (0, 30, 1439)
]
_LISTING_IDS = [7] * 12 + [
    9,
    10,
    100,
    -3,
    0,
    2**63 - 1,
    -(2**63),
    *range(5_000_000_000, 5_000_000_025),
]
_HOST_IDS = [1] * 6 + [*range(2, 12), 6_000_000_000]
_CITIES = ["Port Ysel"] * 4 + [
    "port ysel",
    " Port Ysel ",
    "Newport",
    "São Vel",
    "Зарск",
    "霧浜",
    "",
    'A, "B"',
    "5%_x",
    "ｚ",
    "😀",
]

# Candidate values per column, including each type's extremes. Low cardinality makes ties and duplicates common.
_COLUMN_VALUES = {
    "booking_id": ["hot"] * 120
    + [f"b{number}" for number in range(330)]
    + ["B1", "b1 ", "", "é|1"],
    "listing_id": _LISTING_IDS,
    "host_id": _HOST_IDS,
    "guest_id": ["agency"] * 12
    + [f"g{number}" for number in range(24)]
    + ["G1", "", "7", "GUEST_0001"],
    "booking_date": [timestamp.date() for timestamp in _TIMES],
    "nights_booked": [-1, 0, 1, 1, 2, 3, 7, 8, 14, 365],
    "booking_amount": _parse_decimals("0 -20 0.01 55.55 100 120.50 9999999999.99"),
    "service_fee": _parse_decimals("0 9.99 9999999999.99"),
    "cleaning_fee": _parse_decimals("0 25"),
    "booking_status": ["confirmed"] * 5
    + ["cancelled", "cancelled", "pending", "Confirmed", "confirmed ", ""],
    "created_at": [*_TIMES, utc("1899-12-31"), utc("1969-12-31 23:59:59.999999")],
    "property_type": ["Condo", "Condo", " condo ", "House", "\tLoft"],
    "room_type": ["Entire home", "Private room", "  "],
    "city": _CITIES,
    "country": ["Veld", "Veld", "Veld", "VELD", "Åsk"],
    "accommodates": [-1, 0, 1, 2, 3, 4, 5, 8, 2**31 - 1],
    "bedrooms": [0, 1, 2, 5, -(2**31)],
    "bathrooms": [0, 1, 3, 4, -1],
    "price_per_night": _parse_decimals(
        "0 -5 0.01 2.01 60 99.49 99.50 150 199.49 199.50 420 9999999999.99"
    ),
    "host_name": [
        "Io Pe",
        "Io_Pe",
        "Io!Pe",
        " Io  Pe",
        "",
        'Firm "Q", Ltd',
        "Ula Vo",
        "x" * 3000,
    ],
    "host_since": [date(1970, 1, 1), date(2023, 12, 31), date(2030, 1, 1)],
    "is_superhost": [True, False],
    "response_rate": [-5, 60, 61, 80, 81, 90, 91, 95, 96, 140],
}
_LOAD_DATES = [
    date(2023, 5, 1),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2025, 3, 1),
]
_ROW_COUNTS = {"bookings": 900, "listings": 110, "hosts": 45}
_MALFORMED_FIELDS = [
    "n/a",
    "$1",
    "2023-02-30",
    "9" * 20,
    '"open',
    'in"side',
    "a,b",
    " 1",
    "1.234",
    "2024-01-01 24:00:00",
]


def generate_dirty_records(source: str, seed: int = 0) -> list[tuple]:
    """Generate staging rows with nulls in every source column, skewed keys, ties, duplicates and late arrivals."""
    rng = random.Random(f"{source} {seed}")
    rows = []
    for _ in range(_ROW_COUNTS[source]):
        row = [
            None if rng.random() < 0.06 else rng.choice(_COLUMN_VALUES[name])
            for name in schemas.RECORD_SCHEMAS[source].names
        ]
        valid_load_dates = [
            day for day in _LOAD_DATES if row[-1] is None or day >= row[-1].date()
        ]
        for _ in range(rng.choice([1] * 9 + [2])):
            rows.append((*row, rng.choice(valid_load_dates[:1] * 8 + valid_load_dates)))
    return rows


def _csv_field(value) -> str:
    text = (
        ""
        if value is None
        else (
            value.strftime("%Y-%m-%d %H:%M:%S")
            if isinstance(value, datetime)
            else str(value)
        )
    )
    return (
        '"' + text.replace('"', '""') + '"'
        if "," in text or '"' in text or len(text) == 3
        else text
    )


def build_messy_csv_lines(source: str) -> list[tuple]:
    """Build numbered lines for three CSV files from ``generate_dirty_records``, some deliberately malformed."""
    rng = random.Random(source)
    columns = schemas.file_schema(source).names
    files = {
        f"{source}_{quarter}.csv": ["﻿" + ",".join(columns)]
        for quarter in ("2023q1", "2024q1", "2024q4")
    }
    for row in generate_dirty_records(source, seed=1):
        fields = [
            _csv_field(value)
            for name, value in zip(schemas.RECORD_SCHEMAS[source].names, row)
            if name in columns
        ]
        if rng.random() < 0.15:
            fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
        line = rng.choice(
            [",".join(fields)] * 40 + ["", ",".join(columns), ",".join(fields[1:])]
        )
        files[rng.choice(list(files))].append(line)
    return [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def build_messy_requests() -> list[tuple]:
    rng = random.Random("requests")
    routes = ["recommend", "listing", "city"] * 3 + [
        "hosts",
        "hosts",
        "stats",
        "Recommend",
        "city ",
    ]
    search_terms = [
        None,
        "",
        "p",
        "RT",
        "port",
        "PORT Y",
        "SÃO",
        "заР",
        "%",
        "_",
        "p.rt",
        "😀",
        " port",
        "nowhere " * 50,
    ]
    limits = [None, None, 1, 3, 20, 0, -1, 2**31 - 1]
    rows = [
        (
            request_id,
            utc("2025-01-01") + timedelta(hours=request_id),
            *map(
                rng.choice, (routes, [*_LISTING_IDS, None, 404], search_terms, limits)
            ),
        )
        for request_id in range(160)
    ]
    return rows + rows[::7]


def write_messy_tables(output_dir: Path) -> None:
    """Write all seven input tables to ``output_dir`` as Parquet files."""
    tables = {
        "api_requests": _to_arrow_table(build_messy_requests(), schemas.REQUEST_SCHEMA)
    }
    for source in schemas.SOURCES:
        tables[f"raw_{source}"] = _to_arrow_table(
            generate_dirty_records(source), schemas.staging_schema(source)
        )
        tables[f"{source}_csv"] = _to_arrow_table(
            build_messy_csv_lines(source), schemas.LINE_SCHEMA
        )
    for name, table in tables.items():
        pyarrow.parquet.write_table(table, output_dir / f"{name}.parquet")


def generate_random_edges(
    seed: int, guests: int = 60, listings: int = 40, agencies: int = 3
) -> set[tuple[str, int]]:
    """Generate skewed guest-listing edges.

    Half the guests book the same listing, and each agency books about half the listings.
    """
    rng = random.Random(seed)
    edges = {
        (f"g{guest}", rng.randrange(listings))
        for guest in range(guests)
        for _ in range(rng.randint(1, 4))
    }
    edges |= {(f"g{guest}", 5) for guest in range(0, guests, 2)}
    return edges | {
        (f"agency{agency}", listing)
        for agency in range(agencies)
        for listing in range(listings)
        if rng.random() < 0.5
    }
