"""Schema definitions for all inputs."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY_TYPE = DecimalType(12, 2)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Record schemas by source name. Each row is one version of a record, and the first column is the key.
RECORD_SCHEMAS = {
    "bookings": _schema(
        booking_id=StringType(),
        listing_id=LongType(),
        guest_id=StringType(),
        booking_date=DateType(),
        nights_booked=IntegerType(),
        booking_amount=MONEY_TYPE,
        service_fee=MONEY_TYPE,
        cleaning_fee=MONEY_TYPE,
        booking_status=StringType(),
        created_at=TimestampType(),
    ),
    "listings": _schema(
        listing_id=LongType(),
        host_id=LongType(),
        property_type=StringType(),
        room_type=StringType(),
        city=StringType(),
        country=StringType(),
        accommodates=IntegerType(),
        bedrooms=IntegerType(),
        bathrooms=IntegerType(),
        price_per_night=MONEY_TYPE,
        created_at=TimestampType(),
    ),
    "hosts": _schema(
        host_id=LongType(),
        host_name=StringType(),
        host_since=DateType(),
        is_superhost=BooleanType(),
        response_rate=IntegerType(),
        created_at=TimestampType(),
    ),
}

SOURCES = tuple(RECORD_SCHEMAS)

LINE_SCHEMA = _schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

REQUEST_SCHEMA = _schema(
    request_id=LongType(),
    requested_at=TimestampType(),
    route=StringType(),
    listing_id=LongType(),
    city_term=StringType(),
    top_n=IntegerType(),
)


def staging_schema(source: str) -> StructType:
    """Return a source's staging schema: the record columns plus ``load_date``."""
    return StructType([*RECORD_SCHEMAS[source], StructField("load_date", DateType())])


def file_schema(source: str) -> StructType:
    """Return the schema of a source's CSV export, in field order. Exports do not include ``guest_id``."""
    return StructType(
        [column for column in RECORD_SCHEMAS[source] if column.name != "guest_id"]
    )
