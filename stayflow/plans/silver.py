"""Silver layer: the latest valid version of each booking, listing and host, enriched with derived columns."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from stayflow.functions import bookings, hosts, listings
from stayflow.functions.common import normalize_label
from stayflow.operators.ranking import latest_per_key
from stayflow.sources.schemas import RECORD_SCHEMAS


@dataclass(frozen=True)
class Entity:
    """Validation, deduplication and enrichment logic that turns one source's records into silver rows.

    Attributes:
        name: Source name.
        rules: Mapping from column name to the SQL predicate that a valid row must satisfy.
        enrich: Function that transforms deduplicated records into silver rows, given the run date.
    """

    name: str
    rules: Mapping[str, str]
    enrich: Callable[[DataFrame, date | None], DataFrame]

    @property
    def fields(self) -> list[str]:
        """Source column names, key first. Timestamp ties are broken by the greatest values in this column order."""
        return RECORD_SCHEMAS[self.name].fieldNames()

    @property
    def key(self) -> str:
        return self.fields[0]

    def valid(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass all validation rules."""
        return df.where(" AND ".join(self.rules.values()))

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest valid record for each key, without enrichment."""
        return latest_per_key(
            self.valid(df).selectExpr(*self.fields), [self.key], ["created_at"]
        )

    def versions(self, df: DataFrame) -> DataFrame:
        """Return the valid records deduplicated by key and ``created_at``, without enrichment."""
        return latest_per_key(
            self.valid(df).selectExpr(*self.fields), [self.key, "created_at"], []
        )

    def silver(self, df: DataFrame, as_of: date | None = None) -> DataFrame:
        """Validate, deduplicate and enrich ``df`` to produce silver rows."""
        return self.enrich(self.latest(df), as_of)


def fill_missing_guest_ids(
    df: DataFrame, n_guests: int = bookings.HASHED_GUESTS
) -> DataFrame:
    """Fill null ``guest_id`` values with a synthetic ID derived from ``booking_id``."""
    return df.withColumn(
        "guest_id", coalesce("guest_id", bookings.guest_id("booking_id", n_guests))
    )


def _enrich_bookings(versions: DataFrame, as_of: date | None) -> DataFrame:
    derived_cols = {
        "total_amount": bookings.total_amount("nights_booked", "booking_amount"),
        "total_fees": bookings.total_fees("service_fee", "cleaning_fee"),
        "booking_duration_category": bookings.duration_category("nights_booked"),
    }
    enriched = fill_missing_guest_ids(versions).withColumns(derived_cols)
    return enriched.selectExpr(
        "booking_id",
        "listing_id",
        "guest_id",
        "booking_date",
        "nights_booked",
        "booking_amount",
        "total_amount",
        "service_fee",
        "cleaning_fee",
        "total_fees",
        "booking_status",
        "booking_duration_category",
        "created_at",
    )


def _add_derived_columns(versions: DataFrame, derived_cols: Mapping) -> DataFrame:
    enriched = versions.withColumns(derived_cols)
    return enriched.selectExpr(
        *(name for name in enriched.columns if name != "created_at"), "created_at"
    )


def _enrich_listings(versions: DataFrame, as_of: date | None) -> DataFrame:
    derived_cols = {
        "price_per_night_tag": listings.price_tag("price_per_night"),
        "price_per_person": listings.price_per_person(
            "price_per_night", "accommodates"
        ),
        "capacity_category": listings.capacity_category("accommodates"),
        "bedroom_bathroom_ratio": listings.bedroom_bathroom_ratio(
            "bedrooms", "bathrooms"
        ),
    }
    return _add_derived_columns(versions, derived_cols)


def _enrich_hosts(versions: DataFrame, as_of: date | None) -> DataFrame:
    derived_cols = {
        "host_name": hosts.normalize_host_name("host_name"),
        "years_as_host": hosts.years_as_host("host_since", as_of),
        "response_rate_quality": hosts.response_rate_quality("response_rate"),
        "host_tier": hosts.host_tier("is_superhost", "response_rate"),
    }
    return _add_derived_columns(versions, derived_cols)


def _required(*columns: str) -> dict[str, str]:
    return {name: f"{name} IS NOT NULL" for name in columns}


BOOKINGS = Entity(
    "bookings",
    _required("booking_id", "listing_id", "booking_status"),
    _enrich_bookings,
)
LISTINGS = Entity(
    "listings",
    {**_required("listing_id", "host_id"), "price_per_night": "price_per_night > 0"},
    _enrich_listings,
)
HOSTS = Entity("hosts", _required("host_id", "host_name"), _enrich_hosts)

ENTITIES = {entity.name: entity for entity in (BOOKINGS, LISTINGS, HOSTS)}


def silver_bookings(df: DataFrame, n_guests: int = bookings.HASHED_GUESTS) -> DataFrame:
    """Return one silver row per booking. Bookings without a guest are assigned one of ``n_guests`` synthetic IDs."""
    return BOOKINGS.enrich(fill_missing_guest_ids(BOOKINGS.latest(df), n_guests), None)


def silver_listings(df: DataFrame) -> DataFrame:
    """Return one silver row per listing."""
    return LISTINGS.silver(df)


def silver_hosts(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one silver row per host, with ``years_as_host`` computed up to ``as_of`` (default: today)."""
    return HOSTS.silver(df, as_of)


def build_silver_layer(
    sources: Mapping[str, DataFrame], as_of: date | None = None
) -> dict[str, DataFrame]:
    """Build the silver table for each source, keyed by source name."""
    return {name: ENTITIES[name].silver(df, as_of) for name, df in sources.items()}


def stays(df: DataFrame) -> DataFrame:
    """Return the ``booking_id``, ``listing_id``, ``guest_id`` and ``booking_date`` of each silver booking.

    These columns come first in the tie-break order, so the rest cannot affect them and are neither read nor shuffled.
    """
    projected = BOOKINGS.valid(df).select(
        "booking_id", "listing_id", "guest_id", "booking_date", "created_at"
    )
    return fill_missing_guest_ids(
        latest_per_key(projected, ["booking_id"], ["created_at"])
    ).drop("created_at")


def get_previous_and_current_stays(df: DataFrame, was_loaded: Column) -> DataFrame:
    """Return the previous and current guests and listings of ``stays``, shuffling the bookings only once.

    ``before`` flags stays derived from the rows matching ``was_loaded``; ``now`` flags stays derived from all rows.
    """
    version = struct("created_at", "listing_id", "guest_id")
    version_aggs = F.max(when(was_loaded, version)).alias("old"), F.max(version).alias(
        "new"
    )
    latest = BOOKINGS.valid(df).groupBy("booking_id").agg(*version_aggs)
    exploded = latest.selectExpr(
        "*", "explode(IF(old != new, array(true, false), array(true))) AS now"
    )
    id_cols = (
        f"IF(now, new.{name}, old.{name}) AS {name}"
        for name in ("guest_id", "listing_id")
    )
    return fill_missing_guest_ids(
        exploded.selectExpr(
            "booking_id", *id_cols, "NOT now OR old <=> new AS before", "now"
        )
    )


def filter_by_nights(df: DataFrame, flag: int = 1) -> DataFrame:
    """Return multi-night stays if ``flag`` is 1, and single-night stays otherwise."""
    nights = col("nights_booked")
    return df.where(nights > 1 if flag == 1 else nights == 1)


def normalize_labels(listings_df: DataFrame) -> DataFrame:
    """Return each listing's normalized location and type labels, with a ``changed`` flag set if any was modified."""
    labels = ("city", "country", "property_type", "room_type")
    normalized = [normalize_label(name).alias(name) for name in labels]
    return listings_df.select(
        "listing_id",
        *normalized,
        (struct(*normalized) != struct(*labels)).alias("changed"),
    )
