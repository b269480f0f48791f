"""Gold layer: the wide table of bookings joined to listings and hosts, the dimensions and the fact table."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from stayflow.operators.history import scd2_snapshot, compute_scd2_changes
from stayflow.operators.joins import (
    JoinStep,
    JoinCondition,
    fits_broadcast,
    left_join_chain,
)
from stayflow.operators.ranking import latest_per_key
from stayflow.scratch import materialize

# Listing and host attributes in the wide table, in column order.
LISTING_ATTRIBUTES = (
    "host_id",
    "property_type",
    "room_type",
    "city",
    "country",
    "accommodates",
    "bedrooms",
    "bathrooms",
    "price_per_night",
    "price_per_night_tag",
    "price_per_person",
    "capacity_category",
    "bedroom_bathroom_ratio",
)
HOST_ATTRIBUTES = (
    "host_name",
    "host_since",
    "is_superhost",
    "response_rate",
    "response_rate_quality",
    "host_tier",
    "years_as_host",
)

WIDE_TABLE_JOINS = (
    JoinStep("bookings"),
    JoinStep(
        "listings",
        (*LISTING_ATTRIBUTES, "created_at"),
        to="bookings",
        on=["listing_id"],
        renamed={"created_at": "listing_created_at"},
    ),
    JoinStep(
        "hosts",
        (*HOST_ATTRIBUTES, "created_at"),
        to="listings",
        on=["host_id"],
        renamed={"created_at": "host_created_at"},
    ),
)

# Fact table columns in output order, grouped by source table.
FACT_JOINS = (
    JoinStep(
        "wide",
        (
            "booking_id",
            "listing_id",
            "guest_id",
            "host_id",
            "booking_date",
            "nights_booked",
            "total_amount",
            "total_fees",
            "service_fee",
            "cleaning_fee",
            "booking_status",
            "booking_duration_category",
            "price_per_night",
            "response_rate",
        ),
    ),
    JoinStep(
        "listings",
        (
            "property_type",
            "room_type",
            "city",
            "country",
            "accommodates",
            "price_per_night_tag",
            "price_per_person",
            "capacity_category",
            "valid_from",
            "valid_to",
        ),
        to="wide",
        on=["listing_id"],
        renamed={"valid_from": "listing_valid_from", "valid_to": "listing_valid_to"},
    ),
    JoinStep(
        "hosts",
        (
            "host_name",
            "is_superhost",
            "host_tier",
            "years_as_host",
            "response_rate_quality",
            "valid_from",
            "valid_to",
        ),
        to="wide",
        on=["host_id"],
        renamed={"valid_from": "host_valid_from", "valid_to": "host_valid_to"},
    ),
)


def wide_table(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Left join silver bookings to their current listing and host; unmatched columns are null.

    ``silver`` contains ``bookings``, ``listings`` and ``hosts``. If ``hosts`` is omitted, so are the host columns.
    """
    return left_join_chain(
        silver, [step for step in WIDE_TABLE_JOINS if step.table in silver]
    )


def inventory_from_wide_table(wide: DataFrame) -> DataFrame:
    """Return one row per booked listing, with its listing and host columns and ``total_bookings``."""
    dim_cols = {
        "listing_id",
        *LISTING_ATTRIBUTES,
        "listing_created_at",
        *HOST_ATTRIBUTES,
        "host_created_at",
    }
    return wide.groupBy(*(name for name in wide.columns if name in dim_cols)).agg(
        count("*").alias("total_bookings")
    )


def build_booked_inventory(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``inventory_from_wide_table(wide_table(silver))``, aggregating first to avoid joining every booking."""
    return wide_table(
        {
            **silver,
            "bookings": inventory_from_wide_table(
                silver["bookings"].select("listing_id")
            ),
        }
    )


def build_fact_table(
    wide: DataFrame, listing_history: DataFrame, host_history: DataFrame
) -> DataFrame:
    """Join each booking to the latest version of its listing and host, regardless of the booking date."""
    tables = {
        "wide": wide,
        "listings": latest_per_key(listing_history, ["listing_id"], ["updated_at"]),
        "hosts": latest_per_key(host_history, ["host_id"], ["updated_at"]),
    }
    if fits_broadcast(tables["listings"]) or fits_broadcast(tables["hosts"]):
        return left_join_chain(tables, FACT_JOINS)
    # Join both histories to the distinct (listing, host) pairs first, so the bookings are shuffled only once.
    base, *history_steps = FACT_JOINS
    same_host = [JoinCondition("host_id", "<=>", base.name, "host_id")]
    owners_step = JoinStep(
        "owners",
        ["host_id"],
        base.name,
        ["listing_id"],
        {"host_id": "_owner"},
        same_host,
    )
    tables["owners"] = materialize(wide.select("listing_id", "host_id").distinct())
    steps = [
        base,
        owners_step,
        *(replace(step, to=owners_step.name) for step in history_steps),
    ]
    return left_join_chain(tables, steps, gathering=[owners_step.name]).drop("_owner")


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension built from wide table columns, with a new version for each new ``updated_at``."""

    name: str
    key: str
    attributes: tuple[str, ...]
    updated_at: str

    def project(self, wide: DataFrame) -> DataFrame:
        """Select the dimension's columns from the wide table."""
        return wide.selectExpr(self.key, *self.attributes, self.updated_at)

    def changes(self, updates: DataFrame, history: DataFrame | None) -> DataFrame:
        """Return the versions to insert or expire in ``history``, given projected ``updates`` with one row per key."""
        return compute_scd2_changes(updates, history, self.key, self.updated_at)

    def snapshot(self, wide: DataFrame, history: DataFrame | None = None) -> DataFrame:
        """Apply a snapshot of the wide table and return the full updated history."""
        return scd2_snapshot(self.project(wide), history, self.key, self.updated_at)


BOOKING_ATTRIBUTES = (
    "listing_id",
    "guest_id",
    "booking_date",
    "nights_booked",
    "total_amount",
    "total_fees",
    "booking_status",
    "booking_duration_category",
)

DIM_BOOKINGS = Dimension("dim_bookings", "booking_id", BOOKING_ATTRIBUTES, "created_at")
DIM_LISTINGS = Dimension(
    "dim_listings", "listing_id", LISTING_ATTRIBUTES, "listing_created_at"
)
DIM_HOSTS = Dimension("dim_hosts", "host_id", HOST_ATTRIBUTES, "host_created_at")

DIMENSIONS = (DIM_BOOKINGS, DIM_LISTINGS, DIM_HOSTS)
