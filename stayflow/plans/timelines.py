"""History tables rebuilt from all source versions, including late arrivals and changes between snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    to_date,
    trunc,
    unix_micros,
    when,
)

from stayflow.functions.bookings import CONFIRMED, has_status
from stayflow.functions.common import safe_divide
from stayflow.operators.history import (
    as_of_join,
    is_current_version,
    build_version_history,
)
from stayflow.operators.joins import JoinStep, JoinCondition, left_join_chain, lookup
from stayflow.plans.gold import LISTING_ATTRIBUTES
from stayflow.plans.silver import HOSTS, LISTINGS, Entity
from stayflow.scratch import materialize


def _handover_host_join_step(role: str) -> JoinStep:
    return JoinStep(
        "host_versions",
        ("host_name", "host_tier"),
        alias=f"{role}_host",
        where=(
            JoinCondition("host_id", "=", "handovers", f"{role}_host_id"),
            JoinCondition("day", "=", "handovers", "day"),
            JoinCondition("since", "<=", "handovers", "instant"),
            JoinCondition("until", ">", "handovers", "instant"),
        ),
        renamed={"host_name": f"{role}_host_name", "host_tier": f"{role}_host_tier"},
    )


HANDOVER_JOINS = (
    JoinStep("handovers"),
    _handover_host_join_step("old"),
    _handover_host_join_step("new"),
    JoinStep(
        "takings",
        ("total_bookings", "confirmed_revenue"),
        to="handovers",
        on=["listing_id", "changed_at"],
    ),
)


def _get_enriched_versions(entity: Entity, df: DataFrame) -> DataFrame:
    return entity.enrich(entity.versions(df), None)


def build_listing_history(listings: DataFrame) -> DataFrame:
    """Return every valid version in the source ``listings`` with its version number and validity interval."""
    versions = build_version_history(
        _get_enriched_versions(LISTINGS, listings), "listing_id", "created_at"
    )
    return versions.selectExpr(
        "listing_id",
        "int(version_no) AS version_no",
        *LISTING_ATTRIBUTES,
        "valid_from",
        "valid_to",
    )


def get_price_changes(listings: DataFrame) -> DataFrame:
    """Return each nightly price change in the source ``listings`` with the old and new price and price band."""
    prices = _get_enriched_versions(LISTINGS, listings).selectExpr(
        "listing_id",
        "created_at AS changed_at",
        "price_per_night AS price",
        "price_per_night_tag AS tag",
    )
    changes = build_version_history(
        prices, "listing_id", "changed_at", remember=["price", "tag"]
    ).where("price != previous.price")
    return changes.select(
        "listing_id",
        "changed_at",
        col("previous.price").alias("old_price"),
        col("price").alias("new_price"),
        safe_divide("price", "previous.price").alias("change_ratio"),
        col("previous.tag").alias("old_tag"),
        col("tag").alias("new_tag"),
    )


def count_tier_transitions(hosts: DataFrame) -> DataFrame:
    """Count tier transitions and distinct hosts in the source ``hosts`` by month, old tier and new tier."""
    tiers = _get_enriched_versions(HOSTS, hosts).select(
        "host_id", "created_at", "host_tier"
    )
    return (
        build_version_history(tiers, "host_id", "created_at", remember=["host_tier"])
        .where("host_tier != previous.host_tier")
        .groupBy(
            trunc("created_at", "month").alias("month_start"),
            col("previous.host_tier").alias("from_tier"),
            col("host_tier").alias("to_tier"),
        )
        .agg(count("*").alias("n_moves"), count_distinct("host_id").alias("n_hosts"))
    )


def handovers(
    silver_bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Return each ownership change in the source ``listings`` with both hosts' name and tier as of the change.

    Booking counts and confirmed revenue cover bookings made from the change date to the day before the next change.
    """
    owners = LISTINGS.versions(listings).selectExpr(
        "listing_id", "created_at AS changed_at", "host_id"
    )
    changes = build_version_history(
        owners, "listing_id", "changed_at", remember=["host_id"]
    ).where("host_id != previous.host_id")
    host_id_exprs = "previous.host_id AS old_host_id", "host_id AS new_host_id"
    changes = changes.selectExpr("listing_id", "changed_at", *host_id_exprs)
    ownership_periods = build_version_history(
        materialize(changes), "listing_id", "changed_at"
    ).select(
        unix_micros("changed_at").alias("instant"),
        *changes.columns,
        to_date("changed_at").alias("day"),
        when(~is_current_version(), col("valid_to")).alias("held_until"),
    )
    ownership_periods = materialize(ownership_periods)

    revenue = F.sum(when(has_status(CONFIRMED), col("total_amount")))
    daily_totals = silver_bookings.groupBy("listing_id", "booking_date").agg(
        count("*").alias("n"), revenue.alias("revenue")
    )
    daily_totals = materialize(
        daily_totals.join(
            ownership_periods.select("listing_id").distinct(), "listing_id"
        )
    )
    attributed_totals = as_of_join(
        daily_totals,
        ownership_periods.select("listing_id", "changed_at"),
        "listing_id",
        "booking_date",
        "changed_at",
    )
    agg_exprs = F.sum("n").alias("total_bookings"), F.sum("revenue").alias(
        "confirmed_revenue"
    )

    host_days = ownership_periods.selectExpr(
        "explode(array(old_host_id, new_host_id)) AS host_id", "day"
    ).distinct()
    tables = {
        "handovers": ownership_periods,
        "host_versions": materialize(_host_versions_by_day(hosts, host_days)),
        "takings": attributed_totals.groupBy("listing_id", "changed_at").agg(
            *agg_exprs
        ),
    }
    return left_join_chain(tables, HANDOVER_JOINS).selectExpr(
        "listing_id",
        "changed_at",
        "held_until",
        *(
            f"{role}_host_{attribute}"
            for role in ("old", "new")
            for attribute in ("id", "name", "tier")
        ),
        "coalesce(total_bookings, 0) AS total_bookings",
        "CAST(coalesce(confirmed_revenue, 0) AS decimal(38, 2)) AS confirmed_revenue",
    )


def _host_versions_by_day(hosts: DataFrame, host_days: DataFrame) -> DataFrame:
    """Return the versions in effect per ``host_id`` and ``day``, with ``since`` and ``until`` in epoch microseconds.

    These are the version valid at the start of the day and those created during it. Adding the day to the join key
    therefore limits fan-out, regardless of the length of the host's history.
    """
    profiles = _get_enriched_versions(HOSTS, hosts).select(
        "host_id", "created_at", "host_name", "host_tier"
    )
    # A version with a null timestamp has no lower validity bound.
    interval_exprs = (
        f"coalesce(unix_micros(valid_from), {-(2**63)}) AS since",
        "unix_micros(valid_to) AS until",
    )
    versions = materialize(
        build_version_history(profiles, "host_id", "created_at").selectExpr(
            *profiles.columns, *interval_exprs
        )
    )
    intraday_versions = lookup(
        versions.withColumn("day", to_date("created_at")),
        host_days,
        ["host_id", "day"],
        "left_semi",
    )
    start_of_day_versions = as_of_join(
        host_days.withColumn("eve", date_sub("day", 1)),
        versions,
        "host_id",
        "eve",
        "created_at",
    )
    return intraday_versions.unionByName(
        start_of_day_versions.where("since IS NOT NULL").drop("eve")
    )


def bookings_as_of(
    silver_bookings: DataFrame, listings: DataFrame, hosts: DataFrame
) -> DataFrame:
    """Enrich each booking with the price, owner and host tier from the source versions as of its booking date.

    Both as-of joins run on distinct listing and date pairs, so the bookings themselves are joined only once.
    """
    bookings = materialize(
        silver_bookings.select(
            "booking_id", "listing_id", "booking_date", "total_amount"
        )
    )
    listing_columns = [
        "host_id",
        "price_per_night",
        "price_per_night_tag",
        "listing_valid_from",
    ]
    host_columns = ["is_superhost", "host_tier", "host_valid_from"]
    listing_versions = _get_enriched_versions(LISTINGS, listings).withColumnRenamed(
        "created_at", "listing_valid_from"
    )
    host_versions = _get_enriched_versions(HOSTS, hosts).withColumnRenamed(
        "created_at", "host_valid_from"
    )

    listing_days = bookings.select("listing_id", "booking_date").distinct()
    listing_versions = listing_versions.select("listing_id", *listing_columns)
    listing_days = materialize(
        as_of_join(
            listing_days,
            listing_versions,
            "listing_id",
            "booking_date",
            "listing_valid_from",
        )
    )
    listing_days = as_of_join(
        listing_days,
        host_versions.select("host_id", *host_columns),
        "host_id",
        "booking_date",
        "host_valid_from",
    )
    enriched_bookings = lookup(bookings, listing_days, ["listing_id", "booking_date"])
    return enriched_bookings.select(*bookings.columns, *listing_columns, *host_columns)
