"""SCD Type 2 snapshots, full version histories and as-of joins. Null timestamps sort as the oldest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    explode,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    md5,
    row_number,
    struct,
    to_date,
    unix_date,
    unix_micros,
)

from stayflow.operators.incremental import upsert
from stayflow.operators.joins import lookup
from stayflow.operators.ranking import latest_per_key

# Sentinel valid_to for current versions.
OPEN_END = "9999-12-31 00:00:00Z"


def _timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp")


def is_current_version(open_end: str = OPEN_END) -> Column:
    """Return a predicate that is true for current (open-ended) versions."""
    return col("valid_to") == _timestamp_literal(open_end)


def compute_scd2_changes(
    source: DataFrame,
    history: DataFrame | None,
    key: str,
    updated_at_col: str,
    open_end: str = OPEN_END,
) -> DataFrame:
    """Return the versions to open or close in ``history`` for a ``source`` snapshot with one row per key.

    A new key opens a version. A strictly newer ``updated_at_col`` closes the current version at that time and opens
    another; an equal or older one is ignored. Keys missing from the source stay open, and null keys are skipped.
    The result has the source columns plus ``scd_id``, ``updated_at``, ``valid_from`` and ``valid_to``.
    """
    timestamp = col(updated_at_col)
    timestamp_str = coalesce(unix_micros(timestamp).cast("string"), lit("undated"))
    incoming = source.where(isnotnull(key)).withColumns(
        {
            "scd_id": md5(concat_ws("|", key, timestamp_str)),
            "updated_at": timestamp,
            "valid_from": timestamp,
            "valid_to": _timestamp_literal(open_end),
        }
    )
    if history is None:
        return incoming

    version = struct(*incoming.columns)
    current = history.where(is_current_version(open_end)).select(
        key, version.alias("held")
    )
    new_updated_at = col("new.updated_at")
    current_updated_at = col("held.updated_at")
    is_newer = coalesce(new_updated_at > current_updated_at, new_updated_at.isNotNull())
    closed_version = col("held").withField("valid_to", new_updated_at)
    return (
        incoming.select(key, version.alias("new"))
        .join(current, key, "left")
        .where(isnull("held") | is_newer)
        .select(key, explode(array("new", closed_version)).alias("version"))
        .where(isnotnull("version"))
        # Select the join key rather than the struct field so Spark retains the output partitioning.
        .select(
            *(
                key if name == key else col("version")[name].alias(name)
                for name in incoming.columns
            )
        )
    )


def scd2_snapshot(
    source: DataFrame,
    history: DataFrame | None,
    key: str,
    updated_at_col: str,
    open_end: str = OPEN_END,
) -> DataFrame:
    """Apply the latest ``source`` row for each key to ``history`` and return the full updated history."""
    changes = compute_scd2_changes(
        latest_per_key(source, [key], [updated_at_col]),
        history,
        key,
        updated_at_col,
        open_end,
    )
    return changes if history is None else upsert(history, changes, ["scd_id"])


def build_version_history(
    versions: DataFrame, key: str, time_col: str, remember: Sequence[str] = ()
) -> DataFrame:
    """Build each key's chronological history from ``versions``, which has one row per key and ``time_col``.

    Adds ``version_no``, ``valid_from``, ``valid_to`` and ``previous``, a struct of the previous version's timestamp
    and ``remember`` columns that is null for the first version.

    To handle skew, no task processes all versions of a key. Versions are ordered within each day, and a daily summary
    row supplies the lag and lead values across day boundaries.
    """
    state = struct(time_col, *remember)
    epoch_day = coalesce(unix_date(to_date(time_col)), lit(-(2**31)))
    by_day = versions.withColumn("_day", epoch_day)

    daily_window = Window.partitionBy(key).orderBy("_day")
    day_boundaries = (
        by_day.groupBy(key, "_day")
        .agg(
            count("*").alias("versions"),
            F.min(time_col).alias("first_time"),
            F.max(state).alias("last_state"),
        )
        .select(
            key,
            "_day",
            (F.sum("versions").over(daily_window) - col("versions")).alias(
                "_versions_before"
            ),
            lag("last_state").over(daily_window).alias("_state_before"),
            lead("first_time").over(daily_window).alias("_time_after"),
        )
    )
    intraday_window = Window.partitionBy(key, "_day").orderBy(time_col)
    return by_day.join(day_boundaries, [key, "_day"]).select(
        *versions.columns,
        (col("_versions_before") + row_number().over(intraday_window)).alias(
            "version_no"
        ),
        col(time_col).alias("valid_from"),
        coalesce(
            lead(time_col).over(intraday_window),
            "_time_after",
            _timestamp_literal(OPEN_END),
        ).alias("valid_to"),
        coalesce(lag(state).over(intraday_window), "_state_before").alias("previous"),
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, time_col: str
) -> DataFrame:
    """Left-join each row to the version of its ``key`` in effect at the end of the day in ``date_col``.

    ``versions`` has one row per key and ``time_col``. Both sides are first aggregated to one row per key and day, so
    the work per key is bounded by the number of days, regardless of how many rows and versions it has.
    """
    state = struct(
        time_col, *(name for name in versions.columns if name not in (key, time_col))
    )
    changes = versions.select(
        key,
        to_date(time_col).alias(date_col),
        state.alias("state"),
        lit(False).alias("asked"),
    )
    lookup_keys = df.select(key, date_col, lit(True).alias("asked")).dropna()
    daily_states = (
        changes.unionByName(lookup_keys, allowMissingColumns=True)
        .groupBy(key, date_col)
        .agg(F.max("state").alias("state"), F.max("asked").alias("asked"))
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_states = daily_states.withColumn(
        "state", last("state", ignorenulls=True).over(fill_window)
    ).where("asked")
    return lookup(df, as_of_states.select(key, date_col, "state.*"), [key, date_col])


def cast_valid_to_as_string(df: DataFrame) -> DataFrame:
    """Format every ``valid_to`` column as a string, for clients such as pandas whose timestamps end before 9999."""
    valid_to_cols = [name for name in df.columns if name.endswith("valid_to")]
    return df.withColumns(
        {
            name: date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS")
            for name in valid_to_cols
        }
    )
