"""Read input tables from a staging folder by logical name."""

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stayflow.session import configure
from stayflow.sources import schemas


@dataclass(frozen=True)
class Staging:
    """A folder of Parquet inputs: ``raw_<source>``, ``<source>_csv`` and ``api_requests``.

    Attributes:
        loaded_by: If set, rows with a later ``load_date`` are filtered out, reproducing the input of a past run.
    """

    spark: SparkSession
    folder: str
    loaded_by: date | None = None

    def __post_init__(self) -> None:
        configure(self.spark)

    def as_of(self, cutoff_date: date | None) -> "Staging":
        """Return a point-in-time view of staging as of the end of ``cutoff_date``."""
        return replace(self, loaded_by=cutoff_date)

    def scan_source(self, source: str) -> DataFrame:
        """Read all staged record versions of ``bookings``, ``listings`` or ``hosts``."""
        if source not in schemas.SOURCES:
            raise ValueError(
                f"Unknown source {source!r}; expected one of {', '.join(schemas.SOURCES)}"
            )
        df = self._read(f"raw_{source}", schemas.staging_schema(source))
        return (
            df
            if self.loaded_by is None
            else df.where(col("load_date") <= self.loaded_by)
        )

    def sources(self, *names: str) -> dict[str, DataFrame]:
        """Return DataFrames for the given sources, keyed by name. Defaults to all sources."""
        return {name: self.scan_source(name) for name in names or schemas.SOURCES}

    def lines(self, source: str) -> DataFrame:
        """Read the raw lines of a source's landed CSV files."""
        return self._read(f"{source}_csv", schemas.LINE_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the lookup service's request log."""
        return self._read("api_requests", schemas.REQUEST_SCHEMA)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
