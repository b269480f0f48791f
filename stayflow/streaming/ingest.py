"""Streaming ingestion of CSV files into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from stayflow.scratch import cached
from stayflow.session import configure
from stayflow.sources.csv_files import (
    FILE_COLUMNS,
    accepted_records,
    validate_lines,
    with_file_metadata,
    number_lines,
    rejected_lines,
)
from stayflow.sources.schemas import file_schema
from stayflow.sources.tables import Table
from stayflow.streaming.base import StreamJob


def read_line_stream(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files that arrive in ``folder`` or its subdirectories."""
    reader = configure(spark).readStream.option("recursiveFileLookup", "true")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    ).text(folder)


class CsvIngest(StreamJob):
    """Appends each file from ``read_line_stream`` to bronze exactly once, and quarantines its malformed lines.

    New data is detected by file rather than by timestamp, so unlike a batch run this keeps late and undated rows.
    """

    def __init__(
        self, spark: SparkSession, folder: str, source: str = "bookings"
    ) -> None:
        super().__init__(spark, folder, Table(spark, f"{folder}/bronze"))
        self._schema = file_schema(source)
        self.quarantine = Table(spark, f"{folder}/quarantine")

    def tables(self) -> list[Table]:
        return [self.quarantine, self.output]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_file_metadata(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(validate_lines(number_lines(batch), self._schema)) as validated_df:
            self.quarantine.append(rejected_lines(validated_df), batch_id)
            self.output.append(accepted_records(validated_df), batch_id)

    def result(self) -> DataFrame:
        if not self.output.exists():
            return self.spark.createDataFrame([], self._schema)
        return self.output.read().drop(*FILE_COLUMNS)
