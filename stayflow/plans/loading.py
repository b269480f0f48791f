"""Ingestion of landed CSV files into typed staging tables, with malformed lines quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from stayflow.scratch import cached, materialize
from stayflow.session import configure
from stayflow.sources.csv_files import (
    accepted_records,
    validate_lines,
    number_lines,
    rejected_lines,
)
from stayflow.sources.schemas import RECORD_SCHEMAS, file_schema
from stayflow.sources.tables import Table


class ChangedFileError(ValueError):
    """Raised when a file's size or modification time has changed since it was loaded."""


def _filter_new_files(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows from files not yet in ``table``, preserving partitioning and row order."""
    if not table.exists():
        return df
    loaded_paths = materialize(table.read().select("file_path").distinct())
    return df.join(broadcast(loaded_paths), "file_path", "left_anti").select(
        *df.columns
    )


class FileLoader:
    """Loader for one source's CSV files. Each file is identified by its full path and loaded only once.

    Attributes:
        staging: Valid records, each with its ``file_path``.
        quarantine: Malformed lines, each with its ``file_path``.
        register: Manifest of the path, name, ``file_version`` and ``load_no`` of each file read from storage.
    """

    def __init__(self, spark: SparkSession, root: str, source: str) -> None:
        self.source = source
        self.staging = Table(configure(spark), f"{root}/staging/{source}")
        self.quarantine = Table(spark, f"{root}/quarantine/{source}_lines")
        self.register = Table(spark, f"{root}/staging/{source}_files")

    def load(self, lines: DataFrame) -> None:
        """Load the new files in ``lines``. If a loaded file has changed, raise ``ChangedFileError`` and load nothing.

        ``lines`` is either the output of ``scan_lines`` or ``read_lines``, or has the columns ``file_name``,
        ``line_no`` and ``line_text``, in which case the file name is used as the path. Line numbering copies the data,
        so it is done only for new files. Staging is written last and determines which files are new, so an interrupted
        load is safe to retry.
        """
        if "file_path" in lines.columns:
            self._enter_in_register(lines)
        else:
            lines = lines.withColumn("file_path", col("file_name"))
        new_lines = _filter_new_files(lines, self.staging)
        numbered = (
            new_lines if "line_no" in new_lines.columns else number_lines(new_lines)
        )
        with cached(validate_lines(numbered, file_schema(self.source))) as validated:
            self.quarantine.append(
                _filter_new_files(rejected_lines(validated), self.quarantine)
            )
            self.staging.append(accepted_records(validated).drop("file_name"))

    def records(self) -> DataFrame:
        """Return the staged rows with only the columns of the file schema."""
        return self.staging.read().drop("file_path")

    def as_source(self) -> DataFrame:
        """Return the staged rows in the warehouse source schema, plus ``file_path``. Missing fields are null."""
        staged = self.staging.read()
        typed_nulls = {
            field.name: lit(None).cast(field.dataType)
            for field in RECORD_SCHEMAS[self.source]
        }
        fields = (
            name if name in staged.columns else null_col.alias(name)
            for name, null_col in typed_nulls.items()
        )
        return staged.select(*fields, "file_path")

    def _enter_in_register(self, lines: DataFrame) -> None:
        files = materialize(
            lines.select("file_path", "file_name", "file_version").distinct()
        )
        last_load_no = 0
        if self.register.exists():
            manifest = self.register.read()
            loaded_versions = manifest.selectExpr(
                "file_path", "file_version AS loaded_version"
            )
            changed = (
                files.join(loaded_versions, "file_path")
                .where("file_version != loaded_version")
                .first()
            )
            if changed:
                raise ChangedFileError(
                    f"{changed.file_path} was loaded with {changed.loaded_version} and now has {changed.file_version}; "
                    "deliver new rows in a new file or folder"
                )
            files = files.join(manifest, "file_path", "left_anti")
            last_load_no = self.register.next_version()
        self.register.append(files.withColumn("load_no", lit(last_load_no + 1)))
