"""Spark session setup and input table loading for corpus jobs."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import stayflow
from stayflow.files import write_new_file
from stayflow.scratch import scratch_path

# Python workers hold a few copies of each batch while processing it, so the batch size determines their memory usage.
ARROW_BATCH_BYTES = 4 << 20

_apps_with_library: set[str] = set()


def prepare(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size for Python workers, and make this library importable on the executors."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))
    sc = spark.sparkContext
    if sc.applicationId not in _apps_with_library:
        sc.addPyFile(
            write_new_file(
                spark,
                f"{scratch_path(spark, 'stayflow')}.zip",
                _build_library_archive(),
            )
        )
        _apps_with_library.add(sc.applicationId)
    return spark


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Prepare the session and read ``<name>.parquet`` from ``input_dir``."""
    return prepare(spark).read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")


def _build_library_archive() -> bytes:
    package_dir = Path(stayflow.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    return buffer.getvalue()
