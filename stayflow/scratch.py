"""Intermediate results that outlive any executor, kept in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from stayflow.files import PARQUET_CODEC, TemporaryFolder
from stayflow.session import temporary_setting

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, TemporaryFolder] = {}
_block_folder: ContextVar[TemporaryFolder] = ContextVar("block_folder")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayflow-"))
    return sc.getCheckpointDir()


def _scratch_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = TemporaryFolder(spark, _shared_folder(spark))
    return _block_folder.get(_application_folders[app_id]).path


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, scoped to the application or enclosing ``short_lived_scratch`` block."""
    return f"{_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Clean up intermediate results created in a ``with`` block on exit. Required for long-running streams."""
    folder = TemporaryFolder(spark, _shared_folder(spark))
    token = _block_folder.set(folder)
    try:
        yield
    finally:
        _block_folder.reset(token)
        folder.release()


@contextmanager
def freeing_disk(spark: SparkSession) -> Iterator[None]:
    """Open a ``short_lived_scratch`` block that also deletes each step's shuffle files as soon as the step finishes."""
    with short_lived_scratch(spark), temporary_setting(
        spark, _SHUFFLE_CLEANUP_KEY, "true"
    ):
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The result uses ``spark`` if given, or else the input's session.

    Unlike ``checkpoint()``, a Parquet copy gives Spark accurate size statistics for planning downstream joins.
    """
    spark = spark or rows.sparkSession
    return _materialize_to_parquet(rows, spark, scratch_path(spark, "rows"))


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job whose first argument is a DataFrame to materialize its result and clean up intermediate data.

    Shuffle files are deleted after each step, so the job only needs enough disk for its largest step.
    """

    @wraps(job)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = scratch_path(spark, "result")
        with freeing_disk(spark):
            return _materialize_to_parquet(job(rows, *args, **kwargs), spark, path)

    return wrapper


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, retaining only the latest ``keep`` checkpoints."""

    def __init__(self, keep: int = 1) -> None:
        self._keep = keep
        self._folders: deque[TemporaryFolder] = deque()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as the next checkpoint. The input may depend on any checkpoint that is still retained."""
        spark = rows.sparkSession
        folder = TemporaryFolder(spark, _scratch_folder(spark))
        checkpoint_df = _materialize_to_parquet(rows, spark, f"{folder.path}/rows")
        self._folders.append(folder)
        if len(self._folders) > self._keep:
            self._folders.popleft().release()
        return checkpoint_df


def _materialize_to_parquet(
    rows: DataFrame, spark: SparkSession, path: str
) -> DataFrame:
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
