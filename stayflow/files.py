"""File system helpers. They use the Hadoop FileSystem API, so they work with any storage Spark can read."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

# Spark's default codec compresses hex-encoded IDs poorly.
PARQUET_CODEC = "zstd"


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def finished_folders(spark: SparkSession, parent_dir: str) -> list[str]:
    """Return the sorted names of directories directly under ``parent_dir`` that contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _resolve_path(spark, f"{parent_dir}/*/_SUCCESS")
    statuses = fs.globStatus(marker_glob) or []
    return sorted(
        statuses[index].getPath().getParent().getName()
        for index in range(len(statuses))
    )


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches the given path or glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def write_new_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified path. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toString()


class TemporaryFolder:
    """A uniquely named temporary directory under ``parent_dir``, deleted on ``release`` or application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self.path = f"{parent_dir.rstrip('/')}/stayflow-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def release(self) -> None:
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
