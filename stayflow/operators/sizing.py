"""Partition sizing that keeps a job's tasks small regardless of input size."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import wraps

from pyspark.sql import DataFrame

from stayflow.operators.joins import get_max_input_bytes
from stayflow.scratch import frees_scratch
from stayflow.session import shuffle_partitions, temporary_setting

# Maximum compressed bytes that a task reads from files or coalesced shuffle partitions.
TASK_BYTES = 8 << 20
_TASK_SIZES = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Input bytes per shuffle partition.
PARTITION_BYTES = 4 << 20


def in_small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap ``job`` with ``frees_scratch`` and scale its task count with the size of its first argument.

    Intended for jobs that fan out their input rows. Spark sizes tasks by compressed bytes, which greatly
    underestimates the in-memory size of rows that hold only a few IDs.
    """
    job_with_cleanup = frees_scratch(job)

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        input_bytes = get_max_input_bytes(df)
        to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
        settings = {
            name: min(to_bytes(spark.conf.get(name)), TASK_BYTES)
            for name in _TASK_SIZES
        }
        # Spark reports defaultSizeInBytes when the input size is unknown.
        if (
            input_bytes
            < spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
        ):
            settings["spark.sql.shuffle.partitions"] = max(
                shuffle_partitions(spark), input_bytes // PARTITION_BYTES
            )
        with ExitStack() as stack:
            for name, value in settings.items():
                stack.enter_context(temporary_setting(spark, name, str(value)))
            return job_with_cleanup(df, *args, **kwargs)

    return wrapper
