"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stayflow.files import PARQUET_CODEC, finished_folders
from stayflow.session import run_in_parallel
from stayflow.streaming.base import StreamJob, read_parquet_stream


def split_into_batches(
    df: DataFrame, column: str, upper_bounds: Sequence
) -> list[DataFrame]:
    """Split ``df`` into ranges of a non-null column: one batch per inclusive upper bound, plus one for the rest."""
    value = col(column)
    lower_filters = [lit(True), *(value > bound for bound in upper_bounds)]
    upper_filters = [*(value <= bound for bound in upper_bounds), lit(True)]
    return [
        df.where(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]


def _only(streams: Mapping[str, DataFrame]) -> DataFrame:
    (stream,) = streams.values()
    return stream


def replay(
    job: StreamJob,
    sources: Mapping[str, Sequence[DataFrame]],
    combine: Callable[[Mapping[str, DataFrame]], DataFrame] = _only,
) -> DataFrame:
    """Feed each source's batches (see ``split_into_batches``) to the job in order, and return its result.

    Files are written under ``<job folder>/landing/<source>``, where live data can follow. The job stops after each
    batch and resumes from its checkpoint. Batches that have already been written are not written again.
    """
    landing_dirs = {name: f"{job.folder}/landing/{name}" for name in sources}

    def stage_batch(name: str, df: DataFrame, batch_name: str) -> DataFrame:
        if batch_name not in finished_folders(job.spark, landing_dirs[name]):
            df.write.parquet(
                f"{landing_dirs[name]}/{batch_name}",
                mode="append",
                compression=PARQUET_CODEC,
            )
        return read_parquet_stream(job.spark, landing_dirs[name], df.schema)

    for batch_index, batches in enumerate(zip(*sources.values(), strict=True)):
        staging_tasks = [
            partial(stage_batch, name, df, f"replay-{batch_index}")
            for name, df in zip(sources, batches)
        ]
        job.catch_up(
            combine(dict(zip(sources, run_in_parallel(job.spark, *staging_tasks))))
        )
    return job.result()
