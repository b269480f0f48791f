"""Streaming job that responds to lookup requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from stayflow.recommend.requests import RequestHandler, summarize_responses
from stayflow.scratch import materialize
from stayflow.sources.tables import Table
from stayflow.streaming.base import StreamJob


class RequestResponseStream(StreamJob):
    """Deduplicates requests by id and appends each full response to a response table exactly once.

    Request ids stay in state indefinitely, so late requests are never dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, handler: RequestHandler
    ) -> None:
        super().__init__(spark, folder, Table(spark, f"{folder}/responses"))
        self._desk = handler

    def prepare(self, stream: DataFrame) -> DataFrame:
        self._desk.prepare()
        return stream.dropDuplicates(["request_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Use the job's session: stateful streams disable adaptive query execution in the micro-batch's own session.
        self.output.append(
            self._desk.responses(materialize(batch, self.spark)), batch_id
        )

    def result(self) -> DataFrame:
        return summarize_responses(self.output.read())
