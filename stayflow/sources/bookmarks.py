"""Job bookmarks that track incremental read progress through source tables."""

from collections.abc import Mapping
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import SparkSession

from stayflow.files import finished_folders, path_exists, write_new_file


class Bookmark:
    """Tracks each table's next unread version in the name of a folder under ``path`` with a ``_SUCCESS`` marker.

    A job advances the bookmark after committing its own write. If it fails in between, it reprocesses the same changes.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def versions(self) -> dict[str, int]:
        """Return the next unread version by table name. Tables that have never been read are omitted."""
        entries = (
            entry
            for folder in finished_folders(self.spark, self.path)
            for entry in parse_qsl(folder)
        )
        return dict(sorted((name, int(version)) for name, version in entries))

    def move(self, versions: Mapping[str, int]) -> None:
        """Advance the bookmark to ``versions``, marking all earlier versions as read."""
        marker_path = f"{self.path}/{urlencode(sorted(versions.items()))}/_SUCCESS"
        if not path_exists(self.spark, marker_path):
            write_new_file(self.spark, marker_path, b"")
