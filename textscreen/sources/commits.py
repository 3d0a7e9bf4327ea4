"""Atomic commits to a directory.

Data is written to new subdirectories and becomes visible only when a versioned JSON commit record
references it. If a job fails midway, the previous commit stays current; nothing is overwritten.
Models, training progress and incrementally maintained tables are all published this way.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textscreen.sources.files import HadoopPath, join_path, unique_name

COMMITS_FOLDER = "_commits"


class CommitLog:
    """A directory's commit log, as of the time it was opened.

    Supports a single writer: a commit fails if another writer has committed in the meantime.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        latest_file = HadoopPath(spark, join_path(folder, COMMITS_FOLDER)).last_name(
            "[0-9]*.json"
        )
        self._version = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.current: dict = (
            json.loads(self._record(self._version).read_bytes()) if latest_file else {}
        )

    def _record(self, version: int) -> HadoopPath:
        return HadoopPath(
            self._spark, join_path(self._folder, COMMITS_FOLDER, f"{version:012}.json")
        )

    def commit(self, record: dict) -> None:
        """Commit ``record`` as the next version."""
        content = json.dumps(record, indent=2)
        self._record(self._version + 1).create(content.encode())
        self._version += 1
        self.current = json.loads(content)

    def write(self, df: DataFrame, prefix: str) -> str:
        """Stage ``df`` in a new subdirectory and return its name for use in a later commit."""
        dir_name = unique_name(prefix)
        df.write.parquet(join_path(self._folder, dir_name))
        return dir_name

    def read(self, dir_names: list[str], schema: dict) -> DataFrame:
        """Read subdirectories created by :meth:`write`; ``schema`` is in Spark's JSON format."""
        paths = [join_path(self._folder, dir_name) for dir_name in dir_names]
        return self._spark.read.schema(StructType.fromJson(schema)).parquet(*paths)
