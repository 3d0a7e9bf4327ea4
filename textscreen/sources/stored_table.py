"""Parquet tables with atomic append, upsert and overwrite."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from textscreen.errors import ConfigurationError, InputError
from textscreen.sources.commits import CommitLog
from textscreen.sources.files import HadoopPath, join_path

COMPACTION_FAN_IN = 8
PART_PREFIX = "rows"


class StoredTable:
    """A merge-on-read table that writes one Parquet directory (a part) per change.

    ``merge`` combines rows that share a key into one row and must be associative, like sum, min
    and max. When it is provided, :meth:`add` is an upsert whose cost scales with the size of the
    change rather than the size of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark, self.path = spark, path
        self._merge = merge or (lambda df: df)
        self._log = CommitLog(spark, path)

    def exists(self) -> bool:
        return bool(self._log.current)

    @property
    def last_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self._log.current.get("batch", -1)

    @property
    def stream_id(self) -> str | None:
        """The ID of the stream that produced the committed micro-batches, if recorded."""
        return self._log.current.get("stream_id")

    def read(self) -> DataFrame:
        if not self.exists():
            raise InputError(f"No table is stored at {self.path}.")
        return self._read(self._log.current["parts"], self._log.current["schema"])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from :meth:`read`.

        ``table.replace(table.read())`` compacts all parts into one plain Parquet directory.
        """
        df = self._merge(df)
        self._commit([self._write(df, changes=1)], df.schema.jsonValue())

    def add(
        self, df: DataFrame, batch_id: int | None = None, stream_id: str | None = None
    ) -> None:
        """Merge ``df`` into the table, recording stream progress if ``batch_id`` is given."""
        df = self._merge(df)
        if (
            self.exists()
            and df.columns != StructType.fromJson(self._log.current["schema"]).names
        ):
            raise ConfigurationError(f"{self.path} holds another kind of table.")
        schema = df.schema.jsonValue()
        parts = [*self._log.current.get("parts", []), self._write(df, changes=1)]
        progress = (
            {} if batch_id is None else {"batch": batch_id, "stream_id": stream_id}
        )
        self._commit(self._compact(parts, schema), schema, **progress)

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded or uncommitted parts, for a retention job to delete.

        The table does not delete them because concurrent readers or writers may still use them.
        """
        active_dir_names = {
            part["folder"] for part in self._log.current.get("parts", [])
        }
        dir_names = HadoopPath(self._spark, self.path).names(f"{PART_PREFIX}-*")
        return [
            join_path(self.path, name)
            for name in dir_names
            if name not in active_dir_names
        ]

    def _compact(self, parts: list[dict], schema: dict) -> list[dict]:
        """Apply tiered compaction to trailing parts with equal change counts.

        This keeps the part count and write amplification logarithmic in the number of changes.
        """
        older_parts = parts[:-COMPACTION_FAN_IN]
        recent_parts = parts[-COMPACTION_FAN_IN:]
        change_counts = [part["changes"] for part in recent_parts]
        if change_counts.count(change_counts[0]) < COMPACTION_FAN_IN:
            return parts
        return self._compact(
            [
                *older_parts,
                self._write(self._read(recent_parts, schema), sum(change_counts)),
            ],
            schema,
        )

    def _read(self, parts: list[dict], schema: dict) -> DataFrame:
        df = self._log.read([part["folder"] for part in parts], schema)
        return self._merge(df) if len(parts) > 1 else df

    def _write(self, df: DataFrame, changes: int) -> dict:
        return {"folder": self._log.write(df, PART_PREFIX), "changes": changes}

    def _commit(self, parts: list[dict], schema: dict, **progress: object) -> None:
        self._log.commit(
            self._log.current | {"parts": parts, "schema": schema} | progress
        )
