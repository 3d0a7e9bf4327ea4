"""Shared storage for intermediate results that must survive executor loss."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from textscreen.errors import ConfigurationError
from textscreen.session import is_local
from textscreen.sources.files import HadoopPath, join_path, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Folders created so far by each active CheckpointChain step in this thread.
_active_steps: ContextVar[tuple[list[HadoopPath], ...]] = ContextVar(
    "open_steps", default=()
)


@functools.cache
def _get_temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="textscreen-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder that
    lasts as long as this process.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return _get_temporary_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return join_path(get_shared_folder(spark), unique_name(prefix))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, to avoid recomputing it on reuse.

    The new subfolder is deleted on application exit, or earlier by a :class:`CheckpointChain`.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "intermediate")
    df.write.parquet(path)
    folder = HadoopPath(spark, path)
    folder.remove_at_exit()
    for step_folders in _active_steps.get():
        step_folders.append(folder)
    return spark.read.schema(df.schema).parquet(path)


class CheckpointChain:
    """A sequence of steps, each reading only the previous step's materialized output.

    The shared folder retains the checkpoints of at most two steps at a time.
    """

    def __init__(self):
        self._previous: list[HadoopPath] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        """Track this step's :func:`materialize` output; on success, delete the previous step's."""
        step_folders: list[HadoopPath] = []
        token = _active_steps.set((*_active_steps.get(), step_folders))
        try:
            yield
        finally:
            _active_steps.reset(token)
        for folder in self._previous:
            folder.remove_now()
        self._previous = step_folders
