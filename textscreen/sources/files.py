"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, lit, replace, xxhash64

from textscreen.errors import ConfigurationError

READ_CHUNK_BYTES = 16 << 20
SPARK_OUTPUT_NAMES = "{part-*,_SUCCESS,_temporary,.*.crc,*=*}"


def join_path(base_dir: str, *segments: str) -> str:
    """Join path segments onto a base directory path or URI."""
    return posixpath.join(base_dir, *segments)


def unique_name(prefix: str) -> str:
    """Generate a file or directory name that is unique across runs."""
    return f"{prefix}-{uuid.uuid4().hex}"


def compute_data_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return the data file count and a hash of the files' names, sizes and modification times.

    The fingerprint changes when data is replaced or added. It excludes the base path and
    directory modification times, which object stores do not track.
    """
    base_path = HadoopPath(spark, path)
    if not base_path.exists():
        return []
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    relative_path = replace("path", lit(base_path.qualified()))
    metadata_hash = xxhash64(relative_path, "length", "modificationTime")
    return list(files_df.agg(count("*"), bit_xor(metadata_hash)).collect()[0])


class HadoopPath:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path or glob pattern matches any file or directory."""
        return bool(self._system.globStatus(self._path))

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file, or 1 for any other file."""
        if not self._path.getName().endswith(".parquet"):
            return 1
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        try:
            return len(
                reader.readFooter(self._system.getConf(), self._path).getBlocks()
            )
        except Py4JJavaError:
            # Let the scan report a corrupt file, since its error is more detailed.
            return 1

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last matching name, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def require_replaceable(self) -> None:
        """Raise ``ConfigurationError`` if the path contains anything but previous Spark output."""
        if not self.exists():
            return
        if self.is_file() or len(self._matches("*")) > len(
            self._matches(SPARK_OUTPUT_NAMES)
        ):
            raise ConfigurationError(
                f"{self._path.toString()} holds other files; not overwriting."
            )

    def remove_at_exit(self) -> None:
        """Mark the path for deletion on exit. Use only for scratch directories this run created."""
        self._system.deleteOnExit(self._path)

    def remove_now(self) -> None:
        """Delete the directory immediately, but only if :meth:`remove_at_exit` marked it."""
        if self._system.cancelDeleteOnExit(self._path):
            self._system.delete(self._path, True)

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return b"".join(
                iter(lambda: bytes(stream.readNBytes(READ_CHUNK_BYTES)), b"")
            )
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        temp_path = self._make_path(self._path.getParent(), unique_name("_draft"))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def _matches(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._make_path(self._path, pattern)) or ()
