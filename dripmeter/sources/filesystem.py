"""Path operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import SparkSession


class StorageError(RuntimeError):
    """Raised when stored data is missing, incomplete or in an invalid state for the job."""


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is interpreted the same way on every node."""
        filesystem, path = self.resolve()
        return filesystem.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        filesystem, path = self.resolve()
        return filesystem.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the folder does not exist."""
        filesystem, path = self.resolve()
        if not filesystem.exists(path):
            return []
        statuses = filesystem.listStatus(path, _glob_filter(self.spark, pattern))
        paths = _get_java_method(
            self.spark, "org.apache.hadoop.fs.FileUtil", "stat2Paths"
        )(statuses)
        return sorted(_base_names(self.spark, paths))

    def is_file(self) -> bool:
        filesystem, path = self.resolve()
        return filesystem.isFile(path)

    def read_bytes(self) -> bytes:
        filesystem, path = self._resolve_unchecked()
        with closing(filesystem.open(path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        filesystem, path = self._resolve_unchecked()
        with closing(filesystem.create(path)) as stream:
            stream.write(content)

    def make_folder(self) -> Location:
        filesystem, path = self.resolve()
        filesystem.mkdirs(path)
        return self

    def touch(self) -> None:
        """Create an empty marker file. It has no content, so it cannot be partially written."""
        filesystem, path = self._resolve_unchecked()
        filesystem.createNewFile(path)

    def move_to(self, target: Location) -> None:
        filesystem, path = self.resolve()
        if not filesystem.rename(path, target.resolve()[1]):
            raise StorageError(f"{self.path} could not be moved to {target.path}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        return _resolve_fs_and_path(self.spark, self.path)

    def _resolve_unchecked(self):
        """Like ``resolve``, but bypass local checksum files, which fail for some file names."""
        filesystem, path = self.resolve()
        checksum_fs_class = _get_java_class(
            self.spark, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        has_checksums = checksum_fs_class._java_lang_class.isInstance(filesystem)
        return filesystem.getRawFileSystem() if has_checksums else filesystem, path


def _base_names(spark: SparkSession, paths) -> list[str]:
    """Return the base names of a Java path array, fetched in bulk to avoid a JVM call per path."""
    joined_paths = _get_java_method(spark, "scala.Predef", "genericWrapArray")(
        paths
    ).mkString("\0")
    return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]


# The lookups below are cached: each is a JVM round trip, and none depends on stored data.
@lru_cache(maxsize=1024)
def _resolve_fs_and_path(spark: SparkSession, address: str):
    path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(address)
    return path.getFileSystem(_get_hadoop_conf(spark)), path


@lru_cache(maxsize=8)
def _get_hadoop_conf(spark: SparkSession):
    return spark._jsc.hadoopConfiguration()


@lru_cache(maxsize=64)
def _glob_filter(spark: SparkSession, pattern: str):
    return _get_java_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)


@lru_cache(maxsize=64)
def _get_java_method(spark: SparkSession, owner: str, name: str):
    return getattr(_get_java_class(spark, owner), name)


@lru_cache(maxsize=64)
def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
