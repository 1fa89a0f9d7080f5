"""Scratch folders on the cluster's shared storage."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from dripmeter.session import is_local
from dripmeter.sources.filesystem import Location, StorageError
from dripmeter.sources.tables import save

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_created_folders: set[str] = set()


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named in ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not is_local(spark):
        raise StorageError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Location(spark, _get_local_scratch_root())


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create an empty, uniquely named scratch folder."""
    folder = (
        get_scratch_root(spark) / "dripmeter" / f"{purpose}-{uuid.uuid4().hex}"
    ).make_folder()
    _created_folders.add(folder.path)
    return folder


def discard(location: Location) -> None:
    """Recursively delete a scratch folder or a path inside it.

    Raises ``StorageError`` unless ``create_scratch_folder`` created the folder in this process.
    """
    segments = location.path.split("/")
    if ".." in segments or _created_folders.isdisjoint(
        accumulate(segments, "{}/{}".format)
    ):
        raise StorageError(
            f"{location.path} was not made by this run, and is not removed"
        )
    filesystem, path = location.resolve()
    filesystem.delete(path, True)
    _created_folders.discard(location.path)


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[Location]:
    """Yield a new scratch folder and delete it on exit."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        discard(folder)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` to shared storage, so it is computed once and survives executor loss."""
    return save(df, create_scratch_folder(df.sparkSession, purpose) / "rows")


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="dripmeter-")
