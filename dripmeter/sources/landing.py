"""Read and restore vendor files in the landing folder.

A JSON array is not splittable, so reads are parallelized per file.
"""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache, reduce

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dripmeter.functions.encodings import LENIENT_DECODING, decoded, detect_encoding
from dripmeter.schemas import TEXT, build_schema
from dripmeter.session import with_defaults
from dripmeter.sources.filesystem import Location
from dripmeter.sources.tables import empty

# Hadoop's suffix for a file that is still being copied.
IN_PROGRESS_SUFFIX = "._COPYING_"
# File names that Spark scans ignore, cannot open or treat as globs, in regex and glob form.
UNSCANNABLE_NAME_REGEX = r"\A[._]|[:*?\[\]{}\\]"
_UNSCANNABLE_NAME_GLOB = r"{.*,_*,*:*,*\**,*\?*,*\[*,*\]*,*\{*,*\}*,*\\*}"


@dataclass(frozen=True)
class LandedFiles:
    """A set of files: ``names`` lists them, and ``bodies`` has their name, encoding and content.

    Spark scans skip zero-byte files, so only ``names`` is guaranteed to include them.
    """

    names: DataFrame
    bodies: DataFrame

    def where(self, condition: Column) -> "LandedFiles":
        """Filter on ``file_name``. Excluded files are pruned from the scan and never opened."""
        return LandedFiles(self.names.where(condition), self.bodies.where(condition))


def get_read_conf(spark: SparkSession) -> dict[str, str]:
    return LENIENT_DECODING | {
        # Most vendor files are a few kilobytes. By default each task would read only 32 of them and
        # write a tiny Parquet file.
        "spark.sql.files.openCostInBytes": "128k",
        # By default Spark launches one task per input path just to look up the file size.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


def list_landed_files(folder: Location, pattern: str = "*") -> list[str]:
    return [
        name for name in folder.names(pattern) if not name.endswith(IN_PROGRESS_SUFFIX)
    ]


def list_unscannable_files(folder: Location) -> list[str]:
    return list_landed_files(folder, _UNSCANNABLE_NAME_GLOB)


def read_files(folder: Location, file_names: list[str] | None = None) -> LandedFiles:
    """Read ``file_names`` (default: all landed files), including those Spark cannot scan."""
    spark = with_defaults(folder.spark, get_read_conf(folder.spark))
    all_names = list_landed_files(folder) if file_names is None else file_names
    unscannable_names = {
        name for name in all_names if re.search(UNSCANNABLE_NAME_REGEX, name)
    }
    scannable_paths = [
        (folder / name).path for name in all_names if name not in unscannable_names
    ]

    dfs = []
    if scannable_paths:
        paths = [folder.path] if file_names is None else scannable_paths
        dfs.append(select_scannable_files(spark.read.text(paths, wholetext=True)))
    if unscannable_names:
        dfs.append(
            fetch_files(create_file_names_df(spark, sorted(unscannable_names)), folder)
        )
    dfs = dfs or [empty(folder, build_schema(file_name=TEXT, encoding=TEXT, body=TEXT))]
    return LandedFiles(
        create_file_names_df(spark, all_names), reduce(DataFrame.union, dfs)
    )


def select_scannable_files(df: DataFrame) -> DataFrame:
    """Select name, encoding and body from a ``wholetext`` scan, excluding unscannable names."""
    files_df = df.select(
        decode_uri_file_name(F.col("_metadata.file_name")),
        *_encoding_and_body_columns(),
    )
    return files_df.where(~F.col("file_name").rlike(UNSCANNABLE_NAME_REGEX))


def decode_uri_file_name(encoded_name: Column) -> Column:
    """Decode a URI-encoded file name as reported by Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def create_file_names_df(spark: SparkSession, file_names: Iterable[str]) -> DataFrame:
    """Create a DataFrame with a single ``file_name`` column from a folder listing."""
    return spark.createDataFrame(
        pa.table({"file_name": pa.array(list(file_names), pa.string())})
    )


def fetch_files(names_df: DataFrame, folder: Location) -> DataFrame:
    """Read files by exact ``file_name``, bypassing Spark's file scan. Folders are skipped."""
    source_uri = _get_arrow_uri(folder)
    schema = "file_name string, value binary"

    def read_partition(batches):
        filesystem, path = FileSystem.from_uri(source_uri)
        for batch in batches:
            for name in batch["file_name"].to_pylist():
                if filesystem.get_file_info(f"{path}/{name}").is_file:
                    with filesystem.open_input_stream(
                        f"{path}/{name}", compression=None
                    ) as stream:
                        yield pa.record_batch(
                            {"file_name": [name], "value": [stream.read()]}
                        )

    if source_uri:
        parallelism = folder.spark.sparkContext.defaultParallelism
        files_df = names_df.repartition(parallelism, "file_name").mapInArrow(
            read_partition, schema
        )
    else:
        file_names = (
            name for (name,) in names_df.toLocalIterator() if (folder / name).is_file()
        )
        rows = [(name, (folder / name).read_bytes()) for name in file_names]
        files_df = names_df.sparkSession.createDataFrame(rows, schema)
    return files_df.select("file_name", *_encoding_and_body_columns())


def restore_files(archived_df: DataFrame, folder: Location) -> None:
    """Write archived files (``file_name`` and a string or binary ``body``) to a landing folder.

    Each file is written under a temporary name and then renamed, so that a file watcher never sees
    a partial file and a retried task never leaves one behind.
    """
    target_uri = _get_arrow_uri(folder.make_folder())
    temp_suffix = IN_PROGRESS_SUFFIX
    name_col = F.col("file_name")
    name_error = F.raise_error(
        F.format_string("'%s' is not the name of a file", name_col)
    )
    validated_name = F.when(~name_col.rlike(r"/|\A\.{0,2}\z"), name_col).otherwise(
        name_error
    )
    files_df = archived_df.select(validated_name, F.col("body").cast("binary"))

    def write_partition(rows):
        filesystem, path = FileSystem.from_uri(target_uri)
        for file_name, body in rows:
            temp_path = f"{path}/{uuid.uuid4().hex}{temp_suffix}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(body)
            filesystem.move(temp_path, f"{path}/{file_name}")

    if target_uri:
        files_df.foreachPartition(write_partition)
        return
    for file_name, body in files_df.toLocalIterator():
        if (folder / file_name).exists():
            # Hadoop's rename cannot overwrite an existing file, so write in place.
            (folder / file_name).write_bytes(body)
        else:
            temp_path = folder / f"{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
            temp_path.write_bytes(body)
            temp_path.move_to(folder / file_name)


def _get_arrow_uri(folder: Location) -> str | None:
    """Return the URI executors use to open ``folder`` with PyArrow, or ``None`` if unavailable.

    Without a URI, files must go through the driver's Hadoop client one at a time.
    """
    uri = re.sub(r"\As3[an]:", "s3:", folder.uri())
    try:
        filesystem, path = FileSystem.from_uri(uri)
        return (
            uri if filesystem.get_file_info(path).type == FileType.Directory else None
        )
    except (pa.ArrowException, OSError):
        return None


@cache
def _encoding_and_body_columns() -> tuple[Column, Column]:
    content = F.col("value").cast("binary")
    return detect_encoding(content).alias("encoding"), decoded(content).alias("body")
