"""Structured Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dripmeter.session import is_local, with_defaults
from dripmeter.sources.filesystem import Location
from dripmeter.sources.landing import (
    decode_uri_file_name,
    select_scannable_files,
    get_read_conf,
)

# The jobs keep a week of events in state, which at cluster scale does not fit in executor heaps.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# A job that restarts from a changelog must first replay every state write of its recent batches.
STATE_IN_SNAPSHOTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false"
}


def read_table_stream(
    folder: Location, schema: StructType, scheduled: bool = False
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or any of its subfolders.

    A ``scheduled`` job stops whenever it catches up, so it snapshots its state for fast restarts.
    """
    conf = _get_stream_conf(folder.spark) | (STATE_IN_SNAPSHOTS if scheduled else {})
    reader = with_defaults(folder.spark, conf).readStream
    return reader.schema(schema).parquet(folder.path, recursiveFileLookup=True)


def read_file_stream(folder: Location) -> DataFrame:
    """Stream each new file's ``file_name`` and ``body``. Skip empty files and unscannable names."""
    reader = with_defaults(folder.spark, _get_stream_conf(folder.spark)).readStream
    return select_scannable_files(reader.text(folder.path, wholetext=True))


def get_batch_files(checkpoint: Location, batch_id: int) -> DataFrame:
    """Return the ``file_name`` of every file in a batch, including those that produced no rows."""
    source_log = checkpoint / "sources/0"
    (log_name,) = source_log.names(f"{{{batch_id},{batch_id}.compact}}")
    entries = checkpoint.spark.read.schema("path string, batchId long").json(
        (source_log / log_name).path
    )
    entries = entries.where(F.col("batchId") == batch_id)
    return entries.select(decode_uri_file_name(F.substring_index("path", "/", -1)))


def _get_stream_conf(spark: SparkSession) -> dict[str, str]:
    # No-data micro-batches would rewrite tables unnecessarily.
    conf = get_read_conf(spark) | {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false"
    }
    return conf if is_local(spark) else conf | STATE_ON_DISK
