"""SparkSession helpers. The library works with any session and never modifies its config."""

from contextlib import suppress
from functools import lru_cache

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# A run consists of many short actions with recurring query plans, so planning time matters.
DEFAULT_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "dripmeter") -> SparkSession.Builder:
    """Return a session builder with the default config.

    Master, memory and parallelism are left to ``spark-submit`` or to the caller.
    """
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)


def with_defaults(spark: SparkSession, defaults: dict[str, str]) -> SparkSession:
    """Return a separate session with the config of ``spark``, using ``defaults`` for unset keys."""
    # Fetching the config as a single string takes one JVM call instead of several per entry.
    return _clone_session(
        spark, spark.conf._jconf.getAll().toString(), tuple(defaults.items())
    )


@lru_cache(maxsize=8)
def _clone_session(
    spark: SparkSession, _settings: str, defaults: tuple
) -> SparkSession:
    new_session = spark.newSession()
    merged_conf = dict(defaults) | spark.conf.getAll
    for key, value in merged_conf.items() - new_session.conf.getAll.items():
        # Spark rejects application-level configs here, but all sessions share those anyway.
        with suppress(AnalysisException):
            new_session.conf.set(key, value)
    return new_session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
