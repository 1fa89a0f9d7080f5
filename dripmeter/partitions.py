"""Scale shuffle partition counts with input size to keep per-task memory bounded.

Spark's shuffle partition count is fixed, and adaptive query execution only ever lowers it.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.session import get_shuffle_partitions

# Target partition size, in bytes and in rows. Sorting or grouping a partition takes about 20 times
# its on-disk size in memory.
BYTES_PER_TASK = 8 << 20
ROWS_PER_TASK = 750_000
SAMPLED_SHARE = 0.01
_UNKNOWN_SIZE = 2**63 - 1


def estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known source table sizes from plan statistics, without triggering a Spark job."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def estimate_tasks_by_size(rows: DataFrame) -> int:
    return math.ceil(estimate_source_bytes(rows) / BYTES_PER_TASK)


def estimate_tasks_by_count(rows: DataFrame) -> int:
    """Estimate the task count when ``rows`` may be any fraction of its sources.

    Uses ``estimate_tasks_by_size`` for small sources and counts the rows for large ones.
    """
    tasks = estimate_tasks_by_size(rows)
    return (
        tasks
        if _fits_default_parallelism(rows, tasks)
        else math.ceil(rows.count() / ROWS_PER_TASK)
    )


def repartition_by_keys(
    rows: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys`` for a target of ``tasks``, by default based on source size."""
    return _repartition_in_full_waves(
        rows, estimate_tasks_by_size(rows) if tasks is None else tasks, *keys
    )


def in_portions(
    rows: DataFrame, keys: list[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``aggregate``, which groups by high-cardinality ``keys``, most with only a few rows.

    Map-side aggregation would hold whole input splits in memory without reducing the shuffle. For
    large inputs it is therefore used only for hot keys, which are detected by sampling.
    """
    if rows.isStreaming or _fits_default_parallelism(
        rows, estimate_tasks_by_size(rows)
    ):
        return aggregate(rows)
    key_hash = F.xxhash64(*keys)
    count = F.col("count")
    sample_counts = (
        rows.sample(SAMPLED_SHARE, seed=1)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    hot_key_counts = dict(
        sample_counts.where(count > ROWS_PER_TASK * SAMPLED_SHARE / 2).collect()
    )
    tasks = math.ceil(hot_key_counts.pop(None, 0) / SAMPLED_SHARE / ROWS_PER_TASK)
    if not hot_key_counts:
        return aggregate(_repartition_in_full_waves(rows, tasks, *keys))
    is_hot_key = key_hash.isin(list(hot_key_counts))
    non_skewed_result = aggregate(
        _repartition_in_full_waves(rows.where(~is_hot_key), tasks, *keys)
    )
    return non_skewed_result.unionByName(aggregate(rows.where(is_hot_key)))


def _repartition_in_full_waves(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    if _fits_default_parallelism(rows, tasks):
        return rows.repartition(*keys)
    parallelism = _get_parallelism(rows)
    return rows.repartition(math.ceil(tasks / parallelism) * parallelism, *keys)


def _fits_default_parallelism(rows: DataFrame, tasks: int) -> bool:
    """Return whether Spark's default parallelism is at least ``tasks``."""
    return tasks <= 1 or tasks <= _get_parallelism(rows)


def _get_parallelism(rows: DataFrame) -> int:
    spark = rows.sparkSession
    return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
