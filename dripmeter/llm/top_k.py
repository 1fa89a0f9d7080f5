"""Exact top-k inner product search using selection on global histograms.

A block of queries is scored against every vector. Each task builds a histogram over each query's
current score range. The merged histograms identify the bin containing the k-th score, which becomes
the next range, until the range is a single value. A final pass filters scores by that threshold.
Neither scores nor vectors are shuffled, and each pass emits about k rows per query and task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dripmeter.llm.arrays import parent_indices, concat_ranges, run_offsets
from dripmeter.sources.scratch import create_scratch_folder, temporary_folder
from dripmeter.sources.tables import read, save

BIN_BITS = 9
SCORES_PER_CHUNK = 1 << 20
# Up to this squared norm, every inner product fits in a long, with a margin for rounding error.
MAX_SQUARED_NORM = 0.99 * 2.0**63
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``; null or non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 5, queries_per_block: int = 4096
) -> DataFrame:
    """Return up to ``k`` top-scoring vectors per query as (query_id, rank, vec_id, score).

    Both inputs have ``vec_id`` and ``vector``, an integer array. The score is the inner product,
    with shorter vectors zero-padded; ties go to the smaller id. A query never matches its own id.
    Rows are dropped if the id, the vector or a component is null, or if the squared norm would
    overflow a long. Queries are deduplicated, but vectors are not. About ``queries_per_block``
    queries are broadcast at a time.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    output_dir = create_scratch_folder(spark, "top-k")
    with temporary_folder(spark, "vectors") as temp_dir:
        vectors = save(_filter_valid_vectors(vectors), temp_dir / "vectors")
        queries = save(_filter_valid_vectors(queries).distinct(), temp_dir / "queries")
        max_norm = math.sqrt(vectors.agg(F.max("squared_norm")).first()[0] or 0)
        num_blocks = math.ceil(queries.count() / queries_per_block)
        for block_id in range(num_blocks):
            block_df = queries.where(
                F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks)) == block_id
            )
            if not len(block := block_df.toArrow()):
                continue
            state = _SearchState.start(block, max_norm, k)
            while (state.low < state.high).any():
                state = _refine_score_bounds(vectors, state)
            save(_select_top_k(vectors, state, k), output_dir / f"block={block_id}")
    return read(
        output_dir,
        StructType.fromDDL("query_id long, rank int, vec_id long, score long"),
    )


@dataclass(frozen=True)
class _SearchState:
    """State for a query block. Each k-th score is the ``place``-th highest in ``[low, high]``."""

    ids: np.ndarray
    matrix: np.ndarray
    low: np.ndarray
    high: np.ndarray
    place: np.ndarray

    @classmethod
    def start(cls, queries: pa.Table, max_norm: float, k: int) -> _SearchState:
        """Initialize the score bounds from the product of the norms (Cauchy-Schwarz)."""
        bound = (np.sqrt(queries["squared_norm"].to_numpy()) * max_norm * 1.001).astype(
            np.int64
        ) + 1
        vectors = queries["vector"].combine_chunks()
        dtype = np.float64 if bound.max() < _MAX_EXACT_DOUBLE_INT else np.int64
        matrix = _to_padded_matrix(
            vectors, vectors.value_lengths().to_numpy().max(), dtype
        )
        return cls(
            queries["vec_id"].to_numpy(), matrix, -bound, bound, np.full(len(bound), k)
        )

    @property
    def shifts(self) -> np.ndarray:
        """The log2 of each query's bin width."""
        spans = (self.high - self.low).view(np.uint64).tolist()
        return np.array(
            [max(span.bit_length() - BIN_BITS, 0) for span in spans], np.uint64
        )

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a task's histograms, pruning irrelevant bins below its local ``place``-th score."""
        shifts = self.shifts
        counts = np.zeros((len(self.ids), 1 << BIN_BITS), np.int64)
        for query, _, score in self._scores(batches, self.high):
            bins = (score - self.low[query]).view(np.uint64) >> shifts[query]
            np.add.at(counts.ravel(), (query << BIN_BITS) + bins.view(np.int64), 1)
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query, bins = np.nonzero((counts > 0) & (count_above < self.place[:, None]))
        yield pa.record_batch(
            {"query": query, "bin": bins, "count": counts[query, bins]}
        )

    def finalists(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a task's candidates: all scores above the k-th, plus up to ``place`` ties."""
        candidates = np.zeros((3, 0), np.int64)
        for chunk in self._scores(
            batches, np.full(len(self.ids), np.iinfo(np.int64).max)
        ):
            query, ids, score = candidates = np.hstack([candidates, chunk])
            query, ids, score = candidates = candidates[
                :, np.lexsort((ids, score, query))
            ]
            tie_rank = concat_ranges(0, np.diff(run_offsets(query, score)))
            candidates = candidates[
                :, (score > self.low[query]) | (tie_rank < self.place[query])
            ]
        query, ids, score = np.ascontiguousarray(candidates)
        columns = {
            "query": query,
            "query_id": self.ids[query],
            "vec_id": ids,
            "score": score,
        }
        yield pa.record_batch(columns)

    def _scores(
        self, batches: Iterator[pa.RecordBatch], high: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (query index, vector id, score) arrays for all pairs in range, one tile at a time."""
        rows_per_tile = max(SCORES_PER_CHUNK // len(self.ids), 1)
        for batch in batches:
            for start in range(0, len(batch), rows_per_tile):
                tile = batch.slice(start, rows_per_tile)
                ids = tile["vec_id"].to_numpy()
                vectors = _to_padded_matrix(
                    tile["vector"], self.matrix.shape[1], self.matrix.dtype
                )
                scores = (self.matrix @ vectors.T).astype(np.int64, copy=False)
                in_range = (scores >= self.low[:, None]) & (scores <= high[:, None])
                query, column = np.nonzero(in_range & (self.ids[:, None] != ids))
                yield query, ids[column], scores[query, column]


def _refine_score_bounds(vectors: DataFrame, state: _SearchState) -> _SearchState:
    """Narrow each range to the bin of the k-th score, or of the lowest if there are fewer than k."""
    histograms = _scan(
        vectors, state, _SearchState.histograms, "query long, bin long, count long"
    )
    totals = histograms.groupBy("query", "bin").agg(F.sum("count").alias("count"))
    bin_window = Window.partitionBy("query").orderBy(F.desc("bin"))
    totals = totals.withColumn(
        "above", F.sum("count").over(bin_window) - F.col("count")
    )
    top_bins = (
        totals.where(F.col("above") < int(state.place.max())).toArrow().to_pandas()
    )

    top_bins = top_bins[top_bins["above"] < state.place[top_bins["query"]]].sort_values(
        "bin"
    )
    query, bins, count_above = (
        top_bins.drop_duplicates("query")[["query", "bin", "above"]].to_numpy().T
    )
    width = np.int64(1) << state.shifts[query].view(np.int64)
    low = state.low.copy()
    high = state.low.copy()
    target_rank = state.place.copy()
    low[query] += bins * width
    high[query] = np.minimum(low[query] + width - 1, state.high[query])
    target_rank[query] -= count_above
    return replace(state, low=low, high=high, place=target_rank)


def _select_top_k(vectors: DataFrame, state: _SearchState, k: int) -> DataFrame:
    schema = "query long, query_id long, vec_id long, score long"
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = _scan(vectors, state, _SearchState.finalists, schema).select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(F.col("rank") <= k)


def _scan(
    vectors: DataFrame, state: _SearchState, func: Callable, schema: str
) -> DataFrame:
    broadcast_state = vectors.sparkSession.sparkContext.broadcast(vars(state))
    df = vectors.select("vec_id", "vector")
    return df.mapInArrow(
        lambda batches: func(_SearchState(**broadcast_state.value), batches), schema
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    df = df.withColumn("squared_norm", squared_norm)
    return df.where(
        F.col("vec_id").isNotNull() & (F.col("squared_norm") <= MAX_SQUARED_NORM)
    )


def _to_padded_matrix(vectors: pa.ListArray, width: int, dtype: np.dtype) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to ``width``."""
    sizes = vectors.value_lengths().to_numpy()
    row = parent_indices(sizes)
    column = concat_ranges(0, sizes)
    matrix = np.zeros((len(vectors), width), dtype)
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix
