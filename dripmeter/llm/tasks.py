"""Helpers for applying vectorized functions to a text column with bounded memory."""

from collections.abc import Callable, Iterator
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from dripmeter.llm.arrays import chunk_slices
from dripmeter.llm.strings import ByteStrings

CHUNK_BYTES = 8 << 20

Value = TypeVar("Value")


class WorkerLocal(Generic[Value]):
    """A value that each Python worker builds once from broadcast data and caches across tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[Any], Value], data: Any):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Value:
        cache = self._shared.value
        if "value" not in cache:
            cache["value"] = self._build(cache["data"])
        return cache["value"]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, ByteStrings]]:
    """Yield (row slice, texts) chunks of about ``chunk_bytes``, without splitting any text."""
    for rows in chunk_slices(ByteStrings.of(texts).sizes, chunk_bytes):
        yield rows, ByteStrings.of(texts[rows])


def map_texts(
    text: Column,
    func: Callable[[ByteStrings], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of ``text`` in an Arrow UDF, treating null as empty."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, chunk_bytes):
                yield func(texts)

    return F.arrow_udf(map_chunks, return_type)(text.cast("binary"))
