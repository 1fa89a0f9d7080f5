"""Grouped Arrow processing over a corpus partitioned into shards of a few megabytes.

Deduplication shuffles a record for almost every word. As Spark rows, these would be many times the
size of the corpus, so each step serializes the records for a destination shard into one compressed
Parquet value (a packet), and Spark shuffles the packets. The texts are shuffled once; later steps
in the plan reuse that exchange. Every step is a pure function of its group, so Spark can recompute
partitions after an executor failure.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dripmeter.llm.arrays import run_offsets
from dripmeter.llm.columns import ID, TEXT, doc_id, quoted_col
from dripmeter.llm.strings import ByteStrings
from dripmeter.session import get_shuffle_partitions
from dripmeter.sources.scratch import materialize

NULL_ID = np.iinfo(np.int64).max
ROW_OVERHEAD_BYTES = 64
# Identical texts are colocated unless they would exceed this fraction of a shard.
HEAVY_HITTER_FRACTION = 1 / 4
# Below this count, splitting a key across shards costs more than it saves.
MIN_HOT_KEY_COUNT = 256

_PACKET_SCHEMA = "shard long, topic string, packet binary"
_PACKET_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "topic": pa.string(), "packet": pa.binary()}
)

Records = tuple[str, pa.Table]


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning settings. These affect performance but never results.

    ``shard_bytes`` is the amount of text a task holds in memory at once. A shard sends at most
    ``fan_out`` packets per topic; with more shards than that, records are routed through multiple
    shuffles to keep packets large. ``crowd`` is the hot-key threshold: a key that occurs at least
    that many times is split across shards.
    """

    shard_bytes: int = 8 << 20
    fan_out: int = 512
    crowd: int = 1 << 14

    def crowd_for(self, bytes_per_shard: float) -> int:
        """Scale the hot-key threshold down for smaller shards, where fewer records cause skew."""
        scaled_threshold = math.ceil(self.crowd * bytes_per_shard / self.shard_bytes)
        return min(self.crowd, max(MIN_HOT_KEY_COUNT, scaled_threshold))


@dataclass(frozen=True)
class Topic:
    """A named record type and its Arrow schema."""

    name: str
    fields: dict[str, pa.DataType]

    def to(self, shards: np.ndarray | int, /, **columns) -> Records:
        """Build records from ``columns`` and tag each with its destination shard."""
        table = pa.table({name: columns[name] for name in self.fields}).cast(
            pa.schema(self.fields)
        )
        return self.name, table.append_column(
            "to", [np.full(len(table), shards, np.int64)]
        )


class Inbox:
    """The records received by a shard. Unconsumed topics carry over to the next step."""

    def __init__(self, shard: int, packets: pa.Table):
        self.shard = shard
        self.packets = packets.cast(_PACKET_ARROW_SCHEMA)

    def take(self, topic: Topic) -> pa.Table:
        mask = pc.equal(self.packets["topic"], topic.name)
        matched, self.packets = self.packets.filter(mask), self.packets.filter(
            pc.invert(mask)
        )
        schema = pa.schema(topic.fields)
        return (
            _deserialize_packets(matched, schema.names).cast(schema)
            if len(matched)
            else schema.empty_table()
        )


@dataclass(frozen=True)
class Shard:
    """A shard's documents, sorted by id and text. Null ids become ``NULL_ID`` and sort last."""

    ids: np.ndarray
    texts: ByteStrings
    inbox: Inbox


@dataclass(frozen=True)
class ShardRouter:
    """Routes records in ``hops`` shuffles, one per base-``radix`` digit of the target shard id."""

    radix: int
    hops: int

    @classmethod
    def between(cls, shards: int, fan_out: int) -> ShardRouter:
        hops = max(1, math.ceil(math.log(shards, fan_out)))
        return cls(math.ceil(shards ** (1 / hops)), hops)

    def pack(self, source_shard: int, hop: int, records: Iterable[Records]) -> pa.Table:
        stride = self.radix ** (self.hops - 1 - hop)
        packets = []
        for topic, table in records:
            digits = table["to"].to_numpy() // stride % self.radix
            order = np.argsort(digits, kind="stable")
            table, digits = table.take(order), digits[order]
            for start, stop in pairwise(run_offsets(digits).tolist()):
                shard = (
                    source_shard
                    + (int(digits[start]) - source_shard // stride % self.radix)
                    * stride
                )
                packets.append(
                    {
                        "shard": shard,
                        "topic": topic,
                        "packet": _serialize_records(table[start:stop]),
                    }
                )
        return pa.Table.from_pylist(packets, _PACKET_ARROW_SCHEMA)

    def send(self, inbox: Inbox, records: Iterable[Records]) -> pa.Table:
        outgoing = self.pack(inbox.shard, 0, records)
        return pa.concat_tables([outgoing, inbox.packets])

    def deliver(self, packets: DataFrame) -> GroupedData:
        for hop in range(1, self.hops):
            packets = packets.groupBy("shard").applyInArrow(
                self._relay(hop), _PACKET_SCHEMA
            )
        return packets.groupBy("shard")

    def _relay(self, hop: int) -> Callable:
        def relay(key: tuple[pa.Scalar, ...], packets: pa.Table) -> pa.Table:
            topics = packets["topic"].unique().to_pylist()
            records = [
                (t, _deserialize_packets(packets.filter(pc.equal(packets["topic"], t))))
                for t in topics
            ]
            return self.pack(key[0].as_py(), hop, records)

        return relay


class ShardedCorpus:
    """Documents hash-partitioned by text. Very frequent texts are salted by id to avoid skew."""

    def __init__(self, docs: DataFrame, layout: ShardLayout):
        self.layout = layout
        self._columns = docs.columns
        other_cols = F.struct(
            *(quoted_col(name) for name in docs.columns if name != TEXT)
        )
        rows = docs.select(
            doc_id(), F.col(TEXT).cast("binary").alias(TEXT), other_cols.alias("others")
        )
        rows = rows.withColumn("hash", F.xxhash64(TEXT))

        text_sizes = _measure_text_bytes(
            rows, layout.shard_bytes * HEAVY_HITTER_FRACTION
        )
        self.total_bytes = text_sizes.agg(F.sum("bytes")).first()[0] or 0
        shards_needed = math.ceil(self.total_bytes / layout.shard_bytes)
        min_shards = max(shards_needed, get_shuffle_partitions(docs.sparkSession))
        self._routes = ShardRouter.between(min_shards, layout.fan_out)
        self.count = self._routes.radix**self._routes.hops

        salt = F.when(F.col("bytes").isNotNull(), F.col(ID))
        shard = F.pmod(F.xxhash64("hash", salt), F.lit(self.count)).alias("shard")
        self._rows = rows.join(text_sizes, "hash", "left").select(
            shard, ID, TEXT, "others"
        )

    def scan(
        self,
        step: Callable[[Shard], Iterable[Records]],
        packets: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``step`` to each shard's documents and inbox, and return the output packets."""
        router = self._routes

        def scan_cogroup(
            key: tuple[pa.Scalar, ...], rows: pa.Table, received: pa.Table
        ) -> pa.Table:
            shard = _load_shard(key, _sort_documents(rows.select([ID, TEXT])), received)
            return router.send(shard.inbox, step(shard))

        def scan_group(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            return scan_cogroup(key, rows, _PACKET_ARROW_SCHEMA.empty_table())

        shards = self._rows.groupBy("shard")
        if packets is None:
            return shards.applyInArrow(scan_group, _PACKET_SCHEMA)
        return shards.cogroup(router.deliver(packets)).applyInArrow(
            scan_cogroup, _PACKET_SCHEMA
        )

    def combine(
        self, step: Callable[[Inbox], Iterable[Records]], packets: DataFrame
    ) -> DataFrame:
        """Apply ``step`` to each shard's inbox only, and return the output packets."""
        router = self._routes

        def combine(key: tuple[pa.Scalar, ...], received: pa.Table) -> pa.Table:
            inbox = Inbox(key[0].as_py(), received)
            return router.send(inbox, step(inbox))

        return router.deliver(packets).applyInArrow(combine, _PACKET_SCHEMA)

    def annotate(
        self, step: Callable[[Shard], list], packets: DataFrame, added_schema: str
    ) -> DataFrame:
        """Add the ``added_schema`` columns to the documents. ``step`` returns an array for each."""
        fields = StructType.fromDDL(added_schema).fields
        schema = StructType(
            [self._rows.schema[TEXT], self._rows.schema["others"], *fields]
        )
        arrow_schema = to_arrow_schema(schema)

        def annotate(
            key: tuple[pa.Scalar, ...], rows: pa.Table, received: pa.Table
        ) -> pa.Table:
            rows = _sort_documents(rows)
            columns = [
                rows[TEXT],
                rows["others"],
                *step(_load_shard(key, rows, received)),
            ]
            return pa.table(columns, arrow_schema.names).cast(arrow_schema)

        shards = self._rows.groupBy("shard").cogroup(self._routes.deliver(packets))
        added_names = {field.name for field in fields}
        input_cols = [
            (
                F.col(TEXT).cast("string") if name == TEXT else F.col("others")[name]
            ).alias(name)
            for name in self._columns
            if name.lower() not in added_names
        ]
        return shards.applyInArrow(annotate, schema).select(
            *input_cols, *(f.name for f in fields)
        )


def _measure_text_bytes(rows: DataFrame, threshold_bytes: float) -> DataFrame:
    """Sum the bytes per heavy-hitter text hash, grouping all other texts under a null hash."""
    size = F.coalesce(F.octet_length(TEXT), F.lit(0)) + ROW_OVERHEAD_BYTES
    bytes_per_hash = rows.groupBy("hash").agg(F.sum(size).alias("bytes"))
    heavy_hitter_hash = F.when(F.col("bytes") > threshold_bytes, F.col("hash")).alias(
        "hash"
    )
    text_sizes = bytes_per_hash.groupBy(heavy_hitter_hash).agg(
        F.sum("bytes").alias("bytes")
    )
    return materialize(text_sizes, "text-weights")


def _sort_documents(rows: pa.Table) -> pa.Table:
    return rows.sort_by([(ID, "ascending"), (TEXT, "ascending")])


def _load_shard(
    key: tuple[pa.Scalar, ...], rows: pa.Table, received: pa.Table
) -> Shard:
    ids = rows[ID].fill_null(NULL_ID).to_numpy()
    return Shard(ids, ByteStrings.of(rows[TEXT]), Inbox(key[0].as_py(), received))


def _serialize_records(records: pa.Table) -> bytes:
    integer_cols = [
        field.name for field in records.schema if pa.types.is_integer(field.type)
    ]
    sink = pa.BufferOutputStream()
    pq.write_table(
        records,
        sink,
        compression="zstd",
        column_encoding=dict.fromkeys(integer_cols, "DELTA_BINARY_PACKED"),
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_packets(
    packets: pa.Table, columns: list[str] | None = None
) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(packet.as_buffer()))
        for packet in packets["packet"]
    )
    return pa.concat_tables(file.read(columns, use_threads=False) for file in files)
