"""Index of all distinct text digests seen so far, stored as sharded minimal perfect hash tables."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.llm.perfect_hash import PerfectHash
from dripmeter.llm.strings import ByteStrings
from dripmeter.session import get_shuffle_partitions
from dripmeter.sources.filesystem import Location
from dripmeter.sources.tables import SUCCESS_MARKER_OPTIONS, require_committed

DIGEST_BYTES = 32
DIGESTS_PER_SHARD = 1 << 17

_ENTRY_SCHEMA = "digest binary, winner long"
# One row per shard. The last two columns hold each slot's digest and retained document id.
_HASH_TABLE_SCHEMA = "shard long, shards long, level_sizes array<long>, bits binary, digests binary, winners binary"
# Rows are megabytes in size, so write one per row group to let readers load them one at a time.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class DigestIndex:
    """Maps a digest to the id of the retained document, in a single probe and without sorting."""

    tables: DataFrame
    shards: int

    @classmethod
    def build(
        cls, entries: DataFrame, folder: Location, per_shard: int = DIGESTS_PER_SHARD
    ) -> DigestIndex:
        """Index ``entries`` (unique ``digest``, ``winner``) and write the index to a new folder."""
        num_shards = max(
            math.ceil(entries.count() / per_shard), get_shuffle_partitions(folder.spark)
        )
        entries = entries.select(_shard_id(num_shards), "digest", "winner")

        def build_table(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            keys = _keys(rows["digest"])
            perfect_hash = PerfectHash.build(keys)
            slot_order = np.argsort(perfect_hash.slots(keys))
            table = {
                "shard": group_key[0].as_py(),
                "shards": num_shards,
                "level_sizes": perfect_hash.level_sizes,
                "bits": perfect_hash.bits.tobytes(),
                "digests": keys[slot_order].tobytes(),
                "winners": rows["winner"]
                .to_numpy()[slot_order]
                .astype("<i8")
                .tobytes(),
            }
            return pa.Table.from_pylist([table])

        tables = entries.groupBy("shard").applyInArrow(build_table, _HASH_TABLE_SCHEMA)
        tables.write.options(
            **SUCCESS_MARKER_OPTIONS, **_SINGLE_ROW_GROUP_OPTIONS
        ).parquet(folder.path)
        return cls.load(folder)

    @classmethod
    def load(cls, folder: Location) -> DigestIndex:
        tables = folder.spark.read.schema(_HASH_TABLE_SCHEMA).parquet(
            require_committed(folder).path
        )
        first_row = tables.select("shards").first()
        return cls(tables, first_row["shards"] if first_row else 1)

    def entries(self) -> DataFrame:
        """Return all (``digest``, ``winner``) entries, from which a larger index can be built."""

        def unpack(batches):
            for batch in batches:
                digests, winner_ids = (
                    ByteStrings.of(column).data for column in batch.columns
                )
                digests = ByteStrings(
                    digests, np.arange(0, len(digests) + 1, DIGEST_BYTES)
                ).arrow()
                columns = {
                    "digest": digests.cast(pa.binary()),
                    "winner": winner_ids.view("<i8"),
                }
                yield pa.record_batch(columns)

        return self.tables.select("digests", "winners").mapInArrow(
            unpack, _ENTRY_SCHEMA
        )

    def resolve(
        self, entries: DataFrame, per_task: int = 8 * DIGESTS_PER_SHARD
    ) -> DataFrame:
        """Look up ``entries``, adding a ``known`` flag and using the indexed ``winner`` on a match.

        A perfect hash can also map unknown keys to a slot, so the stored digest is compared in
        full. Shards are replicated across tasks when they average more than ``per_task`` lookups.
        """
        num_salts = max(math.ceil(entries.count() / (self.shards * per_task)), 1)
        salt = F.pmod(F.hash("digest"), F.lit(num_salts)).alias("lane")
        lookups = entries.select(_shard_id(self.shards), salt, "digest", "winner")
        tables = self.tables.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        groups = lookups.groupBy("shard", "lane").cogroup(
            tables.groupBy("shard", "lane")
        )
        return groups.applyInArrow(_look_up, f"{_ENTRY_SCHEMA}, known boolean")


def _look_up(asked: pa.Table, tables: pa.Table) -> pa.Table:
    winner_ids = asked["winner"].to_numpy()
    is_known = np.zeros(len(asked), bool)
    for table in tables.to_pylist():
        keys = _keys(asked["digest"])
        slots = PerfectHash(
            table["level_sizes"], np.frombuffer(table["bits"], "<u8")
        ).slots(keys)
        is_known = (slots >= 0) & (_keys([table["digests"]])[slots] == keys).all(axis=1)
        winner_ids = np.where(
            is_known, np.frombuffer(table["winners"], "<i8")[slots], winner_ids
        )
    return pa.table(
        {"digest": asked["digest"], "winner": winner_ids, "known": is_known}
    )


def _keys(digests: pa.ChunkedArray | list[bytes]) -> np.ndarray:
    return ByteStrings.of(digests).data.view("<u8").reshape(-1, DIGEST_BYTES // 8)


def _shard_id(num_shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(num_shards)).alias("shard")
