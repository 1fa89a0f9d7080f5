"""Corpus-wide counts of hashed keys, returned to the shards that hold the keys.

Each shard sends each distinct key once, reduced to about two bytes, and receives counts only for
repeated keys. Hash collisions can overestimate a count but never underestimate it. Callers use the
counts for pruning and ordering, and verify matches against the actual text.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from dripmeter.llm.arrays import run_offsets
from dripmeter.llm.shards import Inbox, Records, Shard, ShardedCorpus, Topic

# A shard counts about a million keys, so the collision rate is about one in a thousand.
KEY_BITS_PER_SHARD = 30

_SEEN = Topic(
    "seen",
    {
        "key": pa.int64(),
        "count": pa.int64(),
        "indexed": pa.bool_(),
        "origin": pa.int64(),
    },
)
_REPEATED = Topic("repeated", {"key": pa.int64(), "count": pa.int64()})

Occurrences = tuple[np.ndarray, np.ndarray | bool]


def count_repeated_hashes(
    shards: ShardedCorpus, get_occurrences: Callable[[Shard], Iterable[Occurrences]]
) -> DataFrame:
    """Return packets with the count of each repeated hash that has at least one indexed occurrence.

    ``get_occurrences`` yields arrays of 64-bit hashes, each with flags marking the indexed ones.
    """
    shard_count = shards.count

    def emit_local_counts(shard: Shard) -> Iterator[Records]:
        chunks = [
            _keys(hashes, shard_count) << 1 | indexed
            for hashes, indexed in get_occurrences(shard)
        ]
        if not chunks:
            return
        flagged_keys = np.sort(np.concatenate(chunks))
        offsets = run_offsets(flagged_keys >> 1)
        last_per_key = flagged_keys[offsets[1:] - 1]
        yield _SEEN.to(
            last_per_key >> (KEY_BITS_PER_SHARD + 1),
            key=last_per_key >> 1,
            count=np.diff(offsets),
            indexed=last_per_key & 1 == 1,
            origin=np.full(len(last_per_key), shard.inbox.shard),
        )

    return shards.combine(_emit_repeated_counts, shards.scan(emit_local_counts))


class HashCounts:
    """A lookup of the counts that ``count_repeated_hashes`` returned to one shard."""

    def __init__(self, inbox: Inbox, shard_count: int):
        repeated = inbox.take(_REPEATED)
        self._keys = pd.Index(repeated["key"].to_numpy())
        self._counts = np.append(repeated["count"].to_numpy(), 0)
        self._shard_count = shard_count

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count of each hash, or 0 if it occurs only once or is never indexed."""
        return self._counts[self._keys.get_indexer(_keys(hashes, self._shard_count))]


def hash_to_shard(hashes: np.ndarray, shard_count: int) -> np.ndarray:
    return (hashes % np.uint64(shard_count)).view(np.int64)


def _keys(hashes: np.ndarray, shard_count: int) -> np.ndarray:
    return (hashes % np.uint64(shard_count << KEY_BITS_PER_SHARD)).view(np.int64)


def _emit_repeated_counts(inbox: Inbox) -> Iterator[Records]:
    keys, counts, indexed, origins = (
        column.to_numpy() for column in inbox.take(_SEEN).columns
    )
    codes = pd.factorize(keys)[0]
    totals = np.bincount(codes, counts).astype(np.int64)
    should_emit = ((totals > 1) & (np.bincount(codes, indexed) > 0))[codes]
    yield _REPEATED.to(
        origins[should_emit], key=keys[should_emit], count=totals[codes[should_emit]]
    )
