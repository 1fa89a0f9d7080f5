"""Versioned user-campaign tables with bucket-level copy-on-write.

Rows are bucketed by campaign hash, with the bucket ID in the ``shelf`` column. A version's folder
holds the changed buckets and a manifest that points to earlier folders for the rest. An ended
campaign is therefore never read or rewritten, and manifest size is independent of data volume.

Dates that are backfilled together instead share an SCD Type 2 history table, which stores each row
once with its validity range. Their folders also have a manifest, but a marker file instead of data.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dripmeter.functions.times import is_valid_on
from dripmeter.schemas import DATE, INT, build_schema
from dripmeter.sources import tables
from dripmeter.sources.filesystem import Location, StorageError

# Much larger than the number of campaigns, to keep hash collisions rare.
NUM_CAMPAIGN_BUCKETS = 4096
_MANIFEST = "_SHELVES"
_HISTORY = "history"
_IN_HISTORY = "_IN_HISTORY"

Version = date | int | str


@dataclass(frozen=True)
class BucketLayer:
    """The buckets ``written`` by ``version``, and the ``current`` subset not yet superseded."""

    version: str
    written: frozenset[int]
    current: frozenset[int]


def in_buckets(buckets: set[int] | frozenset[int]) -> Column:
    """Return a predicate matching rows whose ``shelf`` column is in ``buckets``."""
    return F.expr(
        f"shelf IN ({', '.join(map(str, sorted(buckets)))})" if buckets else "false"
    )


class BucketedTable:
    """A bucketed table with one folder per version.

    Each campaign is spread across ``sub_buckets`` buckets by user ID hash.
    """

    def __init__(
        self, folder: Location, label: str, schema: StructType, sub_buckets: int = 1
    ):
        self.folder = folder
        self.label = label
        self.row = schema
        self.lanes = sub_buckets
        self._history = folder / _HISTORY

    def shelf(self) -> Column:
        sub_bucket = f"pmod(hash(userId), {self.lanes})" if self.lanes > 1 else "0"
        return F.expr(
            f"pmod(hash(campaign), {NUM_CAMPAIGN_BUCKETS}) * {self.lanes} + {sub_bucket} AS shelf"
        )

    def shelves_of(self, df: DataFrame) -> set[int]:
        return set(df.agg(F.collect_set(self.shelf())).collect()[0][0])

    def read(
        self, version: Version | None, buckets: set[int] | None = None
    ) -> DataFrame:
        """Read ``version``, optionally limited to ``buckets``. A ``None`` version has no rows."""
        layers = list(self.layers(version))
        history_layers, dfs = self._in_history(layers), []
        if history_layers:
            # Read as of the newest layer's date; the older layers' buckets were unchanged by then.
            current_buckets = frozenset().union(
                *(layer.current for layer in history_layers)
            )
            df = self._read_history().where(
                is_valid_on(F.lit(history_layers[0].version).cast(DATE))
            )
            selected = current_buckets if buckets is None else current_buckets & buckets
            dfs.append(df.where(in_buckets(selected)).select(*self.row.names))
        for layer in (layer for layer in layers if layer not in history_layers):
            if selected := (
                layer.current if buckets is None else layer.current & buckets
            ):
                path = tables.require_committed(self.folder_of(layer.version)).path
                df = self.folder.spark.read.schema(
                    build_schema(self.row, shelf=INT)
                ).parquet(path)
                if excluded := layer.written - selected:
                    fewer_selected = len(selected) < len(excluded)
                    df = df.where(
                        in_buckets(selected)
                        if fewer_selected
                        else ~in_buckets(excluded)
                    )
                dfs.append(df.drop("shelf"))
        return (
            reduce(DataFrame.union, dfs) if dfs else tables.empty(self.folder, self.row)
        )

    def replace(
        self,
        version: Version,
        df: DataFrame,
        base_version: Version | None = None,
        buckets: set[int] | None = None,
    ) -> None:
        """Write ``version``, replacing ``buckets`` (default: all) with the rows of ``df``.

        The remaining buckets are inherited from ``base_version``.
        """
        sorted_df = df.select(*self.row.names, self.shelf()).sortWithinPartitions(
            "shelf"
        )
        tables.write(sorted_df, self.folder_of(version))
        all_buckets = set(range(NUM_CAMPAIGN_BUCKETS * self.lanes))
        self._seal(version, base_version, all_buckets if buckets is None else buckets)

    def fill(
        self,
        history_df: DataFrame,
        base_version: Version | None,
        buckets_by_day: dict[date, set[int]],
    ) -> DataFrame:
        """Backfill the first dates after ``base_version`` in one job and return the stored history.

        ``buckets_by_day`` maps each date to the buckets it changes. Rows of ``history_df`` are
        valid from ``valid_from`` until ``valid_to``.
        """
        bucketed_df = history_df.select(
            *self.row.names, "valid_from", "valid_to", self.shelf()
        )
        # This sort order lets reads of later dates skip row groups that were superseded by then.
        tables.write(
            bucketed_df.sortWithinPartitions("valid_to", "shelf"), self._history
        )
        for day, changed_buckets in buckets_by_day.items():
            (self.folder_of(day) / _IN_HISTORY).touch()
            (self.folder_of(day) / tables.SUCCESS_MARKER).touch()
            self._seal(day, base_version, changed_buckets)
            base_version = day
        return self._read_history().drop("shelf")

    def layers(self, version: Version | None) -> Iterator[BucketLayer]:
        """Yield the layers listed in the manifest of ``version``, newest first."""
        if version is None:
            return
        manifest = tables.require_committed(self.folder_of(version)) / _MANIFEST
        if not manifest.exists():
            raise StorageError(
                f"{self.folder_of(version).path} was not written to its end"
            )
        superseded: set[int] = set()
        for layer_version, buckets in json.loads(manifest.read_bytes()):
            yield BucketLayer(
                layer_version, frozenset(buckets), frozenset(buckets) - superseded
            )
            superseded.update(buckets)

    def has(self, version: Version) -> bool:
        """Return whether every folder that ``version`` needs still exists, i.e. none expired."""
        stored_versions = {
            name.removeprefix(f"{self.label}=") for name in self.folder.names()
        }
        if str(version) not in stored_versions:
            return False
        layers = list(self.layers(version))
        if _HISTORY not in stored_versions and self._in_history(layers):
            return False
        return all(layer.version in stored_versions for layer in layers)

    def folder_of(self, version: Version) -> Location:
        return self.folder / f"{self.label}={version}"

    def _in_history(self, layers: list[BucketLayer]) -> list[BucketLayer]:
        """Return the layers backed by the shared history table.

        A date that was overwritten no longer has the marker file and stores its own rows.
        """
        return [x for x in layers if (self.folder_of(x.version) / _IN_HISTORY).exists()]

    def _read_history(self) -> DataFrame:
        schema = build_schema(self.row, valid_from=DATE, valid_to=DATE, shelf=INT)
        return tables.read(tables.require_committed(self._history), schema)

    def _seal(
        self, version: Version, base_version: Version | None, buckets: set[int]
    ) -> None:
        inherited = [
            (x.version, sorted(x.written))
            for x in self.layers(base_version)
            if x.current - buckets
        ]
        manifest = json.dumps([(str(version), sorted(buckets)), *inherited])
        (self.folder_of(version) / _MANIFEST).write_bytes(manifest.encode())


class RollingBucketedTable:
    """A bucketed table that writes a version per batch and reuses unreferenced version folders.

    If a folder's fraction of current buckets would fall below ``MIN_CURRENT``, those buckets are
    compacted into the next version. This bounds the storage used by superseded rows.
    """

    LANES = 16
    MIN_CURRENT = 1 / 4

    def __init__(self, folder: Location, schema: StructType):
        self.table = BucketedTable(folder, "slot", schema, self.LANES)
        self._labels = folder / "versions"

    def read(self, buckets: set[int] | None = None) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.table.read(self._versions()[-1][1], buckets)

    def last_written(self) -> set[int]:
        """Return the buckets written by the latest version."""
        return set(next(self.table.layers(self._versions()[-1][1])).written)

    def advance(
        self,
        batch_id: int,
        buckets: set[int],
        update_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``update_fn`` to the rows in ``buckets`` and commit the result as a new version.

        Compaction may add more buckets. Batches that are already committed are skipped.
        """
        recent_versions = self._versions()[-2:]
        latest_batch_id, base_slot = recent_versions[-1]
        if batch_id <= latest_batch_id:
            return
        used_slots = {
            layer.version
            for _, slot in recent_versions
            for layer in self.table.layers(slot)
        }
        slot = next(
            candidate for candidate in count() if str(candidate) not in used_slots
        )
        for layer in self.table.layers(base_slot):
            if len(layer.current - buckets) < self.MIN_CURRENT * len(layer.written):
                buckets = buckets | layer.current
        self.table.replace(
            slot, update_fn(self.table.read(base_slot, buckets)), base_slot, buckets
        )
        (self._labels / f"{batch_id}.{slot}").touch()

    def _versions(self) -> list[tuple[int, int | None]]:
        """Return sorted ``(batch_id, slot)`` pairs, preceded by a sentinel for the empty table."""
        markers = (name.split(".") for name in self._labels.names())
        return [
            (-1, None),
            *sorted((int(batch_id), int(slot)) for batch_id, slot in markers),
        ]
