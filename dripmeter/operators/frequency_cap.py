"""Simulate the per-campaign impact of a frequency cap of one message per user per cooldown period.

Whether a message is allowed depends on the last allowed message, which a window function cannot
express. Sorted deliveries are instead streamed through a stateful Arrow mapper that tracks only
the end of the latest cooldown.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED
from dripmeter.functions.times import DAY
from dripmeter.operators.events import filter_valid_events
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.operators.messages import delivered_messages
from dripmeter.schemas import BOOLEAN, LONG, USER_CAMPAIGN_KEY, TEXT, build_schema

# Number of bits in a Spark bitmap.
_SECONDS_PER_BITMAP = 2**15
# Exceeds the number of seconds between any two timestamps with four-digit years.
_MAX_SPAN_SECONDS = 2**39

RecordBatches = Iterator[pa.RecordBatch]


def compute_cap_impact(events: DataFrame, cooldown_seconds: int = DAY) -> DataFrame:
    """Count total, suppressed, and opened suppressed deliveries per campaign under the cap.

    Each allowed message starts a cooldown of ``cooldown_seconds`` for its user. Ties within a
    second go to the lowest campaign id.
    """
    if not 0 < cooldown_seconds < _MAX_SPAN_SECONDS:
        raise ValueError(f"a pause of {cooldown_seconds} seconds is out of range")

    def apply_cap(inboxes: Inboxes) -> DataFrame:
        messages = delivered_messages(inboxes).select(
            "userId", "second", "campaign", "opened"
        )
        if inboxes.flooded:
            return _apply_cap_with_bitmaps(messages, inboxes.rows, cooldown_seconds)
        return (
            messages.sortWithinPartitions("userId", "second", "campaign")
            .mapInArrow(
                _make_cap_mapper(cooldown_seconds),
                build_schema(messages.schema, allowed=BOOLEAN),
            )
            .groupBy("campaign", "opened", "allowed")
            .count()
        )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_suppressed = ~F.col("allowed")
    return (
        per_user(events, apply_cap)
        .groupBy("campaign")
        .agg(
            F.sum("count").alias("deliveries"),
            sum_counts_if(is_suppressed).alias("held_back"),
            sum_counts_if(is_suppressed & F.col("opened")).alias("opened_held_back"),
        )
    )


def _apply_cap_with_bitmaps(
    messages: DataFrame, events: DataFrame, cooldown_seconds: int
) -> DataFrame:
    """Apply the cap to bitmaps of delivery times, then join the result back to ``messages``.

    At one bit per second, a user's day takes about three rows regardless of event volume.
    """
    bit_position = F.pmod("second", F.lit(_SECONDS_PER_BITMAP))
    cap_mapper = _make_cap_mapper(cooldown_seconds)

    def decode_bitmaps(bitmaps: RecordBatches) -> RecordBatches:
        for batch in bitmaps:
            for row in batch.to_pylist():
                bits = np.unpackbits(
                    np.frombuffer(row["bitmap"], np.uint8), bitorder="little"
                )
                seconds = row["start"] + np.flatnonzero(bits)
                user_ids = pa.repeat(row["userId"], len(seconds))
                yield pa.record_batch({"userId": user_ids, "second": seconds})

    def filter_allowed_seconds(bitmaps: RecordBatches) -> RecordBatches:
        for batch in cap_mapper(decode_bitmaps(bitmaps)):
            yield batch.filter(batch["allowed"])

    allowed_seconds = (
        filter_valid_events(events, DELIVERED)
        .groupBy("userId", (F.col("second") - bit_position).alias("start"))
        .agg(F.bitmap_construct_agg(bit_position).alias("bitmap"))
        .repartition("userId")
        .sortWithinPartitions("userId", "start")
        .mapInArrow(
            filter_allowed_seconds,
            build_schema(userId=TEXT, second=LONG, allowed=BOOLEAN),
        )
    )
    tiebreak_window = Window.partitionBy("userId", "turn")
    is_allowed = F.col("turn").isNotNull() & (
        F.col("campaign") == F.min("campaign").over(tiebreak_window)
    )
    return (
        messages.join(allowed_seconds, ["userId", "second"], "left")
        .groupBy(
            *USER_CAMPAIGN_KEY,
            "opened",
            F.when(F.col("allowed"), F.col("second")).alias("turn"),
        )
        .count()
        .select("campaign", "opened", is_allowed.alias("allowed"), "count")
    )


def _make_cap_mapper(cooldown_seconds: int) -> Callable[[RecordBatches], RecordBatches]:
    """Build a mapper that adds ``allowed`` to deliveries sorted by ``userId`` and ``second``.

    The scan is vectorized across the users in a batch: each iteration advances every user from one
    allowed delivery directly to the next.
    """

    def flag_allowed(batches: RecordBatches) -> RecordBatches:
        cooldown_user_id, cooldown_end = None, 0
        for batch in filter(len, batches):
            user_ids = batch["userId"]
            seconds = batch["second"].to_numpy()
            user_codes = (
                user_ids.dictionary_encode().indices.to_numpy().astype(np.int64)
            )
            sort_keys = user_codes * 2 * _MAX_SPAN_SECONDS + seconds
            next_indices = np.searchsorted(sort_keys, sort_keys + cooldown_seconds)

            cursors = np.flatnonzero(np.diff(user_codes, prepend=-1))
            if user_ids[0].as_py() == cooldown_user_id:
                cursors[0] = np.searchsorted(sort_keys, cooldown_end)
            # A cursor stops at the next user's first row or at the end-of-batch sentinel.
            visited = np.append(np.zeros(len(batch), bool), True)
            while len(cursors := cursors[~visited[cursors]]):
                visited[cursors] = True
                cursors = next_indices[cursors]

            allowed = visited[:-1]
            if allowed.any():
                last_index = np.flatnonzero(allowed)[-1]
                cooldown_user_id = user_ids[last_index].as_py()
                cooldown_end = seconds[last_index] + cooldown_seconds
            yield batch.append_column("allowed", pa.array(allowed))

    return flag_allowed
