"""Standalone user state table for batches that do not arrive one date at a time."""

from functools import partial

from pyspark.sql import DataFrame

from dripmeter.operators.events import filter_invalid_events
from dripmeter.operators.state import (
    build_activity_entries,
    has_state_key,
    find_null_key_states,
    merge_state,
)
from dripmeter.schemas import EVENTS_SCHEMA, TEXT, USER_STATE, build_schema
from dripmeter.sources.filesystem import Location
from dripmeter.sources.tables import BatchLog, RollingTable


class StateTable:
    """A cumulative state table that stays readable while numbered batches are merged into it."""

    def __init__(self, folder: Location):
        self._state = RollingTable(folder / "user_state", USER_STATE)
        self.rejected_states = BatchLog(
            folder / "rejected_states", build_schema(USER_STATE, reason=TEXT)
        )
        self.rejected_events = BatchLog(
            folder / "rejected_events", build_schema(EVENTS_SCHEMA, reason=TEXT)
        )

    def start_with(self, state: DataFrame) -> None:
        """Initialize the table from ``state`` as batch 0."""
        write_rejected = partial(
            self.rejected_states.write, 0, find_null_key_states(state)
        )
        self._state.advance(0, lambda _: state.where(has_state_key()), write_rejected)

    def merge(self, events: DataFrame, load: int) -> None:
        """Merge raw events from any number of dates. Reusing a batch ID (``load``) is a no-op."""
        activity = build_activity_entries(events, recount_copies=True)
        invalid_events = filter_invalid_events(events).hint("rebalance")
        write_rejected = partial(self.rejected_events.write, load, invalid_events)
        self._state.advance(
            load, lambda state: merge_state(state, activity), write_rejected
        )

    def read(self) -> DataFrame:
        return self._state.read()
