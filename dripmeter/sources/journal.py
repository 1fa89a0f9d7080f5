"""Track which run dates were started and which runs completed."""

import fnmatch
from dataclasses import dataclass
from datetime import date, timedelta

from dripmeter.sources.filesystem import Location

_RESENDS_SKIPPED = "resends.skipped"


@dataclass(frozen=True)
class _MarkerSnapshot:
    """A single listing of the journal, so each lookup gets a consistent view from one request."""

    names: list[str]

    def current_run(self) -> str:
        return f"{len(fnmatch.filter(self.names, '*.finished')):06d}"

    def opened_on(self) -> date | None:
        return max(self.dates("*.opened"), default=None)

    def started(self) -> list[date]:
        return self.dates("*.started")

    def unfinished(self) -> list[date]:
        return self.dates(f"{self.current_run()}.*.started")

    def outdated(self) -> list[date]:
        unfinished = self.unfinished()
        return (
            [day for day in self.started() if day >= unfinished[0]]
            if unfinished
            else []
        )

    def dates(self, pattern: str) -> list[date]:
        names = fnmatch.filter(self.names, pattern)
        return sorted({date.fromisoformat(name.split(".")[-2]) for name in names})


class RunJournal:
    """An append-only run log stored as a folder of empty marker files.

    ``<n>.<date>.started`` is created before any write for that date, and ``<n>.finished`` after the
    last report of run ``n``. ``<date>.opened`` marks imported history. ``resends.skipped`` marks a
    storage root that deduplicates opens across dates, counting each on its first arrival date.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    def open_on(self, day: date) -> None:
        (self.folder / f"{day}.opened").touch()

    def start(self, *days: date) -> None:
        run_id = self._markers().current_run()
        for day in sorted(days):
            (self.folder / f"{run_id}.{day}.started").touch()

    def finish(self) -> None:
        (self.folder / f"{self._markers().current_run()}.finished").touch()

    def skip_resends(self) -> None:
        (self.folder / _RESENDS_SKIPPED).touch()

    def skips_resends(self) -> bool:
        return (self.folder / _RESENDS_SKIPPED).exists()

    def opened_on(self) -> date | None:
        return self._markers().opened_on()

    def days(self) -> list[date]:
        """Return all dates for which a run was started, in ascending order."""
        return self._markers().started()

    def unfinished_days(self) -> list[date]:
        return self._markers().unfinished()

    def skipped_days(self) -> list[date]:
        """Return the dates missing between runs, or between an import and a run."""
        markers = self._markers()
        covered_days = [*markers.dates("*.opened"), *markers.started()]
        return [
            prev_day + timedelta(days=offset)
            for prev_day, next_day in zip(covered_days, covered_days[1:])
            for offset in range(1, (next_day - prev_day).days)
        ]

    def outdated_days(self) -> list[date]:
        """Return the dates whose state and report are stale because of an unfinished run."""
        return self._markers().outdated()

    def last_settled_day(self) -> date | None:
        """Return the latest date with committed, up-to-date state, or ``None`` if there is none."""
        markers = self._markers()
        return max(
            set(markers.started()) - set(markers.outdated()),
            default=markers.opened_on(),
        )

    def _markers(self) -> _MarkerSnapshot:
        return _MarkerSnapshot(self.folder.names())
