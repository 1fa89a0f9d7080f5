"""Helpers for reading and writing files in local test directories."""

from pathlib import Path

from dripmeter.sources.filesystem import Location
from tests.support.rows import day, to_json_array


def write_file(folder: Location, name: str, body: str, encoding: str = "utf-8") -> None:
    Path(folder.path).mkdir(parents=True, exist_ok=True)
    (Path(folder.path) / name).write_bytes(body.encode(encoding))


def write_feed_file(
    folder: Location, feed: str, day_num: int, *records: dict, tag: str = "a"
) -> None:
    write_file(
        folder,
        f"vendor_{feed}_{day(day_num):%Y%m%d}0600_{tag}.json",
        to_json_array(*records, indent=2),
    )


def get_file_mtimes(folder: Location) -> dict[Path, int]:
    """Return each file's modification time so that tests can detect rewrites."""
    paths = Path(folder.path).rglob("*")
    mtimes = {path: path.stat().st_mtime_ns for path in paths if path.is_file()}
    assert mtimes, f"nothing in {folder.path}"
    return mtimes


def read_csv_lines(folder: Location) -> list[str]:
    (part_file,) = Path(folder.path).glob("*.csv")
    return part_file.read_text().splitlines()
