"""Tests for the command-line interface."""

import pytest

from dripmeter.cli import main
from dripmeter.plans.store import Store
from tests.support.compare import collect_sorted_rows
from tests.support.files import write_feed_file
from tests.support.rows import (
    day,
    events,
    make_listing,
    listings,
    opened,
    make_snapshot,
    snapshots,
    states,
)


def test_import_run_and_restate(spark, folder, capsys):
    store = Store(folder / "root")
    root_args = ["--root", store.root.path]
    state_path, history_path, changes_path = (
        (folder / name).path for name in ("state", "history", "changes")
    )
    states(("bob", "c1", 4, day(1))).write.parquet(state_path)
    snapshots(make_snapshot()).write.parquet(history_path)
    write_feed_file(store.landing, "campaign", 2, make_listing())

    table_args = ["--state", state_path, "--snapshots", history_path]
    main(["import-history", *root_args, "--through", "20250301", *table_args])
    main(["overview", *root_args, "--date", "20250302"])
    assert store.overview.read_day(day(2)).count() == 1

    main(["daily", *root_args, "--date", "20250302"])
    write_feed_file(
        store.landing, "engagement", 2, opened(on=2), opened(on=2, second=1)
    )
    main(["restate", *root_args, "--output", changes_path])
    assert collect_sorted_rows(spark.read.parquet(changes_path)) == [
        (day(2), "c1", 1, 4, 2, 6)
    ]
    assert collect_sorted_rows(store.engagement_report.read_day(day(2))) == [
        ("welcome", 0.75, 1)
    ]

    with pytest.raises(SystemExit, match="already counts"):
        main(["daily", *root_args, "--date", "20250301"])

    with pytest.raises(SystemExit, match="counts resent opens again"):
        main(["daily", *root_args, "--date", "20250305", "--skip-resends"])

    main(["daily", *root_args, "--date", "20250305"])
    write_feed_file(store.landing, "campaign", 5, make_listing())
    main(["status", *root_args])
    assert capsys.readouterr().out.splitlines() == [
        "state as of: 20250305",
        "unfinished runs: none",
        "skipped dates: 20250303 20250304",
        "dates with late files: 20250305",
    ]

    main(
        [
            "erase",
            *root_args,
            "--users",
            state_path,
            "--new-root",
            (folder / "clean").path,
        ]
    )
    assert collect_sorted_rows(Store(folder / "clean").current_state()) == [
        ("ann", "c1", 2, day(2))
    ]


def test_streaming_job_resumes_from_checkpoint(spark, folder):
    feed_path, listings_path, job_path, output_path = (
        (folder / name).path for name in ("feed", "lists", "job", "result")
    )
    command = ["stream", "report", "--watch", feed_path, "--folder", job_path]
    listings(make_listing()).write.parquet(listings_path)
    events(opened()).write.parquet(feed_path)
    with pytest.raises(SystemExit, match="needs --listings"):
        main(command)

    main([*command, "--listings", listings_path])
    events(opened(), opened(second=1)).write.mode("append").parquet(feed_path)
    main([*command, "--listings", listings_path, "--output", output_path])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        ("c1", "welcome", 1, 0.5, 1)
    ]


def test_queries_are_listed_and_run_by_name(spark, small_dir, capsys):
    main(["list"])
    assert "stored_table_audit" in capsys.readouterr().out
    main(["describe", "stored_table_audit"])
    assert "Every check has a row" in capsys.readouterr().out
    main(["query", "stored_table_audit", "--data", small_dir])
    assert "snapshot_conflict" in capsys.readouterr().out


def test_malformed_date_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["daily", "--bucket", "anywhere", "--date", "2025-03-01"])
    assert "yyyyMMdd" in capsys.readouterr().err
