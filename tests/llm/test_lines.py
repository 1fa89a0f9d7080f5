"""Tests for common line removal and the runs that store line hashes."""

from pathlib import Path

import pytest

from dripmeter.llm.line_dedup import remove_common_lines
from dripmeter.llm.line_runs import LineRuns
from dripmeter.sources.filesystem import StorageError
from tests.llm.corpora import create_documents_df
from tests.support.compare import collect_sorted_rows

RESULT_COLUMNS = ["doc_id", "n_lines", "n_dropped", "kept"]


def batch(spark, owner_id: int, *keys: int):
    rows = [(bytes([key]), 1, owner_id) for key in keys]
    return spark.createDataFrame(rows, "hash binary, documents long, owner long")


def test_keeps_common_line_only_in_last_document(spark):
    docs = [
        (1, "Menu\nown\nmenu"),
        (2, " \tMENU\v\f\r\n\n🙂🙂🙂\ntwice\ncafé"),
        (2, "another text\nunder the same id\nmenu"),
        (3, "menu"),
        (3, "menu"),
        (4, "🙂🙂🙂\ntwice\ntwice\nCAFÉ\nmenu "),
        (5, "menu\nmenu\n🙂🙂🙂\nCafé\n"),
        (6, None),
        (7, ""),
        (None, "menu\ntwice"),
    ]
    cleaned_df = remove_common_lines(
        create_documents_df(spark, docs), min_length=4, min_documents=3
    )
    assert collect_sorted_rows(cleaned_df, *RESULT_COLUMNS) == [
        (None, 2, 0, "menu\ntwice"),
        (1, 3, 2, "own"),
        (2, 3, 1, "another text\nunder the same id"),
        (2, 5, 1, "\n🙂🙂🙂\ntwice\ncafé"),
        (3, 1, 1, ""),
        (3, 1, 1, ""),
        (4, 5, 1, "🙂🙂🙂\ntwice\ntwice\nCAFÉ"),
        (5, 5, 0, docs[6][1]),
        (6, 1, 0, ""),
        (7, 1, 0, ""),
    ]
    plan = cleaned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "InArrow"))


def test_removes_many_lines_from_very_long_text(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    docs_df = create_documents_df(
        spark, [(1, "\nnotice\n".join(unique_lines)), (2, "notice")]
    )
    cleaned_df = remove_common_lines(docs_df, min_length=6, min_documents=2, batches=1)
    assert collect_sorted_rows(cleaned_df, *RESULT_COLUMNS) == [
        (1, 199_999, 99_999, "\n".join(unique_lines)),
        (2, 1, 0, "notice"),
    ]


def test_compacts_runs_by_level_and_keeps_owner_from_first_batch(spark, folder):
    for batch_id in range(5):
        LineRuns(folder, buckets=3, fan_in=2).add(
            batch_id, batch(spark, batch_id, *range(batch_id + 1))
        )
    runs = LineRuns(folder, buckets=3, fan_in=2)
    runs.add(2, batch(spark, 99, 0, 77))

    assert [(run.first, run.last, run.level) for run in runs.runs()] == [
        (0, 3, 2),
        (4, 4, 0),
    ]
    assert collect_sorted_rows(runs.entries()) == [
        (bytes([key]), 5 - key, key) for key in range(5)
    ]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("line_run")
    ]


def test_detects_missing_batch_bucket_mismatch_and_incomplete_run(spark, folder):
    runs = LineRuns(folder, buckets=2)
    runs.add(0, batch(spark, 1, 0))
    with pytest.raises(StorageError, match="batch 1 must be added"):
        runs.add(2, batch(spark, 1, 0))
    with pytest.raises(StorageError, match="2 buckets"):
        LineRuns(folder, buckets=4).entries()

    Path(folder.path, runs.runs()[0].name, "_SUCCESS").unlink()
    runs.add(0, batch(spark, 2, 0))
    assert collect_sorted_rows(runs.entries()) == [(b"\0", 1, 2)]
