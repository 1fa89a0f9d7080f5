"""Replay historical data through a streaming job for backfills or testing.

The history is replayed in batches, oldest first. The job stops after each batch and resumes from
its checkpoint for the next, as it would when run on a schedule.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.concurrency import run_concurrently
from dripmeter.run_dates import collect_distinct_dates
from dripmeter.sources.landing import restore_files
from dripmeter.sources.scratch import temporary_folder
from dripmeter.sources.tables import write
from dripmeter.sources.watch import read_file_stream, read_table_stream
from dripmeter.streaming.intake import FileIngestionJob
from dripmeter.streaming.job import MicroBatchMergeJob

DEFAULT_REPLAY_BATCHES = 3


def replay_table(
    df: DataFrame, job: MicroBatchMergeJob, instalments: int = DEFAULT_REPLAY_BATCHES
) -> None:
    """Replay the rows of ``df`` through ``job`` in ``file_date`` order."""
    spark = df.sparkSession
    batches = _split_by_date(df, F.col("file_date"), instalments)
    with temporary_folder(spark, "replay") as folder:
        staging_folders = [folder / f"staged-{index}" for index in range(len(batches))]
        run_concurrently(
            spark, [partial(write, *args) for args in zip(batches, staging_folders)]
        )
        source_folder = (folder / "feed").make_folder()
        stream = read_table_stream(source_folder, df.schema, scheduled=True)
        for index, staging_folder in enumerate(staging_folders):
            staging_folder.move_to(source_folder / f"instalment-{index}")
            job.catch_up(stream)


def replay_files(
    archived_files: DataFrame,
    job: FileIngestionJob,
    instalments: int = DEFAULT_REPLAY_BATCHES,
) -> None:
    """Restore archived files to the landing folder and ingest them in original arrival order."""
    stream = read_file_stream(job.landing.make_folder())
    for batch_df in _split_by_date(archived_files, F.to_date("landed_at"), instalments):
        restore_files(batch_df, job.landing)
        job.catch_up(stream)


def _split_by_date(
    df: DataFrame, date_column: Column, num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into at most ``num_splits`` date ranges with roughly equal numbers of dates."""
    dates: list[date] = collect_distinct_dates(df.select(date_column))
    chunks = [
        dates[len(dates) * i // num_splits : len(dates) * (i + 1) // num_splits]
        for i in range(num_splits)
    ]
    return [
        df.where(date_column.between(chunk[0], chunk[-1])) for chunk in chunks if chunk
    ] or [df]
