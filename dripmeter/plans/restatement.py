"""Reprocess dates that have late-arriving files."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.file_names import (
    NameRule,
    extract_all_date_digits,
    matches_word_then_date,
)
from dripmeter.plans.daily import run_days
from dripmeter.plans.store import Store
from dripmeter.run_dates import format_run_date
from dripmeter.schemas import FEEDS
from dripmeter.sources.landing import list_landed_files, create_file_names_df
from dripmeter.sources.scratch import materialize


def find_days_with_late_files(
    store: Store, rule: NameRule = matches_word_then_date
) -> list[date]:
    """Return previously run dates that have unprocessed files in the landing folder."""
    file_name = F.col("file_name")
    run_dates = {format_run_date(day): day for day in store.journal.days()}
    landed_files = create_file_names_df(store.spark, list_landed_files(store.landing))
    dated_files = landed_files.withColumn(
        "digits", F.explode(extract_all_date_digits(file_name))
    )
    dated_files = dated_files.where(F.col("digits").isin(*run_dates))
    logged_date = F.date_format("file_date", "yyyyMMdd").alias("digits")
    unprocessed_dfs = [
        dated_files.where(rule(file_name, feed.name, F.col("digits"))).join(
            store.received(feed).file_log.read().select(file_name, logged_date),
            dated_files.columns,
            "left_anti",
        )
        for feed in FEEDS
    ]
    late_dates = reduce(DataFrame.union, unprocessed_dfs).select("digits").distinct()
    return sorted(run_dates[row.digits] for row in late_dates.collect())


def restate(store: Store, rule: NameRule = matches_word_then_date) -> DataFrame:
    """Rerun dates with late-arriving files, leaving earlier state versions unchanged.

    Returns user and open counts per state version and campaign, before and after the restatement.
    """
    group_keys = ["as_of_date", "campaign"]

    def compute_totals() -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("users", "opens")]
        return store.summaries.read().groupBy(*group_keys).agg(*sums)

    totals_before = materialize(
        compute_totals().toDF(*group_keys, "users_before", "opens_before"), "totals"
    )
    run_days(store, find_days_with_late_files(store, rule), rule)
    return totals_before.join(compute_totals(), group_keys, "full").fillna(0)
