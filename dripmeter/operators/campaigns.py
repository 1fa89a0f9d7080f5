"""Campaign history: daily snapshots, change tracking and steps.

A "listing" is one campaign record in one daily list. These tables hold a few hundred rows per day
regardless of the number of users, so Spark broadcasts them automatically in joins. No broadcast
hints are used, so tables above the threshold fall back to a shuffle join.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.labels import matching_labels
from dripmeter.functions.times import parse_strict_date
from dripmeter.operators.events import latest_file_date
from dripmeter.schemas import OVERVIEW

CAMPAIGN_VALUE_COLUMNS = OVERVIEW.names[1:]
# Conflicting listings resolve to the maximum in this order. Step count is first as it only grows.
PRECEDENCE = ["number_of_steps", "campaign_name", "start_date", "end_date"]


@cache
def overview_columns() -> dict[str, Column]:
    """Return the expressions that flatten a listing. Invalid schedule dates become null."""
    schedule = F.col("details.schedule")
    return {
        "campaign_id": F.col("id"),
        "campaign_name": F.col("details.name"),
        "number_of_steps": F.array_size("steps"),
        "start_date": parse_strict_date(F.get(schedule, 0)),
        "end_date": parse_strict_date(F.get(schedule, 1)),
    }


def flatten_listings(listings: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the id, name, step count and schedule of each listing."""
    flat_cols = [expr.alias(name) for name, expr in overview_columns().items()]
    return listings.select(*flat_cols, *extra_cols)


def flatten_dated_listings(listings: DataFrame) -> DataFrame:
    """Flatten listings and include the file date as ``snapshot_date``."""
    return flatten_listings(listings, F.col("file_date").alias("snapshot_date"))


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep one row per campaign and date, chosen by ``PRECEDENCE``. Drop rows with a null id."""
    return (
        snapshots.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "snapshot_date")
        .agg(F.max(F.struct(*PRECEDENCE)).alias("best"))
        .selectExpr(
            "campaign_id",
            *(f"best.{name}" for name in CAMPAIGN_VALUE_COLUMNS),
            "snapshot_date",
        )
    )


def daily_snapshots(
    listings: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return one snapshot per listed campaign and date, merged with any ``existing`` snapshots."""
    snapshots = flatten_dated_listings(listings)
    return deduplicate_snapshots(
        snapshots if existing is None else snapshots.unionByName(existing)
    )


def active_campaigns(listings: DataFrame) -> DataFrame:
    """Return snapshots from the latest list for campaigns scheduled to run on that list's date."""
    latest_listings = listings.where(F.col("file_date") == latest_file_date(listings))
    is_running = F.col("snapshot_date").between(F.col("start_date"), F.col("end_date"))
    scheduled = flatten_dated_listings(latest_listings).where(is_running)
    return daily_snapshots(latest_listings).join(scheduled, "campaign_id", "left_semi")


def snapshots_to_versions(
    snapshots: DataFrame, tracked_cols: list[str] = CAMPAIGN_VALUE_COLUMNS
) -> DataFrame:
    """Convert daily snapshots to SCD Type 2 history, one version per change in ``tracked_cols``.

    A version is valid from ``valid_from`` until the next one, including dates with no snapshot.
    """
    campaign_window = Window.partitionBy("campaign_id").orderBy("snapshot_date")
    version = F.struct(*tracked_cols)
    return (
        snapshots.withColumn(
            "changed", ~version.eqNullSafe(F.lag(version).over(campaign_window))
        )
        .where("changed")
        .select(
            "campaign_id",
            F.col("snapshot_date").alias("valid_from"),
            F.lead("snapshot_date").over(campaign_window).alias("valid_to"),
            *tracked_cols,
        )
    )


def extend_versions(versions: DataFrame, new_snapshots: DataFrame) -> DataFrame:
    """Extend the output of ``snapshots_to_versions`` with snapshots from later dates."""
    existing = versions.withColumnRenamed("valid_from", "snapshot_date").drop(
        "valid_to"
    )
    return snapshots_to_versions(
        deduplicate_snapshots(existing.unionByName(new_snapshots))
    )


def step_count_versions(listings: DataFrame) -> DataFrame:
    """Return the version history of each campaign's step count, ignoring listings without steps."""
    with_steps = daily_snapshots(listings).where(F.col("number_of_steps") > 0)
    return snapshots_to_versions(with_steps, ["number_of_steps"])


def max_step_counts(listings: DataFrame) -> DataFrame:
    """Return the maximum number of ``steps`` ever listed per ``campaign``, if above zero."""
    return (
        listings.groupBy(F.col("id").alias("campaign"))
        .agg(F.max(F.array_size("steps")).alias("steps"))
        .where(F.col("steps") > 0)
    )


def latest_schedules(listings: DataFrame) -> DataFrame:
    """Return each campaign's latest schedule with two valid dates, or nulls if it never had one."""
    is_valid = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    latest = F.max(
        F.when(is_valid, F.struct("snapshot_date", "start_date", "end_date"))
    )
    schedules = (
        flatten_dated_listings(listings)
        .groupBy("campaign_id")
        .agg(latest.alias("latest"))
    )
    return schedules.select("campaign_id", "latest.start_date", "latest.end_date")


def build_campaign_catalog(
    snapshots: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each campaign's latest values and date range, merged with any ``existing`` catalog.

    The merge is idempotent and independent of the order in which dates are processed.
    """
    day = F.col("snapshot_date")
    entries = snapshots.select(
        *OVERVIEW.names, day.alias("first_listed"), day.alias("last_listed")
    )
    if existing is not None:
        entries = entries.unionByName(existing)
    return (
        entries.where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(
            F.min("first_listed").alias("first_listed"),
            F.max(F.struct("last_listed", *PRECEDENCE)).alias("latest"),
        )
        .select("campaign_id", "first_listed", "latest.*")
        .select(*entries.columns)
    )


def diff_daily_listings(listings: DataFrame) -> DataFrame:
    """Return the changes between each daily list and the next available one."""
    day = F.col("snapshot_date")
    date_window = Window.orderBy(day)
    list_dates = (
        listings.select(F.col("file_date").alias("snapshot_date"))
        .distinct()
        .withColumns(
            {
                "last": F.lag(day).over(date_window),
                "next": F.lead(day).over(date_window),
            }
        )
    )
    snapshots = daily_snapshots(listings).join(list_dates, "snapshot_date")
    values = F.struct(*CAMPAIGN_VALUE_COLUMNS)
    previous = snapshots.where(F.col("next").isNotNull()).select(
        F.col("next").alias("file_date"), "campaign_id", values.alias("old")
    )
    current = snapshots.where(F.col("last").isNotNull()).select(
        day.alias("file_date"), "campaign_id", values.alias("new")
    )

    old, new = F.col("old"), F.col("new")

    def has_changed(field: str) -> Column:
        return old.isNotNull() & new.isNotNull() & ~old[field].eqNullSafe(new[field])

    change_types = matching_labels(
        listed=old.isNull(),
        delisted=new.isNull(),
        renamed=has_changed("campaign_name"),
        rescheduled=has_changed("start_date") | has_changed("end_date"),
        steps_added=new["number_of_steps"] > old["number_of_steps"],
        steps_removed=new["number_of_steps"] < old["number_of_steps"],
    )
    return previous.join(current, ["file_date", "campaign_id"], "full").select(
        "file_date",
        "campaign_id",
        F.explode(change_types).alias("change_type"),
        old["number_of_steps"].alias("old_steps"),
        new["number_of_steps"].alias("new_steps"),
    )


def explode_steps(listings: DataFrame) -> DataFrame:
    """Explode listings with a non-null id into one row per step, numbered from 1."""
    steps = listings.where(F.col("id").isNotNull()).select(
        "id", "file_date", F.posexplode("steps")
    )
    return steps.select(
        F.col("id").alias("campaign_id"),
        (F.col("pos") + 1).alias("step_number"),
        F.col("col.templateId").alias("template_id"),
        "file_date",
    )


def step_catalog(listings: DataFrame) -> DataFrame:
    """Return when each step and template was listed, and how many campaigns use the template."""
    steps = (
        explode_steps(listings)
        .groupBy("campaign_id", "step_number", "template_id")
        .agg(
            F.min("file_date").alias("first_listed"),
            F.max("file_date").alias("last_listed"),
            F.count_distinct("file_date").alias("days_listed"),
        )
    )
    first_seen_dates = (
        listings.groupBy("id").agg(F.min("file_date")).toDF("campaign_id", "debut")
    )
    template_usage = steps.groupBy("template_id").agg(
        F.count_distinct("campaign_id").alias("template_campaigns")
    )
    return (
        steps.join(first_seen_dates, "campaign_id")
        .join(template_usage, "template_id", "left")
        .select(
            *steps.columns,
            (F.col("first_listed") > F.col("debut")).alias("added_later"),
            "template_campaigns",
        )
    )
