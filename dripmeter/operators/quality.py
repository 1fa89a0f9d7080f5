"""Data quality checks for input feeds and stored tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.actions import is_delivery, is_failure, is_open
from dripmeter.functions.labels import matching_labels
from dripmeter.operators.campaigns import (
    CAMPAIGN_VALUE_COLUMNS,
    PRECEDENCE,
    flatten_listings,
    latest_schedules,
    overview_columns,
)
from dripmeter.operators.events import (
    event_rejection_reason,
    filter_valid_events,
    with_event_time_columns,
)
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.operators.state import SENTINEL_DATE, has_state_key
from dripmeter.schemas import EVENT_KEY, EVENTS_SCHEMA, USER_CAMPAIGN_KEY
from dripmeter.session import get_shuffle_partitions

# Maximum number of campaigns the vendor allows in one list.
CAMPAIGN_LIMIT = 256
VOLUME_BASELINE_DAYS = 7
COPIES_PER_TASK = 20_000
ACCEPTED_VERDICTS = ("accepted", "accepted_unknown_action")


def validate_events(events: DataFrame) -> DataFrame:
    """Label every raw event with a validation ``verdict``.

    Identical rows are counted rather than numbered, so map-side aggregation collapses heavy
    duplication before the shuffle.
    """
    rejection_reason = F.coalesce(
        event_rejection_reason(), F.when(is_failure(), "failed_delivery")
    )
    accepted_verdict = F.when(is_delivery() | is_open(), "accepted").otherwise(
        "accepted_unknown_action"
    )
    row_count = F.col("count")

    def build_verdict_count(verdict: Column, count: Column) -> Column:
        return F.struct(verdict.alias("verdict"), count.cast("long").alias("copies"))

    verdict_counts = F.when(
        F.col("rejection").isNull(),
        F.array(
            build_verdict_count(accepted_verdict, F.lit(1)),
            build_verdict_count(F.lit("duplicate"), row_count - 1),
        ),
    ).otherwise(F.array(build_verdict_count(F.col("rejection"), row_count)))
    return _explode_duplicates(
        events.groupBy(*EVENTS_SCHEMA.names)
        .count()
        .withColumn("rejection", rejection_reason)
        .select(*EVENTS_SCHEMA.names, F.inline(verdict_counts))
        .where(F.col("copies") > 0)
    )


def validate_listings(listings: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each listing; null for the one kept per id and date.

    Null ids bypass the window because an events file misread as a campaign list can produce
    arbitrarily many of them.
    """
    flat_columns = overview_columns()
    precedence_window = Window.partitionBy("id", "file_date").orderBy(
        *[flat_columns[name].desc_nulls_last() for name in PRECEDENCE],
        "steps",
        "details",
    )
    duplicate_reason = F.when(F.row_number().over(precedence_window) > 1, "repeated_id")
    has_id = F.col("id").isNotNull()
    null_id_listings = listings.where(~has_id).withColumn("reason", F.lit("null_id"))
    return (
        listings.where(has_id)
        .withColumn("reason", duplicate_reason)
        .union(null_id_listings)
    )


def rejected_listings(listings: DataFrame) -> DataFrame:
    return validate_listings(listings).where(F.col("reason").isNotNull())


def rejected_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return snapshots with a null campaign id, labeled with a rejection ``reason``."""
    return snapshots.where(F.col("campaign_id").isNull()).withColumn(
        "reason", F.lit("null_id")
    )


def count_listing_problems(listings: DataFrame) -> DataFrame:
    """Count affected listings by date, campaign and problem."""
    lacks_template = F.exists("steps", lambda step: step["templateId"].isNull())
    same_day_window = Window.partitionBy("campaign_id", "file_date")
    prior_days_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("file_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    has_id = F.col("campaign_id").isNotNull()
    flat_listings = flatten_listings(
        listings, F.col("file_date"), lacks_template.alias("lacks_template")
    )
    flat_listings = (
        flat_listings.where(has_id)
        .withColumn(
            "most_steps_before", F.max("number_of_steps").over(prior_days_window)
        )
        .withColumn("listed_that_day", F.count("*").over(same_day_window))
        .unionByName(flat_listings.where(~has_id), allowMissingColumns=True)
    )
    steps = F.col("number_of_steps")
    start = F.col("start_date")
    end = F.col("end_date")
    problems = matching_labels(
        null_id=~has_id,
        repeated_id=has_id & (F.col("listed_that_day") > 1),
        no_name=F.coalesce("campaign_name", F.lit("")) == "",
        no_steps=F.coalesce(steps, F.lit(0)) == 0,
        null_template=F.col("lacks_template"),
        bad_schedule=start.isNull() | end.isNull(),
        reversed_schedule=end < start,
        steps_lost=has_id & (steps < F.col("most_steps_before")),
    )
    return (
        flat_listings.withColumn("problem", F.explode(problems))
        .groupBy("file_date", "campaign_id", "problem")
        .agg(F.count("*").alias("listings"))
    )


def check_daily_feeds(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Report feed completeness and volume against the trailing average for every date in range."""
    event_count = F.col("event_rows")
    campaign_count = F.col("campaigns")
    file_date = F.col("file_date")
    daily_events = events.groupBy(file_date).agg(F.count("*").alias("event_rows"))
    daily_campaigns = listings.groupBy(file_date).agg(
        F.count_distinct("id").alias("campaigns")
    )
    daily_counts = daily_events.join(daily_campaigns, "file_date", "full")
    date_spine = daily_counts.agg(
        F.explode(F.sequence(F.min(file_date), F.max(file_date))).alias("file_date")
    )
    baseline_window = Window.orderBy(file_date).rowsBetween(-VOLUME_BASELINE_DAYS, -1)
    status = (
        F.when((event_count > 0) & (campaign_count > 0), "complete")
        .when(event_count > 0, "no_campaigns")
        .when(campaign_count > 0, "no_events")
        .otherwise("nothing")
    )
    return (
        date_spine.join(daily_counts, "file_date", "left")
        .fillna(0)
        .withColumns(
            {
                "status": status,
                "over_limit": campaign_count > CAMPAIGN_LIMIT,
                "volume_ratio": F.try_divide(
                    event_count, F.avg(event_count).over(baseline_window)
                ),
            }
        )
    )


def audit_tables(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count the rows of stored user state and campaign history that fail each check."""
    group_size = F.col("size")
    known_campaigns = snapshots.select(
        F.col("campaign_id").alias("campaign"), F.lit(True).alias("known")
    )
    has_event_date = F.col("last_event_date") > F.lit(SENTINEL_DATE)
    state_counts = (
        state.join(known_campaigns.distinct(), "campaign", "left")
        .groupBy(*USER_CAMPAIGN_KEY, "known")
        .agg(F.count("*").alias("size"), F.count_if(has_event_date).alias("dated"))
    )
    is_unknown = F.col("campaign").isNotNull() & F.col("known").isNull()
    state_checks = _count_bad_rows(
        state_counts,
        state_null_key=F.when(~has_state_key(), group_size),
        state_repeated_key=F.when(has_state_key() & (group_size > 1), group_size),
        state_undated=group_size - F.col("dated"),
        state_unknown_campaign=F.when(is_unknown, group_size),
    )

    has_id = F.col("campaign_id").isNotNull()
    snapshot_counts = snapshots.groupBy("campaign_id", "snapshot_date").agg(
        F.count("*").alias("size"),
        F.count_distinct(F.struct(*CAMPAIGN_VALUE_COLUMNS)).alias("variants"),
        F.count_if(F.col("number_of_steps") > 0).alias("with_steps"),
    )
    snapshot_checks = _count_bad_rows(
        snapshot_counts,
        snapshot_null_id=F.when(~has_id, group_size),
        snapshot_repeated_key=F.when(has_id & (group_size > 1), group_size),
        snapshot_conflict=F.when(has_id & (F.col("variants") > 1), group_size),
        snapshot_no_steps=group_size - F.col("with_steps"),
    )
    return state_checks.unionByName(snapshot_checks)


def profile_arrival_lag(events: DataFrame) -> DataFrame:
    """Report first arrivals, duplicates and the cumulative share of arrivals by lag.

    Lag is the number of days from the event date to the file date.
    """
    is_earliest_file = F.col("file_date") == F.min("file_date").over(
        Window.partitionBy(*EVENT_KEY)
    )
    is_first = F.col("is_first")
    row_count = F.col("count")

    def count_arrivals(inboxes: Inboxes) -> DataFrame:
        arrivals = filter_valid_events(inboxes.rows).select(*EVENT_KEY, "file_date")
        arrival_counts = inboxes.gather(arrivals).groupBy(*arrivals.columns).count()
        return with_event_time_columns(
            arrival_counts.withColumn("is_first", is_earliest_file)
        )

    counts_by_lag = (
        per_user(events, count_arrivals)
        .groupBy(F.datediff("file_date", "event_date").alias("lag_days"))
        .agg(
            F.count_if(is_first).alias("first_arrivals"),
            F.sum(F.when(is_first, row_count - 1).otherwise(0)).alias(
                "same_day_copies"
            ),
            F.sum(F.when(is_first, 0).otherwise(row_count)).alias("later_copies"),
        )
    )
    arrival_sum = F.sum("first_arrivals")
    cumulative_share = arrival_sum.over(Window.orderBy("lag_days")) / arrival_sum.over(
        Window.partitionBy()
    )
    return counts_by_lag.withColumn("arrived_share", cumulative_share)


def count_off_schedule_events(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Count events that have an unknown campaign or fall outside the latest parseable schedule."""
    verdict = (
        F.when(F.col("campaign_id").isNull(), "unknown_campaign")
        .when(F.col("start_date").isNull(), "no_schedule")
        .when(F.col("event_date") < F.col("start_date"), "before_start")
        .when(F.col("event_date") > F.col("end_date"), "after_end")
    )
    return (
        filter_valid_events(events)
        .join(
            latest_schedules(listings),
            F.col("campaign") == F.col("campaign_id"),
            "left",
        )
        .select(*EVENT_KEY, "event_date", verdict.alias("verdict"))
        .where(F.col("verdict").isNotNull())
        .distinct()
        .groupBy("campaign", "verdict", "action")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct("userId").alias("users"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )


def _explode_duplicates(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts across tasks to avoid skew."""
    copies = F.col("copies")
    is_skewed = copies > COPIES_PER_TASK
    chunks = (
        df.where(is_skewed)
        .withColumn(
            "done", F.explode(F.sequence(F.lit(0), copies - 1, F.lit(COPIES_PER_TASK)))
        )
        .withColumn("copies", F.least(copies - F.col("done"), F.lit(COPIES_PER_TASK)))
        .repartition(get_shuffle_partitions(df.sparkSession))
        .drop("done")
    )
    return (
        df.where(~is_skewed)
        .unionByName(chunks)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
        .drop("copy", "copies")
    )


def _count_bad_rows(group_counts: DataFrame, **bad_row_counts: Column) -> DataFrame:
    """Sum each group's ``size`` and bad row counts, returning one row per check."""
    totals = group_counts.agg(
        F.sum("size").alias("table_rows"),
        *[
            F.sum(count).alias(check_name)
            for check_name, count in bad_row_counts.items()
        ],
    )
    checks = totals.fillna(0).unpivot(
        "table_rows", list(bad_row_counts), "check_name", "bad_rows"
    )
    return checks.select("check_name", "bad_rows", "table_rows")
