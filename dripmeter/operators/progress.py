"""Detailed campaign completion metrics, including distributions, funnels and time to complete."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED, OPENED, is_delivery, is_open
from dripmeter.functions.times import (
    DAY,
    date_to_epoch_seconds,
    period_index,
    epoch_seconds_to_date,
    is_valid_on,
)
from dripmeter.operators.campaigns import (
    snapshots_to_versions,
    max_step_counts,
    active_campaigns,
    step_count_versions,
)
from dripmeter.operators.completion import (
    join_snapshots,
    join_versions_as_of,
    with_completion,
)
from dripmeter.operators.events import latest_file_date, filter_valid_events
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.operators.messages import build_message_timeline
from dripmeter.operators.percentiles import build_histogram, percentile
from dripmeter.schemas import USER_CAMPAIGN_KEY


def compute_retroactive_penalty(state: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare completion using the step count at each user's last activity and the latest count."""
    with_steps = snapshots.where(F.col("number_of_steps") > 0)
    latest_step_counts = with_steps.groupBy("campaign_id").agg(
        F.max_by("number_of_steps", "snapshot_date").alias("steps_now")
    )
    opens = F.col("open_count")
    as_of_steps = F.col("number_of_steps")
    current_steps = F.col("steps_now")
    return (
        join_snapshots(state, with_steps)
        .join(latest_step_counts, "campaign_id")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("users"),
            F.avg(opens / as_of_steps).alias("average_then"),
            F.avg(opens / current_steps).alias("average_now"),
            F.count_if((opens >= as_of_steps) & (opens < current_steps)).alias(
                "penalised_users"
            ),
        )
    )


def compute_completion_distribution(
    state: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Count each campaign's users by completion stage, with median and p90 completion."""
    with_steps = snapshots.where(F.col("number_of_steps") > 0)
    user_completion = with_completion(join_snapshots(state, with_steps))
    completion = F.col("value")
    stages = {
        "not_started": completion <= 0,
        "under_way": (completion > 0) & (completion < 1),
        "finished": completion == 1,
        "over_finished": completion > 1,
    }
    return (
        build_histogram(user_completion, ["campaign_id"], F.col("percent_completion"))
        .groupBy("campaign_id")
        .agg(
            F.sum("frequency").alias("users"),
            *[
                F.sum(F.when(in_stage, F.col("frequency")).otherwise(0)).alias(stage)
                for stage, in_stage in stages.items()
            ],
            percentile(0.5).alias("median_completion"),
            percentile(0.9).alias("p90_completion"),
        )
    )


def compute_completion_without_reopens(
    events: DataFrame, listings: DataFrame
) -> DataFrame:
    """Compare mean completion based on raw opens and on distinct opened messages."""

    def count_opens(inboxes: Inboxes) -> DataFrame:
        return (
            build_message_timeline(inboxes)
            .groupBy(*USER_CAMPAIGN_KEY)
            .agg(
                F.count_if("opened").alias("opens"),
                F.count_if("first_open").alias("opened_messages"),
                F.max("second").alias("second"),
            )
        )

    steps = F.col("number_of_steps")
    return (
        per_user(events, count_opens)
        .join(step_count_versions(listings), _validity_join_condition())
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("users"),
            F.avg(F.col("opens") / steps).alias("raw_completion"),
            F.avg(F.col("opened_messages") / steps).alias("message_completion"),
        )
    )


def find_step_additions(listings: DataFrame) -> DataFrame:
    """Return one row for each date (``added_on``) on which a campaign's step count increased."""
    version_window = Window.partitionBy("campaign_id").orderBy("valid_from")
    changes = step_count_versions(listings).select(
        "campaign_id",
        F.col("valid_from").alias("added_on"),
        F.lag("number_of_steps").over(version_window).alias("old_steps"),
        F.col("number_of_steps").alias("new_steps"),
    )
    return changes.where(F.col("new_steps") > F.col("old_steps"))


def compute_step_addition_response(
    events: DataFrame, listings: DataFrame, window_days: int = 7
) -> DataFrame:
    """Measure re-engagement after each step addition.

    Counts the users who had already finished, and how many of them received a message and how many
    opened one within ``window_days``.
    """
    additions = find_step_additions(listings)
    addition_keys = ["campaign_id", "added_on"]
    days_since_addition = F.datediff("event_date", "added_on")
    prior_open_timestamp = F.when(
        is_open() & (days_since_addition < 0), F.col("eventTimestamp")
    )
    responses = (
        filter_valid_events(events, DELIVERED, OPENED)
        .join(additions, F.col("campaign") == F.col("campaign_id"))
        .where(
            (days_since_addition < window_days)
            & (is_open() | (days_since_addition >= 0))
        )
        .groupBy(*addition_keys, "old_steps", "userId")
        .agg(
            F.count_distinct(prior_open_timestamp).alias("opens_before"),
            F.bool_or(is_delivery()).alias("reached"),
            F.bool_or(is_open() & (days_since_addition >= 0)).alias("returned"),
        )
        .where(F.col("opens_before") >= F.col("old_steps"))
        .groupBy(*addition_keys)
        .agg(
            F.count("*").alias("finished_users"),
            F.count_if("reached").alias("reached_users"),
            F.count_if("returned").alias("returned_users"),
        )
    )
    return additions.join(responses, addition_keys, "left").fillna(0)


def build_step_funnel(state: DataFrame, listings: DataFrame) -> DataFrame:
    """Count users with at least k opens for each campaign step k. Step 0 is the full audience."""
    users_by_open_count = state.groupBy("campaign", "open_count").count()
    step, users = F.col("step_number"), F.col("users")
    funnel = (
        users_by_open_count.join(max_step_counts(listings), "campaign")
        .withColumn("step_number", F.explode(F.sequence(F.lit(0), "steps")))
        .groupBy(F.col("campaign").alias("campaign_id"), step)
        .agg(
            F.sum(
                F.when(F.col("open_count") >= step, F.col("count")).otherwise(0)
            ).alias("users")
        )
    )
    step_window = Window.partitionBy("campaign_id").orderBy(step)
    return funnel.withColumns(
        {
            "audience_share": users / F.first(users).over(step_window),
            "kept_share": F.try_divide(users, F.lag(users).over(step_window)),
        }
    ).where(step > 0)


def find_stalled_states(
    state: DataFrame, listings: DataFrame, snapshots: DataFrame, idle_days: int = 7
) -> DataFrame:
    """Find users who started an active campaign but have had no activity in it for ``idle_days``.

    As in the report, users who had opened every step as of their last activity count as finished,
    even if steps were added later.
    """
    opens = F.col("open_count")
    steps = F.col("number_of_steps")
    days_since_activity = F.datediff("snapshot_date", "last_event_date")
    state_with_versions = join_versions_as_of(
        state, snapshots_to_versions(snapshots.where(steps > 0))
    )
    return (
        state_with_versions.where(steps.isNull() | (opens < steps))
        .select(*state.columns)
        .join(active_campaigns(listings), F.col("campaign") == F.col("campaign_id"))
        .where((opens > 0) & (opens < steps) & (days_since_activity >= idle_days))
        .select(
            *USER_CAMPAIGN_KEY,
            opens,
            (steps - opens).alias("steps_left"),
            "last_event_date",
            "end_date",
        )
    )


def find_first_completions(
    opens_per_second: DataFrame, step_versions: DataFrame
) -> DataFrame:
    """Find the first ``second`` when each user-campaign pair's opens reached that day's step count.

    ``opens_per_second`` holds the number of ``opens`` per pair and second. ``step_versions`` is
    the output of ``step_count_versions``.
    """

    def find_completions(inboxes: Inboxes) -> DataFrame:
        opens = F.col("opens")
        return deduplicate_completions(
            inboxes.with_earlier(
                inboxes.rows, USER_CAMPAIGN_KEY, opens_before=(F.sum, opens)
            )
            .withColumn("open_count", opens + F.zeroifnull("opens_before"))
            .join(step_versions, _validity_join_condition())
            .where(F.col("open_count") >= F.col("number_of_steps"))
        )

    return per_user(opens_per_second, find_completions)


def deduplicate_completions(completions: DataFrame) -> DataFrame:
    """Keep the earliest completion per user-campaign pair, breaking ties by highest open count."""
    sort_key = F.struct("second", -F.col("open_count"), "open_count", "number_of_steps")
    return (
        completions.groupBy(*USER_CAMPAIGN_KEY)
        .agg(F.min(sort_key).alias("first"))
        .select(
            *USER_CAMPAIGN_KEY,
            "first.second",
            "first.open_count",
            "first.number_of_steps",
        )
    )


def compute_completion_times(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Report starters, finishers, and time from first message to completion per campaign."""
    duration = F.col("finished") - F.col("started")
    return (
        build_histogram(
            _get_start_and_finish_times(events, listings),
            ["campaign"],
            duration,
            F.count("*").alias("users"),
        )
        .groupBy("campaign")
        .agg(
            F.sum("users").alias("starters"),
            F.sum("frequency").alias("finishers"),
            percentile(0.5).alias("median_seconds"),
            percentile(0.9).alias("p90_seconds"),
        )
    )


def compute_completion_curves(
    events: DataFrame, listings: DataFrame, prior_state: DataFrame
) -> DataFrame:
    """Estimate the share of each campaign's starters who finish by each ``day`` since starting.

    Uses the Kaplan-Meier estimator, so users count only on the days they were ``observed``.
    Treating recent starters as unfinished instead of censored would understate completion for new
    campaigns. Returns one row per day with at least one finisher. User-campaign pairs in
    ``prior_state`` are excluded because they started at an unknown time before ``events``.
    """
    started = F.col("started")
    finished = F.col("finished")
    observation_end = F.col("end")
    daily_counts = (
        _get_start_and_finish_times(events, listings)
        .join(prior_state, USER_CAMPAIGN_KEY, "left_anti")
        .withColumn("end", date_to_epoch_seconds(latest_file_date(events)) + DAY - 1)
        .where(started <= observation_end)
        .groupBy(
            "campaign",
            period_index(F.least(finished, observation_end) - started, DAY).alias(
                "day"
            ),
        )
        .agg(
            F.count("*").alias("observed"),
            F.count_if(finished <= observation_end).alias("finishers"),
        )
    )
    campaign_window = Window.partitionBy("campaign")
    survival_probability = F.product(1 - F.col("finishers") / F.col("observed"))
    return (
        daily_counts.withColumn(
            "observed", F.sum("observed").over(campaign_window.orderBy(F.desc("day")))
        )
        .where(F.col("finishers") > 0)
        .withColumn(
            "finished_share",
            1 - survival_probability.over(campaign_window.orderBy("day")),
        )
    )


def _get_start_and_finish_times(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the second each user-campaign pair ``started`` and ``finished`` (null if not yet)."""
    has_finished = F.col("opened") & (F.col("opens_so_far") >= F.col("number_of_steps"))
    finished = F.min(F.when(has_finished, F.col("second"))).alias("finished")

    def aggregate_times(inboxes: Inboxes) -> DataFrame:
        timeline = build_message_timeline(inboxes).join(
            step_count_versions(listings), _validity_join_condition(), "left"
        )
        return timeline.groupBy(*USER_CAMPAIGN_KEY).agg(
            F.min("second").alias("started"), finished
        )

    return per_user(events, aggregate_times)


def _validity_join_condition() -> Column:
    """Build the condition for a point-in-time join to ``step_count_versions`` as of ``second``."""
    return (F.col("campaign") == F.col("campaign_id")) & is_valid_on(
        epoch_seconds_to_date(F.col("second"))
    )
