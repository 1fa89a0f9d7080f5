"""Estimate the causal effect on opens and lapses of adding a step to a running campaign.

The treatment group is the campaign's audience on the day of the addition. Controls are users of
campaigns with no addition around that date, matched on day, recency, whether they have opened,
remaining steps, and the campaign's age and remaining days. The same comparison a week earlier is
subtracted to remove pre-existing differences between campaigns (difference-in-differences).

Matching cannot account for unobserved differences, so standard errors are calibrated on placebo
estimates for every campaign and day without an addition, where the true effect is zero.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED, OPENED, is_delivery, is_open
from dripmeter.functions.times import is_valid_on
from dripmeter.operators.campaigns import (
    snapshots_to_versions,
    daily_snapshots,
    step_count_versions,
)
from dripmeter.operators.events import latest_file_date
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.operators.progress import find_step_additions
from dripmeter.schemas import USER_CAMPAIGN_KEY
from dripmeter.sources.scratch import materialize

# Users stay in a campaign's audience for this many days after their last delivery or open in it.
AUDIENCE_DAYS = 28
FOLLOW_UP_DAYS = 7
# An addition within this range of day offsets from a date contaminates its pre- or post-period.
CONTAMINATION_OFFSETS = (1 - 2 * FOLLOW_UP_DAYS, FOLLOW_UP_DAYS - 1)
# If a stratum has no controls, matching is relaxed by dropping columns from the end of this list.
STRATUM_COLUMNS = ["running_band", "is_opener", "idle_band", "steps_left", "age_band"]
MAX_STEPS_LEFT = 3
OUTCOMES = ("opens", "lapses")
# Target fraction of placebo estimates within two standard errors of zero.
COVERAGE = 0.9545
# Fallback when there are no placebos: assume two standard errors equal the full volume.
DEFAULT_ERROR_FRACTION = 0.5

_ADDITION_KEY = ["campaign_id", "added_on"]


def estimate_step_uplift(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Return audience-wide outcomes and estimated uplift for the week from each step addition.

    ``opens`` counts opens in the campaign and ``lapses`` counts users with no open in any campaign.
    ``extra_*`` holds the estimated effect, capped at the outcome, and its standard error. All are
    null if the week is incomplete or the audience is empty; effects are also null without controls.
    If ``is_isolated`` is false, another addition to the same campaign contaminates the estimate.
    """
    overlap_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("added_on"))
        .rangeBetween(*CONTAMINATION_OFFSETS)
    )
    additions = find_step_additions(listings).withColumn(
        "is_isolated", F.count("*").over(overlap_window) == 1
    )
    offsets = F.explode(F.sequence(*map(F.lit, CONTAMINATION_OFFSETS)))
    contaminated_days = additions.withColumn("offset", offsets).select(
        "campaign_id", F.date_sub("added_on", "offset").alias("added_on")
    )
    # Each day starts the post-period of an addition that day and the pre-period of one a week later.
    cells = (
        materialize(_audience_cells(events, listings), "audience-cells")
        .withColumn(
            "added_on", F.explode(F.array("day", F.date_add("day", FOLLOW_UP_DAYS)))
        )
        .where(F.date_add("added_on", FOLLOW_UP_DAYS - 1) <= latest_file_date(events))
        .join(
            contaminated_days.distinct().withColumn("calm", F.lit(False)),
            _ADDITION_KEY,
            "left",
        )
        .fillna({"calm": True})
    )
    estimates = (
        cells.withColumns(
            {f"expected_{name}": _expected_outcome(name) for name in OUTCOMES}
        )
        .groupBy(*_ADDITION_KEY, "calm")
        .agg(
            _post_period_sum("users").alias("users"),
            F.bool_or(
                F.col("running_band") < _active_days_band(F.lit(FOLLOW_UP_DAYS))
            ).alias("stops"),
            *_effect_aggregates("opens"),
            *_effect_aggregates("lapses"),
        )
        .where(F.col("users").isNotNull())
    )
    listed_days = listings.select("id", "file_date").distinct().toDF(*_ADDITION_KEY)
    effects = reduce(
        _with_error, OUTCOMES, estimates.join(listed_days, _ADDITION_KEY, "left_semi")
    )
    metric_cols = [
        c for name in OUTCOMES for c in (name, f"extra_{name}", f"extra_{name}_error")
    ]
    return additions.join(
        effects.select(*_ADDITION_KEY, "users", *metric_cols), _ADDITION_KEY, "left"
    )


def _expected_outcome(outcome: str) -> Column:
    """Estimate a cell's outcome from matched users' rate in other, uncontaminated campaigns."""

    def control_rate(match_cols: list[str]) -> Column:
        by_stratum = Window.partitionBy("added_on", "day", *match_cols)
        by_campaign = Window.partitionBy("added_on", "day", *match_cols, "campaign_id")
        sums = (
            F.sum(F.col("calm").cast("int") * F.col(name))
            for name in (outcome, "users")
        )
        return F.try_divide(
            *(total.over(by_stratum) - total.over(by_campaign) for total in sums)
        )

    rates = [
        control_rate(STRATUM_COLUMNS[:size])
        for size in range(len(STRATUM_COLUMNS), -1, -1)
    ]
    return F.col("users") * F.coalesce(*rates)


def _effect_aggregates(outcome: str) -> list[Column]:
    """Build aggregates over a campaign's cells for the observed outcome and treatment effect.

    Also includes the Poisson variance of the counts and the volume underlying the comparison.
    """
    growth = F.zeroifnull(_post_period_sum("users") / _pre_period_sum("users"))
    observed = _post_period_sum(outcome)
    expected = _post_period_sum(f"expected_{outcome}")
    pre_observed, pre_expected = (
        F.zeroifnull(_pre_period_sum(n)) for n in (outcome, f"expected_{outcome}")
    )

    counterfactual = F.greatest(
        expected + growth * (pre_observed - pre_expected), F.lit(0.0)
    )
    if outcome == "lapses":
        counterfactual = F.least(counterfactual, _post_period_sum("users"))
    baseline = growth * (pre_observed + pre_expected)
    return [
        observed.alias(outcome),
        F.when(expected.isNotNull(), observed - counterfactual).alias(
            f"extra_{outcome}"
        ),
        (1 + observed + expected + growth * baseline).alias(f"noise_{outcome}"),
        (1 + expected + baseline).alias(f"volume_{outcome}"),
    ]


def _with_error(estimates: DataFrame, outcome: str) -> DataFrame:
    """Add a standard error combining Poisson noise with a placebo-calibrated fraction of volume.

    Campaigns that end within the week vary more and are calibrated separately. Errors within a
    campaign are correlated, so each counts as one placebo, plus one for the campaign being estimated.
    """
    effect, variance, volume = (
        F.col(f"{prefix}_{outcome}") for prefix in ("extra", "noise", "volume")
    )
    required_fraction = (
        F.sqrt(F.greatest(F.pow(effect / 2, 2) - variance, F.lit(0.0))) / volume
    )
    by_end_status = Window.partitionBy("stops")
    placebos = estimates.withColumn("needed", F.when(F.col("calm"), required_fraction))
    num_days = F.count("needed").over(Window.partitionBy("stops", "campaign_id"))
    placebos = placebos.withColumn(
        "weight", F.when(F.col("needed").isNotNull(), 1 / num_days)
    )

    num_campaigns = F.round(F.sum("weight").over(by_end_status))
    cum_weight = F.round(F.sum("weight").over(by_end_status.orderBy("needed")), 9)
    candidate_fraction = F.when(
        cum_weight >= F.least(COVERAGE * (num_campaigns + 1), num_campaigns),
        F.col("needed"),
    )
    error_fraction = F.coalesce(
        F.min("enough").over(by_end_status), F.lit(DEFAULT_ERROR_FRACTION)
    )
    std_error = F.sqrt(variance + F.pow(error_fraction * volume, 2))
    return placebos.withColumn("enough", candidate_fraction).withColumn(
        f"extra_{outcome}_error", std_error
    )


def _post_period_sum(col_name: str) -> Column:
    return F.sum(F.when(F.col("day") == F.col("added_on"), F.col(col_name)))


def _pre_period_sum(col_name: str) -> Column:
    return F.sum(F.when(F.col("day") < F.col("added_on"), F.col(col_name)))


def _audience_cells(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Count users and their outcomes in the week from ``day``, per campaign, day and stratum.

    Strata use data as of the previous day, because a step addition would itself change them.
    """
    follow_up_dates = [F.date_add("day", offset) for offset in range(FOLLOW_UP_DAYS)]
    opens = sum(
        F.zeroifnull(F.try_element_at("opens_ahead", day)) for day in follow_up_dates
    )
    is_lapsed = ~F.arrays_overlap("any_opens_ahead", F.array(*follow_up_dates))
    totals = [F.sum(name).alias(name) for name in ("users", *OUTCOMES)]
    audience_totals = (
        per_user(events, _stretches)
        .withColumn("idle_days", F.explode(F.sequence(F.lit(1), "days")))
        .withColumn("idle_band", F.floor(F.log2("idle_days")))
        .withColumn("day", F.date_add("event_date", "idle_days"))
        .withColumns(
            {"users": F.lit(1), "opens": opens, "lapses": is_lapsed.cast("long")}
        )
        .groupBy("campaign", "day", "is_opener", "idle_band", "messages")
        .agg(*totals)
    )
    first_listed = F.min("valid_from").over(Window.partitionBy("campaign_id"))
    step_versions = step_count_versions(listings).withColumn(
        "first_listed", first_listed
    )
    join_condition = (F.col("campaign") == F.col("campaign_id")) & is_valid_on(
        F.date_sub("day", 1)
    )
    steps_left = F.greatest(F.col("number_of_steps") - F.col("messages"), F.lit(0))
    age_weeks = F.ceil(F.datediff("day", "first_listed") / FOLLOW_UP_DAYS)
    end_date_versions = snapshots_to_versions(
        daily_snapshots(listings).dropna(subset="end_date"), ["end_date"]
    )
    active_days = F.least(F.datediff("end_date", "day") + 1, F.lit(FOLLOW_UP_DAYS))
    return (
        audience_totals.join(end_date_versions, join_condition, "left")
        .drop("campaign_id", "valid_from", "valid_to")
        .join(step_versions, join_condition, "left")
        .withColumn("running_band", _active_days_band(active_days))
        .withColumn("steps_left", F.least(steps_left, F.lit(MAX_STEPS_LEFT)))
        .withColumn("age_band", F.floor(F.log2(age_weeks)))
        .groupBy(F.col("campaign").alias("campaign_id"), "day", *STRATUM_COLUMNS)
        .agg(*totals)
    )


def _active_days_band(active_days: Column) -> Column:
    """Bucket a campaign's remaining active days in the week into 0, 1-3, 4-6 or 7."""
    return F.ceil(F.greatest(active_days, F.lit(0)) / 3)


def _stretches(inboxes: Inboxes) -> DataFrame:
    """Return each user-campaign pair's state per active day, valid for the ``days`` until its next.

    Events are aggregated first, so each user's window holds only one row per campaign and day.
    """
    day, opens = F.col("event_date"), F.col("opens")
    lookahead = AUDIENCE_DAYS + FOLLOW_UP_DAYS
    by_pair = Window.partitionBy(*USER_CAMPAIGN_KEY).orderBy(F.unix_date(day))
    by_user = Window.partitionBy("userId").orderBy(F.unix_date(day))
    open_days = F.collect_set(F.when(opens > 0, day))
    opens_by_day = F.collect_list(F.when(opens > 0, F.struct(day, opens)))
    return (
        inboxes.unique_events(DELIVERED, OPENED)
        .groupBy(*USER_CAMPAIGN_KEY, day)
        .agg(
            F.count_if(is_open()).alias("opens"),
            F.count_if(is_delivery()).alias("deliveries"),
        )
        .withColumn(
            "any_opens_ahead", open_days.over(by_user.rangeBetween(1, lookahead))
        )
        .select(
            "campaign",
            day,
            "any_opens_ahead",
            F.map_from_entries(
                opens_by_day.over(by_pair.rangeBetween(1, lookahead))
            ).alias("opens_ahead"),
            (F.max(opens).over(by_pair) > 0).alias("is_opener"),
            F.sum("deliveries").over(by_pair).alias("messages"),
            F.least(
                F.datediff(F.lead(day).over(by_pair), day), F.lit(AUDIENCE_DAYS)
            ).alias("days"),
        )
    )
