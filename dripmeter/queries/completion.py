"""Campaign completion and user progress queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dripmeter.operators import completion, progress, standings, state
from dripmeter.operators.campaigns import snapshots_to_versions
from dripmeter.queries.campaigns import load_all_snapshots
from dripmeter.queries.state import current_state
from dripmeter.run_dates import collect_max_file_date
from dripmeter.sources.csv_reports import read_csv, write_csv
from dripmeter.sources.inputs import Inputs
from dripmeter.sources.scratch import materialize, create_scratch_folder
from dripmeter.sources.tables import save


def user_campaign_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion per user and campaign, using the step count on the last activity date.

    The engagement report averages these rows. Users with no snapshot for that date are excluded.
    """
    inputs = Inputs(spark, data_dir)
    matched = completion.join_snapshots(
        current_state(inputs), load_all_snapshots(inputs)
    )
    return completion.with_completion(matched)


def user_completion_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's completion using the campaign version as of their last activity date.

    Every state row is preserved, so a missing daily listing does not drop users.
    """
    inputs = Inputs(spark, data_dir)
    matched = completion.join_versions_as_of(
        current_state(inputs), snapshots_to_versions(load_all_snapshots(inputs))
    )
    return completion.with_completion(matched)


def engagement_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the engagement report from stored SCD Type 2 history and return the CSV rows.

    Returns one row per campaign under its latest name, covering all users active since it was first
    listed.
    """
    inputs = Inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "as-of-report")
    versions = save(
        snapshots_to_versions(load_all_snapshots(inputs)), folder / "campaign_changes"
    )
    report = completion.build_as_of_report(current_state(inputs), versions)
    write_csv(report, folder / "report", completion.REPORT_ORDER)
    return read_csv(report.schema, folder / "report")


def unmatched_user_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user states excluded from the engagement report because no snapshot matches.

    ``reason`` distinguishes an unknown campaign from activity before, after or between snapshots.
    """
    inputs = Inputs(spark, data_dir)
    return completion.find_unmatched_states(
        current_state(inputs), load_all_snapshots(inputs)
    )


def live_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the engagement report for campaigns running on the latest listing date.

    Campaigns that have not reached any users rank last.
    """
    inputs = Inputs(spark, data_dir)
    user_state = state.aggregate_activity_as_received(inputs.events)
    return completion.build_running_campaigns_report(user_state, inputs.listings)


def retroactive_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drop in completion if all users were measured against the latest step count.

    Joining on snapshot date avoids this error. ``penalised_users`` counts users who had finished
    but would be reclassified as unfinished.
    """
    inputs = Inputs(spark, data_dir)
    return progress.compute_retroactive_penalty(
        current_state(inputs), load_all_snapshots(inputs)
    )


def completion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of user completion for each campaign.

    A 50% average can mean that all users are halfway or that half never opened. Returns one row per
    campaign, with user counts by stage and exact percentiles.
    """
    inputs = Inputs(spark, data_dir)
    return progress.compute_completion_distribution(
        current_state(inputs), load_all_snapshots(inputs)
    )


def completion_without_reopens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare completion based on raw opens with completion based on distinct messages opened.

    Events have no step ID, so opening one message twice counts as two steps. The difference between
    the two means is the inflation caused by reopens.
    """
    inputs = Inputs(spark, data_dir)
    return progress.compute_completion_without_reopens(inputs.events, inputs.listings)


def step_addition_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure re-engagement among users who had finished a campaign before steps were added.

    Returns one row per increase in step count, with a seven-day observation window.
    """
    inputs = Inputs(spark, data_dir)
    return progress.compute_step_addition_response(inputs.events, inputs.listings)


def campaign_step_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a funnel of user completion and drop-off by step.

    Returns one row per campaign step. A user with n opens counts as completing the first n steps.
    """
    inputs = Inputs(spark, data_dir)
    return progress.build_step_funnel(
        state.aggregate_deduplicated_activity(inputs.events), inputs.listings
    )


def time_to_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from a user's first message to campaign completion.

    Returns one row per campaign. Percentiles cover only users who finished; ``completion_curve``
    also accounts for those who have not.
    """
    inputs = Inputs(spark, data_dir)
    return progress.compute_completion_times(inputs.events, inputs.listings)


def completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier completion curves, treating unfinished users as right-censored.

    Rows are keyed by campaign and days since each user's start, so campaigns of different ages are
    comparable. Users who started before the earliest available event are excluded.
    """
    inputs = Inputs(spark, data_dir)
    return progress.compute_completion_curves(
        inputs.events, inputs.listings, inputs.carried_state
    )


def stalled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users partway through a running campaign who have been inactive for at least a week.

    Returns a re-engagement list with each user's remaining steps and the campaign's end date.
    Users who finished before steps were added are excluded.
    """
    inputs = Inputs(spark, data_dir)
    return progress.find_stalled_states(
        current_state(inputs), inputs.listings, load_all_snapshots(inputs)
    )


def rank_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's confidence interval for mean completion and its plausible ranks.

    Small campaigns can rank first or last by chance, so they get wide rank intervals. Returns one
    row per engagement report row, including its reported rank.
    """
    return standings.compute_rank_intervals(user_campaign_completion(spark, data_dir))


def completion_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week change in each campaign's average completion.

    Returns one row per campaign, with the contributions of new users, lost users, additional opens
    and step count changes.
    """
    inputs = Inputs(spark, data_dir)
    cutoff_date = collect_max_file_date(inputs.events, inputs.listings) - timedelta(
        days=7
    )
    is_historical = F.col("file_date") <= cutoff_date
    prior_activity, recent_activity = (
        state.build_activity_entries(
            inputs.events.where(predicate), recount_copies=True
        )
        for predicate in (is_historical, ~is_historical)
    )
    prior_state = materialize(
        state.merge_state(inputs.carried_state, prior_activity), "user-state"
    )
    snapshots = load_all_snapshots(inputs)
    before = completion.join_snapshots(
        prior_state, snapshots.where(F.col("snapshot_date") <= cutoff_date)
    )
    after = completion.join_snapshots(
        state.merge_state(prior_state, recent_activity), snapshots
    )
    return standings.decompose_completion_change(
        *map(completion.with_completion, (before, after))
    )
