"""Message delivery, open attribution and delivery failure queries."""

from pyspark.sql import DataFrame, SparkSession

from dripmeter.operators import delivery, frequency_cap, messages
from dripmeter.sources.inputs import Inputs


def campaign_delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deliveries, opens, failures and reach per campaign and day, with subtotals.

    ``grain`` identifies the aggregation level. Reach is an exact distinct count at each level, so
    it is not additive.
    """
    return delivery.build_delivery_rollup(Inputs(spark, data_dir).events)


def open_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each open to the preceding delivery and compute the delay.

    Events have no message ID, so attribution is inferred from timestamps. It is null for an open
    that precedes all deliveries.
    """
    return messages.attribute_opens(Inputs(spark, data_dir).events)


def template_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open rate of each message template across the campaigns that use it.

    A user's n-th delivery is assumed to be the n-th step. User-campaign pairs in the carried-over
    state are excluded, since their delivery sequence would start mid-campaign.
    """
    inputs = Inputs(spark, data_dir)
    return messages.compute_open_rates_by_template(
        inputs.events, inputs.listings, inputs.carried_state
    )


def send_time_open_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open rate and time to open by weekday and hour of delivery.

    Used for send-time optimization. Hours are taken as recorded by the vendor.
    """
    return messages.compute_open_rates_by_send_time(Inputs(spark, data_dir).events)


def message_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute open rate by the number of messages a user received in the preceding week.

    Messages are counted across all campaigns. The last bucket covers twenty or more.
    """
    return messages.compute_open_rates_by_volume(Inputs(spark, data_dir).events)


def frequency_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a frequency cap of one message per user every 24 hours.

    Suppressed messages do not extend the cooldown. Returns one row per campaign, with the
    deliveries and opened messages it would have lost.
    """
    return frequency_cap.compute_cap_impact(Inputs(spark, data_dir).events)


def failed_delivery_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recovery rate and time to recovery for failed deliveries.

    Returns one row per campaign. A failure counts as recovered if the same user receives a message
    from that campaign within a day.
    """
    return delivery.compute_failure_recovery(Inputs(spark, data_dir).events)


def failure_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in each campaign's delivery failures.

    An alert requires at least three failures and over three times the previous seven days' rate.
    """
    return delivery.detect_failure_spikes(Inputs(spark, data_dir).events)


def unreachable_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a suppression list of users with repeated delivery failures.

    Includes users with at least three consecutive failures across all campaigns since they were
    last reached.
    """
    return delivery.build_suppression_list(Inputs(spark, data_dir).events)
