"""Find the send hour at which each user is most likely to open a message promptly.

A prompt open has two possible causes: the user reacts to the delivery, or the message arrives just
before a routine inbox check. The first is an hourly effect shared by all users. The second is
user-specific and is estimated from the hours at which the user's delayed opens occur.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.times import HOUR, hour_of_day
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.operators.messages import build_message_timeline
from dripmeter.sources.scratch import materialize

HOURS = range(24)
OPEN_WINDOW_SECONDS = 2 * HOUR
# Probability that an inbox check falls within the open window, keyed by hours after the send hour.
WEIGHT_BY_HOURS_AHEAD = {0: 0.5, 1: 1.0, 2: 0.5}
# Pseudo-count of messages that shrinks each user's estimates towards the global average.
PRIOR_MESSAGES = 4


def best_send_hours(events: DataFrame) -> DataFrame:
    """Return the ``best_hour`` to send for each user with a delivery.

    ``probability`` is the probability of an open within ``OPEN_WINDOW_SECONDS`` of sending at that
    hour, and ``any_hour_probability`` is the same for a random hour. Users with no individual
    pattern fall back to the global best hour.
    """
    sent_at = F.col("delivery_second")
    is_first_open = F.col("first_open")
    is_delayed = is_first_open & (F.col("second") - sent_at > OPEN_WINDOW_SECONDS)
    hour = hour_of_day(F.when(is_delayed, F.col("second")).otherwise(sent_at))
    metrics = {
        "deliveries": F.col("delivered"),
        "prompt": is_first_open & ~is_delayed,
        "looks": is_delayed,
    }

    def count_by_hour(inboxes: Inboxes) -> DataFrame:
        return (
            build_message_timeline(inboxes)
            .where(F.col("delivered") | is_first_open)
            .groupBy("userId", hour.alias("hour"))
            .agg(
                *[
                    F.count_if(condition).alias(name)
                    for name, condition in metrics.items()
                ]
            )
        )

    user_hours = materialize(per_user(events, count_by_hour), "user-hours")
    totals = {
        row["hour"]: row for row in user_hours.groupBy("hour").sum(*metrics).collect()
    }
    deliveries, prompt_opens, delayed_opens = (
        [totals[h][f"sum({name})"] if h in totals else 0 for h in HOURS]
        for name in metrics
    )
    prompt_rate = (sum(prompt_opens) + 1) / (sum(deliveries) + 2)
    delayed_rate = (sum(delayed_opens) + 1) / (sum(deliveries) + 2)
    global_rates = [
        (prompt_opens[h] + PRIOR_MESSAGES * prompt_rate)
        / (deliveries[h] + PRIOR_MESSAGES)
        for h in HOURS
    ]
    global_check_shares = [
        sum(
            weight * delayed_opens[(h + offset) % 24]
            for offset, weight in WEIGHT_BY_HOURS_AHEAD.items()
        )
        / max(sum(delayed_opens), 1)
        for h in HOURS
    ]

    open_rate = prompt_rate + delayed_rate
    engagement_factor = (F.col("opened_deliveries") / open_rate + PRIOR_MESSAGES) / (
        F.col("deliveries") + PRIOR_MESSAGES
    )

    def score_hour(global_rate: Column, send_hour: Column) -> Column:
        user_checks = sum(
            weight
            * F.coalesce(
                F.try_element_at("looks_by_hour", (send_hour + offset) % 24), F.lit(0)
            )
            for offset, weight in WEIGHT_BY_HOURS_AHEAD.items()
        )
        excess_checks = (
            user_checks - F.col("looks") * F.lit(global_check_shares)[send_hour]
        )
        user_rate = global_rate + delayed_rate * excess_checks / (
            F.col("looks") + PRIOR_MESSAGES
        )
        return F.greatest(user_rate, F.lit(0.0)) * engagement_factor

    max_score = F.array_max("chances")
    mean_score = F.aggregate("chances", F.lit(0.0), lambda acc, x: acc + x) / len(HOURS)
    return (
        user_hours.groupBy("userId")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(F.col("prompt") + F.col("looks")).alias("opened_deliveries"),
            F.sum("looks").alias("looks"),
            F.map_from_entries(F.collect_list(F.struct("hour", "looks"))).alias(
                "looks_by_hour"
            ),
        )
        .withColumn("chances", F.transform(F.lit(global_rates), score_hour))
        .select(
            "userId",
            "deliveries",
            "opened_deliveries",
            (F.array_position("chances", max_score) - 1).cast("int").alias("best_hour"),
            F.least(max_score, F.lit(1.0)).alias("probability"),
            F.least(mean_score, max_score, F.lit(1.0)).alias("any_hour_probability"),
        )
    )
