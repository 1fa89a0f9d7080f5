"""Audience overlap and reach analysis across campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.actions import DELIVERED, OPENED, action_counts, is_open
from dripmeter.operators.cooccurrence import (
    build_baskets,
    propagate_scores,
    compute_cooccurrence_weights,
)
from dripmeter.operators.events import filter_valid_events
from dripmeter.operators.inboxes import Inboxes, per_user
from dripmeter.schemas import DOUBLE, INT, LONG, USER_CAMPAIGN_KEY, TEXT, build_schema
from dripmeter.sources.scratch import materialize, temporary_folder
from dripmeter.sources.tables import save

REACH_PLAN_SCHEMA = build_schema(
    pick=INT, campaign=TEXT, new_users=LONG, covered_users=LONG, covered_share=DOUBLE
)
EFFECT_TOLERANCE = 1e-12
MAX_EFFECT_ITERATIONS = 100_000


def opener_edges(events: DataFrame) -> DataFrame:
    return filter_valid_events(events, OPENED).select(*USER_CAMPAIGN_KEY).distinct()


def shared_audiences(events: DataFrame) -> DataFrame:
    """Return shared users, shared openers and Jaccard similarity per overlapping campaign pair."""
    edges = (
        filter_valid_events(events, DELIVERED, OPENED)
        .groupBy(*USER_CAMPAIGN_KEY)
        .agg(F.bool_or(is_open()).alias("opened"))
    )
    opened_campaigns = F.collect_list(F.when(F.col("opened"), F.col("campaign"))).alias(
        "opened"
    )
    baskets = materialize(build_baskets(edges, opened_campaigns), "audiences")
    audience_sizes = baskets.select(F.explode("campaigns")).groupBy("col").count()

    def count_overlap(array_col: str, output_col: str) -> DataFrame:
        counts = compute_cooccurrence_weights(
            baskets.select(F.col(array_col).alias("campaigns")), F.lit(1)
        )
        return counts.where(F.col("campaign_a") < F.col("campaign_b")).select(
            "campaign_a", "campaign_b", F.col("weight").cast("long").alias(output_col)
        )

    shared_users = F.col("shared_users")
    return (
        count_overlap("campaigns", "shared_users")
        .join(
            count_overlap("opened", "shared_openers"),
            ["campaign_a", "campaign_b"],
            "left",
        )
        .join(audience_sizes.toDF("campaign_a", "users_a"), "campaign_a")
        .join(audience_sizes.toDF("campaign_b", "users_b"), "campaign_b")
        .select(
            "campaign_a",
            "campaign_b",
            "users_a",
            "users_b",
            shared_users,
            "shared_openers",
        )
        .fillna(0)
        .withColumn(
            "jaccard",
            shared_users / (F.col("users_a") + F.col("users_b") - shared_users),
        )
    )


def adjusted_open_rates(events: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Return each campaign's open rate, adjusted for its users' propensity to open.

    The rate of a user-campaign pair is modelled as mean + user effect + campaign effect, fitted by
    least squares with a ridge ``penalty``. Given the campaign effects, the user effects have a
    closed form. Substituting it leaves a fixed-point equation over campaigns only, which
    ``propagate_scores`` solves.
    """
    rate, users = F.col("rate"), F.col("users")

    def build_rate_baskets(inboxes: Inboxes) -> DataFrame:
        pair_rates = (
            inboxes.unique_events(DELIVERED, OPENED)
            .groupBy(*USER_CAMPAIGN_KEY)
            .agg(*action_counts())
            .where(F.col("delivered") > 0)
            .withColumn(
                "rate", F.least(F.col("opened") / F.col("delivered"), F.lit(1.0))
            )
        )
        rates = F.collect_list(F.struct("campaign", rate)).alias("rates")
        return build_baskets(pair_rates, rates, F.avg(rate).alias("user_rate"))

    baskets = materialize(per_user(events, build_rate_baskets), "open-rates")
    pair_rates = baskets.select("campaigns", "user_rate", F.inline("rates"))
    global_mean = pair_rates.agg(F.avg(rate)).first()[0] or 0.0
    shrinkage = 1 / (F.size("campaigns") + penalty)
    user_effect = (F.col("user_rate") - global_mean) * F.size("campaigns") * shrinkage
    raw_rates = pair_rates.groupBy("campaign").agg(
        F.count("*").alias("users"),
        F.avg(rate).alias("raw_rate"),
        F.sum(rate - global_mean - user_effect).alias("unexplained"),
    )
    gain = 1 / (users + penalty)
    terms = {"value": F.lit(0.0), "base": F.col("unexplained") * gain, "gain": gain}
    campaign_effects = propagate_scores(
        baskets,
        shrinkage,
        raw_rates.withColumns(terms),
        MAX_EFFECT_ITERATIONS,
        EFFECT_TOLERANCE,
    )
    return raw_rates.join(campaign_effects, "campaign").select(
        "campaign",
        users,
        "raw_rate",
        (F.col("value") + global_mean).alias("adjusted_rate"),
    )


def lookalike_scores(
    events: DataFrame, target: str | None = None, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score users who did not open ``target`` by their similarity to those who did.

    The score is personalised PageRank on the user-campaign graph of opens, restarting at the
    target's openers, after ``steps`` iterations. The default target is the campaign with the most
    openers.
    """
    baskets = materialize(build_baskets(opener_edges(events)), "opener-baskets")
    edges = baskets.withColumn("campaign", F.explode("campaigns"))
    if target is None:
        top_row = (
            edges.groupBy("campaign")
            .count()
            .orderBy(F.desc("count"), "campaign")
            .first()
        )
        target = top_row["campaign"] if top_row else ""
    is_seed = F.array_contains("campaigns", target)
    edge_weight = 1 / F.size("campaigns")
    # A campaign's value is its contribution to the score of each of its users.
    seed_contribution = F.avg(F.when(is_seed, edge_weight).otherwise(0.0))
    terms = edges.groupBy("campaign").agg(
        seed_contribution.alias("value"),
        ((1 - damping) * seed_contribution).alias("base"),
        (damping / F.count("*")).alias("gain"),
    )
    return (
        edges.where(~is_seed)
        .join(propagate_scores(baskets, edge_weight, terms, steps - 1), "campaign")
        .groupBy("userId")
        .agg(F.count("*").alias("campaigns"), (damping * F.sum("value")).alias("score"))
    )


def maximize_reach(events: DataFrame, max_campaigns: int = 10) -> DataFrame:
    """Select campaigns by greedy maximum coverage, adding the most new openers each time.

    Users with the same set of campaigns are pre-aggregated. Each iteration is then a single scan
    of these groups, which shuffles one row per campaign and collects only the top one.
    """
    spark = events.sparkSession
    baskets = build_baskets(opener_edges(events))
    plan, covered = [], 0
    with temporary_folder(spark, "reach-plan") as temp_dir:
        uncovered_groups = save(
            baskets.groupBy(F.sort_array("campaigns").alias("campaigns")).count(),
            temp_dir / "groups",
        )
        total_openers = uncovered_groups.agg(F.sum("count")).first()[0] or 0
        while len(plan) < max_campaigns and covered < total_openers:
            campaign, new_users = (
                uncovered_groups.select(
                    F.explode("campaigns").alias("campaign"), "count"
                )
                .groupBy("campaign")
                .agg(F.sum("count").alias("gained"))
                .orderBy(F.desc("gained"), "campaign")
                .first()
            )
            covered += new_users
            plan.append(
                (len(plan) + 1, campaign, new_users, covered, covered / total_openers)
            )
            uncovered_groups = uncovered_groups.where(
                ~F.array_contains("campaigns", campaign)
            )
    return spark.createDataFrame(plan, REACH_PLAN_SCHEMA)
