"""Engagement report analysis: rank uncertainty and decomposition of changes in mean completion.

The inputs are *completions*, as returned by ``completion.with_completion``. Users whose campaign
had no steps are excluded, as they are from the report's averages.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dripmeter.operators.completion import RANKING_DECIMALS

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96
# Number of pseudo-observations that shrink a campaign's variance towards the pooled variance.
PRIOR_USERS = 2


def compute_rank_intervals(completions: DataFrame) -> DataFrame:
    """Return each report row with its ``rank``, confidence interval and range of plausible ranks.

    A campaign with a small sample can rank first by chance. Its ``best_place`` is behind all rows
    whose interval is entirely above its own, and its ``worst_place`` is ahead of all those entirely
    below. As in the report, ties share a dense rank and null means sort last.
    """
    users = F.col("users")
    mean = F.col("mean_completion")
    sum_squares = F.col("squares")
    campaign_stats = completions.groupBy("campaign_id", "campaign_name").agg(
        F.count("percent_completion").alias("users"),
        F.round(F.avg("percent_completion"), RANKING_DECIMALS).alias("mean_completion"),
        (F.var_pop("percent_completion") * F.count("percent_completion")).alias(
            "squares"
        ),
    )
    global_window = Window.partitionBy()
    degrees_of_freedom = F.sum(F.greatest(users - 1, F.lit(0))).over(global_window)
    pooled_variance = F.zeroifnull(
        F.try_divide(F.sum(sum_squares).over(global_window), degrees_of_freedom)
    )
    variance = (sum_squares + PRIOR_USERS * pooled_variance) / (users - 1 + PRIOR_USERS)
    margin = CONFIDENCE_Z_SCORE * F.sqrt(F.try_divide(variance, users))
    intervals = campaign_stats.withColumns(
        {
            "low": mean - F.least(margin, mean),
            "high": mean + margin,
            "rank": F.dense_rank().over(Window.orderBy(mean.desc_nulls_last())),
        }
    ).drop("squares")

    # Sweep the interval endpoints in descending order to avoid a pairwise comparison. Among tied
    # rows, only the highest lower bound and the highest upper bound are counted.
    is_low = F.col("is_low")
    endpoint_desc = F.when(is_low, F.col("low")).otherwise(F.col("high")).desc()
    sweep_window = Window.orderBy(endpoint_desc, is_low)
    is_first_in_rank = F.col("in_rank") == 1
    rank_bounds = {
        "best_place": F.when(
            ~is_low, 1 + F.count_if(is_first_in_rank & is_low).over(sweep_window)
        ),
        "worst_place": F.when(
            is_low, F.count_if(is_first_in_rank & ~is_low).over(sweep_window)
        ),
    }
    return (
        intervals.withColumn("is_low", F.explode(F.lit([False, True])))
        .withColumn(
            "in_rank",
            F.row_number().over(
                Window.partitionBy("rank", is_low).orderBy(endpoint_desc)
            ),
        )
        .withColumns(rank_bounds)
        .groupBy(*intervals.columns)
        .agg(*[F.max(name).cast("int").alias(name) for name in rank_bounds])
    )


def decompose_completion_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Decompose the change in each campaign's mean completion into four additive components.

    The components are new users, lost users and, for retained users, additional opens and changes
    in step count. Only campaigns with users in both inputs are returned.
    """
    join_keys = ["userId", "campaign_id"]
    measures = F.struct("open_count", "number_of_steps", "percent_completion")
    joined = (
        _drop_null_completions(before)
        .select(*join_keys, measures.alias("old"))
        .join(
            _drop_null_completions(after).select(*join_keys, measures.alias("new")),
            join_keys,
            "full",
        )
    )
    old = F.col("old.percent_completion")
    new = F.col("new.percent_completion")
    old_with_new_steps = F.col("old.open_count") / F.col("new.number_of_steps")

    def sum_deviations_from_old_mean(completion: Column) -> Column:
        return F.sum(completion) - F.count(completion) * F.avg(old)

    components = {
        "from_new_users": sum_deviations_from_old_mean(F.when(old.isNull(), new)),
        "from_lost_users": -sum_deviations_from_old_mean(F.when(new.isNull(), old)),
        "from_opens": F.sum(new - old_with_new_steps),
        "from_steps": F.sum(old_with_new_steps - old),
    }
    return (
        joined.groupBy("campaign_id")
        .agg(
            F.count(old).alias("users_before"),
            F.count(new).alias("users"),
            F.avg(old).alias("mean_before"),
            F.avg(new).alias("mean_completion"),
            *[total.alias(name) for name, total in components.items()],
        )
        .where((F.col("users_before") > 0) & (F.col("users") > 0))
        .withColumns({name: F.zeroifnull(name) / F.col("users") for name in components})
    )


def _drop_null_completions(completions: DataFrame) -> DataFrame:
    return completions.where(F.col("percent_completion").isNotNull())
