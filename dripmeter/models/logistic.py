"""Logistic regression that takes feature expressions and returns a scoring expression."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dripmeter.functions.times import DAY

RIDGE_PENALTY = 1e-3
LOSS_TOLERANCE = 1e-4
MAX_ITERATIONS = 50


def fit_logistic_regression(
    examples: DataFrame, features: list[Column], label: str
) -> Column:
    """Fit a model and return the probability of ``label`` as an expression over ``features``.

    Scoring with an expression stays within whole-stage codegen. If the examples do not contain
    both classes, no model is fitted and the smoothed positive rate is returned.
    """
    features = [feature.cast("double") for feature in features]
    vector = array_to_vector(F.array(*features))
    training = examples.select(
        vector.alias("features"), F.col(label).cast("double").alias("label")
    )
    num_positives, num_rows = examples.agg(F.count_if(label), F.count("*")).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    estimator = LogisticRegression(
        regParam=RIDGE_PENALTY, tol=LOSS_TOLERANCE, maxIter=MAX_ITERATIONS
    )
    model = estimator.fit(training)
    terms = zip(features, model.coefficients.toArray().tolist())
    log_odds = sum(
        (feature * weight for feature, weight in terms), F.lit(model.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def smoothed_log_odds(successes: Column, trials: Column) -> Column:
    """Return the log-odds of success with Laplace smoothing, or 0 if there are no trials."""
    return F.log1p(successes) - F.log1p(F.greatest(trials - successes, F.lit(0)))


def cyclical_time_features(epoch_seconds: Column) -> list[Column]:
    """Encode the time of day as sine and cosine, so the features are continuous at midnight."""
    angle = F.pmod(epoch_seconds, F.lit(DAY)) * (math.tau / DAY)
    return [F.sin(angle), F.cos(angle)]
