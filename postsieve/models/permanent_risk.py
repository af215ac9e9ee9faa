"""Predict whether an address with only Transient bounces will soon bounce permanently. Refines the three-bounce rule."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    log1p,
    when,
)

from postsieve.functions.bounce_types import is_permanent, is_transient
from postsieve.functions.times import DAY_US, instant, micros_between
from postsieve.models.fitted import strip_training_summary
from postsieve.operators.facts import normalize_addresses
from postsieve.scratch import checkpoint

HORIZON_DAYS = 30
HALF_LIFE_DAYS = 14

# Training snapshots are taken this many days before the cutoff and labelled with outcomes observed by the cutoff.
LOOK_BACK_DAYS = (30, 45, 60)


def build_address_features(
    recipients: DataFrame, *snapshot_times: datetime
) -> DataFrame:
    """Return one row per snapshot time and address with a prior Transient bounce and no prior Permanent bounce.

    ``signals`` holds the features of the bounces before the snapshot: frequency, recency, and the extent to which a
    full mailbox was the cause. The ``went_permanent`` label is true if a Permanent bounce followed within the horizon.
    """
    age = col("age_days")
    is_prior = age > 0
    weight = when(age > 0, F.pow(0.5, age / HALF_LIFE_DAYS)).otherwise(0)
    mailbox_full = expr(
        "int(lower(bounce_subtype) <=> 'mailboxfull' OR substr(status, 2) <=> '.2.2')"
    )
    features = [
        log1p(count_if(is_prior & is_transient())),
        F.max(weight),
        log1p(F.sum(weight)),
        avg(when(is_prior, mailbox_full)),
        F.max(weight * mailbox_full),
    ]
    return (
        normalize_addresses(recipients)
        .withColumn("moment", explode(array(*map(instant, snapshot_times))))
        .withColumn("age_days", micros_between("created_at", "moment") / DAY_US)
        .where(is_prior | (is_permanent() & (age > -HORIZON_DAYS)))
        .groupBy("moment", "email_address")
        .agg(
            count_if(is_transient()).alias("transient_count"),
            count_if(is_prior & is_permanent()).alias("permanent_count"),
            array(*features).alias("signals"),
            bool_or(~is_prior).alias("went_permanent"),
        )
        .where("transient_count > 0 AND permanent_count = 0")
    )


def train(recipients: DataFrame, cutoff: datetime) -> LogisticRegressionModel:
    """Fit a logistic regression on rows stored before the cutoff. With no training examples, every risk is 0."""
    history = recipients.where(col("created_at") < instant(cutoff))
    snapshots = build_address_features(
        history, *(cutoff - timedelta(days=days) for days in LOOK_BACK_DAYS)
    )
    examples = checkpoint(
        snapshots.selectExpr("signals", "double(went_permanent) AS label")
    )
    if examples.isEmpty():
        examples = recipients.sparkSession.sql(
            "SELECT array(0d, 0d, 0d, 0d, 0d) AS signals, 0d AS label"
        )
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=20, tol=1e-4
    )
    return strip_training_summary(
        recipients.sparkSession,
        estimator.fit(examples.withColumn("features", _feature_vector())),
    )


def score(
    model: LogisticRegressionModel, recipients: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the ``risk`` of each address as of the cutoff. Later rows affect only ``went_permanent``."""
    scored = model.transform(
        build_address_features(recipients, cutoff).withColumn(
            "features", _feature_vector()
        )
    )
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return scored.select("email_address", "transient_count", risk, "went_permanent")


def quality(scored: DataFrame) -> DataFrame:
    """Compute the ROC AUC of ``risk`` and of ``transient_count``. The AUC is null unless both classes are present.

    Risks are rounded to four decimals, so the window runs over a histogram of bounded size, not over addresses.
    """
    predictors = "stack(2, 'risk', round(risk, 4), 'transient_count', double(transient_count)) AS (predictor, score)"
    histogram = (
        scored.selectExpr(predictors, "went_permanent")
        .groupBy("predictor", "score")
        .agg(
            expr("double(count_if(went_permanent)) AS hits"),
            expr("double(count_if(NOT went_permanent)) AS misses"),
        )
    )
    cumulative_window = Window.partitionBy("predictor").orderBy("score")
    return (
        histogram.withColumn(
            "misses_below", F.sum("misses").over(cumulative_window) - col("misses") / 2
        )
        .groupBy("predictor")
        .agg(
            expr(
                "try_divide(sum(hits * misses_below), sum(hits) * sum(misses)) AS area_under_roc"
            )
        )
    )


def _feature_vector() -> Column:
    return array_to_vector(col("signals"))
