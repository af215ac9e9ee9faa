"""Classify bounces of undetermined type as Permanent or Transient, using only the diagnostic text."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_union, col, count, expr, split

from postsieve.functions.diagnostics import normalize_diagnostic, extract_status_codes
from postsieve.functions.times import instant
from postsieve.models.fitted import strip_training_summary
from postsieve.scratch import checkpoint

NUM_HASH_FEATURES = 2**15


def split_training_data(
    recipients: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows with a diagnostic into training rows (stored before ``cutoff`` with a ``known_type``) and the rest."""
    known_type = expr(
        "IF(lower(bounce_type) IN ('permanent', 'transient'), lower(bounce_type), NULL)"
    )
    with_diagnostic = recipients.where("diagnostic_code != ''").withColumn(
        "known_type", known_type
    )
    is_training = col("known_type").isNotNull() & (col("created_at") < instant(cutoff))
    return with_diagnostic.where(is_training), with_diagnostic.where(~is_training)


def train(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression on words and status codes.

    Diagnostics are highly repetitive, so duplicates are aggregated into a much smaller weighted training set. If only
    one class is present, the model always predicts it. With no training data, it predicts Transient.
    """
    label = expr("double(known_type = 'permanent') AS label")
    examples = checkpoint(
        training.groupBy(_words().alias("words"), label).agg(count("*").alias("weight"))
    )
    if examples.isEmpty():
        examples = training.sparkSession.sql(
            "SELECT array('') AS words, 0d AS label, 1 AS weight"
        )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            family="binomial", weightCol="weight", regParam=0.01, maxIter=20, tol=1e-4
        ),
    ]
    return strip_training_summary(
        training.sparkSession, Pipeline(stages=stages).fit(examples)
    )


def classify(model: PipelineModel, bounces: DataFrame) -> DataFrame:
    """Add ``p_permanent`` and ``predicted_type`` to rows with a ``diagnostic_code``."""
    scored = model.transform(bounces.withColumn("words", _words()))
    p_permanent = vector_to_array(col("probability"))[1].alias("p_permanent")
    return scored.select(*bounces.columns, p_permanent).withColumn(
        "predicted_type", expr("IF(p_permanent >= 0.5, 'permanent', 'transient')")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled row count, the model's accuracy and an always-Transient baseline accuracy."""
    return predictions.where("known_type IS NOT NULL").selectExpr(
        "count(*) AS rows",
        "avg(int(predicted_type = known_type)) AS accuracy",
        "avg(int(known_type = 'transient')) AS baseline_accuracy",
    )


def _words() -> Column:
    return array_union(
        split(normalize_diagnostic("diagnostic_code"), " "),
        extract_status_codes("diagnostic_code"),
    )
