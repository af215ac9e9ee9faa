"""Shared post-processing for fitted Spark ML models."""

from pyspark.ml import Model
from pyspark.sql import SparkSession

from postsieve.scratch import new_path, scratch_scope


def strip_training_summary[Fitted: Model](spark: SparkSession, model: Fitted) -> Fitted:
    """Save and reload the model to drop its training summary.

    The summary references the SparkSession and is serialized with the model for every task. In Spark 4.1, a session
    is no longer serializable once ``DataFrame.observe`` has been used in it, as happens during ingestion.
    """
    with scratch_scope(spark):
        model.save(path := new_path(spark, "model"))
        return type(model).load(path)
