"""Model training runs. Each writes ``model``, ``scores`` and ``quality`` to a new output folder."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from postsieve.models import bounce_type, permanent_risk
from postsieve.scratch import write_table


class TrainingRun(NamedTuple):
    model_path: str
    scores: DataFrame
    quality: DataFrame


def train_type_classifier(
    recipients: DataFrame, cutoff: datetime, output: str
) -> TrainingRun:
    """Train on labeled bounces before the cutoff, classify the rest, and measure accuracy on the held-out set."""
    training, held_out = bounce_type.split_training_data(recipients, cutoff)
    model = bounce_type.train(training)
    model.save(f"{output}/model")
    predictions = bounce_type.classify(model, held_out)
    scores = write_table(
        predictions.selectExpr(
            "id AS recipient_id", "known_type", "p_permanent", "predicted_type"
        ),
        f"{output}/scores",
    )
    return TrainingRun(
        f"{output}/model",
        scores,
        write_table(bounce_type.accuracy(scores), f"{output}/quality"),
    )


def train_risk_model(
    recipients: DataFrame, cutoff: datetime, output: str
) -> TrainingRun:
    """Train and score on the bounces before the cutoff, and evaluate the scores against the outcomes after it."""
    model = permanent_risk.train(recipients, cutoff)
    model.save(f"{output}/model")
    scores = write_table(
        permanent_risk.score(model, recipients, cutoff), f"{output}/scores"
    )
    return TrainingRun(
        f"{output}/model",
        scores,
        write_table(permanent_risk.quality(scores), f"{output}/quality"),
    )
