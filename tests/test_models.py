"""Tests for model quality on holdout data, absence of data leakage, and handling of insufficient training data."""

from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql.functions import col

from postsieve.functions.times import instant
from postsieve.models import bounce_type, permanent_risk
from postsieve.plans import training
from postsieve.queries import insights
from postsieve.queries.dataset import MODEL_CUTOFF
from postsieve.scratch import materialize_observed
from postsieve.sources.tables import RECIPIENTS
from tests.support.builders import Bounces, at
from tests.support.compare import assert_same_rows, run_sql

CUTOFF_SQL = f"TIMESTAMPTZ '{MODEL_CUTOFF}'"


@pytest.fixture(scope="module", autouse=True)
def session_that_has_observed_a_frame(spark):
    """Observe a DataFrame, as ingestion does. Such a session must not be serialized to tasks along with a model."""
    materialize_observed(spark.range(1), "count(*) AS rows")


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


def area_under_roc(rows, score_col):
    negatives = sorted(row[score_col] for row in rows if not row.went_permanent)
    ranks = (
        bisect_left(negatives, row[score_col]) + bisect_right(negatives, row[score_col])
        for row in rows
        if row.went_permanent
    )
    return fmean(ranks) / 2 / len(negatives)


def test_type_classifier_on_holdout_set(spark, folder, tmp_path):
    recipients_df = RECIPIENTS.load(spark, folder)
    run = training.train_type_classifier(recipients_df, MODEL_CUTOFF, str(tmp_path))
    holdout_sql = f"""
        SELECT id AS recipient_id,
               nullif(regexp_extract(lower(bounce_type), '^(permanent|transient)$'), '') AS known_type
        FROM bounce_recipients WHERE diagnostic_code <> '' AND (known_type IS NULL OR created_at >= {CUTOFF_SQL})"""
    assert_same_rows(
        run.scores.select("recipient_id", "known_type"), run_sql(holdout_sql, folder)
    )

    accuracy = fmean(
        row.known_type == row.predicted_type
        for row in run.scores.collect()
        if row.known_type
    )
    assert accuracy >= 0.88 and run.quality.first().accuracy == pytest.approx(accuracy)

    diagnostics_df = recipients_df.selectExpr(
        "id AS recipient_id", "diagnostic_code"
    ).join(run.scores, "recipient_id", "left_semi")
    rescored_df = bounce_type.classify(
        PipelineModel.load(run.model_path), diagnostics_df
    )
    assert_same_rows(rescored_df.drop("diagnostic_code"), run.scores.drop("known_type"))


@pytest.mark.parametrize(
    ("only_type", "chance"), [("Permanent", 1.0), ("Transient", 0.0), (None, 0.0)]
)
def test_classifier_handles_fewer_than_two_training_classes(
    spark, tmp_path, only_type, chance
):
    bounces = (
        Bounces()
        .add("a@x.test", only_type, diagnostic="550 no")
        .add("b@x.test", None, diagnostic=" ")
    )
    bounces.add("c@x.test", "Permanent", MODEL_CUTOFF, diagnostic="550 no").add(
        "d@x.test", None, diagnostic=""
    )
    rows = insights.bounce_type_classifier(spark, bounces.write(tmp_path)).collect()
    holdout_ids = [2, 3] if only_type else [1, 2, 3]
    assert {row.recipient_id: row.p_permanent for row in rows} == dict.fromkeys(
        holdout_ids, chance
    )


def test_risk_model_beats_transient_count_baseline_without_leakage(
    spark, folder, tmp_path
):
    recipients_df = RECIPIENTS.load(spark, folder)
    run = training.train_risk_model(recipients_df, MODEL_CUTOFF, str(tmp_path))
    cohort_sql = f"""
        SELECT lower(email_address) AS email_address,
               count(*) FILTER (lower(bounce_type) = 'transient' AND created_at < {CUTOFF_SQL}) AS transient_count,
               count(*) FILTER (lower(bounce_type) = 'permanent') > 0 AS went_permanent
        FROM bounce_recipients WHERE created_at < {CUTOFF_SQL} + INTERVAL 720 HOURS GROUP BY 1
        HAVING transient_count > 0
           AND count(*) FILTER (lower(bounce_type) = 'permanent' AND created_at < {CUTOFF_SQL}) = 0"""
    assert_same_rows(run.scores.drop("risk"), run_sql(cohort_sql, folder))

    rows = run.scores.collect()
    auc_by_score = {
        score_col: area_under_roc(rows, score_col)
        for score_col in ("risk", "transient_count")
    }
    assert auc_by_score["risk"] >= max(0.75, auc_by_score["transient_count"] + 0.05)
    assert dict(run.quality.collect()) == pytest.approx(auc_by_score, abs=0.001)

    history_df = recipients_df.where(col("created_at") < instant(MODEL_CUTOFF))
    for model in (
        permanent_risk.train(history_df, MODEL_CUTOFF),
        LogisticRegressionModel.load(run.model_path),
    ):
        risks = dict(
            permanent_risk.score(model, history_df, MODEL_CUTOFF)
            .select("email_address", "risk")
            .collect()
        )
        assert risks == pytest.approx(
            {row.email_address: row.risk for row in rows}, abs=1e-9
        )


def test_risk_model_handles_missing_history(spark, tmp_path, empty_dir):
    bounces = Bounces().add(
        ["soon@x.test", "late@x.test"], stored=at(days=30), subtype=None
    )
    bounces.add("SOON@x.test", "Permanent", MODEL_CUTOFF).add(
        "late@x.test", "Permanent", at(days=61)
    )
    rows = insights.permanent_bounce_risk(spark, bounces.write(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [
        ("late@x.test", 1, 0.0, False),
        ("soon@x.test", 1, 0.0, True),
    ]
    assert insights.permanent_bounce_risk(spark, empty_dir).isEmpty()
