"""Tests for clustering diagnostics by failure cause. The diagnostic messages here are synthetic."""

from collections import Counter

import pytest

from postsieve.functions.diagnostics import extract_diagnostic_keywords
from postsieve.operators.failure_causes import diagnostic_clusters
from postsieve.queries import insights
from postsieve.sources.tables import RECIPIENTS
from tests.support.builders import Bounces, at

DIAGNOSTIC_MESSAGES = {
    ("Transient", "MailboxFull", "4.2.2"): [
        "the mailbox is full",
        "buzón lleno",
        "Postfach voll",
    ],
    ("Permanent", "General", "5.1.1"): [
        "no such mailbox",
        "宛先不明",
        "destinataire inconnu",
    ],
    ("Transient", "General", "4.4.1"): ["no answer", "tiempo agotado"],
    ("Transient", "General", "4.4.7"): ["gave up"],
}


@pytest.fixture(scope="module")
def by_wording(spark, tmp_path_factory):
    bounces = Bounces()
    for (bounce_type, subtype, status), wordings in DIAGNOSTIC_MESSAGES.items():
        for i, wording in enumerate(wordings * 5):
            bounces.add(
                "a@x.test",
                bounce_type,
                subtype=subtype,
                diagnostic=f"smtp; {status} <u{i}@x.test> {wording}.",
            )
    bounces.add("a@x.test", "Permanent", subtype="NoEmail", diagnostic="Postfach voll")
    bounces.add(
        "a@x.test",
        None,
        at(days=30),
        subtype=None,
        diagnostic="The mailbox is full" + ", via mx1" * 500,
    )
    bounces.add(
        "a@x.test",
        None,
        at(days=30),
        subtype="SolarStorm",
        diagnostic="the sky is falling",
    )
    for subtype in ("MailboxFull", "NoEmail", "ContentRejected") * 2:
        bounces.add("a@x.test", subtype=subtype, diagnostic="refused")
    for diagnostic_without_keywords in (None, "", "550"):
        bounces.add("a@x.test", diagnostic=diagnostic_without_keywords, status="x")
    rows = insights.diagnostic_clusters(
        spark, bounces.write(tmp_path_factory.mktemp("wordings"))
    ).collect()
    return {row.wording: row for row in rows}


def test_clusters_diagnostics_by_cause_across_languages(by_wording):
    causes = [
        {by_wording[wording.lower()].cause for wording in wordings}
        for wordings in DIAGNOSTIC_MESSAGES.values()
    ]
    assert causes[:3] == [
        {"mailbox full"},
        {"lasting address problem"},
        {"temporary network problem"},
    ]
    assert causes[3] == {"temporary expiry in the queue"}
    assert by_wording["postfach voll"].agreement == 5 / 6
    assert (
        by_wording["no answer"].cause_wordings,
        by_wording["no answer"].cause_bounces,
    ) == (2, 10)


def test_rare_variant_inherits_canonical_cause_and_is_not_flagged_new(by_wording):
    variant = by_wording["the mailbox is full via"]
    assert (variant.cause, variant.variant_of) == (
        "mailbox full",
        "the mailbox is full",
    )
    assert {row.wording: row.cause for row in by_wording.values() if row.is_new} == {
        "the sky is falling": "solarstorm"
    }


def test_variant_matches_canonical_wording_when_shared_keywords_occur_in_more_frequent_wordings(
    spark, tmp_path
):
    bounces = Bounces()
    for wording in ["quota exceeded"] * 5 + [
        "quota server is down today",
        "hop count exceeded on relay",
    ] * 6:
        bounces.add(
            "a@x.test",
            subtype="MailboxFull" if wording == "quota exceeded" else "General",
            diagnostic=wording,
        )
    bounces.add(
        "a@x.test",
        None,
        at(days=30),
        subtype=None,
        diagnostic="disk quota exceeded again",
    )
    rows = (
        insights.diagnostic_clusters(spark, bounces.write(tmp_path))
        .where("bounces = 1")
        .collect()
    )
    assert [(row.variant_of, row.cause, row.is_new) for row in rows] == [
        ("quota exceeded", "mailbox full", False)
    ]


def test_ambiguous_and_empty_wordings_are_unspecific(by_wording):
    assert {
        wording for wording, row in by_wording.items() if row.cause == "unspecific"
    } == {"refused", ""}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_clusters_predict_bounce_class_on_holdout_set(spark, data_root, scale):
    diagnostics_df = RECIPIENTS.load(spark, str(data_root / scale)).where(
        "diagnostic_code != ''"
    )
    train_df = diagnostics_df.where("hash(event_id) < 0")
    holdout_df = diagnostics_df.where("hash(event_id) >= 0")
    clusters = diagnostic_clusters(train_df)
    assert sum(row.bounces for row in clusters.collect()) == train_df.count()

    predictions = holdout_df.withColumn(
        "wording", extract_diagnostic_keywords("diagnostic_code")
    ).join(clusters, "wording")
    majority_counts = Counter()
    for cause, _, _, bounces in (
        predictions.groupBy("cause", "bounce_type", "bounce_subtype").count().collect()
    ):
        majority_counts[cause] = max(majority_counts[cause], bounces)
    assert majority_counts.total() / holdout_df.count() >= 0.8


def test_empty_input_returns_no_clusters(spark, empty_dir):
    assert insights.diagnostic_clusters(spark, empty_dir).isEmpty()
