"""Bounce analytics by domain, time and cause, and bounce risk prediction."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import domains, failure_causes, sketches, timelines, volume
from postsieve.plans import training
from postsieve.plans.reports import load_triage
from postsieve.queries.dataset import MODEL_CUTOFF, Dataset
from postsieve.scratch import write_table
from postsieve.sources.tables import EVENTS, LEDGER, RECIPIENTS


def domain_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate triage and suppression metrics by recipient domain."""
    data = Dataset(spark, data_dir)
    return domains.domain_scorecard(load_triage(data.store), data.read(LEDGER))


def domain_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each domain's daily bounce count, which suggest an outage rather than invalid addresses."""
    return domains.domain_spikes(Dataset(spark, data_dir).read(RECIPIENTS))


def domain_typos(spark: SparkSession, data_dir: str, ratio: float = 20) -> DataFrame:
    """Find likely misspelled recipient domains and suggest a correction for each."""
    return domains.domain_typos(Dataset(spark, data_dir).read(RECIPIENTS), ratio)


def mail_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recipient domains that share receiving servers and are therefore affected by the same block or outage."""
    data = Dataset(spark, data_dir)
    return domains.mail_host_groups(data.read(RECIPIENTS), data.read(EVENTS))


def bounce_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bounces, events and addresses by day, type and subtype, with subtotals up to the month level."""
    data = Dataset(spark, data_dir)
    return volume.bounce_volume_rollup(data.read(RECIPIENTS), data.read(EVENTS))


def diagnostic_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize server diagnostics into patterns and count the bounces for each."""
    return volume.diagnostic_patterns(Dataset(spark, data_dir).read(RECIPIENTS))


def triage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's triage section history as validity intervals."""
    return timelines.triage_history(Dataset(spark, data_dir).read(RECIPIENTS))


def bounce_episodes(
    spark: SparkSession, data_dir: str, gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Sessionize each address's bounces into episodes to distinguish isolated incidents from persistent failures."""
    return timelines.bounce_episodes(Dataset(spark, data_dir).read(RECIPIENTS), gap)


def bounces_after_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return suppressed addresses that still bounce because a sender continues to email them."""
    data = Dataset(spark, data_dir)
    return timelines.bounces_after_suppression(
        data.read(RECIPIENTS), data.read(EVENTS), data.read(LEDGER)
    )


def approx_distinct_addresses(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Write daily address sketches and use them to estimate daily and trailing-window distinct counts."""
    data = Dataset(spark, data_dir)
    daily_sketches = write_table(
        sketches.daily_address_sketches(data.read(RECIPIENTS)),
        data.output("daily-sketches"),
    )
    return sketches.trailing_addresses(daily_sketches, days)


def approx_heavy_bouncers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: addresses and domains that account for a large share of all bounces."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).read(RECIPIENTS), share)


def approx_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bounce ingestion latency by feed and label."""
    return sketches.report_lag(Dataset(spark, data_dir).read(EVENTS))


def bounce_type_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Train a bounce type classifier on diagnostics before the cutoff and score all other bounces with a diagnostic."""
    data = Dataset(spark, data_dir)
    return training.train_type_classifier(
        data.read(RECIPIENTS), cutoff, data.output("type-classifier")
    ).scores


def permanent_bounce_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = MODEL_CUTOFF
) -> DataFrame:
    """Predict the 30-day Permanent bounce risk for addresses with only Transient bounces before the cutoff."""
    data = Dataset(spark, data_dir)
    return training.train_risk_model(
        data.read(RECIPIENTS), cutoff, data.output("risk-model")
    ).scores


def diagnostic_clusters(
    spark: SparkSession, data_dir: str, new_within_days: int = 7
) -> DataFrame:
    """Cluster server diagnostics by failure cause across languages and flag the new ones."""
    return failure_causes.diagnostic_clusters(
        Dataset(spark, data_dir).read(RECIPIENTS), new_within_days
    )
