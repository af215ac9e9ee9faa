"""Queries for per-address triage recommendations and the reports built from them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import triage
from postsieve.plans import reports
from postsieve.queries.dataset import RUN_TIME, Dataset
from postsieve.sources.tables import SEND_LIST


def recipient_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored recipient with its event details and the timestamp used to order bounces."""
    leading_columns = "recipient_id, event_id, email_address, seen_at"
    return reports.load_facts(Dataset(spark, data_dir).store).selectExpr(
        *leading_columns.split(", "), f"* EXCEPT ({leading_columns})"
    )


def address_triage(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Return the recommendation (remove, watch or ignore) and its reason for each bounced address."""
    return reports.load_triage(Dataset(spark, data_dir).store, bucket, limit)


def triage_bucket_rows(
    spark: SparkSession,
    data_dir: str,
    buckets: Sequence[str] = (" Remove_Now ", "WATCH", "ignore"),
) -> DataFrame:
    """Return the addresses matching each bucket filter. Bucket names are normalized before matching."""
    return triage.explode_bucket_filters(
        address_triage(spark, data_dir), buckets
    ).selectExpr(
        "bucket_filter",
        "email_address",
        "last_seen",
        "permanent_count",
        "transient_count",
        "decision_bucket",
    )


def triage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses by recommendation, overall and for each bucket filter."""
    return triage.triage_summary(
        address_triage(spark, data_dir), [None, *triage.BUCKETS]
    )


def triage_sections(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = "remove-now",
    limit: int = 50,
) -> DataFrame:
    """Return the most recently bounced addresses in each report section of the given bucket."""
    section_rows = triage.triage_sections(
        address_triage(spark, data_dir), limit, bucket
    )
    return section_rows.selectExpr("section_key", "position", *triage.TRIAGE_COLUMNS)


def transient_review(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Return the addresses with Transient bounces, most frequent first."""
    return triage.transient_review(
        reports.load_facts(Dataset(spark, data_dir).store), limit
    )


def triage_report_csv(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Export the triage report as CSV, ordered by section, and read it back."""
    data = Dataset(spark, data_dir)
    return reports.export_flat_triage(
        data.store, data.output("triage-csv"), bucket, limit
    )


def triage_report_json(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = None,
    limit: int = 50,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Export the nested report as one JSON document, and return it flattened. An empty section has position 0."""
    data = Dataset(spark, data_dir)
    document = reports.export_triage_report(
        data.store, data.output("triage-json"), bucket, limit, now
    )
    entries = document.selectExpr("*", "inline(sections)").selectExpr(
        "*", "posexplode_outer(rows) AS (place, row)"
    )
    return entries.selectExpr(
        "key AS section_key",
        "coalesce(place + 1, 0) AS position",
        *(
            f"row.{column}"
            for column in (
                "email_address",
                "last_seen",
                "total_count",
                "decision_reason",
            )
        ),
        "summary.total_addresses",
        *(
            f"summary.`{name}` AS {column}"
            for name, column in triage.BUCKET_COLUMNS.items()
        ),
        "last_scan.label AS last_scan_label",
        "last_scan.last_uid AS last_scan_uid",
    )


def triage_report_full(
    spark: SparkSession,
    data_dir: str,
    bucket: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Export the report with no row limit, and return it flattened. An empty section has position 0."""
    data = Dataset(spark, data_dir)
    header, rows = reports.export_full_report(
        data.store, data.output("triage-full"), bucket, now
    )
    sections = header.selectExpr(
        "explode(sections.key) AS section_key",
        "summary.total_addresses",
        *(
            f"summary.`{name}` AS {column}"
            for name, column in triage.BUCKET_COLUMNS.items()
        ),
        "last_scan.label AS last_scan_label",
        "last_scan.last_uid AS last_scan_uid",
        "last_scan.updated_at AS last_scan_at",
        "generated_at",
    )
    empty_sections = sections.join(
        rows.select("section_key").distinct(), "section_key", "left_anti"
    )
    section_rows = rows.unionByName(
        empty_sections.selectExpr("section_key", "0L AS position"),
        allowMissingColumns=True,
    )
    return section_rows.join(sections.hint("broadcast"), "section_key")


def suppression_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each bounced address with its bounce count and latest bounce as CSV and JSON, and read back the JSON."""
    data = Dataset(spark, data_dir)
    outputs = {
        file_format: data.output(f"suppressions-{file_format}")
        for file_format in ("csv", "json")
    }
    return reports.export_many(reports.load_suppression_rows(data.store), outputs)[
        "json"
    ]


def send_list_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the send lists into sendable and excluded addresses, and return the verdict for each address."""
    data = Dataset(spark, data_dir)
    return reports.scrub_send_lists(
        data.store, data.read(SEND_LIST), data.output("send-lists")
    )


def complaint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the recipients who filed spam complaints, with the send lists that still include them."""
    data = Dataset(spark, data_dir)
    feed_inputs = data.mail(), data.requests(), data.trust()
    return reports.export_complaints(
        data.store, *feed_inputs, data.read(SEND_LIST), data.output("complaints")
    )
