"""Reports and exports from a store. Every output goes to a new folder; none is overwritten."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    left,
    lit,
    regexp_extract,
    sha2,
    struct,
    when,
)

from postsieve.functions.text import null_to_empty
from postsieve.functions.times import instant, utc_now
from postsieve.operators import complaints, suppression, triage
from postsieve.operators.broadcasts import build_bloom_filter
from postsieve.operators.cursors import last_scan
from postsieve.operators.facts import (
    LATEST_DETAILS,
    most_recent_first,
    build_recipient_facts,
)
from postsieve.operators.frames import combine_single_rows
from postsieve.operators.ordering import check_limit, sort_and_limit, number_rows
from postsieve.operators.signatures import Trust
from postsieve.parallel import run_in_parallel
from postsieve.scratch import checkpoint, materialize, scratch_scope, write_table
from postsieve.sinks.csv_files import read_csv, write_csv
from postsieve.sinks.json_files import read_json, write_json
from postsieve.sources.store import Store
from postsieve.sources.tables import EVENTS, LEDGER, RECIPIENTS, SCAN_STATE

DEFAULT_SECTION_LIMIT = 50

# The columns of the flat report after ``section``, in their published order.
FLAT_REPORT_COLUMNS = [
    "decision_bucket",
    "decision_reason",
    "email_address",
    "total_count",
    "permanent_count",
    "transient_count",
    "last_seen",
    "bounce_type",
    "bounce_subtype",
    *LATEST_DETAILS,
]

FORMATS = {"csv": (write_csv, read_csv), "json": (write_json, read_json)}


class FullReport(NamedTuple):
    """A report of any size: a single ``head`` row of metadata and summary, and the address ``rows`` of all sections."""

    head: DataFrame
    rows: DataFrame


def load_facts(store: Store) -> DataFrame:
    return build_recipient_facts(store.read(RECIPIENTS), store.read(EVENTS))


def load_batch_facts(store: Store, recipients: DataFrame) -> DataFrame:
    """Return the facts for a materialized batch of recipient rows.

    For a small batch, unrelated events are scanned but filtered out before the shuffle.
    """
    return build_recipient_facts(
        recipients,
        build_bloom_filter(recipients.selectExpr("event_id AS id"), "id")(
            store.read(EVENTS)
        ),
    )


def load_triage(
    store: Store, bucket: str | None = None, limit: int | None = None
) -> DataFrame:
    """Return a store's triage rows, optionally filtered by bucket. A limit keeps the first rows in report order."""
    triage_df = triage.filter_by_bucket(
        triage.address_triage(load_facts(store)), bucket
    )
    return (
        triage_df
        if limit is None
        else sort_and_limit(triage_df, triage.report_order(), limit)
    )


def export(df: DataFrame, output: str, file_format: str) -> DataFrame:
    """Write a DataFrame as 'csv' or 'json' and return it as read back from the output."""
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}: choose {' or '.join(FORMATS)}"
        )
    write, read = FORMATS[file_format]
    write(df, output)
    return read(df.sparkSession, output, df.schema)


def export_many(df: DataFrame, outputs: dict[str, str]) -> dict[str, DataFrame]:
    """Run ``export`` for each format and output path, computing and sorting the rows only once."""
    checkpointed = checkpoint(df)
    written = run_in_parallel(
        df.sparkSession,
        lambda file_format: export(checkpointed, outputs[file_format], file_format),
        outputs,
    )
    return dict(zip(outputs, written))


def load_suppression_rows(store: Store) -> DataFrame:
    """Return every bounced address, suppressed or not, with its bounce count and latest bounce, most recent first."""
    return suppression.suppression_list(load_facts(store)).orderBy(*most_recent_first())


def export_suppressions(
    store: Store, output: str, file_format: str = "csv"
) -> DataFrame:
    return export(load_suppression_rows(store), output, file_format)


def export_flat_triage(
    store: Store,
    output: str,
    bucket: str | None = None,
    limit: int | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Export the triage report as one row per address, ordered by section. The limit applies to each section."""
    section_rows = triage.triage_sections(load_triage(store), limit, bucket).orderBy(
        *triage.report_order()
    )
    report = section_rows.select(
        triage.section_field("title").alias("section"), *FLAT_REPORT_COLUMNS
    )
    return export(report, output, file_format)


def triage_report(
    store: Store,
    bucket: str | None = None,
    limit: int | None = DEFAULT_SECTION_LIMIT,
    now: datetime | None = None,
) -> DataFrame:
    """Return the nested report as one row with the store path, generation time, last scan, summary and sections.

    The summary counts every address that passes the bucket filter; each section lists its ``limit`` most recent.
    The row must fit in one task, so use ``export_full_report`` for lists that may be very long.
    """
    check_limit(limit)
    addresses = materialize(load_triage(store, bucket))
    entries = _listed(addresses, bucket, limit).selectExpr(
        "section_key",
        f"struct(position, struct({', '.join(triage.TRIAGE_COLUMNS)}) AS row) AS entry",
    )
    rows_template = (
        "sort_array(collect_list(entry) FILTER (WHERE section_key = '{}')).row"
    )
    sections = (
        _section_heading(section).withField(
            "rows", expr(rows_template.format(section.key))
        )
        for section in triage.get_bucket_sections(bucket)
    )
    return _build_report_header(
        store, addresses, entries.agg(array(*sections).alias("sections")), bucket, now
    )


def export_triage_report(
    store: Store,
    output: str,
    bucket: str | None = None,
    limit: int | None = DEFAULT_SECTION_LIMIT,
    now: datetime | None = None,
) -> DataFrame:
    """Export ``triage_report`` as one JSON document. Without a limit, export the full report and return its header."""
    with scratch_scope(store.spark):
        if limit is None:
            return export_full_report(store, output, bucket, now).head
        return export(triage_report(store, bucket, limit, now), output, "json")


def export_full_report(
    store: Store, output: str, bucket: str | None = None, now: datetime | None = None
) -> FullReport:
    """Export every address as JSON Lines and return the report as read back from the output.

    ``<output>/rows`` holds the addresses in report order, each with its ``section_key`` and ``position``.
    ``<output>/head``, which is written last, holds the rest of the nested report.
    """
    with scratch_scope(store.spark):
        addresses = materialize(load_triage(store, bucket))
        ranked = _listed(addresses, bucket, None).orderBy(
            triage.section_field("rank"), "position"
        )
        rows = export(
            ranked.select("section_key", "position", *triage.TRIAGE_COLUMNS),
            f"{output}/rows",
            "json",
        )
        headings = array(
            *map(_section_heading, triage.get_bucket_sections(bucket))
        ).alias("sections")
        header = _build_report_header(
            store,
            addresses,
            store.spark.range(0, 1, numPartitions=1).select(headings),
            bucket,
            now,
        )
        return FullReport(export(header, f"{output}/head", "json"), rows)


def _listed(addresses: DataFrame, bucket: str | None, limit: int | None) -> DataFrame:
    return number_rows(
        triage.triage_sections(addresses, bucket=bucket),
        most_recent_first(),
        limit,
        "section_key",
    )


def _section_heading(section: triage.Section) -> Column:
    return struct(
        *(
            lit(getattr(section, field)).alias(field)
            for field in ("key", "title", "subtitle", "bucket")
        )
    )


def _build_report_header(
    store: Store,
    addresses: DataFrame,
    sections: DataFrame,
    bucket: str | None,
    now: datetime | None,
) -> DataFrame:
    counts = (col(column).alias(name) for name, column in triage.BUCKET_COLUMNS.items())
    summary = triage.triage_summary(addresses).select(
        struct("total_addresses", *counts).alias("summary")
    )
    scan = last_scan(store.read(SCAN_STATE)).selectExpr("struct(*) AS last_scan")
    return combine_single_rows(scan, summary, sections).select(
        lit(store.path).alias("store"),
        "last_scan",
        instant(now or utc_now()).alias("generated_at"),
        lit(triage.resolve_bucket(bucket)).cast("string").alias("bucket_filter"),
        "summary",
        "sections",
    )


def export_complaints(
    store: Store,
    mail: DataFrame,
    requests: DataFrame,
    trust: Trust,
    send_list: DataFrame,
    output: str,
) -> DataFrame:
    """Write and return one row per address that reported mail as spam.

    Each row has the complaint counts, a ``suppressed`` flag and the mailing ``lists`` that still include the address.
    The store is not modified and no service calls are made.
    """
    with scratch_scope(store.spark):
        complainants = materialize(
            complaints.aggregate_complaints_by_address(
                complaints.extract_complaint_notices(mail, requests, trust)
            )
        )
        with_lists = complaints.with_mailing_lists(complainants, send_list)
        report = suppression.mark_suppressed(
            with_lists,
            build_bloom_filter(complainants, "email_address")(store.read(LEDGER)),
        )
        return write_table(
            report.select(*complainants.columns, "suppressed", "lists"), output
        )


def scrub_send_lists(store: Store, send_list: DataFrame, output: str) -> DataFrame:
    """Assign a verdict to every address on the send lists, then write and return the verdicts.

    A list's mailable addresses go to ``<output>/action=mail/list=<name>``, and the rest under ``action=hold``. A name
    that is too long or not path-safe is replaced in the partition path by its safe prefix and a hash; ``list_name``
    always holds the full name.
    """
    verdicts = suppression.scrub_send_list(
        send_list, load_triage(store), store.read(LEDGER)
    )
    partition_cols = {
        "action": when(
            col("verdict").isin(*suppression.MAILABLE_VERDICTS), "mail"
        ).otherwise("hold"),
        "list": _folder_name(null_to_empty("list_name")),
    }
    rebalanced = verdicts.withColumns(partition_cols).hint("rebalance", *partition_cols)
    written = write_table(
        rebalanced.sortWithinPartitions(*partition_cols, "email_address"),
        output,
        partition_by=list(partition_cols),
    )
    return written.select(verdicts.columns)


def _folder_name(name: Column) -> Column:
    safe_prefix = regexp_extract(name, r"\A[a-z0-9][a-z0-9_-]{0,63}", 0)
    hashed_name = concat(safe_prefix, lit("~"), left(sha2(name, 256), lit(32)))
    return when((safe_prefix == name) & (name != ""), name).otherwise(hashed_name)
