"""Ingest e-mail bounces, triage addresses and maintain a suppression list on Spark."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators.ledger import submission_error_causes
from postsieve.operators.signatures import Trust
from postsieve.operators.submit import SubmissionAborted, throttling_by_hour
from postsieve.plans import (
    erasure,
    identifier_index,
    ingest,
    inline,
    outbox,
    reports,
    snapshots,
    sync,
    upkeep,
)
from postsieve.queries.catalog import get_builtin_queries
from postsieve.service.calls import CallPolicy, ClientFactory
from postsieve.service.clients import AwsClient
from postsieve.session import get_spark
from postsieve.sinks.text_report import format_report_lines
from postsieve.sources import landed
from postsieve.sources.store import ConcurrentWrite, Store
from postsieve.sources.tables import (
    ATTEMPT_LOG,
    MAILBOX_MESSAGES,
    NOTIFICATION_REQUESTS,
    SEND_LIST,
    SIGNING_KEYS,
)
from postsieve.streaming import feeds

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], None]

# The argparse keyword arguments for every option. Each command declares the options it accepts.
OPTIONS = {
    "store": {"help": "the store's folder"},
    "snapshot": {"help": "the snapshot's folder"},
    "input": {"help": "a Parquet file or folder, unless the command says otherwise"},
    "output": {"help": "a folder that does not exist yet"},
    "name": {
        "choices": get_builtin_queries(),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "--output": {"help": "a folder that does not exist yet"},
    "--label": {"help": "read only this mailbox folder"},
    "--eml-after": {
        "type": int,
        "metavar": "SEQ",
        "help": "the input is LABEL/UID.eml files; number them after SEQ",
    },
    "--mail": {"help": "the folder in which mail lands"},
    "--requests": {"help": "the folder in which webhook requests land"},
    "--lists": {"help": "the Parquet table of send lists"},
    "--keys": {"help": "the Parquet table of trusted signing keys"},
    "--provider-domain": {
        "default": "amazonaws.com",
        "help": "whose certificate URLs pass (default: %(default)s)",
    },
    "--skip-signature-checks": {
        "action": "store_true",
        "help": "unsafe: lets anyone report bounces",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as '1 minute'; by default drain and stop",
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files at a time; only with a single feed",
    },
    "--accept-late": {
        "action": "store_true",
        "help": "go on if an arrival lands after its duplicate was stored",
    },
    "--suppress": {
        "action": "store_true",
        "help": "submit the Permanent bounces of the webhook as they arrive",
    },
    "--bucket": {"help": "remove-now, watch or ignore"},
    "--limit": {
        "type": int,
        "help": "at most this many addresses (per section, in a report)",
    },
    "--format": {
        "choices": reports.FORMATS,
        "default": "csv",
        "help": "default: %(default)s",
    },
    "--dry-run": {
        "action": "store_true",
        "help": "only plan; call nobody and change nothing",
    },
    "--batch-size": {
        "type": int,
        "default": 10,
        "help": "addresses per batch (default: %(default)s)",
    },
    "--pause": {
        "type": float,
        "default": CallPolicy.pause,
        "help": "seconds per success (default: %(default)s)",
    },
    "--retries": {
        "type": int,
        "default": CallPolicy.max_retries,
        "help": "when throttled (default: %(default)s)",
    },
    "--profile": {"help": "the AWS profile"},
    "--region": {"help": "the AWS region"},
    "--client": {
        "metavar": "MODULE:FACTORY",
        "help": "submit through this client instead of to AWS",
    },
    "--all": {
        "action": "store_true",
        "help": "list every address, as JSON Lines beside the rest of the report",
    },
    "--recent": {
        "type": int,
        "default": 10,
        "help": "attempts to show (default: %(default)s)",
    },
    "--force": {"action": "store_true", "help": "replace a store that holds rows"},
}
STREAM_OPTIONS = "--mail --requests --every --files-per-batch --accept-late --suppress"
TRUST_OPTIONS = "--keys --provider-domain --skip-signature-checks"
SERVICE_OPTIONS = "--pause --retries --profile --region --client"

EXPECTED_ERRORS = (
    ValueError,
    FileNotFoundError,
    FileExistsError,
    ConnectionError,
    ConcurrentWrite,
    SubmissionAborted,
)

COMMANDS: dict[Handler, list[str]] = {}


def command(options: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, using its docstring as the help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler] = options.split()
        return handler

    return register


@command("store input --label --eml-after")
def sync_mailbox(spark: SparkSession, args: Arguments) -> None:
    """Incrementally ingest landed mail past the current cursors."""
    if args.eml_after is None:
        mail = landed.read_mailbox(spark, args.input)
    else:
        mail = landed.read_eml_files(spark, args.input, args.eml_after)
    _show(ingest.sync_mailbox(Store(spark, args.store), mail, args.label).counts)


@command(f"store input {TRUST_OPTIONS}")
def ingest_requests(spark: SparkSession, args: Arguments) -> None:
    """Ingest the landed webhook requests that have not been processed yet."""
    requests = landed.read_requests(spark, args.input)
    verify = not args.skip_signature_checks
    _show(
        ingest.ingest_notifications(
            Store(spark, args.store), requests, _load_trust_config(spark, args), verify
        ).counts
    )


@command(f"store input output {TRUST_OPTIONS} {SERVICE_OPTIONS}")
def answer_requests(spark: SparkSession, args: Arguments) -> None:
    """Ingest new webhook requests, submit their Permanent bounces, and write the replies and metrics."""
    requests = landed.read_requests(spark, args.input)
    verify = not args.skip_signature_checks
    suppression = outbox.InlineSuppression(*_build_service_config(args))
    result = inline.answer_requests(
        Store(spark, args.store),
        requests,
        _load_trust_config(spark, args),
        suppression,
        verify,
    )
    result.write_replies(f"{args.output}/replies")
    _show(result.write_metrics(f"{args.output}/metrics"))


@command(f"store input --dry-run {SERVICE_OPTIONS}")
def suppress_mailbox(spark: SparkSession, args: Arguments) -> None:
    """Ingest new mail and submit all pending addresses, showing the status before and after submission."""
    store = Store(spark, args.store)
    mail = landed.read_mailbox(spark, args.input)
    run = inline.suppress_from_mailbox(
        store, mail, *_build_service_config(args), dry_run=args.dry_run
    )
    for counts in (
        run.ingested.counts,
        run.status_before,
        run.submitted.stats,
        run.status_after,
    ):
        _show(counts)


@command(f"store {STREAM_OPTIONS} {TRUST_OPTIONS} {SERVICE_OPTIONS}")
def stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest mail, webhook requests or both as a resumable stream."""
    if args.files_per_batch and args.mail and args.requests:
        raise ValueError(
            "--files-per-batch would let one feed overtake the other, and change which duplicate is kept"
        )
    store = Store(spark, args.store)
    job = feeds.stream_ingest(
        store,
        (
            MAILBOX_MESSAGES.stream(spark, args.mail, args.files_per_batch)
            if args.mail
            else None
        ),
        (
            NOTIFICATION_REQUESTS.stream(spark, args.requests, args.files_per_batch)
            if args.requests
            else None
        ),
        trust=_load_trust_config(spark, args) if args.requests else None,
        verify=not args.skip_signature_checks,
        accept_late=args.accept_late,
        suppression=(
            outbox.InlineSuppression(*_build_service_config(args))
            if args.suppress
            else None
        ),
    )
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.drain()
        if args.suppress and outbox.has_pending_replies(store.newest()):
            raise ConnectionError(
                "All input is stored, but some requests still wait for the suppression service"
            )


@command("store --bucket --limit --all --output")
def report(spark: SparkSession, args: Arguments) -> None:
    """Print the triage report, or write it to --output as one JSON document."""
    store = Store.existing(spark, args.store)
    limit = reports.DEFAULT_SECTION_LIMIT if args.limit is None else args.limit
    if args.output:
        reports.export_triage_report(
            store, args.output, args.bucket, None if args.all else limit
        )
    elif args.all:
        raise ValueError("--all needs --output")
    else:
        print(
            *format_report_lines(
                reports.triage_report(store, args.bucket, limit).first()
            ),
            sep="\n",
        )


@command("store output --bucket --limit --format")
def export_triage(spark: SparkSession, args: Arguments) -> None:
    """Export the triage results with one row per address, ordered by section."""
    reports.export_flat_triage(
        Store.existing(spark, args.store),
        args.output,
        args.bucket,
        args.limit,
        args.format,
    )


@command("store output --format")
def export_suppressions(spark: SparkSession, args: Arguments) -> None:
    """Export every bounced address with its bounce count and latest bounce."""
    reports.export_suppressions(
        Store.existing(spark, args.store), args.output, args.format
    )


@command("store input output")
def scrub(spark: SparkSession, args: Arguments) -> None:
    """Split send lists into addresses to mail and addresses to exclude."""
    store = Store.existing(spark, args.store)
    send_lists = SEND_LIST.read(spark, args.input)
    _show(
        reports.scrub_send_lists(store, send_lists, args.output)
        .groupBy("verdict")
        .count()
    )


@command("store output --mail --requests --lists --keys --provider-domain")
def complaints(spark: SparkSession, args: Arguments) -> None:
    """Export the recipients who reported mail as spam, and the send lists that still include them."""
    if args.requests and not args.keys:
        raise ValueError("Checking signatures needs --keys")
    input_paths = {
        MAILBOX_MESSAGES: args.mail,
        NOTIFICATION_REQUESTS: args.requests,
        SIGNING_KEYS: args.keys,
    }
    mail, requests, keys, send_lists = (
        table.read(spark, *filter(None, [path]))
        for table, path in (input_paths | {SEND_LIST: args.lists}).items()
    )
    store = Store.existing(spark, args.store)
    trust = Trust(keys, args.provider_domain)
    report = reports.export_complaints(
        store, mail, requests, trust, send_lists, args.output
    )
    _show(report.orderBy(report["complaints"].desc(), "email_address"))


@command(f"store --dry-run --limit --batch-size --output {SERVICE_OPTIONS}")
def suppress(spark: SparkSession, args: Arguments) -> None:
    """Submit the pending addresses. --output writes the results, or the dry-run plan, as CSV."""
    settings = {
        "limit": args.limit,
        "batch_size": args.batch_size,
        "dry_run": args.dry_run,
    }
    run = sync.sync_suppressions(
        Store.existing(spark, args.store), *_build_service_config(args), **settings
    )
    results = run.results.orderBy("position") if args.dry_run else run.results
    if args.output:
        reports.export(results, args.output, "csv")
    elif args.dry_run:
        _show(results)
    _show(run.stats)


@command("store --recent")
def status(spark: SparkSession, args: Arguments) -> None:
    """Show the counts of pending, suppressed and failed addresses, and the latest attempts."""
    counts, recent_attempts = sync.sync_status(
        Store.existing(spark, args.store), args.recent
    )
    _show(counts)
    _show(recent_attempts.orderBy("position"), args.recent)


@command("store")
def failures(spark: SparkSession, args: Arguments) -> None:
    """Show the failed submissions in the attempt log by day and error code, newest first."""
    causes = submission_error_causes(
        Store.existing(spark, args.store).read(ATTEMPT_LOG)
    )
    _show(causes.orderBy(causes["attempt_day"].desc(), "error_code"))


@command("store")
def throttling(spark: SparkSession, args: Arguments) -> None:
    """Show hourly throttling counts and worker wait times, including any run in progress."""
    hourly_stats = throttling_by_hour(
        sync.read_recorded_calls(Store.existing(spark, args.store))
    )
    _show(hourly_stats.orderBy(hourly_stats["hour_start"].desc()))


@command("store snapshot")
def export_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Copy the store to a snapshot with a manifest."""
    print(
        json.dumps(
            snapshots.export_snapshot(Store.existing(spark, args.store), args.snapshot),
            indent=2,
        )
    )


@command("snapshot")
def validate_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Validate a snapshot's row counts against its manifest, and fail on a mismatch."""
    print(json.dumps(snapshots.validate_snapshot(spark, args.snapshot), indent=2))


@command("store snapshot --force")
def import_snapshot(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the store with the contents of a snapshot."""
    print(
        json.dumps(
            snapshots.import_snapshot(
                args.snapshot, Store(spark, args.store), args.force
            ),
            indent=2,
        )
    )


@command("store input --force")
def import_sqlite(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the store with a folder of Parquet tables exported from an installation's SQLite database."""
    store = Store(spark, args.store)
    snapshots.import_sqlite_export(args.input, store, args.force)
    _show(snapshots.store_table_counts(store))


@command("store input")
def merge_legacy(spark: SparkSession, args: Arguments) -> None:
    """Merge a legacy event table, inserting the bounces that are not already stored."""
    outcomes = upkeep.merge_legacy_events(
        Store(spark, args.store), spark.read.parquet(args.input)
    )
    _show(outcomes.groupBy("outcome").count())


@command("store input")
def seed_cursors(spark: SparkSession, args: Arguments) -> None:
    """Initialize unused cursors from text logs of processed UIDs, stored in one folder per label."""
    _show(
        upkeep.seed_cursors(
            Store(spark, args.store), landed.read_uid_logs(spark, args.input)
        ).where("migrated")
    )


@command("store output")
def audit(spark: SparkSession, args: Arguments) -> None:
    """Show the store's row counts, check key constraints and referential integrity, and write out any violations."""
    store = Store.existing(spark, args.store)
    _show(upkeep.store_counts(store))
    _show(upkeep.audit_store(store, args.output))


@command("store")
def backfill_identifiers(spark: SparkSession, args: Arguments) -> None:
    """Backfill the identifier table with missing identifiers from stored events."""
    _show(
        upkeep.backfill_identifiers(Store.existing(spark, args.store))
        .groupBy("kind")
        .count()
    )


@command("store")
def index_identifiers(spark: SparkSession, args: Arguments) -> None:
    """Build the hash index of all identifiers now, instead of waiting for ingestion to trigger it."""
    identifier_index.build_index(Store.existing(spark, args.store))


@command("store output")
def rebuild_recipients(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the recipient table from the stored payloads, and list the events whose payload contains no bounce."""
    _show(
        upkeep.rebuild_recipients(Store.existing(spark, args.store), args.output)
        .groupBy("change")
        .count()
    )


@command("store input output")
def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase the input's email_address values from the store, and list the replaced folders that you must delete."""
    result = erasure.erase_addresses(
        Store.existing(spark, args.store), spark.read.parquet(args.input), args.output
    )
    _show(result.tables)
    print(*result.old_copies, sep="\n")


@command("input output")
def salvage(spark: SparkSession, args: Arguments) -> None:
    """Recover bounced addresses from rejected mail and export them for review."""
    _show(
        upkeep.salvage_rejected_mail(
            landed.read_mailbox(spark, args.input), args.output
        )
        .groupBy("found_in")
        .count()
    )


@command("store")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the store's small batches into evenly sized files, and list the folders that are no longer referenced."""
    store = Store.existing(spark, args.store)
    upkeep.compact(store)
    print(*upkeep.find_unused_folders(store), sep="\n")


@command("store name --output")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query. Show the first rows, or write the full result to --output as Parquet."""
    result = get_builtin_queries()[args.name](spark, args.store)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _load_trust_config(spark: SparkSession, args: Arguments) -> Trust | None:
    if args.skip_signature_checks:
        return None
    if not args.keys:
        raise ValueError("Checking signatures needs --keys")
    return Trust(SIGNING_KEYS.read(spark, args.keys), args.provider_domain)


def _build_service_config(args: Arguments) -> tuple[ClientFactory, CallPolicy]:
    client_factory = (
        pkgutil.resolve_name(args.client)
        if args.client
        else partial(AwsClient, args.profile, args.region)
    )
    return client_factory, CallPolicy(max_retries=args.retries, pause=args.pause)


def _show(df: DataFrame, num_rows: int = 50) -> None:
    df.show(num_rows, truncate=100)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="postsieve", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = commands.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("postsieve").setLevel(logging.INFO)
    try:
        args.handler(SparkSession.getActiveSession() or get_spark(), args)
    except EXPECTED_ERRORS as error:
        print(f"postsieve: {error}", file=sys.stderr)
        return 1
    return 0
