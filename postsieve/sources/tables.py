"""Explicit schemas for every table the library reads or writes. Schemas are never inferred."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from postsieve.session import temporary_defaults

# Above this many paths, Spark runs a listing job, by default one task per path. Its overhead far exceeds the listing.
_LISTING_FOLDER_THRESHOLD = 32
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Table:
    """A table's name and its schema as Spark DDL.

    Tables with a ``key`` are stored in hash partitions, with one row per key.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in re.split(r",\s", self.schema))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read Parquet paths with this table's schema. Return an empty DataFrame if no paths are given."""
        if not paths:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in self.types.items()
            )
            return spark.sql(f"SELECT {null_columns} WHERE false")
        settings = (
            {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
            if len(paths) > _LISTING_FOLDER_THRESHOLD
            else {}
        )
        with temporary_defaults(spark, settings):
            return spark.read.schema(self.schema).parquet(*paths)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to the declared types."""
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.types.items()
            )
        )

    def path_in(self, folder: str) -> str:
        return f"{folder}/{self.name}.parquet"

    def load(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read this table from ``<folder>/<name>.parquet``."""
        return self.read(spark, self.path_in(folder))

    def stream(
        self, spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream this table's Parquet files from a landing directory, oldest file first.

        Do not set ``files_per_batch`` on a feed that is ingested together with another: it would lag behind the other.
        """
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        return (
            spark.readStream.schema(self.schema).options(**options).parquet(landing_dir)
        )


# Raw input tables. Both feeds share one sequence, arrival_seq, which becomes the ID of an accepted event.

MAILBOX_MESSAGES = Table(
    "mailbox_messages",
    "arrival_seq bigint, label string, uid bigint, raw binary, received_at timestamp",
)
NOTIFICATION_REQUESTS = Table(
    "notification_requests",
    "arrival_seq bigint, label string, body string, received_at timestamp",
)
SIGNING_KEYS = Table("signing_keys", "cert_url string, modulus binary, exponent bigint")
SUBMISSION_ATTEMPTS = Table(
    "submission_attempts",
    """attempt_seq bigint, email_address string, source_bounce_type string, source_bounce_subtype string,
    aws_reason string, status string, bounce_count bigint, last_seen string, last_error string,
    attempted_at timestamp""",
)
UID_LOG_LINES = Table("uid_log_lines", "label string, line string")
SEND_LIST = Table(
    "send_list", "list_name string, email_address string, added_at timestamp"
)

# The five core tables that make up a store and its snapshots.

SCAN_STATE = Table("scan_state", "label string, last_uid bigint, updated_at timestamp")
EVENTS = Table(
    "bounce_events",
    """id bigint, label string, source string, imap_uid bigint, sns_message_id string, message_id string,
    ses_message_id string, subject string, from_header string, email_date string, bounce_timestamp string,
    raw_body string, raw_json string, created_at timestamp""",
)
IDENTIFIERS = Table("event_identifiers", "kind string, value string, event_id bigint")
RECIPIENTS = Table(
    "bounce_recipients",
    """id bigint, event_id bigint, email_address string, bounce_type string, bounce_subtype string, action string,
    status string, diagnostic_code string, recipient_json string, created_at timestamp""",
)
LEDGER = Table(
    "suppression_ledger",
    """email_address string, source_bounce_type string, source_bounce_subtype string, aws_reason string,
    status string, bounce_count bigint, last_seen string, submitted_at timestamp, last_attempt_at timestamp,
    last_error string, updated_at timestamp""",
    key=("email_address",),
)
STORE_TABLES = (SCAN_STATE, EVENTS, RECIPIENTS, IDENTIFIERS, LEDGER)

# Derived tables that jobs maintain alongside the core tables.

INGEST_LOG = Table(
    "ingest_log",
    """source string, arrival_seq bigint, label string, uid bigint, received_at timestamp, outcome string,
    recipient_count bigint, bounce_type string, bounce_subtype string, rejected_input binary,
    rejected_payload string, message_type string, listed_addresses array<string>""",
)
STARTING_CURSORS = Table(
    "starting_cursors", "stream string, label string, last_uid bigint"
)
ATTEMPT_LOG = Table("attempt_log", f"{SUBMISSION_ATTEMPTS.schema}, job string")
CALL_LOG = Table(
    "call_log",
    """email_address string, call_no int, outcome string, error_code string, base_wait_seconds double,
    wait_seconds double, answered_at timestamp""",
)
REPLIES = Table(
    "replies",
    """arrival_seq bigint, outcome string, http_status int, event_id bigint, recipient_count bigint,
    bounce_type string, bounce_subtype string, results array<struct<email_address:string,result:string,error:string>>,
    message_type string, listed_recipients bigint, answered_at timestamp""",
)
FEED_METRICS = Table(
    "feed_metrics", "metric string, tag string, subtag string, total bigint"
)
STREAMED_SUCCESSES = Table(
    "streamed_successes",
    "email_address string, submitted_at timestamp",
    key=("email_address",),
)
PERMANENT_ROLLUP = Table(
    "permanent_rollup",
    """email_address string, bounce_count bigint, last_seen string, event_id bigint, recipient_id bigint,
    bounce_subtype string""",
    key=("email_address",),
)
LIVE_TRIAGE = Table(
    "live_triage",
    """email_address string, last_seen string, total_count bigint, permanent_count bigint, transient_count bigint,
    bounce_type string, diagnostic_code string, decision_bucket string, decision_reason string, last_event_id bigint,
    last_recipient_id bigint""",
    key=("email_address",),
)
REMOVAL_ALERTS = Table(
    "removal_alerts",
    "email_address string, event_id bigint, alerted_at timestamp, reason string, bounces_so_far bigint",
)
ALERT_COUNTS = Table(
    "alert_counts",
    "email_address string, total_count bigint, permanent_count bigint, transient_count bigint",
    key=("email_address",),
)
HOURLY_REQUESTS = Table(
    "hourly_requests",
    "hour_start timestamp, route string, requests bigint, body_bytes bigint",
    key=("hour_start", "route"),
)
DERIVED_TABLES = (
    INGEST_LOG,
    STARTING_CURSORS,
    ATTEMPT_LOG,
    CALL_LOG,
    REPLIES,
    FEED_METRICS,
    STREAMED_SUCCESSES,
    PERMANENT_ROLLUP,
    LIVE_TRIAGE,
    REMOVAL_ALERTS,
    ALERT_COUNTS,
    HOURLY_REQUESTS,
)
ALL_TABLES = STORE_TABLES + DERIVED_TABLES
