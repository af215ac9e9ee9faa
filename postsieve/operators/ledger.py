"""The suppression ledger: one row per address with its latest attempt and the timestamp of its first success."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    regexp_extract,
    trunc,
    when,
)

from postsieve.functions.bounce_types import PERMANENT, is_permanent
from postsieve.functions.text import default_if_empty, null_to_empty
from postsieve.functions.times import (
    DAY_US,
    HOUR_US,
    SECOND_US,
    floor_time,
    micros_between,
    to_utc_date,
)
from postsieve.operators.facts import normalize_addresses
from postsieve.operators.ordering import exact_medians, number_rows
from postsieve.operators.skew import salted_lookup
from postsieve.scratch import checkpoint
from postsieve.service.calls import SUPPRESSION_REASON
from postsieve.sources.tables import LEDGER

# Matches the service's error code, which appears in parentheses in the error message.
ERROR_CODE_PATTERN = r"\(([A-Za-z]+)\)"

_LAST_ATTEMPT = """
    max(struct(attempt_seq, source_bounce_type, source_bounce_subtype, aws_reason, status, bounce_count, last_seen,
               last_error, attempted_at))"""
_FIRST_SUCCESS = "min(IF(status = 'success', struct(attempt_seq, attempted_at), NULL))"


def get_latest_attempts(attempts: DataFrame) -> DataFrame:
    """Return the attempt with the highest ``attempt_seq`` for each address, along with ``first_success_at``.

    The result is unaffected by row order or duplicates, so this also works on a stream.
    """
    per_address = attempts.groupBy("email_address").agg(
        expr(_LAST_ATTEMPT).alias("last"), expr(_FIRST_SUCCESS).alias("first_success")
    )
    return per_address.selectExpr(
        "email_address", "last.*", "first_success.attempted_at AS first_success_at"
    )


def convert_calls_to_attempts(calls: DataFrame, seq_offset: int) -> DataFrame:
    """Convert completed journal calls to the ``get_latest_attempts`` schema. ``last_error`` is the full message."""
    return calls.where("outcome != 'retry'").select(
        (col("position") + seq_offset).alias("attempt_seq"),
        "email_address",
        lit(PERMANENT).alias("source_bounce_type"),
        null_to_empty("bounce_subtype").alias("source_bounce_subtype"),
        lit(SUPPRESSION_REASON).alias("aws_reason"),
        col("outcome").alias("status"),
        "bounce_count",
        "last_seen",
        col("message").alias("last_error"),
        "error_code",
        "job",
        col("answered_at").alias("attempted_at"),
        expr("IF(outcome = 'success', answered_at, NULL) AS first_success_at"),
    )


def merged_ledger(ledger: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the ledger with ``latest`` (from ``get_latest_attempts``) upserted. Other rows are unchanged.

    A later error overwrites a success, but ``submitted_at`` never changes once it is set.
    """
    source_columns = {
        "submitted_at": "first_success_at",
        "last_attempt_at": "attempted_at",
        "updated_at": "attempted_at",
    }
    fields = ", ".join(
        f"{source_columns.get(column, column)} AS {column}" for column in LEDGER.columns
    )
    updates = latest.selectExpr("email_address", f"struct({fields}) AS new")
    existing = ledger.selectExpr(
        "email_address", f"struct({', '.join(LEDGER.columns)}) AS old"
    )
    merged_row = coalesce("new", "old").withField(
        "submitted_at", coalesce("old.submitted_at", "new.submitted_at")
    )
    return (
        existing.join(updates, "email_address", "full")
        .select(merged_row.alias("row"))
        .select("row.*")
    )


def recent_submissions(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest attempts with their ``position``, ordered by time truncated to seconds, then by address."""
    return number_rows(
        ledger,
        [floor_time("last_attempt_at", SECOND_US).desc(), "email_address"],
        limit,
    )


def submission_error_causes(attempts: DataFrame) -> DataFrame:
    """Count failed attempts per UTC day and error code. ``recovered`` counts those followed by a later success."""
    failures = attempts.where("status = 'error'").select(
        "attempt_seq",
        "email_address",
        to_utc_date("attempted_at").alias("attempt_day"),
        default_if_empty(
            regexp_extract("last_error", ERROR_CODE_PATTERN, 1), "unknown"
        ).alias("error_code"),
    )
    successes = attempts.where("status = 'success'").groupBy("email_address")
    last_success = successes.agg(F.max("attempt_seq").alias("last_success_seq"))
    return (
        salted_lookup(
            failures.distinct(),
            last_success,
            ["email_address"],
            spread_by="attempt_seq",
            how="left",
        )
        .groupBy("attempt_day", "error_code")
        .agg(
            count("*").alias("attempts"),
            count_distinct("email_address").alias("addresses"),
            count_if(col("last_success_seq") > col("attempt_seq")).alias("recovered"),
        )
    )


def suppression_delay(recipients: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize the delay from an address's first Permanent bounce to its first submission, by UTC bounce week."""
    permanent = normalize_addresses(recipients.where(is_permanent()))
    first_bounces = permanent.groupBy("email_address").agg(
        F.min("created_at").alias("start")
    )
    delay = micros_between("start", "submitted_at")
    delay_counts = checkpoint(
        first_bounces.join(
            ledger.select("email_address", "submitted_at"), "email_address", "left"
        )
        .groupBy(
            trunc(to_utc_date("start"), "week").alias("week_start"),
            when(delay < 0, 0).otherwise(delay).alias("delay_us"),
        )
        .count()
    )
    cohorts = delay_counts.groupBy("week_start").agg(
        expr("sum(count) AS addresses"),
        expr("sum(IF(delay_us IS NOT NULL, count, 0)) AS submitted"),
        expr(f"sum(IF(delay_us <= {DAY_US}, count, 0)) AS within_day"),
        expr(f"sum(IF(delay_us <= {7 * DAY_US}, count, 0)) AS within_week"),
    )
    medians = exact_medians(
        delay_counts.where("delay_us IS NOT NULL"),
        "delay_us",
        "count",
        within="week_start",
    )
    return cohorts.join(medians, "week_start", "left").select(
        *cohorts.columns, (col("median") / HOUR_US).alias("median_hours")
    )
