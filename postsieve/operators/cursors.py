"""Mailbox cursors, which track the highest UID scanned for each label."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, when, zeroifnull

from postsieve.functions.text import strip
from postsieve.functions.times import instant
from postsieve.operators.broadcasts import broadcast_if_small


def mailbox_incremental_scan(mail: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the messages whose UID is above their label's cursor. A label without a cursor starts at 0."""
    with_cursor = mail.join(
        broadcast_if_small(cursors.select("label", "last_uid")), "label", "left"
    )
    return with_cursor.where("uid > coalesce(last_uid, 0)").select(*mail.columns)


def advance_cursor(cursors: DataFrame, scanned: DataFrame, now: datetime) -> DataFrame:
    """Advance each label's cursor to the highest ``uid`` scanned, regardless of outcome. Cursors never move backwards.

    Returns one row per label with ``previous_uid``, ``new_messages``, and the ``last_uid`` and ``updated_at`` to store.
    """
    scan_stats = scanned.groupBy("label").agg(
        count("*").alias("messages"), F.max("uid").alias("highest_uid")
    )
    previous_uid = zeroifnull("last_uid")
    return cursors.join(scan_stats, "label", "full").select(
        "label",
        previous_uid.alias("previous_uid"),
        zeroifnull("messages").alias("new_messages"),
        greatest(previous_uid, "highest_uid").alias("last_uid"),
        when(col("highest_uid") > previous_uid, instant(now))
        .otherwise(col("updated_at"))
        .alias("updated_at"),
    )


def seed_cursors_from_uid_log(
    cursors: DataFrame, log_lines: DataFrame, now: datetime
) -> DataFrame:
    """Return the cursor table with unused cursors initialized to the highest UID in their label's log.

    Lines that are not 64-bit integers are skipped. ``migrated`` marks the rows that were set from a log.
    """
    line = strip("line")
    uid = when(line.rlike(r"\A[+-]?[0-9]+\z"), line.try_cast("bigint"))
    max_uids = (
        log_lines.groupBy("label")
        .agg(F.max(uid).alias("logged_uid"))
        .where("logged_uid IS NOT NULL")
    )
    should_migrate = expr("logged_uid IS NOT NULL AND coalesce(last_uid, 0) <= 0")
    return cursors.join(max_uids, "label", "full").select(
        "label",
        when(should_migrate, col("logged_uid"))
        .otherwise(col("last_uid"))
        .alias("last_uid"),
        when(should_migrate, instant(now))
        .otherwise(col("updated_at"))
        .alias("updated_at"),
        should_migrate.alias("migrated"),
    )


def last_scan(cursors: DataFrame) -> DataFrame:
    """Return the most recently updated cursor, breaking ties by ascending label. Empty if there are no cursors."""
    return cursors.orderBy(desc("updated_at"), "label").limit(1)
