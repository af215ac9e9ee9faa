"""Date and time functions that use UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND_US = 1_000_000
HOUR_US = 3600 * SECOND_US
DAY_US = 24 * HOUR_US

ISO_INSTANT = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"


def utc_now() -> datetime:
    return datetime.now(UTC)


def instant(moment: datetime) -> Column:
    """Return a timestamp literal. A naive datetime is interpreted as UTC."""
    return lit(
        (moment if moment.tzinfo else moment.replace(tzinfo=UTC)).isoformat()
    ).cast("timestamp")


def _to_utc_ntz(timestamp: Column | str) -> Column:
    return timestamp_add(
        "MICROSECOND",
        unix_micros(timestamp),
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    return _to_utc_ntz(timestamp).cast("date")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, truncating fractional seconds."""
    return substring_index(_to_utc_ntz(timestamp).cast("string"), ".", 1)


def floor_time(timestamp: Column | str, interval_us: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval of ``interval_us`` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval_us)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def parse_instant(column_name: str) -> Column:
    """Parse ISO 8601 date-times with a zone offset into timestamps. Invalid dates and all other values become null."""
    text = col(column_name)
    return when(text.rlike(ISO_INSTANT), text.try_cast("timestamp"))
