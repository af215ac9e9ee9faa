"""Text normalization shared by headers, payload fields and addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    lit,
    lower,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    when,
)

# Unicode whitespace and the four ASCII separator control characters. Java's \s covers only six of these characters.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}+", " "))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace of any kind, preserving internal whitespace."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Return the text, or ``default`` if it is null or empty."""
    return coalesce(empty_to_null(text), lit(default))


def normalize_address(address: Column | str) -> Column:
    """Normalize an address for storage and comparison, without validating it. Null becomes ''."""
    return lower(normalize_whitespace(null_to_empty(address)))


def extract_domain(address: Column | str) -> Column:
    """Return the text after the last '@', or '' if there is none."""
    return when(
        contains(address, lit("@")), substring_index(address, "@", -1)
    ).otherwise("")
