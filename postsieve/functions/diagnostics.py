"""Normalize SMTP diagnostic messages by masking the tokens that vary between bounces."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    split,
)

from postsieve.functions.text import normalize_whitespace, null_to_empty

# Token prefix patterns, in order of precedence: an address (@), a number (a digit) or a host (a dot and a letter).
PLACEHOLDERS = {
    "<addr>": "[^ @]*+@",
    "<n>": "[^ 0-9]*+[0-9]",
    "<host>": r"[^ .]*+(?=\.)[^ ]*?\.[a-z]",
}


def normalize_diagnostic(diagnostic: Column | str) -> Column:
    """Lowercase the diagnostic and replace each variable token with its placeholder. Null becomes ''."""
    normalized = concat(
        lit(" "), lower(normalize_whitespace(null_to_empty(diagnostic)))
    )
    for placeholder, prefix_pattern in PLACEHOLDERS.items():
        normalized = regexp_replace(
            normalized, f" {prefix_pattern}[^ ]*+", f" {placeholder}"
        )
    return ltrim(normalized)


def extract_diagnostic_keywords(diagnostic: Column | str) -> Column:
    """Return the normalized diagnostic without placeholders, punctuation or the 'smtp;' prefix.

    Words are deduplicated so that the result does not depend on the number of relay hops.
    """
    noise_pattern = "|".join([r"\Asmtp;", *PLACEHOLDERS, r"[\p{P}<>]"])
    words = split(
        regexp_replace(normalize_diagnostic(diagnostic), noise_pattern, " "), " "
    )
    return array_join(array_remove(array_distinct(words), ""), " ")


def extract_status_codes(diagnostic: Column | str) -> Column:
    """Extract the enhanced status codes, such as 5.1.1, from a diagnostic."""
    return regexp_extract_all(
        diagnostic, lit(r"(?<![\d.])[245]\.\d{1,3}\.\d{1,3}(?!\.?\d)"), 0
    )
