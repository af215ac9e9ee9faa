"""Verify signatures on parsed envelopes against a table of trusted public keys. Certificates are never fetched."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    regexp_extract,
    substring_index,
    when,
)

from postsieve.functions.rsa import signature_matches
from postsieve.functions.text import null_to_empty, empty_to_null
from postsieve.operators.broadcasts import broadcast_if_small
from postsieve.operators.envelopes import CONFIRMATION_FIELDS, NOTIFICATION_FIELDS
from postsieve.operators.frames import first_match

CONFIRMATION_TYPES = ("SubscriptionConfirmation", "UnsubscribeConfirmation")

# Expected host and path prefixes of the provider's certificate URLs.
CERT_HOST_PREFIX = "sns."
CERT_PATH_PREFIX = "/SimpleNotificationService-"

_URL_AUTHORITY_PATTERN = r"\A[^:]*+://([^/?#]*+)"
_PRECHECK_FAILURE = """
    CASE WHEN coalesce(signature, '') = '' OR url_verdict = 'missing' THEN 'missing_fields'
         WHEN url_verdict != 'ok' THEN 'bad_url'
         WHEN modulus IS NULL THEN 'unknown_key'
         WHEN signing_string IS NULL THEN 'unsupported_type' END"""
_DIGEST_TO_CHECK = """
    CASE WHEN obstacle IS NOT NULL THEN NULL
         WHEN digest = 'SHA-1' THEN unhex(sha1(signing_string))
         ELSE unhex(sha2(signing_string, 256)) END"""


@dataclass(frozen=True)
class Trust:
    """A table of trusted public keys (cert_url, modulus, exponent) and the domain that serves the certificates."""

    keys: DataFrame
    provider_domain: str


def add_signing_string(envelopes: DataFrame) -> DataFrame:
    """Add ``signing_string``, the exact text that the sender signed; null for unsupported message types."""
    return envelopes.withColumn("signing_string", _signing_string()).drop("signed")


def validate_cert_urls(envelopes: DataFrame, provider_domain: str) -> DataFrame:
    """Add ``url_verdict``: 'missing', 'bad_scheme', 'bad_host', 'bad_path' or 'ok'.

    Any host that starts with 'sns.' and is under the provider's domain passes, including customer-controlled hosts.
    An 'ok' verdict therefore rules out lookalike domains but does not establish trust.
    """
    return envelopes.withColumn("url_verdict", _url_verdict(provider_domain.lower()))


def verify_signatures(envelopes: DataFrame, trust: Trust) -> DataFrame:
    """Add the envelope's ``digest`` algorithm and a ``verdict``: 'valid' or the reason verification failed."""
    signed = validate_cert_urls(
        add_signing_string(envelopes), trust.provider_domain
    ).withColumn("digest", _digest_name())
    with_keys = signed.join(
        broadcast_if_small(trust.keys.select("cert_url", "modulus", "exponent")),
        "cert_url",
        "left",
    )
    is_valid = signature_matches(
        expr("try_to_binary(signature, 'base64')"),
        expr(_DIGEST_TO_CHECK),
        "modulus",
        "exponent",
    )
    return (
        with_keys.withColumn("obstacle", expr(_PRECHECK_FAILURE))
        .withColumn(
            "verdict",
            coalesce("obstacle", when(is_valid, "valid").otherwise("bad_signature")),
        )
        .drop("obstacle", "modulus", "exponent")
    )


@cache
def _signing_string() -> Column:
    def format_field(field: str) -> Column:
        value = col(f"signed.{field}")
        return concat(
            lit(f"{field}\n"),
            empty_to_null(value) if field == "Subject" else value,
            lit("\n"),
        )

    message_type = col("message_type")
    return when(
        message_type == "Notification",
        concat_ws("", *map(format_field, NOTIFICATION_FIELDS)),
    ).when(
        message_type.isin(*CONFIRMATION_TYPES),
        concat_ws("", *map(format_field, CONFIRMATION_FIELDS)),
    )


@cache
def _url_verdict(provider_domain: str) -> Column:
    url = null_to_empty("cert_url")
    authority = regexp_extract(url, _URL_AUTHORITY_PATTERN, 1)
    host = lower(substring_index(substring_index(authority, "@", -1), ":", 1))
    failure_conditions = {
        "missing": url == "",
        "bad_scheme": ~url.rlike(r"(?i)\Ahttps:"),
        "bad_host": ~host.rlike(
            rf"(?s)\A(?=\Q{CERT_HOST_PREFIX}\E).*\Q.{provider_domain}\E\z"
        ),
        "bad_path": ~url.rlike(_URL_AUTHORITY_PATTERN + CERT_PATH_PREFIX),
    }
    return first_match(failure_conditions, "ok")


@cache
def _digest_name() -> Column:
    """Return the digest algorithm: SHA-1 if the signature version is 1 or absent, otherwise SHA-256."""
    return expr(
        "IF(signature_version = '1' OR NOT has_signature_version, 'SHA-1', 'SHA-256')"
    )
