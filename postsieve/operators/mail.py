"""Decode raw emails into headers, body text and the embedded bounce notification. Malformed mail never fails a job."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr

from postsieve.functions import mime
from postsieve.operators.frames import prevent_filter_pushdown
from postsieve.operators.payloads import extract_embedded_json, parse_bounces

HEADERS = {
    "message_id": "Message-ID",
    "email_date": "Date",
    "subject": "Subject",
    "from_header": "From",
}

_STATUS = """
    CASE WHEN NOT readable THEN 'unreadable'
         WHEN json_status != 'object' THEN 'non_json'
         WHEN NOT is_bounce THEN 'non_bounce'
         ELSE 'bounce' END"""


def add_mail_headers(mail: DataFrame) -> DataFrame:
    """Add the four identifying headers from ``raw``: '' if a header is missing, null if the email is null or empty."""
    return _with_header_block(mail).withColumns(_header_columns())


def add_mail_body_text(mail: DataFrame) -> DataFrame:
    """Add ``body_text``, the decoded text of the non-attachment MIME parts, and a ``readable`` flag."""
    mail = _with_header_block(mail).withColumn("body_text", _plain_body())
    decoded = mime.decode_body(expr("IF(body_text IS NULL, raw, NULL)"))
    mail = mail.withColumn("body_text", coalesce("body_text", decoded))
    return mail.withColumn("readable", expr("body_text IS NOT NULL"))


def decode_mail(mail: DataFrame) -> DataFrame:
    """Add headers, body text, payload fields and a ``status``: 'unreadable', 'non_json', 'non_bounce' or 'bounce'.

    A notification may be nested in up to two envelopes.
    """
    mail = parse_bounces(
        add_mail_body_text(add_mail_headers(mail)),
        extract_embedded_json("body_text"),
        envelopes=2,
    )
    return prevent_filter_pushdown(
        mail.withColumn("status", expr(_STATUS)).drop("json_status", "header_block")
    )


def _with_header_block(mail: DataFrame) -> DataFrame:
    if "header_block" in mail.columns:
        return mail
    return mail.withColumn(
        "header_block", mime.header_block(expr("IF(length(raw) > 0, raw, NULL)"))
    )


@cache
def _header_columns() -> dict[str, Column]:
    return {
        column: mime.extract_header("header_block", name)
        for column, name in HEADERS.items()
    }


@cache
def _plain_body() -> Column:
    return mime.extract_plain_body("raw", "header_block")
