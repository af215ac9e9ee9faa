"""Recover bounced addresses from emails rejected during ingestion. Results are untrusted and intended for review."""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, lower, regexp_extract, when

from postsieve.functions import mime
from postsieve.functions.bounce_types import PERMANENT, TRANSIENT
from postsieve.functions.plain_json import PlainJson
from postsieve.functions.text import normalize_whitespace, normalize_address
from postsieve.operators.events import explode_recipients
from postsieve.operators.mail import decode_mail
from postsieve.operators.payloads import parse_bounces
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

_OBJECT_START = re.compile(r'\{[ \t\r\n]*["}]')
# Matches a complete string literal, a brace, or a stray quote or backslash that makes the JSON invalid.
_TOKEN = re.compile(r'"(?:[^"\\\x00-\x1f]++|\\.)*+"|[{}"\\]')


def extract_salvageable_parts(mail: DataFrame) -> DataFrame:
    """Extract embedded JSON ``objects`` and delivery report ``blocks`` from readable emails with no parsed bounce."""

    def extract_json_objects(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_unwrapped_objects(text) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    rejected = decode_mail(mail).where("status IN ('non_json', 'non_bounce')")
    json_objects = arrow_udf(extract_json_objects, "array<string>")("body_text").alias(
        "objects"
    )
    return rejected.select(
        "arrival_seq",
        "label",
        "uid",
        "status",
        json_objects,
        mime.extract_report_blocks("raw").alias("blocks"),
    )


def extract_salvaged_addresses(parts: DataFrame) -> DataFrame:
    """Return one row per email and address from the output of ``extract_salvageable_parts``.

    Keeps the first occurrence of each address, preferring JSON objects over delivery reports.
    """
    json_objects = parts.selectExpr(
        "arrival_seq", "posexplode(objects) AS (place, object)"
    )
    json_recipients = explode_recipients(
        parse_bounces(json_objects, "object"), ["arrival_seq", "place"]
    )

    status = normalize_whitespace("block.status")
    report_recipients = (
        parts.selectExpr("arrival_seq", "posexplode(blocks) AS (place, block)")
        .where(lower(normalize_whitespace("block.action")) == "failed")
        .select(
            *(
                "arrival_seq",
                "place",
                lit("report").alias("found_in"),
                status.alias("status"),
            ),
            normalize_address(regexp_extract("block.recipient", "(?s);(.*)", 1)).alias(
                "email_address"
            ),
            when(status.startswith("5"), PERMANENT)
            .otherwise(TRANSIENT)
            .alias("bounce_type"),
        )
    )
    recipients = (
        json_recipients.withColumn("found_in", lit("json"))
        .select(report_recipients.columns)
        .union(report_recipients)
    )
    first_occurrence = expr(
        "min_by(struct(found_in, bounce_type, status), struct(found_in = 'report', place)) AS first"
    )
    deduplicated = (
        recipients.where("email_address != ''")
        .groupBy("arrival_seq", "email_address")
        .agg(first_occurrence)
    )
    return deduplicated.select("arrival_seq", "email_address", "first.*")


def _extract_unwrapped_objects(text: str) -> list[str]:
    """Return the text of each JSON object from left to right, unwrapping nested envelopes until a bounce is found."""
    end_offsets, json_objects, offset = {}, [], 0
    while start_match := _OBJECT_START.search(text, offset):
        if (start := start_match.start()) not in end_offsets:
            end_offsets |= _find_object_ends(text, start)
        offset = end_offsets[start] or start + 1
        if not end_offsets[start]:
            continue
        json_text = text[start:offset]
        document = PlainJson.parse(json_text)
        while not document["bounce"].is_filled_object():
            message = document["Message"].string()
            if not (document := PlainJson.parse(message)).is_object():
                break
            json_text = message
        json_objects.append(json_text)
    return json_objects


def _find_object_ends(text: str, start: int) -> dict[int, int | None]:
    """Map the opening brace at ``start`` and each nested one to its object's end offset, or None for invalid JSON.

    Objects are validated innermost first, with nested objects replaced by ``{}``. A syntax error invalidates all open
    objects at once, so no text is parsed twice, however deeply nested or malformed the input is.
    """
    end_offsets, open_objects, offset = {}, [], start
    for token in _TOKEN.finditer(text, start):
        if token[0] == "{":
            if open_objects:
                open_objects[-1][1].append(text[offset : token.start()] + "{}")
            offset = token.start()
            end_offsets[offset] = None
            open_objects.append((offset, []))
        elif token[0] == "}":
            object_start, fragments = open_objects.pop()
            if not PlainJson.parse(
                "".join(fragments) + text[offset : token.end()]
            ).exists():
                break
            end_offsets[object_start] = offset = token.end()
            if not open_objects:
                break
        elif len(token[0]) == 1:
            break
    return end_offsets
