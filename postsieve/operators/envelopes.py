"""Decoding of webhook request bodies."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from postsieve.functions.text import normalize_whitespace, null_to_empty
from postsieve.functions.variants import read_json
from postsieve.operators.frames import prevent_filter_pushdown, first_match
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# The envelope fields covered by the signature, in signing order.
NOTIFICATION_FIELDS = (
    "Message",
    "MessageId",
    "Subject",
    "Timestamp",
    "TopicArn",
    "Type",
)
CONFIRMATION_FIELDS = (
    "Message",
    "MessageId",
    "SubscribeURL",
    "Timestamp",
    "Token",
    "TopicArn",
    "Type",
)

STRING_FIELDS = {
    "message_type": "Type",
    "topic_arn": "TopicArn",
    "subject": "Subject",
    "sent_at": "Timestamp",
    "message": "Message",
    "signature": "Signature",
    "cert_url": "SigningCertURL",
    "token": "Token",
    "subscribe_url": "SubscribeURL",
}


def parse_envelopes(requests: DataFrame) -> DataFrame:
    """Add ``body_status`` ('empty', 'not_json', 'not_object' or 'ok') and the envelope's fields.

    A field is null if it is missing or not a string. ``sns_message_id`` is whitespace-normalized, and '' if missing.
    ``signed`` holds the text of every field that a signature may cover.
    """
    parsed = read_json(requests, "body", _envelope_fields).withColumns(
        _envelope_columns()
    )
    string_exprs = (f"strings.{key} AS {name}" for name, key in STRING_FIELDS.items())
    return parsed.selectExpr("* EXCEPT (strings, json_status)", *string_exprs)


def parse_well_formed_envelopes(requests: DataFrame) -> DataFrame:
    """Parse requests and keep those whose body is a JSON object."""
    return prevent_filter_pushdown(parse_envelopes(requests)).where(
        "body_status = 'ok'"
    )


def _envelope_fields(envelope) -> dict:
    return {
        "sns_message_id": envelope["MessageId"].text_or_empty(),
        "strings": envelope.strings(STRING_FIELDS.values()),
        "signed": envelope.texts(sorted({*NOTIFICATION_FIELDS, *CONFIRMATION_FIELDS})),
        "has_signature_version": envelope["SignatureVersion"].exists(),
        "signature_version": envelope["SignatureVersion"].text(),
    }


@cache
def _envelope_columns() -> dict[str, Column]:
    is_object = col("json_status").isin("empty", "object")
    return {
        "body_status": first_match(
            {"empty": null_to_empty("body") == "", "ok": is_object}, col("json_status")
        ),
        "sns_message_id": when(is_object, normalize_whitespace("sns_message_id")),
    }
