"""Headers and readable text of RFC 822 messages.

Headers, and bodies that need no decoding, are read by built-in expressions. Only mail with several parts, a transfer
encoding or another charset crosses to Python's ``email`` package.
"""

import email
import re
from collections.abc import Iterator
from email.message import Message
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    decode,
    is_valid_utf8,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    when,
)

from postsieve.functions.sliced import OBJECT_SLICE_BYTES, sliced_udf
from postsieve.functions.text import normalize_whitespace
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# The types of part that can hold a bounce notice.
TEXT_TYPES = ("text/plain", "text/html", "application/json")
REPORT_TYPE = "message/delivery-status"
REPORT_FIELDS = {"recipient": "Final-Recipient", "action": "Action", "status": "Status"}

_LINE = r"[^\r\n]*+"
_LINE_END = r"(?:\r\n|\r|\n)"
_HEADER_BLOCK = rf"\A(?:(?:[!-9;-~]*+:|[ \t]|From ){_LINE}{_LINE_END}?+)*+{_LINE_END}?+"
_PLAIN_TYPE = (
    r'(?i)\A(?:(?:text|application)/[a-z-]+(?:; ?charset=(?:utf-8|"utf-8"))?)?\z'
)
_PLAIN_ENCODING = r"(?i)\A(?:7bit|8bit|binary)?\z"
_SURROGATE = re.compile(r"[\ud800-\udfff]")


def header_block(raw: Column | str) -> Column:
    """A message up to its body: the top-level header lines and the blank line, with one character per byte."""
    return regexp_extract(decode(raw, "ISO-8859-1"), _HEADER_BLOCK, 0)


def extract_header(block: Column | str, name: str) -> Column:
    """The first header of that name, unfolded and cleaned; '' if there is none. Non-ASCII bytes become U+FFFD."""
    lines = concat(lit("\n"), block)
    value = regexp_extract(
        lines, rf"[\r\n](?i){name}:({_LINE}(?:{_LINE_END}[ \t]{_LINE})*+)", 1
    )
    return normalize_whitespace(regexp_replace(value, r"[^\x00-\x7f]", "\ufffd"))


def extract_plain_body(raw: str, block: str) -> Column:
    """The body of a single-part mail that is unencoded, valid UTF-8; null for any other mail.

    An mbox "From " line among the headers may belong to the body, so such mail is left to the full parser too.
    """
    body = substr(raw, length(block) + 1).cast("string")
    is_plain = (
        extract_header(block, "Content-Transfer-Encoding").rlike(_PLAIN_ENCODING)
        & extract_header(block, "Content-Type").rlike(_PLAIN_TYPE)
        & ~col(block).contains("From ")
        & is_valid_utf8(body)
    )
    return when(is_plain, body)


def decode_body(raw: Column) -> Column:
    """The readable text of any mail; null where the mail is null or cannot be decoded."""

    def decode_batch(messages: pa.Array) -> pa.Array:
        decode_once = cache(_extract_text)
        return pa.array(
            [
                decode_once(message) if message else None
                for message in messages.to_pylist()
            ],
            pa.string(),
        )

    return sliced_udf(decode_batch, "string", OBJECT_SLICE_BYTES)(raw)


def extract_report_blocks(raw: Column | str) -> Column:
    """The ``recipient``, ``action`` and ``status`` field of each block in a mail's delivery reports (RFC 3464)."""
    block = pa.struct(dict.fromkeys(REPORT_FIELDS, pa.string()))

    def read_batch(messages: pa.Array) -> pa.Array:
        return pa.array(
            [list(_parse_report_blocks(message)) for message in messages.to_pylist()],
            pa.list_(block),
        )

    return arrow_udf(
        read_batch, "array<struct<recipient: string, action: string, status: string>>"
    )(raw)


def _parse_report_blocks(raw: bytes) -> Iterator[dict[str, str]]:
    if REPORT_TYPE.encode() in raw.lower():
        for part in email.message_from_bytes(raw).walk():
            if part.get_content_type() == REPORT_TYPE:
                for block in part.get_payload():
                    yield {
                        name: str(block.get(field, ""))
                        for name, field in REPORT_FIELDS.items()
                    }


def _extract_text(raw: bytes) -> str | None:
    try:
        message = email.message_from_bytes(raw)
        leaves = _iter_text_parts(message) if message.is_multipart() else [message]
        bodies = (
            (leaf.get_payload(decode=True), leaf.get_content_charset() or "utf-8")
            for leaf in leaves
        )
        text = "\n".join(
            body.decode(charset, "replace") for body, charset in bodies if body
        )
    except (LookupError, ValueError, RecursionError):
        return None
    return _SURROGATE.sub("\ufffd", text)


def _iter_text_parts(part: Message) -> Iterator[Message]:
    if not part.is_multipart():
        if (
            part.get_content_type() in TEXT_TYPES
            and part.get_content_disposition() != "attachment"
        ):
            yield part
    elif part.get_content_type() != "message/delivery-status":
        for child in part.get_payload():
            yield from _iter_text_parts(child)
