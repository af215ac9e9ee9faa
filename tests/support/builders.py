"""Builders for small test inputs. All messages, addresses and the signing key are synthetic."""

import base64
import hashlib
import json
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from postsieve.operators.signatures import Trust
from postsieve.sources import tables
from postsieve.sources.tables import Table

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)
PROVIDER = "skyrelay.example"
CERT_URL = f"https://sns.test-1.{PROVIDER}/SimpleNotificationService-test.pem"

# Insecure, test-only RSA key built from two well-known Mersenne primes.
_P, _Q, _EXPONENT = 2**521 - 1, 2**607 - 1, 65537
_KEY_BYTES = 141
SIGNING_KEY = {
    "cert_url": CERT_URL,
    "modulus": (_P * _Q).to_bytes(_KEY_BYTES),
    "exponent": _EXPONENT,
}

LEGACY_EVENTS = Table(
    "legacy_events", tables.EVENTS.schema.replace("sns_message_id string,", "")
)
INPUT_TABLES = (
    *tables.STORE_TABLES,
    tables.MAILBOX_MESSAGES,
    tables.NOTIFICATION_REQUESTS,
    tables.SIGNING_KEYS,
    tables.SUBMISSION_ATTEMPTS,
    tables.UID_LOG_LINES,
    tables.SEND_LIST,
    LEGACY_EVENTS,
)
_RESULT_TYPE = pa.struct(
    dict.fromkeys(("email_address", "result", "error"), pa.string())
)
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "timestamp": pa.timestamp("us", "UTC"),
    tables.REPLIES.types["results"]: pa.list_(_RESULT_TYPE),
}


def at(**elapsed) -> datetime:
    return START_TIME + timedelta(**elapsed)


def make_arrow_table(table: Table, rows) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}),
    )


def make_df(spark, table: Table, rows):
    """Create a DataFrame from dict rows, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write every input table to ``folder``. Unspecified tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.pop(table.name, [])),
            table.path_in(folder),
        )
    assert not rows_by_table, f"Unknown tables: {list(rows_by_table)}"
    return str(folder)


def write_landing_file(folder: Path, table: Table, rows) -> None:
    """Atomically add a Parquet file to a landing directory so streams never read a partial file."""
    folder.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), folder / ".landing")
    (folder / ".landing").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def trust(spark) -> Trust:
    return Trust(make_df(spark, tables.SIGNING_KEYS, [SIGNING_KEY]), PROVIDER)


def payload(ses_message_id, *addresses, kind="Permanent", **overrides) -> dict:
    recipients = [
        {"emailAddress": address, "action": "failed", "status": "5.1.1"}
        for address in addresses
    ]
    details = {
        "bounceType": kind,
        "bounceSubType": "General",
        "timestamp": "2025-05-01T00:00:00Z",
    }
    return {
        "mail": {"messageId": ses_message_id},
        "bounce": details | {"bouncedRecipients": recipients} | overrides,
    }


def complaint(ses_message_id, *addresses, **overrides) -> dict:
    recipients = [{"emailAddress": address} for address in addresses]
    return {
        "mail": {"messageId": ses_message_id},
        "complaint": {"complainedRecipients": recipients} | overrides,
    }


def wrap_message(content, depth: int = 1):
    return (
        wrap_message({"Message": json.dumps(content)}, depth - 1) if depth else content
    )


def build_signing_string(envelope: dict) -> str | None:
    """Build the string to sign from the signed fields for the envelope's type, in alphabetical order."""
    confirmation_fields = {"SubscribeURL", "Token"}
    fields_by_type = {
        "Notification": {"Subject"},
        "SubscriptionConfirmation": confirmation_fields,
        "UnsubscribeConfirmation": confirmation_fields,
    }
    if (
        not isinstance(envelope.get("Type"), str)
        or envelope["Type"] not in fields_by_type
    ):
        return None
    signed_fields = fields_by_type[envelope["Type"]] | {
        "Message",
        "MessageId",
        "Timestamp",
        "TopicArn",
        "Type",
    }
    values = {
        name: to_text(value)
        for name, value in envelope.items()
        if name in signed_fields and value is not None
    }
    return "".join(
        f"{name}\n{value}\n"
        for name, value in sorted(values.items())
        if (name, value) != ("Subject", "")
    )


def to_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), sort_keys=True, ensure_ascii=False)


def build_signature_block(text: str, digest: str, key_bytes: int) -> int:
    """Build the padded RFC 8017 DigestInfo structure from its ASN.1 components."""

    def encode_tlv(tag: int, content: bytes) -> bytes:
        return bytes([tag, len(content)]) + content

    oid = bytes.fromhex({"sha1": "2b0e03021a", "sha256": "608648016503040201"}[digest])
    hashed = hashlib.new(digest, text.encode()).digest()
    digest_info = encode_tlv(
        0x30,
        encode_tlv(0x30, encode_tlv(0x06, oid) + encode_tlv(0x05, b""))
        + encode_tlv(0x04, hashed),
    )
    return int.from_bytes(
        b"\x01" + (b"\x00" + digest_info).rjust(key_bytes - 2, b"\xff")
    )


def make_envelope(notification_id, content, digest: str = "sha1", **fields) -> dict:
    """Build a notification with a valid signature. ``fields`` override the defaults before signing."""
    body = {
        "Type": "Notification",
        "MessageId": notification_id,
        "TopicArn": "topic",
        "Timestamp": "2025-05-01T00:00:01Z",
        "Message": json.dumps(content),
        "SigningCertURL": CERT_URL,
    } | fields
    block = build_signature_block(build_signing_string(body) or "", digest, _KEY_BYTES)
    signature = pow(block, pow(_EXPONENT, -1, (_P - 1) * (_Q - 1)), _P * _Q)
    return {
        "Signature": base64.b64encode(signature.to_bytes(_KEY_BYTES)).decode()
    } | body


def make_request(seq: int, body, label: str = "hook") -> dict:
    text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "arrival_seq": seq,
        "label": label,
        "body": text,
        "received_at": at(days=61, minutes=7 * (seq % 1000)),
    }


def notice(message_id: str | None, content, headers: str = "") -> bytes:
    """Build a plain-text email whose body contains ``content``, either a JSON payload or arbitrary text."""
    text = (
        content
        if isinstance(content, str)
        else f"Notice follows.\r\n{json.dumps(content)}\r\nEnd of notice."
    )
    id_header = f"Message-ID: {message_id}\r\n" if message_id else ""
    return f"{id_header}Subject: Delivery event\r\nFrom: relay@{PROVIDER}\r\n{headers}\r\n{text}".encode()


def make_multipart(*parts: bytes, boundary: str = "cut", headers: str = "") -> bytes:
    delimiter = f"\r\n--{boundary}".encode()
    prefix = f"{headers}Content-Type: multipart/mixed; boundary={boundary}\r\n\r\nPreamble".encode()
    return (
        prefix
        + b"".join(delimiter + b"\r\n" + part for part in parts)
        + delimiter
        + b"--\r\n"
    )


def mail(
    seq: int, raw: bytes | None, uid: int | None = None, label: str = "inbox"
) -> dict:
    uid = seq if uid is None else uid
    return {
        "arrival_seq": seq,
        "label": label,
        "uid": uid,
        "raw": raw,
        "received_at": at(days=61, minutes=seq % 1000),
    }


def make_event(event_id: int, **columns) -> dict:
    return {
        "id": event_id,
        "label": "inbox",
        "source": "imap",
        "raw_json": "{}",
        "created_at": START_TIME,
    } | columns


def ledger_row(address: str, status: str = "success", **columns) -> dict:
    return {
        "email_address": address,
        "source_bounce_type": "Permanent",
        "source_bounce_subtype": "General",
        "aws_reason": "BOUNCE",
        "status": status,
        "bounce_count": 1,
        "submitted_at": START_TIME if status == "success" else None,
        "last_attempt_at": START_TIME,
        "updated_at": START_TIME,
    } | columns


def make_attempt(seq: int, address: str, status: str, **columns) -> dict:
    return (
        ledger_row(address, status, attempt_seq=seq, attempted_at=at(hours=seq))
        | columns
    )


class Bounces:
    """Builder for stored bounce events and their recipient rows."""

    def __init__(self):
        self.events = []
        self.recipients = []
        self._ids = count(1)

    def add(
        self,
        addresses,
        kind="Transient",
        stored=START_TIME,
        subtype="General",
        diagnostic=None,
        status=None,
        **columns,
    ):
        """Add one event for an address or list of addresses. ``columns`` override the event's defaults."""
        row = (
            make_event(
                len(self.events) + 1,
                created_at=stored,
                bounce_timestamp=f"{stored:%Y-%m-%dT%H:%M:%SZ}",
            )
            | columns
        )
        self.events.append(row)
        details = {
            "bounce_type": kind,
            "bounce_subtype": subtype,
            "diagnostic_code": diagnostic,
            "status": status,
        }
        for address in [addresses] if isinstance(addresses, str) else addresses:
            keys = {
                "id": next(self._ids),
                "event_id": row["id"],
                "email_address": address,
            }
            self.recipients.append(
                keys | details | {"recipient_json": "{}", "created_at": stored}
            )
        return self

    def write(self, folder: Path, **other_tables) -> str:
        return write_tables(
            folder,
            bounce_events=self.events,
            bounce_recipients=self.recipients,
            **other_tables,
        )
