"""Reference implementation of the feed jobs: plain Python, row by row, and independent of the library under test."""

import base64
import email
import hashlib
import json
from collections import defaultdict
from functools import cache, cached_property
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from tests.support.builders import (
    PROVIDER,
    to_text,
    build_signature_block,
    build_signing_string,
)

IDENTIFIER_KINDS = ("message_id", "ses_message_id", "sns_message_id", "imap_uid")
HEADERS = {
    "message_id": "message-id",
    "email_date": "date",
    "subject": "subject",
    "from_header": "from",
}
INVALID_JSON = object()


def select_columns(rows, columns: str) -> list[dict]:
    return [{name: row.get(name) for name in columns.split()} for row in rows]


def group_by(rows, *key_columns) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def parse_strict_json(text: str):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return INVALID_JSON


def typed_or_default(expected_type: type, value, default=None):
    return value if isinstance(value, expected_type) else default


def normalize_whitespace(value) -> str:
    return " ".join(to_text(value or "").split())


def is_permanent(row: dict) -> bool:
    return (row.get("bounce_type") or "").lower() == "permanent"


def unwrap_message(document: dict) -> dict:
    inner_message = parse_strict_json(
        typed_or_default(str, document.get("Message"), "")
    )
    return (
        document
        if "bounce" in document
        else typed_or_default(dict, inner_message, document)
    )


def extract_bounce_fields(document) -> dict:
    """Return the fields of a bounce payload, or an empty dict if the document is not a bounce."""
    bounce = typed_or_default(dict, typed_or_default(dict, document, {}).get("bounce"))
    if not bounce:
        return {}
    entries = [
        entry
        for entry in typed_or_default(list, bounce.get("bouncedRecipients"), [])
        if isinstance(entry, dict)
    ]
    addresses = [
        normalize_whitespace(entry.get("emailAddress")).lower() for entry in entries
    ]
    return {
        "sent_mail": normalize_whitespace(
            typed_or_default(dict, document.get("mail"), {}).get("messageId")
        ),
        "bounce_timestamp": normalize_whitespace(bounce.get("timestamp")),
        "bounce_type": to_text(bounce.get("bounceType")),
        "bounce_subtype": to_text(bounce.get("bounceSubType")),
        "raw_json": to_text(document),
        "addresses": addresses,
        "listed_recipients": len(entries),
        "entries": {
            address: entries[addresses.index(address)]
            for address in addresses
            if address
        },
    }


def body_text(raw: bytes) -> str | None:
    message = email.message_from_bytes(raw)
    reports = (
        part
        for part in message.walk()
        if part.get_content_type() == "message/delivery-status"
    )
    report_part_ids = {id(block) for report in reports for block in report.walk()}
    leaf_parts = [
        part
        for part in message.walk()
        if not part.is_multipart() and id(part) not in report_part_ids
    ]
    text_types = ("text/plain", "text/html", "application/json")
    inline_parts = (
        part for part in leaf_parts if part.get_content_disposition() != "attachment"
    )
    body_parts = (
        [part for part in inline_parts if part.get_content_type() in text_types]
        if message.is_multipart()
        else leaf_parts
    )
    try:
        return "\n".join(
            str(content, part.get_content_charset("utf-8"), "replace")
            for part in body_parts
            if (content := part.get_payload(decode=True))
        )
    except LookupError:
        return None


def parse_mail(raw: bytes | None) -> dict:
    if not raw:
        return {"status": "unreadable", "readable": False}
    message = email.message_from_bytes(raw)
    text = body_text(raw)
    row = {
        column: normalize_whitespace(str(message.get(name, "")))
        for column, name in HEADERS.items()
    }
    row |= {"body_text": text, "readable": text is not None}
    if text is None:
        return row | {"status": "unreadable"}
    document = typed_or_default(
        dict, parse_strict_json("{" + text.partition("{")[2].rpartition("}")[0] + "}")
    )
    row["payload"] = unwrap_message(unwrap_message(document or {}))
    fields = extract_bounce_fields(row["payload"])
    return (
        row
        | fields
        | {"status": "bounce" if fields else "non_bounce" if document else "non_json"}
    )


def first_matching_check(**checks) -> str:
    return next(name for name, check in checks.items() if check())


def url_verdict(url: str | None) -> str:
    parts = urlsplit(url or "")
    labels = (parts.hostname or "").split(".")
    return first_matching_check(
        missing=lambda: not url,
        bad_scheme=lambda: parts.scheme != "https",
        bad_host=lambda: labels[0] != "sns" or labels[-2:] != PROVIDER.split("."),
        bad_path=lambda: not parts.path.startswith("/SimpleNotificationService-"),
        ok=lambda: True,
    )


def has_valid_signature(text: str, signature: str, digest: str, key: dict) -> bool:
    try:
        signature_int = int.from_bytes(base64.b64decode(signature, validate=True))
    except ValueError:
        return False
    modulus = int.from_bytes(key["modulus"])
    expected = build_signature_block(
        text, digest.replace("-", "").lower(), (modulus.bit_length() + 7) // 8
    )
    return pow(signature_int, key["exponent"], modulus) == expected


def parse_request(body: str | None, keys: dict) -> dict:
    envelope = parse_strict_json(body or "")
    if not isinstance(envelope, dict):
        status = (
            "empty"
            if not body
            else "not_json" if envelope is INVALID_JSON else "not_object"
        )
        return {"body_status": status, "route": "bad_body"}
    string_fields = {
        name: value for name, value in envelope.items() if isinstance(value, str)
    }
    message_type, url, signature, message = map(
        string_fields.get, ("Type", "SigningCertURL", "Signature", "Message")
    )
    signing_string = build_signing_string(envelope)
    digest = (
        "SHA-1" if to_text(envelope.get("SignatureVersion", 1)) == "1" else "SHA-256"
    )
    verdict = first_matching_check(
        missing_fields=lambda: not (url and signature),
        bad_url=lambda: url_verdict(url) != "ok",
        unknown_key=lambda: url not in keys,
        unsupported_type=lambda: signing_string is None,
        valid=lambda: has_valid_signature(signing_string, signature, digest, keys[url]),
        bad_signature=lambda: True,
    )
    document = parse_strict_json(message or "")
    fields = extract_bounce_fields(unwrap_message(typed_or_default(dict, document, {})))
    content_route = first_matching_check(
        confirmation=lambda: message_type == "SubscriptionConfirmation",
        unsupported_type=lambda: message_type != "Notification",
        message_not_string=lambda: message is None,
        message_not_json=lambda: document is INVALID_JSON,
        message_not_object=lambda: not isinstance(document, dict),
        non_bounce=lambda: not fields,
        accepted=lambda: True,
    )
    return fields | {
        "body_status": "ok",
        "payload": unwrap_message(typed_or_default(dict, document, {})),
        "message_type": message_type,
        "sns_message_id": normalize_whitespace(envelope.get("MessageId")),
        "topic_arn": string_fields.get("TopicArn"),
        "subject": string_fields.get("Subject"),
        "sent_at": string_fields.get("Timestamp"),
        "message": message,
        "cert_url": url,
        "token": string_fields.get("Token"),
        "subscribe_url": string_fields.get("SubscribeURL"),
        "supported": signing_string is not None,
        "signing_string": signing_string,
        "digest": digest,
        "verdict": verdict,
        "content_route": content_route,
        "route": content_route if verdict == "valid" else "bad_signature",
    }


def identifiers(event: dict) -> list[tuple[str, str]]:
    return [
        (kind, str(event[kind]))
        for kind in IDENTIFIER_KINDS
        if event.get(kind) not in (None, "")
    ]


def recipients(events) -> list[dict]:
    return [
        event
        | {"email_address": address, "recipient_json": to_text(entry)}
        | {"diagnostic_code": to_text(entry.get("diagnosticCode"))}
        | {name: to_text(entry.get(name)) for name in ("action", "status")}
        for event in events
        for address, entry in event["entries"].items()
    ]


def get_expected_service_error(address: str) -> str | None:
    """Return the fake suppression service's expected error code for an address, or None on success."""
    if " " in address or address.count("@") != 1:
        return "BadRequestException"
    return (
        "TooManyRequestsException"
        if hashlib.sha256(address.encode()).digest()[0] in (7, 8, 9)
        else None
    )


@cache
class Feeds:
    """The decoded input feeds from a single data directory."""

    def __init__(self, folder: str):
        self.folder = folder

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def suppressed(self) -> set[str]:
        return {
            row["email_address"]
            for row in self.table("suppression_ledger")
            if row["status"] == "success"
        }

    @cached_property
    def mail(self) -> list[dict]:
        return [row | parse_mail(row["raw"]) for row in self.table("mailbox_messages")]

    @cached_property
    def requests(self) -> list[dict]:
        keys = {key["cert_url"]: key for key in self.table("signing_keys")}
        return [
            row | parse_request(row["body"], keys)
            for row in self.table("notification_requests")
        ]

    @property
    def envelopes(self) -> list[dict]:
        return [row for row in self.requests if row["body_status"] == "ok"]

    @property
    def new_mail(self) -> list[dict]:
        cursors = {row["label"]: row["last_uid"] for row in self.table("scan_state")}
        return [row for row in self.mail if row["uid"] > cursors.get(row["label"], 0)]

    @property
    def mail_events(self) -> list[dict]:
        return [
            _build_event(
                row, source="imap", imap_uid=row["uid"], raw_body=row["body_text"]
            )
            for row in self.new_mail
            if row["status"] == "bounce"
        ]

    @property
    def request_events(self) -> list[dict]:
        return [
            _build_event(row, source="sns", raw_body=row["message"], from_header="")
            | {"subject": row["subject"] or "", "email_date": row["sent_at"] or ""}
            for row in self.requests
            if row["route"] == "accepted"
        ]

    @property
    def events(self) -> list[dict]:
        return self.mail_events + self.request_events

    @cached_property
    def stored(self) -> set[tuple[str, str]]:
        registered = {
            (row["kind"], row["value"]) for row in self.table("event_identifiers")
        }
        return registered.union(*map(identifiers, self.table("bounce_events")))

    def judged(self, events: list[dict]) -> list[dict]:
        """Assign deduplication outcomes in arrival order, checking against the store and previously accepted events."""
        owner_by_key, result = {}, []
        for event in sorted(events, key=lambda event: event["arrival_seq"]):
            event_keys = identifiers(event)
            conflicting_seqs = [
                owner_by_key[key] for key in event_keys if key in owner_by_key
            ]
            if self.stored.intersection(event_keys):
                result.append(event | {"outcome": "stored"})
            elif conflicting_seqs:
                result.append(
                    event
                    | {"outcome": "duplicate", "duplicate_of": min(conflicting_seqs)}
                )
            else:
                owner_by_key |= dict.fromkeys(event_keys, event["arrival_seq"])
                counts = {
                    "identifier_count": len(event_keys),
                    "recipient_count": len(event["entries"]),
                }
                result.append(
                    event
                    | counts
                    | {"outcome": "accepted", "event_id": event["arrival_seq"]}
                )
        return result

    def accepted(self, events: list[dict]) -> list[dict]:
        return [
            event for event in self.judged(events) if event["outcome"] == "accepted"
        ]


def _build_event(row: dict, **overrides) -> dict:
    event = (
        row
        | overrides
        | {"ses_message_id": row["sent_mail"], "created_at": row["received_at"]}
    )
    return event | {
        kind: None for kind in IDENTIFIER_KINDS if event.get(kind, "") == ""
    }
