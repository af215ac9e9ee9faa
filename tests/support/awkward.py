"""Small test tables in which nearly every row is an edge case. All malformed and forged input is synthetic."""

import base64
import json
from pathlib import Path

from tests.support.builders import (
    CERT_URL,
    SIGNING_KEY,
    Bounces,
    at,
    make_attempt,
    complaint,
    make_envelope,
    make_event,
    ledger_row,
    mail,
    make_multipart,
    notice,
    payload,
    make_request,
    wrap_message,
)

SPECIAL_CHARS_TEXT = ' "quoted", back\\slash,\r\nCRLF\nLF\rCR\tünï 🚫 '

EDGE_CASE_RECIPIENTS = [
    {
        "emailAddress": " Twice@X.test ",
        "status": 550,
        "diagnosticCode": {"b": 1, "a": [True]},
    },
    {"emailAddress": "twice@x.test", "status": "ignored"},
    {"emailAddress": "two\u00a0\u2003words@x.test", "action": None},
    {"emailAddress": 12},
    {"emailAddress": "0"},
    *(
        {"emailAddress": empty_value}
        for empty_value in (None, "", " \x1f", 0, False, [], {})
    ),
    {},
    "bare@x.test",
    None,
    [{"emailAddress": "nested@x.test"}],
]

EDGE_CASE_PAYLOADS = [
    payload(
        " padded\tid ", bouncedRecipients=EDGE_CASE_RECIPIENTS, timestamp=" late\n"
    ),
    payload(0, "zero@x.test", kind="PERMANENT", timestamp=False),
    payload(None, "nameless@x.test", kind=" Permanent", bounceSubType=None),
    payload(77, "number@x.test", kind=5, bounceSubType=""),
    payload(
        77.0,
        kind=5.0,
        bouncedRecipients=[
            *EDGE_CASE_RECIPIENTS,
            {"emailAddress": 12.0, "status": [1e-07, 10**50]},
        ],
    ),
    wrap_message(payload(0.0, "fraction@x.test", timestamp=1e22)),
    payload("not-a-list", bouncedRecipients={"emailAddress": "lone@x.test"}),
    {"mail": "text", "bounce": {"other": None}},
    {"bounce": {}},
    {"bounce": [1]},
    {"bounce": None} | wrap_message(payload("behind-null", "hidden@x.test")),
    {"Bounce": {"bounceType": "Permanent"}},
    {"Message": payload("not-text", "object@x.test")},
    {"Message": json.dumps(payload("trailing", "t@x.test")) + " x"},
    {"Message": "[1]"},
    {},
    *(
        wrap_message(payload(f"depth-{depth}", f"depth{depth}@x.test"), depth)
        for depth in (1, 2, 3)
    ),
    complaint(
        " c\t1",
        "Done@x.test",
        "done@x.test",
        "watch@x.test",
        complaintFeedbackType="abuse",
    ),
    complaint("c 1", "done@x.test", complaintFeedbackType=2.50) | {"bounce": {}},
    complaint(0, complainedRecipients=EDGE_CASE_RECIPIENTS),
    complaint("c2", complainedRecipients={"emailAddress": "lone@x.test"}),
    complaint("c3", "also-bounced@x.test") | {"bounce": {"other": None}},
    *(
        wrap_message(complaint(f"c{depth}", "watch@x.test"), depth)
        for depth in (1, 2, 3)
    ),
]

EDGE_CASE_JSON = [
    "",
    " \r\n",
    "null",
    "[]",
    '"{}"',
    "} {",
    "{'bounce': {'a': 1}}",
    '{"bounce": {"a": NaN}}',
    '{"bounce": {"a": 1}',
    '{"bounce": {"a": 1}} x {"b": 2}',
    '{"bounce": {"a": 1}}, {"b": 2}',
    '{"bounce": {"a": 1}}] {}',
    '{"bounce": {"a": 1}, "bounce": {}}',
    '{"bounce": null, "b\\u006funce": {"bounceType": "Tr\\u00e4ge"}}',
]

EDGE_CASE_URLS = [
    None,
    "",
    7,
    CERT_URL.upper(),
    CERT_URL.replace("https", "HTTPS"),
    CERT_URL.replace("https", "http"),
    CERT_URL.removeprefix("https://"),
    CERT_URL.replace("//", "/"),
    CERT_URL.replace("//", "//user:word@"),
    CERT_URL.replace("example/", "example@lure.test/"),
    CERT_URL.replace("example/", "example.lure.test/"),
    CERT_URL.replace("example/", "example:8443/"),
    CERT_URL.replace("example/", "example?/"),
    CERT_URL.replace("example/", "example/up/"),
    CERT_URL.replace("test-1.", ""),
    CERT_URL.replace("test-1.", "not"),
    CERT_URL.replace("test-1", "my_bucket.files"),
]

# The fake service always throttles the first address and throttles the second one twice.
ALWAYS_THROTTLED = "busy36@x.test"
TWICE_THROTTLED = "busy531@x.test"


def make_edge_case_mail() -> list[bytes | None]:
    def make_body(name: str) -> bytes:
        return json.dumps(
            payload(name, f"{name}@bücher.test"), ensure_ascii=False
        ).encode()

    status_part = b"Content-Type: message/delivery-status\r\n\r\nReporting-MTA: dns; a\r\n\r\nnot a field {}\r\n"
    blocks = [
        "Content-Type: Message/Delivery-Status",
        "Final-Recipient: rfc822;\r\n Gone@X.test\r\nAction: FAILED\r\nStatus: 5.1.1\r\nStatus: 4.0.0",
        "Final-Recipient: rfc822; gone@x.test\r\nAction: failed\r\nStatus: 4.2.2",
        "Final-Recipient: rfc822; caf\u00e9;x@x.test\r\nAction: failed",
        "Final-Recipient: untyped@x.test\r\nAction: failed",
        "Final-Recipient: rfc822; slow@x.test\r\nAction: delayed\r\n",
    ]
    report = "\r\n\r\n".join(blocks).encode()
    return [
        None,
        b"",
        b"\r\n",
        b"no headers at all " + make_body("headless"),
        b"Subject: only headers",
        b"From someone Thu May  1 2025\nMessage-ID: <mbox@x>\n\n" + make_body("mbox"),
        b"message-id:\n\t<folded@x>\nSUBJECT: caf\xc3\xa9\n \x1c two\nSubject: second\nX-From: no\n\n"
        + make_body("folded"),
        b"Subject: =?utf-8?q?encoded?=\r\nbroken header line\r\nDate: never read\r\n\r\n"
        + make_body("broken"),
        b"Content-Type: text/plain; charset=x-unheard-of\r\n\r\n"
        + make_body("charset"),
        b"Content-Type: text/plain; charset=x-unheard-of\r\n\r\n",
        b"Content-Type: text/plain\r\n\r\nbad \xff\xed\xa0\x80 bytes "
        + make_body("bytes"),
        b"Content-Type: image/png\r\nContent-Disposition: attachment\r\n\r\n"
        + make_body("single"),
        b"Content-Transfer-Encoding: BASE64\r\nContent-Type: text/plain; charset=UTF-16\r\n\r\n"
        + base64.encodebytes(make_body("wide").decode().encode("utf-16")),
        b"Content-Transfer-Encoding: quoted-printable\r\nContent-Type: text/plain; charset=latin-1\r\n\r\ncaf=E9=\r\n!",
        make_multipart(
            b"\r\n" + make_body("doubled"),
            b"Content-Type: TEXT/HTML\r\n\r\n<p>" + make_body("doubled") + b"</p>",
        ),
        make_multipart(
            b"\r\nSee file",
            b"Content-Type: application/json\r\nContent-Disposition: ATTACHMENT\r\n\r\n"
            + make_body("file"),
        ),
        make_multipart(
            b"Content-Type: text/plain; charset=x-unheard-of\r\n\r\n",
            status_part,
            b"\r\n" + make_body("report"),
        ),
        make_multipart(
            b"Content-Type: message/rfc822\r\nContent-Disposition: attachment\r\n\r\n"
            + make_multipart(
                b"\r\n" + make_body("forward"),
                boundary="inner",
                headers="Message-ID: <inner@x>\r\n",
            )
        ),
        make_multipart(b"Content-Type: image/png\r\n\r\n{}"),
        b'\r\nDear {name}, {"note": '
        + make_body("buried")
        + b" and {{ "
        + make_body("second")
        + b" }",
        make_multipart(
            b"\r\n{ " + make_body("first"), make_multipart(report, boundary="inner")
        ),
    ]


def make_edge_case_envelopes() -> list[dict]:
    def make_bounce(name: str, **fields) -> dict:
        return make_envelope(
            name, payload(f"sent-{name}", f"{name}@x.test", "done@x.test"), **fields
        )

    confirmation = {"Token": "made-up", "SubscribeURL": "", "Subject": "not signed"}
    return [
        *(
            make_bounce(f"url{i}", SigningCertURL=url)
            for i, url in enumerate(EDGE_CASE_URLS)
        ),
        *(
            make_bounce(f"one{i}", SignatureVersion=version)
            for i, version in enumerate(("1", 1, 1.0, True, "01"))
        ),
        *(
            make_bounce(f"two{i}", digest="sha256", SignatureVersion=version)
            for i, version in enumerate(("2", None, 1.0))
        ),
        *(
            make_bounce(f"subject{i}", Subject=text)
            for i, text in enumerate((None, "", SPECIAL_CHARS_TEXT, {"z": 1, "a": 2}))
        ),
        *(
            make_bounce("id", MessageId=value)
            for value in (None, "", 0, 31, 31.0, " spaced\u3000id ")
        ),
        *(
            make_bounce("message", Message=value)
            for value in (None, 3, {"bounce": {"a": 1}})
        ),
        *(make_bounce("type", Type=value) for value in (None, "", 4, "notification")),
        make_bounce("in", Type="SubscriptionConfirmation", **confirmation),
        make_bounce("in-again", Type="SubscriptionConfirmation", Token="made-up-too"),
        make_bounce("in-forged", Type="SubscriptionConfirmation", **confirmation)
        | {"Token": "swapped"},
        make_bounce("out", Type="UnsubscribeConfirmation", **confirmation),
        *(
            make_bounce("forged", Signature=value)
            for value in (None, "", 5, "!!!", "AAAA", "A" * 188, "/" * 188)
        ),
        make_bounce("tampered") | {"TopicArn": "another"},
        make_bounce("unsigned-extra") | {"UnsubscribeURL": "anything"},
    ]


def _make_feeds() -> tuple[list[dict], list[dict]]:
    messages = [
        mail(1001, notice("<a@x>", payload("s1", "chain@x.test"))),
        mail(1003, notice("<b@x>", payload("s1", "lost@x.test", "chain@x.test"))),
        mail(1005, notice("<b@x>", payload("s2", "watch@x.test", kind="Transient"))),
        mail(1007, notice("<a@x>", "a reply without any JSON")),
        mail(1009, notice("<c@x>", "no JSON, so this takes no Message-ID")),
        mail(
            1011,
            notice(
                "<c@x>",
                payload("s3", "ignore@x.test", kind="transient", timestamp=None),
            ),
        ),
        mail(
            1013, notice("<d@x>", payload("s4", "uid@x.test")), uid=1001, label="INBOX"
        ),
        mail(1015, notice("<stored@x>", "known header, and no JSON")),
        mail(
            1017,
            notice("<e@x>", payload("stored-sent", "Known@x.test", "extra@x.test")),
        ),
        mail(
            1019,
            notice("<f@x>", payload("s5", "old-uid@x.test")),
            uid=3,
            label="elsewhere",
        ),
        mail(1021, notice("<g@x>", payload("s6", "at-cursor@x.test")), uid=10),
        mail(
            1023,
            notice("<h@x>", payload("s7", "uid-zero@x.test")),
            uid=0,
            label="never scanned",
        ),
        mail(1025, notice("stored-sent", payload("<stored@x>", "other-kind@x.test"))),
        mail(1900, notice("<late@x>", payload("s8", "late@x.test")), uid=11),
        mail(1902, notice("<a@x>", payload("s9", "late-copy@x.test"))),
    ]
    contents = [
        *make_edge_case_mail(),
        *(notice(None, content) for content in EDGE_CASE_PAYLOADS + EDGE_CASE_JSON),
    ]
    messages += [mail(1101 + 10 * i, raw) for i, raw in enumerate(contents)]

    edge_addresses = (
        "no at sign",
        ALWAYS_THROTTLED,
        TWICE_THROTTLED,
        "done@x.test",
        "failed@x.test",
        "fresh@x.test",
    )
    requests = [
        make_request(1002, make_envelope("n1", payload("s1", "chain@x.test"))),
        make_request(
            1004,
            make_envelope(
                "n1", payload("s10", *edge_addresses, "FRESH@x.test", "no at sign")
            ),
        ),
        make_request(
            1006, make_envelope("stored-note", payload("s11", "registered@x.test"))
        ),
        make_request(1008, make_envelope("n2", payload("s8", "late@x.test"))),
        make_request(1010, None),
        make_request(1901, make_envelope("n3", payload("s12", *edge_addresses))),
        make_request(1903, make_envelope("n2", payload("s13", "late-copy@x.test"))),
    ]
    bodies = [
        *EDGE_CASE_JSON,
        *make_edge_case_envelopes(),
        *(
            make_envelope(f"odd{i}", content)
            for i, content in enumerate(EDGE_CASE_PAYLOADS)
        ),
        *(make_envelope(None, None, Message=text) for text in EDGE_CASE_JSON),
        make_envelope(
            "n4", payload("s14", *edge_addresses, "FRESH@x.test", "no at sign")
        ),
    ]
    return messages, requests + [
        make_request(1100 + 6 * i, body) for i, body in enumerate(bodies)
    ]


def _make_stored_bounces() -> Bounces:
    bounces = Bounces()
    bounces.add(
        "known@x.test",
        message_id="<stored@x>",
        ses_message_id="stored-sent",
        imap_uid=3,
    )
    bounces.add([], message_id="", ses_message_id="stored-sent")
    bounces.add("ignore@x.test").add("watch@x.test").add(
        "Watch@X.test", "TRANSIENT", at(hours=72)
    )
    for hours in (0, 72, 145):
        bounces.add(
            "repeat@x.test",
            stored=at(hours=hours),
            subtype="MailboxFull",
            diagnostic="452 <a@b.c> is full.",
        )
    bounces.add("both@x.test").add("both@x.test", "permanent", subtype=None).add(
        "both@x.test", subtype=""
    )
    for bounce_type in ("Undetermined", None, " Permanent", ""):
        bounces.add("untyped@x.test", bounce_type, diagnostic=" \u2028", status="5.0.0")

    # Timestamp strings: ties, a fractional second that sorts before the whole second, empty and invalid values,
    # UTC offsets, and a DST gap.
    bounces.add(
        ["Tie@x.test", "tie@x.test"],
        "Permanent",
        diagnostic=SPECIAL_CHARS_TEXT,
        subject=SPECIAL_CHARS_TEXT,
    )
    bounces.recipients[-2]["diagnostic_code"] = "loses the tie"
    for i, text in enumerate(("2025-03-01T12:00:00Z", "2025-03-01T12:00:00.500Z", "")):
        bounces.add(
            "text-order@x.test",
            "Permanent",
            bounce_timestamp=text,
            subject=f"number {i}",
        )
    edge_timestamps = (
        "2025-02-30T00:00:00Z",
        "2025-03-31T22:00:00-05:00",
        "2025-03-05T00:00:00Z\n",
        "2025-03-05",
    )
    for text in ("", "soon", *edge_timestamps):
        bounces.add(
            f"time{len(bounces.events)}@x.test",
            "Permanent",
            bounce_timestamp=text,
            diagnostic="",
        )
    bounces.add(
        "gap@x.test",
        "Permanent",
        at(days=8, hours=2, minutes=30, microseconds=999_999),
        bounce_timestamp=None,
    )

    malformed = ("no at sign", "a@b@c.test", "ends@")
    diagnostic = "550 mx1.x.test said: e.g. no, 2nd time"
    for address in (
        "done@x.test",
        "failed@x.test",
        *malformed,
        ALWAYS_THROTTLED,
        TWICE_THROTTLED,
    ):
        bounces.add(
            address, "Permanent", at(days=1), diagnostic=diagnostic, status="5.1.1"
        )
    bounces.add("done@x.test", stored=at(days=3), label="b").add(
        "done@x.test", stored=at(days=3), label="a"
    )
    non_ascii_addresses = ["ÉCOLE@X.test", "\uffee@x.test", "😀@x.test"]
    bounces.add(
        non_ascii_addresses,
        "Permanent",
        at(days=2),
        diagnostic="550 a.b said:  x.y no, 3 time",
    )

    # A bounce spike, single-edit typos of that domain, and domains transitively linked by shared mail servers.
    bounces.add([f"user{i}@maíl.test" for i in range(40)], "Permanent", at(days=14))
    for domain in (
        "mail.test",
        "míal.test",
        "maíl.tes",
        "😀maíl.test",
        "amíl.tets",
        "maíl.testt",
        "aíl.testm",
    ):
        bounces.add(f"user@{domain}")
    for domain, server in (
        ("d", "1"),
        ("c", "1"),
        ("c", "2"),
        ("b", "2"),
        ("b", "2"),
        ("e", "3"),
        ("f", ""),
        ("g", 3),
    ):
        bounces.add(
            f"user@{domain}.test",
            raw_json=json.dumps({"bounce": {"remoteMtaIp": server}}),
        )
    bounces.add(
        ["user@b.test", "user@e.test"], raw_json='{"bounce": {"remoteMtaIp": "3"}}'
    )
    bounces.add("user@h.test", raw_json='{"bounce": {"remoteMtaIp": "3"}} trailing')

    # Payloads that confirm, correct and add to the stored recipients.
    raw_payload = {
        "bounce": {
            "bounceType": "Transient",
            "bounceSubType": "General",
            "bouncedRecipients": EDGE_CASE_RECIPIENTS,
        }
    }
    bounces.add(
        ["12", "Twice@x.test", "twice@x.test", "unlisted@x.test"],
        raw_json=json.dumps(raw_payload),
    )

    bounces.add("orphan@x.test", "Permanent").events.pop()
    return bounces


def _make_legacy_events() -> list[dict]:
    contents = [
        ("<l1@x>", "l1", payload("l1", "Old@x.test", "old@x.test", "older@x.test")),
        ("<l2@x>", "l1", payload("l1", "copy@x.test")),
        ("<l2@x>", "", payload("l2")),
        ("<stored@x>", None, payload("l3", "stored@x.test")),
        ("<stored@x>", "l4", wrap_message(payload("l4", "wrapped@x.test"))),
        (None, "l4", EDGE_CASE_PAYLOADS[0]),
    ]
    rows = [
        make_event(
            10 * i,
            imap_uid=500 + i,
            message_id=message_id,
            ses_message_id=ses_id,
            raw_json=json.dumps(content),
        )
        for i, (message_id, ses_id, content) in enumerate(contents)
    ]
    return [
        rows[0] | {"source": None},
        rows[1] | {"source": ""},
        *rows[2:],
        make_event(99, imap_uid=3, raw_json="{cut"),
    ]


def write_edge_case_tables(folder: Path) -> str:
    messages, requests = _make_feeds()
    log_lines = (
        None,
        "",
        " 12 ",
        "+30",
        "\u00a0007\r",
        "1e9",
        "99.0",
        "٩٩",
        "1_000",
        "-5",
        str(2**63),
        "12",
    )
    raw_addresses = [
        None,
        "",
        " \t",
        "DONE@x.test",
        " done@x.test\u00a0",
        "failed@x.test",
        "Watch@x.test",
    ]
    raw_addresses += ["no  at sign", "new@y.test"]
    dormant = [
        None,
        " ",
        "TWICE@x.test",
        "twice@x.test",
        "nested@x.test",
        "two words@x.test",
        "tie@x.test",
        "12",
    ]
    padded_key = SIGNING_KEY | {
        "cert_url": CERT_URL.replace("test-1.", ""),
        "modulus": b"\0" + SIGNING_KEY["modulus"],
    }
    return _make_stored_bounces().write(
        folder,
        mailbox_messages=messages,
        notification_requests=requests,
        signing_keys=[SIGNING_KEY, padded_key],
        scan_state=[
            {"label": label, "last_uid": last_uid, "updated_at": at(days=1)}
            for label, last_uid in (("inbox", 10), ("INBOX", 0), ("idle", 5))
        ],
        event_identifiers=[
            {"kind": "message_id", "value": "<stored@x>", "event_id": 2},
            {"kind": "sns_message_id", "value": "stored-note", "event_id": 999},
        ],
        suppression_ledger=[
            ledger_row(
                "done@x.test",
                submitted_at=at(days=2),
                last_attempt_at=at(days=2, milliseconds=100),
            ),
            ledger_row(
                "failed@x.test",
                "error",
                submitted_at=at(),
                last_attempt_at=at(days=2, milliseconds=700),
            ),
            ledger_row("user0@maíl.test", submitted_at=at(days=21)),
            ledger_row("user1@maíl.test", submitted_at=at(days=21, microseconds=1)),
            ledger_row("user2@maíl.test", submitted_at=None),
            ledger_row("Tie@x.test"),
        ],
        submission_attempts=[
            make_attempt(
                1,
                "flaky@x.test",
                "error",
                last_error="Call failed (try later) (Throttling): slow down",
            ),
            make_attempt(2, "flaky@x.test", "success", attempted_at=at(days=9)),
            make_attempt(3, "flaky@x.test", "success"),
            *[make_attempt(30, "flaky@x.test", "error", last_error=None)] * 2,
            make_attempt(5, "done@x.test", "error", last_error="(Code9)"),
            make_attempt(6, "failed@x.test", "success"),
            make_attempt(7, "DONE@x.test", "success"),
        ],
        legacy_events=_make_legacy_events(),
        uid_log_lines=[
            *(
                {"label": label, "line": line}
                for label in ("inbox", "INBOX", "new")
                for line in log_lines
            ),
            {"label": "junk", "line": "uid=4"},
            {"label": "negative", "line": "-4"},
            {"label": "huge", "line": str(2**63 - 1)},
        ],
        send_list=[
            {"list_name": name, "email_address": address, "added_at": added_at}
            for name, added_at in (
                ("news", None),
                ("news", None),
                ("offers", None),
                ("offers", at(days=1)),
            )
            for address in raw_addresses
        ]
        + [
            {"list_name": "old-dormant", "email_address": address}
            for address in dormant
        ],
    )
