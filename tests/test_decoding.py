"""Tests for decoding generated input. The malformed mail, JSON and text are synthetic."""

import base64
import json
import shutil
import subprocess
import sys

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from postsieve.functions.diagnostics import normalize_diagnostic
from postsieve.functions.text import normalize_whitespace, strip
from postsieve.operators.envelopes import parse_envelopes
from postsieve.operators.events import decode_mail_arrivals, decode_request_arrivals
from postsieve.operators.mail import decode_mail
from postsieve.operators.signatures import Trust, verify_signatures
from postsieve.sources.tables import (
    MAILBOX_MESSAGES,
    NOTIFICATION_REQUESTS,
    SIGNING_KEYS,
)
from tests.support.awkward import EDGE_CASE_PAYLOADS
from tests.support.builders import (
    CERT_URL,
    PROVIDER,
    make_envelope,
    make_df,
    mail,
    notice,
    payload,
    make_request,
    build_signing_string,
    trust,
    wrap_message,
)
from tests.support.compare import assert_same_rows, collect_column
from tests.support.sequential import select_columns, parse_mail, parse_request

MAIL_FRAGMENTS = [
    *(b"\r\n", b"\r\n", b"\n", b"\r", b"\r\n\r\n", b" ", b"\t", b":"),
    *(b"\xc3\xa9", b"\xff", b"\x85", b"\x0c", b"x", b"="),
    *(
        b"Subject:",
        b"\nsubject: ",
        b"\nFrom: ",
        b"From ",
        b"\r\nMessage-ID: <a>",
        b"\nDate:",
        b'{"bounce": {"a": 1}}',
    ),
    *(
        b"\nContent-Type: text/html",
        b"\nContent-Type: message/rfc822",
        b"; charset=utf-8",
        b"; charset=latin-1",
    ),
    *(
        b"\nContent-Transfer-Encoding: 8bit",
        b"\nContent-Transfer-Encoding: quoted-printable",
        b"}",
    ),
]
JSON_FRAGMENTS = [
    *'{}[],:"',
    '"Type"',
    '"x"',
    '{"Type":"a"}',
    "1",
    "-",
    "null",
    " ",
    "\n",
    "\\",
    "'",
]

few_large_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)


def generate_fuzz_inputs(fragments, rng, max_fragments):
    return [
        fragments[0][:0].join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(1_500)
    ]


@few_large_examples
@given(draw=st.randoms(use_true_random=True))
def test_malformed_mail_decoding_matches_stdlib_parser(spark, draw):
    rows = [
        mail(seq, b"X: y" * (seq % 2) + raw)
        for seq, raw in enumerate(generate_fuzz_inputs(MAIL_FRAGMENTS, draw, 14))
    ]
    columns = "arrival_seq message_id email_date subject from_header readable body_text status"
    decoded = decode_mail(make_df(spark, MAILBOX_MESSAGES, rows)).select(
        columns.split()
    )
    assert_same_rows(
        decoded, select_columns((row | parse_mail(row["raw"]) for row in rows), columns)
    )


@few_large_examples
@given(draw=st.randoms(use_true_random=True))
def test_json_strictness_matches_stdlib_parser(spark, draw):
    rows = [
        make_request(seq, body)
        for seq, body in enumerate(generate_fuzz_inputs(JSON_FRAGMENTS, draw, 5))
    ]
    columns = "arrival_seq body_status message_type"
    parsed = parse_envelopes(make_df(spark, NOTIFICATION_REQUESTS, rows)).select(
        columns.split()
    )
    assert_same_rows(
        parsed,
        select_columns((row | parse_request(row["body"], {}) for row in rows), columns),
    )


def test_whitespace_handling_matches_python(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = [
        f"{char}a{char}{char}b {char}"
        for char in (*whitespace, "\u200b", "\ufeff", "\u180e", "\0")
    ]
    df = spark.createDataFrame(zip(texts), "text string").select(
        "text", normalize_whitespace("text"), strip("text")
    )
    assert {tuple(row) for row in df.collect()} == {
        (text, " ".join(text.split()), text.strip()) for text in texts
    }


def test_large_mail_is_not_truncated(spark):
    addresses = [f"user{i % 20_000}@x.test" for i in range(30_000)]
    headers = (
        "Received: from somewhere\r\n" * 20_000
        + "Date: first"
        + "\r\n more" * 20_000
        + "\r\n"
    )
    large_mail = mail(1, notice("<a>", payload("s", *addresses), headers))
    arrival = decode_mail_arrivals(
        make_df(spark, MAILBOX_MESSAGES, [large_mail])
    ).first()
    assert (arrival.recipient_count, arrival.email_date) == (
        20_000,
        "first" + " more" * 20_000,
    )


def test_valid_json_exceeding_spark_parser_limits_is_fully_parsed(spark):
    extras = [{"note": "x" * 21_000_000}, {"serial": 10**1_200}, {"k" * 60_000: 1}]
    bounces = [payload(f"s{i}", "a@x.test") | extra for i, extra in enumerate(extras)]
    mails = [
        mail(seq, notice(None, wrap_message(bounce, seq)))
        for seq, bounce in enumerate(bounces)
    ]
    requests = [
        make_request(seq, make_envelope(f"n{seq}", bounce) | extras[1])
        for seq, bounce in enumerate(bounces)
    ]
    for arrivals in (
        decode_mail_arrivals(make_df(spark, MAILBOX_MESSAGES, mails)),
        decode_request_arrivals(
            make_df(spark, NOTIFICATION_REQUESTS, requests), trust(spark)
        ),
    ):
        rows = sorted(
            arrivals.select(
                "arrival_seq", "rejection", "addresses", "raw_json"
            ).collect()
        )
        assert [(row.rejection, row.addresses) for row in rows] == [
            (None, ["a@x.test"])
        ] * 3
        assert [
            json.loads(row.raw_json) == bounce for row, bounce in zip(rows, bounces)
        ] == [True] * 3


def test_both_parsers_agree_on_edge_case_payloads(spark):
    def decode_payloads(extra):
        rows = [
            mail(seq, notice(None, content | extra))
            for seq, content in enumerate(EDGE_CASE_PAYLOADS)
        ]
        decoded = decode_mail_arrivals(make_df(spark, MAILBOX_MESSAGES, rows)).drop(
            "raw_json", "raw_body", "rejected_input"
        )
        return sorted(decoded.collect(), key=lambda row: row.arrival_seq)

    assert decode_payloads({"unread": 1}) == decode_payloads({"unread": 1.5})


def test_pathological_values_in_any_field_do_not_fail_job(spark):
    values = [
        "1e999",
        "-1e-999",
        "9" * 60,
        "0." + "0" * 50 + "1",
        "0.00000001",
        "-0.0",
        '"\\ud800\\u0000"',
    ]
    values += ["[" * depth + "]" * depth for depth in (900, 100_000)]
    entry = ", ".join(
        f'"{key}": VALUE'
        for key in ("emailAddress", "action", "status", "diagnosticCode")
    )
    bounce = f'"bounceType": VALUE, "timestamp": VALUE, "bouncedRecipients": [VALUE, {{{entry}}}]'
    template = (
        f'{{"Message": VALUE, "mail": {{"messageId": VALUE}}, "bounce": {{{bounce}}}}}'
    )
    rows = [
        mail(seq, notice(None, template.replace("VALUE", value)))
        for seq, value in enumerate(values)
    ]
    rows.append(mail(len(rows), b"Content-Type: message/rfc822\n\n" * 5_000))
    arrivals = sorted(
        decode_mail_arrivals(make_df(spark, MAILBOX_MESSAGES, rows)).collect(),
        key=lambda row: row.arrival_seq,
    )
    assert [row.rejection for row in arrivals] == [None] * 8 + [
        "non_json",
        "unreadable",
    ]


def test_large_diagnostic_is_fully_normalized(spark):
    words = ["x" * 200_000, "." * 200_000, *["word"] * 50_000]
    df = spark.createDataFrame(
        [(" ".join([*words, "a@b", "a.b1", "..b"]),)], "text string"
    )
    assert df.select(normalize_diagnostic("text")).first()[0] == " ".join(
        [*words, "<addr>", "<n>", "<host>"]
    )


@pytest.mark.skipif(not shutil.which("openssl"), reason="needs the openssl command")
@pytest.mark.parametrize(("version", "digest"), [("1", "-sha1"), ("2", "-sha256")])
def test_verifies_openssl_signatures(spark, tmp_path, version, digest):
    def run_openssl(*args, text=b""):
        return subprocess.run(
            ["openssl", *args], input=text, capture_output=True, check=True
        ).stdout

    # Generate a temporary key for this test.
    key_path = str(tmp_path / "key.pem")
    run_openssl("genrsa", "-out", key_path, "2048")
    modulus = bytes.fromhex(
        run_openssl("rsa", "-in", key_path, "-noout", "-modulus")
        .decode()
        .partition("=")[2]
    )
    body = make_envelope(
        "n", payload("s", "ü@x.test"), SignatureVersion=version, Subject="Grüße"
    )
    signature = run_openssl(
        "dgst", digest, "-sign", key_path, text=build_signing_string(body).encode()
    )
    body["Signature"] = base64.b64encode(signature).decode()

    reformatted = json.dumps(body, indent=3, sort_keys=True, ensure_ascii=False)
    bodies = [
        body,
        reformatted,
        body | {"Subject": "Grüsse"},
        body | {"SignatureVersion": str(3 - int(version))},
    ]
    requests = make_df(
        spark,
        NOTIFICATION_REQUESTS,
        [make_request(seq, body) for seq, body in enumerate(bodies)],
    )
    keys = make_df(
        spark,
        SIGNING_KEYS,
        [{"cert_url": CERT_URL, "modulus": modulus, "exponent": 65537}],
    )
    verdicts = collect_column(
        verify_signatures(parse_envelopes(requests), Trust(keys, PROVIDER)), "verdict"
    )
    assert verdicts == ["valid", "valid", "bad_signature", "bad_signature"]
