"""Test peak memory usage of the Arrow UDFs on large batches. All mail, JSON, keys and signatures are synthetic."""

import json
import tracemalloc
from inspect import isgeneratorfunction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from postsieve.functions import mime, rsa
from postsieve.operators.envelopes import parse_envelopes

MAX_BYTES = 3 << 20


@pytest.fixture
def run_helper(spark, monkeypatch):
    """Return a function that runs the last created Arrow UDF on one batch and returns its results and peak memory."""
    captured_funcs = []
    original_arrow_udf = arrow_udf

    def capture_arrow_udf(func, return_type):
        captured_funcs.append(func)
        return original_arrow_udf(func, return_type)

    def profile_udf(*values: list) -> tuple[list, int]:
        func = captured_funcs[-1]
        columns = tuple(map(pa.array, values))
        tracemalloc.start()
        try:
            results = (
                list(func(iter([columns])))
                if isgeneratorfunction(func)
                else [func(*columns)]
            )
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        return pa.chunked_array(results).to_pylist(), peak_bytes

    monkeypatch.setattr(F, "arrow_udf", capture_arrow_udf)
    return profile_udf


def test_large_mail_batch_is_decoded_within_memory_limit(run_helper):
    bodies = [f"{i} " + "\xe9" * 20_000 for i in range(500)]
    messages = [
        b"Content-Type: text/plain; charset=latin-1\n\n" + body.encode("latin-1")
        for body in bodies
    ]
    mime.decode_body(col("raw"))
    decoded, peak_bytes = run_helper([None, *messages])
    assert decoded == [None, *bodies]
    assert peak_bytes < MAX_BYTES


def test_large_json_batch_is_reparsed_within_memory_limit(spark, run_helper):
    messages = [f"{i} " + "x" * 20_000 for i in range(500)]
    parse_envelopes(spark.createDataFrame([], "body string"))
    parsed, peak_bytes = run_helper(
        [
            None,
            *(json.dumps({"Message": message, "score": 0.5}) for message in messages),
        ]
    )
    assert [fields and fields["strings"]["Message"] for fields in parsed] == [
        None,
        *messages,
    ]
    assert peak_bytes < MAX_BYTES


def test_large_signature_batch_is_verified_within_memory_limit(run_helper):
    digests = [i.to_bytes(20) for i in range(10_000)]
    # With an RSA exponent of 1, the signature equals the padded digest block.
    signatures = [
        b"\0\1" + (b"\0" + rsa.DIGEST_INFO[20] + digest).rjust(254, b"\xff")
        for digest in digests
    ]
    signatures[-2:] = None, signatures[0]
    rsa.signature_matches(col("signature"), col("digest"), "modulus", "exponent")
    matches, peak_bytes = run_helper(
        signatures, digests, [b"\xff" * 256] * 10_000, [1] * 10_000
    )
    assert matches == [True] * 9_998 + [False, False]
    assert peak_bytes < MAX_BYTES
