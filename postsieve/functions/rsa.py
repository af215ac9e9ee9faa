"""RSA PKCS #1 v1.5 signature verification (RFC 8017, section 8.2.2).

Spark computes the digest, so only the digest, the signature and the key are sent to the Python worker.
"""

from collections.abc import Callable
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column

from postsieve.functions.powers import fastest_power
from postsieve.functions.sliced import OBJECT_SLICE_BYTES, sliced_udf
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# DER-encoded DigestInfo prefixes for SHA-1 and SHA-256, keyed by digest length (RFC 8017, section 9.2).
DIGEST_INFO = {
    20: bytes.fromhex("3021300906052b0e03021a05000414"),
    32: bytes.fromhex("3031300d060960864801650304020105000420"),
}


def signature_matches(
    signature: Column, digest: Column, modulus: Column | str, exponent: Column | str
) -> Column:
    """Return whether the signature is valid for the digest and public key. Any null input yields false."""

    def check_batch(
        signatures: pa.Array, digests: pa.Array, moduli: pa.Array, exponents: pa.Array
    ) -> pa.Array:
        rows = zip(
            signatures.to_pylist(),
            digests.to_pylist(),
            moduli.to_pylist(),
            exponents.to_pylist(),
        )
        with fastest_power() as power:
            verify_cached = cache(partial(_verify, power))
            return pa.array(
                [None not in row and verify_cached(*row) for row in rows], pa.bool_()
            )

    return sliced_udf(check_batch, "boolean", OBJECT_SLICE_BYTES)(
        signature, digest, modulus, exponent
    )


def _verify(
    power: Callable, signature: bytes, digest: bytes, modulus: bytes, exponent: int
) -> bool:
    """Verify a signature against the full expected block. Parsing the padding instead risks accepting forgeries."""
    modulus = modulus.lstrip(b"\0")
    digest_info = DIGEST_INFO[len(digest)] + digest
    padding_length = len(modulus) - len(digest_info) - 3
    if (
        padding_length < 8
        or exponent < 1
        or len(signature) != len(modulus)
        or signature >= modulus
    ):
        return False
    expected_block = b"\0\1" + b"\xff" * padding_length + b"\0" + digest_info
    return power(signature, exponent, modulus) == expected_block
