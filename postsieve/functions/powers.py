"""Modular exponentiation of large non-secret integers, which dominates the cost of signature verification.

The OpenSSL library already loaded by ``hashlib`` is several times faster than Python's built-in ``pow``. If the
interpreter does not expose it, this module falls back to ``pow``, which gives the same results.
"""

import ctypes
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from ctypes import c_char_p, c_int, c_void_p
from importlib import import_module

from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# The return type and argument types of each OpenSSL function used here.
_PROTOTYPES = {
    "BN_new": (c_void_p, ()),
    "BN_free": (None, (c_void_p,)),
    "BN_CTX_new": (c_void_p, ()),
    "BN_CTX_free": (None, (c_void_p,)),
    "BN_bin2bn": (c_void_p, (c_char_p, c_int, c_void_p)),
    "BN_bn2binpad": (c_int, (c_void_p, c_char_p, c_int)),
    "BN_mod_exp": (c_int, (c_void_p,) * 5),
}


def plain_power(base: bytes, exponent: int, modulus: bytes) -> bytes:
    """Return ``base ** exponent % modulus`` as big-endian bytes, padded to the length of the modulus.

    The exponent must be a positive 64-bit integer and the modulus must be greater than 0.
    """
    return pow(int.from_bytes(base), exponent, int.from_bytes(modulus)).to_bytes(
        len(modulus)
    )


@contextmanager
def fastest_power() -> Iterator[Callable[[bytes, int, bytes], bytes]]:
    """Yield the fastest available equivalent of ``plain_power``. Not thread-safe, and only valid inside the context."""
    if (openssl := _load_openssl()) is None:
        yield plain_power
        return

    with ExitStack() as stack:

        def allocate(new: Callable, free: Callable) -> int:
            if not (pointer := new()):
                raise MemoryError("OpenSSL could not allocate a number")
            stack.callback(free, pointer)
            return pointer

        bn_ctx = allocate(openssl.BN_CTX_new, openssl.BN_CTX_free)
        result, *operands = (
            allocate(openssl.BN_new, openssl.BN_free) for _ in range(4)
        )

        def mod_exp(base: bytes, exponent: int, modulus: bytes) -> bytes:
            values = (base, exponent.to_bytes(8), modulus)
            output_buffer = ctypes.create_string_buffer(len(modulus))
            succeeded = (
                all(
                    openssl.BN_bin2bn(value, len(value), bignum)
                    for value, bignum in zip(values, operands)
                )
                and openssl.BN_mod_exp(result, *operands, bn_ctx)
                and openssl.BN_bn2binpad(result, output_buffer, len(modulus))
                == len(modulus)
            )
            return (
                output_buffer.raw if succeeded else plain_power(base, exponent, modulus)
            )

        yield mod_exp


def _load_openssl() -> ctypes.CDLL | None:
    try:
        openssl = ctypes.CDLL(import_module("_hashlib").__file__)
        for name, types in _PROTOTYPES.items():
            function = getattr(openssl, name)
            function.restype, function.argtypes = types
    except (ImportError, AttributeError, OSError):
        return None
    return openssl
