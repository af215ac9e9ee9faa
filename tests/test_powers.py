"""Tests that modular exponentiation for signature checks gives the same results with or without OpenSSL acceleration."""

from hypothesis import example, given, settings
from hypothesis import strategies as st

from postsieve.functions import powers

NUMBERS = st.binary(max_size=4) | st.binary(min_size=128, max_size=384)
EXPONENTS = st.sampled_from([1, 3, 65537]) | st.integers(1, 2**63 - 1)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.tuples(NUMBERS, EXPONENTS, NUMBERS.filter(any)), min_size=1, max_size=3)
)
@example(
    [
        (b"", 3, b"\x01"),
        (b"\x09", 2, b"\x00\x04"),
        (b"\xff" * 256, 65537, b"\xff" * 256),
        (b"\x01", 1, b"\x02"),
    ]
)
def test_mod_pow_matches_python_including_even_moduli_and_leading_zeros(cases):
    with powers.fastest_power() as mod_pow:
        assert [mod_pow(*case) for case in cases] == [
            powers.plain_power(*case) for case in cases
        ]


def test_falls_back_to_python_when_openssl_function_is_missing(monkeypatch):
    monkeypatch.setitem(powers._PROTOTYPES, "BN_no_such_function", (None, ()))
    with powers.fastest_power() as mod_pow:
        assert mod_pow is powers.plain_power and mod_pow(
            b"\x04", 13, (497).to_bytes(3)
        ) == (445).to_bytes(3)
