"""Tests on synthetic text that JSON extraction matches a brute-force parse at every brace and runs in linear time."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsieve.functions.plain_json import build_strict_decoder
from postsieve.operators.salvage import _extract_unwrapped_objects

FRAGMENTS = [
    "{",
    "}",
    "{}",
    '{"a":',
    '"a"',
    '"',
    "\\",
    '\\"',
    ":",
    ",",
    "1",
    "[",
    "]",
    " ",
    "\n",
    "NaN",
    '{"b":"{}"}',
]
BOUNCE = '{"bounce": {"bounceType": "Permanent"}}'


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_extracted_objects_match_brute_force_parsing(text):
    expected, offset = [], 0
    while (start := text.find("{", offset)) >= 0:
        try:
            _, offset = build_strict_decoder().raw_decode(text, start)
            expected.append(text[start:offset])
        except ValueError:
            offset = start + 1
    assert _extract_unwrapped_objects(text) == expected


@pytest.mark.parametrize("unit", ['{"a" ', '{"a":', '{"{"\\"', '{"a":[1,'])
def test_adversarial_5mb_input_is_parsed_within_time_limit(unit):
    start_time = time.process_time()
    assert _extract_unwrapped_objects(
        unit * (5_000_000 // len(unit)) + f"\n{BOUNCE}"
    ) == [BOUNCE]
    assert time.process_time() - start_time < 30
