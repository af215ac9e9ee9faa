"""Test that keep-first deduplication matches the sequential reference however the claims are range-partitioned."""

import random

import pytest

from postsieve.operators import claims as claims_module
from postsieve.operators.claims import lost_among_few, lost_claims
from tests.support.compare import assert_same_rows

CLAIMS_SCHEMA = (
    "arrival_seq bigint, source string, kind string, value string, competes boolean"
)


def get_expected_lost_claims(events, stored):
    holders, lost = dict.fromkeys(stored), []
    for seq, source, identifiers, competes in sorted(events):
        conflicts = [identifier for identifier in identifiers if identifier in holders]
        lost += [
            {
                "arrival_seq": seq,
                "source": source,
                "kind": key[0],
                "holder": holders[key],
            }
            for key in conflicts
        ]
        if competes and not conflicts:
            holders |= dict.fromkeys(identifiers, seq)
    return lost


def assert_matches_sequential(spark, events, stored=(), method=lost_claims, **options):
    claims = [
        (seq, source, *identifier, competes)
        for seq, source, identifiers, competes in events
        for identifier in identifiers
    ]
    stored_df = spark.createDataFrame(list(stored), "kind string, value string")
    actual_df = method(
        spark.createDataFrame(claims, CLAIMS_SCHEMA), stored_df, **options
    )
    assert_same_rows(actual_df, get_expected_lost_claims(events, stored))


def chain(length, prefix="", start=0, step=1):
    """Build a chain of events, each sharing one identifier with the previous event and another with the next."""
    return [
        (
            start + index * step,
            "imap",
            [("a", f"{prefix}{index // 2}"), ("b", f"{prefix}{(index + 1) // 2}")],
            True,
        )
        for index in range(length)
    ]


@pytest.fixture
def passes(monkeypatch):
    calls = []
    original_contested = claims_module._contested
    monkeypatch.setattr(
        claims_module,
        "_contested",
        lambda *dfs: calls.append(1) or original_contested(*dfs),
    )
    return calls


@pytest.mark.parametrize(
    ("seed", "values", "task_claims"),
    [(1, 40, 10_000), (2, 400, 10_000), (3, 250, 150)],
)
def test_random_collisions(spark, many_partitions, seed, values, task_claims):
    rng = random.Random(seed)

    def generate_identifiers():
        return [
            (kind, str(rng.randrange(values))) for kind in "abc" if rng.random() < 0.7
        ]

    arrivals = [(seq, source) for seq in range(-100, 200) for source in ("imap", "sns")]
    events = [
        (*arrival, generate_identifiers(), rng.random() < 0.9) for arrival in arrivals
    ]
    assert_matches_sequential(
        spark,
        events,
        stored={("a", "1"), ("b", "2"), ("c", "unclaimed")},
        task_claims=task_claims,
    )
    assert_matches_sequential(
        spark,
        events,
        stored=[("a", "1"), ("a", "1"), ("b", "2"), ("c", "unclaimed")],
        method=lost_among_few,
    )


def test_long_chain_resolves_within_three_passes(spark, many_partitions, passes):
    assert_matches_sequential(spark, chain(5_000))
    assert len(passes) <= 3


def test_chain_exceeding_task_limit_is_fully_resolved(spark, many_partitions):
    assert_matches_sequential(spark, chain(600), task_claims=400)


def test_many_interleaved_chains_are_regrouped(spark, many_partitions, passes):
    events = [
        event
        for chain_id in range(30)
        for event in chain(60, f"{chain_id}/", start=chain_id, step=30)
    ]
    assert_matches_sequential(spark, events, task_claims=200)
    assert len(passes) <= claims_module.PASSES_BEFORE_REGROUPING + 6


def test_hot_key_duplicates_resolve_in_two_passes(spark, many_partitions, passes):
    assert_matches_sequential(
        spark,
        [(seq, "sns", [("a", "hot"), ("b", str(seq))], True) for seq in range(3_000)],
        task_claims=500,
    )
    assert len(passes) == 2


@pytest.mark.parametrize("task_claims", [100, 10_000])
def test_stored_duplicates_and_redeliveries_bypass_python_workers(
    spark, many_partitions, monkeypatch, task_claims
):
    def assert_empty_then_map(claims_df, *args):
        assert claims_df.isEmpty()
        return map_in_arrow(claims_df, *args)

    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(dataframe_cls, "mapInArrow", assert_empty_then_map)
    events = [
        (seq, "sns", [("a", str(seq % 40)), ("b", str(seq % 120))], seq % 7 > 0)
        for seq in range(1_000)
    ]
    assert_matches_sequential(
        spark, events, stored={("a", "3"), ("b", "44")}, task_claims=task_claims
    )


def test_extreme_sequence_numbers(spark):
    assert_matches_sequential(
        spark, [(seq, "imap", [("a", "x")], True) for seq in (2**63 - 1, 0, -(2**63))]
    )
