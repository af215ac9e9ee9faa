"""Tests that approximate results stay within their documented error bounds."""

import base64
import hashlib
from collections import Counter
from datetime import date, timedelta
from math import ceil, floor

import pytest

from postsieve.operators import membership, sketches
from postsieve.queries import insights, suppression
from postsieve.queries.insights_sql import REPORTED_INSTANT
from postsieve.sources.tables import RECIPIENTS
from tests.support.compare import run_sql
from tests.support.sequential import Feeds, group_by, normalize_whitespace


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_root):
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def get_addresses_by_day(folder):
    by_day = {}
    for row in Feeds(folder).table(RECIPIENTS.name):
        by_day.setdefault(row["created_at"].date(), []).append(
            row["email_address"].lower()
        )
    return by_day


def approx_expected_distinct_count(by_day, start, end):
    return pytest.approx(
        len(set().union(*(by_day[day] for day in by_day if start <= day <= end))),
        rel=0.02,
        abs=1,
    )


def test_daily_and_trailing_distinct_counts_within_bounds(spark, folder):
    by_day = get_addresses_by_day(folder)
    rows = insights.approx_distinct_addresses(spark, folder).collect()
    assert sorted(row.bounce_day for row in rows) == sorted(by_day)
    for day, bounces, day_addresses, trailing_addresses in rows:
        assert bounces == len(by_day[day])
        assert day_addresses == approx_expected_distinct_count(by_day, day, day)
        assert trailing_addresses == approx_expected_distinct_count(
            by_day, day - timedelta(29), day
        )


def test_estimates_distinct_count_for_arbitrary_date_range(spark, folder):
    daily_sketches = sketches.daily_address_sketches(RECIPIENTS.load(spark, folder))
    date_range = (date(2025, 1, 9), date(2025, 3, 4))
    estimate = (
        sketches.estimate_distinct_addresses(daily_sketches, *date_range)
        .first()
        .addresses
    )
    assert estimate == approx_expected_distinct_count(
        get_addresses_by_day(folder), *date_range
    )


def assert_heavy_hitters_within_bounds(rows, addresses):
    exact = Counter(("address", address) for address in addresses)
    exact += Counter(
        ("domain", address.rpartition("@")[2] if "@" in address else "")
        for address in addresses
    )
    estimates = {(row.dimension, row.value): row.bounces for row in rows}
    total = len(addresses)
    assert len(estimates) == len(rows) and all(
        row.total_bounces == total for row in rows
    )
    assert all(
        key in estimates for key, count in exact.items() if count >= total / 1000
    )
    assert all(
        exact[key] >= total / 2000 and abs(count - exact[key]) <= total / 4000
        for key, count in estimates.items()
    )


def test_heavy_hitters_within_bounds(spark, folder):
    addresses = [
        address
        for day_addresses in get_addresses_by_day(folder).values()
        for address in day_addresses
    ]
    assert_heavy_hitters_within_bounds(
        insights.approx_heavy_bouncers(spark, folder).collect(), addresses
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    address_expr = "concat(CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1000 < 9 THEN id % 1000 DIV 2 ELSE id END, '@x')"
    recipients = spark.range(300_000).selectExpr(f"{address_expr} AS email_address")
    assert_heavy_hitters_within_bounds(
        sketches.find_heavy_hitters(recipients).collect(),
        recipients.toArrow()[0].to_pylist(),
    )


def test_report_lag_quantiles(spark, folder):
    sql = f"SELECT source, label, (epoch_us(created_at) - epoch_us({REPORTED_INSTANT})) / 1e6 AS lag FROM bounce_events"
    groups = group_by(run_sql(sql, folder), "source", "label")
    rows = insights.approx_report_lag(spark, folder).collect()
    assert len(rows) == len(groups)
    for source, label, event_count, lag_count, *quantiles in rows:
        lags = sorted(
            event["lag"] for event in groups[source, label] if event["lag"] is not None
        )
        assert (event_count, lag_count) == (len(groups[source, label]), len(lags))
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            acceptable_lags = lags[
                max(floor((probability - 0.001) * lag_count) - 1, 0) : ceil(
                    (probability + 0.001) * lag_count
                )
            ]
            assert estimate in (acceptable_lags or [None])


def test_suppression_filter_has_no_false_negatives(spark, folder):
    feeds = Feeds(folder)
    results = dict(suppression.suppression_membership_filter(spark, folder).collect())
    send_list = {
        normalize_whitespace(row["email_address"]).lower()
        for row in feeds.table("send_list")
    } - {""}
    assert results.keys() == send_list
    assert all(results[address] for address in send_list & feeds.suppressed)
    assert (
        sum(results[address] for address in send_list - feeds.suppressed)
        <= len(send_list) * 0.005
    )


def test_saved_filter_is_small_and_usable_without_spark(spark, tmp_path):
    members = spark.range(20_000).selectExpr(
        "concat('user', id, '@ü.test') AS email_address"
    )
    membership.save_filter(membership.build_filter(members), str(tmp_path / "filter"))
    text = "".join(path.read_text() for path in (tmp_path / "filter").glob("part-*"))
    assert len(text) <= 3 * 20_000
    lines = [line.split(",") for line in text.splitlines()]
    shards = {
        int(shard): base64.b64decode(fingerprints) for _, shard, fingerprints in lines
    }

    def might_contain(user_id):
        digest = hashlib.sha256(f"user{user_id}@ü.test".encode()).digest()
        return digest[7:9] in shards.get(
            int.from_bytes(digest[:7]) % int(lines[0][0]), b""
        )

    assert all(map(might_contain, range(20_000)))
    assert sum(map(might_contain, range(20_000, 120_000))) < 300
