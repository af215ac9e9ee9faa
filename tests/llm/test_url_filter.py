"""All URLs in these tests are synthetic."""

import re
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from postsieve.llm.url_filter import Rule, canonicalize_url, filter_urls
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/")]


@pytest.fixture
def urls(spark):
    return lambda *values: spark.createDataFrame(
        [(value,) for value in values], "url string"
    ).coalesce(2)


def test_equivalent_urls_share_canonical_form(urls):
    expected = {
        "https://Shop.Example/a/b?x=1&y=2": "shop.example/a/b?x=1&y=2",
        "http://me@www.shop.example.:80//a/./%62/?y=2&utm_source=z&x=1#top": "shop.example/a/b?x=1&y=2",
        "http://shop.example:8080/A%2Fb+c%zz%": "shop.example:8080/A%2Fb+c%zz%",
        "http://shop.example/?ref=x": "shop.example",
        "shop.example/a": None,
        "http:///a": None,
    }
    assert (
        dict(urls(*expected).select("url", canonicalize_url(col("url"))).collect())
        == expected
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(urls, capsys):
    long_path = "/" + "a/" * 50_000
    expected = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
            False,
        ),
        "http://example.net/en/listed": (
            "example.net",
            "/en/listed",
            "example.net/en/",
            "allow",
            True,
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block", False),
        "http://example.net?/en/": ("example.net", "", None, "allow", False),
        "http://Énet/": ("Énet", "/", None, "allow", False),
        "https://www.spam.example/offer/#now": (
            "www.spam.example",
            "/offer/",
            None,
            "block",
            True,
        ),
        f"https://spam.example{long_path}": (
            "spam.example",
            long_path,
            None,
            "allow",
            False,
        ),
        "example.net/": ("", "", None, "allow", False),
        "": ("", "", None, "allow", False),
        None: ("", "", None, "allow", False),
    }
    blocklist = urls(
        "http://spam.example/offer",
        "ftp://spam.example/offer/",
        "http://example.net/en/listed",
        "",
        None,
    )
    result_df = filter_urls(
        with_conflicting_columns(urls(*expected, *expected).withColumn("HOST", lit(1))),
        blocklist,
        RULES,
    )
    rows = collect_rows(result_df)
    assert len(rows) == 2 * len(expected)
    assert {row["url"]: tuple(row.values())[-5:] for row in rows} == expected
    assert_conflicting_columns_preserved(rows[0])
    plan = get_physical_plan(result_df, capsys)
    assert "ShuffledHashJoin" in plan and not re.search("EvalPython|Arrow", plan)


def test_join_removes_false_positives_from_saturated_bloom_filter(spark):
    pages = spark.range(3_000).selectExpr(
        "id", "concat('http://a.example/', least(id, 2000)) AS url"
    )
    result_df = filter_urls(pages, pages.where("id >= 1500"), max_blocks=1)
    assert sorted(
        row.id for row in result_df.where("verdict = 'block'").collect()
    ) == list(range(1_500, 3_000))


def test_handles_empty_pages_or_empty_blocklist(urls):
    assert filter_urls(urls(), urls("http://a.example/")).collect() == []
    assert [
        row.verdict for row in filter_urls(urls("http://a.example/"), urls()).collect()
    ] == ["allow"]


def test_verdicts_match_python_reference_with_saturated_bloom_filter(urls):
    rules = [*RULES, Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
    hosts = [
        "net",
        "Example.NET",
        "a.example.net",
        "notexample.net",
        "example.com",
        "x.org",
        "org.com",
        "internet",
    ]
    parts = list(
        product(
            hosts,
            ["/", "/en", "/en/x", "/EN/y", "/de/z", "/fr/a/b", "/x/fr/c"],
            ["", "?u=://org/fr/"],
        )
    )
    input_urls = ["https://" + "".join(url) for url in parts]
    expected = {}
    for url, (host, path, _) in zip(input_urls, parts):
        host_rules = (
            rule for rule in rules if f".{host.lower()}".endswith(f".{rule.host}")
        )
        matching_rules = (rule for rule in host_rules if path.startswith(rule.path))
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        verdict = (
            rule.verdict if rule else "block" if url in input_urls[::3] else "allow"
        )
        expected[url] = (host.lower(), path, rule and rule.host + rule.path, verdict)
    actual = filter_urls(
        urls(*input_urls), urls(*input_urls[::3]), rules, max_blocks=1
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected
