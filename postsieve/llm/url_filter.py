"""Allows or blocks URLs by host and path rules and by a blocklist of any size, in built-in functions only."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    url_decode,
    when,
)

from postsieve.llm.bloom import MAX_BLOCKS, build_bloom_filter
from postsieve.llm.columns import ascii_lower, nest_row, unnest_row, text_or_empty
from postsieve.operators.skew import SaltedGroups
from postsieve.scratch import materialize

# Groups: host, path, query.
URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that say where a visitor came from, not which page is meant.
TRACKING_PARAMETER = r"^(?i:utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|\z)"
# Escapes that a URL never needs: those of letters, digits and "-._~".
UNRESERVED_ESCAPE = r"(?i:[46][1-9a-f]|[57][0-9a]|3[0-9]|2[de]|5f|7e)"


class Rule(NamedTuple):
    """Fits a URL on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host, path, rule, verdict, listed`` to rows with a ``url``. The blocklist has a ``url`` column too.

    The longest rule that fits decides; of equally long ones, that with the longer host, then a block. Without a
    rule, a URL is blocked if its canonical form is ``listed``. A null URL, or one without "://", has an empty host
    and path, is never listed and is allowed. Repeated rows each get their verdict, and repeats in the list count
    once.

    Most URLs miss a Bloom filter of the list and are done without a shuffle. The possible hits go to an exact hash
    join, once per distinct URL, which removes the false positives.
    """
    url = text_or_empty("url")
    listed = materialize(
        blocklist.select(canonicalize_url(url).alias("canonical")).dropna().distinct()
    )
    rows = nest_row(
        pages,
        host=extract_url_host(url),
        path=extract_url_path(url),
        canonical=canonicalize_url(url),
    )
    suspects, clear = build_bloom_filter(listed, "canonical", max_blocks).split(
        rows, "canonical"
    )

    groups = SaltedGroups(suspects, ["canonical"], spread_by="string(row)")
    confirmed = (
        groups.agg()
        .hint("shuffle_hash")
        .join(listed, "canonical")
        .withColumn("listed", lit(True))
    )
    looked_up = groups.join(confirmed, "left").unionByName(
        clear, allowMissingColumns=True
    )

    rule = _match_longest_rule(rules, col("host"), col("path"))
    judged = looked_up.withColumns(
        {
            "rule": rule["name"],
            "verdict": coalesce(
                rule["verdict"], when(col("listed"), "block").otherwise("allow")
            ),
            "listed": isnotnull("listed"),
        }
    )
    return unnest_row(judged, "host", "path", "rule", "verdict", "listed")


def extract_url_host(url: Column) -> Column:
    """What follows the first "://", up to "/", "?" or "#", with A to Z lower-cased."""
    return ascii_lower(regexp_extract(url, URL_PARTS, 1))


def extract_url_path(url: Column) -> Column:
    return regexp_extract(url, URL_PARTS, 2)


def canonicalize_url(url: Column) -> Column:
    """One spelling for the URLs of one page; null without a host.

    Dropped are the scheme, user name, "www.", default ports, a final dot or slash, empty and "." path segments,
    needless escapes in the path, tracking parameters and the fragment. The other parameters are sorted.
    """
    host = regexp_replace(
        extract_url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443|:)?\z", ""
    )
    only_needless = regexp_replace(
        extract_url_path(url), f"%(?!{UNRESERVED_ESCAPE})", "%25"
    )
    unescaped = url_decode(replace(only_needless, lit("+"), lit("%2B")))
    path = regexp_replace(unescaped, r"/\.?(?=/|\z)", "")
    parameters = split(regexp_extract(url, URL_PARTS, 3), "&")
    meant = F.filter(
        parameters,
        lambda parameter: (parameter != "") & ~parameter.rlike(TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(meant), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The ``name`` and ``verdict`` of the rule that decides, or null."""
    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"A rule must allow or block, not {sorted(unknown)}")
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    fitting = (
        when(
            concat(lit("."), host).endswith(f".{rule.host.lower()}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ranked
    )
    return coalesce(*fitting, lit(None).cast("struct<name: string, verdict: string>"))
