"""Cluster diagnostic messages by failure cause.

Diagnostics in different languages share no words, but have the same subtypes and status codes. These are often
missing or wrong on a single bounce, but informative in aggregate. A cause is therefore inferred for each bounce, and
each wording (normalized diagnostic text) is assigned a cause by majority vote. A wording with too few votes inherits
the cause of the frequent wording it is a variant of. The number of clusters is not fixed, so a new failure type can
form its own cluster.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    max_by,
    row_number,
    size,
    split,
    struct,
    trim,
    when,
)

from postsieve.functions.diagnostics import (
    extract_diagnostic_keywords,
    extract_status_codes,
)
from postsieve.functions.text import empty_to_null
from postsieve.functions.times import DAY_US, micros_between
from postsieve.operators.skew import SaltedGroups, salted_lookup
from postsieve.scratch import materialize

UNSPECIFIC = "unspecific"

# Maps bounce subtypes to causes. A subtype that is neither listed nor vague is treated as its own cause.
SUBTYPE_CAUSES = {
    "mailboxfull": "mailbox full",
    "messagetoolarge": "message too large",
    "contentrejected": "content rejected",
    "attachmentrejected": "attachment rejected",
    "noemail": "no mail destination",
    "suppressed": "on a suppression list",
    "onaccountsuppressionlist": "on a suppression list",
}
VAGUE_SUBTYPES = ("", "general", "undetermined")

# Labels for the class and subject sub-codes of an enhanced status code (RFC 3463).
STATUS_CLASSES = {"4": "temporary", "5": "lasting"}
STATUS_SUBJECTS = {
    "1": "address problem",
    "2": "mailbox problem",
    "3": "mail system problem",
    "4": "network problem",
    "5": "protocol problem",
    "6": "content problem",
    "7": "policy refusal",
}
# Labels for detail sub-codes that need different remediation than the rest of their subject (RFC 3463).
STATUS_DETAILS = {
    "2.1": "mailbox closure",
    "3.1": "lack of storage",
    "3.2": "refusal to take mail",
    "4.2": "loss of the connection",
    "4.4": "lack of a route",
    "4.6": "routing loop",
    "4.7": "expiry in the queue",
}

MIN_VOTES = 5
VARIANT_SIMILARITY = 0.5


def diagnostic_clusters(recipients: DataFrame, new_within_days: int = 7) -> DataFrame:
    """Return one row per wording with its ``cause`` and the size of that cause's cluster.

    ``agreement`` is the fraction of the wording's own bounces that voted for its most frequent cause. ``is_new`` flags
    wordings that are not variants and were first seen within ``new_within_days`` of the latest diagnostic.
    """
    votes = materialize(_count_votes_by_wording(recipients))
    resolved = votes.join(_match_variants(votes), "wording", "left").withColumn(
        "cause", coalesce("model_cause", "cause")
    )
    by_cause = SaltedGroups(materialize(resolved), ["cause"], spread_by="wording")
    totals = by_cause.agg(
        count("*").alias("cause_wordings"), F.sum("bounces").alias("cause_bounces")
    )
    age_us = micros_between(
        "first_seen_at", votes.select(F.max("last_seen_at")).scalar()
    )
    return by_cause.join(totals).select(
        "cause",
        "cause_wordings",
        "cause_bounces",
        "wording",
        "variant_of",
        "bounces",
        "agreement",
        "first_seen_at",
        "last_seen_at",
        (col("variant_of").isNull() & (age_us <= new_within_days * DAY_US)).alias(
            "is_new"
        ),
    )


def _infer_cause() -> Column:
    """Infer a bounce's cause from its subtype if specific, otherwise from its status code."""

    def lookup_label(labels: dict[str, str], code: Column) -> Column:
        return create_map(*map(lit, chain(*labels.items())))[code]

    subtype = lower(trim("bounce_subtype"))
    status = split(
        coalesce(
            empty_to_null("status"), get(extract_status_codes("diagnostic_code"), 0)
        ),
        r"\.",
    )
    detail = lookup_label(STATUS_DETAILS, array_join(F.slice(status, 2, 2), "."))
    problem = coalesce(detail, lookup_label(STATUS_SUBJECTS, get(status, 1)))
    return coalesce(
        lookup_label(SUBTYPE_CAUSES, subtype),
        when(~subtype.isin(*VAGUE_SUBTYPES), subtype),
        concat(lookup_label(STATUS_CLASSES, get(status, 0)), lit(" "), problem),
        lit(UNSPECIFIC),
    )


def _count_votes_by_wording(recipients: DataFrame) -> DataFrame:
    agreement = F.max("votes") / F.sum("votes")
    return (
        recipients.where("diagnostic_code != ''")
        .groupBy(
            extract_diagnostic_keywords("diagnostic_code").alias("wording"),
            _infer_cause().alias("cause"),
        )
        .agg(
            count("*").alias("votes"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .groupBy("wording")
        .agg(
            when(agreement > 0.5, max_by("cause", "votes"))
            .otherwise(UNSPECIFIC)
            .alias("cause"),
            F.sum("votes").alias("bounces"),
            agreement.alias("agreement"),
            F.min("first_at").alias("first_seen_at"),
            F.max("last_at").alias("last_seen_at"),
        )
    )


def _select_rarest_words(votes: DataFrame) -> DataFrame:
    """Select each wording's ``size - ceil(VARIANT_SIMILARITY * size) + 1`` rarest words for prefix filtering.

    Words are ranked by document frequency among frequent (``established``) wordings. Any two wordings that meet the
    similarity threshold share one of these words. Rows reference their wording by ``digest``, since repeating the full
    text for every word would take quadratic space.
    """
    tokenized = votes.selectExpr(
        "md5(wording) AS digest", "bounces", "split(wording, ' ') AS words"
    )
    with_size = tokenized.selectExpr(
        "digest",
        f"bounces >= {MIN_VOTES} AS established",
        "size(words) AS size",
        "words",
    )
    by_word = SaltedGroups(
        with_size.withColumn("word", explode("words")).drop("words"),
        ["word"],
        spread_by="digest",
    )
    frequencies = by_word.join(by_word.agg(count_if("established").alias("users")))
    frequency_rank = row_number().over(
        Window.partitionBy("digest").orderBy(desc("users"), "word")
    )
    rarest = frequencies.withColumn("rank", frequency_rank).where(
        f"rank >= size * {VARIANT_SIMILARITY} AND users > 0"
    )
    return rarest.select("word", "digest", "size", "established")


def _match_variants(votes: DataFrame) -> DataFrame:
    """Match each rare wording to the closest frequent one with Jaccard similarity >= ``VARIANT_SIMILARITY``."""
    words = materialize(_select_rarest_words(votes))
    frequent = words.where("established").selectExpr(
        "word", "digest AS other", "size AS other_size"
    )
    rare = SaltedGroups(words.where("NOT established"), ["word"], spread_by="digest")
    candidate_pairs = (
        rare.join(rare.agg().join(frequent.hint("merge"), "word"))
        .where(
            least("size", "other_size")
            >= greatest("size", "other_size") * VARIANT_SIMILARITY
        )
        .selectExpr("digest AS own", "other")
    )

    left = votes.selectExpr("md5(wording) AS own", "wording")
    right = votes.selectExpr(
        "md5(wording) AS other", "wording AS variant_of", "cause AS model_cause"
    )
    left_words = split("wording", " ")
    right_words = split("variant_of", " ")
    similarity = size(array_intersect(left_words, right_words)) / size(
        array_union(left_words, right_words)
    )
    return (
        salted_lookup(candidate_pairs.distinct(), right, ["other"], spread_by="own")
        .join(left, "own")
        .groupBy("wording")
        .agg(
            F.max(
                struct(similarity.alias("similarity"), "variant_of", "model_cause")
            ).alias("best")
        )
        .where(col("best.similarity") >= VARIANT_SIMILARITY)
        .select("wording", "best.variant_of", "best.model_cause")
    )
