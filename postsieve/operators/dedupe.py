"""Deduplication of arrivals within a batch and against the store.

Identifiers are global and never expire: the same UID under another label is a duplicate, and so is a second report
for the same sent message. Pass fewer ``kinds`` for less strict deduplication.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from postsieve.operators.broadcasts import broadcast_if_small, build_bloom_filter
from postsieve.operators.claims import lost_among_few, lost_claims
from postsieve.operators.events import (
    ARRIVAL_KEY,
    IDENTIFIER_KINDS,
    MAIL,
    event_identifiers,
)
from postsieve.operators.skew import salted_lookup
from postsieve.scratch import materialize, materialize_decoded
from postsieve.sources.buckets import Bucketed

IDENTIFIER_HASH = "xxhash64(kind, value) AS hash"

_OUTCOME = f"""
    CASE WHEN message_id_taken THEN 'duplicate_headers'
         WHEN rejection IS NOT NULL THEN rejection
         WHEN source = '{MAIL}' THEN IF(stored IS NULL, 'events', 'duplicate_events')
         ELSE IF(stored IS NULL, 'inserted', 'duplicate') END"""


@dataclass(frozen=True)
class IdentifierHistory:
    """A store's known identifiers: its identifier table, plus the events whose identifiers may be missing from it.

    ``index`` may hold additional identifier rows, bucketed by ``IDENTIFIER_HASH``.
    """

    events: DataFrame
    identifiers: DataFrame
    index: Bucketed | None = None

    def holders_near(self, claims: DataFrame, kinds: Sequence[str]) -> DataFrame:
        """Return all stored (kind, value, event_id) rows that match a claim.

        The result may contain duplicates and a few false positives.
        """
        from_events = event_identifiers(
            self.events, [col("id").alias("event_id")], kinds
        )
        unindexed = build_bloom_filter(claims, "kind", "value")(
            self.identifiers.unionByName(from_events)
        )
        if self.index is None:
            return unindexed
        return unindexed.unionByName(
            self.index.near(claims.selectExpr(IDENTIFIER_HASH)).drop("hash")
        )

    def relevant_to(self, claims: DataFrame, kinds: Sequence[str]) -> DataFrame:
        """Return distinct stored (kind, value) pairs, including all those that occur in ``claims``."""
        return self.holders_near(claims, kinds).select("kind", "value").distinct()


def materialize_dedupe_keys(arrivals: DataFrame, *extra_columns: str) -> DataFrame:
    """Materialize the columns needed for deduplication, plus ``extra_columns``, so arrivals are decoded only once."""
    return materialize_decoded(
        arrivals.selectExpr(
            *ARRIVAL_KEY, "rejection", *IDENTIFIER_KINDS, *extra_columns
        )
    )


def filter_unseen_events(
    bounces: DataFrame,
    history: IdentifierHistory,
    kinds: Sequence[str] = IDENTIFIER_KINDS,
) -> DataFrame:
    """Return the events that have no identifier in the store. Does not deduplicate within the batch."""
    claims = event_identifiers(bounces, ARRIVAL_KEY, kinds)
    seen = salted_lookup(
        claims,
        history.relevant_to(claims, kinds),
        ["kind", "value"],
        spread_by="arrival_seq",
    )
    return bounces.join(seen, ARRIVAL_KEY, "left_anti")


def match_stored_identifiers(
    claims: DataFrame,
    history: IdentifierHistory,
    kinds: Sequence[str] = IDENTIFIER_KINDS,
) -> DataFrame:
    """Return the claims that match a stored identifier, each with the lowest ``event_id`` for its kind and value."""
    holders = (
        history.holders_near(claims, kinds)
        .groupBy("kind", "value")
        .agg(F.min("event_id").alias("event_id"))
    )
    return salted_lookup(claims, holders, ["kind", "value"], spread_by="arrival_seq")


def find_superseded_arrivals(
    arrivals: DataFrame,
    history: IdentifierHistory,
    kinds: Sequence[str] = IDENTIFIER_KINDS,
) -> DataFrame:
    """Return the arrivals whose identifiers match only later events, each with the lowest matching ``event_id``."""
    matches = match_stored_identifiers(
        _build_identifier_claims(arrivals, kinds), history, kinds
    )
    return (
        matches.groupBy(*ARRIVAL_KEY)
        .agg(F.min("event_id").alias("event_id"))
        .where("event_id > arrival_seq")
    )


def find_duplicates(
    arrivals: DataFrame,
    history: IdentifierHistory,
    kinds: Sequence[str] = IDENTIFIER_KINDS,
    small_batch: bool = False,
) -> DataFrame:
    """Materialize the arrivals that share an identifier with the store or with an earlier accepted event.

    ``stored`` is true if the store has a match, and ``duplicate_of`` is the earliest matching accepted arrival.
    Non-bounce mail reserves no identifiers, but is checked for ``message_id_taken``. Set ``small_batch`` only if a
    count shows that the arrivals fit in one task. The result is then also one partition and joins without a shuffle.
    """
    claims = _build_identifier_claims(arrivals, kinds)
    if small_batch:
        conflicts = lost_among_few(
            claims, history.holders_near(claims, kinds)
        ).coalesce(1)
    else:
        conflicts = lost_claims(claims, history.relevant_to(claims, kinds))
    duplicates = conflicts.groupBy(*ARRIVAL_KEY).agg(
        expr("bool_or(holder IS NULL) AS stored"),
        expr("min(holder) AS duplicate_of"),
        expr("bool_or(kind = 'message_id') AS message_id_taken"),
    )
    materialized = materialize(duplicates)
    return (
        materialized.coalesce(1).hint("shuffle_hash")
        if small_batch
        else broadcast_if_small(materialized)
    )


def _build_identifier_claims(arrivals: DataFrame, kinds: Sequence[str]) -> DataFrame:
    claims = event_identifiers(
        arrivals, [*ARRIVAL_KEY, expr("rejection IS NULL AS competes")], kinds
    )
    return claims.where("competes OR kind = 'message_id'")


def dedupe_events(
    bounces: DataFrame,
    history: IdentifierHistory,
    kinds: Sequence[str] = IDENTIFIER_KINDS,
) -> DataFrame:
    """Add each event's ``outcome`` ('stored', 'duplicate' or 'accepted') and, for a duplicate, ``duplicate_of``.

    ``bounces`` is read several times, so materialize it first, for example with ``materialize_dedupe_keys``.
    """
    joined = bounces.join(find_duplicates(bounces, history, kinds), ARRIVAL_KEY, "left")
    return joined.selectExpr(
        *bounces.columns,
        "CASE WHEN stored THEN 'stored' WHEN NOT stored THEN 'duplicate' ELSE 'accepted' END AS outcome",
        "IF(stored, NULL, duplicate_of) AS duplicate_of",
    )


def add_ingest_outcomes(arrivals: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add each arrival's ``outcome`` and ``accepted`` flag, given the output of ``find_duplicates``.

    Mail gets 'events', 'duplicate_headers', 'duplicate_events' or its rejection reason; a known Message-ID takes
    precedence regardless of the body. A request gets 'inserted', 'duplicate' or its rejection reason.
    """
    return arrivals.join(duplicates, ARRIVAL_KEY, "left").selectExpr(
        *arrivals.columns,
        f"{_OUTCOME} AS outcome",
        "rejection IS NULL AND stored IS NULL AS accepted",
    )
