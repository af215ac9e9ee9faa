"""Maintains one row per address with its Permanent bounce count and latest Permanent bounce.

Inline suppression looks up these two values for a few addresses at a time. The rollup scans all stored bounces once
and is then updated incrementally from new batches.
"""

from functools import partial

from pyspark.sql import DataFrame

from postsieve.functions.bounce_types import is_permanent
from postsieve.operators.facts import normalize_addresses, build_recipient_facts
from postsieve.operators.suppression import add_to_rollup
from postsieve.sources import batches, hashed
from postsieve.sources.store import Change, Store
from postsieve.sources.tables import EVENTS, PERMANENT_ROLLUP, RECIPIENTS

_RECIPIENTS = batches.IncrementalReader(RECIPIENTS, "rollup")
_EVENTS = batches.IncrementalReader(EVENTS, "rollup")


def refresh_rollup(store: Store) -> None:
    """Merge in the bounces stored since the last refresh. Recipients are committed together with their events."""
    if not _RECIPIENTS.unread_folders(store):
        return
    permanent = normalize_addresses(_RECIPIENTS.unread(store).where(is_permanent()))
    if _RECIPIENTS.has_started(store):
        merge = partial(
            add_to_rollup, facts=build_recipient_facts(permanent, _EVENTS.unread(store))
        )
        change = hashed.update(store, PERMANENT_ROLLUP, permanent, merge)
    else:
        initial_rollup = add_to_rollup(
            PERMANENT_ROLLUP.read(store.spark),
            build_recipient_facts(permanent, store.read(EVENTS)),
        )
        change = batches.overwrite(store, PERMANENT_ROLLUP, initial_rollup)
    store.commit(change, _RECIPIENTS.caught_up(store), _EVENTS.caught_up(store))


def rolled_up(store: Store, addresses: DataFrame) -> DataFrame:
    """Refresh the rollup and return its rows for the materialized ``addresses``, reading only their partitions."""
    refresh_rollup(store)
    return hashed.read_matching_partitions(store, PERMANENT_ROLLUP, addresses).join(
        addresses, "email_address", "left_semi"
    )


def discard_rollup(store: Store) -> Change:
    """Return the change that forces a full rollup rebuild. It must be committed with any rewrite of the recipients."""
    return {
        **batches.clear(store, PERMANENT_ROLLUP),
        _RECIPIENTS.entry: None,
        _EVENTS.entry: None,
    }
