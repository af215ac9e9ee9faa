"""Keep-first deduplication across multiple identifiers.

Events are processed in arrival order. An event is accepted if none of its identifiers is held, and then holds them
all. A rejected event holds nothing, so the rule is not transitive: if A and B share one identifier, and B and C
another, A and C are both accepted. Neither ``dropDuplicates`` nor a window gives this result. It is the greedy
independent set (Blelloch, Fineman and Shun, SPAA 2012), computed in passes over *claims*, one per event and identifier:

1. An aggregation finds the earliest claim to each identifier. Uncontested claims, the great majority, are filtered out.
2. A claim to a held identifier is 'lost'. If an event is earliest on all its identifiers, its claims are 'won'.
3. Unresolved ('open') claims carry over to the next pass, which treats the identifiers won in this one as held.

Two join-based passes resolve any number of stored duplicates and redeliveries. What remains are dependency chains,
which would need one pass per link. Their claims are range-partitioned by arrival order into partitions that fit in a
task, and each task sequentially resolves everything that does not depend on an earlier partition. If many claims
still remain, they are ordered by connected component, so that a chain is colocated and resolves in one pass. Every
such pass resolves at least its first partition, and passes repeat until no claim is open.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, count, groupby
from math import ceil
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from postsieve.operators.components import connected_components
from postsieve.operators.frames import union_all
from postsieve.operators.skew import SaltedGroups
from postsieve.scratch import materialize_observed
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

TASK_CLAIMS = 500_000
# Once a pass outputs at most this many rows, the remaining open claims are resolved in one step without a shuffle.
FEW_RULINGS = 50_000
JOIN_PASSES = 2
PASSES_BEFORE_REGROUPING = 4

_IDENTIFIER = ["kind", "value"]
_LOSS = ["arrival_seq", "source", "kind", "holder"]
_TURN = "struct(arrival_seq, source)"
_RULING_TYPES = {
    "arrival_seq": pa.int64(),
    "source": pa.string(),
    "kind": pa.string(),
    "value": pa.string(),
    "competes": pa.bool_(),
    "ruling": pa.string(),
    "holder": pa.int64(),
}
_RULING_SCHEMA = from_arrow_schema(pa.schema(_RULING_TYPES))
_RULINGS_PER_BATCH = 10_000
_TALLIES = (
    "count(*) AS size",
    "count_if(ruling = 'open') AS still_open",
    "count_if(competes) AS rivals",
)

_EVENT = "(PARTITION BY arrival_seq, source)"
_PLAIN_RULING = f"""
    CASE WHEN held THEN 'lost'
         WHEN competes THEN IF(bool_and(earliest) OVER {_EVENT}, 'won', 'open')
         WHEN NOT earliest THEN 'open' END"""

# The task-local state of an identifier: free, unknown, or the arrival_seq of its holder.
_FREE, _UNKNOWN = "free", "unknown"
_State = str | int


class _Claim(NamedTuple):
    arrival_seq: int
    source: str
    kind: str
    value: str
    competes: bool
    earliest: bool

    def state(self, known: dict[tuple[str, str], _State]) -> _State:
        return _FREE if self.earliest else known.get((self.kind, self.value), _UNKNOWN)

    def ruled(
        self, ruling: str, competes: bool = False, holder: int | None = None
    ) -> tuple:
        return (
            self.arrival_seq,
            self.source,
            self.kind,
            self.value,
            competes,
            ruling,
            holder,
        )


def lost_claims(
    claims: DataFrame, stored: DataFrame, task_claims: int = TASK_CLAIMS
) -> DataFrame:
    """Return the claims whose identifier is already held on arrival. An event with no such claim is accepted.

    ``claims`` has arrival_seq, source, kind, value and ``competes``. A non-competing claim only checks whether its
    identifier is held. ``stored`` has one (kind, value) row per initially held identifier. The result has
    arrival_seq, source, kind and ``holder``: the arrival_seq of the accepted event, or null for a stored identifier.
    ``task_claims`` bounds the number of identifiers that a task keeps in memory.
    """
    held = stored.withColumn("holder", lit(None).cast("bigint"))
    lost_dfs = []
    competing_count = 0
    open_count = 0
    components = None
    for pass_number in count(1):
        contested = _contested(claims, held)
        if pass_number <= JOIN_PASSES or not competing_count:
            decisions = _resolve_independent_claims(contested)
        else:
            num_partitions = ceil(open_count / task_claims)
            unheld = contested.where("held IS NULL")
            if (
                components is None
                and pass_number > PASSES_BEFORE_REGROUPING
                and num_partitions > 1
            ):
                components = connected_components(
                    unheld.selectExpr(
                        f"string({_TURN}) AS a", "string(first_turn) AS b"
                    )
                )
            resolve = partial(_resolve_partition, task_claims=task_claims)
            partition_decisions = _range_partition_claims(
                unheld, num_partitions, components
            ).mapInArrow(resolve, _RULING_SCHEMA)
            decisions = partition_decisions.unionByName(
                _resolve_independent_claims(contested.where("held"))
            )

        decisions, metrics = materialize_observed(decisions, *_TALLIES)
        row_count = metrics["size"]
        open_count = metrics["still_open"]
        competing_count = metrics["rivals"]
        lost_dfs.append(decisions.where("ruling = 'lost'").selectExpr(*_LOSS))
        if not open_count:
            return union_all(lost_dfs)
        held = decisions.where("ruling = 'won'").select(*_IDENTIFIER, "holder")
        claims = decisions.where("ruling = 'open'").drop("ruling", "holder")
        if row_count <= min(FEW_RULINGS, task_claims):
            return union_all(
                [*lost_dfs, _resolve_remaining_losses(claims, held, task_claims)]
            )


def lost_among_few(claims: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute ``lost_claims`` in a single task, for a micro-batch known to have at most ``TASK_CLAIMS`` claims.

    ``stored`` must be prefiltered to approximately the claimed identifiers, and may contain duplicates.
    """
    columns = ["arrival_seq", "source", *_IDENTIFIER, "competes"]
    stored_first = (
        union_all([claims, stored])
        .select(columns)
        .repartition(1)
        .sortWithinPartitions(*columns[:2])
    )
    schema = pa.schema({name: _RULING_TYPES[name] for name in _LOSS})

    def find_lost_claims(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, lost_rows = {}, []
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for (seq, source), event_rows in groupby(rows, key=itemgetter(0, 1)):
            event_claims = {
                (kind, value): competes for *_, kind, value, competes in event_rows
            }
            if conflicts := event_claims.keys() & holders.keys():
                lost_rows += (
                    dict(zip(_LOSS, (seq, source, kind, holders[kind, value])))
                    for kind, value in conflicts
                )
            elif source is None or all(event_claims.values()):
                holders |= dict.fromkeys(event_claims, seq)
        yield pa.RecordBatch.from_pylist(lost_rows, schema)

    return stored_first.mapInArrow(find_lost_claims, from_arrow_schema(schema))


def _resolve_remaining_losses(
    claims: DataFrame, held: DataFrame, task_claims: int
) -> DataFrame:
    """Return the lost claims of an input that fits in one task, iterating only over identifiers still competed for."""
    with_holder = claims.coalesce(1).join(broadcast(held), _IDENTIFIER, "left")
    first_arrival = f"min(IF(competes, {_TURN}, NULL)) OVER (PARTITION BY kind, value)"
    contested = (
        with_holder.withColumn(
            "competes", expr(f"competes AND count(holder) OVER {_EVENT} = 0")
        )
        .withColumn("earliest", expr(f"{_TURN} <= {first_arrival}"))
        .where("earliest IS NOT NULL")
    )
    sorted_claims = (
        contested.selectExpr(*_Claim._fields)
        .coalesce(1)
        .sortWithinPartitions("arrival_seq", "source")
    )
    decisions = sorted_claims.mapInArrow(
        partial(_resolve_partition, task_claims=task_claims), _RULING_SCHEMA
    )
    lost_dfs = (
        with_holder.where("holder IS NOT NULL"),
        decisions.where("ruling = 'lost'"),
    )
    return union_all(df.selectExpr(*_LOSS) for df in lost_dfs)


def _contested(claims: DataFrame, held: DataFrame) -> DataFrame:
    """Return the claims to identifiers that are held or claimed more than once.

    ``earliest`` is true if no competing claim arrived earlier. An event with a held identifier no longer competes.
    """
    groups = SaltedGroups(claims, _IDENTIFIER, spread_by="arrival_seq")
    identifiers = (
        groups.agg(
            expr("count(*) AS claims"),
            expr(f"min({_TURN}) FILTER (WHERE competes) AS first_turn"),
        )
        .join(held.withColumn("held", lit(True)).hint("merge"), _IDENTIFIER, "left")
        .where("held OR (claims > 1 AND first_turn IS NOT NULL)")
    )
    flags = {
        "earliest": f"{_TURN} <= first_turn",
        "competes": f"competes AND count(held) OVER {_EVENT} = 0",
    }
    return groups.join(identifiers).withColumns(
        {name: expr(sql) for name, sql in flags.items()}
    )


def _resolve_independent_claims(contested: DataFrame) -> DataFrame:
    """Return the decisions that do not depend on the outcome of other events in this pass."""
    decisions = contested.withColumn("ruling", expr(_PLAIN_RULING)).where(
        "ruling IS NOT NULL"
    )
    return decisions.selectExpr(
        *("arrival_seq", "source", *_IDENTIFIER),
        "competes AND ruling = 'open' AS competes",
        "ruling",
        "IF(ruling = 'won', arrival_seq, holder) AS holder",
    )


def _range_partition_claims(
    contested: DataFrame, num_partitions: int | None, components: DataFrame | None
) -> DataFrame:
    """Range-partition and sort claims by connected component, if given, and then by arrival order.

    Spark chooses the partition count if ``num_partitions`` is not set.
    """
    sort_keys = ["arrival_seq", "source"]
    if components is not None:
        contested = contested.join(components, expr(f"string({_TURN}) = node"), "left")
        sort_keys = ["component", *sort_keys]
    partitioned = (
        contested.repartitionByRange(num_partitions, *sort_keys)
        if num_partitions
        else contested.repartitionByRange(*sort_keys)
    )
    return partitioned.sortWithinPartitions(*sort_keys).selectExpr(*_Claim._fields)


def _resolve_partition(
    batches: Iterator[pa.RecordBatch], task_claims: int
) -> Iterator[pa.RecordBatch]:
    claims = (
        _Claim(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for decisions in batched(_resolve_claims(claims, task_claims), _RULINGS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*decisions)],
            schema=pa.schema(_RULING_TYPES),
        )


def _resolve_claims(claims: Iterator[_Claim], task_claims: int) -> Iterator[tuple]:
    """Mark sorted claims as 'won', 'lost' or 'open'. A rejected event's claims to free identifiers are omitted."""
    # Identifiers for which this task has seen every earlier claim. Evicting them is safe: it only leaves more open.
    known: dict[tuple[str, str], _State] = {}
    for _, event_claims in groupby(claims, key=attrgetter("arrival_seq", "source")):
        if len(known) > task_claims:
            known.clear()
        states = {claim: claim.state(known) for claim in event_claims}
        is_eligible = all(
            claim.competes and state in (_FREE, _UNKNOWN)
            for claim, state in states.items()
        )
        is_accepted = is_eligible and _UNKNOWN not in states.values()

        for claim, state in states.items():
            if is_accepted:
                known[claim.kind, claim.value] = claim.arrival_seq
                yield claim.ruled("won", holder=claim.arrival_seq)
            elif is_eligible:
                known.pop((claim.kind, claim.value), None)
                yield claim.ruled("open", competes=True)
            elif state == _FREE:
                known[claim.kind, claim.value] = _FREE
            elif state == _UNKNOWN:
                yield claim.ruled("open", competes=False)
            else:
                yield claim.ruled("lost", holder=state)
