"""Erase listed addresses from rows, arrays and JSON payloads, by exact match on the normalized, lowercased address.

Spark finds the raw spellings of listed addresses in every row. Only matching rows are joined back, and only their
payloads are rewritten in Python.
"""

import json
import uuid
from collections.abc import Callable, Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    collect_set,
    concat,
    explode,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    when,
)

from postsieve.functions.plain_json import PlainJson
from postsieve.functions.text import normalize_address
from postsieve.functions.variants import read_json
from postsieve.operators.broadcasts import build_bloom_filter
from postsieve.operators.skew import adaptive_lookup
from postsieve.scratch import materialize, materialize_observed
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

ADDRESS_KEY = "emailAddress"

# In compact JSON, a quote between a brace or comma and this key name can only be the start of an object key.
_ADDRESS_VALUE_PATTERN = rf'[{{,]"{ADDRESS_KEY}":("(?:[^"\\]++|\\.)*+")'
_NUMBER_SENTINEL = uuid.uuid4().hex


class ErasureList:
    """The distinct, non-blank addresses to erase, from the ``email_address`` column of a table of any size."""

    def __init__(self, addresses: DataFrame):
        normalized = addresses.select(
            normalize_address("email_address").alias("_address")
        ).where("_address != ''")
        listed = normalized.distinct().withColumn("_listed", lit(True))
        self._addresses, metrics = materialize_observed(listed, "count(*) AS size")
        self._size = metrics["size"]

    def mark(self, df: DataFrame, salt_by: str | None = None) -> DataFrame:
        """Flag whether each row's ``email_address`` is ``listed``. ``salt_by`` distinguishes rows with one address."""
        keyed = df.withColumn("_address", normalize_address("email_address"))
        bloom_filter = build_bloom_filter(self._addresses, "_address")
        candidates = adaptive_lookup(
            bloom_filter(keyed),
            self._addresses,
            ["_address"],
            salt_by,
            "left",
            self._size,
        )
        flagged = candidates.unionByName(
            bloom_filter(keyed, "left_anti"), allowMissingColumns=True
        )
        return flagged.select(*df.columns, isnotnull("_listed").alias("listed"))

    def spellings(
        self, df: DataFrame, key_columns: Sequence[str], addresses: Column | str
    ) -> DataFrame:
        """Materialize each key whose ``addresses`` array contains listed addresses, with their raw ``spellings``."""
        matches = self.mark(
            df.select(*key_columns, explode(addresses).alias("email_address")),
            key_columns[-1],
        ).where("listed")
        return materialize(
            matches.groupBy(*key_columns).agg(
                collect_set("email_address").alias("spellings")
            )
        )


def extract_payload_addresses(df: DataFrame, json_column: str) -> DataFrame:
    """Replace a JSON column with an ``is_json`` flag and the ``addresses`` found in its objects at any depth."""
    parsed = read_json(df, json_column, _compact_json_fields)
    quoted = array_join(
        regexp_extract_all("compact", lit(_ADDRESS_VALUE_PATTERN), 1), ","
    )
    addresses = from_json(concat(lit("["), quoted, lit("]")), "array<string>")
    return parsed.select(
        *df.drop(json_column).columns,
        expr("json_status != 'not_json' AS is_json"),
        coalesce(when(isnull("as_string"), addresses), array()).alias("addresses"),
    )


def redact_entries(payload_column: str, spellings_column: str) -> Column:
    """Replace each JSON object that has a matching address with ``{}``.

    Returns a struct of the redacted ``text`` and the number of ``entries`` replaced, not counting objects nested in a
    redacted one. Numbers keep their original formatting, and a payload with no match is returned unchanged.
    """

    def redact_batch(payloads: pa.Array, address_lists: pa.Array) -> pa.Array:
        rows = zip(payloads.to_pylist(), address_lists.to_pylist())
        redacted = [
            _redact_json(text, set(addresses)) if addresses else (text, 0)
            for text, addresses in rows
        ]
        return pa.array(
            redacted, pa.struct({"text": pa.string(), "entries": pa.int64()})
        )

    return arrow_udf(redact_batch, "struct<text: string, entries: bigint>")(
        payload_column, spellings_column
    )


def patch_matching_rows(
    df: DataFrame,
    matches: DataFrame,
    join_keys: Sequence[str],
    patch: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join materialized ``matches`` on ``join_keys`` and apply ``patch`` to those rows. Other rows are not shuffled.

    A few Bloom filter false positives also reach ``patch``, with nulls in the columns from ``matches``.
    """
    bloom_filter = build_bloom_filter(matches, *join_keys)
    patched = patch(bloom_filter(df).join(matches, list(join_keys), "left"))
    return bloom_filter(df, "left_anti").unionByName(patched.select(df.columns))


def _compact_json_fields(document) -> dict:
    return {"compact": document.text(), "as_string": document.string()}


def _redact_json(text: str, addresses: Collection[str]) -> tuple[str, int]:
    redacted_marker, redactions = object(), []

    def redact_object(fields: dict) -> object:
        return (
            redacted_marker
            if PlainJson(fields, True)[ADDRESS_KEY].string() in addresses
            else fields
        )

    def serialize_redacted(entry: object) -> dict:
        redactions.append(entry)
        return {}

    def preserve_number(number: str) -> str:
        return f"{_NUMBER_SENTINEL}{number}{_NUMBER_SENTINEL}"

    document = json.loads(
        text,
        object_hook=redact_object,
        parse_int=preserve_number,
        parse_float=preserve_number,
    )
    serialized = json.dumps(document, separators=(",", ":"), default=serialize_redacted)
    return (
        serialized.replace(f'"{_NUMBER_SENTINEL}', "").replace(
            f'{_NUMBER_SENTINEL}"', ""
        )
        if redactions
        else text
    ), len(redactions)
