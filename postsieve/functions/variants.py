"""Strict JSON parsing with Spark's variant type, for payloads whose fields may be missing or of an unexpected type."""

import uuid
from collections.abc import Callable, Collection, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    octet_length,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from postsieve.functions.plain_json import EMPTY_VALUES, PlainJson
from postsieve.functions.sliced import OBJECT_SLICE_BYTES, sliced_udf
from postsieve.operators.frames import prevent_filter_pushdown
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# Spark's parser rejects very long numbers, keys and strings. Input shorter than this never hits those limits.
_MAX_SAFE_BYTES = 1000
# Matches a fraction, an exponent or an integer beyond decimal precision. A variant would serialize 5.0 as 5.
_INEXACT_NUMBER = (
    r"[:,\[]\s*+-?(?:\d++(?:\.\d++|(?=[eE]))(?:[eE][+-]?\d++)?|\d{39,}+)\s*+[,}\]]"
)

_END_SENTINEL = uuid.uuid4().hex


class Json:
    """A JSON path into a variant column. Indexing selects a nested key, and the methods extract the value."""

    def __init__(self, variant: Column | str, path: str = "$"):
        self._variant, self._path = variant, path

    @classmethod
    def parsed(cls, col_name: str) -> "Json":
        """Return the document root of a column added by ``_with_parsed_json``."""
        return cls(col_name, "$[0]")

    def __getitem__(self, key: str) -> "Json":
        return Json(self._variant, f"{self._path}.{key}")

    def unless_it_has(self, key: str) -> "Json":
        """Return this path, treating its value as missing if it is an object containing ``key``."""
        variant = (
            col(self._variant) if isinstance(self._variant, str) else self._variant
        )
        return Json(when(~self[key].exists(), variant), self._path)

    def _as(self, data_type: str) -> Column:
        return try_variant_get(self._variant, self._path, data_type)

    def exists(self) -> Column:
        """Check whether the key is present, even if its value is null."""
        return self._as("variant").isNotNull()

    def is_object(self) -> Column:
        return self._as("struct<>").isNotNull()

    def is_filled_object(self) -> Column:
        return coalesce(size(self._as("map<string,struct<>>")) > 0, lit(False))

    def string(self) -> Column:
        """Return the value if it is a string, else null. Strings are the only JSON values that cast to binary."""
        return self._as("binary").cast("string")

    def text(self) -> Column:
        """Return strings unchanged and other values as compact JSON with sorted keys. Null if missing or null."""
        return self._as("string")

    def text_or_empty(self) -> Column:
        """Like ``text``, but return '' if the value is missing, null, false, zero or an empty array or object."""
        text = self.text()
        return coalesce(self.string(), when(~text.isin(*EMPTY_VALUES), text), lit(""))

    def strings(self, keys: Collection[str]) -> Column:
        """Extract the ``string`` value of each key into a struct in a single pass. Null for non-objects."""
        return self._as(_build_struct_ddl(keys, "binary")).cast(
            _build_struct_ddl(keys, "string")
        )

    def texts(self, keys: Collection[str]) -> Column:
        """Extract the ``text`` value of each key into a struct in a single pass. Null for non-objects."""
        return self._as(_build_struct_ddl(keys, "string"))

    def text_of_each(self) -> Column:
        """Apply ``text`` to each array element."""
        return self._elements("string")

    def texts_of_each(self, keys: Collection[str]) -> Column:
        """Apply ``texts`` to each array element."""
        return self._elements(_build_struct_ddl(keys, "string"))

    def key_of_each(self, key: str) -> Column:
        """Extract ``key`` from each array element with ``text_or_empty``. Non-object elements become null."""
        elements = self._elements(_build_struct_ddl([key], "variant"))
        return transform(
            elements,
            lambda element: when(
                element.isNotNull(), Json(element[key]).text_or_empty()
            ),
        )

    def _elements(self, data_type: str) -> Column:
        """Cast array elements to ``data_type``, with null for failed casts. Non-arrays yield an empty array."""
        return coalesce(self._as(f"array<{data_type}>"), array())


# Extracts data from a document. Called with a ``Json`` to build columns, or a ``PlainJson`` to compute Python values.
type Reader[Result] = Callable[[Json | PlainJson], Result]


def read_json(
    df: DataFrame,
    text: Column | str,
    fields: Reader[dict],
    payload_readers: Sequence[Reader] = (),
) -> DataFrame:
    """Parse a JSON column and add its ``fields`` and ``json_status``: 'not_json', 'not_object', 'empty' or 'object'.

    Before the fields are extracted, ``payload_readers`` are applied in order to unwrap embedded JSON. A payload that
    parses as an object replaces the document. Parsing runs natively in Spark, and falls back to Python only for rows
    that may have exceeded the parser's size limits or contain a number that Spark would serialize differently.
    """
    # Without this barrier, Spark chains an earlier Python UDF to the one below, duplicating the expressions in between.
    input_df = prevent_filter_pushdown(
        df.withColumn("_text", col(text) if isinstance(text, str) else text)
    )
    parsed_df = _with_parsed_json(input_df, "_json", "_text")
    parsed_df = parsed_df.select(
        "*",
        _get_json_status().alias("json_status"),
        _needs_fallback("_text", "_json").alias("_unsure"),
    )
    for reader in payload_readers:
        inner_text, unwrapped_cols = _build_unwrap_step(reader)
        parsed_df = _with_parsed_json(
            parsed_df.withColumn("_inner_text", inner_text), "_inner", "_inner_text"
        ).withColumns(unwrapped_cols)
    output_names = ["json_status", *_build_field_columns(fields)]
    extracted_df = parsed_df.withColumns(_build_field_columns(fields))

    schema = StructType(
        [field for field in extracted_df.schema if field.name in output_names]
    ).toNullable()
    arrow_type = to_arrow_type(schema)

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and _parse_json_fallback(text, fields, payload_readers)
                for text in texts.to_pylist()
            ],
            arrow_type,
        )

    fallback_col = sliced_udf(
        parse_batch, schema, OBJECT_SLICE_BYTES
    ).asNondeterministic()(expr("IF(_unsure, _text, NULL)"))
    output_exprs = (
        f"IF(_again IS NULL, {name}, _again.{name}) AS {name}" for name in output_names
    )
    return extracted_df.withColumn("_again", fallback_col).selectExpr(
        *df.columns, *output_exprs
    )


def _parse_json_fallback(
    text: str, fields: Callable, payload_readers: Sequence[Callable]
) -> dict | None:
    if not (document := PlainJson.parse(text)).exists():
        return None
    status = (
        "object"
        if document.is_filled_object()
        else "empty" if document.is_object() else "not_object"
    )
    for reader in payload_readers:
        payload = PlainJson.parse(reader(document))
        document = payload if payload.is_object() else document
    try:
        return {"json_status": status} | fields(document)
    except RecursionError:
        return None


@cache
def _build_field_columns(fields: Reader[dict]) -> dict[str, Column]:
    return fields(Json.parsed("_json"))


@cache
def _get_json_status() -> Column:
    document = Json.parsed("_json")
    status = when(isnull("_json"), "not_json").when(
        document.is_filled_object(), "object"
    )
    return status.when(document.is_object(), "empty").otherwise("not_object")


@cache
def _needs_fallback(text: str, variant: str) -> Column:
    return when(isnull(variant), octet_length(text) > _MAX_SAFE_BYTES).otherwise(
        col(text).rlike(_INEXACT_NUMBER)
    )


@cache
def _build_unwrap_step(find: Reader) -> tuple[Column, dict[str, Column]]:
    return find(Json.parsed("_json")), {
        "_json": when(Json.parsed("_inner").is_object(), col("_inner")).otherwise(
            col("_json")
        ),
        "_unsure": col("_unsure") | _needs_fallback("_inner_text", "_inner"),
    }


def _build_struct_ddl(keys: Collection[str], data_type: str) -> str:
    return f"struct<{', '.join(f'{key}: {data_type}' for key in keys)}>"


def _with_parsed_json(df: DataFrame, col_name: str, text: Column | str) -> DataFrame:
    """Parse ``text`` into column ``col_name``, which is null unless the text is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array
    whose second element must be an unguessable sentinel. Read the result with ``Json.parsed(col_name)``.

    Duplicate keys keep their last value. Spark only supports this through a session config, which is enabled here.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    validated_json = expr(
        f"IF(try_variant_get({col_name}, '$[1]', 'string') = '{_END_SENTINEL}', {col_name}, NULL)"
    )
    return df.withColumn(col_name, wrapped_json).withColumn(col_name, validated_json)
