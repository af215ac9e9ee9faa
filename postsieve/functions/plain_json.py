"""Strict JSON parsing in Python, for the few documents that Spark rejects as too large or cannot parse losslessly."""

import json
import math
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# Serialized forms of the non-string JSON values that are treated as empty.
EMPTY_VALUES = ("false", "0", "0.0", "-0.0", "[]", "{}")

_MAX_INTEGER_LENGTH = 100
_UNQUOTE_SENTINEL = uuid.uuid4().hex


@dataclass(frozen=True)
class _HugeNumber:
    """A number too large for Python to convert safely, stored as its original literal."""

    text: str


@dataclass(frozen=True)
class PlainJson:
    """A node in a parsed JSON document. Mirrors the ``variants.Json`` API, but returns values instead of columns."""

    value: object = None
    present: bool = False

    @staticmethod
    def parse(text: str | None) -> "PlainJson":
        """Return the root node, or an absent node if the text is not exactly one JSON value."""
        try:
            return PlainJson(build_strict_decoder().decode(text or ""), True)
        except (ValueError, RecursionError):
            return PlainJson()

    def __getitem__(self, key: str) -> "PlainJson":
        return (
            PlainJson(self.value[key], True)
            if self.is_object() and key in self.value
            else PlainJson()
        )

    def unless_it_has(self, key: str) -> "PlainJson":
        return PlainJson() if self[key].exists() else self

    def exists(self) -> bool:
        return self.present

    def is_object(self) -> bool:
        return isinstance(self.value, dict)

    def is_filled_object(self) -> bool:
        return self.is_object() and bool(self.value)

    def string(self) -> str | None:
        return (
            _replace_lone_surrogates(self.value)
            if isinstance(self.value, str)
            else None
        )

    def text(self) -> str | None:
        if self.value is None or isinstance(self.value, str):
            return self.string()
        serialized = json.dumps(
            self.value,
            ensure_ascii=False,
            separators=(",", ":"),
            sort_keys=True,
            default=_wrap_in_sentinels,
        )
        return _replace_lone_surrogates(
            serialized.replace(f'"{_UNQUOTE_SENTINEL}', "").replace(
                f'{_UNQUOTE_SENTINEL}"', ""
            )
        )

    def text_or_empty(self) -> str:
        text = self.text() or ""
        return "" if text in EMPTY_VALUES and self.string() is None else text

    def strings(self, keys: Collection[str]) -> dict | None:
        return {key: self[key].string() for key in keys} if self.is_object() else None

    def texts(self, keys: Collection[str]) -> dict | None:
        return {key: self[key].text() for key in keys} if self.is_object() else None

    def text_of_each(self) -> list:
        return [element.text() for element in self._elements()]

    def texts_of_each(self, keys: Collection[str]) -> list:
        return [element.texts(keys) for element in self._elements()]

    def key_of_each(self, key: str) -> list:
        return [
            element[key].text_or_empty() if element.is_object() else None
            for element in self._elements()
        ]

    def _elements(self) -> list["PlainJson"]:
        return (
            [PlainJson(element, True) for element in self.value]
            if isinstance(self.value, list)
            else []
        )


def build_strict_decoder() -> json.JSONDecoder:
    return json.JSONDecoder(
        parse_int=lambda text: (
            int(text) if len(text) <= _MAX_INTEGER_LENGTH else _HugeNumber(text)
        ),
        parse_float=lambda text: (
            float(text) if math.isfinite(float(text)) else _HugeNumber(text)
        ),
        parse_constant=_reject_constant,
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _wrap_in_sentinels(number: _HugeNumber) -> str:
    return f"{_UNQUOTE_SENTINEL}{number.text}{_UNQUOTE_SENTINEL}"


def _replace_lone_surrogates(text: str) -> str:
    """Replace unpaired surrogates with '?' to match Spark."""
    return text.encode(errors="replace").decode()
