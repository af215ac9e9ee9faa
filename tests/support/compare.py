"""Helpers for comparing results as multisets of rows."""

import json
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

JSON_COLUMNS = ("raw_json", "recipient_json")


def collect_rows(df: DataFrame) -> list[dict]:
    return [
        {name: _to_utc(value) for name, value in row.asDict().items()}
        for row in df.collect()
    ]


def collect_column(df: DataFrame, name: str, order_by: str = "arrival_seq") -> list:
    return [
        row[name]
        for row in sorted(
            collect_rows(df.select(*{name, order_by})), key=lambda row: row[order_by]
        )
    ]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    actual_counts, expected_counts = (
        Counter(
            map(_normalize_row, rows if isinstance(rows, list) else collect_rows(rows))
        )
        for rows in (actual, expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected: {unexpected[:2]}\n{len(missing)} missing: {missing[:2]}"
        )


def _to_utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _normalize_row(row: dict) -> tuple:
    return tuple((name, _normalize_value(name, row[name])) for name in sorted(row))


def _normalize_value(name: str, value):
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, float):
        return f"{value:.12g}"
    if name in JSON_COLUMNS and value:
        try:
            return json.dumps(json.loads(value))
        except ValueError:
            return value
    return _to_utc(value)
