"""Tests for the triage rules on an example store, and for the row order and exact bytes of exports."""

import csv
import io
import json

import pytest

from postsieve import Store
from postsieve.operators import triage
from postsieve.plans import reports
from postsieve.queries import reports_sql, suppression, suppression_sql
from postsieve.queries.dataset import RUN_TIME
from postsieve.queries.shared_sql import section_case_sql
from postsieve.sources.tables import SEND_LIST
from tests.support.builders import Bounces, at, make_df
from tests.support.compare import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_sql,
)

LATEST_FIRST_ORDER = "last_seen DESC, email_address"


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    bounces = (
        Bounces()
        .add("gone@x.test", "Permanent")
        .add("mixed@x.test", "Permanent", at(hours=-1))
    )
    for hour, local_parts in enumerate(
        ("thrice mixed twice once", "thrice mixed twice", "thrice"), start=1
    ):
        bounces.add(
            [f"{name}@x.test" for name in local_parts.split()], stored=at(hours=hour)
        )
    cursor = {"label": "inbox", "last_uid": 17, "updated_at": at()}
    return Store.existing(
        spark, bounces.write(tmp_path_factory.mktemp("example"), scan_state=[cursor])
    )


def read_part_files(output_dir):
    return [
        text
        for path in sorted(output_dir.glob("part-*"))
        if (text := path.read_bytes().decode("utf-8"))
    ]


def to_csv_text(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def assert_csv_matches(output_dir, rows):
    """Assert that every part file starts with the header and the combined rows match Python's CSV writer output."""
    header = to_csv_text([rows[0].keys()])
    parts = read_part_files(output_dir)
    assert len(parts) > 1 and all(text.startswith(header) for text in parts)
    assert "".join(text.removeprefix(header) for text in parts) == to_csv_text(
        row.values() for row in rows
    )


def export_and_load_report(store, output_dir, **options):
    reports.export_triage_report(
        store, str(output_dir / "report"), now=RUN_TIME, **options
    )
    [text] = read_part_files(output_dir / "report")
    return json.loads(text)


def listed(report):
    return {
        section["key"]: [row["email_address"] for row in section["rows"]]
        for section in report["sections"]
    }


def test_nested_report_structure_and_content(example, tmp_path):
    report = export_and_load_report(example, tmp_path)
    assert list(report) == [
        "store",
        "last_scan",
        "generated_at",
        "bucket_filter",
        "summary",
        "sections",
    ]
    assert (report["store"], report["generated_at"]) == (
        example.path,
        "2025-06-01T00:00:00.000000Z",
    )
    assert report["last_scan"] == {
        "label": "inbox",
        "last_uid": 17,
        "updated_at": "2025-03-01T00:00:00.000000Z",
    }
    assert report["summary"] == {
        "total_addresses": 5,
        "remove now": 3,
        "watch": 1,
        "ignore for now": 1,
    }
    assert list(listed(report).items()) == [
        ("remove-now-permanent", ["mixed@x.test", "gone@x.test"]),
        ("remove-now-transient", ["thrice@x.test"]),
        ("watch", ["twice@x.test"]),
        ("ignore", ["once@x.test"]),
    ]
    for section in report["sections"]:
        assert list(section) == ["key", "title", "subtitle", "bucket", "rows"]
        assert all(list(row) == triage.TRIAGE_COLUMNS for row in section["rows"])


def test_bucket_filter_restricts_sections_but_summary_counts_all_matches(
    example, tmp_path
):
    report = export_and_load_report(example, tmp_path, bucket=" Watch")
    assert report["bucket_filter"] == "watch" and listed(report) == {
        "watch": ["twice@x.test"]
    }
    assert report["summary"] == {
        "total_addresses": 2,
        "remove now": 1,
        "watch": 1,
        "ignore for now": 0,
    }


def test_zero_limit_returns_empty_sections_and_full_summary(example, tmp_path):
    report = export_and_load_report(example, tmp_path, limit=0)
    assert (
        list(listed(report).values()) == [[]] * 4
        and report["summary"]["total_addresses"] == 5
    )


@pytest.mark.parametrize("limit", [100_001, 10**12, None])
def test_limit_has_no_upper_bound(example, limit):
    report = reports.triage_report(example, limit=limit).first()
    assert [len(section.rows) for section in report.sections] == [2, 1, 1, 1]


def test_unlimited_report_is_flattened_and_matches_nested_report(
    example, tmp_path, many_partitions
):
    reports.export_triage_report(
        example, str(tmp_path / "full"), "remove-now", limit=None, now=RUN_TIME
    )
    nested_report = export_and_load_report(example, tmp_path, bucket="remove-now")
    expected = [
        {"section_key": section["key"], "position": position} | row
        for section in nested_report["sections"]
        for position, row in enumerate(section.pop("rows"), start=1)
    ]
    assert [
        json.loads(line)
        for line in "".join(read_part_files(tmp_path / "full" / "rows")).splitlines()
    ] == expected
    assert [
        json.loads(text) for text in read_part_files(tmp_path / "full" / "head")
    ] == [nested_report]


@pytest.mark.parametrize("settings", [{"limit": -1}, {"bucket": "delete"}])
def test_rejects_invalid_report_settings(example, settings):
    with pytest.raises(ValueError):
        reports.triage_report(example, **settings)


@pytest.mark.parametrize(
    ("name", "meant"),
    [
        (None, None),
        (" ", None),
        ("REMOVE_NOW", "remove now"),
        ("ignore-for-now ", "ignore for now"),
    ],
)
def test_bucket_names_are_normalized(name, meant):
    assert triage.resolve_bucket(name) == meant


def test_limited_triage_returns_highest_priority_first(example):
    rows = reports.load_triage(example, "remove now", limit=3).collect()
    assert [row.email_address for row in rows] == [
        "mixed@x.test",
        "gone@x.test",
        "thrice@x.test",
    ]


def test_flat_report_limit_applies_per_section(example, tmp_path):
    rows = reports.export_flat_triage(
        example, str(tmp_path / "out"), "remove-now", limit=1
    ).collect()
    assert [row.email_address for row in rows] == ["mixed@x.test", "thrice@x.test"]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_exports_preserve_order_and_content_across_part_files(
    spark, request, tables, tmp_path, many_partitions
):
    input_dir = request.getfixturevalue(tables)
    store = Store.existing(spark, input_dir)
    reports.export_flat_triage(store, str(tmp_path / "triage"))
    ordered_sql = f"{reports_sql.TRIAGE_REPORT_CSV} ORDER BY {section_case_sql(0, 1, 2, 3)}, {LATEST_FIRST_ORDER}"
    assert_csv_matches(tmp_path / "triage", run_sql(ordered_sql, input_dir))

    reports.export_many(
        reports.load_suppression_rows(store),
        {fmt: str(tmp_path / fmt) for fmt in ("csv", "json")},
    )
    expected = run_sql(
        f"{reports_sql.SUPPRESSION_EXPORT} ORDER BY {LATEST_FIRST_ORDER}", input_dir
    )
    assert_csv_matches(tmp_path / "csv", expected)
    assert [
        json.loads(line)
        for line in "".join(read_part_files(tmp_path / "json")).split("\n")[:-1]
    ] == expected


def test_empty_csv_export_includes_header(store, tmp_path):
    df = reports.export_suppressions(store, str(tmp_path / "out"))
    assert df.isEmpty() and read_part_files(tmp_path / "out") == [
        to_csv_text([df.columns])
    ]


def test_export_rejects_existing_path_and_unknown_format(example, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        reports.export_suppressions(example, str(tmp_path))
    with pytest.raises(ValueError, match="Unknown format"):
        reports.export_suppressions(example, str(tmp_path / "out"), "xml")


def test_transient_review_is_sorted_by_count_descending(spark, sample_dir):
    facts_df = reports.load_facts(Store.existing(spark, sample_dir))
    expected = run_sql(
        f"{reports_sql.TRANSIENT_REVIEW} ORDER BY transient_count DESC, {LATEST_FIRST_ORDER}",
        sample_dir,
    )
    assert collect_rows(triage.transient_review(facts_df)) == expected
    assert collect_rows(triage.transient_review(facts_df, limit=7)) == expected[:7]


def test_scrubbed_lists_are_partitioned_by_action(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    reports.scrub_send_lists(
        Store.existing(spark, awkward_dir),
        SEND_LIST.load(spark, awkward_dir),
        output_dir,
    )
    rows_by_action = {
        action: spark.read.parquet(f"{output_dir}/action={action}").collect()
        for action in ("mail", "hold")
    }
    verdicts = {
        action: {row.verdict for row in rows} for action, rows in rows_by_action.items()
    }
    assert verdicts == {
        "mail": {"send", "watch"},
        "hold": {"blank", "suppressed", "remove"},
    }

    for list_name in ("news", "offers"):
        predicate = f"list_name = '{list_name}' AND verdict IN ('send', 'watch')"
        expected = run_sql(
            f"SELECT * FROM ({reports_sql.SEND_LIST_SCRUB}) WHERE {predicate}",
            awkward_dir,
        )
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/action=mail/list={list_name}"), expected
        )


def test_arbitrary_list_names_get_distinct_partitions_and_round_trip(
    spark, example, tmp_path
):
    names = sorted(
        [
            "",
            "n" * 250,
            "n" * 251,
            "__HIVE_DEFAULT_PARTITION__",
            "../up",
            "News",
            "news",
            "007",
            "7",
            "é\n",
        ]
    )
    lists_df = make_df(
        spark,
        SEND_LIST,
        [{"list_name": name, "email_address": "a@x.test"} for name in names],
    )
    assert (
        collect_column(
            reports.scrub_send_lists(example, lists_df, str(tmp_path / "out")),
            "list_name",
            "list_name",
        )
        == names
    )
    assert len(list(tmp_path.glob("out/action=mail/list=*"))) == len(names)


def test_status_query_exports_recent_attempts(spark, awkward_dir, caplog):
    with caplog.at_level("INFO", "postsieve"):
        suppression.suppression_status(spark, awkward_dir)
    [(_, path)] = [
        record.args for record in caplog.records if "recent-attempts" in record.args
    ]
    expected = run_sql(
        f"SELECT position, email_address, status FROM ({suppression_sql.RECENT_SUBMISSIONS})",
        awkward_dir,
    )
    assert_same_rows(
        spark.read.json(path).select("position", "email_address", "status"), expected
    )
