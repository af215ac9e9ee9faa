"""Tests for physical plan properties that only matter at scale and that result comparisons cannot detect."""

import re

import pytest
from pyspark.sql.functions import assert_true, count_if, isnull, spark_partition_id

from postsieve import Store
from postsieve.operators import dedupe, events, skew
from postsieve.operators.suppression import mark_suppressed_raw_addresses
from postsieve.plans import identifier_index, ingest, upkeep
from postsieve.queries import decoding, feeds, insights, reports, suppression
from postsieve.queries.dataset import Dataset
from postsieve.sources.tables import EVENTS, LEDGER, MAILBOX_MESSAGES, RECIPIENTS
from tests.support.builders import make_df, ledger_row, mail, notice, payload
from tests.support.compare import collect_column


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan, with automatic broadcast joins disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[str]:
    return sorted(re.findall(r"Exchange hashpartitioning\((\w+)#", plan))


def test_triage_uses_one_join_and_one_aggregate_with_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.address_triage(spark, sample_dir))
    assert get_shuffle_keys(plan) == ["email_address", "event_id", "event_id"]
    assert "partial_max" in plan
    assert not re.search("Window|Python|raw_json|raw_body|recipient_json", plan)


def test_summary_does_not_compute_latest_bounce(spark, sample_dir, plan_of):
    assert not re.search(
        "SortAggregate|diagnostic_code|subject",
        plan_of(reports.triage_summary(spark, sample_dir)),
    )


def test_top_n_queries_apply_limit_before_shuffle(spark, sample_dir, plan_of):
    assert "TakeOrderedAndProject(limit=100" in plan_of(
        suppression.pending_candidates(spark, sample_dir)
    )
    assert re.search(
        r"WindowGroupLimit .* 50, Partial",
        plan_of(reports.triage_sections(spark, sample_dir)),
    )


def test_ledger_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(status,success)" in plan_of(
        suppression.suppression_flags(spark, sample_dir)
    )


def test_headers_are_parsed_without_python_udfs(spark, sample_dir, plan_of):
    assert not re.search(
        "Python|Arrow", plan_of(decoding.mail_headers(spark, sample_dir))
    )


@pytest.mark.parametrize("query", [decoding.signing_strings, decoding.cert_url_check])
def test_udf_fallback_only_receives_envelopes_spark_cannot_parse_exactly(
    spark, sample_dir, plan_of, query
):
    [udf_call] = re.findall(
        r"\w*(?:Python|Arrow)\w* \[.*", plan_of(query(spark, sample_dir))
    )
    assert re.match(
        r"ArrowEvalPython \[read_again\(if \(.*\) _text#\d+ else null\)", udf_call
    )


def test_filtering_decoded_feeds_does_not_repeat_parsing_or_udf_calls(
    spark, sample_dir, plan_of
):
    plan = plan_of(feeds.feed_recipients(spark, sample_dir))
    assert plan.count("parseJson") == 2 * 3
    udf_calls = sorted(re.findall(r"ArrowEvalPython \[(\w+)", plan))
    assert udf_calls == ["check_batch", "decode_batch", *["read_again"] * 3]


def test_raw_input_is_not_shuffled_on_low_cardinality_keys(spark, sample_dir, plan_of):
    assert set(get_shuffle_keys(plan_of(feeds.feed_events(spark, sample_dir)))) == {
        "arrival_seq"
    }


def test_input_with_many_splits_is_decoded_without_shuffle(
    spark, sample_dir, plan_of, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "100"})
    assert get_shuffle_keys(plan_of(decoding.mail_payloads(spark, sample_dir))) == []


def test_store_is_filtered_by_batch_keys_before_shuffle(
    spark, sample_dir, plan_of, many_partitions
):
    dataset = Dataset(spark, sample_dir)
    identifiers_df = events.event_identifiers(
        dedupe.materialize_dedupe_keys(dataset.incoming_bounces()), []
    )
    plan = plan_of(
        identifier_index.history_of(dataset.store).relevant_to(
            identifiers_df, events.IDENTIFIER_KINDS
        )
    )
    assert set(get_shuffle_keys(plan[plan.index("BroadcastHashJoin") :])) == {
        "_groupingexpression"
    }


def test_batch_does_not_scan_events_or_recipients_after_identifier_backfill(
    spark, awkward_dir, monkeypatch
):
    store = Dataset(spark, awkward_dir).working_store()
    original_read = Store.read
    upkeep.backfill_identifiers(store)
    messages = [
        mail(seq, notice(f"<{seq}>", payload(sent_id, "a@x.test")))
        for seq, sent_id in enumerate("aba", start=900)
    ]
    ingest.sync_mailbox(store, make_df(spark, MAILBOX_MESSAGES, messages[:1]))

    def read_with_scan_guard(self, table):
        df = original_read(self, table)
        return (
            df.where(assert_true(isnull("id"), "scanned").isNull())
            if table in (EVENTS, RECIPIENTS)
            else df
        )

    monkeypatch.setattr(Store, "read", read_with_scan_guard)
    messages.append(mail(903, notice("<903>", payload("stored-sent"))))
    run = ingest.sync_mailbox(store, make_df(spark, MAILBOX_MESSAGES, messages))
    assert collect_column(run.log, "outcome") == [
        "events",
        "duplicate_events",
        "duplicate_events",
    ]


@pytest.mark.parametrize(
    ("query", "key"),
    [
        (suppression.suppression_flags, "cleaned"),
        (insights.bounces_after_suppression, "email_address"),
        (suppression.suppression_delay, "week_start"),
    ],
)
def test_skewed_joins_use_broadcast_or_salting(
    spark, awkward_dir, plan_of, configure, monkeypatch, query, key
):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert f"BroadcastHashJoin [{key}#" in plan_of(query(spark, awkward_dir))
    monkeypatch.setattr(skew, "SMALL_TABLE_ROWS", 0)
    assert re.search(
        rf"SortMergeJoin \[{key}#\d+, _salt#", plan_of(query(spark, awkward_dir))
    )


def test_duplicate_rows_are_spread_across_partitions_when_ledger_is_not_broadcast(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(skew, "SMALL_TABLE_ROWS", 0)
    duplicates_df = spark.range(10_000).selectExpr(
        "'news' AS list_name", "' Hot@x.test' AS email_address"
    )
    flagged_df = mark_suppressed_raw_addresses(
        duplicates_df, make_df(spark, LEDGER, [ledger_row("hot@x.test")])
    )
    partitions = (
        flagged_df.groupBy(spark_partition_id())
        .agg(count_if("suppressed").alias("rows"))
        .collect()
    )
    assert (
        sum(part.rows for part in partitions) == 10_000
        and max(part.rows for part in partitions) < 3_000
    )


def test_small_batch_triggers_few_spark_jobs(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    store = dataset.working_store()
    arrivals_df = events.decode_request_arrivals(dataset.requests(), dataset.trust())
    store.commit(ingest.frontier_of(store)._asdict())
    jobs_before = scheduler.numTotalJobs()
    ingest.ingest(store, arrivals_df, feed=ingest.Feed("requests"))
    assert scheduler.numTotalJobs() - jobs_before <= 12


@pytest.mark.parametrize(
    "query", [suppression.suppression_dry_run, insights.triage_history]
)
def test_range_partitioned_rows_are_not_reshuffled(
    spark, awkward_dir, plan_of, configure, query
):
    configure({"spark.sql.adaptive.enabled": "false"})
    join_subplan = plan_of(query(spark, awkward_dir)).partition(
        "BroadcastHashJoin [_range#"
    )[2]
    assert (
        "Scan ExistingRDD" in join_subplan
        and "Exchange" not in join_subplan.partition("Scan ExistingRDD")[0]
    )
