"""Store row counts, and checks for the key and referential integrity constraints that Parquet does not enforce."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from postsieve.functions.bounce_types import is_transient
from postsieve.operators.events import event_identifiers
from postsieve.operators.facts import normalize_addresses
from postsieve.operators.frames import union_all


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each table, including empty tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_distinct_addresses(recipients: DataFrame) -> DataFrame:
    """Return one row counting the distinct bounced ``addresses`` and the ``transient_addresses`` among them."""
    addresses = (
        normalize_addresses(recipients)
        .groupBy("email_address")
        .agg(bool_or(is_transient()).alias("transient"))
    )
    return addresses.selectExpr(
        "count(*) AS addresses", "count_if(transient) AS transient_addresses"
    )


def extract_event_identifiers(events: DataFrame) -> DataFrame:
    """Extract identifier table rows from stored events."""
    return event_identifiers(events, [col("id").alias("event_id")]).select(
        "kind", "value", "event_id"
    )


def find_unregistered_identifiers(
    events: DataFrame, identifiers: DataFrame
) -> DataFrame:
    """Return the rows missing from the identifier table. Shared identifiers are assigned to the lowest event ID."""
    first_events = (
        extract_event_identifiers(events)
        .groupBy("kind", "value")
        .agg(F.min("event_id").alias("event_id"))
    )
    return first_events.join(identifiers, ["kind", "value"], "left_anti")


def run_integrity_checks(
    events: DataFrame, identifiers: DataFrame, recipients: DataFrame, ledger: DataFrame
) -> dict[str, DataFrame]:
    """Return a mapping from each check's name to the keys that violate it."""
    event_ids = events.selectExpr("id AS event_id")
    expected_identifiers = extract_event_identifiers(events)
    recipient_keys = recipients.selectExpr(
        "id AS recipient_id", "event_id", "email_address"
    )

    def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).count().where("count > 1").select(*keys)

    def find_unmatched_keys(
        df: DataFrame, reference_df: DataFrame, key: str
    ) -> DataFrame:
        return df.select(key).join(
            reference_df.select(key).distinct(), key, "left_anti"
        )

    return {
        "recipient_without_event": recipient_keys.join(
            event_ids, "event_id", "left_anti"
        ).drop("email_address"),
        "identifier_without_event": identifiers.join(
            event_ids, "event_id", "left_anti"
        ),
        "identifier_shared": find_duplicate_keys(expected_identifiers, "kind", "value"),
        "identifier_unregistered": expected_identifiers.join(
            identifiers, expected_identifiers.columns, "left_anti"
        ),
        "event_without_recipient": find_unmatched_keys(
            event_ids, recipient_keys, "event_id"
        ),
        "address_not_lower": recipient_keys.where(
            "email_address != lower(email_address)"
        ),
        "recipient_repeated": find_duplicate_keys(
            normalize_addresses(recipient_keys), "event_id", "email_address"
        ),
        "ledger_without_bounce": find_unmatched_keys(
            ledger, normalize_addresses(recipient_keys), "email_address"
        ),
    }
