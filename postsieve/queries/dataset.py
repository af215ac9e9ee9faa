"""Access to the folder of input tables that the built-in queries run on."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators.events import filter_bounces, union_feeds
from postsieve.operators.signatures import Trust
from postsieve.plans.ingest import new_mail
from postsieve.plans.snapshots import export_snapshot
from postsieve.scratch import new_path
from postsieve.sources.landed import read_mailbox, read_requests
from postsieve.sources.store import Store
from postsieve.sources.tables import (
    MAILBOX_MESSAGES,
    NOTIFICATION_REQUESTS,
    SIGNING_KEYS,
    STORE_TABLES,
    Table,
)

log = logging.getLogger(__name__)

# Defaults for the built-in queries. Fixed timestamps make their results reproducible.
RUN_TIME = datetime(2025, 6, 1, tzinfo=UTC)
MODEL_CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)
PROVIDER_DOMAIN = "skyrelay.example"

PROVIDER_DOMAIN_SETTING = "spark.postsieve.providerDomain"


@dataclass(frozen=True)
class Dataset:
    spark: SparkSession
    folder: str

    @cached_property
    def store(self) -> Store:
        """The input store, for read-only use."""
        return Store.existing(self.spark, self.folder)

    def working_store(self) -> Store:
        """Create a writable store initialized from the input tables. Plain files with no commits are read in place."""
        base_path = self.store.path
        if self.store.commits:
            export_snapshot(self.store, base_path := self.output("snapshot"))
        return Store.create(self.spark, self.output("store"), base_path)

    def output(self, purpose: str) -> str:
        """Return a new query output path in the shared folder, and log it so that the output can be found."""
        path = new_path(self.spark, purpose)
        log.info("Writing %s to %s", purpose, path)
        return path

    def read(self, table: Table) -> DataFrame:
        return (
            self.store.read(table)
            if table in STORE_TABLES
            else table.load(self.spark, self.folder)
        )

    def mail(self) -> DataFrame:
        return read_mailbox(self.spark, MAILBOX_MESSAGES.path_in(self.folder))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, NOTIFICATION_REQUESTS.path_in(self.folder))

    def legacy_events(self) -> DataFrame:
        """Read the legacy event table without enforcing a schema."""
        return self.spark.read.parquet(f"{self.folder}/legacy_events.parquet")

    @property
    def provider_domain(self) -> str:
        return self.spark.conf.get(PROVIDER_DOMAIN_SETTING, PROVIDER_DOMAIN)

    def trust(self) -> Trust:
        return Trust(self.read(SIGNING_KEYS), self.provider_domain)

    def incoming_bounces(self) -> DataFrame:
        """Return the bounces from new mail and verified requests, before deduplication."""
        return filter_bounces(
            union_feeds(
                new_mail(self.store, self.mail()), self.requests(), self.trust()
            )
        )
