"""E-mail bounce ingestion, triage and suppression on Apache Spark."""

from postsieve.session import get_spark
from postsieve.sources.store import Store

__all__ = ["Store", "get_spark"]
