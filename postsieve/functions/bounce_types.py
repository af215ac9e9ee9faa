"""Predicates for the Permanent and Transient bounce types. Matching is case-insensitive and values are not trimmed."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

PERMANENT = "Permanent"
TRANSIENT = "Transient"


def is_permanent() -> Column:
    """Return whether ``bounce_type`` is Permanent. A null type yields false rather than null."""
    return expr("lower(bounce_type) <=> 'permanent'")


def is_transient() -> Column:
    """Return whether ``bounce_type`` is Transient. A null type yields false rather than null."""
    return expr("lower(bounce_type) <=> 'transient'")
