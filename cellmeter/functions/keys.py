"""Expressions for joining, sorting and bucketing rows by nullable keys."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(*columns: str) -> Column:
    """Return whether all the columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in columns)


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Iterable[str]
) -> Column:
    """Build a null-safe equality condition for joining two aliased DataFrames."""
    return all_of(
        F.col(f"{left_alias}.{name}").eqNullSafe(F.col(f"{right_alias}.{name}"))
        for name in join_keys
    )


def earliest_sort_key(time_column: str, *tie_breakers: str) -> Column:
    """Build a sort key whose minimum identifies a group's earliest row by ``time_column``, nulls last."""
    return F.struct(
        F.col(time_column).isNull().alias("undated"), time_column, *tie_breakers
    )


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Hash rows evenly into buckets in ``[0, num_buckets)``. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), num_buckets).cast("int")


def surrogate_key(*columns: Column | str) -> Column:
    """Hash the columns into a non-negative 63-bit ID, so writers need no shared counter.

    Intended for summary tables, which grow with time rather than event volume. The columns are serialised
    to JSON first because the hash function alone cannot distinguish which of them is null.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.to_json(F.struct(*columns), {"timeZone": "UTC"})), 1
    )
