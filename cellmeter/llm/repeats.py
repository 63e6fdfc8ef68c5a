"""Find rows with duplicate keys without collecting all the rows of a key in one place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.workspace import MaterializeFn


def find_duplicate_keys(df: DataFrame, key_col: str, min_count: int = 2) -> DataFrame:
    """Return the values of ``key_col`` that occur at least ``min_count`` times."""
    return (
        df.groupBy(key_col).count().where(F.col("count") >= min_count).select(key_col)
    )


def select_duplicate_rows(
    df: DataFrame, key_col: str, materialize_fn: MaterializeFn
) -> DataFrame:
    """Return the rows whose ``key_col`` value occurs more than once.

    The keys are materialized before the join because Spark splits a skewed key across tasks only if both sides
    are shuffled for the join.
    """
    return df.join(
        materialize_fn(find_duplicate_keys(df, key_col)).hint("merge"),
        key_col,
        "left_semi",
    )
