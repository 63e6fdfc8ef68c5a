"""Generate surrogate ids and date spines without a global sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.keys import hash_bucket

ID_BUCKETS = 16_384


def with_new_ids(df: DataFrame, key_cols: Sequence[str], after: Column) -> DataFrame:
    """Add a unique ``id`` greater than ``after``. Rows must be unique on ``key_cols``.

    Rows are hashed into buckets that are numbered independently and produce interleaved ids. This avoids a
    global sort, is deterministic across task retries, and leaves few gaps.
    """
    bucket = hash_bucket(ID_BUCKETS, *key_cols)
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key_cols)).cast("long")
    )
    return df.withColumn("id", after + 1 + (row_number - 1) * ID_BUCKETS + bucket)


def build_date_spine(df: DataFrame, date_col: Column) -> DataFrame:
    """Return one row per ``date`` from the minimum to the maximum of ``date_col``, inclusive."""
    date_range = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range.select(F.explode("days").alias("date"))
