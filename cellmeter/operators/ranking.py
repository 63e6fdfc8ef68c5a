"""Exact selection of the top fraction of rows at any scale."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.workspace import materialize


def with_top_fraction_flag(
    df: DataFrame, order_cols: Sequence[Column | str], fraction: float, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for the first ``fraction`` of rows (rounded up). ``order_cols`` must have no ties.

    A limit would move these rows into a single task. Instead, rows are range-partitioned, sorted and materialized
    with monotonically increasing ids, and the partition sizes determine the cutoff id.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("a share lies between 0 and 1")
    position_cols = {
        "sorted_range": F.spark_partition_id(),
        "sorted_place": F.monotonically_increasing_id(),
    }
    ranked = materialize(df.orderBy(*order_cols).withColumns(position_cols), "ranked")
    partition_stats = sorted(
        ranked.groupBy("sorted_range")
        .agg(F.min("sorted_place"), F.count("*"))
        .collect()
    )
    remaining = math.ceil(
        Fraction(str(fraction)) * sum(size for *_, size in partition_stats)
    )
    cutoff_id = 0
    for _, first_id, size in partition_stats:
        if remaining > 0:
            remaining, cutoff_id = remaining - size, first_id + min(remaining, size)
    return ranked.withColumn(flag_col, F.col("sorted_place") < cutoff_id).drop(
        *position_cols
    )
