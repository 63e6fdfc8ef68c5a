"""Build small DataFrames from literal values, such as parameters or run results."""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.functions import clock


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema such as ``"name string, weight double"``.

    The rows are embedded in the plan as literals; ``createDataFrame`` would start Python workers to read them.
    """
    row_structs = F.array(*(F.struct(*map(_to_literal, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(row_structs.cast(f"array<struct<{schema_ddl}>>"))
    )


def _to_literal(value: object) -> Column:
    return clock.day_literal(value) if type(value) is dt.date else F.lit(value)
