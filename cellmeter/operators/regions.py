"""Validate regions against the lookup table to detect misspelt and foreign ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_INLINED_REGIONS = 1000


def with_known_region(
    df: DataFrame, regions: DataFrame, max_inlined: int = MAX_INLINED_REGIONS
) -> DataFrame:
    """Add ``region_is_known`` to a batch or streaming DataFrame, true where the region is in ``regions``.

    The data may be skewed towards one region, so a small lookup is inlined as literals to avoid a shuffle.
    Lookups with more than ``max_inlined`` rows fall back to a join.
    """
    region_rows = regions.select("region").take(max_inlined + 1)
    if len(region_rows) <= max_inlined:
        return df.withColumn(
            "region_is_known", F.col("region").isin([name for (name,) in region_rows])
        )
    return df.join(
        regions.select("region", F.lit(True).alias("region_is_known")), "region", "left"
    )


def filter_known_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Keep only the rows whose region is in ``regions``."""
    return (
        with_known_region(df, regions).where("region_is_known").drop("region_is_known")
    )
