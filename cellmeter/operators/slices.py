"""Window operations on skewed data, where one key may hold a third of all rows, too many to sort in one task.

Each key's rows are partitioned into time slices. A slice that is still skewed, because of a hot key or a
heavily duplicated record, is split into chunks (the ``piece`` column) at hash-sampled split points. Split
points only determine which task processes a row and never affect the results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.functions.keys import null_safe_join_condition
from cellmeter.workspace import cached

EVENT_ORDER = ("timestamp", "event_id")

# Target number of chunks per task. This bounds the number of split points regardless of data volume.
CHUNKS_PER_TASK = 8

# A slice with fewer sampled split points is not considered skewed and is not split.
MIN_SPLIT_POINTS = 3


@dataclass(frozen=True)
class SliceConfig:
    """Slice duration (``seconds``) and minimum average chunk size for skewed slices (``piece_rows``)."""

    seconds: int = clock.HOUR
    piece_rows: int = 10_000


# For long lookback or lookahead ranges, where hourly slices would replicate too many events.
BY_DAY = SliceConfig(seconds=clock.DAY)


def assign_slices(
    rows: DataFrame,
    key_cols: Sequence[str],
    slicing: SliceConfig = SliceConfig(),
    order_cols: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Add the time slice (``slice``), 1-based chunk index (``piece``) and skew flag (``is_crowded``).

    Within each key, slices and chunks follow ``order_cols``, whose first column must be the timestamp.
    """
    group_cols = [*key_cols, "slice"]
    sliced = rows.withColumns(
        {"slice": clock.period_index(order_cols[0], slicing.seconds), "piece": F.lit(1)}
    )
    split_points, max_split_points = _compute_split_points(
        sliced, group_cols, order_cols, slicing.piece_rows
    )
    if not max_split_points:
        return sliced.withColumn("is_crowded", F.lit(False))
    joined = sliced.alias("row").join(
        F.broadcast(split_points).alias("crowded"),
        null_safe_join_condition("row", "crowded", group_cols),
        "left",
    )
    chunked = joined.select("row.*", "cuts")
    chunk_index = F.col("piece")
    # Binary search over the split points, unrolled so that it stays in generated code.
    for step in (2**bit for bit in reversed(range(max_split_points.bit_length()))):
        is_at_or_after_split = F.try_element_at(
            "cuts", chunk_index + step - 1
        ) <= F.struct(*order_cols)
        chunked = chunked.withColumn(
            "piece", chunk_index + F.when(is_at_or_after_split, step).otherwise(0)
        )
    return chunked.withColumn("is_crowded", F.col("cuts").isNotNull()).drop("cuts")


def with_neighbours(
    events: DataFrame,
    key_cols: Sequence[str],
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    rows: int,
    seconds_back: int,
    seconds_ahead: int = 0,
    slicing: SliceConfig = SliceConfig(),
) -> DataFrame:
    """Add the ``lag`` and ``lead`` columns from ``build_columns``, computed per key in timestamp and id order.

    Results are exact for neighbours up to ``rows`` rows away and within ``seconds_back`` or ``seconds_ahead``.
    Beyond those limits, the result may be null or come from an even more distant event.

    Each event is evaluated in one slice and replicated as context to the nearby slices that need it. In a
    skewed slice, only rows near chunk boundaries are replicated; interior rows are evaluated per chunk.
    The input is scanned once for split points, once for the result, and a third time if any slice is skewed.
    """
    sliced = assign_slices(events, key_cols, slicing)
    boundary_distance = F.col("depth")
    chunk_window = Window.partitionBy(*key_cols, "slice", "piece")
    skewed = (
        sliced.where("is_crowded")
        .withColumn("place", F.row_number().over(chunk_window.orderBy(*EVENT_ORDER)))
        .withColumn(
            "depth",
            F.least("place", F.count("*").over(chunk_window) + 1 - F.col("place")),
        )
    )
    non_skewed = sliced.where(~F.col("is_crowded")).withColumns(
        {"place": F.lit(0), "depth": F.lit(0)}
    )
    epoch_seconds = F.unix_seconds("timestamp")
    nearby_slices = F.sequence(
        *(
            F.floor((epoch_seconds + offset) / slicing.seconds)
            for offset in (-seconds_ahead, seconds_back)
        )
    )
    # Replicate non-skewed rows and chunk boundary rows to each nearby slice. A null target means the row's own chunk.
    target_slices = F.when(boundary_distance <= 2 * rows, nearby_slices).otherwise(
        F.array()
    )
    target_slices = F.when(
        F.col("is_crowded"), F.array_append(target_slices, F.lit(None).cast("long"))
    ).otherwise(target_slices)
    in_own_chunk = F.col("nearby").isNull()
    in_other_slice = F.col("nearby") != F.col("slice")
    replica_cols = {
        "is_context": F.when(in_own_chunk, boundary_distance <= rows).otherwise(
            in_other_slice | (boundary_distance > rows)
        ),
        "slice": F.coalesce("nearby", "slice"),
        "piece": F.when(in_own_chunk, F.col("piece")).otherwise(0),
    }
    return (
        non_skewed.unionByName(skewed)
        .withColumn("nearby", F.explode(target_slices))
        .withColumns(replica_cols)
        .withColumns(build_columns(chunk_window.orderBy(*EVENT_ORDER, "place")))
        .where(~F.col("is_context"))
        .drop("slice", "piece", "is_crowded", "place", "depth", "nearby", "is_context")
    )


def with_close_predecessor(
    events: DataFrame,
    columns: Sequence[str],
    max_gap_seconds: int,
    slicing: SliceConfig = SliceConfig(),
) -> DataFrame:
    """Return events that occur within ``max_gap_seconds`` of the same subscriber's previous event.

    The timestamp and ``columns`` of the previous event are added with the prefix ``previous_``.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"previous_{name}": F.lag(name).over(window)
            for name in ("timestamp", *columns)
        }

    lagged = with_neighbours(
        events,
        ["msisdn"],
        build_lag_columns,
        rows=1,
        seconds_back=max_gap_seconds,
        slicing=slicing,
    )
    return lagged.where(
        clock.within("previous_timestamp", "timestamp", max_gap_seconds)
    )


def _compute_split_points(
    rows: DataFrame, group_cols: list[str], order_cols: Sequence[str], chunk_size: int
) -> tuple[DataFrame | None, int]:
    """Return the sorted split points (``cuts``) of each skewed group and the maximum number in any group."""
    spark = rows.sparkSession
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    target_chunks = CHUNKS_PER_TASK * num_tasks

    def is_sampled(modulus: int) -> Column:
        return F.xxhash64(*order_cols) % modulus == 0

    with cached(
        rows.select(*group_cols, *order_cols).where(is_sampled(chunk_size))
    ) as sample:
        sample_count, max_group_count = (
            sample.groupBy(*group_cols)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        downsample_factor = 1 + (sample_count or 0) // target_chunks
        if (max_group_count or 0) < MIN_SPLIT_POINTS * downsample_factor:
            return None, 0
        split_points = (
            sample.where(is_sampled(chunk_size * downsample_factor))
            .distinct()
            .limit(2 * target_chunks)
            .groupBy(*group_cols)
            .agg(F.sort_array(F.collect_list(F.struct(*order_cols))).alias("cuts"))
            .where(F.size("cuts") >= MIN_SPLIT_POINTS)
        )
        # Collect to the driver so that every plan branch and task retry uses the same split points.
        arrow_table = split_points.toArrow()
    return spark.createDataFrame(arrow_table, split_points.schema), max(
        map(len, arrow_table["cuts"]), default=0
    )
