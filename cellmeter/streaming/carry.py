"""State persisted between micro-batches, for windows that look back beyond the current batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.filesystem import HadoopDirectory
from cellmeter.sources.parquet import replacing
from cellmeter.streaming.runner import Batch, StreamOptions


class StateTable:
    """A small state table in the checkpoint directory. ``retain_fn`` selects the rows that later batches may need.

    Per-key state would send all events of a hot MSISDN through one task. Storing state as a table lets a
    micro-batch use the same sliced windows as a batch job. Writes alternate between two slots, so a
    replayed batch finds the previous batch's state intact.
    """

    def __init__(
        self,
        spark: SparkSession,
        options: StreamOptions,
        retain_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = f"{options.checkpoint}/carry"
        self._keep = retain_fn

    def extend(self, batch: Batch) -> DataFrame:
        """Return the previous state unioned with the batch's rows (flagged ``is_new``), and persist the next state."""
        df = batch.rows.withColumn("is_new", F.lit(True))
        write_slot = 0
        if HadoopDirectory(self._spark, self._path).has("slot=*"):
            slots = self._spark.read.schema("batch_number long, slot int").parquet(
                self._path
            )
            previous_slots = slots.where(F.col("batch_number") < batch.number)
            (latest_slot,) = previous_slots.agg(
                F.max_by("slot", "batch_number")
            ).first()
            if latest_slot is not None:
                state_df = self._spark.read.schema(batch.rows.schema).parquet(
                    f"{self._path}/slot={latest_slot}"
                )
                df = state_df.withColumn("is_new", F.lit(False)).unionByName(df)
                write_slot = 1 - latest_slot
        metadata_cols = {
            "batch_number": F.lit(batch.number).cast("long"),
            "slot": F.lit(write_slot),
        }
        replacing(
            self._keep(df).drop("is_new").withColumns(metadata_cols), "slot"
        ).parquet(self._path)
        return df
