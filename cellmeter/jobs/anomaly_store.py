"""Write detected anomalies to the anomaly table."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions import clock
from cellmeter.operators.sequences import with_new_ids
from cellmeter.sources import Table


def append_new_anomalies(anomalies_df: DataFrame, target: Table) -> dt.datetime:
    """Append anomalies not yet recorded for their event, assigning IDs above the current maximum.

    Returns the ``detected_at`` timestamp of the new rows.
    """
    detected_at = clock.now()
    key_columns = list(target.layout.key)
    target.create()
    existing_df = target.read()
    max_id = existing_df.agg(F.zeroifnull(F.max("id"))).scalar()
    new_df = with_new_ids(
        anomalies_df.join(existing_df, key_columns, "left_anti"),
        key_columns,
        after=max_id,
    )
    target.append(new_df.withColumn("detected_at", F.lit(detected_at)))
    return detected_at
