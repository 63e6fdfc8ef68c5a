"""Test data builders. All subscribers, regions and messages are synthetic."""

import datetime as dt
import itertools
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellmeter import schemas
from cellmeter.functions import clock
from cellmeter.sources import Layout

DAY = dt.date(2025, 3, 1)
NEXT_DAY = DAY + dt.timedelta(days=1)
MSISDN = "9000001****"
OTHER_MSISDN = "9000002****"

TimeLike = str | dt.datetime | None

_id_counter = itertools.count(1)


def at(time: TimeLike, **offset: float) -> dt.datetime | None:
    """Build a UTC datetime from an ISO string or a time such as ``10:30`` on ``DAY``, shifted by ``offset``."""
    if time is None:
        return None
    if isinstance(time, str) and time[2] == ":":
        time = f"{DAY}T{time}"
    return clock.as_instant(time) + dt.timedelta(**offset)


def event(time: TimeLike = "10:00", event_type: str | None = "sms", **fields) -> dict:
    """Build an event with a monotonically increasing ID. Columns without a value or default are null."""
    defaults = {
        "event_id": f"e{next(_id_counter):07}",
        "msisdn": MSISDN,
        "region": "North",
    }
    return defaults | {"event_type": event_type, "timestamp": at(time)} | fields


def message(
    content: dict | str | bytes | None, received: TimeLike = "12:00", **position: int
) -> dict:
    """Build a message with a monotonically increasing offset. The payload is a JSON-encoded event or raw content."""
    if isinstance(content, dict):
        content = json.dumps(content, default=dt.datetime.isoformat)
    value = content.encode() if isinstance(content, str) else content
    return {
        "topic_partition": 0,
        "topic_offset": next(_id_counter),
        "broker_time": at(received),
        "value": value,
    } | position


def make_metric(time: TimeLike = "10:00", event_count: int = 1, **fields) -> dict:
    """Build a minute metrics row processed two minutes after its window ends."""
    timestamps = {
        "window_start": at(time),
        "window_end": at(time, minutes=1),
        "processed_at": at(time, minutes=3),
    }
    return (
        {
            "id": next(_id_counter),
            "event_type": "sms",
            "region": "North",
            "event_count": event_count,
        }
        | timestamps
        | fields
    )


def stat(
    event_type: str | None,
    region: str | None,
    total_events: int = 1,
    date: dt.date = DAY,
    **fields,
) -> dict:
    """Build a daily stats row created at 02:00 on the following day."""
    key = {"date": date, "event_type": event_type, "region": region}
    return (
        key
        | {
            "id": next(_id_counter),
            "total_events": total_events,
            "created_at": at(f"{date}", hours=26),
        }
        | fields
    )


def make_anomaly(
    event_id: str | None, anomaly_type: str | None = "confirmed_fraud", **fields
) -> dict:
    """Build an anomaly row."""
    return {
        "id": next(_id_counter),
        "event_id": event_id,
        "anomaly_type": anomaly_type,
    } | fields


def make_df(schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the active session."""
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows), schema)


def make_events_df(*rows: dict) -> DataFrame:
    return make_df(schemas.STORED_EVENT, rows)


def make_messages_df(*rows: dict) -> DataFrame:
    return make_df(schemas.MESSAGE, rows)


def make_metrics_df(*rows: dict) -> DataFrame:
    return make_df(schemas.STORED_METRIC, rows)


def make_stats_df(*rows: dict) -> DataFrame:
    return make_df(schemas.STORED_DAILY_STAT, rows)


def make_anomalies_df(*rows: dict) -> DataFrame:
    return make_df(schemas.ANOMALY, rows)


def regions(**weights: int) -> DataFrame:
    return make_df(
        schemas.REGION_WEIGHT,
        ({"region": name, "weight": weight} for name, weight in weights.items()),
    )


def write_table(data_dir: Path, layout: Layout, rows: Iterable[dict]) -> str:
    """Append ``rows`` as a new Parquet file to the layout's table in ``data_dir`` and return the table path."""
    table_path = data_dir / f"{layout.name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(layout.schema, rows),
        table_path / f"part-{next(_id_counter)}.parquet",
    )
    return str(table_path)


def list_data_files(path: Path | str) -> set[Path]:
    """List Parquet files recursively. Spark generates unique file names, so this can be used to detect rewrites."""
    return {file for file in Path(path).rglob("*.parquet") if file.is_file()}


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
