"""Read and write the event topic: a Kafka topic (``kafka://host:9092/topic``) or a Parquet archive of one."""

import itertools
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.filesystem import HadoopDirectory
from cellmeter.functions import clock
from cellmeter.sources.layouts import MESSAGES
from cellmeter.sources.parquet import ParquetTable, replacing

KAFKA_SCHEME = "kafka://"
EARLIEST = "earliest"
LATEST = "latest"

_KAFKA_COLUMNS = {
    "partition": "topic_partition",
    "offset": "topic_offset",
    "timestamp": "broker_time",
}


def read_topic(
    spark: SparkSession,
    source: str,
    start: str = EARLIEST,
    options: Mapping[str, str] | None = None,
    *,
    streaming: bool = False,
) -> DataFrame:
    """Read topic messages with their partition, offset and broker timestamp.

    ``start`` is ``earliest``, an ISO broker timestamp or, for a Kafka stream, ``latest``. A stream with an
    existing checkpoint resumes from it instead. ``options`` are passed to Spark's Kafka or file stream source.
    """
    if source.startswith(KAFKA_SCHEME):
        reader = spark.readStream if streaming else spark.read
        return from_kafka(
            reader.format("kafka")
            .options(**build_kafka_options(source, start, options))
            .load()
        )
    if start == LATEST:
        raise ValueError(
            "an archive has no latest position; give the instant to start from"
        )
    archive = ParquetTable(spark, source, MESSAGES)
    messages = archive.stream(**(options or {})) if streaming else archive.read()
    return (
        messages
        if start == EARLIEST
        else messages.where(F.col("broker_time") >= clock.as_instant(start))
    )


def replay_messages(
    archive_df: DataFrame, cutoffs: Iterable[clock.TimestampLike], landing_dir: str
) -> Iterator[DataFrame]:
    """Replay archived messages into ``landing_dir`` in broker time order, split into batches at ``cutoffs``.

    After each batch, yield the directory as a streaming DataFrame for a job that resumes from its checkpoint.
    """
    spark = archive_df.sparkSession
    broker_time = F.col("broker_time")
    bounds = [None, *sorted(map(clock.as_instant, cutoffs)), None]
    for batch_number, (since, until) in enumerate(itertools.pairwise(bounds)):
        batch_df = archive_df.where(broker_time >= since) if since else archive_df
        batch_df = batch_df.where(broker_time < until) if until else batch_df
        HadoopDirectory(spark, landing_dir).add_once(
            f"delivery-{batch_number}", batch_df.write.parquet
        )
        yield read_topic(spark, landing_dir, streaming=True)


def build_kafka_options(
    source: str, start: str, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Build the Kafka source options for a topic. By default, missing offsets are skipped."""
    servers, topic = _parse_kafka_address(source)
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "failOnDataLoss": "false",
    }
    if start in (EARLIEST, LATEST):
        options["startingOffsets"] = start
    else:
        options["startingTimestamp"] = str(
            round(clock.as_instant(start).timestamp() * 1000)
        )
        options["startingOffsetsByTimestampStrategy"] = LATEST
    return {**options, **(overrides or {})}


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return MESSAGES.conform(records.withColumnsRenamed(_KAFKA_COLUMNS))


def publish(
    messages: DataFrame, target: str, options: Mapping[str, str] | None = None
) -> None:
    """Publish messages (``key``, ``value``, ``day``) to a Kafka topic, or to a directory as text lines.

    Directory writes overwrite day partitions and are idempotent. Kafka delivery is at-least-once.
    """
    if target.startswith(KAFKA_SCHEME):
        servers, topic = _parse_kafka_address(target)
        kafka_options = {
            "kafka.bootstrap.servers": servers,
            "topic": topic,
            **(options or {}),
        }
        messages.select("key", "value").write.format("kafka").options(
            **kafka_options
        ).save()
    else:
        replacing(messages.select("value", "day").hint("rebalance", "day"), "day").text(
            target
        )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the text lines written by ``publish`` into a ``value`` column."""
    return spark.read.option("recursiveFileLookup", True).text(path)


def _parse_kafka_address(address: str) -> tuple[str, str]:
    servers, _, topic = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {address!r}")
    return servers, topic
