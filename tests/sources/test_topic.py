import pytest

from cellmeter.sources import topic
from cellmeter.sources.layouts import MESSAGES
from tests.builders import at, message, make_messages_df, write_table
from tests.compare import get_physical_plan, values


def test_kafka_options_parse_brokers_and_topic_from_url():
    assert topic.build_kafka_options(
        "kafka://a:9092,b:9092/usage", "latest", {"failOnDataLoss": "true"}
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "usage",
        "startingOffsets": "latest",
        "failOnDataLoss": "true",
    }


def test_kafka_options_support_starting_timestamp():
    assert (
        topic.build_kafka_options("kafka://a:9092/usage", "1970-01-01T00:00:01.5")[
            "startingTimestamp"
        ]
        == "1500"
    )


@pytest.mark.parametrize("location", ["kafka://a:9092", "kafka:///usage"])
def test_kafka_options_reject_incomplete_url(location):
    with pytest.raises(ValueError, match="host:port/topic"):
        topic.build_kafka_options(location, "earliest")


def test_from_kafka_converts_records_to_messages(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame(
        [(None, b"{}", "usage", 2, 7, at("10:00"))], schema
    )
    assert values(topic.from_kafka(kafka_df)) == [(2, 7, at("10:00"), b"{}")]


def test_archive_read_supports_starting_timestamp_but_rejects_latest(spark, tmp_path):
    archive_path = write_table(
        tmp_path, MESSAGES, [message("early", "09:59:59"), message("on time", "10:00")]
    )
    assert values(
        topic.read_topic(spark, archive_path, "2025-03-01T10:00"), "value"
    ) == [(b"on time",)]
    with pytest.raises(ValueError, match="no latest position"):
        topic.read_topic(spark, archive_path, "latest")


def test_small_archive_is_read_without_shuffle(spark, tmp_path):
    assert "Exchange" not in get_physical_plan(
        topic.read_topic(spark, write_table(tmp_path, MESSAGES, [message("one")]))
    )


def test_replay_delivers_messages_before_each_cutoff_then_remainder(spark, tmp_path):
    archive_df = make_messages_df(
        message("c", "11:00"), message("a", "09:59:59"), message("b", "10:00")
    )
    delivered = [
        b"".join(
            value
            for (value,) in values(topic.read_topic(spark, str(tmp_path)), "value")
        )
        for _ in topic.replay_messages(
            archive_df, [at("11:00"), at("10:00")], str(tmp_path)
        )
    ]
    assert delivered == [b"a", b"ab", b"abc"]
