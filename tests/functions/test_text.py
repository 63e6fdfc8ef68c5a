from pyspark.sql import functions as F

from cellmeter.functions.keys import surrogate_key
from cellmeter.functions.masking import mask_status, masked
from cellmeter.functions.timestamps import parse_timestamp
from tests.builders import at, event, make_events_df
from tests.compare import values


def apply_to_texts(column_fn, texts) -> dict:
    df = make_events_df(*(event(msisdn=text) for text in texts))
    return dict(values(df.select("msisdn", column_fn(F.col("msisdn")).alias("result"))))


def test_parse_timestamp_accepts_supported_formats(configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    expected = {
        "2025-03-01T10:00:01Z": at("10:00:01"),
        "2025-03-01T10:00:01.123456Z": at("10:00:01.123456"),
        "2025-03-01T10:00:01.123456789Z": at("10:00:01.123456"),
        "2025-03-01 10:00:01.5": at("10:00:01.5"),
        "2025-03-01T16:00:01+06:00": at("10:00:01"),
        "2025-03-01T06:30:01-0330": at("10:00:01"),
        "2024-02-29T00:00:00": at("2024-02-29"),
    }
    assert apply_to_texts(parse_timestamp, expected) == expected


def test_parse_timestamp_returns_null_for_invalid_input():
    out_of_range = [
        "2025-02-29T00:00:00Z",
        "2025-03-01T25:00:00Z",
        "2025-03-01T10:00:00+99:00",
    ]
    unsupported = [
        "2025-03-01",
        "10:00:00",
        " 2025-03-01T10:00:00Z",
        "2025-03-01T10:00:00Z\n",
        "31/03/2025 08:15",
    ]
    texts = [
        *out_of_range,
        *unsupported,
        "2025-03-01T10:00:00 Europe/Paris",
        "now",
        "1740823200",
        "",
        None,
    ]
    assert apply_to_texts(parse_timestamp, texts) == dict.fromkeys(texts)


def test_masks_only_full_msisdns():
    # These phone numbers are synthetic.
    unrecognised = [
        "",
        "withheld",
        "+90000011234",
        "90000011234\n",
        " 90000011234",
        "900000112345",
        "٩" * 11,
    ]
    statuses = {
        "90000011234": "masked",
        "9000001****": "already_masked",
        None: "missing",
    }
    statuses |= dict.fromkeys([*unrecognised, "9000001****\n"], "unrecognised")
    assert apply_to_texts(mask_status, statuses) == statuses
    expected = {text: text for text in statuses} | {"90000011234": "9000001****"}
    assert apply_to_texts(masked, statuses) == expected
    assert apply_to_texts(lambda msisdn: masked(masked(msisdn)), statuses) == expected


def test_surrogate_key_distinguishes_null_positions():
    df = make_events_df(
        event(event_type="x", region=None), event(event_type=None, region="x")
    )
    (first_id,), (second_id,) = values(
        df.select(surrogate_key("event_type", "region").alias("id"))
    )
    assert 0 <= first_id < second_id
