"""Synthetic edge-case tables with frequent nulls, ties, duplicates, hot keys and boundary timestamps."""

import datetime as dt
import json
import random
from pathlib import Path

from cellmeter.schemas import EVENT_FIELDS, EVENT_TYPES
from cellmeter.sources import layouts
from tests.builders import (
    at,
    make_anomaly,
    event,
    message,
    make_metric,
    stat,
    write_table,
)

HOT_NUMBER = "9000000****"
NUMBERS = [
    *(f"90000{n:02}****" for n in range(1, 12)),
    "90000011234",
    "",
    "withheld",
    "9000001****\n",
    None,
]
TYPES = [*EVENT_TYPES, *EVENT_TYPES, "CALL", "", None]
REGIONS = [
    "Velmora",
    "Velmora",
    "Velmora",
    "Korvath",
    "Korvath",
    "Éast",
    "velmora ",
    "",
    None,
]
KNOWN_REGIONS = {"Velmora": 50, "Korvath": 30, "Éast": 15, "Silent": 5}

# Dates near the queries' default date parameters. Each starts in the evening so that usage crosses midnight.
EVENINGS = [f"2025-03-{day:02}T21:00" for day in (2, 16, 23, 27, 28, 29)]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all six input tables, each as two files with rows in random order."""
    rng = random.Random(seed)
    stored_events = _random_events(rng)
    tables = [
        (layouts.EVENTS, stored_events),
        (layouts.MESSAGES, _random_messages(rng, stored_events)),
        (layouts.METRICS, _random_metrics(rng)),
        (layouts.DAILY_STATS, _random_stats(rng)),
        (layouts.ANOMALIES, _random_cases(rng, stored_events)),
        (
            layouts.REGIONS,
            [
                {"region": name, "weight": weight}
                for name, weight in KNOWN_REGIONS.items()
            ],
        ),
    ]
    for layout, rows in tables:
        rng.shuffle(rows)
        write_table(output_dir, layout, rows[::2])
        write_table(output_dir, layout, rows[1::2])


def _random_time(rng: random.Random, start_times: list[str] = EVENINGS) -> dt.datetime:
    return at(
        rng.choice(start_times),
        minutes=5 * rng.randrange(60) + rng.choice([0, 0, 0, 1, 2]),
    )


def _random_event(rng: random.Random, time: dt.datetime) -> dict:
    return event(
        rng.choice([time] * 20 + [at(time, microseconds=-1), at("2000-01-01"), None]),
        rng.choice(TYPES),
        msisdn=HOT_NUMBER if rng.random() < 1 / 3 else rng.choice(NUMBERS),
        event_subtype=rng.choice(["incoming", "outgoing", "Outgoing", None, None]),
        duration_seconds=rng.choice(
            [None, None, -5, 0, 10, 60, 300, 600, 3600, 7200, 7201, 2**31 - 1]
        ),
        data_mb=rng.choice(
            [None, None, -1.5, 0.0, 1.0, 12.25, 500.0, rng.paretovariate(1) // 1 * 256]
        ),
        amount=rng.choice([None, None, None, -500.0, 500.0, 750.5, 10000.0]),
        region=rng.choice(REGIONS),
        cell_tower_id=rng.choice([None, -1, 999, 9999, *range(1000, 1040)]),
        created_at=rng.choice([None, at("2025-04-01"), at("2025-04-02")]),
    )


def _random_events(rng: random.Random) -> list[dict]:
    originals = [_random_event(rng, _random_time(rng)) for _ in range(1200)]
    duplicates = rng.choices(originals[:30], k=200)
    return originals + [
        row | {"event_id": f"COPY{index}"} for index, row in enumerate(duplicates)
    ]


def _random_messages(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    sent_events = [
        _random_event(rng, _random_time(rng, ["2025-03-29T21:00", "2025-03-31T21:00"]))
        for _ in range(600)
    ]
    sent_events += rng.choices(stored_events, k=100) + rng.choices(
        sent_events[:5], k=200
    )
    sent_events += [
        row | {"region": "Elsewhere"} for row in rng.choices(sent_events, k=60)
    ]
    rows = []
    for row in sent_events:
        fields = {name: row[name] for name in EVENT_FIELDS}
        received_at = at(
            row["timestamp"] or "2025-03-30",
            seconds=rng.choice([-60, 0, 0, 30, 180, 600, 14400]),
        )
        payload = _corrupt_payload(rng, fields) if rng.random() < 0.2 else fields
        rows.append(
            message(
                payload,
                max(received_at, at("2025-03-29")),
                topic_partition=rng.choice([0, 0, 0, 1]),
            )
        )
    return rows


def _corrupt_payload(rng: random.Random, fields: dict) -> dict | str | bytes | None:
    """Return a randomly corrupted message payload."""
    json_text = json.dumps(fields, default=dt.datetime.isoformat)
    overrides = [
        {"event_id": None},
        {"event_id": 17},
        {"event_id": "x" * 256},
        {"region": "é" * 100},
        {"region": "é" * 101},
        {"duration_seconds": "60", "cell_tower_id": 1.5},
        {"data_mb": True, "amount": [1]},
        {"timestamp": "2025-02-30T10:00:00Z"},
        {"timestamp": "2025-03-30 03:30:00+06:00"},
        {"Region": "Korvath", "extra": {"region": None}},
    ]
    malformed = [
        None,
        "",
        " ",
        "null",
        "17",
        b"\x80\xff",
        json_text[:-1],
        json_text[:40],
        f"[{json_text}]",
        f"{json_text} junk",
    ]
    return rng.choice([*(fields | override for override in overrides), *malformed, {}])


def _random_metrics(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        time = _random_time(rng)
        fields = {
            "event_type": rng.choice(TYPES),
            "region": rng.choice(REGIONS),
            "total_duration": rng.choice([None, -5, 0, 90, 2**40]),
            "total_data_mb": rng.choice(
                [None, 0.0, 64.5, rng.paretovariate(1) // 1 * 256]
            ),
            "total_amount": rng.choice([None, None, 500.0]),
            "processed_at": at(
                time, seconds=rng.choice([59.5, 180, 180.25, 180.5, 7200, 18000])
            ),
        }
        rows.append(
            make_metric(time, rng.choice([0] + [1, 2, 3] * 10 + [40, 900]), **fields)
        )
    return rows + [
        row | {"id": -index} for index, row in enumerate(rng.choices(rows[:20], k=300))
    ]


def _random_stats(rng: random.Random) -> list[dict]:
    days = [dt.date(2025, 3, day) for day in (1, 2, 17, 28, 29)]
    keys = [
        (event_type, region)
        for event_type in ("call", "sms", None, None)
        for region in ("Velmora", "Éast", "ALL", None)
    ]
    return [
        stat(
            *key,
            rng.randrange(3),
            day,
            total_data_tb=rng.choice([None, 0.03125]),
            total_amount=-0.125,
        )
        for day in days
        for key in rng.sample(
            [*keys, ("most_active", "Velmora"), ("most_active", None)], 13
        )
    ]


def _random_cases(rng: random.Random, stored_events: list[dict]) -> list[dict]:
    event_ids = [None, "unknown", *(row["event_id"] for row in stored_events[:60])]
    anomaly_types = ["confirmed_fraud", "billing_dispute", "bad_region", None]
    return [
        make_anomaly(rng.choice(event_ids), rng.choice(anomaly_types))
        for _ in range(200)
    ]
