"""Small synthetic dataset of edge cases, including malformed payloads and error pages.

The data is skewed, with a third of the rows in one city. Timestamps are coarse-grained and values
have low cardinality, so ties, constant series and values exactly at a limit or boundary are common.
"""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq

from airshed.model import DASHBOARD_VALUES, LIMITS, MEASURES, POLLUTANTS
from airshed.sources import inputs
from tests.rows import (
    START_TS,
    air_quality,
    create_arrow_table,
    epoch_to_datetime,
    payload,
    response,
)

CITY_COORDINATES = {
    "Capital": (10.0, 20.0),
    "Twin": (10.0, 20.0),
    "Fès": (10.2, 20.3),
    "Fés": (10.5, 20.6),
    "West of the line": (-16.0, 179.9),
    "East of the line": (-16.1, -179.9),
    "Pole": (90.0, 0.0),
    'Near "the" pole, north': (89.8, -120.0),
    "Ё" * 50: (11.0, 20.1),
    "Silent": (0.0, 0.0),
}
UNLISTED_CITY_NAMES = [
    "",
    " capital ",
    "FES",
    "Fe\N{COMBINING GRAVE ACCENT}s",
    "😀" * 51,
    None,
]
CITY_NAMES = ["Capital"] * 7 + list(CITY_COORDINATES)[1:-1] + UNLISTED_CITY_NAMES

# Synthetic test payloads that are intentionally malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b"{}",
    b"\xff\xfe",
    b'{"city": "Capital"} x',
]


def write_edge_case_dataset(output_dir: Path) -> None:
    rng = random.Random(7)
    air, weather = _generate_responses(rng)
    rules = [
        ("a", "pm10", 50.0),
        ("b", "pm10", 50.0),
        ("b", "o3", 75.0),
        ("b", "nh3", 1.0),
    ]
    tables = [
        (inputs.READINGS, _generate_readings(rng)),
        (inputs.TOPIC_MESSAGES, _generate_messages(rng)),
        (inputs.AIR_RESPONSES, air),
        (inputs.WEATHER_RESPONSES, weather),
        (inputs.CITY_STATS, _generate_statistics(rng)),
        (
            inputs.CITIES,
            [
                {"city": c, "lat": lat, "lon": lon}
                for c, (lat, lon) in CITY_COORDINATES.items()
            ],
        ),
        (
            inputs.LIMIT_RULES,
            [
                dict(zip(inputs.LIMIT_RULES.columns, (n, *rule)))
                for n, rule in enumerate(rules)
            ],
        ),
    ]
    for table, rows in tables:
        rng.shuffle(rows)
        pq.write_table(create_arrow_table(table, rows), table.path_in(str(output_dir)))


def _generate_timestamp(rng: random.Random, start_day: int, num_days: int) -> int:
    offset_seconds = rng.randrange(num_days * 72) * 1200
    return START_TS + start_day * 86400 + offset_seconds + rng.choice([0, 0, 0, 1, -1])


def _generate_measurements(
    rng: random.Random, city: str | None, ts: int | None
) -> dict:
    if city == "Twin":
        rng = random.Random((ts or 0) // 100_000)
    values = {
        name: LIMITS[name] * rng.choice([-0.25, 0.5, 1, 1, 1.5]) for name in POLLUTANTS
    }
    values["no2"] *= rng.choice([1] * 30 + [16])
    values["aqi"] = rng.choice([0, 1, 3, 4, 5, 200 if city == "Fés" else 2])
    values["temperature"] = (
        -3.75 if city == "Pole" else rng.choice([-5, -0.5, 0, 5, 60, 280.5])
    )
    if city == "Fès":
        values["so2"] = None
    return {
        name: None if rng.random() < 0.1 else value for name, value in values.items()
    }


def _generate_readings(rng: random.Random) -> list[dict]:
    rows = []
    for reading_id in range(1500):
        city = rng.choice(CITY_NAMES)
        ts = None if rng.random() < 0.02 else _generate_timestamp(rng, -2, 4)
        rows.append(
            {
                "reading_id": reading_id,
                "city": city,
                "ts": ts,
                **_generate_measurements(rng, city, ts),
            }
        )
    rows.append(
        {"reading_id": 1500, "city": "Capital", "ts": 5, "pm2_5": 30.0, "o3": 8.0}
    )
    rows.append({"reading_id": 1501, "city": "No values", "ts": START_TS})
    rows.append({"reading_id": 1502, "city": None, "ts": START_TS + 9 * 86400})
    return rows + rows[:100] + rows[:1] * 200


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for message_id in range(900):
        city = rng.choice(CITY_NAMES)
        ts = _generate_timestamp(rng, 1, 3)
        values = _generate_measurements(rng, city, ts)
        if rng.random() < 0.1:
            values[rng.choice(MEASURES)] = rng.choice(["4", 2.0, [1], {"x": 1}, True])
        body = payload(
            city, rng.choice([ts] * 30 + [None, str(ts), ts + 0.5]), **values
        )
        body = rng.choice([body] * 20 + [body[:-9], rng.choice(MALFORMED_PAYLOADS)])
        delay = rng.choice([0, 0, 0, 0.5, 1, 1200, 7200, 7200.9, 7201, -1, 90000])
        rows.append(
            {
                "message_id": message_id,
                "received_at": epoch_to_datetime(ts + delay),
                "payload": body,
            }
        )
    return rows


def _generate_responses(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def make_response_rows(
        poll_id: int, city: str, ts: float, body: dict
    ) -> list[dict]:
        text = json.dumps(body)
        text = rng.choice([text] * 25 + [None, "", text[:-1], "<html>", "[{}]", "{}"])
        status = rng.choice([200] * 20 + [429, 500, 203, None])
        return [response(poll_id, city, ts, text, status)] * rng.choice(
            [1] * 9 + [0, 3]
        )

    air, weather = [], []
    for poll_id in range(500):
        city, ts = rng.choice(CITY_NAMES) or "", _generate_timestamp(rng, 5, 1)
        values = _generate_measurements(rng, city, ts)
        entry = air_quality(values | rng.choice([{}] * 8 + [{"aqi": 2.0}, {"co": "1"}]))
        entries = rng.choice(
            [[entry]] * 12 + [[], [entry, 5, "x"], [None], [7], None, entry]
        )
        air += make_response_rows(poll_id, city, ts, {"list": entries})
        conditions = rng.choice(
            [[{"main": "Rain"}], [{"main": "Clear"}, 1], [], [{"main": 7}], None]
        )
        wind = {
            "speed": rng.choice([0.25, 0.5, 3, 3, None, "2"]),
            "deg": rng.choice([0, 22.5, 337.5, 360, 725, -30, 180, None]),
        }
        body = {
            "weather": conditions,
            "main": {"temp": values["temperature"]},
            "wind": wind,
        }
        delay = rng.choice([0, 0.5, 2, 120, 120.001, -120, 1200])
        weather += make_response_rows(
            poll_id, rng.choice([city] * 30 + ["Elsewhere"]), ts + delay, body
        )
    return air, weather


def _generate_statistics(rng: random.Random) -> list[dict]:
    rows = []
    for stat_id in range(700):
        ts = START_TS + rng.randrange(12) * 1200 + rng.choice([0, 0, 0.75])
        stored_at = None if rng.random() < 0.3 else epoch_to_datetime(ts)
        values = {
            name: rng.choice([-1.5, 0.0, 2.0, 2.0, 7.25, None, float("nan")])
            for name in DASHBOARD_VALUES
        }
        city = rng.choice(CITY_NAMES)
        rows.append(
            {"stat_id": stat_id, "city": city, "stored_at": stored_at, **values}
        )
    return rows
