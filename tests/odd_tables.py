"""Small edge-case tables with ties, duplicates, nulls, boundary values and malformed messages.

All data is synthetic, and the malformed payloads are intentional.
"""

import json
import math
import random
from pathlib import Path

from tests.support import add_rows, at, box, count, multipolygon, polygon, rating

MINUTES_PER_DAY = 24 * 60
CITY_NAMES = [
    "Velomund",
    "Aldmoor",
    "aldmoor",
    " Aldmoor",
    "St. Ö|'x",
    'a"b\\c',
    "",
    "7",
    "𝔸",
    "ｚ",
]
TAGS = [*CITY_NAMES, *["Velomund"] * 6, "Unknown", "Unknown", None]
MOVIES = [*map(str, range(1, 25)), *["7"] * 12, "007", "", "n/a", "7\n", "٧", None]
SCORES = ["0.5", "2.5", "4.0", "4.0", "5.0", "4", "4,5", "11.0", "NaN", None]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "plain",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"city":"X"}]',
    '{"city":"Ve',
]
GEOMETRIES = [
    polygon(box(0, 0, 4, 4), box(1, 1, 2, 2)),
    polygon(box(4, 0, 6, 4)[::-1]),
    polygon(box(3, 3, 5, 5)),
    multipolygon(
        [box(1.25, 1.25, 1.5, 1.5)], [box(-3, -3, -1, -1), box(-2.5, -2.5, -2, -2)]
    ),
    polygon([[-4, 2], [-2, 4], [-2, 2], [-4, 4], [-4, 2]]),
    polygon(box(3.5, 3.5, 4.5, 4.5)),
    polygon([[0, 0], [9, 0], [9, 9], [0, 9]]),
    polygon([[0, 0], [9, 9], [0, 0]]),
    polygon([[0, 0], [9, None], [9, 9], [0, 0]]),
    polygon(),
    multipolygon([box(0, 0, 9, 9)], []),
    '{"type": "Point", "coordinates": [1, 1]}',
    '{"type": "Polygon", "coordinates": [[[0, 0], [9',
    None,
]


def write(data_dir: Path) -> None:
    """Write each source table as two files, with rows in random order."""
    rng = random.Random(7)
    aggregates = _generate_count_records(rng, range(600, 1100), minutes=range(25, 40))
    history = _generate_count_records(rng, range(600), minutes=range(-1160, -1120))
    cities = [*CITY_NAMES, *(f"Broken {n}" for n in range(len(GEOMETRIES)))]
    tables = {
        "city_shapes": [
            (3 * n - 5, cities[n], shape) for n, shape in enumerate(GEOMETRIES)
        ],
        "zone_shapes": [
            (-n, [None, "Ward"][n % 2], shape) for n, shape in enumerate(GEOMETRIES)
        ],
        "feed_polls": _with_duplicates(rng, _generate_polls(rng)),
        "raw_records": _generate_raw_records(rng),
        "rating_archive": _with_duplicates(rng, _generate_archive_rows(rng)),
        "aggregate_records": [
            (*row[:3], *map(_to_bytes, row[3:])) for row in aggregates
        ],
        "warehouse_rows": _with_duplicates(
            rng, _generate_warehouse_rows(rng, history, aggregates)
        ),
        "city_lookups": _with_duplicates(rng, _generate_lookups(rng)),
    }
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        add_rows(data_dir, table_name, rows[::2])
        add_rows(data_dir, table_name, rows[1::2])


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[5]] * 40


def _to_bytes(text: str | bytes | None) -> bytes | None:
    return text.encode() if isinstance(text, str) else text


def _random_point(rng: random.Random) -> tuple[float, float]:
    """Return a point, usually on a grid aligned with the edges and vertices of ``GEOMETRIES``."""
    if rng.random() < 0.2:
        return 6 + rng.randrange(8) / 50, rng.randrange(-12, 12) / 100
    return rng.randrange(-18, 26) / 4, rng.randrange(-14, 22) / 4


def _random_rating_element(rng: random.Random) -> dict:
    longitude, latitude = _random_point(rng)
    timestamps = [
        "2025-04-12 19:00:07",
        "2024-02-29 23:59:59",
        "2025-02-29 10:00:00",
        "2025-4-2 1:2:3",
    ]
    fields = {
        rng.choice(["movieId"] * 9 + ["MovieID"]): rng.choice(
            [*MOVIES, 7, {"id": [1, "é"]}]
        ),
        "rating": rng.choice([*SCORES, 4.5, True]),
        "datetime": rng.choice(
            [*timestamps, *timestamps[:2] * 3, "2025-04-12T19:00:07", 1744484400, None]
        ),
        "longitude": rng.choice([longitude] * 20 + ["1.5", None, 180, -999, [1]]),
        "latitude": rng.choice([latitude] * 20 + ["NaN", -90, 90.5]),
        "extra": rng.choice([None, {"city": "Nested"}, '"city":', [], False]),
    }
    return {name: value for name, value in fields.items() if rng.random() < 0.95}


def _generate_polls(rng: random.Random) -> list[tuple]:
    edge_case_elements = [
        None,
        7,
        "{}",
        [],
        {},
        {"city": "Stale", "longitude": 3, "latitude": 3},
    ]
    rows = []
    for poll_id in range(300):
        elements = [
            _random_rating_element(rng) for _ in range(rng.choice([0, 3, 5, 40]))
        ]
        elements += rng.sample(edge_case_elements, rng.choice([0, 0, 0, 2]))
        rng.shuffle(elements)
        body = json.dumps(elements, indent=rng.choice([None, 1]))
        body = rng.choice(
            [body] * 12 + [body[:-2], body + "x", "<html>", "{}", "", None]
        )
        polled_at = at(rng.choice([0, 1, 59, 60, 200]), rng.choice([0, 1, 59]))
        status = rng.choice([200] * 8 + [399, 400, 503, None])
        rows.append((poll_id, rng.randrange(3), polled_at, status, body))
    stale_responses = enumerate(
        ["[{}, 1]", "[{}, 1]", "[]", None, "[{}, 1]", "[{},1]"], start=300
    )
    return rows + [(poll_id, 3, at(), 200, body) for poll_id, body in stale_responses]


def _generate_raw_records(rng: random.Random) -> list[tuple]:
    rows = []
    for offset in rng.sample(range(-70, 1400), 1300):
        minute = rng.choice([0, 5, 10, 21, 22, 31, 32, 32, 32, 33, 34, 45])
        sent_at = at(
            minute, rng.choice([0, 0, 29, 30, 59]), rng.choice([0, 0, 1, 999_999])
        )
        appended_at = sent_at + (at(rng.choice([0] * 9 + [-2, 1, 10, 11, 400])) - at())
        city = rng.choice([*TAGS, 7, {"name": "Velomund"}])
        payload = json.dumps(
            _random_rating_element(rng) | {"city": city},
            ensure_ascii=rng.random() < 0.5,
        )
        malformed_payload = rng.choice(
            [*MALFORMED_PAYLOADS, payload + "}", b'{"city":"\xff"}']
        )
        payload = rng.choice([payload] * 6 + [rating("Aldmoor"), malformed_payload])
        sent_at = rng.choice([sent_at] * 40 + [None])
        rows.append(
            (int(offset > 900), offset, sent_at, appended_at, None, _to_bytes(payload))
        )
    return rows


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for rating_id in range(-20, 3000):
        baseline_minute = -rng.randrange(18 * MINUTES_PER_DAY)
        minute = rng.choice(
            [baseline_minute] * 4
            + [-1141, -1140, -1139, -9 * MINUTES_PER_DAY, 1 - 9 * MINUTES_PER_DAY]
        )
        ingested_at = at(minute, rng.choice([0, 30, 59]), rng.choice([0, 999_999]))
        event_time = f"{at(minute, rng.randrange(-90, 70)):%Y-%m-%d %H:%M:%S}"
        longitude, latitude = _random_point(rng)
        rows.append(
            (
                rating_id,
                rng.choice([ingested_at] * 40 + [None]),
                rng.choice(TAGS),
                rng.choice(MOVIES),
                rng.choice(SCORES),
                rng.choice(
                    [event_time] * 9 + [event_time + " ", "2025-04-31 10:00:00", None]
                ),
                rng.choice(
                    [longitude] * 40 + [None, math.nan, math.inf, 180.0, -999.0, -0.0]
                ),
                rng.choice([latitude] * 40 + [None, math.nan, -90.0, 1e300]),
            )
        )
    return rows


def _generate_count_records(
    rng: random.Random, offsets: range, minutes: range
) -> list[tuple]:
    rows = []
    for offset in rng.sample(offsets, len(offsets) - 30):
        city = rng.choice([*TAGS, 7, ["Velomund"]])
        minute = rng.choice(minutes)
        rating_count = rng.choice(
            [*range(-1, 30), 20, 21, 3_000_000_000, "21", 21.0, "many", None]
        )
        payload = count(city, minute, rating_count)
        variants = [
            payload.replace(".000Z", "+00:00"),
            payload.replace(".000Z", ""),
            payload.replace("window_end", "Window_End"),
            json.dumps(dict(reversed(json.loads(payload).items())), indent=2),
            rng.choice(MALFORMED_PAYLOADS),
        ]
        sent_at = at(
            minute + rng.choice([0] * 6 + [1, 10, 60, 61, 130, 400]),
            rng.choice([0, 30]),
        )
        key = rng.choice([f"{city}|{minute}"] * 20 + [None])
        rows.append(
            (
                offset % 200 // 100,
                offset,
                sent_at,
                key,
                rng.choice([payload] * 15 + variants),
            )
        )
    return rows


def _generate_warehouse_rows(
    rng: random.Random, history: list, aggregates: list
) -> list[tuple]:
    loaded_rows = [row for row in aggregates if row[1] < 800 and rng.random() < 0.9]
    loaded_rows[0] = (*loaded_rows[0][:4], count("Altered", 30, 50))
    old_rows = [
        (
            2,
            days,
            at(-days * MINUTES_PER_DAY),
            None,
            count("Aldmoor", -days * MINUTES_PER_DAY, 5),
        )
        for days in (29, 30)
    ]
    return [
        (
            *row,
            row[2].replace(minute=0, second=0) + (at(rng.choice([60, 75, 900])) - at()),
        )
        for row in history + loaded_rows + old_rows
    ]


def _generate_lookups(rng: random.Random) -> list[tuple]:
    city_queries = [*TAGS, "Velo%", "ALDMOOR ", "' OR ''='", '["Velomund"]']
    return [
        (lookup_id, at(15 * rng.randrange(-85, 40)), rng.choice(city_queries))
        for lookup_id in range(300)
    ]
