"""A small synthetic dataset covering the edge cases the schemas allow. The malformed JSON is synthetic too.

The data is skewed: one user, one session and one song each account for a third of the events, and one event and one song
record are heavily duplicated. Nullable columns contain nulls, and numbers and timestamps include boundary values.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.functions.clock import DAY_MILLIS, MINUTE_MILLIS, to_millis
from playmart.sources.dataset import SCHEMAS
from playmart.sources.path_list import DEFAULT_PATHS

ARTISTS = [
    "Ana",
    "ana",
    "Ana ",
    "Zoë",
    "Zoë",
    "\U0001f3b5",
    "￮",
    "",
    "a:b",
    "The  Band",
    "The Band",
    "Éa",
]
TITLES = [
    "Hit",
    "hit",
    "Hits",
    "Hti",
    "",
    "Été",
    "ÉTÉ",
    "Long\tWay",
    "Long Way",
    'Say "a\\b"',
    "歌",
]
PAGES = ["NextSong"] * 6 + [
    "Like",
    "Like",
    "Dislike",
    "like",
    "Plans",
    "Upgrade",
    "Home",
    "",
]
DOUBLES = [
    float("nan"),
    float("inf"),
    float("-inf"),
    0.0,
    -0.0,
    -1.0,
    0.5,
    86_400.0,
    86_400.5,
    1e308,
]
EXTREME_TIMES = [
    *(-(2**63), 2**63 - 1, -1_500, -999, -1, 0, 999),
    *(to_millis(datetime.min) + offset for offset in (-1_000, 0)),
    *(to_millis(datetime.max) + offset for offset in (0, 1)),
]
# ISO year, calendar year and month boundaries, a prediction cutoff, a weekend evening and a daylight saving gap.
HOT_TIMESTAMPS = [
    to_millis(datetime(*parts))
    for parts in [
        (2024, 12, 30),
        (2025, 1, 1),
        (2025, 2, 1),
        (2025, 1, 23),
        (2025, 1, 4, 18),
        (2025, 3, 9, 2, 30),
    ]
]
MALFORMED_RECORDS = [
    '{"song_id": "S1"',
    "[]",
    "[{}]",
    "null",
    "7",
    "plain text",
    "{} {}",
    '{"song_id": "S1"},',
    "",
    "  ",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, common, rare=(None,), hot=None):
        draw = self.random.random()
        if hot is not None and draw < 1 / 3:
            return hot
        return self.random.choice(list(rare if draw > 0.92 else common))

    def time(self) -> int | None:
        base_ts = self.random.choice(HOT_TIMESTAMPS) + self.pick(
            [0], [-7 * DAY_MILLIS, DAY_MILLIS, -40 * DAY_MILLIS]
        )
        jittered_ts = (
            base_ts
            + 10 * MINUTE_MILLIS * self.random.randint(-9, 9)
            + self.random.choice([0, 0, 1, -1, 40_000])
        )
        return self.pick([jittered_ts], [None, None, *EXTREME_TIMES])

    def song(self) -> tuple[str | None, str | None]:
        return self.pick(
            [(self.pick(ARTISTS), self.pick(TITLES))],
            [(None, None)],
            hot=("Ana", "Hit"),
        )

    def event(self) -> dict:
        artist, song = self.song()
        session_key = self.pick(
            range(1, 12), [None, -(2**63), 2**63 - 1]
        ), self.pick(range(3))
        user_id, session_id = self.pick([session_key], [session_key], hot=(7, 1))
        return {
            "artist": artist,
            "auth": self.pick(["Logged In"]),
            "first_name": self.pick(["Kim"], [None, "", "é" * 65]),
            "gender": self.pick("FMX"),
            "item_in_session": self.pick(range(3), [None, -(2**31), 2**31 - 1]),
            "last_name": self.pick(["Lee", "lee"]),
            "length": self.pick(
                [60.0, 80.0, 199.5, 200.0, 1_200.0, 1_300.0], [None, *DOUBLES]
            ),
            "level": self.pick(["free", "paid"], [None, "Paid", ""]),
            "location": self.pick(["Oslo, NO", "Lima, PE", ""]),
            "method": "PUT",
            "page": self.pick(PAGES),
            "registration": self.pick(
                [HOT_TIMESTAMPS[(user_id or 0) % 3]], [None] * 20 + EXTREME_TIMES
            ),
            "session_id": session_id,
            "song": song,
            "status": self.pick([200], [None, 404, 500]),
            "ts": self.time(),
            "user_agent": self.pick(['"Player"'], [None, "x" * 257]),
            "user_id": user_id,
        }

    def record(self, num_song_ids: int) -> dict:
        artist_name, title = self.pick(
            [(self.pick(ARTISTS[::2]), self.pick(TITLES))],
            [("Ana", "Hit"), ("ana", "Hits")],
        )
        return {
            "song_id": self.pick([f"S{i}" for i in range(num_song_ids)], ["", "s1"]),
            "num_songs": 1,
            "artist_id": self.pick(
                [f"A{len(artist_name or '') * 3 + i}" for i in range(4)]
            ),
            "artist_latitude": self.pick(
                [-0.1, 44.9, 90.0, -90.0, 91.0], [None, *DOUBLES]
            ),
            "artist_longitude": self.pick([-180.0, 180.0, 5.0], [None, *DOUBLES]),
            "artist_location": self.pick(["", "Oslo"]),
            "artist_name": artist_name,
            "title": title,
            "duration": self.pick([70.0, 199.0, 201.0], [None, *DOUBLES]),
            "year": self.pick([0, 1999, 2000], [None, -5, 2**31 - 1]),
        }

    def as_json(self, record: dict) -> str:
        payload = {
            key: self.pick([value], [value, value and str(value)])
            for key, value in record.items()
        }
        text = json.dumps(payload, ensure_ascii=self.random.random() < 0.5)
        return self.pick([text], MALFORMED_RECORDS)

    def shuffled(self, rows: list) -> list:
        return self.random.sample(rows, len(rows))


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    events = [generator.event() for _ in range(900)]
    events = generator.shuffled(events + events[:60] + [events[0]] * 40)
    song_records = [generator.record(30) for _ in range(60)]
    log_events = [generator.event() for _ in range(240)]
    log_events = generator.shuffled(log_events + log_events[:30] + events[:30])
    log_files = [
        "logs/2025/03/2025-03-01-events.json",
        "logs/2025/02/2025-02-30-events.json",
        "2025-01-02",
        "loose",
    ]
    return {
        "listen_events": [
            {"event_id": 3 * i - 50, **event} for i, event in enumerate(events)
        ],
        "song_catalog": generator.shuffled(
            song_records + song_records[:5] + [song_records[0]] * 30
        ),
        "log_lines": [
            {
                "file_path": log_files[i % 4],
                "line_no": i // 4 + 1,
                "line": generator.as_json(
                    {DEFAULT_PATHS[name][2:]: value for name, value in event.items()}
                ),
            }
            for i, event in enumerate(log_events)
        ],
        "song_files": [
            {
                "file_path": f"songs/{generator.random.choice(['A/B', 'A/BB', 'B/B/C', 'a/b'])}/{i}.json",
                "modified_at": datetime(2025, 3, generator.random.randint(1, 3)),
                "body": generator.as_json(
                    {
                        generator.pick([key], [key.upper()]): v
                        for key, v in generator.record(45).items()
                    }
                ),
            }
            for i in range(90)
        ],
        "log_paths": [
            {"ordinal": ordinal, "json_path": path}
            for ordinal, path in enumerate(DEFAULT_PATHS.values(), 1)
        ],
    }


def write_part(
    dataset_dir: Path, table_name: str, part_index: int, rows: list[dict]
) -> None:
    """Write one Parquet part file for an input table in `dataset_dir`."""
    (dataset_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )
    pq.write_table(
        table, dataset_dir / f"{table_name}.parquet" / f"part-{part_index}.parquet"
    )


def write_dataset(
    dataset_dir: Path, rows_by_table: dict[str, list[dict]], num_parts: int = 2
) -> str:
    for table_name in SCHEMAS:
        for part_index in range(num_parts):
            write_part(
                dataset_dir,
                table_name,
                part_index,
                rows_by_table.get(table_name, [])[part_index::num_parts],
            )
    return str(dataset_dir)
