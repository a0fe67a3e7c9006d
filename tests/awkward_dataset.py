"""A small edge-case dataset covering midnight, window boundaries, thresholds, nulls, duplicates and malformed lines.

All posts, names and links are synthetic, and the malformed lines are corrupted on purpose.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import at

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
SCHEMAS = {
    "statuses": {
        "status_id": pa.int64(),
        "created_at": _TIMESTAMP_TYPE,
        "user_id": pa.int64(),
        "text": pa.string(),
        "retweeted": pa.bool_(),
        "extended_tweet": pa.struct({"full_text": pa.string()}),
        "lang": pa.string(),
    },
    "history_lines": {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "raw_line": pa.string(),
    },
    "topic_messages": {
        "msg_offset": pa.int64(),
        "partition_id": pa.int64(),
        "appended_at": _TIMESTAMP_TYPE,
        "payload": pa.binary(),
    },
    "scored_posts": {
        "record_id": pa.int64(),
        "created_at": _TIMESTAMP_TYPE,
        "text": pa.string(),
        "sentiment": pa.float64(),
    },
    "lexicon": {"token": pa.string(), "valence_tenths": pa.int32()},
    "modifier_words": {"word": pa.string(), "kind": pa.string()},
    "track_phrases": {
        "phrase_id": pa.int64(),
        "subject": pa.string(),
        "phrase": pa.string(),
    },
}

LEXICON = {
    "good": 19,
    "bad": -25,
    "fine": 6,
    "meh": 0,
    "kind": 24,
    "but": 3,
    "no": -12,
    "Bravo": 25,
    ":)": 17,
    "i": 1,
}
MODIFIERS = {
    "not": "negator",
    "no": "negator",
    "don't": "negator",
    "very": "booster",
    "barely": "dampener",
}
PHRASES = [
    (1, "storm", "Zorvik"),
    (2, "storm", "ZORVIK"),
    (3, "storm", " wind  Zorvik "),
    (4, "vote", "Élm vote"),
    (5, "vote", "c++ (x)"),
    (6, "bank", "c++ (x)"),
    (7, "bank", "5%_\\'"),
    (8, "silent", "never said"),
    (9, "silent", " "),
]

_WORDS = [
    *[
        "good",
        "GOOD",
        "Good!",
        "bad",
        "BAD!!!",
        "fine",
        "meh",
        "Kind",
        "İ",
        "Bravo",
        ":)",
        "goodbad",
        "good2bad",
    ],
    *[
        "not",
        "no",
        "DON'T",
        "very",
        "barely",
        "but",
        "BUT",
        "the",
        "the",
        "the",
        "a",
        "ünder",
        "😀",
        "&amp;",
    ],
    *[
        "zorvik",
        "Zorvik",
        "xZORVIKx",
        "zorvik",
        "wind",
        "élm",
        "ÉLM",
        "vote",
        "c++",
        "(x)",
        "5%_\\'",
    ],
    *[
        "#One",
        "#one",
        "#two#three",
        "a#four",
        "#",
        "#é",
        "#_5",
        '"quoted"',
        "back\\slash",
        "{brace}",
        " ",
    ],
    *[
        "https://t.example/good",
        "xhttp://t.example/zorvik",
        "http://",
        "HTTP://t.example/bad",
        "rt @x",
        "START @y",
    ],
]
_SPACES = [" "] * 8 + ["  ", "\n", "\t", "\x0b", "\x0c", "\r\n", "\xa0", ""]
_SCORES = [
    0.1,
    -0.1,
    0.0,
    -0.0,
    1.0,
    -1.0,
    0.125,
    -1e-17,
    0.05,
    0.3,
    1.5,
    None,
    float("nan"),
    float("-inf"),
]
_INVALID_LINES = [
    *[
        "",
        " \t ",
        "\x0b",
        "{}",
        "null",
        "12",
        "[]",
        "connection reset",
        '{"limit": {"track": 3}}',
        "\xa0",
    ],
    '{"timestamp": "2024-03-01 10:00:00", "text": "torn',
    '{"timestamp": "2024-03-01 10:00:00", "sentiment": 0.5} and more',
    '{"timestamp": "2024-03-01 10:00:00"}{"timestamp": "2024-03-01 10:00:01"}',
    '[{"timestamp": "2024-03-01 10:00:00", "sentiment": 0.5}]',
    '{"timestamp": "2024-02-30 10:00:00", "text": "no such day", "sentiment": 0.5}',
    '{"timestamp": "2024-03-01T10:00:00", "sentiment": 0.5}',
    '{"timestamp": 1709287200, "sentiment": 0.5}',
    '{"Timestamp": "2024-03-01 10:00:00", "sentiment": 0.5}',
    '{"sentiment": "0.4", "text": 12, "timestamp": "2024-03-01 10:00:00"}',
    ' {"more": {"sentiment": 0.9}, "text": {"a": "#zorvik"}, "timestamp": "2024-03-01 10:00:00.5", "sentiment": -1} ',
]


def _text(rng: random.Random) -> str | None:
    if rng.random() < 0.04:
        return None
    return "".join(
        rng.choice(_WORDS) + rng.choice(_SPACES)
        for _ in range(rng.choice([0, 1, 5, 10, 15, 25]))
    )


def _random_time(rng: random.Random, midnights: list[str]) -> datetime:
    """Return a random timestamp, usually near one of the midnights. A quarter of the timestamps fall in one window."""
    if rng.random() < 0.25:
        return at(midnights[1]) - timedelta(seconds=rng.randint(1, 30))
    max_offset = rng.choice([60, 60, 300, 3700, 20_000])
    step = rng.choice([1, 10, 30, 600])
    offset = timedelta(
        seconds=rng.randint(-max_offset, max_offset) // step * step,
        microseconds=rng.choice([0] * 6 + [1, -1]),
    )
    return at(rng.choice(midnights)) + offset


def _random_score(rng: random.Random, time: datetime) -> float | None:
    bias = 0.4 if time.timestamp() // 30 % 3 else -0.4
    return (
        rng.choice(_SCORES)
        if rng.random() < 0.3
        else round(rng.uniform(-0.55, 0.55) + bias, 4)
    )


def _maybe_null(rng: random.Random, value):
    return None if rng.random() < 0.04 else value


def _lines(
    rng: random.Random, midnights: list[str], count: int
) -> list[tuple[datetime, str]]:
    lines = [(_random_time(rng, midnights), line) for line in _INVALID_LINES]
    for _ in range(count):
        time = _random_time(rng, midnights)
        offset_minutes, tz_suffix = rng.choice(
            [(0, "")] * 8 + [(330, "+05:30"), (-210, "-03:30")]
        )
        local_time = (time + timedelta(minutes=offset_minutes)).replace(tzinfo=None)
        record = {
            "timestamp": f"{local_time}{tz_suffix}",
            "text": _text(rng),
            "sentiment": _random_score(rng, time),
        }
        lines += [
            (time, json.dumps(record, ensure_ascii=rng.random() < 0.5))
        ] * rng.choice([1] * 9 + [3])
    rng.shuffle(lines)
    return lines


def _generate_statuses(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for status_id in range(count):
        time = _random_time(
            rng, ["2024-03-10", "2024-03-14", "2024-03-15", "2024-03-16"]
        )
        extended = rng.choice([None, None, {"full_text": _text(rng)}])
        language = rng.choice(["en"] * 12 + ["EN", "de", None])
        retweeted = rng.choice([False] * 6 + [True, None])
        row = (
            status_id,
            _maybe_null(rng, time),
            _maybe_null(rng, rng.randint(-2, 20)),
            _text(rng),
            retweeted,
            extended,
            language,
        )
        rows += [row] * rng.choice([1] * 9 + [4])
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: random.Random, count: int) -> list[tuple]:
    arrivals = [
        (
            time
            + timedelta(seconds=rng.choice([0, 0, 0, 1, 5, 45, 400, 90_000, -3, -90])),
            line.encode(),
        )
        for time, line in _lines(
            rng, ["2024-03-08", "2024-03-09", "2024-03-10", "2024-03-11"], count
        )
    ]
    arrivals += [(at("2024-03-20"), None), (at("2024-03-20"), b"\xff\xfe\x00")]
    arrivals.sort(
        key=lambda arrival: arrival[0] + timedelta(seconds=rng.randint(0, 40))
    )
    return [
        (2**31 - 50 + 2 * i, rng.randint(0, 2), *arrival)
        for i, arrival in enumerate(arrivals)
    ]


def generate_tables(seed: int = 1, count: int = 500) -> dict[str, list[tuple]]:
    """Generate the rows of each table: about ``count`` per table, except for the fixed lookup tables."""
    rng = random.Random(seed)
    history = _lines(
        rng, ["2024-03-02", "2024-03-03", "2024-03-08", "2024-03-09"], count
    )
    midnights = ["2024-02-20", "2024-02-25", "2024-02-26", "2024-02-29"]
    archive_times = [_random_time(rng, midnights) for _ in range(count)]
    return {
        "statuses": _generate_statuses(rng, count),
        "history_lines": [
            (f"file {rng.randint(1, 7)}.json", line_no, line)
            for line_no, (_, line) in enumerate(history)
        ],
        "topic_messages": _generate_messages(rng, count),
        "scored_posts": [
            (
                count // 2 - i,
                _maybe_null(rng, time),
                _text(rng),
                _random_score(rng, time),
            )
            for i, time in enumerate(archive_times)
        ],
        "lexicon": list(LEXICON.items()),
        "modifier_words": list(MODIFIERS.items()),
        "track_phrases": PHRASES,
    }


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table to Parquet and return the directory. Tables missing from ``rows_by_table`` are empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows_by_table.get(name, ())],
            pa.schema(columns),
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
