"""Tests for encoding and decoding records. The malformed lines are intentional."""

import json
import math

import pytest

from moodtide.operators.records import decode_records, encode_record
from moodtide.plans import archive, shared_sql
from tests.helpers import at, collect_rows, run_sql

TIMESTAMP_FIELD = '"timestamp": "2024-03-01 10:00:00"'
NULL_FIELDS = (None, None, None)

# Maps each input line to its expected (problem, timestamp, text, sentiment). Invalid lines have null fields.
RECORD_LINE_CASES = {
    None: ("blank", *NULL_FIELDS),
    " \t\x0b\x0c\r\n": ("blank", *NULL_FIELDS),
    "\xa0": ("malformed", *NULL_FIELDS),
    "null": ("malformed", *NULL_FIELDS),
    '"text"': ("malformed", *NULL_FIELDS),
    f"[{{{TIMESTAMP_FIELD}}}]": ("malformed", *NULL_FIELDS),
    f"{{{TIMESTAMP_FIELD}": ("malformed", *NULL_FIELDS),
    f"{{{TIMESTAMP_FIELD},}}": ("malformed", *NULL_FIELDS),
    f"{{{TIMESTAMP_FIELD}}}]": ("malformed", *NULL_FIELDS),
    f"{{{TIMESTAMP_FIELD}}},{{{TIMESTAMP_FIELD}}}": ("malformed", *NULL_FIELDS),
    f'{{{TIMESTAMP_FIELD}}},{{"timestamp":"end of line"}}] junk': (
        "malformed",
        *NULL_FIELDS,
    ),
    f'{{{TIMESTAMP_FIELD}}},{{"_end":"0123456789abcdef"}}] junk': (
        "malformed",
        *NULL_FIELDS,
    ),
    f"{{{TIMESTAMP_FIELD}}}{{{TIMESTAMP_FIELD}}}": ("malformed", *NULL_FIELDS),
    f'{{{TIMESTAMP_FIELD}, "sentiment": 0.}}': ("malformed", *NULL_FIELDS),
    f'{{{TIMESTAMP_FIELD}, "sentiment": nan}}': ("malformed", *NULL_FIELDS),
    f'{{{TIMESTAMP_FIELD}, "sentiment": }}': ("malformed", *NULL_FIELDS),
    f'{{{TIMESTAMP_FIELD}, "sentiment": "0.4", "text": "torn': (
        "malformed",
        *NULL_FIELDS,
    ),
    f'{{{TIMESTAMP_FIELD}, "text": "torn{{{TIMESTAMP_FIELD}, "text": "whole"}}': (
        "malformed",
        *NULL_FIELDS,
    ),
    f'{{{TIMESTAMP_FIELD}, "text": "bad \\x escape"}}': ("malformed", *NULL_FIELDS),
    f'{{{TIMESTAMP_FIELD}, "text": "raw\ttab"}}': ("malformed", *NULL_FIELDS),
    "{'timestamp': '2024-03-01 10:00:00'}": ("malformed", *NULL_FIELDS),
    "{}": ("no_time", *NULL_FIELDS),
    '{"timestamp": "2024-03-01 24:00:00"}': ("no_time", *NULL_FIELDS),
    '{"timestamp": "2024-03-01 10:00:60"}': ("no_time", *NULL_FIELDS),
    '{"timestamp": "2023-02-29 10:00:00"}': ("no_time", *NULL_FIELDS),
    '{"timestamp": "2024-03-01 10:00:00.1234567"}': ("no_time", *NULL_FIELDS),
    '{"timestamp": "2024-03-01 10:00:00\\n"}': ("no_time", *NULL_FIELDS),
    '{"timestamp": "2024-03-01"}': ("no_time", *NULL_FIELDS),
    '{"timestamp": ["2024-03-01 10:00:00"]}': ("no_time", *NULL_FIELDS),
    f" {{{TIMESTAMP_FIELD}}}\r": (None, at("10:00"), None, None),
    '{"timestamp": "2024-03-01 15:30:00.25+05:30"}': (
        None,
        at("10:00:00.25"),
        None,
        None,
    ),
    f'{{"sentiment": 1, "text": "caf\\u00e9 \\ud83d\\ude00", {TIMESTAMP_FIELD}}}': (
        None,
        at("10:00"),
        "café 😀",
        1.0,
    ),
    f'{{"sentiment": -2.5e-1, "text": "", {TIMESTAMP_FIELD}}}': (
        None,
        at("10:00"),
        "",
        -0.25,
    ),
    f'{{"sentiment": "0.4", "text": 7, {TIMESTAMP_FIELD}}}': (
        None,
        at("10:00"),
        None,
        None,
    ),
    f'{{"sentiment": NaN, "text": null, {TIMESTAMP_FIELD}}}': (
        None,
        at("10:00"),
        None,
        None,
    ),
    f'{{"sentiment": -Infinity, "text": NaN, {TIMESTAMP_FIELD}}}': (
        None,
        at("10:00"),
        None,
        None,
    ),
    f'{{"sentiment": 1e999, "text": ["a"], {TIMESTAMP_FIELD}}}': (
        None,
        at("10:00"),
        None,
        None,
    ),
    f'{{"sentiment": true, "text": "a", {TIMESTAMP_FIELD}}}': (
        None,
        at("10:00"),
        "a",
        None,
    ),
    f'{{"sentiment": "", "text": "a", {TIMESTAMP_FIELD}}}': (
        None,
        at("10:00"),
        "a",
        None,
    ),
    f'{{"sentiment": {{"sentiment": 0.5}}, "text": "a", {TIMESTAMP_FIELD}}}': (
        None,
        at("10:00"),
        "a",
        None,
    ),
    f'{{"sentiment": [0.5, 0.6], "text": "a", {TIMESTAMP_FIELD}}}': (
        None,
        at("10:00"),
        "a",
        None,
    ),
}


@pytest.mark.parametrize("with_text", [True, False])
def test_each_line_is_validated_independently(spark, with_text):
    lines_df = spark.createDataFrame(
        [(line,) for line in RECORD_LINE_CASES], "line STRING"
    )
    decoded = {
        row["line"]: (
            row["problem"],
            row["timestamp"],
            row.get("text", RECORD_LINE_CASES[row["line"]][2]),
            row["sentiment"],
        )
        for row in collect_rows(decode_records(lines_df, "line", with_text))
    }
    assert decoded == RECORD_LINE_CASES


def test_invalid_utf8_in_payload_decodes_to_replacement_character(spark):
    payload = f'{{{TIMESTAMP_FIELD}, "text": "a'.encode() + b'\xff"}'
    [row] = collect_rows(
        decode_records(
            spark.createDataFrame([(payload,)], "payload BINARY"),
            "payload",
            with_text=True,
        )
    )
    assert (row["problem"], row["text"]) == (None, "a�")


def test_encode_decode_round_trip(spark):
    timestamps = [
        at("10:00"),
        at("10:00:00.5"),
        at("23:59:59.999999"),
        at("1969-12-31 23:59:59.000001"),
        None,
    ]
    texts = ['"quoted" \\ back', "two\nlines\r\x00 ", "😀 é", "", None]
    scores = [0.1, -1 / 3, 5e-324, math.nan, None]
    df = spark.createDataFrame(
        zip(timestamps, texts, scores),
        "timestamp TIMESTAMP, text STRING, sentiment DOUBLE",
    )
    rows = collect_rows(
        decode_records(df.select(encode_record().alias("line")), "line", with_text=True)
    )
    assert [row["timestamp"] for row in rows] == timestamps
    assert [row["text"] for row in rows] == texts
    assert [row["sentiment"] for row in rows] == [0.1, -1 / 3, 5e-324, None, None]
    assert [row["timestamp_text"] for row in rows[:2]] == [
        "2024-03-01 10:00:00",
        "2024-03-01 10:00:00.500000",
    ]
    assert not any("\n" in row["line"] for row in rows)


def test_replayed_posts_round_trip_through_independent_json_parser(spark, data_dir):
    posts_by_id = {
        post["record_id"]: post
        for post in run_sql(f"SELECT * FROM {shared_sql.ARCHIVE}", data_dir)
    }
    messages = collect_rows(archive.replay_posts_to_topic(spark, data_dir))
    assert sorted(message["record_id"] for message in messages) == sorted(posts_by_id)
    for message in messages:
        post = posts_by_id[message["record_id"]]
        timestamp = post["ts"] and str(post["ts"].replace(tzinfo=None))
        expected = {
            "timestamp": timestamp,
            "text": post["text"],
            "sentiment": post["sentiment"],
        }
        assert json.loads(message["payload"]) == expected
        assert (
            message["topic"],
            message["timestamp_text"],
            b"\n" in message["payload"],
        ) == ("tweet", timestamp, False)
