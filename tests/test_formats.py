"""Tests for number and timestamp formatting, event IDs, history lists and message decoding."""

import math
import random
import struct
from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, minute, collect_rows
from tickwatch.functions.history_lists import (
    list_length,
    parse_numbers,
    parse_times,
    slice_items,
)
from tickwatch.functions.numbers import number_text
from tickwatch.functions.times import time_text
from tickwatch.schemas import (
    LISTING_RESPONSE_SCHEMA,
    MESSAGE_SCHEMA,
    DOUBLE,
    STRING,
    TIME,
    LONG,
    build_schema,
)
from tickwatch.sources.listings import explode_quotes
from tickwatch.sources.messages import decode_events

# Synthetic JSON injection suffixes that try to close any wrapper a parser adds around the payload.
JSON_CLOSING_SUFFIXES = [
    '],"x":[1',
    '],"complete":true} junk',
    ',{"_seal":1}] junk',
    "]",
    ',{"id": 2}]',
]


def apply_column_function(spark, column_fn, data_type, values):
    schema = build_schema(place=LONG, value=data_type)
    df = make_df(
        spark, schema, [{"place": i, "value": value} for i, value in enumerate(values)]
    )
    result_df = df.orderBy("place").select(column_fn(F.col("value")).alias("result"))
    return [row["result"] for row in collect_rows(result_df)]


def assert_maps(spark, column_fn, data_type, cases):
    assert (
        dict(zip(cases, apply_column_function(spark, column_fn, data_type, cases)))
        == cases
    )


def decode(spark, *payloads):
    messages = [
        {"msg_offset": offset, "msg_value": text}
        for offset, text in enumerate(payloads)
    ]
    return collect_rows(
        decode_events(make_df(spark, MESSAGE_SCHEMA, messages)).orderBy("msg_offset")
    )


def test_number_text_switches_to_scientific_notation_at_boundaries(spark):
    cases = {
        0.0: "0.0",
        12.0: "12.0",
        0.001: "0.001",
        0.00099: "9.9E-4",
        -1.5e-5: "-1.5E-5",
    }
    cases |= {9999999.0: "9999999.0", 1e7: "1.0E7", 2e23: "2.0E23", None: None}
    assert_maps(spark, number_text, DOUBLE, cases)


def test_number_text_uses_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    numbers = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    numbers = [x for x in numbers if 1e-300 < abs(x) < math.inf] + [
        k * 1e22 for k in range(1, 99)
    ]
    for number, text in zip(
        numbers, apply_column_function(spark, number_text, DOUBLE, numbers)
    ):
        digits, expected = (
            Decimal(t).normalize().as_tuple().digits for t in (text, repr(number))
        )
        assert (float(text), len(digits)) == (number, len(expected))


def test_time_text_has_no_trailing_zeros(spark):
    cases = {
        minute(245): "2025-03-01 04:05:00",
        minute(1 / 240): "2025-03-01 00:00:00.25",
    }
    assert_maps(spark, time_text, TIME, cases)


def test_history_parsing_distinguishes_truncated_lists_from_invalid_items(spark):
    cases = {
        " [ 1 ,2.5E3 ] ": [1.0, 2500.0],
        "[]": [],
        "[1, x]": [1.0, None],
        "[1, 2": None,
    }
    assert_maps(spark, parse_numbers, STRING, cases | {"[1,]": [1.0, None], None: None})
    assert_maps(
        spark,
        parse_times,
        STRING,
        {"[2025-03-01 00:05:00, 2025-03-01]": [minute(5), None]},
    )
    assert_maps(spark, list_length, STRING, {"[]": 0, "[1.0]": 1, "[1.0, 2.0]": 2})


def test_slice_items_matches_python_list_slicing(spark):
    items = ["1.5", "-2.0", "2025-03-01 00:05:00"]
    bounds = [(start, end) for end in range(4) for start in range(end + 1)]
    cols = [
        slice_items(F.lit(", ".join(items)), F.lit(start), F.lit(end))
        for start, end in bounds
    ]
    assert list(spark.range(1).select(*cols).first()) == [
        ", ".join(items[a:b]) for a, b in bounds
    ]


def test_event_id_hash_skips_nulls_and_normalizes_timestamps(spark):
    events = decode(
        spark,
        '{"id": 7, "price": 0.25, "last_updated": "2025-03-01T04:05:00.000Z"}',
        '{"last_updated": "2025-02-28T23:05:00-05:00", "extra": [], "price": 25e-2, "id": 7}',
        '{"id": 7, "price": "0.25", "last_updated": "2025-03-01T04:05:00Z"}',
        "{}",
    )
    hash_inputs = ["7||0.25||2025-03-01 04:05:00"] * 2 + ["7||2025-03-01 04:05:00", ""]
    assert [e["event_id"] for e in events] == [
        sha256(s.encode()).hexdigest() for s in hash_inputs
    ]
    assert [e["event_dt"] for e in events] == [date(2025, 3, 1)] * 3 + [None]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    (event,) = decode(
        spark, '{"id": 1.5, "name": 12, "symbol": "", "price": 3, "Volume_24h": 1}'
    )
    fields = [event[name] for name in ("id", "name", "symbol", "price", "volume_24h")]
    assert fields == [None, None, "", 3.0, None]


def test_message_must_be_single_complete_json_object(spark):
    # These payloads are intentionally malformed.
    values = [
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1},{"id": 2}',
        '[{"id": 1}]',
        "{'id': 1}",
        "",
        None,
    ]
    values += [f'{{"id": 1}}{suffix}' for suffix in JSON_CLOSING_SUFFIXES]
    assert {(event["readable"], event["id"]) for event in decode(spark, *values)} == {
        (False, None)
    }


def test_listing_must_be_single_complete_json_object(spark):
    rows = [
        {"body": '{"data": [{"id": 1}]}' + suffix}
        for suffix in ["", *JSON_CLOSING_SUFFIXES]
    ]
    assert explode_quotes(make_df(spark, LISTING_RESPONSE_SCHEMA, rows)).count() == 1


def test_timestamp_seconds_are_optional(spark):
    cases = {"00:05Z": minute(5), "01:35+01:30": minute(5), "00:05": None, "00Z": None}
    events = decode(
        spark, *(f'{{"last_updated": "2025-03-01T{time}"}}' for time in cases)
    )
    assert [event["event_ts"] for event in events] == list(cases.values())
