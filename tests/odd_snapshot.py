"""Generate a small snapshot of edge cases. All coins, quotes and malformed payloads are synthetic.

Coin 9 is a hot key: it has a third of all rows within one hour, many of them duplicates of a
single quote. The other coins tick on an exact five-minute grid, so windows, gaps and lateness
fall exactly on their boundaries.
"""

import json
import math
import random
import statistics
from datetime import datetime, timedelta, timezone
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table
from tickwatch import schemas

_EVENING_TIMESTAMPS = [
    datetime(2025, 3, day, 21, 30, tzinfo=timezone.utc) for day in (7, 10)
]
_FIRST_POLL = datetime(2025, 3, 26, 23, tzinfo=timezone.utc)
_NAMES = [
    "Plain",
    "Comma, Inc",
    'Say "hi"',
    " padded ",
    "币链 🚀",
    "back\\slash",
    "",
    "None",
    "#1",
]
_SYMBOLS = ["BTC", "btc", "A", "B", "C", "", None, "Ξ", "HOT"]
_EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -1.5]
_MALFORMED_JSON = [
    None,
    "",
    " ",
    "[]",
    "{}",
    "null",
    "7",
    '{"id": 1',
    "{} {}",
    "{'id': 1}",
    "<html>",
]

SCHEMAS = {
    "raw_events": schemas.EVENT_SCHEMA,
    "raw_alerts": schemas.ALERT_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "listing_responses": schemas.LISTING_RESPONSE_SCHEMA,
    "output_files": schemas.OUTPUT_FILE_SCHEMA,
    "loaded_files": schemas.LOADED_FILE_SCHEMA,
}


def _make_quote(rng: random.Random, coin_id: int, event_ts: datetime) -> dict:
    label_index = (coin_id - 1 + (event_ts.hour == 23 and coin_id in (3, 4))) % len(
        _NAMES
    )
    return {
        "id": coin_id,
        "name": _NAMES[label_index],
        "symbol": _SYMBOLS[label_index],
        "price": 10.0 ** (2 * coin_id - 9)
        * math.exp(rng.gauss(0, 0.01) / rng.uniform(0.2, 1)),
        "event_ts": event_ts,
        "volume_24h": 10.0**coin_id * rng.uniform(1, 2),
        "volume_change_24h": rng.gauss(0, 5),
        "percent_change_1h": (
            0.1 if coin_id == 6 else rng.gauss(0, coin_id) / rng.uniform(0.1, 1)
        ),
        "percent_change_24h": rng.gauss(0, 3),
    }


def _make_events(rng: random.Random) -> list[dict]:
    quotes = [
        _make_quote(rng, coin_id, start_ts + timedelta(minutes=5 * poll))
        for start_ts in _EVENING_TIMESTAMPS
        for coin_id in range(1, 9)
        for poll in (range(48) if coin_id < 8 else (0, 2, 5, 17, 30))
        if rng.random() > 0.04
    ]
    quotes += [
        _make_quote(rng, original["id"], original["event_ts"])
        for original in rng.sample(quotes, 20)
    ]
    hot_key_timestamps = [
        _EVENING_TIMESTAMPS[0] + timedelta(seconds=1800 + 12.5 * rng.randrange(288))
        for _ in range(250)
    ]
    quotes += [_make_quote(rng, 9, event_ts) for event_ts in hot_key_timestamps]
    for quote in rng.sample(quotes[:-1], 80):
        column = rng.choice(list(quote))
        quote[column] = (
            rng.choice(_EDGE_CASE_NUMBERS) if column in schemas.QUOTE_METRICS else None
        )
    events = []
    for quote in [*quotes, *rng.sample(quotes, 30), dict.fromkeys(quotes[0])]:
        event_ts = quote["event_ts"]
        event_key = f"{quote['id']}||{quote['price']}||{event_ts and event_ts.replace(tzinfo=None)}"
        delay = timedelta(seconds=rng.choice([-5, 60, 90.5, 120, 10_800, 10_801]))
        time_fields = {
            "processing_time": (event_ts or _EVENING_TIMESTAMPS[0]) + delay,
            "event_dt": event_ts and event_ts.date(),
        }
        events.append(
            {**quote, **time_fields, "event_id": sha256(event_key.encode()).hexdigest()}
        )
    return events + rng.sample(events, 20) + [events[len(quotes) - 1]] * 150


def _alerts(rng: random.Random, events: list[dict]) -> list[dict]:
    edge_case_overrides = [
        {"z_score": 3.0},
        {"z_score": 3.3},
        {"z_score": math.nan},
        {"z_score": math.inf},
        {"z_score": 1e12},
        {"mean": math.nan},
        {"std": 1.0},
        {"id": None},
        {"curr_price": None},
        {"curr_price": math.inf},
        {"event_id": "unknown"},
        {"past_prices": "[1.0, 2.0"},
        {"past_prices": "[1.0, NaN]"},
        {"past_prices": " [ 1.0 ,2.0 ] "},
        {"past_prices": "[]", "past_timestamps": "[ ]"},
        {"past_timestamps": "[2025-13-01 00:00:00]"},
    ]
    alerts = []
    eligible_events = [
        event for event in events[:-148] if event["event_ts"] and event["price"]
    ]
    for event, overrides in zip(
        rng.sample(eligible_events, 199) + eligible_events[-1:],
        edge_case_overrides * 2 + [{}] * 200,
    ):
        past_prices = [rng.gauss(1, 0.1) for _ in range(12)]
        past_timestamps = [
            (event["event_ts"] - timedelta(minutes=k)).strftime("%F %T")
            for k in range(12)
        ]
        mean = statistics.fmean(past_prices)
        std = statistics.pstdev(past_prices)
        alert_fields = {
            "alert_id": event["event_id"],
            "curr_price": event["price"],
            "past_prices": str(past_prices),
            "past_timestamps": f"[{', '.join(past_timestamps)}]",
            "mean": mean,
            "std": std,
            "z_score": abs(event["price"] - mean) / std,
        }
        alerts.append({**event, **alert_fields, **overrides})
    return alerts + alerts[::10] + [{**alert, "z_score": 4.5} for alert in alerts[::30]]


def _make_json_fields(rng: random.Random, event: dict) -> dict:
    tz = rng.choice([timezone.utc, timezone(timedelta(hours=5, minutes=30))])
    iso_timestamp = event["event_ts"] and event["event_ts"].astimezone(
        tz
    ).isoformat().replace("+00:00", "Z")
    fields = {
        name: event.get(name, iso_timestamp) for name in schemas.QUOTE_SCHEMA.names
    }
    for name in schemas.QUOTE_METRICS:
        if fields[name] is not None and not math.isfinite(fields[name]):
            fields[name] = str(fields[name])
    if rng.random() < 0.04:
        fields[rng.choice(list(fields))] = rng.choice(["1.5", 2.5, True, [1], {"a": 1}])
    return fields


def _make_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    delays = [60] * 60 + [0, 600, 5400, 10_800, 10_800.001, 90_000, -7200, -900_000]
    messages = [
        (
            (event["event_ts"] or _EVENING_TIMESTAMPS[1])
            + timedelta(seconds=rng.choice(delays)),
            json.dumps(_make_json_fields(rng, event), ensure_ascii=rng.random() < 0.5),
        )
        for event in events
    ]
    messages += [(_EVENING_TIMESTAMPS[0], payload) for payload in _MALFORMED_JSON]
    return [
        {
            "msg_offset": i // 2,
            "msg_partition": i % 2,
            "received_at": received_at,
            "msg_value": payload,
        }
        for i, (received_at, payload) in enumerate(
            sorted(messages, key=lambda message: message[0])
        )
    ]


def _make_responses(rng: random.Random, events: list[dict]) -> list[dict]:
    listings: list = [None, 5, {"id": 1, "quote": 7}, {"id": 2, "quote": {"USD": None}}]
    for event in events:
        usd_quote = _make_json_fields(rng, event)
        coin_fields = {name: usd_quote.pop(name) for name in ("id", "name", "symbol")}
        quote = {"EUR": {"price": 1.0}, "USD": usd_quote}
        listings.append(
            {**coin_fields, "last_updated": "2020-01-01T00:00:00Z", "quote": quote}
        )
    pages = [
        {"data": listings[offset : offset + 100]}
        for offset in range(0, len(listings), 100)
    ]
    pages += [
        {"data": []},
        {"data": None},
        {"data": {"id": 1}},
        {"status": {"error_code": "7"}},
    ]
    pages += [{"status": {"error_code": 429}, "data": listings[4:6]}]
    return [
        {
            "response_id": i,
            "fetched_at": _FIRST_POLL + timedelta(minutes=10 * i),
            "body": body,
        }
        for i, body in enumerate([*map(json.dumps, pages), *_MALFORMED_JSON])
    ]


def _make_csv(rng: random.Random, header: list[str], rows: list[dict]) -> str:
    def format_field(value) -> str:
        if rng.random() < 0.01:
            return rng.choice(
                ["", "None", "nan", "NaN", " 1", "1e999", "1.5", "oops", '"1,5"']
            )
        if isinstance(value, datetime):
            return value.isoformat().replace("+00:00", "Z")
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    lines = [header]
    for row in rows:
        fields = [format_field(row.get(name)) for name in header]
        lines.append(rng.choice([fields] * 40 + [fields[:3], [*fields, "extra"], []]))
    return "\n".join(map(",".join, lines)) + rng.choice(["", "\n", "\n\n"])


def _make_files(
    rng: random.Random, events: list[dict], alerts: list[dict]
) -> list[dict]:
    tick_header = schemas.TICK_CSV_SCHEMA.names
    legacy_alert_header = [*schemas.ALERT_SCHEMA.names[:-1], "is_anomaly"]
    alert_header = schemas.ALERT_CSV_SCHEMA.names
    migrated_alerts = [
        {**a, "curr_val": a["curr_price"], "past_vals": a["past_prices"]}
        for a in alerts
    ]
    updated_events = [
        {**e, "processing_time": _EVENING_TIMESTAMPS[1], "volume_24h": 1.0}
        for e in events[::7]
    ]
    new_events = [
        {**event, "event_id": f"new-{event['event_id']}"} for event in events[::9]
    ]
    content_by_path = {
        "raw_output/event_dt=2025-03-16/a.csv": _make_csv(rng, tick_header, events),
        "raw_output/event_dt=2025-03-15/b.csv": _make_csv(
            rng, ["feed", *reversed(tick_header)], updated_events
        ),
        "raw_output/event_dt=2025-03-15/_c.csv": _make_csv(
            rng, tick_header[1:], new_events
        ),
        "raw_output/event_dt=__HIVE_DEFAULT_PARTITION__/d.csv": _make_csv(
            rng, tick_header, events[:9]
        ),
        "raw_output/event_dt=2025-02-30/e.csv": _make_csv(
            rng, tick_header, new_events[:5]
        ),
        "raw_output/event_dt=2025-03-14/header-only.csv": _make_csv(
            rng, tick_header, []
        ),
        "raw_output/event_dt=2025-03-14/empty.csv": "",
        "alerts/event_dt=2025-03-16/old.csv": _make_csv(
            rng, legacy_alert_header, alerts[:90]
        ),
        "alerts/event_dt=2025-03-16/new.csv": _make_csv(
            rng, alert_header, migrated_alerts[60:140]
        ),
    }
    for name in (".hidden.csv", "loud.CSV", "a.csv.tmp", "deeper/a.csv"):
        content_by_path[f"raw_output/event_dt=2025-03-16/{name}"] = _make_csv(
            rng, tick_header, events[:3]
        )
    content_by_path["backup/event_dt=2025-03-16/a.csv"] = _make_csv(
        rng, tick_header, events[:3]
    )
    return [
        {
            "file_path": path,
            "modified_at": _EVENING_TIMESTAMPS[1] + timedelta(i // 3),
            "content": content,
        }
        for i, (path, content) in enumerate(content_by_path.items())
    ]


def write(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write the snapshot tables to `output_dir` as Parquet, with no rows if `empty` is set."""
    rng = random.Random(seed)
    events = _make_events(rng)
    alerts = _alerts(rng, events)
    files = _make_files(rng, events, alerts)
    rows_by_table = {
        "raw_events": events,
        "raw_alerts": alerts,
        "topic_messages": _make_messages(rng, events),
        "listing_responses": _make_responses(rng, events),
        "output_files": files,
        "loaded_files": [
            *files[1::3],
            {"file_path": "raw_output/event_dt=2025-03-01/gone.csv"},
        ],
    }
    tables = {
        name: make_arrow_table(schema, rows_by_table[name])
        for name, schema in SCHEMAS.items()
    }
    ticks = tables["raw_events"]
    tables["events"] = pa.table(
        {
            "event_id": [i // 2 for i in range(len(events))],
            "ts": ticks["event_ts"].cast(pa.timestamp("us")),
            "user_id": ticks["id"],
            "value": ticks["percent_change_1h"],
        }
    )
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)
