"""Generate a small test dataset dominated by edge cases.

All data is synthetic, and the malformed lines and payloads are intentional. The data is skewed so that
one session holds a third of the rows, and timestamps fall on and around every relevant boundary.
"""

import csv
import io
import json
import random
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickloom import schemas
from tests.support import timestamp_at

DAY = 86_400
SESSIONS = ["crawler"] * 25 + [f"s{n}" for n in range(40)]
SESSIONS += [
    None,
    "",
    " ",
    "S1",
    "s1 ",
    "caf\u00e9",
    "cafe\u0301",
    "x" * 100,
    "x" * 101,
    "\U0001f6d2" * 60,
]
TYPES = ["view"] * 12 + ["cart"] * 4 + ["purchase", None, "", "View", "cart ", "t" * 21]
PRODUCTS = [None, 0, 2**53, 2**53 + 1, 2**63 - 1, *range(1, 150)]
CATEGORIES = [None, "", "a.b", "a.B", "z", "\uff5e", "\U0001f600"]
BRANDS = [None, "", " ", "acme", 'say "hi"', "a,b", "back\\slash", "#tag"]
PRICES = [
    None,
    0.0,
    -3.0,
    0.004,
    2.675,
    1.005,
    19.99,
    250.0,
    3999.0,
    99_999_999.999,
    1e8,
]
USERS = [7] * 15 + [None, 2**62, 2**62 + 1, *range(10, 38)]
BOUNDARY_SECONDS = [-1e-6, 0, 0, 0, 1e-6, 1499, 6 * 3600, 22 * 3600]
PROBABILITIES = [
    None,
    "0",
    "0.5",
    "0.50001",
    "1",
    "0.1225",
    "0.1235",
    "0.0004",
    "0.9",
    "-0.0001",
    "1.5",
]
ANOMALY_SCORES = [None, "0", "-0.405", "-0.415", "-0.004", "-1", "-0.7", "0.125"]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff{}",
    b"{}",
    b"null",
    b"[1]",
    b"{'user_session': 's1'}",
    b'{"user_session": "s1"',
]
MALFORMED_PAYLOADS += [
    b'{"user_session": "s1"} x',
    b'{"user_session": "s1", "price": "5"}',
    b'{"price": true}',
]


def _generate_event(rng: random.Random, offset_seconds: float) -> dict:
    value_pools = (TYPES, PRODUCTS, CATEGORIES, BRANDS, PRICES, USERS, SESSIONS)
    return dict(
        zip(
            schemas.EVENT,
            [
                timestamp_at(offset_seconds) if rng.random() > 0.05 else None,
                *map(rng.choice, value_pools),
            ],
        )
    )


def _generate_shop_events(rng: random.Random) -> list[dict]:
    rows = []
    for id_offset in rng.sample(range(5_000), 600):
        event = _generate_event(
            rng,
            rng.choice([0, 4, 5, 13, 14, 20, 21, 25]) * DAY
            + rng.choice(BOUNDARY_SECONDS),
        )
        if rng.random() < 0.1:
            event["price"] = rng.choice([float("nan"), float("inf"), float("-inf")])
        rows += [{"event_id": 2**60 + id_offset, **event}] * rng.choice([1, 1, 1, 2])
    return rows


def _format_csv_line(values: list, quoting: int) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    columns = list(schemas.EVENT)
    file_specs = {
        "plain.csv": (columns, 60),
        "shuffled [1].csv": (rng.sample([*columns, "category_id"], 9), 150),
        "quoted.csv": (columns[::-1], 60),
        "no_session.csv": (columns[:-1], 5),
        "twice.csv": ([*columns, "brand"], 5),
        "header_only.csv": (columns, 0),
    }
    rows = [
        ("no_header.csv", 2, ",".join(columns)),
        ("null_header.csv", 1, None),
        ("null_header.csv", 2, "a"),
    ]
    for file_name, (header, num_rows) in file_specs.items():
        quoting = csv.QUOTE_ALL if file_name == "quoted.csv" else csv.QUOTE_MINIMAL
        lines = [_format_csv_line(header, quoting)]
        for _ in range(num_rows):
            event = _generate_event(rng, rng.choice([0, 1499, 1500, DAY - 1, DAY]))
            event["event_time"] = (
                event["event_time"] and f"{event['event_time']:%Y-%m-%d %H:%M:%S} UTC"
            )
            if rng.random() < 0.3:
                malformed_values = [
                    "2019-02-30 00:00:00 UTC",
                    "2019-10-01 00:00:00",
                    "+5",
                    " 5",
                    "1e3",
                    "5.",
                    "9" * 19,
                ]
                event[rng.choice(["event_time", "product_id", "price", "user_id"])] = (
                    rng.choice(malformed_values)
                )
            line = _format_csv_line([event.get(column) for column in header], quoting)
            lines.append(
                rng.choice(
                    [line] * 25
                    + [None, "", line[:30], line + ",", line + '"', lines[0]]
                )
            )
        rows += [
            (file_name, line_number, line) for line_number, line in enumerate(lines, 1)
        ]
    return [dict(zip(schemas.EXPORT_LINES, row)) for row in rows]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    arrival_seconds = 40 * DAY
    event_seconds = 0
    for i in range(400):
        arrival_seconds += rng.choice([0, 0, 0, 0, 1, 4, 5, 5, 10, 55, 60])
        event_seconds += rng.choice([0, 0, 300])
        event = _generate_event(
            rng, event_seconds - rng.choice([0] * 8 + [3600, 3601, DAY])
        )
        event["event_time"] = (
            event["event_time"] and f"{event['event_time']:%Y-%m-%d %H:%M:%S}"
        )
        event["product_id"] = rng.choice(
            [event["product_id"], str(event["product_id"])]
        )
        payload = json.dumps(event, ensure_ascii=rng.random() < 0.5).encode()
        message_id = (rng.randrange(3) + 3 * (i > 390), 2**40 + 3 * (i ^ 5))
        message = (
            *message_id,
            timestamp_at(arrival_seconds + rng.choice([0, 0, 0, 1e-6])),
            rng.choice([payload] * 99 + MALFORMED_PAYLOADS),
        )
        rows += [dict(zip(schemas.MESSAGES, message))] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_score_log(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(300):
        created_at = timestamp_at(
            33 * DAY
            + rng.choice([0, 3, 57, 60, 600, 3600, 3660])
            + rng.choice([0, 0, -1e-6])
        )
        scores = (
            rng.choice(pool) for pool in (PROBABILITIES, PROBABILITIES, ANOMALY_SCORES)
        )
        row = [
            rng.choice(SESSIONS),
            rng.choice(TYPES),
            *(score and Decimal(score) for score in scores),
        ]
        rows += [[*row, created_at if rng.random() > 0.05 else None]] * rng.choice(
            [1, 1, 2]
        )
    log_ids = rng.sample(range(2**60, 2**60 + 10**6), len(rows))
    return [
        dict(zip(schemas.SCORE_LOG, [log_id, *row]))
        for log_id, row in zip(log_ids, rows)
    ]


def _generate_metrics(rng: random.Random) -> tuple[list[dict], list[dict]]:
    keys = [
        "total_events",
        "Total_events",
        "",
        "k" * 64,
        *(f"key{n}" for n in range(20)),
    ]
    timestamps = [None, timestamp_at(0), timestamp_at(1), timestamp_at(2)]
    stored_metrics = [
        (10 * i, key, "stale", rng.choice(timestamps))
        for i, key in enumerate(keys[::2])
    ]
    values = [None, "", "1", "2", "v" * 128, "v" * 129]
    updates = [
        (
            n,
            rng.choice([*keys, None, "k" * 65]),
            rng.choice(values),
            rng.choice(timestamps),
        )
        for n in range(90)
    ]
    return (
        [dict(zip(schemas.METRIC_STORE, row)) for row in stored_metrics],
        [dict(zip(schemas.METRIC_UPDATES, row)) for row in updates + updates[:10]],
    )


def write_edge_case_tables(output_dir: Path, models_from: str, seed: int = 1) -> None:
    rng = random.Random(seed)
    stored_metrics, updates = _generate_metrics(rng)
    tables = {
        "shop_events": (schemas.EVENT_LOG, _generate_shop_events(rng)),
        "event_csv_lines": (schemas.EXPORT_LINES, _generate_csv_lines(rng)),
        "action_messages": (schemas.MESSAGES, _generate_messages(rng)),
        "score_log": (schemas.SCORE_LOG, _generate_score_log(rng)),
        "metric_store": (schemas.METRIC_STORE, stored_metrics),
        "metric_updates": (schemas.METRIC_UPDATES, updates),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rng.sample(rows, len(rows)), schema.arrow()),
            output_dir / f"{name}.parquet",
        )
    for name in ("purchase_trees", "network_layers", "anomaly_trees"):
        shutil.copyfile(
            Path(models_from, f"{name}.parquet"), output_dir / f"{name}.parquet"
        )
