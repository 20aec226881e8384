"""Generate a small dataset dominated by edge cases: unusual values, ties and exact boundaries.

All data, including the corrupted text, is synthetic.
"""

import datetime
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillroll.schemas import CORRUPT_MERCHANT, LANDING_HEADER
from tillroll.sources.datasets import SCHEMAS, location

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}

START = datetime.datetime(2024, 2, 28, tzinfo=datetime.timezone.utc)
CUSTOMERS = ["C1"] * 8 + [
    "C2",
    "C2",
    "C3",
    "C4",
    "c1",
    " C1",
    " ",
    "",
    "Ç\U0001f600",
    "Ç￮",
    None,
]
KNOWN_MERCHANTS = {
    "SHOP_1": "grocery",
    "SHOP_2": "grocery",
    "CAFÉ": "cafe",
    "Q": None,
    "shop 1": "online",
}
MERCHANTS = [
    *KNOWN_MERCHANTS,
    "SHOP_1",
    "SHOP_1",
    CORRUPT_MERCHANT,
    None,
    "",
    " SHOP_1 ",
    "SHOP_3",
    "café",
]
MERCHANTS += ["A, B", "x" * 3000, "\U0001f600", "#1"]
SPECIAL_CHAR_MERCHANTS = [
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "return\r",
    "tab\t",
]
AMOUNTS = (
    [10.0] * 6
    + [250.0] * 3
    + [0.1, 0.2, 1.005, 2.675, 9.99, 12.5, 500.0, 5000.0, -5000.0]
)
AMOUNTS += [
    250000.0,
    1e12,
    4.9999995,
    1e-9,
    0.0,
    -0.0,
    -3.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
AMOUNT_TEXTS = ["10.10"] * 8 + [
    "1.005",
    " 7 ",
    "+3.5",
    "-2",
    "1e2",
    "1.5E-1",
    ".5",
    "5.",
    '"8.25"',
]
AMOUNT_TEXTS += [
    "",
    " ",
    "NaN",
    "Infinity",
    "-Infinity",
    "Inf",
    "7d",
    "0x1p3",
    "$7.50",
    '"1,50"',
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2024-03-05",
    "2024-3-5",
    "2024-03-5xT",
    "2025-02-27T08:00:00Z",
    "02/27/2024 08:00",
    "\t\n 2024-03-05x",
    "\v05/03/2024",
    " 2024-03-05",
    "2024-02-30T08:00:00Z",
    "2023-02-29 08:00:00",
    "31/04/2024 10:00",
    "12/25/2024",
    "2024/03/05",
    "24-03-05",
    "2024-03-051",
    "05/03/20245",
    "٢٠٢٤-٠٣-٠٥",
    "0000-01-01T00:00:00Z",
    "0001-01-08T12:00:00Z",
    "1582-10-10T12:00:00Z",
    "1969-12-31T23:59:59.999999Z",
    "9999-12-30T12:00:00Z",
    "2024-03-10T02:30:00",
    " 2024-03-05 08:00:00.5 ",
    "2024-03-05T08:00:00.1234567Z",
    "2024-03-05T08:00:00Z\n",
    "2024-03-05T24:00:00Z",
    "2024-03-05T08:60:00Z",
    "2024-03-05T08:00:60Z",
    "2024-03-05T23:30:00-05:00",
    "2024-03-05T01:30:00+18:00",
    "2024-03-05T01:30:00+18:01",
    "2024-03-05T01:30:00-00:30",
    "5/3/2024 8:00",
    "5/3/2024 24:00",
    "5/3/2024 8:00:00",
]
EDGE_CASE_IDS = [None, "", " ", "t1", "T1 ", "0" * 23]
EDGE_CASE_IDS += ["20240230120000000000123", "20240305250000000000123"]


def _transaction_id(rng: random.Random) -> str | None:
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_IDS)
    number = rng.randrange(2500)
    return (
        f"20240{number % 3 + 1}05080000{number:06d}123" if number % 2 else f"T{number}"
    )


def _timestamp_string(rng: random.Random, base_time: datetime.datetime) -> str | None:
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    minutes = rng.choice([0, 0, 0, 2, 4, 10, 40, 70, -60, 48 * 60, 30 * 24 * 60])
    event_time = base_time - datetime.timedelta(
        minutes=minutes, seconds=rng.choice([0, 0, 0, 1, -1])
    )
    return event_time.strftime(
        rng.choice(["%Y-%m-%dT%H:%M:%SZ"] * 5 + ["%d/%m/%Y %H:%M"])
    )


def _purchase(rng: random.Random, base_time: datetime.datetime) -> tuple:
    merchant = rng.choice(MERCHANTS * 4 + SPECIAL_CHAR_MERCHANTS)
    return (
        rng.choice(CUSTOMERS),
        rng.choice(AMOUNTS),
        _timestamp_string(rng, base_time),
        merchant,
    )


def _bronze_rows(rng: random.Random) -> list[tuple]:
    rows, seq = [], -200_000
    for batch, batch_size in enumerate(
        [5, 700, 1, 150, 300, 5, 120, 200, 90, 5, 60, 130]
    ):
        run_id = [-1, 0, 2, 3, 70_000, 2**40][batch // 2]
        ingested_at = START + datetime.timedelta(
            hours=[0, 12, 24, 144, 456, 480][batch // 2]
        )
        for _ in range(batch_size):
            seq += rng.choice([1, 1, 1, 2, 9_000])
            fields = (_transaction_id(rng), *_purchase(rng, ingested_at))
            if rows and rng.random() < 0.04:
                fields = rng.choice(rows)[4:]
            elif batch_size == 5 and seq % 5:
                fields = (
                    f"sound{seq}",
                    f"C{seq % 7}",
                    10.0,
                    f"{ingested_at:%Y-%m-%d %H:%M:%S}",
                    "Q",
                )
            rows.append((seq, batch - 1, run_id, ingested_at, *fields))
    return rows


def _csv_line(rng: random.Random) -> str:
    customer, _, timestamp, merchant = _purchase(rng, START)
    texts = [
        text or "" for text in (_transaction_id(rng), customer, timestamp, merchant)
    ]
    sanitized = [
        text if text.isprintable() and not {*'"\\'} & {*text} else "" for text in texts
    ]
    fields = [
        f'"{text}"' if "," in text or rng.random() < 0.1 else text for text in sanitized
    ]
    fields.insert(2, rng.choice(AMOUNT_TEXTS))
    malformed_rows = [
        fields[:3],
        fields[:4],
        [*fields, ""],
        [*fields, "x", "y"],
        LANDING_HEADER,
    ]
    blank_rows = [[""], ["  "], [" \t\v\f"], ["", "", "", "", ""], ['""']]
    return ",".join(rng.choice([fields] * 50 + malformed_rows + blank_rows))


def _landing_lines(rng: random.Random) -> list[tuple]:
    header = ",".join(LANDING_HEADER)
    base_lines = [_csv_line(rng) for _ in range(200)]
    files = {
        -3: [header, *base_lines],
        0: [header],
        2: ["", *[_csv_line(rng) for _ in range(40)]],
        9: [header.upper(), "", *reversed(base_lines)],
        10: [_csv_line(rng) for _ in range(80)],
        11: [header, *base_lines, base_lines[0]],
        12: [header, "a,b", "a,b", "c"],
        13: [header, "a,b", "c", "c"],
        14: [
            "Merchant, amount,transaction_id,customer_id,transaction_date",
            "Q,$2,T1,C1,5/3/2024",
        ],
        2**40: [header, *base_lines[:50], *[_csv_line(rng) for _ in range(100)]],
    }
    lines = [
        (file_id, line_no, 7 if file_id > 10 else 5, line)
        for file_id, file_lines in files.items()
        for line_no, line in enumerate(file_lines, start=1)
    ]
    # File 1 has missing lines, including the first, and was ingested across multiple runs.
    return lines + [
        (1, n, rng.choice([5, 7]), _csv_line(rng)) for n in range(3, 300, 2)
    ]


def _random_date(rng: random.Random, window_days: int) -> datetime.date:
    return datetime.date(2024, 4, 3) - datetime.timedelta(rng.randrange(window_days))


def _silver_rows(rng: random.Random) -> list[tuple]:
    def make_row() -> tuple:
        day = rng.choice([_random_date(rng, 9)] * 12 + [None])
        started_at = START + datetime.timedelta(days=rng.randrange(4))
        return (
            rng.choice(CUSTOMERS),
            day,
            rng.choice(AMOUNTS),
            rng.randrange(5),
            started_at,
        )

    return [make_row() for _ in range(600)]


def _served_totals(rng: random.Random) -> list[tuple]:
    keys = {(rng.choice(CUSTOMERS) or "C9", _random_date(rng, 100)) for _ in range(900)}
    rows = [(*key, rng.choice(AMOUNTS)) for key in sorted(keys)]
    tied_rows = [(f"twin{n}", datetime.date(2024, 3, 31), 10.0) for n in range(12)]
    doubling_rows = [
        ("steady", datetime.date(2024, 1, 27 + n), 2.0**n) for n in range(5)
    ]
    return rows + tied_rows + doubling_rows + [("C2", datetime.date(2021, 12, 31), 5.0)]


def _requests(
    rng: random.Random, bronze_rows: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    lookups, histories = [], []
    for request_id in range(200):
        row = rng.choice(bronze_rows)
        hours = rng.choice([0, 3, -3, 24, -24, 200])
        jitter_us = rng.choice([0, 0, 1, -1])
        requested_at = row[3] + datetime.timedelta(hours=hours, microseconds=jitter_us)
        lookups.append(
            (request_id, requested_at, rng.choice([row[4]] * 9 + ["unknown"]))
        )
        bounds = [rng.choice([None, _random_date(rng, 12)]) for _ in range(2)]
        requested_at = START + datetime.timedelta(
            days=rng.randrange(-1, 5), microseconds=jitter_us
        )
        limit = rng.choice([None, None, -1, 0, 1, 3, 2**31 - 1])
        histories.append(
            (
                request_id,
                requested_at,
                rng.choice([*CUSTOMERS, "unknown"]),
                *bounds,
                limit,
            )
        )
    return lookups + lookups[:20], histories + histories[:20]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate randomly ordered rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    bronze_rows = _bronze_rows(rng)
    served = {row[4]: row[4:] for row in bronze_rows[::3] if row[4] is not None}
    served |= {f"old{n}": (f"old{n}", *_purchase(rng, START)) for n in range(20)}
    lookups, histories = _requests(rng, bronze_rows)
    declared_counts = {-3: 1, 0: 0, 1: None, 2: 3, 9: None, 11: None, 12: 3, 77: 400}
    review_labels = [True, False, False, None]
    tables = {
        "bronze_transactions": bronze_rows,
        "landing_lines": _landing_lines(rng),
        "landing_files": [
            (n, f"batch_{n}.csv", START, count) for n, count in declared_counts.items()
        ],
        "silver_totals": _silver_rows(rng),
        "served_transactions": list(served.values()),
        "served_totals": _served_totals(rng),
        "lookup_requests": lookups,
        "history_requests": histories,
        "amount_reviews": [
            (row[0], row[3], rng.choice(review_labels)) for row in bronze_rows[::9]
        ],
        "known_merchants": list(KNOWN_MERCHANTS.items()),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def to_arrow_table(schema_ddl: str, rows: list[tuple]) -> pa.Table:
    """Rows as an Arrow table with columns declared like ``"seq bigint, amount double"``."""
    columns = map(str.split, schema_ddl.split(","))
    schema = pa.schema(
        [(column, ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema_ddl, tables.get(name, [])),
            location(str(data_dir), name),
        )
    return str(data_dir)
