"""Generate a small dataset covering the edge cases that each table allows.

All data is synthetic, and much of it is deliberately corrupted. It is skewed: one event ID, one campaign and one
set of values each account for about a third of the rows. Neither batch numbers nor delivery times follow arrival
order. Amounts are multiples of 0.25, so floating-point sums and ties are exact.
"""

import csv
import io
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spendlake.schema import DIMENSIONS, EVENT_FIELDS, METRICS
from tests.support import parse_utc

_CAMPAIGNS = ["cmp-evergreen"] * 7 + [
    "a",
    "A",
    " a",
    "b",
    "007",
    "7",
    "",
    None,
    "É",
    "é",
    "～",
    "😀",
    'x,"y"',
    "NA",
]
_SOURCES = ["search"] * 4 + ["Search", "search ", "social", "social", "video", "", None]
_EVENT_TYPES = ["view", "view", "click", "conversion", "Conversion", None]
_COUNTRIES = ["NO", "NO", "NO", "no", "NA", None]
_EDGE_CASE_IDS = [
    "1",
    "01",
    " 1",
    "0",
    "000",
    "Ev-1",
    "ev-1 ",
    "1\n",
    "01\n",
    "～",
    "😀",
    "Z",
    " ",
    "\t",
    "NA",
    "",
    None,
]
_INVALID_NUMBERS = ["-1", "1d", "NaN", "inf", "1,204", "1e999", "0x1F", "7\n", "", None]
_INVALID_TIMESTAMPS = [
    "2026-02-30",
    "soon",
    "1776074400",
    "12:30:00",
    "2026-04-13T25:00:00",
    "31/04/2026",
    "",
    None,
]
_NOTES = [
    None,
    None,
    "",
    "NA",
    " padded ",
    'said "no"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    '"',
    "#hash",
    '\n"\n',
]
_TIMESTAMP_FORMATS = [
    "%Y-%m-%dT%H:%M:%SZ",
    "%Y-%m-%d %H:%M:%S.%f",
    "%Y-%m-%dT%H:%M-05:30",
    "%Y%m%d",
    "%d/%m/%Y %H:%M",
    "%b %d, %Y",
]
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    raw_events = _generate_raw_events(rng)
    tables = {
        "raw_events": _table(
            raw_events, arrival_id=pa.int64(), batch_no=pa.int32(), file_id=pa.int64()
        ),
        "stored_events": _table(
            _generate_stored_events(rng),
            event_timestamp=_TIMESTAMP_TYPE,
            **dict.fromkeys(METRICS, pa.float64()),
        ),
        "export_lines": _table(
            _generate_export_lines(rng), export_id=pa.int64(), line_no=pa.int64()
        ),
        "deliveries": _table(
            _deliveries(rng, raw_events),
            file_id=pa.int64(),
            received_at=_TIMESTAMP_TYPE,
        ),
        "lookup_requests": _table(
            _generate_lookup_requests(rng), request_id=pa.int64(), row_limit=pa.int32()
        ),
        "published_events": _table(
            _generate_published_events(rng),
            row_id=pa.int64(),
            event_timestamp=_TIMESTAMP_TYPE,
            event_date=pa.date32(),
            **dict.fromkeys((*METRICS, "ctr", "cpc"), pa.float64()),
        ),
        "legacy_events": _table(
            _generate_legacy_events(rng),
            cost=pa.float64(),
            **dict.fromkeys(
                ("impressions", "clicks", "event_time_ns", "viewable"), pa.int64()
            ),
        ),
        "legacy_uploads": _table(
            [
                {name: row[name] for name in ("arrival_id", *EVENT_FIELDS)}
                for row in raw_events
            ],
            arrival_id=pa.int64(),
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table.take(rng.sample(range(len(table)), len(table))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _table(rows: list[dict], **column_types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, column_types.get(name, pa.string())) for name in rows[0]]),
    )


def _values(rng: random.Random) -> dict:
    if rng.random() < 1 / 3:
        timestamp = parse_utc("2026-03-15T23:50") + timedelta(
            seconds=5 * rng.randrange(400)
        )
        return dict(
            zip(
                EVENT_FIELDS[1:],
                ("cmp-evergreen", "search", "view", "NO", 8, 2, 50, timestamp),
            )
        )
    day_offset = rng.choice(
        [-9_000, 0, 1, 2, 3, 5, 6, 7, 8, 9, 12, 13, 20, 21, 28, 29, 36, 37, 43]
    )
    timestamp = parse_utc("2026-02-23") + timedelta(
        days=day_offset,
        minutes=30 * rng.randrange(8),
        microseconds=rng.choice([0, 0, 1]),
    )
    impressions = rng.choice([0, 0.5, 4, 16, 1_000])
    metrics = (
        impressions,
        min(impressions, rng.choice([0, 0.25, 1, 2, 4])),
        rng.choice([0, 0.25, 1, 2.5, 3, 7, 900, 20_000]),
    )
    dimensions = (
        rng.choice(options)
        for options in (_CAMPAIGNS, _SOURCES, _EVENT_TYPES, _COUNTRIES)
    )
    return dict(zip(EVENT_FIELDS[1:], (*dimensions, *metrics, timestamp)))


def _generate_stored_events(rng: random.Random) -> list[dict]:
    ids = [f"ev-{number}" for number in range(700)] + ["1", "000", " ", "NA", ""]
    return [
        {"event_id": event_id, **_values(rng), "creative": rng.choice(_NOTES)}
        for event_id in ids
    ]


def _generate_published_events(rng: random.Random) -> list[dict]:
    invalid_values = [
        ("cost", -1.0),
        ("cost", math.inf),
        ("impressions", math.nan),
        ("clicks", None),
        ("clicks", 1e9),
    ]
    rows = []
    for row_id in range(400):
        row = {
            "row_id": row_id,
            "event_id": _generate_event_id(rng),
            **_values(rng),
            "ctr": rng.random(),
            "cpc": None,
        }
        row["event_date"] = rng.choice(
            [row["event_timestamp"].date(), parse_utc("2026-05-01").date(), None]
        )
        rows.append(
            row
            | dict(
                rng.sample(
                    [*invalid_values, ("event_timestamp", None)],
                    rng.choice([0, 0, 0, 1, 2]),
                )
            )
        )
    return rows


def _generate_legacy_events(rng: random.Random) -> list[dict]:
    rows = _generate_stored_events(rng)
    for row in rows:
        nanos = int(row.pop("event_timestamp").timestamp()) * 10**9 + rng.choice(
            [0, -1, 1_999]
        )
        row.update(
            impressions=int(row["impressions"]) << 24,
            clicks=int(row["clicks"]),
            event_time_ns=nanos,
        )
        row["viewable"] = None if row.pop("creative") else 3
    return rows


def _generate_raw_fields(
    rng: random.Random, event_id: str | None, error_rate: float = 0.06
) -> dict:
    # Use few distinct payloads per ID, so that both exact and conflicting duplicates are common.
    values = _values(random.Random(f"{event_id}/{rng.randrange(2)}"))
    raw_fields = {"event_id": event_id} | {name: values[name] for name in DIMENSIONS}
    for name in METRICS:
        formatted = rng.choice(["{}", " {} ", "+{:.2f}", "{:E}"]).format(values[name])
        raw_fields[name] = (
            rng.choice(_INVALID_NUMBERS) if rng.random() < error_rate else formatted
        )
    formatted = values["event_timestamp"].strftime(
        rng.choice(_TIMESTAMP_FORMATS[:1] * 6 + _TIMESTAMP_FORMATS)
    )
    return raw_fields | {
        "event_timestamp": (
            rng.choice(_INVALID_TIMESTAMPS) if rng.random() < error_rate else formatted
        )
    }


def _generate_event_id(rng: random.Random) -> str | None:
    return rng.choices(
        ["undefined", rng.choice(_EDGE_CASE_IDS), f"ev-{rng.randrange(600, 1_000)}"],
        [5, 1, 4],
    )[0]


def _generate_raw_events(rng: random.Random) -> list[dict]:
    random_files = [
        [
            _generate_raw_fields(rng, _generate_event_id(rng))
            for _ in range(rng.choice([1, 8, 30, 60]))
        ]
        for _ in range(40)
    ]
    chained_files = [
        [_generate_raw_fields(rng, f"chain-{5 * file_index + n}", 0) for n in range(10)]
        for file_index in range(12)
    ]
    near_duplicate_files = [
        [_generate_raw_fields(rng, f"copy-{n}", 0) for n in rng.sample(range(12), 7)]
        for _ in range(20)
    ]
    files = rng.sample(random_files + chained_files + near_duplicate_files, 72) + [
        [_generate_raw_fields(rng, None)]
    ]
    rows = []
    for file_id, file_rows in enumerate(files, start=-10):
        batch_no = 12 if file_rows is files[-1] else rng.choice([-1, 2, 10])
        for row in file_rows:
            metadata = {
                "arrival_id": 7 * len(rows) - 500,
                "batch_no": batch_no,
                "file_id": file_id,
            }
            rows.append(metadata | row | {"landing_path": rng.choice(_NOTES)})
    return rows


def _deliveries(rng: random.Random, raw_events: list[dict]) -> list[dict]:
    notices = [
        {
            "file_id": file_id,
            "feed": rng.choice(["oak", "Oak", None]),
            "file_name": "export.csv",
            "received_at": parse_utc("2026-04-13")
            + timedelta(
                hours=12 * rng.randrange(50), microseconds=rng.choice([0, 0, 1])
            ),
        }
        for file_id in [*sorted({row["file_id"] for row in raw_events})[3:], 999]
    ]
    return notices + notices[::9]


def _record(fields: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_export_lines(rng: random.Random) -> list[dict]:
    extra_column_sets = [
        [],
        ["note"],
        ["note", "cpc", "cost"],
        ["Cost", "Note", "a.b `c`", ""],
        ["rejection_reason", "_shape", "event_date"],
    ]
    exports = [
        [";".join(EVENT_FIELDS), "1;2"],
        [",".join(EVENT_FIELDS)],
        [""],
        [",".join(EVENT_FIELDS[1:]) + ",Event_ID", "x"],
    ]
    for extra_columns in extra_column_sets * 2:
        columns = rng.sample(
            [*EVENT_FIELDS, *extra_columns], len(EVENT_FIELDS) + len(extra_columns)
        )
        lines = [
            rng.choice(["", "\ufeff"])
            + ",".join(rng.choice(["{}", '"{}"']).format(name) for name in columns)
        ]
        for _ in range(40):
            row = _generate_raw_fields(rng, _generate_event_id(rng))
            fields = [
                row[name] if name in row else rng.choice(_NOTES) for name in columns
            ]
            line_variants = [
                _record(fields),
                _record(fields[:-1]),
                _record([*fields, ""]),
                "",
                " ",
                lines[0],
                'a 5" disk,b',
            ]
            lines.append(rng.choices(line_variants, [20, 2, 2, 1, 1, 1, 1])[0])
        exports.append(lines)
    return [
        {
            "export_id": 9 * export_index,
            "line_no": 3 * line_index - 4,
            "line_text": text,
        }
        for export_index, lines in enumerate(
            rng.sample(exports, len(exports)), start=-2
        )
        for line_index, text in enumerate(lines)
    ]


def _generate_lookup_requests(rng: random.Random) -> list[dict]:
    requests = [
        {
            "request_id": request_id,
            "source": rng.choice([None, None, "unknown", *_SOURCES]),
            "entity_id": rng.choice([None] * 15 + _CAMPAIGNS),
            "row_limit": rng.choice([None, 1, 3, 1_000, 1_001, 0, -5]),
        }
        for request_id in range(80)
    ]
    return requests + requests[::7]
