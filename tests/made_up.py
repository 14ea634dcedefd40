"""Small synthetic input tables. All symbols, prices, error messages and deliberately corrupted text are fictional."""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.parsing import (
    format_singapore_time,
    parse_epoch_micros,
    micros_to_datetime,
)
from tests.brute_force.series import MINUTE_MICROS, OHLCV_COLUMNS

SECOND_MICROS = 1_000_000
DAY = 1440 * MINUTE_MICROS
START = parse_epoch_micros("2025-01-31 09:00:00")
# The day before DST starts in New York (the test session's time zone), when clocks skip from 02:00 to 03:00.
DST_SERIES_START = parse_epoch_micros("2026-03-07 12:00:00")

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_NUMBER = pa.float64()
_ID = pa.int64()
_RAW_BAR_FIELDS = {
    "symbol": _TEXT,
    "ts": _TIME,
    **dict.fromkeys(OHLCV_COLUMNS, _NUMBER),
    "received_at": _TIME,
}
_PREDICTION_FIELDS = {"symbol": _TEXT, "ts": _TIME, "prediction": _TEXT}
SCHEMAS = {
    "minute_bars": _RAW_BAR_FIELDS | {"number_of_trades": pa.int32()},
    "live_bars": _RAW_BAR_FIELDS,
    "bar_csv_lines": {
        "file_id": _ID,
        "symbol": _TEXT,
        "line_no": _ID,
        "line_text": _TEXT,
    },
    "kline_polls": {
        "poll_id": _ID,
        "symbol": _TEXT,
        "polled_at": _TIME,
        "payload": _TEXT,
    },
    "signal_history": dict(
        symbol=_TEXT,
        ts_text=_TEXT,
        signal_type=_TEXT,
        price=_NUMBER,
        trigger_text=_TEXT,
    ),
    "prediction_calls": {
        "call_id": _ID,
        **_PREDICTION_FIELDS,
        "close_now": _NUMBER,
        "close_prev": _NUMBER,
    },
    "pending_predictions": {
        "prediction_id": _ID,
        **_PREDICTION_FIELDS,
        "received_at": _TIME,
    },
}
PREDICTIONS = ["UP", "DOWN", "NONE"] * 4 + [
    "UP_STRONG",
    "DOWN ",
    " UP",
    "up",
    "UP↑",
    "",
    None,
]
INVALID_BAR_OVERRIDES = [
    {"close": None},
    {"open": math.nan},
    {"low": math.nan},
    {"high": math.inf},
    {"volume": math.nan},
    {"volume": -1.0},
    {"low": 0.0},
    {"high": 1e-9},
]


def write_table(
    data_dir: Path, name: str, rows: list[dict], part: str | None = None
) -> Path:
    """Write a table as a single Parquet file, or add a part file to its directory if ``part`` is given."""
    path = (
        data_dir / f"{name}.parquet" / f"{part}.parquet"
        if part
        else data_dir / f"{name}.parquet"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)
    return path


def bar(symbol: str, ts: int, *ohlcv: float, minutes: int = 1) -> dict:
    """Build a raw bar record received one second after the bar closes."""
    metadata = {
        "symbol": symbol,
        "ts": ts,
        "received_at": ts + minutes * MINUTE_MICROS + SECOND_MICROS,
    }
    return metadata | dict(zip(OHLCV_COLUMNS, map(float, ohlcv), strict=True))


def generate_random_walk(
    symbol: str, count: int, start: int = START, minutes: int = 1, price: float = 100.0
) -> list[dict]:
    """Generate bars with trends, volatility spikes, price gaps and missing shadows to trigger patterns and rules."""
    rng = random.Random(f"{symbol} 0")
    bars, trend, volatility = [], 0.0, 1.0
    for i in range(count):
        trend = 0.95 * trend + rng.gauss(0, 0.15)
        volatility = 5.0 if rng.random() < 0.02 else 1 + 0.85 * (volatility - 1)
        step = 0.001 * price * volatility
        open_price = price + step * rng.gauss(0, 0.5)
        price = open_price + step * rng.gauss(trend, 1) * rng.choice([0.05, 1, 1, 3])
        upper_shadow, lower_shadow = (
            step * rng.choice([0, 0, 1, 2]) * rng.random() for _ in range(2)
        )
        ohlcv = (
            open_price,
            max(open_price, price) + upper_shadow,
            min(open_price, price) - lower_shadow,
            price,
            volatility * rng.uniform(5, 90),
        )
        bars.append(
            bar(symbol, start + i * minutes * MINUTE_MICROS, *ohlcv, minutes=minutes)
        )
    return bars


def set_flat_bars(bars: list[dict], start_index: int, count: int) -> None:
    """Set ``count`` bars from ``start_index`` to the previous close with zero volume, in place."""
    for record in bars[start_index : start_index + count]:
        record.update(
            dict.fromkeys(OHLCV_COLUMNS, bars[start_index - 1]["close"]), volume=0.0
        )


def insert_time_gap(bars: list[dict], start_index: int, gap_micros: int) -> None:
    """Insert a time gap by shifting all bars from ``start_index`` onward, in place."""
    for record in bars[start_index:]:
        record.update(
            ts=record["ts"] + gap_micros, received_at=record["received_at"] + gap_micros
        )


def make_dirty_records(bars: list[dict]) -> list[dict]:
    """Return the bars as shuffled raw records, some of them duplicated, revised, late, early or invalid."""
    rng = random.Random(0)
    rows = []
    for record in bars:
        late_record = record | {
            "received_at": record["received_at"]
            + rng.choice([1, 8, 14, 3000]) * MINUTE_MICROS
            - SECOND_MICROS
        }
        anomalies = [
            [record, record],
            [record, late_record],
            [record, late_record | {"volume": 2 * record["volume"]}],
            [record, late_record | rng.choice(INVALID_BAR_OVERRIDES)],
            [record | rng.choice(INVALID_BAR_OVERRIDES)],
            [late_record],
            [record | {"received_at": record["ts"] - SECOND_MICROS}],
        ]
        rows += rng.choice(anomalies) if rng.random() < 0.08 else [record]
    rng.shuffle(rows)
    return rows


def minute_bars() -> list[dict]:
    long_series = generate_random_walk("LONG", 2400)
    set_flat_bars(long_series, 700, 27)
    insert_time_gap(long_series, 1500, 70 * DAY)
    unaligned_series = generate_random_walk("ŌFF-GRID", 120)
    for i, record in enumerate(unaligned_series):
        record["ts"] -= i % 3 * 29_500_001
    bars = [
        *long_series,
        *unaligned_series,
        *generate_random_walk("long ", 600, START + DAY),
        *generate_random_walk("TINY", 400, price=3e-6),
        *generate_random_walk("ANCIENT", 260, start=-100 * MINUTE_MICROS),
        *generate_random_walk("", 12),
        *(
            bar("PEGGED", START + i * MINUTE_MICROS, 0.1, 0.1, 0.1, 0.1, i % 4)
            for i in range(200)
        ),
    ]
    return [
        *make_dirty_records(bars),
        *generate_random_walk("SINGLE", 1),
        bar("BROKEN", START, 2, 1, 3, 2, 1),
    ]


def live_bars() -> list[dict]:
    stalled = generate_random_walk("STALLED", 90, DST_SERIES_START, minutes=5)
    for record in stalled[20:30]:
        record["received_at"] = stalled[30]["received_at"]
    bars = [
        *generate_random_walk("LONG", 1200, DST_SERIES_START, minutes=5),
        *stalled,
        *generate_random_walk("NEW", 9, DST_SERIES_START + 2 * DAY, minutes=5),
    ]
    return [*make_dirty_records(bars), bar("BROKEN", DST_SERIES_START, 2, 1, 3, 2, 1)]


def _format_utc(micros: int) -> str:
    return micros_to_datetime(micros).strftime("%Y-%m-%d %H:%M:%S")


def bar_csv_lines() -> list[dict]:
    header = "timestamp,open,high,low,close,volume"
    time = "2026-03-08 02:30:00"

    def format_lines(bars: list[dict], template: str) -> list[str]:
        return [
            template.format(time=_format_utc(record["ts"]), **record) for record in bars
        ]

    default_template = "{time},{open},{high},{low},{close},{volume}"
    overlapping_bars = generate_random_walk("long ", 640, START + DAY)
    numbers = [
        "+.5",
        "5.",
        "1E-3",
        "",
        "NaN",
        "inf",
        "1e999",
        "1f",
        "0x1p3",
        "1_0",
        '"1,204.5"',
        "\t1",
        "-1",
        '"1"""',
    ]
    times = [
        "2025-02-30 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 23:59:60",
        "2025-1-1 0:00:00",
        time + "Z",
        "",
    ]
    files = [
        (
            "long ",
            [
                header,
                *format_lines(overlapping_bars[560:], default_template),
                header,
                "",
                "   ",
                None,
            ],
        ),
        (
            "long ",
            [
                f",{header}",
                *format_lines(
                    overlapping_bars[590:610][::-1],
                    "7," + default_template.replace("{volume}", "1.5"),
                ),
            ],
        ),
        ("FRESH", ['close,"a ""b"", c", volume ,"timestamp",low,high,open']),
        (
            "ODD",
            [
                header,
                *(f"{time},2,3,1,2,{text}" for text in numbers),
                *(f"{text},2,3,1,2,1" for text in times),
            ],
        ),
        (
            "ODD",
            [
                header,
                f"{time},2,3,1",
                f"{time},2,3,1,2,1,",
                f'{time},2,3,1,2,"1',
                f'{time},2",3,1,2,1',
            ],
        ),
        (
            "ODD",
            [
                header,
                f"{time},4,3,1,2,1",
                f"{time},2,3,0,2,1",
                f'{time},"2"2,3,1,2,1',
                f"{time},2,3,1,2,1\n",
            ],
        ),
        *(
            ("ODD", [text, f"{time},2,3,1,2,1"])
            for text in (None, header.upper(), header + ",low", '"' + header)
        ),
    ]
    files[2][1].extend(
        format_lines(
            generate_random_walk("FRESH", 80),
            '{close},"x, ""ü""", {volume} , " {time} " ,{low},{high},"{open}"',
        )
    )
    rows = [
        {"file_id": file_id, "symbol": symbol, "line_no": line_no, "line_text": text}
        for file_id, (symbol, lines) in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    return [
        *rows,
        {
            "file_id": 99,
            "symbol": "HEADLESS",
            "line_no": 2,
            "line_text": f"{time},2,3,1,2,1",
        },
    ]


def _to_klines(bars: list[dict], spell=repr) -> list[list]:
    return [
        [
            record["ts"] // 1000,
            *(spell(record[name]) for name in OHLCV_COLUMNS),
            0,
            "0",
            3,
            None,
            [],
            "x",
        ]
        for record in bars
    ]


def kline_polls() -> list[dict]:
    bars = generate_random_walk("LONG", 1300, DST_SERIES_START, minutes=5)
    end_indices = [end for end in range(2, 260) if end % 11] + [100, 140]
    polls = [
        ("LONG", end, json.dumps(_to_klines(bars[:end][-60:]))) for end in end_indices
    ]
    polls += [("LONG", 1300, json.dumps(_to_klines(bars, spell=float)))]
    polls += [
        (
            "LONG",
            140,
            json.dumps(
                _to_klines([record | {"volume": 1.0} for record in bars[75:85]])
            ),
        )
    ]

    valid_payload = json.dumps(_to_klines(bars[:3]))
    bad_payloads = [
        None,
        "",
        "[]",
        "[[]]",
        "null",
        '{"error":"try later"}',
        "<html></html>",
        json.dumps(_to_klines(bars[:1])),
    ]
    bad_payloads += [
        valid_payload[:-1],
        valid_payload[:-40],
        valid_payload + "x",
        valid_payload + "]",
        f"{valid_payload},{valid_payload}",
        valid_payload.replace('"', "'"),
        f"[{valid_payload}]",
    ]
    bad_payloads += [
        valid_payload[:-1] + suffix for suffix in (",1]", ",null]", ",{}]", ",]")
    ]
    bad_payloads += [valid_payload + suffix for suffix in (",[]] <html>", ',[["0"]]]')]
    bad_payloads += [
        json.dumps(_to_klines(sequence))
        for sequence in (bars[:3][::-1], [bars[0], bars[0]])
    ]
    mutations = [
        (0, 1.5),
        (0, None),
        (1, "n/a"),
        (1, "1e9"),
        (2, "1e999"),
        (3, "0"),
        (4, True),
        (5, "-1"),
        (5, "1f"),
    ]
    for index, value in [*mutations, (slice(11, 12), []), (slice(12, 12), ["0"])]:
        klines = _to_klines(bars[:3])
        klines[0][index] = value
        bad_payloads.append(json.dumps(klines))
    polls += [
        ("FLAKY", 0, valid_payload),
        *(("FLAKY", offset, text) for offset, text in enumerate(bad_payloads, start=1)),
        ("DOWN", 0, None),
    ]

    poll_ids = random.Random(0).sample(range(10_000), len(polls))
    rows = [
        {
            "poll_id": poll_id,
            "symbol": symbol,
            "polled_at": DST_SERIES_START + offset * 5 * MINUTE_MICROS,
            "payload": payload,
        }
        for poll_id, (symbol, offset, payload) in zip(poll_ids, polls, strict=True)
    ]
    return rows + rows[::7]


def signal_history() -> list[dict]:
    rng = random.Random(0)
    edge_cases = [
        None,
        "",
        " padded ",
        'a,"b"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf\r",
        "\r",
    ]
    triggers = [
        *edge_cases,
        "#",
        "\t",
        "\u00e9",
        "e\u0301",
        "ATR↑",
        "x" * 9000,
        "null",
        "\0",
        "a\0b",
    ]
    entries = []
    for i in range(1200):
        ts = DST_SERIES_START + i * 5 * MINUTE_MICROS
        trigger = rng.choice(
            triggers if i % 4 == 0 else ["Strategy 2", "Strategy 3", "Strategy 4"]
        )
        for text in rng.sample(
            [
                _format_utc(ts),
                format_singapore_time(ts),
                _format_utc(ts - 330 * MINUTE_MICROS) + "-05:30",
            ],
            i % 3,
        ):
            price = rng.choice(
                [1.5, 1e-7, 123456789.125, None, math.nan, math.inf, -math.inf]
            )
            entries.append(
                (
                    rng.choice(["LONG"] * 4 + ["STALLED", "", "#,"]),
                    text,
                    "bullish",
                    price,
                    trigger,
                )
            )
    time = "2026-03-08 02:30:00"
    invalid_timestamps = [
        None,
        "",
        "#####",
        f" {time}",
        f"{time}Z",
        f"{time}+8",
        f"{time}\n",
        "2026-02-29 00:00:00",
    ]
    entries += [
        ("LONG", text, "bearish", 1.0, "")
        for text in [*invalid_timestamps, "1975-06-01 00:00:00"]
    ]
    entries += [
        ("LONG", time, signal_type, 1.0, "")
        for signal_type in (None, "Bullish", "bearish ")
    ]
    return [
        dict(zip(SCHEMAS["signal_history"], entry, strict=True))
        for entry in entries + entries[:9]
    ]


def prediction_calls() -> list[dict]:
    rng = random.Random(0)
    closes = [100.0, 101.0, 99.5] * 4 + [None, math.nan, math.inf, 0.0, -2.0]
    calls = [
        (
            rng.choice("AB"),
            rng.choice(PREDICTIONS),
            rng.choice(closes),
            rng.choice(closes),
        )
        for _ in range(400)
    ]
    calls += [("QUIET", "HOLD", 1.0, 2.0), ("WRONG", "UP", 1.0, 2.0)]
    return [
        dict(
            zip(
                SCHEMAS["prediction_calls"],
                (call_id, symbol, START, *rest),
                strict=True,
            )
        )
        for call_id, (symbol, *rest) in enumerate(calls)
    ]


def pending_predictions() -> list[dict]:
    rng = random.Random(0)
    rows = []
    for prediction_id in range(900):
        ts = (
            DST_SERIES_START
            + rng.choice([7, 89, rng.randrange(95), rng.randrange(1210)])
            * 5
            * MINUTE_MICROS
        )
        rows.append(
            {
                "prediction_id": prediction_id,
                "symbol": rng.choice(["LONG", "LONG", "STALLED", "UNKNOWN"]),
                "ts": rng.choice([ts] * 10 + [None, ts + SECOND_MICROS]),
                "prediction": rng.choice(PREDICTIONS),
                "received_at": ts
                + rng.choice([-4 * DAY, MINUTE_MICROS, MINUTE_MICROS, 4 * DAY]),
            }
        )
    return rows + rows[::9]


def generate_input_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    market_data = (minute_bars, live_bars, bar_csv_lines, kline_polls)
    logs = (signal_history, prediction_calls, pending_predictions)
    return {build.__name__: build() for build in market_data + logs}
