"""Reference parsers for CSV lines, kline payloads and log timestamps, processing one character or field at a time."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from zoneinfo import ZoneInfo

from tests.brute_force.series import OHLCV_COLUMNS, is_valid

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros_to_datetime(micros):
    return EPOCH + timedelta(microseconds=micros)


def format_singapore_time(micros):
    return (
        micros_to_datetime(micros)
        .astimezone(ZoneInfo("Asia/Singapore"))
        .isoformat(" ", "seconds")
    )


def parse_epoch_micros(text, allow_offset=False):
    format_mask = re.sub("[0-9]", "9", text or "")
    if format_mask not in [
        "9999-99-99 99:99:99" + suffix
        for suffix in (["", "+99:99", "-99:99"] if allow_offset else [""])
    ]:
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (parsed.replace(tzinfo=parsed.tzinfo or UTC) - EPOCH) // timedelta(
        microseconds=1
    )


def number(text):
    if not isinstance(text, str) or set(text) - set("0123456789+-.eE"):
        return None
    try:
        return float(text) if math.isfinite(float(text)) else None
    except ValueError:
        return None


def parse_csv_fields(line):
    """Split a CSV line into trimmed fields. Return None if the quoting is malformed."""
    raw_fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = []
    for field in (field.strip(" ") for field in raw_fields):
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        if '"' in (field[1:-1].replace('""', "") if is_quoted else field):
            return None
        fields.append(field[1:-1].replace('""', '"').strip(" ") if is_quoted else field)
    return fields


def parse_csv_bar(header, line):
    """Parse a CSV line into a bar, or return the rejection reason if it is invalid."""
    columns = parse_csv_fields(header or "")
    fields = parse_csv_fields(line)
    if columns is None or any(
        columns.count(name) != 1 for name in ("timestamp", *OHLCV_COLUMNS)
    ):
        return "bad_header"
    if fields is None or len(fields) != len(columns):
        return "bad_shape"
    raw_row = dict(zip(columns, fields, strict=True))
    bar = {
        "ts": parse_epoch_micros(raw_row["timestamp"]),
        **{name: number(raw_row[name]) for name in OHLCV_COLUMNS},
    }
    if bar["ts"] is None:
        return "bad_time"
    if None in bar.values():
        return "bad_number"
    return bar if is_valid(bar) else "bad_range"


def klines(payload):
    """Parse a JSON kline payload into bars. Return None if the payload is invalid."""
    try:
        records = json.loads(payload or "", parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(records, list) or len(records) < 2:
        return None
    bars = []
    for record in records:
        if not isinstance(record, list) or len(record) != 12:
            return None
        millis, *values = map(number, record[:6])
        bar = dict(zip(OHLCV_COLUMNS, values, strict=True))
        if millis is None or millis % 1 or not is_valid(bar):
            return None
        bars.append(bar | {"ts": int(millis) * 1000})
    return (
        bars
        if all(previous["ts"] < current["ts"] for previous, current in pairwise(bars))
        else None
    )
