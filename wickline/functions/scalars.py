"""Spark SQL expression builders for timestamps, numbers and strings, all independent of the session time zone."""

from collections.abc import Mapping, Sequence

LOCAL_ZONE = "Asia/Singapore"
MINUTE_MICROS = 60_000_000
DAY_MINUTES = 1440
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Accepted formats for decimal numbers, wall-clock timestamps and UTC offsets.
DECIMAL_PATTERN = "[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_OFFSET_PATTERN = "[+-][0-9]{2}:[0-9]{2}"


def literal(value: str | int | float) -> str:
    """Render a Python value as a SQL literal. Floats become doubles rather than decimals."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def explode_rows(rows: Sequence[Mapping[str, str]]) -> str:
    """Explode each input row into the given rows, each a mapping of column name to expression."""
    structs = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in row.items()) + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"


def matches(text: str, pattern: str) -> str:
    """Test whether the entire string matches the regular expression."""
    return f"({text} RLIKE r'\\A(?:{pattern})\\z')"


def is_finite(value: str) -> str:
    """Test whether a value is neither NaN nor infinite. Null input yields null."""
    return f"(abs({value}) < double('inf'))"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double. Other input, such as 'NaN' or '1f', yields null."""
    return f"IF({matches(text, DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"


def parse_time(text: str, allow_offset: bool = False) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC, unless an offset is allowed and present. Invalid input yields null."""
    utc_ts = f"timestamp_seconds((try_cast({text} AS TIMESTAMP_NTZ) - {_EPOCH}) DIV INTERVAL 1 SECOND)"
    offset_ts = f"IF({matches(text, _TIME_PATTERN + _OFFSET_PATTERN)}, try_cast({text} AS TIMESTAMP), NULL)"
    return f"IF({matches(text, _TIME_PATTERN)}, {utc_ts}, {offset_ts if allow_offset else 'NULL'})"


def floor_micros(ts: str, minutes: int) -> str:
    """Floor a timestamp to the start of its ``minutes``-wide bucket, in epoch microseconds."""
    return f"(unix_micros({ts}) - pmod(unix_micros({ts}), {minutes * MINUTE_MICROS}L))"


def utc_date(ts: str) -> str:
    """Extract the UTC date from a timestamp."""
    return f"date_from_unix_date(int({floor_micros(ts, DAY_MINUTES)} DIV {DAY_MINUTES * MINUTE_MICROS}L))"


def local_time(ts: str, zone: str = LOCAL_ZONE, with_offset: bool = False) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in ``zone``, optionally followed by an offset like +08:00."""
    utc_ts = f"({_EPOCH} + unix_seconds({ts}) * INTERVAL 1 SECOND)"
    local_ts = f"convert_timezone('UTC', {literal(zone)}, {utc_ts})"
    if not with_offset:
        return f"string({local_ts})"
    # Offsets are truncated to whole minutes, so derive the local time from the truncated offset.
    minutes = f"(({local_ts} - {utc_ts}) DIV INTERVAL 1 MINUTE)"
    offset = (
        f"lpad(abs({minutes}) DIV 60, 2, '0'), ':', lpad(abs({minutes}) % 60, 2, '0')"
    )
    return f"concat(string({utc_ts} + {minutes} * INTERVAL 1 MINUTE), IF({minutes} < 0, '-', '+'), {offset})"


def format_percent(ratio: str) -> str:
    """Format a ratio as a percentage rounded half-even to two decimals, e.g. '53.12%', or 'N/A' if null."""
    return f"coalesce(concat(string(CAST(bround(({ratio}) * 100, 2) AS DECIMAL(20, 2))), '%'), 'N/A')"


def join_matching_labels(conditions: Mapping[str, str], separator: str) -> str:
    """Concatenate the labels whose conditions are true, in order. Yields an empty string if none match."""
    labels = (
        f"IF({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"concat_ws({literal(separator)}, {', '.join(labels)})"


def bit_mask(conditions: Sequence[str]) -> str:
    """Build an integer bitmask in which bit k is set when the k-th condition is true."""
    return " + ".join(
        f"IF({condition}, {1 << bit}, 0)" for bit, condition in enumerate(conditions)
    )
