"""Reference SQL queries for the jobs in ``bars``."""

from wickline.operators.series_sql import (
    FIVE_MINUTES_SQL,
    MINUTES_SQL,
    VALID_SQL,
    resampled_sql,
    windowed_sql,
)

_VALUES = ("open", "high", "low", "close", "volume")
_CSV_FIELD_PATTERN = ' *"(?:[^"]|"")*" *|[^",]*'


def decimal_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, or null if it is invalid."""
    is_decimal = f"regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


def utc_time_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a UTC timestamp, or null if it is invalid."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} THEN timezone('UTC', {parsed}) END"


_PARSED_LINES = f"""(
    WITH split AS (
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN list_transform(
            regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
            lambda field: trim(regexp_replace(trim(field, ' '), '^"|"$', '', 'g'), ' ')) END AS fields
        FROM bar_csv_lines
    ), typed AS (
        SELECT *, {utc_time_sql("fields[list_position(names, 'timestamp')]")} AS ts,
            {", ".join(f'''{decimal_sql(f"fields[list_position(names, '{name}')]")} AS {name}''' for name in _VALUES)}
        FROM split LEFT JOIN (SELECT file_id, fields AS names FROM split WHERE line_no = 1) USING (file_id)
        WHERE line_no > 1 AND trim(line_text, ' ') != ''
    )
    SELECT *, CASE
        WHEN list_sort(list_filter(names, lambda name: name IN {("timestamp", *_VALUES)}))
            IS DISTINCT FROM {sorted(["timestamp", *_VALUES])} THEN 'bad_header'
        WHEN len(fields) IS DISTINCT FROM len(names) THEN 'bad_shape'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN open + high + low + close + volume IS NULL THEN 'bad_number'
        WHEN NOT ({VALID_SQL}) THEN 'bad_range' END AS reason
    FROM typed)"""

LOADED_BARS_SQL = f"""
    SELECT file_id, line_no, symbol, ts, open, high, low, close, volume FROM {_PARSED_LINES} WHERE reason IS NULL"""

REJECTED_LINES_SQL = f"SELECT file_id, line_no, symbol, line_text, reason FROM {_PARSED_LINES} WHERE reason IS NOT NULL"

MERGED_BARS_SQL = f"""
    SELECT symbol, ts, {", ".join(f"coalesce(f.{name}, s.{name}) AS {name}" for name in _VALUES)}, file_id,
        CASE WHEN s.close IS NULL THEN 'inserted'
            WHEN {" OR ".join(f"f.{name} != s.{name}" for name in _VALUES)} THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM {MINUTES_SQL} s FULL JOIN (
        SELECT * FROM ({LOADED_BARS_SQL})
        QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY file_id DESC, line_no DESC) = 1
    ) f USING (symbol, ts)"""

CLEAN_BARS_SQL = f"SELECT symbol, ts, bar_no, open, high, low, close, volume FROM {windowed_sql(MINUTES_SQL)}"

QUALITY_REPORT_SQL = f"""
    WITH delivered AS (
        SELECT symbol, count(*) AS raw_rows, count(*) FILTER (NOT ({VALID_SQL})) AS invalid_rows,
            count(*) FILTER (received_at > ts + INTERVAL 10 MINUTE) AS late_rows
        FROM minute_bars GROUP BY symbol
    )
    SELECT symbol, raw_rows, invalid_rows, raw_rows - invalid_rows - count(ts) AS superseded_rows, count(ts) AS bars,
        late_rows, min(ts) AS first_ts, max(ts) AS last_ts, count(*) FILTER (distance > 60000000) AS gaps,
        coalesce(max(distance // 1000000) FILTER (distance > 60000000), 0) AS longest_gap_seconds
    FROM delivered LEFT JOIN (
        SELECT symbol, ts, epoch_us(next_ts) - epoch_us(ts) AS distance FROM {windowed_sql(MINUTES_SQL)}
    ) USING (symbol)
    GROUP BY symbol, raw_rows, invalid_rows, late_rows"""

FIVE_MINUTE_BARS_SQL = f"SELECT * FROM {FIVE_MINUTES_SQL}"

TIMEFRAMES_SQL = " UNION ALL ".join(
    f"SELECT symbol, {width} AS width_minutes, * EXCLUDE (symbol) FROM {resampled_sql(MINUTES_SQL, width)}"
    for width in (15, 60, 240, 1440)
)

HEAD_AND_TAIL_SQL = f"""
    SELECT symbol, ts, bar_no, bars_after, open, high, low, close, volume
    FROM {windowed_sql(MINUTES_SQL)} WHERE bar_no < 5 OR bars_after < 50"""
