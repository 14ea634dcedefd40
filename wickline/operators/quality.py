"""Data quality checks on a bar history: completeness, and sensitivity of indicators to its start point."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wickline.functions.scalars import MINUTE_MICROS
from wickline.operators.bars import IS_VALID, BAR_KEY, OHLCV_COLUMNS
from wickline.operators.series import measure
from wickline.sources.scratch import stage


def quality_report(
    raw_bars: DataFrame, bar_minutes: int = 1, late_minutes: int = 10
) -> DataFrame:
    """Report each symbol's invalid, superseded and late row counts, along with its bar count, time range and gaps."""
    raw_counts = raw_bars.groupBy("symbol").agg(
        expr("count(*) AS raw_rows"),
        expr(f"count_if(NOT {IS_VALID}) AS invalid_rows"),
        expr(
            f"count_if(unix_micros(received_at) - unix_micros(ts) > {late_minutes * MINUTE_MICROS}) AS late_rows"
        ),
    )
    gap_formulas = {
        "distance": "unix_micros(ts) - unix_micros(ts_lag1)",
        "gap_seconds": f"IF(distance > {bar_minutes * MINUTE_MICROS}, distance DIV 1000000, NULL)",
    }
    bar_stats = (
        measure(raw_bars, ["gap_seconds"], gap_formulas)
        .groupBy("symbol")
        .agg(
            count("*").alias("bars"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("gap_seconds").alias("gaps"),
            F.max("gap_seconds").alias("longest_gap_seconds"),
        )
    )
    joined = raw_counts.join(bar_stats, "symbol", "left").fillna(
        0, ["bars", "gaps", "longest_gap_seconds"]
    )
    return joined.selectExpr(
        "symbol",
        "raw_rows",
        "invalid_rows",
        "raw_rows - invalid_rows - bars AS superseded_rows",
        "bars",
        "late_rows",
        "first_ts",
        "last_ts",
        "gaps",
        "longest_gap_seconds",
    )


def compute_restart_drift(
    bars: DataFrame, indicators: Sequence[str], fetch_bars: int
) -> DataFrame:
    """Return each series' last bar, with every indicator computed over two ranges.

    The ``_full`` columns use the full history; the ``_fetch`` columns use only the last ``fetch_bars`` bars.
    """
    full = {"bars": "bar_no + 1"} | {f"{name}_full": name for name in indicators}
    fetch = {f"{name}_fetch": name for name in indicators}
    tail = stage(
        measure(bars, [*OHLCV_COLUMNS, "bars_after", *full], full).filter(
            f"bars_after < {fetch_bars}"
        )
    )
    return (
        measure(tail, ["bars_after", *full, *fetch], fetch)
        .filter("bars_after = 0")
        .select(*BAR_KEY, *full, *fetch)
    )
