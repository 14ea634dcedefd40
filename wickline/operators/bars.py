"""Validate and deduplicate raw bars, and resample bars to longer intervals.

A *raw bar* is an ingested row with ``received_at``; it may be invalid, duplicated or revised later. A *bar* is
the latest valid raw bar for a symbol and ``ts``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lead, lit, max_by, min_by

from wickline.functions.scalars import DAY_MINUTES, floor_micros, is_finite
from wickline.session import get_max_group_rows, compute_task_count

BAR_KEY = ("symbol", "ts")
OHLCV_COLUMNS = ("open", "high", "low", "close", "volume")

# Finite values with positive prices, open and close within the range, and no negative volume.
_VALID_BAR_CONDITION = f"""low > 0 AND low <= open AND open <= high AND low <= close AND close <= high
    AND volume >= 0 AND {is_finite("high")} AND {is_finite("volume")}"""
IS_VALID = f"coalesce({_VALID_BAR_CONDITION}, false)"


def filter_valid_bars(raw_bars: DataFrame) -> DataFrame:
    """Return the rows that pass OHLCV validation."""
    return raw_bars.filter(_VALID_BAR_CONDITION)


def invalid_rows(raw_bars: DataFrame) -> DataFrame:
    """Return the rows that fail OHLCV validation."""
    return raw_bars.filter(f"NOT {IS_VALID}")


def deduplicate_by_aggregation(raw_bars: DataFrame) -> DataFrame:
    """Keep the latest version of each bar. Partial aggregation reduces heavy duplication before the shuffle."""
    value_columns = [name for name in raw_bars.columns if name not in BAR_KEY]
    return raw_bars.groupBy(*BAR_KEY).agg(
        *(max_by(name, "received_at").alias(name) for name in value_columns)
    )


def deduplicate_by_window(
    raw_bars: DataFrame, partition_keys: Sequence[str | Column]
) -> DataFrame:
    """Keep the latest version of each bar. Input already partitioned by ``partition_keys`` is not shuffled again."""
    window = Window.partitionBy(*partition_keys).orderBy("ts", "received_at")
    superseded = lead("ts").over(window).eqNullSafe(col("ts"))
    return (
        raw_bars.withColumn("superseded", superseded)
        .filter("NOT superseded")
        .drop("superseded")
    )


def get_latest_bars(raw_bars: DataFrame) -> DataFrame:
    """Return one bar per symbol and ts, partitioned by symbol and day so that ``resample`` needs no extra shuffle."""
    spark = raw_bars.sparkSession
    keys = ["symbol", _day_start()]
    total_rows, largest_group_rows = (
        raw_bars.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    valid_bars = filter_valid_bars(raw_bars)
    if (largest_group_rows or 0) > get_max_group_rows(spark):
        valid_bars = deduplicate_by_aggregation(valid_bars)
    return deduplicate_by_window(
        valid_bars.repartition(compute_task_count(spark, total_rows or 0), *keys), keys
    )


def resample(bars: DataFrame, minutes: int) -> DataFrame:
    """Resample to wider bars, aligned to midnight UTC and labelled by start time. Empty buckets produce no row."""
    _validate_bar_widths([minutes])
    start = expr(f"timestamp_micros({floor_micros('ts', minutes)})").alias("start")
    buckets = bars.groupBy("symbol", _day_start(), start).agg(
        *_ohlcv_aggregates(), count("*").alias("minute_count")
    )
    return buckets.select(
        "symbol", col("start").alias("ts"), *OHLCV_COLUMNS, "minute_count"
    )


def resample_many(bars: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Resample to several widths, identified by ``width_minutes``.

    The input is read once and pre-aggregated to the greatest common divisor of the widths.
    """
    _validate_bar_widths(widths)
    start = "timestamp_seconds(unix_seconds(ts) - pmod(unix_seconds(ts), 60 * width_minutes))"
    return (
        resample(bars, math.gcd(*widths))
        .withColumn("width_minutes", explode(lit(list(widths))))
        .groupBy("symbol", "width_minutes", expr(start).alias("start"))
        .agg(*_ohlcv_aggregates(), F.sum("minute_count").alias("minute_count"))
        .withColumnRenamed("start", "ts")
    )


def _day_start() -> Column:
    return expr(floor_micros("ts", DAY_MINUTES))


def _ohlcv_aggregates() -> list[Column]:
    return [
        min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "ts").alias("close"),
        F.sum("volume").alias("volume"),
    ]


def _validate_bar_widths(widths: Sequence[int]) -> None:
    if any(width <= 0 or DAY_MINUTES % width for width in widths):
        raise ValueError(f"bar widths must divide a day: {list(widths)}")
