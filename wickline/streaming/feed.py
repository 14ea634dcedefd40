"""Stateful bar stream operations: bar finalization, out-of-order filtering and incremental indicators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, least, min_by

from wickline.functions.scalars import DAY_MINUTES, MINUTE_MICROS, floor_micros
from wickline.operators.bars import (
    IS_VALID,
    BAR_KEY,
    OHLCV_COLUMNS,
    get_latest_bars,
    resample,
    filter_valid_bars,
)
from wickline.operators.joins import attach
from wickline.operators.series import IncrementalEvaluator
from wickline.sources.scratch import stage
from wickline.sources.tables import DELIVERY_SCHEMA
from wickline.streaming.runner import MicroBatch, OutputTable

REJECTED_DELIVERIES = OutputTable(
    "set_aside_deliveries", f"{DELIVERY_SCHEMA}, reason string"
)


def finalize_bars(
    deliveries: DataFrame, batch: MicroBatch, minutes: int = 5, grace_minutes: int = 10
) -> DataFrame:
    """Return the resampled bars whose time buckets close in this batch.

    A delivery is accepted if it is valid and arrived between its own ts and the end of its bucket's grace period; the
    rest go to ``REJECTED_DELIVERIES``. The watermark is the maximum accepted ts across all symbols minus the grace
    period. Buckets that end at or before it are closed. Only deliveries in the few open buckets are kept as state.
    """
    deadline_sql = (
        f"{floor_micros('ts', minutes)} + {(minutes + grace_minutes) * MINUTE_MICROS}"
    )
    buffered = batch.recall("open_deliveries")
    rejection_reason_sql = f"""CASE
        WHEN NOT {IS_VALID} THEN 'invalid'
        WHEN received_at < ts THEN 'early'
        WHEN {deadline_sql} <= greatest(unix_micros(received_at), {_max_ts_micros_sql(buffered)}) THEN 'late'
        END"""
    classified = deliveries.withColumn("reason", expr(rejection_reason_sql))
    batch.append(REJECTED_DELIVERIES, classified.filter("reason IS NOT NULL"))

    accepted = classified.filter("reason IS NULL").drop("reason")
    if buffered is not None:
        accepted = accepted.unionByName(buffered)
    is_closed = expr(f"{deadline_sql} <= {_max_ts_micros_sql(accepted)}")
    batch.remember("open_deliveries", accepted.filter(~is_closed))
    return resample(get_latest_bars(accepted.filter(is_closed)), minutes)


def _max_ts_micros_sql(df: DataFrame | None) -> str:
    """Return max ts in microseconds as SQL. Its row is always in an open bucket, so state preserves the watermark."""
    max_ts_micros = (
        None if df is None else df.selectExpr("max(unix_micros(ts))").first()[0]
    )
    return "NULL" if max_ts_micros is None else f"{max_ts_micros}L"


def get_previous_watermarks(batch: MicroBatch) -> DataFrame | None:
    """Return each symbol's latest ts before this batch as ``reached``, or None for the first batch."""
    state = batch.recall("series_ends")
    return (
        None
        if state is None
        else state.groupBy("symbol").agg(F.max("ts").alias("reached"))
    )


def filter_in_order_deliveries(
    deliveries: DataFrame, watermarks: DataFrame | None
) -> DataFrame:
    """Keep valid deliveries whose ts is later than every previously accepted ts for the same symbol.

    Arrival order is by ``received_at``, then ts, so a bar's first delivery is accepted unless a later bar arrived
    before it. Each bar is compared with later bars of the same day, and with the earliest arrival of all later days.
    """
    valid = filter_valid_bars(deliveries)
    if watermarks is not None:
        valid = attach(valid, watermarks, ["symbol"], "left").filter(
            "reached IS NULL OR ts > reached"
        )
    valid = valid.withColumn("day", expr(floor_micros("ts", DAY_MINUTES)))

    first_arrival = F.min("received_at").alias("landed")
    daily_arrivals = valid.groupBy("symbol", "day").agg(first_arrival)
    daily_arrivals = daily_arrivals.select(
        "symbol",
        "day",
        _min_arrival_of_later_bars("day", "symbol").alias("later_days_landed"),
    )
    first_values = (min_by(name, "received_at").alias(name) for name in OHLCV_COLUMNS)
    first_deliveries = valid.groupBy("symbol", "day", "ts").agg(
        first_arrival, *first_values
    )
    return (
        attach(first_deliveries, daily_arrivals, ["symbol", "day"], spread_by=None)
        .withColumn(
            "overtaken_at",
            least(
                "later_days_landed", _min_arrival_of_later_bars("ts", "symbol", "day")
            ),
        )
        .filter("overtaken_at IS NULL OR landed <= overtaken_at")
        .select(*BAR_KEY, *OHLCV_COLUMNS)
    )


def _min_arrival_of_later_bars(order_column: str, *partition_columns: str) -> Column:
    window = (
        Window.partitionBy(*partition_columns)
        .orderBy(desc(order_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.min("landed").over(window)


def compute_incremental_indicators(
    bars: DataFrame, evaluator: IncrementalEvaluator, batch: MicroBatch
) -> DataFrame:
    """Compute indicators for new bars from each series' saved state, then save the updated state."""
    enriched_bars = stage(evaluator.measure(bars, batch.recall("series_ends")))
    batch.remember(
        "series_ends",
        enriched_bars.filter("is_history").select(*evaluator.history_columns),
    )
    return enriched_bars.filter("is_new")


def compute_feed_indicators(
    deliveries: DataFrame, evaluator: IncrementalEvaluator, batch: MicroBatch
) -> DataFrame:
    """Compute indicators for a batch of deliveries, dropping invalid, duplicate and out-of-order bars."""
    accepted = stage(
        filter_in_order_deliveries(deliveries, get_previous_watermarks(batch))
    )
    return compute_incremental_indicators(accepted, evaluator, batch)
