"""Split long series into overlapping chunks, so that no task has to hold a full history.

Each series' distinct bars are first counted per time slot, without shuffling the bars. The cumulative count gives
each slot's offset in its series, which determines the chunks that need its rows. The bars are then shuffled once,
directly to their chunks. Overlaps are measured in bars, so time gaps of any length are safe.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from wickline.functions.scalars import MINUTE_MICROS, floor_micros
from wickline.operators.bars import (
    deduplicate_by_aggregation,
    deduplicate_by_window,
    filter_valid_bars,
)
from wickline.operators.joins import attach
from wickline.session import compute_chunk_size, compute_task_count
from wickline.sources.scratch import checkpoint

SLOT_MINUTES = 1024
_MINUTE = f"({floor_micros('ts', 1)} DIV {MINUTE_MICROS})"
_SLOT = f"({floor_micros('ts', SLOT_MINUTES)} DIV {SLOT_MINUTES * MINUTE_MICROS})"
# Rows are joined to chunks on groups of 64 slots (``era``), so the layout needs only a few rows per chunk.
_SLOT_GROUP = "shiftright(slot, 6)"


@dataclass(frozen=True)
class ChunkLayout:
    """Layout of split series: chunk k owns the bars from position ``k * size`` and overlaps its neighbours.

    ``most_chunks`` is an upper bound on the number of chunks. Each chunked row has these columns:

    * ``chunk``, and ``first_position``, the position in the series of the chunk's first bar, including overlap;
    * ``series_length``, null for a series that was not split;
    * ``stands_still``: true unless the close is known to change within ``margin`` bars before each chunk of the series.

    ``rows_where`` returns the rows of the chunks that match a predicate on those columns, filtering before the shuffle.
    """

    size: int
    margin: int
    most_chunks: int
    any_stands_still: bool
    rows_where: Callable[[str], DataFrame]


@dataclass(frozen=True)
class Chunks:
    """Bars partitioned by ``keys`` into groups that fit in one task. Without ``cuts``, each group is a full series."""

    rows: DataFrame
    keys: tuple[str, ...]
    cuts: ChunkLayout | None = None


def split_into_chunks(
    bars: DataFrame, lookback: int, lookahead: int, with_margin: bool
) -> Chunks:
    """Partition bars so that each shares a chunk with its ``lookback`` preceding and ``lookahead`` following bars.

    Raw bars, detected by ``received_at``, are validated and deduplicated using the same shuffle. ``with_margin``
    extends the overlap by a margin in which state carried over from earlier chunks takes effect.
    """
    spark = bars.sparkSession
    is_raw = "received_at" in bars.columns
    valid_bars = filter_valid_bars(bars) if is_raw else bars

    row_counts = bars.groupBy("symbol").count()
    total_rows, max_series_rows = row_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    chunk_size = compute_chunk_size(spark, total_rows)

    def repartition_and_deduplicate(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        df = df.repartition(compute_task_count(spark, total_rows), *keys)
        return deduplicate_by_window(df, keys) if is_raw else df

    if max_series_rows <= chunk_size:
        return Chunks(repartition_and_deduplicate(valid_bars, ("symbol",)), ("symbol",))

    # A two-slot margin always contains one complete slot, whose closes can show that the price changed.
    margin = lookback + 2 * SLOT_MINUTES if with_margin else 0
    series_rows = expr("sum(bars + repeats) OVER (PARTITION BY symbol)")
    slots = (
        count_bars_by_slot(valid_bars)
        .withColumn("series_rows", series_rows)
        .filter(f"series_rows > {chunk_size}")
    )
    layout = checkpoint(_layout(slots, chunk_size, lookback, lookahead, margin))
    layout_rows, is_skewed, has_flat_series = layout.selectExpr(
        "count(*)", f"any(repeats > {chunk_size})", "any(stands_still)"
    ).first()

    chunked = _assign_chunks(
        deduplicate_by_aggregation(valid_bars) if is_skewed else valid_bars,
        layout,
        layout_rows,
    )
    keys = ("symbol", "chunk")

    def filter_chunks(condition: str) -> DataFrame:
        return repartition_and_deduplicate(chunked.filter(condition), keys)

    chunk_layout = ChunkLayout(
        chunk_size, margin, layout_rows, bool(has_flat_series), filter_chunks
    )
    return Chunks(repartition_and_deduplicate(chunked, keys), keys, chunk_layout)


def count_bars_by_slot(df: DataFrame) -> DataFrame:
    """Count bars per symbol and time slot, with the slot's position range [``start``, ``stop``) and ``series_length``.

    Distinct timestamps are counted exactly, using 64-minute bitmaps that are merged before the shuffle; timestamps
    that are not minute-aligned get separate bitmaps. ``repeats`` counts the duplicate rows, and ``moved`` is true
    if the last close differs between the slot's bitmaps.
    """
    bit_index = f"({_MINUTE} & 63)"
    recency = f"shiftleft({bit_index}, 56)" + (
        " + unix_micros(received_at)" if "received_at" in df.columns else ""
    )
    close = "close" if "close" in df.columns else "0"
    bitmaps = df.groupBy(
        "symbol",
        expr(f"{_SLOT} AS slot"),
        expr(f"shiftright({_MINUTE}, 6)"),
        expr(f"pmod(unix_micros(ts), {MINUTE_MICROS})"),
    ).agg(
        expr(f"bit_count(bit_or(shiftleft(1L, int({bit_index})))) AS bars"),
        expr("count(*) AS deliveries"),
        expr(f"max_by({close}, {recency}) AS last_close"),
    )
    slots = bitmaps.groupBy("symbol", "slot").agg(
        expr("sum(bars) AS bars"),
        expr("sum(deliveries - bars) AS repeats"),
        expr("min(last_close) < max(last_close) AS moved"),
    )
    # A century has about 50,000 slots, so these window partitions stay small regardless of a series' row count.
    window = Window.partitionBy("symbol")
    stop = F.sum("bars").over(window.orderBy("slot"))
    return slots.withColumns(
        {
            "start": stop - col("bars"),
            "stop": stop,
            "series_length": F.sum("bars").over(window),
        }
    )


def _layout(
    slots: DataFrame, chunk_size: int, lookback: int, lookahead: int, margin: int
) -> DataFrame:
    """Compute each chunk's slot range, ``first_slot`` to ``last_slot``, with one row per slot group (``era``)."""
    first_chunk = f"greatest(start - {lookahead}, 0) DIV {chunk_size}"
    last_chunk = (
        f"(least(stop + {margin + lookback}, series_length) - 1) DIV {chunk_size}"
    )
    moved_in_margin = f"moved AND start >= chunk * {chunk_size} - {margin} AND stop <= chunk * {chunk_size} - {lookback}"
    return (
        slots.withColumn(
            "chunk", expr(f"explode(sequence({first_chunk}, {last_chunk}))")
        )
        .groupBy("symbol", "chunk", "series_length")
        .agg(
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
            F.min("start").alias("first_position"),
            F.sum("repeats").alias("repeats"),
            expr(
                f"chunk * {chunk_size} > {margin} AND NOT any({moved_in_margin}) AS stands_still"
            ),
            expr(f"collect_set({_SLOT_GROUP}) AS era"),
        )
        .withColumn(
            "stands_still", F.max("stands_still").over(Window.partitionBy("symbol"))
        )
        .withColumn("era", explode("era"))
    )


def _assign_chunks(df: DataFrame, layout: DataFrame, layout_rows: int) -> DataFrame:
    """Replicate each row to every chunk that needs it. Series missing from the layout are assigned to chunk 0."""
    with_slots = df.withColumn("slot", expr(_SLOT)).withColumn("era", expr(_SLOT_GROUP))
    return (
        attach(
            with_slots,
            layout,
            ["symbol", "era"],
            "left",
            spread_by=None,
            lookup_rows=layout_rows,
        )
        .filter("chunk IS NULL OR first_slot <= slot AND slot <= last_slot")
        .select(*df.columns, "chunk", "first_position", "series_length", "stands_still")
        .fillna(0, ["chunk", "first_position"])
    )


def get_series_head_and_tail(raw_bars: DataFrame, head: int, tail: int) -> DataFrame:
    """Return each series' first ``head`` and last ``tail`` bars, with ``bar_no`` and ``bars_after``.

    Per-slot counts identify the slots that contain them, and only those slots' rows are shuffled.
    """
    valid_bars = filter_valid_bars(raw_bars)
    boundary_slots = count_bars_by_slot(valid_bars).filter(
        f"start < {head} OR stop > series_length - {tail}"
    )
    candidates = attach(
        valid_bars.withColumn("slot", expr(_SLOT)),
        boundary_slots.select("symbol", "slot", "start", "series_length"),
        ["symbol", "slot"],
    )
    return (
        deduplicate_by_aggregation(candidates)
        .withColumn(
            "bar_no",
            expr(
                "start + row_number() OVER (PARTITION BY symbol, slot ORDER BY ts) - 1"
            ),
        )
        .withColumn("bars_after", expr("series_length - 1 - bar_no"))
        .filter(f"bar_no < {head} OR bars_after < {tail}")
        .select(*raw_bars.columns, "bar_no", "bars_after")
    )
