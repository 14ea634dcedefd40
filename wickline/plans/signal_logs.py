"""Jobs that read, append to, export and compact the signal log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from wickline.functions.rules import LOGGING_STRATEGIES
from wickline.functions.scalars import is_finite, local_time
from wickline.jobs import job
from wickline.operators.bars import BAR_KEY
from wickline.operators.chunks import get_series_head_and_tail
from wickline.operators.joins import attach
from wickline.operators.polls import CHART_BARS, PollTailEvaluator
from wickline.operators.series import measure
from wickline.operators.signals import strategy_columns, build_strategy_entries
from wickline.session import ensure_parallelism
from wickline.sources.imports import import_log_files
from wickline.sources.klines import decode_polls, usable_polls
from wickline.sources.scratch import cached, stage
from wickline.sources.signal_log import (
    ENTRY_COLUMNS,
    POLL_KEY,
    SignalLog,
    export_entries,
    read_exported_entries,
    filter_valid_entries,
    filter_invalid_entries,
)
from wickline.sources.storage import Store
from wickline.sources.tables import KLINE_POLLS, LIVE_BARS, SIGNAL_HISTORY

# Deduplication key: entries that match on these columns are the same signal, regardless of price.
_SIGNAL_KEY = [*BAR_KEY, "signal_type", "trigger_text"]
_LOGGED_COLUMNS = ["close", *strategy_columns(LOGGING_STRATEGIES)]


@job
def import_signal_csv(
    spark: SparkSession, csv_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Imports new entries from the CSV signal logs in ``csv_dir`` into the input table ``signal_history``, and returns it.

    Accepts this library's own exports, and ``SYMBOL_signal_history.csv`` files with timestamp, type, price and trigger
    columns. Other files are listed in ``log_files_left_out``, and bad records are quarantined in ``rejected_records``.
    """
    return import_log_files(Store(spark, out_dir, "import_signal_csv"), str(csv_dir))


@job
def read_signal_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parses the signal history, which mixes time zones, and quarantines invalid entries in ``unreadable_signals``."""
    history = SIGNAL_HISTORY.read(spark, data_dir)
    Store(spark, out_dir, "read_signal_history").write(
        "unreadable_signals", filter_invalid_entries(history)
    )
    return filter_valid_entries(history).selectExpr(
        *BAR_KEY, f"{local_time('ts')} AS local_time", *ENTRY_COLUMNS[2:]
    )


@job
def append_signal_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently appends each poll's 3+4 and 2+5 signals to ``signal_log``, and returns the full log."""
    log = SignalLog(Store(spark, out_dir, "append_signal_log"))
    log.adopt(SIGNAL_HISTORY.read(spark, data_dir))
    evaluator = PollTailEvaluator(_LOGGED_COLUMNS)
    with cached(
        evaluator.shorten(decode_polls(KLINE_POLLS.read(spark, data_dir)))
    ) as decoded:
        evaluated_bars = evaluator.measure(usable_polls(decoded))
        log.append_missing(
            build_strategy_entries(
                evaluated_bars, LOGGING_STRATEGIES, [*BAR_KEY, "poll_id"]
            ),
            POLL_KEY,
        )
    return log.read().drop("poll_id")


@job
def export_signal_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Losslessly exports the signal history to ``signal_log_csv``, and returns the entries read back from the files."""
    store = Store(spark, out_dir, "export_signal_csv")
    export_entries(
        store,
        filter_valid_entries(ensure_parallelism(SIGNAL_HISTORY.read(spark, data_dir))),
    )
    return read_exported_entries(store)


@job
def compact_signal_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicates the signal history into ``compact_signal_log``, with each signal's entry count and price range."""
    finite_price = expr(f"IF({is_finite('price')}, price, NULL)")
    signals = (
        filter_valid_entries(SIGNAL_HISTORY.read(spark, data_dir))
        .groupBy(*_SIGNAL_KEY)
        .agg(
            count("*").alias("copies"),
            F.min(finite_price).alias("min_price"),
            F.max(finite_price).alias("max_price"),
        )
    )
    return Store(spark, out_dir, "compact_signal_log").write(
        "compact_signal_log", signals
    )


@job
def backfill_signal_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfills ``signal_log`` by replaying strategies 3+4 and 2+5 over the live feed, and returns the added signals."""
    log = SignalLog(Store(spark, out_dir, "backfill_signal_log"))
    log.adopt(SIGNAL_HISTORY.read(spark, data_dir))
    replayed = build_strategy_entries(
        measure(LIVE_BARS.read(spark, data_dir), _LOGGED_COLUMNS),
        LOGGING_STRATEGIES,
        BAR_KEY,
    )
    return log.append_missing(replayed, _SIGNAL_KEY).select(*ENTRY_COLUMNS)


@job
def history_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the logged signals within the time range of each symbol's chart (its last 50 bars)."""
    chart_bars = get_series_head_and_tail(
        LIVE_BARS.read(spark, data_dir), head=0, tail=CHART_BARS
    )
    time_ranges = chart_bars.groupBy("symbol").agg(
        F.min("ts").alias("chart_start"), F.max("ts").alias("chart_end")
    )
    entries = attach(
        filter_valid_entries(SIGNAL_HISTORY.read(spark, data_dir)),
        time_ranges,
        ["symbol"],
    )
    return entries.filter("chart_start <= ts AND ts <= chart_end").select(
        *ENTRY_COLUMNS
    )


@job
def signal_log_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluates the logged signals against the next bar's return, and reports each trigger's hit rate and mean return.

    Signals are deduplicated first. Settled signals are written to ``settled_log_signals``.
    """
    store = Store(spark, out_dir, "signal_log_scorecard")
    signals = (
        filter_valid_entries(SIGNAL_HISTORY.read(spark, data_dir))
        .select(*_SIGNAL_KEY)
        .distinct()
    )
    returns = measure(
        LIVE_BARS.read(spark, data_dir), ["bar_return"], {"bar_return": "next_return"}
    )
    hit = expr("int(IF(signal_type = 'bullish', bar_return > 0, bar_return < 0))")
    outcomes = stage(
        signals.join(returns, list(BAR_KEY), "left").withColumn("hit", hit)
    )
    store.write("settled_log_signals", outcomes.filter("hit IS NOT NULL"))
    scorecard = outcomes.groupBy("symbol", "signal_type", "trigger_text").agg(
        count("*").alias("signal_count"),
        count("hit").alias("settled"),
        expr("count_if(hit = 1) AS hits"),
        expr("coalesce(avg(hit), 0) AS hit_rate"),
        avg("bar_return").alias("mean_return"),
    )
    return store.write("signal_log_scorecard", scorecard)
