"""Streaming jobs over bars. Per-symbol state is persisted across micro-batches and restarts."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.features import (
    FEATURE_FORMULAS,
    FIRST_COMPLETE_BAR,
    MODELS,
    feature_names,
)
from wickline.functions.rules import STRATEGIES
from wickline.jobs import job
from wickline.models.classifier import BoostingParams
from wickline.operators.bars import BAR_KEY
from wickline.operators.series import IncrementalEvaluator
from wickline.operators.signals import strategy_columns, build_strategy_entries
from wickline.plans.models import build_combined_scorer
from wickline.sources.storage import Store
from wickline.sources.tables import BAR_SCHEMA, LIVE_BARS, MINUTE_BARS
from wickline.streaming.feed import (
    finalize_bars,
    compute_incremental_indicators,
    compute_feed_indicators,
)
from wickline.streaming.runner import MicroBatch, OutputTable, TriggerConfig, run_stream

_CLOSED_BARS = OutputTable("closed_bars", f"{BAR_SCHEMA}, minute_count bigint")
_SIGNAL_INPUT_BARS = OutputTable("signalled_bars", _CLOSED_BARS.schema)
_ENRICHED_BARS = OutputTable(
    "enriched_bars",
    "symbol string, ts timestamp, close double, rsi double, atr double, mean_atr double, macd double, "
    "macd_signal double, lower_band double, volume_ma20 double, obv double, ad double, adosc double, mfi double, "
    "engulfing int, hammer int, shooting_star int",
)
_SCORES = OutputTable(
    "stream_scores",
    "symbol string, ts timestamp, close double, rsi double, p_signal_24 double, p_signal_25 double",
)
_SIGNAL_SCHEMA = "symbol string, ts timestamp, strategy string, signal_type string, price double, trigger_text string"
_FEED_SIGNALS = OutputTable("feed_signals", _SIGNAL_SCHEMA)
_MINUTE_SIGNALS = OutputTable("minute_signals", _SIGNAL_SCHEMA)
_STRATEGY_SERIES = IncrementalEvaluator(strategy_columns(STRATEGIES))


def _write_signals(
    enriched_bars: DataFrame, output: OutputTable, batch: MicroBatch
) -> None:
    """Append strategy signals to the job's output table and the shared signal log."""
    signals = batch.append(
        output,
        build_strategy_entries(enriched_bars, STRATEGIES, BAR_KEY).withColumnRenamed(
            "source", "strategy"
        ),
    )
    batch.log_signals(signals.withColumnRenamed("strategy", "source"))


@job
def stream_closed_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate 1-minute deliveries into 5-minute bars and append each exactly once, after it closes."""
    store = Store(spark, out_dir, "stream_closed_bars")

    def process_batch(deliveries: DataFrame, batch: MicroBatch) -> None:
        batch.append(_CLOSED_BARS, finalize_bars(deliveries, batch))

    run_stream(
        store,
        "stream_closed_bars",
        MINUTE_BARS.stream(spark, data_dir, pace.files_per_batch),
        process_batch,
        pace,
    )
    return _CLOSED_BARS.read(store)


@job
def stream_indicators(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each new feed bar with indicators and candlestick pattern codes based on the symbol's full history."""
    store = Store(spark, out_dir, "stream_indicators")
    evaluator = IncrementalEvaluator(_ENRICHED_BARS.columns)

    def process_batch(deliveries: DataFrame, batch: MicroBatch) -> None:
        batch.append(
            _ENRICHED_BARS, compute_feed_indicators(deliveries, evaluator, batch)
        )

    run_stream(
        store,
        "stream_indicators",
        LIVE_BARS.stream(spark, data_dir, pace.files_per_batch),
        process_batch,
        pace,
    )
    return _ENRICHED_BARS.read(store)


@job
def stream_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Evaluate the three strategies on each new feed bar and log every signal exactly once."""
    store = Store(spark, out_dir, "stream_signals")

    def process_batch(deliveries: DataFrame, batch: MicroBatch) -> None:
        _write_signals(
            compute_feed_indicators(deliveries, _STRATEGY_SERIES, batch),
            _FEED_SIGNALS,
            batch,
        )

    run_stream(
        store,
        "stream_signals",
        LIVE_BARS.stream(spark, data_dir, pace.files_per_batch),
        process_batch,
        pace,
    )
    return _FEED_SIGNALS.read(store)


@job
def stream_minutes_to_signals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Aggregate 1-minute deliveries into closed 5-minute bars and log their signals, using a single checkpoint."""
    store = Store(spark, out_dir, "stream_minutes_to_signals")

    def process_batch(deliveries: DataFrame, batch: MicroBatch) -> None:
        closed_bars = batch.append(_SIGNAL_INPUT_BARS, finalize_bars(deliveries, batch))
        _write_signals(
            compute_incremental_indicators(closed_bars, _STRATEGY_SERIES, batch),
            _MINUTE_SIGNALS,
            batch,
        )

    minute_bars = MINUTE_BARS.stream(spark, data_dir, pace.files_per_batch)
    run_stream(store, "stream_minutes_to_signals", minute_bars, process_batch, pace)
    return _MINUTE_SIGNALS.read(store)


@job
def stream_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    train_missing: bool = False,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Score each new feed bar after the warm-up period with both saved models."""
    store = Store(spark, out_dir, "stream_scores")
    score = build_combined_scorer(store, data_dir, train_missing, boosting)
    evaluator = IncrementalEvaluator(feature_names(MODELS), FEATURE_FORMULAS)

    def process_batch(deliveries: DataFrame, batch: MicroBatch) -> None:
        batch.append(
            _SCORES,
            score(
                compute_feed_indicators(deliveries, evaluator, batch).filter(
                    f"bar_no >= {FIRST_COMPLETE_BAR}"
                )
            ),
        )

    run_stream(
        store,
        "stream_scores",
        LIVE_BARS.stream(spark, data_dir, pace.files_per_batch),
        process_batch,
        pace,
    )
    return _SCORES.read(store)
