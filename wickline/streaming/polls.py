"""Streaming jobs over polls. Each poll is evaluated once, on its own klines, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from wickline.functions.features import (
    FEATURE_FORMULAS,
    FIRST_COMPLETE_BAR,
    MODEL_24,
    MODEL_25,
)
from wickline.functions.rules import SIGNAL_TYPES, STRATEGY_25, STRATEGY_34, Strategy
from wickline.functions.scalars import local_time, format_percent
from wickline.jobs import job
from wickline.models.classifier import BoostingParams
from wickline.operators.bars import BAR_KEY, OHLCV_COLUMNS
from wickline.operators.joins import attach
from wickline.operators.polls import FORMING_BAR, PollTailEvaluator
from wickline.operators.signals import (
    PATTERN_COLUMNS,
    RULE_COLUMNS,
    unpivot_rule_families,
    unpivot_patterns,
    build_rule_entries,
)
from wickline.plans.models import load_or_train_models
from wickline.sources.klines import (
    decode_polls,
    explode_klines,
    unusable_polls,
    usable_polls,
)
from wickline.sources.scratch import cached, stage
from wickline.sources.signal_log import SignalLog, export_entries
from wickline.sources.storage import BarTable, Store
from wickline.sources.tables import BAR_SCHEMA, KLINE_POLLS
from wickline.streaming.ledger import RowHistory
from wickline.streaming.runner import (
    MicroBatch,
    BatchHandler,
    OutputTable,
    TriggerConfig,
    run_stream,
)

_EVALUATED_BAR_KEY = ["poll_id", *BAR_KEY]
_EVALUATED_BAR_KEY_SCHEMA = "poll_id bigint, symbol string, ts timestamp"
_STRATEGY_RESULT_SCHEMA = "bullish_combined int, trigger_text string"
_POLLED_BAR_SCHEMA = (
    f"{BAR_SCHEMA}, poll_id bigint, first_seen_at timestamp, polled_at timestamp"
)

_SEEN_POLLS = OutputTable("seen_polls", "poll_id bigint, symbol string, ts timestamp")
_INVALID_POLLS = OutputTable("unusable_polls", KLINE_POLLS.schema)
_STRATEGY_34 = OutputTable(
    "strategy_34",
    f"{_EVALUATED_BAR_KEY_SCHEMA}, local_time string, close double, {_STRATEGY_RESULT_SCHEMA}",
)
_STRATEGY_25 = OutputTable(
    "strategy_25",
    f"{_EVALUATED_BAR_KEY_SCHEMA}, close double, macd_hist double, {_STRATEGY_RESULT_SCHEMA}, p_signal double",
)
_STRATEGY_24 = OutputTable(
    "strategy_24",
    f"{_EVALUATED_BAR_KEY_SCHEMA}, close double, rsi double, atr double, obv double, p_signal double, p_text string",
)
_PATTERN_SCAN = OutputTable(
    "pattern_scan",
    "poll_id bigint, pattern string, symbol string, ts timestamp, code int, signal int, direction string",
)
_RULE_ALERTS = OutputTable(
    "rule_alerts",
    "poll_id bigint, family string, symbol string, ts timestamp, close double, fired_rules string, "
    "bullish_combined int, bearish_combined int",
)


def _run_poll_stream(
    store: Store,
    name: str,
    data_dir: str,
    pace: TriggerConfig,
    handler: BatchHandler,
    evaluator: PollTailEvaluator | None = None,
) -> None:
    """Pass each batch's new valid polls to the handler, as ``evaluator`` output if given, otherwise as all klines.

    Invalid polls are written to ``unusable_polls``. A poll can be redelivered at any time, so a watermark cannot
    bound the deduplication state. Seen poll IDs are stored in a ``RowHistory``, partitioned by poll time.
    """

    def process_new_polls(polls: DataFrame, batch: MicroBatch) -> None:
        poll_history = RowHistory(batch, _SEEN_POLLS, key=["poll_id"])
        decoded = decode_polls(polls).withColumn("ts", col("polled_at"))
        with cached(evaluator.shorten(decoded) if evaluator else decoded) as new_polls:
            if batch.number:
                duplicate_ids = (
                    poll_history.near(new_polls)
                    .join(new_polls, "poll_id", "left_semi")
                    .select("poll_id")
                )
                new_polls = attach(
                    new_polls, duplicate_ids, ["poll_id"], "left_anti", spread_by=None
                )
            poll_history.enter(_SEEN_POLLS.conform(new_polls).distinct())
            batch.append(_INVALID_POLLS, unusable_polls(new_polls))
            handler(
                (
                    evaluator.measure(usable_polls(new_polls))
                    if evaluator
                    else explode_klines(new_polls)
                ),
                batch,
            )

    run_stream(
        store,
        name,
        KLINE_POLLS.stream(store.spark, data_dir, pace.files_per_batch),
        process_new_polls,
        pace,
    )


def _build_strategy_evaluation(
    strategy: Strategy, also: tuple[str, ...]
) -> PollTailEvaluator:
    """Build an evaluator for the strategy's result and the ``also`` columns on each poll's last closed bar."""
    result_formulas = {
        "bullish_combined": strategy.signal,
        "trigger_text": strategy.trigger,
    }
    return PollTailEvaluator([*also, *result_formulas], formulas=result_formulas)


def _log_triggered_signals(
    batch: MicroBatch, results: DataFrame, strategy: Strategy
) -> None:
    log_columns = {
        "source": lit(strategy.name),
        "signal_type": lit(SIGNAL_TYPES[strategy.side]),
        "price": col("close"),
    }
    batch.log_signals(results.filter("bullish_combined != 0").withColumns(log_columns))


@job
def live_strategy_34(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Evaluate strategy 3+4 on each poll's last closed bar, log signals, and export the signal log as CSV on exit."""
    store = Store(spark, out_dir, "live_strategy_34")

    def process_batch(evaluated_bars: DataFrame, batch: MicroBatch) -> None:
        results = evaluated_bars.withColumn("local_time", expr(local_time("ts")))
        _log_triggered_signals(batch, batch.append(_STRATEGY_34, results), STRATEGY_34)

    try:
        _run_poll_stream(
            store,
            "live_strategy_34",
            data_dir,
            pace,
            process_batch,
            _build_strategy_evaluation(STRATEGY_34, ("close",)),
        )
    finally:
        export_entries(store, SignalLog(store).read())
    return _STRATEGY_34.read(store)


@job
def live_strategy_25(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    train_missing: bool = False,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Evaluate strategy 2+5 on each poll's last closed bar, score it with the saved bullish model, and log signals."""
    store = Store(spark, out_dir, "live_strategy_25")
    (model,) = load_or_train_models(
        store, data_dir, (MODEL_25,), train_missing, boosting
    )

    def process_batch(evaluated_bars: DataFrame, batch: MicroBatch) -> None:
        _log_triggered_signals(
            batch, batch.append(_STRATEGY_25, model.score(evaluated_bars)), STRATEGY_25
        )

    _run_poll_stream(
        store,
        "live_strategy_25",
        data_dir,
        pace,
        process_batch,
        _build_strategy_evaluation(STRATEGY_25, MODEL_25.features),
    )
    return _STRATEGY_25.read(store)


@job
def live_strategy_24(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    train_missing: bool = False,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Score each poll's forming bar with the saved bearish model, skipping polls with insufficient history."""
    store = Store(spark, out_dir, "live_strategy_24")
    (model,) = load_or_train_models(
        store, data_dir, (MODEL_24,), train_missing, boosting
    )
    evaluator = PollTailEvaluator(MODEL_24.features, (FORMING_BAR,), FEATURE_FORMULAS)

    def process_batch(features: DataFrame, batch: MicroBatch) -> None:
        scores = model.score(features.filter(f"bar_no >= {FIRST_COMPLETE_BAR}"))
        batch.append(
            _STRATEGY_24, scores.withColumn("p_text", expr(format_percent("p_signal")))
        )

    _run_poll_stream(
        store, "live_strategy_24", data_dir, pace, process_batch, evaluator
    )
    return _STRATEGY_24.read(store)


@job
def live_pattern_scan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Scan each poll's last closed bar for the 15 candlestick patterns, emitting a signal and direction for each."""
    store = Store(spark, out_dir, "live_pattern_scan")

    def process_batch(evaluated_bars: DataFrame, batch: MicroBatch) -> None:
        batch.append(
            _PATTERN_SCAN, unpivot_patterns(evaluated_bars, _EVALUATED_BAR_KEY)
        )

    _run_poll_stream(
        store,
        "live_pattern_scan",
        data_dir,
        pace,
        process_batch,
        PollTailEvaluator(PATTERN_COLUMNS),
    )
    return _PATTERN_SCAN.read(store)


@job
def live_rule_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Evaluate the strict and relaxed rules on each poll's last closed bar and log every rule that fires."""
    store = Store(spark, out_dir, "live_rule_alerts")

    def process_batch(evaluated_bars: DataFrame, batch: MicroBatch) -> None:
        staged_bars = stage(evaluated_bars)
        batch.append(
            _RULE_ALERTS,
            unpivot_rule_families(staged_bars, [*_EVALUATED_BAR_KEY, "close"]),
        )
        batch.log_signals(
            build_rule_entries(staged_bars, _EVALUATED_BAR_KEY).withColumnRenamed(
                "family", "source"
            )
        )

    _run_poll_stream(
        store,
        "live_rule_alerts",
        data_dir,
        pace,
        process_batch,
        PollTailEvaluator(RULE_COLUMNS),
    )
    return _RULE_ALERTS.read(store)


def _merge_polled_bars(bar_versions: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping the latest poll's values and earliest ``first_seen_at``, regardless of merge order."""
    latest_version = F.max(struct("polled_at", "poll_id", *OHLCV_COLUMNS)).alias(
        "newest"
    )
    merged = bar_versions.groupBy(*BAR_KEY).agg(
        latest_version, F.min("first_seen_at").alias("first_seen_at")
    )
    return merged.select(*BAR_KEY, "newest.*", "first_seen_at")


@job
def stream_poll_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert closed bars from overlapping polls into ``polled_bars``, keeping the values from the latest poll."""
    store = Store(spark, out_dir, "stream_poll_upsert")
    table = BarTable(store, "polled_bars", _POLLED_BAR_SCHEMA, daily=True)

    def process_batch(klines: DataFrame, batch: MicroBatch) -> None:
        closed_bars = klines.filter(f"bars_after != {FORMING_BAR}").withColumn(
            "first_seen_at", col("polled_at")
        )
        bars = _merge_polled_bars(closed_bars)
        if table.exists():
            bars = stage(bars)
            existing_bars = table.cells_of(bars).join(bars, list(BAR_KEY), "left_semi")
            bars = stage(_merge_polled_bars(bars.unionByName(existing_bars)))
        table.upsert(bars)

    _run_poll_stream(store, "stream_poll_upsert", data_dir, pace, process_batch)
    return table.read().drop("polled_at")
