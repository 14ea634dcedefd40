"""Streaming jobs that settle signals and predictions once the next bar has closed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from wickline.functions.rules import STRATEGIES
from wickline.functions.scalars import literal, explode_rows
from wickline.jobs import job
from wickline.operators import predictions
from wickline.operators.bars import BAR_KEY
from wickline.operators.series import IncrementalEvaluator
from wickline.operators.signals import direction
from wickline.sources.scratch import stage
from wickline.sources.storage import Store
from wickline.sources.tables import LIVE_BARS, PENDING_PREDICTIONS
from wickline.streaming.feed import compute_feed_indicators
from wickline.streaming.ledger import RowHistory
from wickline.streaming.runner import MicroBatch, OutputTable, TriggerConfig, run_stream

_SETTLED_SIGNALS = OutputTable(
    "settled_signals",
    "symbol string, ts timestamp, strategy string, prediction string, bar_return double, hit int",
)
_HIT_RATES = OutputTable(
    "strategy_hit_rates",
    "symbol string, strategy string, settled bigint, hits bigint, hit_rate double, is_waiting boolean",
)
_BAR_MOVES = OutputTable(
    "bar_moves", "symbol string, ts timestamp, close_prev double, close_now double"
)
_SEEN_PREDICTIONS = OutputTable("seen_predictions", PENDING_PREDICTIONS.schema)
_PREDICTION_LOG = OutputTable("prediction_log", predictions.SETTLED_SCHEMA)

# Each new bar completes the close-to-close price move that starts at the previous bar.
_PREVIOUS_BAR_COLUMNS = ["ts_lag1", "close_lag1"]
_COMPLETED_MOVE_EXPRS = [
    "symbol",
    "ts_lag1 AS ts",
    "close_lag1 AS close_prev",
    "close AS close_now",
]


@job
def stream_hit_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Settle each strategy's signals against the next bar and update ``strategy_hit_rates``.

    Settled signals are appended to ``settled_signals``, which is exported as CSV on exit.
    """
    store = Store(spark, out_dir, "stream_hit_rate")
    signal_columns = [
        name
        for strategy in STRATEGIES
        for name in (strategy.signal, f"{strategy.signal}_lag1")
    ]
    evaluator = IncrementalEvaluator([*_PREVIOUS_BAR_COLUMNS, *signal_columns])
    unpivot_strategies_sql = explode_rows(
        [
            {
                "strategy": literal(strategy.name),
                "prediction": direction(f"{strategy.signal}_lag1"),
                "is_waiting": f"{strategy.signal} != 0",
            }
            for strategy in STRATEGIES
        ]
    )

    def process_batch(deliveries: DataFrame, batch: MicroBatch) -> None:
        calls = compute_feed_indicators(deliveries, evaluator, batch).selectExpr(
            *_COMPLETED_MOVE_EXPRS, "bar_no", unpivot_strategies_sql
        )
        settled = batch.append(_SETTLED_SIGNALS, predictions.score_predictions(calls))
        totals = batch.remember(
            "totals", _update_strategy_counts(batch.recall("totals"), calls, settled)
        )
        _HIT_RATES.replace(
            store,
            totals.withColumn(
                "hit_rate", expr("coalesce(try_divide(hits, settled), 0)")
            ),
        )

    try:
        run_stream(
            store,
            "stream_hit_rate",
            LIVE_BARS.stream(spark, data_dir, pace.files_per_batch),
            process_batch,
            pace,
        )
    finally:
        store.export_csv(
            "settled_signals_csv",
            predictions.format_log_for_csv(_SETTLED_SIGNALS.read(store)),
        )
    return _HIT_RATES.read(store)


def _update_strategy_counts(
    previous_totals: DataFrame | None, calls: DataFrame, settled: DataFrame
) -> DataFrame:
    """Return running totals per symbol and strategy, and whether the strategy fired on the latest bar."""
    increments = calls.selectExpr(
        "symbol", "strategy", "bar_no", "is_waiting", "0L AS settled", "0L AS hits"
    ).unionByName(
        settled.selectExpr("symbol", "strategy", "1L AS settled", "hit AS hits"),
        allowMissingColumns=True,
    )
    return (
        (
            increments
            if previous_totals is None
            else increments.unionByName(previous_totals)
        )
        .groupBy("symbol", "strategy")
        .agg(
            F.sum("settled").alias("settled"),
            F.sum("hits").alias("hits"),
            F.max("bar_no").alias("bar_no"),
            max_by("is_waiting", "bar_no").alias("is_waiting"),
        )
    )


@job
def stream_settle_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join the prediction stream with the bar feed and append each prediction to ``prediction_log`` once settled.

    A prediction can arrive any time before or after its bars, so a watermark cannot bound a stream-stream join.
    Instead, each side is stored in a ``RowHistory``, and new rows look up only the matching days on the other side.
    """
    store = Store(spark, out_dir, "stream_settle_predictions")
    evaluator = IncrementalEvaluator(_PREVIOUS_BAR_COLUMNS, values=["close"])
    bars = LIVE_BARS.stream(spark, data_dir, pace.files_per_batch)
    pending = PENDING_PREDICTIONS.stream(spark, data_dir, pace.files_per_batch)

    def process_batch(df: DataFrame, batch: MicroBatch) -> None:
        new_bars = compute_feed_indicators(
            df.filter("prediction_id IS NULL").select(*bars.columns), evaluator, batch
        )
        moves = new_bars.filter("ts_lag1 IS NOT NULL").selectExpr(
            *_COMPLETED_MOVE_EXPRS
        )
        calls = df.filter("prediction_id IS NOT NULL AND ts IS NOT NULL").select(
            *pending.columns
        )
        move_history = RowHistory(batch, _BAR_MOVES, key=BAR_KEY)
        call_history = RowHistory(batch, _SEEN_PREDICTIONS, key=["prediction_id"])
        calls = stage(
            predictions.get_directional_predictions(calls).join(
                call_history.near(calls), "prediction_id", "left_anti"
            )
        )
        new_call_results = predictions.settle_predictions(
            calls, moves.unionByName(move_history.near(calls))
        )
        prior_call_results = predictions.settle_predictions(
            call_history.near(moves), moves
        )
        batch.append(
            _PREDICTION_LOG,
            predictions.settled(new_call_results.unionByName(prior_call_results)),
        )
        move_history.enter(moves)
        call_history.enter(calls)

    run_stream(
        store,
        "stream_settle_predictions",
        bars.unionByName(pending, allowMissingColumns=True),
        process_batch,
        pace,
    )
    return _PREDICTION_LOG.read(store)
