"""Transformations on decoded polls. Each poll's klines are an independent series, so indicators restart per poll."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, desc, expr, row_number, when

from wickline.functions.formulas import Formula
from wickline.functions.rules import LOGGING_STRATEGIES
from wickline.operators.bars import BAR_KEY, OHLCV_COLUMNS
from wickline.operators.chunks import Chunks
from wickline.operators.folds import fold_to_tail
from wickline.operators.joins import attach
from wickline.operators.series import FORMULA_CATALOG
from wickline.operators.windows import EvaluationPlan, add_columns
from wickline.sources.klines import KLINE_COLUMNS, decode_polls
from wickline.sources.scratch import stage

FORMING_BAR, LAST_CLOSED_BAR = 0, 1
CHART_BARS = 50
# Multiplier that places a chart's signal marker just above the close.
_MARKER_PRICE_FACTOR = 1.005
_CHART_INDICATORS = ("rsi", "atr", "mean_atr", "volume_ma20", "macd", "macd_signal")


class PollTailEvaluator:
    """Evaluate columns on the klines at offsets ``bars`` from the end of each poll, by default the last closed one.

    A poll is a single row, so state that depends on its full history is computed with an array fold. Only the
    trailing klines needed for the other columns' lookback are kept, so only those are cached, shuffled or sorted.
    """

    def __init__(
        self,
        columns: Sequence[str],
        bars: Collection[int] = (LAST_CLOSED_BAR,),
        formulas: Mapping[str, Formula] | None = None,
    ):
        self._columns = columns
        self._bars = bars
        self._formulas = FORMULA_CATALOG | dict(formulas or {})
        input_columns = [*BAR_KEY, *OHLCV_COLUMNS, "bar_no", "bars_after"]
        self._state = EvaluationPlan(columns, self._formulas, input_columns).state
        self._length = (
            max(bars)
            + 1
            + EvaluationPlan(
                columns, self._formulas, [*input_columns, *self._state]
            ).lookback()
        )

    def shorten(self, decoded_polls: DataFrame) -> DataFrame:
        """Truncate each poll's ``klines`` to the required tail, adding the recurrence state."""
        tail_expr = fold_to_tail(
            "klines", KLINE_COLUMNS, self._state, self._formulas, self._length
        )
        return decoded_polls.withColumn("klines", expr(tail_expr))

    def measure(self, poll_tails: DataFrame) -> DataFrame:
        """Evaluate the columns on the selected klines. Expects valid, deduplicated polls from ``shorten``."""
        klines = poll_tails.selectExpr(
            "poll_id", "symbol", "array_max(klines.bar_no) AS last_no", "inline(klines)"
        )
        tail_bars = klines.selectExpr(
            "*",
            "timestamp_millis(bigint(millis)) AS ts",
            "last_no - bar_no AS bars_after",
        )
        output_columns = ["symbol", "bar_no", "bars_after", *self._columns]
        evaluated = add_columns(
            Chunks(tail_bars, ("poll_id",)), output_columns, self._formulas
        )
        return evaluated.filter(col("bars_after").isin(*self._bars))


def get_latest_valid_polls(polls: DataFrame, num_recent: int = 4) -> DataFrame:
    """Return the latest valid poll for each symbol, decoded.

    Only a symbol's latest ``num_recent`` polls are parsed at first. The rest are parsed if none of those is valid.
    """
    recent_ids = _get_latest_polls(
        polls.select("poll_id", "symbol", "polled_at").distinct(), num_recent
    ).select("poll_id")
    recent_polls = attach(polls, recent_ids, ["poll_id"], "left_semi", spread_by=None)
    valid_polls = stage(decode_polls(recent_polls.dropDuplicates(["poll_id"]))).filter(
        "klines IS NOT NULL"
    )
    fallback = attach(
        polls,
        valid_polls.select("symbol").distinct(),
        ["symbol"],
        "left_anti",
        spread_by="poll_id",
    )
    return _get_latest_polls(
        valid_polls.unionByName(
            stage(decode_polls(fallback)).filter("klines IS NOT NULL")
        ),
        1,
    )


def _get_latest_polls(polls: DataFrame, limit: int) -> DataFrame:
    # Spark also applies the rank limit before the shuffle, so a skewed symbol shuffles only a few rows per task.
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("polled_at"), desc("poll_id"))
    )
    return polls.withColumn("age", recency_rank).filter(col("age") <= limit).drop("age")


def build_chart_rows(polls: DataFrame, bars: int = CHART_BARS) -> DataFrame:
    """Build chart data per poll: its last bars, their indicators, and a marker if the last closed bar has a signal."""
    triggers = [strategy.trigger for strategy in LOGGING_STRATEGIES]
    evaluator = PollTailEvaluator(
        [*OHLCV_COLUMNS, *_CHART_INDICATORS, *triggers], range(bars)
    )
    rows = evaluator.measure(evaluator.shorten(polls)).selectExpr(
        "symbol",
        "ts",
        *OHLCV_COLUMNS,
        f"bars_after = {FORMING_BAR} AS is_forming",
        *_CHART_INDICATORS,
        *(
            f"IF(bars_after = {LAST_CLOSED_BAR}, {trigger}, '') AS {trigger}"
            for trigger in triggers
        ),
    )
    return rows.withColumn(
        "marker_price",
        when(concat(*triggers) != "", _MARKER_PRICE_FACTOR * col("close")),
    )


def coverage_report(decoded_polls: DataFrame) -> DataFrame:
    """Count each symbol's polls, failed polls, tested closed bars, repeat tests and missed closed bars."""
    start_times = stage(
        decoded_polls.selectExpr(
            "poll_id", "symbol", "CAST(klines.millis AS ARRAY<BIGINT>) AS starts"
        )
    )
    per_symbol = (
        start_times.selectExpr(
            "poll_id", "symbol", "try_element_at(starts, -2) AS tested"
        )
        .distinct()
        .groupBy("symbol")
        .agg(
            count("*").alias("polls"),
            count("tested").alias("usable_polls"),
            F.min("tested").alias("first_tested"),
            F.max("tested").alias("last_tested"),
        )
    )
    closed_bars = (
        start_times.selectExpr(
            "symbol",
            "try_element_at(starts, -2) AS tested",
            "explode_outer(starts) AS start",
        )
        .filter("start IS NULL OR start <= tested")
        .groupBy("symbol", "start")
        .agg(expr("any(start = tested) AS was_tested"))
    )
    counts = (
        attach(closed_bars, per_symbol, ["symbol"], spread_by="start")
        .groupBy(*per_symbol.columns)
        .agg(
            expr("count_if(was_tested) AS tested_bars"),
            expr("count_if(NOT was_tested AND start >= first_tested) AS missed_bars"),
        )
    )
    return counts.selectExpr(
        "symbol",
        "polls",
        "polls - usable_polls AS failed_polls",
        "tested_bars",
        "usable_polls - tested_bars AS repeat_tests",
        "missed_bars",
        "timestamp_millis(first_tested) AS first_ts",
        "timestamp_millis(last_tested) AS last_ts",
    )
