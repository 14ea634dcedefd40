"""Batch jobs that process raw poll responses ingested from the exchange."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.functions.features import FEATURE_FORMULAS, MODELS, feature_names
from wickline.functions.scalars import format_percent
from wickline.jobs import job
from wickline.models.classifier import BoostingParams
from wickline.operators.joins import attach
from wickline.operators.polls import (
    FORMING_BAR,
    LAST_CLOSED_BAR,
    PollTailEvaluator,
    build_chart_rows,
    coverage_report,
    get_latest_valid_polls,
)
from wickline.plans.models import build_combined_scorer
from wickline.sources.klines import decode_polls, explode_klines
from wickline.sources.scratch import stage
from wickline.sources.storage import Store
from wickline.sources.tables import KLINE_POLLS


@job
def decode_klines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes the bars of every valid poll to ``klines``, and quarantines invalid polls in ``rejected_polls``."""
    store = Store(spark, out_dir, "decode_klines")
    polls = KLINE_POLLS.read(spark, data_dir)
    bars = explode_klines(decode_polls(polls, each_once=True)).withColumn(
        "is_forming", col("bars_after") == FORMING_BAR
    )
    klines = store.write("klines", bars.drop("bars_after"))
    rejected_ids = (
        polls.select("poll_id")
        .distinct()
        .join(klines.filter("is_forming"), "poll_id", "left_anti")
    )
    store.write(
        "rejected_polls",
        attach(
            polls, rejected_ids, ["poll_id"], "left_semi", spread_by=None
        ).distinct(),
    )
    return klines


@job
def dashboard_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrites the chart table ``dashboard_snapshot`` with the last 50 bars of each symbol's latest valid poll."""
    chart_rows = build_chart_rows(
        get_latest_valid_polls(KLINE_POLLS.read(spark, data_dir))
    )
    return Store(spark, out_dir, "dashboard_snapshot").write(
        "dashboard_snapshot", chart_rows
    )


@job
def dashboard_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_missing: bool = False,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Overwrites ``dashboard_snapshot`` and the model probabilities in ``dashboard_scores`` from the same polls.

    The bearish model scores each symbol's forming bar, and the bullish model scores its last closed bar.
    """
    store = Store(spark, out_dir, "dashboard_scores")
    score = build_combined_scorer(store, data_dir, train_missing, boosting)
    polls = stage(get_latest_valid_polls(KLINE_POLLS.read(spark, data_dir)))
    evaluator = PollTailEvaluator(
        feature_names(MODELS), (FORMING_BAR, LAST_CLOSED_BAR), FEATURE_FORMULAS
    )
    scored = stage(score(evaluator.measure(evaluator.shorten(polls))))

    def select_bar_scores(
        bars_after: int, prefix: str, indicator: str, key: str, arrow: str
    ) -> DataFrame:
        label_expr = f"IF(p_signal_{key} IS NULL, NULL, concat('P{arrow}=', {format_percent(f'p_signal_{key}')}))"
        value_exprs = (
            f"{name} AS {prefix}_{name}" for name in ("ts", "close", indicator)
        )
        bars = scored.filter(col("bars_after") == bars_after)
        return bars.selectExpr(
            "symbol",
            "poll_id",
            *value_exprs,
            f"p_signal_{key}",
            f"{label_expr} AS label_{key}",
        )

    forming = select_bar_scores(FORMING_BAR, "forming", "rsi", "24", "↓")
    closed = select_bar_scores(LAST_CLOSED_BAR, "closed", "macd_hist", "25", "↑")
    store.write("dashboard_snapshot", build_chart_rows(polls))
    return store.write("dashboard_scores", forming.join(closed, ["symbol", "poll_id"]))


@job
def poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports polling coverage: failed polls, bars evaluated more than once, and missed bars, whose signals were lost."""
    return coverage_report(decode_polls(KLINE_POLLS.read(spark, data_dir)))
