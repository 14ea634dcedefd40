"""Jobs that backtest rules and strategies against the next bar's return."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.rules import STRATEGIES
from wickline.jobs import job
from wickline.operators.bars import get_latest_bars, resample_many
from wickline.operators.scorecards import (
    ACCURACY_TEXT,
    RELAXED_COMBOS,
    RELAXED_RULES,
    SCORE_COLUMNS,
    STANDARD_SCORECARDS,
    STRICT_COMBOS,
    STRICT_RULES,
    Scorecard,
    accuracy_by_month,
    backtest,
    backtest_widths,
    relax_spike_rule,
    score_spike_settings,
    score_strategies,
    search_combinations,
)
from wickline.operators.upkeep import BarArchive
from wickline.plans.bars import five_minute_bars, load_bar_files, merge_file_bars
from wickline.sources.scratch import stage
from wickline.sources.storage import Store
from wickline.sources.tables import MINUTE_BARS, TableSelection


def _write_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    card: Scorecard,
    *labels: str
) -> DataFrame:
    scores_df = backtest(MINUTE_BARS.read(spark, data_dir), [card])
    output_df = scores_df.selectExpr(
        "symbol", *labels, "strategy", *SCORE_COLUMNS, ACCURACY_TEXT
    )
    return Store(spark, out_dir, card.name).write(card.name, output_df)


@job
def backtest_strict_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each strict rule's signal count and next-bar accuracy per symbol to ``strict_rules``."""
    return _write_scores(spark, data_dir, out_dir, STRICT_RULES, "entry_no AS rule_no")


@job
def backtest_relaxed_rules(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each relaxed rule's signal count and next-bar accuracy per symbol to ``relaxed_rules``."""
    return _write_scores(spark, data_dir, out_dir, RELAXED_RULES, "entry_no AS rule_no")


@job
def backtest_strict_combos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-symbol scores for five OR combinations of the strict rules to ``strict_combos``."""
    return _write_scores(spark, data_dir, out_dir, STRICT_COMBOS)


@job
def backtest_relaxed_combos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write per-symbol scores for five OR combinations of the relaxed rules to ``relaxed_combos``."""
    return _write_scores(spark, data_dir, out_dir, RELAXED_COMBOS)


@job
def backtest_timeframes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    widths: Sequence[int] = (5, 15, 60, 240, 1440),
    symbols: Sequence[str] | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Write all four scorecards for each timeframe in ``widths`` (in minutes) to ``timeframe_scorecards``.

    The date range only limits which bars are scored: earlier bars still warm up the indicators, and later bars
    still provide forward returns.
    """
    raw_df = MINUTE_BARS.read(spark, data_dir).filter(
        TableSelection(data_dir, symbols).condition(None)
    )
    bars = stage(resample_many(get_latest_bars(raw_df), sorted(set(widths))))
    scores_df = backtest_widths(
        bars,
        STANDARD_SCORECARDS,
        TableSelection(data_dir, None, since, until).condition("ts"),
    )
    output_df = scores_df.select(
        "symbol",
        "width_minutes",
        "scorecard",
        "strategy",
        "tested_bars",
        *SCORE_COLUMNS
    )
    return Store(spark, out_dir, "backtest_timeframes").write(
        "timeframe_scorecards", output_df
    )


@job
def research_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV files, merge them into the archive, and write all four scorecards to ``scorecards``.

    ``out_dir`` identifies the run: rerunning with the same directory skips completed stages.
    """
    store = Store(spark, out_dir, "research_run")
    if not store.is_complete("file_bars"):
        load_bar_files(spark, data_dir, store.folder)
    if not store.is_complete("merged"):
        merge_file_bars(store, data_dir, store.read("file_bars"))
        store.mark_complete("merged")
    if not store.is_complete("scorecards"):
        scores_df = backtest(BarArchive(store).bars(), STANDARD_SCORECARDS)
        store.write(
            "scorecards",
            scores_df.select("symbol", "scorecard", "strategy", *SCORE_COLUMNS),
        )
    return store.read("scorecards")


@job
def strategy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each live strategy's directional accuracy on 5-minute bars."""
    return score_strategies(five_minute_bars(spark, data_dir), STRATEGIES)


@job
def rule_accuracy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's monthly accuracy across all symbols to show its stability over time."""
    families = [
        replace(STRICT_RULES, name="strict"),
        replace(RELAXED_RULES, name="relaxed"),
    ]
    monthly_df = accuracy_by_month(MINUTE_BARS.read(spark, data_dir), families)
    return monthly_df.withColumnsRenamed({"scorecard": "family", "entry_no": "rule_no"})


@job
def combo_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all 31 OR combinations of each rule family per symbol, counting only hits from their own member rules."""
    return search_combinations(MINUTE_BARS.read(spark, data_dir))


@job
def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the volatility-spike rule on a grid of 72 settings between its relaxed and strict thresholds."""
    param_grid = [
        {"atr_pct": atr_pct, "volume_pct": volume_pct, "rsi_max": rsi_max}
        for atr_pct in (110, 120, 130)
        for volume_pct in (120, 130, 140, 150)
        for rsi_max in range(30, 36)
    ]
    return score_spike_settings(MINUTE_BARS.read(spark, data_dir), param_grid).drop(
        "tested_bars"
    )


@job
def rule_relaxation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relax the volatility-spike rule's thresholds per symbol until it fires on 2 percent of the bars."""
    return relax_spike_rule(MINUTE_BARS.read(spark, data_dir))
