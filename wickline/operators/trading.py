"""Volume signals, and the positions, trades and balances of long/flat strategies based on them.

A strategy is long exactly when its latest signal was a buy, and its balance compounds the returns of the bars it
is long for. No per-bar loop is needed: positions are running aggregates and balances come from summed log returns.

The ``signals`` input must have symbol, ts, bar_no, bars_after, close, and a ``signal_<name>`` column for each
lowercased indicator name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    lag,
    last,
    lead,
    lit,
    ln,
    max_by,
    min_by,
    row_number,
    when,
)

from wickline.functions.scalars import literal, explode_rows, utc_date
from wickline.functions.volume import (
    MFI_QUANTILES,
    MFI_SIGNAL,
    STARTING_CASH,
    STRIDE,
    VOLUME_INDICATORS,
    volume_signal_formulas,
)
from wickline.operators.bars import BAR_KEY
from wickline.operators.joins import attach
from wickline.operators.ranks import quantiles
from wickline.operators.series import measure
from wickline.session import get_max_group_rows
from wickline.sources.scratch import stage

_LOG_GAIN = "IF(was_long_{0}, log_return, 0)"


def compute_volume_signals(
    bars: DataFrame, also: Sequence[str] = (), stride: int = STRIDE
) -> DataFrame:
    """Compute each bar's money flow index and the four volume signals that need no thresholds."""
    formulas = volume_signal_formulas(stride)
    return measure(
        bars, ["bar_no", "bars_after", "close", "mfi", *formulas, *also], formulas
    )


def fit_mfi_thresholds(enriched_bars: DataFrame) -> DataFrame:
    """Compute the ``mfi_low`` and ``mfi_high`` quantiles per symbol, with the sample size in ``value_count``."""
    return quantiles(enriched_bars, "mfi", MFI_QUANTILES)


def apply_mfi_thresholds(
    enriched_bars: DataFrame, thresholds: DataFrame, symbol_count: int | None = None
) -> DataFrame:
    """Join each symbol's thresholds and add ``signal_mfi``, which is 0 for symbols without thresholds.

    If the thresholds are already materialized, pass ``symbol_count`` to avoid staging a copy.
    """
    lookup = thresholds.select("symbol", *MFI_QUANTILES)
    with_thresholds = attach(
        enriched_bars, lookup, ["symbol"], "left", lookup_rows=symbol_count
    )
    return with_thresholds.withColumn("signal_mfi", expr(MFI_SIGNAL))


def compute_positions(
    signals: DataFrame, indicators: Sequence[str] = VOLUME_INDICATORS
) -> DataFrame:
    """Return ``long_<name>`` flags indicating whether each strategy is long after each bar."""
    return _simulate_trading(signals, indicators).select(
        *BAR_KEY, *_exprs_per_indicator(indicators, "long_{0}")
    )


def trades(
    signals: DataFrame, indicators: Sequence[str] = VOLUME_INDICATORS
) -> DataFrame:
    """Return all buys and sells, numbered per symbol and indicator. Each sell includes the return since entry."""
    return _extract_trades(
        stage(
            _simulate_trading(
                _filter_signal_or_last_bars(signals, indicators), indicators
            ).drop("log_return")
        ),
        indicators,
    )


def balances(
    signals: DataFrame,
    indicators: Sequence[str] = VOLUME_INDICATORS,
    cash: float = STARTING_CASH,
) -> DataFrame:
    """Return trade counts and final balance per symbol and indicator, valuing open positions at the last close."""
    return _aggregate_balances(
        _simulate_trading(_filter_signal_or_last_bars(signals, indicators), indicators),
        indicators,
        cash,
    )


def compute_trades_and_balances(
    signals: DataFrame,
    indicators: Sequence[str] = VOLUME_INDICATORS,
    cash: float = STARTING_CASH,
) -> tuple[DataFrame, DataFrame]:
    """Compute both ``trades`` and ``balances`` from a single simulation."""
    positions = stage(
        _simulate_trading(_filter_signal_or_last_bars(signals, indicators), indicators)
    )
    return _extract_trades(positions, indicators), _aggregate_balances(
        positions, indicators, cash
    )


def _extract_trades(positions: DataFrame, indicators: Sequence[str]) -> DataFrame:
    change_expr = _unpivot_indicators(
        indicators,
        lambda key: {
            "buys": f"long_{key}",
            "is_trade": f"long_{key} != was_long_{key}",
        },
    )
    position_changes = positions.selectExpr(
        *BAR_KEY, "chunk", "close AS price", change_expr
    )
    executed_trades = (
        position_changes.filter("is_trade")
        .withColumn("trades", lit(1).cast("long"))
        .drop("is_trade")
    )
    series_keys = ["symbol", "indicator"]
    cumulative_window = _chunk_window(series_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    entry_price = lag("price").over(_chunk_window(series_keys))
    numbered_trades = _add_carryover_rows(
        executed_trades, series_keys, latest=["price"], totals=["trades"]
    ).select(
        *series_keys,
        F.sum("trades").over(cumulative_window).alias("trade_no"),
        "ts",
        expr("IF(buys, 'buy', 'sell') AS side"),
        "price",
        when(~col("buys"), (col("price") - entry_price) / entry_price).alias(
            "trade_return"
        ),
    )
    return numbered_trades.filter("ts IS NOT NULL")


def _aggregate_balances(
    positions: DataFrame, indicators: Sequence[str], cash: float
) -> DataFrame:
    totals = positions.groupBy("symbol").agg(
        *_exprs_per_indicator(indicators, f"sum({_LOG_GAIN}) AS log_equity_{{0}}"),
        *_exprs_per_indicator(
            indicators, "count_if(long_{0} AND NOT was_long_{0}) AS buys_{0}"
        ),
        *_exprs_per_indicator(
            indicators, "count_if(was_long_{0} AND NOT long_{0}) AS sells_{0}"
        ),
    )
    summary_expr = _unpivot_indicators(
        indicators,
        lambda key: {
            "final_balance": f"{literal(cash)} * exp(log_equity_{key})",
            "buy_count": f"buys_{key}",
            "sell_count": f"sells_{key}",
        },
    )
    return totals.selectExpr("symbol", summary_expr)


def compute_daily_equity(
    signals: DataFrame,
    indicators: Sequence[str] = VOLUME_INDICATORS,
    cash: float = STARTING_CASH,
) -> DataFrame:
    """Compute closing, peak and buy-and-hold equity per symbol, indicator and UTC day.

    The peak is the running maximum over all bars, not just daily closes. Log returns are first accumulated within
    each chunk, then each chunk's starting offset is derived from the daily aggregates.
    """
    chunk_window = (
        "OVER (PARTITION BY symbol, chunk ORDER BY ts ROWS UNBOUNDED PRECEDING)"
    )
    cumulative_window = (
        "OVER (PARTITION BY symbol ORDER BY trade_date, chunk ROWS UNBOUNDED PRECEDING)"
    )
    daily_chunk_stats = (
        _simulate_trading(signals, indicators)
        .select(
            "*",
            *_exprs_per_indicator(
                indicators, f"sum({_LOG_GAIN}) {chunk_window} AS risen_{{0}}"
            ),
        )
        .groupBy("symbol", "chunk", expr(f"{utc_date('ts')} AS trade_date"))
        .agg(
            min_by("close", "ts").alias("opening"),
            max_by("close", "ts").alias("last_close"),
            *_exprs_per_indicator(indicators, f"sum({_LOG_GAIN}) AS gain_{{0}}"),
            *_exprs_per_indicator(
                indicators, "max(risen_{0}) - max_by(risen_{0}, ts) AS off_peak_{0}"
            ),
        )
    )
    daily_stats = (
        daily_chunk_stats.select(
            "*",
            *_exprs_per_indicator(
                indicators, f"sum(gain_{{0}}) {cumulative_window} AS closing_{{0}}"
            ),
        )
        .select(
            "*",
            *_exprs_per_indicator(
                indicators,
                f"greatest(max(closing_{{0}} + off_peak_{{0}}) {cumulative_window}, 0) AS peak_{{0}}",
            ),
        )
        .withColumn("first_close", expr(f"first(opening) {cumulative_window}"))
        .withColumn(
            "next_date",
            lead("trade_date").over(
                Window.partitionBy("symbol").orderBy("trade_date", "chunk")
            ),
        )
        .filter("NOT next_date <=> trade_date")
    )
    equity_expr = _unpivot_indicators(
        indicators,
        lambda key: {
            "trade_date": "trade_date",
            "equity": f"{literal(cash)} * exp(closing_{key})",
            "peak_equity": f"{literal(cash)} * exp(peak_{key})",
            "hold_equity": f"{literal(cash)} * last_close / first_close",
        },
    )
    return daily_stats.selectExpr("symbol", equity_expr)


def get_top_balances(
    summary: DataFrame, top_n: int = 3, indicators: Sequence[str] = VOLUME_INDICATORS
) -> DataFrame:
    """Return each symbol's ``top_n`` balances. Ties (relative tolerance 1e-9) follow the order of ``indicators``."""
    balance_window = Window.partitionBy("symbol").orderBy(desc("final_balance"))
    is_new_tier = col("final_balance") < lag("final_balance").over(balance_window) * (
        1 - 1e-9
    )
    rank_window = Window.partitionBy("symbol").orderBy(
        "tier", array_position(lit(list(indicators)), col("indicator"))
    )
    return (
        summary.withColumn("opens_tier", is_new_tier)
        .withColumn("tier", count_if("opens_tier").over(balance_window))
        .select(
            "symbol",
            row_number().over(rank_window).alias("place"),
            "indicator",
            "final_balance",
        )
        .filter(col("place") <= top_n)
    )


def _filter_signal_or_last_bars(
    signals: DataFrame, indicators: Sequence[str]
) -> DataFrame:
    """Keep only bars that can affect a balance: those with a signal and the last bar of each series."""
    return signals.filter(
        " OR ".join(
            ["bars_after = 0", *(f"signal_{name.lower()} != 0" for name in indicators)]
        )
    )


def _simulate_trading(signals: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """Simulate trading each signal at the close, using the full balance with no fees, from the second bar on.

    Adds ``log_return``, ``was_long_<name>`` and ``long_<name>`` to each bar. Chunks are derived from the existing
    ``bar_no``, so no counting pass is needed and the bars are shuffled only once.
    """
    chunk = expr(f"bar_no DIV {get_max_group_rows(signals.sparkSession)} AS chunk")
    target_positions = _exprs_per_indicator(
        indicators,
        "IF(bar_no > 0 AND signal_{0} != 0, signal_{0} = 1, NULL) AS call_{0}",
    )
    bars = signals.select(*BAR_KEY, chunk, "close", *target_positions)
    with_carryover = _add_carryover_rows(
        bars, ["symbol"], latest=bars.drop(*BAR_KEY, "chunk").columns
    )
    preceding_window = _chunk_window(["symbol"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    columns = {
        "log_return": ln(col("close") / lag("close").over(_chunk_window(["symbol"])))
    }
    for key in map(str.lower, indicators):
        was_long = columns[f"was_long_{key}"] = (
            last(f"call_{key}", True).over(preceding_window).eqNullSafe(True)
        )
        columns[f"long_{key}"] = coalesce(f"call_{key}", was_long)
    return (
        with_carryover.withColumns(columns)
        .filter("ts IS NOT NULL")
        .select(*BAR_KEY, "chunk", "close", *columns)
    )


def _add_carryover_rows(
    df: DataFrame,
    series_keys: Sequence[str],
    latest: Sequence[str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Prepend a row with null ts to each chunk to carry over state from earlier chunks.

    The row holds the last non-null value of each ``latest`` column and the sum of each ``totals`` column.
    """
    chunk_summaries = df.groupBy(*series_keys, "chunk").agg(
        *(
            expr(f"max_by({name}, IF({name} IS NULL, NULL, ts)) AS {name}")
            for name in latest
        ),
        *(F.sum(name).alias(name) for name in totals),
    )
    preceding_window = (
        Window.partitionBy(*series_keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_columns = {
        name: last(name, True).over(preceding_window) for name in latest
    }
    carryover_columns |= {name: F.sum(name).over(preceding_window) for name in totals}
    return df.unionByName(
        chunk_summaries.withColumns(carryover_columns), allowMissingColumns=True
    )


def _chunk_window(series_keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*series_keys, "chunk").orderBy("ts")


def _exprs_per_indicator(indicators: Sequence[str], template: str) -> list[Column]:
    return [expr(template.format(name.lower())) for name in indicators]


def _unpivot_indicators(
    indicators: Sequence[str], build_columns: Callable[[str], dict[str, str]]
) -> str:
    return explode_rows(
        [
            {"indicator": literal(name), **build_columns(name.lower())}
            for name in indicators
        ]
    )
