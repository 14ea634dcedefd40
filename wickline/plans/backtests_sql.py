"""Reference SQL queries for the jobs in ``backtests``."""

from wickline.operators.series_sql import (
    FIVE_MINUTES_SQL,
    MINUTES_SQL,
    enriched_bars_sql,
    resampled_sql,
    scores_sql,
    strategy_entries_sql,
)
from wickline.plans.bars_sql import MERGED_BARS_SQL

_ENRICHED_BARS = enriched_bars_sql(MINUTES_SQL)
_ACCURACY_TEXT = "coalesce(printf('%.2f%%', round_even(10000 * hits / nullif(signal_count, 0), 0) / 100), 'N/A')"
_SCORES = scores_sql(
    "list_has_any(fired, members)",
    "list_has_any(list_intersect(fired, judges), [[2, 5], [], [1, 3, 4]][sign(next_return) + 2])",
)
_SPIKE_SCORES = scores_sql(
    "100 * atr > atr_pct * mean_atr AND 100 * volume > volume_pct * volume_ma20 AND rsi < rsi_max",
    "next_return > 0",
)


def _entries_sql(enriched_bars: str) -> str:
    """Build a subquery with one row per bar and entry of the four standard scorecards."""
    return f"""(
    SELECT *, list_where([1, 2, 3, 4, 5], flags) AS fired,
        IF(single, [rule_no], [[1, 3], [2, 5], [2, 4], [3, 4], [1, 2, 4]][rule_no]) AS members,
        IF(single, [rule_no], [1, 2, 3, 4, 5]) AS judges,
        IF(single,
            ['RSI Divergence + Hammer', 'MACD Flip + ShootingStar', 'Bollinger Rebound + RSI + Engulfing',
             'ATR Spike + Volume Surge + RSI<30', 'RSI>70 + MACD Cross + BearishEngulfing'][rule_no],
            'Strategy ' || array_to_string(members, ' + ') || IF(scorecard = 'strict_combos', ' (strict)', '')
        ) AS strategy
    FROM (
        SELECT *, scorecard LIKE '%rules' AS single, unnest([1, 2, 3, 4, 5]) AS rule_no FROM (
            SELECT symbol, ts, next_return,
                unnest(['strict_rules', 'strict_combos', 'relaxed_rules', 'relaxed_combos']) AS scorecard,
                unnest([strict[:4] || [turned AND rsi > 70], strict[:4] || [turned AND rsi > 70],
                    relaxed[:4] || [turned AND rsi > 65],
                    [(rsi_rose AND hammer = 100) IS TRUE] || relaxed[2:4] || [turned AND rsi > 65]]) AS flags
            FROM (SELECT *, (macd_hist < 0 AND engulfing = 100) IS TRUE AS turned FROM {enriched_bars}))))"""


def _scorecard_sql(name: str, label_columns: str) -> str:
    return f"""SELECT symbol, {label_columns}, {_SCORES}, {_ACCURACY_TEXT} AS accuracy_text
        FROM {_entries_sql(_ENRICHED_BARS)} WHERE scorecard = '{name}' GROUP BY symbol, {label_columns}"""


STRICT_RULES_SQL = _scorecard_sql("strict_rules", "rule_no, strategy")
RELAXED_RULES_SQL = _scorecard_sql("relaxed_rules", "rule_no, strategy")
STRICT_COMBOS_SQL = _scorecard_sql("strict_combos", "strategy")
RELAXED_COMBOS_SQL = _scorecard_sql("relaxed_combos", "strategy")

ALL_SCORECARDS_SQL = f"""
    SELECT symbol, scorecard, strategy, {_SCORES}
    FROM {_entries_sql(enriched_bars_sql(f"({MERGED_BARS_SQL})"))} GROUP BY symbol, scorecard, strategy"""

TIMEFRAME_SCORECARDS_SQL = " UNION ALL ".join(
    f"""SELECT symbol, {width} AS width_minutes, scorecard, strategy, count(next_return) AS tested_bars, {_SCORES}
    FROM {_entries_sql(enriched_bars_sql(resampled_sql(MINUTES_SQL, width)))} GROUP BY symbol, scorecard, strategy"""
    for width in (5, 15, 60, 240, 1440)
)

STRATEGY_SCORECARD_SQL = f"""
    SELECT symbol, strategy, {scores_sql("signal != 0", "signal * next_return > 0")},
        avg(next_return) FILTER (signal != 0) AS mean_return
    FROM {strategy_entries_sql(enriched_bars_sql(FIVE_MINUTES_SQL))} GROUP BY symbol, strategy"""

MONTHLY_ACCURACY_SQL = f"""
    SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month_start,
        split_part(scorecard, '_', 1) AS family, rule_no, count(DISTINCT symbol) AS symbols, {_SCORES}
    FROM {_entries_sql(_ENRICHED_BARS)} WHERE single AND flags[rule_no] AND next_return IS NOT NULL GROUP BY 1, 2, 3"""

COMBINATION_RANKING_SQL = f"""
    SELECT *, CAST(row_number() OVER (
        PARTITION BY symbol, family ORDER BY accuracy DESC NULLS LAST, signal_count DESC, members) AS INTEGER) AS place
    FROM (
        SELECT symbol, family, array_to_string(judges, '+') AS members, {_SCORES} FROM (
            SELECT *, judges AS members FROM (
                SELECT *,
                    unnest([[n FOR n IN range(1, 6) IF bits >> (n - 1) & 1 = 1] FOR bits IN range(1, 32)]) AS judges
                FROM (
                    SELECT symbol, next_return, unnest(['strict', 'relaxed']) AS family,
                        list_where([1, 2, 3, 4, 5], unnest([strict, relaxed])) AS fired
                    FROM {_ENRICHED_BARS})))
        GROUP BY symbol, family, judges)"""

THRESHOLD_SWEEP_SQL = f"""
    SELECT symbol, atr_pct, volume_pct, rsi_max, {_SPIKE_SCORES} FROM (
        SELECT *, unnest([30, 31, 32, 33, 34, 35]) AS rsi_max FROM (
            SELECT *, unnest([120, 130, 140, 150]) AS volume_pct FROM (
                SELECT *, unnest([110, 120, 130]) AS atr_pct FROM {_ENRICHED_BARS})))
    GROUP BY symbol, atr_pct, volume_pct, rsi_max"""

RELAXATION_SQL = f"""
    SELECT symbol, tested_bars, step_no, 50 * signal_count >= tested_bars AS reached, signal_count, hits, accuracy
    FROM (
        SELECT symbol, step_no, count(*) AS tested_bars, {_SPIKE_SCORES} FROM (
            SELECT *, 130 - 4 * step_no AS atr_pct, 150 - 6 * step_no AS volume_pct, 30 + step_no AS rsi_max FROM (
                SELECT *, CAST(unnest(range(16)) AS INTEGER) AS step_no
                FROM {_ENRICHED_BARS} WHERE bar_no >= 33 AND bars_after > 0))
        GROUP BY symbol, step_no)
    WHERE reached OR step_no = 15 QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY step_no) = 1"""
