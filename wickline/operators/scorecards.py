"""Next-bar backtests: how often a signal fires, and how often it predicts the direction of the next close.

Bars are first aggregated into counts by condition values and next move. Any number of rules, combinations or
threshold settings can then be scored against that small aggregate without rescanning the bars.
"""

import itertools
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr, row_number, split, try_divide

from wickline.functions.patterns import PATTERNS
from wickline.functions.rules import (
    BEARISH,
    BULLISH,
    FAMILIES,
    RuleFamily,
    Strategy,
    atr_spike,
    relaxed_rules,
    rule_bits,
    rule_mask,
    side_bits,
    strict_rules,
    volume_surge,
)
from wickline.functions.scalars import (
    bit_mask,
    literal,
    format_percent,
    explode_rows,
    utc_date,
)
from wickline.operators.bars import OHLCV_COLUMNS
from wickline.operators.series import FORMULA_CATALOG, measure

SCORE_COLUMNS = ("signal_count", "hits", "accuracy")
ACCURACY_TEXT = (
    format_percent("try_divide(CAST(hits AS DECIMAL(20, 0)), signal_count)")
    + " AS accuracy_text"
)

# Scorecard display names for rules 1 to 5, shared by both families.
RULE_NAMES = (
    "RSI Divergence + Hammer",
    "MACD Flip + ShootingStar",
    "Bollinger Rebound + RSI + Engulfing",
    "ATR Spike + Volume Surge + RSI<30",
    "RSI>70 + MACD Cross + BearishEngulfing",
)
# The OR combinations of rules that the standard scorecards test.
COMBINATIONS = ((1, 3), (2, 5), (2, 4), (3, 4), (1, 2, 4))


def count_by_conditions(bars: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Count ``bars`` by symbol, condition values and ``next_move``, which is null on a series' last bar."""
    group_columns = [*conditions, "next_move"]
    return (
        measure(bars, group_columns, conditions)
        .groupBy("symbol", *group_columns)
        .agg(F.count("*").alias("bars"))
    )


def score(
    bar_counts: DataFrame,
    candidates: Sequence[Mapping[str, str | int]],
    fires: str,
    hits: str,
    by: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Compute ``tested_bars`` and ``SCORE_COLUMNS`` per group and candidate, including candidates that never fire.

    A candidate is a row of constants. The SQL predicates ``fires`` and ``hits`` can reference both its columns and
    those of ``bar_counts``.
    """
    return (
        bar_counts.selectExpr(
            "*",
            explode_rows(
                [
                    {name: literal(value) for name, value in row.items()}
                    for row in candidates
                ]
            ),
        )
        .withColumn("bars", expr("IF(next_move IS NULL, 0, bars)"))
        .groupBy(*by, *candidates[0])
        .agg(
            expr("sum(bars) AS tested_bars"),
            expr(f"sum(IF({fires}, bars, 0)) AS signal_count"),
            expr(f"sum(IF(({fires}) AND ({hits}), bars, 0)) AS hits"),
        )
        .withColumn("accuracy", try_divide("hits", "signal_count"))
    )


@dataclass(frozen=True)
class Scorecard:
    """Named OR combinations of a family's rules. A single rule is a combination with one member.

    A combination that fires counts as a hit if one of its members predicted the next move. With ``credits_all``,
    a correct prediction from any rule in the family counts.
    """

    name: str
    rules: RuleFamily
    combinations: Mapping[str, Sequence[int]]
    credits_all: bool = False

    def candidates(self) -> list[dict[str, str | int]]:
        """Return one row per combination, with bitmasks of its members and the rules credited for a rise or fall."""
        rows = []
        for entry_no, (strategy, members) in enumerate(
            self.combinations.items(), start=1
        ):
            credited_bits = rule_bits(
                [rule.number for rule in self.rules] if self.credits_all else members
            )
            rows.append(
                {
                    "scorecard": self.name,
                    "entry_no": entry_no,
                    "strategy": strategy,
                    "member_bits": rule_bits(members),
                    "rise_bits": credited_bits & side_bits(self.rules, BULLISH),
                    "fall_bits": credited_bits & side_bits(self.rules, BEARISH),
                }
            )
        return rows


def _named_combinations(suffix: str = "") -> dict[str, Sequence[int]]:
    return {
        f"Strategy {' + '.join(map(str, members))}{suffix}": members
        for members in COMBINATIONS
    }


# The standard scorecards test rule 5 on a bullish engulfing candle but score it as bearish. In the relaxed
# combinations, rule 1 requires only one RSI increase. ``search_combinations`` uses the live rule definitions.
_SINGLE_RULES = {name: (number,) for number, name in enumerate(RULE_NAMES, start=1)}
STRICT_RULES = Scorecard(
    "strict_rules", strict_rules(rule_5_engulfing=100), _SINGLE_RULES
)
RELAXED_RULES = Scorecard(
    "relaxed_rules", relaxed_rules(rule_5_engulfing=100), _SINGLE_RULES
)
STRICT_COMBOS = Scorecard(
    "strict_combos",
    STRICT_RULES.rules,
    _named_combinations(" (strict)"),
    credits_all=True,
)
RELAXED_COMBOS = Scorecard(
    "relaxed_combos",
    relaxed_rules(rule_5_engulfing=100, rsi_rises=1),
    _named_combinations(),
    credits_all=True,
)
STANDARD_SCORECARDS = (STRICT_RULES, RELAXED_RULES, STRICT_COMBOS, RELAXED_COMBOS)


def backtest(
    bars: DataFrame,
    scorecards: Sequence[Scorecard],
    periods: Mapping[str, str] | None = None,
    counted: str | None = None,
) -> DataFrame:
    """Score each scorecard's combinations per symbol in one pass. ``periods`` adds extra grouping columns.

    Bars that fail the ``counted`` predicate are not scored, but still contribute to the indicators and determine
    the previous bar's ``next_move``.
    """
    periods = dict(periods or {})
    conditions = {card.name: rule_mask(card.rules) for card in scorecards} | periods
    if counted:
        conditions["next_move"] = f"IF({counted}, {FORMULA_CATALOG['next_move']}, NULL)"
    bar_counts = count_by_conditions(bars, conditions)
    mask = f"CASE scorecard {' '.join(f'WHEN {literal(card.name)} THEN {card.name}' for card in scorecards)} END"
    return score(
        bar_counts,
        [row for card in scorecards for row in card.candidates()],
        fires=f"({mask} & member_bits) != 0",
        hits=f"({mask} & CASE next_move WHEN 1 THEN rise_bits WHEN -1 THEN fall_bits END) != 0",
        by=["symbol", *periods],
    )


def backtest_widths(
    bars: DataFrame, scorecards: Sequence[Scorecard], counted: str | None = None
) -> DataFrame:
    """Run ``backtest`` on several bar widths in one pass, with one series per symbol and ``width_minutes``."""
    series = bars.selectExpr(
        "concat(width_minutes, ' ', symbol) AS symbol", "ts", *OHLCV_COLUMNS
    )
    key_parts = split("symbol", " ", 2)
    scores = backtest(series, scorecards, counted=counted)
    return scores.withColumns(
        {"width_minutes": key_parts[0].cast("int"), "symbol": key_parts[1]}
    )


def accuracy_by_month(bars: DataFrame, scorecards: Sequence[Scorecard]) -> DataFrame:
    """Aggregate scores by UTC month and count the ``symbols`` that fired. Entries with no signals are omitted."""
    symbol_scores = backtest(
        bars, scorecards, {"month_start": f"trunc({utc_date('ts')}, 'month')"}
    )
    return (
        symbol_scores.filter("signal_count > 0")
        .groupBy("month_start", "scorecard", "entry_no")
        .agg(
            F.count("*").alias("symbols"),
            F.sum("signal_count").alias("signal_count"),
            F.sum("hits").alias("hits"),
        )
        .withColumn("accuracy", try_divide("hits", "signal_count"))
    )


def search_combinations(bars: DataFrame) -> DataFrame:
    """Score every non-empty subset of each family's rules and rank the subsets per symbol and family."""
    scorecards = []
    for name, family in FAMILIES.items():
        rule_numbers = [rule.number for rule in family]
        subsets = (
            subset
            for size in rule_numbers
            for subset in itertools.combinations(rule_numbers, size)
        )
        scorecards.append(
            Scorecard(
                name, family, {"+".join(map(str, subset)): subset for subset in subsets}
            )
        )
    scores = backtest(bars, scorecards).selectExpr(
        "symbol", "scorecard AS family", "strategy AS members", *SCORE_COLUMNS
    )
    rank_window = Window.partitionBy("symbol", "family").orderBy(
        desc("accuracy"), desc("signal_count"), "members"
    )
    return scores.withColumn("place", row_number().over(rank_window))


def score_strategies(bars: DataFrame, strategies: Sequence[Strategy]) -> DataFrame:
    """Score each strategy per symbol. ``mean_return`` is the average next-bar return when the strategy fired."""
    enriched_bars = measure(
        bars, ["next_return", *(strategy.signal for strategy in strategies)]
    )
    unpivot_expr = explode_rows(
        [
            {"strategy": literal(strategy.name), "signal": strategy.signal}
            for strategy in strategies
        ]
    )
    return (
        enriched_bars.selectExpr("symbol", "next_return", unpivot_expr)
        .withColumn("fired_return", expr("IF(signal != 0, next_return, NULL)"))
        .groupBy("symbol", "strategy")
        .agg(
            F.count("fired_return").alias("signal_count"),
            expr("count_if(signal * fired_return > 0) AS hits"),
            avg("fired_return").alias("mean_return"),
        )
        .withColumn("accuracy", try_divide("hits", "signal_count"))
        .select("symbol", "strategy", *SCORE_COLUMNS, "mean_return")
    )


def score_spike_settings(
    bars: DataFrame, settings: Sequence[Mapping[str, int]], first_bar: int = 0
) -> DataFrame:
    """Score the volatility-spike rule for each setting of ``atr_pct``, ``volume_pct`` and ``rsi_max``.

    Bars are grouped by the strictest value of each threshold they satisfy. Bars before ``first_bar`` are excluded.
    """

    def build_level_expr(
        name: str, predicate: Callable[[int], str], descending: bool
    ) -> str:
        thresholds = sorted({setting[name] for setting in settings}, reverse=descending)
        return f"CASE {' '.join(f'WHEN {predicate(value)} THEN {value}' for value in thresholds)} END"

    conditions = {
        "atr_level": build_level_expr("atr_pct", atr_spike, descending=True),
        "volume_level": build_level_expr("volume_pct", volume_surge, descending=True),
        "rsi_level": build_level_expr("rsi_max", "rsi < {}".format, descending=False),
        "is_tested": f"bar_no >= {first_bar}",
    }
    fires = (
        "atr_level >= atr_pct AND volume_level >= volume_pct AND rsi_level <= rsi_max"
    )
    return score(
        count_by_conditions(bars, conditions).filter("is_tested"),
        settings,
        fires,
        hits="next_move = 1",
    )


def relax_spike_rule(
    bars: DataFrame, target_percent: int = 2, max_step: int = 15
) -> DataFrame:
    """Find each symbol's first relaxation step where the volatility-spike rule fires on ``target_percent`` of bars.

    If no step reaches the target, return ``max_step`` with ``reached`` set to false.
    """
    settings = [
        {
            "step_no": step,
            "atr_pct": 130 - 4 * step,
            "volume_pct": 150 - 6 * step,
            "rsi_max": 30 + step,
        }
        for step in range(max_step + 1)
    ]
    # The ATR moving average has the longest warm-up of the rule's inputs and is first available on bar 33.
    return (
        score_spike_settings(bars, settings, first_bar=33)
        .withColumn(
            "reached", expr(f"100 * signal_count >= {target_percent} * tested_bars")
        )
        .filter(f"tested_bars > 0 AND (reached OR step_no = {max_step})")
        .withColumn(
            "place", row_number().over(Window.partitionBy("symbol").orderBy("step_no"))
        )
        .filter("place = 1")
        .select("symbol", "tested_bars", "step_no", "reached", *SCORE_COLUMNS)
    )


def _count_by_patterns(bars: DataFrame) -> DataFrame:
    """Count bars by bitmasks of the patterns detected (``found``) and those predicting the next move (``correct``)."""
    return count_by_conditions(
        bars,
        {
            "found": bit_mask([f"{pattern.column} != 0" for pattern in PATTERNS]),
            "correct": bit_mask(
                [
                    f"{pattern.column} * {pattern.polarity} * next_move > 0"
                    for pattern in PATTERNS
                ]
            ),
        },
    )


def score_patterns(bars: DataFrame) -> DataFrame:
    """Score each candlestick pattern per symbol."""
    candidates = [
        {"pattern": pattern.name, "bit": 1 << index}
        for index, pattern in enumerate(PATTERNS)
    ]
    scores = score(
        _count_by_patterns(bars),
        candidates,
        fires="(found & bit) != 0",
        hits="(correct & bit) != 0",
    )
    return scores.select("symbol", "pattern", *SCORE_COLUMNS)


def prioritize_patterns(bars: DataFrame, min_signals: int = 20) -> DataFrame:
    """Build a decision list by greedily selecting the most accurate pattern on the bars not yet covered."""
    # Safe to collect: one row per combination of patterns and outcome, bounded by the 15 patterns, not input size.
    count_rows = (
        _count_by_patterns(bars)
        .filter("next_move IS NOT NULL")
        .groupBy("found", "correct")
        .sum("bars")
        .collect()
    )
    selected = []
    while True:
        signals, hits = Counter(), Counter()
        for (found_mask, correct_mask, count), index in itertools.product(
            count_rows, range(len(PATTERNS))
        ):
            signals[index] += count * (found_mask >> index & 1)
            hits[index] += count * (correct_mask >> index & 1)
        eligible = [
            index for index, count in signals.items() if count >= max(min_signals, 1)
        ]
        if not eligible:
            break
        best = min(
            eligible,
            key=lambda i: (
                -Fraction(hits[i], signals[i]),
                -signals[i],
                PATTERNS[i].name,
            ),
        )
        selected.append(
            (
                len(selected) + 1,
                PATTERNS[best].name,
                signals[best],
                hits[best],
                hits[best] / signals[best],
            )
        )
        count_rows = [row for row in count_rows if not row.found >> best & 1]
    schema = "round_no int, pattern string, signal_count bigint, hits bigint, accuracy double"
    return bars.sparkSession.createDataFrame(selected, schema)
