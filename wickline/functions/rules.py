"""Strict and relaxed families of the five trading rules, and the three live strategies built from them."""

from collections.abc import Iterable
from dataclasses import dataclass

from wickline.functions.formulas import Formulas, crossover, lagged
from wickline.functions.scalars import bit_mask, join_matching_labels

BULLISH, BEARISH = 1, -1
SIGNAL_TYPES = {BULLISH: "bullish", BEARISH: "bearish"}


@dataclass(frozen=True)
class Rule:
    """A per-bar condition, the direction it predicts, and its label in the signal log."""

    number: int
    side: int
    trigger: str
    condition: str

    def fired_in(self, mask: str) -> str:
        """Return a SQL predicate that tests this rule's bit in its family's ``rule_mask``."""
        return f"(({mask} & {rule_bits([self.number])}) != 0)"


RuleFamily = tuple[Rule, ...]


def rule_mask(family: RuleFamily) -> str:
    """Build a SQL bitmask of the rules that fire on a bar. A rule cannot fire during its indicators' warm-up."""
    return bit_mask([rule.condition for rule in family])


def rule_bits(rule_numbers: Iterable[int]) -> int:
    """Return the ``rule_mask`` bits for the given rule numbers."""
    return sum(1 << (number - 1) for number in rule_numbers)


def side_bits(family: RuleFamily, side: int) -> int:
    """Return the bitmask of the family's bullish or bearish rules."""
    return rule_bits(rule.number for rule in family if rule.side == side)


def atr_spike(percent: int | str) -> str:
    """Build a predicate for ATR above a percentage of its rolling mean. Integer percentages keep the boundary exact."""
    return f"100 * atr > {percent} * mean_atr"


def volume_surge(percent: int | str) -> str:
    """Build a predicate for volume above a percentage of its rolling mean."""
    return f"100 * volume > {percent} * volume_ma20"


def volatility_spike(atr_pct: int, volume_pct: int, rsi_max: int) -> str:
    """Build the predicate for rule 4: ATR and volume spike while the market is oversold."""
    return f"{atr_spike(atr_pct)} AND {volume_surge(volume_pct)} AND rsi < {rsi_max}"


def rsi_rising(num_bars: int) -> str:
    """Build a predicate for RSI rising on each of the last ``num_bars`` bars.

    RSI can only rise when the close does, so the close is checked too, to rule out rounding error.
    """
    conditions = (
        f"{lagged('change', lag)} > 0 AND {lagged('rsi', lag)} > rsi_lag{lag + 1}"
        for lag in range(num_bars)
    )
    return " AND ".join(conditions)


def strict_rules(rule_5_engulfing: int = -100) -> RuleFamily:
    """Return the strict rule family. Rule 1 never fires, because RSI cannot rise on a falling close."""
    return (
        Rule(
            1,
            BULLISH,
            "RSI Divergence + Hammer",
            f"{rsi_rising(1)} AND change < 0 AND hammer = 100",
        ),
        Rule(
            2,
            BEARISH,
            "MACD Flip + ShootingStar",
            "macd_crossing = -1 AND shooting_star = -100",
        ),
        Rule(
            3,
            BULLISH,
            "Bollinger Rebound + RSI + BullishEngulfing",
            "band_crossing = 1 AND rsi > 50 AND engulfing = 100",
        ),
        Rule(
            4,
            BULLISH,
            "ATR Spike + Volume Surge + RSI<30",
            volatility_spike(130, 150, 30),
        ),
        Rule(
            5,
            BEARISH,
            "RSI>70 + MACD Cross + BearishEngulfing",
            f"rsi > 70 AND macd_hist < 0 AND engulfing = {rule_5_engulfing}",
        ),
    )


def relaxed_rules(rule_5_engulfing: int = -100, rsi_rises: int = 2) -> RuleFamily:
    """Return the relaxed rule family, which uses looser thresholds and level comparisons instead of crossovers."""
    return (
        Rule(
            1,
            BULLISH,
            "RSI up 3 bars + Hammer",
            f"{rsi_rising(rsi_rises)} AND hammer = 100",
        ),
        Rule(
            2,
            BEARISH,
            "MACD < Signal + ShootingStar",
            "macd_hist < 0 AND shooting_star = -100",
        ),
        Rule(
            3,
            BULLISH,
            "Near Lower BB + RSI>45 + BullishEngulfing",
            "near_lower_band AND rsi > 45 AND engulfing = 100",
        ),
        Rule(4, BULLISH, "ATR↑ + Vol↑ + RSI<35", volatility_spike(110, 120, 35)),
        Rule(
            5,
            BEARISH,
            "RSI>65 + MACD<Signal + BearishEngulfing",
            f"rsi > 65 AND macd_hist < 0 AND engulfing = {rule_5_engulfing}",
        ),
    )


FAMILIES = {"strict": strict_rules(), "relaxed": relaxed_rules()}


def combined_flags(family: RuleFamily, mask: str) -> dict[str, str]:
    """Define ``bullish_combined`` (1 if any bullish rule fired) and ``bearish_combined`` (-1 for any bearish rule)."""
    return {
        f"{name}_combined": f"IF(({mask} & {side_bits(family, side)}) != 0, {side}, 0)"
        for side, name in SIGNAL_TYPES.items()
    }


@dataclass(frozen=True)
class Strategy:
    """A signal that fires when any of its labelled conditions is true."""

    name: str
    side: int
    conditions: dict[str, str]
    names_triggers: bool = True

    @property
    def signal(self) -> str:
        """Name of the column that holds the strategy's side when it fires, and 0 otherwise."""
        return "signal_" + self.name.replace("+", "")

    @property
    def trigger(self) -> str:
        """Name of the column that lists the labels of the matching conditions."""
        return "trigger_" + self.name.replace("+", "")

    @property
    def formulas(self) -> Formulas:
        """Formulas for the signal and trigger columns."""
        return {
            self.signal: f"IF({' OR '.join(self.conditions.values())}, {self.side}, 0)",
            self.trigger: (
                join_matching_labels(self.conditions, " + ")
                if self.names_triggers
                else "''"
            ),
        }


def _get_relaxed_conditions(*rule_numbers: int) -> dict[str, str]:
    return {
        f"Strategy {rule.number}": rule.condition
        for rule in FAMILIES["relaxed"]
        if rule.number in rule_numbers
    }


STRATEGY_34 = Strategy("3+4", BULLISH, _get_relaxed_conditions(3, 4))
# 2+5 uses bullish counterparts of rules 2 and 5, and 2+4 treats rule 4 as bearish.
STRATEGY_25 = Strategy(
    "2+5",
    BULLISH,
    {
        "Strategy 2": "macd_hist > 0 AND engulfing = 100",
        "Strategy 5": "rsi > 65 AND macd_hist > 0 AND engulfing = 100",
    },
)
STRATEGY_24 = Strategy(
    "2+4", BEARISH, _get_relaxed_conditions(2, 4), names_triggers=False
)

STRATEGIES = (STRATEGY_34, STRATEGY_25, STRATEGY_24)
LOGGING_STRATEGIES = (STRATEGY_34, STRATEGY_25)

SIGNALS: Formulas = {
    "near_lower_band": "100 * close < 101 * lower_band",
    **crossover("macd_crossing", "macd", "macd_signal"),
    **crossover("band_crossing", "close", "lower_band"),
    **crossover("ma_crossing", "ma5", "ma20"),
    **{f"{name}_mask": rule_mask(family) for name, family in FAMILIES.items()},
    **STRATEGY_34.formulas,
    **STRATEGY_25.formulas,
    **STRATEGY_24.formulas,
}
