"""Unpivot enriched bars to long format, with one row per pattern, rule, strategy or crossover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wickline.functions.patterns import PATTERNS
from wickline.functions.rules import FAMILIES, SIGNAL_TYPES, Strategy, combined_flags
from wickline.functions.scalars import join_matching_labels, literal, explode_rows

PATTERN_COLUMNS = [pattern.column for pattern in PATTERNS]
RULE_COLUMNS = ["close", *(f"{family}_mask" for family in FAMILIES)]
# Maps each reported pair of lines to the column that flags its crossovers.
LINE_PAIRS = {
    "macd_signal": "macd_crossing",
    "close_lower_band": "band_crossing",
    "ma5_ma20": "ma_crossing",
}


def direction(signal: str) -> str:
    """Return a SQL expression that maps a positive, negative or zero signal to 'UP', 'DOWN' or 'NONE'."""
    return f"CASE WHEN {signal} > 0 THEN 'UP' WHEN {signal} < 0 THEN 'DOWN' ELSE 'NONE' END"


def _element_at_index(values: Sequence[str | int]) -> str:
    """Return a SQL expression that selects an element of ``values`` by the ``index`` column."""
    return f"array({', '.join(map(literal, values))})[index]"


def unpivot_patterns(enriched_bars: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Return the code, signal and direction per bar and pattern, detected or not. Requires ``PATTERN_COLUMNS``."""
    pattern_codes = enriched_bars.selectExpr(
        *id_columns, f"posexplode(array({', '.join(PATTERN_COLUMNS)})) AS (index, code)"
    )
    return pattern_codes.selectExpr(
        *id_columns,
        f"{_element_at_index([pattern.name for pattern in PATTERNS])} AS pattern",
        "code",
        f"int(sign(code)) * {_element_at_index([pattern.polarity for pattern in PATTERNS])} AS signal",
    ).withColumn("direction", expr(direction("signal")))


def unpivot_crossovers(enriched_bars: DataFrame) -> DataFrame:
    """Return one row per bar and line pair with a crossover. Requires the columns in ``LINE_PAIRS``."""
    return (
        enriched_bars.selectExpr(
            "symbol",
            "ts",
            f"posexplode(array({', '.join(LINE_PAIRS.values())})) AS (index, side)",
        )
        .filter("side != 0")
        .selectExpr(
            "symbol",
            "ts",
            f"{_element_at_index(list(LINE_PAIRS))} AS line_pair",
            f"{direction('side')} AS direction",
        )
    )


def unpivot_rule_families(
    enriched_bars: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per bar and family, with its fired rules and two combined flags. Requires ``RULE_COLUMNS``."""
    family_rows = [
        {
            "family": literal(name),
            "fired_rules": join_matching_labels(
                {str(rule.number): rule.fired_in(f"{name}_mask") for rule in family},
                ",",
            ),
            **combined_flags(family, f"{name}_mask"),
        }
        for name, family in FAMILIES.items()
    ]
    return enriched_bars.selectExpr(*id_columns, explode_rows(family_rows))


def build_rule_entries(
    enriched_bars: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Build one signal log entry per bar, family and fired rule. Requires ``RULE_COLUMNS``."""
    rules = [(name, rule) for name, family in FAMILIES.items() for rule in family]
    flags = ", ".join(rule.fired_in(f"{name}_mask") for name, rule in rules)
    fired_rules = enriched_bars.selectExpr(
        *id_columns, "close", f"posexplode(array({flags})) AS (index, fired)"
    ).filter("fired")
    return fired_rules.selectExpr(
        *id_columns,
        f"{_element_at_index([name for name, _ in rules])} AS family",
        f"{_element_at_index([rule.number for _, rule in rules])} AS rule_no",
        f"{_element_at_index([SIGNAL_TYPES[rule.side] for _, rule in rules])} AS signal_type",
        "close AS price",
        f"{_element_at_index([rule.trigger for _, rule in rules])} AS trigger_text",
    )


def strategy_columns(strategies: Sequence[Strategy]) -> list[str]:
    """Return the signal and trigger column names for the given strategies."""
    return [
        column
        for strategy in strategies
        for column in (strategy.signal, strategy.trigger)
    ]


def build_strategy_entries(
    enriched_bars: DataFrame, strategies: Sequence[Strategy], id_columns: Sequence[str]
) -> DataFrame:
    """Build one signal log entry per bar and fired strategy, with the strategy name as ``source``.

    Requires ``close`` and the columns returned by ``strategy_columns``.
    """
    entries = [
        {
            "fired": f"{strategy.signal} != 0",
            "source": literal(strategy.name),
            "signal_type": literal(SIGNAL_TYPES[strategy.side]),
            "price": "close",
            "trigger_text": strategy.trigger,
        }
        for strategy in strategies
    ]
    return (
        enriched_bars.selectExpr(*id_columns, explode_rows(entries))
        .filter("fired")
        .drop("fired")
    )
