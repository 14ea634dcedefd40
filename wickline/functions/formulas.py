"""Building blocks for defining derived columns on a bar series.

A formula is a Spark SQL expression over the bar's own columns and other formulas. It can also reference:

* ``x_lag3`` (``x`` three bars earlier) and ``next_x`` (``x`` on the next bar), both null outside the series;
* ``bar_no`` (the zero-based bar index) and ``bars_after`` (the number of bars that follow).

Windows are row-based, so time gaps are ignored. Use ``RollingAggregate`` for a sliding window, and
``CumulativeSum``, ``LastNonNull`` or ``DecayedSum`` for a column that depends on the full history.
``operators.series.measure`` evaluates formulas with window functions.
"""

from dataclasses import dataclass

from wickline.functions.scalars import literal


@dataclass(frozen=True)
class RollingAggregate:
    """A Spark aggregate of ``term`` over a window of up to ``bars`` bars, ending ``skip`` bars ago."""

    function: str
    term: str
    bars: int
    skip: int = 0


@dataclass(frozen=True)
class CumulativeSum:
    """The sum of ``term`` from the first bar through the current bar."""

    term: str


@dataclass(frozen=True)
class LastNonNull:
    """The last non-null value of ``term`` (an unbounded forward fill).

    Set ``set_by_every_move`` only if ``term`` is non-null whenever the close changes; it saves a pass on long series.
    """

    term: str
    set_by_every_move: bool = False


@dataclass(frozen=True)
class DecayedSum:
    """The recurrence ``y = keep * y_lag1 + term``, starting from 0. Null terms are treated as 0."""

    term: str
    keep: float

    def __post_init__(self) -> None:
        if not 0 < self.keep < 1:
            raise ValueError("a smoothed average needs a period above 1")


Formula = str | RollingAggregate | CumulativeSum | LastNonNull | DecayedSum
Formulas = dict[str, Formula]


def lagged(column: str, lag: int) -> str:
    """Return the name that refers to ``column`` lagged by ``lag`` bars."""
    return f"{column}_lag{lag}" if lag else column


def mask_warmup(first: int, expr: str) -> str:
    """Wrap ``expr`` so that it is null during the warm-up period before bar ``first``."""
    return f"IF(bar_no >= {first}, {expr}, NULL)"


def crossover(name: str, a: str, b: str) -> Formulas:
    """Define ``name`` as 1 where line ``a`` crosses above line ``b``, -1 where it crosses below, and 0 otherwise.

    Lines that are equal within floating-point tolerance are treated as touching, which is not a crossover.
    """
    side_col = f"{name}_side"
    return {
        side_col: f"IF(abs({a} - {b}) <= 1e-14 * abs({b}), 0, int(sign({a} - {b})))",
        name: f"IF({side_col} * {side_col}_lag1 = -1, {side_col}, 0)",
    }


def seeded_ema(expr: str, alpha: float, seed_start: int, seed_end: int) -> DecayedSum:
    """Build an EMA seeded at bar ``seed_end`` with the simple mean of bars ``seed_start`` through ``seed_end``."""
    decay = 1 - alpha
    # Scale up the seed values to offset the decay applied to them by the end of the seed window.
    seed_weight = (
        f"pow({literal(decay)}, bar_no - {seed_end}) / {seed_end - seed_start + 1}"
    )
    weight = f"CASE WHEN bar_no > {seed_end} THEN {literal(alpha)} WHEN bar_no >= {seed_start} THEN {seed_weight} END"
    return DecayedSum(f"({expr}) * {weight}", decay)


def deviation_from_ema(
    delta: str, period: int, seed_start: int, seed_end: int
) -> DecayedSum:
    """Build a formula for a series minus its EMA, using only the series' bar-to-bar deltas.

    The EMA is seeded as in ``seeded_ema``. Using deltas gives exactly 0 for a constant series, avoids precision
    loss on large values, and requires no cumulative sum.
    """
    decay = 1 - 2 / (period + 1)
    seed_weight = f"pow({literal(decay)}, bar_no - {seed_end}) * (bar_no - {seed_start}) / {seed_end - seed_start + 1}"
    weight = f"CASE WHEN bar_no > {seed_end} THEN {literal(decay)} WHEN bar_no >= {seed_start} THEN {seed_weight} END"
    return DecayedSum(f"({delta}) * {weight}", decay)


def rolling_mean(
    name: str, column: str, period: int, skip: int = 0, first: int = 0
) -> Formulas:
    """Define ``name`` as the mean of ``column`` over ``period`` bars, ending ``skip`` bars ago.

    The result is null until the window is full. ``first`` is the first bar on which ``column`` has a value.
    """
    # Spark re-aggregates a sliding frame for every row, and a sum costs half as much as an average.
    sum_col = f"{column}_sum{period}_skip{skip}"
    return {
        sum_col: RollingAggregate("sum", column, period, skip),
        name: mask_warmup(first + skip + period - 1, f"{sum_col} / {period}"),
    }
