"""Compute indicators, patterns and signals over each symbol's series of bars."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wickline.functions.formulas import DecayedSum, Formula, Formulas
from wickline.functions.indicators import INDICATORS
from wickline.functions.patterns import PATTERN_CODES
from wickline.functions.rules import SIGNALS
from wickline.operators.bars import BAR_KEY, OHLCV_COLUMNS
from wickline.operators.chunks import split_into_chunks
from wickline.operators.joins import attach
from wickline.operators.windows import EvaluationPlan, add_columns

FORMULA_CATALOG: Formulas = INDICATORS | PATTERN_CODES | SIGNALS


def measure(
    bars: DataFrame,
    columns: Sequence[str],
    formulas: Mapping[str, Formula] | None = None,
) -> DataFrame:
    """Compute the requested columns and return them with symbol and ts, one row per bar.

    ``bars`` is either unique on symbol and ts, or contains raw records with ``received_at``, which are cleaned
    automatically. Names resolve against the columns of ``bars``, then ``formulas``, then ``FORMULA_CATALOG``.

    >>> measure(bars, ["rsi", "oversold"], rsi(period=7) | {"oversold": "rsi < 30 AND rsi_lag1 < 30"})
    """
    formulas = FORMULA_CATALOG | dict(formulas or {})
    plan = EvaluationPlan(columns, formulas, bars.columns)
    has_running_state = any(
        not isinstance(formulas[name], DecayedSum) for name in plan.state
    )
    chunks = split_into_chunks(
        bars, plan.lookback(), plan.lookahead(), with_margin=has_running_state
    )
    if chunks.cuts is None:
        return add_columns(chunks, columns, formulas)
    overlapping_bars = add_columns(chunks, [*columns, "position"], formulas)
    return overlapping_bars.filter(f"position DIV {chunks.cuts.size} = chunk").select(
        *dict.fromkeys([*BAR_KEY, *columns])
    )


class IncrementalEvaluator:
    """Evaluates formulas on new bars from a short stored history, matching a full recomputation of the series."""

    def __init__(
        self,
        columns: Sequence[str],
        formulas: Mapping[str, Formula] | None = None,
        values: Sequence[str] = OHLCV_COLUMNS,
    ):
        self._formulas = FORMULA_CATALOG | dict(formulas or {})
        plan = EvaluationPlan(columns, self._formulas, [*BAR_KEY, *values])
        self._values = [*BAR_KEY, *values]
        self._state = plan.state
        self.history_bars = max(1, plan.lookback(from_state=True))
        self.history_columns = [*self._values, "bar_no", *self._state]
        self._formulas["is_history"] = f"bars_after < {self.history_bars}"
        self._columns = [*self.history_columns, *columns, "is_history"]

    def history(self, enriched_bars: DataFrame) -> DataFrame:
        """Return each series' trailing rows needed to resume evaluation, from a full or partial result."""
        last_bar_numbers = enriched_bars.groupBy("symbol").agg(
            F.max("bar_no").alias("last_no")
        )
        trailing_bars = attach(enriched_bars, last_bar_numbers, ["symbol"]).filter(
            f"last_no - bar_no < {self.history_bars}"
        )
        return trailing_bars.select(*self.history_columns)

    def measure(self, bars: DataFrame, history: DataFrame | None) -> DataFrame:
        """Evaluate the new bars and return them, flagged by ``is_new``, together with the history rows.

        New bars must be later than their history. On history rows, only ``history_columns`` are reliable.
        ``is_history`` flags the rows to retain as history for the next batch.
        """
        bars = bars.select(*self._values)
        if history is None:
            return measure(bars, self._columns, self._formulas).withColumn(
                "is_new", lit(True)
            )
        history_bounds = history.groupBy("symbol").agg(
            F.min("bar_no").alias("first_stored_no"),
            F.max("bar_no").alias("last_stored_no"),
        )
        stored_bars = history.selectExpr(
            *self._values, *(f"{name} AS stored_{name}" for name in self._state)
        )
        series = attach(
            stored_bars.unionByName(bars, allowMissingColumns=True),
            history_bounds,
            ["symbol"],
            "left",
        )
        series = series.fillna({"first_stored_no": 0, "last_stored_no": -1})
        return measure(
            series,
            [*self._columns, "is_new"],
            self._formulas | {"is_new": "bar_no > last_stored_no"},
        )
