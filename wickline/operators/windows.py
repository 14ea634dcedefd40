"""Formula evaluation over chunks of bars using Spark window functions.

Columns whose inputs are ready are batched into one ``select`` to share a pass over the sorted rows. No step
reshuffles the bars or leaves the JVM.

* ``CumulativeSum`` and ``LastNonNull`` are running aggregates. Each chunk resumes from a summary of earlier chunks.
* ``DecayedSum`` has the closed form ``keep^i * sum(term_j / keep^j)``, where ``keep`` is the decay factor. The powers
  would overflow on a long series, so the sum restarts in each segment of about a thousand bars and carries over the
  previous segment's final value. Older terms have weights below 1e-32, far below the precision of a double.
"""

import math
import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wickline.functions.formulas import (
    DecayedSum,
    Formula,
    LastNonNull,
    RollingAggregate,
    CumulativeSum,
)
from wickline.functions.scalars import literal
from wickline.operators.chunks import Chunks, ChunkLayout
from wickline.operators.joins import attach
from wickline.sources.scratch import checkpoint

_IDENTIFIER_PATTERN = re.compile(r"'[^']*'|\b([a-z_]\w*+)(?!\()")
_LAG_PATTERN = re.compile(r"(\w+)_lag(\d+)")
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class _WindowStep:
    """A window function over a chunk, or over its segments of the given length, with its lookback and lookahead."""

    call: str
    frame: str = ""
    segment: int = 0
    back: int = 0
    ahead: int = 0


@dataclass(frozen=True)
class _CarryoverStep:
    """The value that earlier chunks carry over into a running aggregate of the column ``call``."""

    call: str
    formula: CumulativeSum | LastNonNull


_Step = str | _WindowStep | _CarryoverStep


class EvaluationPlan:
    """The steps that derive a series' ``output_columns`` from its ``input_columns``.

    If the input columns include ``last_stored_no``, the series begins with previously evaluated bars. Those bars
    are numbered from ``first_stored_no`` and provide each ``state`` column as ``stored_<name>``.
    """

    def __init__(
        self,
        output_columns: Iterable[str],
        formulas: Mapping[str, Formula],
        input_columns: Collection[str],
        layout: ChunkLayout | None = None,
    ):
        self._given = set(input_columns)
        self._cuts = layout
        self._known: dict[str, Formula | _Step] = {**self._numbering(), **formulas}
        self.steps: dict[str, _Step] = {}
        self.inputs: dict[str, set[str]] = {}
        self.state: list[str] = []
        unresolved = [name for name in output_columns if not self._require(name)]
        if unresolved:
            raise ValueError(f"neither a column nor a formula: {', '.join(unresolved)}")

    def steps_behind(self, columns: Iterable[str]) -> dict[str, _Step]:
        """Return the steps required to compute the given columns, in dependency order."""
        required = set(columns)
        for name in reversed(self.steps):
            if name in required:
                required |= self.inputs[name]
        return {name: step for name, step in self.steps.items() if name in required}

    def lookback(self, from_state: bool = False) -> int:
        """Return how many preceding bars the output columns depend on; far fewer when resuming from stored state."""
        return self._longest_path(
            lambda step: step.back + (0 if from_state else step.segment)
        )

    def lookahead(self) -> int:
        """Return how many following bars the output columns depend on."""
        return self._longest_path(lambda step: step.ahead)

    def _longest_path(self, weight_fn) -> int:
        path_lengths: dict[str, int] = {}
        for name, step in self.steps.items():
            weight = weight_fn(step) if isinstance(step, _WindowStep) else 0
            path_lengths[name] = weight + max(
                (path_lengths.get(source, 0) for source in self.inputs[name]), default=0
            )
        return max(path_lengths.values(), default=0)

    def _require(self, name: str) -> bool:
        """Add the steps needed to compute ``name``. Return False if it is not a column, e.g. a SQL keyword."""
        if name in self._given or name in self.steps:
            return True
        if name in self.inputs:
            raise ValueError(f"the formula {name} depends on itself")
        step = self._step(name)
        if step is None:
            return False
        self.inputs[name] = set()
        tokens = _IDENTIFIER_PATTERN.findall(
            step if isinstance(step, str) else step.call
        )
        self.inputs[name].update(
            token for token in tokens if token and self._require(token)
        )
        self.steps[name] = step
        return True

    def _step(self, name: str) -> _Step | None:
        formula = self._known.get(name)
        if isinstance(formula, DecayedSum | CumulativeSum | LastNonNull):
            return self._recurrence(name, formula)
        if isinstance(formula, RollingAggregate):
            lookback = formula.skip + formula.bars - 1
            frame = f"ROWS BETWEEN {lookback} PRECEDING AND {formula.skip} PRECEDING"
            return _WindowStep(
                f"{formula.function}({formula.term})", frame, back=lookback
            )
        if formula is not None:
            return formula
        if lag_match := _LAG_PATTERN.fullmatch(name):
            return _WindowStep(
                f"lag({lag_match[1]}, {lag_match[2]})", back=int(lag_match[2])
            )
        if name.startswith("next_"):
            return _WindowStep(f"lead({name.removeprefix('next_')})", ahead=1)
        return None

    def _numbering(self) -> dict[str, _Step]:
        length_sql = "coalesce(series_length, rows_held)" if self._cuts else "rows_held"
        return {
            "place_in_chunk": _WindowStep("row_number()"),
            "rows_held": _WindowStep("count(1)", _UNBOUNDED_FRAME),
            "position": f"place_in_chunk - 1L + {'first_position' if self._cuts else 0}",
            "bar_no": f"position + {'first_stored_no' if 'last_stored_no' in self._given else 0}",
            "bars_after": f"{length_sql} - 1 - position",
        }

    def _recurrence(
        self, name: str, formula: DecayedSum | CumulativeSum | LastNonNull
    ) -> str:
        self.state.append(name)
        term = formula.term
        is_incremental = "last_stored_no" in self._given
        if is_incremental:
            term = f"CASE WHEN bar_no > last_stored_no THEN {term} WHEN bar_no = last_stored_no THEN stored_{name} END"
        if isinstance(formula, DecayedSum):
            value_sql = self._decayed(name, term, formula.keep)
        else:
            value_sql = self._running(name, term, formula)
        return (
            f"IF(bar_no > last_stored_no, {value_sql}, stored_{name})"
            if is_incremental
            else value_sql
        )

    def _decayed(self, name: str, term: str, decay_factor: float) -> str:
        length = _segment_length(decay_factor)
        power_sql = f"exp({literal(math.log(decay_factor))} * (bar_no - segment_{length} * {length} - {length // 2}))"
        self._known |= {
            f"segment_{length}": f"bar_no DIV {length}",
            f"{name}_term": f"coalesce(({term}) / {power_sql}, 0)",
            f"{name}_within": _WindowStep(
                f"sum({name}_term)", _CUMULATIVE_FRAME, segment=length
            ),
            f"{name}_before": _WindowStep(
                f"last(IF(bar_no % {length} = {length - 1}, {name}_within, NULL), true)",
                _PRECEDING_FRAME,
            ),
        }
        return f"{power_sql} * ({name}_within + {literal(decay_factor**length)} * coalesce({name}_before, 0))"

    def _running(
        self, name: str, term: str, formula: CumulativeSum | LastNonNull
    ) -> str:
        layout = self._cuts
        if layout:
            term = (
                f"IF(position >= chunk * {layout.size} - {layout.margin}, {term}, NULL)"
            )
        self._known |= {
            f"{name}_term": term,
            f"{name}_within": _WindowStep(
                _running_aggregate_sql(formula, f"{name}_term"), _CUMULATIVE_FRAME
            ),
            f"{name}_before": _CarryoverStep(f"{name}_term", formula),
        }
        needs_carryover = layout and (
            layout.any_stands_still or not _is_set_by_every_move(formula)
        )
        carryover_sql = f"{name}_before" if needs_carryover else "NULL"
        if isinstance(formula, CumulativeSum):
            return f"coalesce({carryover_sql}, 0) + coalesce({name}_within, 0)"
        return f"coalesce({name}_within, {carryover_sql})"


def _segment_length(decay_factor: float) -> int:
    """Return a segment length, in bars, over which weights decay below 1e-32 within a double's exponent range."""
    digits_per_bar = -math.log10(decay_factor)
    length = 1024
    while length * digits_per_bar < 32:
        length *= 2
    while length * digits_per_bar > 310:
        length //= 2
    return length


def _running_aggregate_sql(formula: CumulativeSum | LastNonNull, column: str) -> str:
    return (
        f"sum({column})"
        if isinstance(formula, CumulativeSum)
        else f"last({column}, true)"
    )


def _is_set_by_every_move(formula: CumulativeSum | LastNonNull) -> bool:
    return isinstance(formula, LastNonNull) and formula.set_by_every_move


def _step_sort_key(step: _Step) -> tuple[int, int]:
    """Return a step's execution order. Ties share a ``select``; chunk-wide windows run last to form larger batches."""
    if isinstance(step, _WindowStep):
        return 2, -step.segment
    return int(isinstance(step, _CarryoverStep)), 0


def add_columns(
    chunks: Chunks, output_columns: Iterable[str], formulas: Mapping[str, Formula]
) -> DataFrame:
    """Return the chunk keys, ``ts`` and the output columns for every row in the chunks, including overlap rows."""
    output_columns = list(output_columns)
    plan = EvaluationPlan(output_columns, formulas, chunks.rows.columns, chunks.cuts)
    return _PlanExecutor(chunks, plan).select(chunks.rows, output_columns)


class _PlanExecutor:
    """Executes an evaluation plan on chunks, caching the summaries shared by its carryover steps."""

    def __init__(self, chunks: Chunks, plan: EvaluationPlan):
        self._chunks = chunks
        self._recipe = plan
        self._summaries: dict[frozenset[str], DataFrame] = {}

    def select(self, df: DataFrame, output_columns: Iterable[str]) -> DataFrame:
        output_columns = list(
            dict.fromkeys([*self._chunks.keys, "ts", *output_columns])
        )
        available = df.columns
        plan = self._recipe
        pending = plan.steps_behind(output_columns)
        lengths = sorted(
            {step.segment for step in pending.values() if isinstance(step, _WindowStep)}
            - {0},
            reverse=True,
        )
        while pending:
            ready = {
                name: step
                for name, step in pending.items()
                if plan.inputs[name].issubset(available)
            }
            min_sort_key = min(map(_step_sort_key, ready.values()))
            batch = {
                name: pending.pop(name)
                for name, step in ready.items()
                if _step_sort_key(step) == min_sort_key
            }
            if isinstance(next(iter(batch.values())), _CarryoverStep):
                df = self._hand_over(df, batch)
            else:
                segments = [
                    length for length in lengths if f"segment_{length}" in available
                ]
                required = {
                    *output_columns,
                    *(f"segment_{length}" for length in segments),
                }
                required.update(*(plan.inputs[name] for name in pending))
                available = [name for name in available if name in required]
                df = df.selectExpr(
                    *available,
                    *(
                        f"{self._sql(batch[name], segments)} AS {name}"
                        for name in batch
                    ),
                )
            available = [*available, *batch]
        return df.select(*output_columns)

    def _sql(self, step: str | _WindowStep, segments: list[int]) -> str:
        """Render a step as SQL. All windows share one sort order: keys, segments from longest to shortest, ``ts``."""
        if isinstance(step, str):
            return step
        outer_segments = [
            f"segment_{length}" for length in segments if 0 < step.segment <= length
        ]
        inner_segments = [
            f"segment_{length}" for length in segments[len(outer_segments) :]
        ]
        partition_by = ", ".join([*self._chunks.keys, *outer_segments])
        order_by = ", ".join([*inner_segments, "ts"])
        return f"{step.call} OVER (PARTITION BY {partition_by} ORDER BY {order_by} {step.frame})"

    def _hand_over(
        self, df: DataFrame, carryovers: dict[str, _CarryoverStep]
    ) -> DataFrame:
        cache_key = frozenset(carryovers)
        if cache_key not in self._summaries:
            self._summaries[cache_key] = checkpoint(self._summarize(carryovers))
        summary_df = self._summaries[cache_key]
        max_chunks = self._chunks.cuts.most_chunks
        return attach(
            df,
            summary_df,
            self._chunks.keys,
            "left",
            spread_by=None,
            lookup_rows=max_chunks,
        )

    def _summarize(self, carryovers: dict[str, _CarryoverStep]) -> DataFrame:
        """Return one row per chunk with the running aggregates as of the start of its overlap margin."""
        layout = self._chunks.cuts
        next_start = f"(chunk + 1) * {layout.size}"
        chunk_filter = f"{next_start} < series_length"
        if all(_is_set_by_every_move(step.formula) for step in carryovers.values()):
            chunk_filter += " AND stands_still"
        terms_df = self.select(
            layout.rows_where(chunk_filter),
            ["position", *(step.call for step in carryovers.values())],
        )
        chunk_aggs, running_aggs = [], []
        for name, step in carryovers.items():
            last_non_null_sql = (
                f"max_by({step.call}, IF({step.call} IS NULL, NULL, position))"
            )
            chunk_aggs.append(
                expr(
                    f"sum({step.call})"
                    if isinstance(step.formula, CumulativeSum)
                    else last_non_null_sql
                ).alias(name)
            )
            running_aggs.append(
                f"{_running_aggregate_sql(step.formula, name)} OVER (PARTITION BY symbol ORDER BY chunk) AS {name}"
            )
        per_chunk_df = (
            terms_df.filter(f"position < {next_start} - {layout.margin}")
            .groupBy("symbol", "chunk")
            .agg(*chunk_aggs)
        )
        return per_chunk_df.withColumn("chunk", col("chunk") + 1).selectExpr(
            "symbol", "chunk", *running_aggs
        )
