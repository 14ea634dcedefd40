"""Compute recurrences over a short series stored in a single row as an array of bars, without a shuffle."""

import re
from collections.abc import Mapping, Sequence

from wickline.functions.formulas import DecayedSum, Formula, LastNonNull, CumulativeSum
from wickline.functions.scalars import literal

_IDENTIFIER_PATTERN = re.compile(r"\b[a-z_]\w*+(?!\()")


def fold_to_tail(
    bars: str,
    fields: Sequence[str],
    state_columns: Sequence[str],
    formulas: Mapping[str, Formula],
    tail_length: int,
) -> str:
    """Build SQL for the last ``tail_length`` elements of the array ``bars``, adding ``bar_no`` and ``state_columns``.

    ``fields`` are the elements' struct fields. Recurrences may also reference them with a lag of one bar.
    """

    def expand(sql: str) -> str:
        return _IDENTIFIER_PATTERN.sub(lambda match: resolve_column(match[0]), sql)

    def resolve_column(name: str) -> str:
        formula = formulas.get(name)
        previous = f"so_far.latest.{name}"
        if name in fields:
            return f"bar.{name}"
        if (field := name.removesuffix("_lag1")) in fields:
            return f"get({bars}, so_far.latest.bar_no).{field}"
        if name == "bar_no":
            return f"coalesce({previous} + 1, 0)"
        if isinstance(formula, str):
            return f"({expand(formula)})"
        if isinstance(formula, LastNonNull):
            return f"coalesce({expand(formula.term)}, {previous})"
        if isinstance(formula, DecayedSum | CumulativeSum):
            carryover = (
                f"{literal(formula.keep)} * {previous}"
                if isinstance(formula, DecayedSum)
                else previous
            )
            return f"(coalesce({carryover}, 0) + coalesce({expand(formula.term)}, 0))"
        raise ValueError(f"a recurrence over an array cannot use {name}")

    # Spark copies the accumulator at every step, so it holds only the state. The bar fields are added at the end.
    dtypes = {"bar_no": "INT"} | dict.fromkeys(state_columns, "DOUBLE")
    state_type = (
        f"STRUCT<{', '.join(f'{name}: {dtype}' for name, dtype in dtypes.items())}>"
    )
    init = f"CAST(struct(NULL, array()) AS STRUCT<latest: {state_type}, tail: ARRAY<{state_type}>>)"
    next_state = ", ".join(
        f"CAST({resolve_column(name)} AS {dtype}) AS {name}"
        for name, dtype in dtypes.items()
    )
    appended = "array_append(so_far.tail, so_far.latest)"
    next_tail = f"IF(so_far.latest.bar_no >= size({bars}) - {tail_length}, {appended}, so_far.tail)"
    merge = (
        f"(so_far, bar) -> struct(struct({next_state}) AS latest, {next_tail} AS tail)"
    )
    columns = [f"kept.{name} AS {name}" for name in dtypes]
    columns += [f"get({bars}, kept.bar_no).{name} AS {name}" for name in fields]
    return f"transform(aggregate({bars}, {init}, {merge}, so_far -> {appended}), kept -> struct({', '.join(columns)}))"
