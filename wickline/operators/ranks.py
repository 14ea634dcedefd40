"""Exact order statistics per group, without sorting a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    percentile_approx,
    row_number,
)

from wickline.functions.scalars import literal
from wickline.operators.joins import attach
from wickline.session import get_max_group_rows
from wickline.sources.scratch import checkpoint

# The value range is unknown at first, so bins are log-scaled, growing about 3 percent each. NaN goes in the top bin.
_INITIAL_BIN_EXPR = "floor(32 * least(sign(value) * log1p(abs(double(value))), 1000))"
_REFINED_BIN_EXPR = (
    "floor(sqrt(inside) * try_divide(value / 2 - low / 2, high / 2 - low / 2))"
)


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    ranks: Mapping[str, str],
    count_conditions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per group, with ``value_count`` and the non-null ``value`` at each named rank, or null if absent.

    Ranks are zero-based SQL expressions, such as ``value_count DIV 2``. They may also reference the names in
    ``count_conditions``, each of which counts the group's rows that match its condition. Each pass builds histograms
    of the ranges known to contain a target rank and keeps only the bins that contain one. Groups of up to a few
    million well-distributed values take two passes.
    """
    contains_rank = f"exists(ranks, rank -> {_bin_contains_rank('rank')})"
    initial_bins = _build_initial_bins(
        df, keys, {"value_count": "value IS NOT NULL", **(count_conditions or {})}
    )
    initial_bins = initial_bins.withColumn("ranks", array(*map(expr, ranks.values())))
    initial_bins = checkpoint(initial_bins.filter(f"is_lowest OR {contains_rank}"))
    target_ranks = initial_bins.filter("is_lowest").select(
        *keys, "value_count", "ranks"
    )
    ranges = initial_bins.filter(contains_rank).select(
        *keys, "low", "high", "below", "inside"
    )
    values = df.select(*keys, "ts", "value").filter("value IS NOT NULL")
    while True:
        num_ranges, largest_range_rows = ranges.selectExpr(
            "count(*)", "max(IF(low < high, inside, 0))"
        ).first()
        in_range = attach(values, ranges, keys, lookup_rows=num_ranges).filter(
            "low <= value AND value <= high"
        )
        if (largest_range_rows or 0) <= get_max_group_rows(df.sparkSession):
            break
        bins = _build_histograms(in_range, keys, _REFINED_BIN_EXPR).join(
            target_ranks, list(keys)
        )
        ranges = checkpoint(bins.filter(contains_rank).select(*ranges.columns))
    aggs = [
        expr(f"max(IF({_bin_contains_rank(f'ranks[{i}]')}, low, NULL)) AS {name}")
        for i, name in enumerate(ranks)
    ]
    distinct_values = target_ranks.join(
        _build_histograms(in_range, keys, "value").hint("merge"), list(keys), "left"
    )
    return distinct_values.groupBy(*keys, "value_count").agg(*aggs)


def _bin_contains_rank(rank: str) -> str:
    return f"below <= {rank} AND {rank} < below + inside"


def _build_initial_bins(
    df: DataFrame, keys: Sequence[str], count_conditions: Mapping[str, str]
) -> DataFrame:
    """Bin each group's values and add its conditional counts to every bin. Nulls do not count towards ``inside``."""
    count_aggs = (
        count_if(expr(condition)).alias(name)
        for name, condition in count_conditions.items()
    )
    bins = df.groupBy(*keys, expr(_INITIAL_BIN_EXPR).alias("bin")).agg(
        *_bin_aggregates(), *count_aggs
    )
    window = Window.partitionBy(*keys)
    columns = {name: F.sum(name).over(window) for name in count_conditions}
    columns["below"] = F.sum("inside").over(window.orderBy("bin")) - col("inside")
    columns["is_lowest"] = row_number().over(window.orderBy("bin")) == 1
    return bins.withColumns(columns)


def _bin_aggregates() -> list[Column]:
    return [
        count("value").alias("inside"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _build_histograms(
    in_range: DataFrame, keys: Sequence[str], bin_expr: str
) -> DataFrame:
    """Split each group's ranges into bins, each with its min, max and counts of values ``inside`` and ``below`` it."""
    bins = in_range.groupBy(*keys, "below", expr(bin_expr).alias("bin")).agg(
        *_bin_aggregates()
    )
    cumulative_count = F.sum("inside").over(
        Window.partitionBy(*keys, "below").orderBy("bin")
    )
    return bins.repartition(*keys).withColumn(
        "below", col("below") + cumulative_count - col("inside")
    )


def quantiles(
    df: DataFrame, column: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and the named, linearly interpolated quantiles of a column per symbol, ignoring nulls.

    ``df`` is scanned several times, so it should be materialised.
    """
    ranks, quantile_exprs = {}, []
    for name, probability in probabilities.items():
        ranks[f"{name}_below"] = f"floor({literal(probability)} * (value_count - 1))"
        ranks[f"{name}_above"] = f"ceil({literal(probability)} * (value_count - 1))"
        fraction = f"({literal(probability)} * (value_count - 1)) % 1"
        quantile_exprs.append(
            f"{name}_below + ({name}_above - {name}_below) * ({fraction}) AS {name}"
        )
    bounds = values_at_ranks(
        df.selectExpr("symbol", "ts", f"{column} AS value"), ["symbol"], ranks
    )
    return bounds.selectExpr("symbol", "value_count", *quantile_exprs)


def approximate_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    relative_error: float = 0.00025,
) -> DataFrame:
    """Approximate ``quantiles`` in one pass using mergeable sketches.

    Ranks may be off by up to ``relative_error`` times the number of values.
    """
    sketch = percentile_approx(
        column, list(probabilities.values()), round(1 / relative_error)
    )
    stats = df.groupBy("symbol").agg(
        count(column).alias("value_count"), sketch.alias("found")
    )
    return stats.select(
        "symbol",
        "value_count",
        *(get("found", i).alias(name) for i, name in enumerate(probabilities)),
    )
