"""Score and settle directional predictions against close-to-close returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wickline.functions.scalars import is_finite, local_time
from wickline.operators.signals import direction

SETTLED_SCHEMA = (
    "prediction_id bigint, symbol string, ts timestamp, prediction string, "
    "close_prev double, close_now double, bar_return double, hit int"
)

# Predictions are selected by prefix, but a hit requires an exact match, so 'UP_STRONG' is always a miss.
_IS_DIRECTIONAL = "(startswith(prediction, 'UP') OR startswith(prediction, 'DOWN'))"
_RETURN = "try_divide(close_now - close_prev, close_prev)"
_IS_HIT = (
    f"(prediction = 'UP' AND {_RETURN} > 0 OR prediction = 'DOWN' AND {_RETURN} < 0)"
)
_HAS_FINITE_CLOSES = f"{is_finite('close_now')} AND {is_finite('close_prev')}"
_IS_SCORABLE = f"{_IS_DIRECTIONAL} AND {_HAS_FINITE_CLOSES} AND close_prev != 0"


def score_predictions(predictions: DataFrame) -> DataFrame:
    """Keep directional predictions with a computable return and add ``bar_return`` and ``hit``.

    A zero return counts as a miss.
    """
    return predictions.filter(_IS_SCORABLE).selectExpr(
        "*", f"{_RETURN} AS bar_return", f"int({_IS_HIT}) AS hit"
    )


def compute_hit_rates(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each group's predictions, scorable predictions and hits, and compute the hit rate.

    Scorable predictions are those that ``score_predictions`` keeps. The hit rate is 0 if there are none.
    """
    counts = predictions.groupBy(*by).agg(
        expr("count(*) AS calls"),
        expr(f"count_if({_IS_SCORABLE}) AS logged"),
        expr(f"count_if({_IS_SCORABLE} AND {_IS_HIT}) AS hits"),
    )
    return counts.withColumn("hit_rate", expr("coalesce(try_divide(hits, logged), 0)"))


def label_outcomes(predictions: DataFrame) -> DataFrame:
    """Return ``actual`` and ``predicted`` classes for exact 'UP', 'DOWN' or 'NONE' predictions with positive closes."""
    is_valid = f"prediction IN ('UP', 'DOWN', 'NONE') AND {_HAS_FINITE_CLOSES} AND close_now > 0 AND close_prev > 0"
    actual = direction("close_now - close_prev")
    return predictions.filter(is_valid).selectExpr(
        "symbol", f"{actual} AS actual", "prediction AS predicted"
    )


def get_directional_predictions(pending: DataFrame) -> DataFrame:
    """Return the pending directional predictions, deduplicated."""
    return pending.filter(_IS_DIRECTIONAL).distinct()


def settle_predictions(pending: DataFrame, closes: DataFrame) -> DataFrame:
    """Left join each prediction to its bar's ``close_prev`` and ``close_now``, which are null if the bar is missing.

    ``closes`` has one row per symbol and ts. Predictions are salted because a single bar can be a hot key, and each
    row of ``closes`` is replicated only for the salt values in use.
    """
    salted = pending.withColumn("salt", expr("pmod(hash(prediction_id), 256)"))
    lookup = (
        salted.select("symbol", "ts", "salt").distinct().join(closes, ["symbol", "ts"])
    )
    return salted.join(lookup, ["symbol", "ts", "salt"], "left").select(
        *pending.columns, "close_prev", "close_now"
    )


def settled(predictions: DataFrame) -> DataFrame:
    """Score the predictions that ``settle_predictions`` matched to a bar."""
    return score_predictions(predictions).drop("received_at")


def filter_unsettled(predictions: DataFrame) -> DataFrame:
    """Return the predictions that ``settle_predictions`` left unmatched, with their original columns."""
    return predictions.filter("close_now IS NULL").drop("close_prev", "close_now")


def format_log_for_csv(prediction_log: DataFrame) -> DataFrame:
    """Format a prediction log's timestamps as UTC strings for export."""
    return prediction_log.withColumn("ts", expr(local_time("ts", zone="UTC")))
