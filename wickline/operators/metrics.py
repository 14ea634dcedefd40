"""Classification metrics over rows with an ``actual`` and a ``predicted`` class, for any grouping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if, explode, expr, lit

from wickline.functions.scalars import explode_rows

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")


def confusion_matrix(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count predictions (``calls``) for every (actual, predicted) pair of a group's classes, including zero counts."""
    cells = outcomes.groupBy(*by, "actual", "predicted").count()
    matrices = cells.groupBy(*by).agg(
        expr(
            "map_from_entries(collect_list(struct(struct(actual, predicted), count))) AS cells"
        ),
        expr("array_union(collect_set(actual), collect_set(predicted)) AS classes"),
    )
    return (
        matrices.withColumn("actual", explode("classes"))
        .withColumn("predicted", explode("classes"))
        .selectExpr(
            *by,
            "actual",
            "predicted",
            "coalesce(cells[struct(actual, predicted)], 0) AS calls",
        )
    )


def classification_report(matrix: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and macro and weighted averages.

    ``matrix`` is the output of ``confusion_matrix``. Undefined ratios are 0. The 'accuracy' row stores its value in
    ``f1_score``.
    """
    class_counts = [
        {
            "label": "string(actual)",
            "support": "calls",
            "claimed": "0L",
            "correct": "IF(actual = predicted, calls, 0)",
        },
        {
            "label": "string(predicted)",
            "support": "0L",
            "claimed": "calls",
            "correct": "0L",
        },
    ]
    per_class = (
        matrix.selectExpr(*by, explode_rows(class_counts))
        .groupBy(*by, "label")
        .agg(
            expr(
                "coalesce(try_divide(sum(correct), sum(claimed)), 0) AS precision_score"
            ),
            expr("coalesce(try_divide(sum(correct), sum(support)), 0) AS recall_score"),
            expr("2 * sum(correct) / sum(support + claimed) AS f1_score"),
            expr("sum(support) AS support"),
            expr("sum(correct) AS correct"),
        )
    )
    totals = per_class.groupBy(*by).agg(
        expr("sum(correct) / sum(support) AS accuracy"),
        *(expr(f"avg({name}) AS macro_{name}") for name in _SCORE_COLUMNS),
        *(
            expr(f"sum({name} * support) / sum(support) AS weighted_{name}")
            for name in _SCORE_COLUMNS
        ),
        expr("sum(support) AS support"),
    )
    summary = [
        {
            "label": "'accuracy'",
            **dict.fromkeys(_SCORE_COLUMNS, "double(NULL)"),
            "f1_score": "accuracy",
        },
        {"label": "'macro avg'", **{name: f"macro_{name}" for name in _SCORE_COLUMNS}},
        {
            "label": "'weighted avg'",
            **{name: f"weighted_{name}" for name in _SCORE_COLUMNS},
        },
    ]
    return per_class.drop("correct").unionByName(
        totals.filter("support > 0").selectExpr(*by, explode_rows(summary), "support")
    )


def calibration_report(
    outcomes: DataFrame, models: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute each model's ``fired`` and ``moved`` rates per ``probability`` bin and overall ('all').

    Empty bins are included, with null means.
    """
    all_bins = outcomes.sparkSession.range(num_bins).select(
        explode(lit(list(models))).alias("model"), "id"
    )
    binned = outcomes.withColumn(
        "id", expr(f"least(floor({num_bins} * probability), {num_bins - 1})")
    )
    counts = (
        binned.unionByName(all_bins, allowMissingColumns=True)
        .withColumn("band", expr("explode(array(string(id), 'all'))"))
        .groupBy("model", "band")
        .agg(
            count("probability").alias("bars"),
            count_if("fired").alias("signals"),
            count_if("moved").alias("moves"),
            avg("probability").alias("mean_p"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(signals, bars) AS signal_rate",
        "try_divide(moves, bars) AS move_rate",
    )
