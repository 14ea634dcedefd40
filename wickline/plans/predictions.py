"""Jobs that log, settle and evaluate directional predictions."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import job
from wickline.operators import metrics, predictions
from wickline.operators.series import measure
from wickline.sources.scratch import stage
from wickline.sources.storage import Store
from wickline.sources.tables import LIVE_BARS, PENDING_PREDICTIONS, PREDICTION_CALLS


@job
def prediction_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Logs each directional prediction's return and hit flag to ``prediction_log_csv``, with a summary in ``hit_rate``."""
    store = Store(spark, out_dir, "prediction_log")
    raw_predictions = PREDICTION_CALLS.read(spark, data_dir)
    log = predictions.score_predictions(raw_predictions).drop("close_now", "close_prev")
    store.export_csv("prediction_log_csv", predictions.format_log_for_csv(log))
    store.write("hit_rate", predictions.compute_hit_rates(raw_predictions))
    return log


@job
def prediction_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the hit rate of the logged predictions for each symbol."""
    return predictions.compute_hit_rates(
        PREDICTION_CALLS.read(spark, data_dir), by=["symbol"]
    )


@job
def resolve_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Settles predictions against their bar's close and the next close, and returns the ``settled_predictions`` log.

    Unsettled predictions are saved to ``waiting_predictions`` and retried on the next run. None is logged twice.
    """
    store = Store(spark, out_dir, "resolve_predictions")
    backlog = store.read_backed_up("waiting_predictions", PENDING_PREDICTIONS.schema)
    already_settled = store.read("settled_predictions", predictions.SETTLED_SCHEMA)
    pending = predictions.get_directional_predictions(
        PENDING_PREDICTIONS.read(spark, data_dir).unionByName(backlog)
    )
    close_exprs = {"close_prev": "close", "close_now": "next_close"}
    closes = measure(LIVE_BARS.read(spark, data_dir), list(close_exprs), close_exprs)
    outcomes = stage(
        predictions.settle_predictions(
            pending.join(already_settled, "prediction_id", "left_anti"), closes
        )
    )
    store.append("settled_predictions", predictions.settled(outcomes))
    store.write_backed_up("waiting_predictions", predictions.filter_unsettled(outcomes))
    return store.read("settled_predictions", predictions.SETTLED_SCHEMA)


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts each symbol's predictions by actual and predicted direction, including zero-count cells."""
    return metrics.confusion_matrix(
        predictions.label_outcomes(PREDICTION_CALLS.read(spark, data_dir)),
        by=["symbol"],
    )


@job
def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes precision, recall and F1 per symbol and direction, plus accuracy and the macro and weighted averages."""
    return metrics.classification_report(
        confusion_matrix(spark, data_dir), by=["symbol"]
    )
