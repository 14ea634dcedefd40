"""Build training tables from 5-minute bars, then train, save and evaluate models."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wickline.functions.features import (
    FEATURE_FORMULAS,
    FIRST_COMPLETE_BAR,
    MODEL_24,
    MODEL_25,
    ModelSpec,
    feature_names,
)
from wickline.models.classifier import (
    BoostingParams,
    SignalModel,
    default_boosting_params,
)
from wickline.operators.metrics import classification_report, confusion_matrix
from wickline.operators.sampling import balance_then_split, split_then_balance
from wickline.operators.series import measure
from wickline.sources.storage import Store

_STANDARD_SPLITS = {MODEL_24.key: split_then_balance, MODEL_25.key: balance_then_split}


def build_features(
    bars: DataFrame, specs: tuple[ModelSpec, ...], also: tuple[str, ...] = ()
) -> DataFrame:
    """Compute model features and targets for bars after the warm-up period. Targets are null on a series' last bar."""
    columns = [
        "bar_no",
        "bars_after",
        *feature_names(specs),
        *(spec.target for spec in specs),
        *also,
    ]
    return measure(bars, columns, FEATURE_FORMULAS).filter(
        f"bar_no >= {FIRST_COMPLETE_BAR}"
    )


def build_training_table(features_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Build one model's training table, with a zero-based ``row_no`` and a total ``row_count`` per symbol."""
    return features_df.filter("bars_after > 0").selectExpr(
        "symbol",
        "ts",
        *spec.features,
        f"{spec.target} AS target",
        f"bar_no - {FIRST_COMPLETE_BAR} AS row_no",
        f"bar_no + bars_after - {FIRST_COMPLETE_BAR} AS row_count",
    )


def standard_split(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add ``split`` using the model's standard method: 2+4 splits by time first, and 2+5 balances classes first."""
    return _STANDARD_SPLITS[spec.key](df, spec.quiet_ratio)


def fit_and_save(
    store: Store,
    name: str,
    split_df: DataFrame,
    spec: ModelSpec,
    params: BoostingParams | None,
) -> SignalModel:
    """Fit the model on the 'train' split and save it as ``name``."""
    model = SignalModel.fit(
        split_df.filter("split = 'train'"),
        spec.features,
        params or default_boosting_params(store),
    )
    model.save(store, name)
    return model


def add_predicted_class(scored: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add ``predicted``: the strategy's side if ``p_signal`` exceeds 0.5, otherwise 0."""
    return scored.withColumn(
        "predicted", expr(f"IF(p_signal > 0.5, {spec.strategy.side}, 0)")
    )


def write_evaluation(
    store: Store, name: str, predictions: DataFrame, by: tuple[str, ...] = ()
) -> DataFrame:
    """Write held-out predictions with their confusion matrix and classification report. Return the predictions."""
    predictions = store.write(f"{name}_predictions", predictions)
    matrix = confusion_matrix(predictions.withColumnRenamed("target", "actual"), by)
    matrix = store.write(f"{name}_confusion_matrix", matrix)
    store.write(f"{name}_classification_report", classification_report(matrix, by))
    return predictions


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Run several fits concurrently, since boosting's short sequential jobs leave the cluster idle in between."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
