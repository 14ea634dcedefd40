"""Jobs that build training sets, and train, evaluate and apply the models."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, least, lit

from wickline.functions.features import MODEL_24, MODEL_25, MODELS, ModelSpec
from wickline.functions.scalars import literal, explode_rows
from wickline.jobs import job
from wickline.models.classifier import (
    BoostingParams,
    SignalModel,
    default_boosting_params,
)
from wickline.models.per_symbol import (
    MAX_TRAINING_ROWS,
    fit_per_symbol,
    score_per_symbol,
)
from wickline.models.training import (
    build_features,
    fit_and_save,
    build_training_table,
    run_concurrently,
    standard_split,
    add_predicted_class,
    write_evaluation,
)
from wickline.operators.bars import BAR_KEY
from wickline.operators.joins import attach
from wickline.operators.metrics import calibration_report
from wickline.operators.sampling import split_then_balance, undersample
from wickline.plans.bars import five_minute_bars
from wickline.sources.scratch import stage
from wickline.sources.storage import Store
from wickline.sources.tables import LIVE_BARS

_FOLDS = 5
# Minimum number of training rows per class required to fit a per-symbol model.
_MIN_CLASS_ROWS = 10


def _training_table(spark: SparkSession, data_dir: str, spec: ModelSpec) -> DataFrame:
    return build_training_table(
        build_features(five_minute_bars(spark, data_dir), (spec,)), spec
    )


def _write_features(
    store: Store, table_prefix: str, df: DataFrame, spec: ModelSpec
) -> DataFrame:
    return store.write(
        f"{table_prefix}_{spec.key}", df.select(*BAR_KEY, *spec.features, "target")
    )


@job
def features_24(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes ``features_24`` for the bearish model: 14 features at three lags, labelled with the next bar's 2+4 signal."""
    store = Store(spark, out_dir, "features_24")
    return _write_features(
        store, "features", _training_table(spark, data_dir, MODEL_24), MODEL_24
    )


@job
def features_25(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Writes ``features_25`` for the bullish model: 11 features, labelled with the next bar's 2+5 signal."""
    store = Store(spark, out_dir, "features_25")
    return _write_features(
        store, "features", _training_table(spark, data_dir, MODEL_25), MODEL_25
    )


def _write_balanced_set(store: Store, data_dir: str, spec: ModelSpec) -> DataFrame:
    dataset = standard_split(stage(_training_table(store.spark, data_dir, spec)), spec)
    for split in ("train", "test"):
        _write_features(
            store, f"{split}_rows", dataset.filter(col("split") == split), spec
        )
    return dataset


@job
def balanced_set_24(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Splits the bearish dataset chronologically into ``train_rows_24`` (balanced 1:1) and ``test_rows_24``."""
    dataset = _write_balanced_set(
        Store(spark, out_dir, "balanced_set_24"), data_dir, MODEL_24
    )
    return dataset.selectExpr(
        *BAR_KEY,
        "target",
        "split = 'test' AS is_test",
        "split = 'train' AS in_training",
    )


@job
def balanced_set_25(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Balances the bullish dataset 1:3, then splits it randomly into ``train_rows_25`` and ``test_rows_25``."""
    dataset = _write_balanced_set(
        Store(spark, out_dir, "balanced_set_25"), data_dir, MODEL_25
    )
    return dataset.select(*BAR_KEY, "target", "shuffle_no", "split")


def _train_and_test(
    store: Store,
    name: str,
    dataset: DataFrame,
    spec: ModelSpec,
    boosting: BoostingParams | None,
) -> DataFrame:
    """Fits and saves the model, writes its test predictions, confusion matrix and report, and returns the predictions."""
    scored = fit_and_save(store, name, dataset, spec, boosting).score(
        dataset.filter("split = 'test'")
    )
    predictions = add_predicted_class(
        scored.select(*BAR_KEY, "target", "p_signal"), spec
    )
    return write_evaluation(store, name, predictions)


@job
def train_model_24(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Trains, evaluates and saves ``model_24``, which predicts the bearish 2+4 signal. Returns the scored test set."""
    dataset = standard_split(
        stage(_training_table(spark, data_dir, MODEL_24)), MODEL_24
    )
    return _train_and_test(
        Store(spark, out_dir, "train_model_24"),
        MODEL_24.name,
        dataset,
        MODEL_24,
        boosting,
    )


@job
def train_model_25(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Trains, evaluates and saves ``model_25``, which predicts the bullish 2+5 signal. Returns every row and its split."""
    dataset = standard_split(
        stage(_training_table(spark, data_dir, MODEL_25)), MODEL_25
    )
    predictions = _train_and_test(
        Store(spark, out_dir, "train_model_25"),
        MODEL_25.name,
        dataset,
        MODEL_25,
        boosting,
    )
    non_test_rows = dataset.filter("split != 'test'").select(
        *BAR_KEY, "target", "split"
    )
    return non_test_rows.unionByName(
        predictions.withColumn("split", lit("test")), allowMissingColumns=True
    )


@job
def train_model_25_time_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Trains the bullish model, splitting before class balancing so that the test set is out-of-time and unbalanced.

    The model is saved as ``model_25_time_split`` to avoid overwriting the one used by the live jobs.
    """
    store = Store(spark, out_dir, "train_model_25_time_split")
    dataset = split_then_balance(
        stage(_training_table(spark, data_dir, MODEL_25)), MODEL_25.quiet_ratio
    )
    return _train_and_test(
        store, f"{MODEL_25.name}_time_split", dataset, MODEL_25, boosting
    )


@job
def walk_forward_model_24(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Runs expanding-window walk-forward validation of the bearish model over five chronological folds per series."""
    store = Store(spark, out_dir, "walk_forward_model_24")
    boosting = boosting or default_boosting_params(store)
    dataset = _training_table(spark, data_dir, MODEL_24)
    dataset = stage(
        dataset.withColumn("fold", expr(f"int({_FOLDS} * row_no DIV row_count)"))
    )
    later_folds = expr(f"explode(sequence(fold + 1, {_FOLDS - 1}))")
    train_candidates = dataset.filter(f"fold < {_FOLDS - 1}").withColumn(
        "serves", later_folds
    )
    train_rows = undersample(
        train_candidates, MODEL_24.quiet_ratio, keys=["symbol", "serves"]
    ).filter("is_kept")

    def score_fold(fold: int) -> DataFrame:
        model = SignalModel.fit(
            train_rows.filter(f"serves = {fold}"), MODEL_24.features, boosting
        )
        return model.score(dataset.filter(f"fold = {fold}")).select(
            *BAR_KEY, "fold", "target", "p_signal"
        )

    scored = reduce(
        DataFrame.unionByName, run_concurrently(spark, score_fold, range(1, _FOLDS))
    )
    return write_evaluation(
        store, "walk_forward", add_predicted_class(scored, MODEL_24), by=("fold",)
    )


@job
def train_models_per_symbol(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Trains a bullish model for each symbol with enough rows per class, and scores the latest 20% of its rows.

    Models are written to ``symbol_models`` (filter by symbol to load one), and skipped symbols to
    ``symbols_without_model``. Seeded sampling caps each symbol's training set at about ``max_training_rows``.
    """
    store = Store(spark, out_dir, "train_models_per_symbol")
    bars = five_minute_bars(spark, data_dir)
    dataset = stage(build_training_table(build_features(bars, (MODEL_25,)), MODEL_25))
    dataset = split_then_balance(dataset, MODEL_25.quiet_ratio)
    class_counts = (
        dataset.filter("split != 'test'")
        .groupBy("symbol")
        .agg(
            expr("count_if(target != 0) AS train_signals"),
            expr("count_if(target = 0) AS train_quiet"),
        )
    )
    class_counts = stage(
        bars.select("symbol").distinct().join(class_counts, "symbol", "left").fillna(0)
    )
    has_enough_rows = least("train_signals", "train_quiet") >= _MIN_CLASS_ROWS
    store.write("symbols_without_model", class_counts.filter(~has_enough_rows))

    dataset = attach(dataset, class_counts.filter(has_enough_rows), ["symbol"])
    models = fit_per_symbol(
        dataset.filter("split = 'train'"), MODEL_25.features, max_training_rows
    )
    models = store.write("symbol_models", models)
    test_rows = dataset.filter("split = 'test'").select(
        *BAR_KEY, "train_signals", "target", *MODEL_25.features
    )
    return add_predicted_class(
        score_per_symbol(test_rows, models).drop(*MODEL_25.features), MODEL_25
    )


def load_or_train_models(
    store: Store,
    data_dir: str,
    specs: tuple[ModelSpec, ...],
    train_missing: bool,
    boosting: BoostingParams | None,
) -> list[SignalModel]:
    """Loads saved models from the output directory.

    Missing models are first trained on the archive and saved if ``train_missing`` is set, or if the job was given no
    output directory and so cannot have saved models. Otherwise a missing model raises ``FileNotFoundError``.
    """
    missing = tuple(
        spec for spec in specs if not SignalModel.is_saved(store, spec.name)
    )
    if missing and not (train_missing or store.is_new):
        raise FileNotFoundError(
            f"no saved model at {store.path(missing[0].name)}; train it, or pass train_missing"
        )
    if missing:
        features = stage(
            build_features(five_minute_bars(store.spark, data_dir), missing)
        )

        def train(spec: ModelSpec) -> None:
            fit_and_save(
                store,
                spec.name,
                standard_split(build_training_table(features, spec), spec),
                spec,
                boosting,
            )

        run_concurrently(store.spark, train, missing)
    return run_concurrently(
        store.spark,
        lambda spec: SignalModel.load(store, spec.name, spec.features),
        specs,
    )


def build_combined_scorer(
    store: Store,
    data_dir: str,
    train_missing: bool = False,
    boosting: BoostingParams | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Returns a function that scores features with the saved models, adding ``p_signal_24`` and ``p_signal_25``."""
    models = load_or_train_models(store, data_dir, MODELS, train_missing, boosting)

    def score(df: DataFrame) -> DataFrame:
        for spec, model in zip(MODELS, models, strict=True):
            df = model.score(df, f"p_signal_{spec.key}")
        return df

    return score


@job
def score_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_missing: bool = False,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Scores every bar of the live feed with both saved models, and writes scores and targets to ``batch_scores``."""
    store = Store(spark, out_dir, "score_saved_models")
    score = build_combined_scorer(store, data_dir, train_missing, boosting)
    scored = score(build_features(LIVE_BARS.read(spark, data_dir), MODELS))
    targets = [f"{spec.target} AS target_{spec.key}" for spec in MODELS]
    return store.write(
        "batch_scores",
        scored.selectExpr(*BAR_KEY, *targets, "p_signal_24", "p_signal_25"),
    )


@job
def model_calibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_missing: bool = False,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Reports both saved models' calibration on the live feed: the observed signal rate per 0.1-wide probability bin.

    Also reports how often the next close moved in the direction predicted by the model's strategy.
    """
    store = Store(spark, out_dir, "model_calibration")
    score = build_combined_scorer(store, data_dir, train_missing, boosting)
    scored = score(
        build_features(
            LIVE_BARS.read(spark, data_dir), MODELS, also=("next_move",)
        ).filter("bars_after > 0")
    )
    outcomes = [
        {
            "model": literal(spec.name),
            "probability": f"p_signal_{spec.key}",
            "fired": f"{spec.target} != 0",
            "moved": f"next_move = {spec.strategy.side}",
        }
        for spec in MODELS
    ]
    report = calibration_report(
        scored.selectExpr(explode_rows(outcomes)), [spec.name for spec in MODELS]
    )
    return store.write("model_calibration", report)


@job
def model_feature_importance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    train_missing: bool = False,
    boosting: BoostingParams | None = None,
) -> DataFrame:
    """Ranks each model's features by importance, measured as their share of total split gain."""
    models = load_or_train_models(
        Store(spark, out_dir, "model_feature_importance"),
        data_dir,
        MODELS,
        train_missing,
        boosting,
    )
    rows = [
        (spec.strategy.name, rank, feature, importance)
        for spec, model in zip(MODELS, models, strict=True)
        for rank, (feature, importance) in enumerate(
            sorted(model.importances().items(), key=lambda item: -item[1]), 1
        )
    ]
    return spark.createDataFrame(
        rows, "model string, place int, feature string, importance double"
    )
