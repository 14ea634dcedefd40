"""Small per-symbol gradient-boosted models, trained in parallel.

Spark ML would fit thousands of symbols sequentially. Here each task fits complete models, and each model is stored
as one table row. The trees are *oblivious*: all nodes at a level share one split, which suits the few hundred rows
that most symbols have.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from wickline.operators.joins import attach
from wickline.operators.sampling import SEED
from wickline.session import get_max_group_rows
from wickline.sources.scratch import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_TRAINING_ROWS = 200_000

_TREES = 40
_DEPTH = 3
_STEP = 0.1
_BINS = 16
_RIDGE = 5.0
_MODEL_SCHEMA = """symbol string, feature_names array<string>,
    trees array<struct<features: array<int>, thresholds: array<double>, leaves: array<double>>>"""


def fit_per_symbol(
    df: DataFrame, features: Sequence[str], max_training_rows: int = MAX_TRAINING_ROWS
) -> DataFrame:
    """Fit boosted trees that predict ``target != 0``, returning one model row per symbol.

    Symbols with more than ``max_training_rows`` rows are downsampled to about that many with a fixed seed. Sampling
    is uniform, so it preserves the class ratio.
    """

    def fit_symbol(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts")
        trees = _fit_boosted_trees(
            pdf[list(features)].to_numpy(float), (pdf["target"] != 0).to_numpy(float)
        )
        return (
            pdf[["symbol"]]
            .head(1)
            .assign(feature_names=[list(features)], trees=[trees])
        )

    with_counts = attach(
        df, df.groupBy("symbol").agg(count("*").alias("symbol_rows")), ["symbol"]
    )
    sample = with_counts.where(
        f"pmod(xxhash64({SEED}, 'bound', symbol, ts), symbol_rows) < {max_training_rows}"
    )
    return (
        sample.select("symbol", "ts", "target", *features)
        .groupBy("symbol")
        .applyInPandas(fit_symbol, _MODEL_SCHEMA)
    )


def score_per_symbol(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``p_signal``, dropping symbols that have no model. Large symbols are sharded across tasks."""

    def score_shard(shard: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if model.empty:
            return shard.head(0).assign(p_signal=0.0)
        inputs = shard[list(model["feature_names"].iloc[0])].to_numpy(float)
        log_odds = sum(_leaf_values(tree, inputs) for tree in model["trees"].iloc[0])
        return shard.assign(p_signal=1 / (1 + np.exp(-log_odds)))

    max_group_rows = get_max_group_rows(df.sparkSession)
    shard_counts = checkpoint(
        df.groupBy("symbol").agg(
            expr(f"int(ceil(count(*) / {max_group_rows})) AS shards")
        )
    )
    with_counts = attach(df, shard_counts, ["symbol"], lookup_rows=shard_counts.count())
    sharded = with_counts.withColumn("shard", expr("pmod(hash(ts), shards)")).drop(
        "shards"
    )
    replicated_models = models.join(
        shard_counts.selectExpr("symbol", "explode(sequence(0, shards - 1)) AS shard"),
        "symbol",
    )
    cogrouped = sharded.groupBy("symbol", "shard").cogroup(
        replicated_models.groupBy("symbol", "shard")
    )
    return cogrouped.applyInPandas(
        score_shard, sharded.withColumn("p_signal", lit(0.0)).schema
    ).drop("shard")


def _leaf_values(tree: dict, inputs: np.ndarray) -> np.ndarray:
    return tree["leaves"][
        (inputs[:, tree["features"]] > tree["thresholds"]) @ (1 << np.arange(_DEPTH))
    ]


def _fit_boosted_trees(inputs: np.ndarray, labels: np.ndarray) -> list[dict]:
    """Fit trees by Newton boosting of the logistic loss on quantile bins. The first tree's leaves include the prior."""
    num_rows, num_features = inputs.shape
    thresholds = np.quantile(inputs, np.arange(1, _BINS) / _BINS, axis=0).T
    bins = (inputs[:, :, None] > thresholds).sum(axis=2)
    hist_indices = bins + _BINS * np.arange(num_features)
    prior = np.log((labels.sum() + 1) / (num_rows - labels.sum() + 1))
    log_odds = np.full(num_rows, prior)
    trees = []
    for _ in range(_TREES):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals = labels - probs
        hessians = probs * (1 - probs)
        leaf_ids = np.zeros(num_rows, int)
        splits = []
        for level in range(_DEPTH):
            feature, split_bin = _find_best_split(
                hist_indices + (leaf_ids * num_features * _BINS)[:, None],
                residuals,
                hessians,
                1 << level,
            )
            leaf_ids += (bins[:, feature] > split_bin) << level
            splits.append((feature, split_bin))
        leaf_values = (
            _STEP
            * np.bincount(leaf_ids, residuals, 1 << _DEPTH)
            / (np.bincount(leaf_ids, hessians, 1 << _DEPTH) + _RIDGE)
        )
        log_odds += leaf_values[leaf_ids]
        trees.append(
            {
                "features": [int(feature) for feature, _ in splits],
                "thresholds": [float(thresholds[split]) for split in splits],
                "leaves": (leaf_values + (0 if trees else prior)).tolist(),
            }
        )
    return trees


def _find_best_split(
    hist_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    num_leaves: int,
) -> tuple[int, int]:
    """Return the highest-gain feature and bin. ``hist_indices`` holds each value's flat (leaf, feature, bin) index."""
    shape = (num_leaves, hist_indices.shape[1], _BINS)
    cum_residuals, cum_hessians = (
        np.bincount(hist_indices.ravel(), np.repeat(values, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    left_gain = cum_residuals**2 / (cum_hessians + _RIDGE)
    right_gain = (cum_residuals[..., -1:] - cum_residuals) ** 2 / (
        cum_hessians[..., -1:] - cum_hessians + _RIDGE
    )
    gains = (left_gain + right_gain).sum(axis=0)[:, :-1]
    return np.unravel_index(gains.argmax(), gains.shape)
