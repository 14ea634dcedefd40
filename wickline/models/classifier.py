"""A single Spark ML gradient-boosted tree classifier trained across all symbols."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from wickline.operators.sampling import SEED
from wickline.sources.scratch import cached
from wickline.sources.storage import Store

# The task count depends only on the row count: use up to this many small tasks, and add more only once they are full.
_SMALL_TASKS = 64
_MIN_TASK_ROWS = 5_000
_MAX_TASK_ROWS = 500_000


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. Each level of each tree requires one pass over the data."""

    trees: int = 100
    depth: int = 5
    step: float = 0.1
    min_leaf_rows: int = 5
    bins: int = 255


# Needs about a tenth of the passes, at a cost of up to 0.02 ROC AUC.
TRIAL_BOOSTING_PARAMS = BoostingParams(trees=15, depth=3, step=0.3, bins=64)


def default_boosting_params(store: Store) -> BoostingParams:
    """Return the full parameters for a job that persists results, or ``TRIAL_BOOSTING_PARAMS`` with no output path."""
    return TRIAL_BOOSTING_PARAMS if store.is_new else BoostingParams()


class SignalModel:
    """Predicts the probability that a strategy signals on the next bar. The model stores its feature order."""

    def __init__(self, pipeline: PipelineModel):
        self._stages = pipeline
        self._assembler, *tree_stages = pipeline.stages
        self._trees = tree_stages[0] if tree_stages else None

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return self._assembler.getInputCols()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        params: BoostingParams = BoostingParams(),
    ) -> "SignalModel":
        """Fit a binary classifier for ``target != 0``. If either class is missing, the model always predicts 0."""
        assembler = VectorAssembler(
            inputCols=list(features), outputCol="features", handleInvalid="keep"
        )
        with cached(
            df.selectExpr("symbol", "ts", *features, "double(target != 0) AS label")
        ) as labelled:
            num_rows, num_positives = labelled.selectExpr(
                "count(*)", "count_if(label = 1)"
            ).first()
            if num_positives in (0, num_rows):
                return cls(PipelineModel([assembler]))
            num_partitions = max(
                min(_SMALL_TASKS, num_rows // _MIN_TASK_ROWS),
                math.ceil(num_rows / _MAX_TASK_ROWS),
            )
            # Split points are sampled by row position, so fix the partitioning and sort order for reproducibility.
            repartitioned = labelled.repartition(
                num_partitions, "symbol", "ts"
            ).sortWithinPartitions("ts", "symbol")
            estimator = GBTClassifier(
                maxIter=params.trees,
                maxDepth=params.depth,
                stepSize=params.step,
                minInstancesPerNode=params.min_leaf_rows,
                maxBins=params.bins,
                seed=SEED,
            )
            return cls(
                PipelineModel(
                    [assembler, estimator.fit(assembler.transform(repartitioned))]
                )
            )

    @classmethod
    def load(cls, store: Store, name: str, features: Sequence[str]) -> "SignalModel":
        """Load a saved model and validate that it was trained on exactly these features, in this order."""
        model = cls(PipelineModel.load(store.path(name)))
        if model.features != list(features):
            raise ValueError(
                f"{store.path(name)} takes the features {model.features}, not {list(features)}"
            )
        return model

    def save(self, store: Store, name: str) -> None:
        """Save the model, overwriting any existing one."""
        self._stages.write().overwrite().save(store.path(name))
        store.mark_complete(f"{name}/saved")

    @staticmethod
    def is_saved(store: Store, name: str) -> bool:
        """Check whether a model has been completely saved."""
        return store.is_complete(f"{name}/saved")

    def score(self, df: DataFrame, output_col: str = "p_signal") -> DataFrame:
        """Add the predicted probability as a column, which is null if any feature is null."""
        has_all_features = expr(
            " AND ".join(f"{feature} IS NOT NULL" for feature in self.features)
        )
        probability = vector_to_array("probability")[1] if self._trees else lit(0.0)
        return self._stages.transform(df).select(
            *df.columns, when(has_all_features, probability).alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return normalized gain-based feature importances, or all zeros for a model without trees."""
        importances = (
            self._trees.featureImportances.toArray().tolist()
            if self._trees
            else [0.0] * len(self.features)
        )
        return dict(zip(self.features, importances, strict=True))
