"""Feature and target definitions for the two models."""

from dataclasses import dataclass

from wickline.functions.formulas import Formulas, lagged
from wickline.functions.rules import STRATEGY_24, STRATEGY_25, Strategy

# The first bar at which every feature has completed its warm-up period.
FIRST_COMPLETE_BAR = 35
# The models use the padded variant of balance of power (BOP).
FEATURE_FORMULAS: Formulas = {"bop": "bop_model"}


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a model that predicts whether ``strategy`` fires on the next bar.

    ``quiet_ratio`` is the number of negative (no-signal) bars sampled per positive bar for training.
    """

    key: str
    strategy: Strategy
    features: tuple[str, ...]
    quiet_ratio: int

    @property
    def name(self) -> str:
        """The name under which the model is saved."""
        return f"model_{self.key}"

    @property
    def target(self) -> str:
        """The name of the target column, which holds the next bar's signal."""
        return f"next_{self.strategy.signal}"


# Features of the two models, in model input order.
_BASE_FEATURES_24 = (
    "close",
    "volume",
    "rsi",
    "macd",
    "macd_signal",
    "atr",
    "mean_atr",
    "volume_ma20",
    "shooting_star",
    "obv",
    "ad",
    "adosc",
    "mfi",
    "bop",
)
_FEATURES_24 = tuple(
    lagged(name, lag) for lag in range(3) for name in _BASE_FEATURES_24
)
_FEATURES_25 = (
    "close",
    "volume",
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "rsi_lag1",
    "rsi_lag2",
    "macd_hist_lag1",
    "macd_hist_lag2",
    "engulfing",
)

MODEL_24 = ModelSpec("24", STRATEGY_24, _FEATURES_24, quiet_ratio=1)
MODEL_25 = ModelSpec("25", STRATEGY_25, _FEATURES_25, quiet_ratio=3)
MODELS = (MODEL_24, MODEL_25)


def feature_names(specs: tuple[ModelSpec, ...]) -> list[str]:
    """Return the distinct feature names across ``specs``, preserving order."""
    return list(dict.fromkeys(name for spec in specs for name in spec.features))
