"""Configuration for the features, the label, the train/test split and the three models' hyperparameters."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, Literal

MODEL_NAMES = ("logistic", "forest", "boosted")
DEFAULT_MODEL = "boosted"
DEFAULT_THRESHOLD = 0.5
TOP_N = 20
CHUNK_DAYS = 30
NULL_POLICIES = ("skip", "zero")


@dataclass(frozen=True)
class FeatureSettings:
    """Feature and label parameters. Lengths are in pitches, speeds in mph and positions in feet.

    `null_policy` controls how a pitch with a null measurement affects the hard-contact and in-zone rates: "skip"
    excludes it from the rate, and "zero" counts it as 0.
    """

    window: int = 15
    baseline_pitches: int = 15
    min_pitches: int = 15
    late_game_pitch: int = 40

    horizon: int = 20
    speed_drop: float = 1.5
    contact_rise: float = 0.1
    min_fastballs: int = 3

    fastball_codes: tuple[str, ...] = ("FF", "SI", "FC")
    hard_contact_speed: float = 95.0
    barrel_speed: float = 98.0
    barrel_angles: tuple[float, float] = (26.0, 30.0)
    zone_half_width: float = 0.83
    zone_heights: tuple[float, float] = (1.5, 3.5)
    null_policy: Literal["skip", "zero"] = "skip"

    def __post_init__(self) -> None:
        if self.null_policy not in NULL_POLICIES:
            raise ValueError(
                f"null_policy must be one of {NULL_POLICIES}, not {self.null_policy!r}"
            )
        if min(self.window, self.baseline_pitches, self.horizon) < 1:
            raise ValueError(
                "window, baseline_pitches and horizon must each be at least 1"
            )

    def feature_definition(self) -> dict[str, Any]:
        """Return the settings that affect feature values, as JSON types. The others only filter or label rows."""
        excluded = (
            "min_pitches",
            "late_game_pitch",
            "horizon",
            "speed_drop",
            "contact_rise",
            "min_fastballs",
        )
        feature_params = {
            name: value for name, value in vars(self).items() if name not in excluded
        }
        return {
            name: list(value) if isinstance(value, tuple) else value
            for name, value in feature_params.items()
        }


@dataclass(frozen=True)
class SplitSettings:
    """Training and test years, and the percentage of training rows held out for threshold tuning."""

    train_years: tuple[int, ...] = (2019, 2020, 2021, 2022, 2023)
    test_years: tuple[int, ...] = (2024, 2025)
    validation_percent: int = 15

    def __post_init__(self) -> None:
        if set(self.train_years) & set(self.test_years):
            raise ValueError("a year cannot be both a train year and a test year")
        if not 0 <= self.validation_percent <= 100:
            raise ValueError("validation_percent must lie between 0 and 100")


@dataclass(frozen=True)
class LogisticSettings:
    """Logistic regression hyperparameters. `c` weights summed log loss against the L2 penalty; lower regularizes more."""

    c: float = 0.1
    max_iterations: int = 1000
    tolerance: float = 1e-6


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each split considers about sqrt(n_features) features."""

    trees: int = 300
    max_depth: int = 10
    min_leaf_rows: int = 50
    seed: int = 42


@dataclass(frozen=True)
class BoostedSettings:
    """Hyperparameters for gradient-boosted trees with logistic loss and row and feature subsampling.

    MLlib has no leaf regularization and would overfit, so each leaf must hold at least `min_leaf_share` of the total
    weight. The default was tuned with `leaf_share_search` on a small sample; millions of rows allow a lower value.
    """

    trees: int = 500
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_share: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class TrainingSettings:
    """Train/test split and model hyperparameters for one training run."""

    split: SplitSettings = SplitSettings()
    logistic: LogisticSettings = LogisticSettings()
    forest: ForestSettings = ForestSettings()
    boosted: BoostedSettings = BoostedSettings()


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a pipeline run."""

    features: FeatureSettings = FeatureSettings()
    training: TrainingSettings = TrainingSettings()


FEATURE_DEFAULTS = FeatureSettings()
SPLIT_DEFAULTS = SplitSettings()
TRAINING_DEFAULTS = TrainingSettings()
DEFAULT_SETTINGS = Settings()


def load_settings(path: str) -> Settings:
    """Return the defaults with overrides from a TOML file, in tables such as `[features]` and `[training.forest]`."""
    with open(path, "rb") as file:
        return _apply_overrides(DEFAULT_SETTINGS, tomllib.load(file))


def _apply_overrides[T](settings: T, overrides: Mapping[str, Any]) -> T:
    unknown_keys = set(overrides) - {field.name for field in fields(settings)}
    if unknown_keys:
        raise ValueError(
            f"{type(settings).__name__} has no setting named {', '.join(sorted(unknown_keys))}."
        )

    def merge_value(current: Any, override: Any) -> Any:
        if is_dataclass(current):
            return _apply_overrides(current, override)
        return tuple(override) if isinstance(override, list) else override

    return replace(
        settings,
        **{
            name: merge_value(getattr(settings, name), value)
            for name, value in overrides.items()
        },
    )
