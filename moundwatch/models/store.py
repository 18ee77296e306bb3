"""Trained models with their scoring metadata, and the stores that load them by name."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from moundwatch.features.catalog import FEATURES
from moundwatch.models.scorers import LinearScorer, Scorer, read_scorer
from moundwatch.operators.lookups import literal_table
from moundwatch.settings import DEFAULT_MODEL, DEFAULT_THRESHOLD, FeatureSettings
from moundwatch.sources.datasets import read_dataset
from moundwatch.sources.table import MissingTableError, Table

type Classifier = ProbabilisticClassificationModel | tuple[
    ProbabilisticClassificationModel, ...
]

_DEFAULT_RECORD = "default"


@dataclass(frozen=True)
class FatigueModel:
    """A scorer and its training metadata.

    `fill_values` are the training medians used to impute missing features. `feature_definition` records the settings
    that the training features were computed with, if known. A freshly fitted model also holds the MLlib `classifier`,
    for export; a forest trained as several sub-forests holds one for each.
    """

    scorer: Scorer
    fill_values: Mapping[str, float] = field(default_factory=dict)
    threshold: float = DEFAULT_THRESHOLD
    importances: Mapping[str, float] = field(default_factory=dict)
    feature_definition: Mapping[str, Any] = field(default_factory=dict)
    classifier: Classifier | None = field(default=None, compare=False, repr=False)

    def require_trained_for(self, settings: FeatureSettings) -> None:
        """Raise if `settings` conflicts with the feature definition that the model was trained with."""
        requested = settings.feature_definition()
        mismatches = {
            name: value
            for name, value in self.feature_definition.items()
            if requested[name] != value
        }
        if mismatches:
            raise ValueError(
                f"The model was trained on features with other settings: {mismatches}"
            )

    def probability(self, mask: Column | None = None) -> Column:
        """Return the probability of fatigue. Features must be doubles without NaN.

        Rows that do not satisfy `mask` are not scored and get null.
        """
        return self.scorer.probability(self._inputs(), mask)

    def staged_probabilities(self, tree_counts: Sequence[int]) -> Column:
        """Return an array of probabilities from the first n trees, for each n in `tree_counts`. Tree models only."""
        return self.scorer.staged_probabilities(self._inputs(), tree_counts)

    def _inputs(self) -> dict[str, str]:
        imputed = {
            name: f"coalesce({name}, {value}D)"
            for name, value in self.fill_values.items()
        }
        return {name: imputed.get(name, name) for name in FEATURES}


class ModelSource(Protocol):
    """Interface for loading saved models."""

    def load(self, name: str) -> FatigueModel:
        """Load the model saved under `name`."""

    def default_name(self) -> str:
        """Return the name of the model to use when none is specified."""


@dataclass(frozen=True)
class ModelStore:
    """A directory with one table per trained model; each save creates a new version."""

    spark: SparkSession
    path: str

    def save(self, name: str, model: FatigueModel) -> None:
        """Save a model with its metadata, including the feature order."""
        metadata = {
            "kind": model.scorer.kind,
            "feature_order": FEATURES,
            "fill_values": dict(model.fill_values),
            "threshold": model.threshold,
            "importances": dict(model.importances),
            "feature_definition": dict(model.feature_definition),
        }
        rows = literal_table(self.spark, model.scorer.rows, model.scorer.schema)
        self._table(name).overwrite(rows, metadata)

    def has(self, name: str) -> bool:
        """Return whether a model has been saved under `name`."""
        return self._table(name).exists()

    def set_default(self, name: str) -> None:
        """Set the saved model to use when none is specified. Previous defaults remain as older table versions."""
        if not self.has(name):
            raise MissingTableError(
                f"No model named {name!r} has been saved under {self.path}."
            )
        self._table(_DEFAULT_RECORD).overwrite(
            literal_table(self.spark, [[name]], "model string"), {"model": name}
        )

    def default_name(self) -> str:
        """Return the name set by `set_default`, or that of the boosted model if no default is set."""
        return self._table(_DEFAULT_RECORD).notes().get("model", DEFAULT_MODEL)

    def default_threshold(self) -> float:
        """Return the threshold saved with the default model, or 0.5 if no default is set."""
        return (
            self._table(self.default_name()).notes()["threshold"]
            if self.has(_DEFAULT_RECORD)
            else DEFAULT_THRESHOLD
        )

    def load(self, name: str | None = None) -> FatigueModel:
        """Load the latest version of the named model, or of the default model if `name` is omitted."""
        name = name or self.default_name()
        table = self._table(name)
        metadata = table.notes()
        if "kind" not in metadata:
            raise MissingTableError(
                f"No model named {name!r} has been saved under {self.path}."
            )
        scorer = read_scorer(metadata["kind"], table.read())
        metadata_keys = (
            "fill_values",
            "threshold",
            "importances",
            "feature_definition",
        )
        return FatigueModel(scorer, **{name: metadata[name] for name in metadata_keys})

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")


@dataclass(frozen=True)
class ModelTables:
    """Externally trained models, read from the `linear_terms` and `tree_nodes` tables in a directory."""

    spark: SparkSession
    data_dir: str

    def load(self, name: str) -> FatigueModel:
        """Load the `logistic`, `forest` or `boosted` model. These have no fill values, so nulls are not imputed."""
        if name == LinearScorer.kind:
            return FatigueModel(
                read_scorer(
                    name, read_dataset(self.spark, self.data_dir, "linear_terms")
                )
            )
        nodes = read_dataset(self.spark, self.data_dir, "tree_nodes")
        return FatigueModel(read_scorer(name, nodes.filter(F.col("model") == name)))

    def default_name(self) -> str:
        """Return the name of the boosted model, since the tables do not record a default."""
        return DEFAULT_MODEL
