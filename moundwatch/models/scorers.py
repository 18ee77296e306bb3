"""Scorers that compute probabilities from the two model representations: linear terms and tree nodes.

Both are plain tables, so externally trained models can be scored here and vice versa. A feature name that is not one
of the 38 features is treated as null.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundwatch.features.catalog import FEATURES
from moundwatch.functions.numbers import sigmoid
from moundwatch.models.tree_walk import FlatTree, cumulative_tree_predictions
from moundwatch.settings import MODEL_NAMES

INTERCEPT = "intercept"
# A model is sent to every executor. Its size depends on its hyperparameters, not on the data: 300 full trees of
# depth 10 have 0.6 million nodes.
MAX_MODEL_ROWS = 5_000_000


class Term(NamedTuple):
    """Adds `weight * (feature - center) / spread` to the log-odds; the term named `intercept` adds its weight."""

    feature: str
    center: float
    spread: float
    weight: float


class Node(NamedTuple):
    """Node k routes rows with `feature >= node_value` to 2k + 1 and all others to 2k; a leaf has no feature."""

    tree: int
    node: int
    feature: str | None
    node_value: float


@dataclass(frozen=True)
class LinearScorer:
    """A logistic regression scorer. Terms with a null feature or a zero spread contribute nothing."""

    rows: tuple[Term, ...]
    kind = "logistic"
    schema = "feature string, center double, spread double, weight double"

    @cached_property
    def features(self) -> list[str]:
        """The features that can affect the prediction."""
        return [
            term.feature
            for term in self.rows
            if term.feature in FEATURES and term.spread != 0
        ]

    def probability(
        self, inputs: Mapping[str, str], mask: Column | None = None
    ) -> Column:
        """Return the probability as a single native expression, given the SQL expression for each feature."""
        slopes = {
            term: term.weight / term.spread
            for term in self.rows
            if term.feature in self.features
        }
        intercept = sum(term.weight for term in self.rows if term.feature == INTERCEPT)
        constant = intercept - math.fsum(
            term.center * slope for term, slope in slopes.items()
        )
        term_exprs = [
            f"coalesce({inputs[term.feature]}, {term.center}D) * {slope}D"
            for term, slope in slopes.items()
        ]
        return _apply_optional_mask(
            mask, sigmoid(F.expr(" + ".join([*term_exprs, f"{constant}D"])))
        )


@dataclass(frozen=True)
class TreeScorer:
    """A tree ensemble scorer: `forest` averages the leaf values, and `boosted` sums them as log-odds.

    A missing node contributes 0. Trees are traversed in Arrow batches, because nested CASE expressions for a model of
    this size far exceed the JVM's compilation limits.
    """

    kind: str
    rows: tuple[Node, ...]
    schema = "tree int, node int, feature string, node_value double"

    @cached_property
    def features(self) -> list[str]:
        """The features that can affect the prediction."""
        split_features = {node.feature for node in self.rows}
        return [name for name in FEATURES if name in split_features]

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self._flat_trees)

    def probability(
        self, inputs: Mapping[str, str], mask: Column | None = None
    ) -> Column:
        """Return the probability, given the SQL expression for each feature; null for a forest without trees."""
        return _apply_optional_mask(
            mask,
            self._from_yields(
                self._yields(inputs, [self.n_trees], mask)[0], F.lit(self.n_trees)
            ),
        )

    def staged_probabilities(
        self, inputs: Mapping[str, str], tree_counts: Sequence[int]
    ) -> Column:
        """Return an array of probabilities from the first n trees, for each n in `tree_counts`, in a single pass."""
        return F.zip_with(
            self._yields(inputs, tree_counts),
            F.lit(list(tree_counts)),
            self._from_yields,
        )

    def _yields(
        self,
        inputs: Mapping[str, str],
        tree_counts: Sequence[int],
        mask: Column | None = None,
    ) -> Column:
        # Nodes with an unknown feature read the trailing null.
        exprs = [*(inputs[name] for name in self.features), "CAST(NULL AS double)"]
        # Spark evaluates a Python UDF for every row, even inside a conditional, so apply the mask to its input.
        return cumulative_tree_predictions(
            _apply_optional_mask(mask, F.expr(f"array({', '.join(exprs)})")),
            self._flat_trees,
            list(tree_counts),
        )

    def _from_yields(self, total: Column, n_trees: Column) -> Column:
        return (
            sigmoid(total) if self.kind == "boosted" else F.try_divide(total, n_trees)
        )

    @cached_property
    def _flat_trees(self) -> list[FlatTree]:
        trees = defaultdict(dict)
        for node in self.rows:
            trees[node.tree][node.node] = node
        feature_index = {name: i for i, name in enumerate(self.features)}
        return [
            _flatten_tree(trees[tree_id], feature_index) for tree_id in sorted(trees)
        ]


type Scorer = LinearScorer | TreeScorer


def read_scorer(kind: str, table: DataFrame) -> Scorer:
    """Build a scorer from a table of one model's linear terms or tree nodes."""
    if kind not in MODEL_NAMES:
        raise ValueError(
            f"Unknown model {kind!r}; choose one of {', '.join(MODEL_NAMES)}."
        )
    record_type = Term if kind == LinearScorer.kind else Node
    rows = table.select(*record_type._fields).limit(MAX_MODEL_ROWS + 1).toArrow()
    require_broadcastable_size(rows.num_rows)
    records = map(record_type, *(column.to_pylist() for column in rows.columns))
    if kind != LinearScorer.kind:
        return TreeScorer(kind, tuple(sorted(records)))
    # Sum terms in `FEATURES` order, regardless of storage order, so that a reloaded model gives bit-identical scores.
    feature_index = {name: i for i, name in enumerate(FEATURES)}
    return LinearScorer(
        tuple(
            sorted(
                records,
                key=lambda term: feature_index.get(term.feature, len(feature_index)),
            )
        )
    )


def require_broadcastable_size(n_rows: int) -> None:
    """Raise if a model has too many terms or nodes to be sent to every executor."""
    if n_rows > MAX_MODEL_ROWS:
        raise ValueError(
            f"The model has over {MAX_MODEL_ROWS} rows, too many to send to every executor."
        )


def _apply_optional_mask(mask: Column | None, value: Column) -> Column:
    return value if mask is None else F.when(mask, value)


def _flatten_tree(
    nodes: Mapping[int, Node], feature_index: Mapping[str, int]
) -> FlatTree:
    """Flatten the nodes reachable from the root into arrays, in breadth-first order."""
    queue, inputs, values, children = [1], [], [], []
    for index, node_id in enumerate(queue):
        node = nodes.get(node_id) or Node(0, node_id, None, 0.0)
        inputs.append(feature_index.get(node.feature, len(feature_index)))
        values.append(node.node_value)
        if node.feature is None:
            children += [index, index]
        else:
            children += [len(queue), len(queue) + 1]
            queue += [2 * node_id, 2 * node_id + 1]
    return FlatTree(
        np.array(inputs),
        np.array(values, float),
        np.array(children),
        queue[-1].bit_length() - 1,
    )
