"""Convert MLlib tree models to `Node` records, so that all models are saved and scored the same way."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from moundwatch.models.scorers import Node, require_broadcastable_size
from moundwatch.session import new_scratch_path


def extract_tree_nodes(
    spark: SparkSession,
    model: RandomForestClassificationModel | GBTClassificationModel,
    features: Sequence[str],
) -> list[Node]:
    """Return nodes that reproduce the model's probabilities. Python can only read the leaves from a saved model."""
    require_broadcastable_size(model.totalNumNodes)
    path = new_scratch_path(spark, "mllib-trees")
    model.save(path)
    if isinstance(model, GBTClassificationModel):
        # MLlib's margin is half the log-odds.
        leaf_value = 2 * F.get(F.lit(model.treeWeights), "treeID") * F.col("prediction")
    else:
        leaf_value = F.expr(
            "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0)"
        )
    node_data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    split_cols = ["split.featureIndex", F.get("split.leftCategoriesOrThreshold", 0)]
    preorder = sorted(
        node_data.select(
            "treeID", "id", "leftChild", "rightChild", *split_cols, leaf_value
        ).collect()
    )

    nodes, node_ids = [], {}
    for tree, mllib_id, left, right, feature_index, threshold, value in preorder:
        node_id = node_ids.pop((tree, mllib_id), 1)
        if left < 0:
            nodes.append(Node(tree + 1, node_id, None, value))
        else:
            # MLlib branches right on `>` and `Node` on `>=`, so use the next float above the threshold.
            nodes.append(
                Node(
                    tree + 1,
                    node_id,
                    features[feature_index],
                    math.nextafter(threshold, math.inf),
                )
            )
            node_ids |= {(tree, left): 2 * node_id, (tree, right): 2 * node_id + 1}
    return sorted(nodes)
