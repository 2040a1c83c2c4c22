"""A random forest trained with MLlib and exported to NumPy arrays for inference inside a task."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadbay.scratch import working_path


@dataclass(frozen=True)
class Forest:
    """Flattened nodes of all trees. A leaf is its own child; ``chance`` is its positive-class rate."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    chance: np.ndarray
    depth: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over all trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.chance[nodes].mean(axis=1)


def train_forest(
    training_df: DataFrame, num_trees: int, max_depth: int, seed: int
) -> Forest:
    """Fit a random forest on the columns ``features`` (array of doubles) and ``label`` (boolean)."""
    spark = training_df.sparkSession
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    model = classifier.fit(
        training_df.select(
            array_to_vector("features").alias("features"), col("label").cast("int")
        )
    )
    model_path = working_path(spark, "forest")
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id AS node",
        "greatest(nodeData.split.featureIndex, 0) AS feature",
        "zeroifnull(get(nodeData.split.leftCategoriesOrThreshold, 0)) AS threshold",
        "greatest(nodeData.leftChild - nodeData.id, 0) AS to_left",
        "greatest(nodeData.rightChild - nodeData.id, 0) AS to_right",
        "get(nodeData.impurityStats, 0) AS negatives",
        "zeroifnull(get(nodeData.impurityStats, 1)) AS positives",
    )
    table = nodes_df.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    node_indices = np.arange(len(table))
    return Forest(
        np.flatnonzero(nodes["node"] == 0),
        nodes["feature"],
        nodes["threshold"],
        node_indices + nodes["to_left"],
        node_indices + nodes["to_right"],
        nodes["positives"] / np.maximum(nodes["positives"] + nodes["negatives"], 1),
        max_depth,
    )
