"""Export trained trees to MLlib, which scores them in the JVM with no limit on threshold count."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, when, zeroifnull

from parcelval.models.trees import LEAF, Trees
from parcelval.schema import FEATURES
from parcelval.sources.location import Location

_PLOT, _PRICE = "forest_input", "forest_output"


def save_ensemble(
    trees: Trees, thresholds: Sequence[np.ndarray], folder: Location
) -> None:
    """Write a new folder that ``RandomForestRegressionModel.load`` reads."""

    def build_metadata(model_type: str, **extra_fields) -> dict:
        identity = {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "uid": model_type,
        }
        provenance = {"timestamp": 0, "sparkVersion": folder.spark.version}
        params = {"impurity": "variance", "featuresCol": _PLOT, "predictionCol": _PRICE}
        return (
            identity
            | provenance
            | {"paramMap": params, "defaultParamMap": {}}
            | extra_fields
        )

    trees = Trees(*(values[trees.count[:, 1] > 0] for values in vars(trees).values()))
    num_trees = len(trees.count)
    tree_metadata = [json.dumps(build_metadata("DecisionTree"))] * num_trees
    tree_columns = {
        "treeID": np.arange(num_trees, dtype=np.int32),
        "metadata": tree_metadata,
    }
    forest_metadata = build_metadata(
        "RandomForest", numFeatures=len(FEATURES), numTrees=num_trees
    )
    forest_metadata["paramMap"]["numTrees"] = num_trees
    (folder / "metadata/part-0").write_json(forest_metadata)
    (folder / "treesMetadata/part-0").write_table(
        pa.table(tree_columns | {"weights": np.ones(num_trees)})
    )
    (folder / "data/part-0").write_table(_build_node_data(trees, thresholds))


def _build_node_data(trees: Trees, thresholds: Sequence[np.ndarray]) -> pa.Table:
    """Build MLlib's node table, with contiguous IDs per tree and parents before their children."""
    node_index = tree, node = np.nonzero(trees.count)
    node_ids = (trees.count > 0).cumsum(axis=1, dtype=np.int32) - 1
    is_leaf = trees.feature[node_index] == LEAF
    zeros = np.zeros(len(node))

    def to_list_array(*columns: np.ndarray) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(
            np.column_stack(columns).ravel(), len(columns)
        )

    def get_child_ids(side: int) -> np.ndarray:
        return node_ids[tree, np.where(is_leaf, 0, 2 * node + side)]

    split_data = {
        "featureIndex": trees.feature[node_index].astype(np.int32),
        "leftCategoriesOrThreshold": to_list_array(
            trees.cut_values(thresholds)[node_index]
        ),
        "numCategories": np.full(len(node), -1, np.int32),
    }
    node_data = {
        "id": node_ids[node_index],
        "prediction": trees.mean[node_index],
        "impurity": zeros,
        "impurityStats": to_list_array(
            trees.count[node_index],
            trees.count[node_index] * trees.mean[node_index],
            zeros,
        ),
        "rawCount": trees.count[node_index],
        "gain": zeros,
        "leftChild": get_child_ids(0),
        "rightChild": get_child_ids(1),
        "split": pa.record_batch(split_data).to_struct_array(),
    }
    nodes = pa.record_batch(node_data).to_struct_array()
    return pa.table({"treeID": tree.astype(np.int32), "nodeData": nodes})


def with_forest_prediction(
    model: RandomForestRegressionModel, plots: DataFrame, output_col: str
) -> DataFrame:
    """Add the mean prediction of the trees as ``output_col``; null if any feature is null."""
    vector = array_to_vector(array(*[zeroifnull(x).cast("double") for x in FEATURES]))
    has_all_features = expr(
        " AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES)
    )
    scored = model.transform(plots.withColumn(_PLOT, vector))
    return scored.withColumn(output_col, when(has_all_features, col(_PRICE))).drop(
        _PLOT, _PRICE
    )
