"""The benchmark model: a random forest for unit price, saved as tables and scored in the JVM.

All trees share the same split thresholds, so the forest predicts one price per cell (combination of
feature bins). If there are few enough cells to broadcast, their prices are precomputed on save, and
scoring a plot takes four binary searches and a lookup. Forests with more thresholds are scored by
tree traversal. Both methods give the same predictions and need no shuffle or Python UDF.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from parcelval.models.ensemble import save_ensemble, with_forest_prediction
from parcelval.models.trees import LEAF, Trees
from parcelval.operators.joins import lookup_join
from parcelval.schema import FEATURES
from parcelval.sources.location import Location
from parcelval.sources.workspace import new_scratch_dir

MOST_LISTED_PRICES = 2**20

_THRESHOLDS = "thresholds.json"
_NODES = "nodes.parquet"
_PRICES = "prices.parquet"
_ENSEMBLE_DIR = "ensemble"
_NODE_DDL = """
    tree int, node int, feature string, threshold double, row_count long, mean_label double"""
# One row per bin combination of all features but the last, whose bin indexes the prices array.
_PRICE_DDL = "row long, prices array<double>"


def with_cell_index(
    plots: DataFrame, thresholds: Sequence[Sequence[float]], shape: Sequence[int]
) -> DataFrame:
    """Add ``cell``, the row-major index of a plot's bins in ``shape``; null for a null feature."""
    # Bucketizer requires at least three edges and assigns a value on an edge to the upper bin.
    edges = {
        name: [-np.inf, *np.nextafter(values, np.inf).tolist(), np.inf]
        for name, values in zip(FEATURES, thresholds, strict=True)
        if len(values)
    }
    bin_cols = [f"{name}_bin" for name in edges]
    index_sql = "0L"
    for name, size in zip(FEATURES, shape, strict=True):
        index_sql = f"({index_sql}) * {size}" + (
            f" + int({name}_bin)" if name in edges else ""
        )
    if edges:
        bucketizer = Bucketizer(
            inputCols=[*edges], outputCols=bin_cols, splitsArray=[*edges.values()]
        )
        plots = bucketizer.transform(plots)
    return plots.withColumn("cell", expr(index_sql)).drop(*bin_cols)


@dataclass(frozen=True)
class Forest:
    """An in-memory forest: trained trees and the per-feature thresholds their splits refer to."""

    trees: Trees
    thresholds: list[np.ndarray]

    @property
    def leaf_count(self) -> int:
        return int(((self.trees.count > 0) & (self.trees.feature == LEAF)).sum())

    def pruned(self, max_depth: int) -> Forest:
        """Return the forest pruned to ``max_depth``, equivalent to refitting with that limit."""
        return Forest(self.trees.pruned(max_depth), self.thresholds)

    def save(self, folder: Location) -> ForestModel:
        """Save the forest to a new folder and return a model backed by that folder."""
        thresholds = [values.tolist() for values in self.thresholds]
        (folder / _THRESHOLDS).write_json(thresholds)
        (folder / _NODES).write_table(self._nodes())
        if math.prod(len(values) + 1 for values in thresholds) <= MOST_LISTED_PRICES:
            (folder / _PRICES).write_table(self._prices())
        else:
            save_ensemble(self.trees, self.thresholds, folder / _ENSEMBLE_DIR)
        return ForestModel(folder, thresholds)

    def _nodes(self) -> pa.Table:
        node_index = tree, node = np.nonzero(self.trees.count)
        feature = self.trees.feature[node_index]
        is_leaf = self.trees.feature[node_index] == LEAF
        threshold = self.trees.cut_values(self.thresholds)[node_index]
        return pa.table(
            {
                "tree": tree.astype(np.int32),
                "node": node.astype(np.int32),
                "feature": pa.array(FEATURES).take(pa.array(feature, mask=is_leaf)),
                "threshold": pa.array(threshold, mask=is_leaf),
                "row_count": self.trees.count[node_index],
                "mean_label": self.trees.mean[node_index],
            }
        )

    def _prices(self) -> pa.Table:
        grid = self.trees.grid([len(values) + 1 for values in self.thresholds])
        prices = pa.FixedSizeListArray.from_arrays(grid.ravel(), grid.shape[-1])
        return pa.table({"row": np.arange(len(prices)), "prices": prices})


@dataclass(frozen=True)
class ForestModel:
    """A saved forest."""

    folder: Location
    thresholds: list[list[float]]

    @classmethod
    def load(cls, folder: Location) -> ForestModel:
        return cls(folder, (folder / _THRESHOLDS).read_json())

    def save(self, folder: Location) -> None:
        """Copy the forest into a new folder."""
        self.folder.copy_to(folder)

    def transform(self, plots: DataFrame, output_col: str = "predicted") -> DataFrame:
        """Add the mean prediction of the trees as ``output_col``; null if a feature is null."""
        if self._ensemble is not None:
            return with_forest_prediction(self._ensemble, plots, output_col)
        shape = [len(values) + 1 for values in self.thresholds]
        join_key = expr(f"cell div {shape[-1]}")
        binned = with_cell_index(plots, self.thresholds, shape).withColumn(
            "row", join_key
        )
        return (
            lookup_join(binned, self._read(_PRICES, _PRICE_DDL), "row")
            .withColumn(output_col, expr(f"prices[cell % {shape[-1]}]"))
            .drop("cell", "row", "prices")
        )

    @cached_property
    def _ensemble(self) -> RandomForestRegressionModel | None:
        folder = self.folder / _ENSEMBLE_DIR
        return (
            RandomForestRegressionModel.load(folder.path) if folder.exists() else None
        )

    def explain(self, plots: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add the baseline (mean root value), then each feature's contribution, as ``output_cols``.

        The change in mean from a node to its child is attributed to the node's split feature.
        """
        forest = self._forest()
        root_means = forest.trees.mean[forest.trees.count[:, 1] > 0, 1]
        plots = plots.withColumn(output_cols[0], lit(float(root_means.mean())))
        for feature, name in enumerate(output_cols[1:]):
            contributions = replace(forest, trees=forest.trees.credited_to(feature))
            plots = contributions.save(new_scratch_dir(self.folder.spark)).transform(
                plots, name
            )
        return plots

    def _forest(self) -> Forest:
        nodes = (self.folder / _NODES).read_table()
        node_index = tree, node = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        trees = Trees.blank(tree.max() + 1, int(node.max()).bit_length() - 1)
        trees.count[node_index], trees.mean[node_index] = (
            nodes["row_count"],
            nodes["mean_label"],
        )
        trees.feature[node_index] = pc.index_in(
            nodes["feature"], pa.array(FEATURES)
        ).fill_null(LEAF)
        thresholds = [np.array(values) for values in self.thresholds]
        split_bins = np.array(
            [
                values.searchsorted(nodes["threshold"].fill_null(0))
                for values in thresholds
            ]
        )
        trees.cut[node_index] = split_bins[
            trees.feature[node_index], np.arange(len(node))
        ]
        return Forest(trees, thresholds)

    def nodes(self) -> DataFrame:
        """Return one row per node. Node k routes values <= threshold to 2k, others to 2k + 1."""
        return self._read(_NODES, _NODE_DDL)

    def importances(self) -> DataFrame:
        """Return each split feature's importance (mean share of a tree's gain) and split count."""
        nodes = self.nodes()
        children = nodes.selectExpr(
            "tree",
            "int(node div 2) AS node",
            "row_count AS child_rows",
            "mean_label AS child_mean",
        )
        gains = (
            nodes.join(children, ["tree", "node"])
            .groupBy("tree", "feature")
            .agg(
                expr("sum(child_rows * pow(child_mean - mean_label, 2))").alias("gain"),
                expr("count(*) div 2").alias("splits"),
            )
            .withColumn(
                "share", expr("try_divide(gain, sum(gain) OVER (PARTITION BY tree))")
            )
        )
        num_trees_with_splits = nodes.where("node = 2").agg(count("*")).scalar()
        return (
            gains.groupBy("feature")
            .agg(
                F.sum("share").alias("importance"), F.sum("splits").alias("split_count")
            )
            .withColumn("importance", col("importance") / num_trees_with_splits)
        )

    def _read(self, filename: str, ddl: str) -> DataFrame:
        return self.folder.spark.read.schema(ddl).parquet((self.folder / filename).path)
