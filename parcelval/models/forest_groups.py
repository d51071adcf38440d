"""Train a separate random forest per dataset, such as one for each branch office's file."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, least, lit, size

from parcelval.models.bagging import (
    CELL_SHAPE,
    LabelScale,
    assemble_trees,
    train_forest_locally,
    train_forest_nodes,
    train_pilot_trees,
    in_pilot_sample,
    label_scale_aggregates,
    quantize_label,
    luck,
)
from parcelval.models.steps import (
    STEPS_DDL,
    get_gaps_by_step,
    locate_steps,
    encode_step_neighborhoods,
)
from parcelval.models.thresholds import MAX_OCCUPIED_CELLS
from parcelval.models.trees import Trees
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import estimate_partition_count
from parcelval.schema import FEATURES, MEASURES, UNIT_PRICE
from parcelval.settings import DEFAULTS, Settings
from parcelval.sources.workspace import materialize

# Maximum row count of a dataset that is fitted within a single task.
IN_TASK_ROWS = 25_000
_BYTES_PER_TASK = 2**20
_CELL_BATCH_SIZE = 1_000

_PLOT_COLUMNS = ["file_id", "row_no", *MEASURES]
_RESULT_DDL = ", ".join(
    [
        "file_id long",
        "row_no long",
        *(f"{name} double" for name in (*MEASURES, "predicted")),
    ]
)
_FILE_SUMMARY_DDL = (
    f"file_id long, steps {STEPS_DDL}, lowest double, highest double, step double"
)


def predict_test_rows(plots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit a forest on each file's training rows and return its test rows with ``predicted``.

    ``plots`` is a materialized table with ``file_id``, ``row_no``, ``is_test``, the measures and
    the file's ``clean_rows`` count. Each forest matches the result of ``fit_forest``. File size
    only determines the execution strategy: small files are fitted in parallel within tasks, while
    files larger than ``IN_TASK_ROWS`` or the pilot sample size share one distributed fit.
    """
    plots = plots.select(
        *_PLOT_COLUMNS, "is_test", "clean_rows", luck("row_no", settings)
    )
    is_small_file = col("clean_rows") <= min(IN_TASK_ROWS, settings.pilot_rows)
    predictions = (
        plots.where(is_small_file)
        .repartition(estimate_partition_count(plots, _BYTES_PER_TASK), "file_id")
        .groupBy("file_id")
        .applyInArrow(lambda table: _fit_and_predict(table, settings), _RESULT_DDL)
    )
    if large_row_count := plots.where(~is_small_file).count():
        return predictions.union(
            _fit_and_predict_distributed(
                plots.where(~is_small_file), large_row_count, settings
            )
        )
    return predictions


def _fit_and_predict(rows: pa.Table, settings: Settings) -> pa.Table:
    is_test = rows["is_test"].to_numpy()
    train = rows.filter(~is_test)
    labels = train[UNIT_PRICE].to_numpy()
    hashes = train["luck"].to_numpy()
    thresholds = train_pilot_trees(train, settings).thresholds({}, len(train), settings)
    bins = [
        edges.searchsorted(rows[name].to_numpy())
        for edges, name in zip(thresholds, FEATURES)
    ]
    cells = np.ravel_multi_index(bins, CELL_SHAPE)

    scale = LabelScale.of(labels.min(), labels.max(), len(train))
    quantized_labels = np.rint((labels - scale.lowest) / scale.step).astype(np.int64)
    trees = train_forest_locally(cells[~is_test], hashes, quantized_labels, settings)
    predicted = pa.array(scale.prices(_predict_cells(trees, cells[is_test])))
    return (
        rows.filter(is_test).select(_PLOT_COLUMNS).append_column("predicted", predicted)
    )


def _predict_cells(trees: Trees, cells: np.ndarray) -> np.ndarray:
    """Return the forest's prediction for each cell, summing the trees in a deterministic order."""
    batches = np.split(cells, range(_CELL_BATCH_SIZE, len(cells), _CELL_BATCH_SIZE))
    sums = [
        sum(trees.leaf_means(np.array(np.unravel_index(x, CELL_SHAPE))))
        for x in batches
    ]
    return np.concatenate(sums) / np.count_nonzero(trees.count[:, 1])


def _fit_and_predict_distributed(
    plots: DataFrame, row_count: int, settings: Settings
) -> DataFrame:
    def bin_feature(index: int) -> Column:
        return size(
            F.filter(col("thresholds")[index], lambda x: x < col(FEATURES[index]))
        )

    def predict(nodes: pa.Table, cells: pa.Table) -> pa.Table:
        scaled_prices = _predict_cells(
            assemble_trees(nodes, settings), cells["cell"].to_numpy()
        )
        return cells.append_column("steps", pa.array(scaled_prices))

    cell = lit(0).cast("long")
    for index, num_bins in enumerate(CELL_SHAPE):
        cell = cell * num_bins + bin_feature(index)
    plots_with_plans = lookup_join(
        plots, _build_training_plans(plots.where("NOT is_test"), settings), "file_id"
    )
    binned = materialize(plots_with_plans.withColumn("cell", cell).drop("thresholds"))

    train = binned.where("NOT is_test").select(
        col("file_id").alias("dataset"),
        "cell",
        "luck",
        quantize_label(col("lowest"), col("step")),
    )
    test = binned.where("is_test")
    predictions = (
        train_forest_nodes(train, row_count, MAX_OCCUPIED_CELLS, settings)
        .groupBy("dataset")
        .cogroup(test.select("file_id", "cell").distinct().groupBy("file_id"))
        .applyInArrow(predict, "file_id long, cell long, steps double")
    )
    join_key = concat_ws(":", "file_id", "cell").alias("place")
    prediction_lookup = materialize(predictions.select(join_key, "steps"))
    price = least(col("lowest") + col("steps") * col("step"), "highest")
    return lookup_join(test.select("*", join_key), prediction_lookup, "place").select(
        *_PLOT_COLUMNS, greatest(price, "lowest").alias("predicted")
    )


def _build_training_plans(train: DataFrame, settings: Settings) -> DataFrame:
    """Compute the feature thresholds and label scale for each file."""

    def summarize_file(sample: pa.Table) -> pa.Table:
        (first_row,) = sample.slice(0, 1).to_pylist()
        scale = LabelScale.of(
            first_row["lowest"], first_row["highest"], first_row["rows"]
        )
        is_sampled = first_row["rows"] > settings.pilot_rows
        steps = encode_step_neighborhoods(
            train_pilot_trees(sample, settings).steps() if is_sampled else []
        )
        scale_columns = {name: [value] for name, value in vars(scale).items()}
        return pa.table(
            {"file_id": [first_row["file_id"]], "steps": steps, **scale_columns}
        )

    def select_thresholds(sample: pa.Table, step_locations: pa.Table) -> pa.Table:
        gaps = get_gaps_by_step(step_locations)
        row_count = sample["rows"][0].as_py()
        selected = train_pilot_trees(sample, settings).thresholds(
            gaps, row_count, settings
        )
        thresholds = pa.array([selected], pa.list_(pa.list_(pa.float64())))
        return pa.table({"file_id": sample["file_id"][:1], "thresholds": thresholds})

    label_stats = train.groupBy("file_id").agg(*label_scale_aggregates())
    train_with_stats = lookup_join(train, materialize(label_stats), "file_id")
    pilot_samples = train_with_stats.where(
        in_pilot_sample(col("luck"), col("rows"), settings)
    )
    pilot_samples = materialize(pilot_samples).groupBy("file_id")
    file_summaries = materialize(
        pilot_samples.applyInArrow(summarize_file, _FILE_SUMMARY_DDL)
    )
    label = quantize_label(col("lowest"), col("step"))
    joined = lookup_join(train, file_summaries, "file_id").withColumnRenamed(
        "file_id", "dataset"
    )
    step_locations = locate_steps(
        joined.select("dataset", *FEATURES, label, "steps")
    ).groupBy("dataset")
    file_thresholds = pilot_samples.cogroup(step_locations).applyInArrow(
        select_thresholds, "file_id long, thresholds array<array<double>>"
    )
    return materialize(file_thresholds.join(file_summaries.drop("steps"), "file_id"))
