"""Audit data and prediction changes when a source's model is refitted on another file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, struct, when, zeroifnull

from parcelval.models.linear_groups import (
    coefficient_columns,
    prediction_from_coefficients,
)
from parcelval.operators.joins import lookup_join
from parcelval.schema import NUMBERS
from parcelval.sources.workspace import materialize

# Upper bound on the floating-point error between fits of the same rows in different orders.
_SHIFT_TOLERANCE = 1e-6
_FILE_ID_COLUMNS = ["old_file_id", "new_file_id"]
_CONTENT_COLUMNS = ["district", *NUMBERS]


def audit_refits(history: DataFrame, plots: DataFrame, models: DataFrame) -> DataFrame:
    """Report kept, added and removed row counts and price shifts for each model replacement.

    Rows are compared by content, as multisets. Shifts are the absolute differences between the two
    models' unit prices for the new file's rows. Each pair of files is compared once.
    """
    refits = materialize(
        history.where("replaced_file_id IS NOT NULL").selectExpr(
            "check_id",
            "source_id",
            "replaced_file_id AS old_file_id",
            "model_file_id AS new_file_id",
            "concat_ws(':', replaced_file_id, model_file_id) AS pair",
        )
    )
    distinct_plots = materialize(
        plots.groupBy("file_id", *_CONTENT_COLUMNS).agg(count("*").alias("copies"))
    )
    row_counts = distinct_plots.groupBy("file_id").agg(F.sum("copies").alias("rows"))
    fit_summary = struct("rows", *coefficient_columns())
    files = materialize(
        models.join(row_counts, "file_id").select("file_id", fit_summary.alias("file"))
    )
    pairs = refits.select("pair", *_FILE_ID_COLUMNS).distinct()
    for version in ("old", "new"):
        pairs = lookup_join(
            pairs, files.toDF(f"{version}_file_id", version), f"{version}_file_id"
        )
    coefficient_deltas = [
        expr(f"new.{x} - old.{x}").alias(x) for x in coefficient_columns()
    ]
    pairs = materialize(
        pairs.select("pair", *_FILE_ID_COLUMNS, "old.rows", *coefficient_deltas)
    )

    def alias_plots(version: str) -> DataFrame:
        return distinct_plots.toDF(f"{version}_file_id", *_CONTENT_COLUMNS, version)

    kept_count = F.sum(least("new", zeroifnull("old")))
    shift = F.abs(prediction_from_coefficients())
    pair_metrics = (
        lookup_join(alias_plots("new"), pairs, "new_file_id", "inner")
        .join(alias_plots("old"), ["old_file_id", *_CONTENT_COLUMNS], "left")
        .groupBy("pair")
        .agg(
            kept_count.alias("kept_rows"),
            (F.sum("new") - kept_count).alias("added_rows"),
            (F.max("rows") - kept_count).alias("removed_rows"),
            _zero_negligible_shift(F.sum(shift * col("new")) / F.sum("new")).alias(
                "mean_shift"
            ),
            _zero_negligible_shift(F.max(shift)).alias("max_shift"),
        )
    )
    return lookup_join(refits, materialize(pair_metrics), "pair").drop("pair")


def _zero_negligible_shift(shift: Column) -> Column:
    return when(shift < _SHIFT_TOLERANCE, 0.0).otherwise(shift)
