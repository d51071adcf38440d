"""Use the full dataset to precisely locate price steps (discontinuities) detected in a sample."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, posexplode, struct, try_divide

from parcelval.models.thresholds import PilotSplit, Gap
from parcelval.schema import FEATURES

_BOUNDS = [f"{bound}_{name}" for bound in ("low", "high") for name in FEATURES]
_NEIGHBORHOOD_TYPE = pa.struct(
    [("feature", pa.int32()), *((name, pa.float64()) for name in _BOUNDS)]
)
STEPS_DDL = f"array<struct<feature int, {', '.join(f'{x} double' for x in _BOUNDS)}>>"
_FINE_BINS = 2**14


def encode_step_neighborhoods(steps: Sequence[PilotSplit]) -> pa.Array:
    """Encode the steps' features and neighborhood bounds as one value of the ``steps`` column."""
    return pa.array(
        [[(step.feature, *step.low, *step.high) for step in steps]],
        pa.list_(_NEIGHBORHOOD_TYPE),
    )


def locate_steps(df: DataFrame) -> DataFrame:
    """Return the two feature values that bracket each ``step`` of each ``dataset``.

    ``df`` has the features, an integer ``label`` and the dataset's ``steps``. Rows near a step are
    aggregated into a fine-grained histogram, and the split that minimizes squared error is chosen.
    Only histogram bins are shuffled, and integer sums keep the result deterministic.
    """

    def build_feature_case(prefix: str) -> str:
        cases = (f"WHEN {i} THEN {prefix}{name}" for i, name in enumerate(FEATURES))
        return f"CASE near.feature {' '.join(cases)} END"

    value = build_feature_case("")
    low = build_feature_case("near.low_")
    high = build_feature_case("near.high_")
    histograms = (
        df.select(
            "dataset", *FEATURES, "label", posexplode("steps").alias("step", "near")
        )
        .where(
            " AND ".join(
                f"near.low_{x} < {x} AND {x} <= near.high_{x}" for x in FEATURES
            )
        )
        .withColumn("value", expr(value))
        .withColumn(
            "bin", expr(f"int((value - {low}) / ({high} - {low}) * {_FINE_BINS})")
        )
        .groupBy("dataset", "step", "bin")
        .agg(
            count("*").alias("rows"),
            F.sum("label").alias("labels"),
            F.min("value").alias("least"),
            F.max("value").alias("lower"),
        )
    )
    window = Window.partitionBy("dataset", "step").orderBy("least")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left_count, left_sum, total_count, total_sum = (
        F.sum(name).over(frame).cast("double")
        for frame in (window, full_window)
        for name in ("rows", "labels")
    )
    gain = try_divide(
        (left_sum - left_count * total_sum / total_count) ** 2,
        left_count * (total_count - left_count),
    )
    gap = struct(gain.alias("gain"), "lower", lead("least").over(window).alias("upper"))
    gaps = histograms.withColumn("gap", gap)
    best_gaps = gaps.groupBy("dataset", "step").agg(F.max("gap").alias("gap"))
    return best_gaps.where("gap.gain > 0").select(
        "dataset", "step", "gap.lower", "gap.upper"
    )


def get_gaps_by_step(step_locations: pa.Table) -> dict[int, Gap]:
    """Map each step index to its bounds, given one dataset's rows from ``locate_steps``."""
    return {
        row["step"]: (row["lower"], row["upper"]) for row in step_locations.to_pylist()
    }
