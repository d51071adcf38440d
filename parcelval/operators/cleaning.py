"""Clean raw listings into validated land plots for statistics and model training.

Four rules apply, in this order:

1. the property type is land;
2. no required value is missing or unparseable;
3. sizes, district code and total price are within their valid ranges;
4. the unit price is between two quantiles of the listings that passed rules 1 to 3.

The first three are row-level checks and also work on streaming DataFrames.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from parcelval.errors import TooFewRowsError
from parcelval.functions.cells import null_if_missing, parse_number
from parcelval.operators.quantiles import SKETCH_ACCURACY, Histogram, exact_quantiles
from parcelval.schema import NUMBERS, REQUIRED_COLUMNS, UNIT_PRICE, require_columns
from parcelval.settings import DEFAULTS, Settings

# Maps each rule's reject reason to the funnel stage of the listings that pass it.
STAGE_BY_REJECT_REASON = {
    "not_land": "land",
    "missing_value": "complete",
    "out_of_range": "in_range",
    "price_outlier": "trimmed",
}


@dataclass(frozen=True)
class TrimBounds:
    """Inclusive unit price bounds for rule 4 (None for empty input) and the retained row count."""

    low: float | None
    high: float | None
    kept: int

    def keeps(self) -> Column:
        """Return a predicate for listings whose unit price is within the bounds."""
        return col(UNIT_PRICE).between(lit(self.low), lit(self.high))


def require_min_rows(count: int, settings: Settings = DEFAULTS) -> None:
    """Raise ``TooFewRowsError`` unless ``count`` clean listings are enough to train on."""
    if count < settings.min_rows:
        raise TooFewRowsError(count, settings.min_rows)


def parse(raw: DataFrame) -> DataFrame:
    """Parse the required columns. Missing or unparseable values become null; no row is dropped."""
    require_columns(raw.columns)
    numeric_columns = [
        parse_number(col(name).cast("string")).alias(name) for name in NUMBERS
    ]
    district = null_if_missing(col("district").cast("string")).alias("district")
    other_columns = [
        col(f"`{name}`") for name in raw.columns if name not in REQUIRED_COLUMNS
    ]
    # The generator blocks predicate pushdown, so downstream filters do not re-parse values.
    return raw.select(*other_columns, inline(array(struct(district, *numeric_columns))))


def is_land(listings: DataFrame) -> Column:
    """Check that a listing is land (rule 1). Always true if its source has no ``property_type``."""
    if "property_type" not in listings.columns:
        return lit(True)
    land = col("property_type").eqNullSafe("land")
    return (
        land | ~col("has_property_type")
        if "has_property_type" in listings.columns
        else land
    )


def is_complete() -> Column:
    """Check that a parsed listing has no nulls in the required columns (rule 2)."""
    return reduce(and_, map(isnotnull, REQUIRED_COLUMNS))


def is_in_range(settings: Settings = DEFAULTS) -> Column:
    """Check that a parsed listing's values are within the configured ranges (rule 3)."""
    return reduce(and_, _range_checks(settings).values(), lit(True))


def _range_checks(settings: Settings) -> dict[str, Column]:
    return {name: col(name).between(low, high) for name, low, high in settings.ranges}


def in_range_listings(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the parsed listings that pass rules 1 to 3."""
    return parse(raw).where(is_land(raw) & is_complete() & is_in_range(settings))


def compute_exact_trim_bounds(
    in_range: DataFrame, settings: Settings = DEFAULTS, prices: Histogram | None = None
) -> TrimBounds:
    """Compute exact bounds for rule 4. An optional histogram of unit ``prices`` saves one pass."""
    histograms = prices and {UNIT_PRICE: prices}
    low, high = exact_quantiles(
        in_range, {UNIT_PRICE: settings.trim_quantiles}, histograms
    )[UNIT_PRICE]
    return TrimBounds(low.value, high.value, low.total - low.below - high.above)


def estimate_trim_bounds(
    in_range: DataFrame, settings: Settings = DEFAULTS
) -> TrimBounds:
    """Estimate the bounds for rule 4 from a mergeable sketch. The retained row count is exact."""
    sketch = percentile_approx(
        UNIT_PRICE, list(settings.trim_quantiles), SKETCH_ACCURACY
    )
    bounds = in_range.agg(sketch).first()[0]
    if bounds is None:
        return TrimBounds(None, None, 0)
    return TrimBounds(
        *bounds, kept=in_range.where(col(UNIT_PRICE).between(*bounds)).count()
    )


def flag_rejects(
    raw: DataFrame, trim: TrimBounds | None = None, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse listings and flag each with the first rule it fails.

    Adds ``reason`` and the failing ``column_name``, both null for a valid listing, and ``raw``, a
    struct of the original unparsed values. Rule 4 applies only if ``trim`` is given.
    """
    require_columns(raw.columns)
    checks = [("not_land", "property_type", is_land(raw))]
    checks += [("missing_value", name, isnotnull(name)) for name in REQUIRED_COLUMNS]
    checks += [
        ("out_of_range", name, passes)
        for name, passes in _range_checks(settings).items()
    ]
    if trim:
        checks.append(("price_outlier", UNIT_PRICE, trim.keeps()))
    failures = [(reason, name, ~passes) for reason, name, passes in checks]
    raw_columns = [
        name for name in ("property_type", *REQUIRED_COLUMNS) if name in raw.columns
    ]
    return parse(raw.withColumn("raw", struct(*raw_columns))).withColumns(
        {
            "reason": coalesce(*[when(fails, reason) for reason, _, fails in failures]),
            "column_name": coalesce(
                *[when(fails, name) for _, name, fails in failures]
            ),
        }
    )


def compute_funnel(flagged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the ``flagged`` listings that each rule keeps and drops, in a single pass."""
    drop_counts = [
        count_if(col("reason") == reason).alias(reason)
        for reason in STAGE_BY_REJECT_REASON
    ]
    kept_expr = "raw"
    stages = ["struct('raw' AS stage, raw AS kept, 0L AS dropped)"]
    for reason, stage in STAGE_BY_REJECT_REASON.items():
        kept_expr += f" - {reason}"
        stages.append(
            f"struct('{stage}' AS stage, {kept_expr} AS kept, {reason} AS dropped)"
        )
    return (
        flagged.agg(F.count("*").alias("raw"), *drop_counts)
        .select(posexplode(array(*map(expr, stages))).alias("stage_no", "counts"))
        .select("stage_no", "counts.*")
        .withColumn("enough", col("kept") >= settings.min_rows)
    )
