"""Descriptive statistics of clean listings, each computed in one pass with partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    grouping,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
)

from parcelval.functions.aggregates import correlation, linear_fit, moments
from parcelval.functions.prices import floor_at_zero
from parcelval.functions.rounding import round_exact, round_mean
from parcelval.operators.joins import lookup_join
from parcelval.operators.quantiles import exact_quantiles
from parcelval.operators.sampling import take_ordered, shuffle_key
from parcelval.schema import MEASURES, SIZES, UNIT_PRICE
from parcelval.settings import DEFAULTS, Settings

# Display labels of the measures in the correlation heatmap.
MEASURE_LABELS = {
    "area_m2": "Diện tích",
    "frontage_m": "Mặt tiền",
    "road_width_m": "Đường",
    "district_code": "Khu vực",
    "price_per_m2_million": "Đơn giá",
}
DISTRICT_STAT_COLUMNS = ("listing_count", "avg_price", "avg_area")
UPPER_TAIL_QUANTILE = 0.98
SCATTER_POINTS = 350

_TREND_STAT_COLUMNS = ("row_count", "slope", "intercept", "min_area", "max_area")


def _district_stat_exprs(
    count: Column, price_sum: Column, area_sum: Column
) -> list[Column]:
    exprs = (count, round_mean(price_sum / count, 2), round_mean(area_sum / count, 2))
    return [
        expr.alias(name)
        for name, expr in zip(DISTRICT_STAT_COLUMNS, exprs, strict=True)
    ]


def compute_district_stats(
    listings: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean unit price and mean area, to 2 decimals, per raw district name."""
    agg_exprs = _district_stat_exprs(F.count("*"), F.sum(UNIT_PRICE), F.sum("area_m2"))
    return listings.groupBy(*within, "district").agg(*agg_exprs)


def merge_district_stats(
    groups: DataFrame, mean_price: Column, mean_area: Column
) -> DataFrame:
    """Like ``compute_district_stats``, but from pre-aggregated groups' ``count`` and means."""
    sums = [F.sum(col("count") * mean) for mean in (mean_price, mean_area)]
    return groups.groupBy("district").agg(*_district_stat_exprs(F.sum("count"), *sums))


def district_report(stats: DataFrame, districts: DataFrame) -> DataFrame:
    """Return stats for every known district, sorted by code and zero-filled if it has no rows."""
    return (
        districts.join(stats, "district", "left")
        .fillna(0, list(DISTRICT_STAT_COLUMNS))
        .select("district_code", "district", "label", *DISTRICT_STAT_COLUMNS)
        .repartition(1)
        .sortWithinPartitions("district_code")
    )


def reports_by_file(
    files: DataFrame, stats: DataFrame, districts: DataFrame
) -> DataFrame:
    """Pair each row of ``files`` with every known district and attach its stats, or zeros.

    The districts are a fixed list, so they are exploded from a constant array on every row.
    """
    all_districts = districts.agg(collect_list(struct("*"))).scalar()
    return (
        files.withColumn("districts", all_districts)
        .select(*files.columns, inline("districts"))
        .join(stats, ["file_id", "district"], "left")
        .fillna(0, list(DISTRICT_STAT_COLUMNS))
    )


def correlations(listings: DataFrame) -> DataFrame:
    """Return the correlation ``v`` of each ordered pair of measures, numbered in row-major order.

    ``y`` and ``x`` are the labels of ``row_measure`` and ``column_measure``. ``v`` has 3 decimals
    and is 0 where a measure is constant.
    """
    width = len(MEASURES)
    row = F.expr(f"int(cell div {width})")
    column = col("cell") % width
    names = lit(list(MEASURES))
    labels = lit([MEASURE_LABELS[name] for name in MEASURES])

    def stddev(index: Column) -> Column:
        has_variance = get("low", index) < get("high", index)
        return when(has_variance, sqrt(get("covariance", index * (width + 1))))

    pearson = try_divide("shared", stddev(row) * stddev(column))
    return (
        listings.agg(*moments(MEASURES))
        .select("*", posexplode("covariance").alias("cell", "shared"))
        .select(
            (col("cell") + 1).alias("position"),
            get(names, row).alias("row_measure"),
            get(names, column).alias("column_measure"),
            get(labels, column).alias("x"),
            get(labels, row).alias("y"),
            coalesce(pearson, lit(0.0)).alias("v"),
        )
        .withColumn("v", round_exact("v", 3))
    )


def correlation_table(cells: DataFrame) -> DataFrame:
    """Pivot the output of ``correlations`` into a matrix with one row and column per measure."""
    grouped = cells.groupBy(
        col("row_measure").alias("measure"), col("y").alias("label")
    )
    return grouped.pivot("column_measure", list(MEASURES)).agg(F.max("v")).fillna(0.0)


def district_correlations(listings: DataFrame, districts: DataFrame) -> DataFrame:
    """Correlate each size feature with unit price per known district, using 0 if undefined."""
    stats = listings.groupBy("district").agg(
        F.count("*").alias("row_count"),
        *[correlation(size, UNIT_PRICE).alias(size) for size in SIZES],
    )
    return (
        districts.join(stats, "district", "left")
        .fillna(0)
        .unpivot(["district", "row_count"], list(SIZES), "feature", "correlation")
        .select("district", "feature", "row_count", round_exact("correlation", 3))
    )


def trim_upper_tails(df: DataFrame) -> DataFrame:
    """Keep listings at or below the 98th percentile of both area and unit price."""
    cutoffs = exact_quantiles(
        df, dict.fromkeys(("area_m2", UNIT_PRICE), (UPPER_TAIL_QUANTILE,))
    )
    for name, (cutoff,) in cutoffs.items():
        df = df.where(col(name) <= lit(cutoff.value))
    return df


def scatter_sample(plots: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sample area ``x`` and unit price ``y`` deterministically and independently of the holdout."""
    points = plots.select(
        shuffle_key("sample", settings.seed).alias("sample_key"),
        "listing_id",
        col("area_m2").alias("x"),
        col(UNIT_PRICE).alias("y"),
    )
    return take_ordered(points, ["sample_key", "listing_id"], SCATTER_POINTS).drop(
        "sample_key"
    )


def trend_endpoints(points: DataFrame) -> DataFrame:
    """Return the least-squares line's endpoints, floored at 0, or no rows if ``x`` is constant."""
    return (
        points.agg(
            *linear_fit("y", "x"), F.min("x").alias("start"), F.max("x").alias("end")
        )
        .where("slope IS NOT NULL")
        .unpivot(["slope", "intercept"], ["start", "end"], "point", "x")
        .select("point", "x", floor_at_zero(F.expr("intercept + slope * x")).alias("y"))
    )


def round_chart_points(points: DataFrame) -> DataFrame:
    """Round ``x`` and ``y`` to the 2 decimals shown in charts."""
    return points.withColumns({name: round_exact(name, 2) for name in ("x", "y")})


def district_trends(plots: DataFrame, districts: DataFrame) -> DataFrame:
    """Regress unit price on area per known district and overall (district ``all``, code 0)."""
    known_districts = districts.select("district", col("district").alias("name"))
    trends = (
        lookup_join(plots, known_districts, "district")
        .rollup("name")
        .agg(
            grouping("name").cast("boolean").alias("overall"),
            F.count("*").alias("row_count"),
            *linear_fit(UNIT_PRICE, "area_m2"),
            F.min("area_m2").alias("min_area"),
            F.max("area_m2").alias("max_area"),
        )
        .withColumn("district", F.expr("IF(overall, 'all', name)"))
    )
    report_keys = districts.selectExpr(
        "district_code", "district", "false AS overall"
    ).union(districts.sparkSession.sql("SELECT 0, 'all', true"))
    return (
        report_keys.join(trends, ["district", "overall"], "left")
        .fillna(0, ["row_count"])
        .select("district_code", "district", *_TREND_STAT_COLUMNS)
    )
