import pytest

from parcelval.models.moments import aggregate_moments, merge_moments
from parcelval.operators import statistics
from parcelval.schema import MEASURES
from parcelval.sources.tables import create_local_dataframe, create_standard_districts
from tests.comparing import assert_same_rows, index_by_key

PLOTS = [
    ("Cam Le", 100, 5, 7.5, 6, 30),
    ("Cam Le", 200, 9, 7.5, 1, 20),
    ("Cam Le", 101, 5, 7.5, 6, 30),
    ("cam le", 50, 4, 7.5, 6, 99),
    ("all", 70, 4, 7.5, 6, 10),
    ("Son Tra", 80, 4, 7.5, 3, 70),
]


@pytest.fixture
def plots(spark):
    return create_local_dataframe(
        spark,
        PLOTS,
        "district string, " + ", ".join(f"{name} double" for name in MEASURES),
    )


def test_report_contains_exactly_the_known_districts(spark, plots):
    report_df = statistics.district_report(
        statistics.compute_district_stats(plots), create_standard_districts(spark)
    )
    rows = report_df.collect()
    assert [row.district_code for row in rows] == [1, 2, 3, 4, 5, 6, 7]
    assert rows[5] == (6, "Cam Le", "Cẩm Lệ", 3, 26.67, 133.67)
    assert rows[0] == (1, "Hai Chau", "Hải Châu", 0, 0, 0)


def test_stats_from_merged_moments_match_direct_aggregation(plots):
    measures = ["price_per_m2_million", "area_m2"]
    partial_moments_df = aggregate_moments(
        plots, ["district", "area_m2"], measures
    ).drop("area_m2")
    merged_df = merge_moments(partial_moments_df, ["district"], len(measures))
    stats_df = statistics.merge_district_stats(
        merged_df, merged_df["mean"][0], merged_df["mean"][1]
    )
    assert_same_rows(stats_df, statistics.compute_district_stats(plots))


def test_constant_measure_has_zero_correlation_including_with_itself(plots):
    matrix = index_by_key(
        statistics.correlations(plots), "row_measure", "column_measure"
    )
    for (row, column), cell in matrix.items():
        assert cell["v"] == matrix[column, row]["v"]
        if "road_width_m" in (row, column):
            assert cell["v"] == 0
        elif row == column:
            assert cell["v"] == 1


def test_districts_with_fewer_than_two_plots_have_no_correlation_or_trend(spark, plots):
    districts_df = create_standard_districts(spark)
    correlations = index_by_key(
        statistics.district_correlations(plots, districts_df), "district", "feature"
    )
    assert correlations["Cam Le", "frontage_m"]["correlation"] == -1
    assert correlations["Son Tra", "area_m2"]["correlation"] == 0
    assert correlations["Hai Chau", "area_m2"]["row_count"] == 0

    trends = {
        row.district: row[2:]
        for row in statistics.district_trends(plots, districts_df).collect()
    }
    assert len(trends) == 8
    assert trends["Son Tra"] == (1, None, None, 80, 80)
    assert trends["Hai Chau"] == (0, None, None, None, None)
    assert trends["all"][0] == len(PLOTS)


@pytest.mark.parametrize(
    ("points", "ends"),
    [
        ([(1, 0), (2, 0), (3, 9)], [("start", 1, 0), ("end", 3, 7.5)]),
        ([(0.1, 1), (0.1, 2), (0.1, 3)], []),
        ([(1, 1)], []),
        ([], []),
    ],
)
def test_trend_endpoints(spark, points, ends):
    assert (
        statistics.trend_endpoints(
            create_local_dataframe(spark, points, "x double, y double")
        ).collect()
        == ends
    )


def test_trim_upper_tails_computes_both_cutoffs_before_filtering(plots):
    trimmed_rows = statistics.trim_upper_tails(plots).collect()
    assert sorted(row.area_m2 for row in trimmed_rows) == [70, 80, 100, 101]
