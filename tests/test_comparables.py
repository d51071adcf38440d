"""Test the nearest-neighbour search for comparable listings against a brute-force search."""

import math
import random

from parcelval.operators import comparables
from parcelval.schema import SIZES
from parcelval.sources.tables import create_local_dataframe

DEVIATIONS = dict(zip(SIZES, (100.0, 3.0, 5.0), strict=True))
PLOT_DDL = "district string, area_m2 double, frontage_m double, road_width_m double"
LISTING_DDL = f"listing_id long, price_per_m2_million double, {PLOT_DDL}"


def random_plots(rng: random.Random, count: int) -> list[tuple]:
    sizes = ((rng.lognormvariate(5, 1), rng.uniform(2, 20)) for _ in range(count))
    return [
        ("large", round(area), round(frontage), rng.choice([3, 7.5]))
        for area, frontage in sizes
    ]


def test_the_boxes_lose_no_neighbour(spark):
    rng = random.Random(0)
    listing_data = random_plots(rng, 2050) + [("large", 100, 5, 7.5)] * 1000
    listing_data += [("small", 50, 4, 3)] * 2
    # Closer to a larger plot than the duplicates above, but tied once distances are rounded.
    listing_data.insert(0, ("large", 100.000001, 5, 7.5))
    plot_data = (
        random_plots(rng, 150)
        + [("large", 100.25, 5, 7.5)] * 2
        + [("large", 1e-9, 0, 0)]
    )
    plot_data += [("large", area, 1e4, 0) for area in (1e6, 1e30, 1e300)]
    plot_data += [("small", 70, 4, 3), ("empty", 70, 4, 3)]

    def distance(plot, listing):
        diffs = [
            (a - b) / scale
            for a, b, scale in zip(plot[1:4], listing[1:], DEVIATIONS.values())
        ]
        return round(
            math.sqrt(diffs[0] * diffs[0] + diffs[1] * diffs[1] + diffs[2] * diffs[2]),
            6,
        )

    rows = [(i, i / 2, *plot) for i, plot in enumerate(listing_data)]
    listings_df = create_local_dataframe(spark, rows, LISTING_DDL)
    plots_df = create_local_dataframe(spark, plot_data, PLOT_DDL)
    results = comparables.with_comparables(plots_df, listings_df, DEVIATIONS).collect()
    assert sorted(row[:4] for row in results) == sorted(plot_data)
    for row in results:
        candidates = [
            (distance(row, x), -i)
            for i, x in enumerate(listing_data)
            if x[0] == row.district
        ]
        assert [(x.distance, -x.listing_id) for x in row.comparables] == sorted(
            candidates
        )[:5]


def test_finds_neighbours_across_box_boundaries(spark, monkeypatch):
    monkeypatch.setattr(comparables, "_BOX_LISTINGS", 128)
    monkeypatch.setattr(comparables, "_PLOTS_AT_ONCE", 8)
    test_the_boxes_lose_no_neighbour(spark)


def test_candidate_count_is_bounded_for_dense_listings(spark):
    listing_data = [(i, 1, "large", 100 + i * 1e-7, 5, 7.5) for i in range(2000)]
    plot_data = [(str(i), "large", 100, 6 + i, 7.5) for i in range(20)]
    boxes = comparables._Boxes.of(
        create_local_dataframe(spark, listing_data, LISTING_DDL), DEVIATIONS, count=5
    )
    plots_df = create_local_dataframe(spark, plot_data, f"plot string, {PLOT_DDL}")
    assert boxes.candidates(plots_df).count() == 20 * 5


def test_candidate_search_prunes_most_listings(spark):
    rng = random.Random(1)
    listing_data = [(i, 1, *plot) for i, plot in enumerate(random_plots(rng, 15_000))]
    plot_data = [(str(i), *plot) for i, plot in enumerate(random_plots(rng, 200))]
    boxes = comparables._Boxes.of(
        create_local_dataframe(spark, listing_data, LISTING_DDL), DEVIATIONS, count=5
    )
    plots_df = create_local_dataframe(spark, plot_data, f"plot string, {PLOT_DDL}")
    assert boxes.candidates(plots_df).count() < 200 * 30
