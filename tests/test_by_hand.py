"""Test audits and valuations on small datasets with hand-computed expected values."""

import hashlib
from collections import Counter
from datetime import date, datetime

import pytest

from parcelval.plans import demand, experiments, statistics, valuation
from tests.building import make_listing, make_request, write_tables
from tests.comparing import index_by_key

# Area is the only feature that varies, so the fitted unit price is 50 - area / 5.
SMALL = {"area_m2": "100", "price_per_m2_million": "30", "price_million_vnd": "3000"}
LARGE = {"area_m2": "200", "price_per_m2_million": "10", "price_million_vnd": "2000"}
UNPRICED = {"price_per_m2_million": None, "price_million_vnd": "NA"}
CELLS = [
    *[SMALL | {"seller_id": 1}] * 12,
    *[LARGE | {"seller_id": 2}] * 12,
    SMALL | {"price_million_vnd": "3030"},
    SMALL | {"price_million_vnd": "3031", "seller_id": 2},
    *[LARGE | {"district": "Son Tra"}] * 3,
    SMALL | {"district": "cam le", "district_code": "6.0"},
    UNPRICED | {"area_m2": "150", "district_code": "junk"},
    UNPRICED | {"area_m2": "9000"},
    UNPRICED | {"district": "Elsewhere"},
    UNPRICED | {"frontage_m": None},
    UNPRICED | {"property_type": "house"},
]
REQUESTS = [
    *[make_request(1)] * 2,
    make_request(2, area_m2="300", road_width_m="7"),
    make_request(
        3, session_id=2, area_m2="200", frontage_m="6", algorithm="random_forest"
    ),
    make_request(4, district="Hoa Vang", area_m2="50"),
    make_request(5, area_m2="-1"),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    listings = [make_listing(i, **overrides) for i, overrides in enumerate(CELLS)]
    return write_tables(
        tmp_path_factory.mktemp("hand"), listings=listings, quote_requests=REQUESTS
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            statistics.district_code_audit,
            [
                ("Cam Le", 6, 6, "match", 26),
                ("Son Tra", 6, 3, "mismatch", 3),
                ("cam le", 6, None, "unknown_name", 1),
            ],
        ),
        (
            statistics.listed_total_audit,
            [
                ("Cam Le", 26, 66_061, 66_000, 1),
                ("Son Tra", 3, 6000, 6000, 0),
                ("cam le", 1, 3000, 3000, 0),
            ],
        ),
        (
            valuation.value_unpriced_listings,
            [(30, "Cam Le", 20, 3000, 3), (31, "Cam Le", 0, 0, 0)],
        ),
        (
            valuation.seller_portfolio_value,
            [(1, 12, 1200, 36_000, 36_000, 1), (2, 13, 2500, 27_000, 27_000, 1)],
        ),
        (
            demand.district_demand_and_supply,
            [
                ("Cam Le", 26, 3800 / 26, 3, 2, 200, 3 / 26),
                ("Hai Chau", 0, None, 0, 0, None, None),
                ("Hoa Vang", 0, None, 1, 1, 50, None),
                ("Lien Chieu", 0, None, 0, 0, None, None),
                ("Ngu Hanh Son", 0, None, 0, 0, None, None),
                ("Son Tra", 3, 200, 0, 0, None, 0),
                ("Thanh Khe", 0, None, 0, 0, None, None),
            ],
        ),
        (
            demand.quote_range_audit,
            [
                ("Cam Le", "linear", 2, 1, 0, 1, 1, 1),
                ("Cam Le", "random_forest", 1, 0, 1, 0, 1, None),
                ("Hoa Vang", "linear", 1, 1, 0, 0, 1, 0),
            ],
        ),
    ],
)
def test_job_output_matches_hand_computed_values(spark, data, job, expected):
    assert sorted(job(spark, data).collect()) == [
        pytest.approx(row) for row in expected
    ]


def test_interaction_term_collinear_with_area_gets_half_the_weight(spark, data):
    fits = index_by_key(experiments.interaction_feature_fit(spark, data), "variant")
    columns = ("w_area", "w_frontage", "w_road", "w_district", "w_product", "r2")
    assert [fits["base"][name] for name in columns] == pytest.approx(
        [-1, 0, 0, 0, None, 1]
    )
    assert [fits["with_product"][x] for x in columns] == pytest.approx(
        [-0.5, 0, 0, 0, -0.5, 1]
    )


def test_underpriced_listings_returns_twenty_cheapest_identical_plots(spark, tmp_path):
    prices = ["20"] * 18 + ["10"] * 6 + ["50"] * 30
    listings = [
        make_listing(i, price_per_m2_million=price) for i, price in enumerate(prices)
    ]
    listings.append(make_listing(99, price_per_m2_million="10", district="Elsewhere"))
    input_dir = write_tables(tmp_path, listings=listings)
    actual = sorted(valuation.underpriced_listings(spark, input_dir).collect())
    assert [row[1:3] for row in actual] == list(
        enumerate([*range(18, 24), *range(14)], 1)
    )
    (mean,) = {row.predicted for row in actual}
    assert 30 < mean < 40
    discounts = [1 - 10 / mean] * 6 + [1 - 20 / mean] * 14
    assert [row.discount for row in actual] == pytest.approx(discounts)


def test_correlation_is_perfect_for_area_and_price_and_zero_elsewhere(spark, data):
    matrix = {
        row.measure: row[2:]
        for row in statistics.correlation_pivot(spark, data).collect()
    }
    assert matrix.pop("area_m2") == (1, 0, 0, 0, -1)
    assert matrix.pop("price_per_m2_million") == (-1, 0, 0, 0, 1)
    assert list(matrix.values()) == [(0,) * 5] * 3


def test_cross_validation_predicts_training_mean_for_identical_plots(spark, tmp_path):
    prices = [10, 30, 30] * 20
    listings = [
        make_listing(i, price_per_m2_million=str(price))
        for i, price in enumerate(prices)
    ]
    keys = [hashlib.md5(f"split:42:{i}".encode()).hexdigest() for i in range(60)]
    folds_df = experiments.linear_cross_validation(
        spark, write_tables(tmp_path, listings=listings)
    )
    rows = folds_df.collect()
    assert Counter(row.fold for row in rows) == Counter(range(5))
    for row in rows:
        held_out = [
            price
            for price, key in zip(prices, keys)
            if int(key[:8], 16) % 5 == row.fold
        ]
        mean = (sum(prices) - sum(held_out)) / (60 - len(held_out))
        assert (row.train_count, row.test_count) == (60 - len(held_out), len(held_out))
        assert row.mae == pytest.approx(
            100 * sum(abs(x - mean) for x in held_out) / len(held_out)
        )


def test_backtest_predicts_mean_of_prior_months_for_identical_plots(spark, tmp_path):
    prices_by_month = {1: [10] * 10, 2: [30] * 10, 3: [30, 50] * 10, 5: [30] * 4}
    month_prices = [
        (month, price) for month, prices in prices_by_month.items() for price in prices
    ]
    listings = [
        make_listing(
            i, price_per_m2_million=str(price), posted_at=datetime(2025, month, 9)
        )
        for i, (month, price) in enumerate(month_prices)
    ]
    input_dir = write_tables(
        tmp_path, listings=[*listings, make_listing(99, posted_at=None)]
    )
    march, may = sorted(experiments.monthly_refit_backtest(spark, input_dir).collect())
    assert (march[:3], may[:3]) == (
        (date(2025, 3, 1), 20, 20),
        (date(2025, 5, 1), 40, 4),
    )
    assert march[3:] == pytest.approx((2000, 5e6**0.5, -4))
    assert may[3:] == pytest.approx((0, 0, 0), abs=1e-6)
