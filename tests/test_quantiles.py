import numpy as np
import pytest

from parcelval.operators import quantiles
from parcelval.operators.quantiles import Quantile, exact_quantiles, value_at_rank
from parcelval.sources.tables import create_local_dataframe

FRACTIONS = (0, 0.05, 0.5, 0.95, 0.98, 1)
_rng = np.random.default_rng(3)
SAMPLES = {
    "one value": np.array([4.5]),
    "spread": _rng.lognormal(3, 1, 2001),
    "a third are one value": np.r_[np.full(700, 41.5), _rng.normal(45, 2, 1400)],
    "both signs and zeros": np.r_[_rng.normal(0, 1e-3, 500), 0.0, -0.0, 0.0],
    "all in one bucket": 50 + _rng.random(2000) * 1e-9,
    "extremes": np.array([-1e308, -5e-324, 0.0, 5e-324, 1e-300, 1.0, 1e300, 1.7e308]),
}


def make_values_df(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


def assert_exact_quantiles(actual, values):
    for quantile, expected in zip(actual, np.quantile(values, FRACTIONS), strict=True):
        assert quantile.value == pytest.approx(expected, rel=1e-13, abs=0)
        counts = (
            len(values),
            (values < quantile.value).sum(),
            (values > quantile.value).sum(),
        )
        assert (quantile.total, quantile.below, quantile.above) == counts


@pytest.mark.parametrize("name", SAMPLES)
def test_quantiles_match_numpy(spark, name):
    df = make_values_df(spark, [*SAMPLES[name].tolist(), None])
    assert_exact_quantiles(exact_quantiles(df, {"x": FRACTIONS})["x"], SAMPLES[name])


def test_quantiles_are_exact_after_multiple_refinement_passes(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "_FAN_OUT", 8)
    values = np.r_[SAMPLES["all in one bucket"], np.full(1000, 50 + 5e-10)]
    assert_exact_quantiles(
        exact_quantiles(make_values_df(spark, values.tolist()), {"x": FRACTIONS})["x"],
        values,
    )


def test_quantiles_are_exact_with_precomputed_histogram(spark):
    values = np.repeat([1.0, 2.5, 2.5001, 9.0], [5, 40, 1, 1])
    histogram = quantiles.Histogram(
        np.array([1.0, 2.5001]), np.array([2.5, 9.0]), np.array([45, 2])
    )
    actual = exact_quantiles(
        make_values_df(spark, values.tolist()), {"x": FRACTIONS}, {"x": histogram}
    )
    assert_exact_quantiles(actual["x"], values)


def test_empty_input_returns_null_quantile(spark):
    assert exact_quantiles(make_values_df(spark, []), {"x": [0.5]}) == {
        "x": [Quantile(None, 0, 0, 0)]
    }


def test_value_at_rank_includes_ties(spark):
    span = value_at_rank(
        make_values_df(spark, [5.0, 7.0, 7.0, 7.0, 7.0001, 1.0]), "x", 3
    )
    assert (span.low, span.high, span.below, span.count) == (7.0, 7.0, 2, 3)
