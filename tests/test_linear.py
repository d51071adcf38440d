from dataclasses import replace

import numpy as np
import pytest

from parcelval.models import trials
from parcelval.models.linear import WEIGHT_COLUMNS, LinearModel, SplitMoments
from parcelval.models.linear_groups import (
    fit_per_group,
    fit_out_of_fold,
    with_test_metrics,
)
from parcelval.operators.evaluation import loss_chart
from parcelval.plans import experiments, training
from parcelval.schema import MEASURES, TABLE_SCHEMAS
from parcelval.settings import DEFAULTS
from parcelval.sources.tables import create_local_dataframe
from tests import brute_force
from tests.comparing import index_by_key

IS_TEST = np.arange(200) % 5 == 0


def make_correlated_measures(**overrides):
    """Generate rows with nearly collinear frontage and area, so gradient descent does not fully converge."""
    rng = np.random.default_rng(5)
    area = rng.uniform(40, 400, 200)
    road = rng.uniform(2, 20, 200)
    code = np.arange(200) % 7
    columns = {
        "area": area,
        "frontage": area / 20 + rng.random(200),
        "road": road,
        "code": code,
    }
    columns["price"] = 80 - 9 * code + road - area / 50 + rng.normal(0, 5, 200)
    columns |= {
        name: override(columns) + np.zeros(200) for name, override in overrides.items()
    }
    return np.column_stack(list(columns.values()))


def make_train_test_df(spark, values):
    rows = [(i % 3, bool(IS_TEST[i]), *row) for i, row in enumerate(values.tolist())]
    ddl = "part int, is_test boolean, " + ", ".join(
        f"{name} double" for name in MEASURES
    )
    return create_local_dataframe(spark, rows, ddl).repartition(3)


def standardized(values):
    train = values[~IS_TEST]
    has_variance = np.ptp(train, axis=0) > 0
    scaled = (
        has_variance
        * (values - train.mean(axis=0))
        / np.where(has_variance, train.std(axis=0), 1)
    )
    return np.c_[np.ones(len(values)), scaled[:, :-1]], scaled[:, -1]


@pytest.mark.parametrize(
    "values",
    [
        pytest.param(make_correlated_measures(), id="ordinary"),
        pytest.param(
            make_correlated_measures(road=lambda _: 0.1), id="constant feature"
        ),
        pytest.param(
            make_correlated_measures(price=lambda _: 33.3), id="constant label"
        ),
        pytest.param(
            make_correlated_measures(frontage=lambda x: x["area"] / 20), id="collinear"
        ),
        pytest.param(
            make_correlated_measures(road=lambda x: 1e6 + x["road"]), id="far from zero"
        ),
    ],
)
def test_weights_losses_and_optimum_match_row_wise_reference(spark, values):
    x, y = standardized(values)
    weight_history = brute_force.descend(x[~IS_TEST], y[~IS_TEST])
    moments = SplitMoments.of(make_train_test_df(spark, values))
    weights = moments.fit().weights
    assert weights == pytest.approx(weight_history[-1], abs=1e-10)
    assert all(
        weight == 0
        for weight, column in zip(weights, x.T, strict=True)
        if not np.ptp(column)
    )

    squared_errors = (x @ weight_history.T - y[:, None]) ** 2
    history = moments.loss_history(spark).toPandas()
    assert history.epoch.tolist() == list(range(3000))
    assert history.train_loss.to_numpy() == pytest.approx(
        squared_errors[~IS_TEST].mean(axis=0), abs=1e-9
    )
    assert history.test_loss.to_numpy() == pytest.approx(
        squared_errors[IS_TEST].mean(axis=0), abs=1e-9
    )

    min_norm_solution = np.linalg.lstsq(x[~IS_TEST], y[~IS_TEST], rcond=1e-9)[0]
    assert moments.train_loss.optimum() == pytest.approx(min_norm_solution, abs=1e-8)


def test_single_gradient_step_matches_expected_values(spark):
    rows = [(False, -1, -1), (False, 1, 1), (True, 1, 1)]
    split_df = create_local_dataframe(
        spark, rows, "is_test boolean, x double, price_per_m2_million double"
    )
    moments = SplitMoments.of(split_df, ["x"])
    one_epoch = replace(DEFAULTS, epochs=1)
    assert moments.fit(one_epoch).weights == pytest.approx([0, 0.006])
    assert moments.loss_history(spark, one_epoch).first() == pytest.approx(
        (0, 0.988036, 0.988036)
    )


def test_fit_ignores_test_rows(spark):
    modified = make_correlated_measures(
        price=lambda x: np.where(IS_TEST, 1e4, x["price"])
    )
    first, second = (
        SplitMoments.of(make_train_test_df(spark, x)).fit()
        for x in (make_correlated_measures(), modified)
    )
    assert first.coefficients == pytest.approx(second.coefficients, rel=1e-10)


def test_reloaded_model_predicts_in_original_units(spark, folder):
    values = make_correlated_measures()
    df = make_train_test_df(spark, values)
    model = SplitMoments.of(df).fit()
    model.save(folder)
    assert LinearModel.load(folder) == model

    labels = values[~IS_TEST, -1]
    expected = standardized(values)[0] @ model.weights * labels.std() + labels.mean()
    predicted = [
        row.predicted for row in LinearModel.load(folder).transform(df).collect()
    ]
    assert sorted(predicted) == pytest.approx(sorted(expected))


def test_sweep_retains_trials_with_edge_case_hyperparameters(spark):
    moments = SplitMoments.of(make_train_test_df(spark, make_correlated_measures()))
    initial_weights = (0.5, -1.0, 0.0, 0.25, 1.0)
    hyperparameters = [
        (0.1, 0),
        (0.1, -3),
        (0.0, 99),
        (0.1, 1),
        (0.1, 2**31 - 1),
        (50.0, 3000),
    ]
    rows = [
        (i, rate, epochs, *initial_weights)
        for i, (rate, epochs) in enumerate(hyperparameters)
    ]
    trials_df = create_local_dataframe(spark, rows, TABLE_SCHEMAS["descent_trials"])
    results = {
        row.trial_id: row[1:] for row in trials.run_sweep(trials_df, moments).collect()
    }
    initial_state = (
        *initial_weights,
        *trials.compute_losses(trials_df, moments).first()[1:],
    )
    assert results[0] == results[1] == results[2] == pytest.approx(initial_state)
    assert results[3][:5] == pytest.approx(
        trials.apply_gradient_step(trials_df, moments).first()[1:]
    )
    assert results[4][:5] == pytest.approx(moments.train_loss.optimum(), abs=1e-6)
    assert not np.isfinite(results[5]).all()


def test_group_models_match_individually_fitted_models(spark):
    df = make_train_test_df(spark, make_correlated_measures())

    def fit_subset(is_train):
        return SplitMoments.of(df.withColumn("is_test", ~is_train)).fit().coefficients

    per_group = {row.part: row[2:] for row in fit_per_group(df, "part").collect()}
    assert per_group[1] == pytest.approx(fit_subset(df.part == 1))
    out_of_fold = {
        row.part: row[2:] for row in fit_out_of_fold(df, "part", np.less).collect()
    }
    assert sorted(out_of_fold) == [1, 2]
    assert out_of_fold[2] == pytest.approx(fit_subset(df.part < 2))


def test_model_without_test_rows_has_null_metrics(spark):
    df = make_train_test_df(spark, make_correlated_measures())
    metrics = index_by_key(
        with_test_metrics(fit_per_group(df, "part"), df.where("part > 0"), "part"),
        "part",
    )
    assert (metrics[0]["test_count"], metrics[0]["mae"], metrics[0]["r2"]) == (
        0,
        None,
        None,
    )
    assert metrics[1]["r2"] > 0.9


@pytest.mark.parametrize(
    ("epochs", "shown"), [(3000, range(0, 3000, 25)), (239, range(239)), (0, [])]
)
def test_loss_chart_downsamples_history(spark, epochs, shown):
    moments = SplitMoments.of(make_train_test_df(spark, make_correlated_measures()))
    history_df = moments.loss_history(spark, replace(DEFAULTS, epochs=epochs))
    assert [row.epoch for row in loss_chart(history_df, epochs).collect()] == list(
        shown
    )


def test_least_squares_gap_matches_reference_solvers(spark, data_dir):
    train_df = training.standardize(spark, data_dir).where("NOT is_test")
    rows = train_df.drop("listing_id", "is_test").toPandas().to_numpy()
    optimum, rss, *_ = np.linalg.lstsq(rows[:, :-1], rows[:, -1])
    results = index_by_key(experiments.least_squares_gap(spark, data_dir), "solver")
    descent_weights = brute_force.descend(rows[:, :-1], rows[:, -1])[-1]
    for solver, weights in (("optimum", optimum), ("descent", descent_weights)):
        assert [results[solver][name] for name in WEIGHT_COLUMNS[1:]] == pytest.approx(
            weights[1:]
        )
    assert results["optimum"]["train_loss"] == pytest.approx(rss[0] / len(rows))
    assert results["optimum"]["train_loss"] < results["descent"]["train_loss"]
