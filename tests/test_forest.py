import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from parcelval.models import bagging
from parcelval.models.bagging import fit_forest
from parcelval.models.forest import ForestModel
from parcelval.models.thresholds import weighted_quantile_thresholds
from parcelval.models.trees import grow
from parcelval.plans import experiments, quotes, training
from parcelval.plans.market import Market
from parcelval.schema import FEATURES, MEASURES, UNIT_PRICE
from parcelval.settings import DEFAULTS
from parcelval.sources.tables import create_local_dataframe
from tests import brute_force
from tests.comparing import assert_same_rows, index_by_key, to_records

SMALL_FOREST_SETTINGS = replace(DEFAULTS, trees=12)
PLOT_DDL = "listing_id long, " + ", ".join(f"{name} double" for name in MEASURES)


@pytest.fixture(scope="module")
def market(spark, small_data_dir):
    return Market.open(spark, small_data_dir)


@pytest.fixture(scope="module")
def nodes(spark, small_data_dir):
    return index_by_key(training.forest_fit(spark, small_data_dir), "tree", "node")


@pytest.fixture(scope="module")
def deep_forest(market):
    return fit_forest(market.train, replace(DEFAULTS, max_depth=9))


def to_features_and_labels(df):
    pdf = df.toPandas().sort_values("listing_id")
    return pdf[list(FEATURES)].to_numpy(), pdf[UNIT_PRICE].to_numpy()


def test_tree_matches_exhaustive_split_search():
    rng = np.random.default_rng(1)
    x = rng.integers(12, size=(600, 4))
    y = rng.normal(size=600)
    weights = rng.poisson(1, size=(5, 600))
    predictions = grow(
        x.T, weights, weights * y, max_depth=5, min_leaf_rows=10
    ).leaf_means(x.T)
    for counts, actual in zip(weights, predictions, strict=True):
        sample_idx = np.repeat(np.arange(600), counts)
        expected = brute_force.predict_tree(
            x[sample_idx], y[sample_idx], x[sample_idx], depth=5
        )
        assert actual[sample_idx] == pytest.approx(expected)


def test_thresholds_separate_low_cardinality_values_and_respect_bin_limit():
    low_cardinality = np.array(
        [1.0, 2.0, np.nextafter(2, 3), np.nextafter(np.nextafter(2, 3), 3)]
    )
    thresholds = weighted_quantile_thresholds(
        low_cardinality, np.array([1_000_000, 1, 1, 1]), bins=32
    )
    assert thresholds.searchsorted(low_cardinality).tolist() == [0, 1, 2, 3]
    high_cardinality = np.arange(1000.0)
    assert (
        len(weighted_quantile_thresholds(high_cardinality, np.ones(1000), bins=32))
        == 31
    )
    assert (
        len(weighted_quantile_thresholds(low_cardinality[:1], np.ones(1), bins=32)) == 0
    )


def test_nodes_form_valid_trees_within_depth_and_leaf_size_limits(market, nodes):
    root_counts = [nodes[tree, 1]["row_count"] for tree in range(400)]
    assert np.mean(root_counts) == pytest.approx(market.train_count, rel=0.01)
    assert np.std(root_counts) == pytest.approx(market.train_count**0.5, rel=0.2)
    for (tree, node_id), node in nodes.items():
        assert tree < 400 and node_id < 2**7 and node["row_count"] >= 10
        children = [
            nodes[key]
            for key in ((tree, 2 * node_id), (tree, 2 * node_id + 1))
            if key in nodes
        ]
        assert len(children) == (2 if node["feature"] else 0)
        assert (node["feature"] is None) == (node["threshold"] is None)
        if children:
            counts, means = (
                [child[x] for child in children] for x in ("row_count", "mean_label")
            )
            assert sum(counts) == node["row_count"] and means[0] != means[1]
            assert abs(np.dot(counts, means) / sum(counts) - node["mean_label"]) < 1e-9


def test_lookup_scoring_matches_tree_traversal(spark, market, nodes):
    plots = [
        tuple(row) for row in market.split.select("listing_id", *MEASURES).take(60)
    ]
    plots += [(0, 1e308, 1e308, 1e308, 7, 0), (0, 5e-324, 0, -0.0, 1, 0)]
    for index in range(10):
        plots.append((0, *(x[index * 3 % len(x)] for x in market.forest.thresholds), 0))
    reloaded = ForestModel.load(market.forest.folder)
    for plot in to_records(
        reloaded.transform(create_local_dataframe(spark, plots, PLOT_DDL))
    ):
        assert plot["predicted"] == pytest.approx(
            brute_force.predict_from_nodes(nodes, plot), rel=1e-11
        )


def test_null_feature_produces_null_prediction(spark, market):
    plots_df = create_local_dataframe(
        spark, [(1, None, 5, 7.5, 6, 0), (2, 100, 5, 7.5, None, 0)], PLOT_DDL
    )
    assert [row.predicted for row in market.forest.transform(plots_df).collect()] == [
        None,
        None,
    ]


@pytest.mark.parametrize("depth", [3, 6, 9])
def test_binned_forest_rmse_is_close_to_exact_forest(
    market, deep_forest, folder, depth
):
    (x, y), (x_test, y_test) = to_features_and_labels(
        market.train
    ), to_features_and_labels(market.test)
    exact = brute_force.predict_forest(x, y, x_test, depth, trees=100)
    scored_df = deep_forest.pruned(depth).save(folder).transform(market.test)
    binned = scored_df.toPandas().sort_values("listing_id").predicted.to_numpy()
    binned_rmse, exact_rmse = (
        brute_force.compute_regression_metrics(y_test, p)["rmse"]
        for p in (binned, exact)
    )
    assert binned_rmse < 1.03 * exact_rmse


def make_step_price_function(road_threshold, frontage_threshold, area_threshold):
    def price_fn(area, frontage, road, _):
        indicators = (
            road >= road_threshold,
            frontage >= frontage_threshold,
            area < area_threshold,
        )
        return 30 + np.dot([25, 15, 10], indicators)

    return price_fn


@pytest.mark.parametrize(
    ("price", "noise"),
    [
        pytest.param(make_step_price_function(7.5, 5, 100), 0.03, id="steps"),
        pytest.param(make_step_price_function(7.5, 5, 100), 0.05, id="noisier steps"),
        pytest.param(
            make_step_price_function(19.3, 11.1, 333.3), 0.01, id="moved steps"
        ),
        pytest.param(
            lambda a, f, r, code: 30 + 20 * (r > 3.7 * code), 0.03, id="district steps"
        ),
        pytest.param(lambda a, f, r, code: 20 + a / 8, 0.01, id="one steep slope"),
    ],
)
def test_forest_rmse_is_close_to_exact_on_low_noise_data(spark, folder, price, noise):
    rng = np.random.default_rng(0)
    sizes = rng.uniform([40, 3, 2], [400, 20, 30], (2700, 3)).round(1)
    x = np.column_stack([sizes, rng.integers(1, 8, 2700)])
    y = price(*x.T) * rng.normal(1, noise, 2700)
    plots_df = create_local_dataframe(
        spark, [(i, *x[i], y[i]) for i in range(2700)], PLOT_DDL
    )
    forest = fit_forest(
        plots_df.where("listing_id >= 540"), replace(DEFAULTS, trees=60, max_depth=9)
    )
    for depth in (3, 6, 9):
        model = forest.pruned(depth).save(folder / str(depth))
        scored_pdf = model.transform(plots_df.where("listing_id < 540")).toPandas()
        binned = scored_pdf.sort_values("listing_id").predicted.to_numpy()
        exact = brute_force.predict_forest(x[540:], y[540:], x[:540], depth, trees=60)
        binned_rmse, exact_rmse = (
            brute_force.compute_regression_metrics(y[:540], p)["rmse"]
            for p in (binned, exact)
        )
        assert binned_rmse < 1.05 * exact_rmse


def compute_error_ratio(spark, folder, price_fn, noise, n_train, settings, seed):
    """Return the forest's test RMSE divided by that of a forest using exhaustive split search."""
    rng = np.random.default_rng(seed)
    n_test = max(5000, n_train // 2)
    sizes = rng.uniform([40, 3, 2], [400, 20, 30], (n_train + n_test, 3)).round(2)
    x = np.column_stack([sizes, rng.integers(1, 8, len(sizes))])
    y = price_fn(*x.T) * rng.normal(1, noise, len(x))
    table = pa.table([np.arange(len(x)), *x.T, y], ["listing_id", *MEASURES])
    for name, split in (("train", table[:n_train]), ("test", table[n_train:])):
        (folder / name).write_table(split)
    train_df, test_df = (
        spark.read.parquet((folder / name).path) for name in ("train", "test")
    )
    scored_df = (
        fit_forest(train_df, settings).save(folder / "forest").transform(test_df)
    )
    binned = scored_df.toPandas().sort_values("listing_id").predicted.to_numpy()
    hyperparams = settings.max_depth, settings.trees
    exact = brute_force.predict_forest(
        x[:n_train], y[:n_train], x[n_train:], *hyperparams
    )
    return (
        brute_force.compute_regression_metrics(y[n_train:], binned)["rmse"]
        / brute_force.compute_regression_metrics(y[n_train:], exact)["rmse"]
    )


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_step_thresholds_use_all_rows_not_just_pilot_sample(spark, folder, seed):
    def price_fn(area, frontage, road, code):
        return 30 + 30 * (area < 40 + 43.3 * code) + 5 * code

    assert (
        compute_error_ratio(
            spark, folder, price_fn, 0.005, 200_000, SMALL_FOREST_SETTINGS, seed
        )
        < 1.10
    )


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_low_noise_linear_target_gets_enough_thresholds(spark, folder, seed):
    settings = replace(DEFAULTS, max_depth=9)
    ratio = compute_error_ratio(
        spark, folder, lambda area, *_: 20 + area / 5, 0.001, 2160, settings, seed
    )
    assert ratio < 1.05


def test_threshold_count_is_not_limited_by_lookup_table_size(spark, folder):
    def price_fn(area, frontage, road, code):
        return np.select(
            [code <= 2, code <= 4], [20 + area / 10, 100 + 2 * frontage], 200 + road
        )

    settings = replace(DEFAULTS, trees=24, max_depth=9)
    assert (
        compute_error_ratio(spark, folder, price_fn, 0.0005, 40_000, settings, seed=0)
        < 1.05
    )
    bin_counts = [
        len(values) + 1 for values in ForestModel.load(folder / "forest").thresholds
    ]
    assert np.prod(bin_counts) > 100 * DEFAULTS.max_cells


def test_jvm_tree_traversal_matches_lookup_scoring(spark, market, folder, monkeypatch):
    forest = fit_forest(market.train, SMALL_FOREST_SETTINGS)
    lookup_model = forest.save(folder / "listed")
    monkeypatch.setattr("parcelval.models.forest.MOST_LISTED_PRICES", 0)
    forest.save(folder / "walked")
    traversal_model = ForestModel.load(folder / "walked")
    plots = [
        (0, *(x[i % len(x)] for x in lookup_model.thresholds), 0) for i in range(60)
    ]
    plots += [(1, None, 5, 7.5, 6, 0), (2, 1e308, 0, -0.0, 7, 0)]
    df = market.split.select("listing_id", *MEASURES).union(
        create_local_dataframe(spark, plots, PLOT_DDL)
    )
    scored_df = traversal_model.transform(df)
    assert not re.search(
        "Python|Arrow|Exchange", scored_df._jdf.queryExecution().toString()
    )
    assert_same_rows(scored_df, lookup_model.transform(df))
    assert_same_rows(
        traversal_model.explain(df, "abcde"), lookup_model.explain(df, "abcde")
    )


def test_contributions_match_decision_paths_and_sum_to_quoted_price(
    spark, small_data_dir, nodes
):
    explanations = index_by_key(
        quotes.explain_quotes(spark, small_data_dir), "request_id"
    )
    priced_df = quotes.price_quotes(spark, small_data_dir).where("error IS NULL")
    quotes_by_id = index_by_key(priced_df, "request_id")
    assert explanations.keys() == quotes_by_id.keys()
    for request_id, row in explanations.items():
        prefix = "linear_" if row["model"] == "linear" else "forest_"
        total = sum(value for name, value in row.items() if name.startswith(prefix))
        assert max(total, 0) == pytest.approx(quotes_by_id[request_id][UNIT_PRICE])

    for plot in (
        quotes.request_validation(spark, small_data_dir).where("error IS NULL").take(25)
    ):
        contributions = Counter()
        for tree in range(400):
            node = nodes[tree, 1]
            contributions["base"] += node["mean_label"]
            while feature := node["feature"]:
                child = nodes[
                    tree, 2 * node["node"] + (plot[feature] > node["threshold"])
                ]
                contributions[feature] += child["mean_label"] - node["mean_label"]
                node = child
        expected = [contributions[term] / 400 for term in ("base", *FEATURES)]
        assert list(explanations[plot.request_id].values())[-5:] == pytest.approx(
            expected, abs=1e-9
        )


def test_trains_on_all_rows_with_small_pilot_sample(market):
    forest = fit_forest(
        market.train, replace(SMALL_FOREST_SETTINGS, pilot_rows=100, max_cells=500)
    )
    assert forest.trees.count[:, 1].mean() == pytest.approx(
        market.train_count, rel=0.03
    )
    assert 250 < np.prod([len(values) + 1 for values in forest.thresholds]) <= 500


def test_pruned_deep_forest_matches_shallow_forest(deep_forest, nodes, folder):
    assert (
        index_by_key(deep_forest.pruned(6).save(folder).nodes(), "tree", "node")
        == nodes
    )


def test_forest_is_independent_of_partitioning_and_batching(
    spark, market, monkeypatch, set_option
):
    identical_plots = [(-i, 100, 5, 7.5, 6, 20 + i / 97) for i in range(600)]
    train_df = market.train.select("listing_id", *MEASURES).union(
        create_local_dataframe(spark, identical_plots, PLOT_DDL)
    )
    baseline = fit_forest(train_df, SMALL_FOREST_SETTINGS)
    monkeypatch.setattr(bagging, "_ROWS_PER_TASK", 130)
    monkeypatch.setattr(bagging, "_CELLS_PER_MESSAGE", 20)
    monkeypatch.setattr(bagging, "_TALLIES_PER_TASK", 1)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    repartitioned = fit_forest(train_df.repartition(5), SMALL_FOREST_SETTINGS)
    for name, values in vars(baseline.trees).items():
        np.testing.assert_array_equal(values, getattr(repartitioned.trees, name))


def test_forest_is_deterministic_under_task_retries(market, monkeypatch):
    baseline = fit_forest(market.train, SMALL_FOREST_SETTINGS)
    original_tally = bagging._Bagging.tally

    def tally_and_fail_once(self, batches):
        for message in original_tally(self, batches):
            yield message
            if (
                TaskContext.get().partitionId() < 2
                and TaskContext.get().attemptNumber() == 0
            ):
                raise OSError("lost for the test")

    monkeypatch.setattr(bagging._Bagging, "tally", tally_and_fail_once)
    retried = fit_forest(market.train, SMALL_FOREST_SETTINGS)
    np.testing.assert_array_equal(retried.trees.mean, baseline.trees.mean)


@pytest.mark.parametrize(
    "plots",
    [
        pytest.param(
            [(i, 50 + i, i, i % 9, i % 7, 33.3) for i in range(90)], id="one price"
        ),
        pytest.param(
            [(i, 100, 5, 7.5, 6, 33.3 + i % 2 / 1e9) for i in range(90)], id="one plot"
        ),
    ],
)
def test_constant_label_or_features_produce_root_only_trees(spark, folder, plots):
    df = create_local_dataframe(spark, plots, PLOT_DDL)
    model = fit_forest(df, SMALL_FOREST_SETTINGS).save(folder)
    assert [row.node for row in model.nodes().collect()] == [1] * 12
    assert [row.predicted for row in model.transform(df).collect()] == pytest.approx(
        [33.3] * 90
    )
    assert model.importances().isEmpty()


def test_feature_importance_is_mean_normalized_gain_across_trees(
    spark, small_data_dir, nodes
):
    gains = defaultdict(Counter)
    splits = Counter(node["feature"] for node in nodes.values())
    for (tree, node_id), child in nodes.items():
        if parent := nodes.get((tree, node_id // 2)):
            mean_diff = child["mean_label"] - parent["mean_label"]
            gains[tree][parent["feature"]] += child["row_count"] * mean_diff**2
    actual = index_by_key(
        training.forest_feature_importance(spark, small_data_dir), "feature"
    )
    assert sorted(actual) == sorted(FEATURES)
    for feature, row in actual.items():
        normalized_gains = [gain[feature] / gain.total() for gain in gains.values()]
        assert row["importance"] == pytest.approx(np.mean(normalized_gains))
        assert row["split_count"] == splits[feature]


def test_depth_search_is_consistent_with_default_forest(
    spark, small_data_dir, market, nodes
):
    results = index_by_key(
        experiments.forest_depth_search(spark, small_data_dir), "max_depth"
    )
    baseline = index_by_key(market.comparison(), "model")["random_forest"]
    for name in ("train_count", "test_count", "mae", "rmse", "r2"):
        assert results[6][name] == pytest.approx(baseline[name])
    n_leaves = sum(node["feature"] is None for node in nodes.values())
    assert (
        results[3]["leaf_count"]
        < results[6]["leaf_count"]
        == n_leaves
        < results[9]["leaf_count"]
    )
    best_depth = max(results, key=lambda depth: (results[depth]["r2"], -depth))
    assert [depth for depth, row in results.items() if row["chosen"]] == [best_depth]
