import math
import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import expr, lit

from parcelval.llm import recipe
from parcelval.llm.mixing import apply_mix, cyclic_weights, plan_mix
from parcelval.sources.tables import create_local_dataframe
from tests.comparing import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    random_text,
    with_conflicting_columns,
)

DDL = "doc_id long, text string, source string"


def corpus():
    rng = random.Random(0)
    sources = (
        ["B"] * 300 + ["a"] * 3 + ["b"] * 60 + ["é"] * 40 + [""] * 30 + [None] * 50
    )
    rows = [(random_text(rng, rng.randint(1, 90)), source) for source in sources]
    rows += [(text, "b") for text in EDGE_CASE_TEXTS] + [
        ("w " * 30_000, "B"),
        (None, "hollow"),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def reference_redistributed_targets(sizes: dict, weights: dict) -> dict:
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            x: 3 * sizes[x]
            for x, weight in uncapped_weights.items()
            if weight * budget_per_weight > 3 * sizes[x]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * budget_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


@pytest.fixture(scope="module")
def plan(spark):
    return index_by_key(
        recipe.build_mix_plan(create_local_dataframe(spark, corpus(), DDL)), "doc_id"
    )


def test_sources_approximate_capped_targets_using_full_epochs(plan):
    assert {i: row["size"] for i, row in plan.items()} == {
        i: len(split_ascii_words(text)) for i, text, _ in corpus()
    }
    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    weights = {"": 1, "B": 2, "a": 3, "b": 1, "hollow": 2, "é": 3, None: 1}
    targets = reference_redistributed_targets(sizes, weights)
    assert targets["a"] == 3 * sizes["a"] and targets["B"] < sizes["B"]
    for source, rows in rows_by_source.items():
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert rows[0]["target"] == pytest.approx(targets[source])
        deviation = sum(row["taken"] for row in rows) - targets[source]
        assert abs(deviation) <= max(row["size"] for row in rows) / 2
        epochs = targets[source] // max(sizes[source], 1)
        assert {row["copies"] for row in rows if row["size"]} <= {
            epochs,
            min(epochs + 1, 3),
        }


def test_selection_matches_sorting_each_source_by_sampling_key(plan):
    seed = xxhash.xxh64_intdigest(struct.pack("<i", 42), 42)

    def compute_sampling_key(doc_id, text):
        size = len(split_ascii_words(text))
        num_failed_checks = (size < 50) + (not 4 <= len(text.encode()) / size <= 12)
        uniform = (
            (xxhash.xxh64_intdigest(struct.pack("<q", doc_id), seed) >> 12) + 0.5
        ) / 2**52
        return -math.log(uniform) * 2**num_failed_checks

    cumulative_sizes = Counter()
    for _, doc_id in sorted(
        (compute_sampling_key(i, text), i)
        for i, text, _ in corpus()
        if split_ascii_words(text)
    ):
        row = plan[doc_id]
        epochs, remainder = divmod(row["target"], row["source_size"])
        assert row["copies"] == epochs + (
            cumulative_sizes[row["source"]] + row["size"] / 2 < remainder
        )
        cumulative_sizes[row["source"]] += row["size"]


def test_breaks_sampling_key_ties_by_doc_id(spark):
    df = spark.range(100).selectExpr("99 - id AS doc_id", "'s' AS source")
    weights_df = create_local_dataframe(
        spark, [("s", 1.0)], "source string, weight double"
    )
    plan_df = plan_mix(df, weights_df, size=lit(1), quality=lit(0), budget_share=0.25)
    assert sorted(row.doc_id for row in plan_df.where("copies > 0").collect()) == [
        *range(25)
    ]


def test_mix_is_independent_of_row_order_duplicates_and_extra_columns(
    spark, plan, as_if_large
):
    rows = [*corpus()[::-1], *corpus()[:5], (None, "no id", "b")]
    df = with_conflicting_columns(
        create_local_dataframe(spark, rows, DDL).repartition(5)
    )
    rebuilt_plan_df = recipe.build_mix_plan(df)
    assert index_by_key(rebuilt_plan_df, "doc_id") == plan
    mixed_df = apply_mix(df, rebuilt_plan_df)
    assert mixed_df.columns == df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(
        {i: row["copies"] for i, row in plan.items()}
    )


def test_sampling_probability_is_weighted_by_quality(spark):
    df = spark.range(12_000).selectExpr(
        "id AS doc_id", "IF(id < 11000, 's', 'unlisted') source"
    )
    quality = expr(
        "element_at(array(1D, 4D, 0D, NULL, double('NaN')), int(doc_id % 5) + 1)"
    )
    weights_df = create_local_dataframe(
        spark, [("s", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    plan_df = plan_mix(df, weights_df, size=lit(1), quality=quality, budget_share=0.125)
    sample_counts = Counter(
        row.doc_id % 5 for row in plan_df.where("copies > 0").collect()
    )
    assert sample_counts.total() == sample_counts[0] + sample_counts[1] == 1500
    # A sampling key with weight w exceeds a threshold with probability exp(-w * threshold).
    assert (1 - sample_counts[0] / 2200) ** 4 == pytest.approx(
        1 - sample_counts[1] / 2200, abs=0.06
    )


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_local_dataframe(spark, [], DDL)
    assert apply_mix(
        empty_df, plan_mix(empty_df, cyclic_weights(empty_df, [1]))
    ).isEmpty()
