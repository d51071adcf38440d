import math

import numpy as np
import pyarrow as pa
import pytest

from parcelval.llm import vector_dedup
from parcelval.llm.vector_dedup import link_vectors
from tests.llm.corpus import (
    find_connected_components,
    make_embeddings,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("dimensions", "sizes"),
    [(4, (12, 4096)), (24, (90, 15)), (5, (10, 16, 4))],
    ids=["pivots", "tiles", "cells within cells"],
)
def test_links_match_brute_force(spark, dimensions, sizes):
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(60, dimensions))[
        np.r_[rng.integers(60, size=200), [0] * 100]
    ]
    vectors = (centres + rng.normal(size=centres.shape) / 4) * rng.uniform(
        0.1, 9, (300, 1)
    )
    vectors = vectors[np.r_[0:300, [7] * 40, 0:20]]
    labels = rng.integers(2, size=len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    df = make_embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    result_df = link_vectors(df, 0.93, "label", *sizes)
    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_only_boundary_vectors_are_replicated_to_other_cells():
    angles = [0.0, 0.7, 0.9, 1.5]
    vectors = [[math.cos(angle), math.sin(angle)] for angle in angles]
    metadata = {"copies": [1] * 4, "above": [4] * 4, "at_home": [True] * 4}
    rows = pa.table({"vec_id": range(4), "vector": vectors} | metadata)
    pivots = pa.table(
        {"pivot_cell": ["", ""], "number": [0, 1], "pivot": [[1.0, 0], [0, 1.0]]}
    )
    assignments = vector_dedup._assign_cells(rows, pivots, radius=0.2)
    assert assignments.select(["vec_id", "at_home"]).to_pydict() == {
        "vec_id": [0, 1, 2, 2, 3],
        "at_home": [True, True, False, True, True],
    }


def test_recursive_pivot_partitioning_keeps_cells_small(spark, folder):
    rng = np.random.default_rng(1)
    vectors = rng.normal(rng.normal(size=(2000, 3)).repeat(20, axis=0), 0.002)
    folder = folder / "vectors"
    folder.write_table(
        pa.table({"vec_id": range(len(vectors)), "vector": vectors.tolist()})
    )
    distinct_df = spark.read.parquet(folder.path).selectExpr(
        "*", "'' AS space", "1L AS copies"
    )
    cells_df = vector_dedup._cells(
        distinct_df, radius=0.002, cell_rows=50, max_pivots=256
    )
    sizes = [
        count
        for _, count in cells_df.where("at_home").groupBy("cell").count().collect()
    ]
    assert sum(sizes) == len(vectors) and len(sizes) > 2 * 256
    assert np.quantile(sizes, 0.99) <= 100 and cells_df.count() < 1.3 * len(vectors)


def test_invalid_vectors_have_no_links(spark, as_if_large):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(4, [1.0, 1.0], None), (5, [1.0, 1.0], None), (6, [1.0, 1.0, 0.0], 1)]
    rows += [(3, [1e300, 1e300], 1), (2, [1e-300, 1e-300], 1), (None, [1.0, 1.0], 1)]
    rows += [(1, [1.0, 1.0], 1)] * 2
    result_df = link_vectors(
        with_conflicting_columns(make_embeddings(spark, rows)), 0.93, within="label"
    )
    singletons = [(i, 0, i, True) for i in (4, 5, 6, *range(10, 22))]
    assert sorted(result_df.collect()) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        *singletons,
    ]


def test_empty_input_produces_no_links(spark):
    assert link_vectors(make_embeddings(spark, []), 0.9).isEmpty()
