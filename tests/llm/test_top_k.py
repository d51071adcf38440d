import math
from fractions import Fraction

import numpy as np

from parcelval.llm import top_k
from parcelval.llm.top_k import SortedLists, top_inner_products
from tests.llm.corpus import make_embeddings, with_conflicting_columns


def test_search_terminates_early_with_exact_results():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-30, 30, (5000, 3))
    ids = rng.permutation(5000)
    index, scan_counts = SortedLists(ids, vectors), []
    for query in [*rng.integers(-3, 4, (80, 3)), np.zeros(3, int)]:
        top_ids, scores, scan_count = index.top(query, 10, own_id=0)
        expected = sorted(zip(-(vectors @ query)[ids != 0], ids[ids != 0]))[:10]
        assert list(zip(-scores, top_ids)) == expected
        scan_counts.append(scan_count)
    assert np.median(scan_counts) < len(ids) / 3


def test_sharded_block_search_matches_brute_force(spark, as_if_large):
    vectors = np.random.default_rng(1).choice([-0.3, 0.0, 0.001, 0.7], (300, 4))
    quantized = np.floor(1024 * vectors).astype(int)
    expected = []
    for query_id in range(0, 300, 20):
        ranked = sorted(
            (-score, i)
            for i, score in enumerate(quantized @ quantized[query_id])
            if i != query_id
        )
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:10], 1)
        ]
    df = make_embeddings(
        spark, [(i, vector, None) for i, vector in enumerate(vectors.tolist())]
    )
    result_df = top_inner_products(
        df.where("vec_id % 20 = 0"), df, shard_rows=40, block_rows=4
    )
    assert sorted(result_df.collect()) == expected


def test_each_shard_is_sorted_once_and_prunes_candidates(spark, monkeypatch):
    sorted_rows, returned_rows = (spark.sparkContext.accumulator(0) for _ in range(2))
    original_search = top_k._search

    def search_spy(batches, k, scale):
        batches = list(batches)
        sorted_rows.add(sum(batch["asks"].to_pylist().count(0) for batch in batches))
        for result_batch in original_search(batches, k, scale):
            returned_rows.add(len(result_batch))
            yield result_batch

    monkeypatch.setattr(top_k, "_search", search_spy)
    vectors = np.random.default_rng(3).normal(size=(4000, 3))
    quantized = np.floor(1024 * vectors).astype(int)
    df = make_embeddings(
        spark, [(i, vector, None) for i, vector in enumerate(vectors.tolist())]
    )
    result_df = top_inner_products(
        df.where("vec_id % 100 = 0"), df, shard_rows=200, block_rows=5
    )
    for query_id, rank, vec_id, _ in result_df.collect():
        ranked = np.argsort(-quantized @ quantized[query_id], kind="stable")
        assert vec_id == ranked[ranked != query_id][rank - 1]
    assert sorted_rows.value == 4000 and 400 <= returned_rows.value < 500


def test_finite_vectors_of_any_magnitude_are_ranked_exactly(spark):
    vectors = np.random.default_rng(2).normal(size=(12, 2)).tolist() + [[0.0, 0.0]]
    vectors += [
        [sign * x, 1.0] for x in (3e6, 1e12, 1e17, 1e300, 1.7e308) for sign in (1, -1)
    ]
    vectors += [[1e300, 1.001], [1e300, -1e300], [1e300, 1e300]]
    quantized = [[math.floor(1024 * Fraction(x)) for x in vector] for vector in vectors]
    df = make_embeddings(spark, [(i, vector, None) for i, vector in enumerate(vectors)])
    for k in (3, len(vectors)):
        expected = []
        for query_id, (x, y) in enumerate(quantized):
            ranked = sorted(
                (-x * a - y * b, i)
                for i, (a, b) in enumerate(quantized)
                if i != query_id
            )
            for rank, (neg_score, i) in enumerate(ranked[:k], 1):
                fits_int64 = -(2**63) <= -neg_score < 2**63
                expected.append((query_id, rank, i, -neg_score if fits_int64 else None))
        assert (
            sorted(top_inner_products(df, df, k, shard_rows=14).collect()) == expected
        )


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [None, [], [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [1.0]]
    rows = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, 1.0], 0)
    ]
    rows += [
        (1, [1.0, -1e-9], 0),
        (2, [0.0, 0.0], None),
        (3, [0.0, 2.0], 0),
        (3, [0.0, 2.0], 0),
    ]
    df = with_conflicting_columns(make_embeddings(spark, rows))
    assert sorted(top_inner_products(df.where("vec_id != 3"), df).collect()) == [
        (1, 1, 2, 0),
        (1, 2, 3, -2048),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
    ]
    assert top_inner_products(df, df.limit(0)).isEmpty()
    assert top_inner_products(df.limit(0), df).isEmpty()
