import random
from collections import Counter
from itertools import combinations, pairwise

from parcelval.llm import components as graph
from parcelval.llm.frames import (
    deduplicate_by_key,
    stored,
    assign_tiles,
    with_prefix_sum,
)
from parcelval.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    find_connected_components,
    documents,
    with_conflicting_columns,
)


def test_deduplicate_keeps_one_row_per_key_and_preserves_columns(spark):
    df = documents(
        spark, [(1, "a"), (1, "b"), (2, None), (2, None), (None, "c"), (3, "d")]
    )
    deduplicated_df = deduplicate_by_key(with_conflicting_columns(df), "doc_id")
    assert sorted(deduplicated_df.select("doc_id", "text", "row").collect()) == [
        (1, "b", "row"),
        (2, None, "row"),
        (3, "d", "row"),
    ]


def test_stored_leaves_session_config_unchanged(spark):
    original_conf = spark.conf.getAll
    assert stored(spark.range(9).repartition(3)).count() == 9
    assert spark.conf.getAll == original_conf


def test_prefix_sum_carries_across_range_partitions(spark, as_if_large):
    rng = random.Random(0)
    rows = [(rng.choice(["hot"] * 8 + ["cold", None]), i, i % 7) for i in range(500)]
    df = create_local_dataframe(spark, rows, "source string, place int, size long")
    totals, expected = Counter(), {}
    for source, position, size in rows:
        expected[position] = totals[source]
        totals[source] += size
    result_df = with_prefix_sum(df, "size", ["place"], within=["source"])
    assert dict(result_df.select("place", "before").collect()) == expected


def test_skewed_cell_splits_into_small_tiles_covering_all_pairs(spark):
    df = spark.range(103).selectExpr("id", "id < 100 AS cell")
    tiles = {}
    for row in assign_tiles(df, "cell", "id", slice_rows=10).collect():
        tiles.setdefault((row.cell, row.low, row.high), []).append(row.id)
    covered_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    assert covered_pairs == {
        *combinations(range(100), 2),
        *combinations(range(100, 103), 2),
    }
    assert max(map(len, tiles.values())) < 40


def test_connected_components_of_chain_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(graph, "_BYTES_PER_TASK", 2000)
    rng = random.Random(1)
    edges = [
        *pairwise(range(60)),
        *((500, leaf) for leaf in range(100, 900) if leaf != 500),
    ]
    edges += [tuple(rng.sample(range(-300, -1), 2)) for _ in range(120)] * 2
    edges_df = create_local_dataframe(
        spark, [*edges, (None, 1), (7000, 7000)], "x long, y long"
    )
    nodes = {node for edge in edges for node in edge}
    assert dict(
        graph.connected_components(edges_df).collect()
    ) == find_connected_components(nodes, edges)
