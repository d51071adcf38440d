"""Connected components of an edge list, using only DataFrame operations."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from parcelval.llm.frames import stored
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import estimate_size_bytes

# Keep each hash order for a few rounds to collapse stars, then reseed to keep shortening chains.
_ROUNDS_PER_ORDER = 3
_BYTES_PER_TASK = 4 * 2**20


def connected_components(links: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, the smallest reachable node ID.

    ``links`` is an edge list with two integer columns. Direction and duplicates do not matter;
    self-loops and edges with a null endpoint are ignored. Each round merges every node into the
    first of itself and its neighbours in hash order, so the graph shrinks geometrically
    (Bögeholz, Brand and Todor, "In-database connected component analysis"). Neighbours are
    aggregated without collecting adjacency lists, and each round is materialized in the workspace.
    """
    edges_df = _materialize_graph(_normalize_edges(links.toDF("a", "b")))
    leaders_by_round = [_materialize_graph(_select_leaders(edges_df, seed=0))]
    while not (
        edges_df := _materialize_graph(_contract_edges(edges_df, leaders_by_round[-1]))
    ).isEmpty():
        leaders_by_round.append(
            _materialize_graph(
                _select_leaders(
                    edges_df, seed=len(leaders_by_round) // _ROUNDS_PER_ORDER
                )
            )
        )

    nodes_df = leaders_by_round[0]
    for leaders_df in leaders_by_round[1:]:
        nodes_df = _relabel_nodes(nodes_df, "leader", leaders_df)
    component_ids_df = stored(
        nodes_df.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return stored(
        lookup_join(nodes_df, component_ids_df, "leader").select("node", "component")
    )


def update_components(components_df: DataFrame, links: DataFrame) -> DataFrame:
    """Incrementally update a ``connected_components`` result with the new edges in ``links``.

    ``components_df`` may use any column names. Each existing component is contracted to a single
    node, so the cost of the rounds depends only on the new edges.
    """
    if (links := stored(links.toDF("a", "b"))).isEmpty():
        return components_df
    merges_df = connected_components(
        _relabel_nodes(_relabel_nodes(links, "a", components_df), "b", components_df)
    )
    relabelled_df = _relabel_nodes(
        components_df, components_df.columns[1], merges_df
    ).select(*components_df.columns)
    return stored(relabelled_df.union(merges_df).distinct())


def _materialize_graph(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and coalesce by size, so fewer tasks run as the graph shrinks."""
    df = stored(rows)
    return df.coalesce(max(1, math.ceil(estimate_size_bytes(df) / _BYTES_PER_TASK)))


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges_df.where("a != b").select(*endpoints).distinct()


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(col_name: str):
        return xxhash64(lit(seed), col_name)

    edge_leader = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), edge_leader.alias("first")
    )
    return candidates_df.groupBy("node").agg(
        min_by("first", hash_node("first")).alias("leader")
    )


def _relabel_nodes(rows: DataFrame, col_name: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in ``col_name`` with its leader, leaving unmatched nodes unchanged."""
    joined_df = lookup_join(rows, leaders_df.toDF(col_name, "merged"), col_name)
    return joined_df.withColumn(col_name, coalesce("merged", col_name)).drop("merged")


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    return _normalize_edges(
        _relabel_nodes(_relabel_nodes(edges_df, "a", leaders_df), "b", leaders_df)
    )
