"""Near-duplicate document detection using SimHash and bit-sliced comparison."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from parcelval.llm.arrays import union_sets
from parcelval.llm.bit_slices import find_near_pairs
from parcelval.llm.columns import ascii_lower, words
from parcelval.llm.components import connected_components
from parcelval.llm.frames import deduplicate_by_key, stored, assign_tiles
from parcelval.llm.simhash import lsh_buckets, simhash
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import (
    repartition_small_table,
    get_shuffle_partition_count,
)

_ROWS_PER_TASK = 250_000


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    slice_rows: int = 8192,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. No link is missed: identical
    fingerprints are merged by an aggregation, and similar ones share a pigeonhole bucket. Buckets
    larger than ``slice_rows`` are split into tiles, and tasks return a spanning forest, not pairs.

    The fingerprint covers all shingles of the full text, with ASCII letters lowercased. A text with
    fewer than ``shingle_words`` words forms one shingle. Null and blank texts have fingerprint 0
    and are linked like any other. Rows with a null id are dropped, rows are deduplicated by id (see
    ``deduplicate_by_key``), other columns are ignored, and empty input produces an empty result.
    """
    documents = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id")
    return _group_documents(documents, shingle_words, max_distance, slice_rows)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    slice_rows: int = 8192,
) -> DataFrame:
    """Keep the full row with the smallest id in each group from ``near_duplicate_groups``."""
    documents = deduplicate_by_key(documents, "doc_id")
    groups = _group_documents(documents, shingle_words, max_distance, slice_rows)
    duplicate_ids = stored(groups.where("doc_id != component_id").select("doc_id"))
    return lookup_join(documents, duplicate_ids, "doc_id", "anti")


def _group_documents(
    documents: DataFrame, shingle_words: int, radius: int, slice_rows: int
) -> DataFrame:
    fingerprints = stored(
        _compute_fingerprints(repartition_small_table(documents), shingle_words)
    )
    return group_fingerprints(fingerprints, radius, slice_rows)


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    tokenised = documents.select(
        "doc_id", words(ascii_lower(col("text"))).alias("words")
    )
    starts = sequence(lit(0), greatest(size("words") - shingle_words, lit(0)))
    shingle = concat_ws(
        " ", *[get("words", col("start") + i) for i in range(shingle_words)]
    )
    feature = when(size("words") > 0, xxhash64(shingle))
    return simhash(
        tokenised.withColumn("start", explode_outer(starts)), ["doc_id"], [feature]
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int, slice_rows: int
) -> DataFrame:
    """Add ``component_id`` to a materialised DataFrame with one ``fingerprint`` per ``doc_id``."""
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("n")
        )
    )
    bucket = explode(lsh_buckets("fingerprint", radius + 1, 1)).alias("bucket")
    tiles = assign_tiles(
        nodes.select("node", "fingerprint", bucket), "bucket", "node", slice_rows
    )
    num_tasks = math.ceil(nodes.count() * (radius + 1) / _ROWS_PER_TASK)
    num_tasks = max(num_tasks, get_shuffle_partition_count(fingerprints.sparkSession))
    links = (
        tiles.select(
            "node", "fingerprint", xxhash64("bucket", "low", "high").alias("tile")
        )
        .withColumn("task", pmod("tile", lit(num_tasks)))
        .groupBy("task")
        .applyInArrow(
            lambda table: _spanning_edges(table, radius), "node long, root long"
        )
    )
    duplicate_groups = (
        lookup_join(nodes, connected_components(links), "node")
        .where("n > 1 OR component IS NOT NULL")
        .select("fingerprint", coalesce("component", "node").alias("component"))
    )
    return lookup_join(fingerprints, stored(duplicate_groups), "fingerprint").select(
        "doc_id", "fingerprint", coalesce("component", "doc_id").alias("component_id")
    )


def _spanning_edges(table: pa.Table, radius: int) -> pa.Table:
    """Return a spanning forest of each tile's near-duplicates, with fewer edges than input rows."""
    table = table.sort_by([("tile", "ascending"), ("node", "ascending")])
    tiles = table["tile"].to_numpy()
    nodes = table["node"].to_numpy().astype(np.int64)
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    roots = np.arange(len(nodes))
    for a, b in find_near_pairs(
        fingerprints, np.searchsorted(tiles, tiles, side="right"), radius
    ):
        union_sets(roots, a, b)
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]})
