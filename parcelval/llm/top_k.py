"""Exact top-k inner-product search with Fagin's threshold algorithm."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from math import floor
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    size,
    when,
    xxhash64,
)

from parcelval.llm.arrays import to_matrix
from parcelval.llm.columns import is_finite_vector
from parcelval.llm.frames import deduplicate_by_key, stored
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import get_shuffle_partition_count

_INITIAL_DEPTH = 4
# Up to this limit, Spark applies a window's top-N filter in each task before the shuffle.
_SEED_CANDIDATES = 1000
_INT64_MAX = 2**63 - 1
# "score" is clamped to the int64 range; "excess" holds the overflow, which is nearly always 0.
_MATCH_DDL = "query_id long, vec_id long, score long, excess binary"


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 8192,
    block_rows: int = 2048,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. Components are quantized to floor(scale * x), so
    scores are exact integers. Ranks start at 1, ties go to the smaller id, and a query never matches
    the candidate with the same id. Ranks are exact for components of any magnitude; a ``score``
    that overflows a long is returned as null.

    Blocks of about ``block_rows`` queries first search the candidates with the largest norms to get
    a lower bound on the kth score. All candidates are then hash-partitioned into shards of about
    ``shard_rows``. Each shard is shuffled and sorted once, and the queries are streamed against it,
    using the bound to stop early and prune lower scores. Neither size affects the result.

    Only vectors of the same dimension are compared, and a query with fewer than k such candidates
    returns them all. Null or empty vectors and those with a null or non-finite component are
    skipped. Rows with a null id are dropped, the rest are deduplicated by id (see
    ``deduplicate_by_key``), other columns are ignored, and an empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = stored(_filter_finite_vectors(queries)), stored(
        _filter_finite_vectors(candidates)
    )

    def count_partitions(
        vectors: DataFrame, target_rows: int, output_col: str
    ) -> DataFrame:
        return vectors.groupBy("size").agg(
            ceil(count("*") / target_rows).alias(output_col)
        )

    partition_counts = stored(
        count_partitions(candidates, shard_rows, "shards").join(
            count_partitions(queries, block_rows, "blocks"), "size"
        )
    )
    queries, candidates = (
        lookup_join(df, partition_counts, "size", "inner")
        for df in (queries, candidates)
    )
    queries = stored(_with_score_lower_bounds(queries, candidates, k, scale))
    num_partitions = max(
        get_shuffle_partition_count(partition_counts.sparkSession),
        partition_counts.agg(F.sum("shards")).first()[0] or 0,
    )
    matches = (
        candidates.withColumns(
            {"shard": pmod(xxhash64("vec_id"), "shards"), "asks": lit(0)}
        )
        .unionByName(
            queries.selectExpr(
                "*", "explode(sequence(0, shards - 1)) AS shard", "1 AS asks"
            ),
            allowMissingColumns=True,
        )
        .drop("shards", "blocks")
        .repartitionById(
            num_partitions, expr(f"int(pmod(hash(size) + shard, {num_partitions}))")
        )
        .sortWithinPartitions("size", "shard", "asks")
        .mapInArrow(lambda batches: _search(batches, k, scale), _MATCH_DDL)
    )
    rank_window = Window.partitionBy("query_id").orderBy(
        desc("score"), desc("excess"), "vec_id"
    )
    rank = row_number().over(rank_window).alias("rank")
    score = when(col("excess") == lit(_to_sortable_bytes(0)), col("score")).alias(
        "score"
    )
    return matches.select("query_id", rank, "vec_id", score).where(col("rank") <= k)


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    return (
        deduplicate_by_key(vectors.select("vec_id", "embedding"), "vec_id")
        .where(is_finite_vector(embedding))
        .select(
            col("vec_id").cast("long"),
            size(embedding).alias("size"),
            embedding.alias("vector"),
        )
    )


def _quantize(values: np.ndarray, scale: int) -> np.ndarray:
    """Return floor(scale * x) as int64, falling back to Python ints if any value could overflow."""
    if np.abs(values).max() < 2**62 / scale:
        return np.floor(values * scale).astype(np.int64)
    quantize_exact = np.frompyfunc(
        lambda x: int(x) * scale if x.is_integer() else floor(x * scale), 1, 1
    )
    return quantize_exact(values)


def _to_sortable_bytes(number: int) -> bytes:
    """Encode an integer as order-preserving bytes: a signed length prefix, then the value."""
    num_bytes = (number.bit_length() + 7) // 8
    length_prefix = 2**15 + (num_bytes if number > 0 else -num_bytes)
    return length_prefix.to_bytes(2, "big") + (number % 256**num_bytes).to_bytes(
        num_bytes, "big"
    )


def _with_score_lower_bounds(
    queries: DataFrame, candidates: DataFrame, k: int, scale: int
) -> DataFrame:
    """Add ``least``, each query's kth score among the candidates with the largest norms.

    The bound is null if there is no kth score or it overflows a long.
    """

    def compute_lower_bounds(block: pa.Table, seeds: pa.Table) -> pa.Table:
        lower_bounds: dict[int, int] = {}
        for query_id, _, scores in _search_lists(
            _build_sorted_lists(seeds, scale), block, k, scale
        ):
            if len(scores) == k and abs(kth_score := int(scores[-1])) <= _INT64_MAX:
                lower_bounds[query_id] = max(
                    kth_score, lower_bounds.get(query_id, kth_score)
                )
        scores = pa.array(
            map(lower_bounds.get, block["vec_id"].to_pylist()), pa.int64()
        )
        return block.drop_columns(["block", "least"]).append_column("least", scores)

    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    norm_window = Window.partitionBy("size").orderBy(
        desc("squares"), xxhash64("vec_id")
    )
    with_norms = candidates.withColumn("squares", squared_norm)
    ranked = with_norms.withColumn("n", row_number().over(norm_window))
    block_expr = "explode(sequence(0, blocks - 1)) AS block"
    seeds = stored(ranked.where(col("n") <= _SEED_CANDIDATES))
    unbounded_queries = queries.withColumn("least", lit(None).cast("long"))
    return (
        unbounded_queries.withColumn("block", pmod(xxhash64("vec_id"), "blocks"))
        .groupBy("size", "block")
        .cogroup(seeds.selectExpr("*", block_expr).groupBy("size", "block"))
        .applyInArrow(compute_lower_bounds, unbounded_queries.schema)
    )


def _search(
    batches: Iterable[pa.RecordBatch], k: int, scale: int
) -> Iterator[pa.RecordBatch]:
    """Search each shard in a partition. A shard's candidates must precede its queries."""
    sorted_lists: list[SortedLists] = []
    for (*_, is_query), group in groupby(_split_batches_by_key(batches), itemgetter(0)):
        if not is_query:
            sorted_lists = _build_sorted_lists(
                pa.Table.from_batches([batch for _, batch in group]), scale
            )
            continue
        for _, queries in group:
            matches, excess = [], []
            for query_id, ids, scores in _search_lists(
                sorted_lists, pa.table(queries), k, scale
            ):
                clamped_scores = scores.clip(-_INT64_MAX - 1, _INT64_MAX).astype(
                    np.int64
                )
                matches.append(
                    np.stack([np.full(len(ids), query_id), ids, clamped_scores])
                )
                excess += map(_to_sortable_bytes, (scores - clamped_scores).tolist())
            columns = [*np.concatenate(matches, axis=1), pa.array(excess, pa.binary())]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score", "excess"])


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack(
            [batch[name].to_numpy() for name in ("size", "shard", "asks")]
        )
        boundaries = 1 + np.flatnonzero(np.diff(keys, axis=0).any(axis=1))
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield keys[start].tolist(), batch[start:end]


def _build_sorted_lists(candidates: pa.Table, scale: int) -> list["SortedLists"]:
    """Index large-magnitude vectors separately so the rest can use fast int64 arithmetic."""
    ids = candidates["vec_id"].to_numpy()
    vectors = to_matrix(candidates["vector"])
    is_large = np.abs(vectors).max(axis=1) >= 2**31 / scale
    masks = filter(np.any, (~is_large, is_large))
    return [SortedLists(ids[mask], _quantize(vectors[mask], scale)) for mask in masks]


def _search_lists(
    sorted_lists: list["SortedLists"], queries: pa.Table, k: int, scale: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the query id, top candidate ids and scores for each query and ``SortedLists`` index."""
    query_ids = queries["vec_id"].to_pylist()
    lower_bounds = queries["least"].to_pylist()
    for query_id, query, min_score in zip(
        query_ids, to_matrix(queries["vector"]), lower_bounds, strict=True
    ):
        for index in sorted_lists:
            yield query_id, *index.top(_quantize(query, scale), k, query_id, min_score)[
                :2
            ]


class SortedLists:
    """Vector index with one list per dimension, sorted ascending by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(vectors.T, axis=1)
        self.largest = int(np.abs(vectors).max())

    def top(
        self, query: np.ndarray, k: int, own_id: int, min_score: int | None = None
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ids scoring at least ``min_score``, their scores and the number visited.

        All lists are scanned in lockstep, descending where the query's component is positive and
        ascending otherwise, and every visited vector is scored in full. The inner product of the
        query with the last components read is an upper bound on any unseen vector's score. The
        search stops once that bound is strictly below the kth score or ``min_score``; on a tie, an
        unseen vector could still win with a smaller id.
        """
        if int(np.abs(query).max()) * self.largest * len(query) > _INT64_MAX:
            query = query.astype(object)
        num_vectors = len(self.ids)
        dimensions = np.flatnonzero(query) if query.any() else np.zeros(1, np.int64)
        descending = query[dimensions, None] > 0
        seen = self.ids == own_id
        ids = scores = np.zeros(0, np.int64)
        depth = 0
        while not seen.all():
            positions = np.arange(depth, min(num_vectors, 2 * depth + _INITIAL_DEPTH))
            rows = self.lists[
                dimensions[:, None],
                np.where(descending, num_vectors - 1 - positions, positions),
            ]
            in_batch = np.zeros(num_vectors, bool)
            in_batch[rows] = True
            new_rows = np.flatnonzero(in_batch & ~seen)
            seen |= in_batch
            ids = np.concatenate([ids, self.ids[new_rows]])
            scores = np.concatenate([scores, self.vectors[new_rows] @ query])
            if min_score is not None:
                ids = ids[scores >= min_score]
                scores = scores[scores >= min_score]
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            upper_bound = query[dimensions] @ self.vectors[rows[:, -1], dimensions]
            if (
                len(scores) == k
                and upper_bound < scores[-1]
                or min_score is not None
                and upper_bound < min_score
            ):
                break
            depth += len(positions)
        return ids, scores, int(seen.sum())
