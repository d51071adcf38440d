"""Near-duplicate detection for embeddings, using an exact range join with pivot-based partitioning."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from parcelval.llm.arrays import to_matrix, union_sets
from parcelval.llm.columns import is_finite_vector
from parcelval.llm.components import connected_components
from parcelval.llm.frames import deduplicate_by_key, stored
from parcelval.operators.joins import lookup_join

# ``at_home`` marks primary rows, as opposed to replicas. ``above`` is the parent cell's primary count.
_CELL_SCHEMA = "cell string, vec_id long, copies long, vector array<double>, above long, at_home boolean"
# A cell that retains more than this fraction of its parent is too tightly clustered to split further.
_MAX_CELL_SIZE_RATIO = 0.9
_ROWS_PER_BATCH = 256
# Added to the radius so that rounding errors can only cause an extra replica, never a missing one.
_TOLERANCE = 1e-6


def link_vectors(
    embeddings: DataFrame,
    min_cosine: float,
    within: str | None = None,
    cell_rows: int = 2048,
    slice_rows: int = 4096,
    max_pivots: int = 256,
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per ``vec_id`` with its number of direct links (``n_links``), the smallest id in
    its connected component (``component_id``), and whether that id is its own (``kept``).

    Exact duplicates are merged first. Each distinct vector has a primary row in the cell of its
    nearest pivot, with one pivot per roughly ``cell_rows`` vectors, and is replicated to the cells
    that the triangle inequality cannot prune. Each split uses at most ``max_pivots`` pivots; cells
    that still exceed twice ``cell_rows`` are split recursively. Cells are joined independently, in
    tiles once they exceed ``slice_rows``. Tasks return counts and a spanning forest rather than
    pairs. None of the three size parameters affects the result.

    Vectors are compared only if they have the same dimension and the same value in column
    ``within``, if given. A vector has no links if that column is null, or if the vector is null,
    empty, zero or has a null or non-finite component. Rows with a null id are dropped, rows are
    deduplicated by id (see ``deduplicate_by_key``), and other columns are ignored. Empty input
    gives an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    vectors = _hash_vectors(embeddings, within)
    distinct = stored(
        vectors.where(col("digest").isNotNull())
        .groupBy("space", "digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    cells = _cells(
        distinct, (2 - 2 * min_cosine) ** 0.5 + _TOLERANCE, cell_rows, max_pivots
    )
    matches = stored(
        _assign_cell_tiles(cells, slice_rows)
        .groupBy("cell", "low", "high")
        .applyInArrow(
            lambda tile: _join_tile(tile, min_cosine),
            "vec_id long, root long, links long",
        )
    )
    counts = stored(matches.groupBy("vec_id").agg(F.sum("links").alias("links")))
    components = connected_components(matches.select("vec_id", "root")).toDF(
        "vec_id", "component"
    )
    links_by_digest = lookup_join(
        lookup_join(distinct, counts, "vec_id"), components, "vec_id"
    ).select(
        "digest",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component", "vec_id").alias("component"),
    )
    linked = stored(links_by_digest.where("n_links > 0"))
    component = coalesce("component", "vec_id")
    return lookup_join(vectors.select("vec_id", "digest"), linked, "digest").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _hash_vectors(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return vectors with their blocking key, ``space``, and a 128-bit digest (null if not comparable)."""
    rows = embeddings.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
        (col(within) if within else lit(0)).alias("scope"),
    )
    vector = col("vector")
    is_valid = is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    blocking_key = to_json(struct("scope", size(vector).alias("size")))
    digest = concat_ws(
        ":", *[F.hex(xxhash64(lit(seed), blocking_key, vector)) for seed in (0, 1)]
    )
    return deduplicate_by_key(rows, "vec_id").select(
        "vec_id",
        "vector",
        blocking_key.alias("space"),
        when(is_valid & col("scope").isNotNull(), digest).alias("digest"),
    )


def _cells(
    distinct: DataFrame, radius: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Assign each vector to its primary and replica cells, starting from one cell per ``space``."""
    level = distinct.selectExpr(
        "space AS cell",
        "vec_id",
        "copies",
        "vector",
        "bigint(NULL) AS above",
        "true AS at_home",
    )
    leaf_rows = level.limit(0)
    primary_count = col("residents")
    is_splittable = coalesce(
        primary_count <= _MAX_CELL_SIZE_RATIO * col("above"), lit(True)
    )
    while True:
        sizes = level.groupBy("cell", "above").agg(
            count_if("at_home").alias("residents"),
            ceil(count("*") / cell_rows).alias("chunks"),
        )
        oversized_cells = stored(
            sizes.where((primary_count > 2 * cell_rows) & is_splittable).drop("above")
        )
        if oversized_cells.isEmpty():
            return leaf_rows.union(level)
        leaf_rows = leaf_rows.union(lookup_join(level, oversized_cells, "cell", "anti"))
        rows_to_split = lookup_join(level, oversized_cells, "cell", "inner").withColumn(
            "above", primary_count
        )
        pivot_count = least(ceil(primary_count / cell_rows), lit(max_pivots))
        level = stored(_split_cells(rows_to_split, pivot_count, radius))


def _split_cells(rows: DataFrame, pivot_count: Column, radius: float) -> DataFrame:
    """Split each cell on pivots sampled from its primary rows and replicated to all its chunks."""
    row_hash = xxhash64("cell", "vec_id")
    pivots = (
        rows.where("at_home")
        .groupBy("cell", "chunks", pmod(row_hash, pivot_count).alias("number"))
        .agg(min_by("vector", row_hash).alias("pivot"))
        .select(
            col("cell").alias("pivot_cell"),
            explode(sequence(lit(0), col("chunks") - 1)).alias("pivot_chunk"),
            "number",
            "pivot",
        )
    )
    return (
        rows.withColumn("chunk", pmod(row_hash, "chunks"))
        .groupBy("cell", "chunk")
        .cogroup(pivots.groupBy("pivot_cell", "pivot_chunk"))
        .applyInArrow(
            lambda rows, pivots: _assign_cells(rows, pivots, radius), _CELL_SCHEMA
        )
    )


def _assign_cell_tiles(cells: DataFrame, slice_rows: int) -> DataFrame:
    """Hash primary and replica rows into slices, and pair each primary slice with every slice.

    A tile is keyed by its ``low`` and ``high`` slice. Replicas need not be compared with each other.
    """
    slice_counts = (
        ceil(count_if(condition) / slice_rows)
        for condition in (col("at_home"), ~col("at_home"))
    )
    sizes = cells.groupBy("cell").agg(
        next(slice_counts).alias("hosts"), next(slice_counts).alias("guests")
    )
    multi_slice_cells = stored(sizes.where("hosts > 1 OR guests > 1"))
    slice_expr = (
        "IF(at_home, pmod(hash(vec_id), hosts), hosts + pmod(hash(vec_id), guests))"
    )
    paired_slices_expr = "sequence(0, ifnull(hosts + IF(at_home, guests, 0), 1) - 1)"
    return (
        lookup_join(cells, multi_slice_cells, "cell")
        .withColumn("slice", zeroifnull(expr(slice_expr)))
        .withColumn("other", explode(expr(paired_slices_expr)))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .drop("above", "hosts", "guests", "other")
    )


def _scale_vectors(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms after scaling by a power of two, which is exact and prevents overflow."""
    values = to_matrix(vectors)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values, np.linalg.norm(values, axis=1, keepdims=True)


def _assign_cells(rows: pa.Table, pivots: pa.Table, radius: float) -> pa.Table:
    """Assign each vector to its primary cell and to lower-numbered cells that may contain a match.

    A match whose nearest pivot is p is no farther from p than from this vector's nearest pivot h.
    By the triangle inequality, this vector is then at most two radii farther from p than from h. It
    is also within one radius of their bisecting hyperplane, which prunes more cells. Replicating
    only to lower-numbered cells ensures each pair is compared exactly once. A row that is already
    a replica has no primary cell here and is replicated to every cell in range.
    """
    unit_vectors = np.divide(*_scale_vectors(rows["vector"]))
    centres = np.divide(*_scale_vectors(pivots.sort_by("number")["pivot"]))
    distances = np.sqrt(np.maximum(2 - 2 * unit_vectors @ centres.T, 0))
    min_distances = distances.min(axis=1, keepdims=True)
    pivot_distances = np.sqrt(
        np.maximum(2 - 2 * centres[distances.argmin(axis=1)] @ centres.T, 0)
    )
    in_range = distances <= min_distances + 2 * radius
    in_range &= (
        distances**2 - min_distances**2 <= 2 * radius * pivot_distances + _TOLERANCE
    )
    primary_cell = np.where(
        rows["at_home"].to_numpy(), distances.argmin(axis=1), len(centres)
    )
    row, cell = np.nonzero(
        in_range & (np.arange(len(centres)) <= primary_cell[:, None])
    )
    cell_keys = pa.array(
        [
            f"{i} {parent_key}"
            for i, parent_key in enumerate(pivots["pivot_cell"].to_pylist())
        ]
    )
    assigned = rows.select(["vec_id", "copies", "vector", "above"]).take(row)
    assigned = assigned.add_column(0, "cell", cell_keys.take(cell))
    return assigned.append_column("at_home", pa.array(primary_cell[row] == cell))


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare the tile's primary vectors with each other and with its replicas."""
    tile = tile.sort_by([("at_home", "descending"), ("vec_id", "ascending")])
    ids, copies, slices = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "slice")
    )
    values, norms = _scale_vectors(tile["vector"])
    is_diagonal = tile["low"][0] == tile["high"][0]
    primary_count = int(tile["at_home"].to_numpy().sum())

    links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for start in range(0, primary_count, _ROWS_PER_BATCH):
        batch = slice(start, min(start + _ROWS_PER_BATCH, primary_count))
        cosines = values[batch] @ values[start:].T / (norms[batch] * norms[start:].T)
        a, b = (start + index for index in np.nonzero(cosines >= min_cosine))
        belongs_to_tile = (a < b) & (is_diagonal | (slices[a] != slices[b]))
        a, b = a[belongs_to_tile], b[belongs_to_tile]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        union_sets(roots, a, b)
    return pa.table({"vec_id": ids, "root": ids[roots], "links": links}).filter(
        links > 0
    )
