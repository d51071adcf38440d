"""Exact Jaccard similarity self-join for finding near duplicates of earlier sets.

Uses prefix filtering, with elements sorted by ascending frequency. Two similar sets must share an
element in their prefixes (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate
detection"), so sets that only share a frequent passage never become a candidate pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from parcelval.llm.frames import stored
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import repartition_small_table

_PARITY_WORDS = 16
_ROUNDING_TOLERANCE = 1e-6


def find_near_duplicate_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return the ``doc_id`` of each set with at least ``min_similarity`` to an earlier set.

    ``sets`` must be materialized. ``elements`` is a non-empty array of distinct 64-bit hashes, and
    ``turn`` is the sort key, a struct whose last field is ``doc_id``. Each set is first compared with
    the earliest sets containing its rarest elements, which resolves large duplicate clusters in
    linear time.
    """
    prefixes = stored(_explode_prefixes(sets, min_similarity))
    earliest_docs = stored(
        prefixes.groupBy("element").agg(F.min("turn")["doc_id"].alias("other_id"))
    )
    initial_matches = _verify_candidates(
        lookup_join(prefixes, earliest_docs, "element"), sets, min_similarity
    )

    # In the smaller of two similar sets, the first shared element falls in an even shorter prefix.
    in_short_prefix = col("rest") >= _min_overlap(2 * col("size"), min_similarity)
    unmatched = stored(lookup_join(prefixes, initial_matches, "doc_id", "anti"))
    candidates = _meetings(
        unmatched, prefixes.where(in_short_prefix), min_similarity
    ).union(
        _meetings(
            unmatched.where(in_short_prefix),
            prefixes.where(~in_short_prefix),
            min_similarity,
        )
    )
    return initial_matches.union(_verify_candidates(candidates, sets, min_similarity))


def _min_overlap(total_size: Column, min_similarity: float) -> Column:
    """Return the intersection size two sets need to reach ``min_similarity``."""
    return total_size * (min_similarity / (1 + min_similarity)) - _ROUNDING_TOLERANCE


def _explode_prefixes(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return one row per prefix ``element``: any that could be the first shared with a similar set.

    ``rest`` counts the elements from that position on, and ``private`` counts those unique to the
    set. ``parities`` is a bitmap marking the hash buckets with an odd number of shared elements.
    """
    elements = sets.selectExpr(
        "turn", "size(elements) AS size", "explode(elements) AS element"
    )
    shared_elements = stored(elements.groupBy("element").count().where("count > 1"))
    bit = "shiftleft(1L, int(element & 63))"
    parities = [
        expr(
            f"bit_xor(IF(shiftright(element, 6) & {_PARITY_WORDS - 1} = {word}, {bit}, 0))"
        )
        for word in range(_PARITY_WORDS)
    ]
    sorted_elements = sort_array(collect_list(struct("count", "element")))["element"]
    prefix_length = (
        size("shared")
        - ceil(col("size") * min_similarity - _ROUNDING_TOLERANCE).cast("int")
        + 1
    )
    prefix = F.slice("shared", 1, greatest(prefix_length, lit(0)))
    return (
        lookup_join(elements, shared_elements, "element", "inner")
        .groupBy("turn", "size")
        .agg(sorted_elements.alias("shared"), array(*parities).alias("parities"))
        .select("*", posexplode(prefix).alias("position", "element"))
        .selectExpr(
            *("element", "turn.doc_id", "turn", "size", "parities"),
            *("size(shared) - position AS rest", "size - size(shared) AS private"),
        )
    )


def _meetings(later: DataFrame, earlier: DataFrame, min_similarity: float) -> DataFrame:
    """Return candidate pairs that share an element and pass the positional and parity filters."""
    total_size = col("size") + col("other.size")
    min_overlap = _min_overlap(total_size, min_similarity)
    parity_diffs = (
        f"bit_count(parities[{word}] ^ other.parities[{word}])"
        for word in range(_PARITY_WORDS)
    )
    min_unshared = expr(" + ".join(["private", "other.private", *parity_diffs]))
    return (
        lookup_join(
            later,
            earlier.select("element", struct("*").alias("other")),
            "element",
            "inner",
        )
        .where("other.turn < turn")
        .where(
            (least("rest", "other.rest") >= min_overlap)
            & (total_size - min_unshared >= 2 * min_overlap)
        )
        .select("doc_id", col("other.doc_id").alias("other_id"))
    )


def _verify_candidates(
    pairs: DataFrame, sets: DataFrame, min_similarity: float
) -> DataFrame:
    pairs = stored(
        pairs.where("doc_id != other_id").select("doc_id", "other_id").distinct()
    )
    doc_sets = sets.select("doc_id", "elements")
    joined = repartition_small_table(pairs)
    candidate_ids = pairs.select("doc_id").union(pairs.select("other_id"))
    doc_sets = stored(
        lookup_join(doc_sets, stored(candidate_ids.distinct()), "doc_id", "semi")
    )
    for side in (doc_sets, doc_sets.toDF("other_id", "others")):
        joined = lookup_join(joined, side, side.columns[0], "inner", keys_like=pairs)
    min_overlap = _min_overlap(size("elements") + size("others"), min_similarity)
    is_similar = size(array_intersect("elements", "others")) >= min_overlap
    return stored(joined.where(is_similar).select("doc_id").distinct())
