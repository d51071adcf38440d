"""Corpus-wide removal of exact and near-duplicate lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from parcelval.llm.columns import remove_lines
from parcelval.llm.components import connected_components, update_components
from parcelval.llm.edit_similarity import filter_similar_pairs
from parcelval.llm.frames import deduplicate_by_key, stored
from parcelval.llm.letter_tallies import may_be_similar, with_char_histograms
from parcelval.llm.line_buckets import (
    LineMatching,
    find_initial_candidates,
    pairs_across,
    filter_lines_with_candidates,
)
from parcelval.llm.line_crowds import link_oversized_buckets
from parcelval.llm.line_prints import fingerprints, normalise_line
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import estimate_partition_count

# Measured in stored bytes. A task holds the n-gram samples of all its lines at once.
_TEXT_BYTES_PER_TASK = 8 * 2**20
# About 16,000 pairs. Comparing their texts is far more expensive than their size suggests.
_PAIR_BYTES_PER_TASK = 2**18


def dedup_lines(
    documents: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Keep one occurrence from each connected component of identical or similar lines.

    Text is split on line feeds. For comparison, lines are lowercased and each run of punctuation
    and whitespace is collapsed to one space. Normalised lines with the same 64-bit hash are treated
    as identical. The first occurrence in the document with the smallest id is kept. Every link is
    verified, and oversized buckets lose no links. As with any SimHash search, a few pairs with many
    scattered edits are missed because their fingerprints differ too much (see ``LineMatching``).

    Returns the documents with ``text`` rebuilt from the remaining lines and ``removed_lines``
    holding the zero-based indices of the others. An existing column of that name is replaced, and
    all other columns pass through. Lines without words are always kept. Null text stays null, and a
    document that loses every line is kept with empty text. Long lines are never truncated for
    comparison. Rows with a null id are dropped, rows are deduplicated by id (see
    ``deduplicate_by_key``), and empty input produces an empty result.
    """
    documents = deduplicate_by_key(documents.drop("removed_lines"), "doc_id")
    line_fingerprints = stored(_extract_line_occurrences(documents, matching))
    components = _cluster_similar_lines(documents, line_fingerprints, matching)
    occurrences = line_fingerprints.where("is_first")
    exact_duplicates = (
        occurrences.groupBy("line").count().where("count > 1").select("line", "line")
    )
    duplicate_groups = (
        components.union(exact_duplicates)
        .groupBy("line")
        .agg(F.min("component").alias("component"))
    )
    removed_lines = col("removed_lines")
    return lookup_join(
        documents,
        _find_duplicate_lines(occurrences, stored(duplicate_groups)),
        "doc_id",
    ).withColumns(
        {
            "text": remove_lines(col("text"), removed_lines),
            "removed_lines": coalesce(removed_lines, array().cast("array<int>")),
        }
    )


def _extract_line_occurrences(
    documents: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return the position, hash and length of each line with words, one row per fingerprint."""
    # Partitioning by document id lets each line's n-grams be aggregated without another shuffle.
    num_partitions = estimate_partition_count(documents, _TEXT_BYTES_PER_TASK)
    partitioned = documents.select("doc_id", "text").repartition(
        num_partitions, "doc_id"
    )
    lines = partitioned.select(
        "doc_id", posexplode(split("text", "\n")).alias("number", "text")
    )
    lines = lines.withColumn("text", normalise_line(col("text")))
    hashed = lines.withColumn("line", xxhash64("text"))
    return fingerprints(hashed, matching.blocks, matching.min_similarity)


def _cluster_similar_lines(
    documents: DataFrame, lines: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return the ``component`` of every distinct ``line`` that is linked to another.

    Each line is first compared with a single candidate, which clusters large groups of variants in
    linear time. Lines with candidates are then joined again to find pairs that could connect two
    components; at this stage, oversized buckets emit only nearest-neighbour pairs. Finally, those
    buckets are compared exhaustively, skipping only the pairs that are already connected.
    """
    candidate_lines = filter_lines_with_candidates(lines, matching)
    positions = lookup_join(
        lines, candidate_lines.select("line"), "line", "semi"
    ).groupBy("line")
    positions = positions.agg(F.min(struct("doc_id", "number")).alias("place"))
    texts = stored(_texts(documents, positions.select("line", "place.*")))

    def assign_components(components: DataFrame) -> DataFrame:
        joined = lookup_join(candidate_lines, components, "line")
        return stored(joined.withColumn("component", coalesce("component", "line")))

    initial_pairs = stored(find_initial_candidates(candidate_lines, matching))
    components = connected_components(
        _verify_pairs(initial_pairs, texts, matching)
    ).toDF("line", "component")
    cross_pairs = stored(pairs_across(assign_components(components), matching))
    new_pairs = stored(
        _normalize_pairs(cross_pairs.where("a != b")).join(
            initial_pairs, ["a", "b"], "anti"
        )
    )
    components = update_components(
        components, _prefilter_and_verify_pairs(new_pairs, texts, matching)
    )
    pending = cross_pairs.where("a = b").selectExpr("a AS line", "block")
    if pending.isEmpty():
        return components
    return update_components(
        components,
        link_oversized_buckets(pending, assign_components(components), texts, matching),
    )


def _texts(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """Look up the normalised ``text`` of each line from one document that contains it."""

    def extract_line(position: Column) -> Column:
        return struct(
            position["line"].alias("line"), get("raw", position["number"]).alias("text")
        )

    positions_by_doc = lines.groupBy("doc_id").agg(
        collect_list(struct("number", "line")).alias("wanted")
    )
    matched_docs = lookup_join(
        documents.select("doc_id", "text"), stored(positions_by_doc), "doc_id", "inner"
    )
    split_docs = matched_docs.select("wanted", split("text", "\n").alias("raw"))
    extracted = split_docs.select(inline(transform("wanted", extract_line)))
    return extracted.withColumn("text", normalise_line(col("text")))


def _normalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, matching: LineMatching
) -> DataFrame:
    return filter_similar_pairs(_join_pair_lines(pairs, texts), matching.min_similarity)


def _prefilter_and_verify_pairs(
    pairs: DataFrame, texts: DataFrame, matching: LineMatching
) -> DataFrame:
    """Verify pairs like ``_verify_pairs``, after prefiltering by character histogram.

    Use this when most pairs are dissimilar and each line appears in several of them.
    """
    texts = with_char_histograms(
        texts, pairs.select(explode(array("a", "b")).alias("line"))
    )
    max_length = greatest(length("text_a"), length("text_b"))
    prefilter = may_be_similar(
        col("tally_a"), col("tally_b"), max_length, matching.min_similarity
    )
    return filter_similar_pairs(
        _join_pair_lines(pairs, texts), matching.min_similarity, prefilter
    )


def _join_pair_lines(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Join ``lines`` to both sides of the materialised ``pairs`` and repartition by pair."""
    joined = pairs
    for side in "ab":
        renamed = lines.toDF(
            *(side if name == "line" else f"{name}_{side}" for name in lines.columns)
        )
        joined = lookup_join(joined, renamed, side, "inner", keys_like=pairs)
    return joined.repartition(
        estimate_partition_count(pairs, _PAIR_BYTES_PER_TASK), "a", "b"
    )


def _find_duplicate_lines(
    occurrences: DataFrame, duplicate_groups: DataFrame
) -> DataFrame:
    """Return each affected document's line numbers that are not the first in their component."""
    position = struct("doc_id", "number")
    clustered = lookup_join(
        occurrences.select("doc_id", "number", "line"),
        duplicate_groups,
        "line",
        "inner",
    )
    first_occurrences = stored(
        clustered.groupBy("component").agg(F.min(position).alias("first"))
    )
    duplicates = lookup_join(clustered, first_occurrences, "component").where(
        position != col("first")
    )
    line_numbers = sort_array(collect_list("number"))
    return stored(duplicates.groupBy("doc_id").agg(line_numbers.alias("removed_lines")))
