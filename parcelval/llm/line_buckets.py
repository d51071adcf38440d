"""Candidate pair generation for line deduplication, using a pigeonhole join on fingerprints.

Two lines are candidates if their fingerprints share a block and have a small Hamming distance.
Most lines have no candidate and are filtered out first. Each remaining line is compared with the
leader of one of its buckets, which clusters variants using one pair per line. Buckets then emit
their pairs that are still unconnected. A bucket with too many pairs is oversized: its members are
sorted by the next block, in which they differ, and each is paired only with its nearest neighbour
within a window. This keeps the pair count linear in the number of lines, regardless of skew. It
only affects comparison order: ``line_crowds`` compares the remaining pairs of oversized buckets.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelval.llm.columns import bound
from parcelval.llm.frames import setting, stored, unchecked_arithmetic, with_prefix_sum
from parcelval.llm.line_prints import fingerprint_fields
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import (
    get_shuffle_partition_count,
    estimate_partition_count,
)

# Each fingerprint is shuffled once per block. Processing blocks in batches bounds disk usage.
_BLOCKS_PER_PASS = 4
_RECORDS_PER_TASK = 200_000
_COLLECTED_BYTES_PER_TASK = 4 * 2**20
# Maximum bucket size that a single task prunes to its candidates. Larger buckets keep all members.
_SIFTED_LINES = 1024
# Sample one in this many lines to detect larger buckets. Affects execution only, never the links.
_PROBE_SPACING = 64

# A bucket member's fields, as a struct column or a mapping from name to column.
Member = Column | Mapping[str, Column]


@dataclass(frozen=True)
class LineMatching:
    """Settings for linking normalised lines whose edit similarity is at least ``min_similarity``.

    Lines are compared if their fingerprints match in one of ``blocks`` blocks and the fraction of
    differing bits is at most ``max_distance``. More blocks improve recall for pairs with many
    scattered edits. Buckets with more than ``part_lines`` candidates per line are blocked again,
    and each line's nearest neighbour is searched for among the ``reach`` members on either side.
    These two settings only affect how many links are found before the remaining pairs in those
    buckets are compared exhaustively.
    """

    min_similarity: float = 0.8
    blocks: int = 16
    max_distance: float = 0.35
    part_lines: int = 8
    reach: int = 256

    def __post_init__(self):
        if (
            not 0.5 <= self.min_similarity <= 1
            or self.blocks < 2
            or self.part_lines < 2
        ):
            raise ValueError(
                "Need a similarity from 0.5 to 1, two blocks and parts of two lines"
            )


def filter_lines_with_candidates(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return the distinct fingerprints that have a candidate or are in a bucket too large to prune.

    Both ``lines`` and the result are materialised and have ``line``, ``length`` and ``print``.
    """
    word_cols = fingerprint_fields(matching.blocks)
    fields = ["line", "length", *word_cols]

    def deduplicate(df: DataFrame) -> DataFrame:
        df = df.select(*fields).distinct()
        return stored(df.select("line", "length", struct(*word_cols).alias("print")))

    lines = deduplicate(lines.select("line", "length", "print.*"))
    oversized = _find_oversized_buckets(lines, matching)
    num_records = lines.count() * _BLOCKS_PER_PASS
    candidate_dfs = [
        lookup_join(
            explode_buckets(lines, matching), oversized, "bucket", "semi"
        ).select(*fields)
    ]
    blocks = range(matching.blocks)
    for start in blocks[::_BLOCKS_PER_PASS]:
        members = explode_buckets(
            lines, matching, blocks[start : start + _BLOCKS_PER_PASS]
        )
        members = lookup_join(members, oversized, "bucket", "anti").select(
            *fields, "bucket"
        )
        candidate_dfs.append(
            _prune_bucket_members(members, num_records, "line", matching).select(
                *fields
            )
        )
    return deduplicate(reduce(DataFrame.union, candidate_dfs))


def find_initial_candidates(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return at most one candidate ``a`` with a smaller id for each line ``b``.

    The candidate is the leader (smallest id) of one of the line's buckets, or of its sub-bucket in
    an oversized one, so variants tend to pick the same one. Close fingerprints are preferred.
    """
    members = lookup_join(
        explode_buckets(lines, matching),
        _find_oversized_buckets(lines, matching),
        "bucket",
    )
    # Salt oversized buckets differently in each block so that their sub-buckets overlap.
    members = members.withColumn("part", pmod(xxhash64("bucket", "line"), "parts"))
    fields = ["line", "length", *fingerprint_fields(matching.blocks)]
    window = Window.partitionBy("bucket", "part").orderBy("line")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_leader = members.select("bucket", "part", "line", struct(*fields).alias("own"))
    with_leader = with_leader.withColumn("leader", first("own").over(window))
    member, leader = col("own"), col("leader")
    is_near = (
        _hamming_distance(member, leader, matching)
        <= _max_hamming_distance(matching) / 2
    )
    best_leader = coalesce(F.min(when(is_near, leader["line"])), F.min(leader["line"]))
    candidates = with_leader.where(
        (leader["line"] != member["line"]) & is_candidate_pair(member, leader, matching)
    )
    return (
        candidates.groupBy("line")
        .agg(best_leader.alias("a"))
        .selectExpr("a", "line AS b")
    )


def pairs_across(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Return candidate pairs ``a``, ``b`` of materialised ``lines`` that differ in ``component``.

    Each bucket emits all its pairs along with its ``block``, unless it is oversized: too large to
    prune, or over the pair limit set by ``part_lines``. An oversized bucket emits each member's
    nearest-neighbour pair, plus one self-pair as a marker that its other pairs are still pending.
    """
    chunks = _collect_sorted_members(lines, matching)
    members, size = col("members"), col("size")
    fallback_pairs = array_append(
        _nearest_candidate_pairs(members, matching),
        _pair_struct(members[0], members[0]),
    )

    def select_pairs(pairs: Column) -> Column:
        within_limit = pairs.isNotNull() & (
            2 * F.size(pairs) <= size * matching.part_lines
        )
        return when(within_limit, pairs).otherwise(fallback_pairs)

    pairs = bound(
        when(size <= _SIFTED_LINES, _cross_component_pairs(members, matching)),
        select_pairs,
    )
    id_pairs = transform(pairs, lambda x: _pair_struct(x["a"]["line"], x["b"]["line"]))
    with unchecked_arithmetic(lines.sparkSession):
        return chunks.select(inline(id_pairs), "block")


def explode_buckets(
    lines: DataFrame, matching: LineMatching, blocks: Sequence[int] | None = None
) -> DataFrame:
    """Flatten each ``print`` and emit one row per ``block``, with that block's ``bucket`` key.

    ``following`` holds the bits of the next block.
    """
    word_cols = fingerprint_fields(matching.blocks)

    def block_bits_sql(block: str) -> str:
        cases = " ".join(
            f"WHEN {index} THEN {word}" for index, word in enumerate(word_cols)
        )
        word = f"CASE shiftright({block}, 1) {cases} END"
        return f"coalesce(shiftright({word}, ({block} & 1) * 32) & {2**32 - 1}, 0)"

    block_ids = ", ".join(map(str, blocks or range(matching.blocks)))
    members = lines.selectExpr(
        "*", "print.*", f"explode(array({block_ids})) AS block"
    ).drop("print")
    return members.selectExpr(
        "*",
        f"xxhash64(block, {block_bits_sql('block')}) AS bucket",
        f"{block_bits_sql(f'(block + 1) % {matching.blocks}')} AS following",
    )


def is_candidate_pair(a: Member, b: Member, matching: LineMatching) -> Column:
    """Check whether two members are close enough in length and Hamming distance to link."""
    return _lengths_compatible(a, b, matching) & (
        _hamming_distance(a, b, matching) <= _max_hamming_distance(matching)
    )


def _lengths_compatible(a: Member, b: Member, matching: LineMatching) -> Column:
    lengths = a["length"], b["length"]
    return least(*lengths) >= greatest(*lengths) * matching.min_similarity - 1e-6


def _hamming_distance(a: Member, b: Member, matching: LineMatching) -> Column:
    word_cols = fingerprint_fields(matching.blocks)
    return reduce(add, (bit_count(a[word].bitwiseXOR(b[word])) for word in word_cols))


def _max_hamming_distance(matching: LineMatching) -> int:
    return int(matching.max_distance * matching.blocks * 32)


def _pair_struct(a: Column, b: Column) -> Column:
    return struct(a.alias("a"), b.alias("b"))


def _find_oversized_buckets(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Estimate which buckets are too large for one task, and how many ``parts`` each needs."""
    sample = explode_buckets(
        lines.where(xxhash64("line") % _PROBE_SPACING == 0), matching
    )
    num_parts = ceil(count("*") * _PROBE_SPACING / _SIFTED_LINES).alias("parts")
    return stored(sample.groupBy("bucket").agg(num_parts).where("parts > 1"))


def _prune_bucket_members(
    members: DataFrame, records: int, group_col: str, matching: LineMatching
) -> DataFrame:
    """Keep the members that have a candidate in the same bucket with a different ``group_col``.

    ``records`` is the approximate row count, used to size the shuffle. The semi join stops at each
    member's first match, so no pairs are generated. The result is materialised.
    """
    spark = members.sparkSession
    a, b = ({name: col(f"{side}.{name}") for name in members.columns} for side in "ab")
    join_condition = (
        (a["bucket"] == b["bucket"])
        & (a[group_col] != b[group_col])
        & is_candidate_pair(a, b, matching)
    )
    with unchecked_arithmetic(spark):
        matched = members.alias("a").join(
            members.hint("shuffle_hash").alias("b"), join_condition, "semi"
        )
    # Both sides reuse one exchange only if the join itself introduces the shuffle.
    num_partitions = max(
        get_shuffle_partition_count(spark), math.ceil(records / _RECORDS_PER_TASK)
    )
    with setting(spark, "spark.sql.shuffle.partitions", num_partitions):
        return stored(matched)


def _collect_sorted_members(lines: DataFrame, matching: LineMatching) -> DataFrame:
    """Collect the ``members`` of each multi-component bucket, sorted by the ``following`` block.

    Members with no candidate in another component are pruned. A bucket whose ``size`` is too large
    to prune is split into overlapping chunks, one per row. Each chunk holds its own members,
    flagged by ``is_own``, and their neighbours within ``reach``. Chunks depend only on the data,
    so the same pairs are compared on any cluster.
    """
    members = explode_buckets(lines, matching)
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"), is_mixed)
    # Buckets up to this size can never exceed the pair limit.
    bucket_sizes = stored(bucket_sizes.where(col("size") > matching.part_lines))
    oversized = bucket_sizes.where(col("size") > _SIFTED_LINES)

    pruned = lookup_join(members, oversized.select("bucket"), "bucket", "anti").select(
        *members.columns
    )
    pruned = _prune_bucket_members(
        pruned, lines.count() * matching.blocks, "component", matching
    )
    chunked = pruned.withColumns({"stretch": lit(0), "is_own": lit(True)})
    num_partitions = estimate_partition_count(pruned, _COLLECTED_BYTES_PER_TASK)
    if not (oversized := oversized.where("is_mixed")).isEmpty():
        oversized = stored(
            lookup_join(members, oversized, "bucket", "inner").withColumn("one", lit(1))
        )
        num_partitions += estimate_partition_count(oversized, _COLLECTED_BYTES_PER_TASK)
        oversized = with_prefix_sum(oversized, "one", ["following", "line"], ["bucket"])
        first_chunk = f"greatest(before - {matching.reach}, 0) DIV {_SIFTED_LINES}"
        last_chunk = f"least(before + {matching.reach}, size - 1) DIV {_SIFTED_LINES}"
        oversized = oversized.withColumn(
            "stretch", expr(f"explode(sequence({first_chunk}, {last_chunk}))")
        )
        oversized = oversized.withColumn(
            "is_own", expr(f"stretch = before DIV {_SIFTED_LINES}")
        )
        chunked = chunked.union(oversized.select(*chunked.columns))
    fields = (
        "following",
        "line",
        "length",
        "component",
        "is_own",
        *fingerprint_fields(matching.blocks),
    )
    sorted_members = sort_array(collect_list(struct(*fields))).alias("members")
    return (
        lookup_join(chunked, bucket_sizes, "bucket")
        .fillna(matching.part_lines, ["size"])
        .repartition(num_partitions, "bucket", "stretch")
        .groupBy("bucket", "stretch", "block", "size")
        .agg(sorted_members)
    )


def _cross_component_pairs(members: Column, matching: LineMatching) -> Column:
    """Return all candidate pairs of ``members`` that belong to different components."""

    def pair_with_subsequent(a: Column, index: Column) -> Column:
        def is_eligible(b: Column) -> Column:
            return (a["component"] != b["component"]) & is_candidate_pair(
                a, b, matching
            )

        subsequent = F.slice(members, index + 2, F.size(members))
        return transform(
            F.filter(subsequent, is_eligible), lambda b: _pair_struct(a, b)
        )

    return flatten(transform(members, pair_with_subsequent))


def _nearest_candidate_pairs(members: Column, matching: LineMatching) -> Column:
    """Pair each ``is_own`` member with its nearest cross-component candidate within ``reach``."""

    def pair_with_nearest(a: Column, index: Column) -> Column:
        start = greatest(index - matching.reach, lit(0))

        def sort_key(b: Column, offset: Column) -> Column:
            # Pack the distance (high bits) and index (low bits), so the minimum is the nearest.
            is_eligible = (a["component"] != b["component"]) & _lengths_compatible(
                a, b, matching
            )
            distance = _hamming_distance(a, b, matching).cast("long")
            return when(is_eligible, shiftleft(distance, 32) + start + offset)

        neighbours = F.slice(members, start + 1, index + matching.reach + 1 - start)
        min_key = when(a["is_own"], array_min(transform(neighbours, sort_key)))
        nearest = F.filter(
            array(min_key),
            lambda x: shiftright(x, 32) <= _max_hamming_distance(matching),
        )
        return transform(
            nearest, lambda x: _pair_struct(a, get(members, (x % 2**32).cast("int")))
        )

    return flatten(transform(members, pair_with_nearest))
