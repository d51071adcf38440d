"""Final stage of line matching: exhaustive comparison of unconnected pairs in oversized buckets.

This stage handles only the buckets whose pairs ``line_buckets`` could not enumerate. Each bucket
is split into slices, and each pair of slices is joined, with its texts, in a tile. If the largest
component exceeds one slice, it gets dedicated slices that are never compared with each other, so
a bucket of near-duplicates stays cheap. A bucket of dissimilar lines takes quadratic work, but
tile size is bounded and tasks emit only the pairs that connect two components. The character
histograms in ``letter_tallies`` filter out most dissimilar pairs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    signum,
    when,
    xxhash64,
)

from parcelval.llm.edit_similarity import is_similar
from parcelval.llm.frames import stored, unchecked_arithmetic
from parcelval.llm.letter_tallies import may_be_similar, with_char_histograms
from parcelval.llm.line_buckets import (
    LineMatching,
    Member,
    explode_buckets,
    is_candidate_pair,
)
from parcelval.llm.line_prints import fingerprint_fields
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import get_shuffle_partition_count

_SLICE_LINES = 1000
_LEAST_TASK_ROWS, _MOST_TASK_ROWS = 4000, 128_000


def link_oversized_buckets(
    pending: DataFrame, lines: DataFrame, texts: DataFrame, matching: LineMatching
) -> DataFrame:
    """Return links ``a``, ``b`` between components with similar candidates in an oversized bucket.

    ``pending`` identifies each bucket by a ``line`` and a ``block``. The other inputs must be
    materialised: ``lines`` has each ``print`` of a ``line`` with its ``length`` and ``component``,
    and ``texts`` has its ``text``.
    """
    pending_lines = lookup_join(
        lines, stored(pending.selectExpr("line", "block AS named")), "line", "inner"
    )
    buckets = (
        explode_buckets(pending_lines, matching)
        .where("block = named")
        .select("bucket")
        .distinct()
    )
    members = explode_buckets(lines, matching).drop("following")
    members = stored(lookup_join(members, stored(buckets), "bucket", "semi"))
    tile_plan = stored(_plan_bucket_tiles(members, matching.part_lines))
    num_rows = tile_plan.agg(F.sum("rows")).first()[0] or 0
    num_partitions = max(
        get_shuffle_partition_count(lines.sparkSession), num_rows // _MOST_TASK_ROWS
    )
    num_partitions = min(num_partitions, num_rows // _LEAST_TASK_ROWS + 1)

    oversized_members = lookup_join(members, tile_plan.drop("rows"), "bucket", "inner")
    texts = with_char_histograms(texts, oversized_members)
    tiles = _assign_member_tiles(
        lookup_join(oversized_members, texts, "line", "inner", keys_like=members)
    )
    left, right = (
        tiles.where(x).repartition(num_partitions, "tile")
        for x in ("side <= 0", "side >= 0")
    )
    a, b = ({name: col(f"{side}.{name}") for name in tiles.columns} for side in "ab")
    max_length = greatest(a["length"], b["length"])
    join_condition = (
        (a["tile"] == b["tile"])
        & (a["component"] != b["component"])
        & ((a["side"] < b["side"]) | (a["line"] < b["line"]))
        & is_candidate_pair(a, b, matching)
        & (_first_common_block(a, b, matching.blocks) == a["block"])
        & may_be_similar(a["tally"], b["tally"], max_length, matching.min_similarity)
        & is_similar(a["text"], b["text"], matching.min_similarity)
    )
    with unchecked_arithmetic(lines.sparkSession):
        links = left.alias("a").join(right.hint("merge").alias("b"), join_condition)
    return links.select(a["component"].alias("a"), b["component"].alias("b")).distinct()


def _first_common_block(a: Member, b: Member, blocks: int) -> Column:
    """Return the first matching block, so a pair sharing several buckets is compared only once."""
    word_cols = fingerprint_fields(blocks)
    first_block = when(lit(False), 0)
    for block in range(blocks):
        word = word_cols[block // 2]
        mask = -(2**32) if block % 2 else 2**32 - 1
        first_block = first_block.when(
            a[word].bitwiseXOR(b[word]).bitwiseAND(mask) == 0, block
        )
    return first_block


def _plan_bucket_tiles(members: DataFrame, part_lines: int) -> DataFrame:
    """Compute slice counts and total tile ``rows`` for each oversized multi-component bucket."""
    largest_component_aggs = max_by("component", "count").alias("main"), F.max(
        "count"
    ).alias("main_size")
    return (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(F.sum("count").alias("size"), *largest_component_aggs)
        .where(f"size > {part_lines} AND size > main_size")
        .withColumn("main", expr(f"if(main_size > {_SLICE_LINES}, main, NULL)"))
        .withColumn("main_size", expr("if(main IS NULL, 0, main_size)"))
        .selectExpr(
            *("bucket", "main"),
            f"ceil((size - main_size) / {_SLICE_LINES}) AS minor_slices",
            f"ceil(main_size / {_SLICE_LINES}) AS main_slices",
            "size * minor_slices + (size - main_size) * main_slices AS rows",
        )
    )


def _assign_member_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` of its slice. ``main`` slices are numbered last."""
    own_slice = """if(component = main,
        minor_slices + pmod(line, main_slices), pmod(line, minor_slices)) AS own"""
    paired_slice = "explode(sequence(0, minor_slices + if(component = main, 0, main_slices) - 1)) AS met"
    tile = xxhash64("bucket", least("own", "met"), greatest("own", "met"))
    return members.selectExpr("*", own_slice, paired_slice).withColumns(
        {"tile": tile, "side": signum(col("own") - col("met")).cast("byte")}
    )
