"""SQL expressions for 64-bit SimHash fingerprints and their LSH buckets."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, shiftright, when, xxhash64

_NIBBLE_ONES = 0x1111_1111_1111_1111


def max_features(lanes: int) -> int:
    """Return the per-group feature limit of ``simhash``. With 2 lanes, no text reaches it."""
    return 2 ** (64 // lanes - 2)


def simhash(
    df: DataFrame, keys: Sequence[str], features: Sequence[Column], lanes: int = 2
) -> DataFrame:
    """Compute a ``fingerprint`` per ``keys`` group from the bits set in over half of its hashes.

    Each row has up to 7 ``features``, each a 64-bit hash or null. Their bits are pre-aggregated in
    nibbles, so the sums are updated once per row. Each sum packs several bit counters into the
    ``lanes`` of a long. The fingerprint is 0 for a group with no features, and null for a group
    with ``max_features``, which no group may exceed.
    """
    if not 1 <= len(features) <= 7:
        raise ValueError("A row brings 1 to 7 features")
    lane_width = 64 // lanes
    majority_flag = max_features(lanes)
    lane_ones = sum(1 << lane_width * lane for lane in range(lanes))
    hash_cols = [f"hash_{i}" for i in range(len(features))]

    def sum_over_hashes(template: str) -> Column:
        return expr(" + ".join(template.format(name) for name in hash_cols))

    def pack_nibbles(shift: int) -> Column:
        counts = sum_over_hashes(
            f"(shiftrightunsigned(ifnull({{}}, 0L), {shift}) & {_NIBBLE_ONES}L)"
        )
        return counts.alias(f"nibbles_{shift}")

    def sum_bit_counts(bit: int) -> Column:
        counts = f"shiftrightunsigned(nibbles_{bit % 4}, {bit - bit % 4}) & {0xF * lane_ones}L"
        return expr(f"sum({counts}) AS counts_{bit}")

    def extract_majority_bits(bit: int) -> Column:
        flags = f"shiftright(counts_{bit} + bias, {majority_flag.bit_length() - 1}) & {lane_ones}L"
        return expr(f"shiftleft({flags}, {bit})")

    # Adding this bias sets the flag bit if and only if the count is a strict majority.
    bias = (majority_flag - 1 - shiftright("n", 1)) * lane_ones
    fingerprint = reduce(
        lambda acc, x: acc.bitwiseOR(x), map(extract_majority_bits, range(lane_width))
    )
    return (
        df.select(
            *keys, *[feature.alias(name) for feature, name in zip(features, hash_cols)]
        )
        .select(
            *keys,
            sum_over_hashes("int({} IS NOT NULL)").alias("n"),
            *map(pack_nibbles, range(4)),
        )
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"), *map(sum_bit_counts, range(lane_width)))
        .withColumn("bias", bias)
        .select(*keys, when(col("n") < majority_flag, fingerprint).alias("fingerprint"))
    )


def lsh_buckets(fingerprint_col: str, blocks: int, key_blocks: int) -> Column:
    """Return one bucket per combination of ``key_blocks`` out of a fingerprint's ``blocks``.

    By the pigeonhole principle, fingerprints within Hamming distance ``blocks - key_blocks`` match
    on at least ``key_blocks`` blocks, so they share a bucket.
    """
    if not 1 <= key_blocks <= blocks <= 64:
        raise ValueError("Need 1 <= key_blocks <= blocks <= 64")
    boundaries = [64 * block // blocks for block in range(blocks + 1)]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    signed_masks = [
        (sum(subset) + 2**63) % 2**64 - 2**63
        for subset in combinations(block_masks, key_blocks)
    ]
    fingerprint = col(fingerprint_col)
    return array(
        *[xxhash64(lit(mask), fingerprint.bitwiseAND(mask)) for mask in signed_masks]
    )
