"""Line normalisation and SimHash fingerprints over character n-grams.

If every n-gram contributed to every bit, an edit would flip bits throughout the fingerprint and
leave few blocks intact. Instead, each 32-bit block is the bitwise majority of its own sample: the
three n-grams that rank first under three hash permutations, as in MinHash. An edit then changes
only the blocks that sampled it, and the others still match in the pigeonhole join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
)

from parcelval.llm.frames import unchecked_arithmetic

_NUM_VOTERS = 3
# Each n-gram size applies to pairs whose longer line has a length in this range. Short n-grams
# tolerate edits in short lines, and long ones distinguish long lines in the same language.
_GRAM_SIZES = {
    2: (1, 24),
    3: (1, 56),
    4: (25, 120),
    6: (121, 1600),
    8: (1601, 2**31 - 1),
}
# Approximate number of n-grams kept per voter. Those with large hashes almost never rank first.
_NUM_CANDIDATES = 2
# Always keep this many leading n-grams, so that a highly repetitive line still has candidates.
_FIRST_GRAMS = 10
_UINT32_MAX = 2**32 - 1
# Odd multipliers for mixing 32-bit hashes.
_HASH_MULTIPLIERS = 0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35
# Excluding a-z first skips the Unicode category lookup for the most common letters.
_SEPARATOR = r"[[^a-z]&&[\p{Z}\p{P}\p{Cc}\p{Cf}\p{Co}]]"
# Matches a run of separators, unless it is already a single space.
_SEPARATOR_RUN = f"{_SEPARATOR}(?:{_SEPARATOR}+|(?<! ))"


def normalise_line(line: Column) -> Column:
    """Lowercase a line, collapse each run of punctuation and whitespace to one space, and trim."""
    # Otherwise, lowercasing expands dotted I to two characters and maps sigma based on context.
    for upper, lower in ("İi", "Σσ"):
        line = replace(line, lit(upper), lit(lower))
    return trim(regexp_replace(F.lower(line), _SEPARATOR_RUN, " "))


def fingerprint_fields(blocks: int) -> list[str]:
    """Return the fingerprint field names. Each long packs two blocks, the first in its low bits."""
    return [f"word_{index}" for index in range(math.ceil(blocks / 2))]


def fingerprints(lines: DataFrame, blocks: int, min_similarity: float) -> DataFrame:
    """Compute one ``print`` of each normalised ``text`` per n-gram size at which it could match.

    Two lines that could be similar always share an n-gram size, and empty lines produce no rows.
    The other columns must uniquely identify a line. They pass through, along with ``length`` and
    ``is_first``, which flags one row per line.
    """
    line_cols = [*lines.drop("text").columns, "length", "is_first"]
    num_perms = _NUM_VOTERS * blocks
    factors = [_mix_hash(perm + 1) | 1 for perm in range(num_perms)]
    # Each n-gram is assigned to one permutation (``home``). Other permutations use it only if they
    # have no n-grams of their own, which keeps a line's samples from coinciding.
    rank_exprs = (
        f"hash | {~_UINT32_MAX} AS at_home",
        f"{_mix_hash_sql('hash')} AS scattered",
    )
    min_hashes = (
        expr(
            f"min(if(home = {perm}, at_home, {_multiply_low32_sql('scattered', factor)})) AS first_{perm}"
        )
        for perm, factor in enumerate(factors)
    )
    samples = [
        _mix_hash_sql(f"(first_{perm} + {x} & {_UINT32_MAX})")
        for perm, x in enumerate(factors)
    ]
    majority_template = "({0} & {1} | {0} & {2} | {1} & {2})"
    block_exprs = [
        majority_template.format(*samples[block::blocks]) for block in range(blocks)
    ]
    word_halves = zip(
        fingerprint_fields(blocks), block_exprs[::2], [*block_exprs[1::2], "0L"]
    )
    words_sql = ", ".join(
        f"{low} | shiftleft({high}, 32) AS {word}" for word, low, high in word_halves
    )
    with unchecked_arithmetic(lines.sparkSession):
        return (
            _contenders(
                _explode_ngram_sizes(lines, min_similarity), _NUM_CANDIDATES * num_perms
            )
            .selectExpr("*", f"int(hash % {num_perms}) AS home", *rank_exprs)
            .groupBy(*line_cols, "size")
            .agg(*min_hashes)
            .selectExpr(*line_cols, f"struct({words_sql}) AS print")
        )


def _explode_ngram_sizes(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Emit each line's code ``points`` once per n-gram ``size`` that applies to its length."""
    size_ranges, prev_max_length = [], 0
    for size, (min_length, max_length) in _GRAM_SIZES.items():
        size_ranges.append(
            f"({size}, {math.ceil(min_length * min_similarity - 1e-9)}, {max_length}, {prev_max_length})"
        )
        prev_max_length = max_length
    # Pad each line with a leading line feed and a trailing space as n-gram boundary markers.
    code_points = transform(split(concat(lit("\n"), "text", lit(" ")), ""), F.ascii)
    return (
        lines.withColumns({"points": code_points, "length": length("text")})
        .selectExpr(
            "*",
            f"inline(array({', '.join(size_ranges)})) AS (size, least, most, earlier)",
        )
        .where("length >= least AND length <= most")
        .withColumn("is_first", expr("length > earlier"))
    )


def _contenders(lines: DataFrame, sample_size: int) -> DataFrame:
    """Emit a ``hash`` row for each leading n-gram and about ``sample_size`` smallest hashes."""
    hash_terms = (
        f"if(size > {offset}, get(points, last - {offset}) * {pow(_HASH_MULTIPLIERS[0], offset, 2**32)}L, 0)"
        for offset in range(max(_GRAM_SIZES))
    )
    ngrams = (
        lines.withColumn(
            "bar", expr(f"bigint({sample_size} / (length + 2) * {_UINT32_MAX})")
        )
        .withColumn("last", expr("explode(sequence(size - 1, length + 1))"))
        .withColumn("hash", expr(f"({' + '.join(hash_terms)}) & {_UINT32_MAX}"))
    )
    # Use explode because a pushed-down filter would duplicate the whole hash computation.
    sample_sql = f"explode(if(hash <= bar OR last - size < {_FIRST_GRAMS - 1}, array(hash), NULL))"
    return ngrams.withColumn("hash", expr(_mix_hash_sql("hash"))).withColumn(
        "hash", expr(sample_sql)
    )


def _multiply_low32_sql(value: str, factor: int) -> str:
    """Build SQL for the low 32 bits of a product. A signed factor avoids overflowing a long."""
    return f"(({value}) * {(factor ^ 2**31) - 2**31}L & {_UINT32_MAX})"


def _mix_hash_sql(value: str) -> str:
    """Build SQL that mixes the bits of a 32-bit hash."""
    for factor in _HASH_MULTIPLIERS[1:]:
        value = _multiply_low32_sql(f"{value} ^ shiftright({value}, 15)", factor)
    return f"({value} ^ shiftright({value}, 16))"


def _mix_hash(value: int) -> int:
    for factor in _HASH_MULTIPLIERS[1:]:
        value = (value ^ value >> 15) * factor & _UINT32_MAX
    return value ^ value >> 16
