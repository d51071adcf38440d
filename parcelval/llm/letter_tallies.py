"""A lower bound on edit distance, based on character histograms of each half of a line.

Lines that repeat a few words have few distinct n-grams, so their fingerprints are close even when
the lines differ greatly. Histograms distinguish them in constant time per pair, whereas edit
distance takes quadratic time.

A substitution changes two counts by one. An insertion or deletion changes one count and shifts the
midpoint by half a character, so every second one moves a character between halves. Half the L1
distance between two histograms, rounded down, therefore never exceeds the edit distance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    char,
    coalesce,
    col,
    flatten,
    left,
    length,
    lit,
    octet_length,
    replace,
    sequence,
    shiftright,
    split,
    substr,
    transform,
    when,
    zip_with,
)

from parcelval.llm.columns import bound
from parcelval.llm.edit_similarity import SHORT_LENGTH, max_edit_distance
from parcelval.llm.frames import stored
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import estimate_partition_count

# Code points are binned modulo this value, which maps the letters a-z to distinct bins.
_HISTOGRAM_BINS = 32
_TEXT_BYTES_PER_TASK = 8 * 2**20


def with_char_histograms(texts: DataFrame, line_ids: DataFrame) -> DataFrame:
    """Filter the materialized ``texts`` to each ``line`` in ``line_ids`` and add its histogram.

    The histogram column is ``tally``, which is null for short lines. The result is materialized.
    """
    selected = lookup_join(
        texts, stored(line_ids.select("line").distinct()), "line", "semi"
    )
    selected = selected.repartition(
        estimate_partition_count(texts, _TEXT_BYTES_PER_TASK), "line"
    )
    text = col("text")
    return stored(
        selected.withColumn("tally", when(length(text) > SHORT_LENGTH, tally(text)))
    )


def tally(text: Column) -> Column:
    """Return the concatenated character histograms of the first and second halves of ``text``."""

    def build_histogram(half: Column) -> Column:
        def count_bin(bin_index: Column) -> Column:
            return octet_length(half) - octet_length(replace(half, char(bin_index)))

        return transform(sequence(lit(0), lit(_HISTOGRAM_BINS - 1)), count_bin)

    def build_half_histograms(binned_chars: Column) -> Column:
        midpoint = shiftright(octet_length(binned_chars), 1)
        halves = array(left(binned_chars, midpoint), substr(binned_chars, midpoint + 1))
        return flatten(transform(halves, build_histogram))

    binned_chars = transform(
        split(text, ""), lambda x: char(F.ascii(x).bitwiseAND(_HISTOGRAM_BINS - 1))
    )
    return bound(array_join(binned_chars, ""), build_half_histograms)


def edit_distance_lower_bound(histogram_a: Column, histogram_b: Column) -> Column:
    """Return a lower bound on the edit distance between two texts, given their histograms."""
    differences = zip_with(histogram_a, histogram_b, lambda x, y: F.abs(x - y))
    l1_distance = aggregate(differences, lit(0).cast("long"), lambda acc, x: acc + x)
    return shiftright(l1_distance, 1)


def may_be_similar(
    histogram_a: Column, histogram_b: Column, max_length: Column, min_similarity: float
) -> Column:
    """Return false only if the histograms rule out a match, given the longer text's length.

    Short lines have no histogram and always pass.
    """
    return coalesce(
        edit_distance_lower_bound(histogram_a, histogram_b)
        <= max_edit_distance(max_length, min_similarity),
        lit(True),
    )
