"""Collocations: the phrases of each language whose parts seldom occur without each other."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    isnull,
    pmod,
    row_number,
    struct,
)

from parcelval.llm.frames import stored
from parcelval.llm.phrase_counts import count_phrases
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import get_shuffle_partition_count

UNKNOWN_LANGUAGE = "und"


def mine_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
) -> DataFrame:
    """Every phrase of 2 to ``max_words`` words that occurs ``min_count`` times in one ``lang``.

    Whole texts, with A to Z in lower case, are cut into pieces at ``.,;:!?`` and line ends, and
    those into words at spaces and tabs. A phrase lies within a piece, and overlapping occurrences
    all count. Returns ``lang``, ``phrase``, its count ``a``, the language's number of words ``n``,
    and for the weakest way to cut it in two the counts ``l`` and ``r`` of the parts and the
    ``score``, floor(1,000,000 a² / (l r)), which is exact. Of equally weak cuts the first counts.
    A phrase is left out if a longer one that contains it has ``nested_percent`` of its count.

    A null text is empty and a null language is ``und``. Every row counts, repeated or not, and
    needs no id. Other columns are ignored, and an empty table gives an empty result.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("Phrases have at least two words and occur at least once")
    texts = documents.select("lang", "text").fillna(
        {"lang": UNKNOWN_LANGUAGE, "text": ""}
    )
    sizes, (words, *counted) = count_phrases(texts, max_words, min_count)
    no_parts = array().cast("array<long>")
    spelled = [
        words.withColumns(
            {"phrase": col("word"), "firsts": no_parts, "rests": no_parts}
        )
    ]
    for phrases in counted:
        spelled.append(stored(_add_phrase_details(phrases, spelled[-1])))
    found = spelled[-1]
    for shorter, longer in pairwise(spelled[1:]):
        found = found.union(_drop_nested_phrases(shorter, longer, nested_percent))
    scored = found.selectExpr("lang", "phrase", "count AS a", "firsts", "rests")
    sized = lookup_join(scored.withColumn("cut", min_split_score()), sizes, "lang")
    return sized.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(collocations: DataFrame, count: int) -> DataFrame:
    """The first ``count`` of each language by score, then by count, then by phrase, with ``rank``.

    Hashed parts of a language are cut down first, so no task sorts all its phrases.
    """

    def first(rows: DataFrame, *parts: Column) -> DataFrame:
        order = Window.partitionBy("lang", *parts).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = rows.withColumn("rank", row_number().over(order).cast("long"))
        return ranked.where(col("rank") <= count)

    part = pmod(
        F.hash("phrase"), get_shuffle_partition_count(collocations.sparkSession)
    )
    best = first(first(collocations, part))
    return best.select("lang", "rank", *collocations.drop("lang").columns)


def min_split_score() -> Column:
    """``score``, ``l`` and ``r``, from ``a`` and each cut's counts in ``firsts`` and ``rests``."""
    square = "CAST(a AS decimal(19)) * a"
    product = "CAST(l AS decimal(19)) * rests[k]"
    cut = (
        f"struct({square} * 1000000 div ({product}) AS score, k, l AS l, rests[k] AS r)"
    )
    return expr(f"array_min(transform(firsts, (l, k) -> {cut}))")


def _add_phrase_details(phrases: DataFrame, shorter: DataFrame) -> DataFrame:
    """Give each phrase its text, its last ``word``, and the counts of its beginnings and ends."""
    facts = struct("lang", "phrase", "word", "count", "firsts", "rests")
    joined = phrases
    for side, name in (("left", "head"), ("right", "tail")):
        table = shorter.select(col("rank").alias(side), facts.alias(name))
        joined = lookup_join(joined, table, side, "inner", keys_like=phrases)
    return joined.selectExpr(
        *("rank", "left", "right", "count", "head.lang", "tail.word"),
        "concat_ws(' ', head.phrase, tail.word) AS phrase",
        "array_append(head.firsts, head.count) AS firsts",
        "array_prepend(tail.rests, tail.count) AS rests",
    )


def _drop_nested_phrases(
    phrases: DataFrame, longer: DataFrame, percent: int
) -> DataFrame:
    """No phrase is more frequent than its parts, so those with one more word decide."""
    parts = longer.select(explode(array("left", "right")).alias("rank"), "count")
    around = stored(parts.groupBy("rank").agg(F.max("count").alias("around")))
    nested = 100 * col("around") >= percent * col("count")
    return (
        lookup_join(phrases, around, "rank")
        .where(isnull("around") | ~nested)
        .drop("around")
    )
