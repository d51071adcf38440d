"""Mix sources to target weights by weighted sampling without replacement. Uses no Python UDFs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from parcelval.llm.columns import words
from parcelval.llm.frames import deduplicate_by_key, stored, with_prefix_sum
from parcelval.operators.joins import lookup_join


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    The budget, ``budget_share`` of the total size, is allocated to sources by ``weights``, a table
    of ``source`` and ``weight``. Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed to the other sources. A source first contributes as many full
    epochs as fit its target. For the remainder, its documents are sorted by the Efraimidis-Spirakis
    key -ln(u) / quality, where u is a hash of the seed and id, and the prefix with the closest total
    size is selected. Each source therefore misses its target by at most half a document.

    ``size`` defaults to the word count of the full text. ``quality`` defaults to 1 and may
    reference the ``size`` column. Returns ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target``, ``copies`` and ``taken`` (copies times size).

    A null source is treated like any other. Sources without a positive weight get no budget, and
    duplicate weight entries are summed. Documents with null or zero size are never selected, those
    without a positive quality sort last, and ties are broken by id. Rows with a null id are
    dropped, rows are deduplicated by id (see ``deduplicate_by_key``), other columns are ignored,
    and empty input produces an empty plan.
    """
    size = F.size(words(col("text"))) if size is None else size
    quality = lit(1.0) if quality is None else quality
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2**52
    sampling_key = coalesce(-log(uniform) / _positive_or_null(quality), lit(math.inf))
    sized_docs = stored(
        deduplicate_by_key(documents, "doc_id")
        .withColumn("size", greatest(size.cast("long"), lit(0)))
        .select("doc_id", "source", _source_key(), "size", sampling_key.alias("key"))
    )
    targets = _compute_source_targets(sized_docs, weights, budget_share, max_epochs)
    ordered_docs = with_prefix_sum(
        sized_docs, "size", ["key", "doc_id"], within=["source_key"]
    )

    epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - epochs * col("source_size")
    is_sampled = col("before") + col("size") / 2 < remainder
    copies = when(col("size") > 0, epochs + is_sampled.cast("long")).otherwise(0)
    return (
        lookup_join(ordered_docs, targets, "source_key")
        .select(
            "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
        )
        .withColumn("taken", col("copies") * col("size"))
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, by its ``copies`` count from ``plan_mix``."""
    rows = deduplicate_by_key(documents, "doc_id").select(
        "doc_id", struct("*").alias("row")
    )
    selected = stored(plan.where("copies > 0").select("doc_id", "copies"))
    copy_number = explode(sequence(lit(1), "copies"))
    return (
        lookup_join(rows, selected, "doc_id", "inner")
        .select("row", copy_number)
        .select("row.*")
    )


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .select("*", _source_key(), lit(1).alias("n"))
    )
    ranked = with_prefix_sum(stored(sources), "n", ["source_key"])
    weight = get(lit(list(cycle)), (col("before") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Return a non-null join and sort key for ``source``. A null source sorts last."""
    return coalesce(concat(lit("="), "source"), lit("~")).alias("source_key")


def _positive_or_null(value: Column) -> Column:
    return when((value > 0) & (value < math.inf), value.cast("double"))


def _compute_source_targets(
    sized_docs: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Increase the allocation per unit of weight until the capped targets exhaust the budget."""
    source_sizes = sized_docs.groupBy("source_key").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum(_positive_or_null(col("weight"))).alias("weight")
    )
    sources = stored(
        source_sizes.join(source_weights, "source_key", "left").fillna(0.0, ["weight"])
    )
    cap = col("source_size").cast("double") * max_epochs

    size_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * size_per_weight
        budget, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size") * budget_share,
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or (
            budget - capped_size
        ) / uncapped_weight <= size_per_weight * (1 + 1e-12):
            break
        size_per_weight = (budget - capped_size) / uncapped_weight
    target = least(cap, col("weight") * size_per_weight)
    return sources.select("source_key", "source_size", target.alias("target"))
