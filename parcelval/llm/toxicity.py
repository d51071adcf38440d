"""Toxicity scoring with k-nearest neighbours over labelled examples, by TF-IDF cosine similarity."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    count,
    exp,
    explode_outer,
    get,
    greatest,
    inline_outer,
    lit,
    log,
    lower,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from parcelval.llm.arrays import lengths_to_offsets, slice_by_text_size
from parcelval.llm.block_max import build_index, search_top_k
from parcelval.llm.columns import words
from parcelval.llm.frames import stored, use_small_arrow_batches
from parcelval.llm.set_join import find_near_duplicate_sets
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import repartition_small_table

_SEPARATORS = r"[^\p{L}\p{M}\p{N} ]+"
_EVIDENCE = "array<struct<doc_id: long, similarity: double, toxic: int>>"
_BLOCK_EXAMPLES = 64
# Worst-case size of one index posting, including the overhead of a single-posting run.
_POSTING_BYTES = 48
_DEDUP_SHINGLE_WORDS = 5
_DEDUP_MIN_SIMILARITY = 0.8
# Weight of a non-toxic pseudo-neighbour, so a few low-similarity matches cannot dominate the vote.
_PRIOR_WEIGHT = 0.5
# L2 penalty on the coefficient of each calibration feature.
_RIDGE = (1e-6, 1e-3, 0.1, 0.1)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of labelled examples, with a logistic calibration from votes to scores."""

    vocabulary: list[str]
    index: Broadcast
    neighbours: int
    curve: list[float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        neighbours: int = 25,
        max_examples: int = 20_000,
        max_fdr: float = 0.1,
        max_index_bytes: int = 256 * 2**20,
    ) -> "ToxicityModel":
        """Fit the model on the ``documents`` that have a ``toxic`` value of 0 or 1 in ``labels``.

        Training uses a hash-based sample of at most ``max_examples`` labelled documents. Over the
        full vocabulary, cosine similarity reflects topic and language and is insensitive to a few
        insults. The vocabulary is therefore restricted to all terms that are significantly more
        common in toxic examples, at a false discovery rate of ``max_fdr``. The index is broadcast,
        so its size is estimated first and the sample is halved until it fits ``max_index_bytes``.
        Document frequencies are computed over all ``documents``. The calibration is fitted on the
        examples' leave-one-out votes.

        Labels that are null, have no matching document or have a null id are ignored. Exact and
        near duplicates are deduplicated, and conflicting labels resolve to toxic. With no
        examples, every score is 0.5.
        """
        use_small_arrow_batches(documents.sparkSession)
        examples = repartition_small_table(
            stored(_prepare_examples(documents, labels, max_examples))
        )
        while (
            vocabulary := _select_significant_terms(examples, max_fdr, max_index_bytes)
        ) is None:
            ids = examples.select("doc_id").orderBy(xxhash64("doc_id"))
            sampled_ids = ids.limit(examples.count() // 2)
            examples = stored(
                lookup_join(examples, stored(sampled_ids), "doc_id", "semi")
            )
        idf = _compute_idf(repartition_small_table(documents), vocabulary)
        bags = stored(
            examples.select("doc_id", "toxic", _bag_of_words(vocabulary).alias("bag"))
        )
        vectors = bags.select("doc_id", "toxic", "bag.terms").toArrow()
        index = documents.sparkSession.sparkContext.broadcast(
            _index_examples(vectors, idf)
        )

        search_results = bags.withColumn(
            "found", _search(index, neighbours + 1, col("bag"))
        )
        other_examples = F.filter(
            "found.nearest", lambda example: example["doc_id"] != col("doc_id")
        )
        features = array(
            *_calibration_features(col("found"), F.slice(other_examples, 1, neighbours))
        )
        calibration_data = search_results.select(
            features.alias("inputs"), "toxic"
        ).toArrow()
        return cls(vocabulary, index, neighbours, _fit_platt_scaling(calibration_data))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is toxic, and its ``evidence``.

        The evidence lists ``doc_id``, ``similarity`` and ``toxic`` for the exact nearest
        neighbours, most similar first. Ties are broken alphabetically by top-weighted term, then
        by that term's weight descending, then by id. Votes are weighted by squared similarity.
        Text with no vocabulary terms, including null or empty text, has no evidence and is scored
        as a vote of 0. All rows are preserved regardless of id, as are their columns, except that
        existing ``score`` and ``evidence`` columns are overwritten.
        """
        # Store the intermediate result in an output column to avoid colliding with input columns.
        search_result = col("score")
        weighted_features = zip(
            self.curve,
            _calibration_features(search_result, col("evidence")),
            strict=True,
        )
        return (
            repartition_small_table(documents)
            .withColumn(
                "score",
                _search(self.index, self.neighbours, _bag_of_words(self.vocabulary)),
            )
            .withColumn("evidence", search_result["nearest"])
            .withColumn(
                "score",
                1 / (1 + exp(-sum(weight * x for weight, x in weighted_features))),
            )
        )


def _prepare_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample = stored(matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples))
    labelled = lookup_join(
        documents.select("doc_id", "text"), sample, "doc_id", "inner"
    )
    grouped = labelled.groupBy(col("doc_id").cast("long").alias("doc_id"), "toxic")
    return _deduplicate_examples(stored(grouped.agg(F.max("text").alias("text"))))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near duplicates of higher-priority examples, ranking toxic first, then by ascending id.

    Otherwise every word of a heavily duplicated toxic text would look significant. Texts are near
    duplicates if their five-word shingles have a Jaccard similarity of at least 0.8. A text with
    fewer than five words forms a single shingle.
    """
    starts = sequence(lit(0), greatest(size("words") - _DEDUP_SHINGLE_WORDS, lit(0)))
    shingles = transform(
        starts,
        lambda start: xxhash64(
            *[get("words", start + i) for i in range(_DEDUP_SHINGLE_WORDS)]
        ),
    )
    priority = struct((1 - col("toxic")).alias("harmless"), "doc_id").alias("turn")
    tokenized = repartition_small_table(examples).withColumn(
        "words", words(lower("text"))
    )
    shingle_sets = stored(
        tokenized.select("doc_id", priority, array_distinct(shingles).alias("elements"))
    )
    return lookup_join(
        examples,
        find_near_duplicate_sets(shingle_sets, _DEDUP_MIN_SIMILARITY),
        "doc_id",
        "anti",
    )


def _tokenize(texts: pa.Array) -> pa.Array:
    """Split into lowercase alphanumeric tokens. Leading or trailing separators give empty tokens."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _SEPARATORS, " "
    )
    return pc.ascii_split_whitespace(normalized)


def _select_significant_terms(
    examples: DataFrame, max_fdr: float, max_bytes: int
) -> list[str] | None:
    """Select terms overrepresented in toxic examples, using Chernoff bounds and Benjamini-Hochberg.

    Returns None, without collecting the terms, if they and their postings would exceed ``max_bytes``.
    """
    toxic_rate = examples.agg(avg("toxic")).first()[0]
    if toxic_rate in (None, 0, 1):
        return []
    terms = array_distinct(arrow_udf(_tokenize, "array<string>")("text"))
    counts = stored(
        examples.select("toxic", explode_outer(terms).alias("term"))
        .where("term != ''")
        .groupBy("term")
        .agg(count("*").alias("n"), F.sum("toxic").alias("toxic"))
    )
    n, toxic = col("n"), col("toxic")

    def divergence(observed: Column, expected: Column) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    kl_score = divergence(toxic, n * toxic_rate) + divergence(
        n - toxic, n * (1 - toxic_rate)
    )
    # Exclude terms seen in only one example so they do not inflate the multiple-testing correction.
    candidates = counts.where(n > 1)
    overrepresented = candidates.where(toxic > n * toxic_rate).withColumn(
        "surprise", kl_score
    )
    # Collects at most one row per (n, toxic) pair, regardless of the number of terms.
    histogram = (
        overrepresented.groupBy("surprise")
        .count()
        .toArrow()
        .sort_by([("surprise", "descending")])
    )
    kl_scores = histogram["surprise"].to_numpy()
    ranks = histogram["count"].to_numpy().cumsum()
    passing_scores = kl_scores[
        np.exp(-kl_scores) * candidates.count() <= max_fdr * ranks
    ]
    significant = overrepresented.where(
        col("surprise") >= float(passing_scores.min(initial=np.inf))
    )
    index_bytes = (
        significant.agg(F.sum(n * _POSTING_BYTES + octet_length("term"))).first()[0]
        or 0
    )
    if index_bytes > max_bytes:
        return None
    return sorted(significant.select("term").toArrow()["term"].to_pylist())


def _bag_of_words(vocabulary: list[str]) -> Column:
    """Encode ``text`` as its ``length`` in tokens and the ids and counts of its vocabulary ``terms``."""

    def count_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab_array = pa.array(vocabulary, pa.string())
        vocab_size = max(1, len(vocabulary))
        for texts in (
            batch[span] for batch in batches for span in slice_by_text_size(batch)
        ):
            tokens = _tokenize(texts)
            term_ids = pc.index_in(tokens.values, value_set=vocab_array)
            rows = pc.list_parent_indices(tokens).filter(term_ids.is_valid()).to_numpy()
            pairs = rows * vocab_size + term_ids.drop_null().to_numpy()
            pairs, counts = np.unique(pairs, return_counts=True)
            entries = pa.StructArray.from_arrays(
                [(pairs % vocab_size).astype(np.int32), counts.astype(np.int32)],
                ["term", "count"],
            )
            offsets = np.searchsorted(pairs // vocab_size, np.arange(len(texts) + 1))
            fields = pc.list_value_length(tokens), pa.ListArray.from_arrays(
                offsets, entries
            )
            yield pa.StructArray.from_arrays(fields, ["length", "terms"])

    return arrow_udf(
        count_terms, "length int, terms array<struct<term: int, count: int>>"
    )("text")


def _compute_idf(documents: DataFrame, vocabulary: list[str]) -> np.ndarray:
    terms = documents.select(inline_outer(_bag_of_words(vocabulary)["terms"])).where(
        "term IS NOT NULL"
    )
    doc_counts = terms.groupBy("term").count().toArrow()
    frequencies = np.zeros(len(vocabulary))
    frequencies[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()
    return np.log((2 + documents.count()) / (1 + frequencies))


def _tfidf_vectors(
    bags: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, term, weight) arrays with L2-normalized (1 + ln count) * IDF weights."""
    rows = pc.list_parent_indices(bags).to_numpy()
    terms, counts = (field.to_numpy() for field in bags.flatten().flatten())
    weights = (1 + np.log(counts)) * idf[terms]
    return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _index_examples(examples: pa.Table, idf: np.ndarray) -> dict[str, np.ndarray]:
    """Index examples in order of top-weighted term, so blocks are homogeneous and bounds tight."""
    rows, terms, weights = _tfidf_vectors(examples["terms"].combine_chunks(), idf)
    max_weights = np.zeros(len(examples))
    top_terms = np.full(len(examples), len(idf))
    np.maximum.at(max_weights, rows, weights)
    np.minimum.at(
        top_terms, rows, np.where(weights == max_weights[rows], terms, len(idf))
    )
    doc_ids = examples["doc_id"].to_numpy()
    order = np.lexsort((doc_ids, -max_weights, top_terms))
    index = build_index(
        np.argsort(order)[rows], terms, weights, len(idf), _BLOCK_EXAMPLES
    )
    toxic = examples["toxic"].to_numpy()
    return {**index, "idf": idf, "doc_ids": doc_ids[order], "toxic": toxic[order]}


def _search(broadcast_index: Broadcast, k: int, bag: Column) -> Column:
    """Return a struct of the bag's ``length``, its number of ``terms`` and its k ``nearest`` examples.

    This UDF takes the whole bag and has the same eval type as ``_bag_of_words``, so Spark chains
    both in one Python worker. Any expression between them would need a second worker per task.
    """

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lengths, terms in (bags.flatten() for bags in batches):
            fields = (
                lengths,
                pc.list_value_length(terms),
                _find_neighbours(broadcast_index.value, k, terms),
            )
            yield pa.StructArray.from_arrays(fields, ["length", "terms", "nearest"])

    return arrow_udf(search, f"length int, terms int, nearest {_EVIDENCE}")(bag)


def _find_neighbours(index: dict[str, np.ndarray], k: int, bags: pa.Array) -> pa.Array:
    """Find the k nearest examples for each bag.

    Many texts have only one or two vocabulary terms, so results are cached by vector within a batch.
    """
    rows, terms, weights = _tfidf_vectors(bags, index["idf"])
    offsets = np.searchsorted(rows, np.arange(len(bags) + 1))
    neighbours = [np.zeros(0, np.int64)]
    similarities = [np.zeros(0)]
    counts, cache = np.zeros(len(bags), np.int64), {}
    for row in np.unique(rows):
        row_slice = slice(offsets[row], offsets[row + 1])
        cache_key = terms[row_slice].tobytes(), weights[row_slice].tobytes()
        if cache_key not in cache:
            cache[cache_key] = search_top_k(
                index, terms[row_slice], weights[row_slice], k
            )
        examples, dot_products, _ = cache[cache_key]
        neighbours.append(examples)
        similarities.append(dot_products)
        counts[row] = len(examples)
    neighbours = np.concatenate(neighbours)
    entries = pa.StructArray.from_arrays(
        [
            index["doc_ids"][neighbours],
            np.concatenate(similarities),
            index["toxic"][neighbours],
        ],
        ["doc_id", "similarity", "toxic"],
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), entries)


def _calibration_features(search_result: Column, evidence: Column) -> list[Column]:
    """Build the calibration features: an intercept, the toxic vote share and two interactions.

    Cosine similarity cannot distinguish one isolated term in a long text from several in a short
    one, so the vote is also multiplied by the log count and log density of the vocabulary terms.
    """

    def total_weight(neighbours: Column) -> Column:
        squares = transform(neighbours["similarity"], lambda similarity: similarity**2)
        return aggregate(squares, lit(0.0), lambda acc, x: acc + x)

    toxic_neighbours = F.filter(evidence, lambda example: example["toxic"] == 1)
    vote = total_weight(toxic_neighbours) / (total_weight(evidence) + _PRIOR_WEIGHT)
    num_terms, length = (
        greatest(search_result[field], lit(1)) for field in ("terms", "length")
    )
    return [lit(1.0), vote, vote * log(num_terms), vote * log(num_terms / length)]


def _fit_platt_scaling(calibration_data: pa.Table) -> list[float]:
    """Fit a logistic regression by Newton's method, with Platt's targets smoothed away from 0 and 1."""
    features = (
        pc.list_flatten(calibration_data["inputs"]).to_numpy().reshape(-1, len(_RIDGE))
    )
    toxic = calibration_data["toxic"].to_numpy()
    # Fix the summation order so the coefficients are bitwise identical under any partitioning.
    order = np.lexsort((*features.T, toxic))
    features, toxic = features[order], toxic[order]
    positives = toxic.sum()
    negatives = len(toxic) - toxic.sum()
    targets = np.where(
        toxic == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    coefficients = np.zeros(len(_RIDGE))
    ridge = np.diag(_RIDGE)
    for _ in range(100):
        predicted = 1 / (1 + np.exp(-features @ coefficients))
        hessian = (features.T * predicted * (1 - predicted)) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (targets - predicted) - ridge @ coefficients
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients.tolist()
