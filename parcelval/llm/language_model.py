"""Train a distributed n-gram model on a corpus and use it to score the same corpus."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from parcelval.llm.automaton import BackoffAutomaton, NGrams, Smoothing
from parcelval.llm.count_exchange import (
    REQUEST_DDL,
    CountExchange,
    answer,
    decode_response_counts,
)
from parcelval.llm.frames import deduplicate_by_key
from parcelval.operators.partitions import get_shuffle_partition_count

_SCORES_DDL = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 2,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 6 * 2**20,
    fan_out: int = 256,
) -> DataFrame:
    """Train an n-gram model on the documents that are not ``held_out``, and score all documents.

    Each full text is tokenized into words, with A-Z lowercased, plus one end token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``
    (total training tokens), ``base_score`` (log10 probability under an add-one unigram model) and
    ``score`` (log10 probability under the n-gram model).

    Documents are hash-partitioned into blocks of about ``block_bytes``. Each block sends its
    distinct n-grams and local counts in at most ``fan_out`` messages and receives the global counts
    (see ``count_exchange``). It then builds and traverses only the states and arcs reachable from
    its texts. Nothing is pruned or broadcast, and even the most frequent word takes one entry per
    block. N-grams are identified by 63-bit hashes. A task needs about 40 times ``block_bytes`` of
    memory; larger blocks reduce shuffle volume. Neither size parameter affects the result.

    Null text is treated as empty, and a null ``held_out`` as false. With no training documents,
    every score is 0. Rows with a null id are dropped, duplicate ids count once (see
    ``deduplicate_by_key``), extra columns are ignored, and empty input produces an empty result.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    held_out = coalesce(held_out, lit(False)).alias("held_out")
    rows = deduplicate_by_key(
        documents.select(col("doc_id").cast("long"), held_out, "text"), "doc_id"
    )
    total_bytes = (
        rows.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 8)).first()[0] or 0
    )
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        get_shuffle_partition_count(documents.sparkSession),
    )
    exchange = CountExchange(num_blocks, fan_out)

    with_block_id = rows.withColumn("block", pmod(xxhash64("doc_id"), lit(num_blocks)))
    blocks = exchange.grouped(with_block_id, "block")
    requests = blocks.applyInArrow(
        lambda block: _build_count_requests(block, order, exchange), REQUEST_DDL
    )
    responses, train_tokens, vocab_size = answer(requests, exchange)
    return blocks.cogroup(exchange.grouped(responses, "asker")).applyInArrow(
        lambda block, responses: _score_block(
            block, responses, train_tokens, vocab_size, order, smoothing
        ),
        _SCORES_DDL,
    )


def _sort_nodes_by_key(ngrams: NGrams) -> np.ndarray:
    return 1 + np.argsort(ngrams.key[1:])


def _build_count_requests(
    block: pa.Table, order: int, exchange: CountExchange
) -> pa.Table:
    ngrams = NGrams(block["text"], order)
    nodes = _sort_nodes_by_key(ngrams)
    counts = ngrams.counts(~block["held_out"].to_numpy())[nodes]
    return exchange.requests(block["block"][0].as_py(), ngrams.key[nodes], counts)


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    train_tokens: int,
    vocab_size: int,
    order: int,
    smoothing: Smoothing,
) -> pa.Table:
    ngrams = NGrams(block["text"], order)
    counts = np.zeros(len(ngrams.key), np.int64)
    counts[_sort_nodes_by_key(ngrams)] = decode_response_counts(responses)
    # Reserve one extra vocabulary entry, shared by all out-of-vocabulary words.
    root_mass = train_tokens + vocab_size + 1
    log_probs = BackoffAutomaton(ngrams, counts, root_mass, smoothing).traverse()
    word_counts = counts[ngrams.ending[0][1:]]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": ngrams.lengths,
            "n_known": ngrams.per_text(np.sign(word_counts)),
            "train_tokens": np.full(len(block), train_tokens),
            "base_score": ngrams.per_text(np.log10((word_counts + 1) / root_mass)),
            "score": ngrams.per_text(log_probs),
        }
    )
