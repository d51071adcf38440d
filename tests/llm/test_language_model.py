import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from parcelval.llm.arrays import decompress_integers
from parcelval.llm.automaton import BackoffAutomaton, NGrams, Smoothing
from parcelval.llm.count_exchange import CountExchange
from parcelval.llm.language_model import score_documents
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    documents,
    random_text,
    with_conflicting_columns,
)


def reference_scores(texts: list, order: int) -> list[dict]:
    """Score texts by direct interpolation, without an automaton. Every third text is held out."""

    def extract_longest_ngrams(text):
        tokens = (None, *split_ascii_words(text), None)
        return [tokens[max(0, end - order) : end] for end in range(2, len(tokens) + 1)]

    train_ngrams = [
        ngram
        for i, text in enumerate(texts)
        if i % 3
        for ngram in extract_longest_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    context_counts = Counter(
        ngram[start:-1] for ngram in train_ngrams for start in range(len(ngram))
    )
    unigram_mass = len(train_ngrams) + len({ngram[-1] for ngram in train_ngrams}) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / unigram_mass
        backoff_mass = 4 * (1 + context_counts[ngram[:-1]]) ** 0.8
        return (counts[ngram] + backoff_mass * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + backoff_mass
        )

    return [
        {
            "doc_id": i,
            "held_out": i % 3 == 0,
            "n_tokens": len(ngrams),
            "n_known": sum(counts[ngram[-1:]] > 0 for ngram in ngrams),
            "train_tokens": len(train_ngrams),
            "base_score": sum(math.log10(probability(ngram[-1:])) for ngram in ngrams),
            "score": sum(math.log10(probability(ngram)) for ngram in ngrams),
        }
        for i, ngrams in enumerate(map(extract_longest_ngrams, texts))
    ]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 256), (2, 256), (3, 3), (4, 256)])
def test_automaton_scores_match_interpolation_formula(spark, order, fan_out):
    rng = random.Random(order)
    phrases = [random_text(rng, rng.randint(1, 5)) for _ in range(40)]
    lengths = (*range(60), 5000)
    texts = [
        " ".join([*rng.choices(phrases, k=k), random_text(rng, 2)]) for k in lengths
    ]
    texts += EDGE_CASE_TEXTS * 2 + [None]
    df = with_conflicting_columns(
        documents(spark, [*texts, (1, texts[1]), (None, "no id")])
    )
    held_out = col("doc_id") % 3 == 0
    scores_df = score_documents(
        df, held_out, order, block_bytes=10_000, fan_out=fan_out
    )
    expected = reference_scores(texts, order)
    assert_same_rows(scores_df, expected)
    gain = sum(row["score"] - row["base_score"] for row in expected if row["held_out"])
    assert (gain > 0) == (order > 1)


@pytest.mark.parametrize(("blocks", "levels"), [(8, 1), (60, 2), (512, 3)])
def test_message_count_scales_subquadratically_with_blocks(blocks, levels):
    exchange = CountExchange(blocks, fan_out=8)
    num_messages = 0
    shared_keys = np.sort(np.random.PCG64(0).random_raw(8000))
    senders = dict.fromkeys(range(blocks), shared_keys)
    for level in range(len(exchange.fans)):
        requests = pa.concat_tables(
            exchange.requests(i, x, x * 0, level) for i, x in senders.items()
        )
        keys = (
            deltas.cumsum().view(np.uint64)
            for deltas in decompress_integers(requests["keys"])
        )
        senders, num_messages = dict(
            zip(requests["node"].to_pylist(), keys)
        ), num_messages + len(requests)
    assert num_messages <= 1.1 * blocks * 8 * levels
    assert sorted(np.concatenate([*senders.values()])) == shared_keys.tolist()


def test_probabilities_sum_to_one_for_every_state():
    texts = pa.chunked_array([["a b a b c", "b c c a", "", "a b unknown"]])
    ngrams = NGrams(texts, order=3)
    counts = ngrams.counts(np.array([True, True, True, False]))
    automaton = BackoffAutomaton(
        ngrams, counts, root_mass=12 + 4 + 1, smoothing=Smoothing()
    )
    for state in {0, *automaton.target}:
        log_probs = automaton.step(
            np.full(ngrams.width, state), np.arange(ngrams.width)
        )
        assert (10**log_probs).sum() == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = score_documents(documents(spark, ["a b", None]), lit(True))
    assert sorted(scores_df.collect()) == [
        (0, True, 3, 0, 0, 0, 0),
        (1, True, 1, 0, 0, 0, 0),
    ]
    assert score_documents(documents(spark, []), lit(None)).isEmpty()
