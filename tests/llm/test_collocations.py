import random
import re
from collections import Counter

import numpy as np
import pytest

from parcelval.llm import pair_tiles
from parcelval.llm.collocations import (
    top_collocations,
    mine_collocations,
    min_split_score,
)
from parcelval.sources.tables import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns

DDL = "lang string, text string"


def reference_collocations(
    rows: list[tuple], max_words: int, min_count: int
) -> list[tuple]:
    counts, word_totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = segment.split()
            word_totals[lang] += len(words)
            for size in range(1, max_words + 1):
                starts = range(len(words) - size + 1)
                counts.update((lang, tuple(words[i : i + size])) for i in starts)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    nested = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 2 * count >= counts[lang, words[start:end]]
    }
    collocations = []
    for lang, words in candidates.keys() - nested:
        count = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        scores = [10**6 * count * count // (left * right) for left, right in splits]
        min_split = splits[scores.index(min(scores))]
        collocations.append(
            (
                lang,
                b" ".join(words).decode(),
                count,
                *min_split,
                word_totals[lang],
                min(scores),
            )
        )
    return sorted(
        collocations, key=lambda row: (row[0], -row[6], -row[2], row[1].encode())
    )


@pytest.mark.parametrize("greatest", [2**31, 2**39])
def test_dense_and_sparse_tile_counts_match_reference(greatest):
    rng = np.random.default_rng(0)
    dtype = pair_tiles.pair_dtype(greatest)
    ranks = np.minimum(rng.zipf(1.2, (2, 150_000)), greatest)
    ranks[0, ::2] += 5000
    pairs = np.rec.fromarrays([*ranks, rng.integers(1, 9, 150_000)], dtype)
    tile_sizes = Counter(zip(*ranks >> 8))
    assert (
        1
        < sum(size >= pair_tiles.DENSE_ENTRIES for size in tile_sizes.values())
        < len(tile_sizes)
    )
    expected = Counter()
    for left, right, value in pairs.tolist():
        expected[left, right] += value
    pair_counts = pair_tiles.count_pairs(pairs, dtype)
    assert sorted(pair_counts.tolist()) == sorted(
        (*pair, total) for pair, total in expected.items()
    )
    actual = pair_tiles.lookup_pair_values(pairs, pair_counts[pair_counts["value"] > 9])
    assert actual.tolist() == [
        expected[x[:2]] * (expected[x[:2]] > 9) for x in pairs.tolist()
    ]


@pytest.mark.parametrize(
    ("max_words", "min_count", "large"), [(4, 3, False), (2, 10, True)]
)
def test_mined_collocations_match_brute_force(
    spark, request, max_words, min_count, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(max_words)
    phrases = [random_text(rng, rng.randint(1, 5)) for _ in range(60)] + [
        "New YORK",
        "É é",
        "ｚ 😀",
    ]
    parts = [*phrases, *phrases, *".,;:!?\n\r\x0b\x0c\t"]
    langs = ["en", "en", "de", "", "two words", "und", None]
    rows = [(rng.choice(langs), " ".join(rng.choices(parts, k=60))) for _ in range(200)]
    rows += [("odd", text) for text in EDGE_CASE_TEXTS] * 10 + [
        ("mute", "..."),
        ("en", "ha " * 200_000),
    ]
    df = with_conflicting_columns(create_local_dataframe(spark, rows, DDL))
    collocations_df = mine_collocations(df, max_words, min_count)
    expected = reference_collocations(rows, max_words, min_count)
    assert sorted(collocations_df.collect()) == sorted(expected)
    assert sorted(top_collocations(collocations_df, 7).collect()) == [
        (lang, rank, *row[1:])
        for lang in sorted({row[0] for row in expected})
        for rank, row in enumerate([row for row in expected if row[0] == lang][:7], 1)
    ]


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 10**15
    rows = [
        (large_count, [large_count + 1], [large_count]),
        (large_count, [large_count], [large_count]),
        (10, [20_000, 30_000], [9000] * 2),
    ]
    df = create_local_dataframe(
        spark, rows, "a long, firsts array<long>, rests array<long>"
    )
    splits = [
        (split.score, split.l) for (split,) in df.select(min_split_score()).collect()
    ]
    assert splits == [(999_999, large_count + 1), (10**6, large_count), (0, 20_000)]


@pytest.mark.parametrize(
    "rows", [[], [("en", "too. rare " * 12), (None, None)]], ids=["no rows", "no pairs"]
)
def test_returns_empty_result_when_no_collocations_exist(spark, rows):
    assert mine_collocations(
        create_local_dataframe(spark, rows, DDL), min_count=12
    ).isEmpty()
