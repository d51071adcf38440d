"""Tests for quality filtering. The menus, all-caps text and other boilerplate are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from parcelval.llm.crf import LinearChainCRF
from parcelval.llm.quality import LineModel, build_synthetic_pages
from parcelval.llm.text_statistics import COUNTS
from parcelval.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = (text or "").split("\n")
    nonblank_lines = [line for line in lines if line.encode().strip()]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(nonblank_lines) - len(set(nonblank_lines)),
        len(repeated_positions),
    )


def make_page(
    rng: random.Random, num_paragraphs: int, num_boilerplate_lines: int
) -> tuple[str, list[bool]]:
    def make_boilerplate_line():
        words = random_text(rng, rng.randint(3, 30)).split()
        return rng.choice(
            [" | ".join(words), "!! ".join(words).upper(), "### ".join(words)]
        )

    sentences = (random_text(rng, rng.randint(20, 80)) for _ in range(num_paragraphs))
    lines = [(sentence.capitalize() + ".", True) for sentence in sentences]
    index = rng.randint(0, num_paragraphs)
    lines[index:index] = [
        (make_boilerplate_line(), False) for _ in range(num_boilerplate_lines)
    ]
    return "\n".join(line for line, _ in lines), [is_content for _, is_content in lines]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    pages = [make_page(rng, rng.randint(1, 9), rng.randint(0, 5)) for _ in range(150)]
    pages += [
        make_page(rng, 150, 3),
        (None, None),
        ("one\n\nthree\nfour", [None, True, True]),
    ]
    return LineModel.fit(
        create_local_dataframe(spark, pages, "text string, content array<boolean>")
    )


def test_crf_decoding_and_expectations_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(40):
        # Use integer-valued weights so that some label sequences have tied scores.
        crf = LinearChainCRF(
            rng.integers(-2, 3, 2) * 1.0, rng.integers(-2, 3, (2, 2)) * 1.0
        )
        features, is_start = (
            rng.integers(-1, 2, (8, 2)),
            np.r_[True, rng.random(7) < 0.3],
        )

        def compute_sufficient_statistics(labels):
            transitions = [
                2 * a + b
                for (a, b), is_boundary in zip(pairwise(labels), is_start[1:])
                if not is_boundary
            ]
            return np.r_[labels @ features, np.bincount(transitions, minlength=4)]

        label_sequences = np.array([*product((1, 0), repeat=8)])[:, ::-1]
        statistics = np.array([*map(compute_sufficient_statistics, label_sequences)])
        scores = statistics @ np.r_[crf.weights, crf.transitions.ravel()]
        assert (
            crf.decode(features, is_start).tolist()
            == label_sequences[scores.argmax()].tolist()
        )
        log_partition, expectations = crf.expectations(features, is_start)
        assert log_partition == pytest.approx(np.logaddexp.reduce(scores))
        assert expectations == pytest.approx(
            np.exp(scores - log_partition) @ statistics
        )


def test_fitted_crf_uses_context_to_label_ambiguous_items():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(8000) < 0.05) % 2
    features = np.column_stack([np.ones(8000), labels + rng.normal(0, 0.7, 8000)])
    is_start = np.arange(8000) % 50 == 0
    is_train = np.arange(8000) < 4000
    crf = LinearChainCRF.fit(features[is_train], is_start[is_train], labels[is_train])
    assert (crf.decode(features, is_start) == labels)[~is_train].mean() > 0.9
    assert ((features[:, 1] > 0.5) == labels).mean() < 0.8


def test_filters_unseen_pages_by_content_share(spark, model):
    rng = random.Random(1)
    pages = [
        make_page(rng, 4, num_boilerplate_lines)
        for num_boilerplate_lines in (0, 2, 60) * 20
    ]
    df = documents(spark, [text for text, _ in pages])
    scored_df = model.judge(df)
    assert (
        scored_df._jdf.queryExecution().executedPlan().toString().count("EvalPython")
        == 1
    )
    cleaned_texts = dict(model.clean(df).select("doc_id", "text").collect())
    for row in scored_df.collect():
        text, labels = pages[row.doc_id]
        content = "\n".join(
            line for line, is_content in zip(text.split("\n"), labels) if is_content
        )
        assert row.boilerplate_lines == [
            line_number
            for line_number, is_content in enumerate(labels)
            if not is_content
        ]
        assert row.content_share == pytest.approx(
            reference_counts(content)[1] / row.word_chars
        )
        assert (row.base_failed, row.kept) == (False, len(labels) < 60)
        assert cleaned_texts.get(row.doc_id) == (content if row.kept else None)


def test_edge_case_rows_match_reference_counts(spark, model):
    rng = random.Random(2)
    unique_words = [f"word{i}" for i in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c a b c",
        "x\nx \n x\nx\n\n\r\n\r",
        "a b\nc a\nb c <$>",
    ]
    texts += [" ".join(unique_words[:size]) for size in (49, 50)]
    texts += [" ".join(unique_words[:size] + unique_words[:25]) for size in (74, 75)]
    texts += ["".join(rng.choices("ab#é \n\t", k=200)) for _ in range(40)]
    texts += ["\n".join(random_text(rng, 3) for _ in range(250_000))]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    df = with_conflicting_columns(documents(spark, rows))
    results = model.judge(df.selectExpr("*", "'x' AS kept"))
    results = results.drop("text").collect()
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    actual = [(row.doc_id, *(row[name] for name in COUNTS)) for row in results]
    assert Counter(actual) == Counter(expected)
    for row in results:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept) and row.words == "words"
    assert model.judge(documents(spark, [])).isEmpty()


def test_builds_synthetic_pages_from_bounded_sample_with_valid_labels(spark):
    labels = [(i, i % 2) for i in range(90)] + [
        (1, 0),
        (None, 1),
        (90, None),
        (91, 5),
        (500, 1),
    ]
    df = documents(spark, [f"{i}\n{i}" for i in range(92)] + [(2, "2\n2"), (3, None)])
    labels = create_local_dataframe(spark, labels, "doc_id long, quality int")
    pages = build_synthetic_pages(df, labels).collect()
    lines = [
        x
        for row in pages
        for x in zip(map(int, row.text.split()), row.content, strict=True)
    ]
    assert sorted(lines) == sorted([(i, i % 2 == 1 and i != 1) for i in range(90)] * 2)
    assert (
        sum(len(row.content) for row in build_synthetic_pages(df, labels, 30).collect())
        == 60
    )


def test_model_without_training_data_falls_back_to_rules(spark):
    df = documents(spark, [" | ".join(map(str, range(99))), "short"])
    model = LineModel.fit(
        build_synthetic_pages(
            df, create_local_dataframe(spark, [], "doc_id long, quality int")
        )
    )
    assert dict(model.judge(df).select("doc_id", "kept").collect()) == {
        0: True,
        1: False,
    }
