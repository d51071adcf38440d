"""Tests for the toxicity model. The "insults" are synthetic nonsense words."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from parcelval.llm import recipe, set_join
from parcelval.llm.block_max import build_index, search_top_k
from parcelval.llm.frames import stored
from parcelval.llm.toxicity import ToxicityModel, _deduplicate_examples
from parcelval.sources.tables import create_local_dataframe
from tests.comparing import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

INSULTS = ["blarg", "snorf", "grulk", "zwomp", "krelch", "thrask"]
LABEL_DDL = "doc_id long, toxic int"


def make_labelled_texts(count: int) -> list[tuple[str, int]]:
    """Return (text, label) pairs. Every fifth text has several insults; some long non-toxic texts quote one."""
    rng, rows = random.Random(0), []
    for i in range(count):
        is_toxic, quotes_insult = i % 5 == 0, i % 25 == 1
        words = random_text(rng, 400 if quotes_insult else 60).split()
        words += rng.sample(
            INSULTS, rng.randint(2, 4) if is_toxic else quotes_insult
        ) * (1 + i % 2)
        rows.append((" ".join(rng.sample(words, len(words))), int(is_toxic)))
    return rows


TEXTS, TOXIC = zip(*make_labelled_texts(900))


@pytest.fixture(scope="module")
def model(spark):
    labels_df = create_local_dataframe(spark, enumerate(TOXIC), LABEL_DDL)
    return recipe.train_toxicity_model(documents(spark, TEXTS), labels_df)


def test_block_max_search_skips_postings_with_exact_results():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 9, (3000, 12)) * (rng.random((3000, 12)) < 0.2) / 8
    dense = dense[np.lexsort(dense.T > 0)]
    index = build_index(
        *np.nonzero(dense), dense[dense > 0], term_count=12, block_size=16
    )
    scanned = total = 0
    for query in dense[::40]:
        top_ids, products, postings = search_top_k(
            index, np.flatnonzero(query), query[query > 0], k=10
        )
        expected = sorted(
            (-product, i) for i, product in enumerate(dense @ query) if product
        )[:10]
        assert list(zip(-products, top_ids)) == expected
        scanned = scanned + postings
        total = total + np.count_nonzero(dense[:, query > 0])
    assert scanned < total / 2


def test_holdout_scores_are_accurate_and_calibrated(spark, model):
    rows = (
        model.score(documents(spark, TEXTS))
        .where(recipe.is_toxicity_holdout())
        .collect()
    )
    scores, labels = np.array([(row.score, TOXIC[row.doc_id]) for row in rows]).T
    assert ((scores >= 0.7) == labels).mean() > 0.99
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_scoring_task_uses_one_python_worker(spark, model):
    scored_df = model.score(documents(spark, TEXTS))
    for df in (scored_df, scored_df.where("score < 0.7").select("doc_id", "text")):
        assert (
            df._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
        )


def test_evidence_matches_brute_force_nearest_neighbours(spark, model):
    counts = np.array(
        [[text.split().count(term) for term in model.vocabulary] for text in TEXTS]
    )
    idf = np.log((2 + len(TEXTS)) / (1 + (counts > 0).sum(axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    docs_df = documents(spark, TEXTS)
    train_ids = [
        row.doc_id for row in docs_df.where(~recipe.is_toxicity_holdout()).collect()
    ]
    for row in model.score(docs_df).collect():
        cosines = vectors @ vectors[row.doc_id]
        expected = sorted(filter(None, cosines[train_ids]), reverse=True)[
            : model.neighbours
        ]
        assert [example.similarity for example in row.evidence] == pytest.approx(
            expected
        )
        for doc_id, similarity, toxic in row.evidence:
            assert doc_id in train_ids and toxic == TOXIC[doc_id]
            assert math.isclose(similarity, cosines[doc_id])


def compute_calibration_features(model, text, evidence):
    words = text.split()
    weights = [(example.similarity**2, example.toxic) for example in evidence]
    vote = sum(weight * toxic for weight, toxic in weights) / (
        0.5 + sum(x for x, _ in weights)
    )
    term_count = max(1, len(set(words) & set(model.vocabulary)))
    return np.array(
        [1, vote, vote * math.log(term_count), vote * math.log(term_count / len(words))]
    )


def test_scores_equal_calibrated_neighbour_votes(spark, model):
    for row in model.score(documents(spark, TEXTS)).collect():
        features = compute_calibration_features(model, row.text, row.evidence)
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-np.dot(model.curve, features)))
        )


def test_calibration_minimizes_loss_on_leave_one_out_votes(spark, model):
    train_df = documents(spark, TEXTS).where(~recipe.is_toxicity_holdout())
    features, labels = [], []
    for row in (
        replace(model, neighbours=model.neighbours + 1).score(train_df).collect()
    ):
        neighbours = [
            example for example in row.evidence if example.doc_id != row.doc_id
        ]
        features.append(
            compute_calibration_features(
                model, row.text, neighbours[: model.neighbours]
            )
        )
        labels.append(TOXIC[row.doc_id])
    targets = np.where(
        labels, (sum(labels) + 1) / (sum(labels) + 2), 1 / (labels.count(0) + 2)
    )

    def loss(coefficients):
        log_odds = np.dot(features, coefficients)
        penalty = np.dot([1e-6, 1e-3, 0.1, 0.1], np.square(coefficients)) / 2
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum() + penalty

    perturbations = np.random.default_rng(0).normal(0, 0.001, (200, 4))
    assert loss(model.curve) < min(loss(model.curve + delta) for delta in perturbations)


def test_similarity_ties_break_by_highest_weighted_term_then_id(spark):
    rng = random.Random(4)
    texts = [
        f"{random_text(rng, 30)} {['snorf', 'blarg', '', ''][i % 4]}" for i in range(80)
    ]
    labels_df = create_local_dataframe(
        spark, [(i, int(i % 4 < 2)) for i in range(80)], LABEL_DDL
    )
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    evidence = model.score(documents(spark, ["snorf blarg"])).first().evidence
    assert [example.doc_id for example in evidence] == [
        *range(1, 80, 4),
        *range(0, 20, 4),
    ]


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    long_text = f"{'calm ' * 900_000}BLARG,snorf—grulk!"
    rows = [
        *EDGE_CASE_TEXTS,
        (50, long_text),
        (None, TEXTS[0]),
        (51, TEXTS[0]),
        (51, TEXTS[0]),
    ]
    scored = (
        model.score(with_conflicting_columns(documents(spark, rows)))
        .drop("text")
        .collect()
    )
    assert Counter(row.doc_id for row in scored if row.evidence) == {
        50: 1,
        None: 1,
        51: 2,
    }
    assert all(0 < row.score < 0.05 for row in scored if not row.evidence)
    assert len({row.score for row in scored if row.doc_id in (None, 51)}) == 1
    assert [row.words for row in scored] == ["words"] * len(rows)


def test_fit_caps_sample_size_and_ignores_invalid_labels(spark):
    labels = [*enumerate(TOXIC), (0, 0), (None, 1), (900, None), (901, 7), (5000, 1)]
    docs_df = with_conflicting_columns(documents(spark, [*TEXTS, None, ""]))
    labels = with_conflicting_columns(create_local_dataframe(spark, labels, LABEL_DDL))
    model = ToxicityModel.fit(docs_df, labels, max_examples=300)
    assert len(model.index.value["doc_ids"]) == 300
    assert model.vocabulary == sorted(INSULTS)


def test_sample_is_halved_until_index_fits_size_limit(spark):
    labels_df = create_local_dataframe(spark, enumerate(TOXIC), LABEL_DDL)
    index = ToxicityModel.fit(
        documents(spark, TEXTS), labels_df, max_index_bytes=20_000
    ).index.value
    assert len(index["doc_ids"]) == 450
    assert sum(array.nbytes for array in index.values()) <= 20_000


def test_vocabulary_includes_all_significant_terms(spark):
    rng = random.Random(3)
    insults = [f"blarg{i:04}" for i in range(2500)]
    texts = [" ".join(rng.sample(insults, len(insults))) for _ in range(12)]
    texts += [random_text(rng, 30) for _ in range(48)]
    labels_df = create_local_dataframe(
        spark, [(i, int(i < 12)) for i in range(len(texts))], LABEL_DDL
    )
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    assert model.vocabulary == insults
    evidence = (
        model.score(documents(spark, [" ".join(insults[-400:])])).first().evidence
    )
    assert [example.toxic for example in evidence] == [1] * 12


def test_toxic_near_duplicates_do_not_add_neutral_words_to_vocabulary(spark):
    rng = random.Random(1)
    near_duplicates = [f"{TEXTS[0]} {random_text(rng, 1)}" for _ in range(150)]
    labels_df = create_local_dataframe(
        spark, enumerate([*TOXIC, *[1] * len(near_duplicates)]), LABEL_DDL
    )
    model = ToxicityModel.fit(documents(spark, [*TEXTS, *near_duplicates]), labels_df)
    assert sorted(model.vocabulary) == sorted(INSULTS)


def test_deduplication_keeps_examples_sharing_only_a_passage(spark):
    rng = random.Random(2)
    passage = random_text(rng, 100)
    texts = [f"{passage} {random_text(rng, 20)}" for _ in range(30)]
    texts += [f"{text} again" for text in texts] + ["", None]
    rows = [(i, int(i == 35), text) for i, text in enumerate(texts)]
    deduplicated_df = _deduplicate_examples(
        create_local_dataframe(spark, rows, f"{LABEL_DDL}, text string")
    )
    assert {row.doc_id for row in deduplicated_df.collect()} == {*range(30), 35, 60} - {
        5
    }


def write_feature_sets(spark, sets):
    df = create_local_dataframe(
        spark, enumerate(map(list, sets)), "doc_id long, elements array<long>"
    )
    return stored(df.selectExpr("*", "struct(doc_id) AS turn"))


def test_set_similarity_join_matches_brute_force(spark):
    rng = random.Random(5)
    pool = [rng.getrandbits(63) for _ in range(3000)]
    sets = [set(rng.sample(pool, size)) for size in (1, 4, 5, 20, 60, 300, 2000)]
    for _ in range(500):
        parent = rng.choice(sets)
        remove_count, add_count = (
            rng.randint(0, 1 + len(parent) // 7) for _ in range(2)
        )
        added = {
            rng.choice([rng.getrandbits(63), rng.choice(pool)])
            for _ in range(add_count)
        }
        sets.append(
            parent - set(rng.sample(sorted(parent), remove_count)) | added or parent
        )
    rng.shuffle(sets)
    expected = {
        i
        for i, a in enumerate(sets)
        if any(5 * len(a & b) >= 4 * len(a | b) for b in sets[:i])
    }
    duplicates_df = set_join.find_near_duplicate_sets(
        write_feature_sets(spark, sets), 0.8
    )
    assert {row.doc_id for row in duplicates_df.collect()} == expected
    assert 100 < len(expected) < 400


def test_sets_sharing_only_a_passage_produce_no_candidate_pairs(spark, monkeypatch):
    sets = [{*range(96), *range(1000 * i, 1000 * i + 20)} for i in range(1, 1000)]
    original_join = set_join._meetings
    pair_counts = []

    def join_spy(later, earlier, min_similarity):
        pair_counts.append(later.count() * earlier.count())
        return original_join(later, earlier, min_similarity)

    monkeypatch.setattr(set_join, "_meetings", join_spy)
    assert set_join.find_near_duplicate_sets(
        write_feature_sets(spark, sets), 0.8
    ).isEmpty()
    assert pair_counts == [0, 0]


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark):
    docs_df = documents(spark, TEXTS[:8])
    for labels, prior in (([], 0.5), ([(i, 0) for i in range(8)], 0.1)):
        model = ToxicityModel.fit(
            docs_df, create_local_dataframe(spark, labels, LABEL_DDL)
        )
        scores = [
            row["score"]
            for row in index_by_key(model.score(docs_df), "doc_id").values()
        ]
        assert scores == pytest.approx([prior] * 8, abs=1e-5)
    assert model.score(docs_df.limit(0)).isEmpty()
