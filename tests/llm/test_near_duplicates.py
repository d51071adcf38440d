import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from parcelval.llm.bit_slices import find_near_pairs
from parcelval.llm.near_duplicates import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
)
from parcelval.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    find_connected_components,
    documents,
    random_text,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = split_ascii_words(text)
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints: list[int], radius: int) -> set:
    pairs = combinations(range(len(fingerprints)), 2)
    return {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    }


def make_clustered_fingerprints(seed: int, count: int) -> list[int]:
    rng = random.Random(seed)
    cluster_centers = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = (rng.sample(range(0, 64, 3), rng.randint(0, 5)) for _ in range(count))
    return [
        rng.choice(cluster_centers) ^ sum(1 << bit for bit in bits)
        for bits in bit_flips
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 64])
def test_bit_sliced_search_matches_popcount_reference(radius):
    fingerprints = make_clustered_fingerprints(radius, 330)
    ends = np.repeat([1, 64, 130, 330], [1, 63, 66, 200])
    batches = find_near_pairs(np.array(fingerprints, np.uint64), ends, radius)
    actual = [pair for a, b in batches for pair in zip(a.tolist(), b.tolist())]
    assert sorted(actual) == sorted(
        (a, b) for a, b in find_pairs_within_radius(fingerprints, radius) if b < ends[a]
    )


def test_grouping_finds_all_matches_in_skewed_buckets(spark, as_if_large):
    fingerprints = make_clustered_fingerprints(1, 400)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = create_local_dataframe(
        spark, enumerate(signed_fingerprints), "doc_id long, fingerprint long"
    )
    actual_df = group_fingerprints(df, radius=2, slice_rows=6).select(
        "doc_id", "component_id"
    )
    assert dict(actual_df.collect()) == find_connected_components(
        range(400), find_pairs_within_radius(fingerprints, 2)
    )


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = random.Random(0)
    originals = [random_text(rng, length) for length in (2, 3, 4, 300, 900, 70_000)]
    variants = [
        f"{originals[4]} {random_text(rng, num_extra_words)}"
        for num_extra_words in range(1, 25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *originals,
        *variants,
        originals[3].replace("a", "A").replace(" ", "\n "),
    ]
    fingerprints = [fingerprint(text) for text in texts]
    expected = find_connected_components(
        range(len(texts)), find_pairs_within_radius(fingerprints, 2)
    )
    df = with_conflicting_columns(
        documents(spark, [*texts, (3, "One"), (None, "no id")])
    )
    actual = sorted(near_duplicate_groups(df).collect())
    assert [
        (i, signed_fingerprint % 2**64, component_id)
        for i, signed_fingerprint, component_id in actual
    ] == [(i, fingerprints[i], expected[i]) for i in range(len(texts))]
    assert 10 < len(set(expected.values())) < len(texts) - 10


def test_keeps_one_full_row_per_group(spark):
    rows = [
        (4, "a b c"),
        (3, "A b  c"),
        (3, "A b  c"),
        (9, None),
        (8, ""),
        (5, "other words"),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    assert sorted(deduped_df.select("doc_id", "fingerprint").collect()) == [
        (i, "fingerprint") for i in (3, 5, 8)
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
