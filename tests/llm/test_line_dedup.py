import random
import re
import tracemalloc
import unicodedata
from collections import Counter
from itertools import combinations, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    levenshtein,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from parcelval.llm import (
    edit_similarity,
    frames,
    line_buckets,
    line_crowds,
    line_prints,
)
from parcelval.llm.components import connected_components, update_components
from parcelval.llm.edit_similarity import filter_similar_pairs
from parcelval.llm.frames import stored
from parcelval.llm.letter_tallies import edit_distance_lower_bound, tally
from parcelval.llm.line_buckets import pairs_across
from parcelval.llm.line_dedup import (
    LineMatching,
    _extract_line_occurrences,
    _texts,
    dedup_lines,
)
from parcelval.llm.simhash import max_features, simhash
from parcelval.sources.tables import create_local_dataframe
from tests.comparing import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.line_oracle import NormalizedLines, distance, is_similar


def similarity(a: str, b: str) -> float:
    offsets = row = np.arange(len(b) + 1)
    code_points = np.array([*map(ord, b)])
    for char in a:
        row = np.minimum(
            row + 1, np.r_[row[0] + 1, row[:-1] + (code_points != ord(char))]
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return 1 - row[-1] / max(len(a), len(b)) + 1e-12


def normalised(line: str) -> str:
    chars = (x if unicodedata.category(x)[0] in "LMNS" else " " for x in line.lower())
    return " ".join("".join(chars).split())


def deduplicate_brute_force(texts: list[str], matching: LineMatching) -> list[str]:
    char_counts = {
        x: Counter(x) for text in texts for x in map(normalised, text.split("\n"))
    }

    def is_match(a, b):
        upper_bound = (char_counts[a] & char_counts[b]).total() / max(
            len(a), len(b)
        ) + 1e-9
        return (
            upper_bound >= matching.min_similarity
            and similarity(a, b) >= matching.min_similarity
        )

    components = find_connected_components(
        char_counts, (x for x in combinations(char_counts, 2) if is_match(*x))
    )
    seen = set()

    def is_first_occurrence(line):
        is_first = components[normalised(line)] not in seen
        seen.add(components[normalised(line)])
        return is_first

    return ["\n".join(filter(is_first_occurrence, text.split("\n"))) for text in texts]


def apply_random_edits(rng: random.Random, line: str, num_edits: int) -> str:
    words = line.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [words[index] + "x"], [words[index], random_text(rng, 2)]]
        )
    return " ".join(words)


def evaluate_pair_similarity(
    spark, pairs: list[tuple[str, str]], min_similarity: float
) -> list[bool]:
    rows = [(i, i, *pair) for i, pair in enumerate(pairs)]
    df = create_local_dataframe(
        spark, rows, "a long, b long, text_a string, text_b string"
    )
    similar_ids = {row.a for row in filter_similar_pairs(df, min_similarity).collect()}
    return [i in similar_ids for i in range(len(pairs))]


def get_python_plan_nodes(monkeypatch, job) -> set[str]:
    """Return the Python operators in the physical plans of a job's result and materialized DataFrames."""
    dfs, materialize = [], frames.materialize

    def materialize_spy(df, *args):
        dfs.append(df)
        return materialize(df, *args)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    dfs.append(job())
    plans = " ".join(df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
    return set(re.findall(r"\b\w*(?:Python|Arrow|Pandas)\w*", plans))


def test_simhash_is_independent_of_counter_width_below_feature_limit(spark):
    limit = max_features(lanes=4)
    line = (col("id") / (limit - 1)).cast("int").alias("line")
    df = spark.range(3 * limit + 1).select(line, "id")
    feature = expr("CASE line WHEN 0 THEN -1L WHEN 1 THEN 0L ELSE xxhash64(id) END")
    wide, narrow = (
        dict(simhash(df, ["line"], [feature], lanes).collect()) for lanes in (2, 4)
    )
    assert wide == narrow and len(wide) == 4 and None not in wide.values()
    assert (wide[0], wide[1]) == (-1, 0)
    assert (
        simhash(spark.range(limit), [], [expr("-1L")], lanes=4).first().fingerprint
        is None
    )


def test_simhash_is_independent_of_features_per_row(spark):
    df = spark.range(200).select((col("id") % 9).alias("line"), "id")
    hash_template = (
        "CASE WHEN line = 0 THEN -1L WHEN (id + {0}) % 7 > 0 THEN xxhash64(id, {0}) END"
    )
    features = [expr(hash_template.format(i)) for i in range(7)]
    exploded_df = df.select("line", explode(array(*features)).alias("feature"))
    expected = dict(simhash(exploded_df, ["line"], [col("feature")]).collect())
    assert dict(simhash(df, ["line"], features, lanes=4).collect()) == expected
    with pytest.raises(ValueError):
        simhash(df, ["line"], [*features, col("id")])


def test_normalizes_lines_and_preserves_line_numbers(spark):
    texts = [*filter(None, EDGE_CASE_TEXTS), "", "A, b!\n\n -- \n  c\r\n$5\n"]
    texts = [text.replace("İ", "I") for text in texts]
    df = documents(spark, texts)
    lines_df = stored(_extract_line_occurrences(df, LineMatching())).where("is_first")
    actual_df = lines_df.join(_texts(df, lines_df), "line").select(
        "doc_id", "number", "text"
    )
    assert sorted(actual_df.collect()) == [
        (doc_id, line_number, normalised(line))
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate(text.split("\n"))
        if normalised(line)
    ]


@pytest.mark.parametrize(
    "matching", [LineMatching(), LineMatching(min_similarity=0.5, blocks=5)]
)
def test_fingerprints_match_reference_implementation(spark, matching):
    text = random_text(random.Random(14), 400).replace(" ", "x")
    texts = [
        text[:length] for length in (*range(130), 800, 801, 1280, 1281, 1600, 1601)
    ]
    texts += [
        *filter(None, EDGE_CASE_TEXTS),
        "ΟΔΟΣ οδος \ufeff\U0001fae0 e\u0301 ½_\ue000",
        "ab" * 900,
    ]
    lines = NormalizedLines(texts)
    fingerprints = lines.fingerprints(
        matching.blocks, matching.min_similarity
    ).to_pylist()
    expected = [
        (doc_id, line_hash, length, blocks)
        for doc_id, line_hash, length, fingerprint_bytes in zip(
            lines.rows, lines.hashes(), lines.lengths, fingerprints
        )
        for blocks in np.frombuffer(fingerprint_bytes, "<u4")
        .reshape(-1, matching.blocks)
        .tolist()
    ]
    actual = [
        (
            x.doc_id,
            x.line,
            x.length,
            [*np.array(x.print, "<i8").view("<u4")[: matching.blocks]],
        )
        for x in _extract_line_occurrences(documents(spark, texts), matching).collect()
    ]
    assert sorted(actual) == sorted(expected)


def test_fingerprinting_uses_bounded_python_memory(spark, monkeypatch):
    texts = [random_text(random.Random(12), 50)] * 10_000
    df = documents(spark, texts)
    tracemalloc.start()
    try:
        lines_df = _extract_line_occurrences(df, LineMatching())
        assert stored(lines_df).count() == len(texts)
        assert tracemalloc.get_traced_memory()[1] < 8 * len("".join(texts).encode())
    finally:
        tracemalloc.stop()
    assert not get_python_plan_nodes(monkeypatch, lambda: lines_df)


def test_similarity_filter_matches_exact_edit_similarity(spark):
    rng = random.Random(0)
    lines = [random_text(rng, rng.randint(5, 14)) for _ in range(400)]
    pairs = [(line, apply_random_edits(rng, line, rng.randint(0, 4))) for line in lines]
    pairs += [("abcde", "abcdx"), ("abcd", "abcx")]
    pairs += [("a a a a a a", "a a a a a"), ("😀bcde", "éb de")]
    rows = [(i, i, *pair) for i, pair in enumerate(pairs)]
    df = create_local_dataframe(
        spark, rows, "a long, b long, text_a string, text_b string"
    )
    expected = {i for i, pair in enumerate(pairs) if similarity(*pair) >= 0.8}
    assert {row.a for row in filter_similar_pairs(df, 0.8).collect()} == expected
    assert 100 < len(expected) < 350 and 400 in expected and 401 not in expected


@pytest.mark.parametrize("large", [False, True])
def test_dedup_matches_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(large)
    originals = [random_text(rng, rng.randint(25, 60)) for _ in range(12)]
    lines = [
        apply_random_edits(rng, x, rng.randint(0, 3))
        for x in originals * 6 + originals[:1] * 40
    ]
    lines += [" ".join(x.split()[15:] + x.split()[:15]) for x in originals]
    lines += [random_text(rng, 20) for _ in range(20)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    matching = LineMatching(min_similarity=0.96) if large else LineMatching()
    expected = deduplicate_brute_force(texts, matching)
    actual = dedup_lines(documents(spark, texts), matching).orderBy("doc_id").collect()
    assert [row.text for row in actual] == expected
    num_merged = len(set(lines)) - sum(len(text.splitlines()) for text in expected)
    assert num_merged > (10 if large else 25)


def test_deduplicates_short_lines_with_one_word_edit(spark):
    rng, texts = random.Random(3), []
    for length in [*range(1, 16)] * 4:
        line = random_text(rng, length)
        texts += filter(None, [line, apply_random_edits(rng, line, 1)])
    expected = deduplicate_brute_force(texts, LineMatching())
    actual = dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == expected
    assert expected.count("") > 35


def add_typos(
    rng: random.Random, text: str, num_typos: int, alphabet: str = ascii_lowercase
) -> str:
    """Add synthetic typos by substituting characters at random positions."""
    characters = list(text)
    for index in rng.sample(range(len(text)), num_typos):
        characters[index] = rng.choice(alphabet.replace(text[index], ""))
    return "".join(characters)


def make_similar_line_pairs(rng: random.Random) -> dict[str, tuple[str, str]]:
    """Return one line pair per edit type. Some pairs may fall below the similarity threshold."""

    def make_reworded_pair(length, num_changes):
        words = random_text(rng, length).split()
        replacements = dict(
            zip(
                rng.sample(range(length), num_changes),
                random_text(rng, num_changes).split(),
            )
        )
        return " ".join(words), " ".join(
            replacements.get(index, word) for index, word in enumerate(words)
        )

    def make_typo_pair(text, num_typos, alphabet=ascii_lowercase):
        return text, add_typos(rng, text, num_typos or len(text) // 20, alphabet)

    chinese_chars = "".join(map(chr, range(0x4E00, 0x5600)))
    line = random_text(rng, rng.randint(4, 300))
    return {
        "1 word of few": make_reworded_pair(rng.randint(6, 15), 1),
        "4 words of 40": make_reworded_pair(40, 4),
        "6 words of 40": make_reworded_pair(40, 6),
        "3 errors in 12 words": make_typo_pair(random_text(rng, 12), 3),
        "5% errors in 30 words": make_typo_pair(random_text(rng, 30), None),
        "3 of 60 Chinese": make_typo_pair(
            "".join(rng.choices(chinese_chars, k=60)), 3, chinese_chars
        ),
        "2 of 14 letters": make_typo_pair(
            "".join(rng.choices(ascii_lowercase, k=14)), 2
        ),
        "2 of 15 letters": make_typo_pair(
            "".join(rng.choices(ascii_lowercase, k=15)), 2
        ),
        "1 of 7 letters": make_typo_pair("".join(rng.choices(ascii_lowercase, k=7)), 1),
        "a sixth cut off": (line, line[len(line) // 6 :].strip()),
    }


def test_recall_is_at_least_90_percent_for_each_edit_type(spark):
    rng = random.Random(4)
    cases = [item for _ in range(200) for item in make_similar_line_pairs(rng).items()]
    deduped_df = dedup_lines(documents(spark, ["\n".join(pair) for _, pair in cases]))
    removed_lines = dict(deduped_df.select("doc_id", "removed_lines").collect())
    expected_counts = Counter()
    detected_counts = Counter()
    for doc_id, (edit_type, pair) in enumerate(cases):
        if is_similar(*pair, 0.8):
            expected_counts[edit_type] += 1
            detected_counts[edit_type] += removed_lines[doc_id] == [1]
        else:
            assert not removed_lines[doc_id]
    assert (
        min(
            detected_counts[edit_type] / count
            for edit_type, count in expected_counts.items()
        )
        >= 0.9
    )
    assert min(expected_counts.values()) > 100


def test_candidate_pairs_scale_linearly_for_lines_with_common_prefix(spark):
    rng, pair_counts = random.Random(5), []
    prefix = random_text(rng, 20)[:60]
    unfiltered = LineMatching(max_distance=1)
    for size in (1500, 6000):
        texts = [f"{prefix} {random_text(rng, 8)}" for _ in range(size)]
        lines_df = _extract_line_occurrences(documents(spark, texts), unfiltered)
        lines_df = lines_df.selectExpr("*", "line AS component")
        pair_counts.append(pairs_across(stored(lines_df), unfiltered).count())
    assert pair_counts[1] < 5.5 * pair_counts[0]
    assert pair_counts[1] < 6000 * unfiltered.blocks * unfiltered.part_lines


def test_pairs_near_duplicates_in_skewed_buckets_regardless_of_partitioning(
    spark, set_option
):
    rng = random.Random(8)
    prefix = random_text(rng, 20)[:60]
    originals = [f"{prefix} {random_text(rng, 4)}" for _ in range(6000)]
    texts = originals + [
        add_typos(rng, line, len(line) // 20) for line in originals[:500]
    ]
    hashes = NormalizedLines(texts).hashes().tolist()
    duplicate_pairs = {
        frozenset(pair) for pair in zip(hashes, hashes[len(originals) :])
    }
    lines_df = _extract_line_occurrences(documents(spark, texts), LineMatching())
    lines_df = stored(lines_df.selectExpr("*", "line AS component"))

    def collect_candidate_pairs(df):
        pairs = pairs_across(df, LineMatching()).toArrow().to_pydict()
        return set(map(frozenset, zip(pairs["a"], pairs["b"])))

    candidate_pairs = collect_candidate_pairs(lines_df)
    assert len(candidate_pairs & duplicate_pairs) >= 0.95 * len(duplicate_pairs)
    set_option("spark.sql.shuffle.partitions", "23")
    assert collect_candidate_pairs(lines_df.repartition(3)) == candidate_pairs


def make_fingerprint_table(spark, components, fingerprints: np.ndarray):
    """Build a DataFrame of equal-length lines, with IDs from 0, from fingerprints of 32-bit blocks."""
    field_names = line_prints.fingerprint_fields(fingerprints.shape[1])
    packed_blocks = fingerprints.view("<i8").tolist()
    rows = [
        (line_id, int(component), 50, *packed_blocks[line_id])
        for line_id, component in enumerate(components)
    ]
    ddl = "line long, component long, length int, " + ", ".join(
        f"{x} long" for x in field_names
    )
    return (
        create_local_dataframe(spark, rows, ddl)
        .withColumn("print", struct(*field_names))
        .drop(*field_names)
    )


def test_nearest_fingerprint_matches_brute_force_within_window(spark, monkeypatch):
    monkeypatch.setattr(line_buckets, "_SIFTED_LINES", 16)
    rng = np.random.default_rng(0)
    matching = LineMatching(reach=20, max_distance=1)
    buckets = np.repeat(np.arange(5), [3, 90, 8, 9, 12])
    components = np.where(buckets == 4, 0, rng.integers(30, size=len(buckets)))
    fingerprints = rng.integers(
        2**32, size=(len(buckets), matching.blocks), dtype=np.uint32
    )
    fingerprints[:, 0], fingerprints[:, 1] = buckets, np.arange(len(buckets))
    expected = {}
    for line_id in np.flatnonzero(buckets != 4):
        candidates = np.flatnonzero(
            (buckets == buckets[line_id]) & (components != components[line_id])
        )
        candidates = candidates[abs(candidates - line_id) <= matching.reach]
        expected[line_id] = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[line_id])
            .sum(axis=1)
            .argmin()
        ]
    members_df = line_buckets._collect_sorted_members(
        make_fingerprint_table(spark, components, fingerprints), matching
    )
    nearest_df = members_df.select(
        inline(line_buckets._nearest_candidate_pairs(col("members"), matching))
    )
    assert sorted(nearest_df.select("a.line", "b.line").collect()) == sorted(
        expected.items()
    )


def test_dedup_finds_all_matches_in_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(line_crowds, "_SLICE_LINES", 60)
    rng = random.Random(9)
    matching = LineMatching(part_lines=2, reach=1)
    prefix = random_text(rng, 20)[:60]
    originals = [f"{prefix} {random_text(rng, 6)}" for _ in range(500)]
    texts = originals + [
        add_typos(rng, line, len(line) // 12) for line in originals[:200]
    ]
    fingerprints = (
        NormalizedLines(texts)
        .fingerprints(matching.blocks, matching.min_similarity)
        .to_pylist()
    )
    doc_ids = np.repeat(
        np.arange(len(texts)), [len(x) // (4 * matching.blocks) for x in fingerprints]
    )
    fingerprints = np.frombuffer(b"".join(fingerprints), np.uint32).reshape(
        -1, matching.blocks
    )
    block_distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    is_candidate = (block_distances == 0).any(axis=2) & (
        block_distances.mean(axis=2) <= 32 * matching.max_distance
    )
    lines = [*map(normalised, texts)]
    pairs = doc_ids[np.argwhere(np.triu(is_candidate, 1))].tolist()
    edges = [
        (a, b)
        for a, b in pairs
        if is_similar(lines[a], lines[b], matching.min_similarity)
    ]
    components = find_connected_components(range(len(texts)), edges)
    first_doc_ids = {
        components[doc_id]: doc_id for doc_id in reversed(range(len(texts)))
    }
    retained_rows = (
        dedup_lines(documents(spark, texts), matching).where("text != ''").collect()
    )
    assert sorted(row.doc_id for row in retained_rows) == sorted(first_doc_ids.values())
    assert 100 < len(retained_rows) < 550


def test_sparse_buckets_emit_all_pairs_and_only_dense_buckets_are_tiled(spark):
    # Synthetic fingerprints: buckets of 60 contain triples that differ by one flipped bit
    # in every block after the first.
    rng = np.random.default_rng(1)
    matching = LineMatching()
    line_ids = np.arange(6000)
    cluster_ids = np.where(line_ids < 60, 0, line_ids // 3)
    fingerprints = rng.integers(
        2**32, size=(len(line_ids), matching.blocks), dtype=np.uint32
    )[cluster_ids]
    fingerprints ^= (1 << 31 - line_ids % 3).astype(np.uint32)[:, None]
    fingerprints[:, 0] = rng.integers(2**32, size=100, dtype=np.uint32)[line_ids // 60]
    df = make_fingerprint_table(spark, line_ids, fingerprints)
    pairs = [
        sorted(row) for row in pairs_across(df, matching).select("a", "b").collect()
    ]
    expected_pairs = [
        [*pair]
        for start in range(60, 6000, 3)
        for pair in combinations(range(start, start + 3), 2)
    ]
    assert sorted(pair for pair in pairs if pair[0] >= 60) == expected_pairs
    assert {a // 60 for a, b in pairs if a == b} == {0}


def test_single_slice_bucket_is_not_replicated(spark):
    members_df = spark.range(500).selectExpr(
        "id AS line", "id AS component", "id % 2 AS bucket"
    )
    tile_plan_df = line_crowds._plan_bucket_tiles(members_df, LineMatching().part_lines)
    assert (
        line_crowds._assign_member_tiles(
            members_df.join(tile_plan_df, "bucket")
        ).count()
        == 500
    )


def test_incremental_components_match_full_recomputation(spark):
    rng = random.Random(13)
    edges = [rng.sample(range(60), 2) for _ in range(36)]
    initial_edges_df, new_edges_df = (
        create_local_dataframe(spark, batch, "a long, b long")
        for batch in (edges[:20], edges[20:])
    )
    actual_df = update_components(
        connected_components(initial_edges_df).toDF("line", "group"), new_edges_df
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual_df.select("line", "group").collect()) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("columns", [1, 5, 128])
def test_banded_levenshtein_is_exact_up_to_limit(spark, monkeypatch, columns):
    monkeypatch.setattr(edit_similarity, "_ANCHOR_LENGTH", columns)
    rng, rows = random.Random(columns), []
    for _ in range(60):
        line = random_text(rng, rng.randint(3, 70))
        offset = rng.randint(1, len(line) // 2)
        for variant in (
            line[offset:] + line[:offset],
            apply_random_edits(rng, f"{line} a b c d", 4),
            line[::-2],
        ):
            exact_distance = round(
                (1 - similarity(line, variant)) * max(len(line), len(variant))
            )
            rows += [(line, variant, exact_distance), (variant, line, exact_distance)]
    df = create_local_dataframe(spark, rows, "a string, b string, exact int")
    result_columns = [
        compare(df.a, df.b, limit)
        for compare in (edit_similarity._banded_levenshtein, edit_similarity._is_within)
        for limit in (df.exact, df.exact - 1)
    ]
    for exact_distance, at_limit, beyond_limit, *within_limit_flags in df.select(
        "exact", *result_columns
    ).collect():
        assert at_limit == exact_distance
        assert beyond_limit >= exact_distance
        assert within_limit_flags == [True, False]


def test_batch_similarity_matches_per_pair_reference(spark):
    rng, pairs = random.Random(10), [("", ""), ("a", ""), ("", "a")]
    for _ in range(600):
        line = random_text(rng, rng.randint(1, 80))
        num_edits = rng.randint(0, len(line) // 4)
        variants = (
            add_typos(rng, line, num_edits),
            line[num_edits:],
            line[num_edits // 2 :] + line[: num_edits // 2],
        )
        pairs += [
            pair for variant in variants for pair in ((line, variant), (variant, line))
        ]
    for threshold in (0.5, 0.8, 1):
        expected = [is_similar(*pair, threshold) for pair in pairs]
        assert evaluate_pair_similarity(spark, pairs, threshold) == expected


def test_skewed_bucket_spans_partitions_and_forms_one_component(spark):
    line = random_text(random.Random(6), 300)
    df = documents(spark, [f"{line} {i}" for i in range(3000)])
    lines_df = stored(
        _extract_line_occurrences(df, LineMatching()).selectExpr(
            "*", "line AS component"
        )
    )
    partition_counts = (
        pairs_across(lines_df, LineMatching())
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        max(count for _, count in partition_counts)
        < sum(count for _, count in partition_counts) / 3
    )
    assert [row.doc_id for row in dedup_lines(df).where("text != ''").collect()] == [0]


def test_skewed_bucket_emits_at_most_one_pair_per_line_and_block(spark):
    line = random_text(random.Random(15), 40)
    size = 1500
    matching = LineMatching()
    df = documents(spark, [f"{line} {i}" for i in range(size)])
    lines_df = stored(
        _extract_line_occurrences(df, matching).selectExpr("*", "line AS component")
    )
    assert (
        size
        <= pairs_across(lines_df, matching).where("a != b").count()
        <= size * matching.blocks
    )


def test_similarity_is_exact_for_long_lines_with_scattered_edits(spark):
    rng = random.Random(7)
    line = random_text(rng, 60_000).replace(" ", "")
    assert evaluate_pair_similarity(
        spark, [(line, "more" * 500 + add_typos(rng, line, len(line) // 10))], 0.8
    )[0]
    prefix = line[:3000]
    for variant in (
        prefix[280:] + prefix[:280],
        add_typos(rng, prefix, 700),
        prefix[::-1],
    ):
        exact_similarity = similarity(prefix, variant)
        assert evaluate_pair_similarity(
            spark, [(prefix, variant)], exact_similarity - 1e-6
        ) == [True]
        assert evaluate_pair_similarity(
            spark, [(prefix, variant)], exact_similarity + 1e-6
        ) == [False]


def test_lower_bound_never_exceeds_edit_distance(spark):
    rng = random.Random(16)
    short_texts = [
        "".join(x) for length in range(1, 6) for x in product("a 😀", repeat=length)
    ]
    pairs = [tuple(rng.sample(short_texts, 2)) for _ in range(3000)]
    for _ in range(200):
        line = random_text(rng, rng.randint(5, 40)).replace("e", rng.choice("eéж語"))
        num_chars = rng.randint(1, 9)
        variants = (
            line[num_chars:],
            line[num_chars:] + line[:num_chars],
            "é" * num_chars + line,
            add_typos(rng, line, num_chars),
        )
        pairs += [(line, variant) for variant in variants if variant]
    pairs += [("aaaabbbb", "bbbbaaaa")]
    df = create_local_dataframe(spark, pairs, "a string, b string")
    actual = df.select(
        "a", "b", edit_distance_lower_bound(tally(df.a), tally(df.b))
    ).collect()
    assert all(lower_bound <= distance(a, b) for a, b, lower_bound in actual)
    assert ("aaaabbbb", "bbbbaaaa", 8) in actual


@pytest.mark.parametrize("part_lines", [2, 1000])
def test_skips_edit_distance_for_dissimilar_repetitive_lines(
    spark, monkeypatch, part_lines
):
    # Synthetic spam: the same words with different run lengths, so all fingerprints are close.
    run_lengths = [x for x in product(range(1, 8), repeat=3) if sum(x) == 9]
    spam = [
        "".join(word * 9 * n for word, n in zip(["abc ", "def ", "ghi "], x))
        for x in run_lengths
    ]
    spam += [line.replace("ghi", "ghj", 2) for line in spam[:5]]
    matching = LineMatching(min_similarity=0.95, part_lines=part_lines)

    def assert_within_limit(a, b, limit):
        exceeds_limit = levenshtein(a, b) > limit
        return when(exceeds_limit, raise_error("Unlike lines were compared")).otherwise(
            True
        )

    def find_pairs_with_distance_guard(*args):
        monkeypatch.setattr(edit_similarity, "_is_within", assert_within_limit)
        return pairs_across(*args)

    monkeypatch.setattr(
        "parcelval.llm.line_dedup.pairs_across", find_pairs_with_distance_guard
    )
    retained_rows = (
        dedup_lines(documents(spark, spam), matching).where("text != ''").collect()
    )
    assert sorted(row.doc_id for row in retained_rows) == [*range(len(run_lengths))]


def test_dedup_handles_edge_case_rows(spark):
    long_line = random_text(random.Random(2), 40_000)
    rows = [
        (5, "Accept all cookies\n\n--\nfresh words\naccept  ALL cookies!\r"),
        (2, "own line\nAccept, all cookies.\n\n--\nown line\n"),
        (2, "own line\nAccept, all cookies.\n\n--\nown line\n"),
        (7, "Fresh words"),
        (8, None),
        (9, ""),
        (None, "own line"),
        (10, long_line),
        (11, f"before\nso {long_line} it ends\nafter"),
    ]
    actual = index_by_key(
        dedup_lines(with_conflicting_columns(documents(spark, rows))), "doc_id"
    )
    assert {i: (row["text"], row["removed_lines"]) for i, row in actual.items()} == {
        2: ("own line\nAccept, all cookies.\n\n--\n", [4]),
        5: ("\n--\nfresh words", [0, 4]),
        7: ("", [0]),
        8: (None, []),
        9: ("", []),
        10: (long_line, []),
        11: ("before\nafter", [1]),
    }
    assert (actual[2]["line"], actual[2]["number"]) == ("line", "number")


def test_empty_input_returns_empty_output(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
