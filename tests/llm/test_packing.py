import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import pytest

from parcelval.llm.packing import (
    SequenceCapacity,
    OpenSequences,
    assemble_sequences,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    encode_text,
    unpack_token_ids,
    with_conflicting_columns,
)


def sequences_of(chunks) -> dict:
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_chunk_placement_minimizes_weighted_remaining_capacity():
    def get_placements(lengths, **capacity_kwargs):
        sequences = OpenSequences(SequenceCapacity(tokens=10, **capacity_kwargs))
        return [sequences.add(length) for length in lengths]

    assert get_placements([10, 6, 7, 3, 2]) == [(0, 0), (1, 0), (2, 0), (2, 7), (1, 6)]
    assert get_placements([6, 6, 1]) == [(0, 0), (1, 0), (0, 6)]
    assert get_placements([1, 1, 1], documents=2) == [(0, 0), (0, 1), (1, 0)]
    assert get_placements([8, 5, 4, 2], attention=0.3) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (1, 5),
    ]
    assert get_placements([8, 3, 3, 1], documents=3, weights=(1, 0, 0))[-1] == (0, 8)
    assert get_placements([8, 3, 3, 1], documents=3, weights=(0, 1, 0))[-1] == (1, 6)


@pytest.mark.parametrize("weights", [(1, 0, 0), (1, 0.5, 0.25), (0, 0, 1)])
def test_placement_matches_brute_force_best_fit(weights):
    capacity = SequenceCapacity(64, 4, 0.5, weights)
    limits = (64, 4, 2048)
    sequences = OpenSequences(capacity)
    reference_sequences = []
    for length in random.Random(2).choices([*range(1, 30), *range(1, 65)], k=500):
        candidates = []
        for sequence_id, lengths in enumerate(reference_sequences):
            usage = [sum(x**power for x in [*lengths, length]) for power in (1, 0, 2)]
            remaining_capacity = [1 - x / limit for x, limit in zip(usage, limits)]
            if min(remaining_capacity) >= 0:
                candidates.append(
                    (
                        sum(
                            weight * x**2
                            for weight, x in zip(weights, remaining_capacity)
                        ),
                        sequence_id,
                    )
                )
        if not candidates:
            reference_sequences.append([])
        _, best_id = min(candidates, default=(0, len(reference_sequences) - 1))
        assert sequences.add(length) == (best_id, sum(reference_sequences[best_id]))
        reference_sequences[best_id].append(length)


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(64), SequenceCapacity(64, documents=3, attention=0.5)]
)
def test_packs_every_token_once_within_capacity_limits(spark, vocabulary, capacity):
    rng = random.Random(0)
    texts = [random_text(rng, rng.randint(1, 40)) for _ in range(900)]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                " a" * 127,
                random_text(rng, 9000),
                *texts,
            ]
        )
    ]
    rows += [(None, "no id"), (3, "same id, other text")] + [rows[20]] * 300
    df = with_conflicting_columns(documents(spark, rows))
    chunks = pack_documents(df, vocabulary, capacity, group_documents=500).collect()

    expected = Counter()
    for doc_id, text in rows:
        token_ids = encode_text(text)
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *range(len(token_ids), 0, -64)[::-1]])
        ):
            expected[
                doc_id, chunk_index, start, end - start, tuple(token_ids[start:end])
            ] += 1
    assert (
        Counter((*chunk[:4], tuple(unpack_token_ids(chunk.ids))) for chunk in chunks)
        == expected
    )
    for sequence_chunks in sequences_of(chunks).values():
        lengths = [chunk.length for chunk in sequence_chunks]
        assert [chunk.offset for chunk in sequence_chunks] == [0, *accumulate(lengths)][
            :-1
        ]
        assert sum(lengths) <= 64 and len(lengths) <= capacity.documents
        assert (
            len(lengths) == 1
            or sum(x * x for x in lengths) <= capacity.attention * 64**2
        )
    assert len({chunk.sequence_id >> 32 for chunk in chunks if chunk.doc_id == 20}) == 3


def test_packing_is_near_optimal_and_independent_of_partitioning(spark, vocabulary):
    rng = random.Random(1)
    df = documents(spark, [random_text(rng, rng.randint(1, 70)) for _ in range(2000)])
    packed_df = pack_documents(df, vocabulary, SequenceCapacity(128))
    chunks = packed_df.collect()
    sequences = sequences_of(chunks)
    assert len(sequences) <= 1.01 * math.ceil(
        sum(chunk.length for chunk in chunks) / 128
    )
    assert (
        pack_documents(df.repartition(3), vocabulary, SequenceCapacity(128)).collect()
        == chunks
    )
    assembled_rows = assemble_sequences(packed_df).collect()
    assert {row.sequence_id: (row.ids, row.doc_ids) for row in assembled_rows} == {
        sequence_id: (
            b"".join(chunk.ids for chunk in sequence_chunks),
            [chunk.doc_id for chunk in sequence_chunks],
        )
        for sequence_id, sequence_chunks in sequences.items()
    }


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()
