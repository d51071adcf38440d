import random
import struct
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from parcelval.llm import records
from parcelval.llm.records import TokenRecords
from parcelval.llm.tokens import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    encode_text,
    tokenizer_path,
    unpack_token_ids,
    with_conflicting_columns,
)

_RNG = random.Random(0)
ROWS = [(i * 37 % 211 - 50, random_text(_RNG, _RNG.randint(1, 80))) for i in range(200)]
ROWS += [
    *enumerate(EDGE_CASE_TEXTS, 2**40),
    (900, random_text(_RNG, 60_000)),
    (None, "no id"),
    *ROWS[:2],
]
EXPECTED = [
    (i, encode_text(x)) for i, x in sorted(ROWS, key=lambda x: (x[0] is not None, x[0]))
]


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    output_path = str(tmp_path_factory.mktemp("records") / "with space")
    docs_df = with_conflicting_columns(documents(spark, ROWS))
    TokenRecords.write(docs_df, vocabulary, output_path, shard_bytes=5000)
    return TokenRecords.current(spark, output_path)


def assert_round_trip(token_records: TokenRecords) -> None:
    rows = token_records.read().orderBy("start").collect()
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in rows] == EXPECTED
    lengths = [len(ids) for _, ids in EXPECTED]
    assert [row.n_tokens for row in rows] == lengths
    assert [row.start for row in rows] == [0, *accumulate(lengths[:-1])]


def test_records_round_trip_in_order(written):
    assert_round_trip(written)


def test_shards_parse_as_length_prefixed_records(written):
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return ((crc >> 15) + (crc << 17) + 0xA282EAD8) % 2**32

    shards = sorted(Path(written.folder.path).glob("*.records"))
    parsed = []
    for shard in shards:
        data, offset, index = shard.read_bytes(), 0, b""
        while offset < len(data):
            length, length_crc = struct.unpack_from("<QI", data, offset)
            payload, payload_crc = struct.unpack_from(f"<{length}sI", data, offset + 12)
            assert (length_crc, payload_crc) == (
                masked_crc32(data[offset : offset + 8]),
                masked_crc32(payload),
            )
            doc_id, has_id, _, *ids = struct.unpack(f"<q?B{length // 2 - 5}H", payload)
            parsed.append((doc_id if has_id else None, ids))
            index = index + struct.pack("<QQ", offset, length + 16)
            offset = offset + length + 16
        assert shard.with_suffix(".index").read_bytes() == index
    assert parsed == EXPECTED and len(shards) > 5


def test_shuffled_read_is_complete_and_deterministic_per_seed(written):
    first, same_seed, other_seed = (
        written.read_shuffled(seed).collect() for seed in (1, 1, 2)
    )
    assert first == same_seed and [row.doc_id for row in first] != [
        row.doc_id for row in other_seed
    ]
    assert Counter(
        (row.doc_id, *unpack_token_ids(row.ids)) for row in first
    ) == Counter((doc_id, *ids) for doc_id, ids in EXPECTED)


def test_read_ignores_shards_from_failed_task_attempts(
    spark, vocabulary, folder, monkeypatch, as_if_large
):
    write_shards = records._write_shards

    def write_and_fail_once(*args):
        for shard in write_shards(*args):
            yield shard
            if (
                TaskContext.get().partitionId() == 1
                and TaskContext.get().attemptNumber() == 0
            ):
                raise OSError("lost for the test")

    monkeypatch.setattr(records, "_write_shards", write_and_fail_once)
    token_records = TokenRecords.write(
        documents(spark, ROWS), vocabulary, folder.path, shard_bytes=2000
    )
    assert_round_trip(token_records)
    assert (
        len([*Path(token_records.folder.path).glob("*.records")])
        > token_records.manifest().count()
    )


def test_large_token_ids_round_trip_and_corruption_raises(spark, folder):
    vocabulary = Vocabulary(spark, tokenizer_path(), end_id=70_000)
    token_records = TokenRecords.write(documents(spark, [""]), vocabulary, folder.path)
    assert unpack_token_ids(token_records.read().first().ids) == [70_000]

    (shard,) = Path(token_records.folder.path).glob("*.records")
    data = shard.read_bytes()
    # Simulate corruption: flip a bit in each byte in turn, then truncate the file.
    for i in range(len(data)):
        with pytest.raises(records.CorruptRecordError):
            records.decode_record(
                data[:i] + bytes([data[i] ^ 1]) + data[i + 1 :], shard.name
            )
    shard.write_bytes(data[:-1])
    with pytest.raises(PythonException, match=shard.name):
        token_records.read().collect()


def test_empty_input_produces_no_records(spark, vocabulary, folder):
    assert (
        TokenRecords.write(documents(spark, []), vocabulary, folder.path)
        .read()
        .isEmpty()
    )
