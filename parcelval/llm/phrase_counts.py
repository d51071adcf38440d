"""Compute exact counts of all frequent phrases by iteratively counting and ranking pairs.

Texts are scanned once and encoded into blocks, each holding a stream of frequency ranks. Each word
position stores the rank of the frequent phrase that starts there, or 0. Two adjacent k-grams
overlap to form a (k + 1)-gram, which can be frequent only if both are (the Apriori property).
Counting adjacent pairs and replacing the frequent ones with their ranks therefore yields the next
stream. Blocks emit and look up only their distinct pairs, so no rank table has to fit on one node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, inline, lit, split

from parcelval.llm.arrays import (
    encode_messages,
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    compress_integers,
    decode_messages,
    split_batches,
    decompress_integers,
)
from parcelval.llm.frames import stored, use_small_arrow_batches, with_prefix_sum
from parcelval.llm.pair_tiles import count_pairs, pair_dtype, lookup_pair_values
from parcelval.operators.joins import lookup_join
from parcelval.operators.partitions import (
    repartition_small_table,
    get_shuffle_partition_count,
)

_IN_WORD, _SPACE, _BREAK = range(3)
_BYTE_CLASSES = bytes(
    _SPACE if byte in b" \t" else _BREAK if byte in b".,;:!?\n\x0b\x0c\r" else _IN_WORD
    for byte in range(256)
)
_WORDS_PER_TASK = 2_500_000
_STREAM_DDL = "block long, stream binary"
_MESSAGE_DDL = "address long, records binary"


def count_phrases(
    texts: DataFrame, max_words: int, min_count: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the word count ``n`` per ``lang`` and a materialized table per phrase length from 1.

    ``texts`` must have non-null ``lang`` and ``text`` columns. Each table has the 1-based ``rank``
    and the ``count`` of every phrase that occurs at least ``min_count`` times. Unigrams also have
    ``lang`` and ``word``. Longer phrases have ``left`` and ``right``, the ranks of the phrase
    without its last word and without its first word, respectively.
    """
    use_small_arrow_batches(texts.sparkSession)
    terminated = repartition_small_table(texts).withColumn(
        "text", concat("text", lit("\n"))
    )
    ddl = f"{_STREAM_DDL}, words array<struct<key string, count long>>"
    blocks = stored(terminated.mapInArrow(_encode_blocks, ddl), large_rows=True)
    partial_counts = blocks.select(inline("words"))
    totals = stored(partial_counts.groupBy("key").agg(F.sum("count").alias("count")))
    word, lang = (split("key", " ", 2)[i] for i in (0, 1))
    lang_totals = stored(
        totals.groupBy(lang.alias("lang")).agg(F.sum("count").alias("n"))
    )
    frequent = totals.where(col("count") >= min_count).withColumns(
        {"word": word, "lang": lang}
    )
    tables = [_assign_ranks(frequent, "key")]

    total_words = lang_totals.agg(F.sum("n")).first()[0] or 0
    num_tasks = max(
        get_shuffle_partition_count(texts.sparkSession),
        math.ceil(total_words / _WORDS_PER_TASK),
    )
    plan = _PairCountPlan(num_tasks, total_words, min_count)
    streams = _build_word_streams(blocks, tables[0], plan)
    while len(tables) < max_words:
        if len(tables) > 1:
            streams = _build_next_streams(streams, tables[-1], plan)
        tables.append(
            _assign_ranks(stored(_count_frequent_pairs(streams, plan)), "left", "right")
        )
    return lang_totals, tables


def _assign_ranks(counts: DataFrame, *key_cols: str) -> DataFrame:
    rank_input = counts.withColumns({"rarity": -col("count"), "one": lit(1)})
    ranked = with_prefix_sum(rank_input, "one", ["rarity", *key_cols])
    return stored(ranked.select(expr("before + 1 AS rank"), *counts.columns))


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block into its distinct words and a stream of 1-based indices."""
    for block_idx, batch in enumerate(split_batches(batches)):
        data, offsets = flatten_bytes(pc.ascii_lower(batch["text"]))
        byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
        in_word = byte_classes == _IN_WORD
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        words = to_binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        langs = batch["lang"].dictionary_encode()
        lang_codes = langs.indices.to_numpy().repeat(
            np.diff(starts.searchsorted(offsets))
        )
        word_lang_keys = (
            words.indices.to_numpy().astype(np.int64) * len(langs) + lang_codes
        )
        codes, unique_keys = pd.factorize(word_lang_keys)
        word_idx, lang_idx = np.divmod(unique_keys, len(langs))
        parts = words.dictionary.view(pa.string()).take(
            word_idx
        ), langs.dictionary.take(lang_idx)
        keys = pc.binary_join_element_wise(*parts, " ")
        counts = pa.record_batch({"key": keys, "count": np.bincount(codes)})
        breaks = np.unique(starts.searchsorted(np.flatnonzero(byte_classes == _BREAK)))
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_idx],
                "stream": [compress_integers(np.insert(codes + 1, breaks, 0))],
                "words": pa.ListArray.from_arrays(
                    [0, len(counts)], counts.to_struct_array()
                ),
            }
        )


@dataclass(frozen=True)
class _PairCountPlan:
    """Record layout and partitioning for counting pairs in ``size`` words across ``tasks``."""

    tasks: int
    size: int
    min_count: int

    @property
    def record(self) -> np.dtype:
        """A pair dtype wide enough for any rank and for per-block counts."""
        return pair_dtype(self.size // self.min_count)

    def grouped(self, df: DataFrame, key: str) -> GroupedData:
        return df.repartition(self.tasks, key).groupBy(key)

    def neighbours(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero((stream[:-1] > 0) & (stream[1:] > 0))
        pairs = np.ones(len(positions), self.record)
        pairs["left"], pairs["right"] = stream[positions], stream[positions + 1]
        return positions, pairs


def _build_word_streams(
    blocks: DataFrame, words: DataFrame, plan: _PairCountPlan
) -> DataFrame:
    """Build the unigram streams by mapping each frequent word to its rank."""

    def map_to_ranks(block: pa.Table, matches: pa.Table) -> pa.Table:
        (codes,) = decompress_integers(block["stream"])
        ranks = np.zeros(codes.max() + 1, np.int64)
        ranks[matches["place"].to_numpy() + 1] = matches["rank"].to_numpy()
        return pa.table(
            {"block": block["block"], "stream": [compress_integers(ranks[codes])]}
        )

    block_words = blocks.selectExpr(
        "block AS asker", "posexplode(words.key) AS (place, key)"
    )
    matches = lookup_join(
        block_words, words.select("key", "rank"), "key", "inner", keys_like=words
    )
    ranks_by_block = plan.grouped(matches.drop("key"), "asker")
    cogrouped = plan.grouped(blocks.drop("words"), "block").cogroup(ranks_by_block)
    return stored(cogrouped.applyInArrow(map_to_ranks, _STREAM_DDL), large_rows=True)


def _count_frequent_pairs(streams: DataFrame, plan: _PairCountPlan) -> DataFrame:
    """Count frequent adjacent pairs. Pre-aggregation limits hot keys to one entry per block."""

    def merge_counts(messages: pa.Table) -> pa.Table:
        pairs = decode_messages(messages.to_batches(), plan.record)
        pairs = count_pairs(pairs, pair_dtype(plan.size))
        pairs = pairs[pairs["value"] >= plan.min_count]
        columns = [pairs[name].astype(np.int64) for name in pairs.dtype.names]
        shard = pa.repeat(messages["address"][0], len(pairs))
        return pa.table([shard, *columns], ["shard", "left", "right", "count"])

    ddl = "shard long, left long, right long, count long"
    return plan.grouped(_emit_partial_counts(streams, plan), "address").applyInArrow(
        merge_counts, ddl
    )


def _build_next_streams(
    streams: DataFrame, ranked: DataFrame, plan: _PairCountPlan
) -> DataFrame:
    """Build the streams for the next phrase length by mapping each frequent pair to its rank."""

    def lookup_ranks(messages: pa.Table, frequent_pairs: pa.Table) -> pa.Table:
        pairs = decode_messages(messages.to_batches(), plan.record)
        columns = [
            frequent_pairs[name].to_numpy() for name in ("left", "right", "rank")
        ]
        pairs["value"] = lookup_pair_values(
            pairs, np.rec.fromarrays(columns, plan.record)
        )
        sizes = pc.binary_length(messages["records"]).to_numpy() // pairs.itemsize
        block_ids = messages["asker"].to_numpy().repeat(sizes)
        is_match = pairs["value"] > 0
        return pa.table(encode_messages(block_ids[is_match], pairs[is_match]))

    def map_to_ranks(block: pa.Table, responses: pa.Table) -> pa.Table:
        (stream,) = decompress_integers(block["stream"])
        (positions, pairs), ranks = plan.neighbours(stream), np.zeros_like(stream)
        ranks[positions] = lookup_pair_values(
            pairs, decode_messages(responses.to_batches(), plan.record)
        )
        # Collapse consecutive zeros, since one is enough to separate two runs.
        keep_mask = (ranks > 0) | (np.roll(ranks, 1) > 0)
        return pa.table(
            {"block": block["block"], "stream": [compress_integers(ranks[keep_mask])]}
        )

    requests = plan.grouped(_emit_partial_counts(streams, plan), "address").cogroup(
        plan.grouped(ranked, "shard")
    )
    responses = stored(
        requests.applyInArrow(lookup_ranks, _MESSAGE_DDL), large_rows=True
    )
    cogrouped = plan.grouped(streams, "block").cogroup(
        plan.grouped(responses, "address")
    )
    return stored(cogrouped.applyInArrow(map_to_ranks, _STREAM_DDL), large_rows=True)


def _emit_partial_counts(streams: DataFrame, plan: _PairCountPlan) -> DataFrame:
    """Emit each block's distinct pairs and counts, hash-partitioned across the reduce tasks."""

    def emit_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            pairs = count_pairs(
                plan.neighbours(*decompress_integers(block["stream"]))[1], plan.record
            )
            hashes = pd.util.hash_array(
                pairs["left"].astype(np.int64) << 32 ^ pairs["right"]
            )
            messages = encode_messages((hashes % plan.tasks).astype(np.int64), pairs)
            yield messages.append_column(
                "asker", pa.repeat(block["block"][0], len(messages))
            )

    return streams.mapInArrow(emit_counts, f"{_MESSAGE_DDL}, asker long")
