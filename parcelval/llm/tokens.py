"""Encode texts as token ids on executors using a ``tokenizers`` file."""

import json
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from parcelval.llm.arrays import flatten_bytes, lengths_to_offsets, split_batches
from parcelval.llm.frames import use_small_arrow_batches
from parcelval.sources.location import Location

_WORD_CACHE_SIZE = 2_000_000
_MAX_CHUNKS = 256
_WORDS_PER_CALL = 512


class Vocabulary:
    """A tokenizer definition and end-of-document token id for use in Spark tasks.

    ``path`` is a file on the submitting machine, or a URI that Spark can read. The file is
    broadcast, so executors do not need a local copy.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        use_small_arrow_batches(spark)
        uri = path if ":/" in path else f"file:{os.path.abspath(path)}"
        definition = Location(spark, uri).read_bytes().decode()
        max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.end_id = end_id
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield each batch with its flattened, untruncated token ids and the row offsets into them.

        ``end_id`` is the only special token added to a text. Null texts are treated as empty.
        """
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachedWordEncoder(
                worker_state["definition"], self.dtype
            )
        for batch in split_batches(batches):
            ids, offsets = worker_state["encoder"].encode(batch["text"].fill_null(""))
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )


class CachedWordEncoder:
    """Tokenizer wrapper that caches token ids per distinct word without changing the output.

    Texts are split only where the byte-level pre-tokenizer is guaranteed to split them too. Other
    tokenizer types receive whole texts.
    """

    def __init__(
        self, definition: str, dtype: np.dtype, capacity: int = _WORD_CACHE_SIZE
    ):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_words = _supports_word_caching(json.loads(definition))
        self.dtype, self.capacity = dtype, capacity if self.cuts_words else 0
        self.known = self._tokenized(pa.array([], pa.large_string()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _word_boundaries(data) if self.cuts_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        matches = pc.index_in(self.known["word"], value_set=distinct_words)
        cached_ids = self.known["ids"].filter(matches.is_valid())
        hits = matches.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        new_entries = self._tokenized(distinct_words.take(misses))
        self._remember(new_entries)
        take_indices = np.zeros(len(distinct_words), np.int64)
        take_indices[np.concatenate([hits, misses])] = np.arange(len(distinct_words))
        return pa.concat_arrays([*cached_ids.chunks, *new_entries["ids"].chunks]).take(
            take_indices
        )

    def _remember(self, new_entries: pa.Table) -> None:
        """Append entries to the cache as a separate chunk to avoid copying existing ones."""
        self.known = pa.concat_tables([self.known, new_entries])
        if len(self.known) > self.capacity:
            # Evict the newest entries, since the earliest tend to be the most frequent words.
            self.known = self.known.slice(0, self.capacity // 2)
        if self.known["word"].num_chunks > _MAX_CHUNKS:
            self.known = self.known.combine_chunks()

    def _tokenized(self, words: pa.Array) -> pa.Table:
        ids = [np.zeros(0, self.dtype)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, self.dtype))
            lengths.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(batch))
            )
        offsets = lengths_to_offsets(np.concatenate(lengths))
        ids = np.concatenate(ids)
        return pa.table(
            {"word": words, "ids": pa.LargeListArray.from_arrays(offsets, ids)}
        )


def _supports_word_caching(definition: dict) -> bool:
    """Return whether token ids depend only on the pre-tokens produced by the byte-level regex."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}

    def spans_word_boundary(token: dict) -> bool:
        return _word_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()

    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not definition["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or spans_word_boundary(token)
            for token in definition.get("added_tokens", [])
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets in UTF-8 ``data`` where a pre-token is guaranteed to start.

    The mask has an entry for every offset, including the end. A boundary is a space or line feed
    after a visible character, or a period or comma after a letter. Non-ASCII characters count as
    visible only in the range U+00C0 to U+07FF.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] < 0xE0)
    lowercased = prev_bytes | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    boundaries[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    return boundaries
