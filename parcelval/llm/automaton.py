"""An n-gram trie for a block of texts, and the part of a backoff automaton reachable from it."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from parcelval.llm.arrays import lengths_to_offsets

ROOT = 0
# End-of-text token. Its state is also the start state for the next text.
END = 0
_LANE_TOKENS = 128
# Odd multipliers for mixing 64-bit hashes.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating a context's counts with the lower-order distribution.

    p(w | h) = (c(hw) + r p(w | shorter h)) / (c(h) + r), with r = strength (1 + c(h)) ** growth.
    This is Witten-Bell smoothing with the number of a context's distinct successors estimated by
    Heaps' law, so that the probabilities sum to one and require only n-gram counts.
    """

    strength: float = 4.0
    growth: float = 0.8

    def reserve(self, context_count: np.ndarray) -> np.ndarray:
        return self.strength * (1 + context_count) ** self.growth


class NGrams:
    """A trie of the distinct n-grams in a block of texts, with nodes ordered by n-gram length.

    ``stream`` holds all token IDs, with ``END`` before and after each text. An n-gram's ``label``
    is its last token, its ``parent`` omits that token, and its ``suffix`` omits the first token.
    Its ``key`` is a hash that is stable across blocks and is odd only for unigrams.
    """

    def __init__(self, texts: pa.ChunkedArray, order: int):
        self.order = order
        self.stream, self.lengths, hashes = _encode_words(texts)
        self.width = len(hashes)
        self.parent = np.zeros(1 + self.width, np.int32)
        self.suffix = self.parent.copy()
        self.label = np.arange(-1, self.width, dtype=np.int32)
        self.key = np.concatenate([np.zeros(1, np.uint64), hashes | np.uint64(1)])
        self.level_starts = [1, len(self.key)]
        # For each length, the n-gram ending at each stream position, or the root if there is none.
        self.ending = [1 + self.stream]
        for _ in range(1, order):
            self._add_level(hashes)

    def _add_level(self, hashes: np.ndarray) -> None:
        prev_nodes = self.ending[-1]
        can_extend = prev_nodes[:-1] != ROOT
        if len(self.ending) > 1:
            can_extend &= self.stream[:-1] != END
        positions = np.flatnonzero(can_extend) + 1
        codes, arcs = pd.factorize(
            self.arc(prev_nodes[positions - 1], self.stream[positions])
        )
        parent, label = (part.astype(np.int32) for part in np.divmod(arcs, self.width))
        suffix = np.zeros(len(arcs), np.int32)
        suffix[codes] = prev_nodes[positions]
        key = self.key[parent] * _HASH_MULTIPLIERS[0]
        key = ((key ^ key >> np.uint64(32)) + hashes[label]) * _HASH_MULTIPLIERS[1]

        self.ending.append(np.zeros_like(prev_nodes))
        self.ending[-1][positions] = len(self.key) + codes
        self.parent = np.concatenate([self.parent, parent])
        self.suffix = np.concatenate([self.suffix, suffix])
        self.label = np.concatenate([self.label, label])
        self.key = np.concatenate([self.key, key & ~np.uint64(1)])
        self.level_starts.append(len(self.key))

    def arc(self, node: np.ndarray, token_id: np.ndarray) -> np.ndarray:
        """Encode each (node, next token) pair as a single integer."""
        return node.astype(np.int64) * self.width + token_id

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram in the texts selected by ``text_mask``."""
        token_mask = np.repeat(text_mask, self.lengths)
        return sum(
            np.bincount(nodes[1:][token_mask], minlength=len(self.key))
            for nodes in self.ending
        )

    def per_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, including its ``END`` token."""
        return np.add.reduceat(token_values, lengths_to_offsets(self.lengths)[:-1])


def _encode_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token ID stream, each text's token count, and each vocabulary entry's hash."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.combine_chunks().fill_null(""))
    )
    is_nonempty = pc.not_equal(token_lists.values, "")
    words = token_lists.values.filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty.to_numpy(zero_copy_only=False))[
        token_lists.offsets.to_numpy()
    ]
    vocabulary = [
        b"",
        *words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        np.insert(1 + words.indices.to_numpy(), offsets, END),
        np.diff(offsets) + 1,
        hashes,
    )


class BackoffAutomaton:
    """An automaton with contexts as states, n-grams seen in training as arcs, and log10 weights.

    A state with no arc for the next token follows its failure arc to the shorter context. The root
    has an add-one smoothed arc for every token, including unseen ones, so backoff always ends.
    """

    def __init__(
        self, ngrams: NGrams, counts: np.ndarray, root_mass: int, smoothing: Smoothing
    ):
        self.grams = ngrams
        backoff_mass = smoothing.reserve(counts)
        probability = (counts + 1) / root_mass
        for start, end in pairwise(ngrams.level_starts[1:]):
            context = ngrams.parent[start:end]
            suffix = ngrams.suffix[start:end]
            smoothed_counts = (
                counts[start:end] + backoff_mass[context] * probability[suffix]
            )
            probability[start:end] = smoothed_counts / (
                counts[context] + backoff_mass[context]
            )
        self.failure_weight = np.log10(backoff_mass / (counts + backoff_mass))

        arc_nodes = 1 + np.flatnonzero((counts[1:] > 0) | (ngrams.parent[1:] == ROOT))
        self.arcs = pd.Index(
            ngrams.arc(ngrams.parent[arc_nodes], ngrams.label[arc_nodes])
        )
        self.weight = np.log10(probability[arc_nodes])
        target = np.where(ngrams.label[arc_nodes] == END, 1 + END, arc_nodes)
        self.target = np.where(
            target >= ngrams.level_starts[-2], ngrams.suffix[target], target
        )

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance each state in place by one token and return the accumulated arc weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                self.grams.arc(states[pending], tokens[pending])
            )
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            weights[matched] += self.weight[arcs]
            states[matched] = self.target[arcs]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.grams.suffix[states[pending]]
        return weights

    def traverse(self) -> np.ndarray:
        """Compute the log-probability of every token in one left-to-right pass over the stream.

        Chunks of the stream are processed in lockstep. A state depends on at most ``order - 1``
        tokens, so each chunk starts that many tokens early to reach the correct initial state.
        """
        tokens = self.grams.stream[1:]
        warmup = self.grams.order - 1
        padded = np.pad(
            tokens, (warmup, -len(tokens) % _LANE_TOKENS), constant_values=END
        )
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(starts), ROOT)
        weights = [
            self.step(states, padded[starts + i]) for i in range(warmup + _LANE_TOKENS)
        ]
        return np.column_stack(weights[warmup:]).ravel()[: len(tokens)]
