"""Non-Spark reference implementation of line normalization, fingerprints and edit similarity."""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from parcelval.llm.arrays import to_binary_array, lengths_to_offsets, ranges

_NUM_VOTING_GRAMS = 3
# Each n-gram size applies to pairs whose longer line has a length in this range. Short n-grams
# tolerate edits in short lines, while long ones distinguish long lines in the same language.
_GRAM_SIZES = {2: (1, 24), 3: (1, 56), 4: (25, 120), 6: (121, 1600), 8: (1601, np.inf)}
# Approximate number of candidate n-grams per MinHash sample. Larger hashes are skipped because
# they are almost never the minimum.
_NUM_CANDIDATES = 2
# The leading n-grams are always candidates, so even a highly repetitive line has some.
_FIRST_GRAMS = 10
_SPACE, _LINE_FEED = b" \n"
_MAX_UINT32 = np.uint32(2**32 - 1)
# Odd multipliers for mixing 32-bit hashes.
_HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35)


class NormalizedLines:
    """Lowercased lines with each run of punctuation and whitespace collapsed to one space.

    Lines without words are dropped. For each remaining line, ``rows`` holds the index of its
    source text, ``numbers`` its line number in that text, and ``lengths`` its character count.
    """

    def __init__(self, texts: Sequence[str]):
        # Wrap each line in a line feed and a space, which act as boundary markers in the n-grams.
        joined = "\n".join(["", *texts, ""]).replace("\n", " \n")
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        char_map = np.bincount(code_points).astype(np.uint32)
        char_map[char_map > 0] = [
            _normalize_char(chr(code_point)) for code_point in np.flatnonzero(char_map)
        ]
        code_points = char_map[code_points]
        self._points = code_points[1:][
            (code_points[1:] != _SPACE) | (code_points[:-1] > _SPACE)
        ]

        line_breaks = np.flatnonzero(self._points == _LINE_FEED)
        non_empty = np.flatnonzero(np.diff(line_breaks) > 1)
        text_offsets = lengths_to_offsets([text.count("\n") + 1 for text in texts])
        self._starts = line_breaks[non_empty]
        self.lengths = np.diff(line_breaks)[non_empty] - 2
        self.rows = text_offsets.searchsorted(non_empty, side="right") - 1
        self.numbers = non_empty - text_offsets[self.rows]

    def texts(self) -> list[str]:
        joined = self._points.tobytes().decode("utf-32-le")
        starts = self._starts + 1
        return [
            joined[start:end]
            for start, end in zip(starts.tolist(), (starts + self.lengths).tolist())
        ]

    def hashes(self) -> np.ndarray:
        digests = (xxhash.xxh64_intdigest(text.encode(), 42) for text in self.texts())
        return np.fromiter(digests, np.uint64).view(np.int64)

    def fingerprints(self, num_blocks: int, min_similarity: float) -> pa.Array:
        """Return each line's fingerprints as bytes, one per n-gram size at which it could match.

        This guarantees that two potentially similar lines share at least one n-gram size.
        """
        min_lengths, max_lengths = np.array([*_GRAM_SIZES.values()]).T
        lengths = self.lengths[:, None]
        applicable = (lengths >= min_lengths * min_similarity - 1e-9) & (
            lengths <= max_lengths
        )
        line_indices, size_indices = np.nonzero(applicable)
        fingerprints = np.zeros((len(line_indices), num_blocks), np.uint32)
        for size_idx, ngram_size in enumerate(_GRAM_SIZES):
            if len(selected_lines := line_indices[size_indices == size_idx]):
                samples = self._samples(
                    selected_lines, ngram_size, _NUM_VOTING_GRAMS * num_blocks
                )
                a, b, c = samples.reshape(_NUM_VOTING_GRAMS, num_blocks, -1)
                fingerprints[size_indices == size_idx] = (a & b | a & c | b & c).T
        return to_binary_array(
            fingerprints.ravel(),
            lengths_to_offsets(applicable.sum(axis=1)) * num_blocks,
        )

    def _samples(
        self, line_indices: np.ndarray, ngram_size: int, num_bins: int
    ) -> np.ndarray:
        """Return MinHash samples of the lines' n-grams, with one row per bin.

        Each n-gram hashes to one bin and is considered for another only if that bin is empty.
        This keeps a line's samples from repeating the same n-gram.
        """
        hashes, starts = self._contenders(
            line_indices, ngram_size, _NUM_CANDIDATES * num_bins
        )
        bin_mins = np.full((num_bins, len(line_indices)), _MAX_UINT32)
        line_positions = np.repeat(
            np.arange(len(line_indices)), np.diff(starts, append=len(hashes))
        )
        np.minimum.at(
            bin_mins.ravel(),
            hashes % num_bins * len(line_indices) + line_positions,
            hashes,
        )
        factors = _mix_hashes(np.arange(1, num_bins + 1, dtype=np.uint32)) | 1
        mixed_hashes = _mix_hashes(hashes)
        fallback_mins = [
            np.minimum.reduceat(mixed_hashes * factor, starts) for factor in factors
        ]
        return _mix_hashes(
            np.where(bin_mins < _MAX_UINT32, bin_mins, fallback_mins) + factors[:, None]
        )

    def _contenders(
        self, line_indices: np.ndarray, ngram_size: int, target_count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate (smallest and leading) n-gram hashes and each line's offset."""
        widths = self.lengths[line_indices] + 2
        code_points = self._points[ranges(self._starts[line_indices], widths)]
        offsets = lengths_to_offsets(widths)
        hashes = code_points.copy()
        for shift in range(1, ngram_size):
            hashes *= _HASH_MULTIPLIERS[0]
            hashes[:-shift] += code_points[shift:]
        hashes = _mix_hashes(hashes)
        thresholds = np.minimum(
            target_count / widths * _MAX_UINT32, _MAX_UINT32
        ).astype(np.uint32)
        is_candidate = hashes <= np.repeat(thresholds, widths)
        ngram_counts = np.maximum(widths - ngram_size + 1, 1)
        is_candidate[ranges(offsets[:-1], np.minimum(ngram_counts, _FIRST_GRAMS))] = (
            True
        )
        is_candidate[ranges(offsets[:-1] + ngram_counts, widths - ngram_counts)] = False
        positions = np.flatnonzero(is_candidate)
        return hashes[positions], positions.searchsorted(offsets[:-1])


def _normalize_char(character: str) -> int:
    is_kept = character == "\n" or unicodedata.category(character)[0] in "LMNS"
    return ord(character.lower()[0]) if is_kept else _SPACE


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    for factor in _HASH_MULTIPLIERS[1:]:
        hashes = (hashes ^ hashes >> 15) * factor
    return hashes ^ hashes >> 16


def is_similar(a: str, b: str, min_similarity: float) -> bool:
    return distance(a, b) <= int(max(len(a), len(b)) * (1 - min_similarity) + 1e-9)


def distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance with Myers' bit-parallel algorithm.

    Two bit vectors hold the positive and negative vertical deltas of the current column.
    """
    char_masks: dict[str, int] = {}
    for row, character in enumerate(a):
        char_masks[character] = char_masks.get(character, 0) | 1 << row
    row_mask = (1 << len(a)) - 1
    vertical_pos, vertical_neg = row_mask, 0
    for character in b:
        match_mask = char_masks.get(character, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = (
            vertical_neg | (row_mask ^ (diagonal_zero | vertical_pos))
        ) << 1 | 1
        vertical_pos = (
            (vertical_pos & diagonal_zero) << 1
            | (row_mask ^ (diagonal_zero | horizontal_pos))
        ) & row_mask
        vertical_neg = horizontal_pos & diagonal_zero & row_mask
    return len(b) + vertical_pos.bit_count() - vertical_neg.bit_count()
