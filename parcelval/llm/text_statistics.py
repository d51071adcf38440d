"""Per-text and per-line statistics for a batch of texts."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from parcelval.llm.arrays import flatten_bytes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = (
    *(
        "constant",
        "words",
        "word_length",
        "ends_sentence",
        "is_copy",
        "repeats",
        "stutters",
    ),
    *("punctuation", "symbols", "exclamations", "capitals", "digits"),
)

_WINDOW_WORDS = 3
# A byte listed in several classes is assigned to the last. "trailers" are UTF-8 continuation bytes.
_BYTE_CLASSES = {
    "spaces": string.whitespace.encode(),
    "trailers": bytes(range(0x80, 0xC0)),
    "punctuation": string.punctuation.encode(),
    "symbols": b"#*$%&|<>",
    "exclamations": b"!?",
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
}


class TextStatistics:
    """Statistics for the non-blank lines in a batch of texts.

    ``rows`` holds the index of each line's text, and ``numbers`` its line number within that text.
    Words are delimited by ASCII whitespace. Null texts are treated as empty.
    """

    def __init__(self, texts: pa.Array):
        self._size = len(texts)
        lines = pc.split_pattern(texts.fill_null(""), "\n")
        trimmed = pc.ascii_trim_whitespace(lines.values)
        nonblank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
        trimmed = trimmed.take(nonblank_indices)
        self.rows = pc.list_parent_indices(lines).to_numpy()[nonblank_indices]
        self.numbers = nonblank_indices - lines.offsets.to_numpy()[self.rows]

        words = pc.ascii_split_whitespace(trimmed)
        line_ids = pc.list_parent_indices(words).to_numpy()
        word_ids = _dictionary_encode(words.values)
        repeats_previous = (np.diff(word_ids, prepend=-1) == 0) & (
            np.diff(line_ids, prepend=-1) == 0
        )
        line_keys = pd.Index(
            self.rows << 32 | _dictionary_encode(lines.values)[nonblank_indices]
        )
        self._counts = _byte_counts(trimmed) | {
            "words": pc.list_value_length(words).to_numpy(),
            "is_copy": line_keys.duplicated(),
            "repeats": np.bincount(
                line_ids, _in_repeated_window(self.rows[line_ids], word_ids)
            ),
            "stutters": np.bincount(line_ids, repeats_previous),
        }
        self.characters = (
            self._counts["bytes"] - self._counts["spaces"] - self._counts["trailers"]
        )

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, line_values, self._size).astype(np.int64)

    def counts(self) -> dict[str, np.ndarray]:
        """Return the ``COUNTS`` for each text."""
        stats = self._counts
        per_line = (
            stats["words"],
            self.characters,
            stats["symbols"],
            stats["is_copy"],
            stats["repeats"],
        )
        return dict(zip(COUNTS, map(self.per_text, per_line), strict=True))

    def features(self) -> np.ndarray:
        """Return the ``FEATURES`` for each line. Square roots amplify small character ratios."""
        stats = self._counts
        word_counts = self._counts["words"]
        values = stats | {
            name: np.sqrt(stats[name] / self.characters) for name in _BYTE_CLASSES
        }
        values |= {name: stats[name] / word_counts for name in ("repeats", "stutters")}
        values |= {
            "words": np.log(word_counts),
            "word_length": np.log(self.characters / word_counts),
        }
        values["constant"] = np.ones(len(word_counts))
        return np.column_stack([values[name] for name in FEATURES])


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _byte_counts(lines: pa.Array) -> dict[str, np.ndarray]:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values(), 1):
        class_lookup[list(members)] = class_id
    data, offsets = flatten_bytes(lines)
    class_ids = np.frombuffer(data.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(class_ids != 0)
    bin_offsets = np.repeat(
        np.arange(len(lines)) * len(_BYTE_CLASSES),
        np.diff(positions.searchsorted(offsets)),
    )
    counts = np.bincount(
        bin_offsets + class_ids[positions] - 1,
        minlength=len(lines) * len(_BYTE_CLASSES),
    )
    line_stats = {
        "bytes": np.diff(offsets),
        "ends_sentence": np.isin(data[offsets[1:] - 1], [*b".!?"]),
    }
    return line_stats | dict(
        zip(_BYTE_CLASSES, counts.reshape(-1, len(_BYTE_CLASSES)).T, strict=True)
    )


def _in_repeated_window(text_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs at least twice in their text."""
    starts = np.flatnonzero(
        text_ids[_WINDOW_WORDS - 1 :] == text_ids[: 1 - _WINDOW_WORDS]
    )
    ngram_ids = text_ids[starts]
    for offset in range(_WINDOW_WORDS):
        ngram_ids = pd.factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])[
            0
        ]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(_WINDOW_WORDS)
    ] = True
    return is_covered
