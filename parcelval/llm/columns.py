"""Column expressions over texts and vectors."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    crc32,
    forall,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """Split text into words, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def remove_lines(text: Column, line_indices: Column) -> Column:
    """Remove the lines at the zero-based ``line_indices``; a null array removes nothing."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    # The single-element array binds the lines to a lambda variable, so the text is split once.
    filtered_text = transform(array(split(text, "\n")), join_remaining_lines)[0]
    return when(size(line_indices) > 0, filtered_text).otherwise(text)


def fold(doc_id: Column, num_folds: int) -> Column:
    """Assign a document to a fold by hashing its ID, so folds stay stable as the corpus grows."""
    return crc32(doc_id.cast("string")) % num_folds


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-empty and all its elements are finite. Never null."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return coalesce((size(vector) > 0) & all_finite, lit(False))
