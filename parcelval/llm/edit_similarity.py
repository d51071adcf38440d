"""An exact edit similarity check that avoids the quadratic distance computation for most pairs.

Long texts are encoded as UTF-32 so that substrings can be extracted without a scan from the start.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    concat,
    decode,
    encode,
    greatest,
    inline,
    instr,
    least,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
)

from parcelval.llm.columns import bound

_ANCHOR_LENGTH = 12
# Up to this length, computing the distance directly is cheaper than trying the fast paths.
SHORT_LENGTH = 64
_BYTES_PER_CHAR = 4
# Decoding strips one leading BOM, so prepend one to keep the substring intact.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def filter_similar_pairs(
    pairs: DataFrame, min_similarity: float, prefilter: Column | None = None
) -> DataFrame:
    """Return the pairs ``a``, ``b`` whose ``text_a`` and ``text_b`` meet ``min_similarity``.

    Pairs for which ``prefilter`` is false are dropped without comparing their texts.
    """
    is_match = is_similar(col("text_a"), col("text_b"), min_similarity)
    if prefilter is not None:
        is_match = prefilter & is_match
    # A filter would be pushed down below the shuffle that distributes the pairs across tasks.
    return pairs.select(inline(when(is_match, array(struct("a", "b")))))


def is_similar(a: Column, b: Column, min_similarity: float) -> Column:
    """Check whether ``1 - levenshtein / max_length``, in characters, meets ``min_similarity``."""
    return _is_within(
        a, b, max_edit_distance(greatest(F.length(a), F.length(b)), min_similarity)
    )


def max_edit_distance(max_length: Column, min_similarity: float) -> Column:
    """Return the largest distance that meets ``min_similarity``, given the longer text's length."""
    return (max_length * (1 - min_similarity) + 1e-9).cast("int")


def _is_within(a: Column, b: Column, limit: Column) -> Column:
    """Check whether the edit distance is at most ``limit``.

    Any edit script within the limit is sufficient, such as one that edits only the anchor gaps.
    """

    def check_pair(pair: Column) -> Column:
        a, b, limit = pair["a"], pair["b"], pair["limit"]
        is_short = F.length(a) <= SHORT_LENGTH
        stripped_within_limit = bound(
            _strip_common_affixes(a, b), lambda x: check_stripped(x["a"], x["b"], limit)
        )
        return when(is_short, _banded_levenshtein(a, b, limit) <= limit).otherwise(
            stripped_within_limit
        )

    def check_stripped(a: Column, b: Column, limit: Column) -> Column:
        max_length = greatest(_utf32_length(a), _utf32_length(b))
        return (
            (max_length <= limit)
            | ((max_length > SHORT_LENGTH) & _gap_edits_within_limit(a, b, limit))
            | (_banded_levenshtein(_text(a), _text(b), limit) <= limit)
        )

    return bound(_named_struct(a=a, b=b, limit=limit), check_pair)


def _strip_common_affixes(a: Column, b: Column) -> Column:
    """Return a struct of ``a`` and ``b`` as UTF-32 bytes, with common prefix and suffix removed."""

    def find_affix_length(pair: Column, is_suffix: bool) -> Column:
        min_length = least(_utf32_length(pair["a"]), _utf32_length(pair["b"]))

        def extend_match(matched: Column, power: Column) -> Column:
            step = call_function("shiftleft", lit(1), power)
            starts = {
                x: _utf32_length(pair[x]) - matched - step if is_suffix else matched
                for x in "ab"
            }
            chunk_a, chunk_b = (
                _utf32_substring(pair[x], starts[x], step) for x in "ab"
            )
            return when(
                (matched + step <= min_length) & (chunk_a == chunk_b), matched + step
            ).otherwise(matched)

        powers = sequence(log2(min_length + 1).cast("int"), lit(0))
        return aggregate(powers, lit(0), extend_match)

    def strip_affix(pair: Column, is_suffix: bool) -> Column:
        def drop_chars(length: Column) -> Column:
            start = lit(0) if is_suffix else length
            return _named_struct(
                **{
                    x: _utf32_substring(pair[x], start, _utf32_length(pair[x]) - length)
                    for x in "ab"
                }
            )

        return bound(find_affix_length(pair, is_suffix), drop_chars)

    encoded = _named_struct(a=encode(a, "UTF-32"), b=encode(b, "UTF-32"))
    return bound(
        bound(encoded, lambda pair: strip_affix(pair, False)),
        lambda x: strip_affix(x, True),
    )


def _gap_edits_within_limit(a: Column, b: Column, limit: Column) -> Column:
    """Check whether the gaps between anchors need at most ``limit`` edits in total.

    Anchors are fixed-length substrings of ``a`` that appear in ``b`` in the same order.
    """

    def deduct_gap_cost(state: Column, a_end: Column, b_end: Column) -> Column:
        gap_a = _text(_utf32_substring(a, state["i"], a_end - state["i"]))
        gap_b = _text(_utf32_substring(b, state["j"], b_end - state["j"]))
        return state["spare"] - _banded_levenshtein(gap_a, gap_b, state["spare"])

    def is_viable(state: Column, a_pos: Column) -> Column:
        # A wider gap costs about as much to compute as the full distance and is rarely conclusive.
        return (state["spare"] >= 0) & (
            a_pos - state["i"] <= limit + 3 * _ANCHOR_LENGTH
        )

    def match_anchor(state: Column, a_pos: Column) -> Column:
        def advance(b_pos: Column, budget: Column) -> Column:
            return _named_struct(
                i=a_pos + _ANCHOR_LENGTH, j=b_pos + _ANCHOR_LENGTH, spare=budget
            )

        def advance_past_gap(b_pos: Column) -> Column:
            next_state = advance(b_pos, deduct_gap_cost(state, a_pos, b_pos))
            return when(b_pos >= state["j"], next_state).otherwise(state)

        anchor = _utf32_substring(a, a_pos, _ANCHOR_LENGTH)
        is_contiguous_match = (a_pos == state["i"]) & (
            anchor == _utf32_substring(b, state["j"], _ANCHOR_LENGTH)
        )
        search_window = _utf32_substring(
            b, state["j"], 2 * (a_pos - state["i"]) + 3 * _ANCHOR_LENGTH
        )
        return (
            when(
                ~is_viable(state, a_pos) | (a_pos + _ANCHOR_LENGTH > _utf32_length(a)),
                state,
            )
            .when(is_contiguous_match, advance(state["j"], state["spare"]))
            .otherwise(
                bound(
                    state["j"] + instr(_text(search_window), _text(anchor)) - 1,
                    advance_past_gap,
                )
            )
        )

    def finish(state: Column) -> Column:
        return is_viable(state, _utf32_length(a)) & (
            deduct_gap_cost(state, _utf32_length(a), _utf32_length(b)) >= 0
        )

    anchor_positions = sequence(lit(0), _utf32_length(a), lit(_ANCHOR_LENGTH))
    return aggregate(
        anchor_positions,
        _named_struct(i=lit(0), j=lit(0), spare=limit),
        match_anchor,
        finish,
    )


def _banded_levenshtein(a: Column, b: Column, limit: Column) -> Column:
    """Return the Levenshtein distance if it is at most ``limit``, otherwise ``limit + 1``."""
    return pmod(call_function("levenshtein", a, b, limit), limit + 2)


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def _utf32_length(encoded: Column) -> Column:
    return shiftright(F.length(encoded), 2)


def _utf32_substring(encoded: Column, start: Column, length: Column | int) -> Column:
    return substring(encoded, start * _BYTES_PER_CHAR + 1, length * _BYTES_PER_CHAR)


def _text(encoded: Column) -> Column:
    return decode(concat(lit(_BYTE_ORDER_MARK), encoded), "UTF-32")
