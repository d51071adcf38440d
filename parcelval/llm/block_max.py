"""Block-max inverted index for exact nearest neighbour search over sparse non-negative vectors."""

import numpy as np

from parcelval.llm.arrays import ranges


def build_index(
    example_ids: np.ndarray,
    terms: np.ndarray,
    weights: np.ndarray,
    term_count: int,
    block_size: int,
) -> dict[str, np.ndarray]:
    """Build an inverted index from (example ID, term, weight) postings.

    Consecutive example IDs form blocks. A run is the part of a term's posting list within one
    block, stored with its maximum weight. The index contains only plain arrays, so it can be
    broadcast to executors that do not have this package installed.
    """
    order = np.lexsort((example_ids, terms))
    example_ids = example_ids[order]
    terms = terms[order]
    weights = weights[order]
    blocks = example_ids // block_size
    starts = np.flatnonzero(
        (np.diff(terms, prepend=-1) != 0) | (np.diff(blocks, prepend=-1) != 0)
    )
    return {
        "examples": example_ids,
        "weights": weights,
        "run_starts": starts,
        "run_lengths": np.diff(starts, append=len(terms)),
        "run_blocks": blocks[starts],
        "run_maxima": np.maximum.reduceat(weights, starts),
        "first_runs": np.searchsorted(terms[starts], np.arange(term_count + 1)),
    }


def search_top_k(
    index: dict[str, np.ndarray], terms: np.ndarray, weights: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top k example IDs, their scores, and the number of postings read.

    Scores are dot products, and only positive scores qualify. Run maxima give an upper bound on
    the scores in each block. Blocks are scanned in descending order of that bound until no
    remaining block can reach the kth score. Ties go to the smaller example ID.
    """
    run_counts = index["first_runs"][terms + 1] - index["first_runs"][terms]
    runs = ranges(index["first_runs"][terms], run_counts)
    run_weights = np.repeat(weights, run_counts)
    run_blocks = index["run_blocks"][runs]
    upper_bounds = np.bincount(run_blocks, run_weights * index["run_maxima"][runs])
    pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

    top_ids = np.zeros(0, np.int64)
    top_scores = np.zeros(0)
    batch_size, postings_read = 2, 0
    while len(pending):
        block_mask = np.zeros(len(upper_bounds), bool)
        block_mask[pending[:batch_size]] = True
        run_mask = block_mask[run_blocks]
        lengths = index["run_lengths"][runs[run_mask]]
        postings = ranges(index["run_starts"][runs[run_mask]], lengths)
        partial_scores = (
            np.repeat(run_weights[run_mask], lengths) * index["weights"][postings]
        )
        scores = np.bincount(index["examples"][postings], partial_scores)
        candidates = np.flatnonzero(
            scores >= top_scores[-1] if len(top_ids) == k else scores > 0
        )

        top_ids = np.concatenate([top_ids, candidates])
        top_scores = np.concatenate([top_scores, scores[candidates]])
        top_indices = np.lexsort((top_ids, -top_scores))[:k]
        top_ids = top_ids[top_indices]
        top_scores = top_scores[top_indices]
        pending = pending[batch_size:]
        batch_size = 4 * batch_size
        postings_read = postings_read + len(postings)
        if len(top_ids) == k:
            pending = pending[upper_bounds[pending] >= top_scores[-1]]
    return top_ids, top_scores, postings_read
