"""Suffix array construction for one shard using SA-IS (Nong, Zhang and Chan, 2009), and its permuted LCP array."""

import numpy as np

_EMPTY = -1
# With fewer suffixes ready than this, a Python loop is faster than calling NumPy.
_VECTORIZE_THRESHOLD = 96


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of the suffixes of the byte array `text`, in lexicographic order."""
    return _sort_suffixes(np.append(text.astype(np.int16) + 1, np.int16(0)))[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end in a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    # A suffix is S-type if it sorts before the next one, and L-type otherwise. A run of equal symbols has one type.
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_s_type = np.append(
        (symbols[run_ends] < symbols[run_ends + 1]).repeat(
            np.diff(run_ends, prepend=-1)
        ),
        True,
    )
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    order = _induce_both(
        symbols, is_s_type, lms_positions[symbols[lms_positions].argsort(kind="stable")]
    )
    order = (is_lms.cumsum(dtype=np.int32) - 1)[order[is_lms[order]]]
    ranks = _rank_lms_substrings(symbols, lms_positions, order)
    if ranks.max() + 1 < len(ranks):
        order = _sort_suffixes(ranks)
    return _induce_both(symbols, is_s_type, lms_positions[order])


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sorted `order`."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    sizes = lengths[candidates]
    offsets = sizes.cumsum() - sizes
    positions = np.arange(sizes.sum()) + (starts[candidates] - offsets).repeat(sizes)
    is_mismatch = (
        symbols[positions]
        != symbols[
            positions + (starts[candidates - 1] - starts[candidates]).repeat(sizes)
        ]
    )
    is_new_rank = np.ones(len(order), bool)
    is_new_rank[candidates] = np.logical_or.reduceat(is_mismatch, offsets)
    ranks = np.empty(len(order), np.int32)
    ranks[order] = is_new_rank.cumsum() - 1
    return ranks


def _induce_both(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from `seeds` in a forward pass, then S-type suffixes from those in a backward pass."""
    forward_order = _induce(symbols, ~is_s_type, seeds)
    l_suffixes = forward_order[~is_s_type[forward_order]]
    should_induce = np.append(is_s_type[:-1], False)
    return _induce(
        symbols.max() - symbols,
        should_induce,
        np.append(l_suffixes[::-1], len(symbols) - 1),
    )[::-1]


def _induce(
    symbols: np.ndarray, should_induce: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return the induced suffixes merged with the sorted `seeds`, with the seeds last in each symbol's bucket.

    A single scan fills the buckets: each visited suffix writes its predecessor, if flagged in `should_induce`, to the
    next free slot of the predecessor's bucket. All suffixes before the first empty slot are already known, so they
    are processed as one batch.
    """
    alphabet_size = int(symbols.max()) + 1
    induced_counts, seed_counts = (
        np.bincount(symbols[selector], minlength=alphabet_size)
        for selector in (should_induce, seeds)
    )
    bucket_heads = (
        (induced_counts + seed_counts).cumsum() - induced_counts - seed_counts
    )
    size = induced_counts.sum() + len(seeds)
    slots = np.full(size + 1, _EMPTY, np.int32)
    slots[np.arange(len(seeds)) + induced_counts.cumsum()[symbols[seeds]]] = seeds
    predecessor_buckets = np.roll(np.where(should_induce, symbols, _EMPTY), 1)
    slot_view, head_view, bucket_view = map(
        memoryview, (slots, bucket_heads, predecessor_buckets)
    )

    cursor, lookahead = 0, _VECTORIZE_THRESHOLD
    while cursor < size:
        is_empty = slots[cursor : cursor + lookahead] == _EMPTY
        batch_size = int(is_empty.argmax()) or len(is_empty)
        lookahead = 4 * max(batch_size, _VECTORIZE_THRESHOLD)
        if batch_size < _VECTORIZE_THRESHOLD:
            batch_size = min(2 * _VECTORIZE_THRESHOLD, size - cursor)
            for suffix in slot_view[cursor : cursor + batch_size]:
                if (bucket := bucket_view[suffix]) != _EMPTY:
                    slot_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
        else:
            suffixes = slots[cursor : cursor + batch_size]
            buckets = predecessor_buckets.take(suffixes)
            selected = np.flatnonzero(buckets != _EMPTY)
            selected = selected[buckets[selected].argsort(kind="stable")]
            buckets = buckets[selected].astype(np.intp)
            ranks = np.arange(len(buckets))
            ranks[1:] -= np.maximum.accumulate(
                ranks[1:] * (buckets[1:] != buckets[:-1])
            )
            slots[bucket_heads[buckets] + ranks] = suffixes[selected] - 1
            np.add.at(bucket_heads, buckets, 1)
        cursor += batch_size
    return slots[:size]


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its sorted predecessor, in text order.

    If the same byte precedes both, the value is reducible: one less than that of the previous suffix. Only irreducible
    pairs are compared, eight bytes at a time (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    is_reducible = (
        (np.roll(text, 1) == text[predecessors - 1])
        & (predecessors > 0)
        & (predecessors < size)
    )
    is_reducible[:1] = False
    words = np.ndarray(size + 1, "<u8", text.tobytes() + bytes(8), strides=(1,))

    ends = np.zeros(size, np.int64)
    starts = np.flatnonzero(~is_reducible)
    pos, pred_pos = starts, predecessors[starts]
    while len(starts):
        diff_bits = words[pos] ^ words[pred_pos]
        matched_bytes = np.minimum(
            np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8,
            size - np.maximum(pos, pred_pos),
        )
        ends[starts] = pos + matched_bytes
        is_full_match = matched_bytes == 8
        starts = starts[is_full_match]
        pos = pos[is_full_match] + 8
        pred_pos = pred_pos[is_full_match] + 8
    return np.maximum.accumulate(ends) - np.arange(size)
