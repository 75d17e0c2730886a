"""Suffix array construction by induced sorting (SA-IS), and the permuted LCP array, for one shard.

SA-IS is from Nong, Zhang and Chan, "Two Efficient Algorithms for Linear Time Suffix Array
Construction" (2011). The LCP method is from Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009).
"""

import numpy as np

from tenantlens.llm.batches import (
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

# Below this many suffixes, a scalar loop is faster than vectorised induction.
_VECTORIZE_THRESHOLD = 160
_COMPARISON_BATCH_SIZE = 1 << 18


def suffix_array(data: bytes) -> np.ndarray:
    """Return the start offsets of all suffixes of `data`, in lexicographic order of the suffixes."""
    if not data:
        return np.zeros(0, np.int32)
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = np.frombuffer(data, np.uint8).astype(np.int16) + 1
    return _sort_suffixes(symbols, 257)[1:]


def permuted_lcp_array(data: bytes, order: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor in `order`, by text position.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining, irreducible values are computed by comparing bytes.
    """
    size = len(data)
    values = np.frombuffer(data, np.uint8)
    positions = np.arange(size, dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    in_bounds = (positions > 0) & (predecessors > 0) & (predecessors < size)
    irreducible = np.flatnonzero(
        ~in_bounds | (np.roll(values, 1) != values[predecessors - 1])
    )
    ends = np.zeros(size, np.int32)
    ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(ends) - positions


def _sort_suffixes(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Sort the suffixes of a string terminated by a unique 0 sentinel."""
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]).astype(np.int32) + 1
    ranks = _rank_lms_substrings(
        symbols,
        lms_positions,
        _induced_sort(symbols, alphabet_size, is_s_type, lms_positions),
    )
    num_distinct = int(ranks.max()) + 1
    if num_distinct == len(ranks):
        sorted_lms = np.empty_like(lms_positions)
        sorted_lms[ranks] = lms_positions
    else:
        reduced = ranks.astype(np.int16 if num_distinct < 1 << 15 else np.int32)
        sorted_lms = lms_positions[_sort_suffixes(reduced, num_distinct)]
    return _induced_sort(symbols, alphabet_size, is_s_type, sorted_lms)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next). A run of equal symbols shares one type."""
    runs = run_starts(symbols)
    is_s_run = np.append(np.diff(symbols[runs]) > 0, True)
    return np.repeat(is_s_run, np.diff(runs, append=len(symbols)))


def _induced_sort(
    symbols: np.ndarray,
    alphabet_size: int,
    is_s_type: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Place the leftmost S-type (LMS) suffixes, then induce the L-type and the S-type ones."""
    bucket_sizes = np.bincount(symbols, minlength=alphabet_size)
    starts = lengths_to_offsets(bucket_sizes)
    lms_counts = np.bincount(symbols[lms_positions], minlength=alphabet_size)
    # Suffix 0 induces nothing, so 0 can also mark an empty slot.
    order = np.zeros(len(symbols), np.int32)
    order[concat_ranges(starts[1:] - lms_counts, lms_counts)] = lms_positions[
        np.argsort(symbols[lms_positions], kind="stable")
    ]

    targets = np.full(len(symbols), -1, symbols.dtype)
    targets[1:] = np.where(is_s_type[:-1], -1, symbols[:-1])
    _induce_pass(order, targets, bucket_sizes)
    # Reverse the array and the alphabet to reuse the same routine for the right-to-left pass.
    order = order[::-1].copy()
    targets[1:] = np.where(is_s_type[:-1], alphabet_size - 1 - symbols[:-1], -1)
    _induce_pass(order, targets, bucket_sizes[::-1])
    return order[::-1]


def _induce_pass(
    order: np.ndarray, targets: np.ndarray, bucket_sizes: np.ndarray
) -> None:
    """Scan `order` left to right, adding suffix i - 1 to bucket `targets[i]` unless that is -1."""
    starts = lengths_to_offsets(bucket_sizes)
    heads = starts[:-1].copy()
    order_view = memoryview(order)
    targets_view = memoryview(targets)
    heads_view = memoryview(heads)

    def induce_scalar(start: int, stop: int) -> None:
        for suffix in order_view[start:stop]:
            bucket = targets_view[suffix]
            if bucket >= 0:
                head = heads_view[bucket]
                order_view[head] = suffix - 1
                heads_view[bucket] = head + 1

    def induce_vectorized(start: int, stop: int) -> None:
        buckets = targets[order[start:stop]]
        by_bucket = np.argsort(buckets, kind="stable")[np.count_nonzero(buckets < 0) :]
        buckets = buckets[by_bucket]
        group_starts = run_starts(buckets)
        unique_buckets = buckets[group_starts]
        counts = np.diff(group_starts, append=len(buckets))
        order[concat_ranges(heads[unique_buckets], counts)] = (
            order[start:stop][by_bucket] - 1
        )
        heads[unique_buckets] += counts

    cursor = 0
    for bucket in np.flatnonzero(bucket_sizes >= _VECTORIZE_THRESHOLD).tolist():
        induce_scalar(cursor, starts[bucket])
        cursor = int(starts[bucket])
        # A run of equal symbols appends to its own bucket, so loop until the head stops advancing.
        while (head := heads_view[bucket]) > cursor:
            (
                induce_vectorized
                if head - cursor >= _VECTORIZE_THRESHOLD
                else induce_scalar
            )(cursor, head)
            cursor = head
        induce_vectorized(cursor, starts[bucket + 1])
        cursor = starts[bucket + 1]
    induce_scalar(cursor, len(order))


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive LMS positions. Equal substrings share a rank."""
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices[order]
    lms_order = lms_order[lms_order >= 0]
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]

    same_length = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    positions = concat_ranges(starts[same_length], lengths[same_length])
    prev_positions = positions + np.repeat(
        starts[same_length - 1] - starts[same_length], lengths[same_length]
    )
    is_new = np.ones(len(lms_order), bool)
    is_new[same_length] = np.logical_or.reduceat(
        symbols[positions] != symbols[prev_positions],
        lengths_to_offsets(lengths[same_length])[:-1],
    )
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


def _common_prefix_lengths(
    data: bytes, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing blocks of increasing size."""
    uint64_view = sliding_uint64_view(data + bytes(8))
    max_lengths = len(data) - np.maximum(left_starts, right_starts)
    lengths = np.zeros(len(left_starts), np.int64)
    pending, width = np.arange(len(left_starts)), 1
    while len(pending):
        offsets = lengths[pending, None] + 8 * np.arange(width)
        left, right = (
            np.minimum(starts[pending, None] + offsets, len(data))
            for starts in (left_starts, right_starts)
        )
        differences = uint64_view[left] ^ uint64_view[right]
        first_mismatch = (differences != 0).argmax(axis=1)
        difference = differences[np.arange(len(pending)), first_mismatch]
        equal_bytes = np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        lengths[pending] += np.where(
            difference == 0, 8 * width, 8 * first_mismatch + equal_bytes
        )
        pending = pending[(difference == 0) & (lengths[pending] < max_lengths[pending])]
        width = max(1, min(2 * width, _COMPARISON_BATCH_SIZE // max(1, len(pending))))
    return np.minimum(lengths, max_lengths)
