"""Word shingles as 64-bit hashes, and pairwise overlap counts from their incidence matrices."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from tenantlens.llm.batches import (
    sliding_uint64_view,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    scrambled,
)

_HASH_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4D)
# A column shared by more than this fraction of a block's pairs is cheaper to multiply densely.
_DENSITY_THRESHOLD = 1 / 256
_DENSE_COLUMN_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 1 << 20


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `size` words, as sorted hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A text with fewer than
    `size` words produces one shingle, and a null or blank text produces none.
    """
    words, offsets = _word_hashes(
        [text or b"" for text in texts.cast(pa.binary()).to_pylist()]
    )
    shingles = _hash_shingles(words, size) if len(words) >= size else words
    sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < size:
            sets.append(_hash_shingles(words[start:stop], stop - start))
        else:
            doc_shingles = np.sort(shingles[start : stop - size + 1])
            sets.append(doc_shingles[run_starts(doc_shingles)])
    return sets


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the shingles that each left set shares with each right set.

    This computes `L @ R.T` for the two incidence matrices, accumulated column by column.
    Sparse columns enumerate their pairs directly, and dense columns are multiplied in blocks.
    """
    sides = [flatten_lists(sets) for sets in (left, right)]
    shingles, shingle_ids = np.unique(
        np.concatenate([side[0] for side in sides]), return_inverse=True
    )
    columns = np.split(shingle_ids, [len(sides[0][0])])
    rows = [np.repeat(np.arange(len(lengths)), lengths) for _, lengths in sides]
    left_counts, right_counts = (
        np.bincount(side, minlength=len(shingles)) for side in columns
    )
    shape = (len(left), len(right))
    is_dense = left_counts * right_counts > _DENSITY_THRESHOLD * shape[0] * shape[1]
    overlaps = np.zeros(shape, np.int64)

    block_width = _DENSE_COLUMN_BATCH_SIZE**2 // max(1, *shape)
    dense_columns = [
        np.where(is_dense, np.cumsum(is_dense) - 1, -1)[side] for side in columns
    ]
    for start, stop in pairwise(
        [*range(0, is_dense.sum(), block_width), is_dense.sum()]
    ):
        blocks = [np.zeros((height, stop - start), np.float32) for height in shape]
        for block, row, column in zip(blocks, rows, dense_columns, strict=True):
            in_block = (column >= start) & (column < stop)
            block[row[in_block], column[in_block] - start] = 1
        overlaps += (blocks[0] @ blocks[1].T).astype(np.int64)

    match_counts = np.where(is_dense, 0, right_counts)[columns[0]]
    if match_counts.any():
        rows_by_column = rows[1][np.argsort(columns[1])]
        column_starts = lengths_to_offsets(right_counts)
        batch_starts = run_starts(np.cumsum(match_counts) // _PAIR_BATCH_SIZE)
        for start, stop in pairwise([*batch_starts, len(match_counts)]):
            counts = match_counts[start:stop]
            right_rows = rows_by_column[
                concat_ranges(column_starts[columns[0][start:stop]], counts)
            ]
            flat_indices = (
                np.repeat(rows[0][start:stop], counts) * shape[1] + right_rows
            )
            overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
                shape
            )
    return overlaps


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes for all texts, and each text's offset into it."""
    padding = b" " * 7
    joined = b" ".join([padding, *texts, padding]).lower()
    data = np.frombuffer(joined, np.uint8)
    uint64_view = sliding_uint64_view(joined)
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = (ends - starts).astype(np.uint64)
    # The first and last eight bytes fully cover any word of up to sixteen bytes.
    unused_bits = 64 - 8 * np.minimum(lengths, 8)
    hashes = (
        scrambled(uint64_view[starts] << unused_bits >> unused_bits)
        + lengths * _HASH_MULTIPLIER
    )
    hashes = scrambled(scrambled(hashes) ^ uint64_view[ends - 8] >> unused_bits)
    long_words = np.flatnonzero(lengths > 16)
    spans = zip(starts[long_words].tolist(), ends[long_words].tolist(), strict=True)
    hashes[long_words] = np.array(
        [xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in spans], np.uint64
    )
    return hashes, np.searchsorted(
        starts, 8 + lengths_to_offsets([len(text) + 1 for text in texts])
    )


def _hash_shingles(words: np.ndarray, size: int) -> np.ndarray:
    num_shingles = len(words) - size + 1
    hashes = words[:num_shingles]
    for offset in range(1, size):
        hashes = hashes * _HASH_MULTIPLIER + words[offset : offset + num_shingles]
    return hashes.view(np.int64)
