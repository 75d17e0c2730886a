"""Word vectors by random indexing, and document vectors pooled from them.

Every token has a sparse random *index vector*. Its *context vector* is the sum of the index vectors
of its neighbours over the whole corpus, rotated in opposite directions for left and right
neighbours. Tokens that occur in similar contexts therefore get similar vectors.

Tokens are words, runs of symbols and line breaks. They are hashed to a fixed number of buckets, so
the table has the same size for any corpus and every token has a vector. Uppercase words, numbers
and symbols use separate bucket ranges, so a rare token only collides with tokens of the same type.

The method is from Sahlgren, Holst and Kanerva, "Permutations as a Means to Encode Order in Word
Space" (2008).
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.llm.batches import (
    sliding_uint64_view,
    limit_arrow_batch_size,
    run_starts,
    scrambled,
    slice_batches,
)
from tenantlens.llm.corpus import sanitized_text

_SIGNS = (1, -1, 1, -1)
# Bytes of text per batch, chosen so that the working arrays fit in the CPU cache.
_CACHED_BYTES = 256 << 10

# A token is a run of bytes of one class. Documents are delimited by a byte invalid in UTF-8.
_SEPARATOR_BYTE = b"\xff"
_SPACE, _BREAK, _SYMBOL, _WORD, _BORDER = range(5)
_BYTE_CLASSES = np.full(256, _WORD, np.uint8)
_BYTE_CLASSES[: ord(" ") + 1] = _SPACE
_BYTE_CLASSES[ord("\n")] = _BREAK
_BYTE_CLASSES[list(string.punctuation.encode())] = _SYMBOL
_BYTE_CLASSES[ord(_SEPARATOR_BYTE)] = _BORDER

# Maps a token's last byte to its bucket range as (start, size), in sixteenths of the table.
_SIXTEENTHS = np.tile([3, 13], (256, 1))
_SIXTEENTHS[list(string.ascii_uppercase.encode())] = 0, 1
_SIXTEENTHS[list(string.digits.encode())] = 1, 1
_SIXTEENTHS[_BYTE_CLASSES != _WORD] = 2, 1


class WordVectors(NamedTuple):
    """An embedding table with one unit context vector per bucket, or zeros if it has none."""

    table: np.ndarray

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return one pooled feature vector per text, all zeros if the text has no tokens.

        The features are the mean token vector, the mean over distinct buckets (which exposes small
        amounts of noise in long texts), and the log count behind each mean. Since means ignore
        order, the last feature is the fraction of tokens that repeat one of the previous two.
        """
        rows = []
        for batch in slice_batches([pa.record_batch({"text": texts})], _CACHED_BYTES):
            tokens = hash_tokens(batch["text"], len(self.table))
            documents = np.split(tokens, np.flatnonzero(tokens < 0))[1:]
            rows += [self._pool(doc_tokens[1:]) for doc_tokens in documents]
        return np.array(rows, np.float32).reshape(
            len(texts), 2 * self.table.shape[1] + 3
        )

    def _pool(self, tokens: np.ndarray) -> np.ndarray:
        distinct, counts = np.unique(tokens, return_counts=True)
        weights = np.array([counts, np.ones_like(counts)], np.float32)
        totals = weights.sum(axis=1)
        means = weights @ self.table[distinct] / np.maximum(totals, 1)[:, None]
        num_repeats = np.count_nonzero(
            (tokens[2:] == tokens[1:-1]) | (tokens[2:] == tokens[:-2])
        )
        return np.concatenate(
            [*means, np.log1p(totals), [num_repeats / max(len(tokens), 1)]]
        )


def fit_word_vectors(
    docs: DataFrame, buckets: int = 1 << 15, dimensions: int = 64
) -> WordVectors:
    """Fit word vectors on the full `text` of every document, ignoring null and empty texts.

    Each task pre-aggregates its partition, so it shuffles at most one table. The sums are integers,
    so the result does not depend on the partitioning.
    """
    if buckets < 16 or buckets % 16 or dimensions < len(_SIGNS):
        raise ValueError("buckets must be a multiple of 16, and dimensions at least 4.")
    limit_arrow_batch_size(docs.sparkSession)
    dim_cols = [f"d{dim}" for dim in range(dimensions)]

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((buckets, dimensions), np.int64)
        positions = index_vector_positions(buckets, dimensions)
        right_shifted = (positions + 1) % dimensions
        left_shifted = (positions - 1) % dimensions
        for batch in slice_batches(batches, _CACHED_BYTES):
            tokens = hash_tokens(batch["text"], buckets)
            is_bigram = (tokens[:-1] >= 0) & (tokens[1:] >= 0)
            left = tokens[:-1][is_bigram]
            right = tokens[1:][is_bigram]
            for targets, neighbours, shifted in (
                (left, right, right_shifted),
                (right, left, left_shifted),
            ):
                for sign, dims in zip(_SIGNS, shifted, strict=True):
                    np.add.at(
                        sums.reshape(-1), targets * dimensions + dims[neighbours], sign
                    )
        used_buckets = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [used_buckets, *sums[used_buckets].T], ["bucket", *dim_cols]
        )

    totals = (
        docs.select(sanitized_text().alias("text"))
        .mapInArrow(
            sum_context_vectors,
            ", ".join(f"{name} long" for name in ["bucket", *dim_cols]),
        )
        .groupBy("bucket")
        .agg(*map(F.sum, dim_cols))
        .toArrow()
    )
    used_buckets, *columns = (column.to_numpy() for column in totals.columns)
    table = np.zeros((buckets, dimensions))
    table[used_buckets] = np.column_stack(columns)
    norms = np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    return WordVectors((table / norms).astype(np.float32))


def index_vector_positions(buckets: int, dimensions: int) -> np.ndarray:
    """Return the non-zero positions of each bucket's index vector, one row per `_SIGNS` entry."""
    hashes = scrambled(np.arange(1, buckets * dimensions + 1, dtype=np.uint64))
    return np.argsort(hashes.reshape(buckets, dimensions), axis=1)[
        :, : len(_SIGNS)
    ].T.copy()


def hash_tokens(texts: pa.Array, buckets: int) -> np.ndarray:
    """Return the hash bucket of every token in order, with a -1 sentinel before each text."""
    separator = b" %b " % _SEPARATOR_BYTE
    joined = separator.join([b"", *texts.cast(pa.binary()).to_pylist()]) + b" " * 8
    data = np.frombuffer(joined, np.uint8)
    classes = np.frombuffer(joined.translate(_BYTE_CLASSES.tobytes()), np.uint8)
    boundaries = run_starts(classes)
    token_runs = np.flatnonzero(classes[boundaries] != _SPACE)
    starts = boundaries[token_runs]
    stops = boundaries[token_runs + 1]

    # Hash each token by its length and its first and last eight lower-cased bytes.
    lower_view = sliding_uint64_view(joined.lower())
    lengths = (stops - starts).astype(np.uint64)
    unused_bits = (8 - np.minimum(lengths, 8)) * 8
    head = lower_view[starts] << unused_bits
    tail = lower_view[np.maximum(starts, stops - 8)] << unused_bits
    hashes = (scrambled(scrambled(head + lengths) ^ tail) >> 32).astype(np.int64)
    range_start, range_size = (_SIXTEENTHS.T * (buckets // 16))[:, data[stops - 1]]
    return np.where(
        classes[starts] == _BORDER, -1, range_start + (hashes * range_size >> 32)
    )
