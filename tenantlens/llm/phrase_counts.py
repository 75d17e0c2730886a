"""Exact per-language counts of words and of frequent bigrams and trigrams.

Each task counts sliding three-word windows in a HAT-trie, so a bigram's count is the sum of its
subtree. When the memory limit is reached, the subtrees are spilled as sorted runs, partitioned by
their two-word prefix. Each partition then merges its runs and drops infrequent phrases.
Word ids are local to a task. Runs store the words themselves, so no shared vocabulary is needed
and hash collisions cannot affect the counts.

Only a prefix of two common words can cause skew. Its subtree is also partitioned by the third
word, and Spark sums the partial counts.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tenantlens.llm.batches import to_list_array, run_starts, scrambled, slice_batches
from tenantlens.llm.hat_trie import DEPTH, HatTrie, ids_at, packed

# Phrases never span these characters.
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"

# Sentinel token that marks the end of a segment. Its word id is 0.
_END_TOKEN = "."
_NORMALIZATION_TABLE = bytes(
    ord(_END_TOKEN) if byte in SEGMENT_DELIMITERS else byte
    for byte in bytes(range(256)).lower()
)
_WORD_BATCH_SIZE = 1 << 18
_WINDOW_BATCH_SIZE = 1 << 16
_MAX_TASK_WORDS = 1 << 19
_PHRASES_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()}
)


class MemoryLimits(NamedTuple):
    """Limits on per-task memory usage. They do not affect the resulting counts.

    A task spills at `trie_slots` slots, a prefix partition covers about `partition_words` words
    of the corpus, and the `common_words` most frequent words are broadcast to every task.
    """

    trie_slots: int = 3 << 20
    partition_words: int = 1 << 19
    common_words: int = 1024


def count_words(texts: DataFrame) -> DataFrame:
    """Return (lang, phrase, count) for every word in `texts`. Requires non-null lang and text."""

    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(
            ["lang", "phrase"], use_threads=False
        )
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns(_PHRASES_SCHEMA.names)
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for lang, tokens in _tokenize_batches(batches):
            words, counts = pc.value_counts(tokens).flatten()
            buffer.append(
                pa.table(
                    [pa.repeat(lang, len(words)), words, counts], schema=_PHRASES_SCHEMA
                )
            )
            if (buffered_rows := buffered_rows + len(words)) > 2 * _MAX_TASK_WORDS:
                yield from aggregate_counts(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield from aggregate_counts(buffer)

    return _sum_phrase_counts(
        texts.mapInArrow(count_partition, "lang string, phrase string, count long")
    ).where(col("phrase") != _END_TOKEN)


def count_phrases(
    texts: DataFrame,
    word_counts: DataFrame,
    min_count: int,
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Return (lang, phrase, count) for phrases that occur at least `min_count` times.

    `word_counts` is the output of `count_words`.
    """
    spark = texts.sparkSession
    min_partitions = math.ceil(
        (word_counts.agg(F.sum("count")).first()[0] or 0) / limits.partition_words
    )
    # Use several prefix partitions per task to even out the imbalance from hash partitioning.
    num_partitions = max(
        min_partitions, 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    top_words = word_counts.orderBy(desc("count"), "phrase").limit(limits.common_words)
    common_words_bc = spark.sparkContext.broadcast(
        {row.phrase for row in top_words.collect()}
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _WindowCounter()
        for lang, tokens in _tokenize_batches(batches):
            for start in range(0, len(tokens), _WORD_BATCH_SIZE):
                counter.add(lang, tokens[start : start + _WORD_BATCH_SIZE + DEPTH - 1])
                if counter.is_full(limits.trie_slots):
                    yield from counter.spill(num_partitions, common_words_bc.value)
        yield from counter.spill(num_partitions, common_words_bc.value)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (run for batch in batches for run in zip(*batch.columns, strict=True))
        for (_, lang), group in groupby(runs, lambda run: run[:2]):
            merged = _merge_runs((run[2:] for run in group), 2 * limits.partition_words)
            phrases, counts = merged.frequent(min_count, common_words_bc.value)
            yield pa.record_batch(
                [pa.repeat(lang, len(counts)), phrases, counts], schema=_PHRASES_SCHEMA
            )

    partial_counts = (
        texts.mapInArrow(
            count_partition,
            "partition long, lang string, windows string, counts array<long>",
        )
        .repartition("partition")
        .sortWithinPartitions("partition", "lang")
        .mapInArrow(merge_partition, "lang string, phrase string, count long")
    )
    return _sum_phrase_counts(partial_counts).where(col("count") >= min_count)


def _sum_phrase_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Yield lowercased tokens per batch and language, with `_END_TOKEN` after each segment."""
    end_token = _END_TOKEN.encode()
    for batch in slice_batches(batches):
        for lang in batch["lang"].unique().to_pylist():
            texts = (
                batch["text"].filter(pc.equal(batch["lang"], lang)).cast(pa.binary())
            )
            normalized = end_token.join([*texts.to_pylist(), b""]).translate(
                _NORMALIZATION_TABLE
            )
            padded = pa.array(
                [normalized.replace(end_token, b" %b " % end_token).strip()]
            ).view(pa.string())
            yield lang, pc.ascii_split_whitespace(padded).flatten()


def _sort_vocabulary(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted vocabulary and a mapping from original to sorted index."""
    order = pc.sort_indices(words).to_numpy()
    id_map = np.empty(len(words), np.int64)
    id_map[order] = np.arange(len(words))
    return words.take(order), id_map


def _is_in(words: pa.Array, value_set: set[str]) -> np.ndarray:
    return pc.is_in(words, pa.array(value_set, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _spelled(words: pa.Array, *ids: np.ndarray) -> pa.Array:
    return pc.binary_join_element_wise(*map(words.take, ids), " ")


class _WindowCounter:
    """Counts windows using a task-local vocabulary and one trie per language."""

    def __init__(self):
        self._ids = {_END_TOKEN: 0}
        self._tries: dict[str, HatTrie] = {}

    def add(self, lang: str, tokens: pa.Array) -> None:
        """Count the complete windows in `tokens` whose first two tokens are words."""
        encoded = tokens.dictionary_encode()
        vocab = self._ids
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.array([vocab.setdefault(word, len(vocab)) for word in distinct_words])[
            encoded.indices
        ]
        keys = packed(ids[:-2], ids[1:-1], ids[2:])[(ids[:-2] > 0) & (ids[1:-1] > 0)]
        if len(keys):
            if lang not in self._tries:
                self._tries[lang] = HatTrie()
            self._tries[lang].add(keys, np.ones_like(keys))

    def is_full(self, max_slots: int) -> bool:
        slots = sum(trie.slots() for trie in self._tries.values())
        return slots >= max_slots or len(self._ids) >= _MAX_TASK_WORDS

    def spill(
        self, num_partitions: int, common_words: set[str]
    ) -> Iterator[pa.RecordBatch]:
        """Flush the tries into one run per language and partition, sorted bytewise by word."""
        words, id_map = _sort_vocabulary(pa.array(list(self._ids)))
        hashes = np.empty(len(words), np.uint64)
        hashes[id_map] = [zlib.crc32(word.encode()) for word in self._ids]
        is_common = _is_in(words, common_words)
        self._ids = {_END_TOKEN: 0}

        def assign_partitions(keys: np.ndarray) -> np.ndarray:
            first, second, third = (ids_at(keys, depth) for depth in range(DEPTH))
            prefix_hash = scrambled(hashes[first] << np.uint64(32) | hashes[second])
            prefix_hash += hashes[third] * (is_common[first] & is_common[second])
            partition_ids = (scrambled(prefix_hash) >> np.uint64(16)) % np.uint64(
                num_partitions
            )
            return partition_ids.astype(np.min_scalar_type(num_partitions))

        for lang in list(self._tries):
            keys, counts = _remap_word_ids(*self._tries.pop(lang).entries(), id_map)
            split_points = range(_WINDOW_BATCH_SIZE, len(keys), _WINDOW_BATCH_SIZE)
            partition_ids = np.concatenate(
                [*map(assign_partitions, np.split(keys, split_points))]
            )
            order = np.argsort(partition_ids, kind="stable")
            starts = run_starts(partition_ids[order])
            # Windows are much larger as strings, so decode only a few runs at a time.
            for indices in np.split(
                order, starts[run_starts(starts // _WINDOW_BATCH_SIZE)][1:]
            ):
                yield _build_partition_runs(
                    lang, words, partition_ids[indices], keys[indices], counts[indices]
                )


def _remap_word_ids(
    keys: np.ndarray, counts: np.ndarray, id_map: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Remap the word ids in trie entries using `id_map`, then sort the entries by key."""
    keys = packed(*(id_map[ids_at(keys, depth)] for depth in range(DEPTH)))
    order = np.argsort(keys)
    return keys[order], counts[order]


def _build_partition_runs(
    lang: str,
    words: pa.Array,
    partition_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per run of consecutive windows with the same target partition."""
    starts = run_starts(partition_ids)
    lengths = np.diff(starts, append=len(keys))
    tokens = words.take(
        np.column_stack([ids_at(keys, depth) for depth in range(DEPTH)]).ravel()
    )
    return pa.record_batch(
        {
            "partition": partition_ids[starts].astype(np.int64),
            "lang": pa.repeat(lang, len(starts)),
            "windows": pc.binary_join(to_list_array(tokens, DEPTH * lengths), " "),
            "counts": to_list_array(counts, lengths),
        }
    )


class _WindowCounts(NamedTuple):
    """Sorted distinct windows and their counts. Each row of `ids` indexes the sorted `words`."""

    words: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def frequent(
        self, min_count: int, common_words: set[str]
    ) -> tuple[pa.Array, np.ndarray]:
        """Return frequent bigrams and trigrams with their counts.

        Bigrams of two common words are always included, with this partition's partial count.
        """
        first, second, third = self.ids.T
        starts = run_starts(first, second)
        totals = np.add.reduceat(self.counts, starts)
        is_common = _is_in(self.words, common_words)
        bigram_mask = (totals >= min_count) | is_common[first[starts]] & is_common[
            second[starts]
        ]
        bigram_starts = starts[bigram_mask]
        trigram_mask = (self.counts >= min_count) & (
            third != self.words.index(_END_TOKEN).as_py()
        )
        phrases = [
            _spelled(self.words, first[bigram_starts], second[bigram_starts]),
            _spelled(self.words, *self.ids[trigram_mask].T),
        ]
        return pa.concat_arrays(phrases), np.append(
            totals[bigram_mask], self.counts[trigram_mask]
        )


def _merge_runs(
    runs: Iterable[tuple[pa.Scalar, pa.Scalar]], max_unmerged: int
) -> _WindowCounts:
    """Merge runs incrementally so that windows shared by many runs are stored only once."""
    tokens, counts, num_unmerged = [], [], 0
    for windows, run_counts in runs:
        if num_unmerged > max_unmerged:
            merged = _merge_window_counts(tokens, counts)
            tokens = [merged.words.take(merged.ids.ravel())]
            counts = [merged.counts]
            num_unmerged = 0
        tokens.append(pc.split_pattern(windows, " ").values)
        counts.append(run_counts.values.to_numpy())
        num_unmerged += len(run_counts)
    return _merge_window_counts(tokens, counts)


def _merge_window_counts(
    tokens: list[pa.Array], counts: list[np.ndarray]
) -> _WindowCounts:
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    words, id_map = _sort_vocabulary(encoded.dictionary)
    ids = id_map[encoded.indices].reshape(-1, DEPTH)
    # Each run is still sorted after remapping. NumPy's stable sort detects and merges sorted runs.
    prefixes = ids[:, 0] * len(words) + ids[:, 1]
    order = np.argsort(prefixes, kind="stable")
    subtree_ids = np.cumsum(np.diff(prefixes[order], prepend=-1) > 0)
    window_keys = subtree_ids * len(words) + ids[order, 2]
    window_order = np.argsort(window_keys, kind="stable")
    order = order[window_order]
    starts = run_starts(window_keys[window_order])
    totals = np.add.reduceat(np.concatenate(counts)[order], starts)
    return _WindowCounts(words, ids[order[starts]], totals)
