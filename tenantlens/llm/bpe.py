"""BPE encoding via a lookup table of distinct words, and decoding via a table of token bytes.

Spark pre-tokenizes the corpus and counts the words, and each distinct word is encoded once. Token
IDs are then joined back by position, using two strategies because word frequencies are highly
skewed. A bounded set of frequent words is broadcast and joined within each task. The remaining
words, which are numerous but make up little of the text, use a shuffle join. The broadcast joins
are vectorized because a Spark row per word and token costs several times as much as all other work.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    explode,
    floor,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from tenantlens.llm.batches import (
    BATCH_BYTES,
    to_list_array,
    gather_lists,
    limit_arrow_batch_size,
    lengths_to_offsets,
    slice_batches,
)
from tenantlens.llm.corpus import ROW_KEY, row_key, temp_column_name, sanitized_text
from tenantlens.llm.vocabulary import (
    ID_LIST_TYPE,
    encode_words,
    token_bytes_table,
    special_tokens,
)
from tenantlens.operators.joins import lookup
from tenantlens.scratch import Scratch, materialize

LONGEST_FREQUENT_WORD_BYTES = 32

# The byte-level pre-tokenization regex, with the most common alternative first.
_SPLIT_PATTERN = (
    r"(?U) ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Splits only at the start of whitespace, which is safe regardless of the other characters.
_COARSE_SPLIT_PATTERN = r"(?U)\s*+\S+|\s+"


def encode(
    docs_df: DataFrame, tokenizer: Tokenizer, max_frequent_words: int = 500_000
) -> DataFrame:
    """Replace `text` with token `ids` that match the tokenizer's output for the full text.

    Up to `max_frequent_words` words of at most `LONGEST_FREQUENT_WORD_BYTES` are broadcast; this
    limit affects only performance. Null or empty text produces no tokens, and long text is not
    truncated. Duplicate rows and duplicate or null `doc_id` values are supported: each row is
    encoded from its own text. Empty input gives empty output. An existing `ids` column is replaced.
    """
    spark = docs_df.sparkSession
    limit_arrow_batch_size(spark)
    words_col = _pretokenize(tokenizer)
    with Scratch(spark) as scratch:
        words_df = scratch.write(build_word_table(docs_df, tokenizer))
        is_frequent = _frequent_word_filter(words_df, max_frequent_words)
        frequent_table = (
            words_df.where(is_frequent).select("word", "count", "ids").toArrow()
        )
        frequent_table = frequent_table.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        broadcast_words = spark.sparkContext.broadcast(
            frequent_table["word"].combine_chunks()
        )
        broadcast_ids = spark.sparkContext.broadcast(
            frequent_table["ids"].combine_chunks()
        )
        rare_words_df = _extract_rare_words(
            docs_df.select(*row_key(), words_col.alias("words")), broadcast_words
        )
        rare_ids_df = materialize(
            lookup(rare_words_df, words_df.where(~is_frequent), ["word"], "inner")
            .groupBy(*ROW_KEY)
            .agg(sort_array(collect_set(struct("pos", "ids")))["ids"].alias("ids"))
        )

    # Documents enter the rare-word join as compressed word indices, half the size of their text.
    packed_col_name = temp_column_name(docs_df)
    rare_col_name = packed_col_name + "_"
    packed_indices = _encode_word_indices(words_col, broadcast_words).alias("numbers")
    return (
        docs_df.withColumn(
            packed_col_name, explode(array(struct(*row_key(), packed_indices)))
        )
        .drop("text")
        .join(
            rare_ids_df.select(struct("*").alias(rare_col_name)),
            [col(packed_col_name)[key] == col(rare_col_name)[key] for key in ROW_KEY],
            "left",
        )
        .withColumn(
            "ids",
            _merge_token_ids(
                col(packed_col_name).numbers, col(rare_col_name).ids, broadcast_ids
            ),
        )
        .drop(packed_col_name, rare_col_name)
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `ids`, including special tokens, into `text`, replacing any existing `text` column.

    Each ID is looked up in a vocabulary-sized broadcast table of token bytes. Null and unknown IDs
    are skipped, a null list is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    broadcast_token_bytes = encoded_df.sparkSession.sparkContext.broadcast(
        token_bytes_table(tokenizer)
    )

    @arrow_udf("binary")
    def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
        unknown_id = len(broadcast_token_bytes.value)
        token_bytes = pa.concat_arrays([broadcast_token_bytes.value, pa.array([b""])])
        decoded = [pa.array([], pa.binary())]
        for batch in slice_batches([pa.record_batch({"ids": id_lists})]):
            ids = batch["ids"].flatten().fill_null(unknown_id).to_numpy()
            indices = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            decoded.append(
                pc.binary_join(to_list_array(token_bytes.take(indices), lengths), b"")
            )
        return pa.concat_arrays(decoded)

    return encoded_df.withColumn(
        "text", make_valid_utf8(decode_to_bytes("ids").cast("string"))
    )


def build_word_table(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return (word, count, ids) for every distinct word in the documents."""
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def add_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "ids", encode_words(broadcast_tokenizer.value, batch["word"])
            )

    return (
        docs_df.select(explode(_pretokenize(tokenizer)).alias("word"))
        .groupBy("word")
        .count()
        .mapInArrow(add_token_ids, "word string, count long, ids array<int>")
    )


def _pretokenize(tokenizer: Tokenizer) -> Column:
    """Split the text into words that reproduce it when concatenated.

    Falls back to a coarse split if the text contains a special token or a character newer than
    the JVM's Unicode tables. The tokenizer then performs the remaining splits.
    """
    text = sanitized_text()
    fallback_conditions = [
        text.rlike(r"\p{Cn}"),
        *map(text.contains, special_tokens(tokenizer).values()),
    ]
    coarse_split, exact_split = (
        regexp_extract_all(text, lit(pattern), 0)
        for pattern in (_COARSE_SPLIT_PATTERN, _SPLIT_PATTERN)
    )
    return when(reduce(or_, fallback_conditions), coarse_split).otherwise(exact_split)


def _frequent_word_filter(words_df: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most `limit` of the most frequent words."""
    is_eligible = (col("count") > 1) & (
        octet_length("word") <= LONGEST_FREQUENT_WORD_BYTES
    )
    frequency_bucket = floor(8 * log2("count"))
    histogram = words_df.where(is_eligible).groupBy(frequency_bucket).count().collect()
    for bucket, word_count in sorted(histogram, reverse=True):
        limit -= word_count
        if limit < 0:
            return is_eligible & (frequency_bucket > bucket)
    return is_eligible


def _lookup_word_indices(
    batch: pa.RecordBatch, frequent_words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's 1-based index in `frequent_words` (0 if rare) and the document offsets."""
    indices = (
        pc.index_in(batch["words"].flatten(), frequent_words).fill_null(-1).to_numpy()
        + 1
    )
    return indices, lengths_to_offsets(batch["words"].value_lengths().to_numpy())


def _extract_rare_words(
    pretokenized_df: DataFrame, broadcast_words: Broadcast
) -> DataFrame:
    """Return each rare-word occurrence with its position `pos` among the document's rare words."""

    def filter_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2 * BATCH_BYTES):
            indices, offsets = _lookup_word_indices(batch, broadcast_words.value)
            rare_positions = np.flatnonzero(indices == 0)
            rare_counts = np.diff(np.searchsorted(rare_positions, offsets))
            rare_words = to_list_array(
                batch["words"].flatten().take(rare_positions), rare_counts
            )
            yield batch.select(ROW_KEY).append_column("words", rare_words)

    rare_words_df = pretokenized_df.mapInArrow(
        filter_rare_words, "id long, version long, words array<string>"
    )
    return rare_words_df.select(*ROW_KEY, posexplode("words").alias("pos", "word"))


def _encode_word_indices(words_col: Column, broadcast_words: Broadcast) -> Column:
    """Byte-shuffle and compress each document's indices from `_lookup_word_indices`."""

    @arrow_udf("binary")
    def pack_indices(word_lists: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        packed = []
        for batch in slice_batches(
            [pa.record_batch({"words": word_lists})], 2 * BATCH_BYTES
        ):
            indices, offsets = _lookup_word_indices(batch, broadcast_words.value)
            byte_planes = indices.astype("<i4").view(np.uint8).reshape(-1, 4).T
            packed += [
                compressor.compress(byte_planes[:, start:stop].tobytes())
                for start, stop in pairwise(offsets)
            ]
        return pa.array(packed, pa.binary())

    return pack_indices(words_col)


def _merge_token_ids(
    packed_indices: Column, rare_ids: Column, broadcast_ids: Broadcast
) -> Column:
    """Merge the token IDs of each document's frequent and rare words in the original word order."""

    @arrow_udf("array<int>")
    def merge_ids(packed: pa.Array, rare_ids_per_doc: pa.Array) -> pa.Array:
        decompressor = zstandard.ZstdDecompressor()
        merged = [pa.array([], ID_LIST_TYPE)]
        frequent_id_lists = broadcast_ids.value.cast(ID_LIST_TYPE)
        for batch in slice_batches(
            [pa.record_batch({"packed": packed, "rare": rare_ids_per_doc})]
        ):
            buffers = map(decompressor.decompress, batch["packed"].to_pylist())
            byte_planes = [
                np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in buffers
            ]
            indices = (
                np.frombuffer(np.concatenate(byte_planes, axis=1).T.tobytes(), "<i4")
                - 1
            )
            rare_id_lists = batch["rare"].flatten().cast(ID_LIST_TYPE)
            indices[indices < 0] = len(frequent_id_lists) + np.arange(
                len(rare_id_lists)
            )
            word_counts = np.array([doc_planes.shape[1] for doc_planes in byte_planes])
            merged.append(
                gather_lists(
                    pa.concat_arrays([frequent_id_lists, rare_id_lists]),
                    indices,
                    word_counts,
                )
            )
        return pa.concat_arrays(merged)

    return merge_ids(packed_indices, rare_ids)
