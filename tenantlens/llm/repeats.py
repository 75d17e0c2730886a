"""Exact substring deduplication across a corpus, with one suffix array per shard.

A *window* is a substring of the given length. Windows are sharded by content, so equal windows
end up in the same suffix array and the arrays never have to be merged:

1. A window's *anchor* is the minimum hash among its substrings of half its length. Equal windows
   have the same anchor, so windows whose anchor occurs only once in the corpus are skipped.
2. The rest are routed to the shard of their anchor's *owner*, one of the text chunks containing it.
   Adjacent windows usually have the same owner and are shuffled as one passage.
3. In the shard's suffix array, equal windows are adjacent and have a long enough common prefix.
4. A very frequent anchor is salted across several shards. Each marks its own repeats and forwards
   one copy of each distinct window to another pass, in which the whole window is the anchor.

Hashes are only used for routing. Every repeat is verified by comparing bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tenantlens.llm.batches import (
    sliding_uint64_view,
    map_groups,
    lengths_to_offsets,
    run_starts,
    scrambled,
    slice_batches,
)
from tenantlens.llm.corpus import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    temp_column_name,
    with_struct_fields,
)
from tenantlens.llm.suffix_arrays import permuted_lcp_array, suffix_array
from tenantlens.operators.joins import lookup
from tenantlens.scratch import Scratch, materialize

ANCHORS_PER_SHARD = 64
# Each task batches small shards together until they fill a suffix array of this size.
ARRAY_BYTES = 1 << 20

_WINDOW_BATCH_SIZE = 1 << 15
_PASSAGE_KEY = [*ROW_KEY, "offset"]
_PASSAGE_SCHEMA = "id long, version long, offset long"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_TYPE = pa.struct({"removed_spans": _SPANS_TYPE, "kept_bytes": pa.binary()})


def remove_repeats(
    docs: DataFrame, length: int = 200, copies_per_shard: int = 256
) -> DataFrame:
    """Add `removed_spans` (maximal start/end byte ranges) and `kept_bytes`, the rest of `text`.

    A byte is removed if it lies in a `length`-byte substring that also occurs elsewhere, in the
    same row or another. All occurrences are removed, and a span may split a UTF-8 character.
    `copies_per_shard` bounds the size of a shard and never changes the result.

    Null text is treated as empty, text shorter than `length` is kept intact, and long texts are
    searched in full. Duplicate rows count as repeats. Rows that share a `doc_id`, including null,
    are each evaluated on their own text. Empty input gives empty output. Existing columns with
    the output names are overwritten.
    """
    if length < 16 or copies_per_shard < 4:
        raise ValueError("length must be at least 16, and copies_per_shard at least 4.")
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    passages = docs.select(*row_key(), expr("0L AS offset"), text_bytes.alias("data"))
    passages = passages.where(F.length("data") >= length)
    with Scratch(docs.sparkSession) as scratch:
        repeats, anchor_length = [], length // 2
        while not repeats or not passages.isEmpty():
            routes = _routes(passages, length, anchor_length, copies_per_shard, scratch)
            pass_spans = scratch.write(_find_repeated_spans(passages, routes, length))
            repeats.append(pass_spans.where("data IS NULL"))
            passages = pass_spans.where("data IS NOT NULL").select(
                *_PASSAGE_KEY, "data"
            )
            anchor_length = length
        spans = materialize(
            reduce(DataFrame.union, repeats)
            .groupBy(*ROW_KEY)
            .agg(sort_array(collect_set(array("offset", "end"))).alias("spans"))
        )

    @arrow_udf(from_arrow_schema(pa.schema(_RESULT_TYPE)))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists, strict=True)
        return pa.array(
            [
                _remove_spans(text.as_py(), row_spans.as_py() or [])
                for text, row_spans in rows
            ],
            _RESULT_TYPE,
        )

    temp_col = temp_column_name(docs)
    return with_struct_fields(
        join_on_row_key(docs, spans, temp_col),
        remove_spans_udf(text_bytes, col(temp_col).spans),
    ).drop(temp_col)


def _routes(
    passages: DataFrame,
    length: int,
    anchor_length: int,
    copies_per_shard: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each passage's runs of candidate repeated windows, with their target shards."""
    extract_runs = partial(
        _extract_anchor_runs, length=length, anchor_length=anchor_length
    )
    schema = f"{_PASSAGE_SCHEMA}, anchor long, start int, windows int, uses int"
    runs = scratch.write(passages.mapInArrow(extract_runs, schema))

    chunk_bytes = ANCHORS_PER_SHARD * (length - anchor_length + 2) // 2
    chunk_hash = F.hash(*ROW_KEY, expr(f"(offset + start) DIV {chunk_bytes}"))
    copies = F.sum(ceil(col("windows") / length))
    # Round up to a power of two so adjacent anchors usually match and their runs are not split.
    num_salts = F.pow(2, greatest(ceil(log2(copies / copies_per_shard)), lit(0))).cast(
        "int"
    )
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(
            F.sum("uses").alias("all_uses"),
            F.min(chunk_hash).alias("owner"),
            num_salts.alias("salts"),
        )
        .where("all_uses > 1")
    )
    is_salted = col("salts") > 1
    shard = xxhash64("owner", pmod(chunk_hash, "salts"), is_salted)
    route = struct("start", "windows", shard.alias("shard"), is_salted.alias("salted"))
    routes = scratch.write(
        lookup(runs, repeated_anchors, ["anchor"], "inner")
        .groupBy(*_PASSAGE_KEY)
        .agg(sort_array(collect_set(route)).alias("routes"))
    )
    scratch.release(runs)
    return routes


def _extract_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of windows sharing an anchor. `uses` counts its occurrences there."""
    for batch in slice_batches(batches):
        runs = []
        for row, data in enumerate(batch["data"].to_pylist()):
            for offset in range(0, len(data) - length + 1, _WINDOW_BATCH_SIZE):
                hashes = _hash_substrings(
                    data[offset : offset + _WINDOW_BATCH_SIZE + length - 1],
                    anchor_length,
                )
                min_hashes = _sliding_minimum(hashes, length - anchor_length + 1)
                starts = run_starts(min_hashes)
                # If an anchor leaves the window and the minimum is unchanged, it occurs again.
                is_new_occurrence = np.roll(hashes[: len(min_hashes)] == min_hashes, 1)
                is_new_occurrence[starts] = True
                window_counts = np.diff(starts, append=len(min_hashes))
                occurrences = np.add.reduceat(is_new_occurrence, starts, dtype=np.int32)
                anchors = min_hashes[starts].view(np.int64)
                runs.append(
                    (
                        np.full(len(starts), row),
                        anchors,
                        offset + starts,
                        window_counts,
                        occurrences,
                    )
                )
        rows, anchors, *int_columns = map(np.concatenate, zip(*runs, strict=True))
        keys = batch.select(_PASSAGE_KEY).take(rows).columns
        yield pa.record_batch(
            [*keys, anchors, *(values.astype(np.int32) for values in int_columns)],
            names=[*_PASSAGE_KEY, "anchor", "start", "windows", "uses"],
        )


def _hash_substrings(data: bytes, size: int) -> np.ndarray:
    """Hash every substring of `size` bytes by repeatedly doubling the width from eight bytes."""
    hashes = sliding_uint64_view(data).copy()
    width = 8
    while width < size:
        step = min(width, size - width)
        hashes = scrambled(hashes[:-step]) + hashes[step:]
        width = width + step
    return scrambled(hashes)


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _find_repeated_spans(
    passages: DataFrame, routes: DataFrame, length: int
) -> DataFrame:
    """Return byte spans (offset, end): repeats if `data` is null, else input for the next pass."""
    segments = passages.join(routes, _PASSAGE_KEY).mapInArrow(
        partial(_dispatch_to_shards, length=length),
        f"{_PASSAGE_SCHEMA}, data binary, shard long, salted boolean",
    )

    def search_shards(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for shard in shards:
            if buffer and buffer_bytes + shard.nbytes > ARRAY_BYTES:
                yield from _scan_shards(pa.concat_batches(buffer), length)
                buffer, buffer_bytes = [], 0
            buffer.append(shard)
            buffer_bytes += shard.nbytes
        if buffer:
            yield from _scan_shards(pa.concat_batches(buffer), length)

    return map_groups(
        segments, ["shard"], search_shards, f"{_PASSAGE_SCHEMA}, end long, data binary"
    )


def _dispatch_to_shards(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the routed windows, merging adjacent runs with the same target shard."""
    for batch in slice_batches(batches):
        fields = batch["routes"].flatten().flatten()
        starts, window_counts, shards, is_salted = (
            field.to_numpy(False) for field in fields
        )
        rows = np.repeat(
            np.arange(len(batch)), batch["routes"].value_lengths().to_numpy()
        )
        # Start minus the cumulative count of preceding windows is constant across contiguous runs.
        first_runs = run_starts(
            rows, shards, starts - lengths_to_offsets(window_counts)[:-1]
        )
        rows, starts = rows[first_runs], starts[first_runs]
        ends = starts + np.add.reduceat(window_counts, first_runs) + length - 1
        texts = batch["data"].to_pylist()
        yield pa.record_batch(
            {
                **{key: batch[key].take(rows) for key in ROW_KEY},
                "offset": batch["offset"].to_numpy()[rows] + starts,
                "data": [
                    texts[row][a:b]
                    for row, a, b in zip(rows, starts, ends, strict=True)
                ],
                "shard": shards[first_runs],
                "salted": is_salted[first_runs],
            }
        )


def _scan_shards(segments: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the repeats in a batch of complete shards, then the windows salted shards forward."""
    texts = segments["data"].to_pylist()
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    segment_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    order = suffix_array(data)
    group_ids = np.cumsum(
        permuted_lcp_array(data, order)[order] < length, dtype=np.int32
    )

    # Skip windows that cross a segment boundary, and group the rest by content.
    is_window = (np.arange(len(data)) + length <= offsets[1:][segment_ids])[order]
    windows = order[is_window]
    group_starts = run_starts(group_ids[is_window])
    group_sizes = np.diff(group_starts, append=len(windows))
    repeated = windows[np.repeat(group_sizes > 1, group_sizes)]
    distinct = np.minimum.reduceat(windows, group_starts)
    forwarded = distinct[segments["salted"].to_numpy(False)[segment_ids[distinct]]]

    for selected in (repeated, forwarded):
        mask = np.zeros(len(data) + 1, bool)
        mask[selected + 1] = True
        boundaries = np.flatnonzero(mask[1:] != mask[:-1])
        starts = boundaries[::2]
        ends = boundaries[1::2] + length - 1
        rows = segment_ids[starts]
        shifts = segments["offset"].to_numpy()[rows] - offsets[rows]
        spans = zip(starts, ends, strict=True)
        content = [data[a:b] if selected is forwarded else None for a, b in spans]
        yield pa.record_batch(
            {
                **{key: segments[key].take(rows) for key in ROW_KEY},
                "offset": starts + shifts,
                "end": ends + shifts,
                "data": pa.array(content, pa.binary()),
            }
        )


def _remove_spans(
    data: bytes, spans: list[list[int]]
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge sorted spans that overlap or are adjacent, and remove them from `data`."""
    merged, retained_chunks, position = [], [], 0
    for start, end in spans:
        if merged and start <= position:
            start = merged.pop()[0]
        else:
            retained_chunks.append(data[position:start])
        position = max(position, end)
        merged.append((start, position))
    return merged, b"".join([*retained_chunks, data[position:]])
