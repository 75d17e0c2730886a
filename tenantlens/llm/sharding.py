"""Size-balanced sharding by range partitioning on sampled key boundaries.

A document's key is (text hash, id hash), so documents are in pseudo-random order and identical
texts are adjacent. A size-weighted sample of keys gives the boundaries of many small ranges.
These are measured exactly, oversized ones are resampled and split, and consecutive ranges are
packed into shards. Each task sorts only its own ranges. The ranges of one text are packed as a
group, and the few heavy groups are placed first so that the rest can balance the shards.
"""

import heapq
import math
from bisect import bisect_right
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from tenantlens.functions.expressions import nested_literal, let
from tenantlens.llm.corpus import temp_column_name, deterministic_uniform
from tenantlens.scratch import Scratch

RECORD_OVERHEAD_BYTES = 8
SAMPLES_PER_RANGE = 8
# A range is oversized if it exceeds this multiple of the target size plus the largest record.
OVERFULL_FACTOR = 3
# A group of ranges is heavy if it exceeds this fraction of the mean shard size.
HEAVY_KEY_FRACTION = 1 / 16

_INT64_MIN = -(1 << 63)
Key = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    shards: int,
    ranges_per_shard: int = 128,
    max_range_bytes: int = 1 << 30,
) -> DataFrame:
    """Add `size`, `shard` (from 0) and `slot` (consecutive from 0 in each shard) to documents.

    `size` is the text's UTF-8 length (0 if null) plus `RECORD_OVERHEAD_BYTES`. Identical texts
    share a shard unless together they exceed the mean shard size, when they are split by `doc_id`.
    A shard deviates from the mean by at most one range or one such group. The sample holds about
    `SAMPLES_PER_RANGE` keys per range. `docs` is read twice and must be deterministic.

    Rows with the same `doc_id` (including null) and `text` share a shard and get consecutive slots.
    Texts are never split, so a text larger than a shard, or too few rows, leaves shards empty.
    Empty input gives empty output. Existing columns with the output names are overwritten.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1.")
    size = coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES
    key = struct(xxhash64("text").alias("text"), xxhash64("doc_id").alias("id"))
    with Scratch(docs.sparkSession) as scratch:
        records = scratch.write(docs.select(key.alias("key"), size.alias("size")))
        total_bytes, max_record_bytes = (
            value or 1 for value in records.agg(F.sum("size"), F.max("size")).first()
        )
        target_bytes = min(
            max_range_bytes, math.ceil(total_bytes / (shards * ranges_per_shard))
        )
        boundaries, loads = _compute_range_boundaries(
            records, target_bytes, max_record_bytes + OVERFULL_FACTOR * target_bytes
        )

    placements = _pack_ranges(
        _group_ranges(loads, total_bytes / shards), len(boundaries) + 1, shards
    )
    range_col = temp_column_name(docs)
    placement = nested_literal(
        placements, "array<struct<shard: int, first_slot: long>>"
    )[col(range_col)]
    position = row_number().over(Window.partitionBy(range_col).orderBy(key)) - 1
    return (
        docs.withColumn(range_col, _range_index(key, boundaries))
        .withColumns(
            {
                "size": size,
                "shard": placement.shard,
                "slot": placement.first_slot + position,
            }
        )
        .drop(range_col)
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Rows are sorted by slot in file name order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_range_boundaries(
    records: DataFrame, target_bytes: int, max_bytes: int
) -> tuple[list[Key], list[Row]]:
    """Return boundaries that leave no splittable range above `max_bytes`, and per-range stats."""
    text_only_key = col("key").withField("id", lit(_INT64_MIN))
    boundaries = _weighted_quantiles(
        _weighted_sample(records, target_bytes, 0).withColumn("key", text_only_key),
        target_bytes,
    )
    for attempt in count(1):
        with_range = records.withColumn("range", _range_index(col("key"), boundaries))
        loads = (
            with_range.groupBy("range")
            .agg(
                F.sum("size").alias("bytes"),
                F.count("*").alias("rows"),
                F.min("key").alias("first"),
                F.max("key").alias("last"),
            )
            .collect()
        )
        oversized_ranges = [
            load.range
            for load in loads
            if load.bytes > max_bytes and load.first < load.last
        ]
        records_to_split = with_range.where(col("range").isin(oversized_ranges))
        split_points = _weighted_quantiles(
            _weighted_sample(records_to_split, target_bytes, attempt), target_bytes
        )
        # Isolate each split text hash in its own ranges so that they can be regrouped later.
        text_boundaries = {
            (min(text_hash + delta, ~_INT64_MIN), _INT64_MIN)
            for text_hash, _ in split_points
            for delta in (0, 1)
        }
        refined = sorted({*boundaries, *split_points, *text_boundaries})
        if refined == boundaries:
            return boundaries, loads
        boundaries = refined


def _weighted_sample(records: DataFrame, target_bytes: int, seed: int) -> DataFrame:
    """Sample keys with probability proportional to size, weighted by the bytes each represents."""
    bytes_per_sample = target_bytes / SAMPLES_PER_RANGE
    sample = records.where(
        deterministic_uniform("key", lit(seed)) * bytes_per_sample < col("size")
    )
    return sample.select("key", greatest("size", lit(bytes_per_sample)).alias("weight"))


def _weighted_quantiles(sample: DataFrame, target_bytes: int) -> list[Key]:
    """Return the weighted quantiles of a sample, as keys about `target_bytes` apart."""
    boundaries, range_bytes = [], 0.0
    for key, weight in sorted(sample.groupBy("key").sum("weight").collect()):
        if range_bytes and range_bytes + weight > target_bytes:
            boundaries.append(tuple(key))
            range_bytes = 0.0
        range_bytes += weight
    return boundaries


def _range_index(key: Column, boundaries: list[Key]) -> Column:
    """Return the number of boundaries at or below `key`, using binary search."""
    entries = [{"text": text_hash, "id": id_hash} for text_hash, id_hash in boundaries]
    boundary_array = nested_literal(entries, "array<struct<text: long, id: long>>")
    strides = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def binary_search(value: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            can_advance = get(boundary_array, index + stride - 1) <= value
            return when(can_advance, index + stride).otherwise(index)

        return aggregate(strides, lit(0), advance)

    return let(key, binary_search)


def _group_ranges(loads: list[Row], shard_bytes: float) -> list[list[Row]]:
    """Return the ranges in key order, grouping those of the same text if they fit in one shard."""
    runs: list[list[Row]] = []
    for load in sorted(loads):
        if not runs or runs[-1][-1].last.text != load.first.text:
            runs.append([])
        runs[-1].append(load)
    groups_per_run = (
        [run] if _total_bytes(run) <= shard_bytes else [[load] for load in run]
        for run in runs
    )
    return [group for groups in groups_per_run for group in groups]


def _pack_ranges(
    groups: list[list[Row]], num_ranges: int, shards: int
) -> list[dict | None]:
    """Assign a shard and a first slot to each non-empty range.

    Heavy groups go to the least-loaded shard, largest first. The rest are spread in order over
    the remaining capacity, and each is assigned to the shard containing its midpoint.
    """
    sizes = list(map(_total_bytes, groups))
    mean_bytes = sum(sizes) / shards
    heavy_assignments = {}
    heap = [(0, shard) for shard in range(shards)]
    for index in sorted(range(len(groups)), key=sizes.__getitem__, reverse=True):
        if sizes[index] > HEAVY_KEY_FRACTION * mean_bytes:
            used_bytes, heavy_assignments[index] = heap[0]
            heapq.heapreplace(
                heap, (used_bytes + sizes[index], heavy_assignments[index])
            )

    bytes_by_shard = {shard: used_bytes for used_bytes, shard in heap}
    cumulative_capacity = list(
        accumulate(
            max(mean_bytes - bytes_by_shard[shard], 0) for shard in range(shards)
        )
    )
    light_sizes = [
        0 if index in heavy_assignments else size for index, size in enumerate(sizes)
    ]
    scale = cumulative_capacity[-1] / max(sum(light_sizes), 1)
    placements: list[dict | None] = [None] * num_ranges
    next_slots = [0] * shards
    for index, end_offset in enumerate(accumulate(light_sizes)):
        shard = heavy_assignments.get(
            index,
            bisect_right(cumulative_capacity, (end_offset - sizes[index] / 2) * scale),
        )
        for load in groups[index]:
            placements[load.range] = {"shard": shard, "first_slot": next_slots[shard]}
            next_slots[shard] += load.rows
    return placements


def _total_bytes(loads: list[Row]) -> int:
    return sum(load.bytes for load in loads)
