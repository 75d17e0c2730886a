"""Helpers for tasks that process Arrow batches with NumPy."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 4 << 20
BATCH_BYTES = 16 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless a limit is already configured.

    Each batch has several copies outside the JVM heap, where memory usage is not tracked.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes`. An oversized row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            midpoint = len(batch) // 2
            yield from slice_batches(
                [batch.slice(0, midpoint), batch.slice(midpoint)], max_bytes
            )
        elif len(batch):
            yield batch


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Group by `keys` and stream each partition through `func`, one batch per group.

    The key columns must be non-null integers. Unlike `applyInArrow`, this sends many small groups
    to Python in a single transfer.
    """

    def split_by_key(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise([*run_starts(*key_columns), len(batch)]):
                yield [column[start] for column in key_columns], batch.slice(
                    start, stop - start
                )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(split_by_key(batches), itemgetter(0))
        return func(
            pa.concat_batches([chunk for _, chunk in group]) for _, group in groups
        )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all `columns`."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def gather_lists(
    lists: pa.ListArray, indices: np.ndarray | pa.Array, counts: np.ndarray
) -> pa.ListArray:
    """Gather the lists at `indices` and concatenate them in consecutive groups sized by `counts`.

    The lists are viewed as binary values so Arrow copies them in bulk rather than per element.
    """
    values, lengths = flatten_lists(lists)
    buffers = map(pa.py_buffer, (lengths_to_offsets(lengths) * values.itemsize, values))
    gathered = pa.Array.from_buffers(
        pa.large_binary(), len(lists), [None, *buffers]
    ).take(indices)
    _, offsets_buffer, data_buffer = gathered.buffers()
    group_offsets = (
        np.frombuffer(offsets_buffer, np.int64)[lengths_to_offsets(counts)]
        // values.itemsize
    )
    return to_list_array(
        np.frombuffer(data_buffer, values.dtype, group_offsets[-1]),
        np.diff(group_offsets),
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element i is bytes i to i + 7 of `data` as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def scrambled(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to uint64 values, for use in hashing."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed
