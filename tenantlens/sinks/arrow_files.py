"""Write Parquet files with types that Spark cannot write, such as uint64 or nanosecond timestamps.

Tasks encode the files with Arrow, one row group at a time. Spark still does the writing, so all of
its file systems are supported and task retries leave no duplicates. Spark has no raw binary writer,
but every Parquet file ends in "1", so the text writer is used with that byte as the line separator.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    nullif,
    regexp_replace,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tenantlens.functions.expressions import quoted
from tenantlens.sinks import footers
from tenantlens.sinks.folders import Folder
from tenantlens.sinks.inventory import inventory, rename_files
from tenantlens.sources.schemas import SchemaError

_LINE_END = footers.MAGIC[-1:]
_LINE = "tenantlens_line"
_NUMBER = "tenantlens_number"
_LINES_SCHEMA = pa.schema(
    {"file": pa.string(), "number": pa.int64(), "line": pa.binary()}
)
# pandas needs this key to restore its index and dtypes. Other metadata may be file-specific.
_PRESERVED_METADATA_KEYS = (b"pandas",)
_DECODE_BATCH_SIZE = 8192
# Memory overhead per Arrow array, which dominates for arrays read from very small files.
_ARRAY_OVERHEAD_BYTES = 512


class ArrowFiles(NamedTuple):
    """A Parquet writer for an exact Arrow `schema`. Each task buffers about one row group."""

    schema: pa.Schema
    codec: str = "snappy"
    row_group_bytes: int = 64 << 20
    line_bytes: int = 1 << 20

    @classmethod
    def like(cls, raw_footers: Sequence[bytes]) -> "ArrowFiles":
        """Create a writer with the merged schema of the given Parquet footers.

        Raises `SchemaError` if column types conflict or Arrow would drop a type annotation.
        """
        schemas = [
            pq.ParquetFile(pa.BufferReader(footer)).schema_arrow
            for footer in raw_footers
        ]
        try:
            merged_schema = pa.unify_schemas(schemas)
        except pa.ArrowException as error:
            raise SchemaError(f"its files disagree ({error})") from None
        common_columns = set.intersection(*(set(schema.names) for schema in schemas))
        fields = [
            field if field.name in common_columns else field.with_nullable(True)
            for field in merged_schema
        ]
        metadata = {
            key: value
            for key, value in (merged_schema.metadata or {}).items()
            if key in _PRESERVED_METADATA_KEYS
        }
        layouts = [footers.parse_layout(footer) for footer in raw_footers]
        writer = cls(
            pa.schema(fields, metadata or None),
            footers.find_high_compression_codec(layouts) or "snappy",
        )
        output_layout = footers.parse_layout(
            b"".join(line + _LINE_END for line in writer._lines(()))
        )
        source_annotations = {name for layout in layouts for name in layout.annotations}
        if lost_annotations := source_annotations.difference(output_layout.annotations):
            raise SchemaError(
                f"no writer keeps both its {min(lost_annotations)} columns and its other types"
            )
        return writer

    def taking(self, spark_schema: StructType) -> "ArrowFiles":
        """Return a writer for `spark_schema`. Raises `SchemaError` if a column cannot be cast."""
        target_fields = {field.name: field for field in self.schema}
        source_schema = to_arrow_schema(spark_schema.toNullable())
        for name, source_type in zip(
            source_schema.names, source_schema.types, strict=True
        ):
            target_type = target_fields.setdefault(
                name, pa.field(name, source_type)
            ).type
            if pa.types.is_dictionary(target_type) and target_type.ordered:
                raise SchemaError(f"{name} would lose the order of its categories")
            try:
                pa.nulls(1, source_type).cast(target_type)
            except pa.ArrowException:
                raise SchemaError(
                    f"{name} would change from {target_type} to {source_type}"
                ) from None
        return self._replace(
            schema=pa.schema(
                map(target_fields.get, spark_schema.names), self.schema.metadata
            )
        )

    def write(
        self, df: DataFrame, partition_columns: Sequence[str], output_dir: str
    ) -> None:
        """Write `df` to a new `output_dir`, failing if a value does not fit its target type.

        Each task writes one file per partition. Unpartitioned output always has at least one file.
        """

        def cast_to_schema(structs: pa.StructArray) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_struct_array(structs).cast(self.schema)

        items_df = df.select(
            _file_key(partition_columns), struct(*map(quoted, self.schema.names))
        )
        sorted_df = (
            items_df.sortWithinPartitions("file") if partition_columns else items_df
        )
        self._store(sorted_df, cast_to_schema, partition_columns, output_dir)
        if (
            not partition_columns
            and not Folder(df.sparkSession, output_dir).first_file()
        ):
            placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
                _file_key(()), "id"
            )
            self._store(placeholder_df, lambda _: (), (), output_dir)

    def merge(
        self, files_df: DataFrame, partition_columns: Sequence[str], output_dir: str
    ) -> None:
        """Compact the Parquet files in the `content` column into one file per task and partition.

        Each task's input files must be sorted by partition. Row order is preserved.
        """

        def decode_files(contents: pa.Array) -> Iterator[pa.RecordBatch]:
            for content in contents:
                file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                yield from map(
                    self._widened,
                    file.iter_batches(_DECODE_BATCH_SIZE, use_threads=False),
                )

        self._store(
            files_df.select(_file_key(partition_columns), "content"),
            decode_files,
            partition_columns,
            output_dir,
        )

    def _store(
        self,
        items_df: DataFrame,
        decode: Callable[[pa.Array], Iterable[pa.RecordBatch]],
        partition_columns: Sequence[str],
        output_dir: str,
    ) -> None:
        """Decode (file, item) rows and write consecutive rows with the same file key to one file."""

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file_key, slices in groupby(
                _split_batches_by_file(batches), itemgetter(0)
            ):
                decoded_batches = (
                    batch for _, items in slices for batch in decode(items)
                )
                for line_number, line in enumerate(self._lines(decoded_batches)):
                    yield pa.record_batch(
                        [[file_key], [line_number], [line]], _LINES_SCHEMA
                    )

        partition_values = from_json("file", "array<string>")
        quoted_columns = list(map(quoted, partition_columns))
        lines_df = (
            items_df.toDF("file", "item")
            .mapInArrow(encode, from_arrow_schema(_LINES_SCHEMA))
            .select(
                *(
                    partition_values[index].alias(name)
                    for index, name in enumerate(partition_columns)
                ),
                col("number").alias(_NUMBER),
                col("line").cast("string").alias(_LINE),
            )
            # Sort explicitly, since the writer's own partition sort might reorder a file's lines.
            .sortWithinPartitions(*quoted_columns, _NUMBER)
            .drop(_NUMBER)
        )
        write_options = {
            "compression": "none",
            "lineSep": _LINE_END.decode(),
            "maxRecordsPerFile": 0,
        }
        lines_df.write.mode("append").options(**write_options).partitionBy(
            *partition_columns
        ).text(output_dir)
        text_files = inventory(items_df.sparkSession, output_dir)
        rename_files(text_files, regexp_replace("path", r"\.txt\z", ".parquet"))

    def _widened(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        arrays_by_name = dict(zip(batch.schema.names, batch.columns, strict=True))
        columns = [
            (
                arrays_by_name[field.name].cast(field.type)
                if field.name in arrays_by_name
                else pa.nulls(len(batch), field.type)
            )
            for field in self.schema
        ]
        return pa.record_batch(columns, self.schema)

    def _lines(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        """Yield an encoded Parquet file as lines, each of which must be followed by `_LINE_END`."""
        sink = _LineSink(self.line_bytes)
        with pq.ParquetWriter(sink, self.schema, compression=self.codec) as writer:
            for chunk in _chunk_batches(batches, self.row_group_bytes):
                for row_group in _split_row_groups(chunk):
                    writer.write_table(row_group, row_group_size=len(row_group))
                yield from sink.take_lines()
        yield from sink.take_lines()


class _LineSink(io.RawIOBase):
    """An in-memory write buffer that is drained in lines of about `line_bytes` bytes."""

    def __init__(self, line_bytes: int):
        self._line_bytes = line_bytes
        self._held = bytearray()

    def writable(self) -> bool:
        return True

    def write(self, data: bytes) -> int:
        self._held += data
        return len(data)

    def take_lines(self) -> Iterator[bytes]:
        start = 0
        last_separator = self._held.rfind(_LINE_END)
        while start <= last_separator:
            end = self._held.find(
                _LINE_END, min(start + self._line_bytes, last_separator)
            )
            yield bytes(self._held[start:end])
            start = end + 1
        del self._held[:start]


def _file_key(partition_columns: Sequence[str]) -> Column:
    """Encode a row's partition values as JSON. Empty strings are treated as null, as in Spark."""
    partition_values = [
        nullif(col(quoted(name)).cast("string"), lit("")) for name in partition_columns
    ]
    return to_json(array(*partition_values).cast("array<string>")).alias("file")


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file"]).run_ends.to_pylist()
        for start, stop in pairwise([0, *run_ends]):
            yield batch["file"][start].as_py(), batch["item"][start:stop]


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    chunk, chunk_bytes = [], 0
    for batch in filter(len, batches):
        chunk.append(batch)
        if (
            chunk_bytes := chunk_bytes
            + batch.nbytes
            + _ARRAY_OVERHEAD_BYTES * batch.num_columns
        ) >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _split_row_groups(batches: Sequence[pa.RecordBatch]) -> list[pa.Table]:
    """Split batches into row groups whose dictionaries fit their index type.

    Arrow would write a row group whose dictionary overflows its index type, but not read it back.
    """
    try:
        return [pa.Table.from_batches(batches).unify_dictionaries()]
    except pa.ArrowInvalid:
        if not (midpoint := len(batches) // 2):
            raise
        return _split_row_groups(batches[:midpoint]) + _split_row_groups(
            batches[midpoint:]
        )
