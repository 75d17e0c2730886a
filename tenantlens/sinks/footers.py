"""Read column types from Parquet footers and write new files with matching types.

Spark's schema hides type details that other engines see. It reads uint32 as bigint and milliseconds
as microseconds, and would write the widened types back. Types are therefore compared using footers.
"""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tenantlens.scratch import Scratch
from tenantlens.sinks.folders import Folder
from tenantlens.sources.schemas import SchemaError

MAGIC = b"PAR1"
MILLISECONDS = "TIMESTAMP_MILLIS"

_TIMESTAMP_SETTING = "spark.sql.parquet.outputTimestampType"
# Maps Arrow types to Spark's two timestamp output types other than TIMESTAMP_MICROS.
_TIMESTAMP_OUTPUT_TYPES = {
    "timestamp[ns]": "INT96",
    "timestamp[ms, tz=UTC]": MILLISECONDS,
}
_SHREDDED_VARIANT_FIELDS = {"metadata", "value", "typed_value"}
_HIGH_COMPRESSION_CODECS = ("zstd", "gzip")
# Type annotations in a printed Parquet schema, except Int (optional) and Null (uninformative).
_TYPE_ANNOTATION_PATTERN = re.compile(
    r"\bint96(?= field_id)|(?<= \()(?!(?:Int|Null)\b)[A-Z]\w+"
)


class Layout(NamedTuple):
    """A file's leaf column `types` by path, `required` columns, and compression `codec`.

    `annotations` includes logical types that Arrow does not expose, such as Enum and Interval.
    """

    types: dict[str, str]
    required: list[str]
    codec: str | None
    annotations: list[str]

    @classmethod
    def from_json(cls, layout_json: str) -> "Layout":
        """Deserialize the `layout` field returned by `parse_footer`."""
        return cls(*json.loads(layout_json))


def parse_footer(content: str) -> Column:
    """Parse a binary file column into `rows` and `layout`. Both are null for non-Parquet files."""

    @arrow_udf("rows long, layout string")
    def parse_udf(tails: pa.Array) -> pa.Array:
        result_type = pa.struct({"rows": pa.int64(), "layout": pa.string()})
        return pa.array(map(_parsed, tails.to_pylist()), result_type)

    # The little-endian footer length precedes the trailing magic bytes.
    length_hex = " || ".join(
        f"hex(substr({content}, {pos}, 1))" for pos in (-5, -6, -7, -8)
    )
    length = (
        f"least(try_cast(conv({length_hex}, 16, 10) AS bigint) + 8, length({content}))"
    )
    is_parquet = f"substr({content}, -4) = X'{MAGIC.hex()}'"
    return parse_udf(expr(f"IF({is_parquet}, substr({content}, -int({length})), X'')"))


def read_footer_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the bytes from the start of a Parquet file's footer to the end of the file."""
    folder = Folder(spark, posixpath.dirname(path))
    name = posixpath.basename(path)
    length = int.from_bytes(folder.read_bytes(name, -8, 4), "little", signed=True) + 8
    has_footer = folder.read_bytes(name, -4, 4) == MAGIC and length > 0
    tail = folder.read_bytes(name, -length, length) if has_footer else b""
    if _parsed(tail) == (None, None):
        raise SchemaError(f"{name} is not a readable Parquet file")
    return tail


def parse_layout(tail: bytes) -> Layout:
    """Parse a Parquet file's layout from the footer bytes in `tail`."""
    return Layout.from_json(_parsed(tail)[1])


def infer_timestamp_output_type(layouts: Sequence[Layout]) -> str:
    """Return the timestamp output type matching `layouts`, or microseconds if they disagree."""
    timestamp_types = {
        type_name
        for layout in layouts
        for type_name in layout.types.values()
        if "tz=" in type_name or type_name in _TIMESTAMP_OUTPUT_TYPES
    }
    output_types = {
        _TIMESTAMP_OUTPUT_TYPES.get(t, "TIMESTAMP_MICROS") for t in timestamp_types
    }
    return output_types.pop() if len(output_types) == 1 else "TIMESTAMP_MICROS"


def writer_like(df: DataFrame, layouts: Sequence[Layout]) -> DataFrameWriter:
    """Return a writer matching the timestamp type and any high-compression codec of `layouts`."""
    spark = df.sparkSession
    output_type = infer_timestamp_output_type(layouts)
    if (
        '"timestamp"' in df.schema.json()
        and spark.conf.get(_TIMESTAMP_SETTING) != output_type
    ):
        # This config is session-scoped, and other jobs may be writing in the caller's session.
        df = _in_isolated_session(df, {_TIMESTAMP_SETTING: output_type})
    codec = find_high_compression_codec(layouts)
    return df.write.option("compression", codec) if codec else df.write


def find_high_compression_codec(layouts: Sequence[Layout]) -> str | None:
    """Return a high-compression codec used by any of `layouts`, or None."""
    return next(
        filter(
            {layout.codec for layout in layouts}.__contains__, _HIGH_COMPRESSION_CODECS
        ),
        None,
    )


def spark_preserves_types(
    spark: SparkSession, schema: StructType, layouts: Sequence[Layout]
) -> bool:
    """Return whether Spark writes `schema` with the Parquet types in `layouts`.

    Unless they match Spark's standard Arrow mapping, check by writing a zero-row file, so that a
    mismatch is found before any data is processed.
    """
    stored_types = {leaf for layout in layouts for leaf in layout.types.items()}
    with suppress(PySparkException):
        if stored_types <= _leaf_types(to_arrow_schema(schema)).items():
            return True
    with Scratch(spark) as scratch:
        writer_like(spark.read.schema(schema).parquet(), layouts).parquet(
            scratch.folder
        )
        probe_path = f"{scratch.folder}/{Folder(spark, scratch.folder).first_file()}"
        return (
            stored_types
            <= parse_layout(read_footer_bytes(spark, probe_path)).types.items()
        )


def _parsed(tail: bytes) -> tuple[int | None, str | None]:
    try:
        parquet_file = pq.ParquetFile(pa.BufferReader(tail))
        footer = parquet_file.metadata
        schema = parquet_file.schema_arrow
    except (pa.ArrowException, OSError):
        return None, None
    required = [field.name for field in schema if not field.nullable]
    has_data = footer.num_row_groups and footer.num_columns
    codec = footer.row_group(0).column(0).compression.lower() if has_data else None
    annotations = sorted(set(_TYPE_ANNOTATION_PATTERN.findall(str(footer.schema))))
    return footer.num_rows, json.dumps(
        Layout(_leaf_types(schema), required, codec, annotations)
    )


def _leaf_types(schema: pa.Schema) -> dict[str, str]:
    return dict(
        leaf for field in schema for leaf in _iter_leaf_types(field.name, field.type)
    )


def _iter_leaf_types(path: str, dtype: pa.DataType) -> Iterator[tuple[str, str]]:
    """Yield each leaf's path and type, ignoring writer-specific list and map field names."""
    if (
        pa.types.is_struct(dtype)
        and {field.name for field in dtype} == _SHREDDED_VARIANT_FIELDS
    ):
        # Variant shredding can vary by file and is not part of the column's type.
        yield from ((f"{path}.{name}", "binary") for name in ("metadata", "value"))
    elif pa.types.is_struct(dtype):
        for field in dtype:
            yield from _iter_leaf_types(f"{path}.{field.name}", field.type)
    elif pa.types.is_map(dtype):
        yield from _iter_leaf_types(f"{path}.key", dtype.key_type)
        yield from _iter_leaf_types(f"{path}.value", dtype.item_type)
    elif pa.types.is_list(dtype):
        yield from _iter_leaf_types(f"{path}[]", dtype.value_type)
    else:
        yield path, str(dtype)


def _in_isolated_session(df: DataFrame, overrides: dict[str, str]) -> DataFrame:
    spark = df.sparkSession
    view_name = f"tenantlens_{uuid.uuid4().hex}"
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
