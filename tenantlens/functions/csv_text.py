"""Parse CSV content stored in a string column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

from tenantlens.functions.expressions import ColumnOrName

# A quote is special only at the start of a field; an unclosed quote consumes the remaining text.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_csv_records(content: ColumnOrName) -> Column:
    """Split CSV text into non-empty records, header included, preserving quoted line breaks."""
    return array_remove(regexp_extract_all(content, lit(_RECORD)), "")


def csv_fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted, untrimmed fields. Backslashes are treated as literals."""
    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"))
    return transform(
        fields,
        lambda field: when(field.startswith('"'), _unquote(field)).otherwise(field),
    )


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is empty or invalid for that type.

    A plain cast would also accept `2025` as a date and drop the third decimal of `1.005`.
    """
    if isinstance(data_type, IntegralType):
        is_valid = text.rlike(r"\A[+-]?\d++\z")
    elif isinstance(data_type, DecimalType):
        is_valid = text.rlike(rf"\A[+-]?\d*+(\.\d{{0,{data_type.scale}}}0*+)?\z")
    elif isinstance(data_type, DateType):
        is_valid = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z")
    else:
        is_valid = text != ""
    return when(is_valid, text.try_cast(data_type))


def _unquote(field: Column) -> Column:
    quoted_text = regexp_extract(field, r'\A"((?:[^"]++|"")*+)', 1)
    suffix = regexp_replace(field, rf"\A{_QUOTED}", "")
    return concat(replace(quoted_text, lit('""'), lit('"')), suffix)
