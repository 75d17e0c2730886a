"""Base64 encoding and decoding for the service's definition file payloads."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    ceil,
    coalesce,
    encode,
    endswith,
    lit,
    octet_length,
    replace,
    try_to_binary,
    try_validate_utf8,
    when,
)

from tenantlens.functions.expressions import ColumnOrName, let


def encode_payload(text: ColumnOrName) -> Column:
    """Encode a string's UTF-8 bytes as padded base64 without line breaks."""
    return _strip_line_breaks(base64(encode(text, "UTF-8")))


def decode_payload(payload: ColumnOrName) -> Column:
    """Decode a payload to a string, returning null unless it is padded base64 of valid UTF-8."""
    return try_validate_utf8(decode_base64_payload(payload).cast("string"))


def decode_base64_payload(payload: ColumnOrName) -> Column:
    """Decode a payload to bytes, returning null unless it is padded base64.

    Line breaks are allowed. Stripping them is more expensive than decoding, so it is only
    a fallback for payloads that fail to decode as is.
    """
    return coalesce(
        _decode_strict(payload), _decode_strict(_strip_line_breaks(payload))
    )


def _decode_strict(payload: ColumnOrName) -> Column:
    """Decode base64, rejecting the whitespace and missing padding that Spark's decoder accepts."""

    def validate(decoded: Column) -> Column:
        size = octet_length(decoded)
        is_padded = (size % 3 == 0) | endswith(payload, lit("="))
        return when(is_padded & (octet_length(payload) == ceil(size / 3) * 4), decoded)

    return let(try_to_binary(payload, lit("base64")), validate)


def _strip_line_breaks(text: ColumnOrName) -> Column:
    return replace(replace(text, lit("\r")), lit("\n"))
