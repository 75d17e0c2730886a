"""Extract a table from an HTML page."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from tenantlens.functions.expressions import ColumnOrName

# Matches comments, scripts, styles and tags. Quoted attribute values may contain `>`.
_MARKUP = (
    r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
    r"""|(</?[a-z][a-z0-9-]*+)(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+(>)"""
)
_FIRST_TABLE = r"(?is)<table>(.*?)(?:</table>|\z)"
# Closing tags are optional in HTML, so a row or cell also ends where the next one starts.
_ROW = r"(?is)<tr>(.*?)(?=</?tr>|\z)"
_CELL = r"(?is)<t[dh]>(.*?)(?=</?t[dh]>|\z)"
_BARE_TAG = r"(?i)</?[a-z][a-z0-9-]*+>"
_OUTER_SPACE = r"(?U)\A\s++|\s++\z"


def first_table(page: ColumnOrName) -> Column:
    """Parse the page's first table into an array of rows, each an array of trimmed cell values."""
    normalized_html = regexp_replace(page, _MARKUP, "$2$3")
    rows = regexp_extract_all(
        regexp_extract(normalized_html, _FIRST_TABLE, 1), lit(_ROW)
    )
    return transform(
        rows, lambda row: transform(regexp_extract_all(row, lit(_CELL)), _cell_text)
    )


def _cell_text(cell: Column) -> Column:
    return regexp_replace(regexp_replace(cell, _BARE_TAG, ""), _OUTER_SPACE, "")
