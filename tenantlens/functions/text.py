"""Parse and format names, paths and other short structured strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    concat,
    get,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    transform,
)

from tenantlens.functions.expressions import ColumnOrName, flat_map


def qualified_name(table: ColumnOrName, column: ColumnOrName) -> Column:
    """Format a column reference in formula syntax, 'Table'[Column], without escaping."""
    return concat(lit("'"), table, lit("'["), column, lit("]"))


def join_with_dot(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Join two names with a dot, returning null if either is null."""
    return concat(first, lit("."), second)


def unquote(text: ColumnOrName) -> Column:
    """Strip the first and last characters of a string."""
    return substring(text, 2, length(text) - 2)


def quoted_strings(text: ColumnOrName) -> Column:
    """Extract all double-quoted substrings, from left to right."""
    return regexp_extract_all(text, lit(r'"([^"]*+)"'))


def final_id(text: ColumnOrName) -> Column:
    """Extract a storage name's trailing parenthesized id, e.g. 34 from `Weight (kg) (34)`."""
    return regexp_extract(text, r"\((\d{1,18})\)\z", 1).try_cast("bigint")


def first_parenthesized(text: ColumnOrName) -> Column:
    """Extract the text between the first `(` and the next `)`, or null if there is no match."""
    return get(regexp_extract_all(text, lit(r"\A[^(]*+\(([^)]*+)\)")), 0)


def whitespace_as_html(text: ColumnOrName) -> Column:
    """Replace line feeds with `<br>` and tabs with `&emsp;`, without escaping anything else."""
    return replace(replace(text, lit("\n"), lit("<br>")), lit("\t"), lit("&emsp;"))


def escape_xml(text: ColumnOrName) -> Column:
    """Escape a string for use as XML element content."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = replace(text, lit(character), lit(entity))
    return text


def file_extension(path: ColumnOrName) -> Column:
    """Return the file extension including its dot, or '' if none. Leading dots are ignored."""
    name = ltrim(substring_index(path, "/", -1), lit("."))
    return coalesce(regexp_extract(name, r"\.[^.]*+\z", 0), lit(""))


def bracketed_names(formula: ColumnOrName) -> Column:
    """Extract a formula's distinct `[name]` references, where `name` contains no brackets."""
    return array_distinct(regexp_extract_all(formula, lit(r"\[([^\[\]]*+)\]")))


def escaped_bracketed_names(formula: ColumnOrName) -> Column:
    """Extract every candidate `[name]` reference from a formula, where `]` is escaped as `]]`.

    Enumerating the candidates lets callers match formulas to columns with an equi-join.
    Candidates may overlap: `[a [b]]]` yields `a [b`, `a [b]`, `b` and `b]`.
    """
    spans = regexp_extract_all(formula, lit(r"\[(?=((?:[^\]]++|\]\])*+\]?))"))

    def extract_candidates(span: Column) -> Column:
        unescaped = replace(span, lit("]]"), lit("]"))
        brackets = regexp_extract_all(unescaped, lit(r"\]"), 0)
        return transform(
            brackets,
            lambda bracket, i: call_function(
                "substring_index", unescaped, bracket, i + 1
            ),
        )

    return array_distinct(flat_map(spans, extract_candidates))
