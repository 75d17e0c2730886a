"""Tests for column expressions. The malformed JSON, base64, HTML and CSV inputs are synthetic."""

import base64
import csv
import io
import itertools
import posixpath
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import DateType, DecimalType, LongType, StringType

from tenantlens.functions import text
from tenantlens.functions.csv_text import csv_fields, split_csv_records, strict_cast
from tenantlens.functions.encoding import decode_payload, encode_payload
from tenantlens.functions.html_text import first_table
from tenantlens.functions.json_text import (
    flag,
    integer,
    number,
    string,
    with_parsed_json,
)


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to strings and maps inputs to results."""

    def run(build_expr, texts):
        df = spark.createDataFrame([(value,) for value in texts], "text string")
        return dict(df.select("text", build_expr(col("text"))).collect())

    return run


def documents(spark, texts, schema):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return with_parsed_json(df, "doc", "text", schema)


def all_texts(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


def test_json_parsing_requires_single_valid_object(spark):
    valid = ["{}", ' {"a": 1}\r\n', '{"a": 1, "a": 2}', '{"a": 1e400}', '{"": "]"}']
    invalid = [
        *[None, "", "null", "[]", '"{}"', "{", "\ufeff{}"],
        *["{} x", "{}{}", "{},{}", "{}]", "{}}", "{},"],
        *[
            "{'a': 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1,}',
            '{"a": "x\ty"}',
            "{/**/}",
        ],
    ]
    parsed_df = documents(spark, valid + invalid, "struct<>").where("doc IS NOT NULL")
    assert [row.text for row in parsed_df.collect()] == valid


def test_json_type_mismatches_return_null(spark):
    expected = {
        '"5"': ("5", "5", None, None, None),
        '"true"': ("true", "true", None, None, None),
        "1": (None, None, 1.0, 1, None),
        "-2.7": (None, None, -2.7, -2, None),
        "5e9": (None, None, 5e9, None, None),
        "true": (None, None, None, None, True),
        "null": (None, None, None, None, None),
        '["x"]': (None, None, None, None, None),
        '{"a": 1}': (None, None, None, None, None),
    }
    texts = [f'{{"s": {value}, "v": {value}}}' for value in expected]
    parsed_df = documents(spark, texts, "struct<s: string, v: variant>")
    actual_df = parsed_df.select(
        "doc.s", *[fn("doc.v") for fn in (string, number, integer, flag)]
    )
    assert [tuple(row) for row in actual_df.collect()] == list(expected.values())


def test_json_keys_are_case_sensitive_and_last_duplicate_wins(spark):
    texts = ['{"a": "x", "a": "y"}', '{"a": "x", "a": 1}', '{"a": "x", "A": "y"}']
    actual = documents(spark, texts, "struct<a: string>").select("doc.a").collect()
    assert [row.a for row in actual] == ["y", None, "x"]


def test_payload_encoding_round_trips(evaluate):
    texts = ["", "a", "ab", "数\r\n" * 500, "😀\x00"]
    assert evaluate(encode_payload, texts) == {
        value: base64.b64encode(value.encode()).decode() for value in texts
    }
    decoded = evaluate(lambda column: decode_payload(encode_payload(column)), texts)
    assert list(decoded.values()) == texts


def test_decode_payload_requires_padded_base64_and_valid_utf8(evaluate):
    utf16 = base64.b64encode("{}".encode("utf-16")).decode()
    valid = ["e30=", "e3\r\n0=", "e30=\n", "\ne30\n="]
    invalid = [
        None,
        "e30",
        "e3 0=",
        "e3 0",
        "e30==",
        "e30=e30=",
        "<error>",
        "e3-=",
        utf16,
    ]
    assert evaluate(decode_payload, valid + invalid) == dict.fromkeys(
        valid, "{}"
    ) | dict.fromkeys(invalid)


@pytest.mark.parametrize(
    ("build", "expected"),
    [
        (
            text.final_id,
            {"W (kg) (34)": 34, f"({'9' * 18})": 10**18 - 1, f"({'9' * 19})": None}
            | dict.fromkeys(["(1) ", "(1)\n", "(-1)", "(٣)", "()", "1)", None]),
        ),
        (
            text.first_parenthesized,
            {"a (b) (c)": "b", "()": "", ") ((a\nb))": "(a\nb", "(a": None, "a": None},
        ),
        (
            text.unquote,
            {"'a'b'": "a'b", "'😀'": "😀", "''": "", "'": "", "": "", None: None},
        ),
        (text.quoted_strings, {'a "" "x\ny" "z': ["", "x\ny"], "none": []}),
        (text.whitespace_as_html, {"<a>\r\n\tb": "<a>\r<br>&emsp;b", None: None}),
        (text.bracketed_names, {"[a]+[a] [[b]] [] [c": ["a", "b", ""]}),
    ],
)
def test_text_helpers(evaluate, build, expected):
    assert evaluate(build, expected) == expected


def test_file_extension_matches_stdlib(evaluate):
    paths = all_texts("a./", 6)
    assert evaluate(text.file_extension, paths) == {
        p: posixpath.splitext(p)[1] for p in paths
    }


def test_escaped_bracketed_names_match_substring_search(evaluate):
    names = all_texts("a[]", 5)
    for formula, actual in evaluate(
        text.escaped_bracketed_names, all_texts("a[]", 7)
    ).items():
        assert set(actual) == {
            name for name in names if f"[{name.replace(']', ']]')}]" in formula
        }


def test_first_table_ignores_layout_attributes_and_other_tables(evaluate):
    simple_html = (
        "<table><tr><th>A</th><th>B</th></tr><tr><td>1 < 2</td><td></td></tr></table>"
    )
    complex_html = """<!-- <table><tr><td>no --><script>"<table><tr><td>no"</script><p class=it's>
        <TABLE title="a > b"><thead><TR\n><th scope='col>'> A <th><b>B</b><br/></thead>
        <tbody><tr><td>\n\t1 < 2\u00a0</td >stray<td><!-- x --></tbody></table >
        <table><tr><td>second</table>"""
    expected_cells = [["A", "B"], ["1 < 2", ""]]
    actual = evaluate(first_table, [simple_html, complex_html, "<p>", None])
    assert list(actual.values()) == [expected_cells, expected_cells, [], None]


def test_csv_splitting_matches_stdlib(evaluate):
    rng = random.Random(0)
    tokens = ["a", " ", ",", ",", '"', '"', '""', "\n", "\r\n", "\\", "数"]
    texts = {"".join(rng.choices(tokens, k=rng.randint(0, 12))) for _ in range(4000)}
    texts.add('"' + 'x""\n' * 20_000 + '",' + "," * 20_000)
    actual = evaluate(
        lambda content: transform(split_csv_records(content), csv_fields), texts
    )
    for content in texts:
        expected = [
            record for record in csv.reader(io.StringIO(content, newline="")) if record
        ]
        assert actual[content] == expected, repr(content)


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (LongType(), {"-7": -7, "007": 7}, ["", " 7", "7.0", "7\n", "9" * 19]),
        (
            DecimalType(5, 2),
            {"-1.5": Decimal("-1.50"), "2.500": Decimal("2.50"), "3": Decimal("3.00")},
            ["", ".", "1.005", "1000", "1e2", "n/a"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025", "2025-1-2", ""],
        ),
        (StringType(), {" a ": " a "}, [""]),
    ],
)
def test_strict_cast_returns_null_for_invalid_or_lossy_values(
    evaluate, data_type, fitting, unfit
):
    expected = fitting | dict.fromkeys(unfit)
    assert evaluate(lambda column: strict_cast(column, data_type), expected) == expected
