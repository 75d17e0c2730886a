"""Tests that JSON text edits match edits to the parsed value and preserve all other characters."""

import json

from hypothesis import given
from hypothesis import strategies as st

from tenantlens.functions.json_edits import Node, apply_edits
from tenantlens.models.editing import apply_measure_changes

KEYS = st.sampled_from(["a", "b", '"}', "é"])
VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('[]{},:"\\ \né'),
    lambda children: st.lists(children, max_size=3) | st.dictionaries(KEYS, children),
)


@given(st.dictionaries(KEYS, VALUES), KEYS, VALUES, st.sampled_from([None, 0, 2]))
def test_text_edit_matches_parsed_document_edit(document, key, value, indent):
    text = f" {json.dumps(document, indent=indent)}\n"
    assert json.loads(
        apply_edits(text, [Node(text).setting(key, value)])
    ) == document | {key: value}
    entries = document[key] if isinstance(document.get(key), list) else []
    appended = json.loads(apply_edits(text, [Node(text).appending(key, [value])]))
    assert appended == document | {key: [*entries, value]}


def test_unedited_values_are_preserved_verbatim(spark):
    template = r"""{ "z": [1e400, 1.0, -0.0, 1234567890123456789012345678901234567890, "\ud800x\/"],
      "model": 1, "model": {"tables": [
        {"name": "T", "measures": [ {"expression": %s, "name": "Old"} ,{"name":"Bare"%s}%s
        ]}, {"measures": %s, "name": "U"}]}}"""
    before = template % ('["a",\n"b"]', "", "", "null")
    added = (
        ', {"name": "New", "expression": "数"}',
        '[{"name": "Next", "expression": ""}]',
    )
    after = template % (r'"\"x\""', ', "expression": "y"', *added)

    files_df = spark.createDataFrame([("m", before)], "model_id string, text string")
    schema = "model_id string, measure_name string, measure_expression string"
    updates_df = spark.createDataFrame(
        [("m", "Old", '"x"'), ("m", "Bare", "y")], schema
    )
    new_measures = [("m", "New", "数", "T", 1), ("m", "Next", "", "U", 2)]
    inserts_df = spark.createDataFrame(
        new_measures, f"{schema}, table_name string, created_by int"
    )
    assert apply_measure_changes(files_df, updates_df, inserts_df).collect() == [
        ("m", 2, 2, 0, after)
    ]
