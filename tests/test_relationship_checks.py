"""Tests for referential integrity checks, using manually calculated expected counts."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenantlens.semantic.definition import ModelError
from tenantlens.semantic.jobs import check_relationships
from tests.comparing import assert_rows


@pytest.fixture
def check(spark, tmp_path, output_dir):
    trips = {"city.id": [1, 1, 2, 2, 2, 9, 9, None], "code": ["1", "x", *[None] * 6]}
    pq.write_table(pa.table(trips), tmp_path / "trip.parquet")
    city_ids = pa.array([1, 2, 2, 2, 5, 5, None, None], pa.int32())
    pq.write_table(pa.table({"id": city_ids}), tmp_path / "city.parquet")

    def run_check(*key_pairs, **options):
        relationships = [
            {"name": "r", "from": from_col, "to": to_col, "active": False}
            for from_col, to_col in key_pairs
        ]
        path = tmp_path / "model.json"
        path.write_text(
            json.dumps({"tables": ["trip", "city"], "relationships": relationships})
        )
        options |= {"model_file": str(path), "output_dir": output_dir}
        return check_relationships(spark, str(tmp_path), **options)

    return run_check


def test_duplicate_keys_do_not_fan_out_and_all_violations_are_written(check, store):
    endpoints = ("trip", "city.id", "city", "id")
    assert_rows(
        check(*[("trip[city.id]", "city[id]")] * 2),
        [(*endpoints, 8, 1, 2, 1, 2, False)],
    )
    expected_violations = [
        ("orphan", "9", 2, 2),
        ("duplicate", "2", 3, 3),
        ("duplicate", "5", 2, 0),
    ]
    violations_df = store.table("relationship_violations").read()
    assert_rows(
        violations_df, [(*endpoints, *violation) for violation in expected_violations]
    )


def test_keys_with_mismatched_types_compare_as_strings(check):
    result_df = check(also={"trip[code]": "city[id]", "city[id]": "trip[code]"})
    orphans_df = result_df.select("from_table", "orphan_rows", "orphan_keys")
    assert_rows(orphans_df, [("trip", 1, 1), ("city", 5, 2)])


def test_allows_null_keys_and_rejects_unknown_columns(check):
    assert check(("trip[code]", "trip[code]")).first()[-6:] == (8, 6, 0, 0, 0, True)
    assert check().collect() == []
    with pytest.raises(ModelError, match="no column"):
        check(("trip[town]", "city[id]"))
