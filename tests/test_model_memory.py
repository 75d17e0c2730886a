"""Tests for warming, saving, refreshing and clearing the column caches of two models."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tenantlens.plans.jobs import warm_resident_columns
from tenantlens.refresh.jobs import refresh_model
from tenantlens.semantic import jobs
from tests.comparing import assert_rows
from tests.tenants import make_storage_column

PRICE = "orders[o_totalprice]"
STATUS = "orders[o_orderstatus]"


def write_orders(folder, *prices):
    columns = {"o_orderkey": range(len(prices)), "o_orderstatus": ["F"] * len(prices)}
    pq.write_to_dataset(
        pa.table(columns | {"o_totalprice": prices}), folder / "orders.parquet"
    )


@pytest.fixture
def folder(spark, tmp_path):
    for model in ("sales", "accounts"):
        write_orders(tmp_path / model, 0.0, 0.0)
    write_orders(tmp_path / "source", 1.0, 2.0, None)
    yield str(tmp_path)
    spark.catalog.clearCache()


def resident_column_stats(spark, folder, model, **options):
    rows = jobs.model_memory(spark, folder, model=model, **options).collect()
    assert len(rows) == 3 and all(
        row.is_resident or row[-2:] == (None, None) for row in rows
    )
    return {
        row.column_name: (row.row_count, row.cardinality)
        for row in rows
        if row.is_resident
    }


def total(spark, folder, model):
    """Return the order total for the single status group and whether it was read from cache."""
    options = {"measure": "Order Total", "group_by": [STATUS]}
    result_df = jobs.evaluate_measure(spark, f"{folder}/{model}", **options)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    return result_df.first().order_total, "InMemoryTableScan" in plan


def test_incrementally_warmed_columns_serve_aggregation_from_cache(
    spark, folder, tmp_path
):
    jobs.warm_columns(spark, folder, model="sales", columns=[PRICE])
    assert total(spark, folder, "sales") == (0.0, False)
    cached_columns_df = jobs.warm_columns(
        spark, folder, model="sales", columns=[STATUS]
    )
    assert_rows(
        cached_columns_df, [("orders", "o_orderstatus"), ("orders", "o_totalprice")]
    )
    for file in tmp_path.glob("sales/*/*.parquet"):
        pq.write_table(pq.read_table(tmp_path / "source" / "orders.parquet"), file)
    assert total(spark, folder, "sales") == (0.0, True)
    assert_rows(
        jobs.clear_model_memory(spark, folder, model="sales"), cached_columns_df
    )
    assert total(spark, folder, "sales") == (3.0, False)


def test_refresh_rewarms_saved_columns_with_new_data(spark, folder, output_dir):
    for model in ("sales", "accounts"):
        jobs.warm_columns(spark, folder, model=model, columns=[PRICE, STATUS])
    stale_stats = {"o_orderstatus": (2, 1), "o_totalprice": (2, 1)}
    options = {"model_dir": f"{folder}/sales", "output_dir": output_dir}
    with pytest.raises(ValueError, match="Unknown refresh type"):
        refresh_model(spark, f"{folder}/source", refresh_type="Full", **options)
    assert resident_column_stats(spark, folder, "sales") == stale_stats

    assert (
        refresh_model(spark, f"{folder}/source", rewarm=False, **options).count() == 2
    )
    assert (
        resident_column_stats(spark, folder, "sales"),
        total(spark, folder, "sales"),
    ) == ({}, (3.0, False))
    refresh_model(spark, f"{folder}/source", **options)
    assert resident_column_stats(spark, folder, "sales") == {
        "o_orderstatus": (3, 1),
        "o_totalprice": (3, 2),
    }
    assert total(spark, folder, "sales") == (3.0, True)
    assert resident_column_stats(spark, folder, "accounts") == stale_stats


def test_models_sharing_files_have_separate_caches(spark, folder, tmp_path):
    (tmp_path / "twin.json").write_text(json.dumps({"tables": ["orders"]}))
    other_options = {"model_file": str(tmp_path / "twin.json")}
    for options in ({}, other_options):
        jobs.warm_columns(spark, folder, model="sales", columns=[PRICE], **options)
    jobs.clear_model_memory(spark, folder, model="sales")
    assert resident_column_stats(spark, folder, "sales") == {}
    assert resident_column_stats(spark, folder, "sales", **other_options) == {
        "o_totalprice": (2, 1)
    }


def test_warms_saved_column_sets_and_reports_missing_columns(
    spark, folder, tenant_of, output_dir
):
    columns = [
        ("orders", "o_orderkey"),
        ("orders", "dropped"),
        ("Gone", "o_totalprice"),
    ]
    data_dir = tenant_of(
        storage_columns=[make_storage_column("m", *column) for column in columns]
    )
    warm_resident_columns(spark, data_dir, output_dir=output_dir)
    jobs.warm_columns(spark, folder, model="accounts", columns=[PRICE])
    jobs.save_model_memory(spark, folder, model="accounts", output_dir=output_dir)
    spark.catalog.clearCache()
    assert resident_column_stats(spark, folder, "accounts") == {}

    options = {"model": "sales", "model_id": "m", "output_dir": output_dir}
    result_df = jobs.warm_saved_columns(spark, folder, **options)
    assert_rows(
        result_df,
        [(*columns[0], "warmed"), (*columns[1], "missing"), (*columns[2], "missing")],
    )
    assert resident_column_stats(spark, folder, "sales") == {"o_orderkey": (2, 2)}
    jobs.warm_saved_columns(spark, folder, model="accounts", output_dir=output_dir)
    assert resident_column_stats(spark, folder, "accounts") == {"o_totalprice": (2, 1)}
