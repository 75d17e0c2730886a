"""Tests for refresh duration estimates and stored table refreshes."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from tenantlens.refresh import jobs
from tenantlens.statements import build_statement
from tests.comparing import assert_rows, query_duckdb
from tests.tenants import timestamp_at, make_poll

FIRST_HELD_OUT_DAY = date(2025, 3, 22)
HELD_OUT_SECOND = 21 * 86_400


def completed_refreshes(data_dir):
    return query_duckdb(data_dir, build_statement("completed_refreshes")).to_pandas()


@pytest.mark.parametrize("source", ["sample", "scrambled"])
def test_duration_percentiles_are_within_rank_tolerance(
    spark, sample_data, scrambled, source
):
    data_dir = str(sample_data / "sf0.1") if source == "sample" else scrambled
    groups = (
        completed_refreshes(data_dir).groupby(["start_day", "refresh_type"]).seconds
    )
    rows = jobs.refresh_duration_percentiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        durations = sorted(groups.get_group((row.start_day, row.refresh_type)))
        assert (row.refresh_count, row.max_seconds) == (len(durations), durations[-1])
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 1) / 100 * len(durations)), 1)
            max_rank = math.ceil((percentile + 1) / 100 * len(durations))
            assert row[f"p{percentile}_seconds"] in durations[min_rank - 1 : max_rank]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_linear_baseline_on_holdout_set(spark, sample_data, scale):
    data_dir = str(sample_data / scale)
    runs = completed_refreshes(data_dir).query("seconds > 0")
    is_training = runs.start_day < FIRST_HELD_OUT_DAY
    training = runs[is_training]
    holdout = runs[~is_training]
    baseline = np.polyfit(np.log1p(training.model_size), np.log(training.seconds), 1)
    baseline_errors = np.polyval(baseline, np.log1p(holdout.model_size)) - np.log(
        holdout.seconds
    )

    forecast_df = jobs.refresh_duration_model(spark, data_dir)
    assert_rows(
        forecast_df.drop("predicted_seconds"), holdout.drop(columns="start_day").values
    )
    errors = [
        math.log(row.predicted_seconds / row.actual_seconds)
        for row in forecast_df.collect()
    ]
    assert np.linalg.norm(errors) < 0.95 * np.linalg.norm(baseline_errors)


def test_holdout_durations_do_not_leak_into_forecast(spark, tenant_of):
    def predict_durations(polls):
        forecast_df = jobs.refresh_duration_model(spark, tenant_of(refresh_polls=polls))
        return [row.predicted_seconds for row in forecast_df.collect()]

    holdout_polls = [
        make_poll(
            f"later{n}",
            HELD_OUT_SECOND + n,
            "Completed",
            started_at=timestamp_at(HELD_OUT_SECOND),
        )
        for n in (1, 5000)
    ]
    assert predict_durations(holdout_polls) == [None, None]
    training_polls = [
        make_poll("earlier", 8, "Completed"),
        make_poll("instant", 0, "Completed"),
    ]
    assert predict_durations(holdout_polls + training_polls) == pytest.approx([8, 8])


@pytest.fixture
def refresh(spark, tenant_of, output_dir):
    """Provide a helper that refreshes orders (one per year) and returns stored partition totals."""

    def run_refresh(prices_by_year, partitions, refresh_type):
        orders = [
            {"o_orderdate": year and datetime(year, 1, 1), "o_totalprice": float(price)}
            for year, price in prices_by_year.items()
        ]
        summary_df = jobs.refresh_tables(
            spark,
            tenant_of(orders=orders),
            scope={"orders": partitions},
            refresh_type=refresh_type,
            output_dir=output_dir,
        )
        return {row.partition_name: row.total for row in summary_df.collect()}

    return run_refresh


def test_full_refresh_overwrites_only_selected_partitions(refresh, tmp_path):
    totals = refresh({1999: 1, 2000: 1, None: 1}, None, "full")
    assert totals == {"1999": 1, "2000": 1, "undated": 1}
    mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}
    for _ in range(2):
        totals = refresh(
            {1999: 2, 2001: 2, None: 2}, ["2000", "2001", "undated"], "full"
        )
        assert totals == {"1999": 1, "2001": 2, "undated": 2}
    assert {file: file.stat().st_mtime_ns for file in mtimes} == mtimes != {}
    assert refresh({2002: 3}, None, "dataOnly") == {"2002": 3}


def test_automatic_calculate_clear_values_and_defragment_refreshes(refresh):
    assert refresh({1999: 1, 2000: 1}, None, "automatic") == {"1999": 1, "2000": 1}
    updated_prices = {1999: 2, 2000: 2}
    assert refresh(updated_prices, None, "calculate") == {"1999": 1, "2000": 1}
    assert refresh(updated_prices, ["2000"], "clearValues") == {"1999": 1}
    assert refresh(updated_prices, None, "automatic") == {"1999": 1, "2000": 2}
    assert refresh(updated_prices, None, "defragment") == {"1999": 1, "2000": 2}
    assert refresh(updated_prices, None, "clearValues") == {}


def test_reports_partition_state_after_each_step(spark, tenant_of, refresh, output_dir):
    refresh({1999: 1, 2000: 1}, None, "full")
    orders = [
        {"o_orderdate": datetime(y, 1, 1), "o_totalprice": 5.0}
        for y in (1999, 2000, 2000)
    ]
    steps = [{"refresh_type": "clearValues", "scope": {"orders": ["2000"]}}, {}]
    options = {"steps": [*steps, {"refresh_type": "full"}], "output_dir": output_dir}
    result_df = jobs.refresh_in_steps(
        spark, tenant_of(orders=orders), tables=["orders"], **options
    )
    assert_rows(
        result_df.drop("table_name"),
        [
            (1, "clearValues", "1999", 1, 1.0),
            (1, "clearValues", "2000", 0, 0.0),
            (2, "automatic", "1999", 1, 1.0),
            (2, "automatic", "2000", 2, 10.0),
            (3, "full", "1999", 1, 5.0),
            (3, "full", "2000", 2, 10.0),
        ],
    )


def test_rejects_unknown_refresh_types_and_tables(spark, scrambled):
    with pytest.raises(ValueError, match="Unknown refresh type"):
        jobs.refresh_tables(spark, scrambled, refresh_type="Full")
    with pytest.raises(ValueError, match="Unknown table"):
        jobs.refresh_tables(spark, scrambled, scope={"order": None})
