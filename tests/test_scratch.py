"""Tests for intermediate tables in the shared scratch directory."""

import os
import time
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tenantlens.scratch import Scratch, materialize
from tenantlens.session import scratch_folder
from tenantlens.sinks.jobs import leftover_folders
from tests.comparing import assert_rows


def input_file_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_tables_are_deleted_and_materialized_results_persist(spark):
    with Scratch(spark) as scratch:
        first_df = scratch.write(spark.range(10))
        second_df = scratch.write(first_df.where("id < 4"))
        first_files = input_file_paths(first_df)
        second_files = input_file_paths(second_df)
        scratch.release(first_df)
        assert not any(map(Path.exists, first_files))
        result_df = materialize(second_df)
        assert all(map(Path.exists, second_files))
    assert not any(map(Path.exists, second_files))
    assert result_df.count() == 4


def test_release_rejects_tables_not_owned_by_scratch(spark):
    unowned_df = materialize(spark.range(3))
    with Scratch(spark) as scratch, pytest.raises(ValueError):
        scratch.release(unowned_df)
    assert unowned_df.count() == 3


def test_leftover_folders_lists_only_idle_scratch_directories(spark, tmp_path):
    idle, active = (Path(scratch_folder(spark)).name for _ in range(2))
    age_hours = {
        f"{idle}/a": 30,
        f"{idle}/0/b": 26,
        f"{active}/a": 30,
        f"{active}/b": 1,
        "other/a": 30,
    }
    for name, hours in age_hours.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"rows")
        os.utime(tmp_path / name, (0, time.time() - 3600 * hours))
    result_df = leftover_folders(spark, str(tmp_path))
    assert_rows(result_df.drop("last_written_at"), [(f"file:{tmp_path}/{idle}", 2, 8)])
    assert leftover_folders(spark, str(tmp_path), idle_hours=0.5).count() == 2
    assert leftover_folders(spark, str(tmp_path / "absent")).count() == 0
