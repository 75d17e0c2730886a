"""Tests for the command-line interface."""

import pytest

from tenantlens import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.available_jobs())


def test_job_help_includes_docstring_summary(capsys):
    parser = cli.build_parser()
    for name, job in cli.available_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "expected"),
    [
        (["preview-table", "d", "--limit", "3"], {"limit": 3}),
        (["warm-data-tables", "d", "--no-add-keys"], {"add_keys": False}),
        (
            ["list-items", "d", "--item-types", "App", "Report"],
            {"item_types": ["App", "Report"]},
        ),
        (["summarize-columns", "d", "--group-by"], {"group_by": []}),
        (["refresh-tables", "d", "--scope", '{"t": null}'], {"scope": {"t": None}}),
        (
            ["clear-cache", "d", "--requests", "{}", '{"a": 1}'],
            {"requests": [{}, {"a": 1}]},
        ),
    ],
)
def test_options_are_parsed_as_job_parameter_types(line, expected):
    options = vars(cli.build_parser().parse_args(line))
    common_args = ("job", "data_dir", "only", "save", "show")
    assert {
        name: value for name, value in options.items() if name not in common_args
    } == expected


def test_written_table_can_be_read_back(spark, scrambled, output_dir, tmp_path, capsys):
    assert (
        cli.main(["frame-tables", scrambled, "--output-dir", output_dir, "--show", "2"])
        == 0
    )
    assert "tables_string" in capsys.readouterr().out
    copy_path = str(tmp_path / "copy")
    argv = [
        "read-table",
        output_dir,
        "--table",
        "frame_plan",
        "--only",
        "model_id < 'm4'",
    ]
    assert cli.main([*argv, "--save", copy_path]) == 0
    assert spark.read.parquet(copy_path).count() == 3


def test_check_inputs_accepts_sample_data(sample_data, capsys):
    assert cli.main(["check-inputs", str(sample_data / "sf0.001")]) == 0
    assert "column_segments" in capsys.readouterr().out


def test_user_errors_exit_with_message_instead_of_traceback(
    scrambled, tmp_path, capsys
):
    assert cli.main(["evaluate-measure", scrambled, "--measure", "Profit"]) == 2
    assert "Unknown measure 'Profit'" in capsys.readouterr().err
    assert cli.main(["report-pages", str(tmp_path)]) == 2
    assert "item_definitions.parquet" in capsys.readouterr().err
