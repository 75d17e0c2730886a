"""Test the command-line interface for corpus jobs."""

from tenantlens import cli


def test_parses_options_by_type():
    argv = ["domain-mix", "corpus", "--targets", '{"en": 1}', "--max-rate", "2"]
    options = cli.build_parser(["llm"]).parse_args(argv)
    assert (options.targets, options.max_rate) == ({"en": 1}, 2.0)


def test_job_saves_result_as_parquet(
    spark, corpus_dir, corpus, output_dir, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    assert cli.main(["personal-data", corpus_dir, "--save", output_dir], ["llm"]) == 0
    assert spark.read.parquet(output_dir).count() == len(corpus)
