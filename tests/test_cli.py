"""Test running jobs from the command line."""

import pytest

from weatherframe.cli import main


def test_passes_options_to_job_and_writes_result(spark, awkward_dir, tmp_path, capsys):
    path_args = ["--data-dir", awkward_dir, "--output-dir", str(tmp_path)]
    main(["daily_wettest_points", *path_args, "--n", "2"])
    table_name, output_path = capsys.readouterr().out.split()
    assert table_name == "daily_wettest_points"
    assert {row.place for row in spark.read.parquet(output_path).collect()} == {1, 2}


def test_prints_paths_of_tables_written_by_job(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "answer_prediction_requests",
            "--data-dir",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    table_paths = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert spark.read.json(table_paths["responses"]).count() == 1200


def test_missing_directory_argument_is_a_usage_error():
    with pytest.raises(SystemExit):
        main(["wind_rose"])
