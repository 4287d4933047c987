"""Tests for the command-line interface."""

import pytest

from splitline import cli
from splitline.operators.imputation.encoding import standard_scaling


def test_options_match_job_signature():
    argv = [
        "complete_runners_knn",
        "data",
        "--races",
        "aldmere",
        "corvik",
        "--years",
        "2021",
        "--strict",
    ]
    argv += ["--scaler", "splitline.operators.imputation.encoding:standard_scaling"]
    assert vars(cli.build_parser().parse_args(argv)) == {
        "job": "complete_runners_knn",
        "data_dir": "data",
        "output_dir": None,
        "races": ["aldmere", "corvik"],
        "years": [2021],
        "strict": True,
        "redo": False,
        "neighbours": 5,
        "sweeps": 10,
        "penalty": 1.0,
        "tune_penalty": False,
        "scaler": standard_scaling,
        "knn_imputer": None,
        "iter_imputer": None,
        "editions_at_once": None,
        "result_dir": None,
    }


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)


def test_job_writes_to_result_dir(spark, tiny_dir, out):
    cli.main(
        [
            "split_histograms",
            tiny_dir,
            "--measure",
            "pace",
            "--bins",
            "4",
            "--result-dir",
            out,
        ]
    )
    assert spark.read.parquet(out).count() == 2 * 10 * 4


def test_grouped_settings_are_passed_to_job(spark, tiny_dir, out):
    cli.main(
        [
            "split_trend",
            tiny_dir,
            "--imputer",
            "knn",
            "--races",
            "aldmere",
            "--result-dir",
            out,
        ]
    )
    assert [row.imputer for row in spark.read.parquet(out).collect()] == ["knn"] * 10
