"""Tests for the command-line interface."""

import pytest

from quarterlight.cli import find_jobs, main
from tests.building import BOUNDARY_TABLES, columns


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "run_all_reports" in find_jobs()
    assert all(name in help_text for name in find_jobs())


def test_job_with_policy_override_prints_result(spark, data_of, capsys):
    data = data_of(**BOUNDARY_TABLES)
    main(["forecast_summary", "--data", data, "--policy", "conversion_factor=0.5"])
    assert "412500.0" in capsys.readouterr().out


def test_parses_typed_options_and_saves_result(spark, data_of, out):
    options = ["--set", "months=1", "--set", "end_month=2027-06-01"]
    main(
        [
            "monthly_targets",
            "--data",
            data_of(**BOUNDARY_TABLES),
            "--save",
            out,
            *options,
        ]
    )
    assert columns(spark.read.parquet(out), "seasonality") == [(1.04,)] * 4


@pytest.mark.parametrize(
    "mistake", [["--set", "speed=2"], ["--policy", "luck=1"], ["--set", "limit"]]
)
def test_invalid_arguments_are_reported_before_job_runs(mistake, capsys):
    with pytest.raises(SystemExit):
        main(["top_risk_accounts", "--data", "nowhere", *mistake])
    assert mistake[1].partition("=")[0] in capsys.readouterr().err
