"""Tests for the command-line interface."""

from datetime import date

import pytest

from homeroom.cli import build_parser, jobs, main
from homeroom.plans.features_sql import LATEST_WITHDRAWAL
from tests.comparing import assert_matches_sql


def test_options_match_job_parameters():
    parse_args = build_parser().parse_args
    report_args = parse_args(
        ["daily_report", "data", "--run-date", "2024-02-01", "--return-df-no-writes"]
    )
    assert report_args.run_date == date(2024, 2, 1)
    assert report_args.return_df_no_writes and report_args.output is None
    tuning_args = parse_args(["tune_boosted_trees", "data", "--rounds", "10", "20"])
    assert (tuning_args.rounds, tuning_args.max_leaves) == ([10, 20], (8, 31))


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in jobs())


def test_job_writes_result_and_prints_only_row_count(
    spark, small_dir, tmp_path, capsys
):
    main(["latest_withdrawal", small_dir, "--result", str(tmp_path)])
    saved_df = spark.read.parquet(str(tmp_path))
    assert_matches_sql(saved_df, LATEST_WITHDRAWAL, small_dir)
    assert capsys.readouterr().out == f"latest_withdrawal: {saved_df.count()} rows\n"


def test_run_date_without_training_cohort_exits_with_error_message(spark, small_dir):
    with pytest.raises(SystemExit, match="attrition_report: The training set is empty"):
        main(["attrition_report", small_dir, "--run-date", "2024-01-22"])
