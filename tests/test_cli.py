"""Tests for the command-line interface."""

from __future__ import annotations

import re
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyloom.cli import JOBS, build_parser, main


@pytest.fixture(scope="module")
def parser():
    return build_parser()


def test_every_job_prints_help(parser, capsys):
    for job_name in JOBS:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([job_name, "--help"])
        assert exc_info.value.code == 0
        assert "--output-dir" in capsys.readouterr().out


def test_documented_jobs_match_registered_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE)) == set(JOBS)


def test_options_are_parsed_to_job_parameter_types(parser):
    dashboard_args = parser.parse_args(
        "app_dashboard_job tables --start 2020-12-07 --sources store social --event-names".split()
    )
    assert (dashboard_args.start, dashboard_args.sources) == (
        date(2020, 12, 7),
        ["store", "social"],
    )
    assert dashboard_args.event_names == [] and "end" not in dashboard_args
    refresh_args = parser.parse_args(
        "refresh_feed_rollups tables --store-dir store --end 2019-09-24T19:00".split()
    )
    assert refresh_args.end == datetime(2019, 9, 24, 19)
    ltv_args = parser.parse_args(
        "cohort_ltv tables --single-line visits purchases".split()
    )
    assert ltv_args.single_line == ["visits", "purchases"]


@pytest.mark.parametrize(
    "options",
    [
        ["--start", "tuesday"],
        ["--begin", "2019-09-24"],
        ["--sta", "2019-09-24"],
        ["more"],
    ],
)
def test_invalid_arguments_are_rejected_before_any_write(sample_dir, tmp_path, options):
    with pytest.raises(SystemExit) as exc_info:
        main(
            ["refresh_feed_rollups", sample_dir, "--store-dir", str(tmp_path), *options]
        )
    assert exc_info.value.code == 2
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("cohort_cac", {"cohort_cac"}),
        ("active_users", {"active_users", "period_labels"}),
    ],
)
def test_job_writes_and_prints_output(spark, sample_dir, tmp_path, capsys, job, tables):
    main([job, sample_dir, "--output-dir", str(tmp_path), "--show", "3"])
    assert {path.stem for path in tmp_path.iterdir()} == tables
    assert "only showing top 3 rows" in capsys.readouterr().out
