"""Command-line jobs: usage, missing profile, printed recommendations, reports."""

from __future__ import annotations

import io
import json
import os

import pytest

from cinerank import cli
from cinerank.plans import leaderboards


def test_missing_profile_fails(spark, sf0001, tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.print_recommendations(spark, sf0001, str(tmp_path / "absent.txt"))


def test_printed_recommendations_from_text_profile(spark, sf0001, tmp_path):
    profile = tmp_path / "personal.txt"
    # A made-up personal profile in the export format, with a header line.
    profile.write_text("userId,movieId,rating,timestamp\n7,12,3.5,1700000001\n7,1,4.5,1700000002\n7,5,0,1700000003\n")
    out = io.StringIO()
    cli.print_recommendations(spark, sf0001, str(profile), out=out)
    lines = out.getvalue().splitlines()
    assert lines[0] == "Movies recommended for you:"
    assert 1 < len(lines) <= 51
    assert lines[1].startswith(" 1: ")
    assert all(line.isascii() for line in lines)


def test_leaderboard_report_is_one_json_lines_file(spark, sf0001, tmp_path):
    out = str(tmp_path / "report")
    report = leaderboards.leaderboard_report_total(spark, sf0001, output_dir=out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as handle:
        rows = [json.loads(line) for line in handle]
    assert len(rows) == report.count()
    assert all(1 <= len(r["leaders"]) <= 5 for r in rows)
    with pytest.raises(Exception):
        leaderboards.leaderboard_report_total(spark, sf0001, output_dir=out)


def test_all_reports_in_one_job_match_the_single_jobs(spark, odd, tmp_path):
    from tests.conftest import rows_of
    together = leaderboards.leaderboard_reports(spark, odd, str(tmp_path / "all"))
    singles = {
        "total_count": leaderboards.leaderboard_report_total,
        "genre_avg": leaderboards.leaderboard_report_genre_avg,
        "user_avg": leaderboards.leaderboard_report_user_avg,
    }
    for metric, job in singles.items():
        assert rows_of(together[metric]) == rows_of(job(spark, odd, output_dir=str(tmp_path / metric)))
