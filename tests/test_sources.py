"""Raw text partitions and tables of lines: date selection, blank lines, missing days, pushdown."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lines import BASE
from logbeam.sources.raw_logs import MissingLogDate, lines_for_dates, read_raw_text, require_dates
from logbeam.sources.tables import LogTables


@pytest.fixture
def text_root(tmp_path):
    root = tmp_path / "logs"
    for day, content in [(1, BASE + "\n\n  \n" + BASE + "\n"), (2, BASE + "\n"), (3, "junk\n")]:
        d = root / "year=2025" / "month=09" / f"day={day:02d}"
        d.mkdir(parents=True)
        (d / "web-1.log").write_text(content)
    return str(root)


def test_reads_requested_days_with_blank_lines(spark, text_root):
    rows = read_raw_text(spark, text_root, ["2025-09-01"]).collect()
    assert sorted(r["value"] for r in rows) == sorted([BASE, "", "  ", BASE])
    assert {r["log_date"] for r in rows} == {"2025-09-01"}


def test_other_days_are_not_listed(spark, text_root):
    df = read_raw_text(spark, text_root, [dt.date(2025, 9, 2)])
    files = df.inputFiles()
    assert len(files) == 1 and "day=02" in files[0]


def test_missing_day_is_an_error(spark, text_root):
    with pytest.raises(MissingLogDate):
        read_raw_text(spark, text_root, ["2025-09-01", "2025-09-05"])


def test_table_date_filter_reaches_the_scan(spark, small_dir):
    lines = lines_for_dates(LogTables(spark, small_dir).access_lines(), ["2025-09-03"])
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "year" in plan.split("PushedFilters")[1][:400]
    assert {r["log_date"] for r in lines.select("log_date").distinct().collect()} == {"2025-09-03"}


def test_requested_date_without_lines_fails(spark, small_dir):
    lines = lines_for_dates(LogTables(spark, small_dir).access_lines(), ["2025-09-03", "2030-01-01"])
    with pytest.raises(MissingLogDate):
        require_dates(lines, ["2025-09-03", "2030-01-01"])


def test_ingest_keeps_every_row(spark, small_dir):
    from logbeam import jobs

    t = LogTables(spark, small_dir).access_lines()
    assert jobs.ingest_day_partition(spark, small_dir).count() == t.count()
    assert os.path.exists(small_dir)
