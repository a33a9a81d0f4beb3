"""The command line runs a job over a folder of landed tables."""

import tempfile

from paymart.__main__ import available, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "payroll_summary" in out and "quality_report" in out
    assert set(out) == set(available())


def test_writes_a_job_result(spark, sf001):
    out = tempfile.mkdtemp(prefix="cli-") + "/summary"
    assert main(["country_totals", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
