"""The command-line runner lists and runs jobs."""

from __future__ import annotations

from tallyhouse.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == sorted(available_jobs())
    assert {"staged_sales_load", "headline_kpis", "review_feed_stream"} <= set(listed)
    assert "loaded_warehouse" not in listed


def test_runs_a_job_and_prints_it(spark, small_dir, capsys):
    assert main(["kpi_units", small_dir, "--show", "1"]) == 0
    assert "units" in capsys.readouterr().out
