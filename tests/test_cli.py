"""The command-line runner lists the packaged jobs and runs one."""

from __future__ import annotations

from tests.conftest import tables


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from enrollkit.__main__ import available_jobs, main
    assert {"enrollment_summary_report", "load_enrollments", "streaming_order_upsert"} <= set(available_jobs())
    assert main(["--list"]) == 0
    assert "enrollment_summary_report" in capsys.readouterr().out
    assert main(["top_batches", tables("sf0.001"), "--show", "3"]) == 0
    assert "enrollments" in capsys.readouterr().out
