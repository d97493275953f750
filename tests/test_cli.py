"""The command-line runner writes a job's result."""

from __future__ import annotations

import os

from conftest import data_root

from folio.__main__ import main
from folio.jobs import JOBS


def test_every_listed_job_runs_and_cli_writes(spark, scratch, capsys):
    assert main(["--list"]) == 0
    assert "enrich_books" in capsys.readouterr().out
    out = os.path.join(scratch, "out")
    assert main(["web_quality_by_day", data_root("sf0.001"), out, "--files", "1"]) == 0
    assert spark.read.parquet(out).count() == 14
    for name, job in JOBS.items():
        assert job(spark, data_root("sf0.001")).columns, name
