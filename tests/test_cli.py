"""The command-line runner runs a job of quayside.plans by name."""

from __future__ import annotations

import pytest

from quayside.__main__ import main


def test_cli_writes_a_job_result(spark, small, scratch):
    out = f"{scratch}/runs_per_day"
    main(["reports.runs_per_day", small, "--write", out])
    assert spark.read.parquet(out).count() > 0


def test_cli_rejects_a_bare_name(small):
    with pytest.raises(SystemExit):
        main(["runs_per_day", small])
