"""The command line a scheduler uses runs a job and writes its result."""

from __future__ import annotations

import posixpath
import tempfile

import pytest

from erp_marts.__main__ import main
from erp_marts import jobs


def test_command_line_writes_the_job_result(spark, sf0001):
    out = posixpath.join(tempfile.mkdtemp(prefix="cli-"), "trial_balance")
    assert main(["trial_balance", "--base", sf0001, "--output", out, "prefix=1", "lo=2024-01-01"]) == 0
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.trial_balance(spark, sf0001, prefix="1").collect())


def test_command_line_rejects_unknown_jobs(sf0001):
    with pytest.raises(SystemExit):
        main(["no_such_job", "--base", sf0001])
