"""The command-line runner."""

from __future__ import annotations

import os

from flightops.__main__ import available_jobs, main
from tests.conftest import folder


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(available_jobs())
    assert {"busiest_routes", "flight_facts_build", "report_book"} <= listed


def test_runs_a_job_into_a_new_folder(spark, scratch):
    out = os.path.join(scratch, "routes")
    assert main(["busiest_routes", folder("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10
