"""The command-line runner lists the jobs and runs one over a table folder."""

import os
import tempfile

from skytrace.__main__ import main
from skytrace.plans.registry import JOBS


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_the_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(), "hist")
    assert main(["run", "qc_score_histogram", sf0001, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and {r.qc_score for r in rows} <= {0, 30, 40, 60, 70, 100}
