"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import contextlib
import io

from turnstile.__main__ import jobs, main


def test_list_names_every_job():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["--list"]) == 0
    listed = {line.split(":")[0] for line in buf.getvalue().splitlines()}
    assert listed == set(jobs()) and len(listed) >= 70


def test_runs_a_job_into_parquet(spark, sf001, tmp_path):
    out = tmp_path / "future_games"
    assert main(["future_games", sf001, str(out)]) == 0
    assert spark.read.parquet(str(out)).count() >= 0
