"""The command-line entry writes a job's result."""

import os

import pytest

from marquee.__main__ import main


def test_cli_writes_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_movies_all_time", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 10
    assert os.path.isdir(out)


def test_cli_rejects_unknown_job(sf0001):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001])
