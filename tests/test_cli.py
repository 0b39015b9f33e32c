"""The command line runs jobs and the file-to-file winter maximum."""

from __future__ import annotations

import glob

from solstice.__main__ import main


def test_list_and_run(spark, small_tables, scratch, capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "max_value_by_year" in names and "ingest_archives" in names
    out = scratch + "/winners"
    assert main(["run", "max_value_by_year", small_tables, "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 1
