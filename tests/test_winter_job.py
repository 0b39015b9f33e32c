"""The winter maximum: sums, eligibility, errors, ties and result files."""

from __future__ import annotations

from solstice.functions.formatting import station_text
from solstice.sources import stations as ST


def test_text_job_fails_without_metadata(spark, scratch):
    import pytest

    from solstice.plans import results

    with pytest.raises(FileNotFoundError):
        results.run_max_value_by_year(spark, scratch + "/none", scratch + "/out", scratch + "/missing.csv")


def test_station_file_lines_are_numbered_in_file_order_across_splits(spark, scratch):
    lines = ["USAF,CLASS"] + [f"{i},1,0,S{i},CO,1.0,1.0,1,1,1.0,1.0,1" for i in range(1, 400)] + ["", "tail"]
    path = scratch + "/stations.csv"
    with open(path, "w", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = ST.read_station_file(spark, path)
        assert df.rdd.getNumPartitions() > 1
        got = sorted((r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(lines, start=1))
