"""The command-line runner."""

from ridewise.__main__ import main


def test_runs_a_job_into_a_folder(spark, data_root, scratch):
    assert main(["total_rides", f"{data_root}/sf0.001", "--output", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").first().total_rides > 0
