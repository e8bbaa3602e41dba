from martlake.__main__ import main


def test_runs_a_query_to_parquet(spark, small, tmp_path):
    assert main(["active_devices", "--tables", small, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1
