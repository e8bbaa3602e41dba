"""Streaming loaders: a stop and restart loads each file once and ends like one batch run."""

from pyspark.sql import functions as F

from martlake.operators import logs as L
from martlake.plans import activity_queries, log_queries
from martlake.schemas import APP_LOG_LINES
from martlake.streaming import logs as SL
from martlake.streaming.files import file_stream


def land(spark, tables, landing, first: bool):
    """Append one file per collection day, the first half or the rest."""
    lines = spark.read.parquet(f"{tables}/app_log_lines.parquet")
    days = sorted(r.dt for r in lines.select("dt").distinct().collect())
    half = days[: len(days) // 2] if first else days[len(days) // 2:]
    for d in half:
        lines.where(F.col("dt") == F.lit(d)).coalesce(1).write.mode("append").parquet(landing)


def test_raw_logs_survive_restart(spark, small, tmp_path):
    landing, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    land(spark, small, landing, True)
    SL.load_raw_logs(file_stream(spark, landing, APP_LOG_LINES, max_files=3), wh)
    land(spark, small, landing, False)
    SL.load_raw_logs(file_stream(spark, landing, APP_LOG_LINES, max_files=3), wh)
    got = SL.raw_logs(spark, wh)
    lines = spark.read.parquet(f"{small}/app_log_lines.parquet")
    assert got.count() == L.valid_start_logs(lines).count() + L.valid_event_logs(lines).count()
    assert got.select("line_id").distinct().count() == got.count()


def test_first_seen_stream_equals_batch(spark, small, tmp_path):
    landing, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    land(spark, small, landing, False)
    SL.new_devices_stream(file_stream(spark, landing, APP_LOG_LINES, max_files=2), wh)
    land(spark, small, landing, True)  # earlier days arrive late and lower create_date
    SL.new_devices_stream(file_stream(spark, landing, APP_LOG_LINES, max_files=2), wh)
    got = sorted(map(tuple, SL.first_seen(spark, wh).collect()), key=str)
    want = sorted(map(tuple, activity_queries.new_devices(spark, small).collect()), key=str)
    assert got == want


def test_base_events_stream_equals_batch(spark, small, tmp_path):
    landing, wh = str(tmp_path / "landing"), str(tmp_path / "wh")
    land(spark, small, landing, True)
    land(spark, small, landing, False)
    SL.base_event_log_stream(file_stream(spark, landing, APP_LOG_LINES, max_files=5), wh)
    got = spark.read.parquet(f"{wh}/base_event_log")
    want = L.base_event_log(spark.read.parquet(f"{small}/app_log_lines.parquet"))
    key = ["line_id", "pos", "event_name", "mid_id", "dt"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))
    assert log_queries.base_event_log is not None
