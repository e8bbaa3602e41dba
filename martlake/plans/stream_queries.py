"""Runnable streaming queries: each replays an input table as a file stream and returns the final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.schemas import AD_CLICK_LINES, APP_LOG_LINES
from martlake.session import fresh_dir
from martlake.streaming import clicks as SC
from martlake.streaming import logs as SL
from martlake.streaming.files import table_stream


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, "app_log_lines", APP_LOG_LINES)


def load_raw_logs(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every collected file into the raw start and event tables; returns both tables' rows."""
    wh = warehouse or fresh_dir(spark, "stream-warehouse")
    SL.load_raw_logs(_lines(spark, tables_dir), wh)
    return SL.raw_logs(spark, wh)


def start_log_stream(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse or fresh_dir(spark, "stream-warehouse")
    SL.start_log_stream(_lines(spark, tables_dir), wh)
    return spark.read.parquet(f"{wh}/start_log")


def base_event_log_stream(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse or fresh_dir(spark, "stream-warehouse")
    SL.base_event_log_stream(_lines(spark, tables_dir), wh)
    df = spark.read.parquet(f"{wh}/base_event_log")
    return df.select(*[c for c in df.columns if c != "dt"], "dt")


def new_devices_stream(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    wh = warehouse or fresh_dir(spark, "stream-warehouse")
    SL.new_devices_stream(_lines(spark, tables_dir), wh)
    return SL.first_seen(spark, wh)


def _clicks_job(spark: SparkSession, tables_dir: str, state_dir: str | None) -> SC.AdClickJob:
    state = state_dir or fresh_dir(spark, "ad-clicks")
    return SC.run_ad_click_job(table_stream(spark, tables_dir, "ad_click_lines", AD_CLICK_LINES), state)


def ad_click_realtime(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the streaming ad-click job over the click topic; returns the final click-count table."""
    return _clicks_job(spark, tables_dir, state_dir).click_totals()


def kept_clicks_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the job; returns every click it kept with its batch and raw message, to check bans against the topic."""
    return _clicks_job(spark, tables_dir, state_dir).kept_clicks()


def rejected_log_lines_stream(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every collected file; returns the quarantined lines with their reason."""
    wh = warehouse or fresh_dir(spark, "stream-warehouse")
    SL.load_raw_logs(_lines(spark, tables_dir), wh)
    return SL.quarantine(spark, wh)


def publish_stream(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Run the job and return what it published: region counts, top ads and the minute trend, tagged."""
    job = _clicks_job(spark, tables_dir, state_dir)
    region = job.region_counts().select(
        F.lit("running_ad_clicks").alias("table_name"), "click_date", "province", "city",
        "ad_id", "clicks", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("timestamp").alias("minute"))
    top = job.top_ads().select(
        F.lit("province_top_ads").alias("table_name"), "click_date", "province", F.lit(None).cast("string").alias("city"),
        "ad_id", "clicks", "rank", F.lit(None).cast("timestamp").alias("minute"))
    trend = job.trend().select(
        F.lit("ad_click_trend").alias("table_name"), F.lit(None).cast("date").alias("click_date"),
        F.lit(None).cast("string").alias("province"), F.lit(None).cast("string").alias("city"),
        "ad_id", "clicks", F.lit(None).cast("int").alias("rank"), "minute")
    return region.unionByName(top).unionByName(trend)
