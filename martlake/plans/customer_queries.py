"""Runnable customer reports: profiles, visits and linked accounts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators import ads as K
from martlake.operators import customers as C
from martlake.operators import logs as L
from martlake.plans.common import lines, run_day, start_rows
from martlake.session import fresh_dir, materialize
from martlake.sources import warehouse as W
from martlake.sources.tables import read_table, scan_partitions


def user_profile(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, day: _dt.date | str | None = None
) -> DataFrame:
    """Write every user's profile as of D, replacing an earlier run's, and return it as stored."""
    d = run_day(spark, tables_dir, day)
    table = f"{warehouse or fresh_dir(spark, 'warehouse')}/user_profile"
    comments = L.event_log(scan_partitions(lines(spark, tables_dir), None, d), "comment")
    users, orders, payments = (read_table(spark, tables_dir, name) for name in ("user_info", "order_info", "payment_info"))
    profile = C.user_profile(users, orders, payments, start_rows(spark, tables_dir, upto=d), comments, d)
    W.replace_partition(profile, table, dt=d)
    return W.read_table(spark, table, profile.schema).where(F.col("dt") == F.lit(d)).select(profile.columns)


def app_sessions(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the visits of all devices by the day they began, replacing the whole table, and return them as stored."""
    table = f"{warehouse or fresh_dir(spark, 'warehouse')}/app_sessions"
    sessions = C.app_sessions(L.device_activity(lines(spark, tables_dir)))
    sessions.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dt").parquet(table)
    return W.read_table(spark, table, sessions.schema).select(sessions.columns)


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that share devices, to find banned clickers who return under another account."""
    logs = lines(spark, tables_dir)
    seen = L.start_log(logs).select("user_id", "mid_id").unionByName(L.event_envelopes(logs).select("user_id", "mid_id")).distinct()
    bans = K.update_blacklist(K.read_clicks(read_table(spark, tables_dir, "ad_click_lines")))
    return C.linked_accounts(materialize(seen, "seen"), bans)
