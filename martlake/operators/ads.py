"""Ad-click operators: parsing, the self-updating fraud blacklist and click reports.

The blacklist replays the topic in 5-second arrival batches.  A batch drops
clicks of users banned in earlier batches and keeps the rest; running totals
per (click_date, user_id, ad_id) add its kept clicks; then every user whose
total reaches the threshold is banned for all later batches.

Until a user is banned, all of their clicks are kept, so the ban batch is
simply the first batch in which one of their cumulative per-day, per-ad
counts reaches the threshold.  That turns the feedback loop into one
windowed running sum over batches, without iterating over batches.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions import clicks as C
from martlake.functions.dates import utc_date

CLICK_COLUMNS = ["msg_id", "arrival_time", "ts", "click_date", "province", "city", "user_id", "ad_id"]
KEY = ["click_date", "user_id", "ad_id"]


def judge_clicks(raw: DataFrame) -> DataFrame:
    """Every message with its parse result and the first failed check (null when valid)."""
    t = C.tokens(F.col("value"))
    ts = C.click_minute(F.get(t, 0))
    return raw.select(
        "*",
        C.rejection_reason(F.col("value")).alias("reason"),
        ts.alias("ts"),
        utc_date(ts).alias("click_date"),
        F.get(t, 1).alias("province"),
        F.get(t, 2).alias("city"),
        C.int64(F.get(t, 3)).alias("user_id"),
        C.int64(F.get(t, 4)).alias("ad_id"),
    )


def read_clicks(raw: DataFrame) -> DataFrame:
    """Valid messages as typed clicks; redeliveries stay, late messages keep their minute."""
    return judge_clicks(raw).where(F.col("reason").isNull()).select(*CLICK_COLUMNS)


def rejected_clicks(raw: DataFrame) -> DataFrame:
    return judge_clicks(raw).where(F.col("reason").isNotNull()).select("msg_id", "value", "reason")


def with_batch(clicks: DataFrame) -> DataFrame:
    return clicks.withColumn("batch_id", C.batch_id(F.col("arrival_time")))


def ban_batches(clicks: DataFrame, threshold: int = C.BAN_THRESHOLD) -> DataFrame:
    """(user_id, ban_batch): the first batch in which a running per-day, per-ad total reaches ``threshold``.

    Clicks are pre-aggregated per batch, so the window over one key holds at
    most one row per 5-second batch.
    """
    per_batch = clicks.groupBy(*KEY, "batch_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_batch.withColumn("total", F.sum("n").over(w))
    return running.where(F.col("total") >= threshold).groupBy("user_id").agg(F.min("batch_id").alias("ban_batch"))


def drop_blacklisted(clicks: DataFrame, threshold: int = C.BAN_THRESHOLD) -> DataFrame:
    """Kept clicks with their ``batch_id``; those of the batch that brings a ban are still kept."""
    clicks = clicks if "batch_id" in clicks.columns else with_batch(clicks)
    return (
        clicks.join(ban_batches(clicks, threshold), "user_id", "left")
        .where(F.col("ban_batch").isNull() | (F.col("batch_id") <= F.col("ban_batch")))
        .select(*CLICK_COLUMNS, "batch_id")
    )


def kept_counts(clicks: DataFrame, keys: list[str], threshold: int = C.BAN_THRESHOLD) -> DataFrame:
    """Kept clicks counted by ``keys``, with the blacklist applied to pre-aggregated counts.

    Clicks are first counted per (keys, user, batch), so the join with the
    per-user ban table sees one row per user and 5-second batch instead of
    one per click: a bot's burst of clicks collapses before the shuffle.
    """
    c = clicks if "batch_id" in clicks.columns else with_batch(clicks)
    bans = ban_batches(c, threshold=threshold)
    grain = list(dict.fromkeys([*keys, "user_id", "batch_id"]))
    per_batch = c.groupBy(*grain).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_batch.join(bans, "user_id", "left")
        .where(F.col("ban_batch").isNull() | (F.col("batch_id") <= F.col("ban_batch")))
        .groupBy(*keys).agg(F.sum("n").alias("clicks"))
    )


def update_blacklist(clicks: DataFrame, threshold: int = C.BAN_THRESHOLD) -> DataFrame:
    return ban_batches(clicks if "batch_id" in clicks.columns else with_batch(clicks), threshold)


def user_ad_clicks(kept: DataFrame) -> DataFrame:
    """Kept clicks per batch, day, user and ad."""
    return kept.groupBy("batch_id", *KEY).agg(F.count(F.lit(1)).alias("clicks"))


def accumulate_clicks(kept: DataFrame) -> DataFrame:
    """Total kept clicks per day, user and ad: the click-count table."""
    return kept.groupBy(*KEY).agg(F.count(F.lit(1)).alias("clicks"))


def merge_counts(totals: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Additive upsert of count tables: new keys inserted, existing keys incremented."""
    return totals.unionByName(delta).groupBy(*keys).agg(F.sum("clicks").alias("clicks"))


def running_ad_clicks(kept: DataFrame) -> DataFrame:
    """Kept clicks per day, province, city and ad (cities are keyed with their province)."""
    return kept.groupBy("click_date", "province", "city", "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def province_top_ads(region_counts: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` ads per day and province by clicks summed over cities; ties by ad id.

    The rank filter lets Spark apply a partial top-k before the shuffle.
    """
    per_ad = region_counts.groupBy("click_date", "province", "ad_id").agg(F.sum("clicks").alias("clicks"))
    w = Window.partitionBy("click_date", "province").orderBy(F.desc("clicks"), F.asc("ad_id"))
    return (
        per_ad.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("click_date", "province", "ad_id", "clicks", F.col("rank").cast("int").alias("rank"))
    )


def clicks_per_minute(clicks: DataFrame) -> DataFrame:
    """Clicks per minute and ad, by event time; banned users count too."""
    return clicks.groupBy(F.col("ts").alias("minute"), "ad_id").agg(F.count(F.lit(1)).alias("clicks"))


def last_minutes(per_minute: DataFrame, minutes: int = 60) -> DataFrame:
    """The ``minutes`` minutes that end with the newest one; no rows without clicks."""
    as_of = per_minute.agg(F.max("minute")).first()[0]
    if as_of is None:
        return per_minute
    return per_minute.where(F.col("minute") > F.lit(as_of - _dt.timedelta(minutes=minutes)))


def approx_ad_reach(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per day and ad (HyperLogLog++; about 1% relative error)."""
    return clicks.groupBy("click_date", "ad_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_est")
    )


def daily_ad_clicks(clicks: DataFrame, bans: DataFrame) -> DataFrame:
    """Valid, kept and dropped clicks per day, province and ad.

    Clicks are counted per (day, province, ad, user, batch) before the join
    with the ban table, then summed with and without the ban.
    """
    c = clicks if "batch_id" in clicks.columns else with_batch(clicks)
    per_batch = c.groupBy("click_date", "province", "ad_id", "user_id", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_batch.join(bans, "user_id", "left").withColumn(
        "kept", F.col("ban_batch").isNull() | (F.col("batch_id") <= F.col("ban_batch"))
    )
    return flagged.groupBy("click_date", "province", "ad_id").agg(
        F.sum("n").alias("all_clicks"), F.sum(F.when(F.col("kept"), F.col("n")).otherwise(0)).alias("kept_clicks")
    ).withColumn("dropped_clicks", F.col("all_clicks") - F.col("kept_clicks"))
