"""Reports that join the app's logs, the ad clicks and the shop's orders.

Every input is counted or summed by its join key first, so a user, product or
ad that holds a large share of the rows reaches a join or window as few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import utc_date
from martlake.operators import ads as K
from martlake.schemas import MONEY_SUM


def _share(part: str, whole: str) -> Column:
    """part / whole as a double, null when whole is 0."""
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole)).cast("double")


def last_kept_clicks(clicks: DataFrame) -> DataFrame:
    """(user_id, minute, ad_id): the last click the blacklist kept in each minute of a user, by message id."""
    c = K.with_batch(clicks)
    last = F.max(F.struct("msg_id", "ad_id"))
    per_batch = c.groupBy("user_id", "ts", "batch_id").agg(last.alias("click"))
    return (
        per_batch.join(K.ban_batches(c), "user_id", "left")
        .where(F.col("ban_batch").isNull() | (F.col("batch_id") <= F.col("ban_batch")))
        .groupBy("user_id", F.col("ts").alias("minute")).agg(F.max("click").getField("ad_id").alias("ad_id"))
    )


def ad_order_attribution(clicks: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, buyers and sales per day and ad, each order credited to its buyer's last kept click.

    A click counts from its minute on, so orders are summed by user and
    minute, put in line with the clicks of the user, and take the ad of the
    last click before them.  Orders without one have a null ``ad_id``.
    """
    minute = F.timestamp_seconds(F.floor(F.unix_micros("create_time") / 60_000_000) * 60)
    ordered = orders.groupBy("user_id", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("total_amount").cast(MONEY_SUM)).alias("amount"))
    both = last_kept_clicks(clicks).unionByName(ordered, allowMissingColumns=True)
    # A click goes before the orders of its minute.
    so_far = Window.partitionBy("user_id").orderBy("minute", F.col("orders").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    credited = both.withColumn("ad_id", F.last("ad_id", ignorenulls=True).over(so_far)).where(F.col("orders").isNotNull())
    per_buyer = credited.groupBy(utc_date(F.col("minute")).alias("dt"), "ad_id", "user_id").agg(
        F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    return per_buyer.groupBy("dt", "ad_id").agg(
        F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"), F.sum("amount").cast(MONEY_SUM).alias("order_amount"))


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments do not add up to their total, and payments that name no order.

    ``difference`` is the amount paid less the amount ordered: negative where
    money is missing.
    """
    paid = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(F.col("total_amount").cast(MONEY_SUM)).alias("paid_amount"))
    ordered = orders.select(F.col("id").alias("order_id"), "order_status", F.col("total_amount").alias("order_amount"),
                            F.lit(True).alias("known"))
    zero = F.lit(0).cast(MONEY_SUM)
    both = ordered.join(paid, "order_id", "full").withColumns({
        "payments": F.coalesce("payments", F.lit(0)), "paid_amount": F.coalesce("paid_amount", zero)})
    difference = F.col("paid_amount") - F.coalesce(F.col("order_amount").cast(MONEY_SUM), zero)
    return both.withColumn("difference", difference.cast(MONEY_SUM)).where(
        F.col("known").isNull() | (F.col("difference") != 0)
    ).select("order_id", "order_status", "order_amount", "payments", "paid_amount", "difference")


# What counts as a load that succeeded or failed: kind -> action codes.
START_ACTIONS = {"succeeded": "1", "failed": "2"}
LIST_ACTIONS = {"succeeded": "2", "failed": "3"}


def _loads(rows: DataFrame, kind: Column, actions: dict[str, str]) -> DataFrame:
    return rows.where(F.col("action").isin(list(actions.values()))).select(
        "dt", kind.alias("kind"), "version_code", (F.col("action") == actions["succeeded"]).alias("ok"),
        F.when(F.col("loading_time").rlike(r"^[0-9]+\z"), F.col("loading_time").try_cast("bigint")).alias("time"))


def app_load_performance(starts: DataFrame, events: DataFrame, quantile_pct: int = 95) -> DataFrame:
    """Loads that succeeded and failed per day, kind and app version, and the time 95% of them stay within.

    ``starts`` are start-log rows, ``events`` the ``loading`` and ``newsdetail``
    events with ``action`` and ``loading_time``.  The percentile is exact: loads
    are counted by their time, and the smallest time is taken at which the
    running count reaches the share.  It covers successful loads with a time
    in whole digits.
    """
    kind = F.when(F.col("event_name") == "loading", "list").otherwise("page")
    loads = _loads(starts, F.lit("start"), START_ACTIONS).unionByName(_loads(events, kind, LIST_ACTIONS))
    key = ["dt", "kind", "version_code"]
    timed = F.when(F.col("ok"), F.col("time"))
    per_time = loads.groupBy(*key, timed.alias("time")).agg(
        F.count_if("ok").alias("succeeded"), F.count_if(~F.col("ok")).alias("failed"))
    counted = F.when(F.col("time").isNotNull(), F.col("succeeded"))
    up_to = Window.partitionBy(*key).orderBy(F.asc_nulls_last("time"))
    ranked = per_time.withColumns({
        "reached": F.sum(counted).over(up_to), "timed": F.sum(counted).over(Window.partitionBy(*key))})
    slow = F.min(F.when(100 * F.col("reached") >= quantile_pct * F.col("timed"), F.col("time")))
    return ranked.groupBy(*key).agg(
        F.sum("succeeded").alias("succeeded"), F.sum("failed").alias("failed"), slow.alias("p95_loading_time")
    ).select(*key, "succeeded", "failed", (F.col("failed") / (F.col("succeeded") + F.col("failed"))).cast("double").alias("failure_rate"),
             "p95_loading_time")


def product_funnel(events: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per day and product: times shown, clicked and viewed in the app, order lines and items ordered.

    ``events`` are ``display`` and ``newsdetail`` events with ``goodsid`` and
    ``action``; ``order_lines`` have ``dt``, ``sku_id`` and ``sku_num``.
    """
    shown, page = F.col("event_name") == "display", F.col("event_name") == "newsdetail"
    steps = {"shown": shown & (F.col("action") == "1"), "clicked": shown & (F.col("action") == "2"),
             "viewed": page & (F.col("action") == "2")}
    seen = events.groupBy("dt", "goodsid").agg(*[F.count_if(step).alias(name) for name, step in steps.items()])
    ordered = order_lines.groupBy("dt", F.col("sku_id").cast("string").alias("goodsid")).agg(
        F.count(F.lit(1)).alias("order_lines"), F.sum("sku_num").alias("sku_num"))
    counts = [*steps, "order_lines", "sku_num"]
    both = seen.unionByName(ordered, allowMissingColumns=True).groupBy("dt", "goodsid").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return both.where(F.greatest("shown", "clicked", "viewed", "order_lines") > 0).select(
        "dt", "goodsid", *counts, _share("clicked", "shown").alias("click_rate"))


# Steps of an in-app ad, by action code.
AD_STEPS = {"requested": "1", "from_cache": "2", "slot_shown": "3", "ad_shown": "4", "clicked": "5"}


def in_app_ad_funnel(ads: DataFrame) -> DataFrame:
    """Per day and ad source: in-app ad events at each step, and clicks per slot and per ad shown."""
    return ads.groupBy("dt", "ad_source").agg(
        *[F.count_if(F.col("action") == code).alias(step) for step, code in AD_STEPS.items()]
    ).select("dt", "ad_source", *AD_STEPS, _share("clicked", "slot_shown").alias("slot_click_rate"),
             _share("clicked", "ad_shown").alias("ad_click_rate"))


def conversion_by_day(device_days: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Visitors, orderers and payers of every day that has any.

    ``device_days`` are (mid_id, dt) rows; a missing ``mid_id`` is one device.
    """
    kinds = {"visitors": device_days.select("dt", F.struct(F.col("mid_id").alias("id")).cast("struct<id:string>").alias("who")),
             "orderers": orders.select(utc_date(F.col("create_time")).alias("dt"), F.struct(F.col("user_id").cast("string").alias("id")).alias("who")),
             "payers": payments.select(utc_date(F.col("payment_time")).alias("dt"), F.struct(F.col("user_id").cast("string").alias("id")).alias("who"))}
    seen = None
    for kind, rows in kinds.items():
        rows = rows.select("dt", F.lit(kind).alias("kind"), "who")
        seen = rows if seen is None else seen.unionByName(rows)
    return seen.distinct().groupBy("dt").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]).select(
        "dt", "visitors", "orderers", _share("orderers", "visitors").alias("order_ratio"), "payers",
        _share("payers", "visitors").alias("pay_ratio"))
