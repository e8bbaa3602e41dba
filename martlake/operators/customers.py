"""Customer reports: profiles of users, visits of devices, accounts that share devices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.dates import utc_date, utc_midnight
from martlake.operators.groups import linked_groups
from martlake.schemas import MONEY_SUM

RECENT_DAYS = 30
SESSION_GAP_MS = 30 * 60 * 1000


def _user_number(text: Column) -> Column:
    """The user id that a log line names; null unless it is written exactly as a plain decimal number."""
    number = text.try_cast("bigint")
    return F.when(number.cast("string") == text, number)


def user_profile(users: DataFrame, orders: DataFrame, payments: DataFrame, starts: DataFrame, comments: DataFrame,
                 day: _dt.date) -> DataFrame:
    """One row per user: orders, payments, active days and comments up to ``day``.

    ``starts`` and ``comments`` are log rows up to ``day`` with ``user_id`` as
    text.  Every input is summed by user before it meets the users, so a user
    with very many rows costs one row per join.
    """
    end = F.lit(utc_midnight(day) + _dt.timedelta(days=1))
    recent = F.col("create_time") >= F.lit(utc_midnight(day) - _dt.timedelta(days=RECENT_DAYS - 1))
    amount = F.col("total_amount").cast(MONEY_SUM)
    ordered = orders.where(F.col("create_time") < end).groupBy("user_id").agg(
        utc_date(F.min("create_time")).alias("first_order"), utc_date(F.max("create_time")).alias("last_order"),
        F.count(F.lit(1)).alias("orders"), F.sum(amount).alias("order_amount"),
        F.count_if(recent).alias("recent_orders"), F.sum(F.when(recent, amount)).alias("recent_amount"))
    paid = payments.where(F.col("payment_time") < end).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(amount).alias("payment_amount"))

    def by_user(rows: DataFrame, *sums: Column) -> DataFrame:
        # The number is a sum of its group, not its key: a filter on the key would be moved below the parsing and parse once more.
        return rows.groupBy(F.col("user_id").alias("text")).agg(F.max(_user_number(F.col("user_id"))).alias("user_id"), *sums).drop("text")

    active = by_user(starts, F.count_distinct("dt").alias("active_days"), F.max("dt").alias("last_active"))
    commented = by_user(comments, F.count(F.lit(1)).alias("comments"))

    found = users.select(F.col("id").alias("user_id"))
    for part in (ordered, paid, active, commented):
        found = found.join(part, "user_id", "left")

    def or_zero(*names: str) -> list[Column]:
        return [F.coalesce(n, F.lit(0).cast(MONEY_SUM if n.endswith("amount") else "bigint")).cast(
            MONEY_SUM if n.endswith("amount") else "bigint").alias(n) for n in names]

    return found.select(
        "user_id", "first_order", "last_order",
        *or_zero("orders", "order_amount", "recent_orders", "recent_amount", "payments", "payment_amount", "active_days"),
        "last_active", *or_zero("comments"), F.lit(day).alias("dt"))


def app_sessions(activity: DataFrame) -> DataFrame:
    """Visits of each device: its lines in order of app time, cut where over 30 minutes pass without one.

    ``activity`` rows have ``mid_id``, ``app_time`` and the counts ``starts``,
    ``events`` and ``pages``.  Lines without a device or with a time that is not
    13 digits are left out.  All lines of a device within one half hour of the
    clock belong to one visit, so they are summed first: the window over a
    device sees at most 48 rows a day, however busy it is.
    """
    counts = ["starts", "events", "pages"]
    ms = F.when((F.col("mid_id") != "") & F.col("app_time").rlike(r"^[0-9]{13}\z"), F.col("app_time").try_cast("bigint"))
    half_hours = (
        activity.withColumn("ms", ms)
        .groupBy("mid_id", F.floor(F.col("ms") / SESSION_GAP_MS).alias("half_hour"))
        .agg(F.min("ms").alias("first"), F.max("ms").alias("last"), *[F.sum(c).alias(c) for c in counts])
        # Left out only now: a filter on the lines would be moved below their parsing and parse them once more.
        .where(F.col("first").isNotNull())
    )
    in_order = Window.partitionBy("mid_id").orderBy("half_hour")
    opens = F.coalesce(F.col("first") - F.lag("last").over(in_order) > SESSION_GAP_MS, F.lit(True))
    return (
        half_hours.withColumn("opens", opens.cast("int"))
        .withColumn("visit", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("mid_id", "visit")
        .agg(F.timestamp_millis(F.min("first")).alias("session_start"), F.timestamp_millis(F.max("last")).alias("session_end"),
             *[F.sum(c).alias(c) for c in counts])
        .select("mid_id", "session_start", "session_end", *counts, utc_date(F.col("session_start")).alias("dt"))
    )


def linked_accounts(seen: DataFrame, banned: DataFrame) -> DataFrame:
    """Accounts in groups that share devices, directly or through other accounts, with their banned members.

    ``seen`` rows name the ``user_id`` and ``mid_id`` of a log line, null or ''
    for none; ``banned`` holds the numbers of banned users as ``user_id``.
    """
    used = seen.where(F.col("user_id") != "").select("user_id", F.when(F.col("mid_id") != "", F.col("mid_id")).alias("mid_id"))
    accounts = used.select("user_id").distinct()
    pairs = used.where(F.col("mid_id").isNotNull()).distinct()
    # Every account of a device is tied to the device's first account: a row per use, not per pair of accounts.
    first = pairs.groupBy("mid_id").agg(F.min("user_id").alias("first"))
    ties = pairs.join(first, "mid_id").select(F.col("user_id").alias("node"), F.col("first").alias("other"))
    groups = linked_groups(ties).select(F.col("node").alias("user_id"), "group_id")
    bans = banned.select(F.col("user_id").cast("string").alias("user_id"), F.lit(True).alias("banned")).distinct()
    members = accounts.join(groups, "user_id", "left").join(bans, "user_id", "left").select(
        "user_id", F.coalesce("group_id", "user_id").alias("group_id"), F.coalesce("banned", F.lit(False)).alias("banned"))
    sizes = members.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("banned").alias("banned_accounts"))
    return members.join(sizes, "group_id").select("user_id", "group_id", "accounts", "banned", "banned_accounts")
