"""Device activity and retention over start logs.

A device is a ``mid_id`` compared exactly (a null ``mid_id`` is one device),
and it is active on day ``d`` when it has a start row with ``dt = d``.  Only
start rows count.

Single-day reports aggregate once per device with map-side partial
aggregation, so a device holding a large share of the rows costs one small
partial row per input partition.  The all-history backfills never loop over
days: each device contributes day *intervals*, turned into +1/-1 events and
summed cumulatively over the calendar, whose size is the number of days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions import dates as D
from martlake.session import materialize
from martlake.schemas import COMMON_COLUMNS

SUMMARY_COLUMNS = [c for c in COMMON_COLUMNS if c != "mid_id"]


def _days(n: int) -> _dt.timedelta:
    return _dt.timedelta(days=n)


# Marks a device's row among its values, so that a device without any value stays.
_PRESENT = -1


def _gather(rows: DataFrame, values: Column, keys: tuple[str, ...]) -> DataFrame:
    """One row per device (and ``keys``) with sorted sets, from (field, value) pairs.

    Values are made distinct as rows of their own, spread by device, field and
    value.  So a device with a large share of the lines is deduplicated by many
    tasks, and only its distinct values meet in one row.
    """
    entry = F.inline(F.concat(F.array(F.struct(F.lit(_PRESENT).alias("field"), F.lit("").alias("value"))), values))
    distinct = rows.select("mid_id", *keys, entry).where(F.col("value").isNotNull()).distinct()
    gathered = distinct.groupBy("mid_id", *keys).agg(F.array_sort(F.collect_list(F.struct("field", "value"))).alias("values"))

    def of(field: int) -> Column:
        return F.transform(F.filter("values", lambda v: v["field"] == field), lambda v: v["value"])

    return gathered.select("mid_id", *keys, *[of(i).alias(c) for i, c in enumerate(SUMMARY_COLUMNS)])


def device_sets(start_rows: DataFrame, *keys: str) -> DataFrame:
    """One row per device (and ``keys``) with each of the 16 other common fields as a sorted set.

    Sets are arrays of distinct non-null values in code-point order; they
    roll up exactly from days to weeks and months, unlike their joined text.
    """
    values = F.array(*[F.struct(F.lit(i).alias("field"), F.col(c).alias("value")) for i, c in enumerate(SUMMARY_COLUMNS)])
    return _gather(start_rows, values, keys)


def rollup_sets(day_sets: DataFrame, *keys: str) -> DataFrame:
    """Merge per-day sets into one set per device (and ``keys``) over the days given."""

    def entries(field: int, column: str) -> Column:
        return F.transform(column, lambda v: F.struct(F.lit(field).alias("field"), v.alias("value")))

    return _gather(day_sets, F.concat(*[entries(i, c) for i, c in enumerate(SUMMARY_COLUMNS)]), keys)


def joined_sets(sets: DataFrame) -> DataFrame:
    """Sets as text: values joined with '|', '' for an empty set."""
    return sets.withColumns({c: F.array_join(c, "|") for c in SUMMARY_COLUMNS})


def device_summary(start_rows: DataFrame, *keys: str) -> DataFrame:
    """One row per device (and ``keys``) with the sorted distinct values of the 16 other common fields."""
    return joined_sets(device_sets(start_rows, *keys))


def week_of(sets: DataFrame, day: _dt.date) -> DataFrame:
    """The device/week summary columns from per-device sets covering ``day``'s week up to ``day``."""
    mon, sun = D.monday(day), D.sunday(day)
    return joined_sets(sets).select(
        "mid_id", *SUMMARY_COLUMNS,
        F.lit(mon).alias("monday_date"), F.lit(sun).alias("sunday_date"),
        F.lit(D.span_label(mon, sun)).alias("wk_dt"),
    )


def month_of(sets: DataFrame, day: _dt.date) -> DataFrame:
    return joined_sets(sets).select("mid_id", *SUMMARY_COLUMNS, F.lit(D.month_label(day)).alias("mn"))


def device_day(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    rows = start_rows.where(F.col("dt") == F.lit(day))
    return device_summary(rows).withColumn("dt", F.lit(day)).select("mid_id", *SUMMARY_COLUMNS, "dt")


def device_week(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    rows = start_rows.where(F.col("dt").between(F.lit(D.monday(day)), F.lit(day)))
    return week_of(device_sets(rows), day)


def device_month(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    rows = start_rows.where(F.col("dt").between(F.lit(D.month_start(day)), F.lit(day)))
    return month_of(device_sets(rows), day)


def device_day_history(start_rows: DataFrame) -> DataFrame:
    """The device/day summary of every day at once, grouped by device and day."""
    return device_summary(start_rows, "dt").select("mid_id", *SUMMARY_COLUMNS, "dt")


def device_week_history(start_rows: DataFrame) -> DataFrame:
    """The device/week summary of every week at once; weeks run from Monday to Sunday."""
    weeks = device_summary(start_rows.withColumn("monday_date", D.week_monday(F.col("dt"))), "monday_date")
    sunday = F.date_add("monday_date", 6)
    return weeks.select("mid_id", *SUMMARY_COLUMNS, "monday_date", sunday.alias("sunday_date"),
                        F.concat_ws("_", F.col("monday_date").cast("string"), sunday.cast("string")).alias("wk_dt"))


def new_devices(start_rows: DataFrame, day: _dt.date | None = None) -> DataFrame:
    """First-seen table: each device active up to ``day`` with its first active day."""
    rows = start_rows if day is None else start_rows.where(F.col("dt") <= F.lit(day))
    return rows.groupBy("mid_id").agg(F.min("dt").alias("create_date"))


# -- single-day reports ---------------------------------------------------------


def active_devices(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    """Devices active on ``day``, in its week and in its month; exactly one row."""
    mon, first = D.monday(day), D.month_start(day)
    rows = start_rows.where(F.col("dt").between(F.lit(min(mon, first)), F.lit(day)))
    per_device = rows.groupBy("mid_id").agg(
        F.max(F.col("dt") == F.lit(day)).alias("d"),
        F.max(F.col("dt") >= F.lit(mon)).alias("w"),
        F.max(F.col("dt") >= F.lit(first)).alias("m"),
    )
    return per_device.agg(
        F.count_if("d").alias("day_count"), F.count_if("w").alias("wk_count"), F.count_if("m").alias("mn_count")
    ).select(
        F.lit(day).alias("dt"), "day_count", "wk_count", "mn_count",
        F.lit("Y" if day.weekday() == 6 else "N").alias("is_weekend"),
        F.lit("Y" if day == D.month_end(day) else "N").alias("is_monthend"),
    )


def _first_last(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    return (
        start_rows.where(F.col("dt") <= F.lit(day))
        .groupBy("mid_id")
        .agg(F.min("dt").alias("first"), F.max("dt").alias("last"))
    )


def silent_devices(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    """Devices active on exactly one day up to ``day``, at least seven days before it."""
    cut = F.lit(day - _days(7))
    fl = _first_last(start_rows, day)
    return fl.agg(F.count_if((F.col("first") == F.col("last")) & (F.col("last") <= cut)).alias("silent_count")).select(
        F.lit(day).alias("dt"), "silent_count"
    )


def churned_devices(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    """Devices whose latest active day up to ``day`` is at least seven days before it."""
    fl = _first_last(start_rows, day)
    return fl.agg(F.count_if(F.col("last") <= F.lit(day - _days(7))).alias("churn_count")).select(
        F.lit(day).alias("dt"), "churn_count"
    )


def returning_devices(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    """Active this week up to ``day``, first seen before the week and absent the week before."""
    mon, sun = D.monday(day), D.sunday(day)
    dt = F.col("dt")
    per_device = (
        start_rows.where(dt <= F.lit(day))
        .groupBy("mid_id")
        .agg(
            F.min("dt").alias("first"),
            F.max(dt >= F.lit(mon)).alias("this_week"),
            F.max(dt.between(F.lit(mon - _days(7)), F.lit(mon - _days(1)))).alias("last_week"),
        )
    )
    hit = F.col("this_week") & (F.col("first") < F.lit(mon)) & ~F.col("last_week")
    return per_device.agg(F.count_if(hit).alias("back_count")).select(
        F.lit(day).alias("dt"), F.lit(D.span_label(mon, sun)).alias("wk_dt"), "back_count"
    )


def three_week_devices(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    """Devices active in each of the three weeks ending with ``day``'s week (up to ``day``)."""
    mon, sun = D.monday(day), D.sunday(day)
    dt = F.col("dt")
    per_device = (
        start_rows.where(dt.between(F.lit(mon - _days(14)), F.lit(day)))
        .groupBy("mid_id")
        .agg(
            F.max(dt <= F.lit(mon - _days(8))).alias("w2"),
            F.max(dt.between(F.lit(mon - _days(7)), F.lit(mon - _days(1)))).alias("w1"),
            F.max(dt >= F.lit(mon)).alias("w0"),
        )
    )
    return per_device.agg(F.count_if(F.col("w0") & F.col("w1") & F.col("w2")).alias("continuity_count")).select(
        F.lit(day).alias("dt"), F.lit(D.span_label(mon - _days(14), sun)).alias("wk_dt"), "continuity_count"
    )


def streak_devices(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    """Devices active on three consecutive days within the seven days ending on ``day``.

    Each device's active days in the window fold into a 7-bit mask with a
    partial ``bit_or``; three consecutive set bits mark a streak.
    """
    first = day - _days(6)
    bit = F.expr(f"shiftleft(1, datediff(dt, DATE'{first.isoformat()}'))")
    masks = (
        start_rows.where(F.col("dt").between(F.lit(first), F.lit(day)))
        .groupBy("mid_id")
        .agg(F.bit_or(bit).alias("m"))
    )
    m = F.col("m")
    run3 = m.bitwiseAND(F.shiftright(m, 1)).bitwiseAND(F.shiftright(m, 2)) != 0
    return masks.agg(F.count_if(run3).alias("continuity_count")).select(
        F.lit(day).alias("dt"), F.lit(D.span_label(first, day)).alias("wk_dt"), "continuity_count"
    )


def activity_reports(start_rows: DataFrame, day: _dt.date) -> DataFrame:
    """All six single-day reports for ``day`` in one row, from one aggregation per device.

    Each device's activity up to ``day`` folds into a few flags and bounds
    (partial aggregation), and one global aggregate counts them: one shuffle
    for what would otherwise be six.
    """
    mon, first = D.monday(day), D.month_start(day)
    dt = F.col("dt")
    w_first = day - _days(6)
    bit = F.when(dt >= F.lit(w_first), F.expr(f"shiftleft(1, datediff(dt, DATE'{w_first.isoformat()}'))")).otherwise(0)
    per_device = (
        start_rows.where(dt <= F.lit(day))
        .groupBy("mid_id")
        .agg(
            F.min("dt").alias("first"),
            F.max("dt").alias("last"),
            F.max(dt == F.lit(day)).alias("d"),
            F.max(dt >= F.lit(mon)).alias("w0"),
            F.max(dt >= F.lit(first)).alias("m"),
            F.max(dt.between(F.lit(mon - _days(7)), F.lit(mon - _days(1)))).alias("w1"),
            F.max(dt.between(F.lit(mon - _days(14)), F.lit(mon - _days(8)))).alias("w2"),
            F.bit_or(bit).alias("mask"),
        )
    )
    m = F.col("mask")
    cut = F.lit(day - _days(7))
    return per_device.agg(
        F.count_if("d").alias("day_count"),
        F.count_if("w0").alias("wk_count"),
        F.count_if("m").alias("mn_count"),
        F.count_if((F.col("first") == F.col("last")) & (F.col("last") <= cut)).alias("silent_count"),
        F.count_if(F.col("last") <= cut).alias("churn_count"),
        F.count_if(F.col("w0") & (F.col("first") < F.lit(mon)) & ~F.col("w1")).alias("back_count"),
        F.count_if(F.col("w0") & F.col("w1") & F.col("w2")).alias("three_week_count"),
        F.count_if(m.bitwiseAND(F.shiftright(m, 1)).bitwiseAND(F.shiftright(m, 2)) != 0).alias("streak_count"),
    ).select(
        F.lit(day).alias("dt"), "day_count", "wk_count", "mn_count",
        F.lit("Y" if day.weekday() == 6 else "N").alias("is_weekend"),
        F.lit("Y" if day == D.month_end(day) else "N").alias("is_monthend"),
        "silent_count", "churn_count", "back_count", "three_week_count", "streak_count",
    )


def split_reports(combined: DataFrame, day: _dt.date) -> dict[str, DataFrame]:
    """The six report tables, each in its own columns, from :func:`activity_reports`' row."""
    mon, sun = D.monday(day), D.sunday(day)
    return {
        "active_devices": combined.select("dt", "day_count", "wk_count", "mn_count", "is_weekend", "is_monthend"),
        "silent_devices": combined.select("dt", "silent_count"),
        "churned_devices": combined.select("dt", "churn_count"),
        "returning_devices": combined.select("dt", F.lit(D.span_label(mon, sun)).alias("wk_dt"), "back_count"),
        "three_week_devices": combined.select(
            "dt", F.lit(D.span_label(mon - _days(14), sun)).alias("wk_dt"),
            F.col("three_week_count").alias("continuity_count")),
        "streak_devices": combined.select(
            "dt", F.lit(D.span_label(day - _days(6), day)).alias("wk_dt"), F.col("streak_count").alias("continuity_count")),
    }


# -- all-history backfills --------------------------------------------------------


def calendar(lines: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest collection day, one row each.

    The two bounds come back to the driver as scalars, so the calendar is a
    small range that never rescans the input.
    """
    lo, hi = lines.agg(F.min("dt"), F.max("dt")).first()
    spark = lines.sparkSession
    if lo is None:
        return spark.createDataFrame([], "dt date")
    return spark.range((hi - lo).days + 1).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("dt"))


def active_days(start_rows: DataFrame) -> DataFrame:
    """Distinct (device, day) pairs: the activity calendar of every device.

    Materialised once: the backfills read it in several branches, and it is
    far smaller than the start lines it comes from.
    """
    return materialize(start_rows.select("mid_id", "dt").distinct())


def _interval_events(spans: DataFrame) -> DataFrame:
    """(start, end) inclusive day spans -> +1 at start, -1 the day after end (end null = open)."""
    spans = spans.where(F.col("end").isNull() | (F.col("start") <= F.col("end")))
    plus = spans.select(F.col("start").alias("day"), F.lit(1).alias("delta"))
    minus = spans.where(F.col("end").isNotNull()).select(F.date_add("end", 1).alias("day"), F.lit(-1).alias("delta"))
    return plus.unionByName(minus)


def _period_first_days(days: DataFrame, period: Column) -> DataFrame:
    """Per device and period: the first active day in it."""
    return days.groupBy("mid_id", period.alias("period")).agg(F.min("dt").alias("first_in"))


def active_devices_history(start_rows: DataFrame, cal: DataFrame) -> DataFrame:
    """The active-device report for every calendar day, each seeing only days up to itself."""
    days = active_days(start_rows)
    day_count = days.groupBy("dt").agg(F.count(F.lit(1)).alias("day_count"))
    wk = _period_first_days(days, D.week_monday(F.col("dt")))
    wk_spans = wk.select(F.col("first_in").alias("start"), F.date_add("period", 6).alias("end"))
    mn = _period_first_days(days, F.trunc("dt", "month"))
    mn_spans = mn.select(F.col("first_in").alias("start"), F.last_day("period").alias("end"))
    periods = _running_many({"wk_count": _interval_events(wk_spans), "mn_count": _interval_events(mn_spans)}, cal)
    return (
        periods.join(day_count, "dt", "left")
        .select(
            "dt",
            F.coalesce("day_count", F.lit(0)).cast("bigint").alias("day_count"),
            "wk_count", "mn_count",
            F.when(F.dayofweek("dt") == 1, "Y").otherwise("N").alias("is_weekend"),
            F.when(F.last_day("dt") == F.col("dt"), "Y").otherwise("N").alias("is_monthend"),
        )
    )


def retention_history(start_rows: DataFrame, cal: DataFrame) -> DataFrame:
    """Silent, churned, returning, three-week and streak counts for every calendar day."""
    days = active_days(start_rows)
    by_day = Window.partitionBy("mid_id").orderBy("dt")
    seq = days.select(
        "mid_id", "dt",
        F.lead("dt").over(by_day).alias("next"),
        F.lag("dt", 2).over(by_day).alias("prev2"),
        F.row_number().over(by_day).alias("n"),
    )
    # Silent on d: first day f <= d-7 and no second active day up to d.
    silent = seq.where(F.col("n") == 1).select(
        F.date_add("dt", 7).alias("start"), F.date_sub("next", 1).alias("end")
    )
    # Churned on d: some active day a <= d-7 and no activity after a up to d.
    churn = seq.select(F.date_add("dt", 7).alias("start"), F.date_sub("next", 1).alias("end"))
    # Streak on d: a run of three days ending at t with d-4 <= t <= d.
    streak_days = (
        seq.where(F.col("prev2") == F.date_sub("dt", 2))
        .select("mid_id", F.explode(F.sequence("dt", F.date_add("dt", 4))).alias("day"))
        .distinct()
        .select("day", F.lit(1).alias("delta"))
    )
    streak_spans = streak_days.select("day", "delta").unionByName(
        streak_days.select(F.date_add("day", 1).alias("day"), F.lit(-1).alias("delta"))
    )

    weeks = _period_first_days(days, D.week_monday(F.col("dt")))
    by_week = Window.partitionBy("mid_id").orderBy("period")
    wseq = weeks.select(
        "mid_id", "period", "first_in",
        F.lag("period", 1).over(by_week).alias("w1"),
        F.lag("period", 2).over(by_week).alias("w2"),
        F.min("first_in").over(Window.partitionBy("mid_id")).alias("first_ever"),
    )
    week_end = F.date_add("period", 6)
    back = wseq.where(
        (F.col("first_ever") < F.col("period"))
        & (F.col("w1").isNull() | (F.col("w1") != F.date_sub("period", 7)))
    ).select(F.col("first_in").alias("start"), week_end.alias("end"))
    three = wseq.where(
        (F.col("w1") == F.date_sub("period", 7)) & (F.col("w2") == F.date_sub("period", 14))
    ).select(F.col("first_in").alias("start"), week_end.alias("end"))

    streams = {
        "silent_count": _interval_events(silent),
        "churn_count": _interval_events(churn),
        "back_count": _interval_events(back),
        "three_week_count": _interval_events(three),
        "streak_count": streak_spans,
    }
    return _running_many(streams, cal)


def _running_many(streams: dict[str, DataFrame], cal: DataFrame) -> DataFrame:
    """Running sums of several +1/-1 event streams at once: one shuffle, one window per stream name."""
    tagged = None
    for name, ev in streams.items():
        part = ev.select(F.lit(name).alias("kind"), "day", F.col("delta").cast("bigint"))
        zeros = cal.select(F.lit(name).alias("kind"), F.col("dt").alias("day"), F.lit(0).cast("bigint").alias("delta"))
        part = part.unionByName(zeros)
        tagged = part if tagged is None else tagged.unionByName(part)
    w = Window.partitionBy("kind").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = (
        tagged.groupBy("kind", "day").agg(F.sum("delta").alias("delta"))
        .select("kind", "day", F.sum("delta").over(w).alias("n"))
    )
    wide = summed.groupBy("day").agg(
        *[F.max(F.when(F.col("kind") == name, F.col("n"))).alias(name) for name in streams]
    )
    return cal.join(wide, cal["dt"] == wide["day"], "left").select(
        "dt", *[F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name) for name in streams]
    )


def approx_active_devices(start_rows: DataFrame, cal: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated daily, week-to-date and month-to-date active devices from mergeable HLL sketches.

    One sketch per day; week and month figures union at most 7 and 31 day
    sketches, so the cost does not grow with the number of devices.
    """
    sketches = (
        start_rows.where(F.col("mid_id").isNotNull())
        .groupBy("dt")
        .agg(F.hll_sketch_agg(F.concat(F.lit("d"), "mid_id"), lg_k).alias("sk"))  # a sketch skips empty texts
    )
    c = cal.select(F.col("dt").alias("d"))

    def rollup(period, name: str) -> DataFrame:
        # Equi-join on the period, then keep the period's days up to d: at most 31 sketches per day.
        left = c.withColumn("p", period(F.col("d")))
        right = sketches.withColumn("p", period(F.col("dt")))
        j = left.join(right, "p").where(F.col("dt") <= F.col("d"))
        return j.groupBy("d").agg(F.hll_sketch_estimate(F.hll_union_agg("sk", True)).cast("double").alias(name))

    dau = rollup(lambda x: x, "dau_est")
    wau = rollup(D.week_monday, "wau_est")
    mau = rollup(lambda x: F.trunc(x, "month"), "mau_est")
    return (
        c.join(dau, "d", "left").join(wau, "d", "left").join(mau, "d", "left")
        .select(
            F.col("d").alias("dt"),
            *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in ("dau_est", "wau_est", "mau_est")],
        )
    )


def cohort_retention(start_rows: DataFrame) -> DataFrame:
    """Weekly device cohorts: for each first-seen week and each later week, the cohort's active devices.

    Works on distinct (device, week) pairs, so a busy device is one row per week.
    """
    weeks = start_rows.select("mid_id", D.week_monday(F.col("dt")).alias("week")).distinct()
    first = weeks.groupBy("mid_id").agg(F.min("week").alias("cohort_week"))
    joined = weeks.join(first, weeks["mid_id"].eqNullSafe(first["mid_id"])).select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    counts = joined.groupBy("cohort_week", "weeks_since").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.where(F.col("weeks_since") == 0).select("cohort_week", F.col("active").alias("cohort_size"))
    return counts.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_since", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def version_adoption(start_rows: DataFrame) -> DataFrame:
    """Per day and app version: devices that started that version, and their share of the day's devices."""
    per_version = (
        start_rows.select("dt", "version_name", "mid_id").distinct()
        .groupBy("dt", "version_name").agg(F.count(F.lit(1)).alias("devices"))
    )
    per_day = start_rows.select("dt", "mid_id").distinct().groupBy("dt").agg(F.count(F.lit(1)).alias("day_devices"))
    return per_version.join(per_day, "dt").select(
        "dt", "version_name", "devices", (F.col("devices") / F.col("day_devices")).cast("double").alias("share")
    )
