"""Device activity reports on hand-made start rows, checked against direct counts."""

import datetime as dt
import re

import pytest

from martlake.operators import activity as A

D = dt.date(2026, 11, 29)  # a Sunday


def days(*offsets):
    return [D + dt.timedelta(days=o) for o in offsets]


def rows(spark, spec):
    """Start rows made up for the test: device -> active days."""
    data = [(mid, d) for mid, ds in spec.items() for d in ds]
    return spark.createDataFrame(data, "mid_id string, dt date")


def one(df):
    out = df.collect()
    assert len(out) == 1
    return out[0]


def test_flags_and_periods(spark):
    r = rows(spark, {"a": days(0), "b": days(-3), "c": days(-20), None: days(0, -1)})
    got = one(A.active_devices(r, D))
    assert (got.day_count, got.wk_count, got.mn_count) == (2, 3, 4)
    assert (got.is_weekend, got.is_monthend) == ("Y", "N")
    assert one(A.active_devices(r, dt.date(2026, 11, 30))).is_monthend == "Y"


def test_empty_input_gives_one_zero_row(spark):
    r = spark.createDataFrame([], "mid_id string, dt date")
    for f in (A.active_devices, A.silent_devices, A.churned_devices, A.returning_devices,
              A.three_week_devices, A.streak_devices):
        got = one(f(r, D))
        assert all(v in (0, "Y", "N") or isinstance(v, (str, dt.date)) for v in got)


def test_silent_and_churned(spark):
    r = rows(spark, {"only_d7": days(-7), "only_d6": days(-6), "twice": days(-9, -8), "later": days(1)})
    assert one(A.silent_devices(r, D)).silent_count == 1
    assert one(A.churned_devices(r, D)).churn_count == 2


def test_returning(spark):
    # Active this week, first seen two weeks ago, absent last week.
    r = rows(spark, {"back": days(-19, -2), "new": days(-2), "steady": days(-9, -2)})
    assert one(A.returning_devices(r, D)).back_count == 1


def test_three_weeks_and_streaks(spark):
    r = rows(spark, {"x": days(-20, -10, -1), "y": days(-10, -1), "run": days(-6, -5, -4), "early": days(-7, -6, -5),
                     "two_runs": days(-6, -5, -4, -2, -1, 0)})
    assert one(A.three_week_devices(r, D)).continuity_count == 1
    assert one(A.streak_devices(r, D)).continuity_count == 2


@pytest.mark.parametrize("which", ["small", "dirty"])
def test_history_equals_single_days(request, spark, which):
    from martlake.plans import activity_queries as Q
    from martlake.plans.common import lines

    tables = request.getfixturevalue(which)
    hist = {r.dt: r for r in Q.retention_history(spark, tables).collect()}
    act = {r.dt: r for r in Q.active_devices_history(spark, tables).collect()}
    lo, hi = min(hist), max(hist)
    for d in [lo, lo + dt.timedelta(days=9), hi - dt.timedelta(days=3), hi]:
        assert tuple(one(Q.active_devices(spark, tables, d))) == tuple(act[d])
        assert one(Q.silent_devices(spark, tables, d)).silent_count == hist[d].silent_count
        assert one(Q.churned_devices(spark, tables, d)).churn_count == hist[d].churn_count
        assert one(Q.returning_devices(spark, tables, d)).back_count == hist[d].back_count
        assert one(Q.three_week_devices(spark, tables, d)).continuity_count == hist[d].three_week_count
        assert one(Q.streak_devices(spark, tables, d)).continuity_count == hist[d].streak_count
    assert len(hist) == (hi - lo).days + 1
    assert lines(spark, tables).count() > 0


def test_approximate_counts_are_close(spark, small):
    from martlake.plans import activity_queries as Q

    exact = {r.dt: r for r in Q.active_devices_history(spark, small).collect()}
    for r in Q.approx_active_devices(spark, small).collect():
        e = exact[r.dt]
        # Exact counts include the null device; the estimate counts non-null devices only.
        for est, ex in ((r.dau_est, e.day_count), (r.wau_est, e.wk_count), (r.mau_est, e.mn_count)):
            assert abs(est - ex) <= max(1.0, 0.05 * ex)


@pytest.mark.parametrize("which", ["small", "dirty"])
def test_combined_reports_equal_single_reports(request, spark, which):
    from martlake.plans.common import run_day, start_rows

    tables = request.getfixturevalue(which)
    d = run_day(spark, tables, None)
    rows_ = start_rows(spark, tables, d)
    combined = A.split_reports(A.activity_reports(rows_, d), d)
    for name, single in [("active_devices", A.active_devices), ("silent_devices", A.silent_devices),
                         ("churned_devices", A.churned_devices), ("returning_devices", A.returning_devices),
                         ("three_week_devices", A.three_week_devices), ("streak_devices", A.streak_devices)]:
        assert one(combined[name]) == one(single(rows_, d)), name


def test_value_sets_of_a_busy_device_are_spread(spark):
    """Start rows made up for the test: one device sends a third of them, each with its own time."""
    values = {c: None for c in A.SUMMARY_COLUMNS}
    sent = [("busy", D, {**values, "app_time": str(i % 900), "os": "ß" if i % 2 else "a"}) for i in range(1000)]
    sent += [(f"d{i}", D, {**values, "lang": "en"}) for i in range(1999)] + [(None, D, values)]
    schema = "mid_id string, dt date, " + ", ".join(f"{c} string" for c in A.SUMMARY_COLUMNS)
    starts = spark.createDataFrame([(m, d, *v.values()) for m, d, v in sent], schema)
    got = {r.mid_id: r for r in A.device_day(starts, D).collect()}
    assert len(got) == 2001
    assert got["busy"].app_time == "|".join(sorted(map(str, range(900)))) and got["busy"].os == "a|ß" and got["busy"].lang == ""
    assert got["d5"].lang == "en" and got[None].lang == ""
    by_week = A.device_week(starts, D).drop("monday_date", "sunday_date", "wk_dt")
    assert sorted(map(tuple, A.joined_sets(A.rollup_sets(A.device_sets(starts, "dt"))).collect()), key=str) == sorted(map(tuple, by_week.collect()), key=str)
    plan = A.device_day(starts, D)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(mid_id#\d+, field#\d+, value#\d+", plan)
