"""Invariants across reports, on the small and the dirty tables."""

import datetime as dt

import pytest

from martlake.plans import activity_queries as AQ
from martlake.plans import shop_queries as SQ

WHICH = ["small", "dirty"]


@pytest.mark.parametrize("which", WHICH)
def test_day_within_week_and_month(request, spark, which):
    tables = request.getfixturevalue(which)
    for r in AQ.active_devices_history(spark, tables).collect():
        assert r.day_count <= r.wk_count and r.day_count <= r.mn_count


@pytest.mark.parametrize("which", WHICH)
def test_silent_within_churned(request, spark, which):
    tables = request.getfixturevalue(which)
    for r in AQ.retention_history(spark, tables).collect():
        assert r.silent_count <= r.churn_count


@pytest.mark.parametrize("which", WHICH)
def test_repeat_buyers_nest(request, spark, which):
    tables = request.getfixturevalue(which)
    for r in SQ.repurchase_history(spark, tables).collect():
        assert r.buyers_3 <= r.buyers_2 <= r.buyers
        assert 0.0 <= r.ratio_3 <= r.ratio_2 <= 1.0


@pytest.mark.parametrize("which", WHICH)
def test_later_days_do_not_change_a_report(request, spark, which):
    tables = request.getfixturevalue(which)
    d = dt.date(2026, 12, 10)
    whole = spark.read.parquet(f"{tables}/app_log_lines.parquet")
    cut = whole.where(whole.dt <= d)
    from martlake.operators import activity as A
    from martlake.operators import logs as L

    for report in (A.active_devices, A.churned_devices, A.returning_devices, A.streak_devices):
        assert report(L.start_log(whole), d).collect() == report(L.start_log(cut), d).collect()


@pytest.mark.parametrize("which", WHICH)
def test_gmv_history_matches_daily(request, spark, which):
    tables = request.getfixturevalue(which)
    hist = {r.dt: tuple(r) for r in SQ.gmv_history(spark, tables).collect()}
    for d in sorted(hist)[-3:]:
        assert [tuple(r) for r in SQ.daily_gmv(spark, tables, d).collect()] == [hist[d]]


def test_day_without_actions_has_no_gmv_row(spark, small):
    assert SQ.daily_gmv(spark, small, dt.date(2027, 3, 1)).count() == 0
    conv = SQ.daily_conversion(spark, small, dt.date(2027, 3, 1)).collect()
    assert len(conv) == 1 and conv[0].visitors == 0 and conv[0].order_ratio is None
