"""Tables the nightly jobs keep, the default day, the click trend and the streaming job's state, on small rows."""

import datetime as dt

from martlake.operators import ads
from martlake.plans import shop_jobs, shop_queries
from martlake.plans.common import run_day


def rows(df, columns=None):
    return sorted(map(tuple, df.select(*(columns or df.columns)).collect()), key=str)


def test_conversion_history_has_one_row_a_day(spark, small, tmp_path):
    wh = str(tmp_path / "wh")
    last = run_day(spark, small, None)
    for day in (last - dt.timedelta(days=1), last, last):
        shop_jobs.shop_daily_reports(spark, small, wh, day)
    want = shop_queries.daily_conversion(spark, small, last - dt.timedelta(days=1)).union(shop_queries.daily_conversion(spark, small, last))
    assert rows(spark.read.parquet(f"{wh}/ads_conversion"), want.columns) == rows(want)


def test_default_day_comes_from_the_folder_names(spark, tmp_path):
    for day in ("2026-11-30", "2026-12-02"):
        (tmp_path / "app_log_lines.parquet" / f"dt={day}").mkdir(parents=True)
    assert run_day(spark, str(tmp_path), None) == dt.date(2026, 12, 2)
    assert run_day(spark, str(tmp_path), "2026-11-05") == dt.date(2026, 11, 5)


def test_trend_keeps_the_last_hour(spark):
    at = [dt.datetime(2026, 11, 1, h, m) for h, m in ((8, 0), (8, 1), (9, 0), (9, 0))]
    clicks = spark.createDataFrame([(t, 7) for t in at], "ts timestamp, ad_id bigint")
    assert rows(ads.last_minutes(ads.clicks_per_minute(clicks))) == [(at[1], 7, 1), (at[2], 7, 2)]
    assert rows(ads.last_minutes(ads.clicks_per_minute(clicks.limit(0)))) == []
