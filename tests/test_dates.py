import datetime as dt

from pyspark.sql import functions as F

from martlake.functions import dates as D


def test_week_and_month_bounds():
    assert D.monday(dt.date(2027, 1, 1)) == dt.date(2026, 12, 28)
    assert D.sunday(dt.date(2026, 12, 28)) == dt.date(2027, 1, 3)
    assert D.monday(dt.date(2026, 11, 29)) == dt.date(2026, 11, 23)
    assert D.month_end(dt.date(2028, 2, 10)) == dt.date(2028, 2, 29)
    assert D.month_end(dt.date(2026, 12, 31)) == dt.date(2026, 12, 31)
    assert D.span_label(dt.date(2026, 12, 28), dt.date(2027, 1, 3)) == "2026-12-28_2027-01-03"
    assert D.month_label(dt.date(2026, 1, 5)) == "2026-01"


def test_column_helpers_agree_with_python(spark):
    days = [dt.date(2026, 12, 27) + dt.timedelta(days=i) for i in range(10)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r.d: r.m for r in df.select("d", D.week_monday(F.col("d")).alias("m")).collect()}
    assert all(got[d] == D.monday(d) for d in days)


def test_utc_day_of_a_timestamp(spark):
    late = dt.datetime(2026, 11, 30, 23, 59, 59, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(late,)], "t timestamp")
    assert df.select(D.utc_date(F.col("t")).alias("d")).first().d == dt.date(2026, 11, 30)
    assert df.where(D.on_utc_day(F.col("t"), dt.date(2026, 11, 30))).count() == 1
    assert df.where(D.on_utc_day(F.col("t"), dt.date(2026, 12, 1))).count() == 0
