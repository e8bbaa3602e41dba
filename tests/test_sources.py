import datetime as dt

from martlake.plans.common import run_day
from martlake.sources import warehouse as W
from martlake.sources.tables import scan_partitions


def frame(spark, days):
    return spark.createDataFrame([(i, dt.date(2026, 11, d)) for i, d in enumerate(days)], "id bigint, dt date")


def test_scan_bounds_are_inclusive_and_optional(spark):
    df = frame(spark, [1, 2, 3, 4])
    assert scan_partitions(df, "2026-11-02", "2026-11-03").count() == 2
    assert scan_partitions(df, None, dt.date(2026, 11, 2)).count() == 2
    assert scan_partitions(df, dt.date(2026, 11, 4), None).count() == 1
    assert scan_partitions(df).count() == 4
    assert scan_partitions(df, "2026-11-05", "2026-11-01").count() == 0


def test_partition_replacement(spark, tmp_path):
    table = str(tmp_path / "t")
    W.replace_partitions(frame(spark, [1, 1, 2, 3]), table, "dt")
    W.replace_partitions(frame(spark, [2]), table, "dt")  # only day 2 is replaced
    got = sorted((r.dt.day, r.id) for r in W.read_table(spark, table).collect())
    assert got == [(1, 0), (1, 1), (2, 0), (3, 3)]
    W.replace_partition(frame(spark, []).drop("dt"), table, dt=dt.date(2026, 11, 1))  # an empty result still replaces
    assert sorted(r.dt.day for r in W.read_table(spark, table).collect()) == [2, 3]
    assert W.partition_values(spark, table, "dt") == {"2026-11-01", "2026-11-02", "2026-11-03"}
    assert W.read_table(spark, str(tmp_path / "absent"), "id bigint").count() == 0


def test_the_run_day_is_yesterday_without_app_logs(spark, tmp_path):
    yesterday = dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1)
    assert run_day(spark, str(tmp_path), None) == yesterday
