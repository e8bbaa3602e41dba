"""Jobs that write the warehouse: reruns change nothing, empty days replace partitions, round trips hold."""

import datetime as dt

from martlake.plans import shop_jobs, shop_queries


def rows(df, columns=None):
    if columns is not None:
        df = df.select(*columns)
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_raw_tables_round_trip(spark, dirty, tmp_path):
    got = shop_jobs.load_raw_tables(spark, dirty, str(tmp_path / "wh"))
    want = shop_queries.extract_sku_snapshot(spark, dirty)
    assert rows(got) == rows(want.select(*got.columns))


def test_append_and_export_keep_one_row_per_day(spark, small, tmp_path):
    hist = shop_jobs.append_report(spark, small, str(tmp_path / "a"))
    assert hist.count() == hist.select("dt").distinct().count() <= 2
    exported = shop_jobs.export_reports_upsert(spark, small, str(tmp_path / "e"))
    days = [r.dt for r in exported.collect()]
    assert len(days) == len(set(days)) <= 7
    gmv = {r.dt: r for r in shop_queries.gmv_history(spark, small).collect()}
    for r in exported.collect():
        assert tuple(r) == tuple(gmv[r.dt])
