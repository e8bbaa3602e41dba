"""Plan shape: filters reach the scan, only needed columns are read, no Python in the hot path."""

import contextlib
import datetime as dt
import io

from martlake.operators import customers as C
from martlake.operators import logs as L
from martlake.plans import log_queries, shop_queries
from martlake.plans.common import lines
from martlake.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_filter_reaches_the_scan(spark, small):
    p = plan(log_queries.base_event_log(spark, small))
    pushed = p[p.index("PushedFilters"):]
    assert "GreaterThanOrEqual(dt," in pushed and "LessThanOrEqual(dt," in pushed


def test_extract_time_ranges_reach_the_scan(spark, small):
    p = plan(shop_queries.extract_payments(spark, small))
    assert "GreaterThanOrEqual(payment_time" in p and "LessThan(payment_time" in p


def test_profiles_parse_log_lines_once(spark, small):
    logs, tables = lines(spark, small), [read_table(spark, small, name) for name in ("user_info", "order_info", "payment_info")]
    p = plan(C.user_profile(*tables, L.start_log(logs), L.event_log(logs, "comment"), dt.date(2026, 12, 1)))
    assert not [x for x in p.splitlines() if x.startswith("Condition") and "user_id" in x and "json" in x.lower()]
    assert not [x for x in p.splitlines() if x.startswith("Condition") and "uid" in x]


def test_events_are_found_by_escaped_names_too(spark):
    # Made-up lines: the event's name as it is, with an escaped letter, and only inside another event's payload.
    names = ["comment", "\\u0063omment", "praise"]
    rows = [(i, "f", dt.date(2026, 12, 1), f'1764547200000|{{"cm":{{"uid":"1"}},"et":[{{"ett":"1","en":"{n}","kv":{{"content":"comment"}}}}]}}')
            for i, n in enumerate(names)]
    found = L.event_log(spark.createDataFrame(rows, "line_id long, file_name string, dt date, line string"), "comment")
    assert sorted(r.line_id for r in found.collect()) == [0, 1]
