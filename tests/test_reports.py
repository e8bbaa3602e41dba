"""Reports across logs, clicks and orders against plain Python, on rows made up for the tests."""

import datetime as dt
import json
import math
import random
from decimal import Decimal

from martlake.operators import activity as A
from martlake.operators import ads as K
from martlake.operators import logs as L
from martlake.operators import reports as R

T0 = dt.datetime(2026, 11, 1, 23, 50, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_orders_are_credited_to_the_last_kept_click(spark):
    rng = random.Random(2)
    clicks, orders = [], []
    for i in range(400):
        at = T0 + dt.timedelta(minutes=rng.randrange(20))
        arrival = at + dt.timedelta(seconds=rng.randrange(90))
        clicks.append((i, arrival, f"{at:%Y%m%d%H%M} P C {rng.randrange(12)} {rng.randrange(3)}"))
    for i in range(150):
        orders.append((i, rng.randrange(14), T0 + dt.timedelta(seconds=rng.randrange(1200)), Decimal(rng.randrange(500)) / 100))

    # Plain Python: replay the blacklist batch by batch, then look for every order's click.
    parsed = sorted((int(a.timestamp()) // 5, i, dt.datetime.strptime(v.split()[0] + "+0000", "%Y%m%d%H%M%z"), *map(int, v.split()[3:]))
                    for i, a, v in clicks)
    banned, totals, kept = {}, {}, []
    for batch, i, ts, user, ad in parsed:
        if banned.get(user, batch) >= batch:
            kept.append((user, ts, i, ad))
            totals[ts.date(), user, ad] = totals.get((ts.date(), user, ad), 0) + 1
            if totals[ts.date(), user, ad] >= 5:
                banned.setdefault(user, batch)
    want = {}
    for _, user, at, amount in orders:
        click = max(((ts, i, ad) for u, ts, i, ad in kept if u == user and ts <= at), default=(None, None, None))
        want.setdefault((at.date(), click[2]), []).append((user, amount))
    assert banned and any(ad is None for _, ad in want)

    raw = spark.createDataFrame([(i, 0, a, v) for i, a, v in clicks], "msg_id bigint, topic_partition int, arrival_time timestamp, value string")
    bought = spark.createDataFrame(orders, "id bigint, user_id bigint, create_time timestamp, total_amount decimal(16,2)")
    got = rows(R.ad_order_attribution(K.read_clicks(raw), bought))
    assert got == sorted(((day, ad, len(o), len({u for u, _ in o}), sum(a for _, a in o)) for (day, ad), o in want.items()), key=str)


def test_payments_that_do_not_match_their_order(spark):
    orders = [(1, 10), (2, 10), (3, 10), (4, 10), (5, 0), (6, 0)]
    payments = [(1, 10), (2, 4), (3, 10), (3, 10), (6, 1), (9, 7), (9, 1)]
    o = spark.createDataFrame([(i, "PAID", Decimal(a)) for i, a in orders], "id bigint, order_status string, total_amount decimal(16,2)")
    p = spark.createDataFrame([(i, Decimal(a)) for i, a in payments], "order_id bigint, total_amount decimal(16,2)")
    got = {r.order_id: (r.order_status, r.order_amount, r.payments, r.paid_amount, r.difference) for r in R.payment_reconciliation(o, p).collect()}
    assert got == {
        2: ("PAID", 10, 1, 4, -6),  # partly paid
        3: ("PAID", 10, 2, 20, 10),  # paid twice
        4: ("PAID", 10, 0, 0, -10),  # unpaid
        6: ("PAID", 0, 1, 1, 1),
        9: (None, None, 2, 8, 8),  # no such order
    }


def test_slow_loads_equal_sorting_the_times(spark):
    rng = random.Random(4)
    day = dt.date(2026, 11, 1)
    starts = [(day, rng.choice("abc"), rng.choice(["1", "1", "1", "2", "3", None]), rng.choice([None, "", "-1", "x", *map(str, range(30))]))
              for _ in range(900)]
    starts += [(day, "one", "1", "7"), (day, "none", "1", "fast"), (day, "failed", "2", "7"), (day, None, "1", "9" * 18), (day, None, "1", "9" * 20)]
    pages = [(day, "page", "a", "2", "5"), (day, "page", "a", "3", "6"), (day, "page", "a", "1", "6")]
    s = spark.createDataFrame(starts, "dt date, version_code string, action string, loading_time string")
    e = spark.createDataFrame([(d, "newsdetail", *rest) for d, _, *rest in pages],
                              "dt date, event_name string, version_code string, action string, loading_time string")
    want = {("page", "a"): (1, 1, 5)}
    for version in {v for _, v, _, _ in starts}:
        ok = [t for _, v, a, t in starts if v == version and a == "1"]
        times = sorted(int(t) for t in ok if t and t.isdigit() and int(t) < 2**63)
        failed = sum(v == version and a == "2" for _, v, a, _ in starts)
        want["start", version] = (len(ok), failed, times[math.ceil(0.95 * len(times)) - 1] if times else None)
    got = {(r.kind, r.version_code): (r.succeeded, r.failed, r.p95_loading_time) for r in R.app_load_performance(s, e).collect()}
    assert got == want


def _event_line(i, kv, name="display", extra=""):
    body = '{"ap":"x",%s"cm":{"mid":"a"},"et":[{"ett":"1","en":"%s","kv":%s}]}' % (extra, name, kv)
    return i, "f", dt.date(2026, 11, 1), f"1700000000000|{body}"


SCHEMA = "line_id bigint, file_name string, dt date, line string"


def test_a_payload_sent_as_text_is_no_payload(spark):
    sent = [_event_line(1, json.dumps({"action": "2"})), _event_line(2, json.dumps(json.dumps({"action": "2"}))), _event_line(3, "[1]"),
            _event_line(4, '{"action":2,"goodsid":{"a":1.5}}'), _event_line(5, "null")]
    got = {r.line_id: (r.action, r.goodsid) for r in L.event_log(spark.createDataFrame(sent, SCHEMA), "display").collect()}
    assert got == {1: ("2", None), 2: (None, None), 3: (None, None), 4: ("2", '{"a":1.5}'), 5: (None, None)}


def test_the_last_value_of_a_repeated_key_counts(spark):
    sent = [(1, "f", dt.date(2026, 11, 1), '{"mid":"a","en":"start","entry":"1","entry":"2"}'),
            (2, "f", dt.date(2026, 11, 1), '{"mid":"b","en":"start"} x}'),
            _event_line(3, '{"action":"1","action":"2"}', extra='"ap":"y",')]
    lines = spark.createDataFrame(sent, SCHEMA)
    assert {(r.mid_id, r.entry) for r in L.start_log(lines).collect()} == {("a", "2"), (None, None)}
    assert [(r.mid_id, r.action) for r in L.event_log(lines, "display").collect()] == [("a", "2")]


def test_the_estimate_counts_a_device_named_by_an_empty_text(spark):
    starts = spark.createDataFrame([("", dt.date(2026, 11, 1)), ("x", dt.date(2026, 11, 1))], "mid_id string, dt date")
    assert A.approx_active_devices(starts, A.calendar(starts)).first().dau_est == 2
