"""Customer and catalogue reports against plain Python, on rows made up for the tests."""

import datetime as dt
import json
import random
from decimal import Decimal

from martlake.operators import catalogue as P
from martlake.operators import customers as C
from martlake.operators import logs as L
from martlake.operators.groups import linked_groups

UTC = dt.timezone.utc
DAY = dt.date(2026, 12, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_visits_end_after_more_than_half_an_hour(spark):
    rng = random.Random(5)
    gap, base = 30 * 60 * 1000, 1_764_547_200_000
    times = [(rng.choice("ab"), base + rng.randrange(400) * 300_000) for _ in range(150)]
    times += [("edge", base + 7), ("edge", base + 7 + gap), ("edge", base + 8 + 2 * gap)]  # exactly 30 minutes, then 1 ms more
    seen = [(m, str(t), 1, 2, 1) for m, t in times]
    odd = [(None, str(base), 1, 0, 0), ("", str(base), 1, 0, 0), ("a", "123", 1, 0, 0), ("a", None, 1, 0, 0), ("a", f"{base}\n", 1, 0, 0)]
    want = []
    for mid in {m for m, _ in times}:
        visit = []
        for t in sorted(t for m, t in times if m == mid):
            if not visit or t - visit[-1][1] > gap:
                visit.append([t, t, 0])
            visit[-1][1] = t
            visit[-1][2] += 1
        want += [(mid, first, last, n, 2 * n, n) for first, last, n in visit]
    got = C.app_sessions(spark.createDataFrame(seen + odd, "mid_id string, app_time string, starts int, events int, pages int"))
    got = got.selectExpr("mid_id", "unix_millis(session_start)", "unix_millis(session_end)", "starts", "events", "pages")
    assert rows(got) == sorted(want, key=str)
    assert [r[1:] for r in rows(got) if r[0] == "edge"] == [(base + 7, base + 7 + gap, 2, 4, 2), (base + 8 + 2 * gap,) * 2 + (1, 2, 1)]


def test_device_activity_counts_events_and_loaded_pages(spark):
    def event(et):
        return "1764547200000|" + json.dumps({"ap": "app", "cm": {"mid": "d", "t": "1764547200001"}, "et": et})

    page = {"ett": "1", "en": "newsdetail", "kv": {"action": "2"}}
    lines = [event([page, {**page, "kv": {"action": "1"}}, {**page, "kv": None}, 5, {"ett": "1"}]), event([]),
             json.dumps({"mid": "d", "t": "1764547200002", "en": "start"}), "{start", ""]
    raw = spark.createDataFrame([(i, "f", DAY, line) for i, line in enumerate(lines)], "line_id long, file_name string, dt date, line string")
    total = L.device_activity(raw).groupBy("mid_id", "app_time").sum("starts", "events", "pages")
    assert rows(total) == [("d", "1764547200001", 0, 3, 1), ("d", "1764547200002", 1, 0, 0)]


def test_groups_of_chains_stars_and_rings(spark):
    rng = random.Random(9)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    star = [("hub", f"s{i}") for i in range(50)]
    loose = [(f"r{rng.randrange(60)}", f"r{rng.randrange(60)}") for _ in range(40)]
    links = chain + star + loose + loose[:5] + [("self", "self")]
    rng.shuffle(links)
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = linked_groups(spark.createDataFrame(links, "node string, other string"))
    assert rows(got) == sorted(((x, root(x)) for x in linked), key=str)
    assert rows(linked_groups(spark.createDataFrame([], "node string, other string"))) == []


def test_accounts_are_linked_through_shared_devices(spark):
    seen = [("10", "d1"), ("2", "d1"), ("2", "d2"), ("30", "d2"), ("30", "d2"), ("4", None), ("5", ""), ("6", "d3"), ("", "d3"), (None, "d1")]
    got = C.linked_accounts(spark.createDataFrame(seen, "user_id string, mid_id string"), spark.createDataFrame([(30,), (6,), (99,)], "user_id long"))
    assert rows(got) == [("10", "10", 3, False, 1), ("2", "10", 3, False, 1), ("30", "10", 3, True, 1),
                         ("4", "4", 1, False, 0), ("5", "5", 1, False, 0), ("6", "6", 1, True, 1)]


def test_profiles_count_nothing_after_the_day(spark):
    def at(day, hour=0):
        return dt.datetime(2026, day // 100, day % 100, hour, tzinfo=UTC)

    orders = [(1, at(1101, 5), Decimal("1.50")), (1, at(1102), Decimal("2.00")), (1, at(1201, 23), Decimal("4.00")), (1, at(1202), Decimal("8.00"))]
    starts = [("1", DAY), ("1", DAY), ("1", DAY - dt.timedelta(days=3)), ("01", DAY), (" 1", DAY), ("x", DAY), (None, DAY)]
    got = C.user_profile(
        spark.createDataFrame([(1,), (2,)], "id long"),
        spark.createDataFrame(orders, "user_id long, create_time timestamp, total_amount decimal(16,2)"),
        spark.createDataFrame([(1, at(1201, 1), Decimal("4.00")), (1, at(1202), Decimal("8.00"))], "user_id long, payment_time timestamp, total_amount decimal(16,2)"),
        spark.createDataFrame(starts, "user_id string, dt date"), spark.createDataFrame([("1",), ("1",), ("+1",)], "user_id string"), DAY)
    zero = Decimal("0.00")
    assert rows(got) == [
        (1, dt.date(2026, 11, 1), DAY, 3, Decimal("7.50"), 2, Decimal("6.00"), 1, Decimal("4.00"), 2, DAY, 2, DAY),
        (2, None, None, 0, zero, 0, zero, 0, zero, 0, None, 0, DAY)]


def test_companions_are_ranked_by_shared_orders(spark):
    rng = random.Random(3)
    lines = [(rng.randrange(40), rng.randrange(16)) for _ in range(300)] + [(None, 1), (None, 2), (1, None), (1, 99)]
    baskets = {}
    for order, sku in lines:
        if order is not None and sku is not None and sku < 16:
            baskets.setdefault(order, set()).add(sku)
    want = []
    for sku in range(16):
        holding = [b for b in baskets.values() if sku in b]
        shared = {c: sum(c in b for b in holding) for c in range(16) if c != sku}
        best = sorted((-n, c) for c, n in shared.items() if n)[:10]
        want += [(sku, c, i + 1, -n, -n / len(holding)) for i, (n, c) in enumerate(best)]
    got = P.bought_together(spark.createDataFrame(lines, "order_id long, sku_id long"), spark.range(16))
    assert rows(got) == sorted(want, key=str)


def test_category_subtotals_count_orders_and_buyers_once(spark):
    noon = dt.datetime(2026, 12, 1, 12, tzinfo=UTC)
    orders = spark.createDataFrame([(1, 7, noon), (2, 7, noon), (3, 8, noon)], "id long, user_id long, create_time timestamp")
    lines = spark.createDataFrame(
        [(1, 100, Decimal("2.00"), 1), (1, 101, Decimal("3.00"), 2), (2, 100, Decimal("2.00"), 1), (3, 999, Decimal("5.00"), 1), (4, 100, Decimal("9.00"), 9)],
        "order_id long, sku_id long, order_price decimal(16,2), sku_num long")
    skus = spark.createDataFrame([(100, 1, 11, 111, "A", "B", "C"), (101, 1, 11, 112, "A", "B", "D")],
                                 "id long, category1_id long, category2_id long, category3_id long, category1_name string, category2_name string, category3_name string")
    got = {r[1:6]: r[6:] for r in rows(P.category_sales(lines, orders, skus))}
    both, none = (2, 1, 4, Decimal("10.00")), (1, 1, 1, Decimal("5.00"))
    assert got == {
        (0, None, None, None, None): (3, 2, 5, Decimal("15.00")),
        (1, 1, None, None, "A"): both, (2, 1, 11, None, "B"): both,
        (3, 1, 11, 111, "C"): (2, 1, 2, Decimal("4.00")), (3, 1, 11, 112, "D"): (1, 1, 2, Decimal("6.00")),
        **{(level, None, None, None, None): none for level in (1, 2, 3)}}
