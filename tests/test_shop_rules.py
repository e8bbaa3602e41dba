"""Shop rules on a small hand-made set of tables (every row below is made up for the test)."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from martlake.plans import shop_queries as SQ
from martlake.schemas import APP_LOG_LINES, SHOP_TABLES

D = dt.date(2026, 11, 10)
UTC = dt.timezone.utc


def ts(day_offset: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(D.year, D.month, D.day, hour, tzinfo=UTC) + dt.timedelta(days=day_offset)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("shop")
    data = {
        "base_category1": [(1, "Books")],
        "base_category2": [(10, "Fiction", 1)],
        "base_category3": [(100, "Crime", 10), (101, "Orphan", 99)],
        "sku_info": [
            (1000, 1, Decimal("5.00"), "novel", "a novel", 0.3, 7, 100, ts(-30)),
            (1001, 2, Decimal("9.00"), "lost", "broken chain", None, 8, 101, ts(-30)),
        ],
        "user_info": [(1, "ann", dt.date(1990, 11, 10), "F", "a@x.test", "2", ts(-60)),
                      (2, "bo", None, " M", None, "1", ts(-60))],
        "order_info": [
            # Created on D and changed on D+1: counted on D only.
            (50, Decimal("20.00"), "PAID", 1, "online", "t50", ts(0), ts(1)),
            (51, Decimal("9.00"), "CREATED", 2, None, "t51", ts(0, 23), None),
        ],
        "order_detail": [
            (500, 50, 1000, "novel", Decimal("5.00"), 2, ts(0)),
            (501, 50, 1000, "novel", Decimal("5.00"), 2, ts(0)),
            (502, 51, 1001, "lost", Decimal("9.00"), 1, ts(0, 23)),
            (503, 99, 1000, "novel", Decimal("5.00"), 1, ts(0)),
        ],
        "payment_info": [(70, "t50", 50, 1, "a70", Decimal("20.00"), "s", "card", ts(1, 0))],
    }
    for name, rows in data.items():
        spark.createDataFrame(rows, SHOP_TABLES[name]).write.parquet(str(root / f"{name}.parquet"))
    # A comment-only user: an event line on D with a comment from uid 3.
    body = {"cm": {"mid": "m3", "uid": "3"}, "et": [{"en": "comment", "kv": {"comment_id": 1, "userid": 3}}]}
    lines = [
        (1, "f", D, "1780000000000|" + json.dumps(body)),
        (2, "f", D + dt.timedelta(days=1), '{"mid":"m1","en":"start"}'),
    ]
    spark.createDataFrame(lines, APP_LOG_LINES).write.parquet(str(root / "app_log_lines.parquet"))
    return str(root)


def test_order_changed_later_counts_once(spark, tables):
    on_d = {r.user_id: r for r in SQ.user_action(spark, tables, D).collect()}
    assert on_d["1"].order_count == 1 and on_d["1"].order_amount == Decimal("20.00")
    assert on_d["1"].payment_count == 0
    next_day = {r.user_id: r for r in SQ.user_action(spark, tables, D + dt.timedelta(days=1)).collect()}
    assert next_day["1"].order_count == 0 and next_day["1"].payment_count == 1
    assert [r.id for r in SQ.extract_changed_orders(spark, tables, D + dt.timedelta(days=1)).collect()] == [50]


def test_comment_only_user_has_zero_orders(spark, tables):
    r = {r.user_id: r for r in SQ.user_action(spark, tables, D).collect()}["3"]
    assert (r.order_count, r.order_amount, r.payment_count, r.comment_count) == (0, Decimal("0.00"), 0, 1)


def test_broken_category_chain(spark, tables):
    assert [r.id for r in SQ.sku_dimension(spark, tables, D).collect()] == [1000]
    sales = {r.sku_id: r for r in SQ.sale_detail(spark, tables, D).collect()}
    assert sales[1001].tm_id is None and sales[1001].order_count == 1
    assert sales[1000].order_count == 2 and sales[1000].sku_num == 4 and sales[1000].order_amount == Decimal("20.00")
    assert sales[1000].age == 36.0 and sales[1001].age is None


def test_lines_of_missing_orders_are_left_out(spark, tables):
    assert sorted(r.id for r in SQ.extract_order_lines(spark, tables, D).collect()) == [500, 501, 502]


def test_two_lines_of_one_brand_make_a_repeat_buyer(spark, tables):
    rows = {(r.tm_id, r.category1_id): r for r in SQ.repurchase_rate(spark, tables, D).collect()}
    assert rows[(7, 1)].buyers == 1 and rows[(7, 1)].buyers_2 == 1 and rows[(7, 1)].ratio_2 == 1.0
    assert rows[(None, None)].buyers == 1 and rows[(None, None)].buyers_2 == 0
