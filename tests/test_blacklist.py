"""The windowed blacklist against a batch-by-batch replay, and hand-made scenarios."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from martlake.operators import ads as K


def replay(rows, threshold=5):
    """Batch-by-batch loop: drop banned users, add kept clicks, then ban users reaching the threshold."""
    by_batch = defaultdict(list)
    for r in rows:
        by_batch[r["batch_id"]].append(r)
    banned, totals, kept = {}, defaultdict(int), []
    for b in sorted(by_batch):
        batch = [r for r in by_batch[b] if r["user_id"] not in banned]
        kept.extend(batch)
        for r in batch:
            totals[(r["click_date"], r["user_id"], r["ad_id"])] += 1
        for (day, user, ad), n in totals.items():
            if n >= threshold and user not in banned:
                banned[user] = b
    return kept, banned


def test_matches_replay_on_tables(spark, dirty):
    clicks = K.with_batch(K.read_clicks(spark.read.parquet(f"{dirty}/ad_click_lines.parquet")))
    rows = [r.asDict() for r in clicks.collect()]
    kept, banned = replay(rows)
    got_kept = sorted(r.msg_id for r in K.drop_blacklisted(clicks).select("msg_id").collect())
    assert got_kept == sorted(r["msg_id"] for r in kept)
    got_bans = {r.user_id: r.ban_batch for r in K.update_blacklist(clicks).collect()}
    assert got_bans == banned


def _clicks(spark, spec):
    """Clicks made up for the test: (arrival second, minute text, user, ad)."""
    base = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    rows = [
        (i, 0, base + dt.timedelta(seconds=s), f"{minute} P C {user} {ad}")
        for i, (s, minute, user, ad) in enumerate(spec)
    ]
    raw = spark.createDataFrame(rows, "msg_id bigint, topic_partition int, arrival_time timestamp, value string")
    return K.read_clicks(raw)


def test_ban_starts_with_the_next_batch(spark):
    spec = [(0, "202611010000", 7, 1)] * 4 + [(5, "202611010000", 7, 1)] * 2 + [(10, "202611010000", 7, 1)]
    clicks = _clicks(spark, spec)
    assert K.drop_blacklisted(clicks).count() == 6
    second_batch = int(dt.datetime(2026, 11, 1, 0, 0, 5, tzinfo=dt.timezone.utc).timestamp()) // 5
    assert [(r.user_id, r.ban_batch) for r in K.update_blacklist(clicks).collect()] == [(7, second_batch)]


def test_clicks_across_midnight_do_not_ban(spark):
    spec = [(0, "202611012359", 8, 1)] * 3 + [(5, "202611020000", 8, 1)] * 3
    clicks = _clicks(spark, spec)
    assert K.update_blacklist(clicks).count() == 0
    assert K.drop_blacklisted(clicks).count() == 6


def test_two_ads_do_not_ban(spark):
    spec = [(0, "202611010000", 9, 1)] * 4 + [(0, "202611010000", 9, 2)] * 4
    assert K.update_blacklist(_clicks(spark, spec)).count() == 0


def test_top_ads_sum_clicks_over_cities(spark):
    region = spark.createDataFrame(
        [(dt.date(2026, 11, 1), "P", "C1", 1, 9), (dt.date(2026, 11, 1), "P", "C1", 2, 5),
         (dt.date(2026, 11, 1), "P", "C2", 2, 5), (dt.date(2026, 11, 1), "P", "C1", 3, 9),
         (dt.date(2026, 11, 1), "P", "C3", 4, 1)],
        "click_date date, province string, city string, ad_id bigint, clicks bigint",
    )
    top = [(r.ad_id, r.clicks, r.rank) for r in K.province_top_ads(region).orderBy("rank").collect()]
    assert top == [(2, 10, 1), (1, 9, 2), (3, 9, 3)]


def test_rejected_reasons(spark):
    rows = [(0, None), (1, "202611010000 P C 1"), (2, "202611010000  P C 1 2"), (3, "20261101000 P C 1 2"),
            (4, "202613010000 P C 1 2"), (5, "202611010000 P C u1 2"), (6, "202611010000 P C 1 x"),
            (7, "202611010000 P C 1 2")]
    raw = spark.createDataFrame(
        [(i, 0, dt.datetime(2026, 11, 1), v) for i, v in rows],
        "msg_id bigint, topic_partition int, arrival_time timestamp, value string",
    )
    reasons = {r.msg_id: r.reason for r in K.rejected_clicks(raw).collect()}
    assert reasons == {0: "null", 1: "fields", 2: "fields", 3: "time", 4: "time", 5: "user", 6: "ad"}
    assert K.read_clicks(raw).count() == 1


def test_counts_from_batches_equal_counting_kept_rows(spark, dirty):
    clicks = K.with_batch(K.read_clicks(spark.read.parquet(f"{dirty}/ad_click_lines.parquet")))
    kept = K.drop_blacklisted(clicks)
    for keys in (K.KEY, ["batch_id", *K.KEY], ["click_date", "province", "city", "ad_id"]):
        got = sorted(map(tuple, K.kept_counts(clicks, keys).collect()))
        want = sorted(map(tuple, kept.groupBy(*keys).count().collect()))
        assert got == want, keys


def test_approximate_reach_is_close(spark, dirty):
    clicks = K.read_clicks(spark.read.parquet(f"{dirty}/ad_click_lines.parquet"))
    per_key = clicks.groupBy("click_date", "ad_id").agg(F.count_distinct("user_id").alias("n"))
    exact = {(r.click_date, r.ad_id): r.n for r in per_key.collect()}
    est = {(r.click_date, r.ad_id): r.users_est for r in K.approx_ad_reach(clicks).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(1.0, 0.05 * n), k
