"""Reference SQL (DuckDB dialect) stating what the ad-click queries return."""

from __future__ import annotations

CLICKS = """
tok AS (
  SELECT msg_id, arrival_time, value, string_split(value, ' ') AS t FROM ad_click_lines
),
judged AS (
  SELECT *,
    CASE WHEN regexp_full_match(t[1], '[0-9]{12}') THEN try_strptime(t[1], '%Y%m%d%H%M') END AS ts,
    CASE WHEN regexp_full_match(t[4], '-?[0-9]+') THEN TRY_CAST(t[4] AS BIGINT) END AS uid,
    CASE WHEN regexp_full_match(t[5], '-?[0-9]+') THEN TRY_CAST(t[5] AS BIGINT) END AS aid
  FROM tok
),
reasons AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null'
    WHEN len(t) <> 5 THEN 'fields'
    WHEN ts IS NULL THEN 'time'
    WHEN uid IS NULL THEN 'user'
    WHEN aid IS NULL THEN 'ad'
  END AS reason FROM judged
),
clicks AS (
  SELECT msg_id, arrival_time, ts, CAST(ts AS DATE) AS click_date, t[2] AS province, t[3] AS city,
         uid AS user_id, aid AS ad_id, CAST(floor(epoch_us(arrival_time) / 5000000) AS BIGINT) AS batch_id
  FROM reasons WHERE reason IS NULL
)"""

BLACKLIST = f"""{CLICKS.strip()},
per_batch AS (
  SELECT click_date, user_id, ad_id, batch_id, count(*) AS n FROM clicks GROUP BY ALL
),
running AS (
  SELECT *, sum(n) OVER (PARTITION BY click_date, user_id, ad_id ORDER BY batch_id) AS total FROM per_batch
),
bans AS (SELECT user_id, min(batch_id) AS ban_batch FROM running WHERE total >= 5 GROUP BY user_id),
kept AS (
  SELECT c.* FROM clicks c LEFT JOIN bans b USING (user_id)
  WHERE b.ban_batch IS NULL OR c.batch_id <= b.ban_batch
)"""

READ_CLICKS = f"""WITH {CLICKS}
SELECT msg_id, arrival_time, ts, click_date, province, city, user_id, ad_id FROM clicks"""

REJECTED_CLICKS = f"WITH {CLICKS} SELECT msg_id, value, reason FROM reasons WHERE reason IS NOT NULL"

DROP_BLACKLISTED = f"""WITH {BLACKLIST}
SELECT msg_id, arrival_time, ts, click_date, province, city, user_id, ad_id, batch_id FROM kept"""

UPDATE_BLACKLIST = f"WITH {BLACKLIST} SELECT user_id, ban_batch FROM bans"

USER_AD_CLICKS = f"""WITH {BLACKLIST}
SELECT batch_id, click_date, user_id, ad_id, count(*)::BIGINT AS clicks FROM kept GROUP BY ALL"""

ACCUMULATE_CLICKS = f"""WITH {BLACKLIST}
SELECT click_date, user_id, ad_id, count(*)::BIGINT AS clicks FROM kept GROUP BY ALL"""

RUNNING_AD_CLICKS = f"""WITH {BLACKLIST}
SELECT click_date, province, city, ad_id, count(*)::BIGINT AS clicks FROM kept GROUP BY ALL"""

PROVINCE_TOP_ADS = f"""WITH {BLACKLIST},
per_ad AS (SELECT click_date, province, ad_id, count(*)::BIGINT AS clicks FROM kept GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY click_date, province ORDER BY clicks DESC, ad_id ASC) AS rank FROM per_ad
)
SELECT click_date, province, ad_id, clicks, rank::INTEGER AS rank FROM ranked WHERE rank <= 3"""

AD_CLICK_TREND = f"""WITH {CLICKS}
SELECT ts AS minute, ad_id, count(*)::BIGINT AS clicks FROM clicks
WHERE ts BETWEEN (SELECT max(ts) FROM clicks) - INTERVAL 59 MINUTE AND (SELECT max(ts) FROM clicks)
GROUP BY ALL"""

DAILY_AD_CLICKS = f"""WITH {BLACKLIST},
flag AS (
  SELECT c.*, (b.ban_batch IS NULL OR c.batch_id <= b.ban_batch) AS kept FROM clicks c LEFT JOIN bans b USING (user_id)
)
SELECT click_date, province, ad_id, count(*)::BIGINT AS all_clicks, count(*) FILTER (WHERE kept)::BIGINT AS kept_clicks,
       count(*) FILTER (WHERE NOT kept)::BIGINT AS dropped_clicks
FROM flag GROUP BY ALL"""

AD_CLICK_REALTIME = ACCUMULATE_CLICKS

KEPT_CLICKS_STREAM = f"""WITH {BLACKLIST}
SELECT k.batch_id, k.msg_id, l.topic_partition, k.arrival_time, l.value, k.click_date, k.user_id, k.ad_id
FROM kept k JOIN ad_click_lines l USING (msg_id)"""
