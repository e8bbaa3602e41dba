"""Field names and declared schemas shared by every job."""

from __future__ import annotations

# The 17 common fields every app log line carries: JSON key -> column name,
# in the order the detail tables list them.
COMMON_FIELDS: list[tuple[str, str]] = [
    ("mid", "mid_id"),
    ("uid", "user_id"),
    ("vc", "version_code"),
    ("vn", "version_name"),
    ("l", "lang"),
    ("sr", "source"),
    ("os", "os"),
    ("ar", "area"),
    ("md", "model"),
    ("ba", "brand"),
    ("sv", "sdk_version"),
    ("g", "gmail"),
    ("hw", "height_width"),
    ("t", "app_time"),
    ("nw", "network"),
    ("ln", "lng"),
    ("la", "lat"),
]
COMMON_COLUMNS: list[str] = [c for _, c in COMMON_FIELDS]

# Start-log fields beyond the common ones, under their own JSON keys.
START_FIELDS: list[str] = ["entry", "open_ad_type", "action", "loading_time", "detail", "extend1"]
START_LOG_COLUMNS: list[str] = COMMON_COLUMNS + START_FIELDS + ["dt"]

# Per-event payloads: event name -> [(column, kv key, type)], in column order.
# "int" columns keep 32-bit integers written as JSON numbers or digit strings.
EVENT_PAYLOADS: dict[str, list[tuple[str, str, str]]] = {
    "display": [
        ("action", "action", "string"), ("goodsid", "goodsid", "string"), ("place", "place", "string"),
        ("extend1", "extend1", "string"), ("category", "category", "string"),
    ],
    "newsdetail": [
        ("entry", "entry", "string"), ("action", "action", "string"), ("goodsid", "goodsid", "string"),
        ("showtype", "showtype", "string"), ("news_staytime", "news_staytime", "string"),
        ("loading_time", "loading_time", "string"), ("type1", "type1", "string"),
        ("category", "category", "string"),
    ],
    "loading": [
        ("action", "action", "string"), ("loading_time", "loading_time", "string"),
        ("loading_way", "loading_way", "string"), ("extend1", "extend1", "string"),
        ("extend2", "extend2", "string"), ("type", "type", "string"), ("type1", "type1", "string"),
    ],
    "ad": [
        ("entry", "entry", "string"), ("action", "action", "string"), ("content", "content", "string"),
        ("detail", "detail", "string"), ("ad_source", "source", "string"), ("behavior", "behavior", "string"),
        ("newstype", "newstype", "string"), ("show_style", "show_style", "string"),
    ],
    "notification": [
        # noti_type is read from "noti_type" (newer apps) and falls back to "type" (older apps).
        ("action", "action", "string"), ("noti_type", "noti_type|type", "string"),
        ("ap_time", "ap_time", "string"), ("content", "content", "string"),
    ],
    "active_foreground": [("push_id", "push_id", "string"), ("access", "access", "string")],
    "active_background": [("active_source", "active_source", "string")],
    "comment": [
        ("comment_id", "comment_id", "int"), ("userid", "userid", "int"),
        ("p_comment_id", "p_comment_id", "int"), ("content", "content", "string"),
        ("addtime", "addtime", "string"), ("other_id", "other_id", "int"),
        ("praise_count", "praise_count", "int"), ("reply_count", "reply_count", "int"),
    ],
    "favorites": [
        ("id", "id", "int"), ("course_id", "course_id", "int"), ("userid", "userid", "int"),
        ("add_time", "add_time", "string"),
    ],
    "praise": [
        ("id", "id", "int"), ("userid", "userid", "int"), ("target_id", "target_id", "int"),
        ("type", "type", "int"), ("add_time", "add_time", "string"),
    ],
    "error": [("errorBrief", "errorBrief", "string"), ("errorDetail", "errorDetail", "string")],
}
EVENT_NAMES: list[str] = list(EVENT_PAYLOADS)

BASE_EVENT_COLUMNS: list[str] = (
    ["line_id", "pos"] + COMMON_COLUMNS + ["event_name", "event_json", "server_time", "dt"]
)

# Raw inputs as the collectors and the nightly extract deliver them.
APP_LOG_LINES = "line_id bigint, file_name string, dt date, line string"
AD_CLICK_LINES = "msg_id bigint, topic_partition int, arrival_time timestamp, value string"

SHOP_TABLES: dict[str, str] = {
    "base_category1": "id bigint, name string",
    "base_category2": "id bigint, name string, category1_id bigint",
    "base_category3": "id bigint, name string, category2_id bigint",
    "sku_info": (
        "id bigint, spu_id bigint, price decimal(16,2), sku_name string, sku_desc string, weight double, "
        "tm_id bigint, category3_id bigint, create_time timestamp"
    ),
    "user_info": (
        "id bigint, name string, birthday date, gender string, email string, user_level string, "
        "create_time timestamp"
    ),
    "order_info": (
        "id bigint, total_amount decimal(16,2), order_status string, user_id bigint, payment_way string, "
        "out_trade_no string, create_time timestamp, operate_time timestamp"
    ),
    "order_detail": (
        "id bigint, order_id bigint, sku_id bigint, sku_name string, order_price decimal(16,2), "
        "sku_num bigint, create_time timestamp"
    ),
    "payment_info": (
        "id bigint, out_trade_no string, order_id bigint, user_id bigint, alipay_trade_no string, "
        "total_amount decimal(16,2), subject string, payment_type string, payment_time timestamp"
    ),
}

# Column lists of the nightly extracts (the raw ODS partitions), without dt.
EXTRACT_COLUMNS: dict[str, str] = {
    "order_detail": (
        "id bigint, order_id bigint, user_id bigint, sku_id bigint, sku_name string, "
        "order_price decimal(16,2), sku_num bigint, create_time timestamp"
    ),
}

MONEY_SUM = "decimal(38,2)"
