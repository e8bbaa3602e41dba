"""Event-line flattening on hand-made envelopes."""

import json

from martlake.operators import logs as L

# Envelopes made up for the test.
GOOD = {"ett": "1", "en": "display", "kv": {"action": "2", "goodsid": 9, "place": None}}
LINES = [
    "1700000000000|" + json.dumps({"cm": {"mid": "m1", "uid": 5, "l": None}, "et": [GOOD, 5, {"kv": {}}, {"en": 3}, "s",
                                   {"en": "notification", "kv": {"type": "4"}}]}),
    "1700000000001|" + json.dumps({"cm": {"mid": "m2"}}),
    "1700000000002|" + json.dumps({"cm": {"mid": "m3"}, "et": []}),
    "1700000000003|" + '{"cm":{"mid":"m4"},"et":[{"en":"display"}',
    "1700000000004|" + json.dumps({"et": [{"en": "comment", "kv": {"comment_id": "12", "userid": 2**33, "p_comment_id": 1.5,
                                                                     "content": "  héllo 😀 ", "reply_count": -3}}]}),
]


def frame(spark):
    rows = [(i, "f", None, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, dt date, line string")


def test_envelope_fields_and_counts(spark):
    env = {r.line_id: r for r in L.event_envelopes(frame(spark)).collect()}
    assert env[0].mid_id == "m1" and env[0].user_id == "" and env[0].lang == "" and env[0].n_events == 6
    assert env[1].n_events == 0 and env[2].n_events == 0
    # Line 3 is not valid JSON (it is cut short): empty common fields, no events.
    assert env[3].mid_id == "" and env[3].n_events == 0
    assert env[4].mid_id == ""


def test_only_objects_with_string_names_explode(spark):
    ev = sorted((r.line_id, r.pos, r.event_name) for r in L.explode_events(frame(spark)).collect())
    assert ev == [(0, 0, "display"), (0, 5, "notification"), (4, 0, "comment")]
    first = [r for r in L.explode_events(frame(spark)).collect() if r.pos == 0 and r.line_id == 0][0]
    assert json.loads(first.event_json) == GOOD


def test_payload_columns(spark):
    d = L.event_log(frame(spark), "display").collect()[0]
    assert (d.action, d.goodsid, d.place, d.extend1) == ("2", "9", None, None)
    n = L.event_log(frame(spark), "notification").collect()[0]
    assert n.noti_type == "4"
    c = L.event_log(frame(spark), "comment").collect()[0]
    assert (c.comment_id, c.userid, c.p_comment_id, c.reply_count) == (12, None, None, -3)
    assert c.content == "  héllo 😀 "


def test_start_log_fields(spark):
    # Start lines made up for the test.
    lines = ['{"mid":"a","uid":7,"l":null,"en":"start","entry":"1"}', "{start}", '\t{"mid":"b","en":"start"}\r']
    df = spark.createDataFrame([(i, "f", None, s) for i, s in enumerate(lines)],
                               "line_id bigint, file_name string, dt date, line string")
    got = sorted(L.start_log(df).select("mid_id", "user_id", "lang", "entry").collect(), key=str)
    assert [tuple(r) for r in got] == sorted([("a", "7", None, "1"), (None, None, None, None), ("b", None, None, None)], key=str)
