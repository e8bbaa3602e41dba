"""Hand-made lines whose end decides: line breaks after the last character, text after a JSON object, odd numbers."""

import datetime

import pytest
from pyspark.sql import functions as F

from martlake.functions import clicks as C
from martlake.operators import logs as L

DAY = datetime.date(2026, 11, 1)
TIME = "1700000000000"


def lines(spark, *texts):
    return spark.createDataFrame([(i, "f", DAY, t) for i, t in enumerate(texts)],
                                 "line_id bigint, file_name string, dt date, line string")


@pytest.mark.parametrize("line,reason", [
    (TIME + '|{"cm":{}}|', None),
    (TIME + '|{"cm":{}}|\n', "event_parts"),
    ('{"en":"start"}\n', None),
    ('{"en":"start"} ', "start_not_braced"),
    ('{"en":"start"}\u0085', "start_not_braced"),
])
def test_line_ends(spark, line, reason):
    assert L.judge_lines(lines(spark, line)).first().reason == reason


@pytest.mark.parametrize("value,reason", [
    ("202611010000 P C 1 5", None),
    ("202611010000 P C 00000000000000000000007 5", None),
    ("202611010000 P C 9223372036854775808 5", "user"),
    ("202611010000 P C 1 5\n", "ad"),
    ("202611010000 P C 1 5\r", "ad"),
])
def test_click_numbers(spark, value, reason):
    assert spark.createDataFrame([(value,)], "v string").select(C.rejection_reason(F.col("v"))).first()[0] == reason


def test_start_fields_keep_their_json_text(spark):
    long = "1" * 50
    line = '{"en":"start","mid":"a","uid":7.0,"vc":%s,"ar":{"b":1,"a":2}}' % long
    row = L.start_log(lines(spark, line)).first().asDict()
    assert {"a", "7.0", long, '{"b":1,"a":2}'} <= set(row.values())


def test_a_second_object_makes_a_line_invalid(spark):
    row = L.start_log(lines(spark, '{"mid":"a","en":"start"}{"mid":"b"}')).first().asDict()
    assert {v for k, v in row.items() if k != "dt"} == {None}
    body = TIME + '|{"cm":{"mid":"a"},"et":[{"en":"ad","kv":{}}]} x}'
    assert L.event_envelopes(lines(spark, body)).first().n_events == 0
    assert L.explode_events(lines(spark, body)).count() == 0


@pytest.mark.parametrize("written,read", [("12", 12), ('"12"', 12), ("12.0", None), ('"12\\n"', None), ("5000000000", None)])
def test_integers_of_comments(spark, written, read):
    body = TIME + '|{"cm":{},"et":[{"en":"comment","kv":{"comment_id":%s}}]}' % written
    assert L.event_log(lines(spark, body), "comment").first().comment_id == read
