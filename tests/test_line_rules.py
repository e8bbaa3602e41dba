"""Collector line rules against a plain-Python statement of the same rules."""

import re

import pytest

from martlake.operators import logs as L


def rule_reason(line: str):
    """The rules as written: Java-style trim, substring routing, trailing pipes dropped before the split."""
    def trim(s: str) -> str:
        return s.strip("".join(chr(c) for c in range(0x21)))

    if "start" in line:
        t = trim(line)
        return None if t.startswith("{") and t.endswith("}") else "start_not_braced"
    parts = line.rstrip("|").split("|")
    if len(parts) != 2:
        return "event_parts"
    if not re.fullmatch(r"[0-9]{13}", parts[0]):
        return "event_time"
    t = trim(parts[1])
    return None if t.startswith("{") and t.endswith("}") else "event_not_braced"


# Lines made up for the test: well-formed and broken start and event lines.
LINES = [
    '{"mid":"m1","en":"start"}',
    '\t {"mid":"m1","en":"start"}\r\n',
    "{start}",
    '{"en":"start"',
    "start",
    '\x0b{"en":"start"}\x0b',
    '1700000000000|{"cm":{},"et":[]}',
    '1700000000000|{"cm":{},"et":[]}|',
    '1700000000000|{"cm":{},"et":[]}|||',
    '1700000000000| {"cm":{}} \t',
    '170000000000|{"cm":{}}',
    '17000000000000|{"cm":{}}',
    '1700000000000|{"cm":{"a":"x|y"}}',
    '1700000000000|{"cm":{}',
    '1700000000000|',
    '1700000000000',
    "|",
    "",
    "null",
    "GET /index.html HTTP/1.1 200",
    '1700000000000|{"et":[{"en":"error","kv":{"errorDetail":"at Thread.start"}}]}',
    '1700000000000|{"restart":1}',
    "|1700000000000|{}",
    '١٧٠٠٠٠٠٠٠٠٠٠٠|{"cm":{}}',
    '1700000000000||{"cm":{}}',
    '1700000000000|{}| |',
]


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(i, f"logs/app-2026-11-01/node000.log", None, line) for i, line in enumerate(LINES)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, dt date, line string")
    return {r.line_id: r for r in L.judge_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(LINES)))
def test_reason_matches_rule(judged, i):
    line = LINES[i]
    r = judged[i]
    assert r.reason == rule_reason(line), repr(line)
    assert r.topic == ("start" if "start" in line else "event")
    assert r.accepted == (r.reason is None)


def test_accepted_plus_rejected_is_everything(spark, dirty):
    lines = spark.read.parquet(f"{dirty}/app_log_lines.parquet")
    n = lines.count()
    ok = L.valid_start_logs(lines).count() + L.valid_event_logs(lines).count()
    assert ok + L.rejected_log_lines(lines).count() == n
