"""Collector rules for raw app log lines, as native column expressions.

A line is *start-routed* when it contains the case-sensitive substring
``start`` anywhere; every other line is *event-routed*.  A start-routed line
is accepted when, trimmed of characters at or below U+0020, it begins with
``{`` and ends with ``}``.  An event-routed line is accepted when, after
dropping trailing ``|`` characters, it splits on ``|`` into exactly two
parts: 13 ASCII digits (the server time) and a trimmed ``{...}`` body.
JSON is not parsed here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

START = "start"
EVENT = "event"

# Rejection reasons, in the order the checks run.
REASONS: list[str] = ["start_not_braced", "event_parts", "event_time", "event_not_braced"]


# Possessive, anchored patterns: each check is one linear scan of the line, with no copies.
# They end with \z, since $ also matches before a final line break.
_WS = r"[\x00-\x20]"
_OPENS = r"^" + _WS + r"*+\{"
_CLOSES = r"\}" + _WS + r"*+\z"
_TWO_PARTS = r"^[^|]*+\|[^|]++\|*+\z"
_TIME = r"^[0-9]{13}\|"
_BODY_OPENS = r"^[0-9]{13}\|" + _WS + r"*+\{"
_BODY_CLOSES = r"\}" + _WS + r"*+\|*+\z"


def is_braced(c: Column) -> Column:
    """Trimmed of characters at or below U+0020, the text begins with '{' and ends with '}'.

    Plain ``startswith``/``endswith`` answer the common case; the patterns only
    run for text with surrounding white space or a failing check.
    """
    return (c.startswith("{") | c.rlike(_OPENS)) & (c.endswith("}") | c.rlike(_CLOSES))


def topic(line: Column) -> Column:
    return F.when(line.contains(START), F.lit(START)).otherwise(F.lit(EVENT))


def has_two_parts(line: Column) -> Column:
    """Once trailing '|' are dropped, the line splits on '|' into exactly two parts."""
    return line.rlike(_TWO_PARTS)


def _body_closes(line: Column) -> Column:
    return line.endswith("}") | line.rlike(_BODY_CLOSES)


def rejection_reason(line: Column) -> Column:
    """The first failed check of a line, or null when the line is accepted."""
    return (
        F.when(line.contains(START), F.when(~is_braced(line), F.lit("start_not_braced")))
        .when(~has_two_parts(line), F.lit("event_parts"))
        .when(~line.rlike(_TIME), F.lit("event_time"))
        .when(~(line.rlike(_BODY_OPENS) & _body_closes(line)), F.lit("event_not_braced"))
    )


def is_valid_start(line: Column) -> Column:
    return line.contains(START) & is_braced(line)


def is_valid_event(line: Column) -> Column:
    return (
        ~line.contains(START)
        & has_two_parts(line)
        & line.rlike(_BODY_OPENS)
        & _body_closes(line)
    )


def server_time(line: Column) -> Column:
    """The 13-digit time prefix of an accepted event line."""
    return F.substring_index(line, "|", 1)


def event_body(line: Column) -> Column:
    """The JSON body of an accepted event line: after the first '|', without trailing '|'.

    JSON white space around the object is left for the parser.
    """
    return F.regexp_replace(F.substr(line, F.instr(line, "|") + 1), r"\|+\z", "")
