"""Parsing rules for ad-click messages: ``yyyyMMddHHmm province city user_id ad_id``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ads micro-batches cut the topic by arrival time into 5-second batches.
BATCH_SECONDS = 5
BAN_THRESHOLD = 5

_INT64 = r"^-?[0-9]+\z"


def tokens(value: Column) -> Column:
    return F.split(value, " ", -1)


def click_minute(tok: Column) -> Column:
    """A 12-digit ``yyyyMMddHHmm`` token as a UTC timestamp; null unless it names a real minute."""
    ok = tok.rlike(r"^[0-9]{12}\z")
    ts = F.try_make_timestamp(
        _digits(tok, 1, 4), _digits(tok, 5, 2), _digits(tok, 7, 2), _digits(tok, 9, 2), _digits(tok, 11, 2),
        F.lit(0).cast("decimal(16,6)"), F.lit("UTC"),
    )
    return F.when(ok, ts)


def _digits(tok: Column, start: int, length: int) -> Column:
    return F.substring(tok, start, length).cast("int")


def int64(tok: Column) -> Column:
    return F.when(tok.rlike(_INT64), tok.try_cast("bigint"))


def rejection_reason(value: Column) -> Column:
    """The first failed check of a click message, or null when it parses."""
    t = tokens(value)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.size(t) != 5, F.lit("fields"))
        .when(click_minute(F.get(t, 0)).isNull(), F.lit("time"))
        .when(int64(F.get(t, 3)).isNull(), F.lit("user"))
        .when(int64(F.get(t, 4)).isNull(), F.lit("ad"))
    )


def batch_id(arrival: Column) -> Column:
    """The 5-second arrival batch a message belongs to."""
    return F.floor(F.unix_micros(arrival) / F.lit(BATCH_SECONDS * 1_000_000)).cast("bigint")
