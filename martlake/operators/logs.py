"""App log operators: validate, route and flatten raw collector lines.

Every function takes the raw lines ``(line_id, file_name, dt, line)`` — any
subset of days — and is a narrow, per-row plan without a shuffle.  Callers restrict the days
first (``sources.tables.scan_partitions``) so the filter reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions import jsonfields as J
from martlake.functions import logtext as T
from martlake.schemas import COMMON_FIELDS, EVENT_PAYLOADS, START_FIELDS

# -- validation and routing -------------------------------------------------


def route_logs(lines: DataFrame) -> DataFrame:
    """Tag each line with its topic by the collector's substring rule."""
    return lines.select("line_id", "dt", T.topic(F.col("line")).alias("topic"))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Each line with its topic, whether it passed and the first failed check."""
    line = F.col("line")
    return lines.select(
        "line_id", "file_name", "dt", "line",
        T.topic(line).alias("topic"),
        T.rejection_reason(line).alias("reason"),
    ).withColumn("accepted", F.col("reason").isNull())


def valid_start_logs(lines: DataFrame) -> DataFrame:
    return lines.where(T.is_valid_start(F.col("line"))).select("line_id", "dt", "line")


def valid_event_logs(lines: DataFrame) -> DataFrame:
    return lines.where(T.is_valid_event(F.col("line"))).select("line_id", "dt", "line")


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: every rejected line with its topic and reason."""
    return (
        judge_lines(lines)
        .where(~F.col("accepted"))
        .select("line_id", "dt", "line", "topic", "reason")
    )


def log_validation_summary(lines: DataFrame) -> DataFrame:
    """Per day and topic: lines, accepted lines and rejections per reason."""
    judged = judge_lines(lines)
    aggs = [F.count(F.lit(1)).alias("lines"), F.count_if(F.col("accepted")).alias("accepted")]
    aggs += [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in T.REASONS]
    return judged.groupBy("dt", "topic").agg(*aggs)


# -- start logs ---------------------------------------------------------------


def start_log(lines: DataFrame) -> DataFrame:
    """One row of 23 named fields per accepted start line, keeping the line's ``dt``.

    Values come from top-level JSON keys: null when missing, JSON null or when
    the line is not one valid JSON object; non-strings as their JSON text.  Of
    a repeated key the last value counts.
    """
    J.accept_repeated_keys(lines.sparkSession)
    line = F.col("line")
    names = {**{key: name for key, name in COMMON_FIELDS}, **{key: key for key in START_FIELDS}}
    v = J.texts(F.when(J.parse(line).isNotNull(), line), list(names))
    cols = [F.col("v").getField(key).alias(name) for key, name in names.items()]
    return (
        lines.where(T.is_valid_start(F.col("line")))
        .select(v.alias("v"), "dt")
        .select(*cols, "dt")
    )


# -- event logs -----------------------------------------------------------------


def _envelopes(lines: DataFrame) -> DataFrame:
    """Accepted event lines with server time, parsed body variant ``v``, event texts and common fields.

    ``et_text`` holds each ``et`` element as compact JSON in its original key
    order; the variant ``v`` answers every typed question about the body.
    """
    J.accept_repeated_keys(lines.sparkSession)
    line = F.col("line")
    common = [J.string_or_empty(F.col("v"), "cm", key).alias(name) for key, name in COMMON_FIELDS]
    body = T.event_body(line)
    return (
        lines.where(T.is_valid_event(line))
        .select(
            "line_id", "dt", T.server_time(line).alias("server_time"),
            J.parse(body).alias("v"),
            F.from_json(body, "et array<string>").getField("et").alias("et_text"),
        )
        .select("line_id", "dt", "server_time", "v", "et_text", *common)
    )


def _event_array(v: Column) -> Column:
    return F.try_variant_get(v, "$.et", "array<variant>")


def event_envelopes(lines: DataFrame) -> DataFrame:
    """Per accepted event line: server time, the 17 common fields ('' when absent) and its event count."""
    common = [name for _, name in COMMON_FIELDS]
    return _envelopes(lines).drop("et_text").select(
        "line_id", "dt", "server_time", *common,
        F.coalesce(F.array_size(_event_array(F.col("v"))), F.lit(0)).alias("n_events"),
    )


def _well_formed(ev: Column) -> Column:
    """An element counts as an event when it is an object with a string ``en``."""
    return J.is_string(J.field(ev, "en"))


def _events(lines: DataFrame) -> DataFrame:
    """Exploded events with the envelope columns, keeping the element as variant ``ev``."""
    env = _envelopes(lines)
    exploded = env.select(
        "*", F.posexplode(_event_array(F.col("v"))).alias("pos", "ev")
    ).drop("v")
    return (
        exploded.where(_well_formed(F.col("ev")))
        .withColumn("event_name", J.text_value(F.col("ev"), "en"))
        .withColumn("event_json", F.coalesce(F.get(F.col("et_text"), F.col("pos")), F.to_json("ev")))
        .drop("et_text")
    )


def explode_events(lines: DataFrame) -> DataFrame:
    """One row per well-formed event: line, 0-based position in ``et``, name and JSON."""
    return _events(lines).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "event_name", "event_json"
    )


def base_event_log(lines: DataFrame) -> DataFrame:
    """One row per event with the envelope's common fields and server time."""
    common = [name for _, name in COMMON_FIELDS]
    return _events(lines).select(
        "line_id", F.col("pos").cast("int").alias("pos"), *common,
        "event_name", "event_json", "server_time", "dt",
    )


def _payload_column(kv: Column, column: str, key: str, kind: str) -> Column:
    keys = key.split("|")
    text = F.coalesce(*[kv.getField(k) for k in keys]) if len(keys) > 1 else kv.getField(key)
    if kind == "int":
        text = J.int32_value(text)
    return text.alias(column)


def event_detail(events: DataFrame, name: str) -> DataFrame:
    """One event table from base events, whose ``event_json`` holds the payload as written."""
    payload = EVENT_PAYLOADS[name]
    keys = list(dict.fromkeys(k for _, key, _ in payload for k in key.split("|")))
    kv = J.texts_of(F.col("event_json"), "kv", keys)
    common = [c for _, c in COMMON_FIELDS]
    return (
        events.where(F.col("event_name") == F.lit(name))
        .withColumn("kv", kv)
        .select(
            "line_id", F.col("pos").cast("int").alias("pos"), *common,
            *[_payload_column(F.col("kv"), c, k, t) for c, k, t in payload],
            "server_time", "dt",
        )
    )


def event_payloads(lines: DataFrame, names: list[str], keys: list[str]) -> DataFrame:
    """The events of the given names with the common fields and the given payload keys as text, in one pass."""
    return (
        _events(lines).where(F.col("event_name").isin(names))
        .withColumn("kv", J.texts_of(F.col("event_json"), "kv", keys))
        .select("dt", "event_name", *[c for _, c in COMMON_FIELDS if c not in keys], *[F.col("kv").getField(k).alias(k) for k in keys])
    )


def device_activity(lines: DataFrame) -> DataFrame:
    """What accepted lines say of a device's visit: ``mid_id``, ``app_time`` and counts of starts, events and pages.

    A start line gives one row, an event line one row per element of its event
    array, or one without counts if there is none.  ``pages`` counts product pages that loaded.
    """
    event = F.coalesce(_well_formed(F.col("ev")), F.lit(False))
    action = J.texts_of(F.coalesce(F.get(F.col("et_text"), F.col("pos")), F.to_json("ev")), "kv", ["action"]).getField("action")
    page = F.when(event & (J.text_value(F.col("ev"), "en") == "newsdetail"), F.coalesce(action == "2", F.lit(False)))
    events = _envelopes(lines).select("mid_id", "app_time", "et_text", F.posexplode_outer(_event_array(F.col("v"))).alias("pos", "ev")).select(
        "mid_id", "app_time", F.lit(0).alias("starts"), event.cast("int").alias("events"), F.coalesce(page, F.lit(False)).cast("int").alias("pages"))
    starts = start_log(lines).select("mid_id", "app_time", F.lit(1).alias("starts"), F.lit(0).alias("events"), F.lit(0).alias("pages"))
    return starts.unionByName(events)


def event_log(lines: DataFrame, name: str) -> DataFrame:
    """A per-event detail table straight from raw lines.

    Only lines that may hold the event are parsed: its name stands in them as
    it is, or with a letter written as a ``\\u`` escape.
    """
    line = F.col("line")
    return event_detail(_events(lines.where(line.contains(name) | line.contains("\\u"))), name)


def error_summary(errors: DataFrame) -> DataFrame:
    """Per day and error brief: error events, distinct devices and distinct app versions reporting it."""
    return errors.groupBy("dt", F.col("errorBrief").alias("error_brief")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(F.coalesce(F.col("mid_id"), F.lit(""))).alias("devices"),
        F.count_distinct(F.col("version_name")).alias("versions"),
    )
