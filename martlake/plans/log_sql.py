"""Reference SQL (DuckDB dialect) stating what the app-log queries return.

The tests run these over the same Parquet tables, registered as views under
their table names, and compare them with the Spark queries.  The run day is
the newest collection day, as in the queries' default.
"""

from __future__ import annotations

from martlake.schemas import COMMON_FIELDS, EVENT_PAYLOADS, START_FIELDS

# Trim of characters at or below U+0020, and the line checks.
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _braced(x: str) -> str:
    t = _TRIM.format(x=x)
    return f"(starts_with({t}, '{{') AND ends_with({t}, '}}'))"


JUDGED = f"""
split_lines AS (
  SELECT line_id, file_name, dt, line,
         CASE WHEN contains(line, 'start') THEN 'start' ELSE 'event' END AS topic,
         string_split(regexp_replace(line, '\\|+$', ''), '|') AS parts
  FROM app_log_lines
),
judged AS (
  SELECT *,
    CASE
      WHEN topic = 'start' THEN CASE WHEN NOT {_braced('line')} THEN 'start_not_braced' END
      WHEN len(parts) <> 2 THEN 'event_parts'
      WHEN NOT regexp_full_match(parts[1], '[0-9]{{13}}') THEN 'event_time'
      WHEN NOT {_braced('parts[2]')} THEN 'event_not_braced'
    END AS reason
  FROM split_lines
)"""

RUN_DAY = "(SELECT max(dt) FROM app_log_lines)"

ROUTE_LOGS = f"WITH {JUDGED} SELECT line_id, dt, topic FROM judged"

VALID_START_LOGS = f"WITH {JUDGED} SELECT line_id, dt, line FROM judged WHERE topic = 'start' AND reason IS NULL"

VALID_EVENT_LOGS = f"WITH {JUDGED} SELECT line_id, dt, line FROM judged WHERE topic = 'event' AND reason IS NULL"

REJECTED_LOG_LINES = f"WITH {JUDGED} SELECT line_id, dt, line, topic, reason FROM judged WHERE reason IS NOT NULL"

LOG_VALIDATION_SUMMARY = f"""WITH {JUDGED}
SELECT dt, topic, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE reason = 'start_not_braced')::BIGINT AS start_not_braced,
       count(*) FILTER (WHERE reason = 'event_parts')::BIGINT AS event_parts,
       count(*) FILTER (WHERE reason = 'event_time')::BIGINT AS event_time,
       count(*) FILTER (WHERE reason = 'event_not_braced')::BIGINT AS event_not_braced
FROM judged GROUP BY dt, topic"""

SCAN_PARTITIONS = "SELECT line_id, file_name, dt, line FROM app_log_lines"

_START_COLS = ",\n  ".join(
    [f"CASE WHEN json_valid(line) THEN json_extract_string(line, '$.{k}') END AS {c}" for k, c in COMMON_FIELDS]
    + [f"CASE WHEN json_valid(line) THEN json_extract_string(line, '$.{k}') END AS {k}" for k in START_FIELDS]
)

# Start rows of every day (accepted start lines with their 23 fields), as CTEs.
START_CTES = f"""{JUDGED.strip()},
start_rows AS (
  SELECT {_START_COLS}, dt
  FROM judged WHERE topic = 'start' AND reason IS NULL
)"""

START_LOG = f"WITH {START_CTES} SELECT * FROM start_rows WHERE dt = {RUN_DAY}"

_COMMON_EVENT_COLS = ",\n  ".join(
    f"CASE WHEN ok AND json_type(body, '$.cm.{k}') = 'VARCHAR' THEN json_extract_string(body, '$.cm.{k}') ELSE '' END AS {c}"
    for k, c in COMMON_FIELDS
)
_COMMON_NAMES = ", ".join(c for _, c in COMMON_FIELDS)


def envelopes(day_filter: str = f"dt = {RUN_DAY}") -> str:
    """CTEs ``envelopes``, ``elements`` and ``events`` over the accepted event lines passing ``day_filter``."""
    return f"""
{JUDGED.strip()},
bodies AS (
  SELECT line_id, dt, parts[1] AS server_time, parts[2] AS body, json_valid(parts[2]) AS ok
  FROM judged WHERE topic = 'event' AND reason IS NULL AND {day_filter}
),
envelopes AS (
  SELECT line_id, dt, server_time, body, ok, {_COMMON_EVENT_COLS},
         CASE WHEN ok AND json_type(body, '$.et') = 'ARRAY' THEN CAST(json_array_length(body, '$.et') AS BIGINT) ELSE 0 END AS n_events
  FROM bodies
),
elements AS (
  SELECT *, json_extract(body, '$.et[' || pos || ']') AS el
  FROM (SELECT *, unnest(range(CAST(n_events AS BIGINT))) AS pos FROM envelopes)
),
events AS (
  SELECT line_id, pos::INTEGER AS pos, {_COMMON_NAMES},
         json_extract_string(el, '$.en') AS event_name, el::VARCHAR AS event_json, server_time, dt, el
  FROM elements WHERE json_type(el, '$.en') = 'VARCHAR'
)"""


ENVELOPES = envelopes()

EVENT_ENVELOPES = f"""WITH {ENVELOPES}
SELECT line_id, dt, server_time, {_COMMON_NAMES}, n_events::INTEGER AS n_events FROM envelopes"""

EXPLODE_EVENTS = f"WITH {ENVELOPES} SELECT line_id, pos, event_name, event_json FROM events"

BASE_EVENT_LOG = f"""WITH {ENVELOPES}
SELECT line_id, pos, {_COMMON_NAMES}, event_name, event_json, server_time, dt FROM events"""


def _payload(column: str, key: str, kind: str) -> str:
    keys = key.split("|")
    text = [f"json_extract_string(el, '$.kv.{k}')" for k in keys]
    expr = f"coalesce({', '.join(text)})" if len(text) > 1 else text[0]
    if kind == "int":
        expr = f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"
    return f"{expr} AS \"{column}\""


def event_table(name: str) -> str:
    """Reference SQL of one per-event detail table for the run day."""
    payload = ", ".join(_payload(c, k, t) for c, k, t in EVENT_PAYLOADS[name])
    return f"""WITH {ENVELOPES}
SELECT line_id, pos, {_COMMON_NAMES}, {payload}, server_time, dt
FROM events WHERE event_name = '{name}'"""


EVENT_TABLES: dict[str, str] = {name: event_table(name) for name in EVENT_PAYLOADS}


DAILY_ERROR_SUMMARY = f"""WITH {envelopes("TRUE")},
errors AS (SELECT dt, json_extract_string(el, '$.kv.errorBrief') AS error_brief, mid_id, version_name
           FROM events WHERE event_name = 'error')
SELECT dt, error_brief, count(*)::BIGINT AS events, count(DISTINCT coalesce(mid_id, ''))::BIGINT AS devices,
       count(DISTINCT version_name)::BIGINT AS versions
FROM errors GROUP BY dt, error_brief"""

# Jobs and streams over the same rules.
APP_LOG_INGEST = f"""WITH {JUDGED}
SELECT line_id, dt, topic, reason IS NULL AS accepted, reason FROM judged WHERE dt = {RUN_DAY}"""

_EVENT_NAME_LIST = ", ".join(f"('{n}')" for n in EVENT_PAYLOADS)
EVENT_DETAIL_TABLES = f"""WITH {ENVELOPES},
names(event_name) AS (VALUES {_EVENT_NAME_LIST})
SELECT n.event_name, count(e.line_id)::BIGINT AS rows
FROM names n LEFT JOIN events e ON e.event_name = n.event_name GROUP BY n.event_name"""

OVERWRITE_PARTITIONS = START_LOG

LOAD_RAW_LOGS = f"WITH {JUDGED} SELECT line_id, dt, topic, line FROM judged WHERE reason IS NULL"

START_LOG_STREAM = f"WITH {START_CTES} SELECT * FROM start_rows"

BASE_EVENT_LOG_STREAM = f"""WITH {envelopes("TRUE")}
SELECT line_id, pos, {_COMMON_NAMES}, event_name, event_json, server_time, dt FROM events"""

REJECTED_LOG_LINES_STREAM = REJECTED_LOG_LINES
