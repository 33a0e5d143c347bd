"""Reference SQL (DuckDB dialect) for the jobs over the stored calls table."""

from dispatchlake.plans.feed_sql import fire

_LABEL = "regexp_replace(calltype, '[\"|,-]', '', 'g')"
_DAY = "CASE WHEN length(calltime) >= 10 THEN substr(calltime, 1, 10) END"
_JSON = (
    "to_json({'address': address, 'callType': calltype, 'dateTime': calltime, 'latitude': latitude, "
    "'longitude': longitude, 'reportLocation': location, 'incidentId': id})"
)

SCAN_CALLS_TABLE_SQL = """
SELECT address, calltype AS call_type, calltime AS date_time, latitude, longitude, location AS report_location,
       id AS incident_id
FROM incident_store
"""

CLEANSE_CALL_TYPE_SQL = f"SELECT id AS incident_id, calltype AS call_type, {_LABEL} AS label FROM incident_store"

FILTER_FIRE_CALLS_SQL = SCAN_CALLS_TABLE_SQL + f" WHERE {fire('calltype')}"

KEY_BY_CALL_DATE_SQL = f"SELECT id AS incident_id, calltime AS date_time, {_DAY} AS call_date FROM incident_store"

CALL_TO_JSON_SQL = f"SELECT id AS incident_id, {_JSON} AS json FROM incident_store"

CALL_TYPE_COUNTS_SQL = f"SELECT {_LABEL} AS call_type, count(*) AS count FROM incident_store GROUP BY 1"

CALL_TOTALS_SQL = f"SELECT count(*) AS total_calls, count(*) FILTER (WHERE {fire('calltype')}) AS fire_calls FROM incident_store"

RANKED_CALL_TYPES_SQL = f"""
SELECT call_type, count, row_number() OVER (ORDER BY count DESC, call_type NULLS LAST)::INTEGER AS rank
FROM ({CALL_TYPE_COUNTS_SQL})
"""

_FIRE_DAYS = f"""
SELECT *, {_DAY} AS call_date FROM incident_store WHERE {fire('calltype')}
"""

GROUP_CALLS_BY_DATE_SQL = f"""
SELECT call_date, count(*) AS n_calls, list(id ORDER BY id) AS incident_ids
FROM ({_FIRE_DAYS}) WHERE call_date IS NOT NULL GROUP BY call_date
"""

DAILY_JSON_DOCUMENTS_SQL = f"""
SELECT call_date, body, octet_length(encode(body)) AS size_bytes FROM (
    SELECT call_date, '[' || string_agg({_JSON}, ',' ORDER BY id) || ']' AS body
    FROM ({_FIRE_DAYS}) WHERE call_date IS NOT NULL GROUP BY call_date)
"""

EXPORT_DAILY_JSON_SQL = f"SELECT call_date, body FROM ({DAILY_JSON_DOCUMENTS_SQL})"

WRITE_FREQUENCY_TABLE_SQL = f"""
SELECT call_type AS calltype, count FROM ({CALL_TYPE_COUNTS_SQL}) WHERE call_type IS NOT NULL AND call_type <> ''
"""
