"""Reference SQL (DuckDB dialect) for the feed jobs, used by the tests as an independent check.

The split here is written differently from the Spark job: the line is cut at every
double quote, and a comma is a delimiter when the number of quote-separated segments
after it is even, i.e. an even number of quotes lies between it and the line's end.
"""

# Feed lines split, scrubbed and classified; header lines (line 1) excluded.
CLASSIFIED_FEED_CTE = r"""
lines AS (
    SELECT feed_file, line_no, line, string_split(regexp_replace(line, ',+$', ''), '"') AS segs
    FROM call_feed_lines WHERE line_no <> 1
),
split AS (
    SELECT feed_file, line_no, line,
           string_split(array_to_string(list_transform(segs, lambda s, i:
               CASE WHEN (len(segs) - i) % 2 = 0 THEN replace(s, ',', chr(57344)) ELSE s END), '"'), chr(57344)) AS p
    FROM lines
),
classified AS (
    SELECT feed_file, line_no, line, len(p) AS field_count,
           CASE WHEN len(p) > 7 THEN 'too_many_fields'
                WHEN coalesce(p[7], '') = '' THEN 'empty_key' ELSE 'accepted' END AS status,
           replace(coalesce(p[1], ''), '''', '[esc quote]') AS address,
           replace(coalesce(p[2], ''), '''', '[esc quote]') AS call_type,
           replace(coalesce(p[3], ''), '''', '[esc quote]') AS date_time,
           replace(coalesce(p[4], ''), '''', '[esc quote]') AS latitude,
           replace(coalesce(p[5], ''), '''', '[esc quote]') AS longitude,
           replace(replace(coalesce(p[6], ''), '"', ''), '''', '[esc quote]') AS report_location,
           replace(coalesce(p[7], ''), '''', '[esc quote]') AS incident_id,
           p
    FROM split
),
accepted AS (
    SELECT feed_file, line_no, address, call_type, date_time, latitude, longitude, report_location, incident_id
    FROM classified WHERE status = 'accepted'
),
ranked_versions AS (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY feed_file DESC, line_no DESC) AS rn_desc,
              row_number() OVER (PARTITION BY incident_id ORDER BY feed_file, line_no) AS rn_asc,
              count(*) OVER (PARTITION BY incident_id) AS versions
    FROM accepted
),
latest AS (
    SELECT address, call_type, date_time, latitude, longitude, report_location, incident_id, feed_file, line_no, versions
    FROM ranked_versions WHERE rn_desc = 1
),
calls AS (
    SELECT address, call_type, date_time, latitude, longitude, report_location, incident_id FROM latest
)
"""

WITH_FEED = "WITH " + CLASSIFIED_FEED_CTE

# A fire call type: whole single-line value holding the word fire, any case.
FIRE_SQL = (
    "(regexp_matches({c}, '(?i)(^|[^\\p{{L}}\\p{{Nd}}\\p{{Mn}}\\p{{Mc}}_])fire([^\\p{{L}}\\p{{Nd}}\\p{{Mn}}\\p{{Mc}}_]|$)')"
    " AND NOT regexp_matches({c}, '[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]'))"
)


def fire(column: str) -> str:
    return "coalesce(" + FIRE_SQL.format(c=column) + ", false)"


SKIP_HEADER_SQL = "SELECT feed_file, line_no, line FROM call_feed_lines WHERE line_no <> 1"

SCAN_FEED_LINES_SQL = """
SELECT row_number() OVER (ORDER BY feed_file, line_no) AS seq, feed_file, line_no, line FROM call_feed_lines
"""

SPLIT_FIELDS_SQL = WITH_FEED + """
SELECT feed_file, line_no, field_count::INTEGER AS field_count,
       CASE WHEN field_count <= 7 THEN coalesce(p[1], '') END AS address,
       CASE WHEN field_count <= 7 THEN coalesce(p[2], '') END AS call_type,
       CASE WHEN field_count <= 7 THEN coalesce(p[3], '') END AS date_time,
       CASE WHEN field_count <= 7 THEN coalesce(p[4], '') END AS latitude,
       CASE WHEN field_count <= 7 THEN coalesce(p[5], '') END AS longitude,
       CASE WHEN field_count <= 7 THEN coalesce(p[6], '') END AS report_location,
       CASE WHEN field_count <= 7 THEN coalesce(p[7], '') END AS incident_id
FROM classified
"""

STRIP_LOCATION_QUOTES_SQL = WITH_FEED + """
SELECT feed_file, line_no, replace(coalesce(p[6], ''), '"', '') AS report_location FROM classified WHERE field_count <= 7
"""

ESCAPE_APOSTROPHES_SQL = WITH_FEED + """
SELECT feed_file, line_no, address, call_type, date_time, latitude, longitude, report_location, incident_id
FROM classified WHERE field_count <= 7
"""

ACCEPTED_CALL_ROWS_SQL = WITH_FEED + "SELECT * FROM accepted"

REJECTED_FEED_LINES_SQL = WITH_FEED + """
SELECT feed_file, line_no, line, status AS reason FROM classified WHERE status <> 'accepted'
"""

LATEST_LINE_PER_INCIDENT_SQL = WITH_FEED + "SELECT * FROM latest"

FEED_CALLS_SQL = WITH_FEED + "SELECT * FROM calls"

INGEST_AUDIT_SQL = WITH_FEED + """
SELECT (SELECT count(*) FROM call_feed_lines) AS lines_read,
       (SELECT count(*) FROM call_feed_lines WHERE line_no = 1) AS header_lines,
       (SELECT count(*) FROM classified WHERE status = 'too_many_fields') AS too_many_fields,
       (SELECT count(*) FROM classified WHERE status = 'empty_key') AS empty_key,
       (SELECT count(*) FROM accepted) AS accepted,
       (SELECT count(*) FROM accepted) - (SELECT count(*) FROM latest) AS superseded,
       (SELECT count(*) FROM latest) AS calls
"""

SUPERSEDED_FEED_ROWS_SQL = WITH_FEED + """
SELECT a.feed_file, a.line_no, a.incident_id, l.feed_file AS winner_file, l.line_no AS winner_line_no
FROM accepted a JOIN latest l USING (incident_id)
WHERE NOT (a.feed_file = l.feed_file AND a.line_no = l.line_no)
"""

INCIDENT_VERSION_HISTORY_SQL = WITH_FEED + """
SELECT incident_id, count(*) AS versions, count(DISTINCT call_type) AS distinct_types,
       max(CASE WHEN rn_asc = 1 THEN call_type END) AS first_call_type,
       max(CASE WHEN rn_desc = 1 THEN call_type END) AS last_call_type,
       max(CASE WHEN rn_asc = 1 THEN date_time END) AS first_date_time,
       max(CASE WHEN rn_desc = 1 THEN date_time END) AS last_date_time,
       max(CASE WHEN rn_asc = 1 THEN call_type END) IS DISTINCT FROM max(CASE WHEN rn_desc = 1 THEN call_type END) AS type_changed
FROM ranked_versions GROUP BY incident_id
"""

EXACT_RESEND_LINES_SQL = """
SELECT line, count(*) AS copies, arg_min(feed_file, (feed_file, line_no)) AS first_file,
       arg_min(line_no, (feed_file, line_no)) AS first_line_no
FROM call_feed_lines WHERE line_no <> 1 AND line <> ''
GROUP BY line HAVING count(*) >= 2
"""

MOST_UPDATED_INCIDENTS_SQL = WITH_FEED + """
SELECT row_number() OVER (ORDER BY versions DESC, incident_id)::INTEGER AS rank, incident_id, versions, call_type AS last_call_type
FROM latest ORDER BY versions DESC, incident_id LIMIT 10
"""

FEED_FILE_SUMMARY_SQL = WITH_FEED + """
SELECT f.feed_file, f.lines, f.first_line,
       coalesce(c.too_many_fields, 0) AS too_many_fields, coalesce(c.empty_key, 0) AS empty_key,
       coalesce(c.accepted, 0) AS accepted, coalesce(c.incidents, 0) AS incidents
FROM (SELECT feed_file, count(*) AS lines, min(CASE WHEN line_no = 1 THEN line END) AS first_line
      FROM call_feed_lines GROUP BY feed_file) f
LEFT JOIN (SELECT feed_file,
                  count(*) FILTER (WHERE status = 'too_many_fields') AS too_many_fields,
                  count(*) FILTER (WHERE status = 'empty_key') AS empty_key,
                  count(*) FILTER (WHERE status = 'accepted') AS accepted,
                  count(DISTINCT CASE WHEN status = 'accepted' THEN incident_id END) AS incidents
           FROM classified GROUP BY feed_file) c USING (feed_file)
"""

INGEST_FEED_TO_CALLS_SQL = FEED_CALLS_SQL

REFRESH_CALLS_TABLE_SQL = WITH_FEED + """
SELECT incident_id AS id, address, call_type AS calltype, date_time AS calltime, latitude, longitude,
       report_location AS location
FROM calls
"""

CALL_TYPE_FREQUENCY_JOB_SQL = WITH_FEED + """
SELECT call_type, count, row_number() OVER (ORDER BY count DESC, call_type)::INTEGER AS rank
FROM (SELECT regexp_replace(call_type, '["|,-]', '', 'g') AS call_type, count(*) AS count FROM calls GROUP BY 1)
"""

_FIRE_DOCS_BODY = """
SELECT call_date, body, octet_length(encode(body)) AS size_bytes FROM (
    SELECT call_date,
           '[' || string_agg(to_json({{'address': address, 'callType': call_type, 'dateTime': date_time,
                 'latitude': latitude, 'longitude': longitude, 'reportLocation': report_location,
                 'incidentId': incident_id}}), ',' ORDER BY incident_id) || ']' AS body
    FROM (SELECT *, CASE WHEN length(date_time) >= 10 THEN substr(date_time, 1, 10) END AS call_date
          FROM {source} WHERE {fire})
    WHERE call_date IS NOT NULL
    GROUP BY call_date)
"""

FIRE_DAILY_EXPORT_JOB_SQL = WITH_FEED + _FIRE_DOCS_BODY.format(source="calls", fire=fire("call_type"))

RUN_ALL_FLOWS_SQL = WITH_FEED + f"""
, docs AS ({_FIRE_DOCS_BODY.format(source="calls", fire=fire("call_type"))})
SELECT (SELECT count(*) FROM call_feed_lines) AS lines_read,
       (SELECT count(*) FROM classified WHERE status <> 'accepted') AS rejected,
       (SELECT count(*) FROM calls) AS calls,
       (SELECT count(*) FROM calls WHERE {fire("call_type")}) AS fire_calls,
       (SELECT count(DISTINCT regexp_replace(call_type, '["|,-]', '', 'g')) FROM calls
         WHERE regexp_replace(call_type, '["|,-]', '', 'g') <> '') AS call_types,
       (SELECT count(*) FROM docs) AS export_days,
       (SELECT coalesce(sum(size_bytes), 0) FROM docs) AS exported_bytes
"""

MERGE_FEED_INTO_STORE_SQL = WITH_FEED + """
SELECT incident_id AS id, address, call_type AS calltype, date_time AS calltime, latitude, longitude,
       report_location AS location, true AS from_feed
FROM calls
UNION ALL
SELECT id, address, calltype, calltime, latitude, longitude, location, false AS from_feed
FROM incident_store s WHERE NOT EXISTS (SELECT 1 FROM calls c WHERE c.incident_id = s.id)
"""

RESTART_INGEST_AFTER_STOP_SQL = FEED_CALLS_SQL

STREAMING_CALLS_UPSERT_SQL = FEED_CALLS_SQL

STREAMING_TYPE_COUNTS_SQL = WITH_FEED + """
SELECT regexp_replace(call_type, '["|,-]', '', 'g') AS call_type, count(*) AS count FROM calls GROUP BY 1
"""

STREAMING_DAILY_FIRE_DOCUMENTS_SQL = FIRE_DAILY_EXPORT_JOB_SQL

STREAM_RESTART_MID_FEED_SQL = WITH_FEED + """
SELECT address, call_type, date_time, latitude, longitude, report_location, incident_id, versions FROM latest
"""
