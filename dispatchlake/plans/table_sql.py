"""Reference SQL (DuckDB dialect) for the analysts' tables."""

from dispatchlake.plans.feed_sql import WITH_FEED, fire

# Both texts are plain decimals within range and not both zero.
_PLACED = """(regexp_full_match(latitude, '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(longitude, '-?[0-9]+(\\.[0-9]+)?')
    AND abs(try_cast(latitude AS DOUBLE)) <= 90 AND abs(try_cast(longitude AS DOUBLE)) <= 180
    AND NOT (try_cast(latitude AS DOUBLE) = 0 AND try_cast(longitude AS DOUBLE) = 0))"""

_FEED_TIME = """CASE WHEN regexp_full_match(date_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
         THEN try_strptime(date_time, '%m/%d/%Y %I:%M:%S %p')
     WHEN regexp_full_match(date_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(date_time, '%m/%d/%Y %H:%M:%S') {more} END"""

_MORE_TIMES = """WHEN regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(date_time, '%Y-%m-%dT%H:%M:%S')
     WHEN regexp_full_match(date_time, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(regexp_replace(date_time, '/([0-9]{2}) ', '/20\\1 '), '%m/%d/%Y %H:%M')"""

BUILD_CLEAN_CALLS_TABLE_SQL = WITH_FEED + f"""
, cased AS (SELECT *, translate(trim(incident_id, ' ' || chr(9) || chr(10) || chr(13)),
                                'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS case_id FROM accepted),
spelled AS (SELECT case_id, count(DISTINCT incident_id) AS id_spellings FROM cased GROUP BY case_id)
SELECT case_id, address, call_type, {fire("call_type")} AS is_fire,
       {_FEED_TIME.replace("{more}", _MORE_TIMES)} AS call_time,
       CASE WHEN {_PLACED} THEN try_cast(latitude AS DOUBLE) END AS latitude,
       CASE WHEN {_PLACED} THEN try_cast(longitude AS DOUBLE) END AS longitude, id_spellings
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY feed_file DESC, line_no DESC) AS rn FROM cased WHERE case_id <> '')
JOIN spelled USING (case_id) WHERE rn = 1
"""

CALL_STATE_HISTORY_SQL = WITH_FEED + """
, marked AS (
    SELECT *, struct_pack(a := address, b := call_type, c := date_time, d := latitude, e := longitude, f := report_location) AS state,
           lag(state) OVER w AS before FROM accepted WINDOW w AS (PARTITION BY incident_id ORDER BY feed_file, line_no)
),
numbered AS (
    SELECT *, sum(CASE WHEN before IS NULL OR state <> before THEN 1 ELSE 0 END)
              OVER (PARTITION BY incident_id ORDER BY feed_file, line_no ROWS UNBOUNDED PRECEDING) AS state_no FROM marked
),
states AS (
    SELECT incident_id, state_no, any_value(state) AS s, min(struct_pack(p := feed_file, n := line_no)) AS start, count(*) AS lines
    FROM numbered GROUP BY incident_id, state_no
)
SELECT s.a, s.b, s.c, s.d, s.e, s.f, incident_id, state_no::BIGINT, start.p, start.n,
       (lead(start) OVER w).p, (lead(start) OVER w).n, lines
FROM states WINDOW w AS (PARTITION BY incident_id ORDER BY state_no)
"""

CALLS_NEAR_FIRES_SQL = WITH_FEED + f"""
, placed AS (
    SELECT incident_id, {_FEED_TIME.replace("{more}", "")} AS call_time, {fire("call_type")} AS is_fire,
           radians(try_cast(latitude AS DOUBLE)) AS lat, radians(try_cast(longitude AS DOUBLE)) AS lon
    FROM calls WHERE {_PLACED}
),
near AS (
    SELECT f.incident_id, c.is_fire FROM placed f JOIN placed c
    ON f.is_fire AND c.call_time >= f.call_time AND c.call_time <= f.call_time + INTERVAL 1 HOUR AND c.incident_id <> f.incident_id
    WHERE 2 * 6371 * asin(sqrt(pow(sin((c.lat - f.lat) / 2), 2) + cos(f.lat) * cos(c.lat) * pow(sin((c.lon - f.lon) / 2), 2))) <= 1
)
SELECT f.incident_id, f.call_time, count(n.incident_id), count(*) FILTER (n.is_fire)
FROM placed f LEFT JOIN near n USING (incident_id) WHERE f.is_fire AND f.call_time IS NOT NULL GROUP BY ALL
"""
