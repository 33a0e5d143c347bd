"""Reference SQL (DuckDB dialect) for the reports over the calls the feed yields."""

from dispatchlake.plans.feed_sql import WITH_FEED, fire

_DAY = "CASE WHEN length(date_time) >= 10 THEN substr(date_time, 1, 10) END"
_LABEL = "regexp_replace(call_type, '[\"|,-]', '', 'g')"
_TIME = r"""(CASE WHEN regexp_full_match(date_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)')
                 THEN try_strptime(date_time, '%m/%d/%Y %I:%M:%S %p')
                 WHEN regexp_full_match(date_time, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime(date_time, '%m/%d/%Y %H:%M:%S') END)"""
_CAL_DAY = r"""(CASE WHEN regexp_full_match(substr(date_time, 1, 10), '\d{2}/\d{2}/\d{4}')
                    THEN try_strptime(substr(date_time, 1, 10), '%m/%d/%Y')::DATE END)"""
_NUM = r"regexp_full_match({c}, '-?\d+(\.\d+)?')"
_PROBLEM = f"""(CASE WHEN latitude = '' OR longitude = '' THEN 'missing'
     WHEN NOT ({_NUM.format(c='latitude')} AND {_NUM.format(c='longitude')}) THEN 'not_number'
     WHEN abs(latitude::DECIMAL(38, 12)) > 90 OR abs(longitude::DECIMAL(38, 12)) > 180 THEN 'out_of_range'
     WHEN latitude::DECIMAL(38, 12) = 0 AND longitude::DECIMAL(38, 12) = 0 THEN 'zero' END)"""

DAILY_CALL_COUNTS_SQL = WITH_FEED + f"""
SELECT {_DAY} AS call_date, count(*) AS calls, count(*) FILTER (WHERE {fire('call_type')}) AS fire_calls
FROM calls GROUP BY 1
"""

HOURLY_CALL_VOLUME_SQL = WITH_FEED + f"SELECT hour({_TIME})::INTEGER AS hour, count(*) AS calls FROM calls GROUP BY 1"

CALL_TYPE_COUNTS_BY_DAY_SQL = WITH_FEED + f"SELECT {_DAY} AS call_date, {_LABEL} AS call_type, count(*) AS count FROM calls GROUP BY 1, 2"

TOP_FIRE_ADDRESSES_SQL = WITH_FEED + f"""
SELECT row_number() OVER (ORDER BY fire_calls DESC, address)::INTEGER AS rank, address, fire_calls FROM (
    SELECT address, count(*) AS fire_calls FROM calls WHERE {fire('call_type')} AND address <> '' GROUP BY address)
ORDER BY fire_calls DESC, address LIMIT 20
"""

LABEL_MERGE_REPORT_SQL = WITH_FEED + f"""
SELECT label AS call_type, list(DISTINCT call_type ORDER BY call_type) AS raw_types, count(*) AS calls
FROM (SELECT call_type, {_LABEL} AS label FROM calls) GROUP BY label HAVING count(DISTINCT call_type) >= 2
"""

CALL_TIME_FORMAT_CHECK_SQL = WITH_FEED + rf"""
SELECT incident_id, date_time,
       CASE WHEN date_time = '' THEN 'empty' WHEN length(date_time) < 10 THEN 'short'
            WHEN regexp_full_match(date_time, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}:\d{{2}}( (AM|PM))?') THEN 'invalid_date'
            ELSE 'other_format' END AS problem
FROM calls WHERE {_TIME} IS NULL
"""

COORDINATE_QUALITY_SQL = WITH_FEED + f"""
SELECT incident_id, latitude, longitude, {_PROBLEM} AS problem FROM calls WHERE {_PROBLEM} IS NOT NULL
"""

GEO_GRID_COUNTS_SQL = WITH_FEED + f"""
SELECT floor(latitude::DECIMAL(38, 12) * 100)::INTEGER AS cell_lat, floor(longitude::DECIMAL(38, 12) * 100)::INTEGER AS cell_lon,
       count(*) AS calls, count(*) FILTER (WHERE {fire('call_type')}) AS fire_calls
FROM calls WHERE {_PROBLEM} IS NULL GROUP BY 1, 2
"""

REPEAT_CALL_ADDRESSES_SQL = WITH_FEED + f"""
SELECT address, {_DAY} AS call_date, count(*) AS calls, count(*) FILTER (WHERE {fire('call_type')}) AS fire_calls
FROM calls WHERE {_DAY} IS NOT NULL AND address <> '' GROUP BY 1, 2 HAVING count(*) >= 3
"""

STORE_FEED_CHANGES_SQL = WITH_FEED + """
SELECT coalesce(f.incident_id, s.id) AS id,
       CASE WHEN s.id IS NULL THEN 'new' WHEN f.incident_id IS NULL THEN 'store_only'
            WHEN len(cols) > 0 THEN 'changed' ELSE 'unchanged' END AS change,
       CASE WHEN s.id IS NOT NULL AND f.incident_id IS NOT NULL THEN cols ELSE []::VARCHAR[] END AS changed_columns
FROM calls f FULL OUTER JOIN incident_store s ON f.incident_id = s.id,
LATERAL (SELECT list_filter([
    CASE WHEN f.address IS DISTINCT FROM s.address THEN 'address' END,
    CASE WHEN f.call_type IS DISTINCT FROM s.calltype THEN 'calltype' END,
    CASE WHEN f.date_time IS DISTINCT FROM s.calltime THEN 'calltime' END,
    CASE WHEN f.latitude IS DISTINCT FROM s.latitude THEN 'latitude' END,
    CASE WHEN f.longitude IS DISTINCT FROM s.longitude THEN 'longitude' END,
    CASE WHEN f.report_location IS DISTINCT FROM s.location THEN 'location' END], lambda x: x IS NOT NULL) AS cols)
"""

FREQUENCY_DRIFT_VS_PRIOR_SQL = WITH_FEED + f"""
SELECT coalesce(p.calltype, n.call_type) AS call_type, p.count::BIGINT AS prior_count, n.count AS new_count,
       coalesce(n.count, 0) - coalesce(p.count, 0) AS delta
FROM prior_call_types p FULL OUTER JOIN (SELECT {_LABEL} AS call_type, count(*) AS count FROM calls GROUP BY 1) n
ON p.calltype = n.call_type
"""

FIRE_CALLS_WITHOUT_DAY_SQL = WITH_FEED + f"SELECT incident_id, date_time FROM calls WHERE {fire('call_type')} AND length(date_time) < 10"

FIRE_CALLS_PER_DATE_SQL = WITH_FEED + f"""
SELECT call_day, fire_calls, sum(fire_calls) OVER (ORDER BY call_day)::BIGINT AS running_fire_calls FROM (
    SELECT {_CAL_DAY} AS call_day, count(*) AS fire_calls FROM calls WHERE {fire('call_type')} GROUP BY 1)
WHERE call_day IS NOT NULL
"""

CALL_VOLUME_ANOMALIES_SQL = WITH_FEED + f"""
, per_day AS (SELECT {_CAL_DAY} AS call_day, count(*) AS calls FROM calls GROUP BY 1 HAVING call_day IS NOT NULL),
dense AS (
    SELECT d.call_day::DATE AS call_day, coalesce(p.calls, 0) AS calls
    FROM (SELECT unnest(generate_series(min(call_day), max(call_day), INTERVAL 1 DAY)) AS call_day FROM per_day) d
    LEFT JOIN per_day p ON p.call_day = d.call_day::DATE),
stats AS (
    SELECT call_day, calls, row_number() OVER w AS i,
           avg(calls) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline_mean,
           stddev_pop(calls) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline_sd
    FROM dense WINDOW w AS (ORDER BY call_day))
SELECT call_day, calls, baseline_mean, baseline_sd, calls > baseline_mean + 3 * baseline_sd AS anomaly
FROM stats WHERE i > 7
"""

LINKED_DUPLICATE_CALLS_SQL = WITH_FEED + f"""
, timed AS (SELECT incident_id, address, {_TIME} AS t FROM calls WHERE address <> '' AND {_TIME} IS NOT NULL),
starts AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS s
    FROM timed WINDOW w AS (PARTITION BY address ORDER BY t, incident_id)),
grouped AS (SELECT *, sum(s) OVER (PARTITION BY address ORDER BY t, incident_id) AS g FROM starts)
SELECT incident_id, min(incident_id) OVER (PARTITION BY address, g) AS group_id,
       count(*) OVER (PARTITION BY address, g) AS group_size
FROM grouped QUALIFY count(*) OVER (PARTITION BY address, g) >= 2
"""

LATE_ARRIVING_CALLS_SQL = WITH_FEED + f"""
, timed AS (SELECT feed_file, line_no, incident_id, {_TIME} AS call_time FROM accepted),
prior AS (
    SELECT *, max(call_time) OVER (ORDER BY feed_file, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM timed)
SELECT feed_file, line_no, incident_id, call_time,
       (epoch_us(newest) - epoch_us(call_time)) / 3600000000.0 AS lag_hours
FROM prior WHERE call_time IS NOT NULL AND epoch_us(newest) - epoch_us(call_time) > 24 * 3600000000
"""
