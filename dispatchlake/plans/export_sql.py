"""Reference SQL (DuckDB dialect) for the jobs over exported documents."""

from dispatchlake.plans.feed_sql import _FIRE_DOCS_BODY, WITH_FEED, fire

# A body is valid when it is one JSON array whose elements are all objects.
_VALID = """(CASE WHEN NOT json_valid(body) THEN false
                  WHEN json_type(CASE WHEN json_valid(body) THEN body END) <> 'ARRAY' THEN false
                  ELSE coalesce(list_bool_and(list_transform(
                      json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'),
                      lambda e: json_type(e) = 'OBJECT')), true) END)"""

EXPORT_MANIFEST_SQL = "SELECT bucket, object_key, octet_length(encode(body)) AS size_bytes, last_modified FROM export_objects"

INVALID_EXPORT_OBJECTS_SQL = f"""
SELECT bucket, object_key, octet_length(encode(body)) AS size_bytes FROM export_objects WHERE NOT coalesce({_VALID}, false)
"""

READ_BACK_EXPORT_SQL = f"""
SELECT bucket, object_key, (u.i - 1)::INTEGER AS position,
       json_extract_string(u.e, '$.address') AS address, json_extract_string(u.e, '$.callType') AS callType,
       json_extract_string(u.e, '$.dateTime') AS dateTime, json_extract_string(u.e, '$.latitude') AS latitude,
       json_extract_string(u.e, '$.longitude') AS longitude,
       json_extract_string(u.e, '$.reportLocation') AS reportLocation,
       json_extract_string(u.e, '$.incidentId') AS incidentId
FROM (SELECT bucket, object_key, unnest(json_extract((CASE WHEN json_valid(body) THEN body END)::JSON, '$[*]')) AS e,
             unnest(range(1, json_array_length((CASE WHEN json_valid(body) THEN body END)::JSON)::BIGINT + 1)) AS i
      FROM export_objects WHERE coalesce({_VALID}, false)) u
"""

READ_BACK_ONE_DAY_SQL = f"SELECT * FROM ({READ_BACK_EXPORT_SQL}) WHERE object_key = '02/14/2024'"

LATEST_EXPORT_PER_DAY_SQL = """
SELECT object_key, bucket, last_modified, body, runs FROM (
    SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY last_modified DESC NULLS LAST, bucket DESC) AS rn,
              count(*) OVER (PARTITION BY object_key) AS runs
    FROM export_objects) WHERE rn = 1
"""

EXPORT_DAY_TOTALS_SQL = f"""
SELECT bucket, object_key, coalesce({_VALID}, false) AS valid,
       CASE WHEN coalesce({_VALID}, false) THEN json_array_length((CASE WHEN json_valid(body) THEN body END)::JSON) END AS calls,
       CASE WHEN coalesce({_VALID}, false) THEN
           len(list_distinct(list_filter(json_extract_string((CASE WHEN json_valid(body) THEN body END)::JSON, '$[*].incidentId'), lambda x: x IS NOT NULL))) END
           AS distinct_incidents,
       octet_length(encode(body)) AS size_bytes
FROM export_objects
"""

EXPORT_CHANGED_DAYS_SQL = WITH_FEED + f"""
, new_docs AS ({_FIRE_DOCS_BODY.format(source="calls", fire=fire("call_type"))}),
earlier AS ({LATEST_EXPORT_PER_DAY_SQL})
SELECT coalesce(n.call_date, o.object_key) AS call_date,
       CASE WHEN o.object_key IS NULL THEN 'new' WHEN n.call_date IS NULL THEN 'removed'
            WHEN n.body = o.body THEN 'unchanged' ELSE 'changed' END AS status
FROM new_docs n FULL OUTER JOIN earlier o ON n.call_date = o.object_key
"""

RESTORE_CALLS_FROM_EXPORTS_SQL = f"""
SELECT incidentId, address, callType, dateTime, latitude, longitude, reportLocation, bucket, object_key FROM (
    SELECT *, row_number() OVER (PARTITION BY incidentId ORDER BY last_modified DESC, bucket DESC, object_key DESC, position DESC) AS rn
    FROM ({READ_BACK_EXPORT_SQL}) JOIN (SELECT DISTINCT bucket, object_key, last_modified FROM export_objects) USING (bucket, object_key)
    WHERE incidentId <> '')
WHERE rn = 1
"""

EXPORT_INCREMENTAL_REWRITE_SQL = WITH_FEED + f"""
, new_docs AS ({_FIRE_DOCS_BODY.format(source="calls", fire=fire("call_type"))}),
earlier AS ({LATEST_EXPORT_PER_DAY_SQL})
SELECT n.call_date, n.body, o.body IS NULL OR n.body <> o.body AS rewritten
FROM new_docs n LEFT JOIN earlier o ON n.call_date = o.object_key
"""
