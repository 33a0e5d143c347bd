"""Column names and schemas of the call record, the stored table and the documents."""

from pyspark.sql import types as T

# Record fields in feed position order (position 0 .. 6).
CALL_FIELDS = (
    "address",
    "call_type",
    "date_time",
    "latitude",
    "longitude",
    "report_location",
    "incident_id",
)

# Stored column name for each record field (the keyed calls table layout).
STORED_NAMES = {
    "address": "address",
    "call_type": "calltype",
    "date_time": "calltime",
    "latitude": "latitude",
    "longitude": "longitude",
    "report_location": "location",
    "incident_id": "id",
}

# Stored columns in table order, key first.
STORED_COLUMNS = ("id", "address", "calltype", "calltime", "latitude", "longitude", "location")

# JSON field name for each record field, in document order.
JSON_NAMES = {
    "address": "address",
    "call_type": "callType",
    "date_time": "dateTime",
    "latitude": "latitude",
    "longitude": "longitude",
    "report_location": "reportLocation",
    "incident_id": "incidentId",
}

JSON_FIELDS = tuple(JSON_NAMES[f] for f in CALL_FIELDS)

FEED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CALL_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in CALL_FIELDS])

STORED_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STORED_COLUMNS])

JSON_CALL_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in JSON_FIELDS])

# Arrival position of a feed line: files by path, then line number.
POSITION_COLUMNS = ("feed_file", "line_no")
