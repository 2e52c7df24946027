"""Fixed schemas of the request log, the revision history and the diff blocks."""

from pyspark.sql import types as T

# The eighteen fields of one decoded web request, in log order. Every field is read as a string,
# numbers included, as the log decoder of the original jobs does.
REQUEST_FIELDS = [
    "hostname",
    "sequence",
    "dt",
    "time_firstbyte",
    "ip",
    "cache_status",
    "http_status",
    "response_size",
    "http_method",
    "uri_host",
    "uri_path",
    "uri_query",
    "content_type",
    "referer",
    "x_forwarded_for",
    "user_agent",
    "accept_language",
    "x_analytics",
]

END_FIELD = "end_of_value"
END_OF_VALUE = "the value ends here"

REQUEST_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in REQUEST_FIELDS])

# The decoder's schema has one more field. It marks the element that is put behind each value, by
# which a value that is not exactly one JSON object is told without a second parse.
REQUEST_DECODE_SCHEMA = T.StructType(
    REQUEST_SCHEMA.fields + [T.StructField(END_FIELD, T.StringType(), True)]
)

RAW_LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# The same records with the source and the hour of the folder they were filed under.
FILED_LOG_SCHEMA = T.StructType(
    RAW_LOG_SCHEMA.fields
    + [T.StructField("webrequest_source", T.StringType(), True)]
    + [T.StructField(name, T.IntegerType(), True) for name in ("year", "month", "day", "hour")]
)

REVISION_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("revision_id", T.LongType(), True),
        T.StructField("parent_id", T.LongType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("page_title", T.StringType(), True),
        T.StructField("page_namespace", T.IntegerType(), True),
        T.StructField("contributor_id", T.LongType(), True),
        T.StructField("contributor_name", T.StringType(), True),
        T.StructField("comment", T.StringType(), True),
        T.StructField("minor", T.BooleanType(), True),
        T.StructField("text", T.StringType(), True),
    ]
)

# One change block of a line diff. Positions count from 0 in the old and the new line list.
DELTA_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType(), False),
        T.StructField("original_position", T.IntegerType(), False),
        T.StructField("original_lines", T.ArrayType(T.StringType(), False), False),
        T.StructField("revised_position", T.IntegerType(), False),
        T.StructField("revised_lines", T.ArrayType(T.StringType(), False), False),
    ]
)

DELTAS_TYPE = T.ArrayType(DELTA_TYPE, False)
