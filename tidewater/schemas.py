"""Column lists and schemas shared by the producer, the topic and the consumer."""

from pyspark.sql import types as T

# The eleven flat user fields, in table order.
USER_FIELDS = [
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
]

# The keyed user table: primary key first, then the user fields.
TABLE_COLUMNS = ["id"] + USER_FIELDS

# The message record: an optional id followed by the user fields, all text.
RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TABLE_COLUMNS])

# Columns of a Kafka source, as Spark reads them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]

# Raw HTTP responses as the producer logs them before parsing.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("elapsed_ms", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)
RESPONSE_COLUMNS = [f.name for f in RESPONSE_SCHEMA.fields]

# The fifteen paths of a profile that the flatten step reads, in check order.
REQUIRED_PATHS = [
    "gender",
    "name.first",
    "name.last",
    "location.street.number",
    "location.street.name",
    "location.city",
    "location.state",
    "location.country",
    "location.postcode",
    "email",
    "login.username",
    "dob.date",
    "registered.date",
    "phone",
    "picture.medium",
]

# Where each flat field comes from in the profile; address is built from five paths.
FIELD_PATHS = {
    "first_name": "name.first",
    "last_name": "name.last",
    "gender": "gender",
    "post_code": "location.postcode",
    "email": "email",
    "username": "login.username",
    "dob": "dob.date",
    "registered_date": "registered.date",
    "phone": "phone",
    "picture": "picture.medium",
}

# Rows routed away from the user table, with the reason they were refused.
REJECT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("position", T.LongType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("reject_reason", T.StringType(), False),
        T.StructField("payload", T.StringType(), True),
    ]
)

# Response reject reasons, in the order they are tested (first match wins).
RESPONSE_REJECT_REASONS = ["transport_error", "http_error", "invalid_json", "no_result", "missing_field"]
CORRUPT_MESSAGE = "corrupt_message"

DEFAULT_TOPIC = "user_data"
ID_STATUSES = ["kept", "invalid", "missing"]
