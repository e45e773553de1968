"""tidewater: user-profile ingestion on Spark.

API responses are validated and flattened into user records, published to a
topic, parsed back against a fixed schema, given ids and upserted into a keyed
user table. Every step is a DataFrame or Structured Streaming operation.
"""

__version__ = "0.1.0"
