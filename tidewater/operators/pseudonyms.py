"""Replacing personal data so that equal values stay equal, and nobody without the secret can tell what they were."""

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import normalize_email
from tidewater.schemas import TABLE_COLUMNS

BLOCK = 64  # bytes that SHA-256 reads at a time
OPEN_FIELDS = ("gender",)


def keyed_hash(spark: SparkSession, secret: bytes, message: Column) -> Column:
    """HMAC-SHA-256 of a text, in hexadecimal digits.

    The two keys derived from ``secret`` are read from a table of one row, so that neither plans nor event logs show them.
    """
    if len(secret) > BLOCK:
        raise ValueError(f"a secret has at most {BLOCK} bytes")
    padded = secret.ljust(BLOCK, b"\0")
    keys = spark.createDataFrame([tuple(bytes(b ^ pad for b in padded) for pad in (0x36, 0x5C))], "inner BINARY, outer BINARY")
    inner = F.sha2(F.concat(keys.select("inner").scalar(), F.encode(message, "UTF-8")), 256)
    return F.sha2(F.concat(keys.select("outer").scalar(), F.unhex(inner)), 256)


def pseudonymous(records: DataFrame, secret: bytes | None = None) -> DataFrame:
    """``records`` with every user column but gender replaced; NULL and empty texts stay.

    Within a column, equal values get equal replacements and others different ones. E-mails are compared without
    outer white space and case. Replacements of ids are UUIDs.
    """
    secret = secrets.token_bytes(32) if secret is None else secret

    def replaced(name: str) -> Column:
        value = normalize_email(F.col(name), empty_as_null=False) if name == "email" else F.col(name)
        digits = keyed_hash(records.sparkSession, secret, F.concat(F.lit(f"{name}:"), value))
        if name == "id":
            digits = F.regexp_replace(F.substring(digits, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
        return F.when(value == "", value).otherwise(digits)

    return records.withColumns({c: replaced(c) for c in TABLE_COLUMNS if c not in OPEN_FIELDS})
