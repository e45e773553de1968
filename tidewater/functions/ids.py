"""User id resolution.

A supplied id is accepted in the usual UUID spellings (braces, ``urn:uuid:``,
no hyphens, either case) and made canonical. A message without a usable id
gets a stable id derived from its topic position, so replaying the topic
writes the same ids again.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hex_digits(supplied: Column) -> Column:
    """The supplied text with 'urn:' and 'uuid:' removed, outer braces stripped and hyphens dropped."""
    no_prefix = F.replace(F.replace(supplied, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    return F.replace(F.btrim(no_prefix, F.lit("{}")), F.lit("-"), F.lit(""))


def _is_uuid_hex(digits: Column) -> Column:
    return (F.length(digits) == 32) & digits.rlike("^[0-9a-fA-F]{32}")


def _hyphenate(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def canonical_id(supplied: Column) -> Column:
    """Lower-case 8-4-4-4-12 form of a supplied id, or NULL when it is missing or invalid."""
    digits = _hex_digits(supplied)
    return F.when(_is_uuid_hex(digits), _hyphenate(F.lower(digits)))


def id_status(supplied: Column) -> Column:
    """'kept' for a usable supplied id, 'missing' for NULL or empty, 'invalid' otherwise."""
    digits = _hex_digits(supplied)
    return (
        F.when(supplied.isNull() | (supplied == ""), F.lit("missing"))
        .when(_is_uuid_hex(digits), F.lit("kept"))
        .otherwise(F.lit("invalid"))
    )


def stable_id(namespace: Column, partition: Column, offset: Column) -> Column:
    """Name-based id of a topic position.

    md5 of '<namespace>:<partition>:<offset>' with hex digit 13 set to 3 and
    digit 17 set to 8 (a version-3 style UUID), hyphenated 8-4-4-4-12.
    """
    h = F.md5(F.concat_ws(":", namespace, partition.cast("string"), offset.cast("string")))
    return F.concat(
        F.substring(h, 1, 8),
        F.lit("-"),
        F.substring(h, 9, 4),
        F.lit("-3"),
        F.substring(h, 14, 3),
        F.lit("-8"),
        F.substring(h, 18, 3),
        F.lit("-"),
        F.substring(h, 21, 12),
    )
