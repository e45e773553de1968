"""Text, time and e-mail helpers expressed with built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separators \x1c-\x1f, which Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# YYYY-MM-DDTHH:MM:SS with an optional fraction and a trailing Z.
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"

_MICROS_PER_DAY = 86_400_000_000


def utf8_text(value: Column) -> Column:
    """Bytes read as UTF-8; each invalid byte sequence becomes U+FFFD, the rest is unchanged."""
    return F.make_valid_utf8(value.cast("string"))


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space, Unicode-aware."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def normalize_email(email: Column, empty_as_null: bool = True) -> Column:
    """E-mail for matching people: outer white space removed, lower-cased.

    With ``empty_as_null`` a blank address becomes NULL (it identifies nobody);
    otherwise it stays the empty string, a value of its own.
    """
    norm = F.lower(strip_edges(email))
    return F.when(norm != "", norm) if empty_as_null else norm


def is_blank(text: Column) -> Column:
    """True for an empty or all-white-space text, NULL for NULL."""
    return strip_edges(text) == ""


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """(end - start) in seconds as a DOUBLE with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)


def iso_instant(text: Column) -> Column:
    """The UTC instant a 'YYYY-MM-DDTHH:MM:SS[.fraction]Z' text names, NULL when malformed or not a real date.

    Built with make_timestamp in UTC, so the session time zone and its DST gaps play no part.
    Fractions are kept to the microsecond.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    fraction = F.substring(F.regexp_extract(text, r"\.(\d+)Z$", 1), 1, 6)
    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), F.when(fraction == "", F.lit("0")).otherwise(fraction))
    well_formed = text.rlike(_ISO_INSTANT) & (part(18, 2) < 60)
    return F.when(
        well_formed,
        F.try_make_timestamp(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds.cast("decimal(16,6)"), F.lit("UTC")
        ),
    )


def is_iso_instant(text: Column) -> Column:
    """True when text is an ISO 8601 instant ending in Z that names a real calendar time."""
    return F.coalesce(iso_instant(text).isNotNull(), F.lit(False))
