"""JSON helpers on Spark's VARIANT type.

A variant tells a missing key (SQL NULL) apart from a JSON null (a variant
null), which the producer's validation needs, and keeps the JSON type of a
value, which the postcode needs on the wire.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_END = "end-of-text"
_FRACTIONAL = r"^(FLOAT|DOUBLE|DECIMAL)"
_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


@contextmanager
def repeated_keys_allowed(spark: SparkSession) -> Iterator[None]:
    """Let variants parsed by plans built inside take objects that repeat a key; the last value stays."""
    setting = "spark.sql.variant.allowDuplicateKeys"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def parse_variant(text: Column) -> Column:
    """Parse JSON text into a variant; NULL when it is not one valid JSON value.

    The parser ignores what follows a complete value. So the text is parsed as the first
    element of an array with an end marker: anything else around it breaks the array or
    moves the marker.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when(F.try_variant_get(framed, "$[1]", "string") == _END, F.try_variant_get(framed, "$[0]", "variant"))


def _json_path(path: str) -> str:
    return "$" if not path else "$." + path


def variant_at(v: Column, path: str) -> Column:
    """The value at a dotted path as a variant; SQL NULL when any key on the path is absent
    or a parent is not an object, a variant null when the leaf is JSON null."""
    return F.try_variant_get(v, _json_path(path), "variant")


def path_present(v: Column, path: str) -> Column:
    """True when every key on the path exists (case-sensitive) under object parents."""
    return variant_at(v, path).isNotNull()


def variant_text(v: Column, path: str = "") -> Column:
    """The value at a path as text: strings unchanged, numbers and booleans as JSON text,
    objects and arrays as JSON, JSON null and absent as NULL."""
    return F.try_variant_get(v, _json_path(path), "string")


def last_value(document: Column, key: str) -> Column:
    """The first element of the array under a top-level key, as JSON text. A repeated key has its last value, as in a variant."""
    return F.get_json_object(F.get(F.from_json(document, f"`{key}` ARRAY<STRING>")[key], 0), "$")


def json_text(v: Column, path: str, document: Column) -> Column:
    """:func:`variant_text`, with fractional numbers as ``document`` spells them (1.50 stays 1.50).

    A variant keeps a number's value only, and so does every JSON function. The spelling is the last one of
    that value under that key in the text that ``v`` was parsed from.
    """
    fractional = F.schema_of_variant(variant_at(v, path)).rlike(_FRACTIONAL)
    value, key = F.try_variant_get(v, _json_path(path), "double"), path.rpartition(".")[2]
    spelled = F.regexp_extract_all(document, F.lit(rf'"{key}"\s*:\s*(-?[0-9][-+.0-9eE]*)'), F.lit(1))
    same = F.try_element_at(F.filter(spelled, lambda s: s.try_cast("double") == value), F.lit(-1))
    return F.when(fractional, F.coalesce(same, variant_text(v, path))).otherwise(variant_text(v, path))


def json_kind(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, object, array or null; NULL for SQL NULL."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema.rlike(_NUMERIC), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def is_json_number(v: Column) -> Column:
    """True when a variant holds a JSON number."""
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMERIC), F.lit(False))


def looks_like_object(text: Column) -> Column:
    """True when the first non-white-space character of a JSON text opens an object."""
    return F.coalesce(text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))
