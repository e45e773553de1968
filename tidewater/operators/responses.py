"""Producer-side transforms: from raw API responses to flat user records.

All steps are narrow projections over the responses. Logged copies of one
request are identical, so they are removed at the end, on the narrow result,
instead of shuffling the raw bodies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.address import format_address
from tidewater.functions.json import (
    is_json_number,
    json_kind,
    json_text,
    last_value,
    looks_like_object,
    parse_variant,
    path_present,
    repeated_keys_allowed,
    variant_at,
)
from tidewater.schemas import FIELD_PATHS, REQUIRED_PATHS, USER_FIELDS

DOC = "_doc"
PROFILE = "_profile"


def dedupe_requests(df: DataFrame) -> DataFrame:
    """One row per request_id (logged copies are identical). Shuffles by request_id."""
    return df.dropDuplicates(["request_id"])


def _http_error(status: Column) -> Column:
    return F.coalesce(status.between(400, 599), F.lit(False))


def with_document(responses: DataFrame) -> DataFrame:
    """Add the parsed body (variant) and its first result, parsing each body once."""
    with repeated_keys_allowed(responses.sparkSession):
        parsed = responses.withColumn(DOC, parse_variant(F.col("body")))
    return parsed.withColumn(PROFILE, F.try_variant_get(F.col(DOC), "$.results[0]", "variant"))


def profile_text(path: str) -> Column:
    """The text at a path of the first result; expects the columns added by :func:`with_document`."""
    return json_text(F.col(PROFILE), path, F.col("body"))


def missing_paths(profile: Column) -> Column:
    """The required paths absent from a profile, in check order (empty when complete)."""
    return F.array_compact(
        F.array(*[F.when(~path_present(profile, p), F.lit(p)) for p in REQUIRED_PATHS])
    )


def reject_reason(df: DataFrame) -> Column:
    """Why a response yields no record (first match wins), NULL when it is accepted.

    Expects the columns added by :func:`with_document`.
    """
    doc, profile = F.col(DOC), F.col(PROFILE)
    complete = F.lit(True)
    for p in REQUIRED_PATHS:
        complete = complete & path_present(profile, p)
    return (
        F.when(F.col("error").isNotNull(), F.lit("transport_error"))
        .when(_http_error(F.col("status")), F.lit("http_error"))
        .when(doc.isNull() | ~looks_like_object(F.col("body")), F.lit("invalid_json"))
        .when(profile.isNull(), F.lit("no_result"))
        .when(~complete, F.lit("missing_field"))
    )


def _kept_once(df: DataFrame, keep: Column, outputs: list) -> DataFrame:
    """Rows where ``keep`` holds, one per request_id.

    The condition is computed in the same projection as the outputs and tested
    only after the per-request aggregation, which Catalyst cannot push a filter
    through; so each body is parsed once, after the scan has been spread out.
    """
    flagged = df.select("request_id", keep.alias("_keep"), *outputs)
    return dedupe_requests(flagged).filter(F.col("_keep")).drop("_keep")


def _ok_status() -> Column:
    return F.col("error").isNull() & ~_http_error(F.col("status"))


def filter_responses(responses: DataFrame) -> DataFrame:
    """Responses that arrived without a transport error, outside 4xx/5xx, with a JSON body."""
    keep = _ok_status() & F.col(DOC).isNotNull()
    return _kept_once(with_document(responses), keep, ["run_id", "fetched_at", "status", "body"])


def _has_results() -> Column:
    return (
        _ok_status()
        & F.col(DOC).isNotNull()
        & looks_like_object(F.col("body"))
        & F.col(PROFILE).isNotNull()
    )


def unwrap_envelope(responses: DataFrame) -> DataFrame:
    """First element of ``results`` as compact JSON text in input key order, with the array length.

    Only responses passing :func:`filter_responses` whose body is an object with a
    non-empty ``results`` array give a row.
    """
    doc = with_document(responses)
    profile = (
        F.when(F.is_variant_null(F.col(PROFILE)), F.lit(None).cast("string"))
        .when(json_kind(F.col(PROFILE)) == "string", F.to_json(F.col(PROFILE)))
        .otherwise(last_value(F.col("body"), "results"))
        .alias("profile")
    )
    n = F.array_size(F.try_variant_get(F.col(DOC), "$.results", "array<variant>")).alias("n_results")
    return _kept_once(doc, _has_results(), [profile, n])


def check_required_fields(responses: DataFrame) -> DataFrame:
    """For each response with a first result: the required paths it lacks, and whether none are."""
    doc = with_document(responses)
    out = _kept_once(doc, _has_results(), [missing_paths(F.col(PROFILE)).alias("missing")])
    return out.withColumn("complete", F.size("missing") == 0)


def format_addresses(responses: DataFrame, null_text: str = "None") -> DataFrame:
    """The one-line address of each first result whose location and street are objects."""
    doc = with_document(responses)
    profile = F.col(PROFILE)

    def is_object(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(variant_at(profile, path)).startswith("OBJECT"), F.lit(False))

    keep = _has_results() & is_object("location") & is_object("location.street")
    return _kept_once(doc, keep, [format_address(profile_text, null_text).alias("address")])


def flat_fields(null_text: str = "None") -> list[Column]:
    """The eleven flat user fields of the first result, in table order, as text."""
    cols = []
    for name in USER_FIELDS:
        if name == "address":
            cols.append(format_address(profile_text, null_text).alias(name))
        else:
            cols.append(profile_text(FIELD_PATHS[name]).alias(name))
    return cols


def encoded_value(profile: Column, null_text: str = "None") -> Column:
    """The flat record as one JSON object: all eleven keys, nulls kept, post_code in its JSON type."""
    parts = []
    for name in USER_FIELDS:
        if name == "post_code":
            expr = variant_at(profile, FIELD_PATHS[name])
        elif name == "address":
            expr = format_address(profile_text, null_text)
        else:
            expr = profile_text(FIELD_PATHS[name])
        parts.append(expr.alias(name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def response_outcomes(responses: DataFrame, null_text: str = "None") -> DataFrame:
    """One row per request_id with everything the producer needs, from a single parse of the body.

    Columns: request_id, run_id, fetched_at, elapsed_ms, reject_reason (NULL when accepted),
    payload (the body of a refused response), the eleven flat fields,
    post_code_is_number and value (set for accepted responses).
    """
    doc = with_document(responses)
    reason = reject_reason(doc)
    accepted = reason.isNull()
    profile = F.col(PROFILE)
    flat = [F.when(accepted, c).alias(n) for c, n in zip(flat_fields(null_text), USER_FIELDS)]
    is_number = F.when(accepted, is_json_number(variant_at(profile, "location.postcode")))
    out = doc.select(
        "request_id",
        "run_id",
        "fetched_at",
        "elapsed_ms",
        reason.alias("reject_reason"),
        F.when(~accepted, F.col("body")).alias("payload"),
        *flat,
        is_number.alias("post_code_is_number"),
        F.when(accepted, encoded_value(profile, null_text)).alias("value"),
    )
    return dedupe_requests(out)


def profile_leaves(responses: DataFrame, paths: dict[str, str]) -> DataFrame:
    """request_id and further leaves of the first result as text, by column name, for each accepted response."""
    doc = with_document(responses)
    return _kept_once(doc, reject_reason(doc).isNull(), [profile_text(path).alias(name) for name, path in paths.items()])


def flatten_profiles(outcomes: DataFrame) -> DataFrame:
    """Accepted responses as flat records: request_id, the eleven fields, post_code_is_number and value.

    Expects :func:`response_outcomes`.
    """
    accepted = outcomes.filter(F.col("reject_reason").isNull())
    return accepted.select("request_id", *USER_FIELDS, "post_code_is_number", "value")


def response_rejects(outcomes: DataFrame) -> DataFrame:
    """Refused responses in the reject-table layout (source 'response', position = request_id).

    Expects :func:`response_outcomes`.
    """
    refused = outcomes.filter(F.col("reject_reason").isNotNull())
    return refused.select(
        F.lit("response").alias("source"),
        F.col("request_id").alias("position"),
        F.lit(None).cast("int").alias("partition"),
        "reject_reason",
        F.col("payload"),
    )
