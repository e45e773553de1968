"""A plain-Python model of the ingestion rules, used to check the Spark jobs row by row.

It follows the rules with Python's own json, hashlib and str functions, one
row at a time, on tables small enough to collect.
"""

from __future__ import annotations

import hashlib
import json
import string

RECORD_KEYS = [
    "id", "first_name", "last_name", "gender", "address", "post_code", "email",
    "username", "dob", "registered_date", "phone", "picture",
]
FIELDS = RECORD_KEYS[1:]
REQUIRED = [
    "gender", "name.first", "name.last", "location.street.number", "location.street.name",
    "location.city", "location.state", "location.country", "location.postcode", "email",
    "login.username", "dob.date", "registered.date", "phone", "picture.medium",
]
FIELD_PATHS = {
    "first_name": "name.first", "last_name": "name.last", "gender": "gender",
    "post_code": "location.postcode", "email": "email", "username": "login.username",
    "dob": "dob.date", "registered_date": "registered.date", "phone": "phone",
    "picture": "picture.medium",
}


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse_value(value: bytes | None) -> tuple[bool, dict]:
    """(corrupt, fields) for a message value."""
    empty = {k: None for k in RECORD_KEYS}
    if value is None:
        return True, empty
    text = bytes(value).decode("utf-8", "replace")
    if text.strip() == "":
        return True, empty
    try:
        obj = json.loads(text)
    except ValueError:
        return True, empty
    if not isinstance(obj, dict):
        return True, empty
    return False, {k: as_text(obj.get(k)) for k in RECORD_KEYS}


def normalize_id(supplied: str | None) -> tuple[str | None, str]:
    if supplied is None or supplied == "":
        return None, "missing"
    h = supplied.replace("urn:", "").replace("uuid:", "").strip("{}").replace("-", "")
    if len(h) == 32 and all(c in string.hexdigits for c in h):
        h = h.lower()
        return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}", "kept"
    return None, "invalid"


def stable_id(namespace: str, partition: int, offset: int) -> str:
    h = list(hashlib.md5(f"{namespace}:{partition}:{offset}".encode()).hexdigest())
    h[12], h[16] = "3", "8"
    h = "".join(h)
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def positions(messages: list[dict], topic: str = "user_data") -> list[dict]:
    seen = {}
    for m in messages:
        if m["topic"] == topic:
            seen.setdefault((m["partition"], m["offset"]), m)
    return list(seen.values())


def resolve(m: dict, topic: str = "user_data") -> dict:
    corrupt, rec = parse_value(m["value"])
    canon, status = normalize_id(rec["id"])
    out = dict(rec)
    out.update(
        corrupt=corrupt, supplied=rec["id"], id_status=status,
        id=canon or stable_id(topic, m["partition"], m["offset"]),
        partition=m["partition"], offset=m["offset"], timestamp=m["timestamp"],
    )
    return out


def current_rows(resolved: list[dict], seed: list[dict] | None = None) -> dict[str, tuple]:
    """id -> 11 fields after upserting ``resolved`` (over ``seed`` rows) by (offset, partition)."""
    best: dict[str, tuple] = {}
    for r in seed or []:
        best[r["id"]] = ((-1, -1), tuple(r[f] for f in FIELDS))
    for r in resolved:
        key = (r["offset"], r["partition"])
        if r["id"] not in best or key > best[r["id"]][0]:
            best[r["id"]] = (key, tuple(r[f] for f in FIELDS))
    return {k: v[1] for k, v in best.items()}


def _present(obj, path: str) -> bool:
    cur = obj
    for key in path.split("."):
        if not isinstance(cur, dict) or key not in cur:
            return False
        cur = cur[key]
    return True


def _get(obj, path: str):
    cur = obj
    for key in path.split("."):
        cur = cur[key]
    return cur


def classify(row: dict) -> tuple[str | None, dict | None]:
    """(reject_reason, first result) for a logged response."""
    if row["error"] is not None:
        return "transport_error", None
    if row["status"] is not None and 400 <= row["status"] <= 599:
        return "http_error", None
    try:
        doc = json.loads(row["body"]) if row["body"] is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return "invalid_json", None
    results = doc.get("results")
    if not isinstance(results, list) or not results:
        return "no_result", None
    first = results[0]
    if not all(_present(first, p) for p in REQUIRED):
        return "missing_field", first
    return None, first


def leaf_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return as_text(v)


def flatten(first: dict) -> dict:
    loc = first["location"]

    def part(v):
        t = leaf_text(v)
        return "None" if t is None else t

    rec = {f: leaf_text(_get(first, p)) for f, p in FIELD_PATHS.items()}
    rec["address"] = (
        f"{part(loc['street']['number'])} {part(loc['street']['name'])}, "
        f"{part(loc['city'])}, {part(loc['state'])}, {part(loc['country'])}"
    )
    pc = loc["postcode"]
    rec["post_code_is_number"] = isinstance(pc, (int, float)) and not isinstance(pc, bool)
    rec["value"] = {**{f: rec[f] for f in FIELDS}, "post_code": pc}
    return rec
