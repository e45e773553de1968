"""Reports against brute-force computations over the collected small tables."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

import model
from conftest import rows
from tidewater.operators.messages import first_positions
from tidewater.plans import consumer, messages, producer
from tidewater.sources.tables import read_table


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def resolved(spark, folder):
    return [model.resolve(m) for m in model.positions(rows(read_table(spark, folder, "topic_messages")))]


def day(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(timezone.utc)
    return ts.date()


def test_ingest_metrics(spark, folder):
    want = defaultdict(Counter)
    for r in resolved(spark, folder):
        c = want[r["partition"]]
        c["messages"] += 1
        c["corrupt"] += r["corrupt"]
        c[r["id_status"]] += 1
    got = {r["partition"]: r for r in rows(messages.ingest_metrics(spark, folder))}
    assert set(got) == set(want)
    for p, c in want.items():
        for k in ("messages", "corrupt", "kept", "invalid", "missing"):
            assert got[p][k] == c[k], (p, k)
        assert got[p]["kept"] + got[p]["invalid"] + got[p]["missing"] == got[p]["messages"]


def test_offset_gaps(spark, folder):
    by_part = defaultdict(list)
    for r in resolved(spark, folder):
        by_part[r["partition"]].append(r["offset"])
    want = set()
    for p, offs in by_part.items():
        offs.sort()
        for a, b in zip(offs, offs[1:]):
            if b > a + 1:
                want.add((p, a + 1, b - 1, b - a - 1))
    got = {(r["partition"], r["gap_start"], r["gap_end"], r["missing"]) for r in rows(messages.offset_gap_report(spark, folder))}
    assert got == want


def test_offset_gaps_across_blocks(spark):
    from tidewater.operators.reports import offset_gaps

    offsets = [0, 1, 2, 5, 9, 10, 30, 31, 64, 100]
    df = spark.createDataFrame([(0, o) for o in offsets] + [(1, 7)], "partition INT, offset BIGINT")
    got = sorted(tuple(r) for r in offset_gaps(df, block_size=8).collect())
    want = sorted((0, a + 1, b - 1, b - a - 1) for a, b in zip(offsets, offsets[1:]) if b > a + 1)
    assert got == want


def test_late_messages(spark, folder):
    by_part = defaultdict(list)
    for r in resolved(spark, folder):
        by_part[r["partition"]].append((r["offset"], r["timestamp"]))
    want = {}
    for p, items in by_part.items():
        items.sort()
        best = None
        for off, ts in items:
            if best is not None and ts < best:
                want[(p, off)] = (best - ts).total_seconds()
            best = ts if best is None or ts > best else best
    got = {(r["partition"], r["offset"]): r["lateness_s"] for r in rows(messages.late_message_report(spark, folder))}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, abs_tol=1e-6)


def test_late_messages_across_blocks(spark):
    from datetime import datetime

    from tidewater.operators.reports import late_messages

    base = datetime(2026, 3, 1)
    minutes = [0, 5, 3, 10, 2, 11, 20, 19, 1, 25]
    data = [(0, i, base + timedelta(minutes=m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(data, "partition INT, offset BIGINT, timestamp TIMESTAMP")
    got = {r["offset"]: r["lateness_s"] for r in late_messages(df, block_size=3).collect()}
    want, best = {}, None
    for i, m in enumerate(minutes):
        if best is not None and m < best:
            want[i] = (best - m) * 60.0
        best = m if best is None else max(best, m)
    assert got == want


def test_id_history(spark, folder):
    by_id = defaultdict(list)
    for r in resolved(spark, folder):
        by_id[r["id"]].append(r)
    got = {r["id"]: r for r in rows(messages.id_history(spark, folder))}
    assert set(got) == set(by_id)
    for i, rs in by_id.items():
        win = max(rs, key=lambda r: (r["offset"], r["partition"]))
        g = got[i]
        assert g["writes"] == len(rs)
        assert (g["winning_partition"], g["winning_offset"]) == (win["partition"], win["offset"])
        assert g["versions"] == len({tuple(r[f] for f in model.FIELDS) for r in rs})


def test_top_ids(spark, folder):
    res = resolved(spark, folder)
    counts = Counter(r["id"] for r in res)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = rows(messages.top_ids_by_messages(spark, folder))
    assert [(r["id"], r["messages"]) for r in sorted(got, key=lambda r: r["rank"])] == want
    assert [r["rank"] for r in sorted(got, key=lambda r: r["rank"])] == list(range(1, len(want) + 1))


def test_heavy_hitters(spark, medium):
    res = resolved(spark, medium)
    n = len(res)
    counts = Counter(r["id"] for r in res)
    got = {r["id"]: r["est_messages"] for r in rows(messages.heavy_hitter_ids(spark, medium))}
    for i, c in counts.items():
        if c >= 0.01 * n:
            assert i in got
        if c < 0.005 * n:
            assert i not in got
    for i, est in got.items():
        assert abs(est - counts[i]) <= 0.001 * n


def test_approx_distinct_ids(spark, medium):
    by_part = defaultdict(set)
    for r in resolved(spark, medium):
        by_part[r["partition"]].add(r["id"])
    got = {r["partition"]: r["est_ids"] for r in rows(messages.approx_distinct_ids_per_partition(spark, medium))}
    for p, ids in by_part.items():
        assert abs(got[p] - len(ids)) <= 0.03 * len(ids)


def test_id_status_daily(spark, folder):
    want = defaultdict(Counter)
    for r in resolved(spark, folder):
        want[day(r["timestamp"])][r["id_status"]] += 1
    got = {r["day"]: r for r in rows(messages.id_status_daily(spark, folder))}
    assert set(got) == set(want)
    for d, c in want.items():
        assert (got[d]["kept"], got[d]["invalid"], got[d]["missing"]) == (c["kept"], c["invalid"], c["missing"])


def test_replay_duplicates(spark, folder):
    groups = defaultdict(list)
    for r in resolved(spark, folder):
        if not r["corrupt"] and r["id_status"] in ("missing", "invalid"):
            groups[tuple(r[f] for f in model.FIELDS)].append((r["offset"], r["partition"]))
    want = {}
    for fields, pos in groups.items():
        if len(pos) >= 2:
            off, part = min(pos)
            want[(part, off)] = len(pos)
    got = {(r["first_partition"], r["first_offset"]): r["positions"] for r in rows(messages.replay_duplicate_report(spark, folder))}
    assert got == want


def test_repeated_row_audit(spark, folder):
    resp = Counter(r["request_id"] for r in rows(read_table(spark, folder, "api_responses")))
    msgs = Counter((m["topic"], m["partition"], m["offset"]) for m in rows(read_table(spark, folder, "topic_messages")))
    got = rows(messages.repeated_row_audit(spark, folder))
    assert {r["position"]: r["copies"] for r in got if r["source"] == "response"} == {k: v for k, v in resp.items() if v > 1}
    assert {(r["topic"], r["partition"], r["position"]): r["copies"] for r in got if r["source"] == "message"} == {
        k: v for k, v in msgs.items() if v > 1
    }


def test_duplicate_people_and_clusters(spark, small):
    users = rows(consumer.merged_users(spark, small))
    by_email = defaultdict(set)
    for u in users:
        e = (u["email"] or "").strip().lower()
        if e:
            by_email[e].add(u["id"])
    want = {e: len(ids) for e, ids in by_email.items() if len(ids) >= 2}
    got = {r["norm_email"]: r["ids"] for r in rows(consumer.duplicate_people_by_email(spark, small))}
    assert got == want

    parent = {u["id"]: u["id"] for u in users}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for u in users:
        keys = []
        e = (u["email"] or "").strip().lower()
        if e:
            keys.append("e" + e)
        if u["username"]:
            keys.append("u" + u["username"])
        if u["phone"]:
            keys.append("p" + u["phone"])
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(u["id"])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = u["id"]
    comp = defaultdict(list)
    for u in users:
        comp[find(u["id"])].append(u["id"])
    want_c = {i: (min(ids), len(ids)) for ids in comp.values() for i in ids}
    got_c = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in rows(consumer.identity_clusters(spark, small))}
    assert got_c == want_c


def test_identity_clusters_chain(spark):
    from tidewater.operators.identity import identity_clusters

    # Invented users: a chain a-b (email), b-c (phone), c-d (username), and a loner e.
    users = spark.createDataFrame(
        [
            ("a", "X@mail.example ", "ua", "1"),
            ("b", "x@mail.example", "ub", "2"),
            ("c", "c@mail.example", "uc", "2"),
            ("d", None, "uc", None),
            ("e", "", "", ""),
        ],
        "id STRING, email STRING, username STRING, phone STRING",
    )
    got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(users, max_hot=2).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}


def test_table_change_summary(spark, small):
    existing = {r["id"]: r for r in rows(read_table(spark, small, "created_users"))}
    merged = rows(consumer.merged_users(spark, small))
    got = {r["id"]: (r["change"], r["changed_columns"]) for r in rows(consumer.table_change_summary(spark, small))}
    for u in merged:
        if u["id"] not in existing:
            assert got[u["id"]] == ("inserted", [])
        else:
            diff = [f for f in model.FIELDS if u[f] != existing[u["id"]][f]]
            assert got[u["id"]] == ("updated" if diff else "unchanged", diff)


def test_field_null_profile(spark, small):
    users = rows(consumer.consumed_users(spark, small))
    got = {r["column_name"]: r for r in rows(consumer.field_null_profile(spark, small))}
    for c in model.RECORD_KEYS:
        vals = [u[c] for u in users]
        assert got[c]["rows"] == len(vals)
        assert got[c]["nulls"] == sum(v is None for v in vals)
        assert got[c]["blanks"] == sum(v is not None and v.strip() == "" for v in vals)
        assert got[c]["distinct_values"] == len({v for v in vals if v is not None})


def test_producer_run_metrics(spark, folder):
    runs = {r["run_id"]: r for r in rows(read_table(spark, folder, "producer_runs"))}
    seen = {}
    for r in rows(read_table(spark, folder, "api_responses")):
        seen.setdefault(r["request_id"], r)
    want = defaultdict(Counter)
    for r in seen.values():
        reason, _ = model.classify(r)
        want[r["run_id"]]["requests"] += 1
        want[r["run_id"]][reason or "accepted"] += 1
    got = {r["run_id"]: r for r in rows(producer.producer_run_metrics(spark, folder))}
    assert set(got) == set(runs)
    for run_id in runs:
        for k in ("requests", "accepted", "transport_error", "http_error", "invalid_json", "no_result", "missing_field"):
            assert got[run_id][k] == want[run_id][k], (run_id, k)


def test_run_window_audit(spark, folder):
    runs = {r["run_id"]: r for r in rows(read_table(spark, folder, "producer_runs"))}
    want = set()
    for r in rows(read_table(spark, folder, "api_responses")):
        run = runs.get(r["run_id"])
        if run and r["fetched_at"] > run["started_at"] + timedelta(seconds=300):
            want.add(r["request_id"])
    assert {r["request_id"] for r in rows(producer.run_window_audit(spark, folder))} == want


def test_approx_latency_quantiles_are_within_rank_bounds(spark, medium):
    seen = {}
    for r in rows(read_table(spark, medium, "api_responses")):
        seen.setdefault(r["request_id"], r)
    by_day = defaultdict(list)
    for r in seen.values():
        if r["elapsed_ms"] is not None:
            by_day[day(r["fetched_at"])].append(r["elapsed_ms"])
    for g in rows(producer.approx_fetch_latency_quantiles(spark, medium)):
        vals = sorted(by_day[g["day"]])
        n = len(vals)
        assert g["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == g[name]]
            assert any(abs(rk - target) <= slack for rk in ranks), (g["day"], name)


def test_id_conflicts(spark, folder):
    by_id = defaultdict(list)
    for r in resolved(spark, folder):
        if r["id_status"] == "kept":
            by_id[r["id"]].append(r)
    want = {}
    for i, rs in by_id.items():
        emails = {r["email"].strip().lower() for r in rs if r["email"] is not None}
        if len(emails) >= 2:
            want[i] = (len(rs), len(emails), len({r["phone"] for r in rs if r["phone"] is not None}))
    got = {r["id"]: (r["messages"], r["emails"], r["phones"]) for r in rows(messages.id_conflict_report(spark, folder))}
    assert got == want


def test_approx_distinct_emails(spark, medium):
    by_day = defaultdict(set)
    count = Counter()
    for r in resolved(spark, medium):
        if not r["corrupt"] and r["email"] is not None:
            by_day[day(r["timestamp"])].add(r["email"].strip().lower())
            count[day(r["timestamp"])] += 1
    got = {r["day"]: r for r in rows(messages.approx_distinct_emails_daily(spark, medium))}
    assert set(got) == set(by_day)
    for d, emails in by_day.items():
        assert abs(got[d]["est_emails"] - len(emails)) <= 0.05 * len(emails)
        assert got[d]["messages"] == count[d]


def test_consumer_lag_with_committed_offsets(spark, small):
    res = resolved(spark, small)
    committed = spark.createDataFrame([(0, 10), (1, 10**9)], "partition INT, committed BIGINT")
    got = {r["partition"]: r for r in rows(messages.consumer_lag_report(spark, small, committed))}
    by_part = defaultdict(list)
    for r in res:
        by_part[r["partition"]].append(r)
    cmap = {0: 10, 1: 10**9}
    for p, rs in by_part.items():
        c = cmap.get(p)
        pending = [r for r in rs if c is None or r["offset"] > c]
        assert got[p]["latest_offset"] == max(r["offset"] for r in rs)
        assert got[p]["committed"] == c
        assert got[p]["pending"] == len(pending)
        assert (got[p]["oldest_pending_ts"] is None) == (not pending)


def test_id_spelling_report(spark, folder):
    import re

    hyph = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
    counts, ids = Counter(), defaultdict(set)
    res = resolved(spark, folder)
    for r in res:
        s = r["supplied"]
        if r["id_status"] != "kept":
            k = r["id_status"]
        elif s == r["id"]:
            k = "canonical"
        elif hyph.match(s):
            k = "upper_case"
        elif s.startswith("{") and s.endswith("}"):
            k = "braces"
        elif s.startswith("urn:uuid:"):
            k = "urn_prefix"
        elif re.fullmatch(r"[0-9a-fA-F]{32}", s):
            k = "unhyphenated"
        else:
            k = "other_kept"
        counts[k] += 1
        ids[k].add(r["id"])
    got = {r["spelling"]: (r["messages"], r["distinct_ids"]) for r in rows(messages.id_spelling_report(spark, folder))}
    assert got == {k: (counts[k], len(ids[k])) for k in counts}


def objects(spark, folder):
    """(message, JSON object) of every position whose value is one."""
    for m in model.positions(rows(read_table(spark, folder, "topic_messages"))):
        if not model.parse_value(m["value"])[0]:
            yield m, json.loads(bytes(m["value"]).decode("utf-8", "replace"))


def logged(spark, folder):
    return {r["request_id"]: r for r in rows(read_table(spark, folder, "api_responses"))}


def first_results(spark, folder):
    """request_id -> results, for usable answers with at least one result."""
    found = {}
    for request_id, r in logged(spark, folder).items():
        reason, _ = model.classify(r)
        if reason in (None, "missing_field"):
            found[request_id] = json.loads(r["body"])["results"]
    return found


def test_envelope_unwrap(spark, folder):
    got = {r["request_id"]: r for r in rows(producer.envelope_unwrap(spark, folder))}
    want = first_results(spark, folder)
    assert got.keys() == want.keys()
    for request_id, results in want.items():
        profile = got[request_id]["profile"]
        assert (None if profile is None else json.loads(profile)) == results[0]
        assert got[request_id]["n_results"] == len(results)


def test_address_format(spark, folder):
    def part(holder, key):
        text = model.leaf_text(holder.get(key))
        return "None" if text is None else text

    want = {}
    for request_id, (first, *_) in first_results(spark, folder).items():
        place = first.get("location") if isinstance(first, dict) else None
        street = place.get("street") if isinstance(place, dict) else None
        if isinstance(street, dict):
            want[request_id] = (f"{part(street, 'number')} {part(street, 'name')}, "
                                + ", ".join(part(place, k) for k in ("city", "state", "country")))
    assert {r["request_id"]: r["address"] for r in rows(producer.address_format(spark, folder))} == want


def test_record_expand(spark, folder):
    got = messages.record_expand(spark, folder)
    assert got.columns == ["topic", "partition", "offset", *model.RECORD_KEYS]
    want = {(m["partition"], m["offset"]): model.parse_value(m["value"])[1]
            for m in model.positions(rows(read_table(spark, folder, "topic_messages")))}
    assert {(r["partition"], r["offset"]): {k: r[k] for k in model.RECORD_KEYS} for r in rows(got)} == want


def test_preview_shows_rows_of_the_batch(spark, folder):
    known = [tuple(model.parse_value(m["value"])[1].values())
             for m in model.positions(rows(read_table(spark, folder, "topic_messages")))]
    shown = [tuple(r[k] for k in model.RECORD_KEYS) for r in rows(messages.batch_preview(spark, folder))]
    assert len(shown) == min(20, len(known))
    assert not Counter(shown) - Counter(known)


def test_preview_finds_positions_behind_many_copies(spark):
    places = [("user_data", 0, 1)] * 50 + [("user_data", 0, n) for n in range(2, 9)]
    batch = spark.createDataFrame(places, "topic string, partition int, offset long").coalesce(1)
    assert len({r["offset"] for r in rows(first_positions(batch, 5))}) == 5
    assert first_positions(batch.limit(0), 5).count() == 0


def test_unknown_keys(spark, folder):
    want = defaultdict(list)
    for m, record in objects(spark, folder):
        for key in record.keys() - set(model.RECORD_KEYS):
            want[key].append(m["timestamp"])
    got = {r["json_key"]: (r["messages"], r["first_offset_ts"]) for r in rows(messages.unknown_key_report(spark, folder))}
    assert got == {key: (len(times), min(times)) for key, times in want.items()}


def test_type_mismatches(spark, folder):
    kinds = {int: "number", float: "number", bool: "boolean", dict: "object", list: "array"}
    want = Counter((key, kinds[type(record[key])]) for _, record in objects(spark, folder)
                   for key in model.RECORD_KEYS if type(record.get(key)) in kinds)
    assert {(r["field"], r["json_type"]): r["messages"] for r in rows(messages.type_mismatch_report(spark, folder))} == want


def test_new_users_per_day(spark, folder):
    existing = {r["id"] for r in rows(read_table(spark, folder, "created_users"))}
    first, count = {}, Counter()
    for r in resolved(spark, folder):
        count[day(r["timestamp"])] += 1
        first[r["id"]] = min(first.get(r["id"], r["timestamp"]), r["timestamp"])
    new = Counter(day(t) for id_, t in first.items() if id_ not in existing)
    got = {r["day"]: (r["new_ids"], r["messages"]) for r in rows(messages.new_users_per_day(spark, folder))}
    assert got == {d: (new[d], n) for d, n in count.items()}


def test_daily_ingest_summary(spark, folder):
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in logged(spark, folder).values():
        usable = model.classify(r)[0] is None
        for place, more in enumerate((1, usable, not usable)):
            want[day(r["fetched_at"])][place] += more
    for r in resolved(spark, folder):
        want[day(r["timestamp"])][3] += 1
        want[day(r["timestamp"])][4] += r["corrupt"]
    names = ("responses", "accepted", "rejected", "messages", "corrupt")
    assert {r["day"]: [r[n] for n in names] for r in rows(producer.daily_ingest_summary(spark, folder))} == want


def test_date_field_validation(spark, folder):
    def instant(text):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z", text):
            return None
        try:
            return datetime.fromisoformat(text[:19]), text[19:-1].ljust(12, "0")
        except ValueError:
            return None

    want = {}
    for id_, fields in model.current_rows(resolved(spark, folder)).items():
        born, registered = (dict(zip(model.FIELDS, fields))[f] for f in ("dob", "registered_date"))
        tests = {
            "dob_missing": lambda: born is None, "dob_invalid": lambda: instant(born) is None,
            "registered_missing": lambda: registered is None, "registered_invalid": lambda: instant(registered) is None,
            "registered_before_birth": lambda: instant(registered) < instant(born),
        }
        problem = next((name for name, test in tests.items() if test()), None)
        if problem:
            want[id_] = (born, registered, problem)
    got = rows(consumer.date_field_validation(spark, folder))
    assert {r["id"]: (r["dob"], r["registered_date"], r["problem"]) for r in got} == want
