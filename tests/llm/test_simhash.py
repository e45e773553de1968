"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from tidewater.llm import simhash

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text: str | None, k: int = 4) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i: i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(draw.choices(words, k=draw.choice([3, 12, 80, 400])))) for i in range(60)]
    for i in range(60, 110):  # near copies: one word changed, other spacing or case
        copy = draw.choice(rows[:60])[1].split(" ")
        copy[draw.randrange(len(copy))] = "changed"
        rows.append((i, draw.choice([" ", "\n", "\t "]).join(copy).upper()))
    return rows + [(110, None), (111, ""), (112, " \n"), (113, "one"), (114, "x" * 50_000), (115, rows[3][1]), (116, "Ä ä É"), (117, "Ä ä É")]


def test_fingerprints_and_groups_equal_brute_force(spark, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(texts, SCHEMA)).collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts}
    assert {d: r.fingerprint % 2**64 for d, r in got.items()} == prints
    assert {d: r.component_id for d, r in got.items()} == plain_groups(prints, 4)


def test_tree_and_crowded_shards_find_every_group(spark, monkeypatch):
    """Many fingerprints near one centre: shards exceed a leaf and are split into parts."""
    draw = np.random.default_rng(2)
    centres = draw.integers(0, 2**63, 3, dtype=np.uint64)
    prints = {int(c) ^ sum(1 << int(b) for b in draw.choice(64, 3, replace=False)) for c in centres for _ in range(130)}
    prints |= {int(x) for x in draw.integers(0, 2**63, 40, dtype=np.uint64)}
    nodes = dict(enumerate(sorted(prints)))
    monkeypatch.setattr(simhash, "PART", 50)
    rows = [(n - 2**64 if n >= 2**63 else n, i) for i, n in nodes.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint long, node long"), 4)
    found = {i: i for i in nodes}
    groups = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert found | groups == plain_groups(nodes, 4)


def test_one_document_of_each_group_stays(spark, texts):
    rows = [(d, t, "x", d) for d, t in texts] + [(0, texts[0][1], "again", 0), (None, "no id", "y", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string, _dropped long")
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    groups = plain_groups({d: plain_fingerprint(t) for d, t in texts}, 4)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(groups.values()))
    assert kept.filter("doc_id is null").count() == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).collect() == []
    assert simhash.drop_near_duplicates(empty).collect() == []


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    """Made-up texts A, B and C without common words; B2 is B in other spacing."""
    a, b, c = (" ".join(f"{letter}{i}" for i in range(50)) for letter in "abc")
    rows = [(2, b), (5, a), (5, b), (5, c), (6, c), (7, a), (8, "d " * 9), (8, "d  " * 9), (8, "e " * 9)]
    kept = sorted(tuple(r) for r in simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [(i, t) for i, t in kept if i < 8] == [(2, b), (5, a), (5, c)]
    assert sorted(t.split()[0] for i, t in kept if i == 8) == ["d", "e"]


@pytest.mark.parametrize("count", [1, 5_000, 10**6, 10**9])
@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_close_fingerprints_share_a_shard(count, distance):
    masks, draw = simhash.shard_masks(count, distance), random.Random(count + distance)
    for _ in range(300):
        flipped = sum(1 << bit for bit in draw.sample(range(64), distance))
        assert any(not mask & flipped for mask in masks)


def test_trees_search_ordinary_tables(spark):
    """Shards are wide enough for trees at any size, and their links are those of a comparison of all pairs."""
    draw = np.random.default_rng(5)
    prints = np.unique(draw.integers(0, 2**63, 3000, np.uint64))
    near = prints[:500] ^ np.uint64(0b1011)
    points = np.unique(np.concatenate((prints, near)))
    rows = [(int(p), int(p)) for p in points.view(np.int64)]
    df = spark.createDataFrame(rows, "fingerprint long, node long")
    links = {frozenset(r) for r in simhash.near_links(df, 4).collect()}
    left, right = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 4, 1))
    assert links == {frozenset((int(points[a]), int(points[b]))) for a, b in zip(left, right)}
    mask = np.uint64(simhash.shard_masks(len(points), 4)[0])
    sizes = np.unique(points & mask, return_counts=True)[1]
    assert np.median(sizes) > simhash.LEAF
