"""SimHash groups against a comparison of all pairs, and components of difficult graphs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from riskloom.llm.simhash import fingerprint, fingerprint_links, near_duplicate_groups
from riskloom.llm.tables import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def smallest_reachable(nodes: dict, linked) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    ordered = sorted(nodes)
    for i, a in enumerate(ordered):
        for b in ordered[:i]:
            if linked(nodes[a], nodes[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(40)]
    base = " ".join(rng.choices(words, k=400))
    made = {i: " ".join(rng.choices(words, k=rng.randint(0, 30))) for i in range(20)}
    made |= {20 + i: base.replace("w7 ", f"w{i} ", i) for i in range(12)}
    made |= {40: None, 41: "", 42: " \t\n", 43: "One", 44: "one two", 45: "É É é", 46: "long " * 30_000}
    return made | {50 + i: made[i] for i in range(5)}


def test_fingerprints(texts):
    for text in texts.values():
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark, texts):
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert found == smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 2)


def test_links_join_exactly_what_is_within_two_bits(spark):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1, 1 << 63]
    prints = {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(6)} | set(centres)
    signed = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    table = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    links = connected_components(fingerprint_links(table)).collect()
    roots = {r["node"]: r["root"] for r in links}
    want = smallest_reachable({p: p for p in prints}, lambda a, b: (a ^ b).bit_count() <= 2)
    for a in prints:
        for b in prints:
            same = roots.get(signed[a], signed[a]) == roots.get(signed[b], signed[b])
            assert same == (want[a] == want[b])


def test_null_ids_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "lone words here")], schema)
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in near_duplicate_groups(rows).collect())
    assert found == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0


def test_components_of_a_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(60)]
    star = [(1000, 1001 + i) for i in range(200)] + [(1001, 1000), (5000, 5000)]
    found = connected_components(spark.createDataFrame(path + star, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in found}
    assert len({roots[i] for i in range(61)}) == 1 and len({roots[i] for i in range(1000, 1201)}) == 1
    assert roots[0] != roots[1000] and 5000 not in roots
