"""Near duplicates by SimHash against all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from crashlens.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[k : k + 4]) for k in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int]) -> dict[int, int]:
    component = {}
    for key in sorted(prints):
        if key not in component:
            component[key], reached = key, [key]
            while reached:
                one = reached.pop()
                for other in prints.keys() - component.keys():
                    if (prints[one] ^ prints[other]).bit_count() <= 4:
                        component[other] = key
                        reached.append(other)
    return component


def test_fingerprints_and_groups(spark):
    rng = random.Random(5)
    words = ["Alpha", "béta", "GAMMA", "ÉTÉ", "x", "y", "z", "delta"]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 4, 5, 60, 200, 400)]
    texts = [None, "", " \n", "one", "ONE", *base, *base]
    for text in base[3:]:  # near copies: one word changed
        for _ in range(12):
            changed = text.split(" ")
            changed[rng.randrange(len(changed))] = "new"
            texts.append("\t".join(changed))
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, print string")
    found = simhash.near_duplicates(docs).collect()
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    expected = plain_components(prints)
    assert len(found) == len(rows) + 1
    assert {r.doc_id: r.print % (1 << 64) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == expected
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_links_connect_all_within_the_distance(spark):
    """Made-up fingerprints: random ones, and a dense cloud that shares most variants."""
    rng = np.random.default_rng(2)
    centre = int(rng.integers(1 << 62))
    cloud = [centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(300)]
    chain = [sum(1 << b for b in range(k)) for k in range(0, 64, 4)]
    values = {*cloud, *chain, *map(int, rng.integers(1 << 63, size=300))}
    prints = {k: v % (1 << 64) for k, v in enumerate(sorted(values))}
    signed = [(k, v - (1 << 64) if v >> 63 else v) for k, v in prints.items()]
    pairs = simhash.linked_fingerprints(spark.createDataFrame(signed, "k long, print long"), 4).distinct().collect()
    keys = {v: k for k, v in signed}
    assert all(((p.a ^ p.b) % (1 << 64)).bit_count() <= 4 for p in pairs)
    linked = simhash.connected_components(
        spark.createDataFrame([(keys[p.a], keys[p.b]) for p in pairs], "a long, b long"), "a", "b"
    )
    found = {k: k for k in prints} | {r.node: r.component for r in linked.collect()}
    assert found == plain_components(prints)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
