"""SimHash fingerprints and their groups against brute force."""

import random

import numpy as np
import xxhash

from flowlens.llm.components import components
from flowlens.llm.simhash import fingerprint, near_duplicates, near_links


def plain(text, size=4):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(nodes, near):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if near(a, b) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def test_fingerprint_equals_plain_form(prose):
    for text in [None, "", "A", "a B É", "a b c d", "x " * 40, *(prose(i, 5 * i) for i in range(1, 30))]:
        assert fingerprint(text.encode() if text else None) == plain(text)


def test_links_join_all_within_four_bits(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(12)]
    prints = set(base)
    for value in base:
        for distance in range(1, 8):
            for _ in range(4):
                near = value
                for bit in rng.sample(range(64), distance):
                    near ^= 1 << bit
                prints.add(near)
    dense = rng.getrandbits(64)
    prints |= {dense ^ 1 << i ^ 1 << j for i in range(12) for j in range(i)}
    prints = sorted(prints)
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    found = components(near_links(spark.createDataFrame(rows, "node long, print long"))).collect()
    got = {i: i for i in range(len(prints))} | {r.node: r.component for r in found}
    assert got == groups(range(len(prints)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)


def test_documents(spark, frame, prose):
    long = prose(1, 400, 5000)
    texts = [None, "", "one", long, long.upper(), long + " tail", prose(2, 400), prose(2, 400), long.replace(" ", "\n")]
    rows = {r.doc_id: r for r in near_duplicates(frame(texts)).collect()}
    prints = [plain((t or "").replace("\n", " ")) for t in texts]
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    want = groups(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in rows.items()} == want
    assert near_duplicates(frame(["a"]).limit(0)).count() == 0


def test_ids_of_text_missing_and_repeated(spark, prose):
    """Made-up documents, some without an id and some that share one."""
    long = prose(3, 400, 5000)
    rows = [("b", long), ("a", long), (None, long), ("c", "one"), ("c", "one"), (None, "two"), ("d", None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    want = [("b", "a"), ("a", "a"), (None, "a"), ("c", "c"), ("c", "c"), (None, None), ("d", "d")]
    assert sorted(((r.doc_id, r.component_id) for r in found), key=str) == sorted(want, key=str)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (200, 199), (199, 200)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 150)} | {199: 199, 200: 199}
