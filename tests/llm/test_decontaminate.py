"""Benchmark decontamination against a plain search for every window."""

import random
import re

from flowlens.llm.decontaminate import find_leaks, remove_leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute(texts, items, size):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for width in {len(k) for k in windows}:
            for i in range(len(w) - width + 1):
                if items_ := windows.get(tuple(w[i : i + width])):
                    hit.update(range(i, i + width))
                    found |= items_
        out.append((len(w), len(hit), sorted(found)))
    return out


def test_matches_brute_force(spark, frame, monkeypatch):
    from flowlens.llm import decontaminate

    rng = random.Random(3)
    some = lambda n, v=6: " ".join(rng.choice(["a", "b!", "C", "d,", "é", "7"][:v]) for _ in range(n))
    items = [(i, some(rng.randrange(0, 14))) for i in range(30)] + [(2, some(9)), (None, some(5)), (77, None), (78, " .,! ")]
    texts = [some(rng.randrange(0, 120)) for _ in range(60)] + [None, "", "...", items[5][1], f"x {items[6][1]} y", items[5][1]]
    table = spark.createDataFrame(items, "item_id long, text string")
    for size, block in ((3, 1 << 20), (5, 40), (10, 1 << 20)):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        rows = {r.document.doc_id: r for r in find_leaks(frame(texts), table, size).collect()}
        got = [(rows[i].n_words, rows[i].n_hit, rows[i]["items"]) for i in range(len(texts))]
        assert got == brute(texts, [x for x in items if x[0] is not None], size)
    assert find_leaks(frame(texts), table.limit(0)).where("n_hit > 0").count() == 0
    assert find_leaks(frame(texts).limit(0), table).count() == 0


def test_removal_keeps_the_rest(spark, frame, prose):
    leak = "One, two; three four five six seven EIGHT nine ten!"
    long, item = prose(1, 100), spark.createDataFrame([(1, leak.lower())], "item_id long, text string")
    df = frame([f"{long}  ({leak}) {long}", leak, long, None, ""])
    rows = {r.doc_id: r for r in remove_leaks(find_leaks(df, item, keep=df.columns)).collect()}
    assert {i: r.text for i, r in rows.items()} == {0: f"{long}  (!) {long}", 2: long, 3: None, 4: ""}
    assert rows[0].lang == "en"
