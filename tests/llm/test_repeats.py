"""Substring de-duplication against a brute-force count of windows."""

from collections import Counter

import pytest

from flowlens.llm.repeats import drop_repeats


def brute(texts, window):
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for words in split:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


@pytest.mark.parametrize("window", [2, 5, 8, 35])
def test_matches_brute_force(spark, frame, prose, window, monkeypatch):
    passage, other = prose(1, 60), prose(2, window)
    texts = [prose(i, 5 + 7 * i % 90) for i in range(3, 40)]
    texts += [f"{prose(50 + i, 3 + i)} {passage} {prose(80 + i, i)}" for i in range(9)]
    texts += [f"{other} {prose(99, 4)} {other}", "a a a a a a a a a a", None, "", " \n\t", "x", texts[0], texts[0]]
    texts += [" ".join(["same"] * 100), prose(7, 3000, 50)]
    got = {r.document.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in drop_repeats(frame(texts), window).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, window)


def test_many_blocks_and_ranges(spark, frame, prose, monkeypatch):
    """Passages are found across blocks and whatever range their hash falls in."""
    from flowlens.llm import repeats

    pack, bits = repeats.pack, repeats.range_bits
    monkeypatch.setattr(repeats, "pack", lambda docs, text, keep: pack(docs, text, keep, size=500))
    monkeypatch.setattr(repeats, "range_bits", lambda docs, text: bits(docs, text, size=1000))
    passage = prose(1, 50)
    texts = [f"{prose(i, i % 60)} {passage if i % 3 == 0 else ''} {prose(i + 900, 20)}" for i in range(2, 90)]
    got = {r.document.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in drop_repeats(frame(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, 35)


def test_empty_table_and_kept_columns(spark, frame):
    assert drop_repeats(frame(["a"]).limit(0)).count() == 0
    df = frame(["a b", None]).selectExpr("*", "1 AS n_words", "'x' AS block", "'y' AS document")
    rows = drop_repeats(df, keep=df.columns).select("document.*").collect()
    assert {(r.doc_id, r.text, r.n_words, r.block) for r in rows} == {(0, "a b", 1, "x"), (1, None, 1, "x")}
