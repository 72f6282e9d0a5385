"""Quality rules, the quality classifier and language identification."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from flowlens.llm import language_id, quality_classifier, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    seen, covered = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if seen[tuple(words[i : i + 3])] > 1:
            covered.update((i, i + 1, i + 2))
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_plain_form(spark, frame, prose):
    texts = [None, "", " \n ", "a b c a b c", "a a a a", "x\n x\nx\n\nx", "é#ß |<b>", "\x0b\x0c\r\x1c \x85 z", "a b", "😀 😀 😀 😀"]
    texts += [prose(i, 4 * i, 9 + i) for i in range(60)] + ["same line here\n" * 70, "ab " * 9000, prose(1, 20000, 3000)]
    rows = quality_rules.statistics(frame(texts)).collect()
    got = {r.document.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert [got[i] for i in range(len(texts))] == [plain(t) for t in texts]


def corpus(seed=1, size=400):
    """Made-up texts, a quarter of them shouting or full of symbols."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(size):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(60, 200))]
        kind = i % 8
        texts.append(" ".join(w.upper() + "!!" if kind == 0 else w + "$$" if kind == 1 else w for w in words))
        labels.append((i, int(kind > 1)))
    return texts, labels


def test_rules_keep_the_good(spark, frame):
    texts, labels = corpus()
    marks = spark.createDataFrame(labels[:300] + [(7, None), (None, 1), (9999, 0)], "doc_id long, quality int")
    rows = quality_rules.rate(frame([*texts, None, "short"]), marks).collect()
    kept = {r.document.doc_id: r.kept for r in rows}
    assert kept == {i: bool(good) for i, good in labels} | {400: False, 401: False}
    plan = quality_rules.rate(frame(texts), marks)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert all(r.kept for r in quality_rules.rate(frame([texts[0]]), marks.limit(0)).collect())
    assert quality_rules.rate(frame(texts).limit(0), marks).count() == 0


def test_classifier_holds_out(spark, frame):
    texts, labels = corpus(2)
    docs = frame([*texts, None, ""])
    marks = spark.createDataFrame(labels[:250] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = quality_classifier.score(docs, quality_classifier.fit(docs, marks)).collect()
    scores = {r.document.doc_id: r.score for r in rows}
    right = sum((scores[i] >= 0.5) == good for i, good in labels[250:])
    assert right >= 0.97 * len(labels[250:])
    assert 0 <= scores[400] == scores[401] <= 1
    nothing = quality_classifier.fit(docs, marks.limit(0))
    assert {r.score for r in quality_classifier.score(docs, nothing).collect()} == {0.5}


def test_languages(spark):
    """Made-up languages: two close pairs, each pair with an alphabet of its own."""
    rng, letters = random.Random(4), {"en": "abcdef", "de": "abcdeg", "fr": "uvwxyz", "es": "uvwxyé", "qq": "жзий"}
    rows = []
    for i in range(500):
        lang = list(letters)[i % 5]
        rows.append((i, " ".join("".join(rng.choice(letters[lang]) for _ in range(5)) for _ in range(40)), lang))
    rows += [(500, None, "en"), (501, "12 !", "en"), (502, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    machines = language_id.fit(docs.where("doc_id < 300"))
    got = {r.document.doc_id: r for r in language_id.predict(docs, machines).collect()}
    assert sum(got[i].lang_pred == rows[i][2] for i in range(300, 500)) >= 196
    assert {got[i].lang_pred for i in (500, 501, 502)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language_id.predict(docs, language_id.fit(docs.limit(0))).collect()} == {"und"}
    one = language_id.fit(docs.where("lang = 'fr'"))
    assert {r.lang_pred for r in language_id.predict(docs.where("doc_id < 9"), one).collect()} == {"fr"}
