"""Language identification in two steps: the family, then the language in it.

Both steps are votes among linear support vector machines, one for each pair of
families and one for each pair of languages of a family, over hashed letter
trigrams. Close relatives are thus told apart by weights that have nothing else to
do.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.samples import labelled_sample
from flowlens.llm.text import map_texts

#: Languages of one branch. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
UNKNOWN = "und"
TABLE_BITS = 12
#: Documents of each language that a fit reads, at most.
SAMPLE_ROWS = 400
STEPS, DECAY = 300, 1e-4
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def trigrams(texts: list[str]) -> np.ndarray:
    """A row for each text: square roots of its trigram shares, of length one."""
    rows = np.zeros((len(texts), 2**TABLE_BITS), np.float32)
    for row, text in zip(rows, texts):
        octets = np.frombuffer(b" " + text.lower().encode().translate(LETTERS) + b" ", np.uint8).astype(np.uint32)
        if len(octets) > 2:
            code = (octets[:-2] | octets[1:-1] << np.uint32(8) | octets[2:] << np.uint32(16)) * np.uint32(2654435769)
            np.sqrt(np.bincount(code >> np.uint32(32 - TABLE_BITS), minlength=len(row)) / (len(octets) - 2), out=row, casting="unsafe")
    return rows


def separate(rows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear support vector machine: positive for the rows
    in ``first``. Both sides weigh the same, however many rows they have."""
    rows = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)
    sign = np.where(first, 1, -1).astype(np.float32)
    weight = np.where(first, 0.5 / max(1, first.sum()), 0.5 / max(1, (~first).sum())).astype(np.float32)
    held = np.zeros(rows.shape[1], np.float32)
    for step in range(STEPS):
        slack = np.maximum(0, 1 - sign * (rows @ held))
        held += (2 * (sign * weight * slack) @ rows) - DECAY * held
    return held


def fit(docs: DataFrame, lang: str = "lang", text: str = "text", doc_id: str = "doc_id") -> dict[str, list]:
    """Machines by group: ``""`` tells families apart, and each family's name its
    languages. Groups are fitted side by side, each from at most ``SAMPLE_ROWS``
    documents a language. Rows without a language are left out."""
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    of = F.create_map(*[F.lit(x) for pair in family.items() for x in pair])
    sample = labelled_sample(docs, docs, lang, SAMPLE_ROWS, text, doc_id).withColumn("family", F.coalesce(of[F.col("label")], "label"))
    rows = sample.select(F.explode(F.array(F.struct(F.lit("").alias("group"), F.col("family").alias("name")), F.struct(F.col("family").alias("group"), F.col("label").alias("name")))).alias("of"), "id", "text")

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        names, texts = np.array(table["name"].to_pylist()), [t.decode() for t in table["text"].to_pylist()]
        found, features = sorted(set(names)), trigrams(texts)
        out = [(found[0], found[0], b"")] if len(found) == 1 else []
        for a, b in combinations(found, 2):
            either = (names == a) | (names == b)
            out.append((a, b, separate(features[either], names[either] == a).tobytes()))
        return pa.table([[table["group"][0].as_py()] * len(out), *map(list, zip(*out))], ["group", "a", "b", "weights"])

    machines: dict[str, list] = {}
    trained = rows.select("of.*", "id", "text").groupBy("group").applyInArrow(train, "group string, a string, b string, weights binary")
    for r in trained.orderBy("group", "a", "b").collect():
        machines.setdefault(r.group, []).append((r.a, r.b, np.frombuffer(r.weights, np.float32)))
    return machines


def _vote(machines: list, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The name that wins most pairs (by margins, if several do) for each row, and
    how surely: the chance by its narrowest win."""
    names = sorted({n for a, b, _ in machines for n in (a, b)})
    if len(names) < 2:
        return np.array(names * len(rows)), np.ones(len(rows))
    votes, least = np.zeros((len(rows), len(names))), np.full((len(rows), len(names)), np.inf)
    for a, b, weights in machines:
        margin = rows @ weights[:-1] + weights[-1]
        for name, won in ((a, margin), (b, -margin)):
            at = names.index(name)
            votes[:, at] += (won > 0) + 1e-3 * np.clip(won, -1, 1)
            least[:, at] = np.minimum(least[:, at], won)
    best = votes.argmax(axis=1)
    return np.array(names)[best], 1 / (1 + np.exp(-4 * np.clip(least[np.arange(len(rows)), best], -8, 8)))


def predict(docs: DataFrame, machines: dict[str, list], text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The language of whole texts, as ``lang_pred`` and ``score`` (0 to 1) beside
    ``document`` (the columns of ``keep``, by default ``doc_id``). Texts that are
    null or have no letter, and all texts if nothing was learned, are ``und``."""
    models = docs.sparkSession.sparkContext.broadcast(machines)

    def make():
        def name(texts):
            texts = [(t or b"").decode() for t in texts]
            langs, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if models.value and any(map(str.isalpha, t))]
            for at in range(0, len(known), 1024):
                some = np.array(known[at : at + 1024])
                rows = trigrams([texts[i] for i in some])
                families, sure = _vote(models.value[""], rows)
                for family in set(families):
                    own = families == family
                    langs[some[own]], more = _vote(models.value[family], rows[own])
                    scores[some[own]] = sure[own] * more
            return {"lang_pred": pa.array(langs, pa.string()), "score": scores}

        return name

    return map_texts(docs, make, "lang_pred string, score double", text, keep)
