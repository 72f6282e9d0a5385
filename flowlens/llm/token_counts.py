"""Token counts without a shuffle of text: two tiers of pre-token lengths.

The first tier is a broadcast hash table with the token counts of the corpus's
frequent pre-tokens; the second is a cache in each Python worker, which encodes a
pre-token when it first misses both.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm.pretokens import pretokens
from flowlens.llm.text import give_back, map_texts

#: Entries of the broadcast table, and documents that it is chosen from.
FREQUENT, SAMPLE_DOCS = 50_000, 5_000
#: Entries of a worker's own table, which starts afresh when full.
CACHED = 1 << 18


@lru_cache(2)
def _tokenizer(data: bytes) -> Tokenizer:
    return Tokenizer.from_buffer(data)


@lru_cache(2)
def _cache(data: bytes) -> dict[str, int]:
    """Lengths that this worker has looked up, kept from task to task."""
    return {}


def _specials(data: bytes) -> regex.Pattern:
    """Finds the strings that the library takes out of a text before it splits it."""
    added = sorted((t["content"] for t in json.loads(data)["added_tokens"]), key=len, reverse=True)
    return regex.compile("|".join(map(regex.escape, added)) or "(?!)")


def frequent_pretokens(docs: DataFrame, text: str = "text") -> list[str]:
    """The most frequent pre-tokens of about ``SAMPLE_DOCS`` documents, at most
    ``FREQUENT``. They only fill the first tier, so counts don't depend on them, and
    no pre-token of the corpus is shuffled to find them."""

    def count(batches):
        seen = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                seen.update(pretokens(value or ""))
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in seen.most_common(FREQUENT)], pa.string())], ["word"])
        seen.clear()
        give_back()

    total = docs.count()
    rows = docs.sample(min(1.0, SAMPLE_DOCS / total), seed=1) if total > SAMPLE_DOCS else docs
    return [r.word for r in rows.select(F.col(f"`{text}`").cast("string")).repartition(1).mapInArrow(count, "word string").collect()]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Counts the tokens of whole texts as the tokenizers library would.

    ``tokenizer`` is a byte-level BPE file of that library. No begin or end tokens
    are added; strings of special tokens inside a text count as one token each, the
    library's default. Returns ``document`` (the columns of ``keep``, by default
    ``doc_id``), ``n_bytes`` of UTF-8 and ``n_tokens``; null and empty texts have
    neither bytes nor tokens.
    """
    data = Path(tokenizer).read_bytes()
    words = frequent_pretokens(docs, text)
    encoded = _tokenizer(data).encode_batch(words, add_special_tokens=False)
    sc = docs.sparkSession.sparkContext
    lengths = sc.broadcast({w: len(e.ids) for w, e in zip(words, encoded)})
    model = sc.broadcast(data)

    def make():
        # A task has one core; the library would start a thread for each of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        frequent, cache, library, specials = lengths.value, _cache(model.value), _tokenizer(model.value), _specials(model.value)

        def lengths_of(words: list[str]) -> list[int]:
            counts = list(map(frequent.get, words))
            if None not in counts:
                return counts
            rare = {w for w, n in zip(words, counts) if n is None}
            new = [w for w in rare if w not in cache]
            if len(cache) + len(new) > CACHED:
                cache.clear()
                new = list(rare)
            cache.update(zip(new, (len(e.ids) for e in library.encode_batch(new, add_special_tokens=False))))
            return [cache[w] if n is None else n for w, n in zip(words, counts)]

        def count(texts):
            words, ends, taken = [], [0], []
            for value in texts:
                value = (value or b"").decode()
                parts = specials.split(value) if specials.search(value) else [value]
                for part in parts:
                    words += pretokens(part)
                ends.append(len(words))
                taken.append(len(parts) - 1)
            sums = np.concatenate([[0], np.cumsum(np.array(lengths_of(words), np.int64))])
            return {"n_bytes": np.array([len(t or b"") for t in texts]), "n_tokens": np.diff(sums[ends]) + np.array(taken, np.int64)}

        return count

    return map_texts(docs, make, "n_bytes long, n_tokens long", text, keep)
