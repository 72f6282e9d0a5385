"""Periodic runs of words: where a text repeats itself over and over.

A run is a stretch of words in which every word equals the one a period further on.
If suffixes are joined by descending length of their longest common prefix (LCP),
as Kruskal's method joins edges, the suffixes of a run that lie one period apart are
neighbours in their class at the moment they join. So each pair of positions that
become neighbours within their LCP seeds a run.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from flowlens.llm.blocks import among
from flowlens.llm.text import WordHashes, map_texts, mixed, rolling

RUNS = "array<struct<start: long, length: long, period: long>>"


def least_prefix(shortest: int, times: int) -> int:
    """The least LCP of two suffixes, one period apart, at the start of any run."""
    return min(max(shortest - period, (times - 1) * period) for period in range(1, shortest + 1))


def repeated_parts(words: np.ndarray, size: int) -> np.ndarray:
    """Places of the words that lie in a window of ``size`` words found twice or more."""
    windows = rolling(words, size)
    ordered = np.sort(windows)
    starts = np.flatnonzero(among(windows, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])))
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + size, minlength=len(words) + 1)
    return np.flatnonzero(np.cumsum(edges)[:-1])


def suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and the LCP of each with the next, by prefix doubling."""
    size, width = len(codes), 1
    ranks = [np.append(codes, -1)]
    while ranks[-1].max() < size - 1:
        after = np.zeros(size, np.int64)
        after[: max(0, size - width)] = ranks[-1][width:size] + 1
        found = np.unique(ranks[-1][:size] * (size + 1) + after, return_inverse=True)[1]
        ranks.append(np.append(found, -1))
        width *= 2
    order = np.argsort(ranks[-1][:size])
    a, b = order[:-1].copy(), order[1:].copy()
    for level in range(len(ranks) - 1, -1, -1):
        step = np.where(ranks[level][a] == ranks[level][b], 1 << level, 0)
        a, b = a + step, b + step
    return order, a - order[:-1]


def neighbours(places: list[int], prefixes: np.ndarray, least: int, times: int) -> list[tuple[int, int, int]]:
    """Positions that become neighbours while suffix classes join by descending LCP,
    if ``times - 1`` times their distance is within it: (first, second, LCP).

    ``places`` has the position of each suffix in suffix order; ``prefixes`` the LCP
    of each with the next. Classes hold their positions in order, and the smaller one
    is put into the larger.
    """
    joined = np.flatnonzero(prefixes >= least)
    joined = joined[np.argsort(-prefixes[joined], kind="stable")]
    parent, sets, seeds = list(range(len(places))), {}, []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for at, length in zip(joined.tolist(), prefixes[joined].tolist()):
        a, b = root(at), root(at + 1)
        large, small = sets.pop(a, None) or [places[a]], sets.pop(b, None) or [places[b]]
        if len(large) < len(small):
            large, small = small, large
        parent[b], sets[a] = a, large
        reach, last = length // (times - 1), None
        for x, following in zip(small, [*small[1:], None]):
            i = bisect_left(large, x)
            if i and (before := large[i - 1]) != last and x - before <= reach:
                seeds.append((before, x, length))
            if i < len(large) and (after := large[i]) - x <= reach and (following is None or after < following):
                seeds.append((x, after, length))
            large.insert(i, x)
            last = x
    return seeds


def find_runs(words: np.ndarray, shortest: int, times: int) -> np.ndarray:
    """All runs in ``words`` (hashes) as rows (start, length, period), in order: at
    least ``shortest`` words and ``times`` periods long, with their least period, and
    not to be extended on either side."""
    least = least_prefix(shortest, times)
    at = repeated_parts(words, least) if len(words) > least else []
    if not len(at):
        return np.empty((0, 3), np.int64)
    # Only repeated parts can match that far. A code of its own stands for each gap.
    codes = np.unique(words[at], return_inverse=True)[1]
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    codes = np.insert(codes, gaps, codes.max() + 1 + np.arange(len(gaps)))
    order, prefixes = suffixes(codes)
    seeds = neighbours(np.insert(at, gaps, -1)[order].tolist(), prefixes, least, times)
    first, second, length = np.array(seeds, np.int64).reshape(-1, 3).T
    whole = (first == 0) | (words[first - 1] != words[second - 1])
    runs = np.stack([first, second - first + length, second - first], axis=1)[whole & (second - first + length >= shortest)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, shortest: int = 24, times: int = 3, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Finds the periodic runs of whole texts and cuts each to its first period.

    Words are runs without ASCII white space. A run has at least ``shortest`` words
    and ``times`` (2 or more) of its least period, and no longer one holds it. Returns
    ``document`` (the columns of ``keep``, by default ``doc_id``), ``runs`` (start and
    length in words, and period; by start, then period) and ``collapsed``: the words
    that no run holds after its first period, joined by single spaces. Null and
    empty texts have no words and no runs; rows are independent of each other.
    """

    def make():
        hashes = WordHashes()

        def collapse(texts):
            split = [(t or b"").split() for t in texts]
            counts = np.fromiter(map(len, split), np.int64, len(split))
            ends = np.cumsum(counts)
            words = hashes.all([w for words in split for w in words])
            # Each text has an alphabet of its own, so nothing matches across texts.
            with np.errstate(over="ignore"):
                words = mixed(words + mixed(np.repeat(np.arange(1, len(split) + 1, dtype=np.uint64), counts)))
            runs = find_runs(words, shortest, times)
            start, length, period = runs.T
            edges = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)
            gone = np.cumsum(edges)[:-1] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.concatenate([[0], ends])])
            kept = [
                b" ".join(w if not n else [x for x, g in zip(w, gone[end - len(w) : end].tolist()) if not g]).decode()
                for w, n, end in zip(split, removed.tolist(), ends.tolist())
            ]
            found = pa.StructArray.from_arrays([start - (ends - counts)[np.searchsorted(ends, start, "right")], length, period], ["start", "length", "period"])
            bounds = pa.array(np.concatenate([[0], np.searchsorted(start, ends)]), pa.int32())
            return {"runs": pa.ListArray.from_arrays(bounds, found), "collapsed": pa.array(kept, pa.string())}

        return collapse

    return map_texts(docs, make, f"runs {RUNS}, collapsed string", text, keep)
