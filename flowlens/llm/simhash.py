"""SimHash near-duplicates, linked through multi-index hashing.

Two fingerprints of 64 bits that differ in at most four differ in at most two bits
of their upper half or at most one of their lower half. Each distinct fingerprint
enumerates the Hamming ball of radius one around its upper half: balls whose
centres are two bits apart share an element. For the lower half it enumerates the
half with each bit blanked out: halves one bit apart share one of these. What
meets in such a table entry is compared over all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.components import components
from flowlens.llm.text import map_texts
from flowlens.session import run_dir

SEED = 42
DISTANCE = 4
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
PLACES = np.arange(8) * 256


def fingerprint(text: bytes | None, size: int = 4) -> int:
    """SimHash of the shingles of ``size`` words: a bit is set if more than half of
    the shingle hashes have it. No words give 0; fewer than ``size`` one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - size + 1)
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[s:e], SEED) for s, e in zip(starts[:last].tolist(), ends[-last:].tolist())]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.bincount((octets + PLACES).ravel(), minlength=2048).reshape(8, 256) @ BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > last, bitorder="little").tobytes(), "little")


def table_keys(prints: np.ndarray) -> np.ndarray:
    """A row of 65 table keys for each fingerprint; see the module's text."""
    upper, lower, bits = prints >> np.uint64(32), prints & np.uint64(0xFFFFFFFF), np.arange(32, dtype=np.uint64)
    single = np.uint64(1) << bits
    ball = np.concatenate([upper[:, None], upper[:, None] ^ single], axis=1)
    return np.concatenate([ball, lower[:, None] & ~single | (bits + np.uint64(1)) << np.uint64(32)], axis=1)


def links_within(prints: np.ndarray, nodes: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints of one table entry as all of its close
    pairs would. Each fingerprint is compared only with those not yet reached, so a
    dense group costs about one comparison for each member."""
    links, rest = [], np.arange(len(prints))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
            links += [(nodes[at], nodes[x]) for x in rest[near]]
            queue += list(rest[near])
            rest = rest[~near]
    return links


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the nodes of ``prints`` (``node``, ``print``, all
    distinct) that join every two at most ``DISTANCE`` bits apart, directly or
    through others."""

    def enumerate_keys(batches):
        for batch in batches:
            keys = table_keys(batch.column("print").to_numpy().view(np.uint64))
            rows = pa.array(np.repeat(np.arange(batch.num_rows), keys.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), batch.column("node").take(rows), batch.column("print").take(rows)], ["key", "node", "print"]
            )

    def verify(batches):
        """Reads entries in the order of their keys; the last one of a batch waits
        for the next, where it may go on."""
        held = []
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            if batch.num_rows and held[0][0][0] != held[-1][0][-1]:
                keys, nodes, prints = map(np.concatenate, zip(*held))
                stop = int(np.searchsorted(keys, keys[-1]))
                yield compare(keys[:stop], nodes[:stop], prints[:stop])
                held = [[keys[stop:], nodes[stop:], prints[stop:]]]
        if held:
            yield compare(*map(np.concatenate, zip(*held)))

    def compare(keys, nodes, prints):
        prints = prints.view(np.uint64)
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        twos = starts[sizes == 2]
        twos = twos[np.bitwise_count(prints[twos] ^ prints[twos + 1]) <= DISTANCE]
        links = list(zip(nodes[twos], nodes[twos + 1]))
        for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
            links += links_within(prints[s : s + n], nodes[s : s + n], DISTANCE)
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = prints.select("node", "print").mapInArrow(enumerate_keys, "key long, node long, print long")
    sorted_ = entries.repartition(parts, "key").sortWithinPartitions("key")
    return sorted_.mapInArrow(verify, "a long, b long").distinct()


def with_fingerprints(docs: DataFrame, size: int, text: str, keep: list[str]) -> DataFrame:
    """``document`` (the columns of ``keep``) and the ``fingerprint`` of each text."""

    def make():
        return lambda texts: {"fingerprint": np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64)}

    return map_texts(docs, make, "fingerprint long", text, keep)


def near_duplicates(docs: DataFrame, size: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Fingerprints of whole texts and the groups that near ones form.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id
    reachable over fingerprints at most ``DISTANCE`` bits apart. Ids may be numbers or
    text. Equal texts have equal fingerprints, and so have all texts without words,
    null ones included. Rows without an id link like any other, but give a group no
    name; where no row of a group has an id, ``component_id`` is null.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "fingerprints")
    found = with_fingerprints(docs, size, text, [doc_id])
    found.select(F.col("document")[doc_id].alias("doc_id"), "fingerprint").write.parquet(path)
    found = spark.read.parquet(path)
    prints = found.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("least"))
    groups = components(near_links(prints.select("node", F.col("node").alias("print"))))
    names = groups.join(prints, "node").groupBy("component").agg(F.min("least").alias("name"))
    linked = groups.join(names, "component").select("node", "name")
    classes = prints.join(linked, "node", "left").select(
        F.col("node").alias("fingerprint"), F.coalesce("name", "least").alias("component_id")
    )
    return found.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, row: str, size: int = 4, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The key, in column ``row``, of one document of each group of near-duplicates.

    It is the one with the smallest id; null ids come last, and among equal ids the
    smallest key decides. Keys must be unique and the same whenever ``docs`` is
    read. Groups are formed by fingerprints alone, so ids may repeat or be missing.
    """
    spark, path = docs.sparkSession, run_dir(docs.sparkSession, "fingerprints")
    with_fingerprints(docs, size, text, [doc_id, row]).write.parquet(path)
    ident, key = F.col("document")[doc_id], F.col("document")[row]
    order = F.struct(ident.isNull().alias("unnamed"), ident.alias("id"), key.alias("key"))
    prints = spark.read.parquet(path).groupBy(F.col("fingerprint").alias("node")).agg(F.min(order).alias("first"))
    groups = components(near_links(prints.select("node", F.col("node").alias("print"))))
    first = prints.join(groups, "node", "left").groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first"))
    return first.select(F.col("first.key").alias(row))
