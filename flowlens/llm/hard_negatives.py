"""Hard negatives: rows of another label that score high, but not too high.

Scores are inner products of vectors in whole steps. Anchors are compared with all
rows, block by block, by threshold joins: a block's inverted index leaves out the
leading dimensions whose part of a row's length cannot reach the threshold; partial
scores add up over the others, and rows drop out once what remains cannot lift them
over it. Thresholds start high and are lowered until every window is full.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.blocks import from_bytes, to_bytes
from flowlens.llm.text import by_group, give_back
from flowlens.llm.vectors import as_wide, finite, first_rows, lists, matrix
from flowlens.session import run_dir

BLOCK_ROWS, ANCHOR_ROWS = 16_384, 256
#: Dimensions that are added up between two looks at what can still be reached.
STEP = 8
#: By how much a threshold is lowered at a time.
LOWERED = 0.75
FOUND = "anchor_id long, window long, found_id long, score long"
WINDOW = "array<struct<window: long, low: double, high: double>>"


class Postings:
    """An inverted index over the rows of a block, for scores of at least ``least``
    for each unit of an anchor's length."""

    def __init__(self, rows: np.ndarray, least: float):
        self.starts = list(range(0, rows.shape[1], STEP))
        squares = np.add.reduceat(rows**2, self.starts, axis=1)
        #: Length of each row's part before every step, and of the whole.
        self.before = np.sqrt(np.concatenate([np.zeros((len(rows), 1)), np.cumsum(squares, axis=1)], axis=1))
        left_out = (self.before[:, 1:] < least).sum(axis=1)
        # Rows in the order of what they leave out, so that a list is the first of them.
        self.order = np.argsort(left_out, kind="stable")
        self.left_out, self.before = left_out[self.order], self.before[self.order]
        self.rows = rows[self.order]

    def join(self, anchors: np.ndarray, allowed: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of anchors and rows, and scores, for allowed pairs that reach each
        anchor's threshold ``least``."""
        squares = np.add.reduceat(anchors**2, self.starts, axis=1)
        before = np.sqrt(np.concatenate([np.zeros((len(anchors), 1)), np.cumsum(squares, axis=1)], axis=1))
        held, sums = np.arange(len(self.order)), np.where(allowed[:, self.order], 0.0, -np.inf)
        # Scores are whole numbers, so half a step covers the rounding of lengths.
        least = least[:, None] - 0.5
        for step in range(len(self.starts) - 1, -1, -1):
            dims = slice(self.starts[step], self.starts[step] + STEP)
            listed = int(np.searchsorted(self.left_out[held], step, "right"))
            sums[:, :listed] += anchors[:, dims] @ self.rows[held[:listed], dims].T
            if step and step % 2 == 0:
                # A row that is not listed yet still lacks all that it leaves out.
                rest = np.maximum(self.left_out[held], step)
                able = (sums + before[:, rest] * self.before[held, rest] >= least).any(axis=0)
                if able.mean() < 0.7:
                    held, sums = held[able], sums[:, able]
        rest = self.left_out[held]
        a, r = np.nonzero(sums + before[:, rest] * self.before[held, rest] >= least)
        r, scores = held[r], np.empty(len(a))
        for at in range(0, len(a), 1 << 16):
            part = slice(at, at + (1 << 16))
            scores[part] = np.einsum("ij,ij->i", anchors[a[part]], self.rows[r[part]])
        enough = scores > least[a, 0]
        return a[enough], self.order[r[enough]], scores[enough]


def fill(rows: np.ndarray, ids: np.ndarray, anchors: np.ndarray, allowed: np.ndarray, windows: list, count: int):
    """The ``count`` best rows of a block in each window, for each anchor: its place,
    the window, the row's id and score. ``windows`` lists (window, low, high) for
    each anchor; ties go to smaller ids."""
    if not len(rows):
        return
    lengths = np.maximum(np.linalg.norm(anchors, axis=1), 1.0)
    reach = lengths * np.linalg.norm(rows, axis=1).max() + 1
    lows = [[max(low, -most) for _, low, _ in w] for w, most in zip(windows, reach)]
    lowest, highest = np.array([min(x) for x in lows]), np.minimum([max(high for _, _, high in w) for w in windows], reach)
    waiting, least = np.arange(len(anchors)), np.maximum(lowest, highest * LOWERED)
    while len(waiting):
        index = Postings(rows, (least[waiting] / lengths[waiting]).min())
        a, r, scores = index.join(anchors[waiting], allowed[waiting], least[waiting])
        order = np.lexsort((ids[r], -scores, a))
        a, r, scores = a[order], r[order], scores[order]
        bounds, again = np.searchsorted(a, np.arange(len(waiting) + 1)), []
        for at, start, stop in zip(waiting.tolist(), bounds, bounds[1:]):
            own, inside = -scores[start:stop], []
            for (window, _, high), low in zip(windows[at], lows[at]):
                first = int(np.searchsorted(own, -high))
                last = min(first + count, int(np.searchsorted(own, -low, "right")))
                inside.append((window, start + first, start + last))
                if last - first < count and least[at] > low:
                    again.append(at)
                    break
            else:
                for window, first, last in inside:
                    yield from ((at, window, int(ids[i]), int(s)) for i, s in zip(r[first:last], scores[first:last]))
        waiting = np.array(again, np.int64)
        # Close to zero a lower threshold lets nearly all rows through, so all may pass.
        lowered = np.where(least > 0.05 * reach, least * LOWERED, -np.inf)
        least = np.maximum(lowest, lowered)


def _search(blocks: DataFrame, asked: DataFrame, numbers: list[int], same: bool, count: int) -> DataFrame:
    """For each window of ``asked``, the best rows of all blocks in ``numbers`` that
    have the anchor's label, or another one if not ``same``."""

    def deal(batches):
        """A group of anchors for each block: a bounded piece of a stated query set."""
        for batch in batches:
            for at in range(0, batch.num_rows, ANCHOR_ROWS):
                data = to_bytes(pa.Table.from_batches([batch.slice(at, ANCHOR_ROWS)]))
                for some in range(0, len(numbers), 64):
                    part = numbers[some : some + 64]
                    yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array([data] * len(part), pa.binary())], ["block", "anchors"])

    def compare(batches):
        for batch in batches:
            for rows, group in zip(batch.column("rows").to_pylist(), batch.column("anchors").to_pylist()):
                rows, group = from_bytes(rows), from_bytes(group)
                ids, own = rows["id"].to_numpy(), group["id"].to_numpy()
                labels = np.unique(rows["label"].to_pylist() + group["label"].to_pylist(), return_inverse=True)[1]
                alike = labels[len(ids) :, None] == labels[None, : len(ids)]
                allowed = (alike if same else ~alike) & (own[:, None] != ids[None, :])
                values, anchors = as_wide(*(matrix(t["vector"].combine_chunks()) for t in (rows, group)))
                windows = [[tuple(w.values()) for w in x] for x in group["windows"].to_pylist()]
                found = [(own[at], *rest) for at, *rest in fill(values, ids, anchors, allowed, windows, count)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["anchor_id", "window", "found_id", "score"])
            give_back()

    parts = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = asked.mapInArrow(deal, "block long, anchors binary").repartition(parts, "block")
    return blocks.repartition(parts, "block").join(dealt, "block").select("rows", "anchors").mapInArrow(compare, FOUND)


def _best(blocks: DataFrame, asked: DataFrame, total: int, same: bool, count: int) -> DataFrame:
    """The ``count`` best rows of every window over all ``total`` blocks.

    A few blocks, as many as the root of their number, fill the windows first. Their
    last scores are the thresholds for all others, which report only what is as good.
    """
    spark, path = asked.sparkSession, run_dir(asked.sparkSession, "best-rows")
    group, order = ["anchor_id", "window"], [F.desc("score"), F.col("found_id")]
    some = max(1, math.isqrt(total))
    first_rows(_search(blocks, asked, list(range(some)), same, count), group, order, count).write.parquet(path)
    first = spark.read.parquet(path)
    if total > some:
        full = first.where(F.col("rank") == count).select("anchor_id", "window", F.col("score").alias("least"))
        flat = asked.select("id", "label", "vector", F.inline("windows"))
        raised = flat.join(full.withColumnRenamed("anchor_id", "id"), ["id", "window"], "left")
        window = F.struct("window", F.coalesce("least", "low").alias("low"), "high")
        again = raised.groupBy("id").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.collect_list(window).alias("windows"))
        rest = _search(blocks, again, list(range(some, total)), same, count)
        first = first_rows(first.drop("rank").unionByName(rest), group, order, count)
    return first


def mine(
    table: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    steps: int = 256,
    row_id: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """Negatives for each anchor and each of its positives.

    ``anchors`` is the SQL condition that rows to search for meet. Components count
    in whole ``steps`` to 1, rounded down, and a score is the inner product of two
    rows. An anchor's positives are the best ``positives`` other rows of its label;
    its negatives for one of them are the best ``negatives`` rows of other labels
    that score from ``low`` to ``high`` percent of the positive's score. Ties go to
    smaller ids, and fewer rows are returned where there are no more.

    Rows without id or label, or with a null, NaN or infinite component, take no
    part. An id that repeats counts once, with its least label and vector.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark, path = table.sparkSession, run_dir(table.sparkSession, "vector-blocks")
    sized = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * steps).cast("double"))
    usable = F.col(f"`{row_id}`").isNotNull() & F.col(f"`{label}`").isNotNull() & finite(F.col(f"`{vector}`"))
    value = F.struct(F.col(f"`{label}`").cast("string").alias("label"), sized.alias("vector"))
    chosen = F.coalesce(F.expr(anchors), F.lit(False))
    rows = table.where(usable).select(F.col(f"`{row_id}`").cast("long").alias("id"), value.alias("value"), chosen.alias("anchor"))
    rows = rows.groupBy("id").agg(F.min("value").alias("value"), F.max("anchor").alias("anchor"))
    rows.select("id", "value.*", "anchor").write.parquet(path)
    rows = spark.read.parquet(path)
    total = max(1, math.ceil(rows.count() / BLOCK_ROWS))

    def pack(block: pa.Table) -> pa.Table:
        return pa.table({"block": block["block"][:1], "rows": pa.array([to_bytes(block.select(["id", "label", "vector"]))], pa.binary())})

    packed = rows.select(F.pmod(F.xxhash64("id"), F.lit(total)).alias("block"), "id", "label", "vector")
    packed.groupBy("block").applyInArrow(by_group(pack), "block long, rows binary").write.parquet(f"{path}-packed")
    blocks = spark.read.parquet(f"{path}-packed")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    asked = rows.where("anchor").select("id", "label", "vector", everything.alias("windows"))
    near = _best(blocks, asked, total, True, positives).select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    near.write.parquet(f"{path}-positives")
    near = spark.read.parquet(f"{path}-positives")

    bound = F.struct(
        F.col("positive_id").alias("window"),
        F.ceil(F.col("positive_score") * low / 100).cast("double").alias("low"),
        F.floor(F.col("positive_score") * high / 100).cast("double").alias("high"),
    )
    # Below zero no score lies between the two shares.
    windows = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(bound).alias("windows"))
    asked = rows.where("anchor").select("id", "label", "vector").join(windows, "id")
    far = _best(blocks, asked, total, False, negatives).withColumnsRenamed({"window": "positive_id", "found_id": "negative_id", "score": "negative_score"})
    return far.join(near, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
