"""Approximate nearest neighbours with a hierarchical k-means tree.

A tree of cluster centres is fitted on a bounded sample; every row of the table then
goes to a leaf. A query walks the tree best bin first: a priority queue holds the
branches met so far, by the score that their rows may reach. How many leaves a query
visits is calibrated: some queries are searched exactly over all rows, and visits
widen until they find enough of the true neighbours.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.blocks import from_bytes, to_bytes
from flowlens.llm.text import by_group, give_back
from flowlens.llm.vectors import as_wide, finite, first_rows, lists, matrix
from flowlens.session import run_dir

#: Rows that the tree is fitted on and queries that set the number of visits, about.
SAMPLE_ROWS, CALIBRATION_ROWS = 20_000, 256
BRANCHES, ROUNDS, LEAST_LEAF = 16, 8, 256
#: Rows of neighbouring leaves that one search step holds, and queries beside them.
CELL_ROWS, QUERY_ROWS = 16_384, 256
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Nodes by number, the root first: centre, how far beyond its centre's score a
    node may reach for each unit of a query's length, children, and leaf number."""

    centres: list = field(default_factory=list)
    reach: list = field(default_factory=list)
    children: list = field(default_factory=list)
    leaf: list = field(default_factory=list)
    leaves: int = 0

    def grow(self, rows: np.ndarray, smallest: int) -> int:
        """Adds a node for ``rows`` and, below it, nodes for its clusters."""
        node, centre = len(self.centres), rows.mean(axis=0)
        spread = math.sqrt(((rows - centre) ** 2).sum(axis=1).mean())
        self.centres.append(centre)
        self.reach.append(3 * spread / math.sqrt(rows.shape[1]))
        self.children.append([])
        self.leaf.append(-1)
        parts = clusters(rows) if len(rows) > smallest else []
        if len(parts) > 1:
            self.children[node] = [self.grow(part, smallest) for part in parts]
        else:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        return node

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row, by the nearest centre on each level."""
        leaf, open_ = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
        while open_:
            node, held = open_.pop()
            if not self.children[node]:
                leaf[held] = self.leaf[node]
            elif len(held):
                below = np.array(self.children[node])
                near = nearest_centre(rows[held], self.centres_of(below))
                open_ += [(child, held[near == i]) for i, child in enumerate(below.tolist())]
        return leaf

    def centres_of(self, nodes) -> np.ndarray:
        return np.stack([self.centres[n] for n in nodes])

    def visits(self, queries: np.ndarray, wanted: int, sizes: np.ndarray, least: int) -> list[list[int]]:
        """The leaves that each query visits, best bin first: ``wanted`` of them, or
        more until they hold ``least`` rows (``sizes`` has each leaf's)."""
        promise = queries @ self.centres_of(range(len(self.centres))).T
        promise += np.linalg.norm(queries, axis=1)[:, None] * np.array(self.reach)
        found, sizes = [], sizes.tolist()
        for row in (-promise).tolist():
            queue, order, rows = [(0.0, 0)], [], 0
            while queue and (len(order) < wanted or rows < least):
                node = heappop(queue)[1]
                for child in self.children[node]:
                    heappush(queue, (row[child], child))
                if not self.children[node]:
                    order.append(self.leaf[node])
                    rows += sizes[self.leaf[node]]
            found.append(order)
        return found


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def clusters(rows: np.ndarray) -> list[np.ndarray]:
    """At most ``BRANCHES`` clusters by k-means; equal rows stay together."""
    centres = rows[np.random.default_rng(len(rows)).choice(len(rows), BRANCHES, replace=False)]
    for _ in range(ROUNDS):
        near = nearest_centre(rows, centres)
        kept = np.unique(near)
        centres = np.stack([rows[near == i].mean(axis=0) for i in kept])
    near = nearest_centre(rows, centres)
    return [rows[near == i] for i in np.unique(near)]


def _fit(rows: DataFrame, total: int) -> Tree | None:
    """The tree, fitted in one task on a sample whose size does not grow."""

    def grow(batches):
        parts = as_wide(np.zeros((0, 1)), *(matrix(batch.column(0)) for batch in batches))
        values, tree = np.concatenate(parts), Tree()
        if len(values):
            tree.grow(values, max(LEAST_LEAF, len(values) // BRANCHES**2))
            yield pa.RecordBatch.from_pydict({"tree": [pickle.dumps(tree)]})
        give_back()

    sample = rows.select("vector").sample(min(1.0, SAMPLE_ROWS / max(1, total)), seed=1) if total > SAMPLE_ROWS else rows.select("vector")
    found = sample.repartition(1).mapInArrow(grow, "tree binary").collect()
    return pickle.loads(found[0].tree) if found else None


def best(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, count: int, seen: np.ndarray | None = None):
    """Places of queries and rows, and scores, of the ``count`` best rows for each
    query, its own id left out; ties go to smaller ids. ``seen`` limits the pairs.

    An id found several times takes as many places, so the list is longer then.
    """
    scores = queries @ rows.T
    scores[own[:, None] == ids[None, :]] = -np.inf
    if seen is not None:
        scores[~seen] = -np.inf
    count *= int(np.unique(ids, return_counts=True)[1].max(initial=1))
    if count < scores.shape[1]:
        last = np.partition(scores, -count, axis=1)[:, -count]
    else:
        last = np.full(len(scores), -np.inf)
    # Products of matrices may round equal rows apart; all in doubt are scored anew.
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0)
    q, r = np.nonzero((scores >= (last - slack)[:, None]) & (scores > -np.inf))
    exact = np.empty(len(q))
    for at in range(0, len(q), 1 << 16):
        part = slice(at, at + (1 << 16))
        exact[part] = (queries[q[part]] * rows[r[part]]).sum(axis=1)
    order = np.lexsort((ids[r], -exact, q))
    q, r, exact = q[order], r[order], exact[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < count
    return q[first], r[first], exact[first]


def _thin(ids: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Places of the rows that a list of ``count`` can reach: of equal vectors only
    those with the smallest ids can, one more than it holds as a query skips its own."""
    same = np.unique(np.ascontiguousarray(values).view(f"V{8 * values.shape[1]}").ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, same))
    group, named = same[order], ids[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (group[1:] != group[:-1]) | (named[1:] != named[:-1])
    order, group = order[fresh], group[fresh]
    return order[np.arange(len(order)) - np.searchsorted(group, group) <= count]


def _calibrate(index: DataFrame, queries: DataFrame, tree: Tree, sizes: np.ndarray, count: int, recall: float) -> int:
    """The least number of leaves that some queries must visit to find ``recall`` of
    their true neighbours among all rows."""
    total = queries.count()
    some = queries.sample(min(1.0, CALIBRATION_ROWS / total), seed=2) if total > CALIBRATION_ROWS else queries
    asked = some.limit(2 * CALIBRATION_ROWS).toArrow()
    if not asked.num_rows:
        return 1
    own, values = asked["id"].to_numpy(), matrix(asked["vector"].combine_chunks())
    given = index.sparkSession.sparkContext.broadcast((own, values))

    def search(batches):
        own, values = given.value
        for batch in batches:
            wide, rows = as_wide(values, matrix(batch.column("vector")))
            ids = batch.column("id").to_numpy()
            kept = _thin(ids, rows, count)
            q, r, scores = best(wide, own, rows[kept], ids[kept], count)
            yield pa.RecordBatch.from_arrays([pa.array(q), batch.column("leaf").take(pa.array(kept[r])), pa.array(ids[kept[r]]), pa.array(scores)], ["query", "leaf", "id", "score"])

    exact = index.mapInArrow(search, "query long, leaf long, id long, score double")
    found = first_rows(exact, ["query"], [F.desc("score"), F.col("id")], count).select("query", "leaf").collect()
    values = as_wide(np.zeros((0, len(tree.centres[0]))), values)[1][:, : len(tree.centres[0])]
    place = np.empty((len(own), tree.leaves), np.int64)
    for at, order in enumerate(tree.visits(values, tree.leaves, sizes, 0)):
        place[at, order] = np.arange(tree.leaves)
    needed = np.sort([place[query, leaf] for query, leaf in found])
    return int(needed[math.ceil(recall * len(needed)) - 1]) + 1 if len(needed) else 1


def nearest(
    table: DataFrame, queries: str, count: int = 20, recall: float = 0.95, row_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``count`` rows with the largest inner product for each query.

    ``queries`` is the SQL condition that rows to search for meet; a query does not
    find its own id. ``recall`` is the share of the true neighbours that calibration
    asks for. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in doubles; ties go to smaller ids, and fewer rows are returned
    where there are no more.

    Rows without id and vectors that are null, all zero, or hold a null, NaN or
    infinite component take no part. If an id repeats, its best score counts, as
    query and as a found row. Shorter vectors count as ending in zeros.
    """
    spark, path, parts = table.sparkSession, run_dir(table.sparkSession, "nearest"), int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name, value = F.col(f"`{row_id}`"), F.col(f"`{vector}`")
    usable = name.isNotNull() & finite(value) & F.exists(value, lambda x: x != 0)
    rows = table.where(usable).select(name.cast("long").alias("id"), value.alias("vector"), F.coalesce(F.expr(queries), F.lit(False)).alias("asked"))
    tree = _fit(rows, rows.count())
    if tree is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    shared, width = spark.sparkContext.broadcast(tree), len(tree.centres[0])

    def place(batches):
        for batch in batches:
            leaf = shared.value.place(matrix(batch.column("vector"), width))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], [*batch.schema.names, "leaf"])

    rows.mapInArrow(place, f"id long, vector {rows.schema['vector'].dataType.simpleString()}, asked boolean, leaf long").write.parquet(path)
    index = spark.read.parquet(path)
    sizes = np.zeros(tree.leaves, np.int64)
    for leaf, held in index.groupBy("leaf").count().collect():
        sizes[leaf] = held
    wanted = _calibrate(index, index.where("asked").select("id", "vector"), tree, sizes, count, recall)

    # Neighbouring leaves share a cell; a leaf too large for one is dealt over several.
    first, shares, cell, used = np.zeros(tree.leaves, np.int64), np.ones(tree.leaves, np.int64), 0, 0
    for leaf, held in enumerate(sizes.tolist()):
        if used and used + held > CELL_ROWS:
            cell, used = cell + 1, 0
        first[leaf], shares[leaf], used = cell, max(1, math.ceil(held / CELL_ROWS)), used + held
        if shares[leaf] > 1:
            cell, used = cell + int(shares[leaf]), 0
    cells = spark.createDataFrame(list(enumerate(zip(first.tolist(), shares.tolist()))), "leaf long, cells struct<first: long, shares: long>")
    dealt = index.withColumn("row", F.col("_metadata.row_index")).join(F.broadcast(cells), "leaf")
    dealt = dealt.select((F.col("cells.first") + F.col("row") % F.col("cells.shares")).alias("cell"), "leaf", "id", "vector")

    def pack(held: pa.Table) -> pa.Table:
        values, ids = matrix(held["vector"].combine_chunks()), held["id"].to_numpy()
        kept = _thin(ids, values, count)
        data = pa.table({"leaf": held["leaf"].take(pa.array(kept)), "id": ids[kept], "vector": lists(values[kept])})
        return pa.table({"cell": held["cell"][:1], "rows": pa.array([to_bytes(data)], pa.binary())})

    packed = dealt.groupBy("cell").applyInArrow(by_group(pack), "cell long, rows binary")

    def walk(batches):
        """Sends queries, in groups, to the cells of the leaves that they visit."""
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(at, QUERY_ROWS)
                visited = np.zeros((part.num_rows, tree.leaves), bool)
                for row, order in enumerate(shared.value.visits(matrix(part.column("vector"), width), wanted, sizes, 2 * count)):
                    visited[row, order] = True
                targets: dict[int, list[int]] = {}
                for leaf in np.flatnonzero(visited.any(axis=0)).tolist():
                    for number in range(first[leaf], first[leaf] + shares[leaf]):
                        targets.setdefault(number, []).append(leaf)
                for number, leaves in targets.items():
                    some = np.flatnonzero(visited[:, leaves].any(axis=1))
                    held = part.take(pa.array(some))
                    seen = pa.array([np.array(leaves)[v] for v in visited[np.ix_(some, leaves)]], pa.list_(pa.int64()))
                    data = to_bytes(pa.table({"id": held.column("id"), "vector": held.column("vector"), "leaves": seen}))
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), pa.array([data], pa.binary())], ["cell", "queries"])

    def search(batches):
        for batch in batches:
            for rows_, queries_ in zip(batch.column("rows").to_pylist(), batch.column("queries").to_pylist()):
                rows_, queries_ = from_bytes(rows_), from_bytes(queries_)
                values, asked = as_wide(*(matrix(t["vector"].combine_chunks()) for t in (rows_, queries_)))
                visits = queries_["leaves"].combine_chunks()
                visited = np.zeros((len(asked), tree.leaves), bool)
                visited[np.repeat(np.arange(len(asked)), np.diff(visits.offsets.to_numpy())), visits.flatten().to_numpy()] = True
                ids, own = rows_["id"].to_numpy(), queries_["id"].to_numpy()
                q, r, scores = best(asked, own, values, ids, count, visited[:, rows_["leaf"].to_numpy()])
                yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(ids[r]), pa.array(scores)], ["query_id", "vec_id", "score"])
            give_back()

    asked = index.where("asked").select("id", "vector").mapInArrow(walk, "cell long, queries binary")
    met = packed.repartition(parts, "cell").join(asked.repartition(parts, "cell"), "cell").select("rows", "queries")
    found = met.mapInArrow(search, FOUND).repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return first_rows(found, ["query_id"], [F.desc("score"), F.col("vec_id")], count).select("query_id", "rank", "vec_id", "score")
