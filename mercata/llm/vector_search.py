"""Nearest neighbours by inner product through a hierarchical k-means tree, best bins first."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

#: Vectors that the tree is fitted to at most; every vector is indexed.
SAMPLE_VECTORS = 20_000
#: Queries whose true neighbours decide how many leaves are visited.
CALIBRATION_QUERIES = 400
#: Share of the true neighbours that the calibration queries of each class must find.
RECALL = 0.96
BRANCHES, LEAF_SAMPLE = 8, 160
#: Vectors and queries compared in one task. Leaves share a block up to that size, and fuller ones are split.
BLOCK_VECTORS, BLOCK_QUERIES = 32_000, 50_000
#: Inner products, and components of the chosen pairs, that are held at once.
_PRODUCTS = 8_000_000
_CLASSES = 8


@dataclass
class Tree:
    """Centres of all nodes, their children, and a leaf number for nodes without children."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def grow(self, points: np.ndarray, centre: np.ndarray, rng: np.random.Generator) -> int:
        """Add the node of some points and, unless they are few or alike, its k-means children."""
        node = len(self.centres)
        self.centres.append(centre)
        self.children.append([])
        self.leaf.append(-1)
        parts = _k_means(points, rng) if len(points) > LEAF_SAMPLE else []
        if len(parts) < 2:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        else:
            self.children[node] = [self.grow(p, p.mean(axis=0), rng) for p in parts]
        return node

    def assign(self, points: np.ndarray) -> np.ndarray:
        """The leaf of every point, by the nearest child at each level."""
        out = np.zeros(len(points), np.int64)
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
            elif len(rows):
                near = _distances(points[rows], np.stack([self.centres[c] for c in self.children[node]])).argmin(axis=1)
                todo += [(c, rows[near == k]) for k, c in enumerate(self.children[node])]
        return out

    def visits(self, point: np.ndarray) -> tuple[list[int], float]:
        """All leaves, best bin first, and the distance of the first one."""
        away = _distances(point[None], self._stacked())[0].tolist()
        queue, order, first = [(away[0], 0)], [], None
        while queue:
            distance, node = heapq.heappop(queue)
            if not self.children[node]:
                order.append(self.leaf[node])
                first = distance if first is None else first
            for child in self.children[node]:
                heapq.heappush(queue, (away[child], child))
        return order, first

    def _stacked(self) -> np.ndarray:
        if not hasattr(self, "_all"):
            self._all = np.stack(self.centres)
        return self._all


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1)


def _k_means(points: np.ndarray, rng: np.random.Generator, passes: int = 12) -> list[np.ndarray]:
    centres = points[rng.choice(len(points), BRANCHES, replace=False)]
    for _ in range(passes):
        near = _distances(points, centres).argmin(axis=1)
        centres = np.stack([points[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(BRANCHES)])
    near = _distances(points, centres).argmin(axis=1)
    return [points[near == k] for k in range(BRANCHES) if (near == k).any()]


def _matrix(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more component gives all vectors the same length, so the nearest has the largest inner product."""
    return np.column_stack([vectors, np.sqrt(np.clip(longest**2 - (vectors**2).sum(1), 0, None))])


def without_spare_copies(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows that can be among some vector's ``k`` nearest others: of equal vectors, those with the ``k + 1`` smallest ids."""
    vectors = np.ascontiguousarray(vectors)
    same = np.unique(vectors.view(np.dtype((np.void, vectors.shape[1] * 8))).ravel(), return_inverse=True)[1].ravel()
    order = np.lexsort((ids, same))
    same, sorted_ids = same[order], ids[order]
    number = np.cumsum(np.r_[True, (same[1:] != same[:-1]) | (sorted_ids[1:] != sorted_ids[:-1])])
    return order[number - number[np.searchsorted(same, same)] <= k]


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
            searched: list[tuple[np.ndarray | slice, slice]] | None = None) -> list[tuple]:
    """Per query, the ids and inner products of its ``k`` nearest other vectors; ties to smaller ids.

    ``searched`` pairs queries with the range of vectors that they are compared with; by default all are.
    """
    groups = max(512, 4 * k)
    products = np.full((len(queries), -(-len(ids) // groups) * groups), -np.inf)
    for rows, span in searched or [(slice(None), slice(0, len(ids)))]:
        products[rows, span] = queries[rows] @ vectors[span].T
    products[:, :len(ids)][query_ids[:, None] == ids] = -np.inf
    # the k-th largest of the groups' maxima is at most the k-th largest product
    peaks = products.reshape(len(queries), -1, groups).max(axis=1, initial=-np.inf)
    least = np.partition(peaks, -k, axis=1)[:, -k]
    # products of equal vectors may differ in the last bits here, so the chosen ones are summed anew
    row, column = np.nonzero((products >= (least - 1e-9 * (1 + abs(least)))[:, None]) & (products > -np.inf))
    step = max(1, _PRODUCTS // queries.shape[1])
    exact = np.concatenate([np.zeros(0), *((queries[row[a:a + step]] * vectors[column[a:a + step]]).sum(axis=1)
                                           for a in range(0, len(row), step))])
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    starts = np.searchsorted(row, np.arange(len(queries) + 1))
    return [(int(q), ids[column[a:b][:k]].tolist(), exact[a:b][:k].tolist())
            for q, a, b in zip(query_ids, starts[:-1], starts[1:]) if b > a]


def _blocks(leaf_sizes: list[int]) -> list[range]:
    """The blocks that hold each leaf's vectors. Leaves next to each other in the tree share one if they fit."""
    out, end, room = [], 0, 0
    for size in leaf_sizes:
        if size > room:
            start, end = end, end + -(-size // BLOCK_VECTORS)
            room = BLOCK_VECTORS if end == start + 1 else 0
        else:
            start = max(end - 1, 0)
        room = max(room - size, 0)
        out.append(range(start, max(end, start + 1)))
    return out


_FOUND = "query_id bigint, ids array<bigint>, scores array<double>"


def _found(rows: list[tuple]) -> pa.Table:
    q, ids, scores = zip(*rows) if rows else ((), (), ())
    return pa.table({"query_id": pa.array(q, pa.int64()), "ids": pa.array(ids, pa.list_(pa.int64())),
                     "scores": pa.array(scores, pa.list_(pa.float64()))})


def _merged(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of all partial lists of each query, as ``near``: structs of ``loss`` (negative product) and ``id``."""
    pairs = F.arrays_zip(F.transform("scores", lambda s: -s).alias("loss"), F.col("ids").alias("id"))
    return found.groupBy("query_id").agg(F.slice(F.sort_array(F.flatten(F.collect_list(pairs))), 1, k).alias("near"))


def _calibrate(tree: Tree, longest: float, sample: pa.Table, vectors: DataFrame, k: int) -> tuple[list[float], list[int]]:
    """Leaf visits per class of queries, from the true neighbours of some queries among all vectors.

    Queries are classed by the distance to their best leaf: those far from every centre need more.
    """
    queries, ids = _matrix(sample["vector"]), sample["vec_id"].to_numpy()

    def brute_force(batches):
        for batch in batches:
            there, there_ids = _matrix(batch.column(1)), batch.column(0).to_numpy()
            kept = without_spare_copies(there, there_ids, k) if len(there) else []
            if len(kept):
                yield from _found(nearest(queries, ids, there[kept], there_ids[kept], k)).to_batches()

    truth = _merged(vectors.select("vec_id", "vector").mapInArrow(brute_force, _FOUND), k) \
        .select("query_id", F.explode("near.id").alias("vec_id")).join(vectors.select("vec_id", "leaf"), "vec_id") \
        .select("query_id", "leaf").toArrow()
    leaves: dict[int, list[int]] = {}
    for q, leaf in zip(truth["query_id"].to_pylist(), truth["leaf"].to_pylist()):
        leaves.setdefault(q, []).append(leaf)
    seen = []
    for q, point in zip(ids.tolist(), _lifted(queries, longest)):
        point[-1] = 0
        order, first = tree.visits(point)
        rank = {leaf: n for n, leaf in enumerate(order)}
        if q in leaves:
            seen.append((first, sorted(rank[leaf] + 1 for leaf in leaves[q])))
    seen.sort(key=lambda s: s[0])
    ends, visits = [], []
    for part in np.array_split(np.arange(len(seen)), min(_CLASSES, len(seen))) if seen else []:
        needed = np.sort(np.concatenate([seen[i][1] for i in part]))
        ends.append(seen[part[-1]][0])
        visits.append(int(needed[int(np.ceil(RECALL * len(needed))) - 1]))
    return ends, visits


def nearest_vectors(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest vectors, by inner product, of each vector whose id is divisible by ``every``.

    Takes ``vec_id`` and ``embedding``; returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, nearest first, ties to the smaller id. Vectors that are null, zero, hold a null or
    non-finite component, have no id, or have another length than most take no part. Fewer than
    ``k`` others give fewer rows. Every vector is indexed; the number of visited leaves is widened
    until the calibration queries find the wanted share of their true neighbours, and for each
    query until its leaves hold ``k`` others.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists(vector, lambda x: x != 0)
    rows = embeddings.where(F.col("vec_id").isNotNull() & sound).select("vec_id", vector.alias("vector"))
    size = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("square")) \
        .orderBy(F.desc("n"), "size").first()
    if size is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    longest = float(np.sqrt(size["square"]))
    rows = rows.where(F.size("vector") == size["size"])
    mixed = [F.xxhash64("vec_id"), F.col("vec_id")]
    points = _lifted(_matrix(rows.orderBy(*mixed).limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"]), longest)
    tree = Tree()
    tree.grow(points, points.mean(axis=0), np.random.default_rng(7))

    def leaves(batches):
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.assign(_lifted(_matrix(batch.column(1)), longest))))

    vectors = stored(rows.mapInArrow(leaves, "vec_id bigint, vector array<double>, leaf bigint"), "vector-leaves")
    is_query = F.col("vec_id") % every == 0
    sample = vectors.where(is_query).orderBy(*mixed).limit(CALIBRATION_QUERIES).select("vec_id", "vector").toArrow()
    ends, visits = _calibrate(tree, longest, sample, vectors, k)
    leaf_sizes = np.zeros(tree.leaves, np.int64)
    for row in vectors.groupBy("leaf").count().collect():
        leaf_sizes[row["leaf"]] = row["count"]
    blocks = _blocks(leaf_sizes.tolist())

    def visited(batches):
        for batch in batches:
            points = _lifted(_matrix(batch.column(1)), longest)
            points[:, -1] = 0
            found = []
            for point in points:
                order, first = tree.visits(point)
                calibrated = visits[min(np.searchsorted(ends, first), len(ends) - 1)] if ends else len(order)
                # a query's leaves may hold the query itself
                enough = np.searchsorted(np.cumsum(leaf_sizes[order]), k + 1) + 1
                visits_of: dict[int, list[int]] = {}
                for leaf in order[:max(calibrated, enough)]:
                    for block in blocks[leaf]:
                        visits_of.setdefault(block, []).append(leaf)
                found.append([{"block": block, "leaves": found_there} for block, found_there in visits_of.items()])
            yield batch.append_column("visits", pa.array(found, pa.list_(pa.struct({"block": pa.int64(), "leaves": pa.list_(pa.int64())}))))

    def dealt(batches):
        for batch in batches:
            parts = [blocks[leaf] for leaf in batch.column(2).to_pylist()]
            spread = batch.column(3).to_pylist()
            yield batch.drop_columns("spread").append_column("block", pa.array([p[s % len(p)] for p, s in zip(parts, spread)], pa.int64()))

    asking = stored(vectors.where(is_query).select("vec_id", "vector").mapInArrow(
        visited, "vec_id bigint, vector array<double>, visits array<struct<block: bigint, leaves: array<bigint>>>"), "vector-queries")
    one = F.lit(1).cast("bigint")
    visits_made = asking.select("vec_id", "vector", F.inline("visits"))
    shares = asking.select(F.explode("visits.block").alias("block")).groupBy("block").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("shares"))
    queries = visits_made.join(shares, "block").select(
        "block", (F.pmod(F.xxhash64("vec_id"), "shares") + 1).alias("share"), "vec_id", "vector", "leaves")
    held = vectors.withColumn("spread", F.xxhash64("vec_id")) \
        .mapInArrow(dealt, "vec_id bigint, vector array<double>, leaf bigint, block bigint").join(shares, "block").select(
        "block", F.explode(F.sequence(one, "shares")).alias("share"), "vec_id", "vector", "leaf")

    def compare(asked: pa.Table, there: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(there):
            candidates, ids, leaf = _matrix(there["vector"]), there["vec_id"].to_numpy(), there["leaf"].to_numpy()
            kept = without_spare_copies(candidates, ids, k)
            kept = kept[np.argsort(leaf[kept], kind="stable")]
            candidates, ids, leaf = candidates[kept], ids[kept], leaf[kept]
            step = max(1, _PRODUCTS // max(len(ids), 512))
            for a in range(0, len(asked), step):
                part = asked.slice(a, step)
                lists = part["leaves"].combine_chunks()
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy())
                visited = lists.flatten().to_numpy()
                searched = [(row[visited == v], slice(*np.searchsorted(leaf, [v, v + 1]))) for v in np.unique(visited)]
                found += nearest(_matrix(part["vector"]), part["vec_id"].to_numpy(), candidates, ids, k, searched)
        return _found(found)

    found = queries.groupBy("block", "share").cogroup(held.groupBy("block", "share")).applyInArrow(compare, _FOUND)
    return _merged(found, k).select("query_id", F.posexplode("near").alias("place", "one")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("one.id").alias("vec_id"), (-F.col("one.loss")).alias("score"))
