"""Near-duplicate groups by an exact Jaccard join over word shingles, partitioned vertically.

The global order of all shingles is cut into fragments. Each fragment counts on its own which
shingles are shared and how often; the partial counts are summed per document. A document can
only have a partner when enough of its shingles are shared, and two partners must share one of
their rarest ones, so few documents remain. For those the overlap of every pair is again counted
fragment by fragment and summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .components import components
from .words import mix, shingle_sets, text_slices

#: Text bytes per fragment of the global order; the number of fragments follows the input.
FRAGMENT_BYTES = 4_000_000
#: Text bytes per block of documents, which bounds what a task holds while it cuts or sums one.
BLOCK_BYTES = 8 << 20
#: Documents compared with each other in one task; larger groups are compared block by block.
BLOCK_DOCUMENTS = 1_000
_CELLS = 4_000_000

_PIECES = "fragment bigint, block bigint, docs binary, keys binary, more binary"
_ROWS = "doc_id bigint, n_shingles bigint, hash_a bigint, hash_b bigint, prefix array<bigint>"


def _binary(x: np.ndarray) -> bytes:
    return np.ascontiguousarray(x).tobytes()


def _table(schema_names: list[str], rows: list[tuple], types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) if rows else [()] * len(types)
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, types)], names=schema_names)


_PIECE_NAMES = ["fragment", "block", "docs", "keys", "more"]
_PIECE_TYPES = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]


def _cut(width: int, fragments: int):
    """Cut the shingles of each block of documents into one packed row per fragment."""

    def run(batches):
        part = TaskContext.get().partitionId()
        for serial, batch in enumerate(text_slices(batches, 1, BLOCK_BYTES)):
            if not batch.num_rows:
                continue
            sets = shingle_sets(batch.column(1), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            tokens = np.concatenate(sets)
            docs = np.repeat(np.arange(len(sets), dtype=np.uint32), sizes)
            block = (part << 32) + serial
            ends = np.concatenate([[0], np.cumsum(sizes)])
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens ^ np.uint64(k)), dtype=np.uint64)])
                    for k in (1, 2)]
            marks = np.concatenate([(s[ends[1:]] - s[ends[:-1]]) for s in sums])
            fragment = ((tokens >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(fragment.astype(np.uint16) if fragments < 65536 else fragment, kind="stable")
            keys, docs, fragment = tokens[order].astype(np.uint32), docs[order], fragment[order]
            starts = np.flatnonzero(np.r_[True, fragment[1:] != fragment[:-1]]) if len(fragment) else []
            rows = [(int(fragment[a]), block, _binary(docs[a:b]), _binary(keys[a:b]), None)
                    for a, b in zip(starts, [*starts[1:], len(fragment)])]
            ids = batch.column(0).cast(pa.int64())
            rows.append((-1 - block, block, _binary(np.concatenate([sizes, ids.is_null().to_numpy(False)])),
                         _binary(ids.fill_null(0).to_numpy(False)), _binary(marks)))
            yield from _table(_PIECE_NAMES, rows, _PIECE_TYPES).to_batches()

    return run


def _count(table: pa.Table) -> pa.Table:
    """Keep a fragment's shared shingles, each with the power of two of its document count."""
    if table["fragment"][0].as_py() < 0:
        return table
    docs = [np.frombuffer(x, np.uint32) for x in table["docs"].to_pylist()]
    keys = np.concatenate([np.frombuffer(x, np.uint32) for x in table["keys"].to_pylist()])
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    counts = np.diff(np.r_[starts, len(ordered)])
    level = np.empty(len(keys), np.uint8)
    level[order] = np.repeat(np.log2(counts).astype(np.uint8) + (counts > 1), counts)
    rows, at, fragment = [], 0, table["fragment"][0].as_py()
    for block, own in zip(table["block"].to_pylist(), docs):
        shared = np.flatnonzero(level[at:at + len(own)])
        if len(shared):
            rows.append((fragment, block, _binary(own[shared]), _binary(keys[at + shared]),
                         _binary(level[at + shared])))
        at += len(own)
    return _table(_PIECE_NAMES, rows, _PIECE_TYPES)


def _sum(percent: int):
    """Sum a block's partial counts per document and keep the rarest shared shingles of candidates."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["fragment"] < 0)
        ids = np.frombuffer(own["keys"], np.int64)
        n, missing = np.frombuffer(own["docs"], np.int64).reshape(2, -1)
        marks = np.frombuffer(own["more"], np.int64).reshape(2, -1)
        rest = [r for r in rows if r["fragment"] >= 0]
        none = np.zeros(0, np.uint64)
        docs = np.concatenate([none, *[np.frombuffer(r["docs"], np.uint32) for r in rest]]).astype(np.int64)
        keys = np.concatenate([none, *[np.frombuffer(r["keys"], np.uint32).astype(np.uint64)
                                       | np.uint64(r["fragment"] << 32) for r in rest]]).astype(np.int64)
        level = np.concatenate([none, *[np.frombuffer(r["more"], np.uint8) for r in rest]])
        shared = np.bincount(docs, minlength=len(ids))
        needed = (percent * n + 99) // 100
        candidate = (n > 0) & (shared >= needed) & (missing == 0)
        kept = candidate[docs]
        docs, keys, level = docs[kept], keys[kept], level[kept]
        order = np.lexsort((keys, level, docs))
        docs, keys = docs[order], keys[order]
        ends = np.searchsorted(docs, np.arange(len(ids) + 1))
        # shingles of one document only come first in the order, so they use up the prefix first
        length = np.clip(n - needed + 1 - (n - shared), 0, None)
        prefix = [keys[a:a + k] if ok else None
                  for a, k, ok in zip(ends[:-1].tolist(), length.tolist(), candidate.tolist())]
        return pa.table({"doc_id": pa.array(ids, mask=missing != 0), "n_shingles": n, "hash_a": marks[0],
                         "hash_b": marks[1], "prefix": pa.array(prefix, pa.list_(pa.int64()))})

    return run


def _sets(width: int):
    def run(batches):
        for batch in text_slices(batches, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array([s.tobytes() for s in sets], pa.binary()))

    return run


def _overlaps(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Common shingles of every left and right set: partial counts per fragment, summed."""
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    used = np.cumsum(counts > 1) - 1
    keep = counts[column] > 1
    row, column = row[keep], used[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    step = max(1, _CELLS // len(sets))
    for a in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        lo, hi = np.searchsorted(column, [a, a + step])
        part = np.zeros((len(sets), min(step, int(column[-1]) + 1 - a)), np.float32)
        part[row[lo:hi], column[lo:hi] - a] = 1
        total += part[left] @ part[right].T
    return total


def _link(percent: int):
    """Compare one pair of blocks; return a forest that joins what its links join."""

    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        side = table["block"].to_numpy()
        sets = [np.frombuffer(x, np.int64) for x in table["text"].to_pylist()]
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        left, right = np.flatnonzero(side == i), np.flatnonzero(side == j)
        edges = []
        if len(left) and len(right):
            n = np.array([len(s) for s in sets], np.float64)
            common = _overlaps(sets, left, right).astype(np.float64)
            linked = np.zeros((len(nodes), len(nodes)), bool)
            linked[np.ix_(left, right)] = 100 * common >= percent * (n[left][:, None] + n[right] - common)
            linked |= linked.T
            free = np.ones(len(nodes), bool)
            for start in range(len(nodes)):
                if not free[start]:
                    continue
                free[start], front = False, np.array([start])
                while len(front):
                    front = np.flatnonzero(linked[front].any(0) & free)
                    free[front] = False
                    edges += [(int(nodes[start]), int(v)) for v in nodes[front]]
        return _table(["a", "b"], edges, [pa.int64(), pa.int64()])

    return run


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (distinct ``width``-word shingles) and ``component_id`` (the
    smallest id reachable by links). No link is missed and none is guessed. Exact copies are
    compared once. A null, empty or blank text has no shingles and stands alone. Rows that repeat
    an id count as one document with all their texts; a row without an id has no component.
    An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    pieces = docs.mapInArrow(_cut(width, size // FRAGMENT_BYTES + 1), _PIECES)
    found = stored(pieces.groupBy("fragment").applyInArrow(_count, _PIECES)
                   .groupBy("block").applyInArrow(_sum(percent), _ROWS), "shingle-counts")

    same = ["n_shingles", "hash_a", "hash_b"]
    candidates = found.where("prefix IS NOT NULL")
    classes = stored(candidates.groupBy(*same).agg(F.min("doc_id").alias("node"),
                                                   F.min_by("prefix", "doc_id").alias("prefix")), "classes")
    keys = classes.select("node", F.explode("prefix").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    near = keys.join(hubs, "key").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    groups = stored(components(near).withColumnRenamed("component_id", "team"), "teams")
    blocks = groups.groupBy("team").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS).alias("blocks"))
    members = stored(groups.join(blocks, "team").select(
        F.col("id").alias("doc_id"), "team", "blocks",
        F.pmod(F.xxhash64("id"), "blocks").alias("block")), "members")

    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    sets = docs.join(members, "doc_id").mapInArrow(
        _sets(width), "doc_id bigint, text binary, team bigint, blocks bigint, block bigint")
    links = sets.withColumn("other", others).select(
        "team", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block",
        F.col("doc_id").alias("node"), "text").groupBy("team", "i", "j").applyInArrow(_link(percent), "a bigint, b bigint")
    copies = candidates.join(classes.select(*same, "node"), same) \
        .select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    joined = components(stored(links.unionByName(copies), "links"))
    return found.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
