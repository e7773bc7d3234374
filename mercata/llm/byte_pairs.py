"""Byte-level byte-pair encoding and decoding with a segment tree over the ranks of adjacent pairs."""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How text is cut before merging: contractions, letters, digits, other signs and white space.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space before a sign that is not white space always starts a new piece.
_SPACE = regex.compile(r"(?= \S)")
#: Distinct stretches of text that a worker remembers before it starts afresh.
_REMEMBERED = 700_000
#: Tree leaves that advance together.
_CELLS = 60_000
_NEVER, _NO_ID, _GONE = 1 << 62, (1 << 31) - 1, -1


def _byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary, read from a tokenizer's JSON file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        vocabulary, byte_of = described["model"]["vocab"], _byte_names()
        self.text_of = {i: bytes(byte_of[c] for c in name) for name, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.text_of |= {i: name.encode() for name, i in self.special.items()}
        self._byte_ids = np.zeros(256, np.int64)
        for name, b in byte_of.items():
            self._byte_ids[b] = vocabulary[name]
        merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges])
        merged = np.array([rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(merges)])
        order = np.argsort(pairs)
        self._pairs, self._merged = pairs[order], merged[order]
        self._split = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") \
            if self.special else None
        self._known = {s: np.array([i], "<i4").tobytes() for s, i in self.special.items()}

    def _values(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged id of each pair in one number, or ``_NEVER``."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._merged[at], _NEVER)

    def merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Merge the bytes of every piece, always the leftmost pair of the lowest rank.

        Each piece has a segment tree: a leaf holds the rank of the pair that starts there, an
        inner node the least of its two children. The root gives the next pair, and a merge
        changes three leaves and their ancestors. Pieces of like length advance together, one
        merge each at a time, until no pair is left.
        """
        out: list = [None] * len(pieces)
        sizes: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            sizes.setdefault(1 << max(len(piece) - 1, 0).bit_length(), []).append(k)
        for size, members in sizes.items():
            step = max(1, _CELLS // size)
            for a in range(0, len(members), step):
                part = members[a:a + step]
                ids = self._merge_alike([pieces[k] for k in part], size)
                keep = ids >= 0
                ends = np.cumsum(keep.sum(axis=1)).tolist()
                flat = ids[keep].astype("<i4")
                for k, lo, hi in zip(part, [0, *ends], ends):
                    out[k] = flat[lo:hi]
        return out

    def _merge_alike(self, pieces: list[bytes], size: int) -> np.ndarray:
        """Ids of pieces of at most ``size`` bytes, a row each; places without a token hold -1."""
        n, width, levels = len(pieces), size + 2, size.bit_length() - 1
        length = np.array([len(p) for p in pieces])
        place = np.arange(width)
        # place 0 and the one after the last byte hold no token; no pair is found there
        ids = np.full((n, width), _NO_ID)
        ids[(place > 0) & (place <= length[:, None])] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.full((n, 2 * size), _NEVER)
        tree[:, size:] = self._values(ids[:, 1:-1], ids[:, 2:])
        for level in range(levels - 1, -1, -1):
            k = 1 << level
            np.minimum(tree[:, 2 * k:4 * k:2], tree[:, 2 * k + 1:4 * k:2], out=tree[:, k:2 * k])
        ids, tree = ids.ravel(), tree.ravel()
        after = np.tile(place + 1, n)
        before = np.tile(place - 1, n)
        rows = np.flatnonzero(tree[1::2 * size] != _NEVER)
        while len(rows):
            trees, places = rows * (2 * size), rows * width
            least = tree[trees + 1]
            node = np.ones(len(rows), np.int64)
            for _ in range(levels):
                node *= 2
                node += tree[trees + node] != least
            here = node - size + 1
            gone = after[places + here]
            right, left = after[places + gone], before[places + here]
            merged = least & 0xFFFFFFFF
            ids[places + here], ids[places + gone] = merged, _GONE
            after[places + here], before[places + right] = right, here
            inner = left > 0
            tree[trees + node] = self._values(merged, ids[places + right])
            second = np.minimum(size + gone - 1, 2 * size - 1)
            tree[trees + second] = _NEVER
            third = np.where(inner, size + left - 1, node)
            tree[(trees + third)[inner]] = self._values(ids[places + left], merged)[inner]
            for _ in range(levels):
                node, second, third = node >> 1, second >> 1, third >> 1
                for up in (node, second, third):
                    below = trees + 2 * up
                    tree[trees + up] = np.minimum(tree[below], tree[below + 1])
            rows = rows[tree[trees + 1] != _NEVER]
        ids = ids.reshape(n, width)
        return np.where(ids == _NO_ID, _GONE, ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of whole texts; the vocabulary's special strings become their own ids.

        Stretches between spaces are encoded once and remembered, up to a fixed number.
        """
        parts = [[(k % 2, part) for k, part in enumerate(self._split.split(text))]
                 if self._split and any(s in text for s in self.special) else [(0, text)] for text in texts]
        cut = [[[part] if special else _SPACE.split(part) for special, part in row if part] for row in parts]
        new = {s for row in cut for stretches in row for s in stretches}.difference(self._known)
        if len(self._known) + len(new) > _REMEMBERED:
            self._known = {s: np.array([i], "<i4").tobytes() for s, i in self.special.items()}
            new = {s for row in cut for stretches in row for s in stretches}.difference(self._known)
        found = [_PIECES.findall(s) for s in new]
        pieces = list({p for ps in found for p in ps})
        ids = dict(zip(pieces, map(np.ndarray.tobytes, self.merge([p.encode() for p in pieces]))))
        self._known.update((s, b"".join([ids[p] for p in ps])) for s, ps in zip(new, found))
        known = self._known
        return [np.frombuffer(b"".join([known[s] for stretches in row for s in stretches]), "<i4") for row in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(tokenizer_file: str) -> BytePairs:
    """One vocabulary per file and worker."""
    return BytePairs(tokenizer_file)


def _rows(tokenizer_file: str):
    """Per text: its ids and the digest of the text decoded from them."""

    def run(batches):
        pairs = byte_pairs(tokenizer_file)
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                ids = pairs.encode([text or "" for text in part.column("text").to_pylist()])
                decoded = [hashlib.sha256(pairs.decode(i).encode("utf-8")).hexdigest() for i in ids]
                at = part.schema.get_field_index("text")
                part = part.set_column(at, "token_ids", pa.array(ids, pa.list_(pa.int32())))
                yield part.append_column("decoded_sha256", pa.array(decoded, pa.string()))

    return run


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded_sha256`` of every whole text.

    Takes ``doc_id`` and ``text`` and keeps one row per input row. A null or empty text has no ids.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _rows(tokenizer_file), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, decoded_sha256 string")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of tokens, digest of the ids and digest of the decoded text of every document."""
    return encode_texts(docs, tokenizer_file).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"), "decoded_sha256")
