"""Token ids of documents in a columnar file format: byte planes, compressed, with a chunk index.

A chunk holds the ids of consecutive documents in ascending ``doc_id`` order. Its ids are cut into
blocks of a fixed size; each block is transposed into its four byte planes, and every plane is
compressed with zstandard. The high planes are nearly constant and almost vanish. The index table
names each chunk's place in the id stream, so a reader can fetch any range.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_dir

BLOCK_IDS = 65_536
CHUNK_IDS = 1_000_000
#: Distinct words whose ids a worker remembers before it starts afresh.
_REMEMBERED_WORDS = 700_000
_TEXTS_AT_ONCE, _WORDS_AT_ONCE = 500, 5_000

_CHUNKS = "part int, chunk int, part_start bigint, doc_ids array<bigint>, doc_tokens array<bigint>, planes array<binary>"


def pack_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes per block of ``BLOCK_IDS`` unsigned 32-bit ids."""
    press = zstandard.ZstdCompressor(level=1)
    planes = []
    for a in range(0, len(ids), BLOCK_IDS):
        block = ids[a:a + BLOCK_IDS].astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)
        planes += [press.compress(np.ascontiguousarray(block[:, k])) for k in range(4)]
    return planes


def unpack_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that :func:`pack_planes` packed."""
    blocks = [np.zeros(0, "<u4")]
    unpress = zstandard.ZstdDecompressor()
    for a in range(0, len(planes), 4):
        block = np.stack([np.frombuffer(unpress.decompress(p), np.uint8) for p in planes[a:a + 4]], axis=1)
        blocks.append(np.ascontiguousarray(block).view("<u4").ravel())
    return np.concatenate(blocks)


class _WordEncoder:
    """Encode texts word by word, for tokenizers that lower the case, drop white space and part letters from signs."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # lower-case Latin letters pass normalising and splitting unchanged, and ASCII ones also the step to bytes
        self._ascii, self._latin = Tokenizer(self._tokenizer.model), Tokenizer(self._tokenizer.model)
        self._ascii.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self._latin.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        mark, vocabulary = getattr(self._tokenizer.model, "end_of_word_suffix", None), self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool) if mark else None
        if mark:
            self._ends_word[[number for token, number in vocabulary.items() if token.endswith(mark)]] = True
        self._known: dict[str, bytes] = {"": b""}

    def _learn(self, new: set[str]) -> None:
        new = new.difference(self._known)
        letters = [w for w in new if w.islower() and w.isalpha()] if self._ends_word is not None else []
        plain = [w for w in letters if w.isascii()]
        latin = [w for w in letters if not w.isascii() and max(w) < "\u0250"]
        self._learn_marked(self._ascii, plain)
        self._learn_marked(self._latin, latin)
        rest = list(new.difference(plain, latin))
        for word, found in zip(rest, self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self._known[word] = np.array(found.ids, "<u4").tobytes()

    def _learn_marked(self, tokenizer, new: list[str]) -> None:
        """Encode many words as one line and part its ids after each token that ends a word."""
        for a in range(0, len(new), _WORDS_AT_ONCE):
            words = new[a:a + _WORDS_AT_ONCE]
            line, = tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)
            ids = np.array(line.ids, "<u4")
            ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
            data = ids.tobytes()
            self._known.update((word, data[start:end]) for word, start, end in zip(words, [0, *ends], ends))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of every text."""
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = {"": b""}
        rows = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*rows).difference(self._known)
        # most new words are a known or new run of letters in another case, or before signs
        simple = {w: (core.lower(), w[len(core):]) for w in new if (w[-1] in punctuation or not w.islower())
                  and (core := w.rstrip(punctuation)).isalpha() and "Σ" not in core}
        self._learn(new.difference(simple).union(*simple.values()))
        known = self._known
        known.update((w, known[a] + known[b]) for w, (a, b) in simple.items())
        return [b"".join(map(known.__getitem__, row)) for row in rows]


@lru_cache(maxsize=2)
def _word_encoder(tokenizer_file: str) -> _WordEncoder:
    """One encoder per file and worker."""
    return _WordEncoder(tokenizer_file)


def _write(tokenizer_file: str, end_id: int):
    def run(batches):
        encoder, part = _word_encoder(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        chunk, start, held, docs, sizes = 0, 0, [], [], []

        def out():
            ids = np.frombuffer(b"".join(held), "<u4")
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "chunk": pa.array([chunk], pa.int32()),
                "part_start": pa.array([start], pa.int64()), "doc_ids": pa.array([docs], pa.list_(pa.int64())),
                "doc_tokens": pa.array([sizes], pa.list_(pa.int64())),
                "planes": pa.array([pack_planes(ids)], pa.list_(pa.binary()))}), len(ids)

        filled = 0
        for batch in batches:
            for a in range(0, batch.num_rows, _TEXTS_AT_ONCE):
                some = batch.slice(a, _TEXTS_AT_ONCE)
                texts = [text or "" for text in some.column(1).to_pylist()]
                for doc, ids in zip(some.column(0).to_pylist(), encoder.encode(texts)):
                    held += [ids, end]
                    docs.append(doc)
                    sizes.append(len(ids) // 4 + 1)
                    filled += sizes[-1]
                    if filled >= CHUNK_IDS:
                        row, n = out()
                        yield row
                        chunk, start, filled, held, docs, sizes = chunk + 1, start + n, 0, [], [], []
        if docs:
            yield out()[0]

    return run


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Encode every whole text and write ``path/chunks`` and ``path/index``.

    Takes ``doc_id`` and ``text``. Each document ends with ``end_id``; a null text is that id alone.
    Rows are sorted by ``doc_id`` (nulls first, ties by text) across all chunks. The tokenizer must
    drop white space and keep words apart, so that words can be encoded once and remembered.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(_write(tokenizer_file, end_id), _CHUNKS) \
        .write.option("compression", "none").parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks").select(
        "part", "chunk", "part_start", F.aggregate("doc_tokens", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    every = Window.partitionBy()
    parts = chunks.groupBy("part").agg(F.sum("n").alias("n")) \
        .select("part", (F.sum("n").over(every.orderBy("part")) - F.col("n")).alias("before"))
    chunks.join(parts, "part").select("part", "chunk", (F.col("before") + F.col("part_start")).alias("first_id"),
                                      F.col("n").alias("n_ids")).write.parquet(f"{path}/index")


def _digest(batches):
    for batch in batches:
        out = {"doc_id": [], "start": [], "n_tokens": [], "ids_crc32": []}
        for row in batch.to_pylist():
            ids, at = unpack_planes(row["planes"]), 0
            for doc, n in zip(row["doc_ids"], row["doc_tokens"]):
                for name, value in zip(out, (doc, row["first_id"] + at, n, zlib.crc32(ids[at:at + n]))):
                    out[name].append(value)
                at += n
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in out.items()})


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: each document's place in the id stream, its length and a checksum."""
    index = spark.read.parquet(f"{path}/index").select("part", "chunk", "first_id")
    return spark.read.parquet(f"{path}/chunks").join(index, ["part", "chunk"]) \
        .select("first_id", "doc_ids", "doc_tokens", "planes") \
        .mapInArrow(_digest, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write token files below the checkpoint root and describe every document from them."""
    path = scratch_dir(docs.sparkSession, "token-files")
    write_token_files(docs, tokenizer_file, path)
    return read_token_digests(docs.sparkSession, path)
