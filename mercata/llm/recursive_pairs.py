"""Byte-level byte-pair encoding and decoding as recursive DuckDB queries inside Spark's tasks.

A task keeps the vocabulary as tables. Every word that it has not met before becomes one row per byte;
a recursive query joins neighbouring rows with the merge table and contracts the leftmost pair of the
lowest rank of each word until no pair is left. Decoding joins the ids with the vocabulary and puts the
bytes together in order.
"""

from __future__ import annotations

import base64
import hashlib
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_slices

#: How text is cut before merging: contractions, letters, digits, other signs and white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space before a sign that is not white space always starts a new piece.
_WORD_START = r" ([^\t-\r\x{85}\p{Z}])"
#: Distinct words whose ids a worker remembers before it starts afresh.
_REMEMBERED_WORDS = 1_500_000

# Each row is a token with the one that follows it in its word. Every round contracts, in each word, the
# pairs that share the lowest rank, from the left; a word without a pair leaves the recursion.
MERGE_WORDS = """
with recursive tokens(word, place, token, follower, ready) as (
  select word, place, token, case when lead(word) over near = word then lead(token) over near end, false
  from letters window near as (order by place)
  union all
  (with pairs as (
     select word, place, token, merged
     from tokens left join merges on token = first and follower = second where not ready),
   best as (select word, min(merged) as lowest from pairs group by word),
   marked as (
     select word, place, token, lowest, coalesce(merged = lowest, false) as low from pairs join best using (word)),
   around as (
     select *, low and not coalesce(lag(low) over near, false) as contracts,
       coalesce(lag(low) over near and not coalesce(lag(low, 2) over near, false), false) as gone,
       lead(low) over near as low_1, lead(low, 2) over near as low_2,
       case when lead(word) over near = word then lead(token) over near end as token_1,
       case when lead(word, 2) over near = word then lead(token, 2) over near end as token_2
     from marked window near as (order by place))
   select word, place, case when contracts then lowest else token end,
     case when contracts then case when low_2 and not low_1 and token_2 is not null then lowest else token_2 end
       when low_1 and not low and token_1 is not null then lowest else token_1 end,
     lowest is null
   from around where not gone)
)
select word, place, token from tokens where ready
"""

DECODE = """
select row, list(bytes order by place) as bytes
from ids join vocabulary using (token) group by row order by row
"""


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token ids by their bytes, from a file with a base64 token and its rank per line."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RecursivePairs:
    """A byte-level vocabulary in DuckDB tables, which belong to this process alone."""

    def __init__(self, rank_file: str, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(rank_file)
        self._pieces = regex.compile(pattern)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        merges = [(ranks[t[:k]], ranks[t[k:]], i) for t, i in ranks.items() for k in range(1, len(t))
                  if t[:k] in ranks and t[k:] in ranks]
        self._tables = duckdb.connect(":memory:", config={"threads": 1, "temp_directory": ""})
        self._table("merges", dict(zip(("first", "second", "merged"), np.array(merges, np.int32).T)))
        self._table("vocabulary", {"token": np.array(list(ranks.values()), np.int32), "bytes": pa.array(list(ranks), pa.binary())})
        self._forget()

    def _table(self, name: str, columns: dict) -> None:
        self._tables.register("given", pa.table(columns))
        self._tables.execute(f"create or replace table {name} as select * from given")
        self._tables.unregister("given")

    def _forget(self) -> None:
        self._tables.execute("create or replace table known (word varchar, tokens integer[])")
        self._n_known = 0

    def _learn(self, words: list[str]) -> None:
        """Encode words and add them to the table of known ones."""
        cut = [self._pieces.findall(word) for word in words]
        number = {piece: k for k, piece in enumerate({p for pieces in cut for p in pieces})}
        raw = [piece.encode() for piece in number]
        sizes = np.array([len(r) for r in raw], np.int64)
        letters = self._byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        self._table("pieces", {"piece": np.arange(len(raw), dtype=np.int32), "bytes": pa.array(raw, pa.binary())})
        self._table("letters", {"word": np.repeat(np.arange(len(raw), dtype=np.int32), sizes),
                                "place": np.arange(len(letters), dtype=np.int32), "token": letters})
        # a piece that is a token itself needs no merging
        self._tables.execute("create or replace table whole as select piece, token from pieces join vocabulary using (bytes)")
        self._tables.execute("delete from letters where word in (select piece from whole)")
        self._table("parts", {"word": np.repeat(np.arange(len(cut), dtype=np.int32), [len(p) for p in cut]),
                              "nth": np.arange(sum(map(len, cut)), dtype=np.int32),
                              "piece": np.array([number[p] for pieces in cut for p in pieces], np.int32)})
        self._table("fresh", {"id": np.arange(len(words), dtype=np.int32), "word": pa.array(words, pa.string())})
        self._tables.execute(f"""
            insert into known
            with merged as ({MERGE_WORDS}),
            tokens as (select word as piece, place, token from merged union all select piece, 0, token from whole)
            select any_value(fresh.word), list(token order by nth, place)
            from parts join tokens using (piece) join fresh on fresh.id = parts.word group by fresh.id""")
        self._n_known += len(words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of whole texts; a null is an empty text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        # words are parted by a character that no text holds
        mark = next(c for c in map(chr, range(1, 0x110000)) if not pc.any(pc.match_substring(texts, c)).as_py())
        rows = pc.split_pattern(pc.replace_substring_regex(texts, _WORD_START, mark + r" \1"), mark)
        coded = rows.values.dictionary_encode()
        words = coded.dictionary.cast(pa.string())
        if self._n_known > _REMEMBERED_WORDS:
            self._forget()
        self._table("wanted", {"id": np.arange(len(words), dtype=np.int32), "word": words})
        new = self._tables.execute("select word from wanted anti join known using (word) where word <> ''").fetchall()
        if new:
            self._learn([word for word, in new])
        tokens = self._tables.sql("select tokens from wanted left join known using (word) order by id") \
            .to_arrow_table().column(0).combine_chunks()
        found = tokens.take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(found).fill_null(0).to_numpy(zero_copy_only=False))])
        at = ends[rows.offsets.to_numpy() - rows.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), found.flatten().cast(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that some lists of ids stand for."""
        flat = ids.flatten()
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
        self._table("ids", {"row": np.repeat(np.arange(len(ids), dtype=np.int32), sizes),
                            "place": np.arange(len(flat), dtype=np.int32), "token": flat})
        rows = self._tables.sql(DECODE).to_arrow_table().combine_chunks()
        out = [b""] * len(ids)
        for row, parts in zip(rows["row"].to_pylist(), rows["bytes"]):
            parts = parts.values
            _, offsets, data = parts.buffers()
            place = np.frombuffer(offsets, np.int32)
            out[row] = data[int(place[parts.offset]):int(place[parts.offset + len(parts)])].to_pybytes()
        return pa.array(out, pa.binary())


@lru_cache(maxsize=2)
def recursive_pairs(rank_file: str) -> RecursivePairs:
    """One vocabulary per file and worker."""
    return RecursivePairs(rank_file)


def _encoded(rank_file: str):
    def run(batches):
        pairs = recursive_pairs(rank_file)
        for part in text_slices(batches, "text"):
            ids = pairs.encode(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pairs.decode(ids)], ["doc_id", "token_ids", "decoded"])

    return run


def _digests(rank_file: str):
    """The same rows, with each list of ids and each decoded text as its digest."""

    def run(batches):
        for part in _encoded(rank_file)(batches):
            ids, raw = part.column("token_ids"), part.column("decoded").to_pylist()
            flat, at = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.diff(at), pa.int64()),
                pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])], pa.string()),
                pa.array([hashlib.sha256(text).hexdigest() for text in raw], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return run


def _texts(docs: DataFrame) -> tuple[DataFrame, str]:
    return docs.select("doc_id", F.col("text").cast("string").alias("text")), \
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"


def encode_by_ranks(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and the ``decoded`` bytes of every whole text.

    Takes ``doc_id`` and ``text``, whatever other columns there are, and keeps one row per input row, also
    for repeated or missing ids. A null or empty text has no ids. Special tokens are ordinary text.
    """
    rows, doc = _texts(docs)
    return rows.mapInArrow(_encoded(rank_file), f"{doc}, token_ids array<int>, decoded binary")


def rank_token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """As :func:`encode_by_ranks`, with the number of tokens and SHA-256 digests in place of long lists.

    Ids are digested as little-endian unsigned 32-bit integers.
    """
    rows, doc = _texts(docs)
    return rows.mapInArrow(_digests(rank_file), f"{doc}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
