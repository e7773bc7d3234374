"""Find benchmark passages in documents by latent semantic retrieval, then check the wording.

Documents are read as overlapping windows of words. Windows and benchmark passages become TF-IDF
vectors over the benchmark's words, projected on the leading right singular vectors of the whole
matrix of the whole corpus and the benchmark. Its columns have unit length, so rare words count, and
the benchmark has as much weight as the corpus, so its passages keep their place. A window near a passage is a candidate; it counts if it holds most of the passage's
words in their order and most of the words that tell the passage from others.

Common words tell nothing, and a passage that is copied often has only common words. So windows are
also searched for the pairs of adjacent words of each passage, however common: one with most of a
passage's pairs counts if it holds most of its words in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SIGNS, text_slices, word_hashes

#: Words per step; a window is three steps.
STEP_WORDS, WINDOW_STEPS = 20, 3
#: Longer benchmark texts are searched in pieces of about this many words.
PIECE_WORDS = 45
#: Benchmark pieces, and different words in them, searched in one pass over the documents. A task
#: holds a table of words by words and one of words by pieces, so these bound its memory.
PIECES_AT_ONCE, WORDS_AT_ONCE = 500, 8_000
#: Singular vectors beyond one for each piece.
MORE_VECTORS = 32
#: Words in more than this share of all steps, and in more than this many, have no weight in the vectors.
COMMON, COMMON_STEPS = 0.05, 20
#: Steps that a passage can touch, and steps searched for word pairs at once, which bounds a task's memory.
REACH_STEPS, PAIR_STEPS = WINDOW_STEPS + 2, 1_000

#: A candidate window must be this near; a leak holds these shares of all words, in order, and of the telling words or pairs.
LEAST_COSINE, LEAST_ORDERED, LEAST_TELLING = 0.2, 0.55, 0.5


class Steps:
    """A batch of texts cut into steps, with the benchmark words that each holds."""

    def __init__(self, column, vocabulary: np.ndarray):
        self.words, self.offsets = word_hashes(column, SIGNS)
        # most other words share no low bits with a known one, which a small table tells at once
        low = np.zeros(1 << 18, bool)
        low[vocabulary & np.uint64(len(low) - 1)] = True
        maybe = np.flatnonzero(low[self.words & np.uint64(len(low) - 1)])
        at = np.minimum(np.searchsorted(vocabulary, self.words[maybe]), len(vocabulary) - 1)
        same = vocabulary[at] == self.words[maybe]
        known, at = maybe[same], at[same]
        sizes = np.diff(self.offsets)
        self.first = np.concatenate([[0], np.cumsum(-(-sizes // STEP_WORDS))])
        row = np.repeat(np.arange(len(sizes)), np.diff(np.searchsorted(known, self.offsets)))
        self.step = self.first[row] + (known - self.offsets[row]) // STEP_WORDS
        self.term, self.place, self.row = at, known, row
        self.count = int(self.first[-1])


def longest_common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with one machine-word row per element of ``b``."""
    places: dict[int, int] = {}
    for k, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for y in b:
        shared = row & places.get(y, 0)
        row = ((row + shared) | (row - shared)) & full
    return len(a) - row.bit_count()


def _corpus_basis(docs: DataFrame, vocabulary: np.ndarray, pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Inverse document frequency of each word, and the leading right singular vectors of the corpus.

    Two passes: one counts, one sums ``A'A`` times a random matrix over all steps. The small
    factorisation of that product follows on the driver; it has a row per benchmark word.
    """
    n = len(vocabulary)

    def count(batches):
        seen, steps = np.zeros(n, np.int64), 0
        for batch in text_slices(batches, 0):
            cut = Steps(batch.column(0), vocabulary)
            word = cut.step * n + cut.term
            again = np.zeros(len(word), bool)  # words that their step held before
            for apart in range(1, STEP_WORDS):
                again[apart:] |= word[apart:] == word[:-apart]
            seen += np.bincount(cut.term[~again], minlength=n)
            steps += cut.count
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"term": np.r_[-1, used], "seen": np.r_[steps, seen[used]]})

    counts = docs.mapInArrow(count, "term bigint, seen bigint").groupBy("term").agg(F.sum("seen").alias("seen")).toArrow()
    seen = np.zeros(n + 1)
    seen[counts["term"].to_numpy()] = counts["seen"].to_numpy()
    steps = max(seen[-1], 1)
    weight = np.where(seen[:-1] <= max(COMMON * steps, COMMON_STEPS), np.log1p(steps / (1 + seen[:-1])), 0).astype(np.float32)

    even = np.where(weight > 0, 1 / np.sqrt(np.maximum(seen[:-1], 1)), 0).astype(np.float32)
    rank = len(pieces) + MORE_VECTORS
    width = min(rank + 16, n)
    random = np.random.default_rng(17).standard_normal((n, width)).astype(np.float32)

    def multiply(batches):
        together = np.zeros((n, n), np.float32)  # how often two words share a step, the earlier one first
        for batch in text_slices(batches, 0):
            cut = Steps(batch.column(0), vocabulary)
            telling = even[cut.term] > 0
            step, term = cut.step[telling], cut.term[telling]
            together[np.diag_indices(n)] += np.bincount(term, minlength=n) / 2
            for apart in range(1, STEP_WORDS):
                pair = np.flatnonzero(step[apart:] == step[:-apart])
                if not len(pair):
                    break
                np.add.at(together.reshape(-1), term[pair] * n + term[pair + apart], np.float32(1))
        scaled = random * even[:, None]
        total = together @ scaled + together.T @ scaled
        total *= even[:, None]
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used // 64), pa.array(used), pa.array([r.tobytes() for r in total[used]], pa.binary())],
                                         names=["part", "term", "row"])

    def add(table: pa.Table) -> pa.Table:
        terms, place = np.unique(table["term"].to_numpy(), return_inverse=True)
        rows = np.zeros((len(terms), width))
        np.add.at(rows, place, np.frombuffer(b"".join(table["row"].to_pylist()), np.float32).reshape(-1, width))
        return pa.table({"term": terms, "row": pa.array([r.tobytes() for r in rows], pa.binary())})

    product = np.zeros((n, width))
    summed = docs.mapInArrow(multiply, "part bigint, term bigint, row binary").groupBy("part") \
        .applyInArrow(add, "term bigint, row binary").toArrow()
    if len(summed):
        product[summed["term"].to_numpy()] = np.frombuffer(b"".join(summed["row"].to_pylist())).reshape(-1, width)
    own = [np.unique(np.searchsorted(vocabulary, p)) for p in pieces]
    energy = sum(float((weight[t] ** 2).sum()) for t in own)
    for t in own:
        product[t] += n / max(energy, 1e-9) * weight[t, None] * (random[t] * weight[t, None]).sum(axis=0)
    # A'A = P (R'P)^-1 P' for the product P = A'A R, so P times the inverse root has A's singular vectors
    values, vectors = np.linalg.eigh((random.T @ product + product.T @ random) / 2)
    good = values > 1e-9 * max(values.max(), 1e-30)
    basis = np.linalg.svd(product @ (vectors[:, good] / np.sqrt(values[good])), full_matrices=False)[0][:, :rank] \
        if good.any() else np.zeros((n, 1))
    return weight, basis.astype(np.float32)


class Pairs:
    """The pairs of adjacent words of all passages; a passage of one word counts as a pair by itself."""

    def __init__(self, terms: list[np.ndarray], words: int):
        self.words = words
        self.alone = np.zeros(words, bool)
        self.alone[[t[0] for t in terms if len(t) == 1]] = True
        self.of = [np.unique(t[:-1] * words + t[1:]) if len(t) > 1 else t + words * words for t in terms]
        self.fewest = np.array([LEAST_TELLING * len(pairs) for pairs in self.of])
        piece = np.repeat(np.arange(len(terms)), [len(pairs) for pairs in self.of])
        pairs = np.concatenate(self.of)
        order = np.argsort(pairs, kind="stable")
        self.piece = piece[order]
        self.known, self.begin = np.unique(pairs[order], return_index=True)
        self.owners = np.diff(np.r_[self.begin, len(pairs)])

    def inside(self, cut: Steps) -> tuple[np.ndarray, np.ndarray]:
        """Step and number of each known pair in a batch, once a step, in order of steps."""
        next_to = np.flatnonzero((np.diff(cut.place) == 1) & (np.diff(cut.row) == 0))
        single = np.flatnonzero(self.alone[cut.term])
        code = np.r_[cut.term[next_to] * self.words + cut.term[next_to + 1], cut.term[single] + self.words * self.words]
        step = np.r_[cut.step[next_to], cut.step[single]]
        at = np.minimum(np.searchsorted(self.known, code), len(self.known) - 1)
        same = self.known[at] == code
        return np.divmod(np.unique(step[same] * len(self.known) + at[same]), len(self.known))

    def candidates(self, cut: Steps):
        """Row, first step and passage wherever the steps that a passage can touch hold enough of its pairs."""
        steps, pairs = self.inside(cut)
        for a in range(0, cut.count, PAIR_STEPS):
            lo, hi = np.searchsorted(steps, [a, a + PAIR_STEPS + REACH_STEPS - 1])
            if lo == hi:
                continue
            owners = self.owners[pairs[lo:hi]]
            ends = np.cumsum(owners)
            owner = self.piece[np.repeat(self.begin[pairs[lo:hi]] - ends + owners, owners) + np.arange(ends[-1])]
            width = PAIR_STEPS + 2 * REACH_STEPS
            key, held = np.unique(owner * width + np.repeat(steps[lo:hi] - a, owners), return_counts=True)
            piece, step = np.divmod(key, width)
            row = np.searchsorted(cut.first, step + a, "right") - 1
            reach = np.minimum(REACH_STEPS, cut.first[row + 1] - a - step)
            sums = np.r_[0, np.cumsum(held)]
            enough = sums[np.searchsorted(key, key + reach)] - sums[:-1] >= self.fewest[piece]
            enough &= step < PAIR_STEPS
            yield from zip(row[enough].tolist(), (step[enough] + a).tolist(), piece[enough].tolist())


def _search(items: list[int], pieces: list[np.ndarray], vocabulary: np.ndarray, weight: np.ndarray, basis: np.ndarray):
    terms = [np.searchsorted(vocabulary, p) for p in pieces]
    latent = np.stack([(basis[t] * weight[t, None]).sum(axis=0) for t in terms])
    size = np.array([max(1e-9, np.sqrt((weight[t] ** 2).sum())) for t in terms])
    latent /= size[:, None]
    telling = [set(p[np.argsort(-weight[t], kind="stable")][:max(1, len(p) // 3)].tolist()) for p, t in zip(pieces, terms)]
    known_telling = np.isin(vocabulary, np.array(sorted(set().union(*telling)), np.uint64))
    fewest = min(LEAST_TELLING * len(t) for t in telling)
    score = (basis * weight[:, None]) @ latent.T
    lists = [p.tolist() for p in pieces]
    pairs = Pairs(terms, len(vocabulary))
    pair_sets = [set(zip(p, p[1:])) or {(p[0],)} for p in lists]

    def check(words: np.ndarray, piece: int) -> float:
        window = words.tolist()
        if len(telling[piece].intersection(window)) < LEAST_TELLING * len(telling[piece]):
            return 0.0
        return longest_common_subsequence(lists[piece], window) / len(lists[piece])

    def copies(cut: Steps):
        for r, step, piece in pairs.candidates(cut):
            start = cut.offsets[r] + (step - cut.first[r]) * STEP_WORDS
            window = cut.words[start:min(cut.offsets[r + 1], start + REACH_STEPS * STEP_WORDS)].tolist()
            held = pair_sets[piece].intersection(zip(window, window[1:]) if len(lists[piece]) > 1 else zip(window))
            if len(held) < pairs.fewest[piece]:
                continue
            ordered = longest_common_subsequence(lists[piece], window) / len(lists[piece])
            if ordered >= LEAST_ORDERED:
                lo, hi = np.searchsorted(cut.step, [step, min(step + REACH_STEPS, cut.first[r + 1])])
                inside = cut.term[lo:hi]
                length = np.sqrt((weight[inside] ** 2).sum())
                yield (r, items[piece]), (ordered, float(score[inside, piece].sum() / max(length, size[piece])))

    def run(batches):
        for batch in text_slices(batches, "text"):
            cut = Steps(batch.column("text"), vocabulary)
            found: dict[tuple[int, int], tuple[float, float]] = {}
            for key, scores in copies(cut):
                found[key] = max(found.get(key, (0.0, 0.0)), scores)
            known = np.bincount(cut.step, weight[cut.term] ** 2, minlength=cut.count)
            row = np.repeat(np.arange(batch.num_rows), np.diff(cut.first))
            within = np.arange(cut.count) - cut.first[row]
            ahead = np.minimum(np.arange(cut.count) + WINDOW_STEPS, cut.first[row + 1])
            sums = np.concatenate([[0], np.cumsum(known)])
            length = np.sqrt(np.maximum(sums[ahead] - sums[:-1], 0))
            # a window that is shorter than a passage counts as one of its length
            # and none counts that holds fewer telling words, a step more on either side, than any passage asks for
            telling_words = np.concatenate([[0], np.cumsum(np.bincount(cut.step[known_telling[cut.term]], minlength=cut.count))])
            around = telling_words[np.minimum(ahead + 1, cut.first[row + 1])] \
                - telling_words[np.maximum(np.arange(cut.count) - 1, cut.first[row])]
            near = np.flatnonzero((length >= LEAST_COSINE * size.min()) & (around >= fewest))
            weighted = weight[cut.term] > 0
            step_of, term_of = cut.step[weighted], cut.term[weighted]
            for a in range(0, len(near), 20_000):
                b = min(a + 20_000, len(near))
                held = near[a:b, None] + np.arange(WINDOW_STEPS)
                inside = held < ahead[near[a:b], None]
                steps = np.unique(held[inside])
                lo, hi = np.searchsorted(step_of, steps), np.searchsorted(step_of, steps, "right")
                step_score = np.zeros((len(steps) + 1, len(pieces)), np.float32)  # the last row stands for steps past the text's end
                for k in range(STEP_WORDS):
                    more = np.flatnonzero(hi - lo > k)
                    step_score[more] += score[term_of[lo[more] + k]]
                place = np.where(inside, np.searchsorted(steps, held), len(steps))
                cosine = sum(step_score[place[:, k]] for k in range(WINDOW_STEPS)) / np.maximum(length[near[a:b], None], size)
                for w, piece in zip(*np.nonzero(cosine >= LEAST_COSINE)):
                    step = near[a + w]
                    r = row[step]
                    start = cut.offsets[r] + within[step] * STEP_WORDS
                    words = cut.words[max(cut.offsets[r], start - STEP_WORDS):min(cut.offsets[r + 1], start + (WINDOW_STEPS + 1) * STEP_WORDS)]
                    ordered = check(words, piece)
                    if ordered >= LEAST_ORDERED:
                        key = int(r), items[piece]
                        found[key] = max(found.get(key, (0.0, 0.0)), (ordered, float(cosine[w, piece])))
            if found:
                rows = sorted(found)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([r for r, _ in rows])), pa.array([i for _, i in rows], pa.int64()),
                    pa.array([found[k][0] for k in rows]), pa.array([found[k][1] for k in rows])],
                    names=["doc_id", "item_id", "ordered_share", "cosine"])

    return run


def _blocks(pieces: list[np.ndarray]):
    """Consecutive ranges of pieces within the limits of one pass."""
    start, words = 0, set()
    for k, piece in enumerate(pieces):
        more = words.union(piece.tolist())
        if k > start and (k - start >= PIECES_AT_ONCE or len(more) > WORDS_AT_ONCE):
            yield start, k
            start, more = k, set(piece.tolist())
        words = more
    if pieces:
        yield start, len(pieces)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark text or a close paraphrase, with the text's ``item_id``.

    Takes ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of the benchmark. Returns
    ``doc_id``, ``item_id``, ``ordered_share`` (share of the benchmark text's words found in order)
    and ``cosine``. Null and empty texts match nothing; a repeated document gives repeated rows. The
    benchmark is searched in blocks, each with a pass over all documents, so it may be of any size.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    table = benchmark.where("item_id IS NOT NULL").select(F.col("item_id").cast("bigint").alias("item_id"),
                                                          F.col("text").cast("string").alias("text")).orderBy("item_id").toArrow()
    words, offsets = word_hashes(table["text"], SIGNS)
    items, pieces = [], []
    for item, a, b in zip(table["item_id"].to_pylist(), offsets[:-1], offsets[1:]):
        if b > a:
            parts = np.array_split(words[a:b], max(1, round((b - a) / PIECE_WORDS)))
            items += [item] * len(parts)
            pieces += parts
    found = docs.select("doc_id", F.lit(0).cast("bigint").alias("item_id"), F.lit(0.0).alias("ordered_share"),
                        F.lit(0.0).alias("cosine")).where("false")
    for a, b in _blocks(pieces):
        vocabulary = np.unique(np.concatenate(pieces[a:b]))
        weight, basis = _corpus_basis(docs.select("text"), vocabulary, pieces[a:b])
        rows = docs.mapInArrow(_search(items[a:b], pieces[a:b], vocabulary, weight, basis), found.schema)
        found = rows if a == 0 else found.unionByName(rows)
    return found
