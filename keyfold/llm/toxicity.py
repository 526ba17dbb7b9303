"""Toxicity by nearest labelled examples under exact TF-IDF cosine.

Every text is compared with the labelled examples over all terms that any example
holds, weighted by how many documents of the corpus hold them. Its nearest examples
vote with their similarities and are its evidence. Insults are few among a text's
words, so a second vote compares only the terms whose use differs clearly between
the classes. Both searches use inverted indexes cut into blocks of like examples;
each term keeps its largest weight in every block, so blocks that can't hold one of
the nearest examples are skipped. Both votes are calibrated together on the
examples, each left out in turn.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from copy import copy
from dataclasses import InitVar, dataclass, field
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import free_worker, release_unused, stored

EXAMPLES_PER_CLASS = 4096    # labelled texts of each class in the index at most
MIN_TEXTS = 3                # examples that must hold a telling term
MIN_Z = 5.0                  # standard errors by which a term's rate must differ between the classes
MIN_LOG_ODDS = 1.0           # and how far its log odds must differ
BLOCK = 64                   # examples per block
NEIGHBOURS = 15
DENSE_TERMS = 1024           # most frequent terms, whose weights are kept as a matrix
GROUP = 128                  # texts compared at once
MEMO_WORDS = 200_000         # words whose terms a task remembers

# Everything but ASCII letters, digits and non-ASCII bytes becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


def terms_of(word: bytes) -> tuple[bytes, ...]:
    """The word and its first four and five characters, which stand for its inflected forms."""
    if len(word) < 5:
        return (word,)
    if word.isascii():
        return (word, word[:4] + b"*", word[:5] + b"*") if len(word) > 5 else (word, word[:4] + b"*")
    letters = word.decode("utf-8", "replace")
    return (word, *{f"{letters[:n]}*".encode() for n in (4, 5) if len(letters) > n})


class TermTable:
    """Terms and their numbers, as sorted 64-bit hashes: a tenth of a dictionary's memory."""

    def __init__(self, terms: list[bytes]):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))
        self.number = np.argsort(hashes, kind="stable").astype(np.int32)
        self.hashes = hashes[self.number]

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, terms: list[bytes]) -> np.ndarray:
        """Each term's number, or -1."""
        if not len(self) or not terms:
            return np.full(len(terms), -1)
        wanted = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms))
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self) - 1)
        return np.where(self.hashes[at] == wanted, self.number[at], -1)


class TermCounter:
    """Counts the index's terms in texts, remembering which terms a word stands for."""

    def __init__(self, terms: TermTable):
        self.terms = terms
        self._forget()

    def _forget(self) -> None:
        self.word = defaultdict()
        self.word.default_factory = self.word.__len__   # a new word gets the next number
        self.first, self.own = np.zeros(1, np.int64), np.zeros(0, np.int64)   # each word's terms

    def _learn(self) -> None:
        """Look up the terms of the words met since the last call."""
        new = list(islice(reversed(self.word), len(self.word) - len(self.first) + 1))[::-1]
        own = [terms_of(w) for w in new]
        found = self.terms.find([t for ts in own for t in ts])
        word = np.repeat(np.arange(len(own)), [len(ts) for ts in own])[found >= 0]
        ends = self.first[-1] + np.cumsum(np.bincount(word, minlength=len(own)))
        self.first, self.own = np.concatenate([self.first, ends]), np.concatenate([self.own, found[found >= 0]])

    def __call__(self, texts: list[str | None]) -> "Terms":
        if len(self.word) > MEMO_WORDS:
            self._forget()
        text, word, times = self._words(texts)
        n = self.first[word + 1] - self.first[word]
        term, times = self.own[_ranges(self.first[word], n)], np.repeat(times, n)
        kinds = max(1, len(self.terms))
        pair = np.repeat(text, n) * kinds + term
        order = np.argsort(pair)
        pair, times = pair[order], times[order]
        first = np.flatnonzero(np.diff(pair, prepend=-1))
        tf = np.add.reduceat(times, first) if len(first) else times
        return Terms(len(texts), pair[first] // kinds, pair[first] % kinds, tf)

    def _words(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words occur in which text, by number, and how often. Cuts words as ``words_of`` does, all texts at once."""
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer((b" ".join(raw) + b" ").translate(_LETTERS), np.uint8)
        letter = data != 32
        edge = np.flatnonzero(np.diff(letter, prepend=False))
        start, end = edge[::2], edge[1::2]
        cuts = np.concatenate([[0], np.cumsum(end - start)])
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(start), [None, pa.py_buffer(cuts), pa.py_buffer(data[letter])]).dictionary_encode()
        number = np.fromiter(map(self.word.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(words.dictionary))
        self._learn()
        text = np.searchsorted(np.cumsum([len(r) + 1 for r in raw]), start, side="right")
        kinds = max(1, len(self.word))
        pair, times = np.unique(text * kinds + number[words.indices.to_numpy()], return_counts=True)
        return pair // kinds, pair % kinds, times


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + n[i] - 1`` for every i, one after another."""
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


@dataclass
class Terms:
    """How often (``tf``) which terms occur in which of ``texts`` texts, ordered by text."""

    texts: int
    text: np.ndarray
    term: np.ndarray
    tf: np.ndarray

    def weights(self, idf: np.ndarray) -> np.ndarray:
        """TF-IDF weights, of length one for each text."""
        w = (1 + np.log(self.tf)) * idf[self.term]
        return w / np.sqrt(np.bincount(self.text, w * w, minlength=self.texts))[self.text]

    def below(self, limit: int) -> "Terms":
        """Only the terms with smaller numbers than ``limit``."""
        keep = self.term < limit
        return Terms(self.texts, self.text[keep], self.term[keep], self.tf[keep])


@dataclass
class Neighbours:
    """The nearest examples of ``texts`` texts: ordered by text, best first."""

    texts: int
    text: np.ndarray
    example: np.ndarray
    cosine: np.ndarray

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.texts)


class BlockMaxIndex:
    """Inverted index of the examples' unit vectors, cut into blocks of ``BLOCK`` examples.

    Each term keeps its largest weight in every block. These bound the cosines in
    a block, and blocks that can't hold one of a text's nearest examples are skipped.
    The postings of the ``dense`` most frequent terms are laid out as a matrix,
    which pays for terms that many texts hold.
    """

    def __init__(self, vectors: Terms, idf: np.ndarray, dense: int | None = None):
        order = np.lexsort((vectors.text, vectors.term))
        self.examples, self.idf, self.dense = vectors.texts, idf, None
        self.dense_terms = DENSE_TERMS if dense is None else dense
        self.example, self.weight = vectors.text[order].astype(np.int32), vectors.weights(idf)[order].astype(np.float32)
        self.start = np.searchsorted(vectors.term[order], np.arange(len(idf) + 1))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"dense": None}   # each worker builds it from the postings

    def _blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each term's row or -1; the weights [row, example]; the largest ones [row, block]."""
        if self.dense is None:
            n = np.diff(self.start)
            often = np.argsort(-n, kind="stable")[:self.dense_terms]
            row = np.full(len(n), -1)
            row[often] = np.arange(len(often))
            blocks = -(-self.examples // BLOCK)
            matrix = np.zeros((len(often), blocks * BLOCK), np.float32)
            for at, term in enumerate(often):
                own = slice(self.start[term], self.start[term + 1])
                matrix[at, self.example[own]] = self.weight[own]
            self.dense = row, matrix, matrix.reshape(len(often), blocks, BLOCK).max(axis=2)
        return self.dense

    def nearest(self, vectors: Terms, k: int, first: int | None = None) -> Neighbours:
        """Each text's ``k`` nearest examples by exact cosine; equal cosines (to six digits) by index order.

        Terms that no example holds don't count towards a text's length, which
        scales all its cosines alike. ``first``: the texts are the examples from
        this number on, and none is its own neighbour.
        """
        return self._search(vectors.texts, vectors.text, vectors.term, vectors.weights(self.idf).astype(np.float32), k, first)

    def nearest_to_examples(self, first: int, end: int, k: int) -> Neighbours:
        """The same for the examples ``first`` to ``end - 1``, whose vectors are read from the index."""
        own = np.flatnonzero((self.example >= first) & (self.example < end))
        own = own[np.argsort(self.example[own], kind="stable")]
        term = np.searchsorted(self.start, own, side="right") - 1
        return self._search(end - first, self.example[own] - first, term, self.weight[own], k, first)

    def _search(self, texts: int, text: np.ndarray, term: np.ndarray, w: np.ndarray, k: int, first: int | None) -> Neighbours:
        """``text``, ``term``, ``w``: the texts' weights, ordered by text."""
        if not self.examples or not len(text):
            return Neighbours(texts, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        row, matrix, peak = self._blocks()
        often = row[term] >= 0
        wanted = np.zeros((texts, len(peak)), np.float32)
        wanted[text[often], row[term[often]]] = w[often]
        text, term, w = text[~often], term[~often], w[~often]
        n, slots = self.start[term + 1] - self.start[term], matrix.shape[1]
        rare, cuts = np.zeros((texts, slots), np.float32), np.searchsorted(text, np.arange(texts + 1))
        for i in range(texts):   # one text's postings fit the processor's cache
            own = slice(cuts[i], cuts[i + 1])
            post = _ranges(self.start[term[own]], n[own])
            rare[i] = np.bincount(self.example[post], self.weight[post] * np.repeat(w[own], n[own]), minlength=slots)
        blocks = slots // BLOCK
        bound = wanted @ peak + rare.reshape(texts, blocks, BLOCK).max(axis=2)
        cosine = np.zeros_like(rare) if len(peak) else rare   # without frequent terms these are whole already

        def compare(todo: np.ndarray) -> None:
            """Fill in the cosines of the blocks that each text needs. Neighbouring blocks that most texts need go together."""
            share = todo.mean(axis=0) if len(peak) else np.zeros(blocks)
            edge = np.flatnonzero(np.diff(share >= 0.4, prepend=False, append=False)) * BLOCK
            for a, b in zip(edge[::2], edge[1::2]):
                np.add(wanted @ matrix[:, a:b], rare[:, a:b], out=cosine[:, a:b])
            for block in np.flatnonzero((share > 0) & (share < 0.4)):
                these, own = np.flatnonzero(todo[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
                cosine[these, own] = wanted[these] @ matrix[:, own] + rare[these, own]
            if first is not None:
                cosine[np.arange(texts), first + np.arange(texts)] = 0

        # The blocks with the highest bounds give a cosine that the others must be able to reach.
        k = min(k, slots)
        few = min(blocks, -(-k // BLOCK) + 1)
        best = np.argpartition(-bound, few - 1, axis=1)[:, :few]
        done = np.zeros(bound.shape, bool)
        np.put_along_axis(done, best, True, axis=1)
        compare(done)
        seen = np.take_along_axis(cosine.reshape(texts, blocks, BLOCK), best[:, :, None], axis=1).reshape(texts, -1)
        least = np.partition(seen, -k, axis=1)[:, -k] - 2e-6
        compare((bound >= np.maximum(least, 5e-7)[:, None]) & ~done)

        text, example = np.nonzero(cosine >= np.maximum(least, 5e-7)[:, None])
        found = np.rint(cosine[text, example].astype(float) * 1e6).astype(np.int64)
        # Text, falling cosine and example in one number each, which sorts faster than three columns.
        scale = 1 << 21
        ranked = np.sort((text * scale + (scale - 1 - found)) * slots + example)
        text, found, example = ranked // slots // scale, scale - 1 - ranked // slots % scale, ranked % slots
        best = (np.arange(len(text)) - np.searchsorted(text, text) < k) & (found > 0)
        return Neighbours(texts, text[best], example[best], found[best] / 1e6)


def likeness_order(vectors: Terms, idf: np.ndarray, width: int = 64) -> np.ndarray:
    """An order in which like texts share blocks, which makes the blocks' bounds tight.

    The vectors are projected to ``width`` random signs per term and halved along
    their main direction until a block is left.
    """
    sign, w = np.random.default_rng(0), vectors.weights(idf)
    points = np.empty((vectors.texts, width))
    for i in range(width):
        points[:, i] = np.bincount(vectors.text, w * sign.choice((-1.0, 1.0), len(idf))[vectors.term], minlength=vectors.texts)
    out, todo = [], [np.arange(vectors.texts)]
    while todo:
        part = todo.pop()
        if len(part) <= BLOCK:
            out.append(part)
            continue
        own = points[part] - points[part].mean(axis=0)
        main = np.linalg.eigh(own.T @ own)[1][:, -1]
        part = part[np.argsort(own @ main, kind="stable")]
        half = -(-len(part) // (2 * BLOCK)) * BLOCK
        todo += [part[half:], part[:half]]
    return np.concatenate(out) if out else np.zeros(0, np.int64)


@dataclass
class ExampleIndex:
    """The labelled examples, searched by all their terms and by the telling ones."""

    terms: TermTable                      # the telling ones first
    telling: int                          # how many those are
    idf: np.ndarray                       # per term
    ids: list                             # example keys, in index order
    toxic: np.ndarray                     # example labels
    vectors: InitVar[Terms]               # the examples' terms
    neighbours: int = NEIGHBOURS
    curve: np.ndarray = field(default_factory=lambda: np.zeros(4))   # weights of what votes() returns
    alone: float = 0.0                    # log odds without any neighbour

    def __post_init__(self, vectors: Terms):
        self.whole = BlockMaxIndex(vectors, self.idf)
        self.told = BlockMaxIndex(vectors.below(self.telling), self.idf[:self.telling], dense=0)   # few texts hold one

    def margin(self, near: Neighbours, weight: np.ndarray) -> np.ndarray:
        """Per text, the log ratio of the neighbours' votes."""
        toxic = self.toxic[near.example] == 1
        votes = [np.bincount(near.text[of], weight[of], minlength=near.texts) + 0.05 for of in (toxic, ~toxic)]
        return np.log(votes[0] / votes[1])

    def votes_on_examples(self, first: int, end: int) -> tuple[np.ndarray, Neighbours]:
        """:meth:`votes` on the examples ``first`` to ``end - 1`` by all others."""
        return self.votes(*[by.nearest_to_examples(first, end, self.neighbours) for by in (self.whole, self.told)])

    def votes(self, near: Neighbours, told: Neighbours) -> tuple[np.ndarray, Neighbours]:
        """Per text: one, the whole vectors' margin, the telling terms' margin and whether these found none; and the
        nearest examples with their cosines."""
        total = np.bincount(near.text, near.cosine, minlength=near.texts)
        share = near.cosine / np.maximum(total, 1e-9)[near.text]   # whatever the text's length
        return np.column_stack([np.ones(near.texts), self.margin(near, share), self.margin(told, told.cosine),
                                told.counts() == 0]), near

    def calibrate(self, votes: np.ndarray, known: np.ndarray, mass: np.ndarray) -> "ExampleIndex":
        """Fit the curve from votes to probabilities.

        votes: those on each example by all others; known: whether it has neighbours;
        mass: how many labelled texts it stands for.
        """
        odds = lambda of: float(np.log((0.5 + mass[of & (self.toxic == 1)].sum()) / (0.5 + mass[of & (self.toxic == 0)].sum())))
        if len(set(self.toxic.tolist())) < 2:
            self.alone = odds(np.ones(len(self.ids), bool))
            self.curve = np.array([self.alone, 0.0, 0.0, 0.0])
        else:
            self.alone = odds(~known)
            self.curve = _logistic(votes[known], self.toxic[known].astype(float), mass[known])
        return self

    def score(self, texts: Terms) -> tuple[np.ndarray, Neighbours]:
        """Per text the probability that it is toxic; and the texts' nearest examples with cosines."""
        votes, near = self.votes(self.whole.nearest(texts, self.neighbours),
                                 self.told.nearest(texts.below(self.telling), self.neighbours))
        odds = np.where(near.counts() > 0, votes @ self.curve, self.alone)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30))), near


def _logistic(design: np.ndarray, y: np.ndarray, w: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weighted logistic regression of y on the columns of ``design``, by Newton's method."""
    prior = np.array([0.0, 1.0, 1.0, 0.0])
    beta = prior
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (w * (y - p)) - ridge * (beta - prior)
        curve = (design * (w * p * (1 - p))[:, None]).T @ design + ridge * np.eye(4)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return beta


def choose_examples(docs: DataFrame, labels: DataFrame, label: str, key: str, text: str,
                    per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """Up to ``per_class`` labelled texts of each class, picked by a hash of their key, and the class sizes.

    Columns id, text, label. Rows without key or label, or with another label
    than 0 and 1, are left out; a key labelled twice counts with its greater label.
    """
    named = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
             .groupBy(F.col(key).alias("id")).agg(F.max(label).cast("int").alias("label")))
    sizes = {r["label"]: r["count"] for r in named.groupBy("label").count().collect()}
    ids = [named.where(F.col("label") == c).orderBy(F.xxhash64("id"), "id").limit(per_class) for c in (0, 1)]
    picked = F.broadcast(ids[0].unionByName(ids[1]))   # 2 * per_class rows at most
    texts = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    return stored(texts.join(picked, "id"), "examples"), sizes


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
        per_class: int = EXAMPLES_PER_CLASS) -> ExampleIndex:
    """Build the index from a sample of labelled texts (``per_class`` of each class at most).

    Terms are all words and word beginnings of the sample; all of ``docs`` are
    counted for the number of documents that hold them. What reaches the driver is
    bounded by the sample. Without examples of both classes every text scores the
    share of toxic labels.
    """
    examples, sizes = choose_examples(docs, labels, label, key, text, per_class)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        seen = (Counter(), Counter())
        for b in batches:
            for t, y in zip(b.column("text"), b.column("label").to_pylist()):
                seen[y].update({x for w in set(words_of(t.as_py())) for x in terms_of(w)})
        for y in (0, 1):
            if seen[y]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seen[y].keys(), pa.binary()), pa.array([y] * len(seen[y]), pa.int32()),
                     pa.array(seen[y].values(), pa.int64())], ["term", "label", "n"])

    n = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    n0, n1 = n.get(0, 0), n.get(1, 0)
    seen = (examples.mapInArrow(count, "term binary, label int, n bigint").groupBy("term")
            .agg(*[F.sum(F.when(F.col("label") == y, F.col("n")).otherwise(0)).alias(f"n{y}") for y in (0, 1)]).toArrow())
    names, k0, k1 = seen["term"].combine_chunks(), seen["n0"].to_numpy(), seen["n1"].to_numpy()
    odds = np.log((k1 + 0.5) / (n1 - k1 + 0.5)) - np.log((k0 + 0.5) / (n0 - k0 + 0.5))
    share = (k0 + k1) / max(n0 + n1, 1)   # under equal rates in both classes
    error = np.sqrt(share * (1 - share) * (1 / max(n0, 1) + 1 / max(n1, 1)))
    z = np.abs(k1 / max(n1, 1) - k0 / max(n0, 1)) / (error + 1e-9)
    tells = (k0 + k1 >= MIN_TEXTS) & (z >= MIN_Z) & (np.abs(odds) >= MIN_LOG_ODDS) & (min(n0, n1) > 0)
    ranked = pa.table({"told": np.where(tells, z, 0), "term": names})
    names = names.take(pc.sort_indices(ranked, [("told", "descending"), ("term", "ascending")]))
    telling = int(tells.sum())
    terms = TermTable(names.to_pylist())
    shared = docs.sparkSession.sparkContext.broadcast(terms)   # bounded by the sample
    del seen, ranked, names

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        count = TermCounter(shared.value)
        n = np.zeros(len(count.terms), np.int64)
        for b in batches:
            for at in range(0, len(b), 4 * GROUP):   # larger groups look up fewer words
                np.add.at(n, count(b.column(0)[at:at + 4 * GROUP].to_pylist()).term, 1)
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(n[held])], ["term", "n"])

    held = docs.select(text).mapInArrow(holders, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    df = np.ones(len(terms))
    df[held["term"].to_numpy()] = held["n"].to_numpy()
    idf = np.log((docs.count() + 1) / df) + 1

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = TermCounter(shared.value)
        for b in batches:
            for at in range(0, len(b), GROUP):
                part = b.slice(at, GROUP)
                found = count(part.column("text").to_pylist())
                cuts = np.searchsorted(found.text, np.arange(found.texts + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("label"), *[pa.ListArray.from_arrays(cuts, x.astype(np.int32))
                                                                for x in (found.term, found.tf)]], ["id", "label", "term", "tf"])

    kind = examples.schema["id"].dataType.simpleString()
    rows = examples.mapInArrow(vectors, f"id {kind}, label int, term array<int>, tf array<int>").toArrow()
    rows = rows.sort_by([("label", "ascending"), ("id", "ascending")])
    rows = rows.take(likeness_order(_terms_in(rows), idf)).combine_chunks()
    label = rows["label"].to_numpy().astype(np.int8)
    index = ExampleIndex(terms, telling, idf, rows["id"].to_pylist(), label, _terms_in(rows))
    del rows
    votes, known = votes_on_examples(docs.sparkSession, index)
    return index.calibrate(votes, known, np.array([sizes[y] / n[y] for y in label.tolist()]))


def _terms_in(rows: pa.Table) -> Terms:
    text = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["term"]).to_numpy())
    return Terms(len(rows), text, *[pc.list_flatten(rows[c]).to_numpy() for c in ("term", "tf")])


def votes_on_examples(spark: SparkSession, index: ExampleIndex) -> tuple[np.ndarray, np.ndarray]:
    """The votes on each example by all others, and whether it has neighbours. Tasks take the examples group by group."""
    if not index.ids:
        return np.zeros((0, 4)), np.zeros(0, bool)
    # Bounded by the sample. The examples' vectors are read from the index, which names terms by number.
    bare = copy(index)
    bare.terms = bare.ids = None
    examples, shared = len(index.ids), spark.sparkContext.broadcast(bare)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in b.column(0).to_pylist():
                end = min(at + GROUP, examples)
                votes, near = shared.value.votes_on_examples(at, end)
                yield pa.RecordBatch.from_pydict({"at": list(range(at, end)), "votes": votes.tolist(), "known": near.counts() > 0})

    found = (spark.range(0, examples, GROUP).mapInArrow(run, "at bigint, votes array<double>, known boolean")
             .toArrow().sort_by("at").combine_chunks())   # a row per example
    shared.destroy()
    return found["votes"].combine_chunks().flatten().to_numpy().reshape(-1, 4), found["known"].to_numpy()


def _scored(index: ExampleIndex, batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Neighbours]]:
    """The batches in groups, with the scores and nearest examples of the texts in column ``text``."""
    free_worker()
    count = TermCounter(index.terms)
    for b in batches:
        for at in range(0, len(b), GROUP):
            part = b.slice(at, GROUP)
            yield part, *index.score(count(part.column(text).to_pylist()))
    release_unused()


def score(docs: DataFrame, index: ExampleIndex, key: str = "doc_id", text: str = "text",
          evidence: int = 3) -> DataFrame:
    """(key, score, evidence) for every row of ``docs``.

    score: probability of the toxic label, 0 to 1. evidence: the nearest
    examples' keys with their labels and cosines. Null and empty texts, and
    texts that share no term with any example, score the rate of such texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)   # bounded by the sample
    kind, own = docs.schema[key].dataType.simpleString(), pa.array(index.ids[:1] or [0]).type
    label_kind = "string" if pa.types.is_string(own) else "bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        ids, toxic = pa.array(index.ids, own), pa.array(index.toxic, pa.int32())
        for b, scores, near in _scored(index, batches, 1):
            shown = np.arange(len(near.text)) - np.searchsorted(near.text, near.text) < evidence
            which = near.example[shown]
            found = pa.StructArray.from_arrays([ids.take(pa.array(which)), toxic.take(pa.array(which)), pa.array(near.cosine[shown])],
                                               ["id", "label", "cosine"])
            cuts = np.searchsorted(near.text[shown], np.arange(near.texts + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores), pa.ListArray.from_arrays(cuts, found)],
                                             ["id", "score", "evidence"])

    return (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, f"id {kind}, score double, "
                             f"evidence array<struct<id:{label_kind},label:int,cosine:double>>")
            .withColumnRenamed("id", key))


def without_toxic(docs: DataFrame, index: ExampleIndex, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, whose text scores below ``threshold``."""
    shared, at = docs.sparkSession.sparkContext.broadcast(index), docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, scores, _ in _scored(shared.value, batches, at):
            yield b.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
