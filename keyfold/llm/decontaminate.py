"""Benchmark passages in training text, found through a positional inverted index.

The index is stored as segments: one row holds the postings of a bounded number
of words, so segments are built and searched independently, wherever their rows
lie. A phrase is looked up from its rarest term: that term's positions, moved
back by its place in the phrase, are the candidate starts, and the lists of the
next rarer terms cut them down until only whole occurrences remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import free_worker, stored
from keyfold.llm.toxicity import words_of

WINDOW = 10
SEGMENT_WORDS = 1 << 19      # words per segment (a longer text has a segment of its own)
QUERY_WORDS = 1 << 20        # benchmark words looked up in one pass over the index

_SEGMENT = "docs array<{kind}>, starts binary, lengths binary, terms array<binary>, counts binary, places binary"


# --- index --------------------------------------------------------------------

def build_index(docs: DataFrame, vocabulary: set[bytes] | None = None, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Store the positional postings of ``docs``; one row per segment.

    ``vocabulary`` limits the postings to the terms that will be looked up; None
    keeps all. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lower-cased. Rows without words are in the index with length 0.
    """
    kind = docs.schema[key].dataType.simpleString()
    known = docs.sparkSession.sparkContext.broadcast(None if vocabulary is None else
                                                     {w: i for i, w in enumerate(sorted(vocabulary))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        codes = known.value
        ids, lengths, parts, size = [], [], [], 0
        names: dict[bytes, int] = {}
        for b in batches:
            for k, t in zip(b.column(0), b.column(1)):
                words = words_of(t.as_py())
                if ids and size + len(words) > SEGMENT_WORDS:
                    yield _segment(ids, b.column(0).type, lengths, parts, codes or names)
                    ids, lengths, parts, size, names = [], [], [], 0, {}
                if codes is None:
                    own = [names.setdefault(w, len(names)) for w in words]
                else:
                    own = [codes.get(w, -1) for w in words]
                ids.append(k.as_py())
                lengths.append(len(words))
                parts.append(np.array(own, np.int32))
                size += len(words) + 1
        if ids:
            yield _segment(ids, b.column(0).type, lengths, parts, codes or names)

    return stored(docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
                  .mapInArrow(run, _SEGMENT.format(kind=kind)), "postings")


def _segment(ids: list, kind: pa.DataType, lengths: list[int], parts: list[np.ndarray],
             codes: dict[bytes, int]) -> pa.RecordBatch:
    """Postings by term, then position; texts lie one empty place apart."""
    n = np.array(lengths, np.int64)
    starts = np.concatenate(([0], np.cumsum(n + 1)[:-1]))
    places = np.concatenate([s + np.flatnonzero(p >= 0) for s, p in zip(starts, parts)])
    own = np.concatenate([p[p >= 0] for p in parts])
    order = np.argsort(own, kind="stable")
    found, counts = np.unique(own, return_counts=True)
    names = list(codes)
    return pa.RecordBatch.from_arrays(
        [pa.array([ids], pa.list_(kind)), *(pa.array([x.tobytes()], pa.binary()) for x in (starts, n)),
         pa.array([[names[c] for c in found]], pa.list_(pa.binary())), pa.array([counts.astype("<i8").tobytes()], pa.binary()),
         pa.array([places[order].astype("<i8").tobytes()], pa.binary())],
        ["docs", "starts", "lengths", "terms", "counts", "places"])


class Postings:
    """One segment's postings under the codes of a query's terms."""

    def __init__(self, terms: list[bytes], counts: bytes, places: bytes, codes: dict[bytes, int], size: int):
        n = np.frombuffer(counts, np.int64)
        own = np.array([codes.get(t, -1) for t in terms], np.int64)
        keep = np.repeat(own >= 0, n)
        self.size = size + 1
        keys = np.repeat(own, n)[keep] * self.size + np.frombuffer(places, np.int64)[keep]
        self.keys = np.sort(keys)
        self.first = np.searchsorted(self.keys, np.arange(len(codes) + 1) * self.size)

    def has(self, term: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether each term stands at each place."""
        if not len(self.keys):
            return np.zeros(len(term), bool)
        inside = (place >= 0) & (place < self.size)
        want = term * self.size + np.where(inside, place, 0)
        at = np.minimum(np.searchsorted(self.keys, want), len(self.keys) - 1)
        return inside & (self.keys[at] == want)

    def places(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places of each term, with the number of the term in the argument."""
        first, n = self.first[term], self.first[term + 1] - self.first[term]
        owner = np.repeat(np.arange(len(term)), n)
        at = np.repeat(first - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
        return owner, self.keys[at] % self.size


# --- queries ------------------------------------------------------------------

class Phrases:
    """Distinct phrases of a set of items, ready to be looked up from their rarest terms."""

    def __init__(self, items: list[tuple[object, str]], window: int, rarity: dict[bytes, int] | None = None):
        self.codes: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        self.ids = [k for k, _ in items]
        for i, (_, text) in enumerate(items):
            own = [self.codes.setdefault(w, len(self.codes)) for w in words_of(text)]
            for at in range(max(1, len(own) - window + 1) if own else 0):
                owners.setdefault(tuple(own[at:at + window]), set()).add(i)
        self.owners = [sorted(o) for o in owners.values()]
        self.length = np.array([len(p) for p in owners], np.int64)
        self.terms = np.full((len(owners), window), -1, np.int64)
        for i, p in enumerate(owners):
            self.terms[i, :len(p)] = p
        self.rank(rarity or {})

    def rank(self, counts: dict[bytes, int]) -> "Phrases":
        """Order each phrase's places by how rare their terms are in the whole index."""
        often = np.array([counts.get(t, 0) for t in self.codes] + [np.iinfo(np.int64).max], np.int64)
        self.order = np.argsort(often[self.terms], axis=1, kind="stable")
        return self

    def find(self, postings: Postings, chunk: int = 4096) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(phrase, start) of every exact occurrence."""
        for low in range(0, len(self.terms), chunk):
            rows = np.arange(low, min(len(self.terms), low + chunk))
            rarest = self.order[rows, 0]
            owner, place = postings.places(self.terms[rows, rarest])
            phrase, start = rows[owner], place - rarest[owner]
            for turn in range(1, self.terms.shape[1]):
                if not len(phrase):
                    break
                offset = self.order[phrase, turn]
                term = self.terms[phrase, offset]
                keep = (term < 0) | postings.has(np.maximum(term, 0), start + offset)
                phrase, start = phrase[keep], start[keep]
            if len(phrase):
                yield phrase, start


def phrase_matches(index: DataFrame, items: list[tuple[object, str]], item_type: str, window: int = WINDOW) -> DataFrame:
    """Exact phrase occurrences per text: (id, n_words, spans, items) for every text of the index.

    A phrase is ``window`` consecutive words of an item, or all words of a
    shorter one. spans: merged (first, end) word ranges inside any occurrence;
    items: keys of the items with an occurring phrase, each once.
    """
    spark = index.sparkSession
    kind = index.schema["docs"].dataType.elementType.simpleString()
    phrases = Phrases(items, window)
    # Arrow tables, unlike lists of rows, need no Python workers of their own.
    terms = spark.createDataFrame(pa.table({"term": pa.array(list(phrases.codes), pa.binary())}), "term binary")
    counts = (index.select(F.posexplode("terms").alias("i", "term"), "counts")
              .select("term", F.conv(F.hex(F.reverse(F.expr("substring(counts, i * 8 + 1, 8)"))), 16, 10).cast("long").alias("n"))
              .join(F.broadcast(terms), "term").groupBy("term").agg(F.sum("n").alias("n")).collect())
    shared = spark.sparkContext.broadcast(phrases.rank({bytes(r["term"]): r["n"] for r in counts}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        spans_type = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for b in batches:
            for r in range(b.num_rows):
                ids = b.column("docs")[r].values
                starts, lengths = (np.frombuffer(b.column(c)[r].as_py(), np.int64) for c in ("starts", "lengths"))
                postings = Postings(b.column("terms")[r].as_py(), b.column("counts")[r].as_py(),
                                    b.column("places")[r].as_py(), phrases.codes, int(starts[-1] + lengths[-1]))
                edge = np.zeros(postings.size + 1, np.int64)
                hit: dict[int, set] = {}
                for phrase, start in phrases.find(postings):
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + phrases.length[phrase], -1)
                    doc = np.searchsorted(starts, start, side="right") - 1
                    for d, p in set(zip(doc.tolist(), phrase.tolist())):
                        hit.setdefault(d, set()).update(phrases.owners[p])
                inside = np.concatenate(([0], (np.cumsum(edge) > 0).astype(np.int8), [0]))
                first, end = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
                spans: dict[int, list] = {}
                for d, s, e in zip((np.searchsorted(starts, first, side="right") - 1).tolist(), first, end):
                    spans.setdefault(d, []).append({"first": int(s - starts[d]), "end": int(e - starts[d])})
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(lengths), pa.array([spans.get(d, []) for d in range(len(ids))], spans_type),
                     pa.array([sorted(hit.get(d, ())) for d in range(len(ids))], pa.list_(pa.int64()))],
                    ["id", "n_words", "spans", "found"])

    found = index.mapInArrow(run, f"id {kind}, n_words bigint, spans array<struct<first:bigint,end:bigint>>, found array<bigint>")
    names = spark.createDataFrame(pa.table({"names": [phrases.ids]}), f"names array<{item_type}>")
    return (found.crossJoin(F.broadcast(names))   # one row: the keys of this pass's items
            .select("id", "n_words", "spans",
                    F.array_distinct(F.transform("found", lambda i: F.get("names", i.cast("int")))).alias("items")))


def proximity_matches(index: DataFrame, terms: list[str], within: int) -> DataFrame:
    """Places where all ``terms`` lie within ``within`` consecutive words: (id, first, end), word ranges.

    Each range is as short as possible for its last word; ranges may overlap.
    """
    kind = index.schema["docs"].dataType.elementType.simpleString()
    codes = {w: i for i, w in enumerate(dict.fromkeys(w for t in terms for w in words_of(t)))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in range(b.num_rows):
                starts, lengths = (np.frombuffer(b.column(c)[r].as_py(), np.int64) for c in ("starts", "lengths"))
                postings = Postings(b.column("terms")[r].as_py(), b.column("counts")[r].as_py(),
                                    b.column("places")[r].as_py(), codes, int(starts[-1] + lengths[-1]))
                term, place = postings.places(np.arange(len(codes)))
                order = np.argsort(place)
                rows, last, doc = [], {}, -1
                for t, p in zip(term[order].tolist(), place[order].tolist()):
                    own = int(np.searchsorted(starts, p, side="right")) - 1
                    if own != doc:
                        last, doc = {}, own
                    last[t] = p
                    if len(last) == len(codes) and p - min(last.values()) < within:
                        rows.append((doc, min(last.values()) - int(starts[doc]), p + 1 - int(starts[doc])))
                if rows:
                    doc_at, first, end = zip(*rows)
                    yield pa.RecordBatch.from_arrays([b.column("docs")[r].values.take(pa.array(doc_at)), pa.array(first), pa.array(end)],
                                                     ["id", "first", "end"])

    return index.mapInArrow(run, f"id {kind}, first bigint, end bigint")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, key: str = "doc_id",
                  text: str = "text", item_key: str = "item_id", item_text: str = "text",
                  query_words: int = QUERY_WORDS) -> DataFrame:
    """(key, n_words, n_hit, items) per row of ``docs``: words inside benchmark phrases, and whose they are.

    Every row comes back, those with null or empty texts with zeros. A benchmark
    of more than ``query_words`` words is looked up in several passes over one
    index, so what is sent to the workers stays bounded. Items with null text
    match nothing; phrases of an item with a null key count as hits, but it isn't
    listed. Repeated document keys keep their rows.
    """
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    item_type = benchmark.schema[item_key].dataType.simpleString()
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where(F.col("text").isNotNull())
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0   # at least twice the number of words
    passes = max(1, -(-total // (2 * query_words)))
    block = F.pmod(F.xxhash64("item", "text"), F.lit(passes))
    row = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    if passes == 1:
        chosen = [(r["item"], r["text"]) for r in items.collect()]
        index = build_index(docs, {w for _, t in chosen for w in words_of(t)}, key, text)
        found = phrase_matches(index, chosen, item_type, window).select("id", "n_words", "spans", "items")
    else:
        named = stored(row, "texts")
        index = build_index(named.select("row", "text"), None, "row", "text")
        parts = [phrase_matches(index, [(r["item"], r["text"]) for r in items.where(block == i).collect()], item_type, window)
                 for i in range(passes)]
        every = parts[0]
        for p in parts[1:]:
            every = every.unionByName(p)
        merged = (every.groupBy(F.col("id").alias("row"))
                  .agg(F.max("n_words").alias("n_words"),
                       _merge(F.flatten(F.collect_list("spans"))).alias("spans"),
                       F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")))
        found = merged.join(named.select("row", "id"), "row").select("id", "n_words", "spans", "items")
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(F.col("id").cast(kind).alias(key), "n_words", hits.alias("n_hit"),
                        F.array_compact("items").alias("items"))


def _merge(spans: F.Column) -> F.Column:
    """Union of (first, end) ranges, as ranges that don't overlap."""
    none = F.array().cast("array<struct<first:bigint,end:bigint>>")

    def add(done, s):
        last = F.element_at(done, -1)
        joined = F.concat(F.slice(done, 1, F.size(done) - 1),
                          F.array(F.struct(last["first"].alias("first"), F.greatest(last["end"], s["end"]).alias("end"))))
        return F.when(F.size(done) == 0, F.array(s)).when(s["first"] <= F.get(done, F.size(done) - 1)["end"], joined) \
            .otherwise(F.concat(done, F.array(s)))

    return F.aggregate(F.array_sort(spans), none, add)
