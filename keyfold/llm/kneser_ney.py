"""Interpolated modified Kneser-Ney word-pair model, counted in Spark, read from memory-mapped files.

Tasks count word pairs of their texts and send them, packed in arrays, to the
shard that their first word names. A shard merges its pairs and writes them as
sorted 40-bit hashes with their counts; a second exchange gathers per word how often it
occurs, in how many contexts, and what follows it. Scoring tasks map these files
into memory, so the operating system shares and pages them, and look up sorted
hashes. The model grows with the corpus; no part of it passes through the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import shared_folder

START, END = b" start", b" end"    # no word holds a space
BATCH_TOKENS = 2_000_000           # tokens counted or scored at once by a task
SHARD_BYTES = 16 << 20             # text per shard of the model
SPREAD = 4                         # shards over which one word's followers are spread

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.dtype([("word", "<u8"), ("count", "<u8"), ("contexts", "<u4"), ("followers", "<u4", 3), ("total", "<u8")])


def hashed(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


class Batch:
    """Texts as arrays: each token's local code and that of the token before it."""

    def __init__(self):
        self.codes: dict[bytes, int] = {START: 0, END: 1}
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: str | None) -> None:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        codes, known = self.codes, self.codes.get
        own = [known(w) for w in words]
        if None in own:
            for i, c in enumerate(own):
                if c is None:
                    own[i] = codes.setdefault(words[i], len(codes))
        own.append(1)
        self.parts.append(np.array(own, np.int64))
        self.size += len(own)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash per code, code per token, code of the token before, first token of each text."""
        starts = np.concatenate(([0], np.cumsum([len(p) for p in self.parts])[:-1])).astype(np.int64)
        token = np.concatenate(self.parts)
        before = np.concatenate(([0], token[:-1]))
        before[starts] = 0
        return hashed(list(self.codes)), token, before, starts


def _pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first * _MULTIPLIER + second


def _shard(first: np.ndarray, second: np.ndarray, shards: int) -> np.ndarray:
    spread = (second % np.uint64(SPREAD)) * np.uint64(shards // SPREAD + 1)
    return ((first >> np.uint64(20)) + spread) % np.uint64(shards)


def _packed(slot: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, list[bytes]]]:
    """Rows grouped by slot, the order within a slot kept; each column as bytes."""
    order = np.argsort(slot, kind="stable")
    slot, columns = slot[order], [c[order] for c in columns]
    cuts = np.concatenate(([0], np.flatnonzero(slot[1:] != slot[:-1]) + 1, [len(slot)]))
    for s, e in zip(cuts, cuts[1:]):
        if e > s:
            yield int(slot[s]), [c[s:e].tobytes() for c in columns]


def _summed(key: np.ndarray, values: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys in order, a row of each, and the sums of their values."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    starts = np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1))
    return key[starts], order[starts], [np.add.reduceat(v[order], starts) for v in values]


def _short(n: np.ndarray) -> np.ndarray:
    """Counts in 24 bits: exact below 2**23, above as a logarithm good to five digits."""
    large = np.round(np.log2(np.maximum(n, 1).astype(float)) * 2**17).astype(np.uint64) | np.uint64(1 << 23)
    return np.where(n < 1 << 23, n.astype(np.uint64), large)


def _long(short: np.ndarray) -> np.ndarray:
    return np.where(short < 1 << 23, short, np.exp2((short & np.uint64((1 << 23) - 1)) / 2**17))


@dataclass
class Model:
    """Where the model's shards lie, and its totals."""

    path: str
    shards: int
    tokens: int
    words: int
    pairs: int
    pair_discounts: tuple[float, float, float]
    word_discounts: tuple[float, float, float]
    word_levels: tuple[int, int, int]      # words with one, two, more contexts


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from the numbers of counts 1 to 4."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    raw = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] and n[k] else k * 0.5 for k in (1, 2, 3)]
    return tuple(float(min(max(d, 0.05), k - 0.05)) for k, d in zip((1, 2, 3), raw))


def _write(path: str, name: str, data: bytes) -> None:
    """Write a whole file under its final name; a repeated task replaces it with the same bytes."""
    store, root = fs.FileSystem.from_uri(path)
    draft = f"{root}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        out.write(data)
    store.move(draft, f"{root}/{name}")


@lru_cache(maxsize=4096)
def _mapped(path: str, name: str) -> np.ndarray:
    """A shard's bytes: mapped into memory from a mounted file system, read from any other."""
    store, root = fs.FileSystem.from_uri(path)
    if store.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
        return np.zeros(0, np.uint8)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{root}/{name}", np.uint8, "r")
    with store.open_input_file(f"{root}/{name}") as file:
        return np.frombuffer(file.read(), np.uint8)


def train(texts: DataFrame, text: str = "text", path: str | None = None, shard_bytes: int = SHARD_BYTES) -> Model:
    """Count all of ``texts`` and write the model under ``path`` (new shared storage by default).

    Words are cut at ASCII white space with A-Z lower-cased, and every text is
    closed by an end token. Null texts count as empty, repeated rows count each
    time. ``path`` must be storage that all executors reach.
    """
    path = path or shared_folder(texts.sparkSession, "kneser-ney")
    store, root = fs.FileSystem.from_uri(path)
    store.create_dir(root, recursive=True)
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(1, -(-size // shard_bytes))
    row = "slot int, kind int, a binary, b binary, c binary"
    names = ["slot", "kind", "a", "b", "c"]

    def table(rows: list[tuple]) -> pa.Table:
        types = [pa.int32(), pa.int32(), *[pa.binary()] * 3]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names=names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Batch()
        for b in batches:
            for t in b.column(0):
                held.add(t.as_py())
                if held.size >= BATCH_TOKENS:
                    yield from table(list(pairs(held))).to_batches()
                    held = Batch()
        if held.size:
            yield from table(list(pairs(held))).to_batches()

    def pairs(held: Batch) -> Iterator[tuple]:
        names, token, before, _ = held.arrays()
        pair, n = np.unique(before * len(names) + token, return_counts=True)   # by first word, so its hashes repeat
        first, second = names[pair // len(names)], names[pair % len(names)]
        for slot, data in _packed(_shard(first, second, shards), [first, second, n.astype("<u4")]):
            yield slot, 0, *data

    def merge(group: pa.Table) -> pa.Table:
        """One shard's pairs: write them, and pass on what they say about their words."""
        slot = group.column("slot")[0].as_py()
        first, second, n = (np.frombuffer(b"".join(group.column(c).to_pylist()), t)
                            for c, t in (("a", "<u8"), ("b", "<u8"), ("c", "<u4")))
        key, row, (n,) = _summed(_pair_key(first, second), [n.astype(np.uint64)])
        first, second = first[row], second[row]
        _write(path, f"pairs-{slot}", (key >> np.uint64(24) << np.uint64(24) | _short(n)).tobytes())
        rows = [(-1, 2, np.array([(n == k).sum() for k in (1, 2, 3, 4)], "<i8").tobytes(), None, None)]
        word, _, (count, contexts) = _summed(second, [n, np.ones(len(n), np.uint32)])
        rows += [(s, 0, *data) for s, data in _packed(word % np.uint64(shards), [word, count.astype("<u8"), contexts.astype("<u4")])]
        word, _, (total, one, two, more) = _summed(first, [n, *(x.astype(np.uint32) for x in (n == 1, n == 2, n > 2))])
        rows += [(s, 1, *data) for s, data in _packed(word % np.uint64(shards), [
            word, total.astype("<u8"), np.stack([one, two, more], axis=1).astype("<u4")])]
        return table(rows)

    def finish(group: pa.Table) -> pa.Table:
        """One shard's words: write their records and return its totals."""
        slot, kind = group.column("slot")[0].as_py(), np.array(group.column("kind"))
        data = [group.column(c).to_pylist() for c in ("a", "b", "c")]
        if slot < 0:
            sums = np.sum([np.frombuffer(a, "<i8") for a in data[0]], axis=0)
            return pa.table([[slot], [sums.tolist()]], names=["slot", "sums"])
        part = lambda k, c, t: np.frombuffer(b"".join(x for x, y in zip(data[c], kind) if y == k), t)
        own, led = part(0, 0, "<u8"), part(1, 0, "<u8")
        records = np.zeros(len(own) + len(led), _WORD)
        records["word"] = np.concatenate([own, led])
        records["count"][:len(own)], records["contexts"][:len(own)] = part(0, 1, "<u8"), part(0, 2, "<u4")
        records["total"][len(own):], records["followers"][len(own):] = part(1, 1, "<u8"), part(1, 2, "<u4").reshape(-1, 3)
        fields = ["count", "contexts", "followers", "total"]
        word, _, sums = _summed(records["word"], [records[f] for f in fields])
        merged = np.zeros(len(word), _WORD)
        merged["word"] = word
        for f, v in zip(fields, sums):
            merged[f] = v
        _write(path, f"words-{slot}", merged.tobytes())
        n = merged["contexts"]
        sums = [merged["count"].sum(), (merged["count"] > 0).sum(), n.sum(dtype=np.int64), *((n == k).sum() for k in (1, 2, 3, 4)), (n > 2).sum()]
        return pa.table([[slot], [[int(x) for x in sums]]], names=["slot", "sums"])

    done = (texts.select(text).mapInArrow(count, row).groupBy("slot").applyInArrow(merge, row)
            .groupBy("slot").applyInArrow(finish, "slot bigint, sums array<bigint>")
            .select((F.col("slot") < 0).alias("pairs"), F.posexplode("sums").alias("i", "n"))
            .groupBy("pairs", "i").agg(F.sum("n").alias("n")).collect())
    n = {(r["pairs"], r["i"]): r["n"] for r in done}
    get = lambda pairs, *at: [n.get((pairs, i), 0) for i in at]
    return Model(path, shards, *get(False, 0, 1, 2), _discounts(get(True, 0, 1, 2, 3)), _discounts(get(False, 3, 4, 5, 6)),
                 tuple(get(False, 3, 4, 7)))


class Scorer:
    """Looks a batch's words and pairs up in the mapped shards."""

    def __init__(self, model: Model):
        self.model = model

    def words(self, names: np.ndarray) -> np.ndarray:
        """The record of each hashed word; zeros for unknown words."""
        out, shard = np.zeros(len(names), _WORD), names % np.uint64(self.model.shards)
        for s, at in _members(shard):
            known = _mapped(self.model.path, f"words-{s}").view(_WORD)
            if len(known):
                where = np.minimum(np.searchsorted(known["word"], names[at]), len(known) - 1)
                found = known["word"][where] == names[at]
                out[at[found]] = known[where[found]]
        return out

    def pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How often each pair of hashed words was counted."""
        key = _pair_key(first, second) >> np.uint64(24) << np.uint64(24)
        out = np.zeros(len(key))
        order = np.argsort(key)   # neighbouring lookups share pages
        for s, at in _members(_shard(first, second, self.model.shards)[order]):
            at = order[at]
            known = _mapped(self.model.path, f"pairs-{s}").view("<u8")
            if len(known):
                found = known[np.minimum(np.searchsorted(known, key[at]), len(known) - 1)]
                out[at] = np.where(found >> np.uint64(24) << np.uint64(24) == key[at], _long(found & np.uint64((1 << 24) - 1)), 0)
        return out

    def __call__(self, held: Batch) -> list[np.ndarray]:
        """Per text: tokens, known tokens, log10 probability by add-one word counts, and by the model."""
        m = self.model
        names, token, before, starts = held.arrays()
        record = self.words(names)
        count = record["count"].astype(float)
        base = np.log10((count + 1) / (m.tokens + m.words + 1))
        contexts, total = record["contexts"].astype(float), record["total"].astype(float)
        level = lambda n, d: np.where(n > 2, d[2], np.where(n > 1, d[1], np.where(n > 0, d[0], 0)))
        spare = np.dot(m.word_discounts, m.word_levels) / m.pairs if m.pairs else 1.0
        single = (contexts - level(contexts, m.word_discounts)) / max(m.pairs, 1) + spare / (m.words + 1)
        backoff = np.where(total > 0, record["followers"] @ np.array(m.pair_discounts) / np.maximum(total, 1), 1.0)
        pair, where = np.unique(before * len(names) + token, return_inverse=True)
        first, second = pair // len(names), pair % len(names)
        n = self.pairs(names[first], names[second])
        n = np.minimum(n, total[first])   # a pair isn't more frequent than its first word
        score = np.log10((n - level(n, m.pair_discounts)) / np.maximum(total[first], 1) + backoff[first] * single[second])
        add = lambda x: np.add.reduceat(x, starts)
        return [np.diff(np.append(starts, len(token))), add((count > 0).astype(np.int64)[token]), add(base[token]), add(score[where])]


def _members(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, its rows in their order)."""
    order = np.argsort(shard, kind="stable")
    ordered = shard[order]
    cuts = np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]))
    for s, e in zip(cuts, cuts[1:]):
        if e > s:
            yield int(ordered[s]), order[s:e]


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, base_score, score, perplexity) for every row of ``docs``.

    Scores are log10 probabilities of the whole text with its end token:
    base_score by add-one word counts, score by the model. Null texts are empty
    and score their end token. A model of no texts gives every text probability 1.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, held, ids = Scorer(model), Batch(), []
        for b in batches:
            for k, t in zip(b.column(0), b.column(1)):
                held.add(t.as_py())
                ids.append(k)
                if held.size >= BATCH_TOKENS:
                    yield rows(scorer, held, ids, b.column(0).type)
                    held, ids = Batch(), []
        if ids:
            yield rows(scorer, held, ids, b.column(0).type)

    def rows(scorer: Scorer, held: Batch, ids: list, kind: pa.DataType) -> pa.RecordBatch:
        found = scorer(held)
        return pa.RecordBatch.from_arrays([pa.array([i.as_py() for i in ids], kind), *map(pa.array, found)],
                                          ["id", "n_tokens", "n_known", "base_score", "score"])

    return (docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
            .mapInArrow(run, f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))).withColumnRenamed("id", key))
