"""Token ids of a corpus in ORC files: ordered, indexed by text key, read stripe by stripe.

ORC packs the ids with its integer run-length encoding. Row-index statistics and
a Bloom filter on the key let a reader skip stripes that can't hold a text, and
files are split at stripe borders, so one large file is read by many tasks.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.common import kept_in_worker, release_unused, shared_folder

END_ID = 2
ORC_OPTIONS = {"compression": "zstd", "orc.stripe.size": str(16 << 20), "orc.row.index.stride": "1000",
               "orc.bloom.filter.columns": "key", "orc.bloom.filter.fpp": "0.01"}
MEMO_WORDS = 1_200_000
BATCH_TEXTS = 1024


# Byte-level vocabularies spell each byte as one printable character: itself, or the next one from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
SPACE = chr(BYTE_LETTERS[32])


class PieceEncoder:
    """Encodes texts word by word and remembers the words' ids.

    A byte-level BPE tokenizer first cuts a text into pieces and never merges
    across a cut, and a space before a non-space always begins a piece. The ids
    of the parts between such spaces, one after another, are therefore the ids of
    the text, and a frequent word is encoded only once. Texts with white space
    behind a space or with a special token's name are encoded whole, as are all
    texts of another kind of tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark already runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        pre = rules["pre_tokenizer"] or {}
        self.by_word = (rules["normalizer"] is None and pre.get("type") == "ByteLevel"
                        and pre.get("use_regex", True) and not pre.get("add_prefix_space"))
        self.special = [t["content"] for t in rules["added_tokens"]]
        self.model = self.tokenizer.model
        self.line, = self._whole(["\n"])
        self.marks = dict(zip(".,;:!?", self._whole(list(".,;:!?"))))
        self.memo: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end: int | None = None) -> pa.ListArray:
        """Ids of each text, closed by ``end`` if given. No text may be null."""
        parts = pc.split_pattern(texts, " ") if self.by_word else pc.split_pattern(texts, "\0\0none")
        starts = parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
        distinct = parts.flatten().dictionary_encode()
        word, names = distinct.indices.to_numpy().astype(np.int64), distinct.dictionary.to_pylist()
        coded, loose = self._words(names)

        # The first part has no space before it. It stands for its whole text where that can't be cut.
        whole = np.zeros(len(texts), bool)
        if loose:
            inner = np.isin(word, loose)
            inner[starts] = False
            whole = np.add.reduceat(inner, starts, dtype=np.int64) > 0
        for s in self.special:
            whole |= pc.match_substring(texts, s).to_numpy(zero_copy_only=False)
        first = parts.flatten().take(pa.array(starts)).to_pylist()
        for i in np.flatnonzero(whole):
            first[i] = texts[i].as_py()
        lengths = np.diff(np.append(starts, len(word)))
        word[np.repeat(whole, lengths)] = len(names)            # an entry without ids
        word[starts] = len(names) + 1 + np.arange(len(first))

        entries = [*coded, b"", *self._whole(first)]
        ids = np.frombuffer(b"".join(entries), "<u4")
        sizes = np.fromiter(map(len, entries), np.int64, len(entries)) // 4
        begins, n = (np.cumsum(sizes) - sizes)[word], sizes[word]
        ids = ids[np.repeat((begins - (np.cumsum(n) - n)).astype(np.int32), n) + np.arange(n.sum(), dtype=np.int32)]
        ends = np.cumsum(np.add.reduceat(n, starts))
        if end is not None:
            ids, ends = np.insert(ids, ends, end), ends + np.arange(1, len(ends) + 1)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids.astype("<i4")))

    def _words(self, names: list[str]) -> tuple[list[bytes], list[int]]:
        """Ids of words behind a space, new ones being encoded and remembered, and which aren't words.

        An empty name or one that starts with white space belongs to a longer run
        of white space, which can't be cut.
        """
        if len(self.memo) > MEMO_WORDS:   # long words are rare, so they make room first
            self.memo = {w: i for w, i in self.memo.items() if len(w) <= 7}
            if len(self.memo) > MEMO_WORDS // 2:
                self.memo = {}
        found = list(map(self.memo.get, names))
        if None not in found:
            return found, []
        missing = [i for i, f in enumerate(found) if f is None]
        loose = [i for i in missing if not names[i] or names[i][0].isspace()]
        for i in loose:
            found[i] = b""
        new = [i for i in missing if found[i] is None]
        for i, coded in zip(new, self._learn([names[i] for i in new])):
            found[i] = coded
        return found, loose

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str, space: str = SPACE) -> bytes | None:
        """Ids of a word of letters, with or without a mark behind it; None for any other.

        Such a word is a single piece (and the mark another), so the tokenizer's
        model gets it directly.
        """
        mark = self.marks.get(word[-1:])
        stem = word if mark is None else word[:-1]
        if not stem.isalpha():
            return None
        if not stem.isascii():
            stem = stem.encode().decode("latin-1").translate(BYTE_LETTERS)
        ids = array("I", [t.id for t in self.model.tokenize(space + stem)]).tobytes()
        return ids if mark is None else ids + mark

    def _learn(self, words: list[str]) -> list[bytes]:
        """Encode new words behind a space."""
        out = [self._letters(w) for w in words]
        for i, w in enumerate(words):
            if out[i] is None and w.count("\n") == 1:   # the last word of a line and the first of the next
                last, first = w.split("\n")
                if (a := self._letters(last)) and (b := self._letters(first, "")):
                    out[i] = a + self.line + b
        other = [i for i, o in enumerate(out) if o is None]
        for i, ids in zip(other, self._whole([" " + words[i] for i in other])):
            out[i] = ids
        self.memo.update(zip(words, out))
        return out


def worker_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks that a worker process runs, until another job needs its memory."""
    return kept_in_worker(("encoder", path), lambda: PieceEncoder(path))


def write_tokens(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text",
                 end_id: int = END_ID, files: int | None = None) -> None:
    """Write each row's token ids to ORC files under ``path``, in ascending order of ``key``.

    Columns: key, part (number of the file in key order), first (ids in the part
    before this text), n (its ids), ids (closed by ``end_id``). ``tokenizer`` is the path of a
    tokenizers JSON file that every executor can read. Null texts are empty; null
    keys come first; rows with equal keys stand in the order of their text. No
    rows give a readable table without rows.
    """
    files = files or max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = worker_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for b in batches:
            for at in range(0, b.num_rows, BATCH_TEXTS):
                rows = b.slice(at, BATCH_TEXTS)
                ids = encoder.encode(rows.column(1), end_id)
                cuts = ids.offsets.to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(first + cuts[:-1]),
                     pa.array(np.diff(cuts)), ids], ["key", "part", "first", "n", "ids"])
                first += int(cuts[-1])
        release_unused()

    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    (rows.repartitionByRange(files, "key").sortWithinPartitions("key", "text")
     .mapInArrow(run, f"key {kind}, part int, first bigint, n bigint, ids array<int>")
     .write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str, keys: list | None = None) -> DataFrame:
    """The stored rows; with ``keys`` only those texts, skipping stripes by statistics and Bloom filters."""
    rows = spark.read.orc(path)
    return rows if keys is None else rows.where(F.col("key").isin(keys))


def locate(tokens: DataFrame) -> DataFrame:
    """(key, start, n_tokens, ids_crc32) per stored text; start: ids of all texts before it in the corpus.

    Parts are in key order, so a text's start is its place in its part behind the
    sum of the earlier parts, a table of one row per file.
    """
    kind = tokens.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column("ids")
            cuts = ids.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(raw[4 * s:4 * e]) for s, e in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [b.column("key"), b.column("part"), b.column("first"), pa.array(np.diff(cuts), pa.int64()),
                 pa.array(sums, pa.int64())], ["key", "part", "first", "n_tokens", "ids_crc32"])

    rows = tokens.select("key", "part", "first", "ids").mapInArrow(
        run, f"key {kind}, part int, first bigint, n_tokens bigint, ids_crc32 bigint")
    parts = (tokens.groupBy("part").agg(F.max(F.col("first") + F.col("n")).alias("length"))
             .withColumn("before", F.sum("length").over(Window.orderBy("part")) - F.col("length")))
    return (rows.join(F.broadcast(parts), "part")   # one row per file
            .select("key", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))


def tokenized(docs: DataFrame, tokenizer: str, path: str | None = None, **options) -> DataFrame:
    """Write ``docs`` with :func:`write_tokens` (to new shared storage unless a path is given) and read them back."""
    path = path or shared_folder(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer, **options)
    return read_tokens(docs.sparkSession, path)
