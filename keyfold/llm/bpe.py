"""Byte-level BPE: texts to token ids and back, every distinct word encoded once.

Texts are cut into words, and blocks of texts name their distinct words and where
each stands. The words of all blocks meet by hash and are encoded there once
each; their ids go back to the blocks, where the texts' ids are put together by
position. Words and places travel in packed lists, since rows of single words
would take several times the space.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How a text is split before its parts are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern always splits before a space that something other than white space follows.
WORD_START = re.compile(r"(?= \S)")
# Characters whose distinct words are listed together; a longer text has a list of its own.
BLOCK_CHARS = 1 << 23
# Texts that are decoded before they are handed on.
DECODED_TEXTS = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file with lines of base64 bytes and a number."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class WordEncoder:
    """Ids of single words: each match of :data:`PATTERN` is merged by itself."""

    def __init__(self, path: str):
        import regex
        import tiktoken

        self.split = regex.compile(PATTERN).findall
        # Words come split already; the library's own matching would fail on long runs of white space.
        self.merge = tiktoken.Encoding(path, pat_str=r"(?s).+", mergeable_ranks=read_ranks(path), special_tokens={}).encode_ordinary

    def __call__(self, word: str) -> list[int]:
        return [i for part in self.split(word) for i in self.merge(part)]


@lru_cache(maxsize=1)
def worker_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(path)


@lru_cache(maxsize=1)
def token_table(path: str) -> np.ndarray:
    """The bytes of every token by id; ids without a token have none, like the last entry."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    table = np.empty(max(tokens) + 2, object)
    table[:] = [tokens.get(i, b"") for i in range(len(table))]
    return table


def encode(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids) for each row: the token ids of its text, packed as in token files (little-endian 32-bit integers).

    ``ranks`` is the path of a rank file that every executor can read. ``docs`` is
    read twice, once for its words and once for their places, and must give the same rows in the
    same order, as stored tables do; otherwise the job fails. Null and
    empty texts have no ids. Rows with equal keys or texts each have a row, null
    keys too; other columns are left out. No rows give an empty table.
    """
    kind = docs.schema[key].dataType.simpleString()
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_word_lists(name, texts, shares) for name, texts in _blocks(batches))

    def list_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_place_lists(name, texts, shares) for name, texts in _blocks(batches))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(ranks)
        share, known = None, {}
        for b in batches:
            for i in range(b.num_rows):
                home, at, first, lengths, text = (c[i].as_py() for c in b.columns)
                if at != share:   # the next share has none of the words so far
                    share, known = at, {}
                words = _split(text, _unpacked(lengths))
                for w in set(words).difference(known):
                    known[w] = np.array(encoder(w.decode()), np.int32).tobytes()
                ids = [known[w] for w in words]
                yield pa.RecordBatch.from_pydict({
                    "home": [home], "first": pa.array([first], pa.int32()),
                    "sizes": [_packed(np.fromiter(map(len, ids), np.int32, len(ids)) // 4)], "ids": [_packed(np.frombuffer(b"".join(ids), np.int32))]})

    encoded = (rows.mapInArrow(list_words, "home string, share int, first int, lengths binary, words binary")
               .repartition("share").sortWithinPartitions("share")
               .mapInArrow(encode_words, "home string, first int, sizes binary, ids binary"))
    texts = rows.mapInArrow(list_places, f"block string, keys array<{kind}>, lengths binary, places binary")
    return (texts.groupBy("block").cogroup(encoded.groupBy("home"))
            .applyInArrow(_put_together, f"key {kind}, ids binary").withColumnRenamed("key", key))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Texts that list their distinct words together, with a name for each such block."""
    part, number = TaskContext.get().partitionId(), 0
    for b in batches:
        chars = np.cumsum(pc.utf8_length(b.column(1)).to_numpy().astype(np.int64))
        for at in np.split(np.arange(b.num_rows), np.flatnonzero(np.diff(chars // BLOCK_CHARS)) + 1):
            if len(at):
                yield f"{part}-{number}", b.slice(at[0], len(at))
                number += 1


class Listed(NamedTuple):
    """Distinct words ordered by ``share``, the part of all words that one task encodes, and each text's words as places in that list."""

    words: list[bytes]
    share: np.ndarray
    places: list[np.ndarray]
    mark: int


def _listed(texts: pa.Array, shares: int) -> Listed:
    found: defaultdict[str, int] = defaultdict()
    found.default_factory = found.__len__
    places = [np.fromiter(map(found.__getitem__, WORD_START.split(t.as_py())), np.int32) for t in texts]
    words = [w.encode() for w in found]
    marks = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    order = np.argsort(marks % shares, kind="stable")
    moved = np.empty(len(words), np.int32)
    moved[order] = np.arange(len(words))
    return Listed([words[i] for i in order], (marks % shares)[order], [moved[p] for p in places], zlib.crc32(marks.tobytes()))


def _word_lists(name: str, rows: pa.RecordBatch, shares: int) -> pa.RecordBatch:
    """One row for each share of the block's words. The mark tells whether both readings listed the same words."""
    words, share, _, mark = _listed(rows.column(1), shares)
    used, first = np.unique(share, return_index=True)
    parts = [words[s:e] for s, e in zip(first, [*first[1:], len(words)])]
    return pa.RecordBatch.from_pydict({
        "home": [f"{name}-{mark}"] * len(used), "share": used.astype(np.int32), "first": first.astype(np.int32),
        "lengths": [_packed(np.fromiter(map(len, p), np.int32, len(p))) for p in parts],
        "words": [_zip(b"".join(p)) for p in parts]})


def _place_lists(name: str, rows: pa.RecordBatch, shares: int) -> pa.RecordBatch:
    _, _, places, mark = _listed(rows.column(1), shares)
    keys = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column(0))
    return pa.RecordBatch.from_arrays(
        [pa.array([f"{name}-{mark}"]), keys, pa.array([_packed(np.fromiter(map(len, places), np.int32, len(places)))]),
         pa.array([_packed(np.concatenate(places))])], ["block", "keys", "lengths", "places"])


def _zip(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unzip(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with all lowest bytes first, then the next."""
    return _zip(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(_unzip(data), np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()


def _split(data: bytes, lengths: np.ndarray) -> list[bytes]:
    data, ends = _unzip(data), np.cumsum(lengths).tolist()
    return [data[s:e] for s, e in zip([0, *ends], ends)]


def _cuts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)


def _put_together(texts: pa.Table, words: pa.Table) -> pa.Table:
    """The ids of a block's texts from the ids of its words."""
    if not len(texts) or not len(words):
        raise RuntimeError("the texts were read in another order the second time; store them first")
    words = words.sort_by("first")
    sizes, ids = (np.concatenate([_unpacked(v.as_py()) for v in words[c]]) for c in ("sizes", "ids"))
    lists = pa.ListArray.from_arrays(pa.array(_cuts(sizes)), pa.array(ids))
    found = lists.take(pa.array(_unpacked(texts["places"][0].as_py())))
    cuts = found.offsets.to_numpy()[_cuts(_unpacked(texts["lengths"][0].as_py()))]
    packed = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts * np.int64(4)), found.values.buffers()[1]])
    return pa.table({"key": texts["keys"].combine_chunks().flatten(), "ids": packed.cast(pa.binary())})


def decode(tokens: DataFrame, ranks: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(key, ids, decoded) for each row: ``decoded`` holds the bytes of its tokens, one after another.

    ``ids`` are packed as :func:`encode` gives them. They are joined with the table of token bytes, which has no more rows
    than the vocabulary and stands in each worker. Ids without a token add no
    bytes; null ids give null.
    """
    kind = tokens.schema[key].dataType.simpleString()

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(ranks)
        for b in batches:
            for at in range(0, b.num_rows, DECODED_TEXTS):
                rows = b.slice(at, DECODED_TEXTS)
                found = [None if i is None else b"".join(table.take(np.minimum(np.frombuffer(i, "<u4"), len(table) - 1)))
                         for i in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.binary())], ["key", "ids", "decoded"])

    return (tokens.select(F.col(key).alias("key"), F.col(ids).alias("ids"))
            .mapInArrow(join_bytes, f"key {kind}, ids binary, decoded binary").withColumnRenamed("key", key))
