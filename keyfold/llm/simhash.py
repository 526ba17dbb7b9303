"""Near duplicates by 64-bit SimHash fingerprints, compared in bit slices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import free_worker, stored
from keyfold.llm.components import connected_components

BITS = 64
SEED = 42
PIECE = 1 << 16          # shingles whose bits are counted at once
GROUP_ROWS = 4096        # fingerprints of one key compared by one task at most
GROUP_MEAN = 512         # mean fingerprints per key that the number of bands aims at


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased, words are cut at ASCII white space, and each run of
    ``width`` words (the whole text if it has fewer) is hashed with XXH64. A bit
    is 1 if it is set in more than half of the hashes. No words: 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < width:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(width)))), len(words) - width + 1
    digests = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, PIECE):
        ones += np.unpackbits(digests[at:at + PIECE], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 4) -> DataFrame:
    """(key, fp) for every row; a null or empty text has fingerprint 0."""
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_worker()
        for b in batches:
            fps = pa.array((fingerprint(t.as_py(), width) for t in b.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), fps], ["id", "fp"])

    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, fp bigint")


# --- comparison in bit slices -------------------------------------------------

def bit_planes(fps: np.ndarray) -> np.ndarray:
    """Plane k holds bit k of every fingerprint, 64 fingerprints to a word."""
    bits = np.unpackbits(fps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    pad = -len(fps) % 64
    return np.ascontiguousarray(np.packbits(np.pad(bits, ((0, pad), (0, 0))).T, axis=1)).view(np.uint64)


def near_pairs(fps: np.ndarray, radius: int, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i < j) at most ``radius`` bits apart, for ``rows`` values of i at a time.

    Distances are kept as bit-sliced counters, one per power of two. Two planes
    at a time enter by a carry-save adder. The block ends early once every
    counter is above the radius.
    """
    n = len(fps)
    planes = bit_planes(fps)
    width = planes.shape[1]
    signs = np.where(np.unpackbits(fps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).T == 1,
                     np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    places = np.arange(width * 64)
    levels = max(1, (radius + 1).bit_length())
    for first in range(0, n, rows):
        own = np.arange(first, min(n, first + rows))
        over = np.packbits((places <= own[:, None]) | (places >= n), axis=1).view(np.uint64)
        counters = [np.zeros_like(over) for _ in range(levels)]
        for k in range(0, BITS, 2):
            x = planes[k] ^ signs[k, own][:, None]
            y = planes[k + 1] ^ signs[k + 1, own][:, None]
            part = counters[0] ^ x
            carry = (counters[0] & x) | (part & y)
            counters[0] = part ^ y
            for c in range(1, levels):
                counters[c], carry = counters[c] ^ carry, counters[c] & carry
            over |= carry
            if k % 8 == 6:
                over |= _above(counters, radius)
                if (over == np.uint64(0xFFFFFFFFFFFFFFFF)).all():
                    break
        else:
            i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1))
            yield own[i], j


def _above(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Where the bit-sliced counters are greater than ``radius``."""
    above = np.zeros_like(counters[0])
    equal = ~above
    for c in range(len(counters) - 1, -1, -1):
        if radius >> c & 1:
            equal = equal & counters[c]
        else:
            above |= equal & counters[c]
            equal = equal & ~counters[c]
    return above


def spanning_links(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per fingerprint that together connect what near pairs connect."""
    root = np.arange(len(fps))
    for i, j in near_pairs(fps, radius):
        while True:
            a, b = root[i], root[j]
            if not (differ := a != b).any():
                break
            i, j = i[differ], j[differ]
            np.minimum.at(root, np.maximum(a, b)[differ], np.minimum(a, b)[differ])
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
    moved = np.flatnonzero(root != np.arange(len(fps)))
    return fps[moved], fps[root[moved]]


def band_masks(count: int, radius: int) -> list[int]:
    """Masks of which two fingerprints within ``radius`` agree in one at least.

    With the bits cut into b bands, ``radius`` differing bits leave b - radius
    bands equal. b grows with the number of fingerprints, so that the mean
    number sharing one mask's value stays bounded; the links found are the same.
    """
    b = radius + 1
    while count / 2 ** (BITS * (b - radius) / b) > GROUP_MEAN and b < radius + 4:
        b += 1
    edges = [round(BITS * i / b) for i in range(b + 1)]
    bands = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(b)]
    return [sum(chosen) for chosen in combinations(bands, b - radius)]


def near_links(fps: DataFrame, radius: int = 4, group_rows: int = GROUP_ROWS, count: int | None = None) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fp) at most ``radius`` bits apart.

    The links connect exactly what all such pairs connect, but number at most one
    per fingerprint and key. A key with more than ``group_rows`` fingerprints is
    cut into parts, and every two parts meet in a task of their own. ``count``: the
    number of fingerprints, if known.
    """
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in band_masks(fps.count() if count is None else count, radius)]
    keyed = fps.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed]))) \
        .select("fp", F.xxhash64("pos", "col").alias("g"))
    large = (keyed.groupBy("g").count().where(F.col("count") > group_rows)
             .select("g", F.ceil(2 * F.col("count") / group_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64(F.lit(1), "fp"), F.col("parts")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda j: F.xxhash64("g", F.least(j, "part"), F.greatest(j, "part")))
    placed = (keyed.join(large, "g", "left").withColumn("part", part)
              .select("fp", F.explode(F.when(F.col("parts").isNull(), F.array("g")).otherwise(cells)).alias("g")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches):
            a, b = spanning_links(group, radius)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return placed.repartition("g").sortWithinPartitions("g").mapInArrow(run, "a bigint, b bigint").distinct()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Fingerprints of each run of equal g of at least two rows, also across batches."""
    held: list[np.ndarray] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        fp, g = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
        cuts = [0, *(np.flatnonzero(g[1:] != g[:-1]) + 1), len(g)]
        for s, e in zip(cuts, cuts[1:]):
            if g[s] != last:
                if sum(map(len, held)) > 1:
                    yield np.concatenate(held)
                held, last = [], g[s]
            held.append(fp[s:e])
    if sum(map(len, held)) > 1:
        yield np.concatenate(held)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          width: int = 4, radius: int = 4) -> DataFrame:
    """(key, fp, component) per row: the smallest key that chains of near fingerprints reach.

    Rows with equal fingerprints (copies) are linked once, through their
    fingerprint, so a group of copies costs one comparison whatever its size.
    Null and empty texts share fingerprint 0 and are linked like any other. A null
    key is never a component's name unless the whole group has null keys. Repeated
    keys keep their rows.
    """
    kind = docs.schema[key].dataType.simpleString()
    fps = stored(fingerprints(docs, key, text, width), "fingerprints")
    distinct = fps.groupBy("fp").agg(F.min("id").alias("least"))
    count = distinct.count()
    nodes = connected_components(near_links(distinct.select("fp"), radius, count=count), size=count)
    named = (distinct.join(nodes, distinct["fp"] == nodes["node"], "left")
             .select("fp", "least", F.coalesce("component", "fp").alias("root")))
    roots = named.groupBy("root").agg(F.min("least").alias("component"))
    return (fps.join(named.join(roots, "root").select("fp", "component"), "fp")
            .select(F.col("id").cast(kind).alias(key), "fp", "component"))
