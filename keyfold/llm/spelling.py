"""Spelling variants: words one edit apart, grouped under their most frequent form.

Words are points in a space with one axis per letter, which counts the letter in
the word. One edit changes these counts by at most one up and one down, so near
words lie in small neighbouring boxes. A k-d tree cuts the space: its upper levels
deal the words out to tasks, its lower levels are searched inside each. A word
enters only the boxes that one edit can reach, for each pair of word lengths, and
the order of the letters decides about the words it meets there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import stored

LETTERS = re.compile("[A-Za-z\u00C0-\u00FF]+")
LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
AXES = 64
# Words of one length that a task searches among; more are cut by further levels of the tree.
CELL_WORDS = 8192
LEAF_WORDS = 128
# Pairs of words whose letters are compared at once.
BLOCK = 1 << 18


def count_words(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) for the distinct words of all texts that are long and frequent enough.

    A word is a longest run of :data:`LETTERS`, in ASCII lower case. Null texts have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found: Counter[str] = Counter()
            for t in b.column(0).to_pylist():
                found.update(LETTERS.findall(t))
            long = [w for w in found if len(w) >= min_length]
            yield pa.RecordBatch.from_arrays([pa.array(map(lower_ascii, long), pa.string()), pa.array([found[w] for w in long], pa.int64())], ["word", "n"])

    return (docs.select(text).where(F.col(text).isNotNull()).mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def lower_ascii(word: str) -> str:
    return word.lower() if word.isascii() else word.translate(LOWER)


def variants(counts: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for a table of distinct words with their counts.

    n_near counts the words exactly one inserted, deleted or replaced character
    away. form is the most frequent of them (of equals, the first in code-point order) if it
    is at least twice as frequent as the word, else null; root is reached by
    following forms to the last, and is the word itself where it has no form.
    Words must be distinct and not null. An empty table gives an empty one.
    """
    words = stored(counts.select("word", F.col("n").cast("bigint").alias("n")), "words")
    near = (_placed(words, _upper_levels(words, cell_words))
            .groupBy("length", "box").applyInArrow(_search, "word string, n_near bigint, best struct<less:bigint,form:string>")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
    form = F.when(-F.col("best.less") >= 2 * F.col("n"), F.col("best"))
    found = stored(words.join(near, "word", "left").withColumn("best", form).select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")), "forms")
    roots = _last_forms(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follows (word, root) to the last root, each round doubling the steps taken.

    Counts at least double along a chain, so it is short and has no circles.
    """
    while True:
        steps = stored(steps, "roots")
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return steps
        steps = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


# --- letter counts ---------------------------------------------------------------

def _letters(words: list[str], length: int) -> np.ndarray:
    """Code points, one row per word, filled up with zeros."""
    return np.array(words, dtype=f"<U{max(length, 1)}").view(np.uint32).reshape(len(words), -1)


def _points(letters: np.ndarray) -> np.ndarray:
    """How often each axis's letters stand in each word.

    a to z have their own axes and other letters share the rest, which brings
    words nearer to each other but never further apart.
    """
    axis = np.where((letters >= 97) & (letters < 123), letters - 97, 26 + letters % (AXES - 26))
    cells = (np.arange(len(letters))[:, None] * AXES + axis)[letters > 0]
    return np.bincount(cells, minlength=len(letters) * AXES).reshape(-1, AXES)


# --- upper levels: which task gets which words -------------------------------------

def _upper_levels(words: DataFrame, cell_words: int) -> dict[int, list[tuple[int, int]]]:
    """For each length with more words than a cell holds: the cuts (axis, count) that part them.

    Every cut halves the words as evenly as any count of any letter does. The
    counts cover all words; the result has a few entries per length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, np.ndarray] = {}
        for b in batches:
            for length, _, points in _by_length(b.column(0).to_pylist()):
                found = np.stack([(points > c).sum(axis=0) for c in range(3)])
                above[length] = above.get(length, 0) + found
        for length, table in above.items():
            yield pa.RecordBatch.from_arrays([pa.array([length] * table.size, pa.int32()), pa.array(range(table.size), pa.int32()),
                                              pa.array(table.ravel(), pa.int64())], ["length", "cut", "n"])

    full = words.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("total")).where(F.col("total") > cell_words)
    totals = {r["length"]: r["total"] for r in full.collect()}   # fewer than words / cell_words rows
    if not totals:
        return {}
    levels = {length: int(np.ceil(np.log2(total / cell_words))) for length, total in totals.items()}
    cuts = (words.where(F.char_length("word").isin(list(totals))).select("word")
            .mapInArrow(run, "length int, cut int, n bigint").groupBy("length", "cut").agg(F.sum("n").alias("n")).collect())
    out: dict[int, list[tuple[int, int]]] = {length: [] for length in totals}
    for r in sorted(cuts, key=lambda r: abs(2 * r["n"] - totals[r["length"]])):
        chosen, axis = out[r["length"]], r["cut"] % AXES
        if len(chosen) < levels[r["length"]] and axis not in dict(chosen):
            chosen.append((axis, r["cut"] // AXES))
    return out


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, places in the list, points) for each length among the words."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, _points(_letters([words[i] for i in at], length))


def _placed(words: DataFrame, cuts: dict[int, list[tuple[int, int]]]) -> DataFrame:
    """(length, box, word, n, own): every word in its own box, and in each box that one edit can reach.

    A box is named by its side of each cut, for words of one length. An edit
    crosses a cut only from the count beside it: a new letter upwards, a lost one
    downwards, and a replaced one both ways at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for length, at, points in _by_length(b.column(0).to_pylist()):
                for other in (length - 1, length, length + 1):
                    sides = cuts.get(other, [])
                    bits = [np.int64(1) << i for i in range(len(sides))]
                    home = sum(((points[:, a] > c) * bit for (a, c), bit in zip(sides, bits)), np.zeros(len(at), np.int64))
                    up = [(points[:, a] == c, bit) for (a, c), bit in zip(sides, bits) if other >= length]
                    down = [(points[:, a] == c + 1, -bit) for (a, c), bit in zip(sides, bits) if other <= length]
                    moves = [(np.ones(len(at), bool), 0), *up, *down]
                    if other == length:
                        moves += [(m & k, i + j) for m, i in up for k, j in down]
                    for i, (able, change) in enumerate(moves):
                        rows = b.take(pa.array(at[able]))
                        own = pa.array(np.full(len(rows), other == length and i == 0))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), other, np.int32)), pa.array(home[able] + change), *rows.columns, own],
                            ["length", "box", "word", "n", "own"])

    return words.select("word", "n").mapInArrow(run, "length int, box bigint, word string, n bigint, own boolean")


# --- lower levels: the search inside a box ------------------------------------------

def _search(table: pa.Table) -> pa.Table:
    """For each word of the group, how many of the box's own words are near and which is best."""
    words, n, own = table["word"].to_pylist(), table["n"].to_numpy(), table["own"].to_numpy()
    length = table["length"][0].as_py()
    # The most frequent first, so that the lowest place among near words is the best.
    order = sorted(np.flatnonzero(own).tolist(), key=lambda i: (-n[i], words[i]))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = _letters(words, length + 1)
    points = _points(letters).astype(np.int16)
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(order))
    order = np.array(order, np.int64)
    for change in (-1, 0, 1):   # letters that the box's words have more than the others
        asked = np.flatnonzero(sizes == length - change)
        for place, word in _reachable(points[order], points[asked], int(change >= 0), int(change <= 0)):
            word = asked[word]
            hit = _one_edit(letters[order[place]], letters[word], length, change)
            np.add.at(near, word[hit], 1)
            np.minimum.at(best, word[hit], place[hit])
    found = np.flatnonzero(near)
    form = order[best[found]]
    names = table["word"].combine_chunks()
    struct = pa.StructArray.from_arrays([pa.array(-n[form]), names.take(pa.array(form))], ["less", "form"])
    return pa.table({"word": names.take(pa.array(found)), "n_near": near[found], "best": struct})


def _reachable(box: np.ndarray, asked: np.ndarray, up: int, down: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (place in box, place in asked) with at most ``up`` counts higher by one and ``down`` lower by one.

    Walks down a k-d tree over ``box`` with all asked points at once; each goes on
    with the edits it has left, and is dropped from boxes beyond them.
    """
    start = len(asked)
    exact = np.float32 if max(box.max(initial=0), asked.max(initial=0)) < 256 else np.float64
    stack = [(np.arange(len(box)), np.arange(start), np.full(start, up, np.int8), np.full(start, down, np.int8))]
    while stack:
        members, seekers, ups, downs = stack.pop()
        if not len(members) or not len(seekers):
            continue
        inside = box[members]
        if len(members) > LEAF_WORDS:
            above = np.stack([(inside > c).sum(axis=0) for c in range(3)])
            cut, axis = divmod(int(np.abs(2 * above - len(members)).argmin()), box.shape[1])
            if 0 < above[cut, axis] < len(members):
                high, count = inside[:, axis] > cut, asked[seekers, axis]
                climb, drop = (count == cut) & (ups > 0), (count == cut + 1) & (downs > 0)
                to_high, to_low = (count > cut) | climb, (count <= cut) | drop
                stack.append((members[high], seekers[to_high], (ups - climb)[to_high], downs[to_high]))
                stack.append((members[~high], seekers[to_low], ups[to_low], (downs - drop)[to_low]))
                continue
        # Counts that differ by one letter up and one down have a squared distance of two.
        inside = inside.astype(exact)
        square = (inside * inside).sum(axis=1)[:, None]
        for at in range(0, len(seekers), max(BLOCK // len(members), 1)):
            part = seekers[at:at + max(BLOCK // len(members), 1)]
            near = asked[part].astype(exact)
            i, j = np.nonzero(square + (near * near).sum(axis=1) - 2 * (inside @ near.T) <= up + down)
            yield members[i], part[j]


def _one_edit(a: np.ndarray, b: np.ndarray, length: int, change: int) -> np.ndarray:
    """Whether words ``a`` (of ``length`` letters) are exactly one edit from words ``b`` (``change`` letters fewer)."""
    if change == 0:
        return (a[:, :length] != b[:, :length]).sum(axis=1) == 1
    if change < 0:
        a, b, length = b, a, length + 1
    short = length - 1
    front = np.logical_and.accumulate(a[:, :short] == b[:, :short], axis=1).sum(axis=1)
    back = np.logical_and.accumulate((a[:, 1:length] == b[:, :short])[:, ::-1], axis=1).sum(axis=1)
    return front + back >= short
