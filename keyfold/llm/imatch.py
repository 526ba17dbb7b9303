"""I-Match fingerprints: hashes of a text's mid-frequency terms under several random lexicons.

Terms that many texts share say little, and terms of a few texts are often noise,
so only terms within a band of document frequency count. Each slot of a
fingerprint hashes the distinct terms that its own random part of that lexicon
keeps. An edit changes only the slots that keep one of the changed terms. A set's
hash is the exclusive-or of its terms' hashes, the same in any order, so that
nothing has to be sorted or gathered. Only column expressions, joins and
aggregates are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.common import lower_ascii, stored

BAND = (0.0005, 0.1)          # share of the texts that hold a term
RATES = (8, 64, 512)          # one in so many terms is kept by the slots of each level
SLOTS = 16                    # per level; two slots share a 64-bit column
BLOCK = 256                   # neighbouring keys handled together
LEXICON_ROWS = 1 << 20        # a larger lexicon is joined by shuffling
WHOLE_ROWS = 1 << 14          # blocks ordered by one task at most

_PAIRS = [(rate, i) for rate in RATES for i in range(0, SLOTS, 2)]


def terms(text: Column) -> Column:
    """Distinct words, cut at ASCII white space, with A-Z lower-cased."""
    return F.array_distinct(F.split(lower_ascii(text), r"[\x20\x09-\x0D]+"))


def lexicon(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """(term, h0, h1, ...): hashed terms in the band, each with its part in every slot that keeps it.

    The texts' mean number of distinct terms over the band's lower end bounds the
    number of rows, whatever the size of the corpus.
    """
    n = docs.count()
    counted = (docs.select(F.explode(terms(F.coalesce(F.col(text), F.lit("")))).alias("term")).where("term != ''")
               .select(F.xxhash64("term").alias("term")).groupBy("term").count().where(F.col("count").between(max(2, band[0] * n), max(2, band[1] * n))))

    def slot(rate: int, i: int) -> Column:
        keep = F.pmod(F.xxhash64(F.lit(rate), F.lit(i), "term"), F.lit(rate)) == 0
        return F.when(keep, F.xxhash64("term", F.lit(i)).bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.lit(0))

    return stored(counted.select("term", *[F.shiftleft(slot(rate, i), 32).bitwiseOR(slot(rate, i + 1)).alias(f"h{k}")
                                           for k, (rate, i) in enumerate(_PAIRS)]), "lexicon")


def next_blocks(blocks: DataFrame) -> DataFrame:
    """(block, next) for distinct block numbers: the next lower block, and the highest after the lowest.

    Many blocks are ordered in groups first, so that no task orders them all.
    """
    groups = blocks.select("block", F.expr("block div 4096").alias("g"))
    if blocks.count() <= WHOLE_ROWS:
        order = Window.partitionBy().orderBy(F.desc("block"))
        every = Window.partitionBy()
        return blocks.select("block", F.coalesce(F.lead("block").over(order), F.max("block").over(every)).alias("next"))
    order = Window.partitionBy("g").orderBy(F.desc("block"))
    tops = groups.groupBy("g").agg(F.max("block").alias("top"))
    after = next_blocks(tops.select(F.col("g").alias("block"))).join(tops.withColumnRenamed("g", "next"), "next")
    return (groups.withColumn("next", F.lead("block").over(order))
            .join(after.select(F.col("block").alias("g"), "top"), "g").select("block", F.coalesce("next", "top").alias("next")))


def _likeness(a: Column, b: Column) -> Column:
    """Share of equal slots among those filled in either fingerprint, at the level where it is highest."""
    def level(k: int) -> Column:
        width = SLOTS // 2
        both = F.zip_with(F.slice(a, k * width + 1, width), F.slice(b, k * width + 1, width), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        halves = [lambda v: F.shiftrightunsigned(v, 32), lambda v: v.bitwiseAND(F.lit(0xFFFFFFFF))]
        equal = F.aggregate(both, F.lit(0), lambda n, s: n + reduce(Column.__add__, [
            F.when((h(s["x"]) != 0) & (h(s["x"]) == h(s["y"])), 1).otherwise(0) for h in halves]))
        filled = F.aggregate(both, F.lit(0), lambda n, s: n + reduce(Column.__add__, [
            F.when((h(s["x"]) != 0) | (h(s["y"]) != 0), 1).otherwise(0) for h in halves]))
        return F.when(filled >= (1 if k == 0 else SLOTS // 4), equal / filled)

    return F.greatest(*[level(k) for k in range(len(RATES))], F.lit(0.0))


def fingerprint_edits(docs: DataFrame, words: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of the text with its second half overwritten from the next text.

    The next text is that of the next lower key; after the lowest comes the
    highest. The last floor(n / 2) code points give way to as many first ones of
    the next text, or all it has. Columns: key, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next, the last two being
    the likeness (0 to 1) of the text's fingerprint to the edited text's and to
    the next text's. Texts without a term of the lexicon ``words`` match only equal
    texts. Null texts are empty. Null keys come after all others; rows with equal
    keys follow each other in the order of their texts.
    """
    low = F.lit(-(1 << 63))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(key), low).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("block", F.expr(f"id div {BLOCK}"))
    tops = rows.groupBy("block").agg(F.max("id").alias("id"))
    after = stored(next_blocks(tops.select("block")), "blocks")
    heads = (rows.join(tops, ["block", "id"]).groupBy("block").agg(F.min("text").alias("head"))
             .withColumnRenamed("block", "next").join(after, "next").select("block", "head"))

    heads = stored(heads, "heads")   # one text per block

    order = Window.partitionBy("block").orderBy(F.desc("id"), "text")
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", n - half), F.left(F.coalesce("following", "head"), half))
    pairs = (rows.withColumn("following", F.lead("text").over(order)).withColumn("turn", F.row_number().over(order))
             .join(heads, "block").withColumn("edited", edited))
    prints = _slots(pairs.select("block", "turn", "key", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                                 F.xxhash64("text").alias("own"), F.xxhash64("edited").alias("own_edited"),
                                 F.array("text", "edited").alias("texts")), words, ["slots", "edited_slots"])
    first = (_slots(heads.select("block", F.xxhash64("head").alias("own"), F.array("head").alias("texts")), words, ["slots"])
             .select("block", F.struct("slots", "own").alias("head")))
    near = (prints.withColumn("following", F.lead(F.struct("slots", "own")).over(Window.partitionBy("block").orderBy("turn")))
            .join(first, "block").withColumn("following", F.coalesce("following", "head")))
    blank = lambda slots: ~F.exists(slots, lambda h: h != 0)
    text_of = lambda slots, own: F.when(blank(slots), F.lower(F.lpad(F.hex(own), 16, "0"))).otherwise(
        F.lower(F.array_join(F.transform(slots, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
    like = lambda slots, own: F.when(F.col("own") == own, 1.0).otherwise(_likeness(F.col("slots"), slots))
    return near.select(F.col("key").alias(key), "n_chars", "edited_sha256",
                       text_of(F.col("slots"), F.col("own")).alias("fingerprint"),
                       text_of(F.col("edited_slots"), F.col("own_edited")).alias("edited_fingerprint"),
                       like(F.col("edited_slots"), F.col("own_edited")).alias("near_edited"),
                       like(F.col("following.slots"), F.col("following.own")).alias("near_next"))


def _slots(rows: DataFrame, words: DataFrame, names: list[str]) -> DataFrame:
    """Replace the column texts (an array) by the slots of each of its texts, under ``names``.

    The other columns must tell the rows apart. Rows that lie together by one of
    them stay where they are, as only their terms are spread out and folded again.
    """
    own = [c for c in rows.columns if c != "texts"]
    # The empty term stands in every text, so that texts without known terms keep their row.
    found = (rows.select(*own, F.posexplode("texts").alias("version", "text"))
             .select(*own, "version", F.explode(F.array_union(terms(F.col("text")), F.array(F.lit("")))).alias("term"))
             .withColumn("term", F.xxhash64("term")).join(_known(words), "term"))
    part = lambda v: F.array(*[F.coalesce(F.bit_xor(F.when(F.col("version") == v, F.col(f"h{k}"))), F.lit(0)) for k in range(len(_PAIRS))])
    return found.groupBy(*own).agg(*[part(v).alias(name) for v, name in enumerate(names)])


def _known(words: DataFrame) -> DataFrame:
    """The lexicon and the empty term, sent to all executors if it is small enough."""
    blank = words.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term"), *[F.lit(0).cast("bigint").alias(c) for c in words.columns[1:]])
    every = words.unionByName(blank)
    return F.broadcast(every) if words.count() <= LEXICON_ROWS else every
