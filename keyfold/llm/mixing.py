"""Mix text sources to target weights by splitting exact block quotas over output shards.

Each source's texts fall into blocks of about equal length by a hash of their
key. A source's target says how many of its blocks the mix draws, in a permuted
order, a second permutation following once all are used. A binary tree then deals
these quotas out: every node passes a multivariate-hypergeometric share of its
blocks to its left half of the shards, so each shard gets a random sample of the
whole mix while the quotas stay exact. Only column expressions and joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.common import WORD, stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5                 # length of the mix over the length of all texts
MAX_REPEATS = 2             # times that a text may enter
BLOCK_WORDS = 1 << 17
SHARD_WORDS = 1 << 23
SEED = 7
BROADCAST_ROWS = 1 << 18    # larger tables of sources or blocks are joined by shuffling


def word_count(text: Column) -> Column:
    """Words of a text, cut at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, number, target) from rows of source and source_size.

    Sources weigh ``weights`` in turn, by code point with null last, and share
    ``share`` times the total size. No target exceeds ``repeats`` times its
    source's size; what is cut goes to the others by weight. That is one common
    level: target = min(limit, weight * level), found from running sums over the
    sources in the order in which they reach their limits.
    """
    whole = Window.partitionBy()
    numbered = (sizes.withColumn("number", F.row_number().over(whole.orderBy(F.asc_nulls_last("source"))) - 1)
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                   (F.col("number") % len(weights) + 1).cast("int")).cast("double"))
                .withColumn("limit", F.col("source_size").cast("double") * repeats))
    filling = whole.orderBy(F.col("limit") / F.col("weight"), "number")
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.sum("limit").over(filling) + F.col("limit")
    level = left / (F.sum("weight").over(whole) - F.sum("weight").over(filling) + F.col("weight"))
    return (numbered.withColumn("level", level)   # it rises while sources are over their limits, then falls
            .withColumn("level", F.max("level").over(whole))
            .select("source", "source_size", "number", F.least("limit", F.col("weight") * F.col("level")).alias("target")))


def split_quotas(quotas: DataFrame, shards: int, seed: int = SEED) -> DataFrame:
    """Deal an array of block quotas (one row, column quotas) out over ``shards``: rows of (shard, quotas).

    At each node, block after block goes left with the chance that the places
    left there have among the blocks still to be dealt. The number of each
    source's blocks on the left is thereby a multivariate-hypergeometric draw.
    """
    # The one-element array names the inner result, which is needed twice.
    left = f"""aggregate(quotas, named_struct('at', 0, 'places', places, 'blocks', blocks, 'taken', cast(array() as array<bigint>)),
        (s, q) -> element_at(transform(array(aggregate(if(q > 0, sequence(1L, q), cast(array() as array<bigint>)), s.places,
                (p, j) -> p - if(cast(pmod(xxhash64({seed}, shard, shards, s.at, j), 1000000007L) as double)
                                 * (s.blocks - j + 1) < cast(p as double) * 1000000007L, 1L, 0L))),
            p -> named_struct('at', s.at + 1, 'places', p, 'blocks', s.blocks - q,
                              'taken', array_append(s.taken, s.places - p))), 1),
        s -> s.taken)"""
    nodes = quotas.select(F.lit(0).alias("shard"), F.lit(shards).alias("shards"), "quotas")
    total = "aggregate(quotas, 0L, (n, q) -> n + q)"
    for _ in range((shards - 1).bit_length()):
        split = (nodes.withColumn("half", F.expr("shards div 2").cast("int")).withColumn("blocks", F.expr(total))
                 .withColumn("places", F.expr("cast(round(blocks * half / shards) as bigint)"))
                 .withColumn("left", F.expr(f"if(half = 0, quotas, {left})")))
        halves = F.expr("""if(half = 0, array(named_struct('shard', shard, 'shards', shards, 'quotas', quotas)), array(
            named_struct('shard', shard, 'shards', half, 'quotas', left),
            named_struct('shard', shard + half, 'shards', shards - half, 'quotas', zip_with(quotas, left, (q, l) -> q - l))))""")
        nodes = split.select(F.inline(halves))
    return nodes.select("shard", "quotas")


def plan_mix(texts: DataFrame, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = SEED,
             **targets) -> tuple[DataFrame, DataFrame]:
    """What the mix draws from rows of (key, source, size): sources and blocks.

    sources: source, source_size, number, target, blocks. blocks: number, block,
    draws; a draw is (pass, shard, only), where ``only`` lists the hashed keys
    taken of a block that would exceed the target, and is null for whole blocks.
    """
    sizes = texts.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(source_targets(sizes, **targets).withColumn(
        "blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words)).cast("long")), "sources")
    placed = _placed(texts, sources, seed).where("size > 0")
    words = placed.groupBy("number", "block").agg(F.sum("size").alias("words"))
    last = Window.partitionBy("number").orderBy("pass", F.xxhash64(F.lit(seed), "pass", "block"), "block")
    drawn = stored(
        words.join(_small(sources.select("number", "target", "source_size")), "number")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(
            F.col("target") / F.col("source_size")).cast("int") - 1))))
        .withColumn("room", F.col("target") - F.sum("words").over(last) + F.col("words"))
        .withColumn("turn", F.row_number().over(last))
        .where("room > 0").select("number", "block", "pass", "turn", "room", (F.col("words") > F.col("room")).alias("partial")), "drawn")

    # The last block of a source: texts in hashed order while they fit, then one more if that comes nearer.
    ends = (placed.join(_small(drawn.where("partial").select("number", "block", "pass", "room")), ["number", "block"])
            .groupBy("number", "block", "pass", "room", "id").agg(F.sum("size").alias("size"))
            .groupBy("number", "block", "pass", "room")
            .agg(F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "pass", "id").alias("h"), "id", "size"))).alias("texts"))
            .withColumn("fit", F.expr("""aggregate(texts, named_struct('room', room, 'only', cast(array() as array<bigint>)),
                (s, t) -> if(t.size <= s.room, named_struct('room', s.room - t.size, 'only', array_append(s.only, t.id)), s))"""))
            .withColumn("more", F.expr("""array_min(transform(filter(texts, t -> not array_contains(fit.only, t.id)),
                                                    t -> named_struct('size', t.size, 'id', t.id)))"""))
            .select("number", "block", "pass", F.expr(
                "if(more.size < 2 * fit.room, array_append(fit.only, more.id), fit.only)").alias("only")))

    totals = sources.join(drawn.groupBy("number").agg(F.count("*").alias("quota")), "number", "left")
    shards = max(1, int(-(-(sources.agg(F.sum("target")).first()[0] or 0) // shard_words)))
    quotas = totals.agg(F.transform(F.array_sort(F.collect_list(F.struct("number", F.coalesce("quota", F.lit(0)).alias("quota")))),
                                    lambda s: s["quota"].cast("long")).alias("quotas"))
    before = Window.partitionBy("number").orderBy("shard")
    turns = (split_quotas(quotas, shards, seed).select("shard", F.posexplode("quotas").alias("number", "quota"))
             .withColumn("end", F.sum("quota").over(before)).where("quota > 0")
             .select("number", "shard", F.explode(F.expr("sequence(end - quota + 1, end)")).alias("turn")))
    draws = (drawn.join(turns, ["number", "turn"]).join(ends, ["number", "block", "pass"], "left")
             .groupBy("number", "block").agg(F.array_sort(F.collect_list(F.struct("pass", "shard", "only"))).alias("draws")))
    return sources, stored(draws, "draws")


def _small(table: DataFrame) -> DataFrame:
    """Send a table to all executors if its counted rows stay below the bound."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _placed(texts: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add number, source_size, target and the text's block."""
    known = _small(sources.withColumnRenamed("source", "_source"))
    return (texts.join(known, texts["source"].eqNullSafe(known["_source"])).drop("_source")
            .withColumn("id", F.xxhash64("key"))
            .withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 1), "id"), "blocks")))


def mix(texts: DataFrame, sizes: DataFrame | None = None, seed: int = SEED, **options) -> DataFrame:
    """Every row of ``texts`` (key, source, size, any others) with source_size, target and draws.

    draws: one (pass, shard, place) for each time the mix takes the text; sorting
    a shard by place shuffles it locally. The sum of size over all draws of a
    source comes as near to its target as whole texts allow, and no text is drawn
    more often than the targets' limit. The same rows give the same mix. Texts of
    size 0 are never drawn; rows with equal keys are drawn together; null sources
    are one source, and null keys one key. Other columns may have any names but
    those of the results, which replace them. ``sizes`` may give the key, source and size
    of the same rows from a stored table, so that planning doesn't count them anew.
    """
    sizes = (texts if sizes is None else sizes).select("key", "source", F.coalesce("size", F.lit(0)).alias("size"))
    sources, draws = plan_mix(sizes, seed=seed, **options)
    own = F.expr(f"""transform(filter(draws, d -> size > 0 and (d.only is null or array_contains(d.only, id))),
        d -> named_struct('pass', d.pass, 'shard', d.shard, 'place', xxhash64({seed}, d.shard, d.pass, id)))""")
    results = ["source_size", "target", "draws"]
    rows = texts.select("key", "source", "size", F.struct(*[c for c in texts.columns if c not in results]).alias("row"))
    return (_placed(rows, sources, seed).join(_small(draws), ["number", "block"], "left")
            .withColumn("draws", F.coalesce(own, F.expr("cast(array() as array<struct<pass:int,shard:int,place:bigint>>)")))
            .select("row.*", *results))


def shuffled(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each draw of :func:`mix`, every shard in one partition and in its own random order."""
    draw = mixed.withColumn("draw", F.explode("draws")).drop("draws")
    return draw.repartition(F.col("draw.shard")).sortWithinPartitions("draw.shard", "draw.place").drop("draw")
