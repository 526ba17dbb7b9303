"""Personal data: fixed formats, and further identifiers found through the words around them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their format. They are also the seeds of a bootstrap: the words before a seed form
a pattern, a pattern is trusted as far as the identifiers behind it are known, and
an unknown identifier is trusted as far as its patterns are. After a few rounds
the identifiers behind trusted patterns are reported too. Only column expressions,
joins and aggregates are used.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import stored

KINDS = ("email", "ip", "card", "phone")

# Each pattern finds what its plain form finds, leftmost and longest, in linear time: it starts only
# where a run of its first characters starts (or the last match ended) and never gives characters back.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15}(?:[\x20-]?[0-9])*+"      # of 16 digits and more
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S{5,}+"              # a longer token with a digit or an @

ROUNDS = 3
TRUST = 0.8            # confidence that patterns and identifiers need
DOUBT = 2.0            # unknown identifiers that every pattern is taken to have besides those seen
CONTEXT = 80           # characters before an identifier in which its pattern's two words are looked for

_SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits' checksum, every second one from the right doubled, is a multiple of ten."""
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda n, i: n + _doubled(
        F.substring(F.reverse(digits), i, F.lit(1)).cast("int"), i % 2 == 0))
    return total % 10 == 0


def _doubled(digit: Column, twice: Column) -> Column:
    return F.when(~twice, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)


def _kept(kind: str, span: Column) -> Column:
    """Whether a match of the kind's format is a valid one."""
    value = span["value"]
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) \
            & F.forall(F.split(value, r"\."), lambda p: F.substring(p, -3, 3).cast("int") <= 255)
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, hint: Column) -> Column:
    """Leftmost non-overlapping matches with code-point positions and the text before them.

    ``hint`` is a cheap condition that holds for every text with a match.
    """
    values, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.array().cast(f"array<{_SPAN}>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("found"))

    def add(done: Column, part: Column) -> Column:
        first = done["at"] + F.length(part["gap"])
        end = first + F.length(part["value"])
        span = F.struct(first.cast("bigint").alias("start"), end.cast("bigint").alias("end"), part["value"].alias("value"),
                        F.substring(part["gap"], -CONTEXT, CONTEXT).alias("before"))
        return F.struct(end.cast("bigint").alias("at"), F.array_append(done["found"], span).alias("found"))

    parts = F.zip_with(values, F.slice(between, 1, F.size(values)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.when(hint, F.aggregate(parts, start, add, lambda done: done["found"])).otherwise(empty)


def format_spans(text: Column) -> dict[str, Column]:
    """Per kind, the valid matches of its format."""
    hints = {"email": (EMAIL, F.contains(text, F.lit("@"))),
             "ip": (IP, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]")),
             "card": (CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")),
             "phone": (PHONE, F.contains(text, F.lit("+")))}
    return {k: F.filter(_matches(text, *hints[k]), partial(_kept, k)) for k in KINDS}


def _pattern(before: Column) -> Column:
    """The last two words before an identifier, in lower case; null if there are fewer."""
    words = F.regexp_extract(before, r"(\S+\s+\S+)\s*$", 1)
    return F.when(words != "", F.lower(F.regexp_replace(words, r"\s+", " ")))


def trusted_identifiers(seen: DataFrame, rounds: int = ROUNDS, trust: float = TRUST, doubt: float = DOUBT) -> DataFrame:
    """Score the graph of patterns and identifiers: (pattern, value, kind) links to report.

    ``seen`` has pattern, value and kind, which is null for unknown identifiers.
    A pattern's confidence in a kind is the trust its distinct identifiers have in
    it, over their number and ``doubt``. An unknown identifier's is the chance that
    not all of its patterns are wrong. Each round carries trust one link further.
    """
    links = stored(seen.where(F.col("pattern").isNotNull()).groupBy("pattern", "value").agg(F.min("kind").alias("seed")), "contexts")
    known = links.where(F.col("seed").isNotNull()).select("value", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")).distinct()
    unknown = links.where(F.col("seed").isNull()).select("pattern", "value")
    sizes = links.groupBy("pattern").agg(F.count("*").alias("n"))
    belief, patterns = known, None
    for _ in range(rounds):
        patterns = stored(links.select("pattern", "value").join(belief, "value").groupBy("pattern", "kind")
                          .agg(F.sum("trust").alias("known")).join(sizes, "pattern")
                          .select("pattern", "kind", (F.col("known") / (F.col("n") + doubt)).alias("confidence"))
                          .where(F.col("confidence") >= trust), "patterns")
        miss = F.exp(F.sum(F.log(F.greatest(1 - F.col("confidence"), F.lit(1e-9)))))
        found = (unknown.join(patterns, "pattern").groupBy("value", "kind").agg((1 - miss).alias("trust"))
                 .where(F.col("trust") >= trust))
        belief = known.unionByName(found.join(known.select("value").distinct(), "value", "left_anti"))
    return unknown.join(patterns, "pattern").join(belief.select("value", "kind"), ["value", "kind"]).select("pattern", "value", "kind")


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", **bootstrap) -> DataFrame:
    """(key, base, found) per row: spans of (kind, start, end) by format, and those found through patterns.

    Positions count code points, the end excluded. Both lists are ordered by kind
    (email, ip, card, phone), then start. Null and empty texts have none. Rows with
    equal keys are kept apart.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    tokens = _matches(whole, IDENTIFIER, whole.rlike("[0-9@]"))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), *[c.alias(k) for k, c in format_spans(whole).items()],
                       tokens.alias("tokens"))
    inside = F.concat(*[F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))) for k in KINDS])
    rows = stored(rows.withColumn("tokens", F.filter("tokens", lambda t: ~F.exists(
        inside, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))), "spans")

    def seen(column: str, kind: Column) -> DataFrame:
        return (rows.where(F.size(column) > 0).select("row", F.inline(column))
                .select("row", "start", "end", "value", _pattern(F.col("before")).alias("pattern"), kind.alias("kind")))

    unknown = seen("tokens", F.lit(None).cast("string"))
    every = unknown
    for k in KINDS:
        every = every.unionByName(seen(k, F.lit(k)))
    links = trusted_identifiers(every, **bootstrap)
    order = {k: i for i, k in enumerate(KINDS)}
    rank = F.coalesce(*[F.when(F.col("kind") == k, F.lit(i)) for k, i in order.items()])
    found = (unknown.drop("kind").join(links, ["pattern", "value"])
             .groupBy("row").agg(F.array_sort(F.collect_set(F.struct(rank.alias("rank"), "start", "end", "kind"))).alias("new")))
    span = lambda kind: lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return (rows.join(found, "row", "left")
            .select(F.col("key").alias(key), F.concat(*[F.transform(k, span(k)) for k in KINDS]).alias("base"),
                    F.coalesce(F.transform("new", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))),
                               none).alias("found")))
