"""Each corpus operation applied to the stored tables: functions of (spark, root).

``root`` holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as Parquet.
Every function takes whole tables and whole texts, and returns one row per
document or page with a digest of what its operation found.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import bpe, decontaminate, imatch, kneser_ney, mixing, pii, quality, simhash, token_store, toxicity, warc, whitening
from keyfold.llm.common import fold_of, read_table, shared_folder, stored


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is toxic, learnt from labels outside fold 0 of 5."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    index = toxicity.fit(docs, labels.where(~held_out))
    return toxicity.score(docs.select("doc_id", "text"), index).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a model of all documents outside fold 2 of 7."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 7) == 2
    model = kneser_ney.train(docs.where(~held_out))
    return kneser_ney.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus, by source weights."""
    texts = stored(read_table(spark, root, "documents").select(
        F.col("doc_id").alias("key"), "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mix(texts).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"),
        F.col("draws.shard").alias("shards"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among the documents it is linked to."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), width=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def stored_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the token files, how many they are, and their checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = token_store.tokenized(read_table(spark, root, "documents"), tokenizer)
    return token_store.locate(tokens).withColumnRenamed("key", "doc_id")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of benchmark items, and of which items."""
    found = decontaminate.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), window=10)
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, payment cards and phone numbers."""
    found = pii.personal_data(read_table(spark, root, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rank = lambda s: F.array_position(F.array(*map(F.lit, pii.KINDS)), s["kind"])
    every = F.transform(F.array_sort(F.transform(F.concat("base", "found"), lambda s: F.struct(
        rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in pii.KINDS],
                        F.sha2(text(F.col("base")), 256).alias("base_sha256"), text(every).alias("spans"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """I-Match fingerprint of each document and of an edited copy, and how alike they are."""
    docs = read_table(spark, root, "documents")
    return imatch.fingerprint_edits(docs, imatch.lexicon(docs))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each page as it reads back from web archives in which equal pages are stored once."""
    pages = (read_table(spark, root, "pages")
             .select("page_id", F.col("url").alias("uri"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
             .withColumn("sha", F.sha1("payload")))
    repeated = stored(pages.groupBy("sha", "page_id").agg(F.count("*").alias("n")).groupBy("sha").agg(
        F.max("page_id").alias("latest"), F.sum("n").alias("n"), F.max_by("n", "page_id").alias("copies")).where("n > 1").drop("n"), "repeated")
    # A page's name holds its payload's hash, so a revisit can name the response without looking it up.
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(":"), F.col("sha"))
    again = F.when((F.col("type") == "response") & (F.col("copies") > 1), F.concat(F.lit(":"), F.monotonically_increasing_id()))
    records = pages.join(repeated, "sha", "left").withColumn("type", F.when(F.col("page_id") < F.col("latest"), "revisit").otherwise("response")).select(
        F.concat(name("page_id"), F.coalesce(again, F.lit(""))).alias("record_id"), "type", "uri",
        F.when(F.col("type") == "revisit", name("latest")).alias("refers_to"), "payload")
    path = shared_folder(spark, "archives")
    warc.write_archives(records, path, date="2026-01-01T00:00:00Z")

    number = lambda c: F.split(c, ":")[2].try_cast("bigint")
    found = warc.reassembled(warc.read_records(spark, path)).select(
        number("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("own_bytes"),
        F.substring_index("digest", ":", -1).alias("payload_digest"), F.col("type").alias("record_type"), number("refers_to").alias("refers_to"), "error")
    found = stored(found, "pages")
    sizes = found.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("own_bytes").alias("payload_bytes"))
    return found.join(sizes, "payload_digest", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from good labels outside fold 1 of 3."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    trusted = read_table(spark, root, "labels").where(~held_out & (F.col("quality") == 1))
    model = quality.fit(docs, trusted.select("doc_id"), docs.where(~held_out).select("doc_id"))
    return quality.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding along the first 32 principal components, scaled to unit variance."""
    vectors = (read_table(spark, root, "embeddings").where(whitening.usable(F.col("embedding")))
               .select("vec_id", whitening.whole_numbers(F.col("embedding"), 64, 1_000_000).alias("x")))
    model = whitening.fit(vectors, "x")
    rows = whitening.whiten(vectors, "x", model, "vec_id", components=32)
    error = whitening.identity_error(rows)
    explained = F.array(*[F.lit(float(e)) for e in model.explained[:32]]).cast("array<double>")
    return (rows.select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("i")).alias("explained"), F.lit(error).cast("double").alias("identity_error")))


def byte_level_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Each document's token ids and the bytes they decode to, as counts and checksums."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.decode(bpe.encode(read_table(spark, root, "documents"), ranks), ranks)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))
