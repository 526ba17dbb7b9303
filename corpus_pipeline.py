"""From raw documents to stored training tokens, in five stages.

Each stage is a function (spark, docs, root) -> DataFrame. Its result is written
to shared storage and read back as the next stage's documents, so a failed stage
repeats from files. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import decontaminate, mixing, simhash, token_store, toxicity
from keyfold.llm.common import read_table, stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are likelier clean than toxic."""
    index = toxicity.fit(docs, read_table(spark, root, "labels"))
    return toxicity.without_toxic(docs.select(COLUMNS), index, TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id. Repeated rows count once."""
    groups = simhash.near_duplicate_groups(docs, width=4, radius=4)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component"))).select(F.col("doc_id").alias("kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept"]), "left_semi").dropDuplicates(["doc_id", "text"]).select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a ten-word passage of any benchmark item."""
    found = decontaminate.contamination(docs, read_table(spark, root, "benchmark"), window=10)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("hit")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit"]), "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix by source weights, stored shard by shard in shuffled order: documents of scarce sources may stand twice."""
    texts = docs.select(*COLUMNS, F.col("doc_id").alias("key"), mixing.word_count(F.col("text")).alias("size"))
    drawn = mixing.mix(texts, stored(texts.select("key", "source", "size"), "sizes"))
    return mixing.shuffled(drawn.select(*COLUMNS, "draws")).select(COLUMNS)


def store_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of the mix in ORC files; returns where each document lies in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_store.locate(token_store.tokenized(docs, tokenizer)).withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("token output", store_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, root, "documents").select(COLUMNS)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
