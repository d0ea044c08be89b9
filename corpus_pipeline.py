"""Turn raw documents into a deduplicated, mixed and encoded training corpus.

Each stage works on what the one before it kept, written as Parquet. All but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxreach.llm import mixing, quality_rules, substring_dedup
from rxreach.llm.bpe import BpeColumns
from rxreach.llm.jaccard_join import JaccardJoin
from rxreach.llm.queries import RANKS_FILE
from rxreach.sources.storage import new_work_dir


# Rows that a Python worker gets at once. Documents are large, and both sides hold whole batches.
BATCH_ROWS = 500


def use_small_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batches to a size that suits documents."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or the quality classifier."""
    use_small_batches(spark)
    model = quality_rules.train_classifier(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.judge_quality(docs, model).where("kept").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of documents with similar five-word shingles.

    It is the one with the smallest id (nulls last), then the least text hash.
    Rows that repeat both id and text count as one, also where they have no words.
    """
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(key.alias("doc_id"), F.col("doc_id").alias("id"), "text")
    joined = JaccardJoin(words_each=5, percent=80).components(keyed)
    rank = F.struct(F.col("id").isNull(), F.coalesce("id", F.lit(0)).alias("id"), F.col("doc_id").alias("key"))
    firsts = joined.groupBy("component_id").agg(F.min(rank).alias("first")).select("first.id", "first.key")
    rows = docs.groupBy(F.coalesce("doc_id", F.lit(0)).alias("id"), key.alias("key")).agg(
        F.min(F.struct(*docs.columns)).alias("row")
    )
    return rows.join(firsts, ["id", "key"], "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; documents left empty go."""
    use_small_batches(spark)
    marked = substring_dedup.with_repeats(docs)
    cut = marked.withColumn("text", substring_dedup.cut_text("text", "spans"))
    return (
        cut.where(F.col("spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*docs.columns)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the source weights ask for."""
    return mixing.mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (32-bit little-endian), checked by decoding them again."""
    use_small_batches(spark)
    bpe = BpeColumns(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    text = F.coalesce("text", F.lit(""))
    encoded = docs.select("doc_id", "source", text.alias("text"), bpe.round_trip("text").alias("tokens"))
    return encoded.select(
        "doc_id",
        "source",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        "tokens.ids",
        (F.col("tokens.decoded") == F.col("text").cast("binary")).alias("decodes"),
    )


STAGES = [
    ("quality rules", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of a folder; each stage's table is kept."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
