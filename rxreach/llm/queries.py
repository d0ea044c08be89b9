"""Corpus jobs over a folder of tables.

Each job takes (spark, folder) and returns one row per document, vector or
page with what its operator decided, in digest form: counts, ids and hashes
that can be compared between runs and engines without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxreach.llm import (
    mixing,
    packing,
    passage_quality,
    quality_rules,
    ranked_search,
    sharding,
    substring_dedup,
    token_alignment,
    vector_dedup,
)
from rxreach.llm.bpe import BpeColumns
from rxreach.llm.jaccard_join import JaccardJoin

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
VOCABULARY_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
HELD_OUT_FOLDS = 5
LEAST_SCORE = 0.3
SHARDS = 16


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document to BPE tokens, decode them again, and digest both.

    The rank file defaults to the multilingual one in ``TOKENIZER_DIR``.
    """
    bpe = BpeColumns(spark, ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return bpe_digests(_read(spark, folder, "documents"), bpe)


def bpe_digests(documents: DataFrame, bpe: BpeColumns) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of documents."""
    encoded = documents.select("doc_id", bpe.round_trip("text").alias("tokens"))
    return encoded.select(
        "doc_id",
        (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether rules and classifier keep it."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    model = quality_rules.train_classifier(documents, _read(spark, folder, "labels"))
    judged = quality_rules.judge_quality(documents, model)
    return judged.select("doc_id", "statistics.*", "base_failed", "kept", "probability")


def passage_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from attention over its passages.

    Every fifth document by hash is held out of training, to measure the model.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % HELD_OUT_FOLDS == 0
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    model = passage_quality.train_attention(documents, _read(spark, folder, "labels"), where=~held_out)
    return documents.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_SCORE).cast("int")
    )


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into contiguous shards with nearly equal bytes of text."""
    text = F.coalesce("text", F.lit(""))
    sized = _read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shard_by_size(sized, "size", ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    return mixing.Mixture(_read(spark, folder, "documents")).taken().select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of every document repeat a long passage of an earlier one."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    marked = substring_dedup.with_repeats(documents)
    return marked.select("doc_id", substring_dedup.kept_digest("text", "spans").alias("kept")).select(
        "doc_id", "kept.*"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 85 % of common four-word shingles."""
    documents = _read(spark, folder, "documents").select("doc_id", "text")
    joined = JaccardJoin(words_each=4, percent=85).components(documents)
    return joined.select("doc_id", "n_shingles", "component_id")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.95."""
    return vector_dedup.link_vectors(_read(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return ranked_search.rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document.

    ``tokenizers`` is the folder with both vocabulary files, by default ``TOKENIZER_DIR``.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    alignment = token_alignment.TokenAlignment(
        _read(spark, folder, "documents"), os.path.join(files, VOCABULARY_FILE), os.path.join(files, PIECES_FILE)
    )
    return alignment.scores().select("doc_id", *token_alignment.COUNTS, "groups_sha256")


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    vocabulary = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    pieces = packing.pack_documents(_read(spark, folder, "documents"), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
