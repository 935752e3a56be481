"""The text and vector jobs on a folder of source tables, with their production settings."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (byte_pairs, credentials, exact_copies, mixing, neighbours, quality, repeated_bytes,
                         repeated_words, sharding, simhash, surrogates)
from blotter.llm.storage import store
from blotter.llm.text import word_count

SHARDS = 24
NEIGHBOURS = 10
QUALITY_THRESHOLD = 0.3
# Environment variable with the key of the surrogates.
SURROGATE_KEY = "SURROGATE_KEY"
SIMHASH_SHINGLE_WORDS = 4
SIMHASH_RADIUS = 4
MAX_REPEATS = 3
# Weights 1, 2 and 3: light sources fade out over the training run and heavy ones grow, so that it
# ends on the sources that matter most.
SCHEDULES = [[1.5, 0.5], [2.0, 2.0], [2.0, 4.0]]


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def exact_copies_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the document that stands for its text and the number of equal texts."""
    return exact_copies.find_copies(documents(spark, source_dir))


def documents_without_repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's bytes that 100-byte strings from earlier in the corpus cover, and a digest of
    the rest."""
    found = repeated_bytes.remove_repeated_bytes(documents(spark, source_dir))
    return found.select("doc_id", F.col("symbols").alias("n_bytes"), F.col("removed").alias("n_removed"),
                        F.col("spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words that 13-word sequences from earlier documents cover, and a digest of the
    rest."""
    found = repeated_words.remove_repeated_words(documents(spark, source_dir))
    return found.select("doc_id", F.col("symbols").alias("n_words"), F.col("removed").alias("n_removed"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's shard and slot, with its size in bytes (8 for the id) and a checksum of its
    text. Row counts of the shards differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, source_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of what they decode to."""
    vocabulary = byte_pairs.read_vocabulary(tokenizer_file())
    # Stored, so that an executor holds the tables of encoding and decoding one after the other.
    encoded = store(byte_pairs.encode(documents(spark, source_dir).select("doc_id", "text"), vocabulary), "tokens",
                    byte_pairs.GROUP_BYTES)
    return byte_pairs.decode(encoded, vocabulary).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its source's size and target in words and what the mix takes of it, in
    training order."""
    sizes = store(documents(spark, source_dir).select("doc_id", "source",
                                                      word_count("text").alias("size")), "sizes")
    mixed = mixing.mix(sizes, SCHEDULES, "size", max_repeats=MAX_REPEATS)
    return mixed.select("document.doc_id", "document.size", "source_size", "target",
                        (F.size("positions") * F.col("document.size")).alias("taken"),
                        F.try_element_at("positions", F.lit(1)).alias("first_position"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id among its near copies."""
    found = simhash.near_duplicates(documents(spark, source_dir), SIMHASH_SHINGLE_WORDS,
                                    SIMHASH_RADIUS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def vector_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, NEIGHBOURS)
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def held_out(id_col: str) -> Column:
    """The fifth of the documents that no model learns from, chosen by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_quality_model(spark: SparkSession, source_dir: str) -> quality.QualityModel:
    """A quality model of the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out("doc_id"))
    return quality.fit(documents(spark, source_dir), labels)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability of being good text, and the decision taken on it."""
    model = document_quality_model(spark, source_dir)
    return documents(spark, source_dir).select(
        "doc_id", held_out("doc_id").alias("held_out"),
        quality.quality_score(model, F.col("text")).alias("score")).withColumn(
            "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def private_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many mentions were. Without a key of its
    own, each run draws one, and its surrogates match those of no other."""
    key = os.environ.get(SURROGATE_KEY, "").encode() or secrets.token_bytes(32)
    return surrogates.replace_entities(documents(spark, source_dir).select("doc_id", "text"), key)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's secrets as kind:start:end, joined by commas; how many there are of the three
    basic kinds, and a digest of those."""
    found = credentials.find_secrets(documents(spark, source_dir))
    kinds = ["assign", "access", "hex"]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*names: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*names))

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
                        F.sha2(joined(of(*kinds)), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
