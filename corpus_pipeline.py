"""The corpus pipeline: from raw documents to the token ids of a training run.

Each stage takes the documents its predecessor kept and decides on all of them: texts of low quality
go, then exact copies, then near copies; what is left is mixed to the target weights of its sources
and encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import byte_pairs, exact_copies, mixing, quality, queries, simhash
from blotter.llm.columns import free_name
from blotter.llm.storage import store
from blotter.llm.text import word_count


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. It learns from the labelled documents
    of the source folder."""
    model = queries.document_quality_model(spark, sf_dir)
    return docs.where(quality.quality_score(model, F.col("text")) >= queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text, white space apart."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group that SimHash links."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_RADIUS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target asks for; `position` is the
    moment of training, from 0 to 1, at which a row is due."""
    size = free_name(docs, "words")
    mixed = mixing.mix(docs.withColumn(size, word_count("text")), queries.SCHEDULES, size,
                       max_repeats=queries.MAX_REPEATS)
    return mixing.training_order(mixed).drop(size)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and whether they decode to the text. Sorted by
    `position`, the rows are in training order. Columns of these names are replaced.

    The ids are stored before they are decoded, so that an executor holds the tables of one of the two
    at a time."""
    vocabulary = byte_pairs.read_vocabulary(queries.tokenizer_file())
    digest, decoded = free_name(docs, "sha256"), free_name(docs, "bytes")
    rows = docs.withColumn(digest, F.sha2(F.coalesce("text", F.lit("")), 256))
    encoded = store(byte_pairs.encode(rows, vocabulary), "tokens", byte_pairs.GROUP_BYTES)
    return (byte_pairs.decode(encoded, vocabulary, bytes_col=decoded)
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
            .withColumn("round_trip", F.sha2(decoded, 256) == F.col(digest))
            .drop(decoded, digest))


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenisation", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is stored before the next."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
