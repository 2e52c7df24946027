"""Reports over a tables folder that holds ``documents`` and ``labels``.

Each applies one operator with production settings to the whole table. Tokenizer files come from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import (
    fingerprints,
    mixing,
    neighbors,
    packing,
    periods,
    private,
    quality,
    sentences,
    sharding,
    similar,
    tokens,
    toxicity,
)
from viewtally.session import run_folder
from viewtally.sources.tables import read_table

#: Tokens that fit into one training sequence.
SEQUENCE_TOKENS = 2048
#: A document with at least this score counts as toxic.
TOXIC_SCORE = 0.3
#: One label in four is kept out of training, by a checksum of the document's id.
HELD_OUT = "crc32(cast(doc_id AS string)) % 4 = 2"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages that an earlier one has."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentences.remove_repeated_sentences(docs)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document."""
    compared = fingerprints.compare_edited(read_table(spark, tables_dir, "documents"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text("lanes").alias("fingerprint"),
        fingerprints.as_text("edited_lanes").alias("edited_fingerprint"),
        fingerprints.likeness("lanes", "edited_lanes").alias("near_edited"),
        F.coalesce(fingerprints.likeness("lanes", "next_lanes"), F.lit(0.0)).alias("near_next"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix to the target weights takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "passes", "parts")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each document among those that share 85 % of their four-word shingles."""
    return similar.similar_documents(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's length in tokens, and whether it is too long for one sequence."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = tokens.with_token_counts(docs, tokenizer_file("word_bpe_49k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document, its cleaned text, and whether it is worth keeping."""
    return quality.clean_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS)
    packed = packing.pack_pieces(pieces, SEQUENCE_TOKENS)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts and places by pattern, and all places."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = private.find_private(docs, private.train_tagger(docs))
    places = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    by_pattern = "filter(private, s -> s.by_pattern)"
    counts = [
        F.expr(f"cast(size(filter(private, s -> s.by_pattern AND s.kind = '{kind}')) AS long)").alias(f"n_{kind}")
        for kind in private.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.expr(places.format(by_pattern)), 256).alias("base_sha256"),
        F.expr(places.format("private")).alias("spans"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model trained on the labels that are not held out."""
    return toxicity.train_on(docs, labels.where(f"NOT {HELD_OUT}"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score and the sentences behind it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        F.expr(HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "offending",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and place there, from a full shuffle of the corpus written as 40 shards."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    folder = run_folder(spark, "shards")
    sharding.write_shards(docs, folder, "doc_id")
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(folder).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every vector whose id 20 divides."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbors.top_products(vectors, vectors.where("vec_id % 20 = 0"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest stretch that repeats itself, and checksums of all of them and of what is left."""
    every = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')"
    longest = "array_min(transform(runs, r -> struct(-r.length AS less, r.start AS start, r.period AS period)))"
    found = periods.with_runs(docs.select("doc_id", "text")).withColumn("longest", F.expr(longest))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        (-F.col("longest.less")).alias("length"),
        "longest.period",
        F.expr("1000 * -longest.less div longest.period").alias("exponent_milli"),
        F.sha2(F.expr(every), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
