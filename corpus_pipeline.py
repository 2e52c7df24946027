"""Turns a table of documents into packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is written as Parquet
and read again as the next stage's documents. All but the last return the columns of ``documents``.
Rows that share a ``doc_id`` count as one document; a null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.llm import mixing, packing, private, reports, similar, toxicity
from viewtally.llm.storage import stored
from viewtally.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the toxicity model does not reject."""
    model = reports.toxicity_model(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.where(F.col("score") < reports.TOXIC_SCORE).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the one with the lowest id, of each group of near copies."""
    groups = similar.similar_documents(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, with personal data replaced by its kind in brackets."""
    masked = private.mask_private(private.find_private(docs, private.train_tagger(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts that the mix takes; a text that it takes twice has two rows."""
    taken = mixing.mixed_texts(mixing.mix_sources(docs))
    return taken.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, cut into pieces and placed in training sequences."""
    ranks = reports.tokenizer_file("byte_bpe_50k.tiktoken")
    pieces = packing.token_pieces(docs.select("doc_id", "source", "text"), ranks, reports.SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, reports.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("private data", mask_private_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
