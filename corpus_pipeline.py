"""Prepares a text corpus for training: filter, deduplicate, mix and encode.

Each stage is a function of (session, documents, folder of tables) and returns a
DataFrame, which is written before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oriel.llm.exact_dedup import drop_exact_duplicates
from oriel.llm.mixing import take_mix
from oriel.llm.pieces import encode_documents
from oriel.llm.quality import fit_line_model, keep_good
from oriel.llm.queries import tokenizer_path
from oriel.llm.simhash import keep_one_per_group
from oriel.llm.texts import read_corpus
from oriel.session import materialise


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the line classifier accepts; it learns from the folder's labels."""
    return keep_good(docs, fit_line_model(docs, read_corpus(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources in their target shares; a document taken twice is two rows."""
    return take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every row of the mix."""
    return encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("drop_low_quality", drop_low_quality),
    ("drop_copies", drop_copies),
    ("drop_near_copies", drop_near_copies),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the encoded corpus."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
