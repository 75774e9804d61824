"""The corpus jobs as functions of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oriel.llm.byte_pairs import decode_ids, encode_texts
from oriel.llm.exact_dedup import exact_duplicates
from oriel.llm.licenses import scan_licenses
from oriel.llm.mixing import mix_sources
from oriel.llm.near_lines import repeated_lines
from oriel.llm.passages import repeated_passages
from oriel.llm.pieces import encode_documents
from oriel.llm.quality import GOOD_SCORE, apply_quality_rules, fit_line_model, held_out, score_quality
from oriel.llm.ranked_search import rank_documents
from oriel.llm.simhash import near_duplicates
from oriel.llm.spelling import spelling_variants
from oriel.llm.texts import read_corpus
from oriel.llm.token_files import token_digests, write_tokens
from oriel.session import new_work_path

# Separates documents in the token files.
END_ID = 2


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and digest what the files hold."""
    path = new_work_path(spark, "token-files")
    write_tokens(read_corpus(spark, data_dir), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return token_digests(spark, path)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the weighted mix of sources takes."""
    return mix_sources(read_corpus(spark, data_dir)).drop("source")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy that stays in its place."""
    return exact_duplicates(read_corpus(spark, data_dir))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with a check that they decode to its text."""
    return encode_documents(read_corpus(spark, data_dir), tokenizer_path("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model of its lines."""
    docs = read_corpus(spark, data_dir)
    model = fit_line_model(docs, read_corpus(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def passage_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat an earlier document."""
    return repeated_passages(read_corpus(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return near_duplicates(read_corpus(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and tags of every document."""
    return scan_licenses(read_corpus(spark, data_dir))


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line with at most one character changed."""
    return repeated_lines(read_corpus(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it stays."""
    docs = read_corpus(spark, data_dir)
    return apply_quality_rules(docs, fit_line_model(docs, read_corpus(spark, data_dir, "labels")))


def byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest of what they decode to."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_corpus(spark, data_dir), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the corpus with the common form that each is a spelling variant of."""
    return spelling_variants(read_corpus(spark, data_dir))


def ranked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return rank_documents(read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark"))
