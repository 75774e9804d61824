"""Tokenising, stop-word removal, label expansion and vocabulary building."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oriel.functions.common import checked_broadcast, pair_one_to_one
from oriel.functions.text import ALL_DIGITS, raw_tokens, target_labels

TOPICS = ("CCAT", "ECAT", "GCAT", "MCAT")


def stop_word_set(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words exactly as stored: no trimming, no case folding."""
    return stop_words.select("term").where(F.col("term").isNotNull()).distinct()


def term_occurrences(docs: DataFrame, stop_words: DataFrame, id_col: str = "doc_id",
                     carry: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: lower-cased, all-digit tokens and stop words removed.

    ``carry`` columns of ``docs`` ride along with each token.
    """
    pieces = docs.select(id_col, *carry, F.explode(raw_tokens(F.col("text"))).alias("piece"))
    occ = pieces.where(F.col("piece") != "").select(id_col, *carry, F.lower("piece").alias("term"))
    occ = occ.where(~F.col("term").rlike(ALL_DIGITS))
    return occ.join(checked_broadcast(stop_word_set(stop_words)), "term", "left_anti")


def term_counts(docs: DataFrame, stop_words: DataFrame, id_col: str = "doc_id",
                carry: Sequence[str] = ()) -> DataFrame:
    """Per document and distinct term, ``n`` = its number of occurrences."""
    occ = term_occurrences(docs, stop_words, id_col, carry)
    return occ.groupBy(id_col, *carry, "term").agg(F.count(F.lit(1)).alias("n"))


def replace_by_stems(doc_terms: DataFrame, stems: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document and stem, ``n`` = occurrences of all its forms.

    ``stems`` holds (term, stem) rows, looked up once; a term without one stands for itself.
    """
    known = stems.groupBy("term").agg(F.min("stem").alias("stem"))
    stemmed = doc_terms.join(checked_broadcast(known), "term", "left")
    return stemmed.groupBy(id_col, F.coalesce("stem", "term").alias("term")).agg(F.sum("n").alias("n"))


def vocabulary(doc_terms: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct terms, per model key when ``keys`` are given."""
    return doc_terms.select(*keys, "term").distinct()


def paired_articles(articles: DataFrame, codes: DataFrame) -> DataFrame:
    """Articles with the code line of the same ``doc_id``; fails if either side lacks a row."""
    return pair_one_to_one(articles, codes, "doc_id", "articles and article codes")


def article_labels(articles: DataFrame, codes: DataFrame, split: str | None = "train",
                   classes: Sequence[str] = TOPICS) -> DataFrame:
    """One row per article of ``split`` and distinct target label it carries.

    Codes must equal a class exactly: ' ECAT' or 'ccat' are not labels.
    The pairing check runs over the narrow (doc_id, split, codes) projection,
    so article text is never shuffled for it.
    """
    paired = paired_articles(articles.select("doc_id", "split"), codes)
    if split is not None:
        paired = paired.where(F.col("split") == split)
    return paired.select("doc_id", F.explode(target_labels(F.col("codes"), classes)).alias("label"))


def conflate_terms(doc_terms: DataFrame, stems: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Map each term through a (term, stem) table and re-count per document.

    Terms absent from the table keep their own form. The stem table is joined
    by term with a shuffle, as it grows with the vocabulary.
    """
    mapped = doc_terms.join(stems.select("term", "stem"), "term", "left")
    return (mapped.select(id_col, F.coalesce("stem", "term").alias("term"), "n")
            .groupBy(id_col, "term").agg(F.sum("n").alias("n")))


def suffix_stems(vocab: DataFrame, suffixes: Sequence[str] = ("ings", "ing", "ed", "es", "s")) -> DataFrame:
    """A (term, stem) table derived from a vocabulary by suffix stripping.

    A term maps to its shorter form only when that form is itself in the
    vocabulary and keeps at least three characters, so unrelated words are
    not merged. Of several suffixes that leave a known form, the longest wins:
    "houses" becomes "house", as "hous" is no word.
    """
    endings = F.explode(F.array(*[F.lit(s) for s in suffixes])).alias("suffix")
    cands = vocab.select("term", endings).where(F.endswith("term", "suffix")).select(
        "term", F.expr("left(term, length(term) - length(suffix))").alias("stem")).where(F.length("stem") >= 3)
    known = vocab.select(F.col("term").alias("stem"))
    return cands.join(known, "stem", "left_semi").groupBy("term").agg(
        F.min_by("stem", F.length("stem")).alias("stem"))
