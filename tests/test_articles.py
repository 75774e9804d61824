"""Topic model: tokenising, labels, model tables, both weightings and evaluation."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from oriel.functions.text import tokens
from oriel.plans import articles as A

from .conftest import assert_matches_sql, write_tables

# A five-article training corpus with one stop word, and five test texts.
TRAIN = [
    (0, "train", "The profit rose, profit 2016"),
    (1, "train", "Inflation rose"),
    (2, "train", "Election vote"),
    (3, "train", "Bond market"),
    (4, "train", "Orphan"),
]
TEST = [
    (10, "test", "profit PROFIT"),
    (11, "test", "bond rose"),
    (12, "test", "vote bond"),
    (13, "test", "orphan"),
    (14, "test", "the 42 unseen"),
]
CODES = [(0, "CCAT,C15"), (1, "ECAT,MCAT"), (2, "GCAT"), (3, "MCAT"), (4, "C15"),
         (10, "CCAT"), (11, "MCAT"), (12, "MCAT"), (13, "ECAT"), (14, "GCAT")]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tiny_articles"), {
        "articles": TRAIN + TEST, "article_codes": CODES, "stop_words": [("the",)]})


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_model_tables_of_the_worked_example(spark, tiny):
    vocab = {r.term for r in A.article_vocabulary(spark, tiny).collect()}
    assert vocab == {"profit", "rose", "inflation", "election", "vote", "bond", "market", "orphan"}
    priors = _as_dict(A.class_priors(spark, tiny), "label", "prior")
    assert priors == pytest.approx({"CCAT": 0.2, "ECAT": 0.2, "GCAT": 0.2, "MCAT": 0.4})
    assert _as_dict(A.class_token_totals(spark, tiny), "label", "n_tokens") == {
        "CCAT": 3, "ECAT": 2, "GCAT": 2, "MCAT": 4}
    stats = {(r.label, r.term): (r.tf, r.df) for r in A.class_term_stats(spark, tiny).collect()}
    assert stats[("CCAT", "profit")] == (2, 1)
    d_w = _as_dict(A.term_doc_frequency(spark, tiny), "term", "d_w")
    assert d_w["rose"] == 3 and d_w["orphan"] == 0


def test_classes_and_scores_of_the_worked_example(spark, tiny):
    laplace = _as_dict(A.classify_articles_laplace(spark, tiny), "doc_id", "label")
    tfidf = _as_dict(A.classify_articles_tfidf(spark, tiny), "doc_id", "label")
    assert laplace == {10: "CCAT", 11: "MCAT", 12: "MCAT", 13: "MCAT"}
    assert tfidf == {10: "CCAT", 11: "MCAT", 12: "CCAT", 13: "CCAT"}
    scores = {(r.doc_id, r.label): r for r in A.article_class_scores(spark, tiny).collect()}
    assert scores[(10, "CCAT")].laplace_score == pytest.approx(-1.263241, abs=1e-6)
    assert scores[(11, "MCAT")].laplace_score == pytest.approx(-1.954243, abs=1e-6)
    assert scores[(12, "MCAT")].laplace_score == pytest.approx(-2.255273, abs=1e-6)
    assert scores[(13, "MCAT")].laplace_score == pytest.approx(-1.477121, abs=1e-6)
    assert all(math.isinf(scores[(12, c)].tfidf_score) for c in ("CCAT", "ECAT", "GCAT", "MCAT"))
    assert not any(d == 14 for d, _ in scores)


def test_accuracy_of_the_worked_example(spark, tiny):
    row = A.article_accuracy(spark, tiny).first()
    assert (row.n_scored, row.n_correct) == (4, 3)
    assert row.accuracy == pytest.approx(0.75)


def test_tokens_split_on_non_ascii_and_keep_mixed_digits(spark):
    df = spark.createDataFrame([("Café 3rd Quarter, 31th 2016 x_y",)], "text string")
    assert df.select(tokens(F.col("text")).alias("t")).first().t == ["caf", "3rd", "quarter", "31th", "2016", "x_y"]


def test_terms_ignore_case(spark, tiny, tmp_path):
    upper = write_tables(spark, tmp_path, {
        "articles": [(d, s, t.upper()) for d, s, t in TRAIN + TEST], "stop_words": [("the",)]})
    a = sorted(map(tuple, A.article_terms(spark, tiny).collect()))
    b = sorted(map(tuple, A.article_terms(spark, upper).collect()))
    assert a == b


def test_unpaired_inputs_fail(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {
        "articles": TRAIN, "article_codes": CODES[:4], "stop_words": [("the",)]})
    with pytest.raises(Exception, match="pair one to one"):
        A.load_labelled_articles(spark, folder).collect()
    with pytest.raises(Exception, match="pair one to one"):
        A.load_labelled_articles(spark, folder).count()


def test_class_without_tokens_fails(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {
        "articles": TRAIN[:2] + TEST, "article_codes": CODES[:2] + CODES[5:], "stop_words": [("the",)]})
    with pytest.raises(Exception, match="no training tokens"):
        A.classify_articles_laplace(spark, folder).collect()
    totals = {r.label: r.n_tokens for r in A.class_token_totals(spark, folder).collect()}
    assert len(totals) == 4 and 0 in totals.values()
    assert A.article_term_weights(spark, folder).count() == 4 * A.article_vocabulary(spark, folder).count()
    assert A.cross_validate_article_bayes(spark, folder).count() == 4
    A.article_class_scores(spark, folder).collect()
    A.classify_articles_tfidf(spark, folder).collect()


@pytest.mark.parametrize("name,sql", [
    ("rate_stop_word_candidates", A.RATE_STOP_WORD_CANDIDATES_SQL),
    ("article_terms", A.ARTICLE_TERMS_SQL),
    ("stem_article_terms", A.STEM_ARTICLE_TERMS_SQL),
    ("article_vocabulary", A.ARTICLE_VOCABULARY_SQL),
    ("article_target_labels", A.ARTICLE_TARGET_LABELS_SQL),
    ("class_term_stats", A.CLASS_TERM_STATS_SQL),
    ("class_priors", A.CLASS_PRIORS_SQL),
    ("class_max_tf", A.CLASS_MAX_TF_SQL),
    ("term_doc_frequency", A.TERM_DOC_FREQUENCY_SQL),
    ("article_term_weights", A.ARTICLE_TERM_WEIGHTS_SQL),
    ("article_class_scores", A.ARTICLE_CLASS_SCORES_SQL),
    ("classify_articles_laplace", A.CLASSIFY_LAPLACE_SQL),
    ("classify_articles_tfidf", A.CLASSIFY_TFIDF_SQL),
    ("article_accuracy", A.ARTICLE_ACCURACY_SQL),
    ("load_stop_words", A.LOAD_STOP_WORDS_SQL),
])
def test_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(A, name)(spark, sf001), sf001, sql)


def test_cross_validation_equals_refitting_each_fold(spark, sf001, tmp_path):
    """Each fold's figures equal a model refitted on the other folds and scored on this one."""
    cv = {r.fold: r for r in A.cross_validate_article_bayes(spark, sf001).collect()}
    arts = spark.read.parquet(os.path.join(sf001, "articles.parquet")).where("split = 'train'")
    codes = spark.read.parquet(os.path.join(sf001, "article_codes.parquet")).join(arts.select("doc_id"), "doc_id")
    stop = spark.read.parquet(os.path.join(sf001, "stop_words.parquet")).collect()
    for k in range(4):
        folded = arts.withColumn("split", F.when(F.col("doc_id") % 4 == k, "test").otherwise("train"))
        folder = write_tables(spark, tmp_path / f"fold{k}", {
            "articles": folded.collect(), "article_codes": codes.collect(), "stop_words": stop})
        one = A.article_accuracy(spark, folder).first()
        assert (cv[k].n_scored, cv[k].n_correct) == (one.n_scored, one.n_correct)


def test_approximate_vocabulary_size(spark, sf001):
    exact = {r.split: r.n for r in A.article_terms(spark, sf001).join(
        spark.read.parquet(os.path.join(sf001, "articles.parquet")).select("doc_id", "split"), "doc_id")
        .groupBy("split").agg(F.count_distinct("term").alias("n")).collect()}
    for r in A.approx_vocabulary_size(spark, sf001).collect():
        assert abs(r.approx_terms - exact[r.split]) <= 0.05 * exact[r.split]


def test_stemming_conflates_inflections(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {
        "articles": [(0, "train", "market markets marketing house"), (1, "test", "markets rose"), (2, "train", "houses")],
        "stop_words": [("the",)]})
    rows = {(r.doc_id, r.term): r.n for r in A.stem_article_terms(spark, folder).collect()}
    assert rows == {(0, "market"): 3, (0, "house"): 1, (1, "market"): 1, (1, "rose"): 1, (2, "house"): 1}


def test_prediction_lines_and_corpus_table(spark, tiny, tmp_path):
    out = str(tmp_path / "preds")
    A.run_classify_articles(spark, tiny, out)
    lines = [r.value for r in spark.read.text(out).collect()]
    want = [f"{r.doc_id} {r.label}" for r in A.classify_articles_laplace(spark, tiny).orderBy("doc_id").collect()]
    assert lines == want and lines
    corpus = str(tmp_path / "corpus")
    A.run_load_labelled_articles(spark, tiny, corpus)
    back = sorted(tuple(r) for r in spark.read.parquet(corpus).collect())
    assert back == sorted(tuple(r) for r in A.load_labelled_articles(spark, tiny).collect())


def test_forms_of_a_stem_count_as_one_term(spark, tmp_path):
    stems = [("profits", "profit"), ("profits", "profit"), ("votes", "vote"), ("vote", "ballot")]
    tables = {"articles": TRAIN + [(10, "test", "profits"), (11, "test", "profit profits"), (12, "test", "votes")],
              "article_codes": [c for c in CODES if c[0] < 13], "stop_words": [("the",)], "term_stems": stems}
    got = {r.doc_id: (r.label, r.score) for r in A.classify_articles_stemmed(
        spark, write_tables(spark, tmp_path / "stems", tables)).collect()}
    # "votes" becomes "vote", which is not stemmed again, while the training text's "vote" is "ballot".
    assert set(got) == {10, 11} and got[10] == got[11] and got[10][0] == "CCAT"
    plain = write_tables(spark, tmp_path / "plain", tables | {"term_stems": []})
    assert _as_dict(A.classify_articles_stemmed(spark, plain), "doc_id", "label") == \
        _as_dict(A.classify_articles_laplace(spark, plain), "doc_id", "label")
