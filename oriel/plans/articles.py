"""Topic classification of news articles with multinomial naive Bayes.

Training articles feed the vocabulary (all of them) and the class statistics
(those carrying one of the four target topics). Test articles are scored
against the model; every step is a join or an aggregation, so the plan runs
unchanged from a laptop to a cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oriel.functions.common import checked_broadcast
from oriel.operators import bayes
from oriel.operators.text import (TOPICS, article_labels, conflate_terms, paired_articles,
                                  replace_by_stems, stop_word_set, suffix_stems, term_counts)
from oriel.session import reuse, spread
from oriel.sources.files import read_numbered_lines
from oriel.sources.tables import Tables

FOLDS = 4


@dataclass
class ArticleModel:
    model: bayes.BayesModel
    train_terms: DataFrame
    test_terms: DataFrame


def _split_terms(t: Tables, split: str, stemmed: bool = False) -> DataFrame:
    docs = spread(t.articles.where(F.col("split") == split).select("doc_id", "text"))
    terms = term_counts(docs, t.stop_words)
    return replace_by_stems(terms, t.term_stems) if stemmed else terms


def build_model(spark: SparkSession, data_dir: str, require_tokens: bool = False, stemmed: bool = False) -> ArticleModel:
    """Train the topic model on split 'train'; also return the test documents' terms.

    ``require_tokens`` fails the job when a topic has no training tokens;
    ``stemmed`` counts the forms of a word as one term.
    """
    t = Tables(spark, data_dir)
    train_terms = reuse(_split_terms(t, "train", stemmed).withColumn(bayes.MODEL, F.lit(0)))
    test_terms = _split_terms(t, "test", stemmed).withColumn(bayes.MODEL, F.lit(0))
    labels = article_labels(t.articles, t.article_codes, "train").withColumn(bayes.MODEL, F.lit(0))
    model = bayes.train(train_terms, labels, classes=TOPICS, require_tokens=require_tokens)
    return ArticleModel(model, train_terms, test_terms)


def classify_article_files(spark: SparkSession, train: str, codes: str, test: str, stop_words: str) -> DataFrame:
    """Topic of each test line (line_no, label), trained on text files alone.

    ``train`` and ``test`` hold one article per line, ``codes`` the topic codes of the
    training line at the same place, ``stop_words`` one word per line. Each is a file or a
    folder of parts in name order. Test lines without a known term give no row. Fails when
    articles and codes differ in length or a topic has no training tokens.
    """
    def numbered(path: str, column: str) -> DataFrame:
        return read_numbered_lines(spark, path).select(
            F.col("line_no").alias("doc_id"), F.col("line").alias(column), F.lit(0).alias(bayes.MODEL))

    stops = spark.read.text(stop_words).select(F.col("value").alias("term"))
    articles = numbered(train, "text")
    labels = article_labels(articles.withColumn("split", F.lit("train")), numbered(codes, "codes").drop(bayes.MODEL))
    train_terms = reuse(term_counts(spread(articles), stops, carry=[bayes.MODEL]))
    model = bayes.train(train_terms, labels.withColumn(bayes.MODEL, F.lit(0)), classes=TOPICS, require_tokens=True)
    scores = bayes.score(term_counts(spread(numbered(test, "text")), stops, carry=[bayes.MODEL]), model)
    return bayes.best_class(scores, "laplace_score").select(F.col("doc_id").alias("line_no"), "label")


def run_classify_article_files(spark: SparkSession, train: str, codes: str, test: str, stop_words: str,
                               out_dir: str) -> None:
    """The full job on text files: one 'line_no label' line per classified test line, in line order."""
    from oriel.sources.sinks import write_prediction_lines
    preds = classify_article_files(spark, train, codes, test, stop_words)
    write_prediction_lines(preds, ["line_no"], ["line_no", "label"], out_dir)


def load_labelled_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles paired with their code line by doc_id; fails unless the pairing is one to one."""
    t = Tables(spark, data_dir)
    return paired_articles(t.articles, t.article_codes).select("doc_id", "split", "text", "codes")


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop-word list as a set, values exactly as stored."""
    return stop_word_set(Tables(spark, data_dir).stop_words)


def article_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article (both splits) and distinct kept term, its number of occurrences."""
    t = Tables(spark, data_dir)
    return term_counts(spread(t.articles.select("doc_id", "text")), t.stop_words)


def rate_stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How common every term of the labelled training articles is, and what it tells about the topic.

    ``share`` of the (article, label) pairs hold the term; ``information`` is the
    mutual information, in bits, of the label and of whether an article holds it.
    Common terms that tell little are candidates for the stop-word list;
    ``listed`` ones are on it already.
    """
    t = Tables(spark, data_dir)
    labels = article_labels(t.articles, t.article_codes, "train")
    docs = spread(t.articles.where(F.col("split") == "train").select("doc_id", "text"))
    held = term_counts(docs, t.stop_words.limit(0)).join(labels, "doc_id").groupBy("term").agg(
        *[F.count_if(F.col("label") == c).alias(c) for c in TOPICS])
    sizes = labels.agg(*[F.count_if(F.col("label") == c).alias(c) for c in TOPICS]).first().asDict()
    total = sum(sizes.values())

    def part(both: Column, term: Column, label: int) -> Column:
        """What one combination adds, from the pairs that have it, its side of the term, and its label."""
        return F.when(both > 0, both / total * F.log2(both * total / (term * label))).otherwise(0.0)

    having = sum(F.col(c) for c in TOPICS)
    bits = sum(part(F.col(c), having, n) + part(n - F.col(c), total - having, n) for c, n in sizes.items())
    listed = stop_word_set(t.stop_words).withColumn("listed", F.lit(True))
    return held.join(checked_broadcast(listed), "term", "left").select(
        "term", (having / total).alias("share"), F.when(bits >= 1e-9, bits).otherwise(0.0).alias("information"),
        F.coalesce("listed", F.lit(False)).alias("listed"))


def article_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terms over all training articles, labelled or not."""
    return _split_terms(Tables(spark, data_dir), "train").select("term").distinct()


def article_target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per training article and distinct target topic in its codes."""
    t = Tables(spark, data_dir)
    return article_labels(t.articles, t.article_codes, "train")


def class_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and term: occurrences (tf) and articles holding it (df)."""
    return build_model(spark, data_dir).model.stats.select("label", "term", "tf", "df")


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unsmoothed topic priors over (article, topic) pairs."""
    return build_model(spark, data_dir).model.classes.select("label", "n_docs", "prior")


def class_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total token occurrences per topic."""
    return build_model(spark, data_dir).model.classes.select("label", "n_tokens")


def class_max_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single-term count per topic, null for a topic without terms."""
    return build_model(spark, data_dir).model.classes.select("label", "max_tf")


def term_doc_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vocabulary term, document frequency summed over topics (0 if only unlabelled)."""
    m = build_model(spark, data_dir).model
    d_w = m.stats.groupBy("term").agg(F.sum("df").alias("d_w"))
    return (m.vocab.join(d_w, "term", "left")
            .select("term", F.coalesce("d_w", F.lit(0)).cast("long").alias("d_w")))


def article_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full topic-by-term model table with both log weights."""
    return bayes.weight_grid(build_model(spark, data_dir).model).select("label", "term", "tf", "laplace", "tfidf")


def article_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test article with a vocabulary term and per topic, both log-scores."""
    m = build_model(spark, data_dir)
    return bayes.score(m.test_terms, m.model).select("doc_id", "label", "laplace_score", "tfidf_score")


def _classify(spark: SparkSession, data_dir: str, score_col: str, require_tokens: bool = False) -> DataFrame:
    m = build_model(spark, data_dir, require_tokens)
    return bayes.best_class(bayes.score(m.test_terms, m.model), score_col).select("doc_id", "label")


def classify_articles_laplace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely topic of each test article, add-one smoothed weights.

    Fails when a topic has no training tokens.
    """
    return _classify(spark, data_dir, "laplace_score", require_tokens=True)


def classify_articles_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely topic of each test article, unsmoothed tf-idf weights."""
    return _classify(spark, data_dir, "tfidf_score")


def classify_articles_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely topic of each test article and its add-one score, with word forms joined by stem.

    Fails when a topic has no training tokens.
    """
    m = build_model(spark, data_dir, require_tokens=True, stemmed=True)
    scores = bayes.score(m.test_terms, m.model)
    best = bayes.best_class(scores, "laplace_score")
    return best.join(scores.withColumnRenamed("laplace_score", "score"), [bayes.MODEL, "doc_id", "label"]).select(
        "doc_id", "label", "score")


def run_classify_articles(spark: SparkSession, data_dir: str, out_dir: str, weighting: str = "laplace") -> None:
    """The full job: classify the test articles and write one 'doc_id label' line per
    classified article, in doc_id order (``weighting`` is 'laplace' or 'tfidf')."""
    from oriel.sources.sinks import write_prediction_lines
    preds = classify_articles_laplace(spark, data_dir) if weighting == "laplace" else \
        classify_articles_tfidf(spark, data_dir)
    write_prediction_lines(preds, ["doc_id"], ["doc_id", "label"], out_dir)


def run_load_labelled_articles(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the paired corpus as a Parquet table; fails if articles and codes do not pair."""
    from oriel.sources.sinks import write_table
    write_table(load_labelled_articles(spark, data_dir), out_dir)


def _accuracy(predictions: DataFrame, truth: DataFrame, keys: list[str]) -> DataFrame:
    """n_scored: documents with a prediction and a target label; n_correct: prediction among labels."""
    truth_sets = truth.groupBy(*keys, "doc_id").agg(F.collect_set("label").alias("labels"))
    hits = predictions.join(truth_sets, [*keys, "doc_id"])
    return hits.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if(F.array_contains("labels", F.col("label"))).alias("n_correct"))


def article_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the add-one classifier on test articles against their codes."""
    t = Tables(spark, data_dir)
    preds = classify_articles_laplace(spark, data_dir)
    truth = article_labels(t.articles, t.article_codes, "test")
    counts = _accuracy(preds.withColumn("k", F.lit(0)), truth.withColumn("k", F.lit(0)), ["k"])
    one = spark.range(1).select(F.lit(0).alias("k"))
    return (one.join(counts, "k", "left")
            .select(F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"),
                    F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"))
            .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_scored"))))


def cross_validate_article_bayes(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """k-fold cross-validation (fold = doc_id mod k) of the add-one classifier.

    All folds train and score in one plan: each training document's terms are
    replicated to the models of the folds it does not belong to, and the
    model key keeps the folds apart in every join and aggregation.
    """
    t = Tables(spark, data_dir)
    fold = F.pmod(F.col("doc_id"), F.lit(folds)).cast("int")
    others = F.filter(F.array(*[F.lit(k) for k in range(folds)]), lambda k: k != fold)
    terms = reuse(_split_terms(t, "train"))
    labels = article_labels(t.articles, t.article_codes, "train")
    fit_terms = terms.withColumn(bayes.MODEL, F.explode(others))
    fit_labels = labels.withColumn(bayes.MODEL, F.explode(others))
    model = bayes.train(fit_terms, fit_labels, classes=TOPICS)
    held_terms = terms.withColumn(bayes.MODEL, fold)
    preds = bayes.best_class(bayes.score(held_terms, model), "laplace_score")
    truth = labels.withColumn(bayes.MODEL, fold)
    counts = _accuracy(preds, truth, [bayes.MODEL])
    all_folds = spark.range(folds).select(F.col("id").cast("int").alias(bayes.MODEL))
    return (all_folds.join(counts, bayes.MODEL, "left")
            .select(F.col(bayes.MODEL).alias("fold"),
                    F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"),
                    F.coalesce("n_correct", F.lit(0)).cast("long").alias("n_correct"))
            .withColumn("accuracy", F.try_divide(F.col("n_correct").cast("double"), F.col("n_scored"))))


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms per split, by HyperLogLog++ sketches merged across tasks."""
    t = Tables(spark, data_dir)
    from oriel.operators.text import term_occurrences
    occ = term_occurrences(t.articles.select("doc_id", "split", "text"), t.stop_words, carry=["split"])
    return occ.groupBy("split").agg(F.approx_count_distinct("term", rsd).alias("approx_terms"))


def stem_article_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article and stem, occurrences after conflating inflected terms.

    The term-to-stem table is derived from the training vocabulary by suffix
    stripping (a term maps to a shorter vocabulary word it ends with), then
    applied to every article before counting, as the stemmed model variant
    would count.
    """
    t = Tables(spark, data_dir)
    vocab = _split_terms(t, "train").select("term").distinct()
    stems = suffix_stems(vocab)
    counts = term_counts(spread(t.articles.select("doc_id", "text")), t.stop_words)
    return conflate_terms(counts, stems)


# DuckDB statements over the raw tables that state what the queries return.
_TEXT_CTES = """
WITH raw_tokens AS (
  SELECT doc_id, split, lower(tok) AS term
  FROM (SELECT doc_id, split, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS tok FROM articles)
), doc_terms AS (
  SELECT doc_id, split, term, count(*) AS n FROM raw_tokens
  WHERE NOT regexp_full_match(term, '[0-9]+')
    AND term NOT IN (SELECT term FROM stop_words WHERE term IS NOT NULL)
  GROUP BY ALL
), labels AS (
  SELECT DISTINCT a.doc_id, a.split, c.code AS label
  FROM articles a JOIN (SELECT doc_id, unnest(string_split(codes, ',')) AS code FROM article_codes) c USING (doc_id)
  WHERE c.code IN ('CCAT', 'ECAT', 'GCAT', 'MCAT')
), classes AS (
  SELECT * FROM (VALUES ('CCAT', 0), ('ECAT', 1), ('GCAT', 2), ('MCAT', 3)) v(label, rank)
), train_terms AS (SELECT doc_id, term, n FROM doc_terms WHERE split = 'train'),
train_labels AS (SELECT doc_id, label FROM labels WHERE split = 'train'),
vocab AS (SELECT DISTINCT term FROM train_terms),
stats AS (
  SELECT l.label, t.term, sum(t.n)::BIGINT AS tf, count(*)::BIGINT AS df
  FROM train_terms t JOIN train_labels l USING (doc_id) GROUP BY ALL
), n_pairs AS (SELECT count(*) AS n FROM train_labels),
v AS (SELECT count(*) AS v FROM vocab),
class_tab AS (
  SELECT c.label, c.rank, coalesce(d.n_docs, 0)::BIGINT AS n_docs,
         coalesce(coalesce(d.n_docs, 0)::DOUBLE / nullif((SELECT n FROM n_pairs), 0), 0.0) AS prior,
         coalesce(s.n_tokens, 0)::BIGINT AS n_tokens, s.max_tf::BIGINT AS max_tf
  FROM classes c
  LEFT JOIN (SELECT label, count(*) AS n_docs FROM train_labels GROUP BY 1) d USING (label)
  LEFT JOIN (SELECT label, sum(tf) AS n_tokens, max(tf) AS max_tf FROM stats GROUP BY 1) s USING (label)
), dw AS (SELECT term, sum(df)::BIGINT AS d_w FROM stats GROUP BY 1),
weights AS (
  SELECT c.label, v.term, coalesce(s.tf, 0)::BIGINT AS tf,
         log10((coalesce(s.tf, 0) + 1)::DOUBLE / (c.n_tokens + (SELECT v FROM v))) AS laplace,
         CASE WHEN coalesce(s.tf, 0) = 0 OR coalesce(d.d_w, 0) = 0 OR d.d_w = (SELECT n FROM n_pairs)
              THEN '-inf'::DOUBLE
              ELSE log10(s.tf::DOUBLE / c.n_tokens) + log10(log10((SELECT n FROM n_pairs)::DOUBLE / d.d_w)) END AS tfidf
  FROM vocab v CROSS JOIN class_tab c
  LEFT JOIN stats s ON s.label = c.label AND s.term = v.term
  LEFT JOIN dw d ON d.term = v.term
), test_terms AS (SELECT DISTINCT doc_id, term FROM doc_terms WHERE split = 'test'),
scores AS (
  SELECT t.doc_id, w.label, c.rank,
         CASE WHEN c.prior > 0 THEN log10(c.prior) ELSE '-inf'::DOUBLE END + sum(w.laplace) AS laplace_score,
         CASE WHEN c.prior > 0 THEN log10(c.prior) ELSE '-inf'::DOUBLE END + sum(w.tfidf) AS tfidf_score
  FROM test_terms t JOIN weights w USING (term) JOIN class_tab c USING (label)
  GROUP BY t.doc_id, w.label, c.rank, c.prior
)
"""

ARTICLE_TERMS_SQL = _TEXT_CTES + "SELECT doc_id, term, n FROM doc_terms"
ARTICLE_VOCABULARY_SQL = _TEXT_CTES + "SELECT term FROM vocab"
ARTICLE_TARGET_LABELS_SQL = _TEXT_CTES + "SELECT doc_id, label FROM train_labels"
CLASS_TERM_STATS_SQL = _TEXT_CTES + "SELECT label, term, tf, df FROM stats"
CLASS_PRIORS_SQL = _TEXT_CTES + "SELECT label, n_docs, prior FROM class_tab"
CLASS_TOKEN_TOTALS_SQL = _TEXT_CTES + "SELECT label, n_tokens FROM class_tab"
CLASS_MAX_TF_SQL = _TEXT_CTES + "SELECT label, max_tf FROM class_tab"
TERM_DOC_FREQUENCY_SQL = _TEXT_CTES + (
    "SELECT v.term, coalesce(d.d_w, 0)::BIGINT AS d_w FROM vocab v LEFT JOIN dw d USING (term)")
ARTICLE_TERM_WEIGHTS_SQL = _TEXT_CTES + "SELECT label, term, tf, laplace, tfidf FROM weights"
ARTICLE_CLASS_SCORES_SQL = _TEXT_CTES + "SELECT doc_id, label, laplace_score, tfidf_score FROM scores"
_BEST = """
SELECT doc_id, label FROM (
  SELECT doc_id, label, row_number() OVER (
    PARTITION BY doc_id ORDER BY round({col}, 9) DESC, rank) AS r
  FROM scores) WHERE r = 1
"""
CLASSIFY_LAPLACE_SQL = _TEXT_CTES + _BEST.format(col="laplace_score")
CLASSIFY_TFIDF_SQL = _TEXT_CTES + _BEST.format(col="tfidf_score")
ARTICLE_ACCURACY_SQL = _TEXT_CTES + """
, preds AS (""" + _BEST.format(col="laplace_score") + """),
hits AS (
  SELECT p.doc_id, bool_or(p.label = l.label) AS correct
  FROM preds p JOIN labels l ON l.doc_id = p.doc_id AND l.split = 'test' GROUP BY p.doc_id)
SELECT count(*)::BIGINT AS n_scored, count(*) FILTER (WHERE correct)::BIGINT AS n_correct,
       (count(*) FILTER (WHERE correct))::DOUBLE / nullif(count(*), 0) AS accuracy FROM hits
"""
LOAD_STOP_WORDS_SQL = "SELECT DISTINCT term FROM stop_words WHERE term IS NOT NULL"
LOAD_LABELLED_ARTICLES_SQL = (
    "SELECT a.doc_id, a.split, a.text, c.codes FROM articles a JOIN article_codes c USING (doc_id)")
STEM_ARTICLE_TERMS_SQL = _TEXT_CTES + """
, all_vocab AS (SELECT DISTINCT term FROM doc_terms WHERE split = 'train'),
cands AS (
  SELECT term, left(term, length(term) - length(suffix)) AS stem
  FROM all_vocab, (VALUES ('ings'), ('ing'), ('es'), ('ed'), ('s')) AS endings(suffix) WHERE ends_with(term, suffix)
),
stems AS (
  SELECT term, min_by(stem, length(stem)) AS stem FROM cands
  WHERE length(stem) >= 3 AND stem IN (SELECT term FROM all_vocab) GROUP BY term
)
SELECT d.doc_id, coalesce(s.stem, d.term) AS term, sum(d.n)::BIGINT AS n
FROM doc_terms d LEFT JOIN stems s USING (term) GROUP BY ALL
"""
RATE_STOP_WORD_CANDIDATES_SQL = r"""
WITH pairs AS (
  SELECT DISTINCT a.doc_id, c.code AS label
  FROM articles a JOIN (SELECT doc_id, unnest(string_split(codes, ',')) AS code FROM article_codes) c USING (doc_id)
  WHERE a.split = 'train' AND c.code IN ('CCAT', 'ECAT', 'GCAT', 'MCAT')
), held AS (
  SELECT DISTINCT doc_id, lower(tok) AS term
  FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS tok FROM articles WHERE split = 'train')
  WHERE NOT regexp_full_match(tok, '[0-9]+')
), sizes AS (SELECT label, count(*)::DOUBLE AS n FROM pairs GROUP BY 1),
total AS (SELECT sum(n) AS n FROM sizes),
both_sides AS (SELECT term, label, count(*)::DOUBLE AS n FROM held JOIN pairs USING (doc_id) GROUP BY ALL),
terms AS (SELECT term, sum(n) AS n FROM both_sides GROUP BY 1),
cells AS (
  SELECT t.term, t.n AS n_term, s.n AS n_label, coalesce(b.n, 0) AS n FROM terms t CROSS JOIN sizes s
  LEFT JOIN both_sides b ON b.term = t.term AND b.label = s.label
), parts AS (
  SELECT term, n_term, n_label, n FROM cells
  UNION ALL SELECT term, (SELECT n FROM total) - n_term, n_label, n_label - n FROM cells
), bits AS (
  SELECT term, sum(CASE WHEN n > 0 THEN n / (SELECT n FROM total) * log2(n * (SELECT n FROM total) / (n_term * n_label)) ELSE 0 END) AS v
  FROM parts GROUP BY 1
)
SELECT term, t.n / (SELECT n FROM total) AS share, CASE WHEN v >= 1e-9 THEN v ELSE 0 END AS information,
       term IN (SELECT term FROM stop_words) AS listed
FROM terms t JOIN bits USING (term)
"""
