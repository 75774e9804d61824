"""Multinomial naive Bayes as table work.

A model is a set of flat tables keyed by a ``model`` column, so several models
(one per cross-validation fold, say) train and score in the same plan:

* ``vocab``   (model, term)
* ``stats``   (model, label, term, tf, df)
* ``classes`` (model, label, rank, n_docs, prior, n_tokens, max_tf)
* ``weights`` (model, term, weights): per vocabulary term, an array with the (label, tf,
  laplace, tfidf) of every class, so that scoring joins one row per document term

Nothing is collected to the driver; the per-class tables are tiny
(models x classes rows) and are the only ones broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oriel.functions.common import fail_unless, neg_inf, log10_or_neg_inf

MODEL = "model"
# Scores equal to this many decimals tie; the class of lowest rank wins a tie.
TIE_DECIMALS = 9


@dataclass
class BayesModel:
    vocab: DataFrame
    stats: DataFrame
    classes: DataFrame
    weights: DataFrame


def fixed_classes(models: DataFrame, classes: Sequence[str]) -> DataFrame:
    """(model, label, rank) for a declared class list, rank in declared order."""
    entries = F.array(*[F.struct(F.lit(c).alias("label"), F.lit(i).alias("rank"))
                        for i, c in enumerate(classes)])
    return (models.select(MODEL, F.explode(entries).alias("c"))
            .select(MODEL, "c.label", "c.rank"))


def observed_classes(doc_labels: DataFrame) -> DataFrame:
    """(model, label, rank) for the labels seen in training, ranked by label value."""
    return doc_labels.select(MODEL, "label").distinct().withColumn("rank", F.col("label").cast("int"))


def train(doc_terms: DataFrame, doc_labels: DataFrame, classes: Sequence[str] | None = None,
          require_tokens: bool = False) -> BayesModel:
    """Fit one model per ``model`` key.

    ``doc_terms`` (model, doc_id, term, n) covers every training document of a
    model, labelled or not: all of them feed the vocabulary. ``doc_labels``
    (model, doc_id, label) gives each labelled document's classes; a document
    with several labels counts in full for each. With ``classes`` the class
    list is fixed and ranked in that order; otherwise it is the labels seen.
    ``require_tokens`` fails the job when a class has no training tokens.
    """
    vocab = doc_terms.select(MODEL, "term").distinct()
    models = doc_terms.select(MODEL).union(doc_labels.select(MODEL)).distinct()
    grid = fixed_classes(models, classes) if classes is not None else observed_classes(doc_labels)

    stats = (doc_terms.join(doc_labels, [MODEL, "doc_id"])
             .groupBy(MODEL, "label", "term")
             .agg(F.sum("n").alias("tf"), F.count(F.lit(1)).alias("df")))

    per_model = (vocab.groupBy(MODEL).agg(F.count(F.lit(1)).alias("v"))
                 .join(doc_labels.groupBy(MODEL).agg(F.count(F.lit(1)).alias("n_pairs")), MODEL, "full_outer")
                 .select(MODEL, F.coalesce("v", F.lit(0)).alias("v"),
                         F.coalesce("n_pairs", F.lit(0)).alias("n_pairs")))
    docs_per_class = doc_labels.groupBy(MODEL, "label").agg(F.count(F.lit(1)).alias("n_docs"))
    tokens_per_class = stats.groupBy(MODEL, "label").agg(F.sum("tf").alias("n_tokens"),
                                                         F.max("tf").alias("max_tf"))
    class_table = (grid.join(docs_per_class, [MODEL, "label"], "left")
                   .join(tokens_per_class, [MODEL, "label"], "left")
                   .join(F.broadcast(per_model), MODEL, "left")
                   .select(MODEL, "label", "rank",
                           F.coalesce("n_docs", F.lit(0)).alias("n_docs"),
                           F.coalesce(F.try_divide(F.col("n_docs").cast("double"), F.col("n_pairs")),
                                      F.lit(0.0)).alias("prior"),
                           F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
                           F.col("max_tf").cast("long").alias("max_tf"),
                           F.coalesce("v", F.lit(0)).alias("v"),
                           F.coalesce("n_pairs", F.lit(0)).alias("n_pairs")))
    if require_tokens:
        class_table = class_table.withColumn(
            "n_tokens", fail_unless(F.col("n_tokens") > 0, "a target class has no training tokens",
                                    F.col("n_tokens")))

    per_class = class_table.groupBy(MODEL).agg(
        F.sort_array(F.collect_list(F.struct("rank", "label", "n_tokens", "v", "n_pairs"))).alias("classes"))
    per_term = stats.groupBy(MODEL, "term").agg(
        F.sum("df").alias("d_w"), F.map_from_entries(F.collect_list(F.struct("label", "tf"))).alias("tfs"))
    d_w = F.coalesce("d_w", F.lit(0))

    def class_weights(c: Column) -> Column:
        tf = F.coalesce(F.try_element_at("tfs", c["label"]), F.lit(0))
        return F.struct(c["label"].alias("label"), tf.alias("tf"),
                        laplace_weight(tf, c["n_tokens"], c["v"]).alias("laplace"),
                        tfidf_weight(tf, c["n_tokens"], d_w, c["n_pairs"]).alias("tfidf"))

    weights = (vocab.join(F.broadcast(per_class), MODEL).join(per_term, [MODEL, "term"], "left")
               .select(MODEL, "term", F.transform("classes", class_weights).alias("weights")))
    return BayesModel(vocab=vocab, stats=stats, classes=class_table, weights=weights)


def weight_grid(model: BayesModel) -> DataFrame:
    """(model, term, label, tf, laplace, tfidf): one row per class and vocabulary term."""
    return model.weights.select(MODEL, "term", F.inline("weights"))


def laplace_weight(tf: Column, n_tokens: Column, v: Column) -> Column:
    """log10((tf + 1) / (T_c + V)), add-one smoothing."""
    return F.log10((tf + 1).cast("double") / (n_tokens + v))


def tfidf_weight(tf: Column, n_tokens: Column, d_w: Column, n_pairs: Column) -> Column:
    """log10(tf / T_c) + log10(log10(N / D_w)), minus infinity where any part is undefined."""
    undefined = (tf == 0) | (d_w == 0) | (d_w == n_pairs)
    value = F.log10(tf.cast("double") / n_tokens) + F.log10(F.log10(n_pairs.cast("double") / d_w))
    return F.when(undefined, neg_inf()).otherwise(value)


def score(query_terms: DataFrame, model: BayesModel, id_col: str = "doc_id") -> DataFrame:
    """Per query document and class, both log-scores.

    ``query_terms`` (model, id, term) holds the distinct terms of each
    document; terms outside the vocabulary drop out in the join, and a
    document with no vocabulary term gets no rows.
    """
    terms = query_terms.select(MODEL, id_col, "term").distinct()
    sums = (terms.join(model.weights, [MODEL, "term"])
            .select(MODEL, id_col, F.inline("weights"))
            .groupBy(MODEL, id_col, "label")
            .agg(F.sum("laplace").alias("laplace_sum"), F.sum("tfidf").alias("tfidf_sum")))
    prior = log10_or_neg_inf(F.col("prior"))
    return (sums.join(F.broadcast(model.classes.select(MODEL, "label", "rank", "prior")), [MODEL, "label"])
            .select(MODEL, id_col, "label", "rank",
                    (prior + F.col("laplace_sum")).alias("laplace_score"),
                    (prior + F.col("tfidf_sum")).alias("tfidf_score")))


def best_class(scores: DataFrame, score_col: str, id_col: str = "doc_id") -> DataFrame:
    """The class of highest score per document; ties to the lowest rank."""
    key = F.struct(F.round(F.col(score_col), TIE_DECIMALS), -F.col("rank"))
    return scores.groupBy(MODEL, id_col).agg(F.max_by("label", key).alias("label"))
