"""Malware family classification from disassembly listings and hex dumps.

Listing jobs count, per sample, the lines holding each dictionary opcode and
the lines of each dictionary segment, as sparse vectors of width 600. Dump
jobs count byte 2-grams and 3-grams. Forests and a multinomial Bayes model
classify the test samples.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oriel.operators import bayes
from oriel.operators.listings import (FEATURE_WIDTH, byte_ngrams, feature_counts,
                                      index_dictionary, libsvm_line, line_features, manifest_lines,
                                      sparse_features)
from oriel.operators.models import (accuracy_table, fit_forest, hash_fold, holdout_part, predict, side_by_side,
                                    sparse_vector)
from oriel.functions.common import checked_broadcast, pair_one_to_one
from oriel.session import materialise, new_work_path, reuse
from oriel.sources.files import missing_listings, read_listings, read_numbered_lines
from oriel.sources.sinks import write_table
from oriel.sources.tables import Tables

# Forest settings of the listing classifier.
LISTING_FOREST = dict(num_trees=250, max_depth=24, max_bins=32, impurity="gini", subset="auto", min_share=0.0001)
# Forest settings of the byte-gram classifier.
BYTE_FOREST = dict(num_trees=100, max_depth=16, max_bins=32, impurity="gini", subset="auto", min_share=0.0001)
SPLIT_SEED = 17
FOLDS = 4


def _counts(t: Tables) -> DataFrame:
    feats = line_features(t.asm_lines, t.malware_samples, index_dictionary(t.asm_tokens))
    return feature_counts(feats)


def index_token_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opcode and segment dictionaries numbered into feature indexes."""
    return index_dictionary(Tables(spark, data_dir).asm_tokens)


def opcode_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest sample and opcode, the number of lines using the opcode."""
    c = _counts(Tables(spark, data_dir))
    return c.where(F.col("kind") == "opcode").select("sample_id", F.col("token").alias("opcode"), "n")


def segment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest sample and segment, the number of lines in the segment."""
    c = _counts(Tables(spark, data_dir))
    return c.where(F.col("kind") == "segment").select("sample_id", F.col("token").alias("segment"), "n")


def samples_with_listing(t: Tables) -> DataFrame:
    """Manifest samples that have at least one listing line, with split and label."""
    present = manifest_lines(t.asm_lines.select("sample_id"), t.malware_samples).distinct()
    return t.malware_samples.join(present, "sample_id")


def listing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest samples without any listing line: excluded from features, kept for review."""
    t = Tables(spark, data_dir)
    return t.malware_samples.join(samples_with_listing(t).select("sample_id"), "sample_id", "left_anti")


def build_listing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest sample with a listing: split, label (0 for test) and sorted (idx, n) list."""
    t = Tables(spark, data_dir)
    known = (F.col("split") != "test") & F.col("label").isNotNull()
    samples = t.malware_samples.select(
        "sample_id", "split", F.when(known, F.col("label")).otherwise(0).cast("int").alias("label"))
    return sparse_features(_counts(t), samples, "inner").select("sample_id", "split", "label", "features")


def listing_libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest sample with a listing, its label and (idx, n) list as a LibSVM line."""
    return build_listing_features(spark, data_dir).select(
        "sample_id", "split", libsvm_line(F.col("label"), F.col("features")).alias("line"))


def _vectors(features: DataFrame) -> DataFrame:
    return features.withColumn("features", sparse_vector(F.col("features"), FEATURE_WIDTH))


def _listing_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _vectors(build_listing_features(spark, data_dir))


def classify_listings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Family of each test sample from a 250-tree forest on opcode and segment counts."""
    return _classify_vectors(_listing_vectors(spark, data_dir), model_path)


def _classify_vectors(vecs: DataFrame, model_path: str | None = None) -> DataFrame:
    vecs = materialise(vecs, "listing-vectors")
    train = vecs.where((F.col("split") == "train") & (F.col("label") > 0))
    model = fit_forest(train, **LISTING_FOREST)
    if model_path:
        model.write().overwrite().save(model_path)
    test = vecs.where(F.col("split") == "test")
    return predict(model, test).select("sample_id", F.col("prediction").alias("label"))


def read_manifests(spark: SparkSession, train: str, labels: str, test: str) -> DataFrame:
    """(sample_id, split, label, line_no) from a training manifest with its label file, aligned by
    line, and a test manifest. Fails when manifest and label file differ in length."""
    ids = read_numbered_lines(spark, train).select("line_no", F.col("line").alias("sample_id"))
    families = read_numbered_lines(spark, labels).select("line_no", F.col("line").try_cast("int").alias("label"))
    known = pair_one_to_one(ids, families, "line_no", "training manifest and labels").select(
        "sample_id", F.lit("train").alias("split"), "label", "line_no")
    return known.unionByName(read_numbered_lines(spark, test).select(
        F.col("line").alias("sample_id"), F.lit("test").alias("split"), F.lit(None).cast("int").alias("label"), "line_no"))


def classify_listing_files(spark: SparkSession, root: str, samples: DataFrame, opcodes: str, segments: str) -> DataFrame:
    """Family of each test sample that has a listing file ``<root>/<sample_id>.asm``.

    ``samples`` comes from ``read_manifests``; ``opcodes`` and ``segments`` are word files.
    Samples without a file are left out, an empty file counts as a listing without features,
    and training samples without a label are not trained on.
    """
    tokens = read_numbered_lines(spark, opcodes).withColumn("kind", F.lit("opcode")).unionByName(
        read_numbered_lines(spark, segments).withColumn("kind", F.lit("segment"))).withColumnRenamed("line", "token")
    listed = samples.join(missing_listings(spark, samples, root).select("sample_id"), "sample_id", "left_anti")
    counts = feature_counts(line_features(read_listings(spark, samples, root), samples, index_dictionary(tokens)))
    return _classify_vectors(_vectors(sparse_features(counts, listed)))


def run_classify_listing_files(spark: SparkSession, root: str, train: str, labels: str, test: str, opcodes: str,
                               segments: str, out_dir: str) -> None:
    """The full job on raw files: the manifest samples without a listing (as CSV) and one
    'sample_id label' line per classified test sample, in manifest order."""
    from oriel.sources.sinks import write_csv, write_prediction_lines
    samples = materialise(read_manifests(spark, train, labels, test), "manifests")
    write_csv(missing_listings(spark, samples, root), f"{out_dir}/missing")
    preds = classify_listing_files(spark, root, samples, opcodes, segments)
    places = samples.where(F.col("split") == "test").select("sample_id", "line_no")
    write_prediction_lines(preds.join(places, "sample_id"), ["line_no"], ["sample_id", "label"], f"{out_dir}/predictions")


def run_build_listing_features(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The full job: quarantine manifest samples without a listing (their ids, as CSV) and
    write training and test features as LibSVM text of width 600 with one-based indexes."""
    from oriel.sources.sinks import write_csv, write_libsvm
    feats = materialise(build_listing_features(spark, data_dir), "listing-features")
    manifest = Tables(spark, data_dir).malware_samples.select("sample_id")
    write_csv(manifest.join(feats.select("sample_id"), "sample_id", "left_anti"), f"{out_dir}/quarantine")
    for split in ("train", "test"):
        write_libsvm(feats.where(F.col("split") == split).orderBy("sample_id"), f"{out_dir}/{split}")


def run_classify_listings(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The full job: fit and keep the forest, then write one 'sample_id label' line per
    test sample, ordered by sample_id."""
    from oriel.sources.sinks import write_prediction_lines
    preds = classify_listings(spark, data_dir, model_path=f"{out_dir}/model")
    write_prediction_lines(preds, ["sample_id"], ["sample_id", "label"], f"{out_dir}/predictions")


def listing_forest_holdout(spark: SparkSession, data_dir: str, holdout: float = 0.1) -> DataFrame:
    """Accuracy of the listing forest trained on 90% of labelled samples, scored on the rest."""
    vecs = _listing_vectors(spark, data_dir).where((F.col("split") == "train") & (F.col("label") > 0))
    vecs = materialise(vecs.withColumn("part", holdout_part(F.col("sample_id"), SPLIT_SEED, holdout)), "listing-vectors")
    model = fit_forest(vecs.where(F.col("part") == "fit"), **LISTING_FOREST)
    preds = predict(model, vecs.where(F.col("part") == "holdout"))
    return accuracy_table(preds, [])


def cross_validate_listing_forest(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Per fold (seeded hash of sample_id), accuracy of a forest trained on the other folds."""
    vecs = _listing_vectors(spark, data_dir).where((F.col("split") == "train") & (F.col("label") > 0))
    vecs = materialise(vecs.withColumn("fold", hash_fold(F.col("sample_id"), SPLIT_SEED, folds)), "listing-vectors")
    models = side_by_side(spark, [partial(fit_forest, vecs.where(F.col("fold") != k), **LISTING_FOREST) for k in range(folds)])
    scored = reduce(DataFrame.unionByName, [predict(m, vecs.where(F.col("fold") == k)) for k, m in enumerate(models)])
    acc = accuracy_table(scored, ["fold"])
    all_folds = spark.range(folds).select(F.col("id").cast("int").alias("fold"))
    return all_folds.join(acc, "fold", "left").select(
        "fold", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "accuracy")


def check_manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sample id seen anywhere: listed or not, its split and its distinct listing and dump lines."""
    t = Tables(spark, data_dir)
    asm = t.asm_lines.groupBy("sample_id").agg(F.count_distinct("line_no").alias("n_asm_lines"))
    dump = t.byte_lines.groupBy("sample_id").agg(F.count_distinct("line_no").alias("n_byte_lines"))
    listed = t.malware_samples.select("sample_id", "split", F.lit(True).alias("in_manifest"))
    return (listed.join(asm, "sample_id", "full_outer").join(dump, "sample_id", "full_outer")
            .select("sample_id", F.coalesce("in_manifest", F.lit(False)).alias("in_manifest"), "split",
                    F.coalesce("n_asm_lines", F.lit(0)).cast("long").alias("n_asm_lines"),
                    F.coalesce("n_byte_lines", F.lit(0)).cast("long").alias("n_byte_lines")))


def approx_top_opcodes(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The most used opcodes over all manifest listings, by lines holding them.

    Counts are exact (per-sample counts are combined map-side, so the cost is
    one small shuffle); the top-k selection runs per partition before merging.
    """
    c = _counts(Tables(spark, data_dir)).where(F.col("kind") == "opcode")
    totals = c.groupBy(F.col("token").alias("opcode")).agg(F.sum("n").alias("approx_lines"))
    best = totals.orderBy(F.desc("approx_lines"), "opcode").limit(top)
    return best.select(F.row_number().over(Window.orderBy(F.desc("approx_lines"), "opcode")).cast("int").alias("rank"),
                       "opcode", F.col("approx_lines").cast("long").alias("approx_lines"))


def _manifest_grams(t: Tables, ns=(2, 3)) -> DataFrame:
    dumps = manifest_lines(t.byte_lines, t.malware_samples)
    return byte_ngrams(dumps, ns)


def byte_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest sample, counts of byte 2-grams and 3-grams, grams spanning line ends."""
    return _manifest_grams(Tables(spark, data_dir)).select("sample_id", "n", "gram", "count")


def _gram_vocabulary(t: Tables, k: int, grams: DataFrame, min_df: int = 1) -> DataFrame:
    train = t.malware_samples.where(F.col("split") == "train").select("sample_id")
    grams = grams.join(train, "sample_id", "left_semi")
    totals = grams.groupBy("gram").agg(F.sum("count").alias("total"),
                                       F.count(F.lit(1)).alias("n_samples")).where(F.col("n_samples") >= min_df)
    best = totals.orderBy(F.desc("total"), "gram").limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("total"), "gram")).cast("int").alias("rank"),
                       "gram", F.col("total").cast("long").alias("total"),
                       F.col("n_samples").cast("long").alias("n_samples"))


def byte_gram_vocabulary(spark: SparkSession, data_dir: str, k: int = 1000, min_df: int = 1) -> DataFrame:
    """The k byte grams of largest total count over training samples, ranked.

    Grams held by fewer than ``min_df`` training samples are left out.
    """
    t = Tables(spark, data_dir)
    return _gram_vocabulary(t, k, _manifest_grams(t), min_df)


def classify_samples_byte_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family of each test sample by add-one multinomial Bayes on byte 2-grams."""
    t = Tables(spark, data_dir)
    grams = reuse(_manifest_grams(t, ns=(2,))).select(F.col("sample_id").alias("doc_id"), F.col("gram").alias("term"),
                                               F.col("count").alias("n"), F.lit(0).alias(bayes.MODEL))
    samples = t.malware_samples
    train_ids = samples.where(F.col("split") == "train").select(F.col("sample_id").alias("doc_id"))
    labels = (samples.where((F.col("split") == "train") & F.col("label").isNotNull())
              .select(F.col("sample_id").alias("doc_id"), "label", F.lit(0).alias(bayes.MODEL)))
    model = bayes.train(grams.join(train_ids, "doc_id", "left_semi"), labels)
    test_ids = samples.where(F.col("split") == "test").select(F.col("sample_id").alias("doc_id"))
    preds = bayes.best_class(bayes.score(grams.join(test_ids, "doc_id", "left_semi"), model), "laplace_score")
    return preds.select(F.col("doc_id").alias("sample_id"), F.col("label").cast("int").alias("label"))


def _labelled_folds(t: Tables, folds: int) -> DataFrame:
    """(doc_id, label, fold) of labelled training samples, fold from a seeded hash of the id."""
    return (t.malware_samples.where((F.col("split") == "train") & F.col("label").isNotNull())
            .select(F.col("sample_id").alias("doc_id"), "label",
                    hash_fold(F.col("sample_id"), SPLIT_SEED, folds).alias("fold")))


def cross_validate_byte_bayes(spark: SparkSession, data_dir: str, folds: int = FOLDS) -> DataFrame:
    """Per fold, accuracy of the byte 2-gram Bayes model trained on the other folds.

    Folds come from a seeded hash of sample_id. All folds train and score in
    one plan: each labelled sample's gram counts are copied to the models of
    the folds it does not belong to, and the model key keeps the folds apart
    in every join and aggregation. A sample without a dump gets no score.
    """
    t = Tables(spark, data_dir)
    labelled = _labelled_folds(t, folds)
    grams = reuse(_manifest_grams(t, ns=(2,)).select(
        F.col("sample_id").alias("doc_id"), F.col("gram").alias("term"), F.col("count").alias("n")))
    grams = grams.join(labelled.select("doc_id", "fold"), "doc_id")
    others = F.filter(F.array(*[F.lit(k) for k in range(folds)]), lambda k: k != F.col("fold"))
    fit_terms = grams.select(F.explode(others).alias(bayes.MODEL), "doc_id", "term", "n")
    fit_labels = labelled.select(F.explode(others).alias(bayes.MODEL), "doc_id", "label")
    model = bayes.train(fit_terms, fit_labels)
    held = grams.select(F.col("fold").alias(bayes.MODEL), "doc_id", "term")
    preds = bayes.best_class(bayes.score(held, model), "laplace_score")
    truth = labelled.select(F.col("fold").alias(bayes.MODEL), "doc_id", F.col("label").alias("truth"))
    acc = (preds.join(truth, [bayes.MODEL, "doc_id"])
           .groupBy(bayes.MODEL).agg(F.count(F.lit(1)).alias("n"),
                                     F.avg((F.col("label") == F.col("truth")).cast("double")).alias("accuracy")))
    all_folds = spark.range(folds).select(F.col("id").cast("int").alias(bayes.MODEL))
    return all_folds.join(acc, bayes.MODEL, "left").select(
        F.col(bayes.MODEL).alias("fold"), F.coalesce("n", F.lit(0)).cast("long").alias("n"), "accuracy")


def _gram_vectors(grams: DataFrame, vocabulary: DataFrame, samples: DataFrame, width: int) -> DataFrame:
    """``samples`` with sparse counts of the (gram, idx) ``vocabulary``; other grams are ignored."""
    counts = grams.join(checked_broadcast(vocabulary), "gram").select("sample_id", "idx", F.col("count").alias("n"))
    return sparse_features(counts, samples).withColumn("features", sparse_vector(F.col("features"), width))


def _dump_vectors(t: Tables, k: int) -> tuple[DataFrame, DataFrame]:
    """Gram vectors of all manifest samples with a dump, and the vocabulary (gram, idx) of their columns."""
    grams = materialise(_manifest_grams(t), "byte-grams")
    vocabulary = materialise(_gram_vocabulary(t, k, grams).select("gram", F.col("rank").alias("idx")), "gram-vocabulary")
    samples = t.malware_samples.join(t.byte_lines.select("sample_id").distinct(), "sample_id").select("sample_id", "split", "label")
    return _gram_vectors(grams, vocabulary, samples, k), vocabulary


def classify_samples_byte_forest(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Family of each test sample with a dump, by a forest on top-k byte-gram count vectors."""
    vecs = materialise(_dump_vectors(Tables(spark, data_dir), k)[0], "gram-vectors")
    model = fit_forest(vecs.where((F.col("split") == "train") & F.col("label").isNotNull()), **BYTE_FOREST)
    preds = predict(model, vecs.where(F.col("split") == "test"))
    return preds.select("sample_id", F.col("prediction").alias("label"))


def save_gram_model(spark: SparkSession, data_dir: str, model_path: str, k: int = 1000) -> None:
    """Fit the byte-gram forest on the labelled training samples; save it with its vocabulary."""
    vecs, vocabulary = _dump_vectors(Tables(spark, data_dir), k)
    known = materialise(vecs.where((F.col("split") == "train") & F.col("label").isNotNull()), "gram-vectors")
    fit_forest(known, **BYTE_FOREST).write().overwrite().save(f"{model_path}/forest")
    write_table(vocabulary, f"{model_path}/vocabulary")


def classify_dumps(spark: SparkSession, byte_lines: DataFrame, model_path: str) -> DataFrame:
    """(sample_id, label, probability) of every dump in ``byte_lines``, from a saved model alone.

    Grams that the model doesn't know are ignored; a dump without any known one
    is classified all the same.
    """
    forest = RandomForestClassificationModel.load(f"{model_path}/forest")
    vocabulary = spark.read.parquet(f"{model_path}/vocabulary")
    vecs = _gram_vectors(byte_ngrams(byte_lines), vocabulary, byte_lines.select("sample_id").distinct(), forest.numFeatures)
    return predict(forest, vecs).select("sample_id", F.col("prediction").alias("label"), F.array_max("probability").alias("probability"))


def classify_new_dumps(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Family of each test sample with a dump, by a model that was saved after training."""
    path = model_path or new_work_path(spark, "gram-model")
    save_gram_model(spark, data_dir, path)
    t = Tables(spark, data_dir)
    return classify_dumps(spark, manifest_lines(t.byte_lines, t.malware_samples.where(F.col("split") == "test")), path)


def byte_forest_holdout(spark: SparkSession, data_dir: str, k: int = 1000, holdout: float = 0.1) -> DataFrame:
    """Accuracy of the byte-gram forest trained on 90% of labelled samples, scored on the rest."""
    vecs, _ = _dump_vectors(Tables(spark, data_dir), k)
    vecs = vecs.where((F.col("split") == "train") & F.col("label").isNotNull())
    vecs = materialise(vecs.withColumn("part", holdout_part(F.col("sample_id"), SPLIT_SEED, holdout)), "gram-vectors")
    model = fit_forest(vecs.where(F.col("part") == "fit"), **BYTE_FOREST)
    return accuracy_table(predict(model, vecs.where(F.col("part") == "holdout")), [])


# DuckDB statements over the raw tables that state what the queries return.
_LISTING_CTES = r"""
WITH folded AS (
  SELECT kind, line_no, CASE WHEN kind = 'opcode' THEN lower(token) ELSE token END AS token FROM asm_tokens
), firsts AS (SELECT kind, token, min(line_no) AS first_line FROM folded GROUP BY ALL),
dict AS (
  SELECT kind, token,
         (row_number() OVER (PARTITION BY kind ORDER BY first_line, token)
          + CASE WHEN kind = 'opcode' THEN 0 ELSE 199 END)::INT AS idx
  FROM firsts
), lines AS (
  SELECT DISTINCT sample_id, line_no, line FROM asm_lines
  WHERE sample_id IN (SELECT sample_id FROM malware_samples)
), ops AS (
  SELECT DISTINCT sample_id, line_no, tok
  FROM (SELECT sample_id, line_no, unnest(regexp_split_to_array(split_part(line, ';', 1), '\s+')) AS tok FROM lines)
), opcode_hist AS (
  SELECT o.sample_id, d.token AS opcode, count(*)::BIGINT AS n
  FROM ops o JOIN dict d ON d.kind = 'opcode' AND d.token = o.tok GROUP BY ALL
), segs AS (
  SELECT sample_id, line_no, split_part(split_part(line, ' ', 1), ':', 1) AS seg FROM lines
), segment_hist AS (
  SELECT s.sample_id, d.token AS segment, count(*)::BIGINT AS n
  FROM segs s JOIN dict d ON d.kind = 'segment' AND d.token = s.seg GROUP BY ALL
)
"""
INDEX_TOKEN_DICTIONARY_SQL = _LISTING_CTES + "SELECT kind, token, idx FROM dict"
OPCODE_HISTOGRAM_SQL = _LISTING_CTES + "SELECT sample_id, opcode, n FROM opcode_hist"
SEGMENT_HISTOGRAM_SQL = _LISTING_CTES + "SELECT sample_id, segment, n FROM segment_hist"
APPROX_TOP_OPCODES_SQL = _LISTING_CTES + """
SELECT (row_number() OVER (ORDER BY approx_lines DESC, opcode))::INT AS rank, opcode, approx_lines
FROM (SELECT opcode, sum(n)::BIGINT AS approx_lines FROM opcode_hist GROUP BY 1)
QUALIFY rank <= 20
"""
CHECK_MANIFEST_COVERAGE_SQL = """
WITH ids AS (
  SELECT sample_id FROM malware_samples UNION SELECT sample_id FROM asm_lines UNION SELECT sample_id FROM byte_lines
)
SELECT i.sample_id, m.sample_id IS NOT NULL AS in_manifest, m.split,
       (SELECT count(DISTINCT line_no) FROM asm_lines a WHERE a.sample_id = i.sample_id)::BIGINT AS n_asm_lines,
       (SELECT count(DISTINCT line_no) FROM byte_lines b WHERE b.sample_id = i.sample_id)::BIGINT AS n_byte_lines
FROM ids i LEFT JOIN malware_samples m USING (sample_id)
"""
_GRAM_CTES = """
WITH lines AS (
  SELECT DISTINCT sample_id, line_no, line FROM byte_lines
  WHERE sample_id IN (SELECT sample_id FROM malware_samples)
), toks AS (
  SELECT sample_id, line_no, unnest(string_split(line, ' ')[2:]) AS tok,
         generate_subscripts(string_split(line, ' ')[2:], 1) AS pos
  FROM lines
), seq AS (
  SELECT sample_id, tok, lead(tok, 1) OVER w AS t1, lead(tok, 2) OVER w AS t2
  FROM toks WINDOW w AS (PARTITION BY sample_id ORDER BY line_no, pos)
), grams AS (
  SELECT sample_id, 2::INT AS n, tok || ' ' || t1 AS gram, count(*)::BIGINT AS count
  FROM seq WHERE t1 IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT sample_id, 3::INT AS n, tok || ' ' || t1 || ' ' || t2 AS gram, count(*)::BIGINT AS count
  FROM seq WHERE t2 IS NOT NULL GROUP BY ALL
)
"""
BYTE_NGRAM_COUNTS_SQL = _GRAM_CTES + "SELECT sample_id, n, gram, count FROM grams"
BYTE_GRAM_VOCABULARY_SQL = _GRAM_CTES + """
SELECT (row_number() OVER (ORDER BY total DESC, gram))::INT AS rank, gram, total, n_samples
FROM (SELECT gram, sum(count)::BIGINT AS total, count(*)::BIGINT AS n_samples FROM grams
      WHERE sample_id IN (SELECT sample_id FROM malware_samples WHERE split = 'train') GROUP BY 1)
QUALIFY rank <= 1000
"""
CLASSIFY_SAMPLES_BYTE_BAYES_SQL = _GRAM_CTES + """
, two AS (SELECT sample_id, gram, count FROM grams WHERE n = 2),
train AS (SELECT sample_id, label FROM malware_samples WHERE split = 'train' AND label IS NOT NULL),
vocab AS (SELECT DISTINCT gram FROM two WHERE sample_id IN (SELECT sample_id FROM malware_samples WHERE split = 'train')),
tf AS (SELECT t.label, g.gram, sum(g.count) AS tf FROM two g JOIN train t USING (sample_id) GROUP BY ALL),
classes AS (
  SELECT label, count(*)::DOUBLE / (SELECT count(*) FROM train) AS prior FROM train GROUP BY 1
), totals AS (
  SELECT c.label, coalesce(sum(tf.tf), 0) AS n_tokens FROM classes c LEFT JOIN tf USING (label) GROUP BY 1
), test_grams AS (
  SELECT DISTINCT g.sample_id, g.gram FROM two g JOIN vocab USING (gram)
  WHERE g.sample_id IN (SELECT sample_id FROM malware_samples WHERE split = 'test')
), scores AS (
  SELECT s.sample_id, c.label,
         log10(c.prior) + sum(log10((coalesce(tf.tf, 0) + 1)::DOUBLE / (tt.n_tokens + (SELECT count(*) FROM vocab)))) AS score
  FROM test_grams s CROSS JOIN classes c JOIN totals tt USING (label)
  LEFT JOIN tf ON tf.label = c.label AND tf.gram = s.gram
  GROUP BY s.sample_id, c.label, c.prior
)
SELECT sample_id, label::INT AS label FROM (
  SELECT sample_id, label, row_number() OVER (PARTITION BY sample_id ORDER BY round(score, 9) DESC, label) AS r
  FROM scores) WHERE r = 1
"""
LISTING_QUARANTINE_SQL = """
SELECT sample_id, split, label FROM malware_samples
WHERE sample_id NOT IN (SELECT DISTINCT sample_id FROM asm_lines)
"""
