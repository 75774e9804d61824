"""Listing features, LibSVM output, byte n-grams and classifiers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from oriel.operators import listings as L
from oriel.plans import listings as P
from oriel.session import materialise
from oriel.sources.sinks import write_libsvm
from oriel.sources.tables import Tables

from .conftest import assert_matches_sql, write_tables

LISTING = [
    ".text:00401000 55 push ebp",
    ".text:00401001 8B EC mov ebp, esp ; call later",
    ".text:00401003 F3 A4 rep movs",
    ".text:00401005 MOV eax, 1",
    ".data:00402000 mov mov",
    ".data:00402004 ; push",
    ".nope:00403000 push eax",
]
TOKENS = [("opcode", i, t) for i, t in enumerate(["CALL", "MOV", "MOVS", "PUSH", "REP", "Mov"])] + [
    ("segment", 0, ".data"), ("segment", 1, ".text"), ("segment", 2, "init 0"), ("segment", 3, ".TEXT")]


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    lines = [("s1", i, line) for i, line in enumerate(LISTING)]
    lines += [("s1", 1, LISTING[1])]                       # a line delivered twice
    lines += [("s9", 0, ".text:00401000 55 push ebp")]     # a listing absent from the manifest
    lines += [("s2", 0, ".rdata:00401000 nothing here")]   # a listing without dictionary hits
    return write_tables(spark, tmp_path_factory.mktemp("tiny_listings"), {
        "asm_tokens": TOKENS,
        "malware_samples": [("s1", "train", 3), ("s2", "test", None), ("s3", "train", 4)],
        "asm_lines": lines,
        "byte_lines": [("s1", 0, "00401000 AA BB"), ("s4", 0, "00401000 CC")],
    })


def test_dictionary_indexes(spark, tiny):
    d = {(r.kind, r.token): r.idx for r in P.index_token_dictionary(spark, tiny).collect()}
    assert d == {("opcode", "call"): 1, ("opcode", "mov"): 2, ("opcode", "movs"): 3, ("opcode", "push"): 4,
                 ("opcode", "rep"): 5, ("segment", ".data"): 200, ("segment", ".text"): 201,
                 ("segment", "init 0"): 202, ("segment", ".TEXT"): 203}


def test_sparse_features_and_libsvm_round_trip(spark, tiny, tmp_path):
    rows = {r.sample_id: r for r in P.build_listing_features(spark, tiny).collect()}
    assert set(rows) == {"s1", "s2"}
    assert [(f.idx, f.n) for f in rows["s1"].features] == [(2, 2), (3, 1), (4, 2), (5, 1), (200, 2), (201, 4)]
    assert rows["s1"].label == 3 and rows["s2"].label == 0 and rows["s2"].features == []
    out = str(tmp_path / "features")
    write_libsvm(P.build_listing_features(spark, tiny).where("sample_id = 's1'"), out)
    assert spark.read.text(out).first().value == "3 2:2 3:1 4:2 5:1 200:2 201:4"
    back = spark.read.format("libsvm").option("numFeatures", L.FEATURE_WIDTH).load(out).first()
    assert back.label == 3.0 and list(back.features.indices) == [1, 2, 3, 4, 199, 200]
    quarantined = [r.sample_id for r in P.listing_quarantine(spark, tiny).collect()]
    assert quarantined == ["s3"]


def test_histograms(spark, tiny):
    ops = {(r.sample_id, r.opcode): r.n for r in P.opcode_histogram(spark, tiny).collect()}
    assert ops == {("s1", "mov"): 2, ("s1", "movs"): 1, ("s1", "push"): 2, ("s1", "rep"): 1}
    segs = {(r.sample_id, r.segment): r.n for r in P.segment_histogram(spark, tiny).collect()}
    assert segs == {("s1", ".text"): 4, ("s1", ".data"): 2}


def _brute_grams(lines: dict[int, str], n: int) -> Counter:
    seq = [tok for _, line in sorted(lines.items()) for tok in line.split(" ")[1:]]
    return Counter(" ".join(seq[i:i + n]) for i in range(len(seq) - n + 1))


def test_byte_ngrams_match_a_direct_count_across_blocks(spark, monkeypatch):
    # Invented dumps: gaps in line numbers, one-byte lines, unreadable bytes and a repeated line.
    dumps = {
        "a": {0: "00 AA BB", 1: "10 CC", 2: "20 DD", 5: "50 ?? EE FF", 6: "60 AA", 7: "70 BB CC", 9: "90 AA BB"},
        "b": {0: "00 11", 1: "10 22"},
        "c": {3: "30 33"},
    }
    rows = [(s, i, line) for s, d in dumps.items() for i, line in d.items()] + [("a", 5, "50 ?? EE FF")]
    df = spark.createDataFrame(rows, "sample_id string, line_no bigint, line string")
    monkeypatch.setattr(L, "DUMP_BLOCK_LINES", 2)
    got = {(r.sample_id, r.n, r.gram): r["count"] for r in L.byte_ngrams(df).collect()}
    want = {(s, n, g): c for s, d in dumps.items() for n in (2, 3) for g, c in _brute_grams(d, n).items()}
    assert got == want


@pytest.mark.parametrize("name,sql", [
    ("index_token_dictionary", P.INDEX_TOKEN_DICTIONARY_SQL),
    ("opcode_histogram", P.OPCODE_HISTOGRAM_SQL),
    ("segment_histogram", P.SEGMENT_HISTOGRAM_SQL),
    ("check_manifest_coverage", P.CHECK_MANIFEST_COVERAGE_SQL),
    ("approx_top_opcodes", P.APPROX_TOP_OPCODES_SQL),
    ("byte_ngram_counts", P.BYTE_NGRAM_COUNTS_SQL),
    ("byte_gram_vocabulary", P.BYTE_GRAM_VOCABULARY_SQL),
    ("classify_samples_byte_bayes", P.CLASSIFY_SAMPLES_BYTE_BAYES_SQL),
])
def test_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(P, name)(spark, sf001), sf001, sql)


def test_listing_text_is_parsed_once(spark, sf001):
    """One scan reads the line text; the other reads only sample ids to find listed samples."""
    plan = P.build_listing_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<sample_id:string,line_no:bigint,line:string>") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_forests_reach_the_quality_bars(spark, sf01):
    assert P.listing_forest_holdout(spark, sf01).first().accuracy >= 0.8
    assert P.byte_forest_holdout(spark, sf01).first().accuracy >= 0.7
    preds = P.classify_listings(spark, sf01)
    assert preds.count() == preds.select("sample_id").distinct().count()
    assert {r.label for r in preds.collect()} <= set(range(1, 10))


def test_byte_bayes_folds_match_separate_fits(spark, sf001):
    """The one-plan cross-validation equals fitting and scoring each fold on its own."""
    from oriel.operators import bayes
    from oriel.sources.tables import Tables
    t = Tables(spark, sf001)
    cv = {r.fold: r for r in P.cross_validate_byte_bayes(spark, sf001).collect()}
    assert sorted(cv) == [0, 1, 2, 3]
    labelled = P._labelled_folds(t, 4)
    grams = (P._manifest_grams(t, ns=(2,))
             .select(F.col("sample_id").alias("doc_id"), F.col("gram").alias("term"), F.col("count").alias("n"))
             .join(labelled.select("doc_id", "fold"), "doc_id"))
    for k in range(4):
        fit = grams.where(F.col("fold") != k).withColumn(bayes.MODEL, F.lit(0))
        labels = labelled.where(F.col("fold") != k).select(F.lit(0).alias(bayes.MODEL), "doc_id", "label")
        model = bayes.train(fit, labels)
        held = grams.where(F.col("fold") == k).withColumn(bayes.MODEL, F.lit(0))
        preds = bayes.best_class(bayes.score(held, model), "laplace_score")
        rows = preds.join(labelled.select("doc_id", F.col("label").alias("truth")), "doc_id").collect()
        assert cv[k].n == len(rows)
        assert cv[k].accuracy == pytest.approx(sum(r.label == r.truth for r in rows) / len(rows))
    overall = sum(r.accuracy * r.n for r in cv.values()) / sum(r.n for r in cv.values())
    majority = Counter(r.label for r in labelled.collect()).most_common(1)[0][1] / labelled.count()
    assert overall > majority


def test_feature_job_writes_quarantine_and_libsvm(spark, tiny, tmp_path):
    out = str(tmp_path / "job")
    P.run_build_listing_features(spark, tiny, out)
    quarantined = [r.sample_id for r in spark.read.option("header", True).csv(f"{out}/quarantine").collect()]
    assert quarantined == ["s3"]
    train = [r.value for r in spark.read.text(f"{out}/train").collect()]
    test = [r.value for r in spark.read.text(f"{out}/test").collect()]
    assert train == ["3 2:2 3:1 4:2 5:1 200:2 201:4"] and test == ["0"]


def test_rare_grams_can_be_left_out_of_the_vocabulary(spark, sf001):
    held = {r.gram: r.n_samples for r in P.byte_gram_vocabulary(spark, sf001, k=100_000).collect()}
    common = P.byte_gram_vocabulary(spark, sf001, k=100_000, min_df=3).collect()
    assert {r.gram for r in common} == {g for g, n in held.items() if n >= 3} != set(held)


def test_new_dumps_are_classified_from_the_saved_model_alone(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    rows = {r.sample_id: r for r in P.classify_new_dumps(spark, sf001, path).collect()}
    t = Tables(spark, sf001)
    test = t.malware_samples.where("split = 'test'").join(t.byte_lines, "sample_id", "left_semi")
    assert set(rows) == {r.sample_id for r in test.collect()}
    assert {r.label for r in rows.values()} <= {r.label for r in t.malware_samples.where("label > 0").collect()}
    one = sorted(rows)[0]
    alone = P.classify_dumps(spark, t.byte_lines.where(F.col("sample_id") == one), path).first()
    assert alone == rows[one] and 1 / 9 <= alone.probability <= 1
    # A made-up dump of unreadable bytes and one of a single byte hold no gram that the model knows.
    odd = spark.createDataFrame([("x", 0, "00000000 zz zz"), ("y", 0, "00000000 00")], "sample_id string, line_no bigint, line string")
    assert P.classify_dumps(spark, odd, path).count() == 2


def test_libsvm_lines_and_one_pass_over_the_listings(spark, tiny):
    lines = {r.sample_id: (r.split, r.line) for r in P.listing_libsvm_lines(spark, tiny).collect()}
    assert lines == {"s1": ("train", "3 2:2 3:1 4:2 5:1 200:2 201:4"), "s2": ("test", "0")}
    plan = P.build_listing_features(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in part and ",line#" in part for part in plan.splitlines()) == 1
