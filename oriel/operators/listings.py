"""Feature extraction from disassembly listings and hex dumps.

Every listing is read once: each line yields its opcode set and its segment
in one narrow projection, which is then deduplicated and counted. The hot
sample (a large packed binary can hold a tenth of all lines) never lands in
one task: deduplication keys on (sample, line) and counting is combined on
the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oriel.functions.common import checked_broadcast

OPCODE_BASE = 1
SEGMENT_BASE = 200
FEATURE_WIDTH = 600
# Kind of the row that marks a sample as having a listing.
PRESENT = "listing"
# Lines per window partition when walking a hex dump in order.
DUMP_BLOCK_LINES = 8192


def index_dictionary(asm_tokens: DataFrame) -> DataFrame:
    """(kind, token, idx): lower-cased opcodes numbered from 1, segments as
    stored numbered from 200, each in order of first appearance in its file.

    The dictionary is a fixed-size table, so the per-kind window is small.
    """
    folded = asm_tokens.select(
        "kind", "line_no",
        F.when(F.col("kind") == "opcode", F.lower("token")).otherwise(F.col("token")).alias("token"))
    first = folded.groupBy("kind", "token").agg(F.min("line_no").alias("first_line"))
    base = F.when(F.col("kind") == "opcode", OPCODE_BASE).otherwise(SEGMENT_BASE)
    order = Window.partitionBy("kind").orderBy("first_line", "token")
    return first.select("kind", "token", (F.row_number().over(order) + base - 1).cast("int").alias("idx"))


def code_part(line: Column) -> Column:
    """Text of a listing line before its first ';'."""
    return F.substring_index(line, ";", 1)


def line_opcode_tokens(line: Column) -> Column:
    """Distinct whitespace-separated tokens of the code part of a line."""
    return F.array_distinct(F.split(code_part(line), r"\s+"))


def line_segment(line: Column) -> Column:
    """Segment name of a line: text before the first space, then before the first ':'."""
    return F.substring_index(F.substring_index(line, " ", 1), ":", 1)


def manifest_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of samples listed in the manifest."""
    return lines.join(checked_broadcast(manifest.select("sample_id").distinct()), "sample_id", "left_semi")


def line_features(asm_lines: DataFrame, manifest: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(sample_id, line_no, kind, token, idx): one row per dictionary feature a line holds,
    with repeated (sample, line) deliveries collapsed.

    Every sample with a line also has one row of kind ``PRESENT`` with index 0,
    so that samples without any feature are seen in the same pass.
    """
    lines = manifest_lines(asm_lines, manifest)
    cand = lines.select(
        "sample_id", "line_no",
        F.explode(F.concat(
            F.transform(line_opcode_tokens(F.col("line")),
                        lambda t: F.struct(F.lit("opcode").alias("kind"), t.alias("token"))),
            F.array(F.struct(F.lit("segment").alias("kind"), line_segment(F.col("line")).alias("token")),
                    F.struct(F.lit(PRESENT).alias("kind"), F.lit("").alias("token")))
        )).alias("f"))
    # One line number for all such rows of a sample: they collapse before the shuffle.
    cand = cand.select("sample_id", F.when(F.col("f.kind") != PRESENT, F.col("line_no")).alias("line_no"),
                       "f.kind", "f.token")
    present = dictionary.sparkSession.range(1).select(
        F.lit(PRESENT).alias("kind"), F.lit("").alias("token"), F.lit(0).alias("idx"))
    hits = cand.join(checked_broadcast(dictionary.unionByName(present)), ["kind", "token"])
    return hits.dropDuplicates(["sample_id", "line_no", "kind", "token"])


def feature_counts(features: DataFrame) -> DataFrame:
    """(sample_id, kind, token, idx, n): lines of each sample holding each feature."""
    return features.groupBy("sample_id", "kind", "token", "idx").agg(F.count(F.lit(1)).alias("n"))


def sparse_features(counts: DataFrame, samples: DataFrame, how: str = "left") -> DataFrame:
    """One row per sample of ``samples`` with its (idx, n) list sorted by idx, possibly empty.

    Counts of index 0 only mark a sample as present; with ``how`` "inner", samples
    without any count are left out. A list holds at most one entry per dictionary feature, so each group is bounded.
    """
    lists = counts.groupBy("sample_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("idx") > 0, F.struct(
            F.col("idx").cast("int").alias("idx"), F.col("n").cast("long").alias("n"))))).alias("features"))
    empty = F.array().cast("array<struct<idx:int,n:bigint>>")
    return samples.join(lists, "sample_id", how).withColumn("features", F.coalesce("features", empty))


def libsvm_line(label: Column, features: Column) -> Column:
    """A LibSVM text line: ``label idx:n ...`` with one-based indexes."""
    pairs = F.transform(features, lambda f: F.concat(f["idx"].cast("string"), F.lit(":"), f["n"].cast("string")))
    return F.array_join(F.concat(F.array(label.cast("string")), pairs), " ")


def dump_tokens(byte_lines: DataFrame) -> DataFrame:
    """(sample_id, block, line_no, tokens): the byte fields of each distinct dump line after the address."""
    # Partitioned by block, which serves both this step and the walk along the lines.
    lines = (byte_lines.withColumn("block", F.floor(F.col("line_no") / DUMP_BLOCK_LINES))
             .repartition("sample_id", "block").dropDuplicates(["sample_id", "block", "line_no"]))
    fields = F.split(F.col("line"), " ")
    return (lines.select("sample_id", "block", "line_no", F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(1))).alias("tokens"))
            .where(F.size("tokens") > 0))


def _head(tokens: Column, following: Column, n: int) -> Column:
    return F.slice(F.concat(tokens, F.coalesce(following, F.array().cast("array<string>"))), 1, n)


def byte_ngrams(byte_lines: DataFrame, ns: tuple[int, ...] = (2, 3)) -> DataFrame:
    """(sample_id, n, gram, count) over each sample's byte stream in line order.

    The stream runs across line ends. Lines are walked in windows of at most
    ``DUMP_BLOCK_LINES`` lines, so no task holds a whole sample; the first
    bytes of the next blocks are joined in for grams that cross a block end.
    """
    look = max(ns) - 1
    empty = F.array().cast("array<string>")
    toks = dump_tokens(byte_lines)
    w = Window.partitionBy("sample_id", "block").orderBy("line_no")
    # Every kept line has a byte, so ``look`` following lines carry ``look`` bytes.
    following = F.concat(*[F.coalesce(F.lead("tokens", k).over(w), empty) for k in range(1, look + 1)])
    lined = toks.select("sample_id", "block", "line_no", "tokens",
                        F.slice(following, 1, look).alias("after"),
                        (F.row_number().over(w) == 1).alias("is_first"))
    heads = (lined.where("is_first")
             .select("sample_id", "block", _head(F.col("tokens"), F.col("after"), look).alias("head")))
    wb = Window.partitionBy("sample_id").orderBy("block")
    next_heads = heads.select(
        "sample_id", "block",
        F.slice(F.concat(*[F.coalesce(F.lead("head", k).over(wb), empty) for k in range(1, look + 1)]),
                1, look).alias("next_head"))
    full = (lined.join(next_heads, ["sample_id", "block"])
            .select("sample_id", "tokens",
                    F.slice(F.concat("after", "next_head"), 1, look).alias("after")))
    # One row per token that starts inside its own line; the following
    # tokens come from the line's stream by index, all in generated code.
    starts = full.select("sample_id", F.concat("tokens", "after").alias("stream"),
                         F.posexplode("tokens").alias("i", "tok"))
    grams = [F.when(F.col("i") + n <= F.size("stream"),
                    F.struct(F.lit(n).alias("n"),
                             F.concat_ws(" ", *[F.col("stream")[F.col("i") + k] for k in range(n)]).alias("gram")))
             for n in ns]
    exploded = starts.select("sample_id", F.explode(F.array(*grams)).alias("g")).where(F.col("g").isNotNull())
    return (exploded.groupBy("sample_id", "g.n", "g.gram").agg(F.count(F.lit(1)).alias("count"))
            .select("sample_id", F.col("n").cast("int").alias("n"), "gram", "count"))
