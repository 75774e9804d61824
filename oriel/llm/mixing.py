"""Mixing sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oriel.llm.texts import SPACES, WORD, numbered
from oriel.session import materialise

BLOCK_WORDS = 32
DOCS_PER_SHARD = 4096
MAX_REPEATS = 2


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """``parties`` plus ``quota``: the group's ``seats`` dealt by highest quotient votes / (2k + 1).

    With n parties in a group, a party's quota lies within n/2 seats' worth of
    its exact share, so only the quotients in that range compete: about three
    rows a party, however many seats there are. Ties go to the lower party.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count(F.lit(1)).over(whole), F.sum(votes).over(whole)
    share = F.coalesce(F.try_divide(F.col(votes).cast("double"), total), F.lit(0.0))
    ranged = parties.withColumns({
        "_sure": F.greatest(F.lit(0), F.floor(share * (F.col(seats) - n / 2) - 1)).cast("long"),
        "_most": F.ceil(share * (F.col(seats) + n / 2) + 1).cast("long"),
    }).withColumn("_left", F.col(seats) - F.sum("_sure").over(whole))
    rivals = ranged.where(F.col(votes) > 0).select(
        *group, party, votes, "_left", F.explode(F.sequence("_sure", "_most")).alias("_k"))
    order = Window.partitionBy(*group).orderBy((F.col(votes) / (2 * F.col("_k") + 1)).desc(), party)
    won = rivals.withColumn("_rank", F.row_number().over(order)).where("_rank <= _left").groupBy(*group, party).agg(
        F.count(F.lit(1)).alias("_won"))
    return ranged.join(won, [*group, party], "left").withColumn(
        "quota", F.col("_sure") + F.coalesce("_won", F.lit(0))).drop("_sure", "_most", "_left", "_won")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Target words per source: ``share`` of all words by weight, none above ``MAX_REPEATS`` times its own.

    What the bound cuts off is dealt to the other sources by weight until none
    is above it. That ends with one common level of words per weight, found by
    filling the sources in order of their bound per weight.
    """
    everything = Window.partitionBy("all").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.partitionBy("all").orderBy("source_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    rows = sources.withColumn("all", F.lit(1)).withColumn("weight", weight).withColumn(
        "most", F.col("source_size") * float(MAX_REPEATS))
    fill = Window.partitionBy("all").orderBy(F.col("most") / F.col("weight"), "source_key")
    before = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - before) / open_weight
    rows = rows.withColumn("level", level)
    common = F.max(F.when(F.col("level") * F.col("weight") < F.col("most"), F.col("level"))).over(everything)
    return rows.withColumn("common", common).select(
        "all", "source_key", "source_size", F.coalesce(F.least("most", F.col("common") * F.col("weight")), "most").alias("target"))


def _stretch(low: Column, high: Column, start: Column, end: Column) -> Column:
    """The words of a document at ``low`` to ``high`` that lie in the run: how many come before them, and their count."""
    first = F.greatest(low, start)
    return F.struct((first - low).cast("long").alias("skip"), F.greatest(F.lit(0), F.least(high, end) - first).cast("long").alias("words"))


def _deal(docs: DataFrame, weights: tuple[int, ...], share: float, seed: int) -> DataFrame:
    """``docs`` (doc_id, text, source, row, mark) without text, plus source_size, target and the ``stretches`` taken."""
    text, source = F.coalesce(F.col("text").cast("string"), F.lit("")), F.col("source").cast("string")
    # Rows without id are drawn by their text, or they would all share one place.
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"), F.when(F.col("doc_id").isNull(), text))
    sized = materialise(docs.select(
        "doc_id", source.alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.when(source.isNull(), "1").otherwise(F.concat(F.lit("0"), source)).alias("source_key"),
        draw.alias("draw"), "row", "mark"), "document-sizes")
    shards = max(1, math.ceil(sized.count() / DOCS_PER_SHARD))
    sized = sized.withColumn("shard", F.pmod(F.shiftright("draw", 20), F.lit(shards)))

    shard_sizes = materialise(sized.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size")), "shard-sizes")
    targets = source_targets(
        shard_sizes.groupBy("source_key").agg(F.sum("shard_size").alias("source_size")), weights, share)
    seats = F.round(F.sum("target").over(Window.partitionBy("all")) / BLOCK_WORDS).cast("long")
    sources = apportion(targets.withColumn("seats", seats), ["all"], "source_key", "target", "seats").select(
        "source_key", "source_size", "target", F.col("quota").alias("blocks"))
    quotas = apportion(shard_sizes.join(sources, "source_key"), ["source_key"], "shard", "shard_size", "blocks")

    ring = F.col("shard_size")
    order = Window.partitionBy("source_key", "shard").orderBy("draw", "doc_id", "size", "mark", "row")
    high = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    first_block = F.pmod(F.xxhash64(F.lit(seed + 1), "source_key", "shard"), F.greatest(F.lit(1), F.ceil(ring / BLOCK_WORDS)))
    run = F.least(F.col("quota") * BLOCK_WORDS, ring * MAX_REPEATS)
    laid = sized.withColumn("high", high).join(quotas, ["source_key", "shard"]).withColumns({
        "low": F.col("high") - F.col("size"), "run": run,
        # Whole rounds take the same words from any start; from the first document they cut none.
        "start": F.when(run.isin(ring, ring * MAX_REPEATS), 0).otherwise(first_block * BLOCK_WORDS)})
    end = F.col("start") + F.col("run")
    stretches = F.array(*[_stretch(F.col("low") + ring * i, F.col("high") + ring * i, F.col("start"), end)
                          for i in range(MAX_REPEATS + 1)])
    return laid.select("doc_id", "source", "size", "source_size", "target", "row",
                       F.filter(stretches, lambda s: s["words"] > 0).alias("stretches"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, seed: int = 17,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) of every document.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` times all words. Their targets become quotas of equal blocks of
    ``BLOCK_WORDS`` words, first per source, then per shard of the source. In a
    shard the documents lie in seeded order on a ring; its quota is the run of
    blocks from a seeded start, which may pass over a document twice but never
    more. ``taken`` counts a document's words in that run. A null text has no
    words; rows that repeat a doc_id each count. Reruns give the same rows.
    """
    # Rows alike in id and size are alike in the result, so nothing else need tell them apart.
    none = F.lit(0).cast("long")
    dealt = _deal(docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(source_col).alias("source"),
        none.alias("row"), none.alias("mark")), weights, share, seed)
    taken = F.aggregate("stretches", none, lambda total, s: total + s["words"])
    return dealt.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, seed: int = 17) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: one row per pass over a document.

    A document that the mix takes twice comes back as two rows. Where a run of
    blocks starts or ends inside a document, that row holds only the words in
    the run, joined by single spaces.
    """
    rows = numbered(docs)
    dealt = _deal(rows.select("doc.doc_id", "doc.text", "doc.source", "row", "mark"), weights, share, seed)
    passes = rows.join(dealt.select("row", "size", F.explode("stretches").alias("part")), "row")
    plain = F.split(F.ltrim(F.regexp_replace("doc.text", SPACES, " ")), " ")
    cut = F.array_join(F.slice(plain, (F.col("part.skip") + 1).cast("int"), F.col("part.words").cast("int")), " ")
    text = F.when(F.col("part.words") < F.col("size"), cut).otherwise(F.col("doc.text"))
    return passes.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
