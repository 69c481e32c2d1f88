"""Mixes the sources of a corpus to target weights, dealt over output shards.

Every document falls into one of its source's blocks by a hash, so blocks are
random parts of a source.  The words that a source must give decide how many
blocks are drawn from it: each whole pass takes all of them once, the last
pass takes the first ones, and the document where the quota ends is cut
there.  A splitting tree then deals these exact quotas to the shards: each
node halves its shards and draws from a multivariate hypergeometric
distribution how many blocks of each source go left, as if all blocks had
been shuffled and dealt out.  A shard takes the next blocks of each source, so
no two shards take the same one, and puts its documents in random order.
Seeded hashes stand in for all random numbers: reruns agree.

Only DataFrame functions are used.  A null text has no words; a null source is
a source.  Documents without words, and tables without any, take nothing.
Extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from veldcast.functions.sizing import bounded_broadcast
from veldcast.llm import corpus, ordering
from veldcast.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]++"
#: Words taken in all, as a multiple of the words there are.
BUDGET = 1.5
#: Passes over a source at most.
MOST_PASSES = 2.0
BLOCK_WORDS = 20_000
SHARD_WORDS = 4_000_000
SEED = 20
WEIGHTS = [3, 1, 2]


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, a ``source_key`` that is never null, and ``size``, the number of words."""
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    return docs.select("doc_id", "source", key.alias("source_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"))


def targets(sources: DataFrame, budget: float = BUDGET, most_passes: float = MOST_PASSES) -> DataFrame:
    """``target`` words of each source, from ``source_size`` and ``weight``.

    Sources share the budget by weight.  None gives more than ``most_passes``
    times its size; what it can't give is shared again among the others.
    One row per source passes through one task.
    """
    most = F.col("source_size") * F.lit(float(most_passes))
    everything = Window.partitionBy()
    # sources that reach their limit first come first; the level is the share per weight once those before have reached it
    filling = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * F.lit(float(budget))
    left = total - F.coalesce(F.sum(most).over(filling), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0))
    levels = sources.withColumns({"_most": most, "_level": F.greatest(left, F.lit(0.0)) / weight_left})
    holds = F.when(F.col("_level") * F.col("weight") <= F.col("_most"), F.col("_level"))
    level = F.coalesce(F.max(holds).over(everything), F.lit(float("inf")))
    return levels.withColumn("target", F.least("_most", level * F.col("weight"))).drop("_most", "_level")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _chance(*parts: Column) -> Column:
    """A number from 0 up to 1 that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def drawn(total: Column, marked: Column, sample: Column, chance: Column) -> Column:
    """How many of ``marked`` among ``total`` blocks a random ``sample`` holds: the hypergeometric quantile of ``chance``.

    Probabilities are added up from neighbour to neighbour within ten standard
    deviations (and 20 blocks) of the mean; less than 1e-20 lies outside.
    """
    mean = sample * marked / F.greatest(total, F.lit(1))
    reach = F.lit(20) + F.lit(10) * F.sqrt(mean * (F.lit(1) - marked / F.greatest(total, F.lit(1))))
    least = F.greatest(F.lit(0), sample - (total - marked), F.floor(mean - reach)).cast("bigint")
    most = F.least(sample, marked, F.ceil(mean + reach)).cast("bigint")

    def after(x: Column, likelihood: Column) -> Column:
        return likelihood * (marked - x) * (sample - x) / ((x + 1) * (total - marked - sample + x + 1))

    def found(values: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("next"), F.lit(0.0).alias("sum"))
        whole = F.aggregate(values, start, lambda a, x: F.struct(after(x, a["next"]).alias("next"), (a["sum"] + a["next"]).alias("sum")), lambda a: a["sum"])

        def count(limit: Column) -> Column:
            begin = F.struct(F.lit(1.0).alias("next"), F.lit(0.0).alias("sum"), F.lit(0).cast("bigint").alias("passed"))
            return F.aggregate(
                values,
                begin,
                lambda a, x: F.struct(
                    after(x, a["next"]).alias("next"),
                    (a["sum"] + a["next"]).alias("sum"),
                    (a["passed"] + (a["sum"] + a["next"] <= limit).cast("bigint")).alias("passed"),
                ),
                lambda a: F.least(F.element_at(values, 1) + a["passed"], F.element_at(values, -1)),
            )

        return _let(whole * chance, count)

    return _let(F.sequence(least, most), found)


def dealt_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Deals each source's ``slots`` (numbered from 0) over ``2 ** levels`` shards: ``shard``, ``source_key``, ``first_slot``, ``slots``.

    All shards get as many slots, give or take one.  A node of the tree holds
    one entry per source.
    """
    part = "array<struct<source_key:string,first_slot:bigint,slots:bigint>>"
    entries = F.sort_array(F.collect_list(F.struct("source_key", F.lit(0).cast("bigint").alias("first_slot"), "slots"))).cast(part)
    nodes = quotas.groupBy().agg(entries.alias("parts"), F.lit(0).cast("bigint").alias("shard"))
    for level in range(levels):
        total = F.aggregate("parts", F.lit(0).cast("bigint"), lambda a, p: a + p["slots"])
        half = F.floor((total + F.pmod(F.col("shard"), F.lit(2))) / 2)
        state = "struct<total:bigint,sample:bigint,left:array<bigint>>"
        start = F.struct(total.alias("total"), half.alias("sample"), F.array().alias("left")).cast(state)

        def draw(a: Column, p: Column) -> Column:
            # one source after the other, each from the blocks and places that the ones before have left
            chance = _chance(F.lit(level), F.col("shard"), F.size(a["left"]))
            return _let(
                drawn(a["total"], p["slots"], a["sample"], chance),
                lambda x: F.struct((a["total"] - p["slots"]).alias("total"), (a["sample"] - x).alias("sample"), F.concat(a["left"], F.array(x)).alias("left")).cast(state),
            )

        left = F.aggregate("parts", start, draw, lambda a: a["left"])
        split = nodes.select("shard", "parts", left.alias("left"))
        lower = F.zip_with("parts", "left", lambda p, n: F.struct(p["source_key"].alias("source_key"), p["first_slot"].alias("first_slot"), n.alias("slots"))).cast(part)
        upper = F.zip_with(
            "parts", "left", lambda p, n: F.struct(p["source_key"].alias("source_key"), (p["first_slot"] + n).alias("first_slot"), (p["slots"] - n).alias("slots"))
        ).cast(part)
        nodes = split.select("shard", F.posexplode(F.array(lower, upper)).alias("side", "parts")).select((F.col("shard") * 2 + F.col("side")).alias("shard"), "parts")
    return nodes.select("shard", F.inline("parts")).where("slots > 0")


def mix(docs: DataFrame, weights: Callable[[DataFrame], DataFrame], budget: float = BUDGET, most_passes: float = MOST_PASSES) -> DataFrame:
    """One row per document with its ``draws``: an array of ``shard``, ``words`` and ``order`` (its random place in the shard).

    ``weights`` adds ``weight`` to the table of sources (``source``,
    ``source_size``).  ``words`` is the document's size, but for the one document
    per source where the quota ends.  ``size``, ``source_size`` and ``target``
    count words.
    """
    checkpoint_root(docs.sparkSession)
    sizes = word_counts(docs).checkpoint()
    known = sizes.groupBy("source_key").agg(F.max("source").alias("source"), F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    size = F.col("source_size")
    passes = F.floor(F.col("target") / F.greatest(size, F.lit(1)))
    sources = (
        targets(weights(known), budget, most_passes)
        .select(
            "source_key",
            "source_size",
            "target",
            F.ceil(F.greatest(size, "n_docs") / F.lit(BLOCK_WORDS)).alias("n_blocks"),
            passes.alias("passes"),
            (F.round("target").cast("bigint") - passes * size).alias("rest"),
        )
        .checkpoint()
    )
    placed = sizes.join(bounded_broadcast(sources), "source_key").withColumn("block", F.pmod(F.xxhash64(F.lit(SEED), "doc_id"), F.col("n_blocks")))

    # the last pass takes blocks from the first on, until it has the rest of the quota
    block = ["source_key", "block"]
    words = placed.groupBy(*block).agg(F.sum("size").alias("words"), F.max("rest").alias("rest"))
    blocks = ordering.running_sums(words, ["source_key"], "block", ["words"]).select(*block, "rest", (F.col("sum_words") - F.col("words")).alias("before"))
    blocks = blocks.checkpoint()
    last = blocks.where("before < rest").groupBy("source_key").agg((F.max("block") + 1).alias("last"))
    whole = F.col("passes") * F.col("n_blocks")
    quotas = sources.join(last, "source_key", "left").select("source_key", (whole + F.coalesce("last", F.lit(0))).alias("slots"))
    taken = sources.agg(F.sum("target")).first()[0] or 0
    dealt = dealt_quotas(quotas, max(0, math.ceil(math.log2(max(taken, 1) / SHARD_WORDS))))

    slots = dealt.select("source_key", "shard", F.explode(F.sequence("first_slot", F.col("first_slot") + F.col("slots") - 1)).alias("slot"))
    draws = (
        slots.join(bounded_broadcast(sources.select("source_key", "n_blocks")), "source_key")
        .groupBy("source_key", (F.col("slot") % F.col("n_blocks")).alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct(F.floor(F.col("slot") / F.col("n_blocks")).alias("pass"), "shard"))).alias("passes_dealt"))
    )
    inside = Window.partitionBy(*block).orderBy(_chance(F.col("doc_id")), "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ahead = placed.withColumn("ahead", F.sum("size").over(inside) - F.col("size"))
    left = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("before") - F.col("ahead")))

    def draw(dealt: Column) -> Column:
        whole = dealt["pass"] < F.col("passes")
        return F.struct(dealt["shard"].alias("shard"), F.when(whole, F.col("size")).otherwise(left).alias("words"), _chance(F.col("doc_id"), dealt["pass"]).alias("order"))

    drawn_blocks = blocks.select(*block, "before").join(draws, block, "left")
    mixed = ahead.join(drawn_blocks, block).withColumn("draws", F.filter(F.transform("passes_dealt", draw), lambda d: d["words"] > 0))
    return mixed.select("doc_id", "source", "size", "source_size", "target", F.coalesce("draws", F.array()).alias("draws"))


def weights_in_turn(sources: DataFrame) -> DataFrame:
    """Weighs the sources by ``WEIGHTS`` in turn, in the order of their names, null last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in WEIGHTS]), (number - 1) % len(WEIGHTS) + 1))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document: ``taken`` counts its words over all draws."""
    mixed = mix(corpus.documents(spark, data_dir), weights_in_turn)
    taken = F.aggregate("draws", F.lit(0).cast("bigint"), lambda a, d: a + d["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform("draws", lambda d: d["shard"]).alias("shards"))
