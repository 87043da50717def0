"""Mixing sources to target weights by hash thresholds, without sorting documents.

Every row gets a hash.  Words are summed by source and leading hash bits; the running sum
over those buckets shows in which bucket a source's budget ends.  Only that bucket is summed
again by its next bits, and so on.  The bits found make a threshold: rows with a smaller hash
are taken.  A smaller budget always takes a subset of what a larger one takes.

Defined results: a null text has no words; the null source is a source like any other; equal
rows (same key, same text) are taken or left together; an empty table stays empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitmart.llm.tables import written

#: Bits of the hash that each histogram resolves, and how many histograms follow each other.
BITS, LEVELS = 12, 3


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Each source's target in words: ``source``, ``source_size``, ``target``.

    Sources in the order of their names, null last, weigh ``weights`` in turn.  They share
    ``share`` times all words by weight; none gets over ``most`` times its own words, and the
    others share the excess by weight.  ``sizes`` has one row per source, so these windows see
    sources, not documents.
    """
    by_name = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((by_name - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.select("source", "source_size", weight.alias("w")).withColumn("most", F.col("source_size") * most)
    # The sources that reach their limit first come first; the level is right where the next
    # source's limit isn't reached any more.
    order = Window.orderBy(F.col("most") / F.col("w"), F.col("source").asc_nulls_last())
    budget = F.sum("source_size").over(Window.partitionBy()) * share
    capped = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (budget - capped) / F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    fits = F.when(F.col("level") <= F.col("most") / F.col("w"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(Window.partitionBy())).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("level") * F.col("w"), F.col("most"))).alias("target"))


def _slot(level: int) -> Column:
    """The hash's bits that histogram ``level`` (from 0) sums by."""
    return F.shiftright(F.col("hash"), BITS * (LEVELS - 1 - level)).bitwiseAND(2**BITS - 1)


def thresholds(measured: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the hash below which its rows make up ``budget`` words.

    ``measured``: source, size, hash.  ``budgets``: source, budget (less than the source has).
    """
    found = budgets.select(F.col("source").alias("of"), F.col("budget").alias("left"), F.lit(0).cast("long").alias("threshold"))
    for level in range(LEVELS):
        inside = F.shiftright(F.col("hash"), BITS * (LEVELS - level)) == F.col("threshold")
        rows = measured.join(found, F.col("source").eqNullSafe(F.col("of")) & inside)
        sums = rows.groupBy("of", _slot(level).alias("slot")).agg(
            F.sum("size").alias("words"), F.first("left").alias("left"), F.first("threshold").alias("threshold"))
        upto = Window.partitionBy("of").orderBy("slot")
        ends = sums.withColumn("upto", F.sum("words").over(upto))
        # The first bucket that passes the budget; the last one where rounding leaves none.
        passes = F.struct((F.col("upto") <= F.col("left")).alias("under"), F.when(F.col("upto") <= F.col("left"), -F.col("slot")).otherwise(F.col("slot")).alias("at"))
        found = ends.groupBy("of").agg(F.min_by(F.struct("slot", "words", "upto", "left", "threshold"), passes).alias("x")).select(
            "of", (F.col("x.left") - F.col("x.upto") + F.col("x.words")).alias("left"),
            (F.col("x.threshold") * 2**BITS + F.col("x.slot")).alias("threshold"), F.col("x.words").alias("words"))
    # The last bucket, hardly ever more than a row, goes in if that comes nearer to the budget.
    return found.select("of", (F.col("threshold") + (F.col("left") * 2 >= F.col("words")).cast("long")).alias("threshold"))


def mix_sources(
    frame: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes the row."""
    bits = F.xxhash64(F.col(key), F.col(text)).bitwiseAND(2 ** (BITS * LEVELS) - 1)
    measured = written(frame.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"), bits.alias("hash")), "mix-sizes")
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, weights, share, most), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("budget", F.col("target") - whole * F.col("source_size"))
    plan = targets.join(thresholds(measured, budgets.where(F.col("budget") > 0)), F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("source").alias("_of"), "source_size", "target", whole.cast("int").alias("_whole"), F.coalesce("threshold", F.lit(0)).alias("_threshold"))
    added = {"size", "source_size", "target", "copies"}
    kept = reduce(lambda f, c: f.drop(c), [c for c in frame.columns if c.lower() in added], frame)
    return (
        kept.join(written(plan, "mix-plan"), F.col(source).eqNullSafe(F.col("_of")))
        .withColumn("size", word_count(F.col(text)))
        .withColumn("copies", F.col("_whole") + (bits < F.col("_threshold")).cast("int"))
        .select(*kept.columns, "size", "source_size", "target", "copies")
    )
