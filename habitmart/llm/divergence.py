"""How the wording of each source differs from that of its language and of the other sources.

Within a language, every source has a share of each term: its count plus one, of a billion, so
that a term it never uses has a share too.  With p a source's share and q what it is compared
with, a term adds (p - q)^2 / q, rounded down, to the divergence; all arithmetic is exact.
The audit has two parts:

* ``pair``: a source against each other source of its language, summed over all terms;
* ``term``: the terms that a source uses more than its language does, the most telling first.

The second part needs only the best terms, found with dominance skybands.  A term with a higher
count in the source, a lower one in the language and an earlier spelling always ranks ahead.  So
each partition keeps the terms that fewer than ``top`` of its others dominate, the kept ones are
merged in the same way, and only what is left is ranked.

Defined results: null texts, languages and sources count as empty ones; a source without terms
still takes part; where a language keeps no term, pairs differ by 0 and there are no term rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from habitmart.llm.tables import written
from habitmart.llm.words import word_lists

#: Upper-case ASCII letters become lower-case ones; all other ASCII characters part terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Counted terms, or rows of a skyband, that a task holds before it hands on or reduces them.
HELD = 1 << 20
#: Least cells of a matrix of shares, terms by sources.
CELLS = 1 << 17
#: Rows that a skyband's search compares with the kept ones at a time.
COMPARED = 256
TOTAL_SHARE = 10**9

COUNTS = "lang string, source string, term binary, n long, docs long"
BAND = "lang string, source string, term binary, n long, total long"


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, by language and source."""
    counts: dict[tuple, tuple[Counter, Counter]] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([x] * len(n), pa.string()) for x in (lang, source)]
                + [pa.array(list(n), pa.binary()), pa.array(list(n.values()), pa.int64()), pa.array([docs[t] for t in n], pa.int64())],
                names=["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter()))
            seen: set[bytes] = set()
            for words in word_lists((text.as_py() or b"").translate(TERM_BYTES)):
                n.update(words)
                seen.update(words)
            docs.update(seen)
        if sum(len(n) for n, _ in counts.values()) > HELD:
            yield from counted()
    yield from counted()


def _share(count: Column | int, total: Column) -> Column:
    """1 + floor(10^9 * (count + 1) / total); as decimals, since the product can pass 64 bits."""
    grown = F.lit(TOTAL_SHARE).cast("decimal(10,0)") * (F.lit(count) if isinstance(count, int) else count + 1).cast("decimal(20,0)")
    return F.call_function("div", grown, F.greatest(total, F.lit(1)).cast("decimal(20,0)")) + 1


def skyband(rows: pa.Table, k: int) -> pa.Table:
    """The rows that fewer than ``k`` others dominate by higher n, lower total and earlier term."""
    rows = rows.take(pc.sort_indices(rows, [("n", "descending"), ("total", "ascending"), ("term", "ascending")]))
    place = np.empty(len(rows), np.int64)
    place[pc.sort_indices(rows["term"]).to_numpy()] = np.arange(len(rows))
    totals = rows["total"].to_numpy()
    kept, m = np.empty((2, len(rows)), np.int64), 0
    chosen = []
    # Only rows before a row can dominate it, and k of them that are kept do if any k do.
    for start in range(0, len(rows), COMPARED):
        total, at = totals[start: start + COMPARED], place[start: start + COMPARED]
        above = ((kept[0, :m] <= total[:, None]) & (kept[1, :m] < at[:, None])).sum(axis=1)
        before = m
        for i in np.flatnonzero(above < k).tolist():
            if above[i] + np.count_nonzero((kept[0, before:m] <= total[i]) & (kept[1, before:m] < at[i])) < k:
                kept[:, m] = total[i], at[i]
                m += 1
                chosen.append(start + i)
    return rows.take(pa.array(chosen, pa.int64()))


def _skybands(frame: DataFrame, k: int) -> DataFrame:
    """Each partition's skyband for every language and source; holds a bounded number of rows besides."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands: dict[tuple, pa.Table] = {}

        def reduce(waiting: list[pa.RecordBatch]) -> None:
            rows = pa.Table.from_batches(waiting)
            rows = rows.sort_by([("lang", "ascending"), ("source", "ascending")])
            keys = list(zip(rows["lang"].to_pylist(), rows["source"].to_pylist()))
            edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for a, b in zip(edges, edges[1:]):
                part = rows.slice(a, b - a)
                bands[keys[a]] = skyband(pa.concat_tables([bands[keys[a]], part]) if keys[a] in bands else part, k)

        waiting, held = [], 0
        for batch in batches:
            if len(batch):
                waiting.append(batch)
                held += len(batch)
            if held > HELD:
                reduce(waiting)
                waiting, held = [], 0
        if waiting:
            reduce(waiting)
        for band in bands.values():
            yield from band.combine_chunks().to_batches()

    return frame.mapInArrow(run, BAND)


def _pair_sums(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """For a block of a language's terms: the summed differences of every two sources."""
    names, size = sources["source"].combine_chunks(), len(sources)
    terms = shares["term"].combine_chunks().dictionary_encode()
    p = np.repeat(sources["p"].to_numpy()[None, :], len(terms.dictionary), axis=0)
    p[terms.indices.to_numpy(), pc.index_in(shares["source"].combine_chunks(), names).to_numpy()] = shares["p"].to_numpy()
    values = np.stack([((p - p[:, [q]]) ** 2 // p[:, [q]]).sum(axis=0) for q in range(size)], axis=1)
    a, b = np.nonzero(~np.eye(size, dtype=bool))
    return pa.table({"lang": pa.array([sources["lang"][0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)),
                     "item": names.take(pa.array(b)), "value": values[a, b]})


def source_divergence(frame: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      least_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of the audit.

    Terms in fewer than ``least_docs`` documents of a language don't count there.  The sources
    of one language must be few enough to list in pairs, as the result does.
    """
    empty = F.lit("")
    rows = frame.select(F.coalesce(F.col(lang), empty).alias("lang"), F.coalesce(F.col(source), empty).alias("source"), F.col(text).cast("binary").alias("text"))
    counts = written(rows.mapInArrow(_count, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    vocabulary = counts.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs")
    cells = written(counts.drop("docs").join(vocabulary, ["lang", "term"]), "term-cells")

    # A row for each language and source, or each language.
    used = cells.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = cells.groupBy("lang").agg(F.sum("n").alias("lang_words"), F.count_distinct("term").alias("terms"))
    groups = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = written(groups.withColumn("sources", F.count(F.lit(1)).over(Window.partitionBy("lang"))), "term-groups")

    size = F.col("words") + F.col("terms")
    shares = cells.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), size)).withColumn(
        "q", _share(F.col("total"), F.col("lang_words") + F.col("terms")))
    p, q = F.col("p"), F.col("q")

    # A block has more cells than pairs, so its sums are fewer than the shares that it reads.
    cells_each = F.greatest(F.lit(CELLS), 4 * F.col("sources") * F.col("sources"))
    blocks = F.ceil(F.col("terms") * F.col("sources") / cells_each).cast("int")
    left = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "source", "term", "p")
    right = groups.select("lang", F.explode(F.sequence(F.lit(0), F.greatest(blocks - 1, F.lit(0)))).alias("block"), "source", _share(1, size).alias("p"))
    sums = left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block")).applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    telling = shares.where(p > q).select("lang", "source", "term", "n", "total")
    merged = _skybands(_skybands(telling, top).repartition("lang", "source", F.pmod(F.xxhash64("term"), F.lit(16))), top)
    again = merged.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), size)).withColumn(
        "q", _share(F.col("total"), F.col("lang_words") + F.col("terms")))
    terms = again.select("lang", "source", F.col("term").cast("string").alias("item"), F.call_function("div", (p - q) * (p - q), q).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [(part, found.withColumn("rank", F.row_number().over(order))) for part, found in (("pair", pairs), ("term", terms))]
    ranked[1] = ("term", ranked[1][1].where(F.col("rank") <= top))
    pair_rows, term_rows = (found.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, found in ranked)
    return pair_rows.unionByName(term_rows)
