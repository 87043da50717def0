"""Exact top-k search by inner product, with a uniform threshold in three phases.

A vector is cut into segments; a score is the sum of its segments' partial scores.

1. In every block of candidates, the best partial scores of each segment name a few
   candidates.  The k-th best whole score among them is one that the k-th best of all can't
   fall short of; the highest of all blocks is the query's cutoff.
2. Whoever reaches the cutoff has at least one partial score of cutoff / segments.  With the
   cutoffs at hand, every block collects the entries that do.
3. Only their remaining partial scores are added up; what reaches the cutoff competes.

Queries and candidates are both dealt out in blocks, so a task holds one block of each, and
it returns at most k rows for a query.

Defined results: components x count as floor(scale * x); ties go to the smaller key; a row
isn't a candidate for queries with its own key; vectors that are null or hold a null or
non-finite component take no part, nor do rows without a key; only vectors of equal length are
compared; scores beyond a 64-bit integer are cut to its range before they are ranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitmart.llm.tables import with_arrow_columns, written

SEGMENTS = 4
#: Rows of candidates and of queries that meet in a task, and queries scored at a time.
CANDIDATES, QUERIES, SLICE = 8_192, 4_096, 256
LEAST, MOST = -(2**63), 2**63 - 1


def _partial_scores(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """A matrix of whole numbers for each segment of the vectors."""
    width = queries.shape[1]
    bounds = [width * s // SEGMENTS for s in range(SEGMENTS + 1)]
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * width
    if largest < 2**53:  # doubles hold all sums exactly
        return [(queries[:, a:b] @ candidates[:, a:b].T).astype(np.int64) for a, b in zip(bounds, bounds[1:])]
    exact = [np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (queries, candidates)]
    return [exact[0][:, a:b] @ exact[1][:, a:b].T if b > a else np.zeros((len(queries), len(candidates)), object) for a, b in zip(bounds, bounds[1:])]


def _blocks(table: pa.Table):
    """The task's candidates and, slice by slice, its queries with all partial scores."""
    is_query = table.column("is_query").to_numpy(zero_copy_only=False)
    keys, rows = table.column("key").to_numpy(), table.column("row").to_numpy()
    cutoffs = table.column("cutoff").to_pylist()
    vectors = np.stack(table.column("vector").to_pylist()).astype(np.float64)
    theirs = np.flatnonzero(~is_query)
    theirs = theirs[np.argsort(keys[theirs], kind="stable")]
    own = np.flatnonzero(is_query)
    for at in range(0, len(own), SLICE) if len(theirs) else ():
        some = own[at: at + SLICE]
        partial = _partial_scores(vectors[some], vectors[theirs])
        for n, q in enumerate(some.tolist()):
            yield int(rows[q]), int(keys[q]), cutoffs[q], [p[n] for p in partial], keys[theirs]


def _cutoffs(k: int):
    def run(table: pa.Table) -> pa.Table:
        found = []
        for row, key, _, partial, keys in _blocks(table):
            others = np.flatnonzero(keys != key)
            if len(others) < k:
                continue
            named = np.unique(np.concatenate([others[np.argpartition(-p[others], k - 1)[:k]] for p in partial]))
            scores = sorted((sum(int(p[i]) for p in partial) for i in named.tolist()), reverse=True)
            found.append((row, min(max(scores[k - 1], LEAST), MOST)))
        return pa.table({"row": pa.array([r for r, _ in found], pa.int64()), "cutoff": pa.array([c for _, c in found], pa.int64())})

    return run


def _best(k: int):
    def run(table: pa.Table) -> pa.Table:
        found = []
        for row, key, cutoff, partial, keys in _blocks(table):
            reached = keys != key
            if cutoff is not None and cutoff > LEAST:
                reached &= np.logical_or.reduce([p * SEGMENTS >= cutoff for p in partial]).astype(bool)
            named = np.flatnonzero(reached)
            scores = np.clip(sum((p[named] for p in partial[1:]), partial[0][named]), LEAST, MOST).astype(np.int64)
            best = np.argsort(~scores, kind="stable")[:k]  # keys ascend, so ties go to the smaller
            found += [(row, key, int(keys[named[i]]), int(scores[i])) for i in best.tolist()]
        return pa.table({name: pa.array([f[i] for f in found], pa.int64()) for i, name in enumerate(("row", "query_id", "found", "score"))})

    return run


def top_scores(frame: DataFrame, is_query: F.Column, key: str, vector: str, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank`` (from 1), ``key`` and ``score``.

    All rows are candidates; those where ``is_query`` holds are queries too.
    """
    named = frame.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.col(vector).alias("raw"))

    def whole(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for values in batch.column(2).to_pylist():
            v = None if values is None or None in values else np.floor(np.asarray(values, np.float64) * scale)
            out.append(v if v is not None and np.isfinite(v).all() else None)
        return [pa.array(out, pa.list_(pa.float64()))]

    usable = with_arrow_columns(named, [T.StructField("vector", T.ArrayType(T.DoubleType()))], whole).drop("raw").where("vector is not null")
    rows = written(usable.select("*", F.size("vector").alias("length"), F.monotonically_increasing_id().alias("row")), "search-rows")
    counts = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks = -(-counts[0] // CANDIDATES) or 1, -(-counts[1] // QUERIES) or 1

    def block(n: int) -> F.Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    candidates = rows.select("length", block(blocks[0]).alias("i"), every(blocks[1]).alias("j"), F.lit(False).alias("is_query"), "key", "row", "vector", F.lit(None).cast("long").alias("cutoff"))

    def met(queries: DataFrame):
        dealt = queries.select("length", every(blocks[0]).alias("i"), block(blocks[1]).alias("j"), F.lit(True).alias("is_query"), "key", "row", "vector", "cutoff")
        return candidates.unionByName(dealt).groupBy("length", "i", "j")

    queries = rows.where("is_query")
    cutoffs = met(queries.withColumn("cutoff", F.lit(None).cast("long"))).applyInArrow(_cutoffs(k), "row long, cutoff long")
    highest = cutoffs.groupBy("row").agg(F.max("cutoff").alias("cutoff"))
    best = met(queries.join(highest, "row", "left")).applyInArrow(_best(k), "row long, query_id long, found long, score long")
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.col("score").desc(), "found"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("found").alias(key), "score")
