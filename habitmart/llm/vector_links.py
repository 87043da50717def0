"""Near-duplicate vectors by cosine, found with an inverted multi-index.

Each half of the vectors has a codebook of its own; a vector's nearest codeword in either
half gives its cell in the grid of all pairs of codewords.  A vector is compared with its
own cell and with the cells next nearest to it, in the order of their distance, as far as it
takes to find ``recall`` of all partners at the least similarity.  How far that is, is
measured on the sample that the codebooks are fitted on, with partners made for it.  Every
meeting is verified in double precision.

Equal vectors of a group are one, with a count.  Cells with many rows are cut into blocks, and
every two blocks are compared in a task of their own.  Tasks return counts of links and, for
each vector, one link to its part of the block, never all pairs.

Defined results: vectors that are null, empty or zero, or that hold a null or non-finite
component, link with nothing, as do those of the null group; vectors of different length don't
link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitmart.llm.components import connected_components
from habitmart.llm.tables import with_arrow_columns, written

#: Vectors that the codebooks are fitted on, at most.
SAMPLE = 10_000
#: Rows that a cell of the grid has on average, over all groups.
CELL_ROWS = 2_000
#: Rows of either side in one comparison.
BLOCK_ROWS = 2_048


def unit_vector(values: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None if it has no direction."""
    if not values or None in values:
        return None
    v = np.asarray(values, np.float64)
    if not np.isfinite(v).all():
        return None
    v = v / (np.abs(v).max() or 1.0)  # so that squares neither overflow nor vanish
    length = np.sqrt(v @ v)
    return v / length if length else None


def _nearest(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all codewords."""
    return (points**2).sum(1)[:, None] - 2 * points @ codebook.T + (codebook**2).sum(1)


def fit_codebook(points: np.ndarray, words: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """K-means; an empty cluster keeps its codeword."""
    random = np.random.default_rng(seed)
    book = points[random.choice(len(points), min(words, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = _nearest(points, book).argmin(1)
        sums = np.zeros_like(book)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(book))
        book[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return book


class MultiIndex:
    """Two codebooks and how much farther than its own cell a vector looks."""

    def __init__(self, sample: np.ndarray, words: int, least: float, recall: float):
        self.half = sample.shape[1] // 2
        self.books = [fit_codebook(sample[:, : self.half], words), fit_codebook(sample[:, self.half:], words)]
        random = np.random.default_rng(5)
        aside = random.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        partners = least * sample + math.sqrt(max(0.0, 1 - least**2)) * aside
        farther = np.zeros(len(sample))
        for own, theirs in zip(self.distances(sample), self.distances(partners)):
            farther += own[np.arange(len(own)), theirs.argmin(1)] - own.min(1)
        self.reach = float(np.quantile(farther, recall))

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [_nearest(vectors[:, : self.half], self.books[0]), _nearest(vectors[:, self.half:], self.books[1])]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """Each vector's own cell, and the later-numbered cells that it visits, nearest first.

        Of two vectors in different cells, the one in the earlier cell does the visiting, so no
        pair meets twice.
        """
        first, second = (d - d.min(1, keepdims=True) for d in self.distances(vectors))
        own = first.argmin(1) * len(self.books[1]) + second.argmin(1)
        ranked = [np.argsort(d, axis=1, kind="stable") for d in (first, second)]
        visits: list[list[tuple[float, int]]] = [[] for _ in vectors]
        rows = np.arange(len(vectors))
        for i in range(first.shape[1]):  # along the first half's codewords, nearest first
            a = first[rows, ranked[0][rows, i]]
            rows = rows[a <= self.reach]
            a = a[a <= self.reach]
            if not len(rows):
                break
            inner, left = rows, a
            for j in range(second.shape[1]):
                far = left + second[inner, ranked[1][inner, j]]
                inner, left, far = (x[far <= self.reach] for x in (inner, left, far))
                if not len(inner):
                    break
                cells = ranked[0][inner, i] * len(self.books[1]) + ranked[1][inner, j]
                for row, cell, distance in zip(inner.tolist(), cells.tolist(), far.tolist()):
                    if cell > own[row]:
                        visits[row].append((distance, cell))
        return own, [[cell for _, cell in sorted(v)] for v in visits]


def _links(a: np.ndarray, b: np.ndarray, least: float, within: bool) -> np.ndarray:
    similar = a @ b.T >= least
    if within:
        np.fill_diagonal(similar, False)
    return similar


def _parts(similar: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides the smallest node that links inside this comparison reach."""
    none = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(similar, a[:, None], none).min(0, initial=none))
        new_a = np.minimum(a, np.where(similar, new_b[None, :], none).min(1, initial=none))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        nodes, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        units = np.stack(table.column("unit").to_pylist()) if len(side) else np.zeros((0, 1))
        a, b = side == 0, side == 1
        within = bool(table.column("within")[0].as_py())
        if within:
            b = a
        similar = _links(units[a], units[b], least, within)
        part_a, part_b = _parts(similar, nodes[a], nodes[b])
        out = [(nodes[a], similar @ copies[b], part_a)]
        if within:
            out = [(nodes[a], out[0][1], np.minimum(part_a, part_b))]
        else:
            out.append((nodes[b], copies[a] @ similar, part_b))
        node, links, part = (np.concatenate(x) for x in zip(*out))
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked].astype(np.int64), "part": part[linked]})

    return run


def near_duplicate_vectors(frame: DataFrame, key: str, vector: str, group: str, least: float = 0.98, recall: float = 0.999) -> DataFrame:
    """``key``, ``n_links`` (other vectors linked) and ``component_id`` (smallest key that links reach) of each row."""
    rows = frame.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(vector).alias("vector"))

    def normalise(batch: pa.RecordBatch) -> list[pa.Array]:
        groups = batch.column(1).to_pylist()
        units = [None if g is None else unit_vector(v) for g, v in zip(groups, batch.column(2).to_pylist())]
        return [pa.array(units, pa.list_(pa.float64())), pa.array([None if u is None else xxhash.xxh3_128_digest(u.tobytes()) for u in units], pa.binary())]

    fields = [T.StructField("unit", T.ArrayType(T.DoubleType())), T.StructField("digest", T.BinaryType())]
    rows = written(with_arrow_columns(rows, fields, normalise).drop("vector"), "vector-rows")
    nodes = written(
        rows.where("digest is not null").groupBy("group", "digest")
        .agg(F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies"), F.min("key").alias("key"))
        .select("*", F.size("unit").alias("length"), F.monotonically_increasing_id().alias("node")), "vector-nodes")

    # An index for each length of vectors; there is one as a rule.
    links = None
    for length, count in sorted(map(tuple, nodes.groupBy("length").count().collect())):
        sample = nodes.where(F.col("length") == length).orderBy(F.xxhash64("digest"), "node").limit(SAMPLE).select("unit").toPandas()
        words = min(len(sample), math.ceil(math.sqrt(count / CELL_ROWS)))
        index = MultiIndex(np.stack(sample["unit"]), words, least, recall)
        found = _compared(nodes.where(F.col("length") == length), index, least)
        links = found if links is None else links.unionByName(found)
    alone = rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    if links is None:
        return alone
    links = written(links, "vector-links")
    linked = connected_components(links.select("node", "part"))
    sums = links.groupBy("node").agg(F.sum("links").alias("links"))
    whole = (
        nodes.select("group", "digest", "node", "copies", F.col("key").alias("least_key")).join(sums, "node", "left").join(linked, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    first = whole.groupBy("component").agg(F.min("least_key").alias("first_key"))
    found = whole.join(first, "component").select("group", "digest", "first_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return rows.join(found, ["group", "digest"], "left").select(
        F.col("key").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("links").isNull(), F.col("key")).otherwise(F.col("first_key")).alias("component_id"))


def _compared(nodes: DataFrame, index: MultiIndex, least: float) -> DataFrame:
    """``node``, ``links`` and ``part`` for all vectors with links, in every comparison that finds some."""
    shared = nodes.sparkSession.sparkContext.broadcast(index)

    def place(batch: pa.RecordBatch) -> list[pa.Array]:
        if not len(batch):
            return [pa.array([], pa.int32()), pa.array([], pa.list_(pa.int32()))]
        own, visits = shared.value.cells(np.stack(batch.column("unit").to_pylist()))
        return [pa.array(own, pa.int32()), pa.array(visits, pa.list_(pa.int32()))]

    fields = [T.StructField("own", T.IntegerType()), T.StructField("visits", T.ArrayType(T.IntegerType()))]
    placed = written(with_arrow_columns(nodes.select("group", "node", "copies", "unit"), fields, place), "vector-cells")
    home = placed.select("group", F.col("own").alias("cell"), F.lit(0).alias("side"), "node", "copies", "unit")
    visitors = placed.select("group", F.explode("visits").alias("cell"), F.lit(1).alias("side"), "node", "copies", "unit")
    both = home.unionByName(visitors)
    blocks = both.groupBy("group", "cell").agg(*[
        F.ceil(F.count_if(F.col("side") == s) / BLOCK_ROWS).cast("int").alias(name) for s, name in ((0, "homes"), (1, "guests"))])
    hashed = F.abs(F.xxhash64("node") % F.when(F.col("side") == 0, F.col("homes")).otherwise(F.col("guests"))).cast("int")

    def meetings(count: str, make) -> F.Column:
        return F.transform(F.filter(F.sequence(F.lit(0), F.greatest(F.col(count), F.lit(1)) - 1), lambda i: i < F.col(count)), make)

    def meeting(guests, i, j, side, within):
        return F.struct(F.lit(guests).alias("guests"), i.alias("i"), j.alias("j"), side.cast("int").alias("side"), within.alias("within"))

    block = F.col("block")
    of_home = F.concat(
        meetings("homes", lambda o: meeting(False, F.least(block, o), F.greatest(block, o), block > o, block == o)),
        meetings("guests", lambda o: meeting(True, block, o, F.lit(0), F.lit(False))))
    of_guest = meetings("homes", lambda o: meeting(True, o, block, F.lit(1), F.lit(False)))
    dealt = both.join(blocks, ["group", "cell"]).withColumn("block", hashed).select(
        "group", "cell", "node", "copies", "unit", F.explode(F.when(F.col("side") == 0, of_home).otherwise(of_guest)).alias("m"))
    return dealt.select("group", "cell", "m.*", "node", "copies", "unit").groupBy("group", "cell", "guests", "i", "j").applyInArrow(
        _compare(least), "node long, links long, part long")
