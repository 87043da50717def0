"""Near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with equal n-gram sets are one set from the start.  Sets that may be similar meet
through min-hash bands: two sets at the least similarity miss each other in all ``BANDS``
bands with a chance below one in a billion.  Sets that meet, directly or over others, form a
class, and a prefix tree joins each class exactly:

* n-grams are ordered from rare to frequent within the class; each set is a path in the tree;
* a search goes down the tree with the overlap so far, which all sets below share;
* it leaves a subtree when what remains of either set can't reach the similarity any more,
  or when everything below is connected with the searching set already.

A class larger than ``BLOCK_CHARS`` is cut into blocks, and every two blocks are joined in a
task of their own, so no task holds more than two blocks.  Only links that connect something
leave a task, never all pairs of a group.

Defined results: a text without words, like a null one, has no n-grams and links with
nothing; one with fewer words than n has its whole sequence as its only n-gram; rows that
repeat a key are texts of their own that share it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitmart.llm.components import connected_components
from habitmart.llm.tables import texts_of, with_arrow_columns, written

BANDS, BAND_ROWS = 40, 4
#: Characters of text in a block of a class.
BLOCK_CHARS = 16 << 20
#: N-grams hashed at a time.
CHUNK = 1 << 16
SEEDS = np.random.default_rng(20).integers(1, 2**63, BANDS * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
EMPTY = np.empty(0, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_set(text: str, n: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct word n-grams; A-Z are lower-cased."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return EMPTY
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    grams = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        grams = _mixed(grams + hashes[k: len(words) - width + 1 + k])
    return np.unique(grams)


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``BANDS`` hashes for each set; none of the sets may be empty."""
    grams, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    bands = []
    for band in range(BANDS):
        mixed = np.full(len(sets), band, np.uint64)
        for seed in SEEDS[band * BAND_ROWS: (band + 1) * BAND_ROWS]:
            mixed = _mixed(mixed + np.minimum.reduceat(grams * seed, starts))
        bands.append(mixed)
    return np.stack(bands, axis=1).view(np.int64)


class _Node:
    """A run of n-grams that all sets below share; ``low`` and ``high``: the smallest and largest of them."""

    __slots__ = ("run", "children", "sets", "low", "high", "part")

    def __init__(self, run: np.ndarray, low: int, high: int, part: int):
        self.run, self.low, self.high, self.part = run, low, high, part
        self.children: dict[int, _Node] = {}
        self.sets: list[int] = []


def similar_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect just the sets that links of at least ``percent`` similarity connect."""
    alive = [i for i, s in enumerate(sets) if len(s)]
    while True:
        if len(alive) < 2:
            return []
        lengths = np.array([len(sets[i]) for i in alive])
        starts = np.concatenate([[0], np.cumsum(lengths[:-1])])
        _, place, counts = np.unique(np.concatenate([sets[i] for i in alive]), return_inverse=True, return_counts=True)
        # A partner has at least percent % of a set's n-grams, so as many occur elsewhere too.
        shared = np.add.reduceat((counts[place] > 1).astype(np.int64), starts)
        possible = shared * 100 >= lengths * percent
        if possible.all():
            break
        alive = [i for i, p in zip(alive, possible) if p]
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    place = rank[place]

    parent = list(range(len(alive)))

    def part_of(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    root = _Node(np.empty(0, np.int64), 0, 1 << 60, -1)
    present = np.zeros(len(counts), bool)
    for own in np.argsort(lengths, kind="stable").tolist():
        path = np.sort(place[starts[own]: starts[own] + lengths[own]])
        size = len(path)
        present[path] = True
        # Sets a and b are similar if (100 + percent) * overlap >= percent * (a + b).
        stack = [(child, 0, 0) for child in root.children.values()]
        while stack:
            node, overlap, depth = stack.pop()
            if node.high * 100 < size * percent or node.part >= 0 and part_of(node.part) == part_of(own):
                continue
            overlap += int(np.count_nonzero(present[node.run]))
            depth += len(node.run)
            passed = int(np.searchsorted(path, node.run[-1], "right"))  # own n-grams up to here
            if (100 + percent) * (node.high - depth + overlap) < percent * (size + node.high) or \
                    (100 + percent) * (size - passed + overlap) < percent * (size + node.low):
                continue
            for other in node.sets:  # they end here, so the overlap is complete
                if (100 + percent) * overlap >= percent * (size + depth) and part_of(other) != part_of(own):
                    parent[part_of(other)] = part_of(own)
                    links.append((alive[own], alive[other]))
            stack += [(child, overlap, depth) for child in node.children.values()]
        present[path] = False
        _insert(root, path, own, part_of)
    return links


def _insert(root: _Node, path: np.ndarray, own: int, part_of) -> None:
    size, node, at = len(path), root, 0
    while at < size:
        child = node.children.get(int(path[at]))
        if child is None:
            child = node.children[int(path[at])] = _Node(path[at:], size, size, own)
            at = size
        else:
            ahead = path[at: at + len(child.run)]
            differs = np.flatnonzero(child.run[: len(ahead)] != ahead)
            same = int(differs[0]) if len(differs) else len(ahead)
            if same < len(child.run):  # what they share becomes a node above
                upper = _Node(child.run[:same], child.low, child.high, child.part)
                child.run = child.run[same:]
                upper.children[int(child.run[0])] = child
                node.children[int(path[at])] = child = upper
            child.low, child.high = min(child.low, size), max(child.high, size)
            if child.part >= 0 and part_of(child.part) != part_of(own):
                child.part = -1
            at += same
        node = child
    node.sets.append(own)


def _join_groups(n: int, percent: int):
    """For rows sorted by group: the links inside each group."""

    def links_of(nodes: list[int], texts: list[str]) -> pa.RecordBatch:
        found = similar_sets([ngram_set(t, n) for t in texts], percent)
        return pa.RecordBatch.from_arrays(
            [pa.array([nodes[i] for i, _ in found], pa.int64()), pa.array([nodes[j] for _, j in found], pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, nodes, texts = None, [], []
        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
            for key, node, text in zip(keys, batch.column(3).to_pylist(), texts_of(batch.column(4))):
                if key != group:
                    if len(nodes) > 1:
                        yield links_of(nodes, texts)
                    group, nodes, texts = key, [], []
                nodes.append(node)
                texts.append(text)
        if len(nodes) > 1:
            yield links_of(nodes, texts)

    return run


def _row_name(key: str, text_hash: Column) -> Column:
    """``_row``: one value that is never null for a key, null or not, and its text."""
    return F.concat_ws(":", F.col(key).cast("string"), text_hash.cast("string")).alias("_row")


def near_duplicates(frame: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """For each row: ``key``, ``text_hash``, ``n_shingles``, ``component_id`` and ``first_hash``.

    ``component_id`` is the smallest key that links reach.  The first row of a component, by
    key and then by ``text_hash`` (64-bit xxHash of the text), has ``first_hash`` as its hash.
    """
    texts = frame.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("hash"), F.col(text).alias("text"))

    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        sizes, lengths, digests, bands, waiting, held = [], [], [], [], [], 0
        for value in texts_of(batch.column(2)):
            grams = ngram_set(value, n)
            sizes.append(len(grams))
            lengths.append(len(value))
            digests.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
            if len(grams):
                waiting.append(grams)
                held += len(grams)
            if held >= CHUNK:
                bands.extend(band_hashes(waiting))
                waiting, held = [], 0
        if waiting:
            bands.extend(band_hashes(waiting))
        rest = iter(bands)
        return [pa.array(sizes, pa.int64()), pa.array(lengths, pa.int64()), pa.array(digests, pa.binary()),
                pa.array([next(rest) if size else None for size in sizes], pa.list_(pa.int64()))]

    fields = [T.StructField("size", T.LongType()), T.StructField("chars", T.LongType()), T.StructField("digest", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))]
    rows = written(with_arrow_columns(texts, fields, describe).drop("text"), "ngram-rows")

    # One row for each distinct set, with the row whose text stands for it.
    sets = written(
        rows.where("digest is not null").groupBy("digest")
        .agg(F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "hash", "chars")).alias("row"), F.first("bands").alias("bands"))
        .select("digest", "row.key", "row.hash", "row.chars", "bands", F.monotonically_increasing_id().alias("node")), "ngram-sets")

    bands = sets.select("node", F.explode("bands").alias("band"))
    meeting = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    classes = connected_components(bands.join(meeting, "band").where("node != first").select("node", "first"))
    members = written(classes.unionByName(classes.select(F.col("component").alias("node"), "component").distinct())
                      .join(sets.select("node", "key", "hash", "chars"), "node"), "ngram-classes")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("chars") / BLOCK_CHARS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (
        members.join(blocks, "component")
        .select("component", "key", "hash", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(_row_name("key", F.col("hash")), "component", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"), "node")
    )
    # Equal rows are one here.  Both steps deal out by one column, which is never null, so texts move once.
    each = texts.groupBy(_row_name("key", F.col("hash"))).agg(F.first("text").alias("text"))
    groups = each.join(dealt, "_row").select("component", "p", "q", "node", "text")
    links = groups.repartition("component", "p", "q").sortWithinPartitions("component", "p", "q").mapInArrow(_join_groups(n, percent), "a long, b long")
    linked = connected_components(links)

    whole = sets.select("digest", "node", "key", "hash").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = whole.groupBy("component").agg(F.min(F.struct(F.col("key").isNull().alias("no_key"), "key", "hash")).alias("first"))
    found = whole.join(first, "component").select("digest", "first")
    return rows.join(found, "digest", "left").select(
        F.col("key").alias(key), F.col("hash").alias("text_hash"), F.col("size").alias("n_shingles"),
        F.when(F.col("digest").isNull(), F.col("key")).otherwise(F.col("first.key")).alias("component_id"),
        F.when(F.col("digest").isNull(), F.col("hash")).otherwise(F.col("first.hash")).alias("first_hash"))


def keep_first(frame: DataFrame, key: str = "doc_id", text: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """``frame`` with one row of each component of near-duplicates; rows without words all stay."""
    found = near_duplicates(frame, key, text, n, percent)
    first = found.where((F.col("n_shingles") > 0) & F.col(key).eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("first_hash")))
    chosen = first.select(_row_name(key, F.col("text_hash"))).distinct()
    has_words = F.coalesce(F.col(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    rows = frame.where(has_words).select("*", _row_name(key, F.xxhash64(F.col(text))))
    kept = rows.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
    return kept.unionByName(frame.where(~has_words))
