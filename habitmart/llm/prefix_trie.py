"""The trie of turns that conversations share at their start, built as a burst trie.

A conversation is a string of turn ids, so conversations with a common start have a common
prefix.  The trie is built from the top:

* a head stands for a prefix and holds a container with all conversations that start with it;
* a container with more than ``most`` different conversations bursts: its head becomes a node,
  the conversations that end there stay with it, and the others move to heads that are one turn
  longer, by their next turn id;
* when no container is too large, each is sorted and swept once, which gives its nodes with all
  that is counted in their subtrees;
* burst heads are then summed up from the nodes below them, deepest first.

Equal conversations are one entry with a count from the start, so copies never fill a container.

Defined results: turns are in order of ``turn``, null first, then of role and text; a null role
or text is an empty one; repeated rows are turns of their own; a conversation without turns ends
at the root; without conversations there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitmart.llm.mixing import word_count
from habitmart.llm.tables import written

#: Bytes of a turn in a path: an MD5 digest of role and text, and the text's number of words.
TURN = 24
#: Different conversations that a container may hold.
MOST = 1000

PATHS = "path binary, n_ends long, first long, ends_sha256 string"
NODES = "path binary, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NO_ENDS = hashlib.sha256().hexdigest()


def _turn(role: Column, text: Column) -> Column:
    """A turn as hexadecimal text of fixed length; equal ones have equal role and text."""
    content = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.md5(content.cast("binary")), F.lower(F.lpad(F.hex(word_count(text)), 2 * TURN - 32, "0")))


def _words(path: bytes, depth: int) -> int:
    """Words of the text at ``depth``; the root has none."""
    return int.from_bytes(path[TURN * depth - 8: TURN * depth], "big") if depth else 0


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by path and conversation: one row for each path.  Holds one id at a time."""
    path, count, first, digest = None, 0, None, hashlib.sha256()
    for batch in batches:
        done = []
        for own, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if own != path:
                if count:
                    done.append((path, count, first, digest.hexdigest()))
                path, count, first, digest = own, 0, conv, hashlib.sha256()
            digest.update(b",%d" % conv if count else b"%d" % conv)
            count += 1
        yield _batch(done, PATHS)
    if count:
        yield _batch([(path, count, first, digest.hexdigest())], PATHS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], names=[n for n, _ in fields])


def container_nodes(depth: int, entries: list[tuple]) -> list[tuple]:
    """Nodes from ``depth`` on of a container's sorted entries (path, ends, first, digest).

    The top node's parent lies outside and stays null.
    """
    nodes: list[list] = []  # path, first, parent's place, convs, children, leaves, saved, digest
    open_nodes: list[int] = []  # places of the nodes above the sweep, from the top

    def close() -> None:
        at = open_nodes.pop()
        node = nodes[at]
        node[5] = node[5] or 1
        node[6] += (node[3] - 1) * _words(node[0], len(node[0]) // TURN)
        if open_nodes:
            above = nodes[open_nodes[-1]]
            above[1] = min(above[1], node[1])
            above[3] += node[3]
            above[4] += 1
            above[5] += node[5]
            above[6] += node[6]

    for path, count, first, digest in entries:
        while open_nodes and not path.startswith(nodes[open_nodes[-1]][0]):
            close()
        for d in range(depth + len(open_nodes), len(path) // TURN + 1):
            nodes.append([path[: TURN * d], first, open_nodes[-1] if open_nodes else None, 0, 0, 0, 0, NO_ENDS])
            open_nodes.append(len(nodes) - 1)
        end = nodes[open_nodes[-1]]
        end[1], end[3], end[7] = min(end[1], first), end[3] + count, digest
    while open_nodes:
        close()
    return [(path, first, None if above is None else nodes[above][1], *rest) for path, first, above, *rest in nodes]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows (depth, path, ...) sorted by head and path: the nodes of each container."""
    head, entries = None, []
    for batch in batches:
        for depth, *entry in zip(*(column.to_pylist() for column in batch.columns)):
            own = depth, entry[0][: TURN * depth]
            if own != head:
                if entries:
                    yield _batch(container_nodes(head[0], entries), NODES)
                head, entries = own, []
            entries.append(entry)
    if entries:
        yield _batch(container_nodes(head[0], entries), NODES)


def _prefix(depth: Column) -> Column:
    return F.substring(F.col("path"), F.lit(1), (depth * TURN).cast("int"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, its turns one after the other, of each conversation."""
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in ("text", "role"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text_hash", "id")))
    rows = turns.select("conv_id", "turn", role.alias("role"), F.md5(text.cast("binary")).alias("text_hash"), _turn(role, text).alias("id"))
    paths = rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: t["id"]), "")).alias("path"))
    if conversations is None:
        return paths
    return conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit(b"")).alias("path"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most: int = MOST) -> DataFrame:
    """A row for each node of the trie.

    ``turns``: conv_id, turn, role, text.  ``conversations``: the conv_id of every conversation,
    where some may have no turns.  A node's ``conv_id`` is its smallest member; ``n_convs``
    counts members, ``n_children`` the nodes right below, ``n_leaves`` the nodes in its subtree
    that have none.  ``saved_tokens`` sums over the subtree the words that needn't be read again
    when a shared turn is read once.  ``ends_sha256`` is the digest of the members that end here.
    """
    paths = written(conversation_paths(turns, conversations), "paths")
    # The digest runs over the ids in order, so equal conversations meet in one task, as a stream.
    whole = written(paths.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(_ends, PATHS), "trie-entries")

    # Burst the root, and then each container that is too large.
    depth, settled, bursting, burst = 0, [], whole, []
    while not bursting.isEmpty():
        heads = _prefix(F.lit(depth))
        burst.append(written(bursting.groupBy(heads.alias("path")).agg(
            F.sum(F.when(F.length("path") == depth * TURN, F.col("n_ends"))).alias("n_ends"),
            F.min(F.when(F.length("path") == depth * TURN, F.struct("first", "ends_sha256"))).alias("ended")), "trie-heads"))
        depth += 1
        moved = bursting.where(F.length("path") >= depth * TURN)
        sizes = moved.groupBy(_prefix(F.lit(depth)).alias("head")).agg(F.count(F.lit(1)).alias("entries")).where(F.col("entries") > most).select("head")
        marked = written(moved.withColumn("_head", _prefix(F.lit(depth))).join(sizes.withColumn("large", F.lit(True)), F.col("_head") == F.col("head"), "left")
                         .select(*whole.columns, F.col("large").isNotNull().alias("large")), "trie-containers")
        settled.append(marked.where(~F.col("large")).select(F.lit(depth).alias("depth"), *whole.columns))
        bursting = marked.where("large").drop("large")
    if not settled:
        return _result(whole.sparkSession.createDataFrame([], NODES))

    containers = settled[0]
    for more in settled[1:]:
        containers = containers.unionByName(more)
    keyed = containers.withColumn("_head", _prefix(F.col("depth")))
    swept = written(keyed.repartition("_head").sortWithinPartitions("depth", "_head", "path").drop("_head").mapInArrow(_sweep, NODES), "trie-nodes")

    # Each burst head sums up the nodes right below it: container tops and deeper burst heads.
    found, tops = [swept.where(F.col("parent_conv_id").isNotNull())], swept.where(F.col("parent_conv_id").isNull())
    for depth in range(len(burst) - 1, -1, -1):
        below = tops.where(F.length("path") == (depth + 1) * TURN)
        sums = below.groupBy(_prefix(F.lit(depth)).alias("path")).agg(
            F.min("conv_id").alias("least"), F.sum("n_convs").alias("n"), F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        n = F.coalesce("n", F.lit(0)) + F.coalesce("n_ends", F.lit(0))
        words = F.conv(F.hex(F.substring("path", -8, 8)), 16, 10).cast("long") if depth else F.lit(0)
        heads = written(burst[depth].join(sums, "path", "left").select(
            "path", F.least("least", "ended.first").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), n.alias("n_convs"),
            F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
            (F.coalesce("saved", F.lit(0)) + (n - 1) * words).alias("saved_tokens"), F.coalesce("ended.ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")), "trie-tops")
        parents = heads.select(F.col("path").alias("above"), F.col("conv_id").alias("parent"))
        found.append(below.join(parents, _prefix(F.lit(depth)) == F.col("above")).withColumn("parent_conv_id", F.col("parent")).select(*swept.columns))
        tops = tops.where(F.length("path") <= depth * TURN).unionByName(heads)
    nodes = tops  # the root
    for more in found:
        nodes = nodes.unionByName(more)
    return _result(nodes)


def _result(nodes: DataFrame) -> DataFrame:
    return nodes.select("conv_id", (F.length("path") / TURN).cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
