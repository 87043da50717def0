"""Packs documents into as few token sequences of a fixed length as best-fit finds.

Documents are cut into pieces no longer than a sequence.  Pieces are range-sorted by length,
longest first, and packed in rounds; a round places all pieces of one length at once:

* the gaps at the ends of open sequences are kept in order of their size, equal gaps together
  as runs of sequences;
* the pieces go to the tightest gap that holds them, the successor of their length, and a
  sequence takes as many of them as fit; what no gap holds opens new sequences;
* pieces of one length want the same gaps, and their ranks in the global order decide who gets
  which; then the gaps are updated for the next round.

A round needs the number of pieces, not the pieces, so all rounds together work on one count
for each length and give a list of moves whose size depends on the sequence length alone.
Every partition of the sorted pieces then sweeps along that list and finds, for each rank, the
last move that starts at or before it.  The result is that of best-fit decreasing piece by piece.

Defined results: a null text is empty; a document always ends with the end token, so every
document has a piece; rows that repeat a key are documents of their own.
"""

from __future__ import annotations

import functools
import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from habitmart.llm.tables import written
from habitmart.llm.words import word_lists

#: Words whose tokens a worker keeps, and their greatest length in bytes.
KEPT_WORDS, KEPT_BYTES = 1 << 20, 64
#: Words that are tokenized in one call.
WORDS_AT_ONCE = 2000
#: A normalizer that composes characters, evens out white space and makes lower case.
LOWER_CASE = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]}


class _WordTokens(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers.

    The vocabulary's tokens never cross white space, so a text's tokens are those of its words.
    """

    def __init__(self, definition: str):
        import os

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = self.ascii_tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        parts = json.loads(definition)
        if parts["normalizer"] == LOWER_CASE:
            # ASCII words need no more than lower case, which Python does much faster.
            self.ascii_tokenizer = Tokenizer.from_str(json.dumps(parts | {"normalizer": None}))
            self.ascii_tokenizer.encode_special_tokens = True

    def learn(self, words: list[bytes]) -> None:
        if len(self) > KEPT_WORDS:  # frequent words were met first, so the first half stays
            kept = list(islice(self.items(), KEPT_WORDS // 2))
            self.clear()
            self.update(kept)
        new = [w for w in set(words) if w not in self]
        if self.ascii_tokenizer is self.tokenizer:
            self._learn(new, [w.decode("utf-8", "replace") for w in new], self.tokenizer)
        else:
            plain, other = [w for w in new if w.isascii()], [w for w in new if not w.isascii()]
            self._learn(plain, [w.decode("ascii").lower() for w in plain], self.ascii_tokenizer)
            self._learn(other, [w.decode("utf-8", "replace") for w in other], self.tokenizer)

    def _learn(self, words: list[bytes], texts: list[str], tokenizer) -> None:
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at: at + WORDS_AT_ONCE]
            found = tokenizer.encode(texts[at: at + WORDS_AT_ONCE], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(some) + 1))).tolist()
            self.update((w, ids[a:b]) for w, a, b in zip(some, ends, ends[1:]))

    def encode(self, text: bytes, end: int) -> bytes:
        parts = []
        for words in word_lists(text):
            self.learn(words)
            parts.append(b"".join(map(self.__getitem__, words)))
            if max(map(len, words), default=0) > KEPT_BYTES:
                for word in [w for w in words if len(w) > KEPT_BYTES]:
                    self.pop(word, None)
        parts.append(np.array([end], "<u4").tobytes())
        return b"".join(parts)


@functools.lru_cache(maxsize=1)
def _word_tokens(definition: str) -> _WordTokens:
    return _WordTokens(definition)


def token_pieces(frame: DataFrame, vocabulary: str, capacity: int, end: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of each document's pieces.

    ``vocabulary`` is the path, on the driver, of a ``tokenizers`` file whose tokens never
    cross white space; ``end`` is the id that closes each document.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = frame.sparkSession.sparkContext.broadcast(file.read())  # a few MB whatever the data
    names = ["piece", "start", "length", "ids_crc32"]
    schema = T.StructType([T.StructField(key, frame.schema[key].dataType), *(T.StructField(n, T.LongType()) for n in names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(shared.value)
        for batch in batches:
            rows, pieces = [], []
            for row, value in enumerate(batch.column(1)):
                ids = tokens.encode(value.as_py() or b"", end)
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    rows.append(row)
                    pieces.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns)], names=schema.names)

    return frame.select(F.col(key), F.col(text).cast("binary").alias("text")).mapInArrow(run, schema)


def best_fit_moves(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    A move is a row (length, rank, per, sequence, offset): from the piece of that length with
    that rank on, ``per`` pieces each go into ``sequence`` and those after it, from ``offset``
    on.  Also returns the number of sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens -> runs of sequences (first, how many)
    sizes: list[int] = []  # the keys of ``gaps`` in order
    moves, opened = [], 0

    def leave(gap: int, first: int, count: int) -> None:
        if gap and count:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, count = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, count = capacity, opened, -(-left // (capacity // length))
                opened += count
            per = min(gap // length, left)
            used = min(count, left // per)
            moves.append((length, rank, per, first, capacity - gap))
            leave(gap - per * length, first, used)
            leave(gap, first + used, count - used)
            rank, left = rank + per * used, left - per * used
    return np.array(moves, np.int64).reshape(-1, 5), opened


def best_fit(frame: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Adds ``sequence_id`` and ``offset``; no sequence holds more than ``capacity``.

    ``length`` is a column of whole numbers from 1 to ``capacity``.  Pass only the columns that
    are needed later: the rows are dealt out by length and written once.  Ties are dealt out
    evenly, so many pieces of one length don't meet in one task.
    """
    kept = frame.drop("sequence_id", "offset")
    dealt = (
        kept.withColumn("_tie", F.monotonically_increasing_id() % 1009)
        .repartitionByRange(F.desc(length), "_tie").sortWithinPartitions(F.desc(length)).drop("_tie")
    )
    column = kept.columns.index(length)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(n, part)), pa.array(np.arange(row, row + n))], names=numbered.names)
            row += n

    numbered = T.StructType([*kept.schema, T.StructField("_part", T.LongType()), T.StructField("_row", T.LongType())])
    rows = written(dealt.mapInArrow(number, numbered), "packing")

    # Sorted partitions share few lengths, so there are at most capacity + partitions of these.
    groups = rows.groupBy(F.col(length).alias("length"), "_part").agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first")).orderBy("length", "_part").collect()
    counts: dict[int, int] = {}
    starts = {}  # what to add to a row's number in its partition for its rank among its length
    for g in groups:
        starts[g["_part"], g["length"]] = counts.get(g["length"], 0) - g["first"]
        counts[g["length"]] = counts.get(g["length"], 0) + g["n"]
    moves, _ = best_fit_moves(counts, capacity)
    order = np.lexsort((moves[:, 1], moves[:, 0]))
    plan = frame.sparkSession.sparkContext.broadcast((moves[order], starts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves, starts = plan.value
        for batch in batches:
            lengths, parts, own = (np.asarray(batch.column(i), np.int64) for i in (column, -2, -1))
            sequence, offset = np.empty(len(batch), np.int64), np.empty(len(batch), np.int64)
            # Neighbours share their length and partition; each such run sweeps its length's moves.
            edges = np.flatnonzero(np.diff(lengths) | np.diff(parts)) + 1
            for a, b in zip([0, *edges], [*edges, len(batch)]):
                if a == b:
                    continue
                size = int(lengths[a])
                low, high = np.searchsorted(moves[:, 0], [size, size + 1])
                ranks = own[a:b] + starts[int(parts[a]), size]
                _, rank, per, first, at = moves[low + np.searchsorted(moves[low:high, 1], ranks, "right") - 1].T
                sequence[a:b] = first + (ranks - rank) // per
                offset[a:b] = at + (ranks - rank) % per * size
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(sequence), pa.array(offset)], names=packed.names)

    packed = T.StructType([*kept.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return rows.mapInArrow(place, packed)


def pack_documents(frame: DataFrame, vocabulary: str, capacity: int = 4096, end: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each piece of each document with its ``sequence_id`` and its ``offset`` there."""
    return best_fit(written(token_pieces(frame, vocabulary, capacity, end, key, text), "token-pieces"), capacity)
