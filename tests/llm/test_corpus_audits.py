"""Packing, source divergence and the conversation trie against plain Python on rows made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from habitmart.llm import divergence, packing, prefix_trie, queries

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_VOCABULARY)


# -- packing ----------------------------------------------------------------------------------
def _best_fit_decreasing(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(at) if at < len(gaps) else capacity) - length)
    return len(gaps)


def _check_sequences(rows, capacity):
    by = defaultdict(list)
    for r in rows:
        by[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in by.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


@pytest.mark.parametrize("seed", range(60))
def test_rounds_by_length_open_as_many_sequences_as_best_fit_piece_by_piece(seed):
    pick = random.Random(seed)
    capacity = pick.choice([7, 16, 50])
    lengths = [pick.randint(1, pick.choice([capacity, 3])) for _ in range(pick.randint(0, 200))]
    moves, opened = packing.best_fit_moves(Counter(lengths), capacity)
    assert opened == _best_fit_decreasing(lengths, capacity)
    assert set(moves[:, 0].tolist()) == set(lengths)


def test_pieces_fill_sequences_without_gaps(spark):
    pick = random.Random(4)
    lengths = [pick.choice([1, 9, 9, 9, *range(1, 65)]) for _ in range(3000)]
    frame = spark.createDataFrame([(i, n, -1) for i, n in enumerate(lengths)], "id long, length long, Offset int").repartition(7)
    found = packing.best_fit(frame, 64).collect()
    assert Counter((r["id"], r["length"]) for r in found) == Counter(enumerate(lengths))
    assert _check_sequences(found, 64) == _best_fit_decreasing(lengths, 64)
    assert packing.best_fit(frame.limit(0), 64).count() == 0


def test_pieces_hold_the_documents_tokens(spark):
    texts = ["Zażółć gęślą jaźń, it's 12 o'clock", "", None, "a b <|endoftext|> c", "é ΣΑΣ\n\n x", "word " * 500, "x" * 3000, "same", "same"]
    rows = [(i if i < 7 else 7, t, "other") for i, t in enumerate(texts)]
    found = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length string"), VOCABULARY, capacity=100).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    expected = Counter()
    for key, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), 100)):
            part = ids[at: at + 100]
            expected[key, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in found) == expected
    _check_sequences(found, 100)


def test_long_texts_are_split_at_spaces(monkeypatch):
    from habitmart.llm import words

    monkeypatch.setattr(words, "PIECE_BYTES", 10)
    text = b"ab  cde\nf " * 9 + b"a-word-longer-than-a-piece end"
    assert [w for some in words.word_lists(text) for w in some] == text.split()


# -- divergence ---------------------------------------------------------------------------------
def _audit(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    used, whole, docs, out = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(terms)
        whole[lang or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang in docs:
        kept = [t for t in docs[lang] if docs[lang][t] >= least]

        def shares(counts):
            words = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // words for t in kept}

        own = {s: shares(used[of, s]) for of, s in used if of == lang}
        common = shares(whole[lang])
        for s, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(-((p[t] - common[t]) ** 2 // common[t]), t.encode()) for t in kept if used[lang, s][t] and p[t] > common[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("top, held", [(3, 50), (200, 1 << 20)])
def test_divergence_equals_plain_counting(spark, monkeypatch, top, held):
    pick = random.Random(5)
    words = ["Ala", "ala", "é", "É", "żółw", "a-b", "x1y", "🙂"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["a", "b", "", None, "ż"]), " ".join(pick.choices(words, weights=range(len(words), 0, -1), k=pick.randrange(40)))) for _ in range(400)]
    rows += [("fr", "a", "rare"), ("fr", "b", None), ("en", "silent", None), ("en", "hot", "ala " * 5000)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, N int")
    monkeypatch.setattr(divergence, "HELD", held)
    found = divergence.source_divergence(frame, top=top).collect()
    expected = _audit(rows, 3, top)
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert divergence.source_divergence(frame.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    count, total = 7 * 10**12 + 3, 9 * 10**12 + 7
    found = spark.range(1).select(divergence._share(F.lit(count), F.lit(total))).first()[0]
    assert found == 1 + 10**9 * (count + 1) // total


def test_a_skyband_holds_every_row_that_fewer_than_k_dominate():
    import pyarrow as pa

    pick = random.Random(6)
    rows = [(pick.randrange(9), pick.randrange(9), f"t{i:03}".encode()) for i in range(300)]
    table = pa.table({"n": [r[0] for r in rows], "total": [r[1] for r in rows], "term": [r[2] for r in rows]})
    dominated = {b[2]: sum(a[0] >= b[0] and a[1] <= b[1] and a[2] < b[2] for a in rows) for b in rows}
    assert set(divergence.skyband(table, 4)["term"].to_pylist()) == {t for t, n in dominated.items() if n < 4}


# -- conversation trie -----------------------------------------------------------------------------
def _trie(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, out = Counter(), Counter(), []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[b] for b in below[node]) or 1
        saved[node] = sum(saved[b] for b in below[node]) + (len(members[node]) - 1) * (len(node[-1][1].encode().split()) if node else 0)
        ends = sorted(c for c in members[node] if len(conversations[c]) == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below[node]),
                    leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize("most", [1, 40, 10_000])
def test_trie_equals_plain_prefixes(spark, most):
    # Chat turns made up for the test: few different ones, so that many prefixes are shared.
    pick = random.Random(7)
    conversations = {c: [(pick.choice(["user", ""]), pick.choice(["a b", "c", ""])) for _ in range(pick.choice([0, 1, 2, 3, 6]))] for c in range(600)}
    conversations |= {c: conversations[7] for c in range(600, 800)}
    rows = [(c, None if i == 0 else i, role or None, text or None, 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path int")
    ids = spark.createDataFrame([(c,) for c in [*conversations, 3]], "conv_id long")
    found = prefix_trie.prefix_trie(turns, ids, most).collect()
    assert sorted(map(tuple, found), key=repr) == _trie(conversations)


def test_trie_of_nothing_and_of_repeated_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
    assert sorted(map(tuple, prefix_trie.prefix_trie(turns).collect()), key=repr) == _trie({1: [("user", "a"), ("user", "a"), ("user", "b")]})
    only_ids = prefix_trie.prefix_trie(turns.limit(0), turns.select("conv_id"))
    assert sorted(map(tuple, only_ids.collect()), key=repr) == _trie({1: []})
