"""Shards, mixes, near-duplicates and searches against plain Python on rows made up for these tests."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from habitmart.llm import components, mixing, ngram_join, sharding, top_scores, vector_links


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("seed", range(3))
def test_components(spark, seed):
    pick = random.Random(seed)
    links = [(pick.randrange(400), pick.randrange(400)) for _ in range(260)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5), (2000, 2000)]
    links += [(3000, 3000 + i) for i in range(1, 80)]
    found = components.connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    expected = _components({n for link in links for n in link}, links)
    assert {(r[0], r[1]) for r in found.collect()} == {(n, c) for n, c in expected.items() if n != c}


def test_shards_are_runs_of_nearly_equal_size(spark):
    pick = random.Random(2)
    rows = [(pick.choice([None, 7, *range(300)]), pick.randrange(1, 900)) for _ in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, size long").repartition(7)
    found = sharding.shard_by_bytes(frame, "size", ["doc_id"], 16).collect()
    assert Counter((r["doc_id"], r["size"]) for r in found) == Counter(rows)
    by = defaultdict(list)
    for r in found:
        by[r["shard"]].append(r)
    share = sum(s for _, s in rows) / 16
    last = -1
    for shard in range(16):
        assert sorted(r["slot"] for r in by[shard]) == list(range(len(by[shard])))
        assert abs(sum(r["size"] for r in by[shard]) - share) <= 900
        keys = [-1 if r["doc_id"] is None else r["doc_id"] for r in sorted(by[shard], key=lambda r: r["slot"])]
        assert keys == sorted(keys) and keys[0] >= last
        last = keys[-1]
    assert sharding.shard_by_bytes(frame.limit(0), "size", ["doc_id"], 16).count() == 0


def test_texts_without_words_keep_to_the_limit_of_copies(spark):
    rows = [(i, "" if i % 2 else "one two", source) for source, ids in (("a", range(40)), ("b", range(40, 4000))) for i in ids]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r["copies"] for r in found.where("source = 'a'").collect()} == {2}


def test_mix_reaches_its_targets(spark):
    pick = random.Random(3)
    shares = {"a": 3000, "b": 300, None: 500, "c": 700, "": 200, "z": 0}
    rows = [(n * 10_000 + i, "w " * pick.randrange(0, 60), s) for n, (s, k) in enumerate(shares.items()) for i in range(k)]
    rows += [(1, None, "a"), (None, "x y", "b"), (None, "x y", "b")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("Size", F.lit("clash"))
    mixed = mixing.mix_sources(frame)
    found = mixed.collect()
    assert len(found) == len(rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, target, budget = set(names), {}, 1.5 * sum(sizes.values())
    while left:  # share by weight, cut, share the rest again
        level = (budget - sum(target.values())) / sum(weight[s] for s in left)
        over = {s for s in left if level * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in over} if over else {s: level * weight[s] for s in left}
        left -= over or left
    taken = Counter()
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["copies"] <= 2 and r["size"] == len((r["text"] or "").split())
        taken[r["source"]] += r["copies"] * r["size"]
    assert all(abs(taken[s] - target[s]) <= 60 for s in names)
    again = {(r["doc_id"], r["text"]): r["copies"] for r in mixing.mix_sources(frame.repartition(5)).collect()}
    assert again == {(r["doc_id"], r["text"]): r["copies"] for r in found}
    assert "Python" not in mixed._jdf.queryExecution().toString()
    assert mixing.mix_sources(frame.limit(0)).count() == 0


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    words = [f"w{i}" for i in range(2000)]
    passage = " ".join(pick.choices(words, k=60))
    out = []
    for _ in range(60):
        base = pick.choices(words, k=pick.choice([3, 30, 80, 250]))
        for _ in range(pick.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            out.append(" ".join(copy) + (" " + passage if pick.random() < 0.3 else ""))
    return out + [None, "", " \n", "one", "ONE", "one two", "É", "é", out[0], out[0].upper()]


@pytest.mark.parametrize("block", [ngram_join.BLOCK_CHARS, 700])
def test_near_duplicates_equal_brute_force(spark, texts, block, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_CHARS", block)
    rows = [(i if i != 3 else 2, t, 0) for i, t in enumerate(texts)] + [(None, texts[5], 0), (9, texts[9], 0)]
    sets = [_shingles(t) for _, t, _ in rows]
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    part = _components(range(len(rows)), links)
    smallest = {}
    for i, p in part.items():
        if rows[i][0] is not None:
            smallest[p] = min(smallest.get(p, rows[i][0]), rows[i][0])
    frame = spark.createDataFrame(rows, "doc_id long, text string, digest int")
    found = ngram_join.near_duplicates(frame).select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, found)) == Counter((rows[i][0], len(sets[i]), smallest.get(part[i])) for i in range(len(rows)))
    kept = ngram_join.keep_first(frame)
    assert kept.columns == frame.columns
    without = sum(not s for s in sets)
    assert kept.count() == len({part[i] for i in range(len(rows)) if sets[i]}) + without
    assert ngram_join.near_duplicates(frame.limit(0)).count() == 0


def _vectors(seed, n, groups=3):
    random_ = np.random.default_rng(seed)
    out = []
    while len(out) < n:
        base = random_.normal(size=16)
        for _ in range(random_.choice([1, 1, 2, 8])):
            out.append((base * random_.uniform(0.5, 3) + random_.normal(size=16) * random_.choice([0.0, 0.05, 0.12, 0.2])).astype(np.float32).tolist())
    return [(i, v, int(random_.integers(groups)) if i % 5 == 0 else 1) for i, v in enumerate(out[:n])]


@pytest.mark.parametrize("block", [2048, 40])
def test_vector_links_equal_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_links, "CELL_ROWS", 100)
    rows = _vectors(1, 900)
    odd = [(2000, None, 1), (2001, [], 1), (2002, [0.0] * 16, 1), (2003, [float("nan")] * 16, 1), (2004, [None] * 16, 1), (2005, rows[0][1], None), (2006, [1.0, 2.0], 1)]
    rows += [(3000 + i, rows[4][1], rows[4][2]) for i in range(5)]
    units = np.array([v for _, v, _ in rows], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    same = np.equal.outer([g for *_, g in rows], [g for *_, g in rows])
    similar = (units @ units.T >= 0.98) & same & ~np.eye(len(rows), dtype=bool)
    found = {r["vec_id"]: r for r in vector_links.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, v array<float>, label int"), "vec_id", "v", "label").collect()}
    assert len(found) == len(rows) + len(odd)
    links = np.array([found[r[0]]["n_links"] for r in rows])
    assert (links <= similar.sum(1)).all() and links.sum() >= 0.98 * similar.sum()
    part = _components([r[0] for r in rows], [(rows[i][0], rows[j][0]) for i, j in zip(*np.nonzero(similar)) if j < i])
    assert np.mean([found[k]["component_id"] == c for k, c in part.items()]) >= 0.98
    assert all(found[k]["n_links"] == 0 and found[k]["component_id"] == k for k, *_ in odd)


@pytest.mark.parametrize("scale", [256.0, 1e9])
def test_top_scores_equal_brute_force(spark, scale, monkeypatch):
    monkeypatch.setattr(top_scores, "CANDIDATES", 150)
    monkeypatch.setattr(top_scores, "QUERIES", 7)
    rows = [(i, v) for i, v, _ in _vectors(4, 700)]
    rows += [(1000 + i, rows[50][1]) for i in range(8)]  # ties
    odd = [(None, rows[0][1]), (2000, None), (2050, [float("inf")] * 16), (2100, [None] * 16), (2150, [1.0])]
    whole = {i: [int(np.floor(scale * float(x))) for x in v] for i, v in rows}
    frame = spark.createDataFrame(rows + odd, "vec_id long, v array<float>")
    found = defaultdict(list)
    for r in top_scores.top_scores(frame, F.col("vec_id") % 50 == 0, "vec_id", "v", scale=scale).collect():
        found[r["query_id"]].append((r["rank"], r["vec_id"], r["score"]))
    queries = [i for i in whole if i % 50 == 0]
    assert set(found) == set(queries)
    for q in queries:
        products = ((sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        scores = sorted((-max(min(s, 2**63 - 1), -(2**63)), i) for s, i in products)[:5]
        scores = [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
        assert sorted(found[q]) == scores
