"""Lexical search, neighbour search and conversation tries against direct computation on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vessel_lake.llm import lexical, neighbours, prefixes

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranking(docs: dict[int, str | None], items: dict[int, str | None], most: int) -> list[tuple]:
    counts = {key: Counter(terms(text)) for key, text in docs.items() if terms(text)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(term for c in counts.values() for term in c)
    found = []
    for item, text in items.items():
        scores = {}
        for key, count in counts.items():
            m = 50 + 50 * sum(count.values()) * n // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in set(terms(text)) if count[t]}
            scores[key] = sum(w * (10**9 * count[t] // (1000 * count[t] + 20 * m)) for t, w in weight.items())
        best = sorted((-score, key) for key, score in scores.items() if score > 0)[:most]
        found += [(item, rank, key, -score) for rank, (score, key) in enumerate(best, 1)]
    return found


@pytest.mark.parametrize(("block_terms", "at_once"), [(1 << 18, 512), (40, 2)])
def test_search_ranks_like_a_full_scan(spark, monkeypatch, block_terms, at_once):
    monkeypatch.setattr(lexical, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical, "ITEMS_AT_ONCE", at_once)
    rnd = random.Random(3)
    words = ["harbour", "Tide", "été", "a", "b", "pilot", "crane", "42", "x_y", "buoy"]
    # Made-up texts: nulls, blanks, repeated texts that tie, and one text much longer than the others.
    texts = [None, "", " ,. ", *[" ".join(rnd.choices(words, k=rnd.choice([1, 3, 9]))) for _ in range(120)]]
    docs = dict(enumerate([*texts, texts[5], texts[5], " ".join(rnd.choices(words, k=5000))]))
    items = {1: "The TIDE, the harbour!", 2: "été a b", 3: None, 4: "unknown", 5: texts[9], 6: "pilot pilot crane y"}
    rows = spark.createDataFrame([(k, t, "x", 1) for k, t in docs.items()], "doc_id long, text string, id string, m int").repartition(3)
    asked = spark.createDataFrame([*items.items(), (None, "tide")], "item_id long, text string")
    found = lexical.search(lexical.build_index(rows), asked, 7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranking(docs, items, 7))


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([(1, "tide")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "tide")], "item_id long, text string")
    assert lexical.search(lexical.build_index(docs.limit(0)), items).count() == 0
    assert lexical.search(lexical.build_index(docs), items.limit(0)).count() == 0


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = neighbours.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def exact_neighbours(vectors: dict[int, list[float]], queries: list[int], k: int) -> dict[int, list[tuple[int, float]]]:
    found = {}
    for query in queries:
        near = sorted((math.dist(vectors[query], v), key) for key, v in vectors.items() if key != query)
        found[query] = [(key, pytest.approx(distance, abs=1e-12)) for distance, key in near[:k]]
    return found


def test_small_tables_are_searched_in_full(spark):
    rnd = random.Random(5)
    vectors = {i: [float(np.float32(rnd.gauss(0, 1))) for _ in range(8)] for i in range(300)}
    vectors |= {i: vectors[7] for i in range(300, 360)}
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (None, vectors[1]), (905, [float("inf")] * 8)]
    rows = [*vectors.items(), (5, vectors[5]), *odd]
    table = spark.createDataFrame([(k, v, 1, "x") for k, v in rows], "vec_id long, embedding array<float>, id int, block string")
    found = defaultdict(list)
    for row in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0 OR vec_id > 899 OR vec_id = 7"), 4).orderBy("query_id", "rank").collect():
        found[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(found[row.query_id])
    assert found == exact_neighbours(vectors, [*range(0, 360, 50), 7], 4)
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_short_windows_find_most_neighbours_of_clustered_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    rnd = np.random.default_rng(6)
    values = np.repeat(rnd.normal(size=(60, 16)), 50, axis=0) + 0.1 * rnd.normal(size=(3000, 16))
    vectors = dict(enumerate(values.tolist()))
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    queries = list(range(0, 3000, 60))
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 60 = 0"), 10, reach=128).collect()
    want = exact_neighbours(vectors, queries, 10)
    hits = sum(row.vec_id in {key for key, _ in want[row.query_id]} for row in found)
    assert hits >= 0.9 * 10 * len(queries)


def plain_trie(conversations: dict[int, tuple]) -> Counter:
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(key)
    found = Counter()
    for node in members:
        below = [other for other in members if other[: len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = sorted(key for key in members[node] if conversations[key] == node)
        found[
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ] += 1
    return found


@pytest.mark.parametrize("split", [False, True])
def test_trie_nodes_match_a_plain_trie(spark, split):
    rnd = random.Random(9)
    # Made-up chats: few distinct turns, so that many beginnings are shared; empty ones; and one that many repeat.
    every = list(itertools.product(["user", ""], ["ok", "été", "", "more", "yes"]))
    chats = {i: tuple(rnd.choices(every, k=rnd.choice([0, 1, 2, 3, 5]))) for i in range(150)}
    chats |= {i: (("user", "ok"),) * 40 for i in range(200, 230)}
    rows = [(k, [dict(role=r or None, text=t or None) for r, t in turns] or None, "x") for k, turns in chats.items()]
    table = spark.createDataFrame([*rows, (None, None, "x")], "conv_id long, turns array<struct<role:string,text:string>>, node string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, str(not split).lower())
    try:
        found = prefixes.conversation_trie(table).collect()
    finally:
        spark.conf.unset(setting)
    assert Counter(map(tuple, found)) == plain_trie(chats)
    assert prefixes.conversation_trie(table.limit(0)).count() == 0


def test_turns_come_in_order_with_null_first(spark):
    rows = [(1, 2, "user", None), (1, None, None, "first"), (1, 1, "user", "b"), (2, 0, "user", "x")]
    found = prefixes.conversation_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in found.collect()}
    assert got == {1: [("", "first"), ("user", "b"), ("user", "")], 2: [("user", "x")]}


def test_double_array_finds_what_was_added():
    rnd, trie = random.Random(2), prefixes.DoubleArray(8)
    slots, frontier = {}, [0]
    for _ in range(300):
        node = frontier.pop(rnd.randrange(len(frontier)))
        turns = np.array(sorted(rnd.sample(range(500), rnd.choice([1, 1, 2, 30]))))
        trie.add(node, turns)
        children = trie.step(np.full(len(turns), node), turns)
        slots |= {(node, turn): child for turn, child in zip(turns.tolist(), children.tolist())}
        frontier += children.tolist()
    assert len(set(slots.values())) == len(slots) and min(slots.values()) > 0
    for (node, turn), child in slots.items():
        assert trie.step(np.array([node]), np.array([turn]))[0] == child
    assert trie.step(np.array([0]), np.array([501]))[0] == -1
