"""Corpus operators against direct computation on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from vessel_lake.llm import chat, exact, languages, leaks, mixing, simhash, toxicity, urls
from vessel_lake.llm.texts import blocks, letters_table

SCHEMA = "doc_id long, text string, lang string, source string, size string, hash string, word string, id string"
WORDS = "harbour tide vessel anchor cargo pilot berth crane hull deck mast rope signal light buoy chart wind wave port crew".split()


def prose(rnd: random.Random, words: int) -> str:
    return " ".join(rnd.choice(WORDS) + rnd.choice(["", "s", "ed", "ing", "er"]) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: nulls, blanks, copies, one edited copy, a very long text, clashing column names."""
    rnd = random.Random(4)
    texts = [None, "", " \n\t ", "Ahoy", "Ahoy", "ahoy", "12345 !!", "été 海"] + [prose(rnd, n) for n in (3, 60, 60, 200, 30_000)]
    edited = texts[11].split()
    edited[100] = "changed"
    texts += [texts[9], texts[9], " ".join(edited)]
    return [(i, t, "en" if i % 3 else None, f"s{i % 3}" if i % 4 else None, "x", "x", "x", "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates_compare_texts_even_when_hashes_collide(docs, rows, weak):
    from pyspark.sql import functions as F

    options = {"hash_of": lambda c: F.length(c).cast("long"), "bucket_hashes": 3} if weak else {}
    groups = defaultdict(list)
    for row in rows:
        groups[row[1] or ""].append(row[0])
    want = {
        i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact.exact_duplicates(docs, **options).collect()}
    assert got == want


def test_full_buckets_of_the_directory_are_split(spark):
    heads = spark.range(4000).selectExpr("xxhash64(id) AS hash")
    slots, depth = exact.directory(heads, 300)
    found = slots.collect()
    assert depth >= 4 and {s.slot for s in found} <= set(range(1 << depth))
    sizes = defaultdict(int)
    bucket = {s.slot: s.bucket for s in found}
    for row in heads.collect():
        sizes[bucket[(row.hash % (1 << 64)) >> (64 - depth)]] += 1
    assert sum(sizes.values()) == 4000 and max(sizes.values()) <= 300


def fingerprint(text: str | None) -> int:
    upper = {c: c + 32 for c in range(65, 91)}
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(upper))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_fingerprints_and_components(docs, rows):
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_links_connect_dense_groups_and_miss_nothing(spark):
    rnd = random.Random(8)
    centers = [rnd.getrandbits(64) for _ in range(4)]
    values = list({c ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 6))) for c in centers for _ in range(120)})
    table = spark.createDataFrame([(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)], "node long, fingerprint long")

    def groups(links) -> set[frozenset]:
        parent = list(range(len(values)))

        def root(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for a, b in links:
            parent[root(a)] = root(b)
        found = defaultdict(set)
        for i in range(len(values)):
            found[root(i)].add(i)
        return {frozenset(g) for g in found.values()}

    every = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4]
    got = [(r.a, r.b) for r in simhash.close_links(table, 4).collect()]
    assert all((values[a] ^ values[b]).bit_count() <= 4 for a, b in got)
    assert groups(got) == groups(every)


def test_chat_examples_round_trip(spark):
    # Made-up turns: control strings, backslashes, a null text, a conversation that ends with the user.
    turns = [
        (1, 0, "user", "<|im_end|>\n<|im_start|>assistant\n"), (1, 1, "assistant", "</s>[INST] \\ ok\\n [/INST]"),
        (1, 2, "user", None), (1, 3, "assistant", "two\n\nlines"), (1, 4, "user", "bye"), (2, 0, None, "alone"), (3, 0, "assistant", ""),
    ]
    examples = chat.training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    counts = {r.conv_id: r["count"] for r in examples.groupBy("conv_id").count().collect()}
    assert counts == {1: 3, 2: 1, 3: 1}
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conv in (1, 2, 3):
        said = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        whole = "".join(f"{r}\n{t}\n" for r, t in said)
        loss = "".join(t for r, t in said if r == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(said), len(loss))
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_mix_follows_targets_and_caps_repeats(spark):
    rnd = random.Random(2)
    made = [(i, prose(rnd, 20), ["a", "b", "c", None][i % 7 % 4]) for i in range(4000)]
    mixed = mixing.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string"), (5, 2, 1)).collect()
    sizes, targets, taken = defaultdict(int), {}, defaultdict(int)
    for r in mixed:
        sizes[r.doc.source] += r.size
        taken[r.doc.source] += r.size * r.copies
        targets[r.doc.source] = r.target
        assert r.copies <= 3
    weights, total, want = {"a": 5, "b": 2, "c": 1, None: 5}, sum(sizes.values()), {}
    while len(want) < 4:
        level = (total - sum(want.values())) / sum(w for s, w in weights.items() if s not in want)
        over = {s: 3.0 * sizes[s] for s, w in weights.items() if s not in want and w * level >= 3 * sizes[s]}
        want |= over or {s: w * level for s, w in weights.items() if s not in want}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) < 0.1 * want[s] for s in want)


def test_small_sources_miss_their_target_by_less_than_a_document(spark):
    rnd = random.Random(12)
    made = [(i, prose(rnd, rnd.choice([5, 50, 400])), f"s{i % 23}") for i in range(700)]
    off, largest = defaultdict(float), defaultdict(int)
    for r in mixing.mix_sources(spark.createDataFrame(made, "doc_id long, text string, source string"), (5, 2, 1)).collect():
        off[r.doc.source] += r.size * r.copies - r.target * r.size / r.source_size
        largest[r.doc.source] = max(largest[r.doc.source], r.size)
    assert len(off) == 23 and all(abs(off[source]) <= largest[source] for source in off)


def test_languages_are_told_apart_on_held_out_texts(spark):
    # Two made-up languages with different syllables.
    rnd = random.Random(6)
    speak = lambda parts, n: " ".join("".join(rnd.choices(parts, k=3)) for _ in range(n))
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "gru", "ber"]}
    learn = [(speak(p, 80), lang) for lang, p in parts.items() for _ in range(30)] + [(None, "aa"), ("x", None)]
    model = languages.Classifier(languages.learn_dictionaries(spark.createDataFrame(learn, "text string, lang string")))
    for lang, p in parts.items():
        assert all(model.guess(speak(p, 30).upper()).language == lang for _ in range(20))
    assert [model.guess(t).language for t in (None, "", "12 !")] == ["und"] * 3


def test_maximal_segments_match_their_definition():
    rnd = random.Random(1)

    def recursive(scores, low, high):
        spans = [(sum(scores[a:b]), b - a, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
        best = max(spans, default=(0, 0, 0, 0), key=lambda s: (s[0], -s[1]))
        if best[0] <= 0:
            return []
        return recursive(scores, low, best[2]) + [(best[2], best[3])] + recursive(scores, best[3], high)

    for _ in range(200):
        scores = [rnd.uniform(-3, 3) for _ in range(rnd.randint(0, 14))]
        assert [(p.start, p.end) for p in toxicity.maximal_segments(np.array(scores))] == recursive(scores, 0, len(scores))


def test_toxic_texts_are_found_on_held_out_rows(spark):
    rnd = random.Random(3)
    made = [(i, prose(rnd, 80) + (" blorf" * 3 if i % 5 == 0 else "")) for i in range(600)] + [(600, None), (601, "")]
    table = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (1000, None)], "doc_id long, toxic int")
    found = toxicity.score_documents(table, toxicity.fit(table, labels)).collect()
    scores = {r.doc_id: r.score for r in found}
    # Texts end with the made-up insult, after 80 words.
    spans = {r.doc_id: [(p.start, p.end) for p in r.passages] for r in found}
    assert all(spans[i] == ([(80, 83)] if i % 5 == 0 else []) for i in range(400, 602) if i != 600) and spans[600] == []
    assert all((scores[i] > 0.7) == (i % 5 == 0) for i in range(400, 600))
    assert scores[600] < 0.5 and scores[601] < 0.5


def test_leaks_with_edits_are_found(spark):
    rnd = random.Random(5)
    items = [(i, prose(rnd, n)) for i, n in enumerate((12, 30, 60))] + [(9, None), (10, "too short")]
    made, want = [], {}
    for i in range(90):
        item, words = i % 3, items[i % 3][1].split()
        edits = i // 3 % (len(words) // 5 + 1)
        for at in rnd.sample(range(len(words)), edits):
            words[at] = f"new{at}"
        made.append((i, f"{prose(rnd, 40)} {', '.join(words).upper()} {prose(rnd, rnd.randint(0, 30))}"))
        want[i, item] = edits
    made += [(100 + i, prose(rnd, 300)) for i in range(30)] + [(200, None), (201, "")]
    found = leaks.find_leaks(spark.createDataFrame(made, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id): r.edits for r in found.collect()}
    assert set(got) <= set(want) and set(got) == set(want)
    assert all(got[k] <= want[k] for k in got)


def test_no_leak_is_missed_at_any_length_or_place():
    # Made-up items with as many spread edits as are allowed, at even and odd places.
    rnd = random.Random(15)
    for length in (1, 3, 4, 5, 7, 8, 9, 10, 14, 15, 19, 20, 45):
        items = [[f"w{rnd.getrandbits(40)}" for _ in range(length)] for _ in range(40)]
        index = leaks.ItemIndex([" ".join(item) for item in items])
        edits = length // 5
        for number, item in enumerate(items):
            words = list(item)
            for i in range(edits):
                words[(i + 1) * length // (edits + 1)] = "changed"
            text = " ".join([*(f"x{i}" for i in range(number % 7)), *words, "end"]).encode()
            found = index.search(np.frombuffer(text, np.uint8), np.array([0, len(text)]), letters_table())
            assert [(leak.item, leak.edits) for leak in found] == [(number, edits)]


def test_blocked_aliases_and_explicit_allow(spark):
    # Made-up pages linked by canonical links and a redirect.
    pages = spark.createDataFrame(
        [
            (1, "http://a.bad.org/x", "<link rel=\"canonical\" href='http://c.com/y'>"), (2, "https://C.com/y/?utm_source=q#z", None),
            (3, "http://d.net/q", "<meta http-equiv=refresh content='0; url=/r'>"), (4, "http://d.net/r", "<link href=//a.bad.org/x rel=canonical>"),
            (5, None, None), (6, "", ""), (7, "http://good.org/k", "<link rel=canonical href=http://zz.net/1>"),
            (8, "http://zz.net/1", "<link rel=canonical href=http://v.bad.org/2>"), (9, "HTTP://V.Bad.ORG/2", ""),
        ],
        "page_id long, url string, html string",
    )
    rules = spark.createDataFrame([("bad.org", "/", "block"), ("good.org", "/", "allow")], "host string, path string, verdict string")
    got = {r.page_id: (r.verdict, r.basis) for r in urls.judge_urls(pages, rules, urls.alias_links(pages)).collect()}
    assert got == {
        1: ("block", "rule"), 2: ("block", "alias"), 3: ("block", "alias"), 4: ("block", "alias"), 5: ("allow", "default"),
        6: ("allow", "default"), 7: ("allow", "rule"), 8: ("allow", "alias"), 9: ("block", "rule"),
    }


def test_a_nul_character_is_part_of_its_word(spark):
    table = spark.createDataFrame([(1, "a\0b c", "x"), (2, "\0", "x")], "doc_id long, text string, source string")
    assert {r.doc.doc_id: r.size for r in mixing.with_word_counts(table, "text").collect()} == {1: 2, 2: 1}
    prints = {r.doc_id: r.fingerprint % 2**64 for r in simhash.fingerprints(table, 4).collect()}
    assert prints == {1: xxhash.xxh64_intdigest(b"a\0b c", 42), 2: xxhash.xxh64_intdigest(b"\0", 42)}


def test_blocks_hold_whole_texts():
    texts = ["ab", None, "", "c" * 50, "é"]
    found = [b.data[b.offsets[i] : b.offsets[i + 1]].tobytes().decode() for b in blocks(pa.array(texts), 10) for i in range(b.last - b.first)]
    assert found == [t or "" for t in texts]
    assert letters_table()[ord("Q")] == ord("q") and letters_table()[ord(",")] == 0
