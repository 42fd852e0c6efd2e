"""Ranked search, fingerprint groups and spelling variants against brute-force versions on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import xxhash

from customer_value.llm import fingerprint_groups as fg
from customer_value.llm import lexical_search as ls
from customer_value.llm import spelling_variants as sv
from customer_value.llm import tables

from .corpus import ODD_TEXTS, documents, prose
from .test_duplicates_and_leaks import components_by_force, edited

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def ranked_by_force(texts, queries, top=10):
    docs = [Counter(t.translate(A_TO_Z) for t in TERM.findall(x or "")) for x in texts]
    n_docs, n_terms = sum(map(bool, docs)), sum(d.total() for d in docs)
    holding = Counter(t for d in docs for t in d)
    rows = []
    for item, query in queries:
        scores = []
        for i, d in enumerate(docs):
            m = 100 - 75 + 75 * d.total() * n_docs // max(1, n_terms)
            score = 0
            for t in TERM.findall((query or "").translate(A_TO_Z)):
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += w * (1_000_000_000 * d[t] // (1000 * d[t] + 8 * m))
            scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1) if s < 0]
    return rows


def corpus(n=300):
    draw = random.Random(4)
    base = [prose(s, 5 + draw.randrange(150)) for s in range(n)]
    return ODD_TEXTS + base + [base[3]] * 4 + [edited(base[5], 2, s) for s in range(30)] + ["Straße-Nr.7 ÉCOLE école A1_b2"]


@pytest.mark.parametrize("slice_size", [tables.SLICE_SIZE, 50])
def test_ranking_equals_brute_force(spark, monkeypatch, slice_size):
    monkeypatch.setattr(tables.cut_between, "__defaults__", (tables.WHITE_SPACE, slice_size))
    monkeypatch.setattr(ls, "LEAF_DOCUMENTS", 5)
    texts = corpus()
    queries = [(i, " ".join(t.split()[2:30])) for i, t in enumerate(texts[10:30])] + [(90, "école A1 a1 kalo"), (91, None), (92, ""), (93, "nowhere"), (None, texts[20])]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    want = ranked_by_force(texts, queries)
    for entries, characters in ((ls.TREE_ENTRIES, ls.BLOCK_CHARACTERS), (500, 900)):  # one tree and block, then many
        monkeypatch.setattr(ls, "TREE_ENTRIES", entries)
        monkeypatch.setattr(ls, "BLOCK_CHARACTERS", characters)
        got = ls.ranked_documents(documents(spark, texts, extra=True), asked).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_search_passes_over_subtrees():
    draw = np.random.default_rng(1)
    rows = np.zeros((2000, 400), dtype=np.int64)
    for i, row in enumerate(rows):  # ten subjects with terms of their own
        row[draw.choice(40, 6, replace=False) + 40 * (i % 10)] = draw.integers(90, 110, 6)
    at, terms = np.nonzero(rows)
    tree = ls.BallTree(np.arange(2000), np.bincount(at), terms, rows[at, terms], 400)
    weights = 100 * (rows[0] > 0)
    best, offered, calls = ls.BestDocuments(3), [], [0]
    keep = best.offer

    def offer(scores, doc_ids):
        calls[0] += 1
        offered.extend(doc_ids)
        keep(scores, doc_ids)

    best.offer = offer
    tree.search(weights, math.sqrt(6) * 100, best)
    want = sorted(((s, -i) for i, s in enumerate((rows @ weights).tolist())), reverse=True)[:3]
    assert sorted(best.heap, reverse=True) == want and tree.radii[0] > tree.radii[-1]
    visited = {i for i in range(2000) if rows[i] @ weights >= want[-1][0]}
    assert visited <= set(offered)
    assert calls[0] < sum(end >= 0 for _, _, end in tree.nodes)  # leaves


def test_searching_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "kalo")], "item_id long, text string")
    assert ls.ranked_documents(documents(spark, corpus(9)), none).count() == 0
    assert ls.ranked_documents(documents(spark, []), some).count() == 0


def fingerprint_by_force(text):
    words = [w.translate(A_TO_Z) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("slice_size", [tables.SLICE_SIZE, 50])
def test_fingerprints_equal_brute_force(monkeypatch, slice_size):
    monkeypatch.setattr(tables.cut_between, "__defaults__", (tables.WHITE_SPACE, slice_size))
    for text in [*corpus(40), "two words", "a b c", " lead\x0b in\x1cside  " * 300]:
        assert fg.text_fingerprint((text or "").encode()) == fingerprint_by_force(text)


def test_chains_find_every_close_fingerprint():
    draw = random.Random(2)
    for split in product(range(4), repeat=4):  # differing bits in each segment
        if sum(split) > 3:
            continue
        one = draw.getrandbits(64)
        other = one
        for segment, bits in enumerate(split):
            for place in draw.sample(range(16), bits):
                other ^= 1 << 16 * segment + place
        found = 0
        for segment in range(4):
            turn = lambda x: (x >> 16 * segment | x << 64 - 16 * segment) & 0xFFFFFFFF
            quarters = sum((turn(one) ^ turn(other)) & ~(0xF << 16 + 4 * q) == 0 for q in range(4))
            close = fg.near(np.uint64(one), np.array([other], dtype=np.uint64), segment)
            found += bool(quarters and len(close))
        assert found, split


def test_fingerprint_groups_equal_brute_force(spark, monkeypatch):
    draw = random.Random(3)
    monkeypatch.setattr(fg, "document_fingerprints", lambda documents, words: documents.selectExpr("doc_id", "fingerprint"))
    values = [draw.getrandbits(64) for _ in range(20)]
    for _ in range(300):  # chains of copies with few changes, and some just too far away
        value = draw.choice(values)
        for _ in range(draw.randrange(1, 6)):
            value ^= 1 << draw.randrange(64)
        values.append(value)
    values += [0, 0, 7, 15]
    links = [(i, j) for i, a in enumerate(values) for j, b in enumerate(values[:i]) if (a ^ b).bit_count() <= 3]
    want = components_by_force(len(values), links)
    signed = np.array(values, dtype=np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([*enumerate(signed)], "doc_id long, fingerprint long")
    for block in (fg.BLOCK_FINGERPRINTS, 3):
        monkeypatch.setattr(fg, "BLOCK_FINGERPRINTS", block)
        assert [r.component_id for r in sorted(fg.fingerprint_groups(table).collect())] == want


def test_groups_of_odd_documents(spark):
    texts = ODD_TEXTS + [prose(1), prose(1).upper(), prose(2)]
    rows = sorted(fg.fingerprint_groups(documents(spark, texts, extra=True)).collect())
    assert [r.fingerprint & (1 << 64) - 1 for r in rows] == [fingerprint_by_force(t) for t in texts]
    assert [r.component_id for r in rows] == [0, 0, 0, 3, 4, 5, 6, 7, 7, 9]
    assert fg.fingerprint_groups(documents(spark, [])).count() == 0
    unnamed = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (4, "A b c")], "doc_id long, text string")
    assert [r.component_id for r in fg.fingerprint_groups(unnamed).collect()] == [4, 4, 4]


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants_by_force(texts):
    counts = Counter(w.translate(A_TO_Z) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return [(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()]


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    draw = random.Random(6)
    words = ["".join(draw.choice("abé") for _ in range(draw.randrange(4, 9))) for _ in range(250)]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(250)], k=400)) for _ in range(20)]
    texts += ODD_TEXTS + ["Colour COLOUR colour,colour; color color color colours×colours÷colours " * 2, "x" * 5000 + " " + "x" * 4999, "x" * 5000, "x" * 5000]
    want = sorted(variants_by_force(texts), key=str)
    for bucket, index, held in ((sv.BUCKET_WORDS, sv.INDEX_WORDS, sv.COUNTED_WORDS), (40, 7, 10)):
        monkeypatch.setattr(sv, "BUCKET_WORDS", bucket)
        monkeypatch.setattr(sv, "INDEX_WORDS", index)
        monkeypatch.setattr(sv, "COUNTED_WORDS", held)
        got = sv.spelling_variants(documents(spark, texts, extra=True)).collect()
        assert sorted(map(tuple, got), key=str) == want
    assert max(n for *_, n, _, _ in want) > 100 and any(r[1] != r[2] and r[1] for r in want)
    assert sv.spelling_variants(documents(spark, [])).count() == 0
