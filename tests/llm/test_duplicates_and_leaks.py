"""Near-duplicate groups against brute force, and benchmark passages planted in made-up texts."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from customer_value.llm import near_duplicates as nd
from customer_value.llm.components import connected_components
from customer_value.llm.decontamination import benchmark_overlaps, item_masks, seed_hashes, without_benchmark

from .corpus import ODD_TEXTS, documents, prose


def components_by_force(n, links):
    root = list(range(n))
    for a, b in links:
        a, b = root[a], root[b]
        root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_force(texts):
    sets = [shingles(t) for t in texts]
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return [len(s) for s in sets], components_by_force(len(texts), links)


def edited(text, edits, seed):
    draw, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[draw.randrange(len(words))] = "edit"
    return " ".join(words)


def test_groups_equal_brute_force(spark, monkeypatch):
    base = prose(1, 150)
    texts = ODD_TEXTS + [edited(base, e, s) for s in range(12) for e in (1, 3, 5, 8)] + [prose(s) for s in range(2, 6)] + [base, base.upper(), "One", "one"]
    sizes, root = groups_by_force(texts)
    for block in (nd.BLOCK_SHINGLES, 1000):  # in one comparison, and in pairs of blocks
        monkeypatch.setattr(nd, "BLOCK_SHINGLES", block)
        rows = sorted(nd.near_duplicate_groups(documents(spark, texts)).collect())
        assert [(r.n_shingles, r.component_id, r.kept) for r in rows] == [(n, c, i == c) for i, (n, c) in enumerate(zip(sizes, root))]
    kept = nd.without_near_duplicates(documents(spark, texts, extra=True))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root))
    assert "words" in kept.columns


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, prose(1)), (3, prose(1)), (3, prose(1)), (5, prose(1))]
    got = nd.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id, r.kept) for r in got) == [("3", 3, False), ("3", 3, True), ("5", 3, False), ("None", 3, False)]
    rows += [(None, prose(2)), (None, prose(2)), (5, prose(3)), (6, ""), (6, "")]  # another text under id 5
    kept = nd.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, prose(1)), (None, prose(2)), (5, prose(3)), (6, ""), (6, "")], key=str)
    assert nd.near_duplicate_groups(documents(spark, [])).count() == 0


def test_links_within_a_cluster_equal_brute_force():
    draw = np.random.default_rng(3)
    pool = np.unique(draw.integers(0, 1 << 62, 400).astype(np.uint64))
    sets = [np.sort(draw.choice(pool[:60] if i % 2 else pool[40:110], 50, replace=False)) for i in range(60)]
    common = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    links = [(i, j) for i in range(60) for j in range(i) if 100 * common[i][j] >= 75 * (100 - common[i][j])]
    root = nd.confirmed_links(sets)
    want = components_by_force(60, links)
    assert len({*zip(root.tolist(), want)}) == len(set(want)) == len(set(root.tolist()))


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = connected_components(spark.createDataFrame(path, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(41)] + [(100, 100), (101, 100)]


def test_masks_miss_every_pattern_of_replaced_words():
    for n in range(1, 16):
        size = min(n, 13)
        item = np.arange(1, n + 1, dtype=np.uint64)
        keys = set(seed_hashes(item, item_masks(n))[0].tolist())
        for places in combinations(range(size), size // 5 if n >= 8 else 0):
            document = item[:size].copy()
            document[list(places)] += np.uint64(100)
            assert keys & set(seed_hashes(document, item_masks(n))[0].tolist()), (n, places)


def test_short_items_are_found(spark):
    items = [" ".join(prose(70 + n, n).split()) for n in (3, 7, 8, 10, 12)]
    replaced = [x if len(x.split()) < 8 else " ".join("edit" if i == 3 else w for i, w in enumerate(x.split())) for x in items]
    table = documents(spark, [f"{prose(i)} {x} {prose(i + 20)}" for i, x in enumerate(replaced)] + [prose(40)])
    rows = benchmark_overlaps(table, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(len(items))}


def test_short_items_take_out_only_documents_with_a_line_of_their_own(spark):
    texts = [prose(1) + " the " + prose(2), "what is the capital of Norway", f"{prose(3)}\nThe!\n{prose(4)}", "\n", None, prose(5) + " what is the capital"]
    benchmark = spark.createDataFrame([(1, "the"), (2, "What is the capital?"), (3, "..."), (4, None)], "item_id long, text string")
    assert sorted(r.doc_id for r in without_benchmark(documents(spark, texts), benchmark).collect()) == [0, 1, 3, 4, 5]


def test_items_without_an_id_are_found(spark):
    table = documents(spark, [f"{prose(1)} {prose(60, 20)}", f"{prose(2)} {prose(61, 20)}", prose(3)])
    benchmark = spark.createDataFrame([(None, prose(60, 20)), (None, prose(61, 20))], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_overlaps(table, benchmark).collect()) == [(0, None), (1, None)]
    assert [r.doc_id for r in without_benchmark(table, benchmark).collect()] == [2]


def test_passages_with_replaced_words_are_found(spark):
    items = [prose(50 + i, 40) for i in range(4)]
    texts = [
        *ODD_TEXTS,
        prose(1) + " " + items[0] + ". " + prose(2),
        prose(3) + "\n" + edited(items[1], 5, 1).upper(),
        " ".join(items[2].split()[10:30]),
        prose(4, 3000),
        " ".join(items[3].split()[:7]) + " " + prose(6),
    ]
    benchmark = spark.createDataFrame([*enumerate(items), (9, items[0]), (10, None), (11, "too short")], "item_id long, text string")
    rows = benchmark_overlaps(documents(spark, texts, extra=True), benchmark).collect()
    n = len(ODD_TEXTS)
    assert {(r.doc_id, r.item_id) for r in rows} == {(n, 0), (n + 1, 1), (n + 2, 2)}
    assert next((r.start_word, r.n_words, r.n_equal) for r in rows if r.item_id == 0) == (120, 40, 40)
    left = without_benchmark(documents(spark, texts), benchmark)
    assert {r.doc_id for r in left.collect()} == {*range(len(texts))} - {n, n + 1, n + 2}
    assert benchmark_overlaps(documents(spark, []), benchmark).count() == 0
    assert benchmark_overlaps(documents(spark, texts), benchmark.where("false")).count() == 0
