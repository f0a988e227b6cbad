"""Near duplicates, spelling variants and hard negatives against brute force. All texts, words and vectors are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from liquidus.llm import chosen_paths, hard_negatives, set_links, shingle_join, spelling


def shingles(text, words):
    found = (text or "").lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def components(texts, words, percent):
    sets = {i: shingles(t, words) for i, t in texts}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited_texts():
    rng = random.Random(3)
    base = [[rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 4) for _ in range(80)] for _ in range(6)]
    texts = [None, "", " \t\n", "one", "ONE", "two words", "Two  words", "y" * 100_000, "word " * 30_000, "word " * 29_000]
    for words in base:
        for _ in range(7):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    texts += texts[-3:]
    return [(i, t) for i, t in enumerate(texts, 5)]


def rows_of(found):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}


@pytest.mark.parametrize("join", [chosen_paths.near_duplicate_groups, shingle_join.near_duplicates])
def test_groups_equal_brute_force(spark, join):
    texts = edited_texts()
    # Columns that the operators use inside are ignored.
    documents = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 as node", "2 as root", "'x' as least", "3 as size")
    assert rows_of(join(documents, 5, 80)) == components(texts, 5, 80)
    assert join(documents.limit(0), 5, 80).isEmpty()


def test_large_nodes_are_cut_into_blocks_and_repeated_rows_stay(spark, monkeypatch):
    monkeypatch.setattr(chosen_paths, "_SMALL_NODE", 3)
    monkeypatch.setattr(chosen_paths, "_BLOCK", 2)
    texts = edited_texts()
    documents = spark.createDataFrame(texts + texts[-1:], "doc_id long, text string")
    found = chosen_paths.near_duplicate_groups(documents, 5, 80)
    assert found.count() == len(texts) + 1
    assert rows_of(found) == components(texts, 5, 80)


def test_more_recall_takes_more_trees():
    assert chosen_paths.trees_needed(100, 0.99) == 1
    assert chosen_paths.trees_needed(80, 0.9) < chosen_paths.trees_needed(80, 0.9999) < chosen_paths.trees_needed(60, 0.9999)


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_BLOCK", 3)
    rng = random.Random(5)
    words = {"".join(rng.choice("aeé") for _ in range(rng.randint(5, 9))) for _ in range(400)}
    counts = {w: rng.choice((4, 5, 25, 25, 125, 700)) for w in words}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("",)] * 9
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string").selectExpr("*", "1 as n", "'x' as gram", "0 as other")).collect()
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in kept if one_letter_apart(w, x)] for w in kept}
    best = {w: min(x, key=lambda y: (-kept[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if kept[x] >= 5 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert {tuple(r) for r in found} == {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert len(found) == len(kept) and any(form.get(x) for x in form.values())


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "Naïve ÉTÉ don't x2y"), (2, None), (3, ""), (4, "日本")]
    found = Counter(r["word"] for r in spelling.corpus_words(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == Counter(["naïve", "ÉtÉ", "don", "t", "x", "y"])
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).isEmpty()
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([], "word string"), least_letters=3)


def expected_negatives(rows, anchors):
    def best(rows, vector):
        scored = [(-sum(x * y for x, y in zip(r[2], vector)), r[0]) for r in rows]
        return [(i, -s) for s, i in sorted(scored)]

    out = set()
    for a, label, vector in rows:
        if a in anchors:
            negatives = best([r for r in rows if r[1] != label], vector)
            for p, high in best([r for r in rows if r[1] == label and r[0] != a], vector)[:5]:
                fits = [(i, s) for i, s in negatives if 80 * high <= 100 * s <= 100 * high][:5]
                out |= {(a, p, k, i, high, s) for k, (i, s) in enumerate(fits, 1)}
    return out


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "_FIRST_CELLS", 2)
    monkeypatch.setattr(hard_negatives, "_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "_ANCHORS", 7)
    rng = random.Random(8)
    centres = [[rng.randint(-200, 200) for _ in range(6)] for _ in range(12)]
    rows = [(i, rng.randrange(4), [x + rng.randint(-30, 30) for x in rng.choice(centres)]) for i in range(900)]
    rows += [(1000 + i, i % 3, [7, 7, 7, 7, 7, 7]) for i in range(120)] + [(2000, 9, [1, 0, 0, 0, 0, 0]), (2001, 1, [0] * 6)]
    odd = [(3000, None, [900] * 6), (3001, 1, None), (3002, 1, [900, None, 1, 1, 1, 1]), (3003, 1, [900] * 3), (3004, 1, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<long>").selectExpr("*", "1 as cell", "'x' as vector")
    anchors = table.where((F.col("vec_id") % 20 == 0) | (F.col("vec_id") > 1990))
    found = hard_negatives.hard_negatives(table, anchors, sample_rows=300, rows_per_cell=10).collect()
    expected = expected_negatives(rows, {r[0] for r in rows if r[0] % 20 == 0 or r[0] > 1990})
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 500
    assert hard_negatives.hard_negatives(table.limit(0), anchors).isEmpty()
    assert hard_negatives.hard_negatives(table, anchors.limit(0)).isEmpty()


def test_few_cells_are_visited_where_bounds_are_tight(spark):
    rows = [(i, i % 2, [100 * (i % 30), 100 * (i // 30 % 30)]) for i in range(1800)]
    table = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    index, _ = hard_negatives.build_index(table, 1800, 8)
    bounds = [bound for _, bound in index.cells(hard_negatives.np.array([2900.0, 2900.0]))]
    assert bounds == sorted(bounds, reverse=True) and len(bounds) == index.filled.sum() > 50


def test_shingle_sets_take_one_python_worker_for_each_task(spark):
    documents = spark.createDataFrame([(1, "a b c"), (2, "b c d"), (3, None)], "doc_id long, text string")
    found = set_links._shingle_sets(documents, spark.createDataFrame([(1, 3)], "a long, b long"), 2)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInPandas") == 1 and "EvalPython" not in plan
    assert {r["doc_id"]: len(r["set"]) // 8 for r in found.collect()} == {1: 2, 3: 0}
