"""Packing, sharding, searches and joins against brute force on small made-up rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from liquidus.llm import components, decontamination, hilbert, neighbours, packing, preferences, shingle_join, url_filter


def test_packing_is_gapless_and_least_where_that_is_known(spark):
    lengths = [7, 3, 6, 4, 5, 5, 10, 1, 9, 2, 2, 2, 2, 2]
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    rows = packing.pack(pieces, 10).orderBy("sequence_id", "offset").collect()
    ends: dict[int, int] = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert len(rows) == len(lengths) and max(ends.values()) <= 10 and len(ends) == 6
    assert packing.pack(pieces.where("false"), 10).isEmpty()


def test_search_beats_best_fit():
    # Best fit takes 6 and 4 first and then needs a third sequence of 12.
    counts = {6: 1, 5: 1, 4: 2, 3: 1, 2: 1}
    plan = packing.plan_sequences(counts, 12)
    assert sum(times for times, _ in plan) == 2


def test_hilbert_neighbours_differ_in_one_step(spark):
    cells = spark.range(512).select((F.col("id") % 8).alias("x"), (F.floor(F.col("id") / 8) % 8).alias("y"), F.floor(F.col("id") / 64).alias("z"))
    rows = cells.withColumn("at", hilbert.hilbert_index([F.col("x"), F.col("y"), F.col("z")], 3)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(512))
    assert all(sum(abs(a[c] - b[c]) for c in "xyz") == 1 for a, b in zip(rows, rows[1:]))


def test_shards_are_even_with_nulls_and_one_common_value(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else None, float(i % 5) if i % 7 else None, i) for i in range(200)], "id long, s string, v double, shard int")
    rows = rows.withColumnRenamed("shard", "other")
    out = hilbert.shard_along_curve(rows, "id", ["s", "v"], 7).collect()
    slots = {k: sorted(r["slot"] for r in out if r["shard"] == k) for k in range(7)}
    assert sum(map(len, slots.values())) == 200 and {len(x) for x in slots.values()} <= {28, 29}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert hilbert.shard_along_curve(rows.where("false"), "id", ["s", "v"], 7).isEmpty()


def test_shards_keep_sources_with_a_long_common_start_apart(spark):
    sources = [f"https://crawl.example/{c}" for c in "abcd"]
    rows = spark.createDataFrame([(i, sources[i % 4], i, -i, "old") for i in range(160)], "id long, source string, part int, curve int, Shard string")
    out = hilbert.shard_along_curve(rows, "id", ["source"], 4)
    assert out.columns == ["id", "source", "part", "curve", "shard", "slot"]
    found = out.collect()
    assert all((r["part"], r["curve"]) == (r["id"], -r["id"]) for r in found)
    assert {(r["shard"], r["source"]) for r in found} == set(enumerate(sources))


def test_text_is_cut_into_even_levels(spark):
    values = [f"{i:03d}" for i in range(100)] + ["050"] * 100 + [None] * 5
    table = spark.createDataFrame([(v,) for v in values], "v string").repartition(5)
    # Of 200 rows, the 50th is "049" and the 100th and 150th are copies of "050".
    assert sorted(hilbert._text_cuts(table, "v", 4)) == ["049", "050"]
    assert hilbert._text_cuts(table.where("v is null"), "v", 4) == []


def test_url_rules(spark):
    urls = ["http://a.Example.org/es/1", "http://example.org/en/12?x", "http://x.org/", "http://notexample.org/en/1", "http://x.org?q", None, "plain", "http://b.com/de/x#y", "http://net/"]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/de/", "block")], "host string, path string, verdict string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, "page_id", rules).collect()}
    none = (None, "allow")
    assert [found[i] for i in range(9)] == [("example.org/es/", "block"), ("example.org/en/1", "block"), ("org/", "allow"), ("org/", "allow"), none, none, none, ("com/de/", "block"), none]


def test_bloom_cascade_is_exact(spark):
    keys = spark.range(3000).select(F.concat(F.lit("k"), F.col("id")).alias("key"))
    cascade = url_filter.BloomCascade(keys.where("cast(substr(key, 2) as int) % 10 = 0"), keys)
    assert len(cascade.levels) > 1
    wrong = keys.where(cascade.contains(F.col("key")) != F.expr("cast(substr(key, 2) as int) % 10 = 0"))
    assert wrong.isEmpty()


def test_preferences_share_the_common_start(spark):
    # Made-up chat turns.
    chosen = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", None), (2, 0, "user", "Only here")], "pair_id long, turn long, role string, text string")
    rejected = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Go"), (1, 2, "user", None)], chosen.schema)
    rows = {r["pair_id"]: r for r in preferences.as_examples(preferences.format_turns(chosen, rejected)).collect()}
    assert rows[1]["prompt"] == "<|user|>\nHi<|end|>\n"
    text, (span,) = rows[1]["chosen"], rows[1]["chosen_spans"]
    assert text[span["start"] : span["end"]] == "Hello<|end|>\n"
    assert rows[1]["rejected"].startswith("<|assistant|>\nGo") and rows[2]["prompt"] == "" and rows[2]["rejected"] == ""


def test_long_common_start_and_repeated_turns(spark):
    # Made-up chat turns.
    common = [(7, i, "user" if i % 2 == 0 else "assistant", f"turn {i} " + "word " * 200) for i in range(300)]
    common.insert(4, common[3])
    schema = "pair_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([*common, (7, 300, "user", "Why?"), (7, 301, "assistant", "So")], schema)
    rejected = spark.createDataFrame([*common, (7, 300, "user", "Why?"), (7, 301, "assistant", "No"), (7, 302, "user", "Oh")], schema)
    (row,) = preferences.as_examples(preferences.format_turns(chosen, rejected)).collect()
    written = [f"<|{role}|>\n{text}<|end|>\n" for _, _, role, text in common]
    assert row["prompt"] == "".join(written) + "<|user|>\nWhy?<|end|>\n"
    assert (row["chosen"], row["rejected"]) == ("<|assistant|>\nSo<|end|>\n", "<|assistant|>\nNo<|end|>\n<|user|>\nOh<|end|>\n")
    assert [row["rejected"][s["start"] : s["end"]] for s in row["rejected_spans"]] == ["No<|end|>\n"]
    assert preferences.as_examples(preferences.format_turns(chosen.where("false"), rejected.where("false"))).isEmpty()


def test_passages_equal_brute_force(spark):
    rng = random.Random(4)
    words = lambda n: [rng.choice("abcdefghijklmnop") * rng.randint(1, 2) for _ in range(n)]
    items = [words(n) for n in (30, 20, 14, 6)] + [["z"] * 15, ["aa"], ["b", "cc"]]
    texts = [words(60) for _ in range(12)] + [["z"] * 40, items[3], []]
    for k, text in enumerate(texts[:10]):
        item = items[k % 5]
        at = rng.randint(0, len(item) - min(len(item), 14))
        text[20:20] = item[at : at + 14]
    benchmark = spark.createDataFrame([(i, " ".join(x).upper()) for i, x in enumerate(items)] + [(0, " ".join(items[0]).upper()), (9, None), (None, "a b")], "item_id long, text string")
    documents = spark.createDataFrame([(i, ", ".join(x), 5) for i, x in enumerate(texts)] + [(99, None, 5)], "doc_id long, text string, at int")
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in decontamination.contamination(documents, benchmark).collect()}
    for i, text in [*enumerate(texts), (99, [])]:
        hit, ids = set(), set()
        for j, item in enumerate(items):
            n = min(13, len(item))
            windows = {tuple(item[a : a + n]) for a in range(len(item) - n + 1)}
            for a in range(len(text) - n + 1):
                if tuple(text[a : a + n]) in windows:
                    hit |= set(range(a, a + n))
                    ids.add(str(j))
        assert found[i] == (len(text), len(hit), sorted(ids))
    assert decontamination.contamination(documents, benchmark.where("false")).where("contaminated").isEmpty()


def test_passages_of_ids_with_several_texts(spark):
    words = [f"w{i}" for i in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (1, " ".join([*words[:-1], "other"]))], "item_id long, text string")
    text = " ".join(["own", *words[5:25], "own"])
    documents = spark.createDataFrame([(1, text), (1, text + " more"), (2, text)], "doc_id long, text string")
    found = decontamination.contamination(documents, benchmark).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in found) == [(1, 22, 20, ["1"]), (1, 23, 20, ["1"]), (2, 22, 20, ["1"])]


def test_components_of_a_chain_a_star_and_a_loop(spark):
    chain = [(i, i + 1) for i in range(1, 20)]
    links = spark.createDataFrame([*chain, *((40, i) for i in range(30, 40)), (50, 50), (3, 2)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 21)} | {i: 30 for i in range(30, 41)}
    assert components.connected_components(links.where("false")).isEmpty()


@pytest.mark.parametrize("percent", [60, 80])
def test_groups_equal_brute_force(spark, percent):
    rng = random.Random(percent)
    bases = [[f"w{rng.randint(0, 400)}" for _ in range(60)] for _ in range(5)]
    texts = []
    for base in bases:
        for _ in range(30):  # more than a small tile holds
            text = list(base)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(60)] = "new"
            texts.append(" ".join(text))
    texts += [texts[0].upper(), texts[0], "one two", "one  two", "", None, " "]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, root int")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(documents, 3, percent).collect()}
    assert found == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 8)) + 4 * rng.normal(size=(4, 8)).repeat(100, 0)
    vectors[10:30] = vectors[10]
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (904, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, part int")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), rows_per_part=50).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q in range(0, 400, 20):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        right += len(set(np.lexsort((np.arange(400), -score))[:5]) & set(found[q]))
    assert sorted(found) == list(range(0, 400, 20)) and right >= 90
    assert found[20] == [10, 11, 12, 13, 14]
    assert neighbours.nearest(table.where("false"), table).isEmpty()
