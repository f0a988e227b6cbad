"""Classifiers and token counts on small made-up texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from liquidus.llm import packing, quality, queries, token_counts, toxicity

ODD_TEXTS = [None, "", " ", "\n\t", "a", "ÿ 日本語 😀", "x" * 50_000, "word " * 20_000]


def documents(spark, texts):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 1, "s") for i, t in enumerate(texts)], "doc_id long, text string, score int, slots string")


def sentence(rng, n=40):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)).capitalize() + "."


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(1)
    # Made-up texts; "blorgzap" stands for an insult.
    rows = [(sentence(rng) + (" You blorgzap! " if i % 3 == 0 else " Dear friend. ") + sentence(rng), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.train(spark.createDataFrame(rows[:200], "text string, toxic int"))
    assert all((model.score(text) >= 0.5) == bool(toxic) for text, toxic in rows[200:])
    scores = toxicity.score_toxicity(documents(spark, ODD_TEXTS), model).collect()
    assert len(scores) == len(ODD_TEXTS) and all(0 <= r["score"] < 0.5 for r in scores)
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


def test_toxicity_without_labels_is_undecided(spark):
    assert toxicity.train(spark.createDataFrame([], "text string, toxic int")).score("any text") == 0.5


def test_quality_learns_from_heuristics_alone(spark):
    rng = random.Random(2)
    fine = [sentence(rng, 80) for _ in range(200)]
    junk = [" ".join(w.upper() + "!!" for w in sentence(rng).split()) for _ in range(20)] + ["same " * 60 for _ in range(20)]
    described = quality.describe(documents(spark, fine + junk + ODD_TEXTS))
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(described, quality.train(described)).collect()}
    assert all(scores[i] > 0.5 for i in range(200))
    assert all(scores[i] < 0.3 for i in range(200, 240))
    assert scores[240] == scores[241] == scores[242] == 0
    empty = quality.describe(documents(spark, []))
    assert quality.score_quality(empty, quality.train(empty)).isEmpty()


def test_token_counts_equal_the_library(spark):
    rng = random.Random(3)
    vocabulary = [("<unk>", 0.0), ("▁", -2.0), *((c, -3.0) for c in "abcde"), ("ab", -4.0), ("bc", -4.0), ("▁ab", -6.0), ("cde", -7.0), ("de", -5.0)]
    vocabulary += [(f"<0x{b:02X}>", -20.0) for b in range(256)]
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = ["".join(rng.choice("abcde f▁é") for _ in range(rng.randint(0, 30))) for _ in range(300)] + [t for t in ODD_TEXTS[1:6]]
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(documents(spark, texts), vocabulary).collect()}
    assert [counts[i] for i in range(len(texts))] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_read_vocabulary():
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(vocabulary) == 32_000 and vocabulary[0][0] == "<unk>"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_document_tokens_are_those_of_the_model_file(spark, tmp_path):
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(6)
    # Made-up texts; the later ones mix blanks, marks and characters outside the vocabulary.
    texts = ["The report is a common word.", "a ", " a", "  a   b  ", "a\u2581b \u2581", "<s> </s> <unk> <0x41>", *ODD_TEXTS]
    texts += ["".join(rng.choice(["report", "ing", " ", "  ", "\n", "\u2581", "é", "語", ".", "7", "\0"]) for _ in range(30)) for _ in range(200)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    counts = {r["doc_id"]: r["n_tokens"] for r in queries.document_tokens(spark, str(tmp_path)).collect()}
    assert [counts[i] for i in range(len(texts))] == [len(library.encode(t or "")) for t in texts]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_cached_words_give_the_tokenizer_s_own_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cached, library = packing.WordTokenizer(path), Tokenizer.from_file(path)
    # Made-up texts with capitals, marks and special tokens that a careless cache would get wrong.
    texts = ["It'S. a.. B., C, 1. ., . ,", "É. E\u0301. x\u0301. \u0130. \u03a3. ß,", "<|ENDOFTEXT|> <|endoftext|> <|endoftext|>.", "a\tB.\r\nC  D.\u3000e 'll", "", "Na\u00efve na\u00efve, caf\u00e9. \u00f7 \u00df"]
    for _ in range(2):
        ids, starts = cached.ids(pa.array(texts))
        for text, first, last in zip(texts, starts, starts[1:]):
            assert ids[first:last].tolist() == library.encode(text, add_special_tokens=False).ids
    ids, starts = cached.ids(pa.array(["x", *texts])[2:])  # a part of a longer column
    assert ids[: starts[1]].tolist() == library.encode(texts[1], add_special_tokens=False).ids


def test_toxicity_strength_falls_with_length_and_rises_with_count():
    used = toxicity.ngram_buckets("blorg")[:1]
    mask = [False] * (1 << toxicity.BUCKET_BITS)
    mask[used[0]] = True
    strength = [toxicity.strengths(text, np.array(mask))[1].sum() for text in ("blorg", "blorg blorg", "blorg" + " " * 9000, None)]
    assert strength[1] > strength[0] > strength[2] > strength[3] == 0
