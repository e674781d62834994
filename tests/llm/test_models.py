"""Learned operators on small texts made up here: held-out accuracy, exact counts and proper probabilities."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
from weekcast.llm import language, neighbours, ngrams, toxicity
from weekcast.llm.elias_fano import EliasFano

WORDS = {"aa": "kala muna tiri soka pelo", "bb": "strum groft blenk drasp twirl"}


def speech(lang, seed, n=12):
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=n))


def test_language_by_words_then_letters(spark, texts):
    rows = [(s, lang, speech(lang, s)) for lang in WORDS for s in range(20)] + [(98, None, "kala"), (99, "aa", None)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string"))
    docs = texts([speech("aa", 99), "GROFT! 12", "munasoka", "strumdrasp", None, "", "12 %%"])
    found = [r.f for r in docs.select(language.detect_language(docs, model).alias("f")).collect()]
    assert [f.lang for f in found] == ["aa", "bb", "aa", "bb", "und", "und", "und"]
    assert all(0 <= f.score <= 1 for f in found)


def test_language_learns_from_a_bounded_sample_whatever_the_copies(spark, monkeypatch):
    """Copies of one text are drawn one by one, and null texts not at all."""
    monkeypatch.setattr(language, "WordFirstModel", lambda counts: counts)
    rows = [(i, "aa", [None, "copy", f"text{chr(97 + i % 26)}"][i % 3]) for i in range(6000)]
    counts = language.fit(spark.createDataFrame(rows, "doc_id long, lang string, text string"), documents_per_language=400)["aa"]
    assert 140 < counts["copy"] < 260 and 300 < sum(counts.values()) < 500


def test_without_labelled_texts_there_is_no_verdict(spark, texts):
    docs = texts(["kala muna", None])
    nothing = spark.createDataFrame([(1, None, "kala"), (2, "aa", None)], "doc_id long, lang string, text string")
    assert language.fit(nothing) is None and toxicity.fit(nothing.selectExpr("doc_id", "text", "try_cast(lang as int) toxic"), "toxic") is None
    found = docs.select(language.detect_language(docs, None).alias("lang"), toxicity.toxicity(docs, None).alias("toxic")).collect()
    assert [(r.lang.lang, r.lang.score, r.toxic) for r in found] == [("und", 0.0, 0.0)] * 2


def test_toxicity_reaches_unseen_misspellings():
    rand = random.Random(3)
    clean = [" ".join("".join(rand.choices("abdeiklmnorst", k=5)) for _ in range(20)) for _ in range(300)]
    labels = np.array([i % 3 == 0 for i in range(300)], int)
    rude = ["grumblefoot", "grumblefot", "grumblefoots"]  # an invented insult
    model = toxicity.SubwordClassifier(pa.array([f"{t} {rude[i % 9 // 3]}" if y else t for i, (t, y) in enumerate(zip(clean, labels))]), labels)
    low, high, empty, null = model.score(pa.array([clean[1], clean[2] + " grumblefooot", "", None]))
    assert low < 0.3 < high and 0 <= empty == null <= 1


def test_toxicity_learns_from_a_bounded_sample_of_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SubwordClassifier", lambda texts, labels: texts.to_pylist())
    rows = [(i, [None, "copy", f"text {i}"][i % 3], i % 2) for i in range(6000)]
    drawn = toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"), "toxic", texts=400)
    assert None not in drawn and 300 < len(drawn) < 500 and 140 < drawn.count("copy") < 260


def test_trie_gives_probabilities(texts):
    trie = ngrams.fit(texts(["a b c a b d", "A b c", "b a b c", None]))
    vocabulary = ["a", "b", "c", "d", "unseen"]
    assert (trie.tokens, trie.words) == (17, 5)
    texts_of_three = (" ".join(w) for n in range(4) for w in itertools.product(vocabulary, repeat=n))
    total = sum(10.0**p for p in trie.score(pa.array(texts_of_three)).field("score").to_pylist())
    assert 0.2 < total <= 1
    known = trie.score(pa.array(["a b c"]))[0].as_py()
    assert known["n_tokens"] == known["n_known"] == 4 and known["score"] > known["base_score"]
    counts = {"a": 4, "b": 5, "c": 3, "end": 4}
    assert math.isclose(known["base_score"], sum(math.log10((c + 0.5) / (17 + 3)) for c in counts.values()))


def test_successor_search_equals_binary_search():
    rand = np.random.default_rng(4)
    for top in (50, 1 << 20, 1 << 63):
        values = np.unique(rand.integers(0, top, 500, np.uint64))
        asked = np.concatenate([values, rand.integers(0, top, 500, np.uint64), np.array([0, top + 9], np.uint64)])
        place, found = EliasFano(EliasFano.encode(values)).search(asked)
        assert (place == np.searchsorted(values, asked)).all() and (found == np.isin(asked, values)).all()
    assert not EliasFano(EliasFano.encode(values[:0])).search(asked)[1].any()


def test_neighbours_with_ties_and_unusable_vectors(spark):
    rand = np.random.default_rng(2)
    rows = [(i, rand.normal(size=8).tolist()) for i in range(600)] + [(1000 + i, [1.0] * 8) for i in range(9)]
    rows += [(2000, None), (2001, [0.0] * 8), (2002, [1.0] * 7 + [None]), (2003, [float("nan")] * 8), (2004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.TreeIndex(table, k=5, leaf=50).search(table.where("vec_id % 50 = 0")).collect()
    good = dict(rows[:609])
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v in good.items()}
    asked = [i for i in good if i % 50 == 0]
    exact = {q: sorted((-round(float(unit[q] @ unit[i]), 12), i) for i in good if i != q)[:5] for q in asked}
    got = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in asked}
    assert len(found) == 5 * len(asked) and got[1000] == [1001, 1002, 1003, 1004, 1005]
    assert sum(len({i for _, i in exact[q]} & set(got[q])) for q in asked) >= 0.9 * 5 * len(asked)
    few = table.where("vec_id in (0, 1, 2000)")
    assert [(r.query_id, r.vec_id) for r in neighbours.TreeIndex(few).search(few.where("vec_id = 0")).collect()] == [(0, 1)]
