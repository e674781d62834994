"""Exact searches against plain comparison of everything with everything."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from weekcast.llm.ball_tree import BallTree, embedding_products, highest_products
from weekcast.llm.hard_negatives import SuffixIndex, embedding_negatives, hard_negatives
from weekcast.llm.lexical import benchmark_documents, best_documents
from weekcast.llm.vectors import BestLists
from weekcast.sources.tables import read_table

SCHEMA = "label long, vec_id long, score string, embedding array<double>"
NAN, INFINITE = float("nan"), float("inf")


def rows_of(result):
    return sorted(map(tuple, result.collect()), key=str)


@pytest.fixture(scope="module")
def vectors(spark):
    """Clustered vectors, many of them equal, and odd ones. Made up for the test."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    rows = [(int(i % 3), i, "x", (centres[i % 6] + random.normal(size=8) / 3).tolist()) for i in range(600)]
    rows += [(i % 3, i, "x", [0.5] * 8) for i in range(600, 900)]
    odd = [None, [], [1.0], [None] * 8, [NAN] * 8, [INFINITE] + [0.0] * 7, [0.0] * 8, [-1.0] * 8, [1e300] * 8]
    rows += [(1, 900 + i, None, v) for i, v in enumerate(odd)] + [(None, 920, "x", [0.5] * 8), (2, None, "x", [0.5] * 8)]
    return spark.createDataFrame(rows + rows[:5], SCHEMA)


def plain_products(table, labelled=False):
    """Ids, labels and all inner products of the rows that take part."""
    kept = {}
    for r in table.collect():
        v = r["embedding"]
        if v is not None and r["vec_id"] is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e9 for x in v):
            if not labelled or r["label"] is not None:
                kept[r["vec_id"]] = (r["label"], [math.floor(256 * x) for x in v])
    ids = sorted(kept)
    width = max(len(v) for _, v in kept.values())
    whole = np.array([kept[i][1] + [0] * (width - len(kept[i][1])) for i in ids], np.int64)
    return ids, [kept[i][0] for i in ids], whole @ whole.T


def plain_search(table, wanted, k):
    ids, _, scores = plain_products(table)
    out = []
    for a, i in enumerate(ids):
        if wanted(i):
            best = sorted((-int(scores[a, b]), j) for b, j in enumerate(ids) if j != i)[:k]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    return sorted(out, key=str)


def plain_mining(table, wanted, low=50, high=95):
    ids, labels, scores = plain_products(table, labelled=True)
    out = []
    for a, i in enumerate(ids):
        if wanted(i):
            order = sorted((-int(scores[a, b]), j, b) for b, j in enumerate(ids) if j != i)
            for s, positive, _ in [x for x in order if labels[x[2]] == labels[a]][:5]:
                near = [(j, -t) for t, j, b in order if labels[b] != labels[a] and -low * s <= -100 * t <= -high * s][:3]
                out += [(i, positive, rank, j, -s, t) for rank, (j, t) in enumerate(near, 1)]
    return sorted(out, key=str)


def test_highest_products_equal_all_pairs(vectors):
    found = highest_products(vectors, vectors.where("vec_id % 7 = 0 or vec_id > 890"), k=4)
    assert rows_of(found) == plain_search(vectors, lambda i: i % 7 == 0 or i > 890, 4)


def test_fewer_rows_than_results(spark, vectors):
    few = vectors.where("vec_id < 3")
    assert rows_of(highest_products(few, few, k=5)) == plain_search(few, lambda i: True, 5)
    assert highest_products(few.limit(0), few.limit(0)).count() == 0
    assert highest_products(few, few.limit(0)).count() == 0


def test_ball_bounds_hold_for_every_point():
    random = np.random.default_rng(1)
    points, queries = np.floor(random.normal(size=(2000, 5)) * 99), random.normal(size=(20, 5)) * 99
    waiting = [BallTree(np.arange(2000), points, 3, leaf=50)]
    while waiting:
        ball = waiting.pop()
        waiting += ball.parts
        if not ball.parts:
            assert (ball.bound(queries, np.linalg.norm(queries, axis=1)) >= (queries @ ball.points.T).max(axis=1)).all()


def test_hard_negatives_equal_all_pairs(vectors):
    found = hard_negatives(vectors, vectors.where("vec_id % 9 = 0"))
    want = plain_mining(vectors, lambda i: i % 9 == 0)
    assert len(want) > 100 and rows_of(found) == want
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_threshold_join_finds_all_pairs_at_any_threshold():
    random = np.random.default_rng(2)
    points = np.floor(random.normal(size=(300, 30)) * 50 / np.arange(1, 31))
    queries = np.floor(random.normal(size=(40, 30)) * 50 / np.arange(1, 31))
    scores = queries @ points.T
    for share in (-1.1, -0.2, 0.0, 0.3, 0.9):
        thresholds = np.linspace(0.8, 1, 40) * share * np.abs(scores).max()
        query, point, score = SuffixIndex(points).join(queries, thresholds)
        assert set(zip(query, point)) == set(zip(*np.nonzero(scores >= thresholds[:, None])))
        assert (score == scores[query, point]).all()


def test_best_lists_keep_the_smaller_of_equal():
    best = BestLists(2, 2)
    best.offer(np.array([0, 0, 0]), np.array([9, 4, 6]), np.array([1.0, 1.0, 1.0]))
    best.offer(np.array([0, 1]), np.array([5, 7]), np.array([1.0, -3.0]))
    assert [x.tolist() for x in best.found()] == [[0, 0, 1], [4, 5, 7], [1.0, 1.0, -3.0]]


def test_given_vectors(spark, odd_dir):
    table = read_table(spark, odd_dir, "embeddings")
    assert rows_of(embedding_products(spark, odd_dir)) == plain_search(table, lambda i: i % 50 == 0, 5)
    table = table.selectExpr("vec_id", "embedding", "if(vec_id % 7 = 0, (label + 1) % 10, label) label")
    assert rows_of(embedding_negatives(spark, odd_dir)) == plain_mining(table, lambda i: i % 50 == 0)


def plain_ranking(documents, items, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    counted = [(i, Counter(terms(text))) for i, text in documents if i is not None]
    words, full = sum(c.total() for _, c in counted), sum(bool(c) for _, c in counted)
    frequency = Counter(t for _, c in counted for t in c)
    wanted = {}
    for i, text in items:
        if i is not None:
            wanted.setdefault(i, set()).update(terms(text))
    out = []
    for i, item in wanted.items():
        scores = []
        for doc, counts in counted:
            score = 0
            for t in item & set(counts):
                weight = math.floor(1000 * math.log((2 * full + 2) / (2 * frequency[t] + 1)))
                score += weight * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * (10 + 90 * counts.total() * full // words)))
            if score > 0:
                scores.append((-score, doc))
        out += [(i, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_lexical_ranking_equals_plain_scores(spark):
    random = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)]
    chances = 1 / np.arange(1, 61)
    documents = [(i, " ".join(random.choice(words, random.integers(1, 40), p=chances / chances.sum()))) for i in range(700)]
    documents += [(1000 + i, "W1-w2 w3") for i in range(300)] + [(2000 + i, " ".join(words[:i])) for i in range(60)]
    documents += [(3000, None), (3001, ""), (3002, "Ünï日本 Ü--x\x00y"), (3003, "w7 " * 20000), (None, "w1")]
    items = [(1, "w1 w2 W3 w3"), (2, "w50, w51; w7"), (3, None), (4, ""), (5, "absent"), (6, "Ünï日本 x"), (7, "w7"), (7, "w7"), (None, "w1")]
    table = spark.createDataFrame([(t, i, "x") for i, t in documents], "text string, doc_id long, score string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(best_documents(table, asked, k=7)) == plain_ranking(documents, items, 7)
    assert best_documents(table.limit(0), asked).count() == 0 and best_documents(table, asked.limit(0)).count() == 0


def test_nested_documents_do_not_exhaust_the_stack(spark):
    """Each text adds a word to the one before, so that their tree is one long chain. Made up for the test."""
    documents = [(i, " ".join(f"t{j}" for j in range(i))) for i in range(1, 1300)]
    table = spark.createDataFrame(documents, "doc_id long, text string").coalesce(1)
    asked = spark.createDataFrame([(1, documents[-1][1])], "item_id long, text string")
    assert best_documents(table, asked, k=3).count() == 3


def test_given_documents(spark, odd_dir):
    tables = [[tuple(r) for r in read_table(spark, odd_dir, name).select(key, "text").collect()] for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))]
    assert rows_of(benchmark_documents(spark, odd_dir)) == plain_ranking(*tables, 10)
