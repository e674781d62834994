"""Toxicity scores from averaged subword embeddings under a linear softmax."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from weekcast.llm.language import held_out
from weekcast.llm.text import blocks, corpus_table, encode, split_words

BUCKETS = 1 << 20
SHORTEST, LONGEST = 3, 5
KEPT_WORDS = 1 << 19


def subwords(word: str) -> list[int]:
    """Buckets of a word's character n-grams, its edges marked, and of the whole word."""
    edged = f"<{word}>"
    grams = [edged[i : i + n] for n in range(SHORTEST, LONGEST + 1) for i in range(len(edged) - n + 1)]
    return [xxhash.xxh3_64_intdigest(g) % BUCKETS for g in {*grams, edged}]


class _Links:
    """A sparse matrix as rows of (entry, weight), for products with short dense matrices."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, n_rows: int):
        order = np.argsort(rows, kind="stable")
        self._rows, self._columns, self._weights = rows[order].astype(np.int32), columns[order].astype(np.int32), weights[order].astype(np.float32)
        self._starts = np.flatnonzero(np.append(True, self._rows[1:] != self._rows[:-1])[: len(rows)])
        self._shape = n_rows

    def times(self, dense: np.ndarray) -> np.ndarray:
        out = np.zeros((dense.shape[1], self._shape), np.float32)
        if len(self._starts):
            for i, column in enumerate(np.ascontiguousarray(dense.T)):
                out[i, self._rows[self._starts]] = np.add.reduceat(column[self._columns] * self._weights, self._starts)
        return out.T


class SubwordClassifier:
    """A word's vector is the mean of its n-grams' vectors, a text's vector the mean of its distinct words'."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, dimensions: int = 4, steps: int = 120, rate: float = 0.02, least: float = 0.0005, scale: float = 300.0, shrink: float = 0.003, seed: int = 1):
        """Train vectors and softmax together with Adam on all ``texts``; n-grams in fewer than three of them, or a smaller share than ``least``, are left out.

        ``shrink`` pulls vectors towards zero, so that n-grams of a few texts do not learn those by heart.
        """
        doc, code, words = _distinct_words(texts)
        sizes = np.zeros(len(words), np.int32)
        gram = np.fromiter((bucket for i, w in enumerate(words) for bucket in _counted(w, i, sizes)), np.int32)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        spread = np.bincount(gram, np.bincount(code, minlength=len(words)).astype(np.float32)[word], BUCKETS) if len(gram) else np.zeros(BUCKETS)
        kept = np.flatnonzero(spread >= max(3, least * len(labels)))
        number = np.full(BUCKETS, -1, np.int32)
        number[kept] = np.arange(len(kept))
        known = number[gram] >= 0 if len(gram) else np.zeros(0, bool)
        word, gram = word[known], number[gram[known]]
        share = 1 / sizes[word].astype(np.float32)
        n = len(labels)
        of_doc = scale / np.maximum(np.bincount(doc, minlength=n), 1)[doc]
        words_of_gram, grams_of_word = _Links(gram, word, share, len(kept)), _Links(word, gram, share, len(words))
        docs_of_word, words_of_doc = _Links(code, doc, of_doc, len(words)), _Links(doc, code, of_doc, n)
        target = np.eye(2, dtype=np.float32)[labels]
        random = np.random.default_rng(seed)
        vectors = random.normal(0, 0.01, (len(kept), dimensions)).astype(np.float32)
        softmax = random.normal(0, 1, (dimensions, 2)).astype(np.float32)
        bias = np.log(np.maximum(target.mean(axis=0), 1e-3))
        values = [vectors, softmax, bias]
        means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            hidden = words_of_doc.times(grams_of_word.times(vectors))
            odds = hidden @ softmax + bias
            chance = np.exp(odds - odds.max(axis=1, keepdims=True))
            error = (chance / chance.sum(axis=1, keepdims=True) - target) / max(n, 1)
            slopes = [words_of_gram.times(docs_of_word.times(error @ softmax.T)), hidden.T @ error, error.sum(axis=0)]
            slopes[0] += shrink * vectors
            for value, slope, mean, square in zip(values, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-10)
        margin = scale * vectors @ (softmax[:, 1] - softmax[:, 0])
        self.margins = dict(zip(kept.tolist(), margin.tolist()))
        self.bias = float(bias[1] - bias[0])
        self._known: dict[str, float] = {}

    def _margin(self, word: str) -> float:
        """What a word adds to the odds; all of the model that scoring needs, as both layers are linear."""
        grams = subwords(word)
        return sum(self.margins.get(g, 0.0) for g in grams) / len(grams)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        out = []
        for block in blocks(texts):
            doc, code, words = _distinct_words(block)
            if len(self._known) > KEPT_WORDS:
                self._known.clear()
            for word in words:
                if word not in self._known:
                    self._known[word] = self._margin(word)
            margin = np.fromiter((self._known[w] for w in words), np.float64, len(words))
            sums = np.bincount(doc, margin[code], len(block)) / np.maximum(np.bincount(doc, minlength=len(block)), 1)
            out.append(1 / (1 + np.exp(-np.clip(sums + self.bias, -500, 500))))
        return np.concatenate(out) if out else np.zeros(0)


def _counted(word: str, i: int, sizes: np.ndarray) -> list[int]:
    """A word's subwords; their number is noted in ``sizes[i]``."""
    buckets = subwords(word)
    sizes[i] = len(buckets)
    return buckets


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Every text's distinct words as (text, word number), and the words."""
    places, words = split_words(texts)
    codes, distinct = encode(words)
    pairs = np.unique(np.repeat(np.arange(len(places) - 1), np.diff(places)) * max(len(distinct), 1) + codes)
    return pairs // max(len(distinct), 1), pairs % max(len(distinct), 1), distinct.to_pylist()


def fit(labelled: DataFrame, label: str, texts: int = 5000) -> SubwordClassifier | None:
    """Train on about ``texts`` whole texts of ``labelled(doc_id, text, <label>)``, whatever the number of rows.

    Rows are chosen by a hash of their id and text, so reruns learn the same, and copies under
    different ids are drawn one by one. Rows without a label or text are ignored; without any other
    row there is no model.
    """
    labelled = labelled.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    n = labelled.count()
    if not n:
        return None
    drawn = F.xxhash64("doc_id", "text")
    share = F.pmod(drawn, F.lit(1 << 40)) / (1 << 40) < texts / n
    rows = labelled.where(share).select("text", F.col(label).cast("int").alias("label")).orderBy(drawn).toArrow()
    return SubwordClassifier(rows["text"].combine_chunks(), np.asarray(rows["label"]))


def toxicity(docs: DataFrame, model: SubwordClassifier | None, text: str = "text") -> Column:
    """The probability, 0 to 1, that a text is toxic.

    A null or empty text gets the share of toxic rows learned from; without a model every text gets 0.
    """
    if model is None:
        return F.lit(0.0)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return arrow_udf(lambda texts: pa.array(shared.value.score(texts)), "double")(F.col(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each text of ``documents``, learned from three quarters of the labelled ones."""
    docs, labels = (corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    learned = labels.where(~held_out("doc_id", 4, 2)).select("doc_id", "toxic")
    model = fit(docs.select("doc_id", "text").join(learned, "doc_id"), "toxic")
    scored = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
