"""Language identification by known words first, character n-grams second."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from weekcast.llm.text import blocks, corpus_table, encode, split_words

LONGEST_GRAM = 5
#: Unseen words that a worker remembers.
KEPT_WORDS = 1 << 18


def letters(word: str) -> str:
    """The letters of a word in lower case."""
    word = word.lower()
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        for lang in set(langs := batch.column(0).to_pylist()):
            for block in blocks(batch.column(1).filter(pa.array([x == lang for x in langs]))):
                codes, words = encode(split_words(block)[1])
                for word, n in zip(words.to_pylist(), np.bincount(codes, minlength=len(words)).tolist()):
                    counts[lang, letters(word)] += n
        counted = [(lang, word, n) for (lang, word), n in counts.items() if word]
        yield pa.RecordBatch.from_pylist([{"lang": a, "word": b, "n": n} for a, b, n in counted], pa.schema({"lang": pa.string(), "word": pa.string(), "n": pa.int64()}))


class WordFirstModel:
    """Log frequencies of words and of 1 to ``LONGEST_GRAM`` letters in each language."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        self.langs = sorted(counts)
        self.levels: list[tuple[dict[str, int], np.ndarray]] = []  # each key's row, and all rows
        for size in range(LONGEST_GRAM + 1):  # 0: whole words
            tables = []
            for lang in self.langs:
                seen: Counter = Counter()
                for word, n in counts[lang].items():
                    for gram in self._grams(word, size):
                        seen[gram] += n
                tables.append(seen)
            keys = sorted(set().union(*tables))
            table = np.array([[t.get(k, 0) for t in tables] for k in keys], np.float64).reshape(len(keys), len(tables))
            scores = np.log10((table + 0.5) / (table.sum(axis=0) + 0.5 * (len(keys) + 1)))
            self.levels.append(({key: row for row, key in enumerate(keys)}, scores.astype(np.float32)))
        self._unseen: dict[str, np.ndarray] = {}

    @staticmethod
    def _grams(word: str, size: int) -> list[str]:
        if not size:
            return [word]
        edged = f"<{word}>"
        return [edged[i : i + size] for i in range(len(edged) - size + 1)]

    def word_scores(self, word: str) -> np.ndarray:
        """A known word's log frequencies; else the mean over its known n-grams of the longest length that has any."""
        rows, scores = self.levels[0]
        found = scores[rows[word]] if word in rows else self._unseen.get(word)
        if found is None:
            found = np.zeros(len(self.langs), np.float32)
            for size in range(LONGEST_GRAM, 0, -1):
                rows, scores = self.levels[size]
                known = [rows[g] for g in self._grams(word, size) if g in rows]
                if known:
                    found = scores[known].mean(axis=0)
                    break
            if len(self._unseen) >= KEPT_WORDS:
                self._unseen.clear()
            self._unseen[word] = found
        return found

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        langs, scores = [], []
        for block in blocks(texts):
            places, words = split_words(block)
            codes, distinct = encode(words)
            plain = [letters(w) for w in distinct.to_pylist()]
            silent = np.zeros(len(self.langs), np.float32)
            table = np.array([self.word_scores(w) if w else silent for w in plain], np.float64).reshape(len(plain), len(self.langs))
            spoken = np.array([bool(w) for w in plain], bool)
            sums = np.concatenate([np.zeros((1, len(self.langs))), np.cumsum(table[codes], axis=0)])
            total = sums[places[1:]] - sums[places[:-1]]
            heard = np.concatenate([[0], np.cumsum(spoken[codes])])
            heard = heard[places[1:]] > heard[places[:-1]]
            odds = 10.0 ** np.maximum(total - total.max(axis=1, keepdims=True), -300)
            best = total.argmax(axis=1)
            langs += [self.langs[b] if ok else "und" for b, ok in zip(best, heard)]
            scores.append(np.where(heard, 1 / odds.sum(axis=1), 0.0))
        return langs, np.concatenate(scores) if scores else np.zeros(0)


def fit(labelled: DataFrame, documents_per_language: int = 1500, words_per_language: int = 50_000) -> WordFirstModel | None:
    """Learn from ``labelled(doc_id, lang, text)``, on a sample of about ``documents_per_language`` whole texts of each language.

    Rows are chosen by a hash of their id and text, so reruns learn the same, and copies under
    different ids are drawn one by one. The ``words_per_language`` most frequent words of the sample
    are kept, ties in alphabetical order. Rows without a language or text are ignored; without any
    other row there is no model.
    """
    labelled = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, documents_per_language / n)])
    sample = labelled.where((F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / (1 << 20)) < F.element_at(share, F.col("lang")))
    counted = sample.select("lang", "text").mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    counts: dict[str, dict[str, int]] = {lang: {} for lang in sizes}
    for row in counted.withColumn("place", place).where(F.col("place") <= words_per_language).collect():
        counts[row["lang"]][row["word"]] = row["n"]
    return WordFirstModel(counts)


def detect_language(docs: DataFrame, model: WordFirstModel | None, text: str = "text") -> Column:
    """A column ``struct<lang, score>`` for a text column of ``docs``.

    ``score`` is the language's share of the probability; a text that is null or has no letter is
    ``und`` with score 0, and so is every text without a model. Equal scores go to the first
    language in alphabetical order.
    """
    if model is None:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return arrow_udf(predict, "struct<lang: string, score: double>")(F.col(text))


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold of documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each text of ``documents``, learned from four fifths of them."""
    docs = corpus_table(spark, data_dir, "documents")
    model = fit(docs.where(~held_out("doc_id", 5, 0)))
    found = docs.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), detect_language(docs, model).alias("found"))
    return found.selectExpr("doc_id", "held_out", "found.lang as lang_pred", "found.score as score")
