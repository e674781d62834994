"""Exact ranked lexical search: documents in a tree of shared terms, searched by branch and bound."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.text import blocks, corpus_table, plain, split_words
from weekcast.llm.vectors import BestLists, ranked
from weekcast.session import materialize, ship_package

#: Documents of one tree, and of a branch that is scored whole; branches below so many others are, too.
TREE, LEAF, DEPTH = 1 << 14, 64, 200
#: Characters of items whose terms are counted in one pass, and term weights that a search may hold.
VOCABULARY_CHARS, WEIGHTS = 64 << 20, 8 << 20
#: Letters, digits and everything outside ASCII make up terms; all other bytes separate them.
_TERM_BYTES = np.array([b if chr(b).isalnum() or b > 127 else 32 for b in range(256)], np.uint8)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.StringArray]:
    """Terms with A-Z in lower case: each text's first place among them (and one past the last), and all terms."""
    texts = plain(texts)
    if texts.nbytes == 0 or texts.buffers()[2] is None:
        return split_words(texts)
    _, places, letters = texts.buffers()
    cleaned = _TERM_BYTES[np.frombuffer(letters, np.uint8)]
    return split_words(pa.StringArray.from_buffers(len(texts), places, pa.py_buffer(cleaned), offset=texts.offset))


def term_vectors(documents: DataFrame, terms: pa.StringArray) -> DataFrame:
    """``(doc_id, n, terms, counts)``: each document's number of terms, and how often it holds those of ``terms``."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            done = 0
            for texts in blocks(batch.column(1)):
                starts, words = split_terms(texts)
                found = pc.index_in(words, value_set=known)
                place = np.flatnonzero(np.asarray(found.is_valid()))
                term = np.asarray(found.take(pa.array(place))).astype(np.int64)
                pairs, counts = np.unique((np.searchsorted(starts, place, side="right") - 1) * (len(known) + 1) + term, return_counts=True)
                document, term = np.divmod(pairs, len(known) + 1)
                cuts = pa.array(np.searchsorted(document, np.arange(len(texts) + 1)).astype(np.int32))
                vectors = [pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (term, counts)]
                yield pa.record_batch([batch.column(0).slice(done, len(texts)), pa.array(np.diff(starts)), *vectors], ["doc_id", "n", "terms", "counts"])
                done += len(texts)

    return documents.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Documents:
    """Term counts of documents, sorted by their terms; document i has those from ``starts[i]`` to ``starts[i + 1]``."""

    ids: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def sort_documents(block: pa.Table, places: np.ndarray, lengths: np.ndarray) -> Documents:
    """Number each document's terms by ``places``, leave out those below zero, and sort terms, then documents."""
    vectors = [block[name].combine_chunks() for name in ("terms", "counts")]
    owner = np.repeat(np.arange(len(block)), np.asarray(vectors[0].value_lengths()))
    term, count = places[np.asarray(vectors[0].flatten())], np.asarray(vectors[1].flatten()).astype(np.int64)
    order = np.lexsort((term, owner))
    order = order[term[order] >= 0]
    starts = np.searchsorted(owner[order], np.arange(len(block) + 1))
    term, count = term[order], count[order]
    keys, cuts = term.astype(">u4").tobytes(), (4 * starts).tolist()
    rows = np.array(sorted(range(len(block)), key=[keys[a:b] for a, b in zip(cuts, cuts[1:])].__getitem__))
    sizes = np.diff(starts)[rows]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(ends[-1]) + np.repeat(starts[rows] - ends[:-1], sizes)
    return Documents(np.asarray(block["doc_id"])[rows], lengths[rows], ends, term[at], count[at])


def saturated(counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """A term's share of its weight, in millionths: it grows with its count and falls with the document's length."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * lengths)


class Branch:
    """Documents ``low`` to ``high``, which share their first terms, and the branches they part into.

    ``terms`` and ``most`` hold the highest count of each term anywhere in the branch, ``least``
    its smallest length: together they bound the score of every document in it.
    """

    def __init__(self, documents: Documents, low: int, high: int, depth: int = 0):
        self.low, self.high = low, high
        self.least, self.parts = documents.lengths[low:high].min(), []
        first, last = (documents.terms[documents.starts[i] : documents.starts[i + 1]] for i in (low, high - 1))
        if high - low > LEAF and depth < DEPTH and not np.array_equal(first, last):
            same = min(len(first), len(last))
            shared = same if np.array_equal(first[:same], last[:same]) else int(np.argmin(first[:same] == last[:same]))
            at = documents.starts[low:high] + shared
            following = np.where(at < documents.starts[low + 1 : high + 1], documents.terms[np.minimum(at, len(documents.terms) - 1)], -1)
            ends = [*(np.flatnonzero(np.diff(following)) + 1 + low).tolist(), high]
            for end, after in zip(ends, [*ends[1:], math.inf]):
                if after - low > LEAF:  # short neighbours stay together
                    self.parts.append(Branch(documents, low, end, depth + 1))
                    low = end
            terms, most = (np.concatenate([getattr(part, name) for part in self.parts]) for name in ("terms", "most"))
        else:
            inside = slice(documents.starts[low], documents.starts[high])
            terms, most = documents.terms[inside], documents.counts[inside]
        order = np.lexsort((-most, terms))
        highest = order[np.diff(terms[order], prepend=-1) != 0]
        self.terms, self.most = terms[highest], most[highest]

    def search(self, documents: Documents, weights: np.ndarray, items: np.ndarray, best: BestLists) -> None:
        """Offer the branch's documents to those ``items`` whose lists they can still enter, likely parts first."""
        if self.parts:
            bounds = np.stack([saturated(part.most, part.least) @ weights[np.ix_(part.terms, items)] for part in self.parts])
            for part in np.argsort(-bounds.sum(axis=1), kind="stable"):
                open_ = (bounds[part] > 0) & (bounds[part] >= best.bar[items])
                if open_.any():
                    self.parts[part].search(documents, weights, items[open_], best)
            return
        wanted = weights[np.ix_(self.terms, items)]
        for low in range(self.low, self.high, LEAF):
            high = min(low + LEAF, self.high)
            inside = slice(documents.starts[low], documents.starts[high])
            owner = np.repeat(np.arange(high - low), np.diff(documents.starts[low : high + 1]))
            shares = np.zeros((high - low, len(self.terms)))
            shares[owner, np.searchsorted(self.terms, documents.terms[inside])] = saturated(documents.counts[inside], documents.lengths[low:high][owner])
            scores = shares @ wanted
            row, item = np.nonzero((scores > 0) & (scores >= best.bar[items]))
            best.offer(items[item], documents.ids[low:high][row], scores[row, item])


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` highest-scoring ``documents`` for each of ``items``.

    Documents hold ``doc_id`` and ``text``, items ``item_id`` and ``text``. Terms are runs of
    letters, digits and characters outside ASCII. A document's score sums, over an item's distinct
    terms, the term's rarity times a share that grows with its count and shrinks with the
    document's length, all in whole numbers. Scores of zero are no result; equal scores go to the
    smaller ``doc_id``.

    One pass counts the items' terms in all documents. Tasks then build trees of up to 16,384
    documents, most frequent terms first, and search them depth first for many items at a time.
    Branches whose highest counts and smallest length cannot reach an item's last place are left
    out for it.

    Null and empty texts have no terms. Rows without an id take no part; items of one id count as
    one, repeated documents as several.
    """
    ship_package(documents.sparkSession)
    documents = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + size // VOCABULARY_CHARS
    found = [_best(documents, items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == g), k) for g in range(groups)]
    return ranked(reduce(DataFrame.union, found), ["item_id"], "doc_id", k).select("item_id", "rank", "doc_id", "score")


def _best(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents of every task for a group of items whose terms fit into a broadcast."""
    rows = items.orderBy("item_id").toArrow()
    starts, words = split_terms(rows["text"])
    terms = words.unique()
    vectors = materialize(term_vectors(documents, terms), "term-counts")
    total = vectors.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(terms), np.int64)
    frequency[np.asarray(held["term"])] = np.asarray(held["count"])
    weight = np.floor(1000 * np.log((2 * total[0] + 2) / (2 * frequency + 1)))

    names, item = np.unique(np.asarray(rows["item_id"]), return_inverse=True)
    pairs = np.unique(np.stack([np.repeat(item, np.diff(starts)), np.asarray(pc.index_in(words, value_set=terms)).astype(np.int64)]), axis=1)
    passes = max(1, math.ceil(math.sqrt(len(names) * len(terms) / WEIGHTS)))
    order = np.lexsort((np.arange(len(terms)), -frequency))
    found = []
    for part in np.array_split(np.arange(len(names)), passes):
        mine = pairs[:, np.isin(pairs[0], part)]
        used = order[np.isin(order, mine[1])]
        places = np.full(len(terms), -1)
        places[used] = np.arange(len(used))
        weights = np.zeros((len(used), len(part)))
        weights[places[mine[1]], np.searchsorted(part, mine[0])] = weight[mine[1]]
        found.append(_search(vectors, names[part], places, weights, total, k, items.schema["item_id"].dataType.simpleString()))
    return reduce(DataFrame.union, found)


def _search(vectors: DataFrame, names: np.ndarray, places: np.ndarray, weights: np.ndarray, total: tuple[int, int], k: int, kind: str) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast((names, places, weights))
    documents, words = map(int, total)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, places, weights = shared.value
        best = BestLists(len(names), k)
        for batch in batches:
            for low in range(0, len(batch), TREE):
                block = pa.Table.from_batches([batch.slice(low, TREE)])
                lengths = 10 + 90 * np.asarray(block["n"]) * documents // max(words, 1)
                tree = sort_documents(block, places, lengths)
                Branch(tree, 0, len(tree.ids)).search(tree, weights, np.arange(len(names)), best)
        item, found, score = best.found()
        yield pa.record_batch([pa.array(names[item]), pa.array(found), pa.array(score.astype(np.int64))], ["item_id", "doc_id", "score"])

    return vectors.mapInArrow(task, f"item_id {kind}, doc_id long, score long")


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best of all ``documents`` for every text of ``benchmark``."""
    return best_documents(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
