"""Packing documents into fixed token windows by minimum bin slack."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from weekcast.llm.bpe import BytePairEncoder
from weekcast.llm.text import blocks, corpus_table

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Remainders:
    """Pieces shorter than a window that wait for a place, by length."""

    def __init__(self, lengths: np.ndarray, starts: np.ndarray):
        self.waiting: dict[int, list[tuple[int, int]]] = {}
        for doc in np.flatnonzero(lengths).tolist():
            self.put(doc, int(starts[doc]), int(lengths[doc]))
        self.total = int(lengths.sum())

    def put(self, doc: int, start: int, length: int) -> None:
        self.waiting.setdefault(length, []).append((doc, start))

    def take(self, length: int) -> tuple[int, int, int]:
        doc, start = self.waiting[length].pop()
        if not self.waiting[length]:
            del self.waiting[length]
        self.total -= length
        return doc, start, length

    def fill(self, capacity: int) -> list[tuple[int, int, int]]:
        """The pieces whose lengths come closest to ``capacity``, none of them if nothing fits.

        Bit ``t`` of ``reached`` tells whether a multiset of the lengths seen so far sums to ``t``.
        The table is widened one length at a time, longest first, until the capacity is reached;
        walking back through its states gives how many pieces of each length the best sum holds.
        """
        window, reached, states = (1 << (capacity + 1)) - 1, 1, []
        for length in sorted((x for x in self.waiting if x <= capacity), reverse=True):
            states.append((length, reached))
            for _ in range(min(len(self.waiting[length]), capacity // length)):
                wider = reached | (reached << length) & window
                if wider == reached:
                    break
                reached = wider
            if reached >> capacity:
                break
        best, chosen = reached.bit_length() - 1, []
        for length, before in reversed(states):
            while not before >> best & 1:
                chosen.append(self.take(length))
                best -= length
        return chosen


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Cut and place documents of ``lengths`` tokens: arrays of document, start, length, sequence and offset.

    Whole windows are cut off first. The rests fill the remaining windows with the least slack;
    what slack is left takes the beginning of another rest, so every window but the last is full.
    Once less than a window remains, the target is the largest power of two that can be filled.
    """
    whole = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    placed = [(doc, start, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros(len(doc), np.int64))]
    rests, rows, sequence = Remainders(lengths % capacity, whole * capacity), [], len(doc)
    while rests.total:
        target = min(capacity, 1 << (rests.total.bit_length() - 1)) if rests.total < capacity else capacity
        pieces = rests.fill(target)
        slack = target - sum(length for _, _, length in pieces)
        while slack:
            other, begin, length = rests.take(max(rests.waiting))
            used = min(slack, length)
            pieces.append((other, begin, used))
            if used < length:
                rests.put(other, begin + used, length - used)
                rests.total += length - used
            slack -= used
        offset = 0
        for other, begin, length in pieces:
            rows.append((other, begin, length, sequence, offset))
            offset += length
        sequence += 1
    placed.append(tuple(np.array(rows, np.int64).reshape(-1, 5).T))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*placed))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, separator: int = 0) -> DataFrame:
    """Place every token of ``docs(doc_id, text)`` in sequences of at most ``capacity`` tokens, with hardly any padding.

    A document is its text's ids (``tokenizer`` is the path of a byte-level BPE file) followed by
    ``separator``; a null text is empty. Each task packs the documents it reads in blocks of
    bounded size, so nothing is shuffled and no key can be hot. A row is one piece: where it starts
    in its document, its length, the CRC-32 of its ids (little-endian, 32 bits each), the document's
    token count, and its sequence and offset there. Repeated rows are packed once each; a null
    ``doc_id`` is kept as it is.
    """
    with open(tokenizer, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder.shared(vocabulary.value)
        sequences = TaskContext.get().partitionId() << 36
        for batch in batches:
            done = 0
            for block in blocks(batch.column(1), 1 << 20):
                ids, ends = encoder.encode(block, separator)
                starts = np.concatenate([[0], ends[:-1]])
                doc, start, length, sequence, offset = pack_lengths(ends - starts, capacity)
                first = starts[doc] + start
                data = memoryview(ids.astype("<u4")).cast("B")
                sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                columns = [start, length, np.array(sums, np.int64), (ends - starts)[doc], sequences + sequence, offset]
                names = batch.column(0).slice(done, len(block)).take(pa.array(doc))
                yield pa.record_batch([names, *map(pa.array, columns)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
                sequences += int(sequence.max()) + 1
                done += len(block)

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` packed into sequences of 1024 tokens of the 50k byte-level vocabulary."""
    return pack_documents(corpus_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
