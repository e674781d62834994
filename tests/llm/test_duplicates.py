"""Near duplicates, repeated strings and evaluation passages, against brute force on texts made up here."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from weekcast.llm import decontaminate, graph, repeats, simhash

SOUNDS = "ka lo mi tun ser pa dro vel ish ont ära é".split()


def prose(seed, n):
    rand = random.Random(seed)
    return " ".join("".join(rand.choices(SOUNDS, k=rand.randint(1, 4))) for _ in range(n))


def plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("distance", [3, 4])
def test_groups_equal_all_pairs_comparison(texts, distance):
    base = prose(1, 300)
    values = [base, base.upper(), base + " mi", "mi " + base, None, "", " \n", "One", "one two", *(prose(s, 60) for s in range(40))]
    values += [" ".join(w for i, w in enumerate(base.split()) if i != k) for k in range(0, 300, 20)]
    found = simhash.near_duplicates(texts(values, extra=True), distance=distance).collect()
    prints = [plain_fingerprint(v, 4) for v in values]
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == dict(enumerate(prints))
    group = list(range(len(values)))
    for _ in values:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= distance) for a in prints]
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_near_duplicates_of_no_rows(texts):
    assert simhash.near_duplicates(texts([])).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


@pytest.mark.parametrize("wide", [1, 2048])
def test_removed_bytes_equal_brute_force(texts, monkeypatch, wide):
    monkeypatch.setattr(repeats, "WIDE", wide)
    shared, length = prose(5, 60), 100
    values = [f"{prose(s, 30)} {shared} {prose(s + 50, 25)}" for s in range(6)]
    values += [None, "", "short", "ab" * 150, "x" * 130, prose(9, 90), prose(9, 90), shared[:99], prose(11, 20) + shared[40:180]]
    seen = Counter(d[i : i + length] for d in ((v or "").encode() for v in values) for i in range(len(d) - length + 1))
    found = {r.row.doc_id: r for r in repeats.remove_repeats(texts(values, extra=True), length).collect()}
    for i, value in enumerate(values):
        data = (value or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if seen[data[at : at + length]] > 1:
                gone[at : at + length] = True
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert (hashlib.sha256(bytes(found[i].kept)).digest(), found[i].n_removed, found[i].n_spans) == (hashlib.sha256(kept).digest(), int(gone.sum()), spans)


def test_a_passage_in_many_texts_is_not_sorted_in_one_piece(texts, monkeypatch):
    shared, length, sort = prose(500, 30).encode()[:120].decode("utf-8", "ignore"), 100, repeats._sort_buckets

    def checked(batches, length):
        def small():
            for batch in batches:
                assert max(Counter(batch.column(0).to_pylist()).values(), default=0) <= 8
                yield batch

        return sort(small(), length)

    monkeypatch.setattr(repeats, "WIDE", 8)
    monkeypatch.setattr(repeats, "_sort_buckets", checked)
    found = repeats.remove_repeats(texts([f"{prose(s, 30)}{s:02}{shared}{s:02}{prose(s + 50, 25)}" for s in range(40)]), length).collect()
    assert all(r.n_spans == 1 and len(shared.encode()) <= r.n_removed <= len(shared.encode()) + 2 for r in found)


def test_buckets_of_a_large_batch_are_sorted_in_small_portions(monkeypatch):
    sizes, repeated, noise = [], repeats._repeated, np.random.default_rng(5)
    pieces = [noise.bytes(600) for _ in range(5000)]
    batch = pa.record_batch([pa.array(np.repeat(np.arange(5000), 2)), pa.array(np.arange(10000)), pa.array([100] * 10000), pa.array([p for p in pieces for _ in range(2)])], ["bucket", "around", "origin", "piece"])

    def measured(texts, origin, length):
        sizes.append(sum(len(t) for t in texts.to_pylist()))
        return repeated(texts, origin, length)

    monkeypatch.setattr(repeats, "_repeated", measured)
    found = pa.Table.from_batches(repeats._sort_buckets(iter([batch]), 400)).to_pydict()
    assert found == {"bucket": [i // 2 for i in range(10000)], "around": list(range(10000)), "start": [0] * 10000, "count": [201] * 10000}
    assert sum(sizes) == 6_000_000 and max(sizes) < 1_000_000


def test_overlaps_survive_changed_words_and_spare_clean_texts(spark, texts):
    items = [prose(s, 30) for s in range(100, 105)] + ["one two three", None, prose(105, 8)]
    changed = items[1].split()
    changed[4] = changed[15] = changed[26] = "other"
    values = [prose(1, 50) + " " + items[0].upper() + ". " + prose(2, 9), " ".join(changed), prose(3, 400), None, "", "one two three", " ".join(items[2].split()[:8]), items[7]]
    docs = texts(values)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = docs.select("doc_id", decontaminate.benchmark_overlaps(docs, benchmark).alias("o")).collect()
    assert {(r.doc_id, o.item_id, o.start, o.words, o.equal) for r in found for o in r.o} == {(0, 0, 50, 30, 30), (1, 1, 0, 30, 27), (7, 7, 0, 8, 8)}


@pytest.mark.parametrize("n", range(13, 31))
def test_a_mask_fits_between_any_changes_of_a_fifth(n):
    places = np.fromiter(itertools.chain.from_iterable(itertools.combinations(range(1, n - 1), n // 5)), np.int64).reshape(-1, n // 5)
    missed = (1 << places).sum(axis=1)
    for mask in decontaminate.MASKS:
        for at in range(n - len(mask) + 1):
            missed = missed[missed & int(mask[::-1], 2) << at != 0]
    assert not len(missed)


@pytest.mark.parametrize("n", [5, 6, 7, 8, 9, 10, 11, 12, 13, 15, 16])
def test_items_are_found_wherever_a_fifth_is_changed(n):
    item = [f"w{i}" for i in range(n)]
    changed = [" ".join("other" if i in c else w for i, w in enumerate(item)) for c in itertools.combinations(range(1, n - 1), n // 5)]
    found = decontaminate.SpacedSeedIndex([7], pa.array([" ".join(item)])).overlaps(pa.array(changed))
    assert found == [[{"item_id": 7, "start": 0, "words": n, "equal": n - n // 5}]] * len(changed)


def test_longest_overlap_equals_brute_force():
    rand = random.Random(8)
    item = [f"w{i}" for i in range(40)]
    index = decontaminate.SpacedSeedIndex([7], pa.array([" ".join(item)]))
    for _ in range(500):
        same = [rand.random() < 0.75 for _ in item]
        longest = max((b - a for a in range(40) for b in range(a + 13, 41) if same[a] and same[b - 1] and 5 * sum(same[a:b]) >= 4 * (b - a)), default=0)
        found = index.overlaps(pa.array([" ".join(w if s else "other" for w, s in zip(item, same))]))[0]
        assert (found[0]["words"] if found else 0) == longest
