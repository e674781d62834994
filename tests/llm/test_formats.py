"""Page text, preference pairs, token packing and the whole pipeline, on rows made up here."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from weekcast.llm import bpe, packing, pages, preferences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "a  b", " a", "a ", "\n b", "x\xa0 y", "it's  don't 12a", "a\x1c b", "　 z", "<|endoftext|> q", "a b  <|endoftext|>  c<|endoftext|><|endoftext|>", "ä€𝄞 " * 50, "word " * 3000]


def test_ids_equal_the_tokenizer_library():
    library = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, "rb") as file:
        ids, ends = bpe.BytePairEncoder(file.read()).encode(pa.array(ODD_TEXTS), 0)
    for text, own in zip(ODD_TEXTS, np.split(ids, ends[:-1])):
        assert own.tolist() == library.encode(text or "", add_special_tokens=False).ids + [0]


def test_packing_places_every_token_once(texts):
    library = Tokenizer.from_file(VOCABULARY)
    pieces = packing.pack_documents(texts(ODD_TEXTS * 3), VOCABULARY, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc, text in enumerate(ODD_TEXTS * 3):
        ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + p.length].tobytes()))
            at += p.length
        assert at == len(ids)
    for parts in by_sequence.values():
        filled = 0
        for offset, length in sorted(parts):
            assert offset == filled
            filled += length
        assert filled <= 64 and filled & (filled - 1) == 0


def test_best_fill_is_found():
    rests = packing.Remainders(np.array([50, 40, 33, 33, 7]), np.zeros(5, np.int64))
    assert sorted(length for _, _, length in rests.fill(99)) == [7, 40, 50]


def test_main_text_without_article_markup():
    page = """<body><header><h2>Site</h2></header><ul><li><a href=x>Home</a><li><a href=y>News</a></ul><div id=content><h1>T &amp; x</h1>
    <p>Some text that\n goes on for a while.</p><script>if (a < b) "</p>"</script><p>Short.</p></div><div class="sidebar">Beside</div>
    <div class='comments'><p>A reader's rather long comment stands here.</p></div><footer>End</footer>"""
    assert pages.main_text(page) == "T & x\nSome text that goes on for a while.\nShort."
    assert [pages.main_text(p) for p in (None, "", "<nav>x</nav>", "<p>a<br>b", "plain")] == ["", "", "", "a b", "plain"]


def test_comments_go_and_sections_with_telling_names_stay():
    """Pages are made up for the test."""
    comment = "<article><p>A reader's quite long comment.</p></article>"
    story = "<p>The first paragraph of a long enough story.</p><section class='social-history'><p>On social history.</p></section>"
    want = "The first paragraph of a long enough story.\nOn social history."
    assert pages.main_text(f"<main><article>{story}{comment}</article></main>") == want
    assert pages.main_text(f"<main><div class=has-sidebar>{story}</div><article class='comment user-comment'><p>{'Comment ' * 9}</p></article></main>") == want
    assert pages.main_text(f"<div>{story}<div class='ad-slot top'>Buy</div><p>End.</p></div><div id=site-footer>Imprint</div><p>(c)</p>") == want + "\nEnd."


def test_passages_equal_a_plain_search():
    """Lines belong together if fewer blank ones than a window lie between them."""
    random = np.random.default_rng(4)
    for _ in range(300):
        length = random.integers(0, 60, random.integers(1, 40)) * (random.random() < random.random(40)[0])
        length = length * (random.random(len(length)) < 0.4)
        groups = []
        for i in np.flatnonzero(length).tolist():
            if groups and i - groups[-1][-1] <= pages.WINDOW:
                groups[-1].append(i)
            else:
                groups.append([i])
        heights = [max(sum(length[j : j + pages.WINDOW]) for j in range(g[0], g[-1] + 1)) for g in groups]
        highest = max([sum(length[j : j + pages.WINDOW]) for j in range(len(length))])
        want = [(g[0], g[-1] + 1) for g, h in zip(groups, heights) if 4 * h >= highest]
        found = [(a + int(np.argmax(length[a:b] > 0)), b) for a, b in pages.passages(length)]  # without blank lines before
        assert not length.any() or found == want


def test_preferences_share_the_longest_prefix(spark):
    kind = "conv_id long, turn int, role string, text string, prompt string"
    rows = [(1, 0, "user", "hi", "x"), (1, 0, "user", "hi", "x"), (1, 1, "assistant", "yes", "x"), (2, 0, "user", None, "x"), (3, None, None, "q", "x")]
    other = [(1, 0, "user", "hi", "x"), (1, 1, "assistant", "no", "x"), (2, 0, "user", None, "x")]
    found = {r.conv_id: r for r in preferences.format_preferences(spark.createDataFrame(rows, kind), spark.createDataFrame(other, kind)).collect()}
    assert (found[1].prompt, found[1].chosen, found[1].rejected) == ("<|user|>\nhi<|end|>\n", "<|assistant|>\nyes<|end|>\n", "<|assistant|>\nno<|end|>\n")
    assert [(m.text, m.trained) for m in found[1].chosen_mask] == [("<|assistant|>\n", False), ("yes<|end|>\n", True)]
    assert (found[2].prompt_turns, found[2].chosen, found[2].rejected) == (1, "", "")
    assert (found[3].prompt, found[3].chosen, found[3].rejected) == ("", "<|user|>\nq<|end|>\n", "")


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    rows = [(1, "Kala muna tiri soka.", "aa", None, 20), (2, "kala muna tiri soka.", None, None, 20), (3, "12", "aa", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, small_dir), "test")
    assert [tuple(r) for r in docs.collect()] == [(1, "Kala muna tiri soka.", "aa", None, 20)]
    pieces = corpus_pipeline.packed(spark, docs, small_dir).collect()
    assert {p.doc_id for p in pieces} == {1} and sum(p.length for p in pieces) == pieces[0].doc_tokens
    assert corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count() > 100


def test_one_of_repeated_rows_passes_the_pipeline(spark, small_dir):
    """Rows repeated with their id, or without any, must not remove each other. Texts are made up for the test."""
    import corpus_pipeline

    long_text = " ".join(f"word{i}" for i in range(200))
    rows = [(1, long_text), (1, long_text), (None, long_text + " end"), (None, long_text + " end"), (2, "short one"), (3, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'aa' lang", "'x' source", "0L n_chars")
    kept = corpus_pipeline.one_of_each(spark, docs, small_dir).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, long_text), (None, long_text + " end"), (2, "short one"), (3, None)], key=str)
