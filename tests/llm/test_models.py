"""Tokens, vectors, pages, addresses and learned quality."""

import math
import os
import re
import time
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from pyspark.sql import functions as F

from refinery.llm import compression_quality, jobs, main_text, pieces, url_filter, vector_search


@pytest.fixture(scope="module")
def model():
    return jobs.read_model()


#: Made up for the tests.
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "Hello wörld ▁ tab\tline\n\x00 漢字", "x" * 700, "the cat " * 200,
    "".join(chr(97 + k * k % 26) + " " * (k % 7 == 0) for k in range(2000)), "▁▁ ▁" * 50, "漢字かな交じり文" * 60,
]


@pytest.mark.parametrize("chunk, fan_in", [(64, 2), (333, 256), (1 << 15, 256)])
def test_chunks_get_the_ids_of_the_whole_text(spark, model, monkeypatch, chunk, fan_in):
    monkeypatch.setattr(pieces, "FAN_IN", fan_in)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id int, text string, ids string")
    found = pieces.decode(pieces.encode(docs, model, chunk=chunk), model, result="decoded").collect()
    assert len(found) == len(TEXTS)
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.Vocabulary(model)
    for r in found:
        assert r.decoded == (r.text or "")
        if "▁" in (r.text or ""):  # the library takes a written "▁" for a space
            assert r.ids == vocabulary.encode([" " + r.text])[0]
        else:
            assert r.ids == library.encode(r.text or "")


def test_ids_come_as_arrays(model):
    vocabulary = pieces.Vocabulary(model)
    texts = [" " + t for t in TEXTS if t]
    arrays = vocabulary.encode_arrays(texts)
    assert all(a.dtype == np.int32 for a in arrays)
    assert [a.tolist() for a in arrays] == vocabulary.encode(texts)
    assert vocabulary.processor.decode(arrays) == texts


@pytest.mark.parametrize("chunk", [64, 700, 1 << 15])
def test_document_ids_are_those_of_the_library(spark, model, data_root, chunk):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for r in pieces.encode(docs, model, chunk=chunk).collect():
        assert r.ids == library.encode(r.text or "")


def scored_model(scores):
    """A model of scored pieces, written as the library reads it."""
    field = lambda number, kind, data: bytes([number << 3 | kind]) + data
    sized = lambda number, data: field(number, 2, bytes([len(data)]) + data)
    entry = lambda piece, score, kind: sized(1, sized(1, piece.encode()) + field(2, 5, np.float32(score).tobytes()) + field(3, 0, bytes([kind])))
    entries = [entry("<unk>", 0, 2), *(entry(p, s, 1) for p, s in scores.items())]
    return b"".join(entries) + sized(2, field(3, 0, b"\x01")) + sized(3, sized(1, b"identity") + field(4, 0, b"\x00"))


def test_scored_pieces_reach_the_best_total(spark):
    scores = {"▁": -2.125, "a": -3.25, "b": -3.5, "ab": -4.75, "ba": -5.0, "aba": -6.5, "▁a": -4.0, "bab": -7.0625, "abba": -8.03125}
    model = scored_model(scores)
    texts = ["".join("ab "[(k * k * j + k // 3) % (2 + j % 2)] for k in range(300)) for j in range(1, 9)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    worth = lambda ids: sum(scores[library.id_to_piece(k)] for k in ids)
    for r in pieces.encode(spark.createDataFrame([(t,) for t in texts], "text string"), model, chunk=10).collect():
        assert worth(r.ids) == worth(library.encode(r.text)) and "".join(map(library.id_to_piece, r.ids)) == "▁" + r.text.replace(" ", "▁")


def test_every_document_is_restored(spark, sf001):
    assert jobs.document_pieces(spark, sf001).where("NOT restored").isEmpty()


def brute_nearest(vectors, queries, k=5):
    out = []
    for q, a in queries:
        scores = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q)[:k]
        out += [(q, rank, v, -s) for rank, (s, v) in enumerate(scores, 1)]
    return out


def test_nearest_vectors(spark, data_root):
    for name in ("sf0.001", "odd"):
        rows = spark.read.parquet(f"{data_root}/{name}/embeddings.parquet").select("vec_id", "embedding").collect()
        good = [(v, [math.floor(256 * x) for x in e]) for v, e in rows if e is not None and all(x is not None and math.isfinite(x) for x in e)]
        found = jobs.nearest_vectors(spark, f"{data_root}/{name}")
        assert sorted(map(tuple, found.collect())) == sorted(brute_nearest(good, [g for g in good if g[0] % 50 == 0]))


def test_small_blocks_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(k, [int(x) for x in rng.integers(-9, 9, 4)]) for k in range(300)] + [(k, [5, 5, 5, 5]) for k in range(300, 420)]
    rows += [(500, [1]), (501, [10**9] * 4)]
    data = spark.createDataFrame([*rows, (None, [1, 2]), (502, None)], "vec_id long, vector array<long>")
    found = vector_search.nearest(data, data.where("vec_id % 7 = 0"), k=3, pivots=9, block_rows=16)
    assert sorted(map(tuple, found.collect())) == sorted(brute_nearest(rows, [r for r in rows if r[0] % 7 == 0], 3))
    assert vector_search.nearest(data.limit(0), data, k=3).collect() == []


def test_scaled_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.001],), ([nan],), ([inf, 1.0],), ([None, 1.0],), (None,), ([],)]
    data = spark.createDataFrame(rows, "e array<float>").select(vector_search.scaled(F.col("e"), 256).alias("v"))
    assert [r.v for r in data.collect()] == [[128, -1], None, None, None, None, None]


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var a="<p>no</p>";</script></head><body>
<header><a href="/">Site name</a></header><nav><ul><li><a href="/a">No</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this site better for you and for everybody else.</div>
<main><article><header><h1>Ti<b>tle</b> &amp;&#32;more</h1></header><!-- no --><p>First <a href="/x">linked</a>
 words.<br>Next<p>Short.<aside>No</aside><div class="ad">Buy this now</div><ul><li>one<li>two</ul>
<section id="comments"><article><p>I liked reading this very long and thoughtful text, thank you so much.</p></article></section></article></main>
<form><label>Name</label><textarea>No</textarea></form><div class="sidebar"><p>About us and all that we do.</p></div><footer>&copy; No</footer></body>"""


def test_main_text_leaves_the_surroundings_out():
    assert main_text.main_text(PAGE) == "Title & more First linked words. Next Short. one two"
    assert [main_text.main_text(x) for x in (None, "", "<p", "<script>x")] == ["", "", "", ""]
    assert main_text.main_text("just a few plain words") == "just a few plain words"


@pytest.mark.parametrize("page, text", [
    ('<article><p>One.</p><p class="promo">Buy now</p><p>Two.</p><h2>Three</h2><div>Four</div></article>', "One. Two. Three Four"),
    ("<article><p title=it's>Don't stop</p><p>here</article>", "Don't stop here"),
    ('<article><p class="a"">Hello</p></article>', "Hello"),
    ('<article><div class="story-form">A sonnet</div><p class="share-price">Up 3</p><div class="ad-slot">Buy</div></article>', "A sonnet Up 3"),
    ("<article><ul><li class=promo>Buy<li>One<li>Two</ul><table><tr><td class=ad>x<td>y<tr><td>z</table>End</article>", "One Two y z End"),
    ("<div>Buy this today.</div><article><p>Short.</p></article><div>All rights reserved.</div>", "Short."),
])
def test_articles_are_kept_whole(page, text):
    assert main_text.main_text(page) == text


def test_stray_tags_take_linear_time():
    start = time.time()
    main_text.main_text("<div>" * 100_000 + "</section>" * 100_000 + "<p title='" + "x='" * 50_000)
    assert time.time() - start < 20


def test_class_names_are_one_measure_among_several(data_root):
    """On pages without class and id attributes the same text is found."""
    names = re.compile(r"""\s(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
    pages = pq.read_table(os.path.join(data_root, "sf0.001", "pages.parquet"))["html"].to_pylist()
    same = [main_text.main_text(names.sub("", page)) == main_text.main_text(page) for page in pages if page]
    assert np.mean(same) > 0.95


def test_unmarked_page_by_words_and_links():
    links = "".join(f"<div><a href='/{k}'>Item {k}</a></div>" for k in range(6))
    prose = "<div>" + "many words of plain prose that go on for a while " * 4 + "</div>"
    assert main_text.main_text(links + prose * 2 + links) == " ".join(["many words of plain prose that go on for a while"] * 8)


def test_page_main_text(spark, data_root):
    for name in ("sf0.001", "odd"):
        found = jobs.page_main_text(spark, f"{data_root}/{name}")
        assert found.count() == spark.read.parquet(f"{data_root}/{name}/pages.parquet").count()
        assert found.where("text IS NULL OR n_chars <> length(text)").isEmpty()


def test_rules_decide_addresses(spark):
    cases = [
        ("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"), ("http://a.net/x", "a.net", "/x", "net/", "block"),
        ("x://example.com/de/", "example.com", "/de/", "example.com/de/", "block"), ("http://badexample.com/de/1", "badexample.com", "/de/1", None, "allow"),
        ("http://w.org/fr/1://y", "w.org", "/fr/1://y", "org/fr/", "allow"), ("nothing", "", "", None, "allow"), (None, "", "", None, "allow"), ("http://b.net", "b.net", "", None, None),
    ]
    pages = spark.createDataFrame([(k, c[0], None, "x") for k, c in enumerate(cases)], "page_id int, url string, html string, host string")
    found = url_filter.judge_urls(pages, jobs.URL_RULES).orderBy("page_id").collect()
    for r, (_, host, path, rule, verdict) in zip(found, cases, strict=True):
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)
    assert url_filter.judge_urls(pages.limit(0), jobs.URL_RULES).collect() == []


def test_distrust_reaches_hosts_that_link_to_blocked_ones(spark):
    link = lambda *hosts: "".join(f'<a class=x href="https://{h}/y">z</a>' for h in hosts)
    pages = [(1, "http://farm.io/1", link("bad.biz")), (2, "http://bad.biz/1", link("bad.biz")), (3, "http://good.io/", link("fine.io")), (4, "http://fine.io/", None)]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), [("block", "biz/"), ("allow", "good.io/")])
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow"}


def test_distrust_follows_long_chains(spark):
    """Each of 14 hosts has a fifth of its pages blocked and links to the next one."""
    pages = [(20 * h + k, f"http://h{h}.io/{'bad' if k == 0 else 'ok'}", f'<a href="http://h{h + 1}.io/">x</a>') for h in range(14) for k in range(5)]
    pages.append((999, "http://h14.io/bad", None))
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), [("block", "io/bad")])
    assert {r.verdict for r in found.collect()} == {"block"}


def test_only_named_domains_pass_distrust_and_none_comes_back(spark):
    pages = [(k, f"http://blog.shop.example.com/{'de' if k < 2 else 'en'}/{k}", None) for k in range(10)]
    # The domain above the first one is named two labels up; the one between is not.
    pages += [(k, f"http://a.b.bad.example.org/{'x' if k < 18 else 'y'}", None) for k in range(10, 20)] + [(20, "http://bad.example.org/y", None)]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), [("block", "com/de/"), ("block", "org/x")])
    assert {r.page_id for r in found.collect() if r.verdict == "block"} == {0, 1, *range(10, 21)}


@pytest.mark.parametrize("name", ["farm{}.io", "a{}.farm.example.io"])
def test_many_linking_hosts_are_all_distrusted(spark, name):
    pages = [(k, f"http://{name.format(k)}/", '<a href="http://bad.biz/">x</a>') for k in range(30)]
    pages += [(30, "http://bad.biz/", None), (31, "http://farm.example.io/", None), (32, "http://press.io/", '<a href="//bad.biz"></a><a href="//b.io"></a><a href="//c.io"></a>')]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string, html string"), [("block", "biz/")])
    assert {r.page_id for r in found.collect() if r.verdict == "allow"} - {31} == {32}


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = jobs.document_quality(spark, folder)
    assert found.where("score IS NULL OR NOT score BETWEEN 0 AND 1").isEmpty()
    marked = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out AND quality IS NOT NULL").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in marked)
    right = {y: np.mean([r.predicted == y for r in marked if r.quality == y]) for y in (0, 1)}
    assert right[1] > 0.95 and right[0] > 0.85


def test_quality_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (None, "a b", 0)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    for some in (labels, labels.limit(0)):
        scores = [r.score for r in compression_quality.add_score(docs, compression_quality.train(docs, some)).collect()]
        assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_pages_of_any_markup_are_read():
    pattern = re.compile(r"\s{2,}")
    for page in ("<<<>>>", "<p>a<!-- b", "a</p></div>b", "<div class='x>y'>ok</div>", "<p>" * 3000 + "x", "&#0;&bogus;"):
        assert not pattern.search(main_text.main_text(page))
