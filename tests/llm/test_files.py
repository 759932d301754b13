"""Token ids, token files, packing, archives and page text: exact round trips."""

import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm import archives, main_text, packing, token_files, tokens
from cinerank.llm.jobs import word_tokenizer

TEXTS = [  # made up, to meet every way the tokenizer is called
    "Plain words, again plain words.", "", None, "é É́a İstanbul ΑΣ.", "it's 'tis 12.5%, a&&&", "<|endoftext|> x", "a\x00b\x1fc", "x" * 500, "words " * 3000, "🙂 漢字!",
]


@pytest.fixture(scope="module")
def ids(spark):
    rows = spark.createDataFrame([(3 * k, text, 1) for k, text in enumerate(TEXTS)], "doc_id long, text string, ids int")
    return tokens.tokenize(rows, word_tokenizer()).cache()


def values(data) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_ids_equal_the_tokenizers(ids):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {row.doc_id: values(row.ids) for row in ids.collect()}
    assert got == {3 * k: plain.encode(text or "", add_special_tokens=False).ids + [2] for k, text in enumerate(TEXTS)}


def test_token_files_round_trip(ids, scratch):
    token_files.write(ids, f"{scratch}/files")
    start = 0
    read = {row.doc_id: row for row in token_files.read(ids.sparkSession, f"{scratch}/files").collect()}
    for row in ids.orderBy("doc_id").collect():
        assert read[row.doc_id].ids == row.ids and read[row.doc_id].start == start
        start += len(values(row.ids))
    token_files.write(ids.limit(0), f"{scratch}/none")
    assert token_files.read(ids.sparkSession, f"{scratch}/none").count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=200), st.lists(st.integers(0, 10**6), max_size=1500))
def test_codes_decode(counts, picks):
    counts = np.array(counts)
    lengths = token_files.code_lengths(counts)
    used = np.flatnonzero(counts)
    assert lengths.max() <= token_files.MAX_BITS and sum(2.0 ** -lengths[used].astype(float)) <= 1
    text = used[np.array(picks, int) % len(used)] if len(used) else np.zeros(0, int)
    bits, checkpoints = token_files.encode(text, token_files.canonical_codes(lengths), lengths)
    assert token_files.decode([(bits, checkpoints, len(text))], token_files.decoding_table(lengths))[0].tolist() == text.tolist()


def test_packing_keeps_every_limit(ids):
    rows = ids.withColumn("n_loss", F.when(F.col("doc_id") % 2 == 0, F.lit(4)))
    whole = {row.doc_id: values(row.ids) for row in ids.collect()}
    loss = {doc_id: 4 if doc_id % 2 == 0 else len(found) for doc_id, found in whole.items()}
    pieces = packing.pack(rows, max_tokens=64, max_segments=3, max_loss=40).collect()
    sequences: dict = {}
    for row in pieces:
        sequences.setdefault(row.sequence_id, []).append(row)
    for doc_id, found in whole.items():
        mine = sorted((row.start, values(row.ids)) for row in pieces if row.doc_id == doc_id)
        assert sum((part for _, part in mine), []) == found
    for rows in sequences.values():
        at = bearing = 0
        for row in sorted(rows, key=lambda row: row.offset):
            assert row.offset == at
            at += (n := len(values(row.ids)))
            bearing += max(0, row.start + n - max(row.start, len(whole[row.doc_id]) - min(loss[row.doc_id], len(whole[row.doc_id]))))
        assert at <= 64 and len(rows) <= 3 and bearing <= 40


def test_archive_round_trip(spark, scratch):
    long = "<p>é</p>" * 20
    rows = [(4, "http://b.a.com/x?q=1#z", long), (1, "http://a.com/x", long), (3, None, None), (5, "http://[bad", "short"), (6, "http://a.com/x", "short"), (7, "http://a.com/x", "\0\r\n\r\n" * 40)]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, digest string")
    archives.write_archive(pages, scratch)
    archives.build_index(spark, scratch)
    got = {row.page_id: (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) for row in archives.read_captures(spark, scratch).collect()}
    want = {}
    for page_id, _, html in rows:
        data = (html or "").encode()
        want[page_id] = (len(data), hashlib.sha256(data).hexdigest(), "revisit" if page_id == 4 else "response", 1 if page_id == 4 else None)
    assert got == want
    found = {capture["page_id"]: payload.decode() for capture, payload in archives.look_up(spark, scratch, "http://A.com/x")}
    assert found == {1: long, 6: "short", 7: rows[-1][2]} and archives.look_up(spark, scratch, "http://none.org/") == []


@pytest.mark.parametrize("page,text", [
    ("", ""), ("plain &amp; text", "plain & text"),
    ("<nav>Menu</nav><article><h1>Title</h1><p>One <b>bo</b>ld<br>two</p><aside>no</aside></article><footer>f</footer>", "Title One bold two"),
    ("<main><p>Text<script>var t='</p>';</script></p><div class='comments'><p>reader</p></div></main>", "Text"),
    ("<div class='cookie-notice'>We use cookies</div><p>" + "It was the best of the days for all of us. " * 6 + "</p><p><a>Next page</a></p>", ("It was the best of the days for all of us. " * 6).strip()),
])
def test_main_text(page, text):  # made-up pages
    assert main_text.main_text(page) == text


def test_main_text_inside_elements_named_as_something_else():  # made-up pages
    body = "<p>This is the story of a man who was at the sea with all of his friends, and of what they had to do there.</p>" * 3
    text = " ".join([body[3 : body.index("</p>")]] * 3)
    menu = "<div class='sidebar'><a href='/'>Home</a> <a href='/b'>All of the news</a></div>"
    comments = f"<div id='comments' class='comments-area'><article class='comment-body'>{body * 3}</article></div>"
    for page in (
        f"<div class='content-sidebar-wrap'><article>{body}</article>{menu}</div>{comments}",
        f"{menu}<article class='post has-comments'>{body}</article>{comments}",
        f"{menu}<form action='/'><div>{body}</div>{menu}</form>",
        f"<div class='search-page'><div class='widget-area'>{body}</div></div>{menu}",
        f"<div>{body}</div>{menu}<form><label>Search all of the pages</label></form>",
        f"<article>{body}</article>{comments}",
    ):
        assert main_text.main_text(f"<html><body>{page}</body></html>") == text, page


def test_passes_find_the_article_without_its_markup(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet").select("html").dropna().collect()
    texts = [(main_text.main_text(html), main_text.main_text(re.sub(r"(</?)article\b", r"\1div", html))) for html, in pages]
    assert sum(marked == plain for marked, plain in texts) >= 0.98 * len(texts) > 0


def test_undecided_blocks_follow_their_neighbours():  # a made-up page
    prose = "<p>This is the story of a man who was at the sea with all of his friends, and of what they had to do there.</p>"
    menu = "<div><a href='/a'>Sea</a></div><div><a href='/b'>Ships</a></div><div>Tools</div><div><a href='/c'>Harbours</a></div>"
    page = f"{menu}<h2>At sea</h2>{prose}<div>Wind rose.</div><div><a href='/map'>Map</a></div>{prose}<div>It calmed.</div>{menu}<h2>More</h2><div>Acme 2020</div>"
    text = prose[3:-4]
    assert main_text.main_text(page) == f"At sea {text} Wind rose. Map {text} It calmed."


def test_main_text_of_null_pages(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>a", "x")], "page_id long, url string, html string, text string")
    assert sorted(row.text for row in main_text.extract(pages).collect()) == ["", "a"]
