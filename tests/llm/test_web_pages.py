"""Archiving and text extraction of web pages."""

import hashlib
import time

import pytest

from reviewlens.llm import content_archive, page_wrappers


@pytest.fixture(scope="module")
def pages(spark):
    # Made-up pages for the test.
    long = "<html><body><article><p>" + "same text " * 20 + "</p></article></body></html>"
    rows = [(4, "http://a.example/1", long), (2, "http://a.example/2", long), (9, None, long), (5, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", ""), (None, "u", long)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_archive_stores_each_payload_once_and_rebuilds_all(spark, pages, tmp_path):
    folder = str(tmp_path / "archive")
    content_archive.write_archive(pages, folder)
    assert spark.read.parquet(f"{folder}/payloads").count() == 3
    index = {r.page_id: r for r in content_archive.record_index(spark, folder).collect()}
    source = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert {i: (r.payload_digest, r.payload_bytes) for i, r in index.items()} == {i: (hashlib.sha256(p).hexdigest(), len(p)) for i, p in source.items()}
    assert {i: r.refers_to for i, r in index.items() if r.record_type == "revisit"} == {4: 2, 9: 2}
    for record in content_archive.read_records(spark, folder).collect():
        head, _, block = bytes(record.record).partition(b"\r\n\r\n")
        assert bytes(record.payload) == source[record.page_id]
        assert block == (b"" if index[record.page_id].record_type == "revisit" else source[record.page_id]) + b"\r\n\r\n"
        assert f"Content-Length: {len(block) - 4}".encode() in head


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = """<html><head><title>T</title><script>var t = "</p>";</script></head><body><nav><a href=/>Menu</a></nav>
      <div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First
      <b>bold</b> text<br>goes on<p>Second<div class="ad">Buy</div><ul><li>one<li>two</ul><section id="comments"><p>Nice!</p></section>
      <form>Send</form></article><aside>More</aside><footer>&copy; us</footer></body></html>"""
    assert page_wrappers.main_text(page) == "Head & line\nFirst bold text goes on\nSecond\none\ntwo"


@pytest.mark.parametrize(("page", "text"), [
    ('<body class="right-sidebar"><article>Story</article></body>', "Story"),
    ('<div class="content has-sidebar"><div class="sidebar">Links</div><article>Story</article></div>', "Story"),
    ('<form><div class="no-header"><div class="menu-open"><article class="comments-open">Story</article></div></div></form>', "Story"),
    ('<main class="has-sidebar"><h1>Head</h1><div class="has-sidebar"><article>The story</article><p class="ad">Buy</p></div></main>', "Head\nThe story"),
    ('<div class="has-sidebar"><article>Story</article></div><section id="comments"><article>Nice</article></section>', "Story"),
    ('<article>Story<section id="comments"><article>A long comment</article></section></article>', "Story"),
    ('<div>A story without a mark</div><section id="comments"><article>Nice</article></section>', "A story without a mark"),
])
def test_names_of_layout_do_not_hide_the_article(page, text):
    assert page_wrappers.main_text(page) == text


def test_wrapper_tells_template_from_text(spark):
    rows = [(i, "http://h.example/x", f"<body><div>About this site</div><div class=x><p>Story {i}</p><p>More {i}</p></div>{'<i>extra</i>' * (i % 2)}</body>") for i in range(6)]
    pages = spark.createDataFrame([*rows, (9, "http://other.example", None), (10, None, "<p>alone")], "page_id long, url string, html string").repartition(4)
    got = {r.page_id: r.text for r in page_wrappers.extract_text(pages).collect()}
    assert got[2] == "Story 2\nMore 2" and got[9] == "" and got[10] == "alone"
    assert page_wrappers.extract_text(pages.limit(0)).isEmpty()


def texts(spark, pages, host="http://h.example/"):
    rows = spark.createDataFrame([(i, f"{host}{i}", page) for i, page in enumerate(pages)], "page_id long, url string, html string").repartition(3)
    return [r.text for r in page_wrappers.extract_text(rows).orderBy("page_id").collect()]


def test_template_next_to_text_in_a_like_element(spark):
    pages = [f"<div>About us</div><h1>Head {i}</h1><ul><li>Tag {i}</ul><hr><div>Story <b>number</b> {i}</div>" for i in range(8)]
    expected = [f"Head {i}\nTag {i}\nStory number {i}" for i in range(8)]
    assert texts(spark, pages) == expected
    assert texts(spark, [*pages, pages[0].replace("<div>About us</div>", "")]) == [*expected, expected[0]]


def test_copies_of_a_page_make_no_template(spark):
    names = ["ant", "bee", "cat", "dog", "eel", "ant", "ant", "ant"]
    pages = [f"<p>Site</p><h1>The {name}</h1><div class='post {name}'>Story of {name}</div>" for name in names]
    assert texts(spark, pages) == [f"The {name}\nStory of {name}" for name in names]


def test_every_page_of_a_host_counts_for_its_template(spark):
    # Made-up pages: each slot repeats its line on 66 or on 54 of 120 pages, and has a text of its own on the others.
    slots = ["ant", "bee", "cat", "dog", "eel", "fox", "gnu", "hen", "ibis", "jay"]

    def line(i, k):
        return f"Line {slots[k]}" if (i * 7 + k * 31) % 120 < (66, 54)[k % 2] else f"Own {slots[k]} {i}"

    pages = ["".join(f"<div class={name}>{line(i, k)}</div>" for k, name in enumerate(slots)) + f"<h1>Head {i}</h1>" for i in range(120)]
    expected = ["\n".join([*(line(i, k) for k in range(10) if k % 2 or line(i, k).startswith("Own")), f"Head {i}"]) for i in range(120)]
    assert texts(spark, pages) == expected


NAMED = ("ant", "bee", "cat", "dog", "eel")


def test_repeated_texts_of_articles_stay_unless_a_name_hints_at_a_notice(spark):
    pages = [f"<nav>Menu</nav><article id='{name}'><h1>The {name}</h1><h2>Ingredients</h2><p>Flour and {name}</p><p>Serves four.</p>"
             f"<div class='newsletter-hint'>Join <b>us</b></div><div class='share-price'>Up by {name}</div></article>" for name in NAMED]
    assert texts(spark, pages) == [f"The {name}\nIngredients\nFlour and {name}\nServes four.\nUp by {name}" for name in NAMED]


@pytest.mark.parametrize(("name", "kept"), [
    ("ad", False), ("post ad-slot-3", False), ("comment-list", False), ("cookie-notice", False), ("section-comments", False), ("social_share", False),
    ("share-price", True), ("related-work", True), ("upload", True), ("menu-of-the-day", True), ("notice-period rules", True),
])
def test_whole_names_mark_elements_within_articles(name, kept):
    assert page_wrappers.main_text(f"<article><p>Story</p><div class='{name}'>Part</div></article>") == ("Story\nPart" if kept else "Story")


@pytest.mark.parametrize("piece", ["<a ", "<a x='>' ", '<a ="', "<!", "<p", "</p ", "<!-- ", "<script "])
def test_time_grows_with_the_length_of_unclosed_tags(piece):
    start = time.process_time()
    assert page_wrappers.main_text("<article>Story" + piece * 100_000).startswith("Story")
    assert time.process_time() - start < 5


def test_deep_nesting_and_loose_apostrophes_keep_the_article():
    deep = "<article>" + "<div><b>" * 5000 + "<p>Deep inside.</p>" + "</b></div>" * 5000 + "<p>After it.</p></article><footer>Not this</footer>"
    assert page_wrappers.main_text(deep).split("\n") == ["Deep inside.", "After it."]
    loose = "<article data-x=don't class=\"a > b\"><p title='1 > 0'>It's kept.</p><p>So is this, isn't it?</p></article>"
    assert page_wrappers.main_text(loose) == "It's kept.\nSo is this, isn't it?"
