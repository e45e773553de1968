"""Main text of made-up pages: by markup, by the site's style tree, and from broken HTML."""

import time

import pytest

from tidewater.llm.site_style import Page, main_text, page_nodes

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/">Menu</a></ul></nav><div class="cookie-notice">Accept</div>
<article><header><h1>Title &amp; more</h1></header><p><b>Bold<br><p>Two\n  words&nbsp;here <a href="x>y">link</a>.</p><ul><li>one<li>two</ul>
<aside>Also read</aside><form>Mail <input></form><div class="comments"><p>First!</p></div><!-- <p>no</p> --></article>
<div id="sidebar">Side</div><footer>&copy;</footer></body></html>"""


def test_article_without_furniture():
    assert Page().read(PAGE).text() == "Title & more\nBold\nTwo words here link.\none\ntwo"


def test_broken_markup():
    assert Page().read("").text() == ""
    assert Page().read("no markup at all").text() == "no markup at all"
    assert Page().read("<article><p>open <b>bold <p>next</article> after").text() == "open bold\nnext"
    assert Page().read("a < b <p>c</div></p>d<script>x").text() == "a < b\nc\nd"
    assert Page().read("<p>" + "<div>" * 3000 + "deep").text() == "deep"


def test_stray_quotes():
    assert Page().read("""<p class="a"">First words</p>""").text() == "First words"
    assert Page().read("<p data-x=it's>First</p><p>Second it's</p><p>Third</p>").text() == "First\nSecond it's\nThird"
    assert Page().read("<p class = 'a>b' id=>one</p><p title=\"never closed>two</p>").text() == "one\ntwo"


@pytest.mark.parametrize("page", ["<a " * 350_000, "<a b='>' " * 110_000, "<!" * 500_000, "<b>" * 50_000 + "x", "<i><p>" * 50_000 + "</section>" * 50_000,
                                  "<div>" * 50_000 + "</section>" * 50_000, "</title" * 100_000 + "<title>" * 100_000])
def test_broken_pages_take_linear_time(page):
    begin = time.process_time()
    assert list(page_nodes("<p>x</p>" + page))
    assert time.process_time() - begin < 3


def test_reader_comments_go():
    page = "<article><p>a</p><div class='reader-comments'><p>b</div><div class='user-reviews'>c</div><div class='with-comments'><p>d</div></article>"
    assert Page().read(page).text() == "a\nd"


def test_names_that_only_mention_furniture():
    text = lambda page: Page().read(page).text()
    assert text("<div class='layout has-sidebar'><article class='post category-social'><h1 class='entry-header'>T</h1><p>a</article></div>") == "T\na"
    assert text("<div class='layout has-sidebar'><h1 class='header'>T</h1><p>a</div><div class='left-sidebar'>b</div>") == "T\na"
    assert text("<div class='sidebar'>x<article class='sponsored'><p>a</article></div>") == "a"
    assert text("<article><p>a</article><div class='comments-area'><article class='comment'>b</article></div><div class='site-header'>c</div>") == "a"


def test_repeated_branches_are_dropped_by_their_low_entropy(spark):
    """Plain divs without telling names: only the site's other pages show which are furniture."""
    page = lambda i: f"<body><div class='q1'>Welcome to our site</div><div class='q2'>Text number {i} with its own words</div></body>"
    rows = [(i, f"http://site.example/{i}", page(i), "x") for i in range(20)]
    rows += [(100, "http://other.example/", page(100), None), (101, None, page(101), None), (102, "no url", None, None), (103, "http://site.example/", "", "")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert all(got[i] == f"Text number {i} with its own words" for i in range(20))
    assert got[100] == "Welcome to our site\nText number 100 with its own words"
    assert got[101].startswith("Welcome") and got[102] == got[103] == ""


def test_copies_of_a_page_are_no_furniture(spark):
    page = lambda i: f"<body><div class='q1'>Welcome to our site</div><div class='q2'>Text number {i} with its own words</div></body>"
    rows = [(i, f"http://site.example/{i}", page(max(i, 90))) for i in range(100)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text number {max(i, 90)} with its own words" for i in range(100)}


def test_no_pages(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
