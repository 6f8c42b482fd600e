"""Main text of small pages (all pages are made up)."""

import pytest

from marketframe.llm import html_text
from marketframe.llm.html_text import extract_text, main_text

ARTICLE = "<h1>Title &amp; more</h1><p>First  para\n of the text, long enough.<p>Second <b>bold</b> para&nbsp;here.<br>After a break."
WANT = "Title & more\nFirst para of the text, long enough.\nSecond bold para here.\nAfter a break."
MENU = "<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>"
AROUND = (
    "<script>if (a < b) document.write('<p>no</p>')</script><style>p{}</style><!-- <p>no</p> -->"
    "<div class='site-header'>Site name</div><aside>About us, at some length indeed.</aside>"
)
BELOW = (
    "<div id='comments'><p>A reader says that this is a rather long comment, longer than the text.</p></div>"
    "<form><p>Your mail address</p><input></form><footer>&copy; us</footer>"
)


def test_article_without_page_furniture():
    for tag in ("article", "main", "div"):
        assert main_text(f"<html><head><title>T</title></head><body>{MENU}{AROUND}<{tag}>{ARTICLE}</{tag}>{BELOW}") == WANT


def test_nested_articles_keep_headings_and_lists():
    html = f"<main><header><h1>Top</h1></header><div><div><p>One text.</p><ul><li>a<li>b</ul></div></div></main>{BELOW}"
    assert main_text(html) == "Top\nOne text.\na\nb"


def test_all_sections_of_an_article_are_kept():
    long = "<p>" + "word " * 75 + "</p>"
    links = "<ul><li><a href=/a>Another page</a><li><a href=/b>One more page</a></ul>"
    for tag in ("article", "main"):
        sections = f"<section>{long * 10}</section><section>{long}</section>{links}<section><ul><li>a<li>b</ul></section>"
        lines = main_text(f"<body>{MENU}<{tag}>Lead{sections}</{tag}>{BELOW}").split("\n")
        assert lines == ["Lead", *[("word " * 75).strip()] * 11, "a", "b"]


PARAGRAPH = "<p>" + "word " * 50 + "</p>"
LINE = ("word " * 50).strip()


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_names_inside_an_article_do_not_cost_its_text(tag):
    inline = "<p>The <span class='side'>left</span> bank <em id=search>was</em> dry.</p>"
    for name in ("class='related-work'", "id=search", "class='menu'"):
        page = f"<body>{MENU}<{tag}>{PARAGRAPH * 5}{inline}<section {name}><h2>More</h2>{PARAGRAPH}</section></{tag}>{BELOW}"
        assert main_text(page).split("\n") == [LINE] * 5 + ["The left bank was dry.", "More", LINE]


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_furniture_inside_an_article_goes(tag):
    related = "<div class=related><h3>Related</h3><ul><li><a href=/a>One page</a><li><a href=/b>Another page</a></ul></div>"
    notice = "<div class=notice>We use cookies.</div>"
    comments = f"<div class='comments'>{PARAGRAPH * 9}</div><section><h3>Comments (2)</h3>{PARAGRAPH * 9}</section>"
    page = f"<body>{MENU}<{tag}>{notice}{PARAGRAPH * 5}{related}{comments}</{tag}>{BELOW}"
    assert main_text(page).split("\n") == [LINE] * 5


def test_densities_decide_about_doubtful_names(monkeypatch):
    page = f"<article><div class=notice>We use cookies.</div>{PARAGRAPH * 5}</article>"
    assert main_text(page).split("\n") == [LINE] * 5
    monkeypatch.setattr(html_text, "densities", lambda page: [1.0] * len(page.tag))
    assert main_text(page).split("\n") != [LINE] * 5


def test_paragraph_that_is_one_link_stays_in_every_section():
    link = "<p><a href=/x>The whole report is here</a></p>"
    page = f"<article><section>{PARAGRAPH * 5}</section><section>{link}</section>{link}</article>"
    assert main_text(page).split("\n") == [LINE] * 5 + ["The whole report is here"] * 2


def test_article_is_chosen_before_longer_comments_without_a_name():
    assert main_text(f"<main><article><h1>Top</h1>{PARAGRAPH}</article><div>{PARAGRAPH * 30}</div></main>") == f"Top\n{LINE}"
    assert main_text(f"<article>Only text of its own.</article><div>{PARAGRAPH * 30}</div>") == "Only text of its own."


def test_chosen_among_plain_blocks_by_density():
    links = "<div>" + "<p><a href=/x>Some other page of this site</a></p>" * 30 + "</div>"
    assert main_text(f"<body>{links}<div>{PARAGRAPH * 3}</div>{links}").split("\n") == [LINE] * 3


def test_short_and_broken_pages():
    assert main_text("<body><p>Ok") == "Ok"
    assert main_text("just text &lt;b&gt;") == "just text <b>"
    assert main_text("<article><b>A<p>B</b><p>C</article></div></p>") == "A\nB\nC"
    assert main_text("") == main_text(None) == main_text("<p> \n</p>") == ""


def test_very_long_and_deep_pages():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert main_text("<article>" + "<p>word word</p>" * 50_000).count("\n") == 49_999


def test_odd_rows(spark):
    rows = [(1, "u", f"<article>{ARTICLE}</article>", 1), (1, "u", None, 2), (None, None, "<p>x", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    found = [tuple(r) for r in extract_text(pages).collect()]
    assert sorted(found, key=str) == sorted([(1, "u", WANT), (1, "u", ""), (None, None, "x")], key=str)
    assert extract_text(pages.where("false")).count() == 0
