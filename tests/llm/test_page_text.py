"""Main text of pages: the articles of the source tables, and a made-up site without semantic tags."""

import html
import os
import re

from gavel.llm.page_text import extract_pages


def article_text(page):
    """The article of a source page, read with plain patterns that fit those pages only."""
    body = re.search(r"<article>(.*?)</article>", page or "", re.DOTALL)
    blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>", "", body[1]).replace("<br>", " ")) if body else []
    lines = [" ".join(html.unescape(b).split()) for b in blocks]
    return "\n".join(line for line in lines if line)


def test_source_pages(spark):
    for folder in ("sf0.01", "odd"):
        pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "pages.parquet"))
        source = sorted((r.page_id, r.url or "", article_text(r.html)) for r in pages.collect())
        got = extract_pages(pages).collect()
        assert sorted((r.page_id, r.url or "", r.text) for r in got) == source
        assert all(r.n_chars == len(r.text) for r in got)


def test_constant_texts_are_template(spark):
    # Pages made up for the test.
    def page(i):
        return (f"<body><div class='top'>Welcome to our site</div><div>Story {i} &amp; more<br>goes on</div>"
                f"<script>if (a < b) '<p>'</script><div id=side-menu>Menu {i}</div><p>Part {i}<p>End<div class=x>All rights reserved")
    odd = [None, "", "plain  text", "<p title='a>b'>x</p", "<div", "<!-- open <p>x", "<b>" * 5000 + "deep", "&#65;&am"]
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(6)] \
        + [(10 + i, None if i % 2 else "no url", p) for i, p in enumerate(odd)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in extract_pages(pages).collect()}
    assert got[3] == "Story 3 & more goes on\nPart 3"
    assert [got[10 + i] for i in range(len(odd))] == ["", "", "plain text", "x", "", "", "deep", "A&am"]
    assert extract_pages(pages.limit(0)).count() == 0


def extracted(spark, pages):
    rows = [(i, f"http://a.example/{i}", p) for i, p in enumerate(pages)]
    return {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def story(i, n=60):
    """Sentences made up for the test, different on every page."""
    return " ".join(f"word{(i + 1) * k * 7919 % 10007}" for k in range(1, n))


def test_a_story_beside_teaser_articles(spark):
    def page(i):
        teasers = "".join(f"<article><h2><a href=/{k}>Teaser {i * k}</a></h2><p>Short {i + k}</p></article>" for k in (3, 5))
        return f"<body><div class=text><h1>Title {i}</h1><p>{story(i)}</p><p>{story(i + 50)}</p></div><section>{teasers}</section></body>"
    got = extracted(spark, [page(i) for i in range(8)])
    assert got == {i: f"Title {i}\n{story(i)}\n{story(i + 50)}" for i in range(8)}
    # One page of its own, on a site whose stories usually stand in an article.
    usual = [f"<body><article><h1>Title {i}</h1><p>{story(i)}</p></article></body>" for i in range(8)]
    assert extracted(spark, [*usual, page(9)])[8].startswith(f"Title 9\n{story(9)}\n{story(59)}")


def test_plain_menus_and_constant_lines_in_articles(spark):
    def page(i):
        return (f"<body><p>Home</p><p>Contact</p><article><h1>Title {i}</h1><p>{story(i)}</p><p>Sign up for our letter.</p>"
                f"<p>{story(i + 50)}</p></article><p>Imprint</p></body>")
    got = extracted(spark, [page(i) for i in range(8)])
    assert got == {i: f"Title {i}\n{story(i)}\n{story(i + 50)}" for i in range(8)}


def test_copies_of_one_story_are_no_template(spark):
    same = f"<body><article><h1>Title</h1><p>{story(1)}</p><p>{story(2)}</p></article></body>"
    edited = [same.replace("word7919", f"edit{i}") for i in range(5)]
    got = extracted(spark, [same] * 20 + edited)
    assert got == {i: "\n".join(["Title", story(1), story(2)]).replace("word7919", f"edit{i - 20}" if i >= 20 else "word7919") for i in range(25)}


def test_clashing_columns_and_a_very_long_page(spark):
    long = "<body>" + "<div>" * 20_000 + "</p>" * 20_000 + f"<p>{'very long ' * 100_000}</p>"
    pages = spark.createDataFrame([(1, None, long, 5, "x"), (1, None, long, 5, "x")], "page_id long, url string, html string, constant int, main string")
    assert [(r.page_id, r.n_chars) for r in extract_pages(pages).collect()] == [(1, 999_999)] * 2
