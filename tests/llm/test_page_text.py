"""Main text of made-up pages, well formed and not."""

from __future__ import annotations

import re

from tessera.llm.page_text import main_text, page_texts

LONG = "This is a sentence of the article that is long enough to count as text on its own."


def test_marked_article():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
      <nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad 1 --><div class="ad">Buy &amp; win</div>
      <article><h1>Head&amp;line</h1><p><b>Bold\n  start<br><p>Short.</p><div class="ad">Buy <div>more</div> now</div><p>One<i>word</i> &lt;b&gt; caf&eacute;</p>
      </article><div class="comments"><p>{LONG}</p></div><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Head&line Bold start Short. Oneword <b> café"


def test_unmarked_page():
    page = f"""<body><div id=top-menu><a href=1>One</a></div><ul><li><a href=2>Two</a><li><a href=3>Three</a></ul>
      <div><h2>Title</h2><p>{LONG}</p><p>Yes.</p><p>{LONG}</p></div><form>Your name <input></form><div class="cookie-notice">{LONG}</div></body>"""
    assert main_text(page) == f"Title {LONG} Yes. {LONG}"


def test_odd_pages(spark):
    assert [main_text(h) for h in (None, "", "<p>", "plain words", "<nav>never closed", "<nav>open<article><p>In</article>")] == ["", "", "", "plain words", "", "In"]
    assert main_text("<article>" + "<p>word</p>" * 50_000) == " ".join(["word"] * 50_000)
    df = spark.createDataFrame([(1, "u", None, "x"), (1, "u", None, "x"), (2, None, "<p>a</p>", None)], "page_id int, url string, html string, text string")
    assert [tuple(r) for r in page_texts(df).orderBy("page_id").collect()] == [(1, "u", ""), (1, "u", ""), (2, None, "a")]
    assert page_texts(df.limit(0)).collect() == []


def test_sample_pages(spark, sf):
    import html

    pages = spark.read.parquet(f"{sf}/pages.parquet")
    want = {}
    for r in pages.collect():
        article = re.search(r"<article>(.*?)</article>", r.html, re.S)[1]
        want[r.page_id] = " ".join(html.unescape(re.sub(r"</?(?:p|h1|br)>", "\n", article).replace("<b>", "")).split())
    assert {r.page_id: r.text for r in page_texts(pages).collect()} == want


def test_main_text_outside_article_marks():
    teaser = "<article><h3><a href=1>Another story</a></h3><p>Read on.</p></article>"
    for rest in (f"<div class='comments'><article><p>{LONG} So true!</p></article></div>", f"<article class='comment'><p>{LONG} So true!</p></article>",
                 f"<aside><article><p>{LONG}</p></article></aside>", teaser * 3):
        assert main_text(f"<body><div><h1>Title</h1><p>{LONG}</p><p>Yes.</p></div>{rest}</body>") == f"Title {LONG} Yes."
    assert main_text(f"<div class='sidebar'>never closed<article><p>{LONG}</p></article>") == LONG


def test_wrappers_and_headings_named_like_boilerplate():
    body = f"<h1>Title</h1><p>{LONG}</p><p>Yes.</p>"
    want, menu = f"Title {LONG} Yes.", "<nav><a href=1>Menu</a></nav>"
    for page in (
        f"<div class='content no-sidebar'>{menu}<article>{body}</article></div>", f"<div id='page' class='has-sidebar'>{menu}{body}</div>",
        f"<form action='/page.aspx'>{menu}<div>{body}</div><div class='footer'>us</div></form>", f"<div class='sidebar-layout'>{menu}{body}</div>",
        f"<article><header class='entry-header'><h1>Title</h1></header><p>{LONG}</p><p>Yes.</p></article>",
        f"<article><h2 class='section-header'>Title</h2><p>{LONG}</p><p>Yes.</p></article>",
    ):
        assert main_text(f"<body>{page}<div class='comments'><p>{LONG}</p></div></body>") == want, page
    assert main_text(f"<body><div class='site-header'><h1>Shop</h1></div><p>{LONG}</p><form><p>Your name</p></form></body>") == LONG
