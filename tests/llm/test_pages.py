"""Main text of web pages: parsing rules and site templates, on made-up pages."""

import math
import re
from html import unescape

import pytest

from tillroll.llm.pages import extract_main_text, main_text, style_tree


def test_blocks_white_space_and_references():
    html = """<html><head><title>No</title><style>p{}</style></head><body><nav><ul><li>Menu</ul></nav>
    <article><h1>Head &amp;amp; line</h1><p><b>Bold  text<br><p>a &lt;b&gt;<i>c</i>\n d&nbsp;e<!-- no --><script>"</p>"</script>
    <aside>Aside</aside><div class="comments"><p>First!</p></div><p data-x="a>b">last</article>
    <div>outside</div><footer>&copy; us</footer>"""
    assert main_text(html, set()) == "Head &amp; line\n\nBold text\n\na <b>c d e\n\nlast"
    assert main_text(None, set()) == main_text("", set()) == main_text("<p>", set()) == ""
    assert main_text("plain < 3 & text", set()) == "plain < 3 & text"
    assert main_text('<div class="post">shadow <b>head</b></div><div id="sidebar">x</div>', set()) == "shadow head"


def test_branches_that_a_site_repeats_are_cut(spark):
    page = lambda i: f'<div class="top">Welcome to our site</div><div class="x1"><p>Story number {i} is new</p></div>'
    rows = [(i, f"https://News.example/{i}?x", page(i), "x") for i in range(30)]
    rows += [(100, "https://other.example/", page(100), "x"), (101, None, None, "x"), (102, "", "", "x"), (103, "bad", page(1), None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert all(got[i] == f"Story number {i} is new" for i in range(30))
    assert got[100].startswith("Welcome") and got[101] == got[102] == ""  # one page proves nothing
    assert extract_main_text(pages.limit(0)).count() == 0


def test_headings_that_many_articles_repeat_stay(spark):
    page = lambda i: f"<article><h1>Cake {i}</h1><h2>Ingredients</h2><p>{i} eggs</p><h2>Steps</h2><p>Mix for {i} minutes</p></article>"
    pages = spark.createDataFrame([(i, "https://cakes.example/", page(i)) for i in range(30)], "page_id long, url string, html string")
    for r in extract_main_text(pages).collect():
        i = r["page_id"]
        assert r["text"] == f"Cake {i}\n\nIngredients\n\n{i} eggs\n\nSteps\n\nMix for {i} minutes"


def test_names_of_single_pages_do_not_hide_a_template(spark):
    page = lambda i: f'<body class="postid-{i} slug-{"abc"[i % 3]}"><div class="top" id="t{i}">Welcome to our site</div><div class="post-{i}"><p>Story {i} is new</p></div>'
    rows = [(i, f"https://{host}.example/", page(i)) for host, n in (("nine", 9), ("ten", 10)) for i in range(n)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in found:  # nine pages prove nothing by entropy
        story = f"Story {r['page_id']} is new"
        assert r["text"] == (story if "ten" in r["url"] else f"Welcome to our site\n\n{story}")


def test_importance_is_the_entropy_over_pages(spark):
    page = lambda i: f'<div class="a">{i % 4}</div><div class="b">{i}</div><div class="c">same</div>'
    pages = spark.createDataFrame([("h", page(i)) for i in range(16)], "host string, html string")
    found = {r["path"].split("/")[-1]: (r["pages"], r["importance"]) for r in style_tree(pages).collect()}
    counts = {"div.a": [4] * 4, "div.b": [1] * 16, "div.c": [16]}
    want = {k: (16, -sum(n / 16 * math.log(n / 16) for n in c) / math.log(16)) for k, c in counts.items()}
    assert found == {k: (n, pytest.approx(v)) for k, (n, v) in want.items()}


def test_a_very_long_page_is_read_whole(spark):
    words = "word " * 300_000
    assert main_text(f"<article><p>{words}</p><p>end</p></article>", set()) == f"{words.strip()}\n\nend"


def test_names_around_an_article_do_not_cut_it(spark):
    article = '<article><h1 class="article-header">Title</h1><p>A story of some length</p></article>'
    for around in ('<body class="has-sidebar">%s', '<div id="content-with-sidebar">%s</div>', '<div class="sidebar-left">%s</div>',
                   '<form id="form1"><div class="menu">Menu</div>%s</form>', '<main class="widget">%s</main>'):
        assert main_text(around % article, set()) == "Title\n\nA story of some length"
    teaser = '<p>A story of some length</p><div class="sidebar"><article>Teaser</article></div>'
    assert main_text(teaser, set()) == "A story of some length"
    assert main_text('<div class="widget"><p>All there is</p></div>', set()) == "All there is"
    page = lambda i: f'<div class="menu">Menu</div><div class="widget"><p>Story {i}</p></div><div class="ad">Buy {i}</div><p>Note {i}</p>'
    pages = spark.createDataFrame([(i, "https://a.example/", page(i)) for i in range(20)], "page_id long, url string, html string")
    assert all(r["text"] == f"Story {r['page_id']}\n\nNote {r['page_id']}" for r in extract_main_text(pages).collect())


def test_copies_of_a_page_keep_their_article(spark):
    page = lambda story, ad: f'<div class="top">Welcome</div><div class="ad">Buy {ad}</div><div class="x1"><p>{story}</p></div>'
    rows = [(i, "https://copies.example/", page("One story", 0)) for i in range(12)]
    rows += [(100 + i, "https://most.example/", page("One story", i)) for i in range(200)]
    rows += [(1000 + i, "https://most.example/", page(f"Story number {i}", i)) for i in range(20)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert all(got[i] == "Welcome\n\nOne story" for i in range(12))  # one page proves nothing
    assert all(got[100 + i] == "One story" for i in range(200))
    assert all(got[1000 + i] == f"Story number {i}" for i in range(20))


def test_every_word_of_an_article_stays(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    for r in extract_main_text(pages, keep=("page_id", "html")).collect():
        inner = re.search("(?s)<article>(.*?)</article>", r["html"])[1]
        assert "".join(r["text"].split()) == "".join(unescape(re.sub("<[^>]*>", "", inner)).split())
