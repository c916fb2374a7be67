from __future__ import annotations

import os
import re
from collections import Counter
from html import unescape

from epicohort.llm.example_pages import example_page
from epicohort.llm.main_text import _Page, extract, main_text, main_text_model
from epicohort.llm.tables import read_table


def marked(html):
    """The text in the parts that a made-up page marks as its article."""
    page = _Page(html)
    for i in range(1, len(page.marks)):
        page.marks[i] = page.marks[i] or page.marks[page.parents[i]]
    return " ".join("".join(t for b, t, _ in page.pieces if b < 0 or page.marks[b] == "1").split())


def agreement(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return 2 * sum((a & b).values()) / max(1, sum(a.values()) + sum(b.values()))


def test_held_out_layouts():
    pages = [example_page(seed) for seed in range(50_000, 50_300)]
    scores = [agreement(a, marked(p)) for a, p in zip(extract(pages, main_text_model()), pages)]
    assert sum(scores) / len(scores) > 0.95


def test_articles_of_real_tables(spark):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "pages")
    texts = {r.page_id: r.text for r in main_text(pages).collect()}
    for r in pages.collect():
        article = re.search(r"<article>(.*)</article>", r.html or "", re.S)
        if article:
            assert texts[r.page_id] == " ".join(unescape(re.sub(r"<[^>]*>", lambda m: "" if re.match("</?b>", m[0]) else " ", article[1])).split())


# Made-up page with the usual things around an article.
PAGE = """<!doctype html><body><div class="cookie-banner">We use cookies to serve you better.</div><header class="site-header"><h1>Site</h1></header>
<nav><a href="/">Home</a> <a href="/b">More</a></nav><div class="post-body"><h2>Title &amp; more</h2><p>First  para&shy;graph with <b>bo</b>ld, and quite a few words in it.
<p>Second one,<br>after a break, also has a number of words to it.</div><div class="sidebar"><h3>Related</h3><ul><li><a href="/c">Other story</a></li></ul></div>
<div id="comments"><p>I liked this story, thank you.</p></div><footer>© 2024 Site. All rights reserved.</footer><script>var x = "<p>no</p>";</script></body>"""


def test_head_without_end_tag():
    # Made-up head; what follows it is the page above.
    head = "<html><head><meta charset=utf-8><title>Site title</title><noscript><img src=x></noscript><style>p { color: red }</style>"
    body = PAGE.partition("<body>")[2]
    whole = extract([f"{head}</head><body>{body}"], main_text_model())
    assert "Second one, after a break" in whole[0]
    assert extract([f"{head}<body>{body}", f"{head}{body}"], main_text_model()) == whole * 2
    assert [t.strip() for b, t, _ in _Page(f"{head} Words at once").pieces if b >= 0 and t.strip()] == ["Words at once"]


def test_formulas_stay():
    page = PAGE.replace("quite a few words", "<math><mi>x</mi><mo>=</mo><mn>2</mn></math> with quite a few words", 1)
    assert "and x=2 with quite a few words in it." in extract([page], main_text_model())[0]


def test_unusual_parts_of_articles_stay():
    """Made-up articles with parts that look like menus or notices, and one without any box."""
    text = "This is one full sentence of an article about rivers and their banks."
    links = "<ul><li><a href=/1>First river</a></li><li><a href=/2>Second river</a></li></ul>"
    around = lambda inside: f"<body><nav><a href=/>Home</a></nav><article><h1>Title words</h1><p>{text * 3}</p>{inside}<p>{text} End</p></article><footer>© 2024</footer></body>"
    pages = [f"<body>{f'<p>{text}</p>' * 3}</body>", *map(around, (links, f"<div class='message'><p>{text}</p></div>", "<svg class=i/>", '<svg class="i"/>', "<svg><title>no</title><path/></svg>"))]
    found = extract(pages, main_text_model())
    usual = f"Title words {text * 3} {{}}{text} End"
    assert found == [" ".join([text] * 3), usual.format("First river Second river "), usual.format(f"{text} "), *[usual.format("")] * 3]


def test_odd_rows(spark):
    deep = "<div>" * 3000 + "<p>deep text, with some words in it.</p>"
    rows = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p>", "x"), (5, deep, "x"), (5, deep, "x"), (None, "<<>&#xZZ;<!-- <p", "x")], "page_id int, html string, text string")
    found = main_text(rows)
    texts = {r.page_id: r for r in found.collect()}
    assert texts[1].text == "Title & more First para\xadgraph with bold, and quite a few words in it. Second one, after a break, also has a number of words to it."
    assert texts[1].n_chars == len(texts[1].text)
    assert [texts[i].text for i in (2, 3, 4)] == ["", "", ""]
    assert found.columns == ["page_id", "text", "n_chars"]
    assert main_text(rows.where("page_id > 9")).collect() == []
