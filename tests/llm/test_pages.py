"""Main texts of hand-made pages, and line differences against the plain table."""

from __future__ import annotations

import random

import pytest

from parcelflow.llm import pages

COLUMNS = "text string, page_id long, url string, html string"


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("", []),
        ("just &lt;text&gt;  &amp; more", ["just <text> & more"]),
        ("<title>T</title><nav><p>menu</p></nav><article><h1>Head</h1><p>One <b>two<br>three</b>\n four<p>five</article><footer>f</footer>", ["Head", "One two three four", "five"]),
        ("<article><p>a</p><script>var t='</p>';</script><div class='ad'><div>x</div>y</div><!-- <p>c --><p>b", ["a", "b"]),
        ("<article><p>kept</p><section id=comments><article>said</article></section><p>end</p></article>", ["kept", "end"]),
        ("<nav><ul><li>never closed<main>caf\u00e9 &eacute;&#233;</main>", ["caf\u00e9 \u00e9\u00e9"]),
        ("<p class=notice>cookies<p>text", ["text"]),
        ("<article><p>a 1 < 2 b</p></article>", ["a 1 < 2 b"]),
        ("<main class='content has-sidebar'><p>a</p></main>", ["a"]),
        ('<article class="post no-comments"><p title=don\'t>b</p><p title="x>y">c</p></article>', ["b", "c"]),
        ("<article><p class=share-price>12</p><p class='cookie-notice box'>d</p><div id=main_menu>e</div></article>", ["12"]),
    ],
)
def test_blocks(html, blocks):
    assert pages.page_blocks(html)[0] == blocks


def test_shared_lines_are_a_longest_common_subsequence():
    draw = random.Random(8)
    for _ in range(200):
        a, b = (draw.choices("abcd", k=draw.randint(0, 25)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for k, y in enumerate(b):
                table[i + 1][k + 1] = table[i][k] + 1 if x == y else max(table[i][k + 1], table[i + 1][k])
        found = sorted(pages.shared_lines(a, b))
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(a[i] in rest for i in found)


def test_lines_shared_with_the_nearest_page_go(spark):
    page = lambda k: f"<div>Site name</div><div>Article {k} {'words ' * 30}</div><div>All rights reserved</div>"
    rows = [("clash", k, f"http://a.org/x/{k}", page(k)) for k in range(5)]
    rows += [("clash", 10 + k, f"http://b.org/{k}", "<article><p>copied article</p></article>") for k in range(3)]
    rows += [("clash", 20 + k, f"http://c.org/{k}", "<div>copied page</div>") for k in range(2)]
    rows += [("clash", 30, None, "<p>no url"), ("clash", 31, "http://a.org/x/1", None), ("clash", None, "", "")]
    texts = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, COLUMNS).coalesce(1).hint("rebalance")).collect()}
    assert len(texts) == len(rows)
    assert texts[10] == "copied article" and texts[20] == "copied page" and texts[30] == "no url" and texts[31] == texts[None] == ""
    assert sum(texts[k] == f"Article {k} {'words ' * 30}".strip() for k in range(5)) >= 3


def test_menus_go_from_short_pages_and_notices_from_articles(spark):
    menu = "".join(f"<div>Section {k} of this site</div>" for k in range(20))
    rows = [("clash", k, f"http://a.org/{k:02}", f"{menu}<div>News number {k}</div>") for k in range(50)]
    article = lambda k: f"<article><p>Story {k} {'word ' * 20}</p><p>Sign in to read more</p></article>"
    rows += [("clash", 100 + k, f"http://b.org/{k:02}", article(k)) for k in range(50)]
    rows += [("clash", 200 + k, f"http://c.org/{k:02}", f"<article><p>One story</p><p>copied {'word ' * 9}</p><p>no {k}</p></article>") for k in range(50)]
    texts = {r.page_id: r.text for r in pages.main_texts(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert sum(texts[k] == f"News number {k}" for k in range(50)) > 30
    assert sum("Sign in" not in texts[100 + k] and f"Story {k} word" in texts[100 + k] for k in range(50)) > 30
    assert all("One story" in texts[200 + k] and f"no {k}" in texts[200 + k] for k in range(50))


def test_empty_table(spark):
    assert pages.main_texts(spark.createDataFrame([], COLUMNS)).count() == 0
