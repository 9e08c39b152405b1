"""URL rules case by case; the classifier by its accuracy on urls it has not seen. All urls are made up."""

from __future__ import annotations

import random

from parcelflow.llm import urls

COLUMNS = "host string, page_id long, url string"


def invented(seed, n):
    draw = random.Random(seed)
    bad, good = ["cheap-pills", "casino-win", "spam-farm", "free-pills"], ["library", "news-today", "gardening", "physics"]
    word = lambda: "".join(draw.choices("abcdefgh", k=6))
    return [(f"http://{word()}.{draw.choice(bad if k % 2 else good)}.test/{word()}/{k}", k % 2) for k in range(n)]


def test_rules_and_odd_urls(spark):
    cases = {
        "http://Sub.EXAMPLE.net/en/1?x": ("sub.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://a.example.com/de/x#y": ("a.example.com", "/de/x", "example.com/de/", "block"),
        "x://notexample.com/de/x": ("notexample.com", "/de/x", None, "allow"),
        "ftp://b.org/fr/://c": ("b.org", "/fr/://c", "org/fr/", "allow"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([("clash", k, url) for k, url in enumerate(cases)] * 2, COLUMNS)
    nothing = spark.createDataFrame([], "url string, blocked int")
    found = urls.judged_urls(pages, nothing).collect()
    assert sorted(r.page_id for r in found) == sorted([*range(len(cases))] * 2)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == [*cases.values()][r.page_id]


def test_held_out_accuracy(spark):
    labelled = spark.createDataFrame([*invented(1, 400), (None, 1), ("http://x.test", None)], "url string, blocked int")
    unseen = invented(2, 400)
    pages = spark.createDataFrame([("clash", k, url) for k, (url, _) in enumerate(unseen)] + [("clash", None, None)], COLUMNS)
    found = {r.page_id: r.verdict for r in urls.judged_urls(pages, labelled).collect()}
    right = sum(found[k] == ("block" if blocked else "allow") for k, (_, blocked) in enumerate(unseen))
    assert right >= 380 and found[None] == "allow"
    assert urls.judged_urls(pages.limit(0), labelled).count() == 0
