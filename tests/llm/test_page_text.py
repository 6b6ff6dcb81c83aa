"""Main text of pages on hosts of several kinds. All pages are made up for the tests."""

from __future__ import annotations

import itertools
import random
import time

from editscape.llm import page_text


def extracted(spark, pages):
    table = spark.createDataFrame([(k, url, html, 1) for k, (url, html) in enumerate(pages)], "page_id long, url string, html string, text int")
    return {row.page_id: row.text for row in page_text.main_text(table).collect()}


def test_template_of_a_host_is_learned_and_varying_text_stays(spark):
    """No element is declared: the greeting and the imprint are template, a paragraph that a third of the pages share is not."""
    pages = [
        ("http://a.example/x", f"<body><div class=t>Hello<p>Welcome</p></div><div class=c><p>story {k}<p>{'shared' if k % 3 == 0 else f'own {k}'}</div><div>Imprint</div></body>")
        for k in range(40)
    ]
    found = extracted(spark, [*pages, ("http://b.example/", "<p>Hello<p>Imprint"), (None, None), ("http://a.example/x", "")])
    assert [found[k] for k in range(40)] == [f"story {k}\n{'shared' if k % 3 == 0 else f'own {k}'}" for k in range(40)]
    assert (found[40], found[41], found[42]) == ("Hello\nImprint", "", "")


def test_repeated_text_of_articles_stays(spark):
    pages = [("http://a.example/", f"<nav>menu</nav><article><h1>T{k}</h1><p>the same</p></article><footer>end</footer>") for k in range(30)]
    found = extracted(spark, [*pages, ("http://a.example/", "<article><h1>Z</h1><p>another</p></article>")])
    assert [found[k] for k in range(31)] == [*(f"T{k}\nthe same" for k in range(30)), "Z\nanother"]


def test_template_within_articles_is_learned(spark):
    """Every article holds an appeal that no name or element tells apart; one page quotes it elsewhere."""
    appeal = "<div class=x>Support us</div>"
    pages = [("http://a.example/", f"<article><h1>T{k}</h1><p>first {k}</p>{appeal}<p>last {k}</p></article>") for k in range(30)]
    found = extracted(spark, [*pages, ("http://a.example/", "<article><h1>Z</h1><p>Support us</p></article>"), ("http://b.example/", f"<main>{appeal}</main>")])
    assert [found[k] for k in range(32)] == [*(f"T{k}\nfirst {k}\nlast {k}" for k in range(30)), "Z\nSupport us", "Support us"]


def test_names_are_judged_as_a_whole():
    def texts(name: str) -> list[str]:
        return [text for _, text, _ in page_text.blocks(f'<div class="{name}">a</div>')]

    assert all(texts(name) == ["a"] for name in ("content has-sidebar", "related-work", "share-price", "headers", "ad-hoc"))
    assert not any(texts(name) for name in ("x sidebar", "site-footer", "ad", "comments-section", "related_posts", "cookie-notice box"))


def test_deep_and_unclosed_pages(spark):
    deep = "<div>" * 3000 + "text" + "</div>" * 3000
    found = extracted(spark, [("http://a.example/", deep + str(k)) for k in range(8)])
    assert len(found) == 8 and all(text for text in found.values())
    begin = time.monotonic()
    assert [text for _, text, _ in page_text.blocks("<a " * 50_000 + "<p>end")] == ["end"]
    assert time.monotonic() - begin < 5


def test_heaviest_choice_in_order():
    chosen = random.Random(1)
    for _ in range(200):
        places = chosen.sample(range(12), chosen.randint(0, 7))
        items = [(place, chosen.randint(1, 5)) for place in places]
        choices = [c for n in range(len(items) + 1) for c in itertools.combinations(range(len(items)), n) if all(items[a][0] < items[b][0] for a, b in itertools.pairwise(c))]
        found = page_text.heaviest_in_order(items)
        assert tuple(found) in choices
        assert sum(items[k][1] for k in found) == max(sum(items[k][1] for k in c) for c in choices)


def test_empty_table(spark):
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
