"""WARC archives, URL filters and main texts on made-up pages."""

import hashlib
import io

import pytest
from pyspark.sql import functions as F

from eventide.llm import htmltext, urlfilter, warc

LONG = "<p>" + "long page " * 200


def test_archives_read_back(spark):
    rows = [(1, "http://a/", LONG), (5, "http://b/\r\nx", LONG), (3, None, LONG), (5, "http://b/", LONG), (2, "u", "short"), (4, "u", "short"),
            (6, "u", None), (7, "u", ""), (None, "u", "é" * 600), (8, "u", "é" * 600), (None, None, "n" * 2000), (None, "u", "n" * 2000)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    got = warc.read_archives(warc.write_archives(pages)).collect()
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        same = [p for p, _, h in rows if (h or "").encode() == data and p is not None]
        original = max(same) if len(data) >= 1000 and same else None
        revisit = original is not None and page_id != original
        want.append((page_id, "revisit" if revisit else "response", original if revisit else None, len(data), hashlib.sha1(data).hexdigest(), b"" if revisit else data))
    assert sorted(((r.page_id, *r[2:6], bytes(r.payload)) for r in got), key=str) == sorted(want, key=str)
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_damaged_archives_raise():
    record = warc.record_bytes(1, "u", b"payload", None, False)
    assert [r.payload for r in warc.read_records(io.BytesIO(record * 3))] == [b"payload"] * 3
    with pytest.raises(ValueError, match="inside a record"):
        list(warc.read_records(io.BytesIO(record[:-9])))


def test_url_rules(spark):
    rules = [urlfilter.Rule("allow", "org", "/"), urlfilter.Rule("block", "example.org", "/es/"), urlfilter.Rule("block", "example.org", "/en/1")]
    cases = {None: ("", "", None), "no scheme": ("", "", None), "http://A.org/x?y#z": ("a.org", "/x", "org/"), "http://example.org": ("example.org", "", None),
             "http://m.Example.org/en/12": ("m.example.org", "/en/12", "example.org/en/1"), "x://forg/": ("forg", "/", None),
             "http://example.org/es?/es/": ("example.org", "/es", "org/"), "http://h?u=http://o.org/": ("h", "", None), "http://É.org#/": ("É.org", "", None)}
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(cases)], "page_id long, url string, html string")
    rows = urlfilter.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in rows] == list(cases.values())
    assert [r.verdict for r in rows] == ["allow" if r.rule != "example.org/en/1" else "block" for r in rows]
    assert urlfilter.judge_urls(pages.limit(0), rules).count() == 0


def test_distrust_flows_back_and_trust_forward(spark):
    link = lambda *hosts: "".join(f"<a class=x href='https://{h}/p'>l</a>" for h in hosts)
    rules = [urlfilter.Rule("block", "bad", "/"), urlfilter.Rule("allow", "good", "/")]
    pages = spark.createDataFrame([(1, "http://bad/", ""), (2, "http://farm/", link("bad", "bad", "farm")), (3, "http://good/", link("shop")),
                                   (4, "http://shop/", link("bad", "new", "other")), (5, "http://new/", "<a href='/x'>")], "page_id long, url string, html string")
    got = {r.host: r for r in urlfilter.judge_urls(pages, rules).collect()}
    assert {h: r.verdict for h, r in got.items()} == {"bad": "block", "farm": "block", "good": "allow", "shop": "allow", "new": "allow"}
    assert got["farm"].distrust == pytest.approx(0.85) and got["shop"].trust == pytest.approx(0.85)
    assert got["shop"].distrust == pytest.approx(0.85 / 3)


def test_large_link_farms_are_blocked(spark):
    """Each of many hosts links only to one blocked host; a host with one such link among four is no part of the farm."""
    link = lambda *hosts: "".join(f"<a href='https://{h}/'>l</a>" for h in hosts)
    rows = [(0, "http://bad/", ""), (1, "http://news/", link("bad", "x", "y", "z")), *((i, f"http://farm{i}/", link("bad")) for i in range(2, 300))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in urlfilter.judge_urls(pages, [urlfilter.Rule("block", "bad", "/")]).collect()}
    assert got == {i: "allow" if i == 1 else "block" for i in range(300)}


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site <a href=/>Home</a></header>
<div class="cookie-notice">We use cookies and need everyone's consent to go on with this.</div><div id=page><h1>Head&amp;line</h1>
<div class=text><p>First <a href=x>link</a>,
 text.<p>Second<br>line<script>var t = "</p>"</script><ul><li>one<li>two</ul></div><aside>Side</aside>
<div id=comments><article class=comment><p>A reader's comment that is longer than the whole article, and then some more of it.</article></div></div>
<form>Name<input></form><footer>&copy;</footer>"""


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<div>" * 5000 + "deep", "deep"), ("<script>x", ""), ("a < b", "a < b"), ("&lt;p&gt;&nbsp;x", "<p> x"),
    ("<article><h1>T</h1><p><b>Long text here.<br><p>x</p></article><footer>f</footer>", "T\nLong text here.\nx"),
    (PAGE, "Head&line\nFirst link, text.\nSecond line\none\ntwo")])
def test_main_text(html, text):
    assert htmltext.main_text(html) == text


LONG = "A sentence that belongs to the article. " * 6


@pytest.mark.parametrize("html, text", [
    (f'<nav>Menu</nav><article class="post share-enabled"><p>{LONG}</p></article>', LONG.strip()),
    (f'<div class="menu">Home</div><section class="social science"><p>{LONG}</p><p>{LONG}</p></section>', f"{LONG.strip()}\n{LONG.strip()}"),
    (f"<article><p>{LONG}</p></article><div><p>{LONG.replace('article', 'shop')}</p></div>", LONG.strip()),
    (f"<header><h1>Title</h1><ul><li>Home<li>News</ul></header><div><p>{LONG}</p><p>{LONG}</p></div>", f"{LONG.strip()}\n{LONG.strip()}"),
    (f"<div><p>{LONG}</p><p>See <a href=http://x.org/>this</a> too.</p></div><p><a href=http://x.org/>A link with very many words beside the article</a></p>",
     f"{LONG.strip()}\nSee this too."),
    (f'<div><p>Short article.</p></div><div class="comments"><p>{LONG}</p></div>', "Short article."),
])
def test_articles_survive_names_and_neighbours(html, text):
    assert htmltext.main_text(f"<html><body>{html}</body></html>") == text


def test_main_text_column(spark):
    got = spark.createDataFrame([(None,), ("<p>a</p>",)], "html string").select(htmltext.extract_text(F.col("html"))).collect()
    assert [r[0] for r in got] == ["", "a"]
