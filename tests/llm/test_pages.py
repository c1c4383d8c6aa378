"""URL rules and page text on small made-up pages."""

import pytest

from tunelens.llm.line_blocks import extract_pages, main_text
from tunelens.llm.url_rules import UrlTrie, judge_urls, split_url

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def longest(rules, host, path):
    fits = [
        (len(rule), verdict == "block", rule, verdict)
        for verdict, rule in rules
        for own, _, rest in [rule.partition("/")]
        if (host == own or host.endswith("." + own)) and path.startswith("/" + rest)
    ]
    return max(fits)[2:] if fits else None


def test_trie_finds_the_longest_rule():
    trie = UrlTrie(RULES)
    for host in ("a.example.org", "example.org", "badexample.org", "x.com", "org", "net", "", "a..org"):
        for path in ("", "/", "/es", "/es/", "/en/1", "/en/123/x", "/en/2", "/fr/", "/de/9"):
            assert trie.match(host, path) == longest(RULES, host, path), (host, path)


def test_urls_are_judged_whole(spark):
    urls = [None, "", "no scheme", "http://EXAMPLE.org?x=/es/", "http://É.Example.ORG/es/a?b#c", "http://a.com/de/#x", "http://b.com/it/"]
    rows = judge_urls(spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, rule string"), RULES)
    got = {r["page_id"]: tuple(r)[1:] for r in rows.collect()}
    assert got[0] == got[1] == got[2] == ("", "", None, "allow")
    assert got[3] == ("example.org", "", None, "allow")
    assert got[4] == ("É.example.org", "/es/a", "example.org/es/", "block")
    assert got[5] == ("a.com", "/de/", "com/de/", "block") and got[6][2:] == (None, "allow")
    assert split_url("x://h#/p?q") == ("h", "")


def test_article_text_without_its_surroundings(spark):
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">Menu entry</a></li></ul></nav><div class="cookie-notice"><div>We use cookies</div> ok</div>
    <article><header><h1>Title &amp; more</h1></header><p><b>First   para<br>graph.<p>Short.</p>
    <div class="ad">Buy this now</div><p>A longer paragraph that is certainly part of the article text &lt;here&gt;.</p></article>
    <aside>Side</aside><form>Search</form><section id="comments"><p>Nice article, I read it twice and liked it.</p></section>
    <footer>&copy; someone</footer></body></html>"""
    text = "Title & more\nFirst para graph.\nShort.\nA longer paragraph that is certainly part of the article text <here>."
    pages = {0: page, 1: None, 2: "", 3: "plain words", 4: "<p>only</p><footer>foot", 5: page[:400]}
    rows = extract_pages(spark.createDataFrame([(i, "u", h) for i, h in pages.items()], "page_id long, url string, html string"))
    got = {r["page_id"]: r for r in rows.collect()}
    assert got[0]["text"] == text and got[0]["n_chars"] == len(text)
    assert [got[i]["text"] for i in (1, 2, 3, 4)] == ["", "", "plain words", "only"]


LONG = "A paragraph of the article that is long enough to count as main text wherever it stands on the page."


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content has-sidebar"><h1>Title</h1><p>{LONG}</p></div>',
        f'<div class="post no-comments"><article><h1>Title</h1><p>{LONG}</p></article></div>',
        f'<form class="popup"><header><h1>Title</h1></header><main><p>{LONG}</p></main></form>',
        f'<article><h1>Title</h1><p class="notice">Note<p>{LONG}</article>',
        f'<article><h1>Title</h1><ul><li class="share">Share<li class="share"><b>Send</ul><p>{LONG}</p></article>',
        f'<article><h1>Title</h1><p>{LONG}</p></article><div class="comments-area"><article class="comment"><p>{LONG * 2}</p></article></div>',
    ],
)
def test_asides_end_where_the_article_goes_on(page):
    assert main_text(page) == f"Title\n{LONG}"


def test_links_are_menus_only_outside_the_article():
    menu = '<ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li><li><a href="/c">About</a></li></ul>'
    article = f'<h1><a href="/t">Title</a></h1><p>{LONG}</p><p><a href="/p">A linked paragraph</a></p><ol><li><a href="/r">Source</a></li></ol>'
    for name in ("article", "main"):
        page = f"{menu}<{name}>{article}</{name}>{menu}"
        assert main_text(page) == f"Title\n{LONG}\nA linked paragraph\nSource"


@pytest.mark.parametrize("name", ["article", "main", "div"])
def test_asides_do_not_part_the_article(name):
    share = '<ul class="share"><li>Send</li><li>Post</li><li>Print</li></ul>'
    related = '<div class="related"><p>One</p><p>Two</p><p>Three</p><p>Four</p></div><p>&nbsp;</p>'
    page = f"<body><nav><p>Home</p></nav><{name}><h1>Title</h1>{share}<p>{LONG}</p>{related}<p>The end.</p></{name}></body>"
    assert main_text(page) == f"Title\n{LONG}\nThe end."


def test_short_lines_between_long_stretches_stay():
    advert = '<div class="ad"><p>Buy</p><p>this</p><p>now</p></div>'
    page = f"<div><p>{LONG}</p></div>{advert}<h2>Heading</h2>{advert}<div><p>{LONG}</p></div>"
    assert main_text(page) == f"{LONG}\nHeading\n{LONG}"
