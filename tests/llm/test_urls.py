"""URL rules: which rule fits, what aliases inherit, and odd addresses."""

from slocast.llm import urls

RULES = [("bad.com", "/", "block"), ("ok.bad.com", "/", "allow"), ("bad.com", "/fine/", "allow"), ("org", None, "block")]
LINKS = [("http://a.net/1", "https://B.net/2?x"), ("http://b.net/2", "http://c.net/3#y"), ("http://c.net/3", "http://bad.com/x"),
         ("http://d.net/1", "http://e.net/1"), ("http://e.net/1", "http://bad.com/y"), ("http://d.net/1", "http://ok.bad.com/"),
         ("http://bad.com/x", "http://bad.com/x"), (None, "http://bad.com/x"), ("nothing", "http://bad.com/x")]


def test_verdicts(spark):
    want = {
        "HTTP://Sub.Bad.com/q?r": ("sub.bad.com", "/q", "bad.com/", "block"), "http://ok.bad.com/": ("ok.bad.com", "/", "ok.bad.com/", "allow"),
        "http://bad.com/fine/1": ("bad.com", "/fine/1", "bad.com/fine/", "allow"), "http://notbad.com/": ("notbad.com", "/", None, "allow"),
        "http://x.org": ("x.org", "", "org", "block"), "http://bad.com": ("bad.com", "", None, "allow"),
        "https://a.net/1#z": ("a.net", "/1", None, "block"), "http://b.net/2": ("b.net", "/2", None, "block"),
        "http://d.net/1": ("d.net", "/1", None, "allow"), "http://bad.com/y": ("bad.com", "/y", "bad.com/", "block"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no address": ("", "", None, "allow"),
        "http://f.net/" + "p" * 200000: ("f.net", "/" + "p" * 200000, None, "allow"),
        "http://" + "a." * 50000 + "bad.com/": ("a." * 50000 + "bad.com", "/", "bad.com/", "block"),
    }
    pages = spark.createDataFrame([(i, u, 0) for i, u in enumerate(want)] + [(0, next(iter(want)), 0)],
                                  "page_id bigint, url string, node int")
    got = urls.judge_pages(pages, spark.createDataFrame(LINKS, "source string, target string"),
                           spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()
    assert len(got) == len(want) + 1
    names = list(want)
    assert {names[r.page_id]: tuple(r)[1:] for r in got} == want


def test_links_in_pages(spark):
    html = """<head><LINK rel="canonical" href='http://a.com/1'><meta http-equiv=refresh content="0; url=http://b.com/2">
    <link rel=stylesheet href="http://c.com/s.css"><link rel="canonical" href="/relative"></head>"""
    pages = spark.createDataFrame([("u", html), ("v", None)], "url string, html string")
    assert sorted(map(tuple, urls.page_links(pages).collect())) == [("u", "http://a.com/1"), ("u", "http://b.com/2")]


def test_relative_and_quoted_links_in_pages(spark):
    refresh = """<meta http-equiv="refresh" content="0; url='{}'">"""
    rows = [("http://a.com/x/1?q", '<link rel="canonical" href="/en/page">', "http://a.com/en/page"),
            ("https://a.com/x/2", "<link href=//b.com/page rel=canonical>", "https://b.com/page"),
            ("http://a.com/x/3", refresh.format("https://c.com/3"), "https://c.com/3"),
            ("http://a.com/x/4", refresh.format("../4"), "http://a.com/4"),
            ("http://a.com/x/5", '<base href="/y/"><link\nrel="canonical" href="5">', "http://a.com/y/5"),
            ("http://a.com/x/6", '<link rel="canonical" href="/go?to=http://d.com/">', "http://a.com/go?to=http://d.com/"),
            ("http://a.com/x/7", '<link rel="canonical" href="http://[bad/">', None),
            (None, '<link rel="canonical" href="/8">', None), ("http://a.com/x/9", '<meta http-equiv="refresh" content="9">', None)]
    pages = spark.createDataFrame([r[:2] for r in rows], "url string, html string")
    assert sorted(map(tuple, urls.page_links(pages).collect())) == sorted((u, t) for u, _, t in rows if t)


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id bigint, url string")
    links = spark.createDataFrame([], "source string, target string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert tuple(urls.judge_pages(pages, links, rules).first()) == (1, "a.com", "/", None, "allow")
    assert urls.judge_pages(pages.limit(0), links, rules).collect() == []
