"""Rules by hand, and verdicts that follow redirects and canonical links."""

from __future__ import annotations

from vellum.llm import url_filter

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def verdicts(spark, pages):
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = url_filter.judge_urls(table, url_filter.declared_links(table), RULES).collect()
    assert len(found) == len(pages)
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}


def test_rules(spark):
    urls = [
        "https://A.Example.org/es/1?q#f",
        "http://example.org/en/12",
        "http://example.org/en/2",
        "http://badexample.org/es/1",
        "http://x.com/de/a://b",
        "http://x.com/dE/",
        "http://x.com",
        "x.com/de/1",
        None,
        "",
        "ftp://org",
    ]
    got = verdicts(spark, [(k, url, None) for k, url in enumerate(urls)])
    assert got == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("example.org", "/en/2", "org/", "allow"),
        3: ("badexample.org", "/es/1", "org/", "allow"),
        4: ("x.com", "/de/a://b", "com/de/", "block"),
        5: ("x.com", "/dE/", None, "allow"),
        6: ("x.com", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("org", "", None, "allow"),
    }


def test_aliases_share_verdicts(spark):
    # Made-up pages: a redirect chain to a blocked page, and one that also reaches an allowed page.
    pages = [
        (1, "http://a.net/1", '<META http-equiv="Refresh" content="0; URL=http://b.net/2">'),
        (2, "http://b.net/2", "<link rel='canonical' href='//shop.com/de/3'>"),
        (3, "https://b.net/2#top", None),
        (4, "http://c.net/x/4", "<link href=5 rel=canonical>"),
        (5, "http://c.net/x/5", '<link rel="canonical" href="http://d.com/de/"><link rel="canonical" href="http://d.org/?a=1&amp;b">'),
        (6, "http://e.net/6", '<link rel="stylesheet" href="http://shop.com/de/3">'),
        (7, "http://shop.com/fr/7", '<link rel="canonical" href="http://shop.com/de/3">'),
    ]
    got = {k: v[3] for k, v in verdicts(spark, pages[:6]).items()}
    assert got == {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}
    assert {k: v[3] for k, v in verdicts(spark, pages).items()}[1] == "allow"


def test_empty_table(spark):
    assert verdicts(spark, []) == {}
