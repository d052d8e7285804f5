import pytest

from pricelake.llm import url_filter

RULES = {"net/": "block", "good.net/en/": "allow", "bad.com/de/": "block", "org/fr/": "allow"}


def page(spark, rows):
    return spark.createDataFrame([(i, url, html, "x") for i, (url, html) in enumerate(rows)], "page_id long, url string, html string, host string")


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("https://A.Good.NET/en/1?x=/de/", "a.good.net", "/en/1", "good.net/en/", "allow"),
    ("http://good.net/EN/", "good.net", "/EN/", "net/", "block"),
    ("http://notgood.net/en/", "notgood.net", "/en/", "net/", "block"),
    ("http://good.net#/en/", "good.net", "", None, None),
    ("x://a?b://bad.com/de/", "a", "", None, "allow"),
    ("ftp://www.bad.com/de/x", "www.bad.com", "/de/x", "bad.com/de/", "block"),
    ("http://net.org/fr/", "net.org", "/fr/", "org/fr/", "allow"),
    ("no scheme net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_rules(spark, url, host, path, rule, verdict):
    got = url_filter.judge_urls(page(spark, [(url, None)]), RULES).first()
    assert (got["host"], got["path"], got["rule"]) == (host, path, rule)
    assert verdict in (None, got["verdict"])


def test_reputation_crosses_links(spark):
    link = lambda *hosts: " ".join(f'<A class="x" href="https://{h}/p">x</A>' for h in hosts)
    pages = page(spark, [
        ("http://seed.org/fr/", link("friend.com", "both.com")), ("http://friend.com/", link("FAR.com")), ("http://far.com/", "<a href='/local'>"),
        ("http://spam.com/x", link("shop.net")), ("http://farm.com/x", link("spam.com")), ("http://shop.net/", None), ("http://alone.com/", ""),
        ("http://both.com/", link("friend.com")),
    ])
    got = {r["host"]: r["verdict"] for r in url_filter.judge_urls(pages, RULES).collect()}
    # Whoever links to a blocked shop is distrusted, and so is who links there.
    assert got == {"seed.org": "allow", "friend.com": "allow", "far.com": "allow", "spam.com": "block", "farm.com": "block",
                   "shop.net": "block", "alone.com": "allow", "both.com": "allow"}


def test_spread_equals_repeated_products(spark):
    links = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("c", "c"), ("", "a")]
    seeds = {"a": (1.0, 0.0), "d": (0.5, 0.25), "c": (0.0, 1.0)}
    pairs = [(x, y) for x, y in links if x and x != y]
    want = {}
    for kind, edges in ((0, pairs), (1, [(y, x) for x, y in pairs])):
        mark = {h: s[kind] for h, s in seeds.items()}
        for _ in range(20):
            moved = {h: 0.15 * s[kind] for h, s in seeds.items()}
            for x, y in edges:
                moved[y] = moved.get(y, 0) + 0.85 * mark.get(x, 0) / sum(e[0] == x for e in edges)
            mark = moved
        want[kind] = mark
    got = url_filter.spread_reputation(
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double"),
        spark.createDataFrame(links, "host string, target string")).collect()
    assert {r["host"] for r in got} == {"a", "b", "c", "d"}
    for r in got:
        assert r["trust"] == pytest.approx(want[0].get(r["host"], 0)) and r["distrust"] == pytest.approx(want[1].get(r["host"], 0))


def test_empty_table_and_repeated_rows(spark):
    assert url_filter.judge_urls(page(spark, []), RULES).collect() == []
    twice = page(spark, [("http://a.net/", "")]).union(page(spark, [("http://a.net/", "")]))
    assert [r["verdict"] for r in url_filter.judge_urls(twice, RULES).collect()] == ["block", "block"]
