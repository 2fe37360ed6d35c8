import itertools
import math

import pytest
from pyspark.sql import functions as F

from parcelhouse.llm import urls

COUNTS = {"red": 40, "bicycle": 5, "bi": 3, "cycle": 8, "shop": 20, "hop": 9, "s": 30, "the": 100, "he": 12, "t": 4}
RULES = [urls.Rule("allow", "org", "/"), urls.Rule("block", "bad.org", "/x/"), urls.Rule("block", "net", "/y")]
PAGE = "<p>the red shop sells the red bicycle</p><script>casino()</script>"


def readings(name):
    for cuts in itertools.product([0, 1], repeat=len(name) - 1):
        words, start = [], 0
        for i, cut in enumerate([*cuts, 1], 1):
            if cut:
                words.append(name[start:i])
                start = i
        yield words


@pytest.mark.parametrize("name", ["redbicycle", "theshop", "shopxq", "bicycleshop", "zzz", "t"])
def test_words_are_the_likeliest_of_all_readings(name):
    total = sum(COUNTS.values())
    chance = lambda w: math.log(COUNTS[w] / total) if w in COUNTS else -math.log(total) - len(w) * math.log(10)
    score = lambda words: sum(map(chance, words))
    found = urls.Segmenter(COUNTS).split(name)
    assert "".join(found) == name
    assert score(found) == pytest.approx(max(map(score, readings(name))))


def test_opinion_equals_the_plain_formula():
    tokens = {"a": (6, 0), "b": (1, 3), "c": (1, 0)}
    opinion = urls.Opinion((4, 1), tokens, (0, 0))
    share = lambda n, size, both: (n + urls.EXPECTED * both / 11) / (size + urls.EXPECTED)
    expected = math.log(2 / 5) + sum(math.log(share(tokens[t][1], 3, sum(tokens[t])) / share(tokens[t][0], 8, sum(tokens[t]))) for t in "abb")
    assert opinion("abb") == pytest.approx(expected)
    assert opinion(["never seen"]) == pytest.approx(math.log(2 / 5))


@pytest.fixture(scope="module")
def pages(spark):
    """Made-up addresses: plain shops, gambling sites, odd and missing ones."""
    found = [f"https://redshop{'abc'[i % 3]}.net/en/{i}" for i in range(60)]
    found += [f"http://www.casinowin.com/en/{i}?x=1" for i in range(8)] + ["http://freewin.casino.com/"]
    found += ["HTTPS://A.Bad.ORG/x/1", "http://bad.org/X/1", "http://notbad.org/x/1", "http://b.net/y", "http://c.net", "x", "", None,
              "ftp://h#f/a", "http://q?/y", "http://é.org/ß", "http://" + "the" * 3000 + "/" + "a/" * 3000, "a://b://c/d"]
    rows = [(i, u, PAGE if i % 2 else None, "k", "v", 1) for i, u in enumerate([*found, found[0]])]
    return spark.createDataFrame(rows, "page_id long, url string, html string, host string, verdict string, tokens int")


def test_verdicts(pages):
    rows = urls.judge_addresses(pages, RULES).collect()
    assert sorted(r["page_id"] for r in rows) == list(range(pages.count()))
    by_url = {u["url"]: r for u in pages.collect() for r in rows if r["page_id"] == u["page_id"]}
    part = lambda url: by_url[url][1:5]
    assert part("HTTPS://A.Bad.ORG/x/1") == ("a.bad.org", "/x/1", "bad.org/x/", "block")
    assert part("http://bad.org/X/1") == ("bad.org", "/X/1", "org/", "allow")
    assert part("http://notbad.org/x/1") == ("notbad.org", "/x/1", "org/", "allow")
    assert part("http://b.net/y") == ("b.net", "/y", "net/y", "block")
    assert part("http://c.net")[:3] == ("c.net", "", None)
    assert part("ftp://h#f/a")[:3] == ("h", "", None)
    assert part("http://q?/y")[:3] == ("q", "", None)
    assert part("a://b://c/d")[:3] == ("b:", "//c/d", None)
    assert all(part(u)[:3] == ("", "", None) for u in ("x", "", None))
    wrong = {u: r for u, r in by_url.items() if r["rule"] is None and r["verdict"] != ("block" if "casino" in r["host"] else "allow")}
    assert not wrong


def test_what_goes_with_unwanted_names_is_learnt(spark):
    """A made-up site that shares only the words around the telling one."""
    rows = [(i, f"http://redshop.{("com", "net")[i % 2]}/{i}", PAGE) for i in range(200)] + [(300 + i, f"http://luckyspin.casino.com/bonus/{i}", PAGE) for i in range(40)]
    rows += [(900, "http://luckyspin.net/bonus/1", PAGE), (901, "http://redshop.com/2", PAGE)]
    found = urls.judge_addresses(spark.createDataFrame(rows, "page_id long, url string, html string"), [])
    assert {r["page_id"]: r["verdict"] for r in found.where("page_id >= 900").collect()} == {900: "block", 901: "allow"}


def test_no_pages(pages):
    assert urls.judge_addresses(pages.where("false"), RULES).count() == 0


def test_visible_words(spark):
    html = "<style>p{}</style><b>One</b>two&nbsp;Été <!-- no --> 3x"
    assert spark.range(1).select(urls.page_words(F.lit(html))).first()[0] == ["one", "two", "été", "x"]
