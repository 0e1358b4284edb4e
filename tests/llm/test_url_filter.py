"""URL rules against plain text functions, and held-out accuracy of the trees."""

import random

import pytest

from brewchain.llm.url_filter import filter_urls, fit_url_model

RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"))
SCHEMA = "page_id long, url string, host string, risk int, features string"
# made-up URLs with odd forms
URLS = [
    "https://a.example.com/en/1", "http://WWW.Example.COM/en/x?y=1", "https://example.com", "https://example.com/en", "https://notexample.com/en/2", "x://b.net/es/?q", "http://net/es/", "http://ÄB.net/ES/",
    "no scheme.com/en/", "", None, "://com/", "a://b://c.com/d", "http://x.com?/en/", "http://x.com#a/b", "http://c.com:80/", "http://a\nb.com/\n", "http://" + "long-" * 5000 + ".com/" + "a/" * 5000,
]


def plain(url):
    """Host, path and rule by text functions."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    end = min([rest.find(c, cut) for c in "?#" if c in rest[cut:]], default=len(rest))
    fits = [h + p for h, p, _ in RULES if (host == h or host.endswith("." + h)) and rest[cut:end].startswith(p)]
    return host, rest[cut:end], max(fits, key=len, default=None)


def test_rules_equal_plain_functions(spark):
    rows = [(k, url, "h", 1, "f") for k, url in enumerate(URLS * 2)] + [(0, URLS[0], "h", 1, "f")]
    found = filter_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()
    assert sorted((r["page_id"], r["host"], r["path"], r["rule"] or "") for r in found) == sorted((k, h, p, r or "") for k, url, *_ in rows for h, p, r in [plain(url)])
    verdicts = {h + p: v for h, p, v in RULES}
    assert all(r["verdict"] == verdicts[r["rule"]] if r["rule"] else r["verdict"] in ("allow", "block") for r in found)


@pytest.fixture(scope="module")
def labelled():
    """Made-up URLs: blocked ones have digits in the host, more parameters or a bad ending."""
    draw = random.Random(2)
    word = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    rows = []
    for _ in range(3000):
        kind = draw.choice(["good", "good", "digits", "parameters", "ending"])
        host = word("abcdefgh0123456789", 18) if kind == "digits" else word("aeinrst", 8)
        query = "?" + "&".join(f"{word('ab', 2)}={word('0123456789', 3)}" for _ in range(6)) if kind == "parameters" else ""
        rows.append((f"https://{host}.{'zip' if kind == 'ending' else draw.choice(['com', 'org'])}/{word('aeinrst', 6)}{query}", kind != "good"))
    return rows


def test_held_out_accuracy(spark, labelled):
    model = fit_url_model(spark.createDataFrame(labelled[:2000], "url string, blocked boolean"))
    held_out = spark.createDataFrame([(k, url) for k, (url, _) in enumerate(labelled[2000:])], "page_id long, url string")
    found = filter_urls(held_out, (), model).collect()
    assert sum((r["verdict"] == "block") == labelled[2000 + r["page_id"]][1] for r in found) > 950
    assert all(r["rule"] is None and 0 <= r["risk"] <= 1 for r in found)


def test_one_label_or_none(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "h", 1, "f"), (2, None, "h", 1, "f")], SCHEMA)
    assert {r["verdict"] for r in filter_urls(pages, ()).collect()} == {"allow"}
    assert {r["verdict"] for r in filter_urls(pages, (("org", "/", "block"),)).collect()} == {"block"}
    assert filter_urls(pages.limit(0), RULES).count() == 0
