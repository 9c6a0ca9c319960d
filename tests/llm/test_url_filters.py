"""Verdicts on web addresses against a plain search through all rules."""

import itertools
import random

import numpy as np

from tarmac.llm import url_filters

RULES = [("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", None, "block"),
         ("a.net", "/x", "allow"), ("a.net", "/x", "block"), ("", "/", "block"), (None, "/", "block"), ("org", "/", None)]
ODD = [None, "", "no address", "://", "http://", "http://COM", "http://example.com", "http://EXAMPLE.com/en/?q=/fr/", "ftp://x.net?a://b.com/",
       "http://a.net/xy#z", "http://notexample.com/en/", "http://a.b.example.com/en/x", "http://www.example.com/EN/", "x://y.com//en/",
       "http://ünï.com/ä/", "http://a.net/x\ny", "http://" + "a." * 20_000 + "com/" + "en/" * 20_000]


def _expected(url, rules):
    """(host, path, rule, verdict) by trying every rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([i for i in map(rest.find, "/?#") if i >= 0] or [len(rest)])
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + (p or "")), len(h), v == "block", h.lower() + (p or ""), v) for h, p, v in rules if h and v
            and f".{host}".endswith(f".{h.lower()}") and path.startswith(p or "")]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def _check(spark, urls, rules, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'own' AS host", "'own' AS rule", "'own' AS keys")
    found = url_filters.judge_addresses(pages.repartition(3), spark.createDataFrame(rules, "host string, path string, verdict string"), **options).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: _expected(u, rules) for i, u in enumerate(urls)}
    assert len(found) == len(urls)


def test_odd_addresses(spark):
    _check(spark, ODD * 2, RULES)
    _check(spark, ODD, RULES[-3:])
    _check(spark, [], RULES)


def test_long_lists_in_several_cascades(spark):
    rng = random.Random(3)
    names = ["".join(x) for x in itertools.product("abcd", repeat=3)]
    hosts = [f"{rng.choice(names)}.{rng.choice(names)}.com" for _ in range(3000)]
    urls = [f"http://{h}/{rng.choice('xyz')}/{rng.choice(names)}" for h in hosts]
    rules = [(h.split(".", rng.randrange(2))[-1], rng.choice(["/", "/x", "/y/"]), rng.choice(["allow", "block"])) for h in hosts[:400]]
    _check(spark, urls, rules)
    _check(spark, urls, rules, keys_per_cascade=90)


def test_a_cascade_makes_no_mistakes():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (50_000, 2)).astype(np.uint64)
    listed, others = keys[:1000], keys[1000:]
    first = url_filters.Level.of(listed, 3, 0)
    mistaken = others[first.has(others)]
    assert len(mistaken) > 1000
    levels = url_filters.add_levels(first, listed, mistaken)
    assert url_filters.is_listed(levels, listed).all() and not url_filters.is_listed(levels, others).any()
    assert sum(len(x.bits) for x in levels) < 30_000
