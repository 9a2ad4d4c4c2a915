"""URL parts and rules against plain Python, and the model on held-out URLs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from meridian.llm.queries import table
from meridian.llm.url_filter import features, fit, judge_urls, labelled_urls

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def by_hand(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min(rest.find(c) if c in rest else len(rest) for c in "/?#")
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    urls = [None, "", "example.com/en/", "http://Example.COM/en/1?x=/fr/", "https://www.example.com/en/2#a", "http://a.www.example.com/en/", "http://notexample.com/en/x",
            "http://x.net/es/", "http://x.net/es", "http://net/es/1", "http://com", "http://com/", "a://b://c.com/d", "http://É.com/é", "http://h.com?u=/en/", "x\n://host.com/\ny", "http://" + "a" * 50_000 + ".com/"]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r["page_id"]: r for r in judge_urls(df, RULES, labelled_urls(spark)).collect()}
    for i, url in enumerate(urls):
        r = got[i]
        assert (r["host"], r["path"], r["rule"]) == by_hand(url), url
        assert r["verdict"] == RULES[r["rule"]] if r["rule"] else r["verdict"] in ("allow", "block")
    assert judge_urls(df.limit(0), RULES, labelled_urls(spark)).count() == 0


def test_learns_from_labelled_urls(spark):
    rng = random.Random(1)
    name = lambda: "".join(rng.choice("abcdefghij") for _ in range(8))
    url = lambda bad: f"http://{name()}.org/{'casino' if bad else 'science'}/{name()}"
    rows = [(i, url(i % 3 == 0), "block" if i % 3 == 0 else "allow") for i in range(900)]  # made up for the test
    df = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    got = judge_urls(df.where("page_id >= 600"), RULES, df.where("page_id < 600"))
    right = got.join(df.select("page_id", "verdict"), ["page_id", "verdict"]).count()
    assert right >= 290


def test_learns_from_long_urls():
    """More bytes than are hashed at once, in many URLs and in one."""
    bad = [i % 3 == 0 for i in range(3000)]
    paths = [f"/{'casino' if b else 'science'}/{i:01000}" for i, b in enumerate(bad)]
    weights = fit(["a.org"] * 3000, paths, bad, turns=20)
    row, bucket = features(pa.array(["a.org"] * 3000), pa.array(paths))
    few = features(pa.array(["a.org"]), pa.array(paths[-1:]))
    assert sorted(bucket[row == 2999]) == sorted(few[1])
    assert np.isfinite(weights).all() and weights.any()
    assert len(features(pa.array(["a.org"]), pa.array(["/" + "x" * 3_000_000]))[0]) == 3 * (3_000_000 + 9) - 9
    assert len(features(pa.array([""]), pa.array([""]))[0]) == 1


def test_held_out_part_of_the_labelled_urls(spark):
    """Each URL is judged by a model that learned from others only. Most of them share words with some other."""
    rows = [(i, r["url"], r["verdict"]) for i, r in enumerate(labelled_urls(spark).collect())]
    df = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    right = 0
    for part in range(6):
        judged = judge_urls(df.where(f"page_id % 6 = {part}"), {}, df.where(f"page_id % 6 != {part}"))
        right += judged.join(df.select("page_id", "verdict"), ["page_id", "verdict"]).count()
    assert right >= 0.85 * len(rows)


def test_ordinary_urls_stay(spark, sf001):
    """No page of the tables is of a kind that the labelled URLs block."""
    judged = judge_urls(table(spark, sf001, "pages"), {}, labelled_urls(spark))
    assert judged.where("verdict = 'block'").count() <= 0.05 * judged.count()
