"""Mined URL rules on very long URLs, and against rules counted in plain Python; all URLs are made up."""

from __future__ import annotations

import random
import time
from itertools import combinations

from feedlake.llm.url_rules import Rule, judge_urls

LISTED = [Rule("allow", "org", "/"), Rule("block", "com", "/bad/")]


def judged(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r.verdict for r in judge_urls(pages, LISTED).collect()}


def test_long_urls_take_no_longer_than_short_ones(spark):
    short = [f"https://a{i}.org/x" for i in range(50)]
    deep = "https://b.org/" + "/".join(f"s{i}" for i in range(40))
    nested = ["https://c.org/" + "/".join(f"t{i}" for i in range(n)) for n in range(1, 41)]
    start = time.monotonic()
    found = judged(spark, [*short, deep, *nested, "ftp://c.net/t1/t2"])
    assert time.monotonic() - start < 60
    assert len(found) == 92
    assert set(found.values()) == {"allow"}


def plain_verdict(tokens, examples):
    """Verdict of the most confident combination of tokens, then the most frequent, then the longest."""
    best = None
    for n in range(1, len(tokens) + 1):
        for chosen in combinations(sorted(tokens), n):
            held = [v for t, v in examples if set(chosen) <= t]
            for verdict in ("allow", "block"):
                count = held.count(verdict)
                if held and count >= 0.01 * len(examples) and count / len(held) >= 0.6:
                    best = max(best or (0,), (count / len(held), count, n, verdict))
    return best and best[3]


def test_verdicts_equal_rules_counted_in_plain_python(spark):
    rng = random.Random(8)

    def url(top):
        words = rng.sample(["red", "blue", "green", "grey"], 2)
        start = "bad/" if top == "com" else ""
        return f"http://{rng.choice('xyz')}x.{top}/{start}{'/'.join(words)}"

    urls = [url(rng.choice(["org", "com", "net"])) for _ in range(150)]
    sets = [({"h:" + h for h in u[7:].split("/")[0].split(".")} | {"p:" + p for p in u[7:].split("/")[1:]}) for u in urls]
    examples = [(s, "allow" if "h:org" in s else "block") for s in sets if "h:net" not in s]
    verdicts = [v for _, v in examples]
    usual = max(("allow", "block"), key=lambda v: (verdicts.count(v), v == "allow"))
    found = judged(spark, urls)
    for i, tokens in enumerate(sets):
        if "h:net" in tokens:
            assert found[i] == (plain_verdict(tokens, examples) or usual), urls[i]


def test_every_token_of_a_long_url_counts(spark):
    """Paths of ten segments and more, in any order; what tells the verdicts apart may be any of them."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(7)]

    def url(i):
        top = ("org", "com", "net")[i % 3]
        kind = rng.choice(["red", "blue"] if top == "net" else ["red"] * 5 + ["blue"] if top == "org" else ["red"] + ["blue"] * 5)
        often = [*rng.sample(words, rng.choice([1, 2, 6, 7])), kind, *["top", "mid", "low"][: rng.randrange(4)]]
        rng.shuffle(often)
        return f"http://x.{top}/{'bad/' if top == 'com' else ''}{'/'.join(often)}"

    urls = [url(i) for i in range(120)]
    sets = [({"h:" + h for h in u[7:].split("/")[0].split(".")} | {"p:" + p for p in u[7:].split("/")[1:]}) for u in urls]
    examples = [(s, "allow" if "h:org" in s else "block") for s in sets if "h:net" not in s]
    assert {len(s) > 8 for s, _ in examples} == {True, False}
    found = judged(spark, urls)
    asked = [i for i, s in enumerate(sets) if "h:net" in s][:16]
    assert {i: found[i] for i in asked} == {i: plain_verdict(sets[i] - {"h:net"}, examples) for i in asked}
