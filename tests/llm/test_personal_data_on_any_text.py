"""Personal data in random and very long texts, all made up here, against plain runs of the patterns."""

from __future__ import annotations

import random
import time

import pytest

from feedlake.llm.personal_data import PATTERNS, _order, _valid, find_spans, pattern_spans, trained_chain


@pytest.fixture(scope="module")
def chain():
    return trained_chain()


def plain_spans(text):
    found = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in p.finditer(text) if _valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


@pytest.mark.parametrize("letters", ["a@.", "a@b.c_-", "1.2 ", "4 -1", "+1 ()2.-", "a1@.+ -é", "0.", "@"])
def test_spans_equal_plain_runs_of_the_patterns(letters):
    rng = random.Random(letters)
    for _ in range(3000):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(45)))
        assert [tuple(s) for s in pattern_spans(text)] == plain_spans(text), text


def test_time_does_not_explode_on_long_runs(chain):
    texts = [
        "1." + "0" * 5000 + ".3.4",
        "7" * 1_000_000 + ".",
        "a" * 1_000_000 + "b@",
        "x@" * 100_000,
        "1." * 200_000,
        " ".join(str(i) for i in range(100_000)),
        " ".join(f"a{i}@b.example.com" for i in range(20_000)),
    ]
    start = time.monotonic()
    base, every = find_spans(texts, chain)
    assert time.monotonic() - start < 120
    assert [s.kind for s in base[0]] == ["ip"]
    assert len(base[6]) == 20_000
    for found in every:
        assert found == sorted(found, key=_order)
