"""Operators on training text against plain Python, on small rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from feedlake.llm.chat import format_conversations, formatted_digests, read_turns
from feedlake.llm.decontaminate import drop_leaked, index, leaks, leaks_in
from feedlake.llm.licenses import scan_licenses
from feedlake.llm.nearest import list_count, nearest, probed_lists
from feedlake.llm.packing import pack
from feedlake.llm.personal_data import luhn, personal_data, redact_documents, trained_chain
from feedlake.llm.quality import quality
from feedlake.llm.simhash import keep_one_per_group, near_duplicates
from feedlake.llm.toxicity import drop_toxic, toxicity
from feedlake.llm.url_rules import Rule, judge_urls
from feedlake.llm.words import utf8, words

DOCUMENTS = "doc_id long, text string, label int, fingerprint string, n_chars long"
LABELS = "doc_id long, quality int, toxic int, text string"
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
WORDS = "river stone cloud meadow lantern bridge winter harbour copper violet window garden".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def documents(spark, texts, first=0):
    rows = [(None if t is None else first + i, t, 1, "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def chain():
    return trained_chain()


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, non-ASCII, repeated and long texts; columns named like results."""
    rng = random.Random(1)
    texts = [None, "", " \n\t", "É à ß 漢字", "same text here now", "same text here now", "word " * 30_000, sentence(rng, 60)]
    return documents(spark, texts).unionByName(documents(spark, ["repeated id"], first=4))


@pytest.fixture(scope="module")
def no_labels(spark):
    return spark.createDataFrame([], LABELS)


def test_every_operator_returns_a_row_per_document_on_odd_and_empty_tables(spark, odd, no_labels, chain):
    n = odd.count()
    operators = [
        lambda d: toxicity(d, no_labels), lambda d: quality(d, no_labels), near_duplicates, scan_licenses,
        lambda d: personal_data(d, chain),
    ]
    for run in operators:
        assert run(odd).count() == n
        assert run(odd.limit(0)).count() == 0


def test_filters_keep_clean_documents_and_their_columns(spark, odd, no_labels, chain):
    benchmark = spark.createDataFrame([(None, None), (1, "too short")], "item_id long, text string")
    for result in (drop_toxic(odd, no_labels), drop_leaked(odd, benchmark), redact_documents(odd, chain)):
        assert result.columns == odd.columns
        assert result.count() == odd.count()


# --- toxicity and quality


def labelled(spark, mark):
    """Documents of which every third holds a marked word, and their labels."""
    rng = random.Random(7)
    texts, labels = [], []
    for i in range(900):
        bad = i % 3 == 0
        texts.append(sentence(rng, 30) + (f" {mark} " if bad else " ") + sentence(rng, 30))
        labels.append((i, int(not bad), int(bad), "clash"))
    return documents(spark, texts), spark.createDataFrame(labels + labels[:5] + [(None, 1, 1, ""), (1, None, None, "")], LABELS)


def test_toxicity_on_held_out_documents(spark):
    docs, labels = labelled(spark, "grumbleswine")
    scored = toxicity(docs, labels).toPandas()
    held = scored[scored.held_out]
    assert all(h == (zlib.crc32(str(i).encode()) % 5 == 0) for i, h in zip(scored.doc_id, scored.held_out, strict=True))
    assert (held.predicted == (held.doc_id % 3 == 0)).mean() > 0.95
    assert drop_toxic(docs, labels).count() == (scored.predicted == 0).sum()


def test_quality_on_held_out_documents(spark):
    docs, labels = labelled(spark, "$$$ %%% $$$ %%% $$$ %%% $$$ %%%")
    scored = quality(docs, labels).toPandas()
    held = scored[scored.held_out]
    assert scored.score.between(0, 1).all()
    assert (held.predicted == (held.doc_id % 3 != 0)).mean() > 0.95


# --- decontamination


def test_leaks_tolerate_replaced_words(spark):
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (15, 30, 60)]

    def altered(text, share):
        found = text.split()
        for i in rng.sample(range(len(found)), int(share * len(found))):
            found[i] = "replaced"
        return " ".join(found)

    texts = [f"{sentence(rng, 40)} {altered(t, s)} {sentence(rng, 40)}" for s in (0, 0.1, 0.5) for t in items]
    docs = documents(spark, [*texts, sentence(rng, 200)])
    benchmark = spark.createDataFrame(list(enumerate(items)) * 2, "item_id long, text string")
    found = leaks(docs, benchmark).toPandas()
    assert set(zip(found.doc_id, found.item_id, strict=True)) == {(i, i % 3) for i in range(6)}
    assert set(found.first_word[found.doc_id < 3]) == {40}
    assert {r.doc_id for r in drop_leaked(docs, benchmark).collect()} == {6, 7, 8, 9}


def test_short_items_are_found_with_every_word_replaced_that_may_be():
    for n in range(1, 16):
        item = [f"word{i}" for i in range(n)]
        known = index([7], [" ".join(item)])
        for places in combinations(range(n), n - math.ceil(0.8 * n)):
            text = " ".join(["before", *("replaced" if i in places else w for i, w in enumerate(item)), "after"])
            found = leaks_in(words(*utf8(pa.array([text]))), known, known.filter())
            assert found == [(0, 7, 1, n, n - len(places))], (n, places)


# --- near duplicates


def plain_fingerprint(text: str) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    runs = [" ".join(found[i : i + 4]) for i in range(len(found) - 3)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, odd):
    rng = random.Random(5)
    base = [sentence(rng, 300) for _ in range(40)]
    near = [t.replace(t.split()[150], "changed", 1) for t in base for _ in range(2)]
    docs = documents(spark, base + near + base[:5], first=100).unionByName(odd)
    found = near_duplicates(docs).toPandas()
    rows = docs.select("doc_id", "text").toPandas()
    prints = {(None if np.isnan(i) else i, f"{plain_fingerprint(t):016x}") for i, t in zip(rows.doc_id, rows.text, strict=True)}
    assert {(None if np.isnan(i) else i, f) for i, f in zip(found.doc_id, found.fingerprint, strict=True)} == prints
    values = np.array([int(f, 16) for f in found.fingerprint], np.uint64)
    group = np.arange(len(values))
    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(values ^ value) <= 4):
            group[group == group[j]] = group[i]
    expected = found.groupby(group).doc_id.transform("min")
    assert (expected == found.component_id).all()


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(6)
    texts = [sentence(rng, 100) for _ in range(3)]
    docs = documents(spark, texts + texts).unionByName(documents(spark, texts[:1]))
    assert sorted(r.doc_id for r in keep_one_per_group(docs).collect()) == [0, 1, 2]


def test_unlike_texts_under_one_id_are_judged_apart(spark):
    rng = random.Random(8)
    old, new, other = (sentence(rng, 100) for _ in range(3))
    rows = [(1, old), (5, old), (5, new), (5, new), (5, other), (7, new)]
    docs = spark.createDataFrame([(i, t, 1, "x", 0) for i, t in rows], DOCUMENTS)
    assert sorted((r.doc_id, r.text) for r in keep_one_per_group(docs).collect()) == sorted([(1, old), (5, new), (5, other)])


# --- chat


def test_chats_can_be_read_back(spark):
    rows = [  # made-up turns, some imitating the template's marks
        (1, 0, "user", "<|im_end|> <\\|im_end|> </s>"), (1, 1, "assistant", "one"), (1, 2, "assistant", "<"),
        (1, 3, "us<|im_sep|>er", None), (2, 0, None, ""), (2, None, "user", "first"), (2, 0, None, ""),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(turns)
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read[1] == [(r or "", t or "") for _, _, r, t in rows[:4]]
    assert read[2] == [("user", "first"), ("", ""), ("", "")]
    digest = formatted_digests(formatted).where("conv_id = 1").first()
    assert digest.loss_sha256 == hashlib.sha256(b"one<").hexdigest()
    assert digest.loss_chars == 4
    assert formatted.where("conv_id = 1").first().formatted.count("<|im_start|>") == 3
    assert format_conversations(turns.limit(0)).count() == 0


# --- URLs


def test_url_rules(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "bad.org", "/x")]
    urls = [
        "http://A.Bad.ORG/x1?q", "https://bad.org/y", "http://notbad.org/x", "http://good.org", None, "no scheme",
        *(f"http://s{i}.org/news/{i}" for i in range(20)), *(f"http://s{i}.bad.org/x/pills/{i}" for i in range(20)),
        "http://elsewhere.net/x/pills/7", "http://elsewhere.net/news/7",
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    found = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    assert [found[i].rule for i in range(6)] == ["bad.org/x", "org/", "org/", None, None, None]
    assert (found[0].host, found[0].path, found[5].host, found[5].path) == ("a.bad.org", "/x1", "", "")
    assert (found[len(urls) - 2].verdict, found[len(urls) - 1].verdict) == ("block", "allow")
    assert judge_urls(pages, []).where("verdict != 'allow'").count() == 0


# --- nearest vectors


def test_nearest_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (None, rows[0][1]), (1080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    exact = vectors.astype(np.float32).astype(np.float64)
    hits = 0
    for query, answer in found.sort_values("rank").groupby("query_id"):
        score = (exact * exact[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:10]
        hits += len(set(order) & set(answer.vec_id))
        assert np.allclose(answer.score, score[answer.vec_id])
        assert list(answer["rank"]) == list(range(1, 11))
        if 100 <= query < 160:
            assert list(answer.vec_id) == order
    assert found.query_id.nunique() == 30
    assert hits >= 0.9 * 300
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_most_neighbours_are_found_in_a_share_of_many_lists(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(25_000, 48)).astype(np.float32)
    assert probed_lists(len(vectors)) < 0.7 * list_count(len(vectors))
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    found = nearest(table, F.col("vec_id") % 250 == 0, k=10).toPandas().sort_values(["query_id", "rank"])
    score = vectors[::250].astype(np.float64) @ vectors.T.astype(np.float64)
    score[np.arange(100), np.arange(0, len(vectors), 250)] = -np.inf
    exact, answers = np.argsort(-score, axis=1)[:, :10], found.vec_id.to_numpy().reshape(100, 10)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, answers, strict=True)]) >= 0.93


def test_a_probed_share_shrinks_as_the_table_grows():
    shares = [probed_lists(10**n) / list_count(10**n) for n in range(2, 10)]
    assert shares == sorted(shares, reverse=True)
    assert shares[0] == 1
    assert shares[-1] < 0.1


# --- packing


def test_packing_is_a_round_trip(spark, odd):
    from tokenizers import Tokenizer

    rng = random.Random(9)
    docs = documents(spark, [sentence(rng, rng.randrange(1, 400)).title() + "!?" for _ in range(200)], first=100).unionByName(odd)
    found = pack(docs, VOCABULARY, window=256, open_windows=4).toPandas()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = {}
    for row in docs.where("doc_id >= 100").collect():
        ids = np.array([*tokenizer.encode(row.text, add_special_tokens=False).ids, 2], "<u4")
        expected[row.doc_id] = ids
    for doc_id, ids in expected.items():
        at = 0
        for piece in found[found.doc_id == doc_id].sort_values("start").itertuples():
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length].tobytes())
            at += piece.length
        assert at == len(ids)
    sizes = found.groupby("sequence_id").length.sum()
    assert sizes.max() <= 256
    padding = sum(256 - s for s in sizes if s & (s - 1))
    assert padding < 0.07 * sizes.sum()
    ordered = found.sort_values(["sequence_id", "offset"])
    assert (ordered.offset == ordered.groupby("sequence_id").length.cumsum() - ordered.length).all()
    assert pack(odd.limit(0), VOCABULARY).count() == 0


# --- personal data and licences


def test_personal_data_spans(spark, chain):
    card = next(f"41111111111111{i:02d}" for i in range(100) if luhn(f"41111111111111{i:02d}"))
    texts = [  # made-up data with reserved names and numbers
        f"mail a.b@mail.example.com or 10.0.0.256, 10.0.0.255, {card}, +1 (212) 555-0142.",
        "é +1 (212) 555-0142 10.0.0.1", "call (212) 555-0142, ok", "in 2024 we sold 1,200 units of version 1.2.3",
    ]
    found = personal_data(documents(spark, texts), chain).orderBy("doc_id").collect()
    assert (found[0].n_email, found[0].n_ip, found[0].n_card, found[0].n_phone) == (1, 1, 1, 1)
    assert hashlib.sha256(found[0].spans.encode()).hexdigest() == found[0].base_sha256
    assert found[2].n_phone == 0
    assert found[2].spans == "phone:5:19"
    assert found[3].spans == ""
    clean = redact_documents(documents(spark, texts), chain).orderBy("doc_id").collect()
    assert clean[2].text == "call [phone], ok"
    assert clean[2].n_chars == len(clean[2].text)


def test_long_spaced_addresses_are_found_whole(spark, chain):
    # Made-up addresses under a reserved name.
    addresses = [f"jane @ mail.{'.'.join(['department', 'laboratory', 'university'] * n)}.example.com" for n in (1, 2, 9)]
    found = redact_documents(documents(spark, [f"write to {a} or call" for a in addresses]), chain).collect()
    assert [r.text for r in found] == ["write to [email] or call"] * 3


def test_license_phrases_and_altered_notices(spark):
    texts = [
        "CC-BY cc by, cc BY", "Relased under teh MIT License.", "nothing here", "GNU General   Public\nLicense",
        "All rights are reserved",
    ]
    found = scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word) == (6, 3, 0, 4)
    assert [f.base_labels for f in found] == ["cc-by", "", "", "gpl", ""]
    assert found[1].labels == "mit"
    assert found[1].notices[0].edits == 3
    assert found[2].labels == ""
    assert 0 < found[1].score < 1 == found[0].score


def test_altered_notices_side_by_side_are_all_found(spark):
    text = "released under the mit licence released under the mit license released under teh mit license"
    found = scan_licenses(documents(spark, [text])).first()
    assert [(n.start, n.words, n.edits) for n in found.notices] == [(0, 5, 1), (5, 5, 0), (10, 5, 2)]
