"""Vector codes, repeated passages and the manifest against plain Python, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlake.llm.merkle import SEGMENT, folded, leaf_digest, manifest, siblings_text
from feedlake.llm.repeats import without_repeats
from feedlake.llm.vector_codes import encode, exact_products, fit_codebooks, usable_vectors, with_label_error

VECTORS = "vec_id long, embedding array<float>, label int, code string, error int"


# Vector codes


def plain_codes(rows, parts, entries, rounds):
    """Codes and errors by id, in Python integers."""
    kept = sorted((r for r in rows if r[1] and all(x is not None and abs(x) < float("inf") for x in r[1])), key=lambda r: r[0])
    whole = {r[0]: [int(np.floor(256 * np.float64(np.float32(x)))) for x in r[1]] for r in kept}
    width = len(kept[0][1]) // parts
    split = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in whole.items()}
    books = [[split[r[0]][p] for r in kept[:entries]] for p in range(parts)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            near = {}
            for v in split.values():
                near.setdefault(best(v[p], books[p])[1], []).append(v[p])
            for i, members in near.items():
                books[p][i] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    found = {i: [best(v[p], books[p]) for p in range(parts)] for i, v in split.items()}
    return books, {i: (bytes(c for _, c in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_equal_plain_integers_with_ties_and_odd_vectors(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.001, 0.7, 300.0]) for _ in range(8)], i % 3 or None) for i in range(60)]
    rows += [(100, None, 1), (101, [0.5] * 7 + [None], 1), (102, [float("nan")] * 8, 2), (103, [float("inf")] * 8, 2), (104, [], 0)]
    rows += [(105, rows[0][1], None), (106, rows[0][1], None)]
    vectors = usable_vectors(spark.createDataFrame([(*r, "x", 7) for r in rows], VECTORS).repartition(5), parts=4)
    codebooks = fit_codebooks(vectors, parts=4, entries=6, rounds=2)
    books, codes = plain_codes(rows, 4, 6, 2)
    assert codebooks.tolist() == books
    found = with_label_error(encode(vectors, codebooks)).collect()
    assert {r.vec_id: (bytes(r.code), r.error) for r in found} == codes
    totals = Counter()
    for r in found:
        totals[r.label] += r.error
    assert all(r.label_error == totals[r.label] for r in found)


def test_products_are_exact_beyond_double_precision():
    rng = np.random.default_rng(5)
    x, y = (rng.integers(-(2**29), 2**29, (9, 7)) for _ in range(2))
    assert exact_products(x, y).tolist() == [[sum(int(a) * int(b) for a, b in zip(r, s, strict=True)) for s in y] for r in x]


def test_vectors_that_do_not_fit_together_are_an_error(spark):
    for vectors in ([[0.5] * 8, [0.5] * 4], [[0.5] * 6], [[3e30] * 8]):
        rows = [(i, v, 0, "", 0) for i, v in enumerate(vectors)]
        with pytest.raises(ValueError, match="components"):
            usable_vectors(spark.createDataFrame(rows, VECTORS), parts=4)


def test_no_vectors_give_no_codes(spark):
    vectors = usable_vectors(spark.createDataFrame([(1, None, 1, "", 0)], VECTORS))
    assert with_label_error(encode(vectors, fit_codebooks(vectors))).count() == 0


# Repeated passages


def plain_repeats(texts, window):
    """Kept text, number of words and removed words of each text."""
    listed = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in listed for i in range(len(w) - window + 1))
    found = []
    for words in listed:
        gone = set()
        for i in range(len(words) - window + 1):
            if seen[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        found.append((kept, len(words), len(gone)))
    return found


@pytest.mark.parametrize("window,anchor,letters", [(6, 2, "ab"), (9, 3, "abcd"), (12, 12, "abc"), (5, 1, "aB c\n")])
def test_repeats_equal_those_of_all_windows(spark, window, anchor, letters):
    rng = random.Random(window)
    texts = [None, "", " \t", "É 漢字 " * 9, "a " * 40, "a " * 3]
    passage = [rng.choice("abcdefgh") for _ in range(14)]
    for _ in range(60):
        words = [rng.choice(letters) + rng.choice("xy") for _ in range(rng.randrange(50))]
        at = rng.randrange(len(words) + 1)
        texts.append(" ".join(words[:at] + passage[rng.randrange(4) : rng.randrange(8, 15)] + words[at:]))
    texts += texts[6:9] * 4
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, first long, repeats string").repartition(5)
    found = {r.doc_id: (r.text, r.n_words, sum(x.n_words for x in r.repeats)) for r in without_repeats(documents, window, anchor).collect()}
    assert [found[i] for i in range(len(texts))] == plain_repeats(texts, window)


def test_rows_that_share_an_id_or_have_none_are_judged_by_their_text(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, f"one {passage}"), (1, "short and clean"), (None, f"{passage} two"), (None, None), (2, passage), (2, passage)]
    found = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kept = Counter((r.doc_id, r.text) for r in found)
    assert kept == Counter([(1, "one"), (1, "short and clean"), (None, "two"), (None, ""), (2, ""), (2, "")])
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


# Manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Top digest, and for each node what lies to the left and right of its way, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            pair = nodes[place // 2 * 2 : place // 2 * 2 + 2]
            proofs[i].append((pair[0] if place % 2 else "", pair[1] if place % 2 == 0 and len(pair) == 2 else ""))
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = [place // 2 for place in at]
    return nodes[0], proofs


def test_manifest_equals_plain_trees(spark):
    sizes = {None: 1, "": 3, "a": SEGMENT + 1, "b": 2 * SEGMENT, "é": 5}
    rows = [(i, lang, None if i == 2 else f"text {i}" * (i % 4), "x") for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string, digest string").repartition(7)
    leaf = leaf_digest(F.col("doc_id"), F.col("text"))
    found = manifest(table, leaf, F.col("lang"), F.col("doc_id"), doc_id=F.col("doc_id"), lang=F.col("lang"))
    got = {(r.lang, r.doc_id): r for r in found.withColumn("folded", folded(F.col("leaf"), F.col("proof"))).withColumn(
        "siblings", siblings_text(F.col("proof"))).collect()}

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for lang in sizes:
        leaves = [digest(field(i), field(t)) for i, la, t, _ in rows if la == lang]
        trees[lang] = (leaves, *plain_tree(leaves))
    root, above = plain_tree([top for _, top, _ in trees.values()])
    assert len(got) == len(rows)
    for (lang, (leaves, top, proofs)), way in zip(trees.items(), above, strict=True):
        for i, proof in enumerate(proofs):
            row = got[lang, i]
            assert (row.leaf, row.subroot, row.root, row.folded) == (leaves[i], top, root, root)
            assert [tuple(s) for s in row.proof] == proof + way
            assert row.siblings == "".join(a + b for a, b in proof + way)


def test_a_changed_row_does_not_fold_to_the_root_and_equal_rows_do(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (None, None), (None, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    leaf, other = leaf_digest(F.col("doc_id"), F.col("text")), leaf_digest(F.col("doc_id"), F.lit("other"))
    found = manifest(table, leaf, F.lit(None), F.col("doc_id"), other=other)
    assert found.where(folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 5
    assert found.where(folded(F.col("other"), F.col("proof")) == F.col("root")).count() == 0
    assert manifest(table.limit(0), leaf, F.lit(None), F.col("doc_id"), doc_id=F.col("doc_id")).count() == 0
