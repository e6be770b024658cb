"""The corpus pipeline on whole small tables, and its tokenizer on texts with added tokens.  All texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from feedlake.llm.packing import END_TOKEN, Encoder, pack

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {
    "documents": DOCUMENTS,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def test_ids_equal_the_tokenizers_around_added_tokens():
    from tokenizers import Tokenizer

    tokenizer, rng = Tokenizer.from_file(VOCABULARY), random.Random(6)
    with open(VOCABULARY) as f:
        encoder = Encoder(f.read())
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    assert added
    parts = [*added, *(a.upper() for a in added), "Word", "word", "É", "42", ".", "!?", " ", " ", "\n", "<|", "|>"]
    for _ in range(500):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, text


def write(spark, folder, **rows):
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_stages_run_in_order_and_drop_only_what_they_should(spark, tmp_path):
    rng = random.Random(2)

    def text(n):
        return " ".join(rng.choice("river stone cloud meadow lantern bridge".split()) + str(rng.randrange(900)) for _ in range(n))

    clean, item, copied = [text(80) for _ in range(40)], text(30), text(90)
    texts = [*clean, copied, copied + " end", f"{text(20)} {item} {text(20)}", f"{text(30)} ask jane@mail.example.com {text(30)}", None, ""]
    rows = [(i, t, "en", "web", 0) for i, t in enumerate(texts)]
    folder = write(spark, str(tmp_path), documents=rows, benchmark=[(1, item)])
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, folder)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        kept[name] = docs
    assert list(kept) == ["toxicity", "near_duplicates", "decontamination", "personal_data", "packing"]
    ids = {name: {r.doc_id for r in d.select("doc_id").collect()} for name, d in kept.items()}
    assert ids["toxicity"] == set(range(len(texts)))
    # The copy, and of the two texts without words the later one.
    assert ids["toxicity"] - ids["near_duplicates"] == {41, 45}
    assert ids["near_duplicates"] - ids["decontamination"] == {42}
    assert ids["decontamination"] == ids["personal_data"] == ids["packing"]
    redacted = {r.doc_id: r.text for r in kept["personal_data"].collect()}
    assert "jane@" not in redacted[43]
    assert [redacted[i] for i in range(40)] == clean
    for name in list(kept)[:-1]:
        assert kept[name].columns == DOCUMENTS.replace(",", "").split()[::2]


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_odd_and_empty_tables_are_packed_whole(spark, data_root, tmp_path, folder):
    path = os.path.join(data_root, folder) if folder == "odd" else write(spark, str(tmp_path))
    found = corpus_pipeline.run(spark, path)
    pieces = found.groupBy("doc_id", "doc_tokens").agg({"length": "sum"}).collect()
    assert all(r[2] % r.doc_tokens == 0 for r in pieces)
    assert (len(pieces) > 500) == (folder == "odd")


def test_an_empty_document_is_its_end_token(spark):
    found = pack(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), VOCABULARY).collect()
    assert sorted((r.doc_id, r.length, r.doc_tokens) for r in found) == [(1, 1, 1), (2, 1, 1)]
    assert END_TOKEN == 2
