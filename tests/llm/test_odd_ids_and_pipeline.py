"""Rows that repeat an id or have none, tables without labels, and the whole pipeline. All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nearcopy.llm.mixing import mix, mixed_rows
from nearcopy.llm.packing import pack
from nearcopy.llm.quality_votes import quality_scores
from nearcopy.llm.repeated_bytes import LENGTH, without_repeated_bytes


def sentences(rng, n):
    """Text with the marks and small words of plain prose, in ``n`` sentences."""
    small = "the of and to that is in with have be".split()
    word = lambda: rng.choice(small) if rng.random() < 0.4 else "".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 9)))
    return " ".join(" ".join(word() for _ in range(rng.randint(8, 14))).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(8)
    shared = sentences(rng, 5)
    texts = [f"{sentences(rng, 4)} é {shared} {sentences(rng, 4)}" for _ in range(6)] + [sentences(rng, 9) for _ in range(4)]
    ids = [1, 1, None, None, 2, 3, 1, None, 4, 5]
    rows = [*zip(ids, texts, strict=True), (1, texts[0]), (None, texts[7]), (None, None), (1, ""), (6, None)]
    return [(i, t, "ab"[k % 2]) for k, (i, t) in enumerate(rows)]


SCHEMA = "doc_id long, text string, source string"


def test_repeated_bytes_of_odd_ids_equal_brute_force(spark, odd_rows):
    data = [(i, (t or "").encode()) for i, t, _ in odd_rows]
    often = Counter(t[i : i + LENGTH] for _, t in data for i in range(len(t) - LENGTH + 1))
    expected = []
    for key, text in data:
        gone = {i + k for i in range(len(text) - LENGTH + 1) if often[text[i : i + LENGTH]] > 1 for k in range(LENGTH)}
        expected.append((key or 0, bytes(b for i, b in enumerate(text) if i not in gone)))
    found = without_repeated_bytes(spark.createDataFrame(odd_rows, SCHEMA).repartition(4))
    assert sorted((r["id"] or 0, bytes(r["kept"])) for r in found.collect()) == sorted(expected)


def test_rows_without_an_id_are_mixed_like_others(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    rows = mix(docs).collect()
    assert len(rows) == len(odd_rows)
    taken = defaultdict(int)
    for row in rows:
        taken[row["source"]] += row["taken"]
    assert all(abs(taken[r["source"]] - r["target"]) <= 1 for r in rows)
    whole = {(r["id"], r["text_hash"]) for r in rows if r["size"] and r["taken"] >= r["size"]}
    mixed = mixed_rows(docs).select("doc_id", F.xxhash64("text")).collect()
    assert any(key is None for key, _ in whole) and whole <= {tuple(r) for r in mixed}


def test_scores_without_labels_are_undecided(spark):
    docs = spark.createDataFrame([(1, "Some text."), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r["score"] for r in quality_scores(docs, labels).collect()] == [0.5, 0.5]
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_packed_ids_are_those_of_the_tokenizer(spark, odd_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {k: t for k, (_, t, _) in enumerate(odd_rows)} | {100: "It's 3.5%, (really)... don't;ok 漢字 🙂\t\n x", 101: "a" * 3000}
    pieces = defaultdict(list)
    for r in pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        pieces[r["id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
    for key, text in texts.items():
        assert sum((ids for _, ids in sorted(pieces[key])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_pipeline_packs_good_documents_once(spark, tmp_path):
    rng = random.Random(9)
    good = [sentences(rng, 30) for _ in range(12)]
    rows = [(i, t, "en", "a", len(t)) for i, t in enumerate(good)]
    rows += [(20, good[3], "en", "a", len(good[3])), (21, good[4] + " More.", "en", "a", len(good[4]) + 6)]  # an exact and a near copy
    rows += [(30, "buy now " * 200, "en", "a", 1600), (31, "", "en", "a", 0), (32, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["id"] for r in packed}
    assert ids <= {*range(12), 20, 21} and len(ids) == 12 and len(ids & {3, 20}) == len(ids & {4, 21}) == 1
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048
