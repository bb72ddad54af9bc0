"""Derived line-corpus jobs on the smallest tables, against the brute-force model."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from model import Model, bands, line_corpus
from nearcopy.plans import diagnostics, line_jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def rows(tables):
    return pq.read_table(os.path.join(tables, "article_lines.parquet")).to_pylist()


@pytest.fixture(scope="module")
def model(rows):
    return Model(line_corpus(rows))


def test_signatures_and_band_keys(spark, tables, model):
    got = {}
    for r in line_jobs.minhash_signatures_lines(spark, tables).collect():
        got.setdefault(r["id"], {})[r["position"]] = r["value"]
    assert {i: [p[j] for j in range(100)] for i, p in got.items()} == model.sigs
    keys = {(r["id"], r["band"]): r["bucket"] for r in line_jobs.band_keys_lines(spark, tables).collect()}
    expected = {(i, b): v for i, s in model.sigs.items() for b, v in enumerate(bands(s, 4))}
    assert keys == expected


def test_pairs_per_band_and_shared_bands(spark, tables, model):
    per_band = Counter()
    shared = Counter()
    buckets: dict[tuple, list] = {}
    for i, s in model.sigs.items():
        for b, v in enumerate(bands(s, 4)):
            buckets.setdefault((b, v), []).append(i)
    for (b, _), ids in buckets.items():
        per_band[b] += len(ids) * (len(ids) - 1) // 2
        for x in ids:
            for y in ids:
                if x.encode() < y.encode():
                    shared[(x, y)] += 1
    got = {r["band"]: r["n_pairs"] for r in diagnostics.candidate_pairs_per_band(spark, tables).collect()}
    assert got == {b: per_band.get(b, 0) for b in range(25)}
    got = {(r["id_a"], r["id_b"]): r["n_bands"] for r in diagnostics.shared_band_counts(spark, tables).collect()}
    assert got == dict(shared)


def test_corpus_profile(spark, tables, rows, model):
    docs = line_corpus(rows)
    row = diagnostics.corpus_profile(spark, tables).first()
    assert row["n_documents"] == len(docs)
    assert row["n_words"] == sum(len(w) for w in docs.values())
    assert row["n_short"] == sum(len(w) < 3 for w in docs.values())
    assert row["n_non_ascii"] == sum(any(ord(c) > 127 for w in ws for c in w) for ws in docs.values())
    counts = Counter(x for s in model.sets.values() for x in s)
    assert row["n_distinct_shingles"] == len(counts)
    assert row["max_docs_per_shingle"] == max(counts.values())
    texts = Counter(tuple(w) for w in docs.values())
    assert row["n_identical_texts"] == sum(n for n in texts.values() if n > 1)
