"""Registered jobs over the smallest collection tables, checked against the brute-force model."""

import os

import pyarrow.parquet as pq
import pytest

from model import Model, components, line_corpus
from nearcopy.plans import line_jobs, table_jobs


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def model(tables):
    rows = pq.read_table(os.path.join(tables, "article_lines.parquet")).to_pylist()
    return line_corpus(rows), Model(line_corpus(rows))


def pairs(df):
    return {(r["id_a"], r["id_b"]): r["sim"] for r in df.collect()}


def test_line_corpus_matches(spark, tables, model):
    docs, _ = model
    got = {r["id"]: r["words"] for r in line_jobs.parse_line_records(spark, tables).collect()}
    assert got == docs


def test_line_joins_match(spark, tables, model):
    _, m = model
    assert pairs(line_jobs.jaccard_join_lines(spark, tables)) == m.jaccard(0.8)
    assert pairs(line_jobs.minhash_join_lines(spark, tables)) == m.minhash(0.8)
    assert pairs(line_jobs.lsh_join_lines(spark, tables)) == m.lsh(0.8)


def test_documents_at_least_80_percent_alike(spark, tables):
    assert table_jobs.jaccard_join_documents(spark, tables).count() == 16


def test_story_families_and_site_rates(spark, tables):
    articles = pq.read_table(os.path.join(tables, "articles.parquet")).to_pylist()
    sites = {str(r["article_id"]): r["site_id"] for r in articles}
    words = {str(r["article_id"]): [w for w in (r["body"] or "").split(" ") if w] for r in articles}
    found = Model(words, h=1, r=1).jaccard(0.8)
    families = components(found)
    got = {r["id"]: r for r in table_jobs.near_duplicate_components_articles(spark, tables).collect()}
    assert {i: (r["component"], r["size"]) for i, r in got.items()} == families
    for i, r in got.items():
        assert r["n_sites"] == len({sites[j] for j in families if families[j][0] == families[i][0]})
    copied = {i for pair in found for i in pair}
    for r in table_jobs.site_duplicate_rates(spark, tables).collect():
        own = [i for i, site in sites.items() if site == r["site_id"]]
        assert (r["n_articles"], r["n_with_copy"]) == (len(own), len(copied.intersection(own)))
        assert r["share"] == (len(copied.intersection(own)) / len(own) if own else None)
