"""Revisions, changed reports, stories, borrowed and embedded text against brute force on the smallest tables."""

import os

import pyarrow.parquet as pq
import pytest

from model import  shingles
from nearcopy.plans import diagnostics


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def lines(tables):
    return pq.read_table(os.path.join(tables, "article_lines.parquet")).to_pylist()


@pytest.fixture(scope="module")
def articles(tables):
    rows = pq.read_table(os.path.join(tables, "articles.parquet")).to_pylist()
    for r in rows:
        r["shingles"] = shingles([w for w in (r["body"] or "").split(" ") if w], 3)
    return rows


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_colliding_shingles(spark, tables):
    # No collisions are expected in so small a table, only that none is made up.
    assert diagnostics.colliding_shingle_hashes(spark, tables).count() == 0
