"""Pinned values of the hash functions and score formatting."""

import pytest
from pyspark.sql import functions as F

from model import coefficients, crc, minhash
from nearcopy.functions import (
    band_bucket,
    crc32_int,
    hash_coefficients,
    minhash_value,
    score_text,
)
from nearcopy.operators import band_keys, minhash_signatures, shingle, tokenize


def test_crc_of_words(spark):
    df = spark.createDataFrame([("cat",), ("é",)], "w string")
    got = [r[0] for r in df.select(crc32_int(F.col("w"))).collect()]
    assert got == [-1637989464, 235179326]
    assert got == [crc("cat"), crc("é")]


def test_coefficients_match_the_java_generator():
    a, b = hash_coefficients(100)
    assert (a[0], a[1], a[99]) == (-3138129117299830504, 6219097268827083222, 4145908505464391395)
    assert (b[0], b[1], b[99]) == (7693145936635194795, -1123954345688587552, 1821084272116331768)
    assert (a, b) == coefficients(100)


def test_family_changes_with_its_length():
    a4, _ = hash_coefficients(4)
    a100, _ = hash_coefficients(100)
    assert a4 == a100[:4]
    assert hash_coefficients(4)[1] != hash_coefficients(100)[1][:4]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_minhash_value_extremes(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        xs = [-(2**31), -1, 0, 1, 2**31 - 1, 123456789]
        coefs = [(-(2**63), 2**63 - 1), (2**63 - 1, -(2**63)), (-3138129117299830504, 7693145936635194795)]
        df = spark.createDataFrame([(x,) for x in xs], "x int")
        for a, b in coefs:
            got = [r[0] for r in df.select(minhash_value(F.col("x"), a, b)).collect()]
            assert got == [minhash(x, a, b) for x in xs]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_shingles_signature_and_bands_of_a_sentence(spark):
    raw = spark.createDataFrame([("x", "the cat sat on mat")], "id string, text string")
    shingled = shingle(tokenize(raw, "id", "text"), 2)
    assert shingled.first()["shingles"] == [1980480342, -1294248548, 472549052, 583605520]
    for method in ("arrow", "columns"):
        sig = minhash_signatures(shingled, 4, method=method)
        assert sig.first()["signature"] == [-891061892, -1617640188, -2030934840, 200555736]
    bands = band_keys(minhash_signatures(shingled, 4), 3, 4).orderBy("band").collect()
    assert [(r["band"], r["bucket"]) for r in bands] == [(0, 1403053705), (1, -1771069883)]


def test_band_bucket_text(spark):
    df = spark.createDataFrame([([0, -891061892, -1617640188, -2030934840],)], "v array<int>")
    got = df.select(band_bucket(0, F.slice("v", 2, 3))).first()[0]
    assert got == 1403053705 == crc("List(0, -891061892, -1617640188, -2030934840)")


def test_scores_are_floored_to_five_places(spark):
    df = spark.createDataFrame([(0.29,), (0.57,), (0.58,), (1.0,), (0.15,)], "v double")
    got = [r[0] for r in df.select(score_text(F.col("v"))).collect()]
    assert got == ["0.28999", "0.56999", "0.57999", "1.00000", "0.15000"]
