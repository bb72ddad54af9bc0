"""Similarity joins against the brute-force model, on small corpora made up for the test."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from model import Model, components
from nearcopy.operators import (
    candidate_pairs,
    drop_short,
    jaccard_join,
    lsh_join,
    minhash_join,
    minhash_signatures,
    score_jaccard,
    score_minhash,
    self_pairs,
    tokenize,
)
from nearcopy.operators.joins import _agreeing_reps, _sets, jaccard_links, set_bitmaps, shared_prefixes, signature_blocks
from nearcopy.operators.pairs import collapse

VOCAB = ["w%d" % i for i in range(12)] + ["Cat", "cat", "a;b", "é", "x"]


def corpus(seed, n=60):
    """Random near-copy families, exact copies, short rows and repeated words."""
    rng = random.Random(seed)
    bases = [[rng.choice(VOCAB) for _ in range(rng.randint(3, 14))] for _ in range(8)]
    docs = {}
    for i in range(n):
        words = list(rng.choice(bases))
        for _ in range(rng.randint(0, 2)):
            if words and rng.random() < 0.5:
                words[rng.randrange(len(words))] = rng.choice(VOCAB)
            else:
                words.append(rng.choice(VOCAB))
        if rng.random() < 0.1:
            words = words[:1]
        docs[str(rng.choice([i, 1000 + i, 90 + i]))] = words
    return docs


def frame(spark, docs):
    rows = [(i, " ".join(w)) for i, w in docs.items()]
    return tokenize(spark.createDataFrame(rows, "k string, text string"), "k", "text")


def as_dict(df):
    return {(r["id_a"], r["id_b"]): r["sim"] for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("k,h,r,t", [(3, 100, 4, 0.8), (2, 20, 3, 0.15), (1, 16, 5, 0.5)])
def test_joins_match_the_model(spark, seed, k, h, r, t):
    docs = corpus(seed)
    model = Model(docs, k, h, r)
    shingled = drop_short(frame(spark, docs), k).select("id", "shingles").cache()
    assert as_dict(jaccard_join(shingled, t)) == model.jaccard(t)
    signatures = minhash_signatures(shingled, h).cache()
    assert as_dict(minhash_join(signatures, t, h)) == model.minhash(t)
    assert as_dict(lsh_join(signatures, r, t, h)) == model.lsh(t)
    got = {(x["id_a"], x["id_b"]) for x in candidate_pairs(signatures, r, h).collect()}
    assert got == model.candidates()


def test_salted_hot_keys_give_each_pair_once(spark):
    rows = [("k", f"id{i:03d}") for i in range(50)] + [("z", "a"), ("z", "b")]
    df = spark.createDataFrame(rows, "key string, id string")
    for hot in (1, 3, 7, 1000):
        pairs = self_pairs(df, ["key"], hot_rows=hot).select("id_a", "id_b").collect()
        assert len(pairs) == 50 * 49 // 2 + 1
        assert len(set(pairs)) == len(pairs)


def test_salted_joins_match_unsalted(spark):
    docs = corpus(7, n=80)
    model = Model(docs, 2, 20, 3)
    shingled = drop_short(frame(spark, docs), 2).select("id", "shingles")
    assert as_dict(jaccard_join(shingled, 0.3, hot_rows=2)) == model.jaccard(0.3)
    signatures = minhash_signatures(shingled, 20)
    assert as_dict(minhash_join(signatures, 0.15, 20, hot_rows=2)) == model.minhash(0.15)


def test_jaccard_values(spark):
    sets = spark.createDataFrame(
        [("a", [1, 2, 3]), ("b", [1, 2, 3]), ("c", [4, 5, 6]), ("d", [2, 3, 4]), ("e", [1, 2, 3, 4]), ("f", [3, 4, 5])],
        "id string, shingles array<int>",
    )
    pairs = spark.createDataFrame(
        [("a", "b"), ("a", "c"), ("a", "d"), ("d", "a"), ("e", "f")], "id_a string, id_b string"
    )
    got = {(r["id_a"], r["id_b"]): r["sim"] for r in score_jaccard(pairs, sets).collect()}
    assert got == {("a", "b"): 1.0, ("a", "c"): 0.0, ("a", "d"): 0.5, ("d", "a"): 0.5, ("e", "f"): 0.4}


def test_jaccard_needs_shingles(spark):
    sets = spark.createDataFrame([("a", None), ("b", [1, 2, 3])], "id string, shingles array<int>")
    pairs = spark.createDataFrame([("a", "b")], "id_a string, id_b string")
    with pytest.raises(Exception, match="without shingles"):
        score_jaccard(pairs, sets).collect()
    with pytest.raises(Exception, match="without shingles"):
        minhash_signatures(sets, 4).collect()


def test_signature_agreement(spark):
    sigs = spark.createDataFrame(
        [("l", [1, 2, 3, 4, 5]), ("s", [1, 2, 3, 4, 5]), ("d", [6, 7, 8, 9, 10]), ("p", [1, 2, 8, 9, 10]), ("q", [1, 7, 8, 9, 10])],
        "id string, signature array<int>",
    )
    pairs = spark.createDataFrame([("l", "s"), ("l", "d"), ("l", "p"), ("l", "q")], "id_a string, id_b string")
    got = {r["id_b"]: r["sim"] for r in score_minhash(pairs, sigs).collect()}
    assert got == {"s": 1.0, "d": 0.0, "p": 0.4, "q": 0.2}


def test_custom_signature_hashes(spark):
    sets = spark.createDataFrame([("x", [1, 2, 3, 4, 5]), ("y", [10, 20, 30])], "id string, shingles array<int>")
    funcs = [lambda x: x * 2, lambda x: x * 3, lambda x: x * 5]
    got = {r["id"]: r["signature"] for r in minhash_signatures(sets, hash_funcs=funcs).collect()}
    assert got["x"] == [2, 3, 5]
    funcs = [lambda x: x, lambda x: -x, lambda x: x * 2]
    assert minhash_signatures(sets.where(F.col("id") == "y"), hash_funcs=funcs).first()["signature"] == [10, -30, 20]


def test_threshold_edges(spark):
    sigs = spark.createDataFrame(
        [("a", list(range(100))), ("b", list(range(55)) + [-1] * 45)], "id string, signature array<int>"
    )
    assert as_dict(minhash_join(sigs, 0.55, 100)) == {("a", "b"): 0.55}
    assert as_dict(minhash_join(sigs, 0.56, 100)) == {}
    with pytest.raises(ValueError):
        minhash_join(sigs, 0.0, 100)
    assert signature_blocks(100, 0.55) is not None and len(signature_blocks(100, 0.55)) == 46
    assert signature_blocks(20, 1.5) is None


def test_string_order_of_ids(spark):
    docs = {"9": ["same", "words", "here"], "10": ["same", "words", "here"], "t980": ["x", "y", "z"], "t2023": ["x", "y", "z"]}
    pairs = as_dict(jaccard_join(drop_short(frame(spark, docs), 3), 0.8))
    assert pairs == {("10", "9"): 1.0, ("t2023", "t980"): 1.0}


def test_large_copy_family_with_tiny_chunks(spark):
    """A copy family far larger than the salting chunk, plus near copies and strangers."""
    docs = {f"c{i:03d}": ["shared", "footer", "text", "here", "again"] for i in range(40)}
    docs.update({f"n{i:02d}": ["shared", "footer", "text", "here", f"v{i}"] for i in range(10)})
    docs.update({f"s{i:02d}": [f"u{i}", "x", "y", "z"] for i in range(5)})
    model = Model(docs, 2, 20, 3)
    shingled = drop_short(frame(spark, docs), 2).select("id", "shingles")
    assert as_dict(jaccard_join(shingled, 0.5, hot_rows=3)) == model.jaccard(0.5)
    signatures = minhash_signatures(shingled, 20)
    assert as_dict(minhash_join(signatures, 0.5, 20, hot_rows=3)) == model.minhash(0.5)
    assert as_dict(lsh_join(signatures, 3, 0.5, 20, hot_rows=3)) == model.lsh(0.5)


@pytest.mark.parametrize("partitions,ansi", [(1, "true"), (7, "false")])
def test_results_do_not_depend_on_partitioning_or_ansi(spark, partitions, ansi):
    docs = corpus(11)
    model = Model(docs, 3, 100, 4)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        shingled = drop_short(frame(spark, docs).repartition(partitions), 3).select("id", "shingles")
        assert as_dict(jaccard_join(shingled, 0.6)) == model.jaccard(0.6)
        signatures = minhash_signatures(shingled, 100)
        assert as_dict(minhash_join(signatures, 0.6, 100)) == model.minhash(0.6)
        assert as_dict(lsh_join(signatures, 4, 0.6, 100)) == model.lsh(0.6)
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_links_grow_linearly_with_a_copy_family(spark):
    docs = {f"c{i:03d}": ["shared", "footer", "text", "here", "again"] for i in range(200)}
    docs |= {"near": ["shared", "footer", "text", "here", "else"], "other": ["u", "x", "y", "z"]}
    shingled = drop_short(frame(spark, docs), 2).select("id", "shingles")
    links = jaccard_links(collapse(_sets(shingled), "shingles"), 0.5).collect()
    assert len(links) == 200
    assert components((r["id_a"], r["id_b"]) for r in links) == components(Model(docs, 2, 4, 2).jaccard(0.5))


def test_planning_a_join_starts_no_job(spark):
    shingled = drop_short(frame(spark, corpus(5)), 2).select("id", "shingles")
    signatures = minhash_signatures(shingled, 20)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("only-planning", "joins that are planned but not run")
    try:
        planned = [jaccard_join(shingled, 0.5), minhash_join(signatures, 0.8, 20), minhash_join(signatures, 0.15, 20), lsh_join(signatures, 3, 0.5, 20)]
        assert not tracker.getJobIdsForGroup("only-planning")
        planned[0].count()
        assert tracker.getJobIdsForGroup("only-planning")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_a_loose_estimate_join_reads_signatures_once(spark):
    signatures = minhash_signatures(drop_short(frame(spark, corpus(5)), 2), 20)
    plan = minhash_join(signatures, 0.15, 20)._jdf.queryExecution().optimizedPlan().toString()
    assert "signature_a" not in plan and "signature_b" not in plan


def test_loose_pairs_that_agree_too_rarely_leave_before_any_shuffle(spark):
    # 40 signatures that all agree in their first value; only the first two agree in three.
    rows = [(f"{i:02}", [7] + [100 * i + j for j in range(19)]) for i in range(40)]
    rows[1][1][1:3] = rows[0][1][1:3]
    reps = spark.createDataFrame(rows, "id string, signature array<int>")
    met = _agreeing_reps(reps, 0.15, 20, hot_rows=8)
    assert {tuple(r) for r in met.collect()} == {("00", "01")}
    assert met.count() == 3  # once for each position: pairs have not been brought together
    assert as_dict(minhash_join(reps, 0.15, 20)) == {("00", "01"): 0.15}


def test_bitmaps_differ_in_no_more_bits_than_sets_in_shingles(spark):
    rng = random.Random(5)
    sets = {str(i): rng.sample(range(-(2**31), 2**31), 90) for i in range(20)}
    sets["near"] = sets["0"][:85] + [1, 2, 3]
    found = set_bitmaps(spark.createDataFrame(list(sets.items()), "id string, shingles array<int>")).collect()
    bits = {row["id"]: [value & (2**64 - 1) for value in row[1:]] for row in found}
    for i in sets:
        for j in sets:
            differing = sum((x ^ y).bit_count() for x, y in zip(bits[i], bits[j]))
            assert differing <= len(set(sets[i]) ^ set(sets[j]))
            # Unrelated sets are told apart at Jaccard 0.8, where 20 shingles may differ.
            assert differing > 20 or i == j or {i, j} == {"0", "near"}


def test_only_shared_shingles_of_prefixes_are_shuffled(spark):
    # Each set has the common shingles 0 to 7; only "a" and "b" share rare ones.
    sets = {"a": [*range(8), 100, 101], "b": [*range(8), 100, 102], "c": [*range(8), 103, 104], "d": [*range(8), 105, 106]}
    families = collapse(spark.createDataFrame(list(sets.items()), "id string, shingles array<int>"), "shingles")
    rows = shared_prefixes(families.reps, 0.95).collect()
    assert sorted((r["id"], r["n"], r["x"], r["place"], r["df"]) for r in rows) == [("a", 10, 100, 2, 2), ("b", 10, 100, 2, 2)]
    links = jaccard_links(replace(families, counted=True), 0.95)
    assert "explode(shingles" not in links._jdf.queryExecution().executedPlan().toString()
