"""Parsing of landing lines and table text."""

import datetime as dt

import pytest

from nearcopy.operators import duplicate_ids, drop_short, line_corpus, parse_records, quarantine, tokenize

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "path string, line_no bigint, value string, batch_id bigint, ingested_at timestamp"


def landing(spark, values, batch=1, path="f.txt", start=0):
    rows = [(path, start + i + 1, v, batch, T0 + dt.timedelta(seconds=start + i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


def test_edge_rows_of_the_line_form(spark):
    lines = landing(spark, ["", "lonely", "d1 ", "  d2  a b ", "   ", None, "d3 a a a a", "d5 a;b\tc\r"])
    docs = {r["id"]: (r["n_words"], r["words"]) for r in line_corpus(lines).collect()}
    assert docs == {
        "d1": (0, []),
        "d2": (2, ["a", "b"]),
        "d3": (4, ["a", "a", "a", "a"]),
        "d5": (1, ["a;b\tc\r"]),
    }


def test_literal_and_regex_delimiters(spark):
    lines = spark.createDataFrame([("d8.a.b",)], "value string")
    assert parse_records(lines, delimiter=".").first()["words"] == ["a", "b"]
    assert parse_records(lines, delimiter=".", regex=True).count() == 0


def test_strict_mode_fails_on_a_line_of_delimiters(spark):
    lines = spark.createDataFrame([("d1 a b",), ("   ",)], "value string")
    with pytest.raises(Exception, match="nothing but delimiters"):
        parse_records(lines, strict=True).collect()
    assert parse_records(spark.createDataFrame([("d1 a b",)], "value string"), strict=True).count() == 1


def test_latest_line_wins_and_copies_count_once(spark):
    first = landing(spark, ["t1 old text here", "t2 only once"], batch=1)
    later = landing(spark, ["t1 new text", "t1 new text"], batch=2, start=100)
    # An identical repeated row of the winning line: same path, batch and line number.
    repeat = landing(spark, ["t1 new text"], batch=2, start=100)
    docs = {r["id"]: r["words"] for r in line_corpus(first.union(later).union(repeat)).collect()}
    assert docs == {"t1": ["new", "text"], "t2": ["only", "once"]}


def test_table_form_keeps_line_breaks_inside_words(spark):
    df = spark.createDataFrame([(1, "end.\n\nNext word"), (2, None), (3, "   ")], "k long, body string")
    got = {r["id"]: (r["n_words"], r["words"]) for r in tokenize(df, "k", "body").collect()}
    assert got == {"1": (2, ["end.\n\nNext", "word"]), "2": (0, []), "3": (0, [])}


def test_shingle_counts(spark):
    df = spark.createDataFrame(
        [("a", "the cat sat on mat"), ("b", "cat"), ("c", "the cat sat"), ("d", "a a a a")],
        "id string, text string",
    )
    docs = tokenize(df, "id", "text")
    k2 = {r["id"]: len(r["shingles"]) for r in drop_short(docs, 2).collect()}
    assert k2 == {"a": 4, "c": 2, "d": 1}
    k3 = {r["id"]: len(r["shingles"]) for r in drop_short(docs, 3).collect()}
    assert k3 == {"a": 3, "c": 1, "d": 1}
    for k in range(1, 6):
        row = drop_short(tokenize(spark.createDataFrame([("q", "the quick brown fox jumps")], "id string, text string"), "id", "text"), k).first()
        assert len(row["shingles"]) == 6 - k


def test_quarantine_reasons(spark):
    lines = landing(spark, [None, "lonely", "   ", "t1 a b c", "t1 a b c d", "t2 a b"])
    got = {r["line_no"]: r["reason"] for r in quarantine(lines).collect()}
    assert got == {1: "null", 2: "no_delimiter", 3: "no_tokens", 4: "superseded", 6: "short"}


def test_duplicate_ids(spark):
    lines = landing(spark, ["t1 a b", "t1 a  b", "t1 A b", "t2 x"])
    got = {r["id"]: (r["n_rows"], r["n_texts"]) for r in duplicate_ids(lines).collect()}
    assert got == {"t1": (3, 2)}


def test_shingle_size_must_be_positive(spark):
    df = spark.createDataFrame([("a", "x y")], "id string, text string")
    with pytest.raises(ValueError):
        drop_short(tokenize(df, "id", "text"), 0)


def test_tab_delimiter_keeps_spaces_inside_words(spark):
    lines = landing(spark, ["t1\tone two\tthree", "t2 only spaces here", "t3\t\tfour"])
    docs = {r["id"]: r["words"] for r in line_corpus(lines, delimiter="\t").collect()}
    assert docs == {"t1": ["one two", "three"], "t3": ["four"]}


def test_unique_id_check(spark):
    from nearcopy.operators import check_unique_ids, tokenize

    ok = tokenize(spark.createDataFrame([("a", "x y z"), ("b", "x y z")], "k string, t string"), "k", "t")
    assert check_unique_ids(ok) is ok
    twice = tokenize(spark.createDataFrame([("a", "x y z"), ("a", "q r s")], "k string, t string"), "k", "t")
    with pytest.raises(ValueError, match="more than once"):
        check_unique_ids(twice)
