"""Lining up the methods and formatting the report."""

from nearcopy.operators import compare_methods, format_report


def test_full_outer_alignment_and_formatting(spark):
    jac = spark.createDataFrame([("t2023", "t980", 0.98734), ("a", "b", 0.8)], "id_a string, id_b string, sim double")
    est = spark.createDataFrame([("t2023", "t980", 0.95), ("t3174", "t3176", 0.2)], "id_a string, id_b string, sim double")
    lsh = spark.createDataFrame([("t2023", "t980", 0.95)], "id_a string, id_b string, sim double")
    rows = format_report(compare_methods(jac, est, lsh)).collect()
    assert [tuple(r) for r in rows] == [
        ("a,b", "0.80000", "---", "---"),
        ("t2023,t980", "0.98734", "0.95000", "0.95000"),
        ("t3174,t3176", "---", "0.20000", "---"),
    ]


def test_skipped_methods_are_null(spark):
    lsh = spark.createDataFrame([("x", "y", 0.15)], "id_a string, id_b string, sim double")
    row = compare_methods(None, None, lsh).first()
    assert (row["jaccard"], row["minhash"], row["lsh"]) == (None, None, 0.15)
    assert tuple(format_report(compare_methods(None, None, lsh)).first()) == ("x,y", "---", "---", "0.15000")
