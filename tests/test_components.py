"""Connected components of pair graphs."""

from nearcopy.operators import connected_components


def test_chains_and_stars(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y"), ("m", "n"), ("n", "o"), ("m", "o")]
    chain = [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(30)]
    pairs = spark.createDataFrame(edges + chain, "id_a string, id_b string")
    got = {r["id"]: (r["component"], r["size"]) for r in connected_components(pairs).collect()}
    assert got["d"] == ("a", 4) and got["a"] == ("a", 4)
    assert got["y"] == ("x", 2)
    assert got["o"] == ("m", 3)
    assert got["c30"] == ("c00", 31)
    assert len(got) == 4 + 2 + 3 + 31
