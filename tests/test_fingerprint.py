from pyspark.sql import functions as F

from nearcopy.operators.pairs import fingerprint


def test_second_hash_is_not_a_function_of_the_first(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([4, 5],)], "v array<int>")
    first, second, _ = fingerprint("v")
    seed = 0x5BD1E995
    for row in df.select(first, second, F.xxhash64("v", F.lit(seed)).alias("rehashed")).collect():
        assert len({row["_h1"], row["_h2"], row["rehashed"]}) == 3
