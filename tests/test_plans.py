"""Plan shapes: no cartesian products, filters reach the scan."""

import os

from nearcopy.plans import line_jobs
from nearcopy.plans.corpora import shared_documents
from nearcopy.plans.pipeline import Settings, SimilarityRun


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_joins_have_no_cartesian_product(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    for job in (line_jobs.jaccard_join_lines, line_jobs.minhash_join_lines, line_jobs.lsh_join_lines):
        plan = physical(job(spark, tables))
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = physical(shared_documents(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_line_filter_reaches_the_scan(spark, data_dir):
    from nearcopy.plans.corpora import line_documents

    plan = physical(line_documents(spark, os.path.join(data_dir, "sf0.001")))
    assert "StringContains(value, )" in plan
    assert "PartialAggregate" in plan or plan.count("Aggregate") >= 2


def test_a_self_join_of_a_run_shuffles_its_rows_once(spark):
    # Made-up texts; without broadcasts the join shuffles as it does on large tables.
    docs = spark.range(300).selectExpr("cast(id as string) id", "4 n_words", "array('a', string(id % 7), string(id % 11), 'b') words")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run = SimilarityRun(docs, Settings(shingle_size=1, num_hashes=20))
        for pairs in (run.jaccard(), run.minhash(), run.lsh()):
            assert pairs.collect()
            final = physical(pairs).split("== Initial Plan ==")[0]
            assert "ReusedExchange" in final
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
