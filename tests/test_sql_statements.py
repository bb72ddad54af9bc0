"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from nearcopy.plans import line_jobs, table_jobs

CASES = [
    ("parse_line_records", line_jobs.LINE_CORPUS_SQL, line_jobs.parse_line_records),
    ("duplicate_line_ids", line_jobs.DUPLICATE_IDS_SQL, line_jobs.duplicate_line_ids),
    ("quarantine_lines", line_jobs.QUARANTINE_SQL, line_jobs.quarantine_lines),
    ("tokenize_articles", table_jobs.ARTICLE_WORDS_SQL, table_jobs.tokenize_articles),
    ("export_article_lines", table_jobs.ARTICLE_LINES_SQL, table_jobs.export_article_lines),
]


def normal(rows):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows)


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
def test_job_equals_its_sql(spark, data_dir, scale, name, sql, job):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for table in ("article_lines", "articles"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = normal(con.execute(sql).fetchall())
    got = job(spark, folder)
    assert normal([tuple(r) for r in got.collect()]) == expected
    assert len(expected) > 0
