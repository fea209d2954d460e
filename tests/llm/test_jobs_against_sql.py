"""Compare jobs with their SQL equivalents on sample tables with added exact and near duplicates."""

import numpy as np

from mailgauge.llm import queries, queries_sql
from tests.llm import corpus
from tests.llm.corpus import to_multiset
from tests.support import database


def assert_matches_sql(spark, job, sql: str, data_dir, **tables) -> list[tuple]:
    connection = database(str(data_dir))
    for name, rows in tables.items():
        connection.register(name, rows)
    actual = job(spark, corpus.write_tables(data_dir, **tables))
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    rows = expected.fetchall()
    assert to_multiset(actual) == to_multiset(rows)
    return rows


def test_embedding_groups(spark, small_tables, tmp_path):
    rows = corpus.read_sample_rows(
        small_tables, "embeddings", "vec_id", "embedding", "label"
    )
    noise = np.random.default_rng(0).normal(0, 0.024, (300, 64))
    rows += [
        (-n, (rows[n % 90][1] + noise[n]).tolist(), rows[n % 90][2])
        for n in range(1, 300)
    ]
    vectors = corpus.arrow(rows, "vec_id LONG, embedding ARRAY<FLOAT>, label INT")
    job = queries.embedding_groups
    sql = queries_sql.EMBEDDING_GROUPS
    groups = assert_matches_sql(spark, job, sql, tmp_path, embeddings=vectors)
    assert 100 < sum(not kept for *_, kept in groups) < 290


def test_archived_pages(spark, medium_tables, tmp_path):
    rows = corpus.read_sample_rows(medium_tables, "pages", "page_id", "url", "html")
    rows += [(1000 + n, rows[n][1], rows[n % 20][2]) for n in range(100)]
    pages = corpus.arrow(rows, "page_id LONG, url STRING, html STRING")
    job = queries.archive_round_trip
    sql = queries_sql.ARCHIVED_PAGES
    records = assert_matches_sql(spark, job, sql, tmp_path, pages=pages)
    assert sum("revisit" in record for record in records) == 100
