"""Tests that compare jobs expressible in SQL against DuckDB results."""

import duckdb
import pytest

from litlode.operators.articles import ARTICLE_SAMPLE_SQL
from litlode.operators.updates import MERGED_FILES_SQL
from litlode.plans import articles
from tests.compare import assert_same_rows


def run_sql(sql, data_dir, *tables):
    with duckdb.connect() as connection:
        for table in tables:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()


def test_sample_articles_matches_duckdb(spark, sample):
    expected = run_sql(ARTICLE_SAMPLE_SQL, sample.data_dir, "article_files")
    assert expected
    assert_same_rows(articles.sample_articles(spark, sample.data_dir), expected)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_merge_article_updates_matches_duckdb(spark, request, tables):
    data_dir = request.getfixturevalue(tables).data_dir
    expected = run_sql(MERGED_FILES_SQL, data_dir, "article_files", "article_updates")
    assert_same_rows(articles.merge_article_updates(spark, data_dir), expected)
