"""Tests for the built-in corpus queries against the sample datasets."""

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of
from wardbook.llm import queries, queries_sql
from wardbook.llm.queries import read_table


@pytest.fixture(scope="module")
def corpus_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "query",
    [queries.exact_copy_groups, queries.near_copy_classes, queries.archived_pages],
)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        expected = connection.sql(getattr(queries_sql, query.__name__.upper()))
        result = query(spark, corpus_dir)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_detects_toxicity_in_held_out_documents(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    labels = read_table(spark, sf_dir, "labels")
    scores = queries.toxicity_scores(spark, sf_dir).join(labels, "doc_id")
    positive_rates = dict(
        rows_of(scores.filter("held_out").groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.8


def test_quality_filter_generalises_to_held_out_documents(spark, corpus_dir):
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    sample = queries.resample_by_quality(docs, labels.filter("doc_id % 3 > 0"))
    held_out = sample.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    retention_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[0] < 0.2 and retention_rates[1] > 0.95


def test_detects_all_licence_notices_in_sample(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents")
    expected_ids = docs.filter(
        docs.text.rlike("Licensed|License|rights reserved")
    ).select("doc_id")
    findings = queries.licence_findings(spark, corpus_dir)
    assert findings.count() == docs.count()
    assert rows_of(findings.filter("licences != ''").select("doc_id")) == rows_of(
        expected_ids
    )
