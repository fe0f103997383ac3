from tests.llm.corpora import make_documents, make_documents_from_texts
from tests.support import executed_plan, rows_of, table
from wardbook.llm import corpus


def test_prefilter_preserves_all_rows_and_has_no_false_negatives(spark, monkeypatch):
    df = spark.range(2000).toDF("doc_id")
    keys_df = df.filter("doc_id % 100 = 0")
    assert rows_of(corpus.sieve(df, keys_df).suspects) == rows_of(keys_df)

    monkeypatch.setattr(corpus, "_SIEVE_WORDS", 1)
    candidates, unmatched = map(rows_of, corpus.sieve(df, keys_df))
    assert set(rows_of(keys_df)) < set(candidates) and sorted(
        candidates + unmatched
    ) == rows_of(df)


def test_prefilter_does_not_shuffle_unmatched_rows(spark, nothing_is_small):
    docs = make_documents_from_texts(spark, "abc")
    plan = executed_plan(corpus.sieve(docs, docs.select("doc_id").limit(1)).cleared)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = make_documents(spark, [(1, "a"), (2, None), (3, "c"), (None, "d")])
    labels = table(
        spark, "doc_id long, label int", [(1, 0), (1, 1), (2, 0), (3, None), (None, 1)]
    )
    sample = corpus.sample_labelled_texts(docs, labels, 9).drop("text_hash")
    assert rows_of(sample) == [(1, "a", 1), (2, "", 0)]
    assert corpus.sample_labelled_texts(docs, labels, 1).count() == 1
