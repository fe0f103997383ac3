import hashlib
import re

import pytest

from tests.llm.corpora import (
    make_documents,
    make_documents_from_texts,
    make_edge_case_rows,
)
from tests.support import executed_plan, sort_rows, rows_of
from wardbook.llm.exact_dedup import ExactDedup, ascii_lower


def test_keeps_smallest_id_per_duplicate_group(spark):
    groups = ExactDedup().groups(
        make_documents_from_texts(spark, ["a", "A", "a", None, "", "a "])
    )
    assert rows_of(groups.drop("text_sha256")) == [
        (0, 0, 2, True),
        (1, 1, 1, True),
        (2, 0, 2, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 1, True),
    ]
    assert not re.search("Python|Arrow|Pandas", executed_plan(groups))


def test_ascii_only_case_folding_with_keep_largest(spark):
    docs = make_documents_from_texts(
        spark, ["CAFé", "café", "cafÉ", "K", "\N{KELVIN SIGN}", "k"]
    )
    dedup = ExactDedup(ascii_lower, keep_largest=True)
    groups = rows_of(dedup.groups(docs))
    assert [row[1] for row in groups] == [1, 1, 2, 5, 4, 5]
    assert groups[0][-1] == hashlib.sha256("café".encode()).hexdigest()
    assert rows_of(dedup.drop_copies(docs).select("doc_id")) == [(1,), (2,), (4,), (5,)]


@pytest.mark.usefixtures("nothing_is_small")
def test_handles_hash_collisions_and_skew(spark):
    texts = ["hot" if n % 3 == 0 else f"text {n % 700}" for n in range(3000)]
    docs = make_documents_from_texts(spark, texts)
    short_hash_dedup = ExactDedup(hash_bits=4)
    expected = [
        (n, texts.index(text), texts.count(text)) for n, text in enumerate(texts)
    ]
    assert [row[:3] for row in rows_of(short_hash_dedup.groups(docs))] == expected
    deduped_rows = rows_of(short_hash_dedup.drop_copies(docs).select("doc_id"))
    assert deduped_rows == sorted({(keep_id,) for _, keep_id, _ in expected})


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows() + [(None, "shared", "web"), (9, "shared", "web")]
    docs = make_documents(spark, rows)
    groups = rows_of(
        ExactDedup().groups(docs).where("group_size > 1").drop("text_sha256")
    )
    assert groups == sort_rows(
        [(1, 1, 2, True), (2, 1, 2, False), (None, 9, 2, False), (9, 9, 2, True)]
        + [(5, 5, 2, True)] * 2
    )
    deduped_df = ExactDedup().drop_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert rows_of(deduped_df.select(docs.columns[:3])) == sort_rows(
        set(rows) - {rows[1], rows[-2]}
    )


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert (
        ExactDedup().groups(docs).isEmpty() and ExactDedup().drop_copies(docs).isEmpty()
    )
