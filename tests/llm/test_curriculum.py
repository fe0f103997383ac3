import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.llm.corpora import make_documents, make_edge_case_rows
from tests.support import rows_of, table
from wardbook.llm.curriculum import (
    sort_in_training_order,
    compute_document_sizes,
    number_draws,
    plan_mix,
    sort_draws,
)
from wardbook.llm.queries import curriculum_mix, mix_by_source


def make_schedules(spark, *rows):
    return table(spark, "source string, weights array<double>", rows)


def make_corpus(spark, **sizes_by_source: list[int]):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_documents(spark, [(n, *row) for n, row in enumerate(rows)])


def test_redistributes_excess_budget_within_epoch_limit(spark):
    docs = make_corpus(
        spark, a=[5] * 2, b=[5] * 8, c=[5] * 30, d=[5] * 40, unlisted=[5] * 20
    )
    weights = make_schedules(
        spark, *zip("abcde", [[4.0], [1.0], [0.0, 4.0], [1.0], [9.0]])
    )
    plan = plan_mix(compute_document_sizes(docs), weights, budget=1.1, max_epochs=2)
    assert rows_of(plan.groupBy("source", "source_size", "target").sum("taken")) == [
        ("a", 10, 20, 20),
        ("b", 40, 80, 80),
        ("c", 150, pytest.approx(300), 300),
        ("d", 200, pytest.approx(150), 150),
        ("unlisted", 100, 0, 0),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_word_sampling_rate_follows_source_schedule(spark):
    rng = random.Random(6)
    schedules = {"hot": [0.0, 3.0, 0.0, 0.0, 1.0], "fading": [1.0, 0.0]}
    hot_sizes, fading_sizes = (
        rng.choices(range(1, 9), k=count) for count in (3000, 1000)
    )
    docs = make_corpus(spark, hot=hot_sizes, fading=fading_sizes)
    weights = make_schedules(spark, *schedules.items())
    plan = plan_mix(compute_document_sizes(docs), weights, 1.3, max_epochs=2).collect()
    progress = np.linspace(0, 1, 40_001)
    for source, schedule in schedules.items():
        source_rows = [row for row in plan if row.source == source]
        positions, sizes = np.array(
            sorted((pos, r.size) for r in source_rows for pos in r.positions)
        ).T
        cum_weights = np.cumsum(
            np.interp(progress, np.linspace(0, 1, len(schedule)), schedule)
        )
        expected_words = np.interp(
            positions, progress, cum_weights / cum_weights[-1] * source_rows[0].target
        )
        assert np.abs(np.cumsum(sizes) - sizes / 2 - expected_words).max() < 1
        assert abs(sizes.sum() - source_rows[0].target) <= 4
    assert sorted(plan) == sorted(
        plan_mix(compute_document_sizes(docs.repartition(7)), weights, 1.3, 2).collect()
    )


def test_sorts_documents_by_position(spark):
    docs = make_corpus(spark, a=[3] * 40, b=[2] * 200, c=[7] * 10)
    plan = mix_by_source(docs)
    draws = sorted((pos, row.doc_id) for row in plan.collect() for pos in row.positions)
    sorted_df = sort_in_training_order(docs, plan)
    assert sorted_df.dtypes == docs.dtypes
    assert [row.doc_id for row in sorted_df.collect()] == [
        doc_id for _, doc_id in draws
    ]


def max_position_error(plan) -> float:
    draws = sorted((pos, row.size) for row in plan.collect() for pos in row.positions)
    positions, sizes = np.array(draws).T
    return np.abs((np.cumsum(sizes) - sizes / 2) / sizes.sum() - positions).max()


def test_position_matches_cumulative_word_fraction(spark):
    docs = make_corpus(spark, a=[3] * 400, b=[2] * 500, c=[4] * 100)
    assert max_position_error(mix_by_source(docs)) < 0.003


def test_normalisation_preserves_targets_and_zero_weight_intervals(spark):
    sizes = compute_document_sizes(
        make_corpus(spark, late=[2] * 500, fading=[2] * 900, unlisted=[2] * 5)
    )
    weights = make_schedules(
        spark, ("late", [0.0, 0.0, 3.0, 1.0]), ("fading", [4.0, 1.0])
    )
    plan = plan_mix(sizes, weights, normalise=True)
    assert max_position_error(plan) < 0.003
    assert rows_of(plan.drop("positions")) == rows_of(
        plan_mix(sizes, weights).drop("positions")
    )
    assert (
        min(pos for r in plan.collect() if r.source == "late" for pos in r.positions)
        > 1 / 3
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_mix_reports_first_and_last_draw_per_document(spark, tmp_path):
    docs = make_corpus(spark, a=[3] * 300, b=[2] * 700, c=[0, 7] * 50)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    draws_by_doc = {doc_id: [] for doc_id in range(1100)}
    for index, row in enumerate(
        sort_in_training_order(docs, mix_by_source(docs)).collect()
    ):
        draws_by_doc[row.doc_id].append(index)
    result = curriculum_mix(spark, str(tmp_path)).select(
        "doc_id", "first_draw", "last_draw"
    )
    expected = [
        (n, min(draws, default=None), max(draws, default=None))
        for n, draws in draws_by_doc.items()
    ]
    assert rows_of(result) == expected


def test_duplicate_rows_get_distinct_draw_indices(spark):
    rows = sort_draws(
        mix_by_source(make_documents(spark, make_edge_case_rows()))
    ).collect()
    draws = sorted(
        pair for row in rows for pair in zip(row.positions, row.draws, strict=True)
    )
    assert len(rows) == 11 and [index for _, index in draws] == list(range(len(draws)))


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "￿", "😀", None]
    docs = make_documents(
        spark,
        [(n, "a\xa0b\x0bc\x1cd " * 60, source) for n, source in enumerate(sources)],
    )
    targets = rows_of(mix_by_source(docs).select("doc_id", "size", "target"))
    assert targets == [
        (n, 120, pytest.approx(t)) for n, t in enumerate([240, 105, 210, 240, 105])
    ]


def test_handles_edge_case_rows(spark):
    docs = make_documents(spark, make_edge_case_rows())
    plan = mix_by_source(docs)
    rows = plan.collect()
    assert len(rows) == 11 and all(0 <= row.taken <= 2 * row.size for row in rows)
    assert [row.positions for row in rows if row.doc_id in (1, 2, 3)] == [[]] * 3
    draw_counts = Counter(
        row.doc_id for row in sort_in_training_order(docs, plan).collect()
    )
    assert draw_counts == Counter(row.doc_id for row in rows for _ in row.positions)
    assert (draw_counts[5], draw_counts[6], draw_counts[None]) == (4, 4, 2)


def test_handles_empty_input(spark):
    docs = make_documents(spark, [])
    assert sort_in_training_order(docs, mix_by_source(docs)).isEmpty()


@pytest.mark.parametrize(
    "rows", [[("a", [1.0, -1.0])], [("a", [None])], [("a", [1.0])] * 2]
)
def test_rejects_invalid_schedules(spark, rows):
    with pytest.raises(PySparkException, match="one schedule"):
        plan_mix(
            compute_document_sizes(make_corpus(spark, a=[1])),
            make_schedules(spark, *rows),
        )


@pytest.mark.parametrize("is_stored", [True, False])
def test_draw_indices_follow_write_order(spark, tmp_path, is_stored):
    # Later files are larger and Spark reads the largest first, so read and write order differ.
    mixed_df = spark.range(0, 500, 1, 7).selectExpr(
        "-id as doc_id", "repeat(id, id) as text"
    )
    if is_stored:
        mixed_df.selectExpr("*", "1 as _metadata", "2 as draw").write.parquet(
            f"{tmp_path}/mix"
        )
        mixed_df = spark.read.parquet(f"{tmp_path}/mix")
    draws = number_draws(mixed_df).select("draw", "doc_id")
    assert rows_of(draws) == [(n, -n) for n in range(500)]
