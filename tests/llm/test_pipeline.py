"""Corpus pipeline tests. Texts are synthetic; low-quality ones are deliberately garbled."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_documents,
    apply_random_edits,
    make_edge_case_rows,
    random_text,
)
from tests.support import table
from wardbook.llm.segmentation import decode
from wardbook.llm.vocabulary import load_vocabulary


def write_input_tables(spark, input_dir, rows, labels) -> str:
    make_documents(spark, rows).write.parquet(f"{input_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return str(input_dir)


def test_applies_all_stages_end_to_end(spark, tmp_path):
    rng = random.Random(12)
    clean_texts = [random_text(rng, 100) for _ in range(60)]
    duplicates = clean_texts[:10] + [
        apply_random_edits(rng, text, 1) for text in clean_texts[10:20]
    ]
    noisy_texts = [random_text(rng, 100).replace(" ", "!! ") for _ in range(20)]
    rows = [
        (n, text, "ab"[n % 4 > 0])
        for n, text in enumerate(clean_texts + duplicates + noisy_texts)
    ]
    input_dir = write_input_tables(
        spark, tmp_path, rows, [(n, int(n < 80)) for n in range(0, 100, 2)]
    )
    result = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out")

    def read_doc_ids(stage: str) -> list[int]:
        return sorted(
            row.doc_id
            for row in spark.read.parquet(f"{tmp_path}/out/{stage}").collect()
        )

    assert read_doc_ids("quality") == list(range(80))
    assert read_doc_ids("exact_dedup") == [*range(60), *range(70, 80)]
    assert read_doc_ids("near_dedup") == list(range(60))
    draw_counts = Counter(read_doc_ids("mix"))
    assert draw_counts.total() == 90 and {draw_counts[n] for n in range(0, 60, 4)} == {
        2
    }
    decoded = decode(result, load_vocabulary()).collect()
    assert Counter(row.doc_id for row in decoded) == draw_counts + draw_counts
    assert all(row.text == clean_texts[row.doc_id] for row in decoded)
    files = sorted((tmp_path / "out" / "mix").glob("*.parquet"))
    training_order = [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert sorted({(row.draw, row.doc_id) for row in decoded}) == list(
        enumerate(training_order)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    input_dir = write_input_tables(
        spark, tmp_path, make_edge_case_rows(), [(5, 1), (6, None), (None, 1)]
    )
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    result = stage(spark, docs, input_dir)
    expected_counts = {
        "quality": 11,
        "exact_dedup": 9,
        "near_dedup": 8,
        "mix": 15,
        "encode": 19,
    }
    assert len(result.collect()) == expected_counts[name]
    assert name == "encode" or result.dtypes == docs.dtypes


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [])
    ).isEmpty()
