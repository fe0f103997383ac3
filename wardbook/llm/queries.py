"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import curriculum, importance, licences, secret_scan, toxicity, warc
from wardbook.llm.captures import assemble_captures
from wardbook.llm.chosen_path import ChosenPathJoin
from wardbook.llm.corpus import sample_labelled_texts
from wardbook.llm.exact_dedup import ExactDedup, ascii_lower
from wardbook.llm.permutation_index import PermutationIndex
from wardbook.llm.segmentation import sample_segmentations
from wardbook.llm.vocabulary import load_vocabulary
from wardbook.operators.ordered import SkewAwareWindow
from wardbook.operators.skew import skew_join
from wardbook.scratch import materialize, scratch_path

# Weight schedules assigned to sources round-robin: decreasing, increasing and constant. Their
# mean weights are 3, 1 and 2.
SCHEDULES = ([4.5, 1.5], [0.5, 1.5], [2.0, 2.0])
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
# Pages have no timestamp, and a fixed one keeps the archives reproducible.
CAPTURE_TIME = datetime(2027, 1, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (word 5-gram Jaccard >= 0.8)."""
    return (
        ChosenPathJoin()
        .classes(read_table(spark, data_dir, "documents"))
        .drop("text_hash")
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest and its full-text and line-level licence matches."""
    docs = read_table(spark, data_dir, "documents")
    findings = licences.scan_licences(docs, licences.builtin_catalogue(spark))
    is_full_text = F.col("line") == 0
    return findings.groupBy("doc_id").agg(
        F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
        F.min(F.when(is_full_text, F.col("licence"))).alias("licence"),
        F.array_join(F.sort_array(F.collect_set("licence")), ",").alias("licences"),
        F.count_if(~is_full_text).alias("n_notices"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's suspected secrets as counts, a digest and serialized spans."""
    findings = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    pattern_spans = filter_spans(*secret_scan.PATTERN_KINDS)
    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(k)).cast("long").alias(f"n_{k}")
            for k in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(pattern_spans)).cast("long").alias("n_confirmed"),
    )


def resample_by_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Importance-resample ``docs``, targeting up to ``max_examples`` documents with ``quality`` 1.

    The sampling fraction is the positive label rate. Without labels, all documents are kept.
    """
    is_positive = (F.col("quality") == 1).cast("int")
    fraction = labels.agg(F.coalesce(F.avg(is_positive), F.lit(1.0))).first()[0]
    positives = labels.select("doc_id", is_positive.alias("label")).filter(
        F.col("label") == 1
    )
    log_ratios = importance.fit_log_ratios(
        docs, sample_labelled_texts(docs, positives, max_examples)
    )
    return importance.resample(docs, log_ratios, fraction)


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality-based importance weight and whether it was sampled."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return resample_by_quality(docs, labels).drop("text_hash")


def mix_by_source(docs: DataFrame) -> DataFrame:
    """Plan a data mix, assigning :data:`SCHEDULES` to sources round-robin.

    Sources are ordered by code point, nulls last.
    """
    sizes = curriculum.compute_document_sizes(docs)
    sources = sizes.select(
        F.lit(0).alias("all"), F.isnull("source").alias("last"), "source"
    )
    sources = materialize(sources.distinct(), "names")
    source_window = SkewAwareWindow.of(sources, ["all"], ["last", "source"])
    schedule_index = F.col("before") % len(SCHEDULES)
    weights = F.array(*map(F.lit, SCHEDULES))[schedule_index].alias("weights")
    schedules = source_window.sum_before("before", F.lit(1)).rows.select(
        "source", weights
    )
    return curriculum.plan_mix(sizes, schedules, MIX_BUDGET, MAX_EPOCHS, normalise=True)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its first and last draw in the mix."""
    plan = mix_by_source(read_table(spark, data_dir, "documents"))
    return curriculum.sort_draws(plan).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
        F.array_min("draws").alias("first_draw"),
        F.array_max("draws").alias("last_draw"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and summarise each page's capture."""
    archive_dir = output_dir or scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, CAPTURE_TIME)
    captures = assemble_captures(
        warc.read_archives(spark, archive_dir, payloads=False)
    ).select(
        F.get("metadata", 0)["fields"][warc.PAGE_ID_FIELD]
        .cast("long")
        .alias("page_id"),
        *(
            f"response.{name}"
            for name in ("payload_bytes", "payload_digest", "record_type")
        ),
        F.coalesce("response.refers_to", "capture_id").alias("stored_in"),
        F.size("requests").alias("n_requests"),
    )
    captures = materialize(captures, "captures")
    is_revisit = F.col("record_type") == "revisit"
    responses = captures.filter(~is_revisit)
    revisits = captures.filter(is_revisit)
    payload_cols = ["payload_bytes", "payload_digest"]
    originals = responses.select(
        "stored_in", F.col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = revisits.drop(*payload_cols)
    revisits = skew_join(
        revisits, originals, ["stored_in"], "left", spread_by=["page_id"]
    )
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select(
        "page_id", *payload_cols, "record_type", "refers_to", "n_requests"
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document, one per epoch of a mix."""
    docs = read_table(spark, data_dir, "documents")
    return sample_segmentations(docs, load_vocabulary(model_file), MAX_EPOCHS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the ids from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = labels.filter(~is_held_out).select(
        "doc_id", F.col("toxic").alias("label")
    )
    scores = toxicity.score(docs, toxicity.train(docs, train_labels), threshold=0.7)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    dedup = ExactDedup(normalise=ascii_lower, keep_largest=True)
    return dedup.groups(read_table(spark, data_dir, "documents"))
