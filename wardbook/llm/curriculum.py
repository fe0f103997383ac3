"""Mix data sources using weights that change over the course of training.

Training runs from time 0 to time 1. A source's schedule lists its weight at evenly spaced times,
with linear interpolation in between. The integral of the schedule sets how many words the source
supplies. Normalising the schedules turns them into mixture proportions at each time, and a
schedule's running integral gives its cumulative demand in words. Inverting that demand gives
every draw of a document its position in training, and a range sort by position gives the order.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm.corpus import ROW_KEY, row_key, texts, text_or_empty
from wardbook.operators.ordered import SkewAwareWindow
from wardbook.operators.skew import get_shuffle_partitions, skew_join
from wardbook.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SLICES_PER_PARTITION = 4
_DRAW_ORDER = ("position", "id", "key")
# Grid resolution for normalising schedules, and the tolerance on their sum.
_MIN_STEPS, _MAX_COMMON_STEPS = 16, 1024
_SHARE_TOLERANCE = 1e-3
_MAX_RESCALINGS = 20


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's key, ``source`` and ``size`` in words. Planning scans texts only here."""
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    sizes = texts(docs, "source", word_count).drop("text")
    return materialize(
        sizes.withColumn("row", F.monotonically_increasing_id()), "sizes"
    )


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    normalise: bool = False,
) -> DataFrame:
    """Assign training positions to each row of :func:`compute_document_sizes`.

    ``schedules`` has one row per ``source``, with an array of ``weights``. A total of ``budget``
    times the corpus word count is allocated in proportion to mean weight. Each source is capped
    at ``max_epochs`` times its own size, and the excess is redistributed. Null is treated as a
    regular source, and a source without a schedule contributes nothing.

    Weights are rates, so more words fall at times when their sum is high. With ``normalise``, they
    become proportions, and a position is the fraction of all drawn words that precede it.

    A source's documents are drawn whole, in a seeded order, epoch after epoch, as long as the
    next document's midpoint is within the target. The target is therefore missed by at most half
    a document. Duplicate rows are drawn separately, and empty texts are never drawn.

    Returns each row's key, ``source``, ``size``, ``source_size``, ``target``, total words drawn
    (``taken``), and the ``positions`` of its draws, between 0 and 1.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and one epoch must be allowed"
        )
    sources = _allocate_budget(
        _build_source_stats(sizes, schedules), budget, max_epochs
    )
    rows = _with_epoch_offsets(
        sizes, _normalise_schedules(sources) if normalise else sources, seed
    )

    size, target = F.col("size"), F.col("target")
    midpoints = F.transform(
        F.sequence(F.lit(0), F.lit(max_epochs - 1)),
        lambda epoch: epoch * F.col("source_size") + F.col("before") + size / 2,
    )
    drawn_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < target) & (size > 0)
    )
    return rows.select(
        *ROW_KEY,
        "source",
        "size",
        "source_size",
        "target",
        (F.size(drawn_midpoints) * size).alias("taken"),
        F.transform(
            drawn_midpoints,
            lambda midpoint: _invert_cumulative_demand(midpoint / target),
        ).alias("positions"),
    )


def sort_draws(plan: DataFrame) -> DataFrame:
    """Range-sort all draws by position and add each row's global indices as ``draws``.

    Indices are zero-based and match the output order of :func:`sort_in_training_order`.
    """
    rows = materialize(plan.withColumn("row", F.monotonically_increasing_id()), "plan")
    window = SkewAwareWindow.of(
        _materialize_draws(rows, "row", F.lit(0).alias("all")), ["all"], _DRAW_ORDER
    )
    draw_indices = window.sum_before("draw", F.lit(1)).rows.groupBy("row")
    draw_indices = draw_indices.agg(F.sort_array(F.collect_list("draw")).alias("draws"))
    draws = F.coalesce("draws", F.array()).alias("draws")
    return rows.join(draw_indices, "row", "left").select(*plan.columns, draws)


def sort_in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per draw in ``plan``, range-sorted by position."""
    keyed = docs.select(
        *_join_keys(row_key()), F.struct("*").alias("row")
    ).dropDuplicates(["id", "key"])
    drawn_docs = skew_join(
        _materialize_draws(plan), keyed, ["id", "key"], spread_by=["position"]
    )
    return drawn_docs.orderBy(*_DRAW_ORDER).select("row.*")


def number_draws(ordered_docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` and zero-based training index as ``draw``.

    Spark does not read files in the order it wrote them, so stored output of
    :func:`sort_in_training_order` is indexed by file name and row index within the file. The
    running total needs only one row per file. Any other input is materialized first.
    """
    try:
        rows = _with_file_position(ordered_docs)
    except AnalysisException:
        rows = _with_file_position(
            materialize(ordered_docs.select("doc_id", "text"), "mixed")
        )
    files = rows.groupBy("file").agg((F.max("place") + 1).alias("rows"))
    # Sort by name length first, because part numbers can outgrow their zero padding.
    running_total = F.sum("rows").over(Window.orderBy(F.length("file"), "file"))
    files = materialize(
        files.select("file", (running_total - F.col("rows")).alias("ahead")), "files"
    )
    draw_index = (F.col("ahead") + F.col("place")).alias("draw")
    return rows.join(files, "file").select("doc_id", "text", draw_index)


def _join_keys(key_struct: Column) -> list[Column]:
    """Return plain numeric join keys, so that the join reuses the deduplication shuffle."""
    key = F.xxhash64(key_struct, "source").alias("key")
    return [F.coalesce(key_struct.doc_id, F.lit(0)).alias("id"), key]


def _materialize_draws(plan: DataFrame, *extra_cols: str | Column) -> DataFrame:
    position = F.explode("positions").alias("position")
    return materialize(
        plan.select(*_join_keys(F.struct(*ROW_KEY)), position, *extra_cols), "draws"
    )


def _with_file_position(scan: DataFrame) -> DataFrame:
    metadata = scan.metadataColumn("_metadata")
    file_path = metadata.file_path.alias("file")
    row_index = metadata.row_index.alias("place")
    return scan.select("doc_id", "text", file_path, row_index)


def _build_source_stats(sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return each source's size, plus its weight and cumulative ``demand`` at two or more times."""
    key = F.struct("source").alias("key")
    sources = sizes.groupBy(key).agg(F.sum("size").alias("source_size"))
    raw_weights = F.col("weights").cast("array<double>")
    schedules = schedules.groupBy(key).agg(
        F.first(raw_weights).alias("weights"), F.count("*").alias("n")
    )
    is_valid = F.forall(raw_weights, lambda w: (w >= 0) & (w < float("inf"))) & (
        F.col("n") == 1
    )
    weights = (
        F.when(raw_weights.isNull() | (F.size(raw_weights) == 0), F.lit([0.0, 0.0]))
        .when(is_valid & (F.size(raw_weights) == 1), F.concat(raw_weights, raw_weights))
        .when(is_valid, raw_weights)
        .otherwise(
            F.raise_error("Each source needs one schedule of finite weights from 0 up")
        )
    )
    sources = (
        sources.join(schedules, "key", "left").withColumn("weights", weights).drop("n")
    )
    return materialize(_with_demand(sources), "sources")


def _with_demand(sources: DataFrame) -> DataFrame:
    weights = F.col("weights")
    steps = F.size(weights) - 1
    demand = F.aggregate(
        F.sequence(F.lit(0), steps - 1),
        F.lit([0.0]).cast("array<double>"),
        lambda acc, i: F.array_append(
            acc, acc[i] + (weights[i] + weights[i + 1]) / 2 / steps
        ),
    )
    return sources.withColumn("demand", demand).withColumn(
        "weight", F.element_at("demand", -1)
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until no new source hits its cap."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * level)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = next_level


def _normalise_schedules(sources: DataFrame) -> DataFrame:
    """Rescale the schedules to a constant sum over time while preserving each source's target.

    Dividing by the sum alone would change the targets, so times and sources are scaled alternately
    (iterative proportional fitting). The ratio between two sources still changes as scheduled. If
    zero weights make a constant sum impossible, the targets take precedence.
    """
    sources, steps = _align_schedules(sources)
    factors = [1.0] * (steps + 1)
    for _ in range(_MAX_RESCALINGS):
        time_scaled = F.zip_with(
            "weights", F.lit(factors), lambda weight, factor: weight * factor
        )
        scale = F.coalesce(F.try_divide("target", "weight"), F.lit(0.0))
        source_scaled = F.zip_with(
            "weights", F.array_repeat(scale, steps + 1), lambda w, s: w * s
        )
        scaled = _with_demand(sources.withColumn("weights", time_scaled))
        scaled = scaled.withColumn("weights", source_scaled)
        # Decimal sums are independent of summation order, so reruns are exactly reproducible.
        grouped_by_time = scaled.select(F.posexplode("weights")).groupBy("pos")
        totals = grouped_by_time.agg(
            F.sum(F.col("col").cast("decimal(28,9)"))
        ).collect()
        nonzero_totals = {time: float(total) for time, total in totals if total}
        max_total = max(nonzero_totals.values(), default=0.0)
        if all(
            total >= (1 - _SHARE_TOLERANCE) * max_total
            for total in nonzero_totals.values()
        ):
            break
        factors = [
            factor * (max_total / nonzero_totals.get(time, max_total))
            for time, factor in enumerate(factors)
        ]
    return materialize(_with_demand(scaled), "shares")


def _align_schedules(sources: DataFrame) -> tuple[DataFrame, int]:
    """Resample all schedules to a common step count, preserving breakpoints where possible."""
    weights = F.col("weights")
    source_steps = F.size(weights) - 1
    step_counts = sources.agg(F.collect_set(source_steps)).first()[0]
    common_steps = math.lcm(*step_counts)
    if common_steps > _MAX_COMMON_STEPS:
        common_steps = max(_MAX_COMMON_STEPS, 2 * max(step_counts))
    steps = common_steps * math.ceil(_MIN_STEPS / common_steps)

    def interpolate_weight(time: Column) -> Column:
        position = time.cast("long") * source_steps / steps
        step = F.least(F.floor(position).cast("int"), source_steps - 1)
        return weights[step] * (step + 1 - position) + weights[step + 1] * (
            position - step
        )

    resampled = F.transform(F.sequence(F.lit(0), F.lit(steps)), interpolate_weight)
    return sources.withColumn("weights", resampled), steps


def _with_epoch_offsets(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Join each row to its source's plan and add its word offset within an epoch as ``before``.

    A source's rows are ordered by a seeded hash. Hashes are uniform, so their leading bits split
    even the largest source into equal slices, and the per-source window only sees slice totals.
    """
    slice_bits = (_SLICES_PER_PARTITION * get_shuffle_partitions(sizes)).bit_length()
    sort_hash = F.xxhash64(F.lit(seed), *ROW_KEY)
    rows = sizes.withColumns({"key": F.struct("source"), "lot": sort_hash})
    rows = rows.withColumn("slice", F.shiftright("lot", 64 - slice_bits))
    totals = rows.groupBy("key", "slice").agg(F.sum("size").alias("words"))
    running_total = F.sum("words").over(Window.partitionBy("key").orderBy("slice"))
    slices = totals.withColumn("ahead", running_total - F.col("words")).join(
        sources, "key"
    )

    # Duplicate rows share a hash, so a slice can still be skewed.
    slice_window = SkewAwareWindow.of(rows, ["key", "slice"], ["lot", "row"])
    local_offsets = slice_window.sum_before("before", F.col("size")).rows
    rows = skew_join(
        local_offsets, slices, ["key", "slice"], spread_by=["row"], sample_from=rows
    )
    return rows.withColumn("before", F.col("before") + F.col("ahead"))


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the time at which a source reaches ``fraction`` of its piecewise-quadratic demand."""
    weights = F.col("weights")
    demand = F.col("demand")
    steps = F.size(weights) - 1
    target_demand = fraction * F.col("weight")
    step = F.size(F.filter(demand, lambda cumulative: cumulative < target_demand)) - 1
    remaining = (target_demand - demand[step]) * steps
    start_weight = weights[step]
    weight_at_target = F.sqrt(
        F.greatest(
            start_weight * start_weight
            + 2 * (weights[step + 1] - start_weight) * remaining,
            F.lit(0.0),
        )
    )
    return (step + 2 * remaining / (start_weight + weight_at_target)) / steps
