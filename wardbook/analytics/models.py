"""Models of patient behaviour, trained with MLlib. Duplicate rows are counted once."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.analytics.billing import MONEY_TOTAL, billed_appointments
from wardbook.operators.rows import total
from wardbook.schemas import DIM_APPOINTMENT
from wardbook.scratch import materialize
from wardbook.warehouse.star import Star

# Patients whose id is divisible by this value are held out for model evaluation.
HOLDOUT_MODULUS = 5
_POINTS_PER_TASK = 50_000
_KMEANS_RESTARTS = 10


def predict_return_probabilities(
    star: Star, cutoff: date, horizon_months: int = 6
) -> DataFrame:
    """Predict the probability that each patient seen before ``cutoff`` returns within the horizon.

    Fits a logistic regression on the count, recency and span of the visits before the cutoff.
    Held-out patients are scored but excluded from training.
    """
    patients = materialize(
        _build_visit_features(star, cutoff, horizon_months), "histories"
    )
    patients = patients.withColumn("features", array_to_vector(F.col("history")))
    label = F.col("came_back").cast("double")
    training_df = patients.filter(~F.col("is_held_out")).withColumn("label", label)
    return_rate = training_df.agg(F.avg("label")).first()[0]
    if return_rate in (None, 0.0, 1.0):
        # Training needs both classes, so fall back to the base rate.
        probability = F.lit(0.5 if return_rate is None else return_rate)
    else:
        model = LogisticRegression(regParam=0.001, tol=1e-5).fit(training_df)
        # The model summary references the session, which is not serializable once it has
        # observed any metric. Score with the coefficients to avoid sending the model to tasks.
        terms = (
            F.col("history")[i] * float(coef)
            for i, coef in enumerate(model.coefficients.toArray())
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return patients.select(
        "patient_id",
        "prior_visits",
        "came_back",
        "is_held_out",
        probability.alias("probability"),
    )


def _build_visit_features(star: Star, cutoff: date, horizon_months: int) -> DataFrame:
    visit_date = F.col("start_time").cast("date")
    cutoff_date = F.lit(cutoff)
    is_prior = visit_date < cutoff_date
    is_recent = is_prior & (visit_date >= F.add_months(cutoff_date, -horizon_months))
    is_return = ~is_prior & (visit_date < F.add_months(cutoff_date, horizon_months))
    days_ago = F.when(is_prior, F.datediff(cutoff_date, visit_date))
    features = [
        F.count_if(is_prior),
        F.count_if(is_recent),
        F.min(days_ago),
        F.max(days_ago),
    ]
    return (
        star.unique(DIM_APPOINTMENT)
        .groupBy("patient_id")
        .agg(
            F.count_if(is_prior).alias("prior_visits"),
            (F.count_if(is_return) > 0).alias("came_back"),
            F.array([F.log1p(feature) for feature in features]).alias("history"),
        )
        .filter(F.col("prior_visits") > 0)
        .withColumn("is_held_out", F.col("patient_id") % HOLDOUT_MODULUS == 0)
    )


def segment_patients(star: Star, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster patients with k-means on log-transformed visit count and total cost.

    Each feature is scaled by its standard deviation so that both have equal weight.
    """
    totals = (
        billed_appointments(star)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("visit_count"),
            total("cost").cast(MONEY_TOTAL).alias("total_cost"),
        )
    )
    patients = materialize(totals, "patients")
    features = [F.col("visit_count"), F.greatest("total_cost", F.lit(0))]
    log_features = [F.log1p(feature) for feature in features]
    stddevs = [
        F.when(F.min(c) < F.max(c), F.stddev_pop(c)).otherwise(1.0)
        for c in log_features
    ]
    # Cast to single precision to drop the trailing digits, which depend on summation order.
    rounded_stddevs = [stddev.cast("float") for stddev in stddevs]
    distinct_count, *scales = patients.agg(
        F.count_distinct(*features), *rounded_stddevs
    ).first()
    if distinct_count < 2:
        return patients.withColumn("segment", F.lit(0))

    scaled_df = patients.withColumn(
        "point", F.array([c / scale for c, scale in zip(log_features, scales)])
    )
    model = _fit_kmeans(
        scaled_df, distinct_count, min(num_segments, distinct_count), seed
    )
    segmented_df = model.transform(
        scaled_df.withColumn("features", array_to_vector(F.col("point")))
    )
    return segmented_df.select(*patients.columns, "segment")


def _fit_kmeans(
    scaled_df: DataFrame, distinct_count: int, num_segments: int, seed: int
) -> KMeansModel:
    """Fit k-means on the distinct points, partitioned and sorted by value for reproducibility."""
    points = (
        scaled_df.groupBy("point")
        .count()
        .repartition(math.ceil(distinct_count / _POINTS_PER_TASK), "point")
        .sortWithinPartitions("point")
        .withColumn("features", array_to_vector(F.col("point")))
    )
    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", maxIter=300
    )
    # An initialisation can produce an empty cluster, in which case retry with another seed.
    for attempt in range(_KMEANS_RESTARTS):
        model = kmeans.setSeed(seed + attempt).setInitSteps(2 + attempt).fit(points)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"All {_KMEANS_RESTARTS} starts left one of the {num_segments} segments empty"
    )
