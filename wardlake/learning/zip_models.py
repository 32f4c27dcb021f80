"""Regression and clustering on the ZIP scorecard, with all ZIPs weighted equally."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    stddev_pop,
    when,
)

from wardlake.reports.zips import zip_scorecard
from wardlake.session import map_concurrently, create_local_df
from wardlake.sources.scratch import materialize_measured

PREDICTORS = ("businesses_per_lot", "mean_year_built", "mean_assessed_value")

COLLINEARITY_TOLERANCE = 1e-10
"""Predictors are collinear (no unique fit) if their correlation matrix has an eigenvalue at or below this value."""

SEGMENT_FEATURES = {
    "age": "mean_year_built",
    "value": "ln(mean_assessed_value)",
    "density": "log1p(businesses_per_lot)",
    "load": "log1p(complaint_count / lot_count)",
}
NUM_SEGMENTS = 5
SEGMENT_SEEDS = (1, 2, 3)


def fit_ratio_regression(zips: DataFrame) -> DataFrame:
    """Fit an OLS regression of log(1 + complaints per business) on the standardized scorecard predictors.

    The normal equations only need the covariances, which are computed in a single aggregation.
    """
    observations = zips.selectExpr(
        *PREDICTORS, "log1p(complaints_per_business) AS response"
    ).dropna()
    columns = observations.columns
    moments = observations.agg(
        count("*").alias("zips"),
        avg("response").alias("mean_response"),
        array(*(F.expr(f"min({name}) < max({name})") for name in columns)).alias(
            "varies"
        ),
        array(*(covar_pop(a, b) for a in columns for b in columns)).alias(
            "covariances"
        ),
    ).first()

    coefficients, r_squared = [None] * len(columns), None
    if moments.zips > len(PREDICTORS) and all(moments.varies[:-1]):
        covariances = np.reshape(moments.covariances, (len(columns), len(columns)))
        stddevs = np.sqrt(np.diag(covariances)[:-1])
        correlations = covariances[:-1, :-1] / np.outer(stddevs, stddevs)
        if np.linalg.eigvalsh(correlations).min() > COLLINEARITY_TOLERANCE:
            response_cov = covariances[:-1, -1] / stddevs
            slopes = np.linalg.solve(correlations, response_cov)
            coefficients = [moments.mean_response, *slopes.tolist()]
            r_squared = (
                float(slopes @ response_cov / covariances[-1, -1])
                if moments.varies[-1]
                else None
            )

    rows = [
        (term, value, r_squared, moments.zips)
        for term, value in zip(("intercept", *PREDICTORS), coefficients)
    ]
    return create_local_df(
        zips.sparkSession,
        rows,
        "term string, coefficient double, r_squared double, zip_count bigint",
    )


def complaint_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare business density, building age and assessed value as predictors of complaints per business.

    One row per term. Predictors are standardized, so their coefficients are comparable. All coefficients are null
    if there is no unique fit.
    """
    return fit_ratio_regression(zip_scorecard(spark, data_dir))


def cluster_zips(zips: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster scorecard ZIPs on standardized features, keeping the lowest-cost of several k-means runs."""
    features_df = zips.filter(
        "mean_year_built IS NOT NULL AND mean_assessed_value > 0"
    ).selectExpr(
        "zip_code", *(f"{expr} AS {name}" for name, expr in SEGMENT_FEATURES.items())
    )
    materialized = materialize_measured(
        features_df.sortWithinPartitions("zip_code"),
        **{f"{name}_mean": avg(name) for name in SEGMENT_FEATURES},
        **{
            f"{name}_spread": when(F.min(name) < F.max(name), stddev_pop(name))
            for name in SEGMENT_FEATURES
        },
    )
    if not materialized.rows:
        return materialized.frame.selectExpr(
            "zip_code", "1 AS segment", "0D AS distance"
        )

    scaled_df = materialized.frame
    for name in SEGMENT_FEATURES:
        mean = materialized.measures[f"{name}_mean"]
        stddev = materialized.measures[f"{name}_spread"]
        scaled_df = scaled_df.withColumn(
            name, (col(name) - mean) / stddev if stddev else lit(0.0)
        )
    scaled_df = scaled_df.withColumn(
        "features", array_to_vector(array(*SEGMENT_FEATURES))
    )

    def fit(seed: int):
        # Give each run a distinct query plan, because fit() caches its input and unpersists it when done.
        return KMeans(k=num_segments, seed=seed, maxIter=100, tol=1e-3).fit(
            scaled_df.withColumn("start", lit(seed))
        )

    best = min(
        map_concurrently(zips.sparkSession, fit, SEGMENT_SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    segment_window = Window.partitionBy("prediction")
    squared_distance = sum(
        (col(name) - avg(name).over(segment_window)) ** 2 for name in SEGMENT_FEATURES
    )
    return best.transform(scaled_df).select(
        "zip_code",
        F.expr("prediction + 1 AS segment"),
        sqrt(squared_distance).alias("distance"),
    )


def zip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ZIPs into five segments by business density, complaint load, building age and assessed value.

    One row per ZIP with a known building age and value. `distance` is the distance to the segment centroid, in
    standard deviations. Segment numbers are arbitrary labels.
    """
    return cluster_zips(zip_scorecard(spark, data_dir))
