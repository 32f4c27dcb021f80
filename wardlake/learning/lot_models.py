"""Regression models that predict each tax lot's complaint count and assessed value.

Both are log-linear in the building attributes, with a per-ZIP effect that shrinks toward zero for ZIPs with
few lots. Lots whose ID ends in 0 or 5 are excluded from training and form the holdout set for evaluation.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, expr, lit, ln, log1p

from wardlake.models.readers import read_keyed_lots
from wardlake.operators.lookup import LookupTable
from wardlake.reports.lots import lots_with_complaints
from wardlake.session import cached
from wardlake.sources.scratch import materialize_measured

LOT_ATTRIBUTES = (
    "zip_code",
    "land_use_code",
    "year_built",
    "floor_count",
    "total_units",
    "residential_units",
)

IS_HOLDOUT = "right(bbl, 1) IN ('0', '5')"

LAND_USE_CODES = range(1, 12)

FEATURES = (
    "log1p(greatest(coalesce(total_units, residential_units), 0))",
    "log1p(greatest(coalesce(residential_units, total_units), 0))",
    "log1p(least(greatest(floor_count, 0), 200))",
    "IF(year_built BETWEEN 1600 AND 2200, (1950 - year_built) / 100, 0)",
    "coalesce(total_units, residential_units) IS NULL",
    "floor_count IS NULL",
    "coalesce(year_built, 0) NOT BETWEEN 1600 AND 2200",
    *(f"land_use_code <=> '{code}'" for code in LAND_USE_CODES),
)
"""Features are never null: a missing attribute is imputed as 0 and flagged by a missing-value indicator."""

RIDGE_PENALTY = 1e-3

ZIP_PRIOR_LOTS = 3
ZIP_PRIOR_COMPLAINTS = 200
"""Prior strength: the number of lots or complaints at which a ZIP's effect is shrunk by half."""

TAIL_SHAPE = 20
"""A lot with this many times its expected complaints gets about half the sample weight of a typical lot."""


def _fit_linear_predictor(
    training_df: DataFrame, training_rows: int, family: str, weight_expr: str = "1D"
) -> Column:
    """Fit a GLM of `label` on the features and return the linear predictor as a column expression."""
    if not training_rows:
        return lit(0.0)
    features = [f"double({feature})" for feature in FEATURES]
    vector = array_to_vector(expr(f"array({', '.join(features)})"))
    features_df = training_df.select(
        "label", expr(weight_expr).alias("weight"), vector.alias("features")
    )
    regression = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, maxIter=12, tol=1e-3
    )
    with cached(features_df):
        model = regression.setWeightCol("weight").fit(features_df)
    terms = " + ".join(
        f"{coef!r}D * {feature}"
        for coef, feature in zip(model.coefficients.tolist(), features)
    )
    return expr(f"greatest(-50D, least(50D, {model.intercept!r}D + {terms}))")


def _with_zip_effect(lots: DataFrame, is_training: str, effect_expr: str) -> DataFrame:
    """Add `estimate` as exp(linear + zip_effect), aggregating `effect_expr` over each ZIP's training lots."""
    zip_effects = (
        lots.filter(is_training)
        .groupBy("zip_code")
        .agg(expr(effect_expr).alias("zip_effect"))
    )
    estimate = expr("exp(linear + coalesce(zip_effect, 0))")
    return (
        LookupTable(zip_effects, ["zip_code"])
        .join(lots)
        .withColumn("estimate", estimate)
    )


def expected_complaints(lots: DataFrame) -> DataFrame:
    """Predict `complaint_count` from `LOT_ATTRIBUTES` using a heavy-tailed Poisson model.

    Some lots receive far more complaints than their attributes explain, so each lot is assumed to have its own
    scale factor from a Pareto-tailed distribution. An initial log-scale fit identifies outliers to downweight.
    This keeps any single lot from dominating the fit without changing the observed counts.
    """
    materialized = materialize_measured(
        lots.withColumn("held_out", expr(IS_HOLDOUT)),
        training_rows=expr("count_if(NOT held_out)"),
    )
    training_rows = materialized.measures["training_rows"]
    log_counts_df = materialized.frame.filter("NOT held_out").withColumn(
        "label", log1p("complaint_count")
    )
    observed_to_expected = (col("complaint_count") + 1) / exp(
        _fit_linear_predictor(log_counts_df, training_rows, "gaussian")
    )
    weight = (TAIL_SHAPE + 1) / (TAIL_SHAPE + observed_to_expected)
    labelled_df = materialized.frame.withColumns(
        {"label": col("complaint_count"), "weight": weight}
    )
    linear_predictor = _fit_linear_predictor(
        labelled_df.filter("NOT held_out"), training_rows, "poisson", "weight"
    )
    prior = ZIP_PRIOR_COMPLAINTS
    effect_expr = (
        f"ln((sum(weight * label) + {prior}) / (sum(weight * exp(linear)) + {prior}))"
    )
    return _with_zip_effect(
        labelled_df.withColumn("linear", linear_predictor), "NOT held_out", effect_expr
    ).selectExpr(
        "bbl", "held_out", "complaint_count", "estimate AS expected_complaints"
    )


def expected_complaints_by_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lot's actual and expected complaint counts to identify outliers.

    Returns one row per current lot with an ID. Counts from `held_out` lots do not affect any prediction.
    """
    return expected_complaints(lots_with_complaints(spark, data_dir, *LOT_ATTRIBUTES))


def estimate_assessed_values(lots: DataFrame) -> DataFrame:
    """Predict `assessed_total_value` with a log-linear model on `LOT_ATTRIBUTES`. Assessments are not features."""
    role_expr = f"CASE WHEN assessed_total_value > 0 THEN IF({IS_HOLDOUT}, 'test', 'train') ELSE 'impute' END"
    is_training = "lot_role = 'train'"
    materialized = materialize_measured(
        lots.withColumn("lot_role", expr(role_expr)),
        training_rows=expr(f"count_if({is_training})"),
    )
    labelled_df = materialized.frame.withColumn("label", ln("assessed_total_value"))
    linear_predictor = _fit_linear_predictor(
        labelled_df.filter(is_training),
        materialized.measures["training_rows"],
        "gaussian",
    )
    effect_expr = f"sum(label - linear) / (count(*) + {ZIP_PRIOR_LOTS})"
    return _with_zip_effect(
        labelled_df.withColumn("linear", linear_predictor), is_training, effect_expr
    ).selectExpr(
        "bbl", "lot_role", "assessed_total_value", "estimate AS estimated_value"
    )


def impute_assessed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate assessed values from building attributes to impute the nulls and zeros that bias ZIP means.

    Returns one row per current lot with an ID. `lot_role` is 'impute' for lots without a positive value, 'test'
    for the remaining holdout lots and 'train' otherwise.
    """
    return estimate_assessed_values(
        read_keyed_lots(spark, data_dir, *LOT_ATTRIBUTES, "assessed_total_value")
    )
