"""Tests for the ML models: holdout accuracy, data leakage, and handling of edge-case and empty input."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.support import assert_rows, collect_sorted_rows, run_sql
from wardlake.learning import lot_models, request_models
from wardlake.learning.openings import business_opening_effect, estimate_opening_effects
from wardlake.learning.zip_models import (
    PREDICTORS,
    complaint_driver_regression,
    cluster_zips,
    fit_ratio_regression,
    zip_segments,
)
from wardlake.models.readers import current_requests, read_keyed_lots
from wardlake.portable_sql import resolve_dependencies, load_statement
from wardlake.reports.lots import lots_with_complaints
from wardlake.session import create_local_df


def sql_to_pandas(data_dir, sql) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, sql)
    return pd.DataFrame(rows, columns=columns)


def standardize(values: np.ndarray) -> np.ndarray:
    return (values - values.mean(axis=0)) / values.std(axis=0)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_regression_matches_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    zips = sql_to_pandas(data_dir, load_statement("zip_scorecard"))[
        [*PREDICTORS, "complaints_per_business"]
    ].dropna()
    response = np.log1p(zips.pop("complaints_per_business").to_numpy())
    design_matrix = np.column_stack([np.ones(len(zips)), standardize(zips.to_numpy())])
    coefficients = np.linalg.lstsq(design_matrix, response)[0]
    r_squared = float(
        1 - np.var(response - design_matrix @ coefficients) / np.var(response)
    )
    terms = zip(("intercept", *PREDICTORS), coefficients.tolist())
    expected = [(term, value, r_squared, len(zips)) for term, value in terms]
    assert_rows(complaint_driver_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("zips", "value", "response", "has_fit"),
    [
        (9, "0.1D", "id", False),
        (9, "3 * id + 1", "id", False),
        (3, "sin(id)", "id", False),
        (9, "sin(id)", "2D", True),
    ],
    ids=["constant predictor", "collinear", "too few", "constant response"],
)
def test_regression_handles_degenerate_input(spark, zips, value, response, has_fit):
    columns = (*PREDICTORS, "complaints_per_business")
    scorecard_df = (
        spark.range(zips).selectExpr("id", "id * id", value, response).toDF(*columns)
    )
    for row in fit_ratio_regression(scorecard_df).collect():
        assert (row.coefficient is not None, row.r_squared, row.zip_count) == (
            has_fit,
            None,
            zips,
        )


def test_segments_are_compact_with_correct_centroid_distances(spark, sample_dir):
    zips = sql_to_pandas(sample_dir, load_statement("zip_scorecard"))
    zips = zips.dropna(subset="mean_year_built").query("mean_assessed_value > 0")
    segments = zip_segments(spark, sample_dir).toPandas()
    assert sorted(segments.zip_code) == sorted(zips.zip_code) and set(
        segments.segment
    ) == {1, 2, 3, 4, 5}
    zips = zips.merge(segments)
    raw_features = [
        zips.mean_year_built,
        np.log(zips.mean_assessed_value),
        np.log1p(zips.businesses_per_lot),
    ]
    features = standardize(
        np.column_stack(
            [*raw_features, np.log1p(zips.complaint_count / zips.lot_count)]
        )
    )
    centroids = np.array(
        [features[zips.segment == segment].mean(axis=0) for segment in range(1, 6)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(distances[np.arange(len(zips)), zips.segment - 1], zips.distance)
    assert np.mean(distances.argmin(axis=1) + 1 == zips.segment) >= 0.95
    assert np.sum(zips.distance**2) <= 0.6 * np.sum(features**2)


def test_identical_zips_share_one_segment(spark):
    feature_cols = (
        "mean_year_built",
        "mean_assessed_value",
        "businesses_per_lot",
        "complaint_count",
        "lot_count",
    )
    scorecard_df = spark.range(7).selectExpr(
        "string(id) AS zip_code", *(f"0.3D AS {name}" for name in feature_cols)
    )
    assert set(
        collect_sorted_rows(cluster_zips(scorecard_df), "segment", "distance")
    ) == {(1, 0.0)}


def poisson_deviance(counts, expected) -> float:
    return 2 * np.mean(
        counts * np.log(np.maximum(counts, 1) / expected) - counts + expected
    )


def test_expected_complaints_beat_mean_baseline_without_holdout_leakage(
    spark, sample_dir
):
    lots = (
        lot_models.expected_complaints_by_lot(spark, sample_dir)
        .toPandas()
        .set_index("bbl")
        .sort_index()
    )
    counts = (
        sql_to_pandas(sample_dir, load_statement("lots_with_complaints"))
        .set_index("bbl")
        .complaints
    )
    assert lots.complaint_count.to_dict() == counts.to_dict()
    assert list(lots.held_out) == [bbl[-1] in "05" for bbl in lots.index]
    holdout = lots[lots.held_out]
    train = lots[~lots.held_out]
    baseline = poisson_deviance(holdout.complaint_count, train.complaint_count.mean())
    assert (
        poisson_deviance(holdout.complaint_count, holdout.expected_complaints)
        <= 0.85 * baseline
    )

    perturbed_df = lots_with_complaints(
        spark, sample_dir, *lot_models.LOT_ATTRIBUTES
    ).withColumn(
        "complaint_count", expr(f"IF({lot_models.IS_HOLDOUT}, 9999, complaint_count)")
    )
    refit_predictions = (
        lot_models.expected_complaints(perturbed_df).toPandas().sort_values("bbl")
    )
    assert np.allclose(
        refit_predictions.expected_complaints, lots.expected_complaints, rtol=1e-9
    )


def test_estimated_values_beat_median_baseline_without_holdout_leakage(
    spark, sample_dir
):
    lots = (
        lot_models.impute_assessed_values(spark, sample_dir)
        .toPandas()
        .sort_values("bbl")
    )
    assert list(lots.lot_role == "impute") == list(~(lots.assessed_total_value > 0))
    test = lots[lots.lot_role == "test"]
    train = lots[lots.lot_role == "train"]
    baseline = np.abs(
        np.log(test.assessed_total_value / train.assessed_total_value.median())
    ).mean()
    assert (
        np.abs(np.log(test.assessed_total_value / test.estimated_value)).mean()
        <= 0.7 * baseline
    )

    perturbed_df = read_keyed_lots(
        spark, sample_dir, *lot_models.LOT_ATTRIBUTES, "assessed_total_value"
    ).withColumn(
        "assessed_total_value",
        expr(f"IF({lot_models.IS_HOLDOUT}, 7, assessed_total_value)"),
    )
    refit_predictions = (
        lot_models.estimate_assessed_values(perturbed_df).toPandas().sort_values("bbl")
    )
    assert np.allclose(
        refit_predictions.estimated_value, lots.estimated_value, rtol=1e-9
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_classifier_auc_is_at_least_complaint_type_baseline(spark, sample_dir):
    labels_sql = """-- uses: current_requests
        SELECT request_id, complaint_type, year(created_at) < 2024 AS is_training,
            coalesce(closed_at > created_at + INTERVAL 168 HOURS, true) AS is_slow
        FROM current_requests WHERE request_id IS NOT NULL AND created_at <= coalesce(closed_at, created_at)"""
    requests = sql_to_pandas(sample_dir, resolve_dependencies(labels_sql))
    train = requests[requests.is_training]
    test = requests[~requests.is_training]
    predictions = request_models.slow_request_classifier(spark, sample_dir).toPandas()
    scored = test.merge(predictions)
    assert len(scored) == len(test) == len(predictions)
    slow_rate_by_type = train.groupby("complaint_type").is_slow.mean()
    baseline = scored.complaint_type.map(slow_rate_by_type).fillna(train.is_slow.mean())
    assert area_under_curve(
        scored.is_slow, scored.slow_probability
    ) >= area_under_curve(scored.is_slow, baseline)


def test_forecast_beats_seasonal_naive_baseline_without_future_leakage(
    spark, sample_dir
):
    monthly_counts_sql = """-- uses: current_requests
        SELECT (complaint_type, date_trunc('month', created_at)::DATE), count(*) FROM current_requests
        WHERE complaint_type IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""
    counts = dict(run_sql(sample_dir, resolve_dependencies(monthly_counts_sql))[1])
    rows = collect_sorted_rows(
        request_models.complaint_volume_forecast(spark, sample_dir)
    )
    expected_keys = {
        (complaint_type, date(2024, month, 1))
        for complaint_type, start in counts
        if start.year < 2024
        for month in range(1, 13)
    }
    assert_rows(
        [row[:3] for row in rows], [(*key, counts.get(key, 0)) for key in expected_keys]
    )
    baseline_error = sum(
        abs(actual - counts.get((complaint_type, start.replace(year=2023)), 0))
        for complaint_type, start, actual, _ in rows
    )
    assert sum(abs(actual - forecast) for *_, actual, forecast in rows) < baseline_error

    history_df = current_requests(spark, sample_dir).where("year(created_at) < 2024")
    assert_rows(
        request_models.forecast_monthly_volume(history_df).drop("actual_count"),
        [(*row[:2], row[3]) for row in rows],
    )


@pytest.mark.parametrize(
    ("job", "is_sound"),
    [
        (lot_models.expected_complaints_by_lot, lambda values: values > 0),
        (lot_models.impute_assessed_values, lambda values: values > 0),
        (
            request_models.slow_request_classifier,
            lambda values: (values >= 0) & (values <= 1),
        ),
        (request_models.complaint_volume_forecast, lambda values: values >= 0),
        (zip_segments, lambda values: values >= 0),
    ],
)
def test_predictions_are_valid_for_edge_cases_and_empty_for_empty_input(
    spark, odd_dir, empty_dir, job, is_sound
):
    predictions = job(spark, odd_dir).toPandas().iloc[:, -1]
    assert (
        len(predictions)
        and np.isfinite(predictions).all()
        and is_sound(predictions).all()
    )
    assert job(spark, empty_dir).collect() == []


def estimate_synthetic_effects(spark, more_licenses=(), more_requests=()):
    """Estimate opening effects on synthetic data where a new bar adds three complaints per quarter and a library none."""
    rng = Random(6)
    lots = []
    licenses = list(more_licenses)
    requests = list(more_requests)
    for lot_id in range(60):
        point, category = (40 + lot_id / 100, -74.0), ("Bar", "Library", None)[
            lot_id % 3
        ]
        opening_date = date(2022, 1, 15) + timedelta(days=rng.randrange(500))
        lots.append((str(lot_id), "BRONX", "1", 4, *point))
        if category:
            licenses += [
                (f"B{lot_id}", category, opening_date + timedelta(days=offset), *point)
                for offset in (0, 300)
            ]
        for quarter in range(16):
            quarter_start = date(2021 + quarter // 4, 1 + 3 * (quarter % 4), 1)
            baseline_count = (4 + quarter) * (2 if category else 1)
            requests += [(quarter_start, *point)] * (
                baseline_count
                + 3 * (category == "Bar" and quarter_start > opening_date)
            )
    licenses.append((None,) * 5)
    requests += [(None, 40.0, -74.0), (date(1900, 1, 1), 40.0, -74.0)]
    license_columns = "license_category string, license_created_date date"
    location_columns = "latitude double, longitude double"
    return estimate_opening_effects(
        create_local_df(
            spark,
            licenses,
            f"business_id string, {license_columns}, {location_columns}",
        ),
        create_local_df(spark, requests, f"created_at date, {location_columns}"),
        create_local_df(
            spark,
            lots,
            f"bbl string, borough string, land_use_code string, total_units int, {location_columns}",
        ),
        range(2021, 2025),
    ).select(
        "scope",
        "license_category",
        "openings",
        "unjudged_openings",
        "effect",
        "pre_trend",
    )


def test_recovers_known_opening_effect_despite_trend_selection_bias_and_unrelated_spike(
    spark,
):
    spike_requests = [(date(2022, 5, 1), 10.0, 10.0)] * 200_000
    category_rows = [
        ("category", "Bar", 20, 0, 12.0, 0.0),
        ("category", "Library", 20, 0, 0.0, 0.0),
    ]
    assert_rows(
        estimate_synthetic_effects(spark, more_requests=spike_requests),
        [*category_rows, ("all", None, 40, 0, 6.0, 0.0)],
    )


def test_splits_effect_across_openings_on_same_lot_and_counts_unmatched_openings(spark):
    first_opening = date(2022, 1, 15) + timedelta(days=Random(6).randrange(500))
    more_licenses = [
        (business_id, "Bar", first_opening, latitude, -74.0)
        for business_id, latitude in (("X", 40.0), ("Y", 40.0), ("Z", 9.0))
    ]
    category_rows = [
        ("category", "Bar", 22, 1, 240 / 22, 0.0),
        ("category", "Library", 20, 0, 0.0, 0.0),
    ]
    assert_rows(
        estimate_synthetic_effects(spark, more_licenses),
        [*category_rows, ("all", None, 42, 1, 240 / 42, 0.0)],
    )


def test_opening_effect_requires_full_year_before_and_after(spark, odd_dir):
    assert business_opening_effect(spark, odd_dir, study_years=2).collect() == []


def test_lot_model_fits_large_counts_and_is_robust_to_single_outlier(spark):
    units_expr = "IF(id < 10, 4000, 1 + id % 3)"
    lots_df = spark.range(3000).selectExpr(
        "string(id) AS bbl",
        "string(id % 4) AS zip_code",
        "'1' AS land_use_code",
        *(
            f"int(NULL) AS {name}"
            for name in ("year_built", "floor_count", "residential_units")
        ),
        f"int({units_expr}) AS total_units",
        f"IF(id = 101, 1000000, {units_expr} + 1) AS complaint_count",
    )
    inliers = lot_models.expected_complaints(lots_df).where("bbl <> '101'").toPandas()
    assert np.allclose(inliers.expected_complaints, inliers.complaint_count, rtol=0.1)
