"""Check that sketch-based estimates match the exact results within their error bounds."""

import pytest

from tests.support import (
    assert_rows,
    create_raw_df,
    collect_sorted_rows,
    run_sql,
    write_data_dir,
)
from wardlake.datasets import REQUESTS, YEAR_COL
from wardlake.portable_sql import resolve_dependencies, load_statement
from wardlake.quality.raw_audits import raw_column_profile
from wardlake.reports.sketches import (
    affected_lot_sketches,
    approx_business_density,
    approx_value_percentiles,
    lot_sketches,
    cumulative_distinct_lots,
)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(df, exact_rows, num_estimated_cols: int):
    """Assert that leading columns match exactly and trailing estimates are within 5%, or within 2, of the exact values."""
    estimates = {
        row[:-num_estimated_cols]: row[-num_estimated_cols:]
        for row in collect_sorted_rows(df)
    }
    assert estimates == {
        row[:-num_estimated_cols]: pytest.approx(
            row[-num_estimated_cols:], rel=0.05, abs=2
        )
        for row in exact_rows
    }


def test_business_density_is_within_tolerance(spark, data_dir):
    exact_sql = """-- uses: active_licenses
        SELECT zip_code, borough, count(*), count(DISTINCT business_id) FROM active_licenses GROUP BY ALL"""
    assert_estimates(
        approx_business_density(spark, data_dir),
        run_sql(data_dir, resolve_dependencies(exact_sql))[1],
        1,
    )


def test_column_profile_is_within_tolerance(spark, data_dir):
    assert_estimates(
        raw_column_profile(spark, data_dir),
        run_sql(data_dir, load_statement("exact_column_profile"))[1],
        1,
    )


def test_affected_lot_counts_are_within_tolerance(spark, data_dir):
    assert_estimates(
        affected_lot_sketches(spark, data_dir),
        run_sql(data_dir, load_statement("exact_affected_lots"))[1],
        2,
    )


def test_high_cardinality_sketches_stay_small_and_merge_without_double_counting(spark):
    lots_by_year = {"2024": range(40_000), "2025": range(20_000, 60_000)}
    rows = [
        {"bbl": str(lot), YEAR_COL: year}
        for year, lots in lots_by_year.items()
        for lot in lots
    ]
    sketches_df = lot_sketches(create_raw_df(spark, REQUESTS, rows))
    assert all(len(row.sketch) < 17_000 for row in sketches_df.collect())
    exact_rows = [
        (None, 2024, 40_000, 40_000, 40_000),
        (None, 2025, 40_000, 40_000, 60_000),
    ]
    assert_estimates(cumulative_distinct_lots(sketches_df), exact_rows, 2)


def test_cumulative_counts_reuse_stored_sketches_for_prior_years(spark, tmp_path):
    old_data_dir = write_data_dir(
        tmp_path / "old",
        raw_requests=[{"bbl": lot, YEAR_COL: "2024"} for lot in ("a", "b", "")],
    )
    new_data_dir = write_data_dir(
        tmp_path / "new",
        raw_requests=[{"bbl": lot, YEAR_COL: "2025"} for lot in ("b", "c")],
    )
    affected_lot_sketches(spark, old_data_dir, f"{tmp_path}/out")
    counts_df = affected_lot_sketches(
        spark, new_data_dir, f"{tmp_path}/out", years=[2025]
    )
    assert_rows(counts_df, [(None, 2024, 3, 3, 3), (None, 2025, 2, 2, 4)])


def test_approx_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    sorted_values_sql = """-- uses: current_lots
        SELECT zip_code, list(assessed_total_value ORDER BY assessed_total_value) FROM current_lots
        WHERE zip_code IS NOT NULL AND assessed_total_value IS NOT NULL GROUP BY ALL"""
    values_by_zip = dict(run_sql(data_dir, resolve_dependencies(sorted_values_sql))[1])
    rows = collect_sorted_rows(approx_value_percentiles(spark, data_dir))
    assert_rows(
        [row[:2] for row in rows],
        [(zip_code, pct) for zip_code in values_by_zip for pct in (10, 50, 90, 99)],
    )
    for zip_code, percentile, count, value in rows:
        ranks = [
            rank
            for rank, observed in enumerate(values_by_zip[zip_code], 1)
            if observed == value
        ]
        assert count == len(values_by_zip[zip_code])
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= count / 100 + 1
        )
