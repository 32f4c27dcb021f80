"""Tests for the data marts, using a dataset small enough to verify by hand."""

import pytest

from tests.support import assert_rows, create_raw_df, collect_sorted_rows
from wardlake.datasets import LICENSES, LOTS, REQUESTS
from wardlake.models import marts
from wardlake.models.staging import STAGED_LICENSES, STAGED_LOTS, STAGED_REQUESTS


def stage_rows(spark, model, columns, rows):
    return model.stage(
        create_raw_df(spark, model.dataset, [dict(zip(columns, row)) for row in rows])
    )


@pytest.fixture(scope="module")
def density(spark):
    rows = [
        ("10001", "Manhattan", "B1", "Active"),
        ("10001-1234", "Manhattan", "B1", "Active"),
        (" 10001", "Manhattan", "B2", "Active"),
        ("10001", "Manhattan", "B3", "Expired"),
        ("10463", "Bronx", "B4", "Active"),
        ("10463", "Manhattan", "B5", "Active"),
        ("11201", "Brooklyn", "B6", "Active"),
        ("N/A", "Queens", "B7", "Active"),
        ("11201", "Brooklyn", "B8", "active"),
    ]
    columns = (
        LICENSES.zip_column,
        "address_borough",
        "business_unique_id",
        "license_status",
    )
    return marts.business_density(stage_rows(spark, STAGED_LICENSES, columns, rows))


@pytest.fixture(scope="module")
def complaints(spark):
    rows = [
        ("10001", "MANHATTAN", "Noise"),
        ("10001", "MANHATTAN", "Noise"),
        ("10001-0001", "MANHATTAN", None),
        ("10463", "BRONX", "Heat"),
        ("10463", "BRONX", "Noise"),
        ("10463", "MANHATTAN", "Heat"),
        ("11101", "QUEENS", "Parking"),
        ("", "QUEENS", "Noise"),
    ]
    columns = (REQUESTS.zip_column, "borough", "complaint_type")
    return marts.complaint_counts(stage_rows(spark, STAGED_REQUESTS, columns, rows))


@pytest.fixture(scope="module")
def lots(spark):
    rows = [
        ("10001", "MN", "1920", "100", "10"),
        ("10001", "mn", "1931", "201", "5"),
        ("10463", "BX", "0", "50", "2"),
        ("10463", "BX", "1950", None, None),
        ("10301", "SI", None, "80", None),
        (None, "XX", "2000", "10", "1"),
    ]
    return stage_rows(
        spark,
        STAGED_LOTS,
        (LOTS.zip_column, "borough", "yearbuilt", "assesstot", "unitsres"),
        rows,
    )


def test_land_value_comparison_fans_out_on_zip_truncates_and_keeps_unmatched_rows(
    density, complaints, lots
):
    comparison_df = marts.land_value_comparison(
        marts.complaint_ratio(density, complaints), marts.lot_profile(lots)
    )
    assert_rows(
        comparison_df,
        [
            ("10001", "Manhattan", 2, 3, 1.0, 2, 1925, 150.5, 15),
            ("10301", "STATEN ISLAND", None, None, None, 1, None, 80.0, None),
            ("10463", "Bronx", 1, 1, 1.0, 2, 975, 50.0, 2),
            ("10463", "Bronx", 1, 2, 2.0, 2, 975, 50.0, 2),
            ("10463", "Manhattan", 1, 1, 1.0, 2, 975, 50.0, 2),
            ("10463", "Manhattan", 1, 2, 2.0, 2, 975, 50.0, 2),
            ("11101", "QUEENS", 0, 1, None, None, None, None, None),
            ("11201", "Brooklyn", 1, 0, None, None, None, None, None),
        ],
    )


def test_fractional_mode_does_not_truncate(density, complaints, lots):
    ratios_df = marts.complaint_ratio(density, complaints, fractional=True)
    comparison_df = marts.land_value_comparison(
        ratios_df, marts.lot_profile(lots, fractional=True)
    )
    assert collect_sorted_rows(
        comparison_df.filter("zip_code = '10001'"),
        "complaints_per_business",
        "avg_year_built",
    ) == [(1.5, 1925.5)]


def test_top_complaint_areas_breaks_ties_by_zip(complaints):
    assert collect_sorted_rows(
        marts.top_complaint_areas(complaints, 3), "place", "zip_code", "borough"
    ) == [
        (1, "10001", "MANHATTAN"),
        (2, "10463", "BRONX"),
        (3, "10463", "MANHATTAN"),
    ]
