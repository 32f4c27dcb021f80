"""Tests for reports and audits using small synthetic inputs and hand-calculated expected values."""

import math
from datetime import date, datetime

import pytest

from tests.support import assert_rows, write_data_dir
from wardlake.datasets import CURSOR_COL, YEAR_COL
from wardlake.functions.measures import Z_SCORE_95
from wardlake.jobs import discover_jobs

DEFAULTS = {
    YEAR_COL: "2025",
    CURSOR_COL: "2024-06-01T00:00:00.000",
    "license_status": "Active",
    **dict.fromkeys(("incident_zip", "address_zip", "zipcode"), "10001"),
}


def table(columns: str, *rows: tuple) -> list[dict]:
    return [DEFAULTS | dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: discover_jobs()[job](
        spark, write_data_dir(tmp_path, **tables)
    )


def test_closure_curves_include_open_requests_from_extract_year(run):
    created_at = "2025-03-01T09:00:00"
    updated_at = "2025-07-01T00:00:00.000"
    requests = table(
        "agency created_date closed_date updated_at",
        ("A", created_at, "2025-03-04T09:00:00", updated_at),
        *[("A", created_at, None, created_at)] * 9,
        ("B", "2024-01-01", "2024-12-01", updated_at),
        ("B", "2027-01-01", None, updated_at),
    )
    expected_curves = {
        "A": (10, [1.0, 0.9, 0.9, 0.9, 0.9]),
        "B": (2, [1.0, 1.0, 1.0, 1.0, 0.0]),
    }
    assert_rows(
        run("request_closure_curves", raw_requests=requests),
        [
            (agency, days, count, open_share)
            for agency, (count, open_shares) in expected_curves.items()
            for days, open_share in zip((1, 7, 30, 90, 365), open_shares)
        ],
    )


def test_extract_drift(run):
    statuses = [("2024", "Active")] * 3 + [
        ("2024", "Expired"),
        ("2025", "Active"),
        ("2025", "ACTIVE"),
    ]
    drift_df = run(
        "extract_drift", raw_licenses=table("partition_0 license_status", *statuses)
    )
    assert_rows(
        drift_df.filter("shift > 0"),
        [("licenses", "license_status", 2025, 2, 4, 1, 1, 0.5)],
    )


def test_request_reporting_lag(run):
    key_years = [
        ("1", "2024"),
        ("1", "2025"),
        ("2", "2024"),
        ("3", "2024"),
        ("4", "2025"),
        (None, "2025"),
    ]
    requests = table(
        "unique_key partition_0 created_date",
        *((*row, "2023-05-01") for row in key_years),
    )
    assert_rows(
        run("request_reporting_lag", raw_requests=requests),
        [(2023, 2024, 3, 0.75), (2023, 2025, 1, 1.0)],
    )


def test_late_deliveries_include_rows_equal_to_cursor(run):
    arrivals = [
        (datetime(2026, 1, day), cursor)
        for day, cursor in zip([1, 1, 3, 3, 3, 3], "bcacde")
    ]
    assert_rows(
        run("late_deliveries", request_feed=table("received_at updated_at", *arrivals)),
        [(date(2026, 1, 1), None, 2, 0, 0.0), (date(2026, 1, 3), "c", 4, 2, 0.5)],
    )


def test_staging_staleness(run):
    requests = table("unique_key updated_at", *((key, "b") for key in "1234"))
    versions = [
        ("1", "c", "2026-01-01"),
        ("1", "a", None),
        ("2", "c", None),
        ("3", "b", None),
        ("4", "a", None),
    ]
    feed = table("unique_key updated_at closed_date", *versions, ("5", "a", None))
    assert_rows(
        run("staging_staleness", raw_requests=requests, request_feed=feed),
        [
            (None, "outdated", 2, 1),
            (None, "current", 1, 0),
            (None, "ahead", 1, 0),
            (None, "missing", 1, 0),
        ],
    )


def test_business_count_overstatement(run):
    expirations = [
        ("A", "2024", None),
        ("B", "2025", "2024-12-31"),
        ("C", "2025", "2025-01-01"),
        ("D", "2025", None),
    ]
    licenses = table("business_unique_id partition_0 lic_expir_dd", *expirations)
    assert_rows(
        run("business_count_overstatement", raw_licenses=licenses),
        [("10001", 4, 3, 2, 0.5)],
    )


LOT_VERSIONS = table(
    "bbl partition_0 unitsres assesstot",
    ("1", "2024", "5", "1"),
    ("2", "2024", "1", "1"),
    ("2", "2025", "2", "1"),
    ("3", "2024", "4", "1"),
    ("3", "2025", "4", "9"),
    ("4", "2025", None, "1"),
)


def test_lot_count_overstatement(run):
    assert_rows(
        run("lot_count_overstatement", raw_lots=LOT_VERSIONS),
        [("10001", 4, 1, 11, 5, 0.25)],
    )


def test_lot_snapshot_changes_ignore_assessed_value(run):
    assert_rows(
        run("lot_snapshot_changes", raw_lots=LOT_VERSIONS),
        [
            ("1", 2025, "dropped", None),
            ("2", 2025, "changed", "residential_units"),
            ("4", 2025, "added", None),
        ],
    )


def test_complaint_type_spellings(run):
    requests = table(
        "complaint_type", ("Loud Music",), ("Loud Music",), ("LOUD  music ",), ("Rats",)
    )
    assert_rows(
        run("complaint_type_spellings", raw_requests=requests),
        [("Loud Music", 2, "Loud Music", 2), ("LOUD  music ", 1, "Loud Music", 2)],
    )


def test_request_lot_links(run):
    requests = table("bbl", ("1",), ("1",), ("2",), ("9",), (None,))
    lots = table("bbl zipcode", ("1", "10001"), ("2", "10002"))
    assert_rows(
        run("request_lot_links", raw_requests=requests, raw_lots=lots),
        [("10001", 5, 1, 1, 3, 1)],
    )


def test_only_large_zips_differ_significantly_from_citywide_ratio(run):
    zips = {"1": (50, 200, "above"), "2": (49, 2, "below"), "3": (1, 8, "unclear")}
    businesses = [
        (zip_code, str(i))
        for zip_code, (count, _, _) in zips.items()
        for i in range(count)
    ]
    complaints = [
        (zip_code,) for zip_code, (_, count, _) in zips.items() for _ in range(count)
    ]
    expected = []
    for zip_code, (n_businesses, n_complaints, label) in zips.items():
        ratio = n_complaints / n_businesses
        margin = math.exp(Z_SCORE_95 * math.sqrt(1 / n_businesses + 1 / n_complaints))
        expected.append(
            (
                zip_code,
                n_businesses,
                n_complaints,
                ratio,
                ratio / margin,
                ratio * margin,
                2.1,
                label,
            )
        )
    licenses = table("address_zip business_unique_id", *businesses)
    requests = table("incident_zip", *complaints)
    assert_rows(
        run("zip_ratio_intervals", raw_licenses=licenses, raw_requests=requests),
        expected,
    )


def test_crosswalk_picks_most_common_borough_and_breaks_ties_alphabetically(run):
    boroughs = [("1", "QN")] * 3 + [("1", "BK"), ("1", None), ("2", "SI"), ("2", "bx")]
    assert_rows(
        run("zip_borough_crosswalk", raw_lots=table("zipcode borough", *boroughs)),
        [("1", "QUEENS", 4, 0.75), ("2", "BRONX", 2, 0.5)],
    )


def test_zoning_mix(run):
    lots = table(
        "bbl zonedist1 unitsres",
        ("1", "R6", "3"),
        ("2", "R7A", "4"),
        ("3", "C1-2", "0"),
        ("4", None, None),
    )
    assert_rows(
        run(
            "zoning_mix_by_zip", raw_lots=lots, raw_requests=table("bbl", *zip("1333"))
        ).drop("zip_code"),
        [
            ("R", 2, 7, 1, 0.5, 0.25),
            ("C", 1, 0, 3, 0.25, 0.75),
            (None, 1, 0, 0, 0.25, 0.0),
        ],
    )


def test_standardized_rates(run):
    lots = table(
        "bbl zipcode unitstotal",
        ("1", "1", "1"),
        ("2", "1", "50"),
        ("3", "2", "1"),
        ("4", "2", "2"),
    )
    # Mean complaints per lot: 1 for houses, 5 for the single large building, and 2 overall.
    assert_rows(
        run(
            "standardized_complaint_rates",
            raw_lots=lots,
            raw_requests=table("bbl", *zip("22222334")),
        ),
        [("1", 2, 5, 6.0, 1.5, 5 / 6), ("2", 2, 3, 2.0, 0.5, 1.5)],
    )


def test_complaint_types_near_trades(run):
    bars = table("business_category latitude longitude", ("Bar", "40.0", "-74.0"))
    # 0.0008 degrees of latitude is 89 m; 0.001 degrees is 111 m.
    complaints = (
        [("Noise", "40.0008")] * 3 + [("Rats", "40.0")] + [("Rats", "40.001")] * 4
    )
    requests = table(
        "complaint_type latitude longitude", *((*row, "-74.0") for row in complaints)
    )
    assert_rows(
        run("complaint_types_near_trades", raw_licenses=bars, raw_requests=requests),
        [("Bar", "Noise", 3, 0.75, 2.0), ("Bar", "Rats", 1, 0.25, 0.4)],
    )


def test_gap_of_exactly_168_hours_continues_episode(run):
    timestamps = [
        "2025-03-03T12:00:00",
        "2025-03-10T12:00:00",
        "2025-03-17T12:00:00.001",
    ]
    requests = table(
        "bbl complaint_type created_date", *(("1", "Rats", ts) for ts in timestamps)
    )
    assert_rows(
        run("repeat_complaint_episodes", raw_requests=requests),
        [("1", "Rats", datetime(2025, 3, 3, 12), datetime(2025, 3, 10, 12), 2, 2)],
    )


def test_exactly_four_times_the_baseline_is_a_spike(run):
    zip_dates = (
        [("1", "2025-01-01")] * 35
        + [("2", "2025-01-01")] * 36
        + [("1", "2025-01-29"), ("2", "2025-01-29")] * 5
    )
    spikes_df = run(
        "complaint_spikes", raw_requests=table("incident_zip created_date", *zip_dates)
    )
    assert_rows(
        spikes_df.filter("baseline > 0"), [("1", date(2025, 1, 29), 5, 1.25, None)]
    )


def test_lots_of_equal_value_share_a_decile(run):
    lots = table("bbl assesstot", *zip("abcdef", ["0", "1", "2", "2", "2", "3"]))
    assert_rows(
        run(
            "complaints_by_value_decile",
            raw_lots=lots,
            raw_requests=table("bbl", *zip("accd")),
        ),
        [
            (1, 1, 1.0, 1.0, 0, 0, 0.0),
            (3, 3, 2.0, 2.0, 0, 3, 1.0),
            (9, 1, 3.0, 3.0, 0, 0, 0.0),
        ],
    )


def test_missing_license_year_yields_null_ratio_and_null_prior_ratio_next_year(run):
    licenses = table(
        "business_unique_id partition_0", ("A", "2022"), ("A", "2024"), ("B", "2024")
    )
    requests = table(
        "created_date", *((f"{year}-05-01",) for year in (2022, 2023, 2024))
    )
    assert_rows(
        run(
            "complaints_per_business_by_year",
            raw_licenses=licenses,
            raw_requests=requests,
        ).drop("zip_code"),
        [(2022, 1, 1, 1.0, None), (2023, 0, 1, None, 1.0), (2024, 2, 1, 0.5, None)],
    )
