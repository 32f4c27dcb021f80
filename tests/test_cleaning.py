"""Value-level tests for the scalar casting and cleaning rules."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wardlake.functions.casts import try_date, try_double, try_int, try_timestamp
from wardlake.functions.periods import MICROS_PER_HOUR, micros_between
from wardlake.functions.text import (
    blank_to_null,
    decode_borough,
    fold,
    normalize_zip,
    phone_number,
)
from wardlake.session import create_local_df

VALID_CAST_CASES = {
    try_int: {
        "12": 12,
        " +12\n": 12,
        "-0": 0,
        "000000000000007": 7,
        "-2147483648": -(2**31),
    },
    try_double: {"1.25E5": 125000.0, "\t-.5 ": -0.5, "3.": 3.0, "1e-999": 0.0},
    try_timestamp: {
        "2024-03-10T02:30:00.000": datetime(2024, 3, 10, 2, 30),
        " 2024-03-05 10:11:12.1234567 ": datetime(2024, 3, 5, 10, 11, 12, 123456),
        "2024-02-29": datetime(2024, 2, 29),
    },
    try_date: {
        "2024-03-05T23:59:59.999": date(2024, 3, 5),
        "9999-12-31": date(9999, 12, 31),
    },
    normalize_zip: {
        "10001": "10001",
        " 10001-1234": "10001",
        "ZX 0 0704": "00704",
        "123": "123",
    },
    blank_to_null: {" ": " ", "Trade": "Trade"},
    decode_borough: {
        "MN": "MANHATTAN",
        "si": "STATEN ISLAND",
        " bx": " BX",
        "Queens": "QUEENS",
        "": "",
    },
    fold: {" 12  café\t\nrow ": "12 CAFÉ ROW", "a b": "A B"},
    phone_number: {"(555) 000-0001": "5550000001", "5550000001": "5550000001"},
}

BAD_TIMES = [
    "",
    "2024",
    "2024-3-5",
    "03/05/2024",
    "2023-02-29",
    "2024-03-05T25:00:00",
    "2024-03-05T10:11:12Z",
]

INVALID_CAST_INPUTS = {
    try_int: ["", "1920.0", "1,200", "1e3", "2147483648", "４", "1 2", "\x001", "7 "],
    try_double: ["", ".", "NaN", "Infinity", "1e999", "1d", "0x1p3", "$900", "40,5"],
    try_timestamp: BAD_TIMES,
    try_date: BAD_TIMES,
    normalize_zip: ["", "N/A", "１０００１"],
    blank_to_null: [""],
    decode_borough: [],
    fold: ["", " \t"],
    phone_number: ["", "000-0001", "1 555 000 0001"],
}


def apply_rule(spark, rule, values):
    df = create_local_df(spark, [(value,) for value in values], "value string")
    return dict(df.selectExpr("value", rule("value")).collect())


@pytest.mark.parametrize("rule", VALID_CAST_CASES, ids=lambda rule: rule.__name__)
def test_rule_parses_valid_input_and_returns_null_for_invalid(spark, rule):
    expected = VALID_CAST_CASES[rule] | dict.fromkeys(
        [*INVALID_CAST_INPUTS[rule], None]
    )
    assert apply_rule(spark, rule, expected) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("0123456789")),
        min_size=20,
        max_size=40,
    )
)
def test_normalize_zip_keeps_first_five_digits_and_is_idempotent(spark, texts):
    expected = {
        text: "".join(char for char in text if char in "0123456789")[:5] or None
        for text in texts
    }
    assert apply_rule(spark, normalize_zip, texts) == expected
    assert (
        apply_rule(spark, lambda value: normalize_zip(normalize_zip(value)), texts)
        == expected
    )


def test_micros_between_ignores_dst_and_supports_full_date_range(spark):
    intervals = [
        (datetime(2024, 3, 10), datetime(2024, 3, 11, microsecond=1)),
        (datetime(9999, 12, 31), datetime(1, 1, 1)),
    ]
    df = create_local_df(spark, intervals, "start timestamp_ntz, stop timestamp_ntz")
    durations = [row[0] for row in df.select(micros_between("start", "stop")).collect()]
    assert durations == [24 * MICROS_PER_HOUR + 1, -3_652_058 * 24 * MICROS_PER_HOUR]
