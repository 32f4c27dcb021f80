"""Calendar arithmetic on timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros_between(start: str, end: str) -> Column:
    """Return the wall-clock microseconds from `start` to `end`, ignoring daylight saving time."""
    return expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)")


def epoch_day(timestamp_col: str) -> Column:
    """Return the days since 1970-01-01, for range windows over calendar days."""
    return expr(f"unix_date(CAST({timestamp_col} AS DATE))")


def month_index(timestamp_col: str) -> Column:
    """Return the months since January of year 0, for range windows over calendar months."""
    return expr(f"year({timestamp_col}) * 12 + month({timestamp_col}) - 1")


def month_start(index_col: str) -> Column:
    """Convert a `month_index` value to the first day of that month."""
    return expr(f"make_date(int({index_col} div 12), {index_col} % 12 + 1, 1)")
