"""Safe casts for raw strings. Unparseable values become null and the row is kept.

Spark's built-in casts are too permissive ('1d' as a number, '2024' as a date, 'NaN'),
so values are validated against a regex first. Leading and trailing ASCII whitespace is ignored.
"""

from collections.abc import Iterable

INTEGER_PATTERN = r"[+-]?\d+"
NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?)?"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A\s*{pattern}\s*\z'"


def as_text(value: str) -> str:
    """Cast to STRING without any cleaning."""
    return f"CAST({value} AS STRING)"


def try_int(text: str) -> str:
    """Parse a 32-bit integer with an optional sign; '1920.0' and '1,200' become null."""
    return f"CASE WHEN {_matches_pattern(text, INTEGER_PATTERN)} THEN try_cast({text} AS INT) END"


def try_double(text: str) -> str:
    """Parse a finite number in decimal or scientific notation."""
    cast_expr = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {_matches_pattern(text, NUMBER_PATTERN)} AND abs({cast_expr}) < double('Infinity') THEN {cast_expr} END"


def try_timestamp(text: str) -> str:
    """Parse YYYY-MM-DD with an optional time as TIMESTAMP_NTZ; the time defaults to midnight."""
    return f"CASE WHEN {_matches_pattern(text, TIMESTAMP_PATTERN)} THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def try_date(text: str) -> str:
    """Parse a date from any format that `try_timestamp` accepts."""
    return f"CAST({try_timestamp(text)} AS DATE)"


def with_pushdown_barrier(named_expressions: Iterable[str]) -> str:
    """Wrap the expressions in a single generator that yields the same columns and blocks predicate pushdown.

    Spark pushes a filter below a projection by inlining the projected expressions, re-evaluating them for each
    reference. It cannot push the filter below a generator.
    """
    return f"inline(array(struct({', '.join(named_expressions)})))"
