"""Cleaning rules for ZIP codes, boroughs, zoning districts, names and phone numbers."""

ZIP_LENGTH = 5
PHONE_LENGTH = 10

# Maps the tax lot dataset's borough codes to borough names.
BOROUGH_NAMES = {
    "MN": "MANHATTAN",
    "BX": "BRONX",
    "BK": "BROOKLYN",
    "QN": "QUEENS",
    "SI": "STATEN ISLAND",
}


def blank_to_null(text: str) -> str:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return f"nullif({text}, '')"


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def normalize_zip(text: str) -> str:
    """Extract the first five ASCII digits without padding, or null if there are none.

    There are only 111,110 possible values, which bounds the size of any table with one row per ZIP.
    """
    return blank_to_null(f"left({extract_digits(text)}, {ZIP_LENGTH})")


def decode_borough(text: str) -> str:
    """Map a case-insensitive borough code to its name. Other values are uppercased."""
    when_clauses = " ".join(
        f"WHEN '{code}' THEN '{name}'" for code, name in BOROUGH_NAMES.items()
    )
    return f"CASE upper({text}) {when_clauses} ELSE upper({text}) END"


def zoning_class(text: str) -> str:
    """Extract a zoning district's letter prefix in uppercase ('RES' for 'res-2'), or null if it has none."""
    return blank_to_null(rf"upper(regexp_extract({text}, r'^\s*([A-Za-z]*)', 1))")


def fold(text: str) -> str:
    """Normalize text for matching: uppercase, collapse whitespace and trim. Empty results become null."""
    return blank_to_null(rf"trim(regexp_replace(upper({text}), r'\s+', ' '))")


def phone_number(text: str) -> str:
    """Normalize a phone number to digits only; return null unless there are exactly ten."""
    return blank_to_null(
        f"regexp_extract({extract_digits(text)}, '^.{{{PHONE_LENGTH}}}$', 0)"
    )
