"""Raw columns, keys and ingestion settings for the three source datasets."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import StringType, StructField, StructType

YEAR_COL = "partition_0"
"""Raw partition column holding the year of the ingestion run, not the year of the record."""

CURSOR_COL = "updated_at"
"""Raw update cursor column. Values are fixed-width ISO strings, so they sort chronologically."""

API_CURSOR_COL = ":updated_at"
"""API field name of the update cursor."""

INITIAL_CURSOR = "1970-01-01T00:00:00.000"
"""Exclusive lower bound on the cursor when loading requests."""

EMPTY_CURSOR = ""
"""Resume token for an incomplete load whose cursor has not advanced yet."""


@dataclass(frozen=True)
class Dataset:
    """Configuration for an open-data API dataset. All raw columns are nullable strings.

    The order of `columns` matters: it breaks ties between versions of a key.
    Loads with a cursor are resumable; other datasets are loaded as full snapshots. A load fetches rows after
    `start_cursor`, or all rows if it is None. Each run stops after `row_cap` rows, plus any that share the last
    cursor value. `created_in_run_year` filters to records whose `created_column` falls in the run year.
    """

    name: str
    key: str
    columns: tuple[str, ...]
    zip_column: str | None = None
    created_column: str | None = None
    retries: int = 5
    cursor: str | None = None
    start_cursor: str | None = None
    row_cap: int | None = None
    created_in_run_year: bool = False

    def __post_init__(self) -> None:
        if self.row_cap is not None and (self.row_cap < 1 or not self.has_cursor):
            raise ValueError(
                f"{self.name}: a row cap must be at least 1, and needs a cursor to continue from"
            )
        if self.created_in_run_year and not self.created_column:
            raise ValueError(
                f"{self.name}: a year window needs the column that holds the creation time"
            )

    @property
    def has_cursor(self) -> bool:
        return self.cursor is not None

    @property
    def cursor_key(self) -> str | None:
        """The API field name of the cursor column."""
        return API_CURSOR_COL if self.cursor == CURSOR_COL else self.cursor

    @property
    def schema(self) -> StructType:
        """The declared schema of the raw table, including the extract year."""
        return build_string_schema(*self.columns, YEAR_COL)


def build_string_schema(*names: str) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


def run_year(run_date: date | None = None) -> str:
    """Return the partition year for `run_date`, which defaults to today."""
    return f"{(run_date or date.today()).year:04d}"


# Column names match the API's record fields. Retry limits apply per page.
LICENSES = Dataset(
    name="licenses",
    key="license_nbr",
    columns=(
        "license_nbr",
        "business_unique_id",
        "business_name",
        "dba_trade_name",
        "business_category",
        "license_type",
        "license_status",
        "license_creation_date",
        "lic_expir_dd",
        "address_building",
        "address_street_name",
        "address_city",
        "address_state",
        "address_zip",
        "address_borough",
        "latitude",
        "longitude",
        "contact_phone",
    ),
    zip_column="address_zip",
    created_column="license_creation_date",
)

REQUESTS = Dataset(
    name="requests",
    key="unique_key",
    columns=(
        "unique_key",
        "created_date",
        "closed_date",
        "agency",
        "agency_name",
        "complaint_type",
        "descriptor",
        "incident_zip",
        "borough",
        "status",
        "latitude",
        "longitude",
        "bbl",
        "incident_address",
        "resolution_description",
        CURSOR_COL,
    ),
    zip_column="incident_zip",
    created_column="created_date",
    retries=2,
    cursor=CURSOR_COL,
    start_cursor=INITIAL_CURSOR,
)

LOTS = Dataset(
    name="lots",
    key="bbl",
    columns=(
        "bbl",
        "zipcode",
        "borough",
        "yearbuilt",
        "landuse",
        "bldgclass",
        "numfloors",
        "unitstotal",
        "unitsres",
        "assessland",
        "assesstot",
        "latitude",
        "longitude",
        "zonedist1",
        "appbbl",
        "appdate",
    ),
    zip_column="zipcode",
    retries=2,
)

DATASETS = (LICENSES, REQUESTS, LOTS)


def get_dataset(name: str) -> Dataset:
    """Look up a dataset by name. Unknown names return a snapshot dataset that ingests all source fields."""
    return next(
        (dataset for dataset in DATASETS if dataset.name == name),
        Dataset(name, key="id", columns=()),
    )
