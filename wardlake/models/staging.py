"""Staging models: cast and rename raw string columns, and deduplicate to the latest version of each key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from wardlake.datasets import (
    API_CURSOR_COL,
    CURSOR_COL,
    LICENSES,
    LOTS,
    REQUESTS,
    YEAR_COL,
    Dataset,
)
from wardlake.functions.casts import (
    as_text,
    with_pushdown_barrier,
    try_date,
    try_double,
    try_int,
    try_timestamp,
)
from wardlake.functions.text import blank_to_null, decode_borough, normalize_zip
from wardlake.operators.incremental import KEYLESS_ROW_ID, add_keyless_row_id
from wardlake.operators.ranking import latest_per_key

IS_ACTIVE = "license_status = 'Active'"
"""A license is active only if its status matches exactly; its dates are ignored."""


class Field(NamedTuple):
    """The source column and cleaning function of a staged column."""

    source: str
    clean: Callable[[str], str] = as_text

    @property
    def is_parsed(self) -> bool:
        """Whether the field needs per-row parsing. Plain text and the extract year do not."""
        return self.clean is not as_text and self.source != YEAR_COL


@dataclass(frozen=True)
class StagingModel:
    """The staging schema and transformations of a dataset.

    Methods that take `columns` return only those columns, given by staged name, or by raw name if they are not
    staged. By default they return all staged columns. `carried` lists raw columns that reports need;
    a warehouse stores them in the staging table without publishing them.
    """

    dataset: Dataset
    key: str
    fields: Mapping[str, Field]
    carried: tuple[str, ...] = ()

    def expressions(
        self, raw_columns: Sequence[str], columns: Sequence[str] = ()
    ) -> list[str]:
        """Build the SQL select expressions for a raw table that has `raw_columns`."""
        return [
            f"{field.clean(_raw_text(field.source, raw_columns))} AS {name}"
            for name, field in self._chosen(columns).items()
        ]

    def stage(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Return one staged row per raw row.

        A subset of columns is parsed once, regardless of downstream filters. The full model is a plain projection,
        so Spark can prune it and preserve its ordering. Filters on the year and on plain text are always pushed down.
        """
        selected_fields = self._chosen(columns)
        exprs = dict(zip(selected_fields, self.expressions(raw_df.columns, columns)))
        parsed_exprs = [
            exprs[name] for name, field in selected_fields.items() if field.is_parsed
        ]
        if parsed_exprs and not self.fields.keys() <= selected_fields.keys():
            plain_exprs = [
                exprs[name]
                for name, field in selected_fields.items()
                if not field.is_parsed
            ]
            return raw_df.selectExpr(
                *plain_exprs, with_pushdown_barrier(parsed_exprs)
            ).selectExpr(*selected_fields)
        return raw_df.selectExpr(*exprs.values())

    def winners(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Return the latest row per non-null key, by extract year, cursor, then the other raw columns in table order.

        Deduplication compares raw values, so only the retained rows are cleaned.
        """
        key = self.dataset.key
        versions, order_by = self._versions(raw_df, columns)
        return self.stage(
            latest_per_key(
                versions.filter(f"{key} IS NOT NULL"), [key], ["_year", *order_by]
            ),
            *columns,
        )

    def current(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Return the latest row per key, as in `winners`, plus all null-key rows, which cannot be deduplicated."""
        key = self.dataset.key
        versions, order_by = self._versions(raw_df, columns)
        latest = latest_per_key(
            add_keyless_row_id(versions, key),
            [key, KEYLESS_ROW_ID],
            ["_year", *order_by],
        )
        return self.stage(latest, *columns)

    def yearly(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Deduplicate as in `current`, but within each extract year. Rows without a valid year are dropped."""
        versions, order_by = self._versions(raw_df, columns)
        valid_versions = add_keyless_row_id(
            versions.filter("_year IS NOT NULL"), self.dataset.key
        )
        keys = [self.dataset.key, KEYLESS_ROW_ID, "_year"]
        return self.stage(
            latest_per_key(valid_versions, keys, order_by or keys), *columns
        )

    def _chosen(self, columns: Sequence[str]) -> Mapping[str, Field]:
        return {
            name: self.fields.get(name, Field(name)) for name in columns
        } or self.fields

    def _versions(
        self, raw_df: DataFrame, columns: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        """Return the raw projection to deduplicate and the columns that order versions within an extract.

        Columns after the last requested one could only break ties between rows with identical output, so they are
        neither read nor shuffled. This keeps long free-text columns out of every merge.
        """
        dataset = self.dataset
        tie_breakers = [
            name for name in dataset.columns if name not in (dataset.key, CURSOR_COL)
        ]
        required_columns = {field.source for field in self._chosen(columns).values()}
        while tie_breakers and tie_breakers[-1] not in required_columns:
            tie_breakers.pop()
        order_by = [CURSOR_COL, *tie_breakers] if dataset.has_cursor else tie_breakers
        raw_columns = raw_df.columns
        text_exprs = [
            f"{_raw_text(name, raw_columns)} AS {name}"
            for name in (dataset.key, *order_by, YEAR_COL)
        ]
        return (
            raw_df.selectExpr(
                *text_exprs, f"{try_int(_raw_text(YEAR_COL, raw_columns))} AS _year"
            ),
            order_by,
        )


def _raw_text(column: str, raw_columns: Sequence[str]) -> str:
    """Build SQL for a raw column as a string, or null if missing. External files may use the API's cursor name."""
    aliases = (CURSOR_COL, API_CURSOR_COL) if column == CURSOR_COL else (column,)
    exprs = [as_text(f"`{name}`") for name in aliases if name in raw_columns] or [
        as_text("NULL")
    ]
    return exprs[0] if len(exprs) == 1 else f"coalesce({', '.join(exprs)})"


# The published staging columns, in order, each with its raw column and cleaning function.
STAGED_LICENSES = StagingModel(
    LICENSES,
    key="license_number",
    fields={
        "license_number": Field("license_nbr"),
        "business_id": Field("business_unique_id"),
        "business_name": Field("business_name"),
        "dba_name": Field("dba_trade_name", blank_to_null),
        "license_category": Field("business_category"),
        "license_type": Field("license_type"),
        "license_status": Field("license_status"),
        "license_created_date": Field("license_creation_date", try_date),
        "license_expiration_date": Field("lic_expir_dd", try_date),
        "address_building": Field("address_building"),
        "address_street": Field("address_street_name"),
        "address_city": Field("address_city"),
        "address_state": Field("address_state"),
        "zip_code": Field("address_zip", normalize_zip),
        "borough": Field("address_borough"),
        "latitude": Field("latitude", try_double),
        "longitude": Field("longitude", try_double),
        "extract_date": Field(YEAR_COL, try_int),
    },
)

STAGED_REQUESTS = StagingModel(
    REQUESTS,
    key="request_id",
    fields={
        "request_id": Field("unique_key"),
        "created_at": Field("created_date", try_timestamp),
        "closed_at": Field("closed_date", try_timestamp),
        "agency": Field("agency"),
        "agency_name": Field("agency_name"),
        "complaint_type": Field("complaint_type"),
        "complaint_descriptor": Field("descriptor"),
        "zip_code": Field("incident_zip", normalize_zip),
        "borough": Field("borough"),
        "request_status": Field("status"),
        "latitude": Field("latitude", try_double),
        "longitude": Field("longitude", try_double),
        "extract_date": Field(YEAR_COL, try_int),
    },
    carried=("bbl", "incident_address", CURSOR_COL),
)

STAGED_LOTS = StagingModel(
    LOTS,
    key="bbl",
    fields={
        "bbl": Field("bbl"),
        "zip_code": Field("zipcode", normalize_zip),
        "borough": Field("borough", decode_borough),
        "year_built": Field("yearbuilt", try_int),
        "land_use_code": Field("landuse"),
        "building_class": Field("bldgclass"),
        "floor_count": Field("numfloors", try_double),
        "total_units": Field("unitstotal", try_int),
        "residential_units": Field("unitsres", try_int),
        "assessed_land_value": Field("assessland", try_double),
        "assessed_total_value": Field("assesstot", try_double),
        "latitude": Field("latitude", try_double),
        "longitude": Field("longitude", try_double),
        "extract_date": Field(YEAR_COL, try_int),
    },
    carried=("zonedist1", "appbbl"),
)

STAGING_MODELS = (STAGED_LICENSES, STAGED_REQUESTS, STAGED_LOTS)
