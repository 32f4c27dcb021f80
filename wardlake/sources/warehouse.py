"""Storage layout and catalog names for a deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.datasets import DATASETS, Dataset
from wardlake.session import map_concurrently
from wardlake.sources.catalog import ensure_schema, register_dataset, register_files
from wardlake.sources.files import Folder, is_from_this_run, unique_name
from wardlake.sources.inputs import find_lake, raw_path, read_raw_as_stored, read_tokens
from wardlake.sources.lake import RAW, RawLake
from wardlake.sources.scratch import scratch_path
from wardlake.sources.stored import StoredTable

STAGING = "staging"
MARTS = "marts"
REPORTS = "reports"
STREAMS = "streams"

MODELS = {
    "stage_licenses": (STAGING, "licenses"),
    "merge_requests": (STAGING, "requests"),
    "merge_lots": (STAGING, "lots"),
    "business_density_by_zip": (MARTS, "business_density_by_zip"),
    "complaints_by_zip": (MARTS, "complaints_by_zip"),
    "lot_profile_by_zip": (MARTS, "lot_profile_by_zip"),
    "complaints_per_business": (MARTS, "complaints_per_business"),
    "complaints_by_land_value": (MARTS, "complaints_by_land_value"),
}
"""The eight models in dependency order, each mapped to its published layer and table name."""


class Warehouse:
    """A root directory with `raw`, `staging` and `marts` layers, each a schema in the catalog.

    `prefix` is prepended to the schema names so that several warehouses can share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).uri()
        self.lake = RawLake(spark, f"{self.root}/{RAW}")
        self._prefix = prefix
        self._ready_layers: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in scratch storage, with unique schema names."""
        return cls(spark, scratch_path(spark, "warehouse"), f"{unique_name('run')}_")

    def schema(self, layer: str) -> str:
        """Return a layer's catalog schema name, creating the schema if it does not exist."""
        name = f"{self._prefix}{layer}"
        if layer not in self._ready_layers:
            ensure_schema(self.spark, name, f"{self.root}/{layer}")
            self._ready_layers.add(layer)
        return name

    def raw_name(self, dataset: Dataset) -> str:
        return f"{self.schema(RAW)}.{dataset.name}"

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read a registered raw table."""
        return self.spark.table(self.raw_name(dataset))

    def model_name(self, model: str) -> str:
        layer, name = MODELS[model]
        return f"{self.schema(layer)}.{name}"

    def model(self, model: str) -> DataFrame:
        """Read a published model."""
        return self.spark.table(self.model_name(model))

    def storage(self, model: str) -> StoredTable:
        """Return the underlying storage of a model materialized as a table."""
        return StoredTable(self.spark, "/".join([self.root, *MODELS[model]]))

    def report(self, name: str) -> StoredTable:
        """Return the table for a run's operational report."""
        return StoredTable(self.spark, f"{self.root}/{REPORTS}/{name}")

    def stream_root(self, name: str) -> str:
        """Return the directory for a streaming job's tables and checkpoints."""
        return f"{self.root}/{STREAMS}/{name}"

    def stored_tables(self) -> list[StoredTable]:
        """List all tables under the root: yearly raw tables, response logs, models, reports and streaming tables."""
        root = Folder(self.spark, self.root)
        year_tables = [
            table
            for dataset in self.lake.datasets()
            for table in self.lake.years(dataset)
        ]
        parent_dirs = [
            STAGING,
            MARTS,
            REPORTS,
            *(f"{STREAMS}/{name}" for name in root.subfolders(STREAMS)),
        ]
        paths = [
            root.path_of(f"{parent}/{name}")
            for parent in parent_dirs
            for name in root.subfolders(parent)
        ]
        return [
            *year_tables,
            *(table.response_log() for table in year_tables),
            *(StoredTable(self.spark, p) for p in paths),
        ]

    def publish(self, model: str) -> None:
        """Register the model's latest committed files in the catalog, excluding unpublished columns."""
        table = self.storage(model)
        head = table.head()
        (batch,) = head.batches
        schema = StructType(
            [
                column
                for column in head.schema
                if column.name not in head.notes.get("unpublished", ())
            ]
        )
        register_files(
            self.spark, self.model_name(model), table.folder.path_of(batch), schema
        )

    def register_lake(self) -> None:
        """Create or refresh one raw table per dataset, covering all ingested years."""
        for dataset in DATASETS:
            register_dataset(self.lake, dataset, self.raw_name(dataset))

    def register_folder(
        self, data_dir: str, datasets: tuple[Dataset, ...] = DATASETS
    ) -> Warehouse:
        """Register the raw tables in `data_dir` instead of this warehouse's own lake, without copying them."""
        lake = find_lake(self.spark, data_dir)
        data_uri = Folder(self.spark, data_dir).uri()
        for dataset in datasets:
            if lake:
                register_dataset(lake, dataset, self.raw_name(dataset))
            else:
                register_files(
                    self.spark,
                    self.raw_name(dataset),
                    raw_path(data_uri, dataset),
                    dataset.schema,
                )
        return self

    def import_folder(
        self, data_dir: str, datasets: tuple[Dataset, ...] = DATASETS
    ) -> Warehouse:
        """Import missing years and incomplete loads from `data_dir` into the lake so that ingestion can resume."""

        def import_dataset(dataset: Dataset) -> None:
            raw_df = read_raw_as_stored(self.spark, data_dir, dataset)
            self.lake.adopt(dataset, raw_df, read_tokens(self.spark, data_dir))

        map_concurrently(self.spark, import_dataset, datasets)
        return self


def output_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Return the warehouse at `output_dir`, or an empty scratch warehouse if no directory is given."""
    return Warehouse(spark, output_dir) if output_dir else Warehouse.scratch(spark)


def drop_scratch_schemas(spark: SparkSession) -> None:
    """Drop this run's scratch schemas. Their tables are external, so data stored elsewhere is not deleted."""
    for (name,) in spark.sql("SHOW SCHEMAS LIKE 'run_*'").collect():
        if is_from_this_run(name.rpartition("_")[0]):
            spark.sql(f"DROP SCHEMA {name} CASCADE")
