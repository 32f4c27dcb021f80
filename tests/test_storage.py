"""Tests for stored tables, scratch storage and the catalog."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows,
    get_physical_plan,
    create_raw_df,
    collect_sorted_rows,
    stopping_at_commit,
    write_data_dir,
)
from wardlake.datasets import LICENSES, LOTS, REQUESTS, YEAR_COL
from wardlake.models.staging import STAGED_REQUESTS
from wardlake.plans.transform import publish_licenses
from wardlake.session import create_local_df
from wardlake.sources.files import Folder, unique_name
from wardlake.sources.keyed import KeyedTable
from wardlake.sources.scratch import (
    cleanup_scratch,
    materialize,
    materialize_measured,
    get_shared_folder,
)
from wardlake.sources.stored import Batches, StoredTable
from wardlake.sources.warehouse import Warehouse, drop_scratch_schemas


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "numbers"))


def test_replace_accepts_query_on_same_table(spark, table):
    table.replace(spark.range(3))
    assert collect_sorted_rows(table.replace(table.read().filter("id > 0"))) == [
        (1,),
        (2,),
    ]


def test_failed_or_interrupted_write_preserves_previous_rows(spark, table):
    table.replace(spark.range(2), cursor="a")
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('disk full')) AS id"),
            cursor="b",
        )
    with stopping_at_commit("numbers"):
        table.append(spark.range(9), cursor="c")
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert table.head().notes == {"cursor": "a"}


def test_append_allows_new_columns_but_rejects_type_changes(spark, table):
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("'x' AS label", "id"))
    assert collect_sorted_rows(table.read()) == [(0, None), (1, "x")]
    with pytest.raises(ValueError, match="column id"):
        table.append(spark.range(1).selectExpr("'text' AS id"))


def test_head_returns_latest_commit_and_stale_writer_fails(spark, table):
    schema = spark.range(1).schema
    stale_head = table.head()
    for commit_number in range(1, 11):
        table.commit(table.head(), Batches(), schema, {"number": commit_number})
        assert (table.head().number, table.head().notes) == (
            commit_number,
            {"number": commit_number},
        )
    with pytest.raises(FileExistsError):
        table.commit(stale_head, Batches(), schema, {})


def test_writer_deletes_only_its_own_batches(spark, table):
    StoredTable(spark, table.folder.path).replace(spark.range(1))
    (other_writer_batch,) = table.head().batches
    for size in (2, 3, 4):
        table.replace(spark.range(size))
    assert len(table.folder.subfolders()) == 3
    assert table.folder.path_of(other_writer_batch) in table.unused_batches()
    assert len(table.unused_batches()) == 2


def test_commit_file_size_is_constant_across_appends(spark, table, tmp_path):
    with stopping_at_commit("numbers"):
        table.append(spark.range(99))
    for i in range(6):
        table.append(spark.range(i, i + 1))
    assert_rows(table.read(), spark.range(6))
    assert (
        len({path.stat().st_size for path in tmp_path.glob("numbers/_commits/*.json")})
        == 1
    )


def test_merge_keeps_latest_version_and_touches_only_affected_partition(
    spark, table, tmp_path
):
    keyed_table = KeyedTable(table, 8, ["key"], ["version"], block="key div 100")
    keyed_table.merge(
        spark.range(5000).selectExpr("id AS key", "5 AS version", "'seed' AS label")
    )
    (target_file,) = keyed_table.matching(
        create_local_df(spark, [(1,)], "key bigint"), "key"
    ).inputFiles()
    other_files = {
        path: path.read_bytes()
        for path in tmp_path.rglob("part-*")
        if not target_file.endswith(str(path))
    }
    assert len(other_files) == 7
    # Corrupt the other partitions so the merge fails if it reads any of them.
    for path in other_files:
        path.write_bytes(b"not Parquet")
    for row in [
        (1, 9, "new"),
        (1, 7, "late"),
        (2, 4, "stale"),
        (3, 5, "tie"),
        (4, 6, "gone"),
    ]:
        keyed_table.merge(
            create_local_df(spark, [row], "key bigint, version int, label string"),
            keep="label <> 'gone'",
        )
    for path, content in other_files.items():
        path.write_bytes(content)
    assert_rows(table.read().filter("label <> 'seed'"), [(1, 9, "new"), (3, 5, "tie")])
    assert table.read().count() == table.read().select("key").distinct().count() == 4999
    assert len(list(tmp_path.rglob("part-*"))) == 9 and len(table.unused_batches()) == 1


def test_merge_splits_large_partition_and_shuffles_existing_rows_once(
    spark, table, monkeypatch, like_a_cluster
):
    keyed_table = KeyedTable(table, 8, ["key"], ["version"], block="key < 0")
    monkeypatch.setattr("wardlake.sources.stored.ROWS_PER_FILE", 100)
    keyed_table.merge(spark.range(2000).selectExpr("id AS key", "0L AS version"))
    written_dfs = []
    monkeypatch.setattr(
        table, "write_partitions", lambda df, *_, **__: written_dfs.append(df)
    )
    keyed_table.merge(spark.range(300).selectExpr("id % 2 AS key", "id AS version"))
    (merged_df,) = written_dfs
    assert_rows(
        merged_df.drop("part"), [(key, (298 + key) * (key < 2)) for key in range(2000)]
    )
    assert max(
        collect_sorted_rows(
            merged_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    ) <= (400,)
    # One shuffle deduplicates the incoming rows; the other merges them with the existing rows.
    assert get_physical_plan(merged_df).partition("\n\n")[0].count("Exchange") == 2


def test_empty_merge_preserves_rows_and_saves_commit_metadata(spark, table):
    keyed_table = KeyedTable(table, 8, ["id"], block="id")
    keyed_table.merge(spark.range(3))
    keyed_table.merge(spark.range(0), clock=1)
    assert_rows(table.read(), spark.range(3))
    assert table.head().notes["clock"] == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_remove_rejects_paths_not_created_by_current_run(spark, tmp_path):
    (tmp_path / "batch_0badf00d_0123456789ab").mkdir()
    for name in ("", "..", "batch_0badf00d_0123456789ab", f"../{unique_name('batch')}"):
        with pytest.raises(ValueError, match="not made by this run"):
            Folder(spark, str(tmp_path)).remove(name)
    assert len(list(tmp_path.iterdir())) == 1


def test_cleanup_scratch_preserves_files_from_other_runs(spark, monkeypatch):
    other_run_df = materialize(spark.range(2))
    monkeypatch.setattr("wardlake.sources.scratch._RUN_FOLDER", unique_name("wardlake"))
    current_run_path = Path(materialize_measured(spark.range(3)).path)
    cleanup_scratch(spark)
    assert not current_run_path.parent.exists() and other_run_df.count() == 2


def test_drop_scratch_schemas_preserves_other_schemas_and_registered_files(
    spark, tmp_path
):
    export_dir = write_data_dir(tmp_path / "export", raw_lots=[{YEAR_COL: "2025"}])
    persistent = Warehouse(
        spark, f"{tmp_path}/city", "run_0badf00d_0123456789ab_"
    ).import_folder(export_dir, (LOTS,))
    persistent.register_lake()
    scratch_schemas = [
        Warehouse.scratch(spark).register_folder(folder).schema("raw")
        for folder in (export_dir, persistent.root)
    ]
    files = set(tmp_path.rglob("*"))
    drop_scratch_schemas(spark)
    assert not any(map(spark.catalog.databaseExists, scratch_schemas))
    assert set(tmp_path.rglob("*")) == files and persistent.raw(LOTS).count() == 1


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)


def write_partition_file(root: Path, dataset: str, year: str, columns: dict) -> None:
    folder = root / "raw" / dataset / year
    folder.mkdir(parents=True)
    pq.write_table(pa.table(columns), folder / "data.parquet")
    (folder / "_SUCCESS").touch()


def test_plain_year_folders_register_as_one_table_and_refresh_adds_new_partitions(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), "bare_")
    write_partition_file(tmp_path, "lots", "2023", {"bbl": ["1"], "gone": ["x"]})
    write_partition_file(tmp_path, "lots", "2024", {"zipcode": ["20001"], "bbl": ["2"]})
    for _ in range(2):
        warehouse.register_lake()
        assert collect_sorted_rows(
            warehouse.raw(LOTS), "bbl", "gone", "zipcode", YEAR_COL
        ) == [
            ("1", "x", None, "2023"),
            ("2", None, "20001", "2024"),
        ]
    write_partition_file(tmp_path, "lots", "2025", {"bbl": ["3"], "flood": ["1"]})
    warehouse.lake.year(LOTS, "2024").append(
        create_local_df(spark, [("4",)], "bbl string")
    )
    warehouse.register_lake()
    expected = [
        ("1", None, "2023"),
        ("2", None, "2024"),
        ("3", "1", "2025"),
        ("4", None, "2024"),
    ]
    assert (
        collect_sorted_rows(warehouse.raw(LOTS), "bbl", "flood", YEAR_COL) == expected
    )
    assert (
        collect_sorted_rows(warehouse.lake.read(LOTS), "bbl", "flood", YEAR_COL)
        == expected
    )


def test_staging_accepts_files_with_api_cursor_column_name(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "spelled_")
    versions = {
        "unique_key": ["1", "1"],
        "status": ["Open", "Closed"],
        ":updated_at": ["a", "b"],
    }
    write_partition_file(
        tmp_path, "requests", "2023", versions | {"location": [{"x y": 1.0}, None]}
    )
    warehouse.register_lake()
    assert collect_sorted_rows(
        STAGED_REQUESTS.current(warehouse.raw(REQUESTS)), "request_status", "agency"
    ) == [("Closed", None)]


def test_license_view_reflects_new_rows_without_rebuild(spark, warehouse):
    warehouse.lake.year(LICENSES, "2025").land(
        create_local_df(spark, [("L1",)], "license_nbr string")
    )
    warehouse.register_lake()
    assert collect_sorted_rows(
        publish_licenses(warehouse), "license_number", "zip_code"
    ) == [("L1", None)]
    new_df = create_raw_df(
        spark,
        LICENSES,
        [{"license_nbr": "L2", "address_zip": "20001-1", YEAR_COL: "2026"}],
    )
    warehouse.lake.import_rows(LICENSES, new_df)
    warehouse.register_lake()
    assert collect_sorted_rows(
        warehouse.model("stage_licenses"), "license_number", "zip_code"
    ) == [("L1", None), ("L2", "20001")]
