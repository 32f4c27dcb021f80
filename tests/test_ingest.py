"""Tests for multi-run ingestion: reruns, interruptions, lost pages, row caps and compaction. All responses are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    create_raw_df,
    response,
    response_log,
    collect_sorted_rows,
    stopping_at_commit,
    write_data_dir,
)
from wardlake.datasets import (
    CURSOR_COL,
    DATASETS,
    LICENSES,
    LOTS,
    REQUESTS,
    INITIAL_CURSOR,
    YEAR_COL,
    run_year,
)
from wardlake.operators.cursors import keyset_scan
from wardlake.plans.compaction import compact_dataset, compact_year
from wardlake.plans.cursor_loads import (
    TableLoad,
    capped_ingest,
    load_tables,
    ordered_page,
)
from wardlake.plans.ingest import (
    add_streamed_pages,
    ingest_dataset,
    ingest_year,
    load_year,
    lost_pages,
    replay_source,
    resume_request_ingest,
)
from wardlake.plans.steps import next_capped_run
from wardlake.portable_sql import load_statement
from wardlake.sources.inputs import read_feed
from wardlake.sources.lake import RawLake
from wardlake.sources.page_log import PageLog
from wardlake.sources.pages import Pull, key_to_column


def cursor(day: int) -> str:
    return f"2025-01-{day:02d}T00:00:00.000"


def request(key: str, day: int, **extra_fields) -> dict:
    return {"unique_key": key, ":updated_at": cursor(day), **extra_fields}


def collect_keys(partition) -> str:
    return "".join(
        key for (key,) in collect_sorted_rows(partition.read(), partition.dataset.key)
    )


def test_loads_each_json_key_into_separate_string_column(spark, warehouse):
    record = {
        "bbl": " 1\n",
        "BBL": "2",
        "unitsres": 4,
        "tags": ["a"],
        "at": {"x": None},
        "a.b": True,
        YEAR_COL: "1999",
    }
    partition = warehouse.lake.year(LOTS, "2026")
    load_year(partition, Pull(response_log(spark, response(1, "lots", 1, [record]))))
    row = partition.read().first()
    assert [row[key_to_column(key)] for key in record] == [
        " 1\n",
        "2",
        "4",
        '["a"]',
        '{"x": null}',
        "true",
        "1999",
    ]
    assert (row[YEAR_COL], row.appdate) == ("2026", None)


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
def test_preserves_raw_json_of_numbers_and_nested_values(spark, warehouse, dataset):
    raw_values = [
        "1000010001.00",
        "12500000.0",
        "2.50",
        "1e400",
        "-0",
        "0.12345678901234567890123",
        '{"é": [1.10,\n 2E3]}',
    ]
    fields = ", ".join(f'"k{i}" :\r\n{value} ' for i, value in enumerate(raw_values))
    body = f' [{{{fields}, ":updated_at": "{cursor(1)}"}},{{":updated_at": "{cursor(1)}",{fields.rstrip()}}}]\n'
    partition = warehouse.lake.year(dataset, "2026")
    load_year(partition, Pull(response_log(spark, response(1, dataset.name, 1, body))))
    assert (
        collect_sorted_rows(
            partition.read(), *(f"k{i}" for i in range(len(raw_values)))
        )
        == [tuple(raw_values)] * 2
    )


def test_loads_all_columns_of_wide_record(spark, warehouse):
    record = {f"k{i}": str(i) for i in range(5001)}
    partition = warehouse.lake.year(LOTS, "2026")
    assert load_year(
        partition, Pull(response_log(spark, response(1, "lots", 1, [record])))
    ) == (1, 0)
    assert sorted(partition.head().schema.names) == sorted(record)


@pytest.mark.parametrize("status", [200, 503])
@pytest.mark.parametrize("is_half_landed", [True, False])
def test_ingest_after_streamed_page_loads_each_row_once(
    spark, warehouse, status, is_half_landed
):
    partition = warehouse.lake.year(REQUESTS, "2026")
    if is_half_landed:
        partition.land(
            create_raw_df(spark, REQUESTS, [{"unique_key": "1"}]).drop(YEAR_COL),
            resume_token=cursor(1),
        )
    pages = [
        response(day, "requests", day, [request(str(day), day)]) for day in (1, 2, 3)
    ]
    add_streamed_pages(
        partition,
        Pull(response_log(spark, pages[1] | {"http_status": status})),
        ["page_id"],
    )
    assert partition.resume_token() == (cursor(1) if is_half_landed else None)
    actions = [
        ingest_dataset(partition, replay_source(response_log(spark, *pages)))[0]
        for _ in range(2)
    ]
    assert (actions, collect_keys(partition)) == (
        ["resume" if is_half_landed else "load", "skip"],
        "123",
    )


def test_failed_reload_records_lost_pages_and_overwrites_partition_on_resume(
    spark, warehouse
):
    partition = warehouse.lake.year(REQUESTS, "2026")
    page = response(1, "requests", 7, [request("a", 1)])
    load_year(partition, Pull(response_log(spark, page)))
    assert load_year(
        partition, Pull(response_log(spark, page | {"http_status": 503}))
    ) == (0, 1)
    assert (collect_keys(partition), partition.resume_token()) == ("a", INITIAL_CURSOR)
    assert collect_sorted_rows(lost_pages(partition)) == [("requests", 7)]
    assert ingest_dataset(partition, replay_source(response_log(spark, page))) == (
        "resume",
        (1, 0),
    )
    assert (collect_keys(partition), partition.resume_token()) == ("a", None)


def test_resume_without_pages_completes_load(spark, warehouse):
    partition = warehouse.lake.year(REQUESTS, "2026")
    partition.land(
        create_raw_df(spark, REQUESTS, [{"unique_key": "a"}]).drop(YEAR_COL),
        resume_token=cursor(1),
    )
    assert ingest_dataset(partition, replay_source(response_log(spark))) == (
        "resume",
        (0, 0),
    )
    assert (collect_keys(partition), partition.resume_token()) == ("a", None)


def test_load_overwrites_only_target_partition_and_skips_empty_input(spark, tmp_path):
    lake = RawLake(spark, str(tmp_path))
    lake.import_rows(
        LOTS, create_raw_df(spark, LOTS, [{"bbl": "a"}, {"bbl": "b", YEAR_COL: "2026"}])
    )
    load_year(
        lake.year(LOTS, "2026"),
        Pull(response_log(spark, response(1, "lots", 1, [{"bbl": "c"}]))),
    )
    load_year(
        lake.year(LOTS, "2026"), Pull(response_log(spark, response(1, "lots", 1, [])))
    )
    load_year(lake.year(LOTS, "2027"), Pull(response_log(spark)))
    assert collect_sorted_rows(lake.read(LOTS), "bbl", YEAR_COL) == [
        ("a", "2025"),
        ("c", "2026"),
    ]
    assert not (tmp_path / "lots" / "2027").exists()


def test_resume_survives_interruption_and_completes_only_after_lost_page_loads(
    spark, warehouse
):
    partition = warehouse.lake.year(REQUESTS, "2026")
    partition.land(
        create_raw_df(spark, REQUESTS, [{"unique_key": "a"}]).drop(YEAR_COL),
        resume_token=cursor(2),
    )
    pages = [
        response(1, "requests", 1, [request("a", 2), request("b", 3)]),
        response(2, "requests", 2, '[{"unique_key": "c", ":updated'),
        response(3, "requests", 3, [request("d", 5, channel="app"), request("d", 5)]),
    ]

    def resume():
        return ingest_dataset(partition, replay_source(response_log(spark, *pages)))

    with stopping_at_commit("requests/2026"):
        resume()
    assert (collect_keys(partition), partition.resume_token()) == ("a", cursor(2))

    assert resume() == ("resume", (3, 1))
    assert resume() == ("resume", (0, 1))
    assert (collect_keys(partition), partition.resume_token()) == ("abdd", cursor(2))
    assert collect_sorted_rows(lost_pages(partition)) == [("requests", 2)]

    pages = [response(4, "requests", 3, [request("x", 5)])]
    assert resume() == ("resume", (0, 1))

    pages = [response(5, "requests", 2, [request("c", 3)])]
    assert resume() == ("resume", (1, 0))
    assert resume() == ("skip", (0, 0))
    assert (collect_keys(partition), partition.resume_token()) == ("abcdd", None)
    assert partition.read().filter("channel IS NULL").count() == 4


def test_page_log_compaction_preserves_loaded_and_lost_pages(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("wardlake.sources.page_log.MAX_PARTS", 2)
    partition = warehouse.lake.year(REQUESTS, "2026")
    pages = [response(0, "requests", 0, None, status=503)]
    for page_id, key in enumerate("abcde", 1):
        pages.append(response(page_id, "requests", page_id, [request(key, page_id)]))
        assert ingest_dataset(partition, replay_source(response_log(spark, *pages)))[
            1
        ] == (1, 1)
    assert collect_keys(partition) == "abcde" and len(PageLog.of(partition).parts) <= 3
    assert collect_sorted_rows(lost_pages(partition)) == [("requests", 0)]


def test_ingest_year_selects_action_per_dataset_and_is_idempotent(spark, warehouse):
    year = run_year()
    warehouse.lake.import_rows(
        LICENSES, create_raw_df(spark, LICENSES, [{YEAR_COL: "2020"}, {YEAR_COL: year}])
    )
    warehouse.lake.import_rows(LOTS, create_raw_df(spark, LOTS, [{YEAR_COL: year}] * 3))
    warehouse.lake.year(LOTS, year).save_token(INITIAL_CURSOR)
    log_df = response_log(
        spark,
        response(1, "requests", 1, [request("a", 1)]),
        response(2, "lots", 1, [{}, {}]),
    )
    pulled_datasets = []

    def source(partition):
        pulled_datasets.append(partition.dataset.name)
        return Pull(log_df)

    unchanged_rows = [
        ("licenses", "2020", "keep", 1, 0, 1, 0),
        ("licenses", year, "skip", 1, 0, 1, 0),
    ]
    first_run = ingest_year(warehouse, source).collect()
    second_run = ingest_year(warehouse, source)
    assert_rows(
        first_run,
        [
            *unchanged_rows,
            ("requests", year, "load", 0, 1, 1, 0),
            ("lots", year, "resume", 3, 2, 2, 0),
        ],
    )
    assert_rows(
        second_run,
        [
            *unchanged_rows,
            ("requests", year, "skip", 1, 0, 1, 0),
            ("lots", year, "skip", 2, 0, 2, 0),
        ],
    )
    assert sorted(pulled_datasets) == ["lots", "requests"]


def test_resume_request_ingest_recovers_from_interrupted_import_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    with stopping_at_commit("requests/2026"):
        resume_request_ingest(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        result_df = resume_request_ingest(spark, odd_dir, str(tmp_path))
        assert_matches_sql(result_df, odd_dir, load_statement("resume_request_ingest"))


def test_capped_runs_keep_cursor_ties_together_and_match_full_load(spark, warehouse):
    days = [1, 2, 3, 4, 4, 4, 5, 6, 7, 8, 9]
    rows = [
        {"unique_key": key, CURSOR_COL: cursor(day)}
        for key, day in zip("abcdefghijk", days)
    ]
    source_df = create_raw_df(spark, REQUESTS, rows)
    partition = warehouse.lake.year(replace(REQUESTS, row_cap=4), "2026")
    load = TableLoad(partition, source_df)
    assert load.run_once()
    with stopping_at_commit("requests/2026"):
        load.run_once()
    assert (collect_keys(partition), partition.resume_token()) == ("abcdef", cursor(4))

    TableLoad(partition, source_df).run_to_end()
    assert not load.run_once()
    assert (collect_keys(partition), partition.resume_token()) == ("abcdefghijk", None)


def test_capped_run_stops_at_cap_but_includes_cursor_ties(spark, tmp_path):
    feed = [
        {"feed_id": feed_id, CURSOR_COL: cursor(day)}
        for feed_id, day in enumerate([1, 2, 3, 3, 3, 4])
    ]
    batch_df = next_capped_run(
        spark, write_data_dir(tmp_path, request_feed=feed), after=cursor(1), cap=2
    )
    assert collect_sorted_rows(batch_df, "feed_id", "resume_cursor") == [
        (feed_id, cursor(3)) for feed_id in (1, 2, 3, 4)
    ]


def test_load_tables_uses_per_dataset_cursor_cap_and_window_and_resumes(
    spark, warehouse
):
    lots = replace(LOTS, cursor="appdate", row_cap=2)
    licenses = replace(LICENSES, created_in_run_year=True)
    sources = {
        lots: create_raw_df(
            spark,
            LOTS,
            [
                {"appdate": value}
                for value in (None, None, None, "", "", "a", "b", "b", "c")
            ],
        ),
        licenses: create_raw_df(
            spark,
            LICENSES,
            [{"license_creation_date": f"{year}-01-01"} for year in (2026, 2027)],
        ),
    }
    assert TableLoad(warehouse.lake.year(lots, "2026"), sources[lots]).run_once()
    expected_lot_runs = [(1, 3, None, 3), (2, 2, "", 5), (3, 3, "b", 8), (4, 1, "c", 9)]
    for _ in range(2):
        runs_df = load_tables(warehouse.lake, sources, date(2026, 1, 1))
        assert_rows(
            runs_df,
            [
                ("licenses", 1, 1, None, 1),
                *(("lots", *run) for run in expected_lot_runs),
            ],
        )


def test_capped_ingest_matches_sql_when_source_is_presorted(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr("wardlake.plans.cursor_loads.RUNS_WORTH_SORTING", 1)
    assert_matches_sql(
        capped_ingest(spark, tiny_dir), tiny_dir, load_statement("capped_ingest")
    )


def test_pagination_has_no_overlaps_or_gaps(spark, odd_dir):
    pages = [
        ordered_page(spark, odd_dir, page_size=100, offset=offset)
        for offset in range(0, 500, 100)
    ]
    ordered_rows = (
        keyset_scan(read_feed(spark, odd_dir)).orderBy(CURSOR_COL, "feed_id").collect()
    )
    assert_rows(
        [
            row
            for page in pages
            for row in collect_sorted_rows(page, "row_position", "feed_id")
        ],
        [(position, row.feed_id) for position, row in enumerate(ordered_rows, 1)],
    )


def test_compaction_drops_only_exact_duplicates_and_preserves_resume_token(
    spark, warehouse
):
    lake = warehouse.lake
    partition = warehouse.lake.year(REQUESTS, "2025")
    rows = [
        {"unique_key": "a"},
        {"unique_key": "a", "status": ""},
        {CURSOR_COL: cursor(9)},
    ]
    for _ in range(2):
        lake.import_rows(REQUESTS, create_raw_df(spark, REQUESTS, rows))
    partition.save_token(cursor(9))
    with stopping_at_commit("requests/2025"):
        compact_year(partition)

    assert collect_sorted_rows(compact_dataset(lake, REQUESTS)) == [
        ("2025", 6, 3, 1, cursor(9), 1)
    ]
    compacted_head = partition.head()
    assert collect_sorted_rows(compact_dataset(lake, REQUESTS)) == [
        ("2025", 3, 3, 1, cursor(9), 1)
    ]
    assert partition.head() == compacted_head

    lake.import_rows(REQUESTS, create_raw_df(spark, REQUESTS, rows))
    assert collect_sorted_rows(compact_dataset(lake, REQUESTS)) == [
        ("2025", 6, 3, 1, cursor(9), 1)
    ]
    assert partition.resume_token() == cursor(9)
