"""Test rendezvous sharding for balance, stability and slot assignment."""

import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from wardlake.llm.queries import shard_plan
from wardlake.llm.sharding import (
    assign_shards,
    equal_shards,
    find_moved_records,
    shard_for_key,
    write_shards,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights_without_python_udfs(spark):
    sharded_df = spark.range(40_000).select(
        shard_for_key("id", {3: 1, 7: 2.5, 20: 6.5})
    )
    counts = Counter(shard for (shard,) in sharded_df.collect())
    assert counts == pytest.approx({3: 4000, 7: 10_000, 20: 26_000}, rel=0.05)
    assert "Python" not in get_physical_plan(sharded_df)


@pytest.mark.parametrize(
    ("after", "column", "shard", "share"),
    [
        (equal_shards(11), "to_shard", 10, 1 / 11),
        (equal_shards(9), "from_shard", 9, 1 / 10),
        (equal_shards(10) | {4: 3.0}, "to_shard", 4, 3 / 12 - 1 / 10),
    ],
)
def test_resharding_minimizes_moved_records(spark, after, column, shard, share):
    moved_rows = collect_sorted_rows(
        find_moved_records(spark.range(20_000), "id", equal_shards(10), after), column
    )
    assert set(moved_rows) == {(shard,)} and len(moved_rows) == pytest.approx(
        20_000 * share, rel=0.1
    )


def test_null_and_duplicate_keys_get_consistent_shards_and_unique_slots(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "x")] * 5, *[(99, "hot")] * 200]
    sharded_df = assign_shards(
        with_conflicting_columns(documents(spark, rows)), "doc_id", equal_shards(3)
    )
    assert_rows(sharded_df.select("doc_id", "text"), rows)
    assert_contiguous_slots(sharded_df.collect())
    assert len(set(collect_sorted_rows(sharded_df, "doc_id", "shard"))) == len(
        dict(rows)
    )
    assert_conflicting_columns_preserved(sharded_df)


def test_written_shards_do_not_depend_on_partitioning_or_key_type(spark, tmp_path):
    write_shards(
        spark.range(300, numPartitions=7), "id", equal_shards(4), f"{tmp_path}/shards"
    )
    expected_df = assign_shards(
        spark.range(300, numPartitions=1).selectExpr("int(id) AS id"),
        "id",
        equal_shards(4),
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/shards").select(*expected_df.columns),
        expected_df,
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4


def test_shard_plan_lists_every_document_with_size_and_checksum(spark, tiny_dir):
    plan = shard_plan(spark, tiny_dir).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_parquet_rows(tiny_dir, "documents", "doc_id", "text")
    }
    assert_rows(
        [row[:3] for row in plan],
        [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()],
    )
    assert all(
        row.law == "key" and 0 <= row.shard < 40 and row.grown_shard in (row.shard, 40)
        for row in plan
    )
    assert_contiguous_slots(plan)


def test_handles_empty_input_and_rejects_invalid_weights(spark):
    assert (
        assign_shards(documents(spark, []), "doc_id", equal_shards(3)).collect() == []
    )
    for weights in ({}, {0: 0}, {0: float("nan")}):
        with pytest.raises(ValueError):
            shard_for_key("doc_id", weights)
