"""Tests comparing the generic operators with brute-force results, on the code paths used for large datasets."""

import math
from collections import Counter
from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from wardlake.functions.geo import EARTH_RADIUS_M
from wardlake.operators.graph import connected_components, find_roots
from wardlake.operators.incremental import merge_upsert
from wardlake.operators.lookup import LookupTable
from wardlake.operators.ranking import cumulative_counts
from wardlake.operators.similarity import _generate_bucket_pairs, find_similar_members
from wardlake.operators.spatial import count_within_radius, find_nearest
from wardlake.session import create_local_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_salted_lookup_matches_plain_join(spark):
    facts_df = spark.range(300).selectExpr(
        "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key", "id"
    )
    dim_df = spark.range(0, 100).selectExpr("id AS key", "-id AS value")
    lookup = LookupTable(dim_df, ["key"])
    assert "_salt" in get_physical_plan(lookup.join(facts_df))
    for how in ("left", "inner"):
        assert_rows(lookup.join(facts_df, how), facts_df.join(dim_df, "key", how))


def test_lookup_spreads_duplicate_hot_key_rows_across_partitions(spark):
    duplicates_df = spark.range(3_200, numPartitions=32).selectExpr(
        "id div 3200 AS key"
    )
    joined_df = LookupTable(
        spark.range(3).selectExpr("id AS key", "-id AS value"), ["key"]
    ).join(duplicates_df, "inner")
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_200 and max(partition_sizes) < 1_600


def test_hot_key_detection_does_not_limit_key_count(spark):
    facts_df = spark.range(10_050 * 41).selectExpr("id % 10050 AS key", "id")
    assert (
        LookupTable(spark.range(1).selectExpr("id AS key"), ["key"])
        ._hot_keys(facts_df)
        .count()
        == 10_050
    )


def test_skewed_bucket_pairs_are_spread_across_partitions(spark):
    pairs_df = _generate_bucket_pairs(
        spark.range(2000).selectExpr("id AS text_id", "id div 2000 AS bucket")
    ).filter("a < b")
    partition_sizes = [
        size for _, size in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000 * 1999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_upsert_replaces_matched_rows_inserts_new_and_keeps_unmatched(spark):
    target_df = create_local_df(
        spark, [("old", 1, 1), ("old", 2, 2)], "label string, key int, size int"
    )
    batch_df = create_local_df(
        spark, [(2, None, None), (3, 3, "new")], "key int, size int, label string"
    )
    assert_rows(
        merge_upsert(target_df, batch_df, "key"),
        [("old", 1, 1), (None, 2, None), ("new", 3, 3)],
    )


def test_cumulative_counts_span_range_boundaries(spark):
    rng = Random(1)
    group_sizes = {"hot": 400, None: 30, "x": 1}
    rows = [
        (group, value, rng.randint(1, 9))
        for group, size in group_sizes.items()
        for value in range(size)
    ]
    expected = [
        (
            group,
            value,
            count,
            sum(n for g, v, n in rows if g == group and v < value),
            sum(n for g, _, n in rows if g == group),
        )
        for group, value, count in rows
    ]
    counts_df = create_local_df(
        spark, rng.sample(rows, len(rows)), "name string, value int, count bigint"
    )
    cumulative_df = cumulative_counts(counts_df, ["name"], "value", "count")
    assert_rows(
        cumulative_df.select("name", "value", "count", "below", "group_total"), expected
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = Random(2)
    ids = rng.sample(range(10**12), 900)
    chain = ids[:500]
    star = ids[500:800]
    ring = ids[800:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
        (-1, -1),
        (None, -2),
    ]
    edges = rng.sample(edges * 2, 2 * len(edges))
    nodes_by_component = {}
    for node, component in connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring])
    )


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(spark):
    edges = [(depth, depth - 1) for depth in range(1, 70)] + [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
    ]
    expected = [(depth, 0, depth) for depth in range(1, 70)] + [
        (node, None, None) for node in range(100, 104)
    ]
    assert_rows(
        find_roots(create_local_df(spark, edges, "node int, parent int")), expected
    )


def metres_between(a, b):
    def to_unit_vector(latitude, longitude):
        latitude = math.radians(latitude)
        longitude = math.radians(longitude)
        return (
            math.cos(latitude) * math.cos(longitude),
            math.cos(latitude) * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(min(1, math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2))
    )


def generate_random_points(seed):
    rng = Random(seed)
    points = []
    for latitude, longitude in [
        (40.5, -74.2),
        (0, 0),
        (-33, 180),
        (80, -180),
        (89.99, 20),
        (90, 0),
        (-90, 0),
    ]:
        lon_jitter = min(180, 0.004 / math.cos(math.radians(latitude)))
        for _ in range(25):
            jittered_lat = latitude + rng.uniform(-0.004, 0.004)
            jittered_lat = math.copysign(
                min(abs(jittered_lat), 180 - abs(jittered_lat)), jittered_lat
            )
            points.append(
                (
                    jittered_lat,
                    (longitude + rng.uniform(-lon_jitter, lon_jitter) + 180) % 360
                    - 180,
                )
            )
    return [*points, (-33.0, 180.0 if seed % 2 else -180.0)]


def assert_searches_match_brute_force(spark, points, targets, radius_m, kinds):
    points_df = create_local_df(spark, points, "latitude double, longitude double")
    target_rows = [
        (target_id, target_id % kinds or None, *position)
        for target_id, position in enumerate(targets)
    ]
    targets_df = create_local_df(
        spark, target_rows, "target int, kind int, latitude double, longitude double"
    )
    matches = [
        (point, distance, target_id, kind)
        for point, (target_id, kind, *position) in product(set(points), target_rows)
        if (distance := metres_between(point, position)) <= radius_m
    ]

    counts = Counter((*point, kind) for point, _, _, kind in matches)
    assert_rows(
        count_within_radius(points_df, targets_df, radius_m, by="kind"),
        [(*key, count) for key, count in counts.items()],
    )
    expected_nearest = {
        point: (pytest.approx(distance, abs=1e-6), target_id)
        for point, distance, target_id, _ in sorted(matches, reverse=True)
    }
    nearest_rows = find_nearest(points_df, targets_df, radius_m, "target").collect()
    assert len(nearest_rows) == len(expected_nearest)
    assert {
        (row.latitude, row.longitude): (row.distance_m, row.target)
        for row in nearest_rows
    } == expected_nearest


def test_spatial_searches_handle_poles_and_antimeridian(spark):
    points = generate_random_points(3)
    targets = generate_random_points(4)
    assert_searches_match_brute_force(
        spark, points, targets + targets[:20], 250, kinds=1000
    )


def test_spatial_searches_stay_exact_when_dense_cells_are_subdivided(
    spark, monkeypatch
):
    monkeypatch.setattr("wardlake.operators.spatial.CROWD_TARGETS", 25)
    monkeypatch.setattr("wardlake.operators.spatial.CROWD_PAIRS", 0)
    rng = Random(8)

    def sample_points(stddev, count):
        return [
            (rng.gauss(40.5, stddev), rng.gauss(-74.2, stddev)) for _ in range(count)
        ]

    points = sample_points(0.001, 60) + sample_points(0.0001, 20)
    targets = sample_points(0.002, 150) + sample_points(0.0002, 250)
    assert_searches_match_brute_force(
        spark, points + points[:5], targets + targets[-10:], 100, kinds=3
    )


@pytest.mark.parametrize(
    "crowded_bucket", [1000, 1], ids=["whole buckets", "split buckets"]
)
def test_similarity_search_has_full_precision_high_recall_and_finds_all_exact_matches(
    spark, monkeypatch, crowded_bucket
):
    monkeypatch.setattr("wardlake.operators.similarity.CROWDED_BUCKET", crowded_bucket)
    monkeypatch.setattr("wardlake.operators.similarity.MEMBERS_PER_BLOCK", 4)
    rng = Random(5)
    texts = ["SAME NAME"] * 30 + [
        "AAA",
        "AAAA",
        "😀商店😀商",
        "😀商店😀商店",
        "A BCDEFG",
        "A BCDEFGH",
    ]
    for length in [*[20, 30] * 60, 3000]:
        text = "".join(rng.choices("ABCDEFGHIJKLMNOP ", k=length))
        typo_index = rng.randrange(length)
        texts += [text, f"{text[:typo_index]}?{text[typo_index + 1 :]}"]
    rows = [("1", f"B{i:03d}", text) for i, text in enumerate(texts)] + [
        ("2", "B000", "SAME NAME")
    ]

    def get_trigrams(text):
        return {text[start : start + 3] for start in range(len(text) - 2)}

    jaccard_scores = {
        (a[0], a[1], b[1]): len(get_trigrams(a[2]) & get_trigrams(b[2]))
        / len(get_trigrams(a[2]) | get_trigrams(b[2]))
        for a, b in combinations(rows, 2)
        if a[0] == b[0]
    }
    expected = {
        (*pair, score) for pair, score in jaccard_scores.items() if score >= 0.7
    }
    actual = collect_sorted_rows(
        find_similar_members(
            create_local_df(spark, rows, "scope string, member string, text string"),
            0.7,
        )
    )
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= 2 and all(score < 1 for *_, score in false_negatives)
