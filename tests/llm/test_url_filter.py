"""Tests for URL parsing, filter rules and the boosted-tree classifier. All URLs are synthetic."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit

from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from wardlake.llm.queries import URL_RULES, url_verdicts
from wardlake.llm.url_filter import (
    has_host_term,
    extract_host,
    classify_urls,
    lexical_features,
    path_of,
    train_url_model,
)


def create_labelled_urls_df(spark, rows):
    return create_df(spark, rows, url=pa.string(), blocked=pa.bool_())


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://", "", "", None, "allow"),
        (
            "HTTP://Ä.Example.ORG/es/1?x=/en/#y",
            "Ä.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, "allow"),
        ("://com/de/\n#", "com", "/de/\n", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        *[
            (
                f"http://a.com/fr/{'x' * 50_000}",
                "a.com",
                f"/fr/{'x' * 50_000}",
                "com/fr/",
                "allow",
            )
        ]
        * 2,
    ]
    urls_df = with_conflicting_columns(
        create_labelled_urls_df(spark, [(case[0], None) for case in cases])
    )
    classified_df = classify_urls(urls_df, URL_RULES, train_url_model(urls_df))
    assert_rows(classified_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert_conflicting_columns_preserved(classified_df, "host")


def test_lexical_features_match_hand_computed_values(spark):
    url = lit("http://a-1.aa.b1/x/y.html?p=1&q")
    features = lexical_features(url, extract_host(url), path_of(url))
    actual = dict(zip(features, spark.range(1).select(*features.values()).first()))
    entropy = -sum(count / 9 * math.log2(count / 9) for count in (3, 2, 2, 1, 1))
    expected = {
        "url_length": 31,
        "host_depth": 3,
        "path_depth": 2,
        "digit_ratio": 3 / 31,
        "parameters": 2,
    }
    assert actual == pytest.approx(
        actual
        | expected
        | {"host_hyphens": 1, "host_entropy": entropy, "extension_length": 4}
    )


def test_model_is_accurate_on_unseen_hosts_and_rules_override_predictions(spark):
    rng, rows = random.Random(4), []
    for i in range(900):
        host = f"{generate_text(i, 1)}.{rng.choice(['example', 'test'])}"
        path = generate_text(-i, 2).replace(" ", "/")
        blocked_urls = [
            f"{rng.getrandbits(48):x}.{host}/{path}",
            f"{host}/go?a=1&b=2&c={i}",
            f"{host}.invalid/{path}",
        ]
        rows.append(
            (f"http://{rng.choice(blocked_urls)}", True)
            if i % 4 == 0
            else (f"http://{host}/{path}", False)
        )
    model = train_url_model(
        create_labelled_urls_df(spark, [*rows[:600], (None, False), ("", None)])
    )
    held_out_rows = classify_urls(
        create_labelled_urls_df(spark, [*rows[600:], (None, False)]), {}, model
    ).collect()
    assert (
        sum(row.blocked == (row.verdict == "block") for row in held_out_rows)
        >= 0.97 * 301
    )
    suspicious_df = create_labelled_urls_df(
        spark, [("http://kalo.test.invalid/a/b", True)]
    )
    overridden_df = classify_urls(suspicious_df, {"invalid/": "allow"}, model)
    assert [
        (row.verdict, row.block_score > 0.5) for row in overridden_df.collect()
    ] == [("allow", True)]


def test_report_blocks_unwanted_hosts_when_no_rule_matches(spark, sample_dir):
    unmatched_df = url_verdicts(spark, sample_dir).filter("rule IS NULL")
    outcomes = collect_sorted_rows(
        unmatched_df.select(has_host_term(concat(lit("://"), "host")), "verdict")
    )
    assert set(outcomes) == {(True, "block"), (False, "allow")}


def test_empty_input_returns_no_rows(spark):
    urls_df = create_labelled_urls_df(spark, [])
    assert classify_urls(urls_df, URL_RULES, train_url_model(urls_df)).collect() == []
