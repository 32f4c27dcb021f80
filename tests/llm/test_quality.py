"""Test text statistics against a pure-Python reference and learned rules against held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows
from wardlake.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from wardlake.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules
from wardlake.llm.queries import quality_verdicts, read_table

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_base_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_statistics_match_reference(spark):
    repetitive_text = "a b c d e x a b c d e"
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join("a" * count) for count in (4, 5, 6, 30_000)),
        "x\nx\n \n \nx\r\nx \n\nx",
        "#1 <b> a|b 5% $ & *    ",
        "ab c d e f . a bc d e f",
        *(f"{repetitive_text} {generate_text(1, count)}" for count in (38, 39)),
        *(generate_text(2, count) for count in (9, 10, 30_000)),
    ]
    rows = [*enumerate(texts), (None, repetitive_text), (None, repetitive_text)]
    quality_df = evaluate_quality(
        with_conflicting_columns(documents(spark, rows)), DecisionList()
    )
    assert_rows(
        quality_df.select(*BASE_COLUMNS),
        [reference_base_statistics(*row) for row in rows],
    )
    assert_conflicting_columns_preserved(quality_df)


def test_quality_verdicts_match_reference_without_python_udfs_or_shuffles(
    spark, tiny_dir
):
    quality_df = quality_verdicts(spark, tiny_dir)
    rows = read_parquet_rows(tiny_dir, "documents", "doc_id", "text")
    assert_rows(
        quality_df.select(*BASE_COLUMNS),
        [reference_base_statistics(*row) for row in rows],
    )
    assert all(
        row.kept == (not row.base_failed and row.rule is None)
        for row in quality_df.collect()
    )
    assert not any(
        node in get_physical_plan(quality_df)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_sequential_covering_recovers_two_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = dict(zip("abcd", rng.random((4, 4000))))
    true_labels = (features["a"] > 0.9) | (features["b"] > 0.6) & (features["c"] <= 0.3)
    model = learn_decision_list(
        features, true_labels ^ (rng.random(4000) < 0.02), np.ones(4000)
    )
    assert (
        np.any([rule.covers(features) for rule in model.rules], axis=0) == true_labels
    ).mean() > 0.99
    assert len(model.rules) <= 4


def test_learned_rules_are_accurate_on_held_out_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    held_out_df = evaluate_quality(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), rules
    ).filter("n_words >= 10")
    confusion = Counter(collect_sorted_rows(held_out_df, "quality", "kept"))
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.15 * confusion[0, False]
    )


def test_rules_learned_from_few_short_documents_keep_long_clean_documents(
    spark, tiny_dir, sample_dir
):
    rules = learn_quality_rules(
        read_table(spark, tiny_dir, "documents"), read_table(spark, tiny_dir, "labels")
    )
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    long_clean_docs = docs.join(labels, "doc_id").filter(
        "quality = 1 AND n_chars > 5000"
    )
    assert set(
        collect_sorted_rows(evaluate_quality(long_clean_docs, rules), "rule")
    ) == {(None,)}


def test_first_matching_rule_rejects_and_passing_rows_are_unchanged(spark):
    uppercase_rule = Rule((Condition("capital_share", True, 0.5),))
    length_rule = Rule((Condition("n_words", True, 20),))
    rules = DecisionList((uppercase_rule, length_rule))
    rows = [
        (1, generate_text(1, 30).upper()),
        (2, generate_text(1, 30)),
        (3, generate_text(1, 20)),
        (3, generate_text(1, 20)),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'mine' AS kept"
    )
    assert collect_sorted_rows(evaluate_quality(docs, rules), "doc_id", "rule")[:2] == [
        (1, str(uppercase_rule)),
        (2, "n_words > 20"),
    ]
    assert_rows(drop_low_quality(docs, rules), docs.filter("doc_id = 3"))


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, None), (None, 1)], [(1, 1), (2, 1), (2, 0)]]
)
def test_learns_no_rules_without_both_classes(spark, labels):
    docs = documents(spark, [(1, "a"), (2, None)])
    assert (
        learn_quality_rules(
            docs, create_df(spark, labels, doc_id=pa.int64(), quality=pa.int32())
        )
        == DecisionList()
    )
