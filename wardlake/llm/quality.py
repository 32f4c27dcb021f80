"""Quality filtering: text statistics, two fixed rules and a learned decision list.

Statistics and rules are evaluated in a single projection of Spark built-in functions, with no shuffle or Python UDF.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlake.llm.decision_list import DecisionList, learn_decision_list
from wardlake.llm.frames import (
    WORD_PATTERN,
    bind_once,
    count_by_class,
    sample_labelled_docs,
    text_or_empty,
    with_struct_fields,
    split_words,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

SAMPLE_PER_CLASS = 5000
"""Maximum number of labelled documents per class whose statistics are collected for training."""


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Most texts have no repeats, which is cheap to confirm by checking that all n-gram hashes are distinct. Otherwise,
    sorting makes equal n-grams adjacent, and each repeated one adds the words not covered by the previous one in
    text order.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, index - 1)["words"],
                get(sorted_ngrams, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = transform(
            repeat_starts,
            lambda start, index: least(
                start - get(repeat_starts, index - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) > size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(ngrams), find_repeat_starts), count_covered_words
            )
        )
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the whole text. All counts are zero for null or empty text.

    `word_chars` counts the code points in words, and `n_symbols` the characters `#*$%&|<>`. `n_lines` counts lines
    that contain a word, and `n_dup_lines` those that duplicate an earlier line. `n_repeat_words` counts the words in
    5-grams that occur more than once, including the first occurrence.
    """
    text = text_or_empty(text)

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_doubled_words": size(
                F.filter(words, lambda word, index: word == get(words, index - 1))
            ),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_digits": count_chars("0-9"),
            "n_exclamations": count_chars("!?"),
        }
        return struct(
            *(value.cast("bigint").alias(name) for name, value in stats.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            lines_with_words, lambda lines: build_stats(words, lines)
        ),
    )


def _features() -> dict[str, Column]:
    """Build the rule features from the `text_statistics` columns. Ratios are independent of text length."""
    ratios = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "exclamations_per_word": ("n_exclamations", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "doubled_word_share": ("n_doubled_words", "n_words"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
    }
    ratio_cols = {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in ratios.items()
    }
    return {"n_words": col("n_words"), **ratio_cols}


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_per_class: int = SAMPLE_PER_CLASS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DecisionList:
    """Learn rejection rules from at most `max_per_class` documents of each label, 0 (bad) and 1 (good).

    Only documents that pass the base rules are used for training, since the rest are rejected regardless. Samples are
    reweighted to the true class proportions. Null labels are ignored, and the list is empty if a class is missing.
    """
    sample_df = with_struct_fields(
        sample_labelled_docs(docs, labels, label_col, max_per_class, id_col, text_col),
        text_statistics("text"),
    )
    features = _features()
    rows = sorted(
        sample_df.select(
            "draw", "label", _fails_base_rules(), *features.values()
        ).collect()
    )
    _, label, base_failed, *feature_values = (
        np.array(rows, np.float64).reshape(-1, len(features) + 3).T
    )
    is_bad, passes_base = label == 0, base_failed == 0
    total_bad, total_good = count_by_class(labels, label_col)
    weights = np.where(
        is_bad, total_bad / max(is_bad.sum(), 1), total_good / max((~is_bad).sum(), 1)
    )
    examples = {
        name: column[passes_base] for name, column in zip(features, feature_values)
    }
    return learn_decision_list(examples, is_bad[passes_base], weights[passes_base])


def evaluate_quality(
    docs: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Add the `text_statistics`, `base_failed`, `kept`, and the first learned `rule` that rejects the text, if any.

    A text fails the base rules if it has fewer than ten words (including null and empty text) or over 20% of its
    words are in repeated n-grams. It is kept if it passes them and no learned rule rejects it. Each row is evaluated
    independently, including duplicates.
    """
    base_failed = _fails_base_rules()
    rule = rules.first_match(_features())
    result_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    return with_struct_fields(docs, text_statistics(text_col)).withColumns(result_cols)


def drop_low_quality(
    docs: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns."""
    evaluated_df = evaluate_quality(
        docs.select(struct("*").alias("row"), col(text_col).alias("text")), rules
    )
    return evaluated_df.filter("kept").select("row.*")
