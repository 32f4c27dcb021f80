"""URL filtering with allow and block rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    count_if,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from wardlake.llm.frames import (
    bind_once,
    bottom_k_per_class,
    text_or_empty,
    unpack_row,
    with_struct_fields,
)
from wardlake.operators.lookup import LookupTable
from wardlake.sources.scratch import materialize_measured

ALLOW, BLOCK = "allow", "block"

BLOCKED_HOST_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "tracker",
    "xxx",
)
"""Hostname keywords that indicate advertising, gambling, pornography or spam."""

SAMPLE_PER_CLASS = 20_000
"""The maximum number of distinct URLs per class in the training sample."""

_SMOOTHING_URLS = 20


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?`, `#` or the end. Empty if there is none."""
    return translate(
        regexp_extract(text_or_empty(url), "://([^/?#]*)", 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def path_of(url: Column | str) -> Column:
    """Extract the path, from after the host up to `?`, `#` or the end. Empty if the URL is null or has no `://`."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def has_host_term(
    url: Column | str, terms: Iterable[str] = BLOCKED_HOST_TERMS
) -> Column:
    """Check whether the host contains any of `terms` as a whole word. Provides weak labels when manual ones are missing."""
    return extract_host(url).rlike(
        f"(?<![a-z])({'|'.join(map(re.escape, terms))})(?![a-z])"
    )


def matching_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """Return the longest matching `host/path` rule, or null. Ties go to the rule with the longer host.

    A rule matches its host and all subdomains, provided the rule's path is a prefix of the URL's path.
    """

    def add_branch(case_expr: Column, rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        return case_expr.when(
            ((host == domain) | host.endswith(f".{domain}"))
            & path.startswith(slash + path_prefix),
            rule,
        )

    longest_first = sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    )
    return reduce(add_branch, longest_first, when(lit(False), lit(None).cast("string")))


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, using the run lengths of the sorted characters as counts."""

    def entropy_from_sorted(characters: Column) -> Column:
        def run_end(char: Column, index: Column) -> Column:
            return when(~char.eqNullSafe(get(characters, index + 1)), index + 1)

        def entropy_from_runs(ends: Column) -> Column:
            counts = transform(
                ends, lambda end, index: end - coalesce(get(ends, index - 1), lit(0))
            )
            probabilities = transform(counts, lambda count: count / size(characters))
            return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

        return bind_once(
            array_compact(transform(characters, run_end)), entropy_from_runs
        )

    return bind_once(sort_array(split(text, "")), entropy_from_sorted)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Build the numeric lexical features of a URL, keyed by feature name."""
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, "[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&;]+"),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)\z", 1)),
    }


def _parse_urls(df: DataFrame, url_col: str, *extra_cols: Column) -> DataFrame:
    parsed_df = df.select(
        *extra_cols,
        text_or_empty(url_col).alias("url"),
        extract_host(url_col).alias("host"),
    )
    return parsed_df.withColumns(
        {
            "path": path_of("url"),
            "suffix": regexp_extract("host", r"\.([^.:]*)(:\d*)?\z", 1),
        }
    )


def _with_features(urls: DataFrame, suffix_stats: LookupTable) -> DataFrame:
    lexical_cols = lexical_features(F.col("url"), F.col("host"), F.col("path")).values()
    feature_cols = [
        *lexical_cols,
        length("suffix"),
        F.col("suffix_share"),
        F.col("suffix_excess"),
    ]
    vector = array_to_vector(
        array(*(coalesce(col.cast("double"), lit(0.0)) for col in feature_cols))
    )
    return suffix_stats.join(urls, stored=True).withColumn("features", vector)


def _compute_suffix_statistics(urls: DataFrame) -> LookupTable:
    """Compute each top-level domain's share of all URLs and its smoothed block rate minus the overall rate."""
    count_exprs = {
        "urls": F.count("*"),
        "labelled": F.count("label"),
        "blocked": count_if(F.col("label") == 1),
    }
    materialized = materialize_measured(
        urls.groupBy("suffix").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        ),
        **{f"all_{name}": F.sum(name) for name in count_exprs},
    )
    url_count, labelled_count, blocked_count = (
        materialized.measures[f"all_{name}"] or 0 for name in count_exprs
    )
    expected_blocked = F.col("labelled") * (blocked_count / max(labelled_count, 1))
    excess = (F.col("blocked") - expected_blocked) / (
        F.col("labelled") + _SMOOTHING_URLS
    )
    share = F.col("urls") / max(url_count, 1)
    return LookupTable(
        materialized.frame.select(
            "suffix", share.alias("suffix_share"), excess.alias("suffix_excess")
        ),
        ["suffix"],
    )


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and the suffix statistics it uses as features. If `trees` is None, every URL scores 0."""

    trees: GBTClassificationModel | None
    suffixes: LookupTable


def train_url_model(
    urls: DataFrame,
    label_col: str = "blocked",
    url_col: str = "url",
    samples_per_class: int = SAMPLE_PER_CLASS,
    num_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train a GBT classifier on URLs labelled true or 1 (block) and false or 0 (allow).

    Suffix statistics are computed over all rows. The classifier trains on at most `samples_per_class` distinct URLs
    per class, sampled by hash and weighted to balance the classes. Rows with null labels are excluded from the
    sample, and no classifier is trained unless both classes are present.
    """
    parsed_df = _parse_urls(urls, url_col, F.col(label_col).cast("int").alias("label"))
    suffix_stats = _compute_suffix_statistics(parsed_df)
    sampled_df = bottom_k_per_class(
        parsed_df.distinct().withColumn("draw", xxhash64("url")), samples_per_class
    )
    sample = materialize_measured(
        _with_features(sampled_df, suffix_stats).select("draw", "label", "features"),
        blocked=F.sum("label"),
    )
    blocked_count = sample.measures["blocked"]
    if not blocked_count or blocked_count == sample.rows:
        return UrlModel(None, suffix_stats)
    weight = when(
        F.col("label") == 1, (sample.rows - blocked_count) / blocked_count
    ).otherwise(1.0)
    # The sample is bounded, so use a single sorted partition to make training deterministic on any cluster.
    train_df = (
        sample.frame.coalesce(1)
        .sortWithinPartitions("draw", "label")
        .withColumn("weight", weight)
    )
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, weightCol="weight", seed=0
    )
    return UrlModel(classifier.fit(train_df), suffix_stats)


def classify_urls(
    df: DataFrame, rules: Mapping[str, str], model: UrlModel, url_col: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the matching `rule`, the `verdict` and the model's `block_score` (0 to 1).

    `rules` maps rules such as `example.org/es/` to `allow` or `block`. If no rule matches, a URL is blocked when it
    scores 0.5 or more. A URL that is null or has no `://` gets an empty host and path and falls back to the model.
    Each row is classified independently, including duplicates.
    """
    if invalid_verdicts := set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(
            f"a rule must {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}"
        )
    urls = _parse_urls(df, url_col, struct("*").alias("row"))
    score = lit(0.0)
    if model.trees:
        urls = model.trees.transform(_with_features(urls, model.suffixes))
        score = vector_to_array(F.col("probability"))[1]
    scored_df = with_struct_fields(
        urls,
        struct(
            matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
            score.alias("block_score"),
        ),
    )
    block_rules = [rule for rule, verdict in rules.items() if verdict == BLOCK]
    is_blocked = when(F.col("rule").isNull(), F.col("block_score") >= 0.5).otherwise(
        F.col("rule").isin(block_rules)
    )
    verdict = when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict")
    return unpack_row(
        scored_df, "row", struct("host", "path", "rule", verdict, "block_score")
    )
