"""Jobs that apply each corpus operator to a full table in a data directory, with production settings.

The directory holds the Parquet tables `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `embeddings`
(vec_id, embedding) and `pages` (page_id, url, html). These jobs produce per-row reports; the underlying operators
return the texts, spans and token ids themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    floor,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
    when,
)

from wardlake.llm.bpe import Bpe
from wardlake.llm.frames import to_utf8_bytes, with_struct_fields
from wardlake.llm.packing import plan_batches, split_sequences
from wardlake.llm.passages import bytes_outside_spans, find_repeats
from wardlake.llm.quality import evaluate_quality, learn_quality_rules
from wardlake.llm.search import VectorIndex
from wardlake.llm.sharding import assign_shards, equal_shards, shard_for_key
from wardlake.llm.simhash import find_near_duplicates
from wardlake.llm.style_tree import extract_main_text
from wardlake.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    toxicity_score,
    train_toxicity,
)
from wardlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    has_host_term,
    classify_urls,
    train_url_model,
)
from wardlake.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
"""Brute-force DuckDB reference query for `nearest_vectors`."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text in 100-byte substrings, and a digest of the rest."""
    spans_df = find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return spans_df.select(
        "doc_id",
        length(to_utf8_bytes("text")).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2(bytes_outside_spans("text", col("spans")), 256).alias("kept_sha256"),
    )


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a length bucket, batch and slot to every sequence of every document, counting words as tokens."""
    return plan_batches(
        split_sequences(
            read_table(spark, data_dir, "documents").select("doc_id", "text")
        ).drop("text")
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the top `k` other vectors by inner product for every `query_stride`-th id, quantized to steps of 1/64."""
    embeddings_df = read_table(spark, data_dir, "embeddings")

    def quantize(value: Column) -> Column:
        return when(F.abs(value) < float("inf"), floor(64 * value.cast("double")))

    vectors_df = embeddings_df.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    return VectorIndex.build(vectors_df).top_k(
        vectors_df.filter(col("vec_id") % query_stride == 0), k
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    components_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    pages_df = extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def shard_plan(spark: SparkSession, data_dir: str, num_shards: int = 40) -> DataFrame:
    """Return each document's record size, checksum, shard and slot, and its shard if one more shard were added."""
    text_bytes = to_utf8_bytes("text")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(
        materialize(records_df), "doc_id", equal_shards(num_shards)
    )
    return sharded_df.withColumn(
        "grown_shard", shard_for_key("doc_id", equal_shards(num_shards + 1))
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and of the text decoded from them.

    The tokenizer defaults to a file in the directory given by the `TOKENIZER_DIR` environment variable.
    """
    bpe = Bpe(
        spark,
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_struct_fields(docs_df, struct(bpe.encode("text").alias("ids"))).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a tree model trained on unwanted host names."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = train_url_model(pages_df.withColumn("blocked", has_host_term("url")))
    return classify_urls(pages_df, URL_RULES, model).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, whether it is kept, and the learned rule that rejects it, if any."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    evaluated_df = evaluate_quality(
        docs_df, learn_quality_rules(docs_df, read_table(spark, data_dir, "labels"))
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select("doc_id", *stat_cols, "base_failed", "kept", "rule")


def is_holdout() -> Column:
    """Flag a deterministic 20% of documents whose labels are held out to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_from_dir(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the directory's labelled documents, excluding the holdout set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_holdout())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its predicted label and whether it is in the holdout set."""
    score = toxicity_score("text", train_toxicity_from_dir(spark, data_dir)).alias(
        "score"
    )
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", is_holdout().alias("held_out"), score
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))
