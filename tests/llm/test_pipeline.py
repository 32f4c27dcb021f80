"""Test the corpus pipeline on known-bad documents, edge cases and empty tables. Texts and toxic terms are synthetic."""

from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, generate_text
from wardlake.sources.scratch import materialize

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)


def write_corpus(data_dir, texts, labels):
    doc_records = [{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    pq.write_table(
        pa.Table.from_pylist(doc_records, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    label_records = [dict(zip(LABELS_SCHEMA.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def make_sample_text(doc_id):
    """Return clean text, a keyword list or toxic text, depending on `doc_id % 3`."""
    text = generate_text(doc_id, 40)
    return (
        text,
        text.replace(" ", " | "),
        f"{text} grobbix {generate_text(1000 + doc_id, 10)}",
    )[doc_id % 3]


def test_each_stage_removes_expected_content(spark, tmp_path):
    long_text = generate_text("long", 5000)
    passage = generate_text("passage", 60)
    unique_text = generate_text("own", 30)
    texts = [
        *((doc_id, make_sample_text(doc_id)) for doc_id in range(120)),
        *enumerate(EDGE_CASE_TEXTS, 200),
        *[(300, long_text)] * 2,
        (301, f"{long_text} more"),
        (400, f"{generate_text('first', 300)}. {passage}"),
        (401, f"{unique_text}, {passage}"),
        (None, generate_text("nameless", 30)),
    ]
    labels = [
        (doc_id, int(doc_id % 3 != 1), int(doc_id % 3 == 2)) for doc_id in range(90)
    ]
    data_dir = write_corpus(tmp_path, texts, [*labels, (95, None, None)])
    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in docs.select("doc_id")
                .exceptAll(filtered_df.select("doc_id"))
                .collect()
            )
        )
        docs = filtered_df
    assert dropped_ids == [
        [*range(1, 120, 3), *range(200, 206)],
        [*range(2, 120, 3)],
        [300, 301],
        [],
    ]
    assert docs.filter("n_chars <=> length(text)").count() == 44

    packed_texts = defaultdict(str)
    for row in (
        pack(spark, docs, data_dir)
        .filter("batch_id IS NOT NULL")
        .orderBy("piece")
        .collect()
    ):
        packed_texts[row.doc_id] += row.text
    unchanged_texts = {
        doc_id: dict(texts)[doc_id] for doc_id in (*range(0, 120, 3), 300, 400, None)
    }
    assert packed_texts == unchanged_texts | {401: f"{unique_text},"}


def test_empty_corpus_returns_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
