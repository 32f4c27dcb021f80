"""Tests for GRU gradients and toxicity accuracy on held-out texts. All insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_sorted_rows
from wardlake.llm.gru import init_weights, forward_pass
from wardlake.llm.queries import toxicity_scores
from wardlake.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    toxicity_score,
    train_toxicity,
)


def make_text_with_phrase(seed, phrase):
    rng = random.Random(seed)
    return f"{generate_text(f'before {seed}', rng.randint(0, 60))} {phrase} {generate_text(f'after {seed}', rng.randint(0, 60))}"


@pytest.fixture(scope="module")
def model():
    """Train a model on texts where words starting with 'grobb' are toxic unless directly preceded by 'never'."""
    insults = [f"grobb{generate_text(i, 1)}" for i in range(300)]
    toxic_texts = [
        make_text_with_phrase(insult, f"{insult} never" if i % 2 else insult)
        for i, insult in enumerate(insults)
    ]
    clean_texts = [
        make_text_with_phrase(i, f"never {insult}" if i % 2 else "")
        for i, insult in enumerate(insults)
    ]
    return ToxicityModel.fit(
        pa.array(toxic_texts + clean_texts), np.repeat([1, 0], 300)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, weight.shape)
        for name, weight in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1]
    d_outputs = rng.normal(size=3)
    gradients, d_inputs = forward_pass(weights, inputs, mask)[1](d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            outputs = []
            for delta in (1e-6, -2e-6):
                values[index] += delta
                outputs.append(forward_pass(weights, inputs, mask)[0] @ d_outputs)
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (outputs[0] - outputs[1]) / 2e-6, abs=1e-6
            )


def test_model_handles_unseen_spellings_and_word_order(model):
    for phrase, is_toxic in [
        ("GROBBzzz!!", True),
        ("grobbix never", True),
        ("never grobbix", False),
        ("", False),
    ]:
        scores = model.score(
            pa.array([make_text_with_phrase(f"unseen {i}", phrase) for i in range(100)])
        )
        assert ((scores >= 0.5) == is_toxic).mean() >= 0.93, phrase


def test_batch_scores_match_individual_scores(model):
    texts = [generate_text(i, i) + " grobbix" * (i % 7 == 0) for i in range(500)]
    individual_scores = [model.score(pa.array([text]))[0] for text in texts[::10]]
    assert model.score(pa.array(texts))[::10] == pytest.approx(
        individual_scores, abs=1e-4
    )


def test_detects_insult_at_any_position_in_long_text(spark, model):
    long_text = generate_text("long", 30_000)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    toxic_rows = [
        (20, f"grobbix {long_text}"),
        (21, f"{long_text} grobbix {long_text}"),
        (22, f"{long_text} grobbix"),
        (23, "grobbix"),
    ]
    filtered_df = drop_toxic(
        with_conflicting_columns(documents(spark, clean_rows + toxic_rows)), model
    )
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)
    assert_conflicting_columns_preserved(filtered_df)
    no_words_df = documents(spark, [(1, None), (2, ""), (3, " ... ")])
    assert (
        collect_sorted_rows(no_words_df.select(toxicity_score("text", model)))
        == [(0.0,)] * 3
    )


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 0), (3, None), (None, 0)]])
def test_keeps_all_documents_when_training_data_lacks_a_class(spark, labels):
    docs_df = documents(spark, [(1, "grobbix"), (2, None), (3, "fine")])
    untrained_model = train_toxicity(
        docs_df, create_df(spark, labels, doc_id=pa.int64(), toxic=pa.int32())
    )
    assert_rows(drop_toxic(docs_df, untrained_model), docs_df)


def test_report_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(read_parquet_rows(sample_dir, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    toxic_scores, clean_scores = (
        np.array([row.score for row in held_out_rows if labels[row.doc_id] == label])
        for label in (1, 0)
    )
    assert (
        (toxic_scores[:, None] > clean_scores).mean() >= 0.85
        and (toxic_scores >= 0.5).mean() >= 0.6
        and (clean_scores < 0.5).mean() >= 0.95
    )


def test_held_out_labels_do_not_affect_scores(spark, tiny_dir, tmp_path):
    labels = read_parquet_rows(tiny_dir, "labels", "doc_id", "toxic")
    flipped_labels = [
        {"doc_id": doc_id, "toxic": label ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0)}
        for doc_id, label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{tiny_dir}/documents.parquet"), tmp_path / "documents.parquet"
    )
    assert_rows(toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, tiny_dir))
