"""Toxicity scores from a bidirectional GRU with attention over word and character inputs.

A text is cut into overlapping windows of words. The network scores every window, and the text gets the highest
score, so one abusive passage anywhere in a long text is found. Labels are per text, so training likewise learns
from each text's highest-scoring window. Scoring is one pass over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, octet_length

from wardlake.llm.arrays import byte_slices, changes, ranges
from wardlake.llm.frames import class_sizes, labelled_sample, text_of
from wardlake.llm.gru import Adam, Weights, initial_weights, run_network, sigmoid
from wardlake.llm.word_features import FeatureIndex, Words, choose_vocabulary

WINDOW_WORDS = 192
STRIDE_WORDS = 144
"""A window spans several sentences, so that words which are harmless alone can be seen to pile up."""

THRESHOLD = 0.5

SAMPLE_PER_CLASS = 2500
SAMPLE_BYTES_PER_CLASS = 8 << 20
"""Training collects whole texts: of each class at most this many, with at most this many bytes."""

VOCABULARY = 4096
EMBEDDING = 8
HIDDEN = 8

_TEXTS_PER_STEP = 32
_MIN_STEPS = 120
_LEARNING_RATE = 0.03
_SHRINKAGE = 0.08
_WINDOWS_AT_ONCE = 384
_BYTES_AT_ONCE = 2 << 20


def _windows(words: Words, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of some texts: each one's index into `texts`, and its tokens as a column padded with -1."""
    starts = words.offsets[texts]
    ends = words.offsets[texts + 1]
    counts = np.where(
        ends > starts,
        -(-np.maximum(ends - starts - WINDOW_WORDS, 0) // STRIDE_WORDS) + 1,
        0,
    )
    owners = np.repeat(np.arange(len(texts)), counts)
    places = (
        starts[owners]
        + STRIDE_WORDS * ranges(np.zeros_like(counts), counts)
        + np.arange(WINDOW_WORDS)[:, None]
    )
    return owners, np.where(
        places < ends[owners], words.tokens[np.minimum(places, ends[owners] - 1)], -1
    )


def _sum_rows(targets: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """`count` rows, each the sum of the given rows that have it as their target."""
    return np.stack(
        [np.bincount(targets, column, count) for column in rows.T], axis=1
    ).astype(np.float32)


def _logits(weights: Weights, vectors: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Each window's logit. Windows of similar length run together, and only as far as the longest of them."""
    lengths = (tokens >= 0).sum(axis=0)
    logits = np.empty(len(lengths), np.float32)
    for some in np.array_split(
        np.argsort(lengths, kind="stable"), len(lengths) // _WINDOWS_AT_ONCE + 1
    ):
        part = tokens[: lengths[some[-1]]].take(some, axis=1)
        logits[some] = run_network(weights, vectors.take(part, axis=0), part >= 0)[0]
    return logits


@dataclass(frozen=True)
class ToxicityModel:
    """The features that have an embedding, and the network's weights. Its size does not depend on the corpus."""

    vocabulary: np.ndarray
    weights: Weights

    def _vectors(self, index: FeatureIndex, spellings: np.ndarray) -> np.ndarray:
        """A word's vector is the sum of its own embedding and those of its character n-grams."""
        owners, features = index.of(spellings)
        return _sum_rows(owners, self.weights["embeddings"][features], len(spellings))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Each text's highest window score, or 0 if it has no words."""
        words = Words.of(texts)
        scores = np.zeros(len(texts))
        if len(words.tokens) and self.weights:
            vectors = self._vectors(
                FeatureIndex(words, self.vocabulary), np.arange(len(words.spellings))
            )
            owners, tokens = _windows(words, np.arange(len(texts)))
            np.maximum.at(
                scores,
                owners,
                sigmoid(_logits(self.weights, vectors, tokens).astype(np.float64)),
            )
        return scores

    def _gradients(
        self, words: Words, index: FeatureIndex, texts: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Of the mean log loss of some texts, through each text's highest-scoring window."""
        owners, tokens = _windows(words, texts)
        spellings, local = np.unique(tokens[tokens >= 0], return_inverse=True)
        tokens[tokens >= 0] = local
        vectors = self._vectors(index, spellings)
        highest = tokens[
            :,
            np.lexsort((-_logits(self.weights, vectors, tokens), owners))[
                changes(owners)
            ],
        ]

        logits, back = run_network(self.weights, vectors[highest], highest >= 0)
        gradients, d_inputs = back(
            (sigmoid(logits) - labels.astype(np.float32)) / len(texts)
        )
        places, features = index.of(spellings[highest[highest >= 0]])
        d_embeddings = _sum_rows(
            features, d_inputs[highest >= 0][places], len(self.vocabulary)
        )
        return gradients | {"embeddings": d_embeddings}

    @classmethod
    def fit(
        cls, texts: pa.Array, labels: np.ndarray, odds: float = 1, passes: int = 2
    ) -> ToxicityModel:
        """Train on texts labelled 0 or 1. Without worded texts of both classes, the model scores everything 0.

        Each step sees both classes equally often, so the scores are then shifted to the true `odds` of label 1.
        There are steps enough for `passes` over the smaller class.
        """
        words = Words.of(texts)
        classes = [
            np.flatnonzero((labels == label) & (np.diff(words.offsets) > 0))
            for label in (0, 1)
        ]
        if not all(map(len, classes)):
            return cls(np.zeros(0, np.uint64), {})
        random = np.random.default_rng(0)
        vocabulary, strengths = choose_vocabulary(words, labels, VOCABULARY)
        embeddings = np.zeros((len(vocabulary), EMBEDDING), np.float32)
        embeddings[:, 0] = 0.1 * strengths
        model = cls(
            vocabulary,
            initial_weights(EMBEDDING, HIDDEN, random) | {"embeddings": embeddings},
        )
        index = FeatureIndex(words, vocabulary)
        optimizer = Adam(model.weights)
        steps = max(
            _MIN_STEPS, passes * min(map(len, classes)) // (_TEXTS_PER_STEP // 2)
        )
        for step in range(steps):
            batch = np.concatenate(
                [random.choice(members, _TEXTS_PER_STEP // 2) for members in classes]
            )
            rate = _LEARNING_RATE * min(1, 2 - 2 * step / steps)
            optimizer.step(model._gradients(words, index, batch, labels[batch]), rate)
            # Features that explain no text beyond what others do fade to nothing.
            embeddings -= embeddings.clip(-rate * _SHRINKAGE, rate * _SHRINKAGE)
        model.weights["output_bias"] += np.float32(np.log(odds))
        return model


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    per_class: int = SAMPLE_PER_CLASS,
    bytes_per_class: int = SAMPLE_BYTES_PER_CLASS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit the network on a bounded sample of the documents labelled 0 or 1. Nothing but their texts is an input.

    Null labels are ignored, and copies of a text count once.
    """
    sample = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    size = octet_length("text")
    examples = (
        sample.filter(size <= bytes_per_class)
        .groupBy("label", make_valid_utf8("text").alias("text"))
        .agg(F.min("draw").alias("draw"))
        .withColumn(
            "so_far", F.sum(size).over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(col("so_far") <= bytes_per_class)
        .toArrow()
        .sort_by("draw")
    )
    clean, toxic = class_sizes(labels, label_col)
    return ToxicityModel.fit(
        examples["text"].combine_chunks(),
        examples["label"].to_numpy(),
        toxic / max(clean, 1),
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """From 0 to 1, how likely a whole text is toxic. A null or wordless text scores 0."""

    @arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for part in byte_slices(texts, _BYTES_AT_ONCE):
                yield pa.array(model.score(texts[part]))

    return toxicity(make_valid_utf8(text_of(text)))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """The rows that score below the threshold, with the columns they came with. Repeated rows fare alike."""
    return docs.filter(toxicity_score(text_col, model) < threshold)
