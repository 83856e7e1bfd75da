"""Text classifier on supervised subword embeddings.

Every hashed word and character n-gram has a learned vector. A document is the
mean of its n-grams' vectors, and a softmax layer turns that into a probability
per label. Vectors and layer are trained together by stochastic gradient
descent on a bounded sample of labelled documents.

The mean and the layer are both linear, so for scoring each n-gram's vector is
reduced to the one number it adds to the log-odds of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.grams import GramSpec, LabelledGrams, labelled_grams, mean_weights
from cohortspark.llm.texts import slices

GRAMS = GramSpec(words=(1, 2), chars=(3, 5), bits=16)
#: Labelled documents of each label that are used for training, at most.
PER_LABEL = 1500
#: Neutral n-grams added to every mean, so that a few words decide little.
NEUTRAL = 12


@dataclass
class TextClassifier:
    """What each n-gram adds to the log-odds of label 1, and the log-odds
    without any: those of the labelled rows."""

    weights: np.ndarray
    bias: float


def train(sample: LabelledGrams, spec: GramSpec = GRAMS, size: int = 8, epochs: int = 3, rate: float = 1.0,
          seed: int = 7) -> TextClassifier:
    """Learn vectors of ``size`` numbers. The step of a document is spread over
    its n-grams so that long and short documents move the mean equally far.
    Labels count alike, in whatever shares the sample holds them; the share of
    label 1 in the whole table is the bias of the result."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (spec.buckets, size)).astype(np.float32) / size
    layer = rng.normal(0, 1, (2, size))
    balance = len(sample.labels) / np.maximum(1, 2 * np.bincount(sample.labels, minlength=2))
    n, step = len(sample.labels), 0
    for _ in range(epochs):
        for i in rng.permutation(n):
            row = sample.row(i)
            if row.start == row.stop:
                continue
            pace = rate * (1 - step / (epochs * n))
            step += 1
            buckets, share = sample.buckets[row], sample.counts[row] / (sample.counts[row].sum() + NEUTRAL)
            mean = share @ vectors[buckets]
            logits = layer @ mean
            chance = np.exp(logits - logits.max())
            error = chance / chance.sum()
            error[sample.labels[i]] -= 1
            error *= balance[sample.labels[i]]
            back = error @ layer
            layer -= pace * np.outer(error, mean)
            vectors[buckets] -= np.outer(share / (share @ share), 0.2 * pace * back).astype(np.float32)
    return TextClassifier(vectors @ (layer[1] - layer[0]), float(np.log(sample.share / (1 - sample.share))))


def fit(documents: DataFrame, labels: DataFrame, label: str, per_label: int = PER_LABEL) -> TextClassifier:
    """Train on labelled documents; ``labels`` holds the rows that may be learned from."""
    return train(labelled_grams(documents, labels, label, GRAMS, per_label))


def score(documents: DataFrame, model: TextClassifier, text: str = "text", score_col: str = "score") -> DataFrame:
    """Replace the text by ``score``, the probability of label 1.

    A null or empty text scores by the bias alone. Other columns pass through,
    but for one that already has the name of the score. Rows are scored alone,
    so repeated rows have equal scores.
    """
    kept = [c for c in documents.columns if c not in (text, score_col)]
    rows = documents.select(*(F.col(f"`{c}`") for c in kept), F.col(text).alias("__text"))
    schema = rows.drop("__text").schema.add(score_col, "double")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part, data, offsets in slices(batches, "__text"):
            means, counts = mean_weights(data, offsets, GRAMS, model.weights)
            odds = (means * counts).sum(axis=0) / (counts.sum(axis=0) + NEUTRAL) + model.bias
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], names=[*kept, score_col])

    return rows.mapInArrow(run, schema)
