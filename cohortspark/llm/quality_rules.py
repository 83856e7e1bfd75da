"""Quality rules: counts over whole texts, then a calibrated n-gram model.

A document fails the base rules when it has too few words or repeats itself too
much. What passes them is judged by a logistic regression on hashed word and
character n-grams. The regression is trained on one part of a bounded labelled
sample and its probabilities are calibrated on the other; a document is kept
when its probability reaches a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.grams import GramSpec, LabelledGrams, labelled_grams, mean_weights
from cohortspark.llm.texts import IS_SPACE, gram_hashes, owners, slices, span_hashes, sums_per_text, word_bounds

GRAMS = GramSpec(words=(1, 2), chars=(4,), bits=17)
#: Labelled documents of each label that are used for training, at most.
PER_LABEL = 1500

MIN_WORDS = 50
#: Most words, in percent, that may lie in repeated three-word windows.
MAX_REPEATED = 50
#: Least calibrated probability of good quality of a kept document.
KEEP_FROM = 0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class QualityModel:
    """N-gram weights, and the line from their sum to calibrated log-odds."""

    weights: np.ndarray
    slope: float
    shift: float


def _repeats(texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For (text, hash) items, how often each occurs in its text."""
    both = np.stack([texts.astype(np.uint64), hashes], axis=1)
    order = np.lexsort((both[:, 1], both[:, 0]))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (both[order[1:]] != both[order[:-1]]).any(axis=1)
    group = np.cumsum(fresh) - 1
    out = np.empty(len(order), np.int64)
    out[order] = np.bincount(group)[group] if len(group) else group
    return out


def text_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The rule counts of each text.

    ``n_dup_lines`` counts lines with a word that equal an earlier line;
    ``n_repeat_words`` the words in three-word windows that the text has twice
    or more.
    """
    starts, ends, first = word_bounds(data, offsets)
    n = len(offsets) - 1
    inside = ~IS_SPACE[data] & ((data & 0xC0) != 0x80)

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.union1d(breaks + 1, offsets[:-1])
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & np.isin(line_ends - 1, breaks))
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_text = np.searchsorted(offsets, line_starts, side="right") - 1
    lines = np.stack([line_text.astype(np.uint64), span_hashes(data, line_starts, line_ends)], axis=1)
    distinct = np.unique(lines, axis=0)[:, 0].astype(np.int64) if len(lines) else line_text

    word_text = owners(first)
    windows = gram_hashes(span_hashes(data, starts, ends), 3)
    whole = word_text[:len(windows)] == word_text[2:] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    at = at[_repeats(word_text[at], windows[at]) > 1]
    covered = np.zeros(len(starts), bool)
    for k in range(3):
        covered[at + k] = True
    return {
        "n_words": np.diff(first),
        "word_chars": sums_per_text(inside, offsets),
        "n_symbols": sums_per_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(distinct, minlength=n),
        "n_repeat_words": sums_per_text(covered, first),
    }


def train(sample: LabelledGrams, steps: int = 40, rate: float = 3.0) -> QualityModel:
    """Fit the regression by Adagrad on four fifths of the sample, and calibrate
    on the rest so that probabilities hold for the labelled table as a whole.
    Without both labels, every document has the table's share of label 1."""
    n = len(sample.labels)
    prior = np.log(sample.share / (1 - sample.share))
    if len(np.unique(sample.labels)) < 2:
        return QualityModel(np.zeros(GRAMS.buckets), 0.0, float(prior))
    row = np.repeat(np.arange(n), np.diff(np.concatenate([[0], sample.ends])))
    family = sample.buckets >> GRAMS.bits
    totals = np.bincount(row * GRAMS.families + family, sample.counts, n * GRAMS.families)
    share = sample.counts / totals[row * GRAMS.families + family]
    fitted = np.arange(n) % 5 != 0
    weigh = n / (2 * np.bincount(sample.labels, minlength=2))[sample.labels]
    weights, squares = np.zeros(GRAMS.buckets), np.full(GRAMS.buckets, 1e-8)
    for _ in range(steps):
        odds = np.bincount(row, share * weights[sample.buckets], n)
        error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - sample.labels) * weigh * fitted
        slope = np.bincount(sample.buckets, share * error[row], GRAMS.buckets)
        squares += slope ** 2
        weights -= rate * slope / np.sqrt(squares)
    odds = np.bincount(row, share * weights[sample.buckets], n)
    return QualityModel(weights, *calibrate(odds[~fitted], sample.labels[~fitted], prior))


def calibrate(odds: np.ndarray, labels: np.ndarray, prior: float, steps: int = 200) -> tuple[float, float]:
    """Slope and shift that turn odds into calibrated log-odds (Platt scaling
    with smoothed targets), for labels as common as ``prior`` says."""
    ones, zeros = np.sum(labels == 1), np.sum(labels == 0)
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    weigh = np.where(labels == 1, 1 / max(1, ones), 1 / max(1, zeros)) / 2
    scale = max(float(np.abs(odds).max(initial=0)), 1e-9)
    x = np.stack([odds / scale, np.ones(len(odds))])
    line = np.array([1.0, 0.0])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(line @ x, -50, 50)))
        slope = x @ (weigh * (chance - target)) + 1e-6 * line
        curve = (x * (weigh * chance * (1 - chance))) @ x.T + 1e-6 * np.eye(2)
        move = np.linalg.solve(curve, slope)
        line -= move * min(1.0, 2 / max(1e-9, np.abs(move).max()))
    return float(line[0] / scale), float(line[1] + prior)


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = PER_LABEL) -> QualityModel:
    """Train on a bounded sample of the labelled documents."""
    return train(labelled_grams(documents, labels, label, GRAMS, per_label))


def judge(documents: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rule counts, ``base_failed``, ``quality`` and ``kept`` of every document.

    A null or empty text has no words and fails the base rules. Repeated rows
    are judged alike; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part, data, offsets in slices(batches, "text"):
            counts = text_counts(data, offsets)
            odds = mean_weights(data, offsets, GRAMS, model.weights)[0].sum(axis=0) * model.slope + model.shift
            quality = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            failed = ((counts["n_words"] < MIN_WORDS)
                      | (100 * counts["n_repeat_words"] > MAX_REPEATED * counts["n_words"]))
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *(pa.array(counts[c], pa.int64()) for c in COUNTS), pa.array(failed),
                 pa.array(quality), pa.array(~failed & (quality >= KEEP_FROM))],
                names=[key, *COUNTS, "base_failed", "quality", "kept"])

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"{key} long, " + ", ".join(f"{c} long" for c in COUNTS)
                           + ", base_failed boolean, quality double, kept boolean")
