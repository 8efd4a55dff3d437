"""Severity of toxic language by cumulative-link ordinal regression on sparse word features.

Grades run from 0 (clean) upwards. All thresholds between grades share one set of
word weights: P(grade > k) = sigmoid(words . weights - threshold k), with thresholds in
rising order. The score is the expected grade.

Where labels only say toxic or not, toxic texts are graded by how many cue words they
hold, cue words being those found far more often in toxic texts than in clean ones.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import by_bytes, keep_share, stored

BATCH_BYTES = 4 << 20
WORD = re.compile(r"[^\W\d_]+")
GRADES = 4


@dataclass
class Model:
    """Words with their weights, and the rising thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Probability of a grade above each threshold."""
        return 1 / (1 + np.exp(-np.clip(score[:, None] - self.thresholds[None], -40, 40)))


def tokens(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def _seen(batches):
    """Documents that hold each word, by label."""
    for batch in by_bytes(batches, "text", BATCH_BYTES):
        found = (Counter(), Counter())
        for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
            found[label].update(set(tokens(text)))
        for label, words in enumerate(found):
            yield pa.record_batch([pa.array([label] * len(words), pa.int32()), pa.array(list(words), pa.string()), pa.array(list(words.values()), pa.int64())], names=["label", "word", "n"])


def _held(words: dict[str, int]):
    """Which of the chosen words each document holds, and how often."""
    def run(batches):
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            rows = [Counter(words[w] for w in tokens(t) if w in words) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("label"), pa.array([list(r) for r in rows], pa.list_(pa.int64())), pa.array([list(r.values()) for r in rows], pa.list_(pa.int64()))],
                                  names=["label", "words", "counts"])
    return run


def weigh(count: np.ndarray) -> np.ndarray:
    return 1 + np.log(count)


def fit(row: np.ndarray, word: np.ndarray, value: np.ndarray, grade: np.ndarray, size: int, grades: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood with a small ridge.

    The first threshold is free and the others follow by positive gaps, so order is kept."""
    share = np.array([(grade > k).mean() for k in range(grades - 1)]).clip(1e-3, 1 - 1e-3)
    start = -np.log(share / (1 - share))
    params = np.concatenate([np.zeros(size), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    at = np.arange(len(grade))
    for i in range(1, steps + 1):
        weights, cuts = params[:size], np.cumsum(np.append(params[size], np.exp(params[size + 1:])))
        score = np.bincount(row, weights=value * weights[word], minlength=len(grade))
        above = 1 / (1 + np.exp(-np.clip(score[:, None] - cuts, -40, 40)))
        edge = np.hstack([np.ones((len(at), 1)), above, np.zeros((len(at), 1))])
        chance = np.maximum(edge[at, grade] - edge[at, grade + 1], 1e-12)
        bend = edge * (1 - edge)
        low, high = bend[at, grade] / chance, bend[at, grade + 1] / chance
        by_cut = np.bincount(grade, weights=-low, minlength=grades + 1)[1:grades] + np.bincount(grade + 1, weights=high, minlength=grades + 1)[1:grades]
        by_gap = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(word, weights=value * (low - high)[row], minlength=size), by_gap[:1], by_gap[1:] * np.exp(params[size + 1:])]) / len(grade)
        slope[:size] -= 1e-4 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
        params = params + 0.05 * (first / (1 - 0.9 ** i)) / (np.sqrt(second / (1 - 0.99 ** i)) + 1e-8)
    return params[:size], np.cumsum(np.append(params[size], np.exp(params[size + 1:])))


def learn(docs: DataFrame, labels: DataFrame, rows: int = 20000, words: int = 512, most_bytes: int = 1 << 16,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit on about ``rows`` labelled documents of up to ``most_bytes``, picked by a hash of the id.

    The ``words`` that tell the labels apart best are kept. Without both labels nothing
    is toxic.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = known.where(keep_share("id", rows, known.count())).dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.octet_length("text") <= most_bytes)
    # the sample's size bounds what is broadcast; equal texts count once
    sample = stored(texts.join(F.broadcast(picked), "id").select("label", "text").dropDuplicates(["text"]), "labelled")
    total = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(total) < 2:
        return Model({}, np.full(GRADES - 1, 40.0))
    n = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    rates = sample.mapInArrow(_seen, "label int, word string, n long").groupBy("word").agg(n(1).alias("bad"), n(0).alias("good"))
    gap = F.col("bad") / total[1] - F.col("good") / total[0]
    even = (F.col("bad") + F.col("good")) / (total[0] + total[1])
    best = rates.where("bad + good >= 3").select("word", "bad", "good", (F.abs(gap) / F.sqrt(even * (1 - even) + 1e-6)).alias("tells")).orderBy(F.desc("tells"), "word").limit(words).collect()
    place = {r["word"]: i for i, r in enumerate(best)}
    cue = np.array([r["bad"] / total[1] > 10 * (r["good"] + 0.5) / total[0] for r in best], bool)
    found = sample.mapInArrow(_held(place), "label int, words array<long>, counts array<long>").toArrow()
    label = found["label"].to_numpy().astype(np.int64)
    held = found["words"].combine_chunks()
    row = np.repeat(np.arange(len(label)), [len(h) for h in held])
    word, count = held.flatten().to_numpy(), found["counts"].combine_chunks().flatten().to_numpy()
    cues = np.bincount(row, weights=count * cue[word], minlength=len(label))
    steps = np.quantile(cues[label == 1], np.arange(1, GRADES - 1) / (GRADES - 1))
    grade = np.where(label == 1, 1 + np.searchsorted(steps, cues, "left"), 0)
    weights, thresholds = fit(row, word, weigh(count), grade, len(best), GRADES)
    return Model({r["word"]: float(w) for r, w in zip(best, weights)}, thresholds)


def _grade(model: Model):
    def run(batches):
        for batch in by_bytes(batches, "_text", BATCH_BYTES):
            rows = []
            for text in batch.column("_text").to_pylist():
                held = Counter(w for w in tokens(text) if w in model.weights)
                rows.append(sum(model.weights[w] * (1 + np.log(n)) for w, n in held.items()))
            above = model.above(np.array(rows, float))
            yield batch.drop_columns(["_text"]).append_column("severity", pa.array(above.sum(1))).append_column("toxic", pa.array(above[:, 0] >= 0.5))
    return run


def grade(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``severity``, the expected grade, and ``toxic``, whether a grade above 0 is likelier.

    Whole texts are read; a null or empty text holds no word. Columns named like the
    results are replaced.
    """
    rows = docs.drop("severity", "toxic").withColumn("_text", F.col(text_col))
    return rows.mapInArrow(_grade(model), rows.drop("_text").schema.add("severity", "double").add("toxic", "boolean"))
