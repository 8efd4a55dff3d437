"""Document quality from lines labelled by a linear-chain conditional random field.

Each line is good or bad. A line's evidence comes from its own make-up (length,
kinds of characters, repeated words) and from that of the lines before and after;
neighbouring labels influence one another. A document's score is the mean
probability of a good line, weighted by length and fitted to document labels.

Labels exist for documents only. All lines of a good document are taken as good.
Lines of a bad one start as bad and are then labelled anew by the model, its worst
line staying bad, so that decent lines beside junk don't blur the picture.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rolling import PIECE, substring_hashes
from .tables import by_bytes, keep_share

BATCH_BYTES = 1 << 20
FEATURES = 12
BINS = 8
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\v\f", b".,;:'\"-()", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~")
KIND = np.zeros(256, np.int64)
KIND[128:] = len(KINDS) + 1
for _k, _chars in enumerate(KINDS, 1):
    KIND[list(_chars)] = _k
SPACE = np.isin(np.arange(256), list(b" \t\r\n\v\f"))


def repeats(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether each value came earlier in its group."""
    order = np.lexsort((values, group))
    values, group = values[order], group[order]
    out = np.zeros(len(values), bool)
    out[order[1:]] = (values[1:] == values[:-1]) & (group[1:] == group[:-1])
    return out


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines of all texts, each line's bytes, and the number of lines of each text."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    stop = np.flatnonzero(data == 10)
    start = np.append(0, stop[:-1] + 1)
    ends = np.cumsum([len(e) + 1 for e in encoded])
    lines = np.diff(np.searchsorted(stop, ends), prepend=0)
    size, count = stop - start, len(stop)
    kinds = np.zeros((count, 8), np.int64)
    for at in range(0, len(data), PIECE):  # long texts need no number for each of their bytes
        piece = data[at:at + PIECE]
        top = np.searchsorted(stop, at)
        breaks = piece == 10
        found = np.bincount((np.cumsum(breaks) - breaks) * 8 + KIND[piece])
        part = kinds[top:top + -(-len(found) // 8)].reshape(-1)
        part[:len(found)] += found
    share = kinds / np.maximum(size, 1)[:, None]

    space = SPACE[data]
    first, last = np.flatnonzero(~space & np.append(True, space[:-1])), np.flatnonzero(~space & np.append(space[1:], True))
    of_line = np.searchsorted(stop, first).astype(np.int32)
    words = np.maximum(np.bincount(of_line, minlength=count), 1)
    hashes = substring_hashes(data, first, last + 1)
    marked = np.isin(KIND[data[last]], (5, 6))
    del space, first, last
    after = np.zeros(len(hashes), bool)
    after[1:] = (hashes[1:] == hashes[:-1]) & (of_line[1:] == of_line[:-1])
    again = repeats(hashes, of_line)
    doc = np.repeat(np.arange(len(texts)), lines)
    copied = repeats(substring_hashes(data, start, stop), doc) & (size > 0)
    per_word = lambda x: np.bincount(of_line, weights=x, minlength=count) / words
    out = np.column_stack([np.log1p(size), np.log1p(words), size / words, share[:, 1], share[:, 2], share[:, 4], share[:, 5], share[:, 6],
                           per_word(again), per_word(after), per_word(marked), copied])
    return out.astype(np.float32), size, lines


@dataclass
class Model:
    """Bin edges of each feature, weights of each bin for a line and its neighbours, and label transitions."""

    edges: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)

    def slots(self, features: np.ndarray, lines: np.ndarray) -> np.ndarray:
        """Indices into ``weights`` of each line's active bins; beyond a text's ends nothing is active."""
        none = 3 * FEATURES * BINS
        own = np.stack([np.searchsorted(e, features[:, f]) + f * BINS for f, e in enumerate(self.edges)], axis=1) if len(features) else np.zeros((0, FEATURES), np.int64)
        before, after = np.full_like(own, none), np.full_like(own, none)
        before[1:], after[:-1] = own[:-1] + FEATURES * BINS, own[1:] + 2 * FEATURES * BINS
        stop = np.cumsum(lines)
        before[stop - lines], after[stop - 1] = none, none
        return np.concatenate([own, before, after], axis=1)


def marginals(evidence: np.ndarray, moves: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each line and expected label pairs, by the forward-backward rule.

    All texts advance together, longest first, so a step costs as much as there are texts left."""
    order = np.argsort(-lines, kind="stable")
    begin, size = (np.cumsum(lines) - lines)[order], lines[order]
    e = np.clip(evidence, -30, 30)
    local = np.stack([1 / (1 + np.exp(e)), 1 / (1 + np.exp(-e))], axis=1)
    step = np.exp(moves)
    ahead, back = local.copy(), np.ones_like(local)
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), "left")
    ahead[begin] /= ahead[begin].sum(1, keepdims=True)
    for t in range(1, longest):
        at = begin[:active[t]] + t
        a = (ahead[at - 1] @ step) * local[at]
        ahead[at] = a / a.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = begin[:active[t]] + t
        ready = local[at] * back[at]
        b = ready @ step.T
        both = ahead[at - 1][:, :, None] * step[None] * ready[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        back[at - 1] = b / b.sum(1, keepdims=True)
    p = ahead * back
    return p[:, 1] / np.maximum(p.sum(1), 1e-300), pairs


def document_means(good: np.ndarray, size: np.ndarray, lines: np.ndarray) -> np.ndarray:
    weight = size + 1.0
    begin = np.cumsum(lines) - lines
    return np.add.reduceat(good * weight, begin) / np.add.reduceat(weight, begin)


def fit(features: np.ndarray, size: np.ndarray, lines: np.ndarray, labels: np.ndarray, rounds: int = 3, steps: int = 60) -> Model:
    """Maximum likelihood with a small ridge, by gradient steps of adaptive size."""
    edges = np.array([np.quantile(features[:, f], np.linspace(0, 1, BINS + 1)[1:-1]) for f in range(FEATURES)])
    model = Model(edges, np.zeros(3 * FEATURES * BINS + 1), np.zeros((2, 2)))
    slots = model.slots(features, lines)
    doc = np.repeat(np.arange(len(lines)), lines)
    begin = np.cumsum(lines) - lines
    target = labels[doc].astype(float)
    inner = np.ones(len(doc), bool)
    inner[begin] = False
    for _ in range(rounds):
        first, second = np.zeros(len(model.weights) + 4), np.zeros(len(model.weights) + 4)
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[:-1][inner[1:]].astype(int), target[1:][inner[1:]].astype(int)), 1)
        for i in range(1, steps + 1):
            good, pairs = marginals(model.weights[slots].sum(1), model.moves, lines)
            slope = np.bincount(slots.ravel(), weights=np.repeat(target - good, slots.shape[1]), minlength=len(model.weights)) / len(doc) - 1e-4 * model.weights
            slope = np.append(slope, ((seen - pairs) / len(doc) - 1e-4 * model.moves).ravel())
            first, second = 0.9 * first + 0.1 * slope, 0.98 * second + 0.02 * slope * slope
            change = 0.1 * (first / (1 - 0.9 ** i)) / (np.sqrt(second / (1 - 0.98 ** i)) + 1e-8)
            model.weights += change[:-4]
            model.weights[-1] = 0
            model.moves += change[-4:].reshape(2, 2)
        good, _ = marginals(model.weights[slots].sum(1), model.moves, lines)
        worst = np.minimum.reduceat(good, begin)[doc] == good
        target = np.where(labels[doc] == 1, 1.0, (good > 0.5) & ~worst)
    x = logit(document_means(good, size, lines))
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps for the two numbers that fit the means to the labels
        p = 1 / (1 + np.exp(-(a * x + b)))
        w = p * (1 - p) + 1e-6
        slope = np.array([((labels - p) * x).sum() - 1e-2 * (a - 1), (labels - p).sum() - 1e-2 * b])
        bend = np.array([[(w * x * x).sum() + 1e-2, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-2]])
        move = np.clip(np.linalg.solve(bend, slope), -1, 1)
        a, b = a + move[0], b + move[1]
    model.scale = (float(max(a, 1e-3)), float(b))
    return model


def logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-4, 1 - 1e-4)
    return np.log(p / (1 - p))


def _features(batches):
    for batch in by_bytes(batches, "text", BATCH_BYTES):
        found, size, lines = line_features([t or "" for t in batch.column("text").to_pylist()])
        stop = np.cumsum(lines)
        rows = [found[b - n:b].ravel() for b, n in zip(stop, lines)]
        sizes = [size[b - n:b] for b, n in zip(stop, lines)]
        yield pa.record_batch([batch.column("label"), pa.array(rows, pa.list_(pa.float32())), pa.array(sizes, pa.list_(pa.int64()))], names=["label", "found", "sizes"])


def learn(docs: DataFrame, labels: DataFrame, rows: int = 4000, most_bytes: int = 1 << 16,
          id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Model:
    """Fit on about ``rows`` labelled documents of up to ``most_bytes``, picked by a hash of the id.

    The driver receives line features of that sample only. Without both labels in the
    sample every document scores alike.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = known.where(keep_share("id", rows, known.count())).dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.coalesce(F.octet_length("text"), F.lit(0)) <= most_bytes)
    # the sample's size bounds what is broadcast
    sample = texts.join(F.broadcast(picked), "id").select("label", "text").mapInArrow(_features, "label int, found array<float>, sizes array<long>").toArrow()
    label = sample["label"].to_numpy()
    if len(set(label)) < 2:
        return Model(np.zeros((FEATURES, BINS - 1)), np.zeros(3 * FEATURES * BINS + 1), np.zeros((2, 2)))
    found = sample["found"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    sizes = sample["sizes"].combine_chunks()
    return fit(found, sizes.flatten().to_numpy(), np.array([len(s) for s in sizes]), label)


def _score(model: Model):
    def run(batches):
        for batch in by_bytes(batches, "_text", BATCH_BYTES):
            found, size, lines = line_features([t or "" for t in batch.column("_text").to_pylist()])
            good, _ = marginals(model.weights[model.slots(found, lines)].sum(1), model.moves, lines)
            a, b = model.scale
            score = 1 / (1 + np.exp(-(a * logit(document_means(good, size, lines)) + b)))
            yield batch.drop_columns(["_text"]).append_column("score", pa.array(score)).append_column("predicted", pa.array((score >= 0.5).astype(np.int32)))
    return run


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of good quality, and ``predicted`` (1 from 0.5 on).

    Whole texts are read. A null or empty text is one empty line. Columns named like the
    results are replaced.
    """
    rows = docs.drop("score", "predicted").withColumn("_text", F.col(text_col))
    return rows.mapInArrow(_score(model), rows.drop("_text").schema.add("score", "double").add("predicted", "integer"))
