"""Languages of a text as a mixture, estimated from character n-grams.

Each language has a distribution over byte trigrams of lower-cased text. A
document's trigrams are explained as a mixture of languages whose shares come from
expectation-maximisation; which languages belong to the mixture is decided by the
likelihood less a penalty for each further language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from .tables import by_bytes, keep_share

BUCKETS = 1 << 18
BATCH_BYTES = 2 << 20
CHUNK = 4 << 20


@dataclass
class Model:
    """``share[g, l]``: how often language l has trigram g; ``slot`` maps trigram buckets to g."""

    languages: list[str]
    slot: np.ndarray
    share: np.ndarray


def trigrams(data: np.ndarray) -> np.ndarray:
    wide = data.astype(np.int64)
    code = wide[:-2] | (wide[1:-1] << 8) | (wide[2:] << 16)
    return (code * 0x9E3779B1 >> 7) & (BUCKETS - 1)


def _tally(batches):
    """Trigram counts by language."""
    sums: dict[str, np.ndarray] = {}
    for batch in by_bytes(batches, "text", BATCH_BYTES):
        groups: dict[str, list[bytes]] = {}
        for text, lang in zip(*(batch.column(c).to_pylist() for c in ("text", "lang"))):
            groups.setdefault(lang, []).append(text.lower().encode())
        for lang, texts in groups.items():
            found = np.bincount(trigrams(np.frombuffer(b" ".join(texts) + b"  ", np.uint8)), minlength=BUCKETS)
            sums[lang] = sums.get(lang, 0) + found
    for lang, found in sums.items():
        seen = np.flatnonzero(found)
        yield pa.record_batch([pa.array([lang] * len(seen)), seen, found[seen]], names=["lang", "gram", "n"])


def learn(docs: DataFrame, rows: int = 5000, grams: int = 2048, id_col: str = "doc_id",
          text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit the distributions on about ``rows`` labelled documents a language.

    Of the trigrams, those ``grams`` with the largest shares over all languages are kept.
    The sample is picked by a hash of the id. Rows without text or language are left out.
    """
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], np.full(BUCKETS, -1), np.zeros((0, 0)))
    picked = F.lit(False)
    for lang, count in sizes.items():
        picked = picked | ((F.col("lang") == lang) & keep_share("id", rows, count))
    counts = known.where(picked).select("text", "lang").mapInArrow(_tally, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).cache()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    part = F.col("n") / F.element_at(F.create_map(*(F.lit(x) for kv in totals.items() for x in kv)), F.col("lang"))
    best = [r["gram"] for r in counts.groupBy("gram").agg(F.sum(part).alias("p")).orderBy(F.desc("p"), "gram").limit(grams).collect()]
    languages = sorted(totals)
    slot = np.full(BUCKETS, -1)
    slot[best] = np.arange(len(best))
    share = np.full((len(best), len(languages)), 0.5)
    for r in counts.join(F.broadcast(counts.sparkSession.createDataFrame([(g,) for g in best], "gram long")), "gram").collect():
        share[slot[r["gram"]], languages.index(r["lang"])] += r["n"]
    counts.unpersist()
    return Model(languages, slot, share / share.sum(axis=0))


def gram_counts(texts: list[str], model: Model) -> np.ndarray:
    """Rows of texts by kept trigrams. Texts are read whole, long ones in overlapping chunks."""
    most = len(model.share)
    data = [t.lower().encode() + b"  " for t in texts]
    joined = np.frombuffer(b"".join(data), np.uint8)
    row = np.repeat(np.arange(len(data)), [len(d) for d in data])
    out = np.zeros(len(data) * (most + 1), np.int64)
    for i in range(0, len(joined) - 2, CHUNK):
        codes = trigrams(joined[i:i + CHUNK + 2])
        out += np.bincount(row[i:i + len(codes)] * (most + 1) + model.slot[codes] % (most + 1), minlength=len(out))
    return out.reshape(len(data), most + 1)[:, :most].astype(np.float32)


def mixture(counts: np.ndarray, share: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Language shares by expectation-maximisation from ``start``, and the log-likelihood.
    Languages that start at zero stay out."""
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    part, p = start.astype(np.float32), share.astype(np.float32)
    for _ in range(rounds):
        part = part * ((counts / np.maximum(part @ p.T, 1e-12)) @ p) / total
        part /= np.maximum(part.sum(1, keepdims=True), 1e-12)
    return part, np.sum(counts * np.log(np.maximum(part @ p.T, 1e-12)), axis=1, dtype=np.float64)


def infer(counts: np.ndarray, share: np.ndarray, penalty: float, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the selected languages of each row, and how sure the leading one is.

    ``penalty`` scales half the logarithm of the number of trigrams, charged for each
    language beyond the first (1 is the Bayesian information criterion). Sets of languages
    grow for as long as a larger one can still be better."""
    n, languages = len(counts), share.shape[1]
    alone = counts.astype(np.float64) @ np.log(share)
    top = alone.argmax(1)
    part = np.zeros((n, languages))
    part[np.arange(n), top] = 1
    sure = 1 / np.exp(np.minimum(alone - alone.max(1, keepdims=True), 0)).sum(1)
    cost = penalty * 0.5 * np.log(np.maximum(counts.sum(1), 2))
    best = alone.max(1)
    if languages > 1:
        full, reach = mixture(counts, share, np.full((n, languages), 1 / languages), rounds)
        # no smaller set explains more than all languages do
        order = np.argsort(-full, axis=1)
        for size in range(2, languages + 1):
            open_ = np.flatnonzero(reach - cost * (size - 1) > best)
            if not len(open_):
                break
            start = np.zeros((len(open_), languages))
            np.put_along_axis(start, order[open_, :size], 1 / size, 1)
            got, reached = mixture(counts[open_], share, start, rounds)
            reached = reached - cost[open_] * (size - 1)
            better = reached > best[open_]
            part[open_[better]], best[open_[better]] = got[better], reached[better]
    return part, sure


def _predict(model: Model, penalty: float):
    def run(batches):
        for big in by_bytes(batches, "text", BATCH_BYTES):
            for i in range(0, big.num_rows, 512):
                batch = big.slice(i, 512)
                part, sure = infer(gram_counts([t or "" for t in batch.column("text").to_pylist()], model), model.share, penalty)
                letters = batch.column("letters").to_pylist()
                top = part.argmax(1)
                mixes = [[{"lang": model.languages[k], "share": float(p[k])} for k in np.argsort(-p, kind="stable") if p[k] > 0] if ok else []
                         for p, ok in zip(part, letters)]
                pred = [model.languages[k] if ok else "und" for k, ok in zip(top, letters)]
                score = np.where(letters, part.max(1) * sure, 0.0)
                kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
                yield batch.drop_columns(["text", "letters"]).append_column("lang_pred", pa.array(pred)).append_column(
                    "score", pa.array(score)).append_column("languages", pa.array(mixes, kind))
    return run


def identify(docs: DataFrame, model: Model, penalty: float = 3.0, text_col: str = "text", keep: list[Column | str] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` (the leading language's share times its
    posterior) and ``languages`` (shares of all selected languages).

    A null text or one without a letter is ``und`` with score 0, as is every text when the
    model knows no language.
    """
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)) if model.languages else F.lit(False)
    rows = docs.select(*keep, letters.alias("letters"), F.col(text_col).alias("text"))
    schema = rows.drop("letters", "text").schema.add("lang_pred", "string").add("score", "double")
    schema = schema.add("languages", ArrayType(StructType().add("lang", StringType()).add("share", DoubleType())))
    if not model.languages:
        return rows.drop("letters", "text").withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "languages": F.array().cast(schema["languages"].dataType)})
    return rows.mapInArrow(_predict(model, penalty), schema)
