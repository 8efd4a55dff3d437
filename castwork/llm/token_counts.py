"""Token counts of whole texts with a public tokenizer's own library."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import by_bytes

BATCH_BYTES = 2 << 20


class Pieces:
    """Counts for tokenizers that drop white space, where every gap is a safe boundary.

    No token, special string or normalisation rule of such a tokenizer reaches across
    ASCII white space, so a text's count is the sum over its pieces. Each piece is
    encoded once a batch; counts of pieces met before are kept up to a fixed number.
    """

    MOST_KEPT = 1 << 18

    def __init__(self, tokenizer):
        self.tokenizer, self.known = tokenizer, {}

    def counts(self, texts: list[str]) -> list[int]:
        split = [t.encode().split() for t in texts]
        if len(self.known) > self.MOST_KEPT:
            self.known.clear()
        new = list({p for pieces in split for p in pieces}.difference(self.known))
        for i in range(0, len(new), 1 << 16):
            part = new[i:i + (1 << 16)]
            found = self.tokenizer.encode_batch_fast([p.decode() for p in part], add_special_tokens=False)
            self.known.update(zip(part, map(len, found)))
        get = self.known.__getitem__
        return [sum(map(get, pieces)) for pieces in split]


class Whole:
    """Counts for tokenizers whose tokens may hold white space: texts are encoded whole."""

    def __init__(self, encode):
        self.encode = encode

    def counts(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.encode(texts)]


def drops_white_space(tokenizer) -> bool:
    """Whether the tokenizer treats any ASCII white space as a mere gap between words."""
    size = lambda t: [e.ids for e in tokenizer.encode_batch([t], add_special_tokens=False)][0]
    apart = [i for w in ("ab", "3", "it's", "#!", "É") for i in size(w)]
    return all(size(gap + gap.join(("ab", "3", "it's", "#!", "É")) + gap) == apart for gap in (" ", "\n", "\t ", "\r\n", "\v\f"))


@lru_cache(4)
def load(path: str):
    """The counter for a tokenizer file: ``tokenizers`` reads .json, ``sentencepiece`` .model."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path.endswith(".model"):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return Whole(lambda texts: model.encode(texts, num_threads=1))
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if drops_white_space(tokenizer):
        return Pieces(tokenizer)
    return Whole(lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False))


def _count(path: str, text_col: str, most: int):
    def run(batches):
        counter = load(path)
        for batch in by_bytes(batches, text_col, BATCH_BYTES):
            found = counter.counts([t or "" for t in batch.column(text_col).to_pylist()])
            tokens = pa.array(np.array(found, np.int64))
            yield batch.drop_columns([text_col]).append_column("n_tokens", tokens).append_column("over_limit", pc.greater(tokens, most))
    return run


def count_tokens(docs: DataFrame, tokenizer: str, text_col: str = "text", most: int = 2048) -> DataFrame:
    """``docs`` without the text, with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is a file that every executor can open. Only lengths leave the Python
    workers. Batches are cut by bytes, so that a run of long texts does not fill a worker.
    A null text is empty. Columns named like the results are replaced.
    """
    own = [c for c in docs.columns if c not in (text_col, "n_bytes", "n_tokens", "over_limit")]
    texts = docs.select(*own, F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), text_col)
    schema = texts.drop(text_col).schema.add("n_tokens", "long").add("over_limit", "boolean")
    return texts.mapInArrow(_count(tokenizer, text_col, most), schema)
