"""Near-duplicate groups by SimHash, found through the anchor points of a covering code.

A covering code is a set of anchor points such that every fingerprint lies within
a fixed radius of one of them. Two fingerprints at most ``t`` bits apart then meet
at the anchor nearest to the first, because the second lies within the radius plus
``t`` of it. The anchors here are pairs of words of the binary Golay code of length
23, whose radius of 3 leaves no gap and no overlap, over 46 of the 64 bits; the
comparison at an anchor takes all 64.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import components
from .tables import by_bytes, doc_key, real_id, stored

GOLAY_LENGTH, GOLAY_RADIUS = 23, 3
GOLAY_GENERATOR = 0b101011100011
MAX_DISTANCE = 2
BATCH_BYTES = 4 << 20
PIECE_BYTES = 1 << 20
SPACE = re.compile(rb"\s")


def shingles(text: str, words: int):
    """The text's runs of ``words`` words, from one piece of the text at a time; a shorter text is one run."""
    data, held, at, some = text.encode().lower(), [], 0, False
    while at < len(data):
        stop = SPACE.search(data, at + PIECE_BYTES)
        end = stop.start() if stop else len(data)
        held += data[at:end].split()
        if len(held) >= words:
            some = True
            yield from map(b" ".join, zip(*(held[i:] for i in range(words))))
            held = held[len(held) - words + 1:]
        at = end
    if held and not some:
        yield b" ".join(held)


def fingerprint(text: str, words: int) -> int:
    """Bits set in more than half of the XXH64 values (seed 42) of the text's shingles."""
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles(text, words)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def _fingerprints(words: int):
    def run(batches):
        for batch in by_bytes(batches, "text", BATCH_BYTES):
            values = [fingerprint(t or "", words) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc"), pa.array(values, pa.int64())], names=["doc", "fingerprint"])
    return run


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word modulo the generator polynomial."""
    rest = words.copy()
    for bit in range(GOLAY_LENGTH - 1, 10, -1):
        rest = np.where((rest >> bit) & 1, rest ^ (GOLAY_GENERATOR << (bit - 11)), rest)
    return rest


@lru_cache(1)
def _offsets() -> list[list[np.ndarray]]:
    """For each syndrome, the steps to anchors within the radius, one more and two more bits."""
    steps = [(sum(1 << b for b in bits), max(0, size - GOLAY_RADIUS))
             for size in range(GOLAY_RADIUS + MAX_DISTANCE + 1) for bits in combinations(range(GOLAY_LENGTH), size)]
    step, extra = np.array(steps, np.int64).T
    syndrome = _syndromes(step)
    order = np.lexsort((extra, syndrome))
    cuts = np.searchsorted(syndrome[order], np.arange(1 << 11))
    out = []
    for rows in np.split(order, cuts[1:]):
        out.append([step[rows[extra[rows] == e]] for e in range(MAX_DISTANCE + 1)])
    return out


def anchors(fingerprint: int, distance: int) -> np.ndarray:
    """All anchors that a fingerprint within ``distance`` bits of this one can be nearest to."""
    mask = (1 << GOLAY_LENGTH) - 1
    low, high = fingerprint & mask, (fingerprint >> GOLAY_LENGTH) & mask
    a, b = (_offsets()[int(_syndromes(np.array([x]))[0])] for x in (low, high))
    return np.concatenate([((low ^ a[i])[:, None] | ((high ^ b[j]) << GOLAY_LENGTH)[None, :]).ravel()
                           for i in range(distance + 1) for j in range(distance + 1 - i)])


def _at_anchors(distance: int):
    def run(batches):
        for batch in batches:
            for part in range(0, batch.num_rows, 4096):
                rows = batch.slice(part, 4096)
                prints = rows.column("fingerprint").to_pylist()
                found = [anchors(p, distance) for p in prints]
                sizes = [len(x) for x in found]
                yield pa.record_batch([np.concatenate(found), *(np.repeat(rows.column(c).to_numpy(), sizes) for c in ("fingerprint", "doc"))],
                                      names=["anchor", "fingerprint", "doc"])
    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, distance: int = 2) -> DataFrame:
    """Each document with its fingerprint and the least id it is linked to, directly or through others.

    Returns (doc, fingerprint, component). Texts are compared as lower-cased (A-Z)
    words between ASCII white space, in shingles of ``words`` words; a shorter text is
    one shingle, and null or blank texts have fingerprint zero. Equal fingerprints are
    compared once, so groups of copies cost no more than one text. Documents without
    an id count as one whose id, null, is the least.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    prints = stored(
        docs.select(doc_key(id_col).alias("doc"), F.col(text_col).alias("text"))
        .mapInArrow(_fingerprints(words), "doc long, fingerprint long"), "fingerprints")
    classes = stored(prints.groupBy("fingerprint").agg(F.min("doc").alias("doc")), "classes")
    # a small table grows sixty-fold here, so it is dealt out first
    classes = classes.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    rows = "anchor long, fingerprint long, doc long"
    home = classes.mapInArrow(_at_anchors(0), rows).alias("h")
    guests = classes.mapInArrow(_at_anchors(distance), rows).alias("g")
    # The planner takes both sides to be as small as the fingerprints they come from. Without the
    # hint it would broadcast the sixty-fold one, which then passes whole through Spark's driver.
    links = home.join(guests.hint("merge"), F.expr(
        f"h.anchor = g.anchor AND h.fingerprint < g.fingerprint AND bit_count(h.fingerprint ^ g.fingerprint) <= {distance}"
    )).select(F.col("h.doc").alias("a"), F.col("g.doc").alias("b"))
    joined = components(links)
    labels = classes.join(joined, classes.doc == joined.node, "left").select(
        "fingerprint", F.coalesce("component", "doc").alias("component"))
    return prints.join(labels, "fingerprint").select(real_id("doc"), "fingerprint", real_id("component"))
