"""Exact removal of long repeated passages by prefix-free parsing.

A passage is removed where a string of ``width`` bytes also starts earlier in
the corpus. Documents are cut into phrases at places that a rolling hash picks
from the text alone, so copies are cut alike wherever they stand:

1. Every string of ``width`` bytes takes the least rolling hash inside it as
   its trigger; neighbouring strings with one trigger form a phrase.
2. The dictionary keeps the first place of each phrase. Later places of the same
   phrase are repeats as a whole and need no further look.
3. Only phrases whose trigger also occurs in a different phrase can share a part
   of their strings. Their text, read on into what follows in the parse, is
   gathered by trigger and its suffixes are ranked by prefix doubling; equal
   ranks, put in corpus order, show which strings came earlier.

One row per phrase is shuffled instead of one per byte. Very many different phrases may
share a trigger, such as the edges of a passage found in a third of all documents. Where
over ``CROWDED`` do, they are cut again into ``BLOCK`` strings that start equally far before
the trigger, and meet under all the bytes that these have in common: equal strings still do, those that
reach a little into different texts part. Where as many pieces are left together even
so, equal ones are settled as a whole, and each string of the others
travels under its 128-bit fingerprint, so that no task ranks them all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from .rolling import BASE, U, Rolling, scramble
from .tables import NO_ID, by_bytes, doc_key, stored

GRAM = 24
SEGMENT = 1 << 20
#: Pieces that are ranked together at most; where more meet, strings are compared by fingerprint.
CROWDED = 2000
#: Strings in a piece under a crowded trigger.
BLOCK = 8
SECOND = 0xC2B2AE3D27D4EB4F
CHECK, MIXED, COVERED, WITNESS = range(4)
PHRASES = "key long, phrase long, doc long, uid long, at long, n long, state int"
PIECES = "key long, sub long, doc long, uid long, at long, n long, piece binary"
SPANS = "doc long, uid long, at long, n long"


def _grams(roll: Rolling, gram: int) -> np.ndarray:
    """The hash of the ``gram`` bytes from each place on."""
    return scramble((roll.sums[gram:] - roll.sums[:-gram]) * roll.down[:len(roll.sums) - gram])


def phrases(data: np.ndarray, ends: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Trigger, content hash, first string start and number of strings of each phrase, and
    whether the trigger recurs inside it, without which no two of its strings are equal.

    ``ends`` are the ends of the texts laid end to end in ``data``."""
    roll = Rolling(data)
    count = len(data) - width + 1
    if count <= 0:
        return np.zeros(0, U), np.zeros(0, U), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    gram = min(GRAM, width)
    least = _grams(roll, gram)
    short = least.astype(np.uint32)
    grams, w = width - gram + 1, 1
    while w * 2 <= grams:
        least = np.minimum(least[:-w], least[w:])
        w *= 2
    if grams > w:
        least = np.minimum(least[:-(grams - w)], least[grams - w:])
    new = np.ones(count, bool)
    new[1:] = least[1:] != least[:-1]
    new[ends[ends < count]] = True
    start = np.flatnonzero(new)
    text_end = ends[np.searchsorted(ends, start, "right")]
    stop = np.minimum(np.append(start[1:], count), text_end - width + 1)
    start, stop = start[stop > start], stop[stop > start]
    if not len(start):
        return least[start], least[start], start, start, start > 0
    size = stop - start + grams - 1
    begin = np.append(0, np.cumsum(size)[:-1])
    inside = np.arange(size.sum()) + np.repeat(start - begin, size)
    recurs = np.add.reduceat(short[inside] == np.repeat(least[start].astype(np.uint32), size), begin, dtype=np.int32) > 1
    return least[start], roll.of(start, stop + width - 1), start, stop - start, recurs


def _joined(doc, uid, at, n):
    """Merge runs of string starts that follow one another in a document."""
    if not len(doc):
        return doc, uid, at, n
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (uid[1:] != uid[:-1]) | (at[1:] != at[:-1] + n[:-1])
    first = np.flatnonzero(new)
    return doc[first], uid[first], at[first], np.add.reduceat(n, first)


def _segments(batches, width: int):
    """Lists of (doc, uid, offset, bytes) of about SEGMENT bytes; long texts are cut
    with ``width - 1`` bytes of overlap, so that every string lies in one segment."""
    held, size = [], 0
    for batch in batches:
        for doc, uid, text in zip(*(batch.column(c).to_pylist() for c in ("doc", "uid", "data"))):
            for off in range(0, max(len(text) - width + 1, 0), SEGMENT):
                held.append((doc, uid, off, text[off:off + SEGMENT + width - 1]))
                size += len(held[-1][3])
                if size >= SEGMENT:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _parse(width: int):
    def run(batches):
        for held in _segments(batches, width):
            held.sort(key=lambda x: x[:3])
            data = np.frombuffer(b"".join(x[3] for x in held), np.uint8)
            ends = np.cumsum([len(x[3]) for x in held])
            trigger, phrase, start, n, recurs = phrases(data, ends, width)
            seg = np.searchsorted(ends, start, "right")
            doc, uid, off = (np.array([x[i] for x in held], np.int64) for i in range(3))
            at = start - np.append(0, ends[:-1])[seg] + off[seg]
            doc, uid = doc[seg], uid[seg]
            trigger, phrase = trigger.view(np.int64), phrase.view(np.int64)
            order = np.lexsort((np.arange(len(doc)), phrase, trigger))
            t, p = trigger[order], phrase[order]
            head = np.ones(len(order), bool)
            head[1:] = (t[1:] != t[:-1]) | (p[1:] != p[:-1])
            first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
            # a document's own row, met again under the same id and text, is no repeat
            same = (doc[order] == doc[first]) & (uid[order] == uid[first]) & (at[order] == at[first])
            covered = np.zeros(len(order), bool)
            covered[order] = ~same
            heads = order[head]
            ht = trigger[heads]
            twin = np.zeros(len(heads), bool)
            twin[1:] = ht[1:] == ht[:-1]
            mixed = twin.copy()
            mixed[:-1] |= twin[1:]
            lead = mixed & ~twin
            alike = recurs[heads] & ~mixed
            witness = np.concatenate([heads[lead], heads[1:][lead[:-1]]]) if len(heads) else heads
            c = np.flatnonzero(covered)
            spans = _joined(doc[c], uid[c], at[c], n[c])
            parts = [(trigger[k], phrase[k], doc[k], uid[k], at[k], n[k], np.full(len(k), s, np.int32))
                     for k, s in ((heads[~mixed & ~alike], CHECK), (heads[mixed | alike], MIXED), (np.append(witness, heads[alike]), WITNESS))]
            # equal phrases still meet, but not all that share a trigger
            parts[1] = (scramble((parts[1][1] * 31 + parts[1][0]).view(U)).view(np.int64), parts[1][0], *parts[1][2:])
            alone = scramble((spans[0] * 31 + spans[2]).view(U)).view(np.int64)
            parts.append((alone, alone, *spans, np.full(len(alone), COVERED, np.int32)))
            yield pa.record_batch([np.concatenate(x) for x in zip(*parts)],
                                  names=["key", "phrase", "doc", "uid", "at", "n", "state"])
    return run


def _packed(key, sub, doc, uid, at, n, piece):
    return pa.record_batch([*(pa.array(x, pa.int64()) for x in (key, sub, doc, uid, at, n)), pa.array(piece, pa.binary())],
                           names=["key", "sub", "doc", "uid", "at", "n", "piece"])


def _pieces(width: int):
    """The text under each asked-for phrase; under crowded triggers, in blocks keyed by the bytes that their strings share."""
    gram = min(GRAM, width)

    def cut(held):
        doc, uid, at, trigger = (np.array([h[i] for h in held], np.int64) for i in range(4))
        data, size = b"".join(h[4] for h in held), np.array([len(h[4]) for h in held])
        roll = Rolling(np.frombuffer(data, np.uint8))
        hits = np.flatnonzero(_grams(roll, gram) == np.repeat(trigger.view(U), size)[:len(data) - gram + 1])
        n, begin = size - width + 1, np.cumsum(size) - size
        of = np.repeat(np.arange(len(held)), n)
        start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + begin[of]
        hit = hits[np.searchsorted(hits, start)]  # the first trigger in each string
        block = (hit - start) // BLOCK
        new = np.ones(len(start), bool)
        new[1:] = (of[1:] != of[:-1]) | (hit[1:] != hit[:-1]) | (block[1:] != block[:-1])
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(start)))
        of, start, hit, block = (x[first] for x in (of, start, hit, block))
        shared = roll.of(hit - block * BLOCK, hit - np.minimum(block * BLOCK + BLOCK - 1, width - gram) + width)
        key = scramble(shared * U(31) + block.astype(U)).view(np.int64)
        text = [data[a:b] for a, b in zip(start.tolist(), (start + n + width - 1).tolist())]
        return _packed(key, np.zeros(len(of), np.int64), doc[of], uid[of], at[of] + start - begin[of], n, text)

    def run(batches):
        held, size = [], 0
        for batch in batches:
            whole = []
            for doc, uid, text, asks in zip(*(batch.column(c).to_pylist() for c in ("doc", "uid", "data", "asks"))):
                for a in asks:
                    piece = text[a["at"]:a["at"] + a["n"] + width - 1]
                    if not a["crowded"]:
                        whole.append((a["trigger"], 0, doc, uid, a["at"], a["n"], piece))
                        continue
                    held.append((doc, uid, a["at"], a["trigger"], piece))
                    size += len(piece)
                    if size >= SEGMENT:
                        yield cut(held)
                        held, size = [], 0
            if whole:
                yield _packed(*zip(*whole))
        if held:
            yield cut(held)
    return run


def _strings(width: int):
    """Pieces that are too many to rank together as one fingerprint for each of their strings."""
    def run(batches):
        for batch in by_bytes(batches, "piece", SEGMENT // 4):
            data = np.frombuffer(b"".join(batch.column("piece").to_pylist()), np.uint8)
            n = batch.column("n").to_numpy()
            inner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            start = np.repeat(np.cumsum(n + width - 1) - (n + width - 1), n) + inner
            one, two = (Rolling(data, base).of(start, start + width).view(np.int64) for base in (BASE, SECOND))
            doc, uid, at = (np.repeat(batch.column(c).to_numpy(), n) for c in ("doc", "uid", "at"))
            yield _packed(one, two, doc, uid, at + inner, np.ones(len(one), np.int64), pa.nulls(len(one), pa.binary()))
    return run


def suffix_ranks(data: np.ndarray, width: int) -> np.ndarray:
    """Rank of the ``width`` bytes from each place on, by prefix doubling: equal ranks, equal strings."""
    rank, have = data.astype(np.int64), 1
    while have < width:
        step = min(have, width - have)
        pair = rank[:-step] * (int(rank.max(initial=0)) + 1) + rank[step:]
        have += step
        if have >= 4 or have == width:
            pair = np.unique(pair, return_inverse=True)[1]
        rank = pair
    return rank


def _later(rank, doc, uid, at) -> np.ndarray:
    """Which strings also start at an earlier place."""
    order = np.lexsort((at, uid, doc, rank))
    head = np.ones(len(order), bool)
    head[1:] = rank[order][1:] != rank[order][:-1]
    first = order[np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))]
    out = np.zeros(len(order), bool)
    out[order] = (doc[order] != doc[first]) | (uid[order] != uid[first]) | (at[order] != at[first])
    return out


def _compare(width: int):
    """Rows come sorted by key: rank the suffixes of whole groups, some groups at a time."""
    def ranked(rows):
        data = np.frombuffer(b"".join(r[5] for r in rows), np.uint8)
        doc, uid, at, n = (np.array([r[i] for r in rows], np.int64) for i in range(1, 5))
        begin = np.append(0, np.cumsum(n + width - 1)[:-1])
        row = np.repeat(np.arange(len(rows)), n)
        inner = np.arange(n.sum()) - np.repeat(np.append(0, np.cumsum(n)[:-1]), n)
        place = (doc[row], uid[row], at[row] + inner)
        later = _later(suffix_ranks(data, width)[begin[row] + inner], *place)
        found = np.lexsort((place[2], place[1], place[0]))
        found = found[later[found]]
        return _joined(*(x[found] for x in place), np.ones(len(found), np.int64))

    def run(batches):
        names = ["doc", "uid", "at", "n"]
        held, size, last = [], 0, None
        for batch in batches:
            key, sub, doc, uid, at, n, piece = (batch.column(i) for i in range(7))
            single = piece.is_null().to_numpy(zero_copy_only=False)
            if single.any():
                # strings under one fingerprint stand in corpus order; the first of them may lie in an earlier batch
                k, s, d, u, a = (x.to_numpy()[single] for x in (key, sub, doc, uid, at))
                if last is not None:
                    k, s, d, u, a = (np.append(x, y) for x, y in zip(last, (k, s, d, u, a)))
                head = np.ones(len(k), bool)
                head[1:] = (k[1:] != k[:-1]) | (s[1:] != s[:-1])
                first = np.maximum.accumulate(np.where(head, np.arange(len(k)), 0))
                dup = np.flatnonzero((d != d[first]) | (u != u[first]) | (a != a[first]))
                last = tuple(x[first[-1]] for x in (k, s, d, u, a))
                yield pa.record_batch([d[dup], u[dup], a[dup], np.ones(len(dup), np.int64)], names=names)
            whole = batch.filter(pa.array(~single))
            for r in zip(*(whole.column(i).to_pylist() for i in (0, 2, 3, 4, 5, 6))):
                if size >= SEGMENT and r[0] != held[-1][0]:
                    yield pa.record_batch(list(ranked(held)), names=names)
                    held, size = [], 0
                held.append(r)
                size += len(r[5])
        if held:
            yield pa.record_batch(list(ranked(held)), names=names)
    return run


def _cut(width: int, characters: bool):
    def run(batches):
        for batch in batches:
            spans, kept = [], []
            for text, found in zip(batch.column("data").to_pylist(), batch.column("found").to_pylist()):
                merged: list[list[int]] = []
                for at, n in sorted((f["at"], f["n"]) for f in found or ()):
                    if merged and at <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], at + n + width - 1)
                    else:
                        merged.append([at, at + n + width - 1])
                edge = [0, *(x for m in merged for x in m), len(text)]
                left = b"".join(text[a:b] for a, b in zip(edge[::2], edge[1::2]))
                kept.append(left.decode(errors="ignore").encode() if characters and merged else left)
                spans.append([{"start": a, "end": b} for a, b in merged])
            out = batch.drop_columns(["found"]).append_column("spans", pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))))
            yield out.append_column("kept", pa.array(kept, pa.binary()))
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 100, keep: list | None = None,
                   characters: bool = False) -> DataFrame:
    """Cut every byte that lies in a ``width``-byte string which also starts earlier.

    Earlier means a smaller id, or the same document and an earlier start.
    Returns ``doc`` (the id), ``n_bytes``, ``spans`` (removed byte ranges, end
    exclusive), ``kept`` (the remaining bytes) and ``row``, the columns ``keep``. A null text is empty; null ids
    sort first. With ``characters``, bytes left over from a character cut in half go too. Rows that repeat an id and text are one document and are cut alike;
    rows that share an id only are ordered by a hash of their text.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(doc_key(id_col).alias("doc"), F.xxhash64(data).alias("uid"), data.alias("data"), *([F.struct(*keep).alias("row")] if keep else []))
    texts = rows.select("doc", "uid", "data")
    found = texts.where(F.length("data") >= width).mapInArrow(_parse(width), PHRASES)
    place = Window.partitionBy("key", "phrase").orderBy("doc", "uid", "at")
    whole = Window.partitionBy("key")
    own = F.when(F.col("state").isin(CHECK, WITNESS), F.col("phrase"))
    marks = (
        found.withColumn("mixed", F.min(own).over(whole) != F.max(own).over(whole))  # first, so that one exchange by key serves both
        .withColumn("lead", F.first(F.struct("doc", "uid", "at")).over(place))
        .withColumn("repeat", (F.col("state") == COVERED) | (F.col("state").isin(CHECK, MIXED) & (F.col("lead") != F.struct("doc", "uid", "at"))))
        .where(F.col("repeat") | (F.col("state") == MIXED) | ((F.col("state") == CHECK) & F.col("mixed")))
        .select("doc", "uid", "at", "n", "repeat", F.when(F.col("state") == MIXED, F.col("phrase")).otherwise(F.col("key")).alias("trigger"))
    )
    marks = stored(marks, "phrases")
    asked = marks.where(~F.col("repeat"))
    busy = stored(asked.groupBy("trigger").count().where(F.col("count") > CROWDED).select("trigger", F.lit(True).alias("crowded")), "busy-triggers")
    ask = F.struct("at", "n", "trigger", F.coalesce("crowded", F.lit(False)).alias("crowded"))
    asks = asked.join(busy, "trigger", "left").groupBy("doc", "uid").agg(F.collect_list(ask).alias("asks"))
    # all columns of the rows, so that one exchange of the texts serves this join and the last one
    pieces = stored(rows.join(asks.hint("shuffle_hash"), ["doc", "uid"]).mapInArrow(_pieces(width), PIECES), "pieces")
    crowded = stored(pieces.groupBy("key").count().where(F.col("count") > CROWDED).select("key"), "crowded")
    held = pieces.join(crowded, "key", "left_semi")
    spot = F.struct("doc", "uid", "at")
    firsts = stored(held.groupBy("piece").agg(F.min(spot).alias("lead"), F.first("n").alias("n")), "crowded-pieces")
    copies = held.drop("n").join(firsts, "piece").where(spot != F.col("lead")).select("doc", "uid", "at", "n")
    partial = (
        pieces.join(crowded, "key", "left_anti")
        .unionByName(firsts.select(F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("sub"), "lead.*", "n", "piece").mapInArrow(_strings(width), PIECES))
        .repartition("key")
        .sortWithinPartitions("key", "sub", "doc", "uid", "at")
        .mapInArrow(_compare(width), SPANS)
    )
    repeats = (
        marks.where("repeat").select("doc", "uid", "at", "n").unionByName(copies).unionByName(partial)
        .groupBy("doc", "uid").agg(F.collect_list(F.struct("at", "n")).alias("found"))
    )
    joined = rows.join(repeats.hint("shuffle_hash"), ["doc", "uid"], "left")
    spans = ArrayType(StructType().add("start", LongType()).add("end", LongType()))
    return (
        joined.mapInArrow(_cut(width, characters), joined.drop("found").schema.add("spans", spans).add("kept", "binary"))
        .select(F.nullif("doc", F.lit(NO_ID)).alias("doc"), F.length("data").cast("long").alias("n_bytes"), "spans", "kept", *(["row"] if keep else []))
    )
