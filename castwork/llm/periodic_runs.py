"""Stretches of text that repeat themselves word by word, such as stuck generators and boilerplate loops.

A run is a stretch of words with a period: words that far apart are the same. For each
period, places on a grid of three periods are tried, as no run of four periods fits
between two of them; over all periods this takes n log n places for n words. At each place
one asks how far the text agrees with itself one period on, forwards and backwards.

These common lengths come from a difference cover: of every 13 places four are samples, chosen
so that any two places reach samples together within 12 words. These few words are
compared directly. Only the samples' suffixes are sorted, and a sparse table over what
neighbours in that order have in common answers the rest at once. Most texts never get
that far, so only those that do have their suffixes sorted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from .tables import by_bytes

BATCH_BYTES = 4 << 20
COVER_STEP, COVER = 13, (0, 1, 3, 9)
PAIRS = 1 << 20
#: A run holds its period this often at least, and this many words.
TIMES, LEAST = 4, 6
#: Steps from places at two remainders to where both are samples.
SHIFT = np.array([[next(s for s in range(COVER_STEP) if (a + s) % COVER_STEP in COVER and (b + s) % COVER_STEP in COVER)
                   for b in range(COVER_STEP)] for a in range(COVER_STEP)], np.int8)


class Common:
    """How many words two places of ``words`` have in common from there on. The last word must occur once."""

    def __init__(self, words: np.ndarray, ranked: bool):
        self.words, self.table = words, None
        if ranked:
            self._sort()

    def _sort(self) -> None:
        size, per = len(self.words), len(COVER)
        self.at = np.add.outer(np.arange(0, size, COVER_STEP), COVER).ravel()
        self.at = self.at[self.at < size]
        padded = np.append(self.words, np.full(COVER_STEP, self.words[-1])).astype(">i4")
        blocks = np.lib.stride_tricks.sliding_window_view(padded, COVER_STEP)[self.at]
        rank = np.unique(np.ascontiguousarray(blocks).view(f"S{4 * COVER_STEP}").ravel(), return_inverse=True)[1]
        levels, step = [rank], 1  # equal ranks: the same blocks over 1, 2, 4, ... steps
        while rank.max() + 1 < len(rank):
            later = np.append(rank[step * per:] + 1, np.zeros(min(step * per, len(rank)), np.int64))
            rank = np.unique(rank * (len(rank) + 1) + later, return_inverse=True)[1]
            levels.append(rank)
            step *= 2
        self.rank = rank
        order = np.argsort(rank)
        a, b = order[:-1].copy(), order[1:].copy()
        same = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            ranks, ahead = levels[level], per << level
            inside = np.maximum(a, b) < len(ranks)
            equal = np.flatnonzero(inside)[ranks[a[inside]] == ranks[b[inside]]]
            a[equal] += ahead
            b[equal] += ahead
            same[equal] += COVER_STEP << level
        # the blocks after these differ somewhere
        i, j = (np.minimum(self.at[order[k:len(order) - 1 + k]] + same, size - 1) for k in (0, 1))
        self.table = [(same + self._direct(i, j, np.full(len(i), COVER_STEP))).astype(np.int32)]
        while 2 << (len(self.table) - 1) <= len(same):
            low, half = self.table[-1], 1 << (len(self.table) - 1)
            self.table.append(np.minimum(low[:-half], low[half:]))

    def _direct(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Words in common, up to ``most`` of them."""
        out, left = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(COVER_STEP):
            left = left[(most[left] > step)]
            a, b = i[left] + step, j[left] + step
            inside = np.maximum(a, b) < len(self.words)
            left = left[inside][self.words[a[inside]] == self.words[b[inside]]]
            if not len(left):
                break
            out[left] += 1
        return out

    def __call__(self, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words in common and, where suffixes are not sorted, which pairs reached samples and may go on."""
        need = SHIFT[i % COVER_STEP, j % COVER_STEP].astype(np.int64)
        out = self._direct(i, j, need)
        on = (out == need) & (np.maximum(i, j) + need < len(self.words))
        if self.table is None:
            return out, on
        a, b = (i + need)[on], (j + need)[on]
        a, b = (self.rank[(x // COVER_STEP) * len(COVER) + np.searchsorted(COVER, x % COVER_STEP)] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        more = np.empty(len(a), np.int64)
        for k in np.unique(level):
            here = level == k
            more[here] = np.minimum(self.table[k][low[here]], self.table[k][high[here] - (1 << k)])
        out[on] += more
        return out, np.zeros(len(i), bool)


def _tried(words: np.ndarray, longest: int):
    """Pairs of equal words one period apart on the grids of all periods, in portions."""
    periods = np.arange(1, longest // TIMES + 1)
    grids = np.maximum(LEAST, TIMES * periods) - periods
    counts = -(-(len(words) - periods) // grids)
    portion = np.cumsum(counts) // PAIRS
    cuts = np.flatnonzero(np.diff(portion, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(periods)]):
        n = counts[a:b]
        at = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * np.repeat(grids[a:b], n)
        period = np.repeat(periods[a:b], n)
        equal = words[at] == words[at + period]
        yield at[equal], period[equal]


def _distinct(start: np.ndarray, size: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each stretch once with its least period, in order."""
    order = np.lexsort((period, size, start))
    start, size, period = start[order], size[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (size[1:] != size[:-1])
    return start[new], size[new], period[new]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, start, length and least period of all runs of texts laid end to end, in order of text and start.

    ``words`` are numbers, equal for equal words; ``sizes`` are the texts' lengths."""
    def laid(chosen: np.ndarray):
        """The chosen texts with a word of its own after each, forwards and backwards."""
        size = sizes[chosen]
        ends = np.cumsum(size + 1) - 1
        text = np.full(int(size.sum()) + len(size), -1, np.int64)
        inner = np.ones(len(text), bool)
        inner[ends] = False
        begin = (np.cumsum(sizes) - sizes)[chosen]
        text[inner] = words[np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())]
        text[ends] = len(words) + np.arange(len(size))
        return text, ends

    def look(chosen: np.ndarray, ranked: bool):
        text, ends = laid(chosen)
        back = np.append(text[-2::-1], text[-1])  # its own last word stays last
        ahead, behind = Common(text, ranked), Common(back, ranked)
        found, open_texts = [(np.zeros(0, np.int64),) * 3], np.zeros(len(chosen), bool)
        for at, period in _tried(text, int(sizes[chosen].max(initial=0))):
            right, more = ahead(at, at + period)
            left, less = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
            inner = at > 0
            place = len(text) - 1 - at[inner]
            left[inner], less[inner] = behind(place, place - period[inner])
            open_texts[np.searchsorted(ends, at[more | less])] = True
            start, size = at - left, left + right + period
            whole = size >= np.maximum(LEAST, TIMES * period)
            found.append(_distinct(start[whole], size[whole], period[whole]))
        start, size, period = _distinct(*map(np.concatenate, zip(*found)))
        order = np.lexsort((period, start))
        start, size, period = start[order], size[order], period[order]
        doc = np.searchsorted(ends, start)
        begin = np.append(0, ends[:-1] + 1)
        return open_texts, np.stack([chosen[doc], start - begin[doc] if len(doc) else start, size, period])

    able = np.flatnonzero(sizes >= LEAST)
    if not len(able):
        return tuple(np.zeros((4, 0), np.int64))
    left_open, found = look(able, False)
    found = found[:, ~left_open[np.searchsorted(able, found[0])]]
    if left_open.any():
        found = np.concatenate([found, look(able[left_open], True)[1]], axis=1)
    return tuple(found[:, np.lexsort((found[3], found[1], found[0]))])


def _runs(batches):
    for batch in by_bytes(batches, "_text", BATCH_BYTES):
        parts = pc.ascii_split_whitespace(batch.column("_text").fill_null(""))
        words, size = parts.flatten(), pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        real = pc.greater(pc.binary_length(words), 0)  # white space at the ends leaves empty words
        row = np.repeat(np.arange(len(size)), size)[real.to_numpy(zero_copy_only=False)]
        words, size = words.filter(real), np.bincount(row, minlength=len(size))
        codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        text, start, length, period = find_runs(codes, size)
        begin = np.cumsum(size) - size
        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, begin[text] + start + period, 1)
        np.add.at(change, begin[text] + start + length, -1)
        kept = np.cumsum(change)[:-1] == 0
        left = pa.array(np.append(0, np.cumsum(np.bincount(row[kept], minlength=len(size)))).astype(np.int32))
        collapsed = pc.binary_join(pa.ListArray.from_arrays(left, words.filter(pa.array(kept))), " ")
        runs = pa.StructArray.from_arrays(list(map(pa.array, (start, length, period))), ["start", "length", "period"])
        cuts = pa.array(np.append(0, np.cumsum(np.bincount(text, minlength=len(size)))).astype(np.int32))
        yield (batch.drop_columns(["_text"]).append_column("n_words", pa.array(size, pa.int64()))
               .append_column("runs", pa.ListArray.from_arrays(cuts, runs)).append_column("collapsed", collapsed))


def periodic_runs(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """All runs of each text, and the text with every run cut down to its first period.

    Words stand between ASCII white space. A run repeats its least period four times or
    more over six words or more, and no neighbouring word continues it. Returns the
    columns ``keep`` (by default ``doc_id``) with ``n_words``, ``runs`` (start, length and period in
    words, by start) and ``collapsed``, the words left, joined by single spaces. Null and
    blank texts have no words and no runs. Every row is judged alone, so repeats and ties don't
    matter.
    """
    rows = docs.select(*(F.col(c) for c in keep or ["doc_id"]), F.col(text_col).alias("_text"))
    run = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
    schema = rows.drop("_text").schema.add("n_words", "long").add("runs", ArrayType(run)).add("collapsed", "string")
    return rows.mapInArrow(_runs, schema)
