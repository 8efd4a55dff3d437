"""Per-key token-bucket rate limits on request tables.

A bucket holds at most ``burst`` tokens, is full at a key's first request
and refills continuously at ``rate`` tokens per second. Times are exact
integer microseconds and one token is ``interval_us`` microseconds of refill,
so all arithmetic is exact integer arithmetic.

Two policies:

``release_times``: requests are served one at a time in order and held
until enough tokens are free; none is dropped. With ``tat`` the time the
bucket would be full again, ``tat_i = max(tat_{i-1}, a_i) + c_i`` and the
release is ``s_i = max(s_{i-1}, a_i, tat_{i-1} - (burst*I - c_i))``. Both are
prefix scans (a running sum and running maxima), so the job is window
functions only.

``admissions``: a request is admitted when it finds enough tokens and is
refused, taking nothing, otherwise. Refusals make the state path-dependent,
so each time bucket is first summed up as a map from the credit found by its
first request to the credit left by its last. Chaining these small maps per key
gives every bucket's start, and all buckets are then walked in parallel.

A key holding a third of all rows must not land in one task. Both scans run
in two levels: within ``(key, time bucket)`` windows in parallel, then over
one summary row per bucket to carry state across bucket boundaries. The
summaries are derived from the rows they are joined back to, so those rows
are persisted (memory, spilling to disk) at each fork and read once; a lost
executor's share is recomputed from lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from ..functions.text import from_micros, micros
from ..session import ship_package

DEFAULT_BUCKET_US = 60 * 1_000_000
_UNB = Window.unboundedPreceding
# Bucket of rows without a time; they sort before every timed bucket.
_NO_TIME_BUCKET = -(2 ** 62)


def interval_from_rate(rate_per_second: float) -> int:
    """Microseconds of refill per token."""
    return int(round(1_000_000 / rate_per_second))


def _prepare(requests: DataFrame, key: str, ts: str, tiebreak: str, cost: str | None,
             interval_us: int, bucket_us: int, distinct_by: str | None, order: str | None = None) -> DataFrame:
    """Add the group ``_g`` (a struct of the key, so NULL keys form one group
    under plain equality), time ``_a`` in microseconds, bucket ``_b``, cost
    ``_c`` in microseconds of refill, and the row number ``_rn`` in
    ``(order, tiebreak)`` order within ``(_g, _b)``; the order is by time unless given.

    Rows are hash-partitioned on ``(_g, _b)`` once; repeats named by
    ``distinct_by`` are dropped inside that partitioning, and every later
    window, summary and join reuses it.
    """
    d = requests.withColumn("_g", F.struct(F.col(key).alias("k"))) \
        .withColumn("_a", micros(F.col(ts))) \
        .withColumn("_o", micros(F.col(order)) if order else F.col("_a")) \
        .withColumn("_b", F.coalesce(F.floor(F.col("_o") / F.lit(bucket_us)), F.lit(_NO_TIME_BUCKET))) \
        .withColumn("_c", (F.col(cost) if cost else F.lit(1)).cast("bigint") * F.lit(interval_us))
    d = d.repartition("_g", "_b")
    if distinct_by:
        d = d.dropDuplicates(["_g", "_b", distinct_by])
    return d.withColumn("_rn", F.row_number().over(
        Window.partitionBy("_g", "_b").orderBy("_o", tiebreak)))


def _carried(state: DataFrame | None, key: str, requests: DataFrame, columns: list[str]) -> DataFrame:
    """What earlier requests of each key left behind: ``_g`` and ``columns`` with a leading ``_``."""
    if state is None:
        state = requests.sparkSession.createDataFrame([], StructType([requests.schema[key]] + [StructField(c, LongType()) for c in columns]))
    return state.select(F.struct(F.col(key).alias("k")).alias("_g"), *(F.col(c).alias(f"_{c}") for c in columns))


def _windows():
    inner = Window.partitionBy("_g", "_b").orderBy("_rn")
    outer = Window.partitionBy("_g").orderBy("_b")
    return inner, inner.rowsBetween(_UNB, Window.currentRow), outer.rowsBetween(_UNB, -1)


def release_times(requests: DataFrame, key: str, ts: str, tiebreak: str,
                  cost: str | None = None, interval_us: int = 100_000, burst: int = 30,
                  bucket_us: int = DEFAULT_BUCKET_US, distinct_by: str | None = None, order: str | None = None,
                  state: DataFrame | None = None, cached: list | None = None) -> DataFrame:
    """Each request with ``released_us`` / ``released_at``: the earliest
    instant not before its own time nor the key's previous release at which
    the bucket holds its cost in tokens. Requests are served in
    ``(ts, tiebreak)`` order per key; none is dropped. A request costing
    more than ``burst``, or without a time, is never released (NULL).

    ``order`` names a column to serve by instead of the request's own time. ``full_us`` is when
    the bucket would be full again. ``state`` continues from earlier requests: per key the
    highest ``full_us`` and ``released_us`` so far. Frames persisted for the scans are added to
    ``cached``, so that the caller can release them."""
    cap = burst * interval_us
    cached = [] if cached is None else cached
    d = _prepare(requests, key, ts, tiebreak, cost, interval_us, bucket_us, distinct_by, order)
    ordered, running, before = _windows()
    d = d.withColumn("_cl", F.sum("_c").over(running)) \
        .withColumn("_x", F.col("_a") - F.col("_cl") + F.col("_c"))
    d = d.withColumn("_ml_ex", F.max("_x").over(ordered.rowsBetween(_UNB, -1))) \
        .withColumn("_cl_ex", F.col("_cl") - F.col("_c")).persist(StorageLevel.MEMORY_AND_DISK)
    cached.append(d)

    # Carry the running sum and running max across buckets: one small row
    # per (key, bucket), scanned per key, joined back on (key, bucket).
    s1 = d.groupBy("_g", "_b").agg(F.sum("_c").alias("_ctot"), F.max("_x").alias("_mtot"))
    s1 = s1.withColumn("_coff", F.coalesce(F.sum("_ctot").over(before), F.lit(0)))
    s1 = s1.withColumn("_mprev", F.max(F.col("_mtot") - F.col("_coff")).over(before))
    if state is not None:
        s1 = s1.join(_carried(state, key, requests, ["full_us", "released_us"]), "_g", "left")
    earlier = F.greatest("_mprev", "_full_us") if state is not None else F.col("_mprev")
    s1 = s1.select("_g", "_b", (F.col("_coff") + earlier).alias("_tat_prev"), *(["_released_us"] if state is not None else []))
    d = d.join(s1, ["_g", "_b"])

    prev_tat = F.col("_cl_ex") + F.greatest(F.col("_tat_prev"), F.col("_ml_ex"))
    before_this = [F.col("_released_us")] if state is not None else []
    d = d.withColumn("_u", F.greatest(F.col("_a"), prev_tat - (F.lit(cap) - F.col("_c")), *before_this)) \
        .withColumn("full_us", F.greatest(F.col("_a"), prev_tat) + F.col("_c"))
    d = d.withColumn("_ul", F.max("_u").over(running)).persist(StorageLevel.MEMORY_AND_DISK)
    cached.append(d)

    # Carry the running max of releases across buckets the same way.
    s2 = d.groupBy("_g", "_b").agg(F.max("_u").alias("_utot"))
    s2 = s2.select("_g", "_b", F.max("_utot").over(before).alias("_sprev"))
    d = d.join(s2, ["_g", "_b"])
    released = F.when((F.col("_c") <= F.lit(cap)) & F.col("_a").isNotNull(),
                      F.greatest(F.col("_ul"), F.col("_sprev")))
    out = d.withColumn("released_us", released)
    return out.withColumn("released_at", from_micros(F.col("released_us"))) \
        .drop("_g", "_a", "_o", "_b", "_rn", "_c", "_cl", "_x", "_ml_ex", "_cl_ex", "_tat_prev", "_released_us", "_u",
              "_ul", "_sprev")


def _after(pieces: list[tuple], cap: int, gap: int, cost: int) -> list[tuple]:
    """Credit after a wait of ``gap`` and one request, for every credit before.

    A piece ``(low, fixed, value)`` holds from the starting credit ``low`` up to
    the next piece: the credit is ``value`` where ``fixed``, else the starting
    credit plus ``value``.
    """
    if gap >= cap or (len(pieces) == 1 and pieces[0][1]):  # one credit for every start
        credit = cap if gap >= cap else min(cap, pieces[0][2] + gap)
        return [(0, True, credit - cost if cost <= credit else credit)]
    out: list[tuple] = []

    def put(low, fixed, value):
        if not out or out[-1][1:] != (fixed, value):
            out.append((low, fixed, value))

    def serve(low, high, fixed, value):
        enough = low if fixed and value >= cost else high if fixed else cost - value
        if enough > low:
            put(low, fixed, value)
        if enough < high:
            put(max(low, enough), fixed, value - cost)

    for i, (low, fixed, value) in enumerate(pieces):
        high = pieces[i + 1][0] if i + 1 < len(pieces) else cap + 1
        value += gap
        if fixed:
            serve(low, high, True, min(cap, value))
            continue
        full = max(low, cap - value)
        if full > low:
            serve(low, min(full, high), False, value)
        if full < high:
            serve(full, high, True, cap)
    return out


def _bucket_maps(cap: int):
    """One row per key and time bucket: its first and last request, and the pieces that
    turn the credit found by the first into the credit left by the last.

    Rows come in order; ``_rn`` 1 starts a bucket. A pause of the refill time makes
    the result the same for every start, so most buckets keep a single piece.
    """
    def run(batches):
        import pyarrow.compute as pc

        held = None
        for batch in batches:
            done = []
            starts = iter(batch.select(["_g", "_b"]).filter(pc.equal(batch.column("_rn"), 1)).to_pylist())
            for a, c, rn in zip(*(batch.column(n).to_pylist() for n in ("_a", "_c", "_rn"))):
                if rn == 1:
                    if held:
                        done.append(held)
                    held = next(starts) | {"_first": a, "_last": a, "_map": [(0, False, 0)]}
                held["_map"] = _after(held["_map"], cap, a - held["_last"], c or 0)
                held["_last"] = a
            yield from packed(done, batch.schema)
        if held:
            yield from packed([held], batch.schema)

    def packed(rows, schema):
        import pyarrow as pa

        piece = pa.struct([("low", pa.int64()), ("fixed", pa.bool_()), ("value", pa.int64())])
        if rows:
            yield pa.RecordBatch.from_pylist(
                [r | {"_map": [dict(zip(("low", "fixed", "value"), p)) for p in r["_map"]]} for r in rows],
                pa.schema([schema.field("_g"), schema.field("_b"), ("_first", pa.int64()), ("_last", pa.int64()),
                           ("_map", pa.list_(piece))]))
    return run


def _chain(cap: int):
    """The credit that each bucket's first request finds, from bucket to bucket of a key.
    ``_pause`` is the time since the bucket before, NULL at a key's first; ``_held`` is the credit
    that earlier requests left to a key's first bucket. A bucket after which the credit is
    full again needs no map."""
    def run(batches):
        import pyarrow as pa

        credit = cap
        for batch in batches:
            found = []
            for pause, pieces, held in zip(*(batch.column(c).to_pylist() for c in ("_pause", "_map", "_held"))):
                credit = credit if held is None else held
                start = cap if pause is None else min(cap, credit + pause)
                credit = cap
                if pieces:
                    piece = next(p for p in reversed(pieces) if p["low"] <= start)
                    credit = piece["value"] + (0 if piece["fixed"] else start)
                found.append(start)
            yield batch.select(["_g", "_b"]).append_column("_start", pa.array(found, pa.int64()))
    return run


def _walk_buckets(cap: int):
    """Sequential token-bucket walk over rows in order, each time bucket from its known start.

    State is carried from batch to batch, so memory stays at one Arrow batch
    however full a bucket is. A row without a time gets no decision.
    """
    def walk(batches):
        import numpy as np
        import pandas as pd
        credit = cap
        last = 0
        for pdf in batches:
            known = pdf["_a"].notna().to_numpy()
            a, c, start, rn = (pdf[n].fillna(0).to_numpy(dtype="int64") for n in ("_a", "_c", "_start", "_rn"))
            out = np.empty(len(pdf), dtype=object)
            rest = np.empty(len(pdf), dtype="int64")
            for i in range(len(pdf)):
                if not known[i]:
                    out[i] = None
                    continue
                ai, ci = int(a[i]), int(c[i])
                credit = int(start[i]) if rn[i] == 1 else min(cap, credit + ai - last)
                last = ai
                out[i] = ci <= credit
                if out[i]:
                    credit -= ci
                rest[i] = credit
            yield pdf.drop(columns=["_a", "_c", "_start", "_rn"]).assign(admitted=out, latest_us=pdf["_a"], credit_us=pd.Series(rest, pdf.index).where(known))
    return walk


def admissions(requests: DataFrame, key: str, ts: str, tiebreak: str,
               cost: str | None = None, interval_us: int = 100_000, burst: int = 30,
               bucket_us: int = 10 * DEFAULT_BUCKET_US, distinct_by: str | None = None, order: str | None = None,
               state: DataFrame | None = None) -> DataFrame:
    """Each request with ``admitted``: whether a whole ``cost`` of tokens was
    available when it came, in ``(ts, tiebreak)`` order per key; a refused
    request takes nothing. Rows without a time get NULL.

    ``order`` names a column to take requests by instead of their own time; one whose time is
    before the latest so far, ``latest_us``, then gains no refill. ``credit_us`` is what the bucket
    holds afterwards. ``state`` continues from earlier requests: per key the last of both."""
    ship_package(requests.sparkSession, __name__)
    cap = burst * interval_us
    d = _prepare(requests, key, ts, tiebreak, cost, interval_us, bucket_us, distinct_by, order)
    place = d.select("_g", "_b").schema
    carried = _carried(state, key, requests, ["latest_us", "credit_us"])
    by_time = Window.partitionBy("_g").orderBy("_b")
    if order:  # a late request counts as made at the latest time taken before it
        _, running, before = _windows()
        latest = d.groupBy("_g", "_b").agg(F.max("_a").alias("_m")).withColumn("_m", F.max("_m").over(before))
        latest = latest.join(carried.drop("_credit_us"), "_g", "left").select("_g", "_b", F.greatest("_m", "_latest_us").alias("_m"))
        d = d.join(latest, ["_g", "_b"]).withColumn("_a", F.when(F.col("_a").isNotNull(), F.greatest(F.max("_a").over(running), "_m"))).drop("_m")
    # A window after a join keeps each bucket, or each key, whole and in order, whichever way the join runs.
    ranked = F.row_number().over(Window.partitionBy("_g", "_b").orderBy("_o", tiebreak))
    if order:
        d = d.withColumn("_rn", ranked)
    maps = d.where(F.col("_a").isNotNull()).select("_g", "_b", "_a", "_c", "_rn").mapInArrow(
        _bucket_maps(cap), _with(place, "_first long, _last long, _map array<struct<low: long, fixed: boolean, value: long>>"))
    if state is not None:
        maps = maps.join(carried, "_g", "left")
    needed = F.when(F.lead("_first").over(by_time) - F.col("_last") < cap, F.col("_map"))
    before_it = F.lag("_last").over(by_time)
    if state is None:
        pause, held = F.col("_first") - before_it, F.lit(None).cast("long")
    else:
        pause, held = F.col("_first") - F.coalesce(before_it, "_latest_us"), F.when(before_it.isNull(), F.col("_credit_us"))
    chained = maps.select("_g", "_b", needed.alias("_map"), pause.alias("_pause"), held.alias("_held"))
    starts = chained.mapInArrow(_chain(cap), _with(place, "_start long"))
    keep = list(requests.columns)
    d = d.join(starts, ["_g", "_b"], "left").withColumn("_rn", ranked)
    schema = requests.select(*keep).schema.add("admitted", "boolean").add("latest_us", "long").add("credit_us", "long")
    return d.select(*keep, "_a", "_c", "_start", "_rn").mapInPandas(_walk_buckets(cap), schema)


def _with(schema: StructType, more: str) -> StructType:
    return StructType(schema.fields + StructType.fromDDL(more).fields)
