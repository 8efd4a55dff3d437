import collections
import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castwork.functions.text import micros
from castwork.operators import throttle as T

EPOCH = dt.datetime(2026, 3, 2)


def model_release(rows, interval, burst):
    """Sequential bucket: hold each request until its cost is available."""
    out, groups = {}, collections.defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    for rs in groups.values():
        rs.sort(key=lambda r: (r[2], r[0]))
        credit, last, prev = burst * interval, None, None
        for rid, _, a, c in rs:
            c *= interval
            t = a if prev is None else max(a, prev)
            if last is not None:
                credit = min(burst * interval, credit + (t - last))
            if credit < c:
                t, credit = t + (c - credit), c
            credit, last, prev = credit - c, t, t
            out[rid] = t
    return out


def model_admit(rows, interval, burst):
    out, groups = {}, collections.defaultdict(list)
    for r in rows:
        groups[r[1]].append(r)
    for rs in groups.values():
        rs.sort(key=lambda r: (r[2], r[0]))
        credit, last = burst * interval, None
        for rid, _, a, c in rs:
            if last is not None:
                credit = min(burst * interval, credit + (a - last))
            last = a
            out[rid] = c * interval <= credit
            if out[rid]:
                credit -= c * interval
    return out


def frame(spark, rows):
    data = [(rid, k, EPOCH + dt.timedelta(microseconds=a), c) for rid, k, a, c in rows]
    return spark.createDataFrame(data, "id long, k string, t timestamp_ntz, cost int")


def run_release(spark, rows, interval, burst, bucket_us):
    df = T.release_times(frame(spark, rows), "k", "t", "id", cost="cost", interval_us=interval,
                         burst=burst, bucket_us=bucket_us)
    base = int((EPOCH - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    return {r.id: r.released_us - base for r in df.select("id", "released_us").collect()}


def run_admit(spark, rows, interval, burst, bucket_us):
    df = T.admissions(frame(spark, rows), "k", "t", "id", cost="cost", interval_us=interval,
                      burst=burst, bucket_us=bucket_us)
    return {r.id: r.admitted for r in df.collect()}


def test_burst_then_paced_release(spark):
    rows = [(i, "c", 0, 1) for i in range(32)]
    rel = run_release(spark, rows, 100_000, 30, 60_000_000)
    assert sorted(rel.values()) == [0] * 30 + [100_000, 200_000]
    adm = run_admit(spark, rows, 100_000, 30, 60_000_000)
    assert sum(adm.values()) == 30


requests = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 3_000_000),
                              st.integers(1, 4)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None)
@given(requests, st.sampled_from([50_000, 400_000, 60_000_000]))
def test_release_times_match_sequential_model(spark, reqs, bucket_us):
    rows = [(i, k, a, c) for i, (k, a, c) in enumerate(reqs)]
    assert run_release(spark, rows, 100_000, 5, bucket_us) == model_release(rows, 100_000, 5)


@settings(max_examples=12, deadline=None)
@given(requests, st.sampled_from([50_000, 400_000, 60_000_000]))
def test_admissions_match_sequential_model(spark, reqs, bucket_us):
    rows = [(i, k, a, c) for i, (k, a, c) in enumerate(reqs)]
    assert run_admit(spark, rows, 100_000, 5, bucket_us) == model_admit(rows, 100_000, 5)


def test_partition_count_changes_nothing(spark):
    rows = [(i, "abc"[i % 3], (i * 37_111) % 2_000_000, 1 + i % 4) for i in range(300)]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    three = run_release(spark, rows, 100_000, 10, 100_000)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    eight = run_release(spark, rows, 100_000, 10, 100_000)
    assert three == eight == model_release(rows, 100_000, 10)


def test_request_log_jobs_match_model(spark, sf001):
    from castwork.plans import throttle as plans
    log = spark.read.parquet(f"{sf001}/api_requests.parquet").dropDuplicates(["request_id"])
    rows = [(r.request_id, r.client_id, r.a, r.cost)
            for r in log.select("request_id", "client_id", micros(F.col("requested_at")).alias("a"), "cost").collect()]
    exp = model_release(rows, 100_000, 30)
    got = {r.request_id: r for r in plans.throttle_release_times(spark, sf001).collect()}
    base = dt.datetime(1970, 1, 1)
    assert {k: int((v.released_at - base).total_seconds()) * 1_000_000 + v.released_at.microsecond
            for k, v in got.items()} == exp
    adm = {r.request_id: r.admitted for r in plans.token_bucket_admission(spark, sf001).collect()}
    assert adm == model_admit(rows, 100_000, 30)
    counts = plans.token_bucket_admission_counts(spark, sf001).collect()
    assert sum(r.admitted for r in counts) == sum(adm.values())
    assert all(r.admitted + r.refused == r.requests for r in counts)


def test_hot_client_is_spread_over_tasks(spark):
    # A third of the requests come from one client, spread over an hour.
    rows = [(i, "hot" if i % 3 == 0 else f"c{i % 50}", i * 600_000, 1) for i in range(6000)]
    df = frame(spark, rows)
    prepared = T._prepare(df, "k", "t", "id", "cost", 100_000, 60_000_000, None)
    # Tiny test data would otherwise be coalesced into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = prepared.where(F.col("k") == "hot").select(F.spark_partition_id().alias("p")).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert parts > 1
    rel = run_release(spark, rows, 100_000, 30, 60_000_000)
    assert rel == model_release(rows, 100_000, 30)
    adm = run_admit(spark, rows, 100_000, 30, 60_000_000)
    assert adm == model_admit(rows, 100_000, 30)


def test_client_that_never_pauses_is_spread_over_tasks(spark):
    # 25 requests a second against 10 tokens a second: the bucket never fills again.
    rows = [(i, "hot", i * 40_000 + i % 7, 1 + i % 3 // 2) for i in range(5000)] + [(9000 + i, None, i * 900_000, 4) for i in range(9)]
    df = T.admissions(frame(spark, rows), "k", "t", "id", cost="cost", interval_us=100_000, burst=30, bucket_us=5_000_000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = df.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.id: r.admitted for r in got} == model_admit(rows, 100_000, 30)
    assert len({r.task for r in got if r.k == "hot"}) > 3


def test_bucket_map_equals_a_walk_from_every_start():
    import random

    rng = random.Random(1)
    for _ in range(200):
        cap, steps = 30, [(rng.randint(0, 9), rng.randint(0, 12)) for _ in range(rng.randint(1, 12))]
        pieces = [(0, False, 0)]
        for gap, cost in steps:
            pieces = T._after(pieces, cap, gap, cost)
        for start in range(cap + 1):
            credit = start
            for gap, cost in steps:
                credit = min(cap, credit + gap)
                credit -= cost if cost <= credit else 0
            low, fixed, value = max(p for p in pieces if p[0] <= start)
            assert credit == (value if fixed else start + value)
