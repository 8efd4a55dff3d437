import collections
import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from castwork.functions.text import micros
from castwork.operators import reconcile as R
from castwork.schemas import REQUESTS_SCHEMA
from castwork.streaming import jobs as S
from castwork.streaming import throttle


def land_parquet(df, folder, waves, order):
    """Write ``df`` as ``waves`` Parquet files in ``order``; one callable per wave."""
    ranked = df.withColumn("_w", F.ntile(waves).over(Window.orderBy(*order)))

    def put(i):
        return lambda: ranked.where(F.col("_w") == i).drop("_w").coalesce(1) \
            .write.mode("append").parquet(folder)
    return [put(i + 1) for i in range(waves)]


def test_missing_keys_stream_has_no_repeats(spark, sf01, tmp):
    snaps = spark.read.parquet(f"{sf01}/stream_snapshots.parquet")
    users = spark.read.parquet(f"{sf01}/user_profiles.parquet")
    src, out = os.path.join(tmp, "src"), os.path.join(tmp, "out")
    for put in land_parquet(snaps, src, 2, ["Timestamp", "StreamID"]):
        put()
        S.missing_broadcasters(spark, S.folder_stream(spark, src, "stream_snapshots"), users, out, f"{out}/_ck")
    got = [r[0] for r in S.read_batches(spark, f"{out}/missing", R.fact_keys(snaps).schema).collect()]
    exp = [r[0] for r in R.missing_keys(R.fact_keys(snaps), R.dimension_keys(users, as_columns=["StreamerUserID"])).collect()]
    assert sorted(got) == sorted(exp)


def test_tables_stored_as_folders_are_streamed_whole(spark, sf01, tmp):
    for name in ("stream_pages", "stream_snapshots", "api_requests", "user_profiles"):
        spark.read.parquet(f"{sf01}/{name}.parquet").repartition(3).write.parquet(f"{tmp}/{name}.parquet")
    for query in (S.flatten_pages_stream, S.run_summary_stream, S.missing_broadcasters_stream, S.release_times_stream,
                  S.token_bucket_admission_stream):
        got, exp = (collections.Counter(map(tuple, query(spark, folder).collect())) for folder in (tmp, sf01))
        assert got == exp and got


REFILL, ROOM = 100_000, 30 * 100_000


def served_one_by_one(batches):
    """A sequential model of both limits: release times and admissions by request."""
    released, admitted, clients, seen = {}, {}, {}, set()
    for batch in batches:
        for r in sorted(batch, key=lambda r: (r.logged_at, r.request_id)):
            if r.request_id in seen:
                continue
            seen.add(r.request_id)
            held = clients.setdefault(r.client_id, {"credit": ROOM, "served": None, "room": ROOM, "latest": None})
            cost, at = r.cost * REFILL, r.at if held["served"] is None else max(r.at, held["served"])
            if held["served"] is not None:
                held["credit"] = min(ROOM, held["credit"] + at - held["served"])
            if held["credit"] < cost:
                at, held["credit"] = at + cost - held["credit"], cost
            held["credit"], held["served"] = held["credit"] - cost, at
            released[r.request_id] = at
            if held["latest"] is not None:
                held["room"] = min(ROOM, held["room"] + max(0, r.at - held["latest"]))
            held["latest"] = max(r.at, held["latest"] or r.at)
            admitted[r.request_id] = cost <= held["room"]
            held["room"] -= cost if admitted[r.request_id] else 0
    return released, admitted


def test_rate_limit_streams_equal_a_sequential_model(spark, sf001, tmp, monkeypatch):
    monkeypatch.setattr(throttle, "WHOLE_EVERY", 2)
    # every tenth request reaches the stream a batch or more too late
    log = spark.read.parquet(f"{sf001}/api_requests.parquet").withColumn("at", micros(F.col("requested_at"))).cache()
    wave = F.least(F.ntile(4).over(Window.orderBy("logged_at", "request_id")) + F.when(F.col("request_id") % 10 == 0, F.col("request_id") % 3).otherwise(0), F.lit(4))
    waved = log.withColumn("_w", wave).cache()
    src, out = os.path.join(tmp, "src"), os.path.join(tmp, "out")
    batches = []
    for i in range(1, 5):
        rows = waved.where(F.col("_w") == i)
        batches.append(rows.collect())
        rows.drop("_w", "at").coalesce(1).write.mode("append").parquet(src)
        S.release_times(spark, S.folder_stream(spark, src, "api_requests"), out, f"{out}/_release")
        S.admissions(spark, S.folder_stream(spark, src, "api_requests"), out, f"{out}/_admit")
    released, admitted = served_one_by_one(batches)
    got = spark.read.parquet(f"{out}/released").collect()
    assert len(got) == len(released) and {r.request_id: r.released_us for r in got} == released
    got = spark.read.parquet(f"{out}/admitted").collect()
    assert len(got) == len(admitted) and {r.request_id: r.admitted for r in got} == admitted
    assert len(set(admitted.values())) == 2


def test_replayed_rate_limit_batch_replaces_itself(spark, tmp):
    rows = [(i, "c", "u", dt.datetime(2026, 3, 2, 0, 0, i // 20), dt.datetime(2026, 3, 2, 0, 0, i // 20), 1) for i in range(100)]
    log = spark.createDataFrame(rows, REQUESTS_SCHEMA)
    write = throttle.admission_sink(tmp, REFILL, 30)
    first, second = log.where("request_id < 50"), log.where("request_id >= 50")
    write(first, 0)
    write(second, 1)
    once = sorted(spark.read.parquet(f"{tmp}/admitted").collect())
    write(second, 1)
    assert sorted(spark.read.parquet(f"{tmp}/admitted").collect()) == once and len(once) == 100


def test_landing_stream_loads_each_file_once(spark, tmp):
    root = os.path.join(tmp, "root")
    os.makedirs(os.path.join(root, "landing"))
    header = "\t".join(["Timestamp", "StreamID"] + ["c"] * 12)

    def put(name, n):
        with open(os.path.join(root, "landing", name), "w", newline="") as f:
            f.write(header + "\r\n" + "".join("\t".join([f"t{i}", f"s{i}"] + ["x"] * 12) + "\r\n" for i in range(n)))
    staging = os.path.join(tmp, "staging")
    put("stream_1.tsv", 2)
    S.ingest_landing(spark, S.landing_stream(spark, os.path.join(root, "landing"), root), staging)
    put("stream_2.tsv", 3)
    with open(os.path.join(root, "landing", "notes.txt"), "w") as f:
        f.write("not a run")
    S.ingest_landing(spark, S.landing_stream(spark, os.path.join(root, "landing"), root), staging)
    S.ingest_landing(spark, S.landing_stream(spark, os.path.join(root, "landing"), root), staging)
    got = S.staged(spark, staging).collect()
    assert collections.Counter(r.path for r in got) == {"landing/stream_1.tsv": 2, "landing/stream_2.tsv": 3}


def test_replayed_batch_replaces_its_own_output(spark, tmp):
    out = os.path.join(tmp, "sink")
    write = S._batch_writer([(out, lambda b: b)])
    batch = spark.createDataFrame([("a",), ("b",)], "k string")
    write(batch, 0)
    write(batch, 0)
    write(spark.createDataFrame([("c",)], "k string"), 1)
    assert sorted(r.k for r in spark.read.parquet(out).collect()) == ["a", "b", "c"]
