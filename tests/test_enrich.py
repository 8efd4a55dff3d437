import json
import os

from castwork.operators.enrich import enrich_partitions


def fake_service(keys):
    """A made-up lookup service for the test: even ids resolve, others are unknown."""
    return [json.dumps({"data": [{"id": k, "login": f"user_{k}", "view_count": int(k)}]})
            if int(k) % 2 == 0 else '{"data": []}' for k in keys]


def test_each_key_fetched_once_and_decoded(spark, tmp):
    keys = spark.createDataFrame([(str(i),) for i in range(40)] + [("2",), ("4",)], "k string")
    out = enrich_partitions(spark, keys, fake_service, f"{tmp}/responses", partitions=4, rate=2000.0, burst=100.0)
    rows = {r.requested_id: r for r in out.collect()}
    assert sorted(rows, key=int) == [str(i) for i in range(0, 40, 2)]
    assert rows["4"].login == "user_4" and rows["4"].view_count == "4" and rows["4"].display_name == ""
    landed = spark.read.parquet(f"{tmp}/responses")
    assert landed.count() == 40 and landed.select("id").distinct().count() == 40


def refused_once(keys):
    """A made-up service that asks for patience the first time it hears of a key."""
    import os

    out = []
    for k in keys:
        try:
            os.close(os.open(f"{os.environ['ASKED_BEFORE']}/{k}", os.O_CREAT | os.O_EXCL))
            out.append(None)
        except FileExistsError:
            out.append(json.dumps({"data": [{"id": k, "view_count": 1}]}))
    return out


def test_total_rate_stays_within_the_quota(spark, tmp):
    keys = spark.createDataFrame([(str(i),) for i in range(150)], "k string")
    enrich_partitions(spark, keys, fake_service, f"{tmp}/responses", partitions=4, rate=40.0, burst=30.0, chunk=5)
    times = sorted(r.fetched_at.timestamp() for r in spark.read.parquet(f"{tmp}/responses").collect())
    assert len(times) == 150
    for start in range(0, 150, 5):
        for end in range(start + 5, 150, 5):
            assert end - start <= 30 + 40.0 * (times[end] - times[start]) + 4 * 5 + 2  # a turn of each task, and the clock
    assert times[-1] - times[0] < 2 * (150 - 30) / 40.0 + 1  # no part of the quota lies idle


def test_refused_keys_are_asked_again_later(spark, tmp):
    asked = f"{tmp}/asked"
    os.makedirs(asked)

    def service(keys):
        os.environ["ASKED_BEFORE"] = asked
        return refused_once(keys)
    keys = spark.createDataFrame([(str(i),) for i in range(12)], "k string")
    found = enrich_partitions(spark, keys, service, f"{tmp}/responses", partitions=2, rate=1000.0, burst=100.0, pause=0.2)
    assert found.count() == 12 and spark.read.parquet(f"{tmp}/responses").count() == 12


def test_each_call_asks_for_keys_that_lie_together(spark, tmp):
    keys = spark.createDataFrame([(f"{i * 37 % 200:03}",) for i in range(200)], "id string").repartition(7)
    enrich_partitions(spark, keys, lambda ks: [f"{ks[0]}-{ks[-1]}"] * len(ks), f"{tmp}/responses", partitions=3, rate=5000.0)
    calls = sorted({r.body for r in spark.read.parquet(f"{tmp}/responses").collect()})
    first, last = zip(*(c.split("-") for c in calls))
    assert all(a < b for a, b in zip(last, first[1:])) and (first[0], last[-1]) == ("000", "199")
