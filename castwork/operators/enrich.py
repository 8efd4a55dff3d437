"""Looking up missing keys through a caller-supplied service, partition by
partition.

``fetch(keys) -> bodies`` is called on executors with a list of keys and
must return one response body per key (JSON text, as the lookup endpoint
answers), or None for a key to ask again later. It must be idempotent: a retried
task calls it again.

The shared quota is a token bucket, and all keys ask at once, so each request's release
time follows from its place in the line: it is given out before the keys are dealt to tasks. Tasks
take turns in that line. No more tasks are made than run at once or have keys, so none holds
a part of the quota that it doesn't use. A task that falls behind moves its later turns back by
as much, so that the whole job never exceeds ``rate`` requests a second beyond the burst.
Responses are written before they are decoded, so a decode or a later action never
repeats the calls.
"""

from __future__ import annotations

import time
from typing import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from ..session import ship_package
from ..sources.tables import settled
from .lookups import earliest_profiles

RESPONSE_SCHEMA = "id string, fetched_at timestamp_ntz, body string"


def release_time(turn: int, chunk: int, rate: float, burst: float) -> float:
    """Seconds after the start at which the bucket holds enough for a turn of ``chunk`` requests,
    if all turns before it were served: the bucket starts full and all ask at once."""
    return max(0.0, ((turn + 1) * chunk - burst) / rate)


def _caller(fetch: Callable[[list], list], tasks: int, rate: float, burst: float, chunk: int, started: float,
            attempts: int, pause: float):
    def call(batches: Iterable):
        import datetime as dt

        import pandas as pd
        from pyspark import TaskContext

        turn, behind = TaskContext.get().partitionId() % tasks, 0.0

        def ask(keys: list):
            nonlocal turn, behind
            due = started + release_time(turn, chunk, rate, burst) + behind
            turn += tasks
            late = time.time() - due
            if late < 0:
                time.sleep(-late)
            behind += max(0.0, late)
            bodies = list(fetch(keys))
            return bodies, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

        later: list = []  # (earliest time, attempt, keys)

        def served(keys: list, attempt: int) -> Iterable[pd.DataFrame]:
            bodies, stamp = ask(keys)
            failed = [k for k, body in zip(keys, bodies) if body is None]
            if failed and attempt < attempts:
                later.append((time.time() + pause * 2 ** (attempt - 1), attempt + 1, failed))
                answered = [(k, body) for k, body in zip(keys, bodies) if body is not None]
                keys, bodies = [k for k, _ in answered], [body for _, body in answered]
            if keys:
                yield pd.DataFrame({"id": keys, "fetched_at": [stamp] * len(keys), "body": [body or "" for body in bodies]})

        for pdf in batches:
            keys = pdf.iloc[:, 0].astype(str).tolist()
            for start in range(0, len(keys), chunk):
                yield from served(keys[start:start + chunk], 1)
        while later:
            ready, attempt, keys = later.pop(0)
            time.sleep(max(0.0, ready - time.time()))
            yield from served(keys, attempt)
    return call


def enrich_partitions(spark: SparkSession, keys: DataFrame, fetch: Callable[[list], list],
                      responses_path: str, partitions: int = 8, rate: float = 10.0,
                      burst: float = 30.0, chunk: int = 10, attempts: int = 4, pause: float = 1.0) -> DataFrame:
    """Fetch every distinct key once, land the responses at ``responses_path``
    and return one decoded profile per key that resolved.

    Keys are asked in order, so that a service which stores them in order reads little for each call.
    A key answered with None is asked again after ``pause`` seconds, then after twice as long, and
    so on, up to ``attempts`` times in all; its last response lands empty."""
    ship_package(spark, __name__)
    distinct = settled(keys.select(keys.columns[0]).distinct(), "keys-to-fetch")
    tasks = max(1, min(partitions, spark.sparkContext.defaultParallelism, -(-distinct.count() // chunk)))
    call = _caller(fetch, tasks, rate, burst, chunk, time.time(), attempts, pause)
    dealt = distinct.repartitionByRange(tasks, distinct.columns[0]).sortWithinPartitions(distinct.columns[0])
    responses = dealt.mapInPandas(call, RESPONSE_SCHEMA)
    responses.write.mode("errorifexists").parquet(responses_path)
    landed = spark.read.schema(RESPONSE_SCHEMA).parquet(responses_path)
    return earliest_profiles(landed)
