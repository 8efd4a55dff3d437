"""Rate limits applied to a request log as it streams in.

Requests of a batch are taken per client in arrival order (``logged_at``, then
``request_id``). One that reaches the stream after later ones were taken is served
after them; none is dropped. Each batch runs the same two-level scans as a whole log
does, so a client that sends a third of all requests is spread over tasks. The scans
start from a stored table of client states and leave its next version behind.

A batch that is replayed after a stop reads the version before it and replaces its own
output. Repeated log lines are recognised by their ``request_id``, whose state has no time
limit, as a line may be repeated at any time: use the RocksDB state store for long logs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import throttle as T
from ..sources.tables import read_or_empty

#: Every so many batches the state holds all clients; between these, only those just served.
WHOLE_EVERY = 20
KEY = "client_id"


class ClientStates:
    """Per client the values that the next batch continues from, one version a batch."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns

    def before(self, spark, batch_id: int) -> DataFrame:
        """The states as the batch finds them."""
        schema = f"{KEY} string, {', '.join(f'{c} long' for c in self.columns)}, batch_id long"
        held = read_or_empty(spark, self.path, spark.createDataFrame([], schema).schema)
        whole = (batch_id - 1) // WHOLE_EVERY * WHOLE_EVERY
        newest = F.max_by(F.struct(*self.columns), "batch_id").alias("s")
        return held.where(F.col("batch_id").between(whole, batch_id - 1)).groupBy(KEY).agg(newest).select(KEY, "s.*")

    def leave(self, served: DataFrame, earlier: DataFrame, batch_id: int) -> None:
        """Write the states of the clients just served, now and then with those of all others."""
        if batch_id % WHOLE_EVERY == 0:
            served = served.unionByName(earlier.join(served, KEY, "left_anti"))
        served.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def _sink(out_dir: str, name: str, columns: list[str], serve: Callable, last: Callable) -> Callable:
    """A foreachBatch sink: ``serve(batch, states, cached)`` decides on the requests, ``last(column)`` picks
    a client's state from what was decided."""
    states = ClientStates(f"{out_dir}/{name}_states", columns)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, cached = batch.sparkSession, []
        earlier = states.before(spark, batch_id)
        target = f"{out_dir}/{name}/batch_id={batch_id}"
        try:
            serve(batch, earlier, cached).write.mode("overwrite").parquet(target)
        finally:
            for frame in cached:
                frame.unpersist()
        decided = spark.read.parquet(target)
        states.leave(decided.groupBy(KEY).agg(*(last(c).alias(c) for c in columns)), earlier, batch_id)
    return write


def release_sink(out_dir: str, interval_us: int, burst: int) -> Callable:
    """Release times of each batch's requests, under ``<out_dir>/released``."""
    def serve(batch, earlier, cached):
        out = T.release_times(batch, KEY, "requested_at", "request_id", cost="cost", interval_us=interval_us, burst=burst,
                              order="logged_at", state=earlier, cached=cached)
        return out.select("request_id", KEY, "requested_at", "released_at", "released_us", "full_us")
    return _sink(out_dir, "released", ["full_us", "released_us"], serve, F.max)


def admission_sink(out_dir: str, interval_us: int, burst: int) -> Callable:
    """Admissions of each batch's requests, under ``<out_dir>/admitted``."""
    def serve(batch, earlier, cached):
        out = T.admissions(batch, KEY, "requested_at", "request_id", cost="cost", interval_us=interval_us, burst=burst,
                           order="logged_at", state=earlier)
        return out.select("request_id", KEY, "requested_at", "logged_at", "admitted", "latest_us", "credit_us")
    return _sink(out_dir, "admitted", ["latest_us", "credit_us"], serve, lambda c: F.max_by(c, F.struct("logged_at", "request_id")))
