"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored


def _pairs(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """For each row one link (u, v) per named pair of its columns, without links to oneself or repeats."""
    both = F.array(*(F.struct(F.col(a).alias("u"), F.col(b).alias("v")) for a, b in pairs))
    return rows.select(F.explode(both).alias("pair")).select("pair.*").where("u != v").distinct()


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each pair (u, v) with the least of u and all its v."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` (columns a, b) with the least node they can reach, as (node, component).

    Every round points each node's neighbours at the least node among them, first the
    larger ones, then the smaller ones, so paths shrink by half or more a round. The links
    are written to shared storage before each step, since a step reads them several times: otherwise
    one plan would hold the search for the links over and over, and planning it would fill
    Spark's driver. Sums over the links tell when nothing changes.
    """
    links, before = stored(_pairs(links, ("a", "b"), ("b", "a")), "links"), None
    while True:
        large = stored(_pairs(_to_least(links).where("v > u"), ("v", "m")), "larger-links")
        links = stored(_pairs(_to_least(large), ("u", "m"), ("m", "u"), ("v", "m"), ("m", "v")), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if now == before:
            break
        before = now
    found = links.where("u > v")
    return found.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        found.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
