"""Landed user-lookup responses: decoding, choosing one per key, and
refreshing the insert-only user dimension from them.

A landed lookup is ``(id, fetched_at, body)`` where ``id`` is the requested
user. Rows equal in ``id, fetched_at`` are copies and count once. A row is
usable when its body is valid JSON with a non-empty ``data`` array whose
first record has ``view_count`` a JSON integer, null or absent; the profile
is that first record. Retries and repeats land several rows per key; the
earliest usable one wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import blank, int_to_text
from ..schemas import CORRUPT, USER_COLUMNS

LOOKUP_KEY = ["id", "fetched_at"]


def distinct_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.dropDuplicates(LOOKUP_KEY)


def decode_lookups(lookups: DataFrame) -> DataFrame:
    """Lookups with ``valid``, ``n_records``, the decoded first record ``rec``
    and ``usable``."""
    env = J.parse_envelope(F.col("body"))
    out = lookups.select(F.col("id").alias("requested_id"), "fetched_at", env.alias("env"))
    valid = J.is_valid(F.col("env"))
    n = F.when(valid, F.coalesce(F.size("env.data"), F.lit(-1))).otherwise(F.lit(-1))
    out = out.select(
        "requested_id", "fetched_at", valid.alias("valid"), n.alias("n_records"),
        F.when(valid, J.parse_user_record(J.first_record(F.col("env")))).alias("rec"))
    bad_first = F.col("rec").isNull() | F.col(f"rec.{CORRUPT}").isNotNull()
    return out.withColumn("usable", F.col("valid") & (F.col("n_records") > 0) & ~bad_first) \
        .withColumn("bad_record", F.col("valid") & (F.col("n_records") > 0) & bad_first)


def profile_columns() -> list:
    """The 10 profile columns of a decoded record, text, missing as ''."""
    return [blank(int_to_text(F.col(f"rec.{c}")) if c == "view_count" else F.col(f"rec.{c}")).alias(c)
            for c in USER_COLUMNS]


def parse_lookup_responses(lookups: DataFrame) -> DataFrame:
    """One profile row per usable landed lookup. Bodies are decoded where
    they are read; only decoded profiles move to drop landed copies."""
    decoded = decode_lookups(lookups)
    return decoded.where("usable").select("requested_id", "fetched_at", *profile_columns()) \
        .dropDuplicates(["requested_id", "fetched_at"])


def lookup_rejects(lookups: DataFrame) -> DataFrame:
    """Lookups that cannot be decoded: invalid JSON, or a first record whose
    view_count is not an integer. Errors and empty results are not rejects."""
    decoded = decode_lookups(lookups)
    reason = F.when(~F.col("valid"), F.lit("invalid_json")) \
        .when(F.col("bad_record"), F.lit("bad_record"))
    return decoded.select(F.col("requested_id").alias("id"), "fetched_at", reason.alias("reason")) \
        .where(F.col("reason").isNotNull()).dropDuplicates(["id", "fetched_at"])


def earliest_profiles(lookups: DataFrame) -> DataFrame:
    """One profile per requested id: its earliest usable response.

    ``min_by`` over a struct is a hash aggregation with map-side partial
    results, so a key fetched many times is reduced before the shuffle.
    Landed copies are identical, so they need no separate removal here.
    """
    parsed = decode_lookups(lookups).where("usable").select(
        "requested_id", "fetched_at", *profile_columns())
    best = F.min_by(F.struct(*[F.col(c) for c in ["fetched_at", *USER_COLUMNS]]), F.col("fetched_at"))
    return parsed.groupBy("requested_id").agg(best.alias("p")) \
        .select("requested_id", "p.fetched_at", *[F.col(f"p.{c}").alias(c) for c in USER_COLUMNS])


def lookup_join(keys: DataFrame, lookups: DataFrame, how: str = "inner",
                key: str = "user_id") -> DataFrame:
    """Give each distinct key its first usable landed profile.

    ``how="inner"`` drops keys without one; ``how="left"`` keeps them with
    NULL profile columns.
    """
    profiles = earliest_profiles(lookups).drop("fetched_at")
    k = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    joined = k.join(profiles, k[key] == profiles["requested_id"], how)
    return joined.select(key, *USER_COLUMNS)


def lookup_status(missing: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each missing key: its lookup rows and whether they resolved it,
    found no user, failed, or were never made."""
    key = missing.columns[0]
    flags = decode_lookups(lookups).select(
        "requested_id", "fetched_at", "usable",
        (F.col("valid") & (F.col("n_records") == 0)).alias("empty"))
    distinct = flags.repartition("requested_id").dropDuplicates(["requested_id", "fetched_at"])
    per_key = distinct.groupBy("requested_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.bool_or("usable").alias("any_usable"),
        F.bool_or("empty").alias("any_empty"),
    )
    j = missing.join(per_key, missing[key] == per_key["requested_id"], "left")
    status = F.when(F.col("any_usable"), F.lit("resolved")) \
        .when(F.col("any_empty"), F.lit("empty")) \
        .when(F.col("responses") > 0, F.lit("failed")) \
        .otherwise(F.lit("not_requested"))
    return j.select(key, F.coalesce("responses", F.lit(0)).cast("bigint").alias("responses"),
                    status.alias("status"))


def stale_lookups(lookups: DataFrame, users: DataFrame) -> DataFrame:
    """Landed lookups for users the dimension already holds."""
    known = users.select(F.col("id").alias("known_id"))
    rows = lookups.select("id", "fetched_at")
    return rows.join(known, rows["id"] == known["known_id"], "left_semi").distinct()


def dimension_duplicates(users: DataFrame) -> DataFrame:
    """Ids stored more than once, with how many distinct versions they have."""
    return users.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*USER_COLUMNS)).alias("variants"),
    ).where(F.col("rows") > 1)
