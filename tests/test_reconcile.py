import os

from hypothesis import given, settings
from hypothesis import strategies as st

from castwork.operators import reconcile as R
from castwork.plans import reconcile as plans
from castwork.plans import sql
from castwork.schemas import USER_SCHEMA
from castwork.sources.tables import read_or_empty

from .helpers import same_bag


def keys(spark, values, name="StreamerUserID"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_missing_matched_and_counts_follow_exact_text(spark):
    fact = keys(spark, ["1", "1", "2", "02", ""])
    dim = keys(spark, ["2", "9", ""])
    assert sorted(r[0] for r in R.missing_keys(fact, dim).collect()) == ["02", "1"]
    assert sorted(r[0] for r in R.keys_intersect(fact, dim).collect()) == ["", "2"]
    row = R.key_coverage(fact, dim).first()
    assert (row.dimension_keys, row.fact_keys, row.missing_keys) == (3, 4, 2)


def test_null_fact_key_counts_as_empty_text(spark):
    snaps = spark.createDataFrame([(None,), ("StreamerUserID",), ("5",)], "StreamerUserID string")
    assert sorted(r[0] for r in R.fact_keys(snaps).collect()) == ["", "5"]


def test_composite_keys(spark):
    fact = spark.createDataFrame([("a", "1"), ("a", "2")], "u string, l string")
    dim = spark.createDataFrame([("a", "1")], "id string, login string")
    assert [tuple(r) for r in R.missing_keys(fact, dim).collect()] == [("a", "2")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.sampled_from(["1", "01", "2", "", " 2", "x"]), max_size=12),
       st.lists(st.sampled_from(["1", "2", "", "y"]), max_size=8))
def test_missing_plus_matched_is_distinct_facts(spark, facts, dims):
    f, d = keys(spark, facts), keys(spark, dims)
    missing = {r[0] for r in R.missing_keys(f, d).collect()}
    matched = {r[0] for r in R.keys_intersect(f, d).collect()}
    assert missing == set(facts) - set(dims)
    assert matched == set(facts) & set(dims)
    row = R.key_coverage(f, d).first()
    assert (row.dimension_keys, row.fact_keys, row.missing_keys) == (len(set(dims)), len(set(facts)), len(missing))


def test_missing_user_table_reads_empty_and_creates_nothing(spark, tmp):
    path = os.path.join(tmp, "users-not-there")
    assert read_or_empty(spark, path, USER_SCHEMA).count() == 0
    assert not os.path.exists(path)


def test_jobs_match_sql_statements(spark, sf01):
    assert same_bag(plans.find_missing_broadcasters(spark, sf01), sf01, sql.load("missing_broadcasters")) > 0
    assert same_bag(plans.keys_intersect(spark, sf01), sf01, sql.load("broadcasters_with_profile")) > 0
    same_bag(plans.key_coverage_counts(spark, sf01), sf01, sql.load("key_coverage"))
    same_bag(plans.composite_missing_keys(spark, sf01), sf01, sql.load("missing_login_pairs"))
    same_bag(plans.bootstrap_missing_broadcasters(spark, sf01), sf01, sql.load("fact_keys"))


def test_approximate_counts_within_five_percent(spark, sf01):
    exact = plans.key_coverage_counts(spark, sf01).first()
    est = plans.approx_key_coverage(spark, sf01).first()
    assert abs(est.dimension_keys_est - exact.dimension_keys) <= 0.05 * exact.dimension_keys
    assert abs(est.fact_keys_est - exact.fact_keys) <= 0.05 * exact.fact_keys


def test_lookup_urls_are_form_encoded(spark):
    from pyspark.sql import functions as F
    from castwork.functions.text import form_encode
    df = keys(spark, ["12", "a b", "é", "x~y*z._-", "a+b/c"])
    got = {r[0]: r[1] for r in df.select("StreamerUserID", form_encode(F.col("StreamerUserID"))).collect()}
    assert got == {"12": "12", "a b": "a+b", "é": "%C3%A9", "x~y*z._-": "x%7Ey*z._-", "a+b/c": "a%2Bb%2Fc"}
