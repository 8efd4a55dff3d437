import datetime as dt
import json

from castwork.operators import lookups as L
from castwork.plans import lookups as plans
from castwork.plans import sql
from castwork.schemas import LOOKUPS_SCHEMA, SNAPSHOT_SCHEMA, USER_SCHEMA

T0 = dt.datetime(2026, 3, 3, 0, 0, 0)


def prof(uid, **kw):
    p = {"id": uid, "login": f"l{uid}", "display_name": f"D{uid}", "type": "", "broadcaster_type": "",
         "description": 'tab\tand "quote"', "profile_image_url": "", "offline_image_url": "",
         "view_count": 7, "created_at": "2020-01-01T00:00:00Z"}
    p.update(kw)
    return p


def lookups(spark, rows):
    return spark.createDataFrame([(i, T0 + dt.timedelta(hours=h), b) for i, h, b in rows], LOOKUPS_SCHEMA)


def test_first_record_empty_and_missing_data(spark):
    df = lookups(spark, [
        ("1", 0, json.dumps({"data": [prof("1"), prof("1x")]})),
        ("2", 0, '{"data": []}'),
        ("3", 0, '{"error": "Too Many Requests", "status": 429}'),
        ("4", 0, '{"data": [{"id": "4"'),
        ("5", 0, json.dumps({"data": [prof("5", view_count="12.3K")]})),
        ("6", 0, json.dumps({"data": [{"id": "6"}]})),
    ])
    parsed = {r.requested_id: r for r in L.parse_lookup_responses(df).collect()}
    assert set(parsed) == {"1", "6"}
    assert parsed["1"].id == "1" and parsed["1"].view_count == "7"
    assert parsed["6"].login == "" and parsed["6"].view_count == ""
    rejects = sorted((r.id, r.reason) for r in L.lookup_rejects(df).collect())
    assert rejects == [("4", "invalid_json"), ("5", "bad_record")]


def test_earliest_usable_response_wins(spark):
    df = lookups(spark, [
        ("1", 0, '{"error": "x", "status": 500}'),
        ("1", 1, json.dumps({"data": [prof("1", login="second")]})),
        ("1", 2, json.dumps({"data": [prof("1", login="third")]})),
        ("1", 1, json.dumps({"data": [prof("1", login="second")]})),
    ])
    rows = L.earliest_profiles(df).collect()
    assert len(rows) == 1 and rows[0].login == "second"


def test_status_of_missing_keys(spark):
    df = lookups(spark, [("a", 0, json.dumps({"data": [prof("a")]})), ("b", 0, '{"data":[]}'),
                         ("c", 0, '{"status": 500}')])
    missing = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "StreamerUserID string")
    got = {r.StreamerUserID: (r.responses, r.status) for r in L.lookup_status(missing, df).collect()}
    assert got == {"a": (1, "resolved"), "b": (1, "empty"), "c": (1, "failed"), "d": (0, "not_requested")}


def test_appended_files_carry_one_header_each(spark, sf01, tmp):
    import glob
    appended = f"{tmp}/users-appended"
    plans.refresh_user_dimension(spark, sf01, appended)
    parts = glob.glob(f"{appended}/**/*.tsv", recursive=True)
    assert parts
    for part in parts:
        with open(part, encoding="utf-8") as f:
            text = f.read()
        assert text.startswith("id\tlogin\tdisplay_name\t")
        assert text.count("id\tlogin\tdisplay_name\ttype\tbroadcaster_type") == 1


def test_profile_under_another_id_is_appended_once(spark, tmp):
    def table(schema, *rows):
        return spark.createDataFrame([dict(r) for r in rows], schema)
    snapshots = table(SNAPSHOT_SCHEMA, {"StreamerUserID": "old"}, {"StreamerUserID": "none"})
    answers = spark.createDataFrame([("old", dt.datetime(2026, 3, 2), '{"data": [{"id": "new", "login": "renamed"}]}')], LOOKUPS_SCHEMA)
    found = [plans.refresh_dimension(spark, snapshots, table(USER_SCHEMA), answers, f"{tmp}/users") for _ in range(3)]
    assert [[r.id for r in f.appended.collect()] for f in found] == [["new"], [], []]
    assert [f.counts.first().missing_keys for f in found] == [2, 1, 1]
