import csv
import datetime as dt
import io
import os

from castwork.operators import staging as G
from castwork.plans import sql
from castwork.plans import staging as plans
from castwork.schemas import LANDING_SCHEMA, SNAPSHOT_COLUMNS

from .helpers import same_bag

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)
HEADER = "\t".join(SNAPSHOT_COLUMNS)


def run_file(rows, crlf=True):
    buf = io.StringIO()
    w = csv.writer(buf, delimiter="\t", lineterminator="\r\n" if crlf else "\n")
    w.writerow(SNAPSHOT_COLUMNS)
    w.writerows(rows)
    return buf.getvalue()


def record(i, title="t"):
    return ["2026-03-02 12:00:00", f"s{i}", f"u{i}", "l", "d", "x", title, "g", "G", "live", "en",
            "False", "th", str(i)]


def landing(spark, files):
    return spark.createDataFrame([(p, T0, c) for p, c in files], LANDING_SCHEMA)


def test_records_rejects_and_non_run_files(spark):
    # Titles made up for the test, holding the characters that need quoting.
    good = run_file([record(1, 'tab\tand "quote"'), record(2, "line\r\nbreak"), record(3, "\\N")])
    cut = good + '2026-03-02 12:00:00\ts9\t"unterminated\tstill title\n'
    files = landing(spark, [("landing/stream_a.tsv", good), ("landing/stream_b.tsv", cut),
                            ("landing/stream_c.tsv", ""), ("landing/stream_d.tsv", HEADER + "\r\n"),
                            ("landing/.stream_a.tsv.crc", "crc"), ("landing/stream_a.tsv._COPYING_", good),
                            ("landing/notes_1.txt", "hello")])
    rows = G.staged_rows(G.landing_records(files)).collect()
    assert len(rows) == 6
    titles = sorted(r.StreamerTitle for r in rows if r.path == "landing/stream_a.tsv")
    assert titles == sorted(['tab\tand "quote"', "line\nbreak", "\\N"])
    rej = [(r.path, r.record_no, r.fields) for r in G.record_rejects(G.landing_records(files)).collect()]
    assert rej == [("landing/stream_b.tsv", 4, 3)]
    report = {r.path: (r.loaded, r.rejected) for r in G.load_report(files).collect()}
    assert report == {"landing/stream_a.tsv": (3, 0), "landing/stream_b.tsv": (3, 1),
                      "landing/stream_c.tsv": (0, 0), "landing/stream_d.tsv": (0, 0)}


def test_raw_scan_keeps_header_and_shifts_on_tabs(spark):
    text = run_file([record(1, 'a\tb')], crlf=False)
    rows = G.raw_delimited(landing(spark, [("landing/stream_a.tsv", text)])).collect()
    assert rows[0].Timestamp == "Timestamp"
    assert rows[1].StreamerTitle == '"a' and rows[1].GameID == 'b"'
    nul = G.raw_delimited(landing(spark, [("landing/stream_n.tsv", "x\t\\N\n")])).first()
    assert nul.Timestamp == "x" and nul.StreamID is None and nul.StreamerUserID is None


def test_load_twice_adds_nothing_and_skips_when_empty(spark, tmp):
    loc = os.path.join(tmp, "wh")
    empty = landing(spark, [("landing/notes.txt", "x")])
    assert plans.load_staging(spark, empty, loc, "stg_test").count() == 0
    a = landing(spark, [("landing/stream_a.tsv", run_file([record(1), record(2)]))])
    assert plans.load_staging(spark, a, loc, "stg_test").count() == 2
    assert plans.load_staging(spark, a, loc, "stg_test").count() == 2
    ab = landing(spark, [("landing/stream_a.tsv", run_file([record(1), record(2)])),
                         ("landing/stream_b.tsv", run_file([record(3)]))])
    staged = plans.load_staging(spark, ab, loc, "stg_test")
    assert sorted(r.StreamID for r in staged.collect()) == ["s1", "s2", "s3"]
    assert staged.where("Timestamp = 'Timestamp'").count() == 0


def test_pending_runs_are_files_not_yet_staged(spark):
    files = landing(spark, [("landing/stream_a.tsv", run_file([record(1), record(2)])),
                            ("landing/stream_b.tsv", run_file([record(3)]))])
    staged = spark.createDataFrame([tuple(record(1))], ", ".join(f"`{c}` string" for c in SNAPSHOT_COLUMNS))
    assert [(r.path, r.records) for r in G.pending_files(files, staged).collect()] == [("landing/stream_b.tsv", 1)]


def test_jobs_match_sql_statements(spark, sf01):
    same_bag(plans.landing_inventory(spark, sf01), sf01, sql.load("run_file_sizes"))
    same_bag(plans.staging_preview(spark, sf01), sf01, sql.load("staging_first_rows"))
    same_bag(plans.daily_snapshot_counts(spark, sf01), sf01, sql.load("snapshots_per_day"))
    same_bag(plans.staging_to_parquet(spark, sf01), sf01, sql.load("staging_columnar"))
    same_bag(plans.tsv_roundtrip_snapshots(spark, sf01), sf01, sql.load("staging_text_roundtrip"))
    same_bag(plans.export_user_dimension_tsv(spark, sf01), sf01, sql.load("user_text_roundtrip"))


def test_staging_load_matches_python_csv(spark, sf01):
    files = spark.read.parquet(f"{sf01}/landing_files.parquet")
    exp = []
    for r in files.collect():
        if r.path.endswith(".tsv"):
            recs = list(csv.reader(io.StringIO(r.content.replace("\r\n", "\n"), newline=""), delimiter="\t"))
            exp += [(r.path, *x) for x in recs[1:] if len(x) == 14]
    got = plans.load_staging_table(spark, sf01).collect()
    assert sorted(map(tuple, got)) == sorted(exp)
