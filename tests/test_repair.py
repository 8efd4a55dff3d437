import collections

from pyspark.sql import functions as F

from castwork.operators import staging as G
from castwork.operators.repair import rebuild_records, repair_split_rows
from castwork.plans.staging import split_row_repair
from castwork.schemas import SNAPSHOT_COLUMNS

from .test_staging import landing, record, run_file


def test_repair_restores_what_a_tab_split_load_broke(spark):
    # Titles made up for the test: a quoted one, one with a tab, one with a line break.
    recs = [record(1, 'say "hi"'), record(2, "a\tb"), record(3, "first\nsecond"), record(4, "plain")]
    for i, r in enumerate(recs):
        r[3] = f"login{i}"
        r[12] = f"https://x.invalid/previews/live_user_login{i}-{{width}}x{{height}}.jpg"
    files = landing(spark, [("landing/stream_a.tsv", run_file(recs, crlf=False))])
    raw = G.raw_delimited(files).drop("path")
    fixed = repair_split_rows(raw)
    got = {r.StreamID: r for r in fixed.collect()}
    assert {k: v.repair for k, v in got.items()} == {"s1": "unquoted", "s2": "shifted", "s3": "joined", "s4": "intact"}
    proper = {r.StreamID: r for r in G.staged_rows(G.landing_records(files)).collect()}
    for sid in ["s1", "s3", "s4"]:
        assert [got[sid][c] for c in SNAPSHOT_COLUMNS] == [proper[sid][c] for c in SNAPSHOT_COLUMNS]
    # The load dropped the field pushed past the last column; everything else is back.
    assert [got["s2"][c] for c in SNAPSHOT_COLUMNS[:-1]] == [proper["s2"][c] for c in SNAPSHOT_COLUMNS[:-1]]
    assert got["s2"].ViewerCount == ""


def test_ambiguous_halves_are_kept_and_marked(spark):
    recs = [record(1, "x\ny"), record(2, "p\nq")]
    for r in recs:
        r[3] = "same"
        r[12] = "https://x.invalid/previews/live_user_same-{width}x{height}.jpg"
    files = landing(spark, [("landing/stream_a.tsv", run_file(recs, crlf=False))])
    fixed = repair_split_rows(G.raw_delimited(files).drop("path"))
    assert collections.Counter(r.repair for r in fixed.collect()) == {"unpaired": 4}


def test_neighbouring_halves_are_joined_though_their_login_recurs(spark, tmp):
    # Titles made up for the test. The last title's halves stand apart and are joined by their login.
    recs = [record(i, title) for i, title in enumerate(["x\ny", "p\nq", "plain", "u\nv", "far\napart"])]
    for r, login in zip(recs, ["same", "same", "same", "same", "other"]):
        r[3], r[12] = login, f"https://x.invalid/previews/live_user_{login}-{{width}}x{{height}}.jpg"
    files = landing(spark, [("landing/stream_a.tsv", run_file(recs, crlf=False))])
    rows = G.raw_delimited(files).drop("path").collect()
    far = next(i for i, r in enumerate(rows) if r.StreamerTitle == '"far')
    rows.insert(0, rows.pop(far))
    spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in SNAPSHOT_COLUMNS)).coalesce(1).write.parquet(f"{tmp}/stream_snapshots.parquet")
    got = {r.StreamerTitle: r for r in split_row_repair(spark, tmp).collect()}
    assert {t: r.repair for t, r in got.items()} == {"x\ny": "joined", "p\nq": "joined", "plain": "intact", "u\nv": "joined", "far\napart": "joined"}
    assert all([got[r[6]][c] for c in SNAPSHOT_COLUMNS] == r for r in recs)


def test_every_split_record_is_joined_as_the_table_grows(spark, data_root):
    kinds = collections.Counter(r.repair for r in split_row_repair(spark, f"{data_root}/sf0.1").select("repair").collect())
    assert (kinds["joined"], kinds["unpaired"]) == (514, 1)


def test_staging_rows_all_accounted_for(spark, sf01):
    snaps = spark.read.parquet(f"{sf01}/stream_snapshots.parquet")
    fixed = repair_split_rows(snaps)
    kinds = collections.Counter(r.repair for r in fixed.select("repair").collect())
    headers = snaps.where(F.col("Timestamp") == "Timestamp").where(F.col("StreamID") == "StreamID").count()
    assert sum(kinds.values()) + kinds["joined"] == snaps.count() - headers


def test_long_titles_and_missing_logins_are_kept(spark):
    # Made-up rows: a 100,000-character quoted title, and a first half without a login.
    blank = dict.fromkeys(SNAPSHOT_COLUMNS)
    rows = [blank | {"Timestamp": "2026-03-02 10:00:00", "StreamerTitle": '"' + 'a""b' * 25000 + '"', "GameID": "g"},
            blank | {"Timestamp": "2026-03-02 10:00:00", "StreamerTitle": '"open'}]
    df = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"`{c}` string" for c in SNAPSHOT_COLUMNS))
    got = {r.repair: r for r in repair_split_rows(df).collect()}
    assert set(got) == {"unquoted", "unpaired"} and got["unquoted"].StreamerTitle == 'a"b' * 25000


def test_lines_with_their_place_give_back_every_record(spark):
    # Titles made up for the test. All records share a login, which placed lines don't need.
    titles = ["plain", 'say "hi"', "a\tb", "one\ntwo", "one\n\nthree\tx", '"q"\n"r"', "a" * 50000 + '"\n' + "b" * 50000, "last"]
    recs = [record(i, title) for i, title in enumerate(titles)]
    lines = []
    for name in ("landing/stream_a.tsv", "landing/stream_b.tsv"):
        for no, line in enumerate(run_file(recs, crlf=False).removesuffix("\n").split("\n"), 1):
            cells = [None if c == "\\N" else c for c in line.split("\t")][:14]
            lines.append((name, no, *cells, *[None] * (14 - len(cells))))
    lines += [lines[3], ("landing/stream_c.tsv", 5, "lost half", *[None] * 13)]
    df = spark.createDataFrame(lines, "path string, line_no long, " + ", ".join(f"`{c}` string" for c in SNAPSHOT_COLUMNS))
    out = rebuild_records(df.repartition(5)).collect()
    for name in ("landing/stream_a.tsv", "landing/stream_b.tsv"):
        got = sorted((r for r in out if r.path == name), key=lambda r: r.line_no)
        assert [r.StreamerTitle for r in got] == titles
        assert [r.repair for r in got] == ["intact", "reread", "cut", "joined", "joined", "joined", "joined", "intact"]
        # The load dropped the field that a tab in the title pushed past the last column.
        assert all([r[c] for c in SNAPSHOT_COLUMNS[:13]] == rec[:13] for r, rec in zip(got, recs))
    assert [(r.line_no, r.Timestamp, r.repair) for r in out if r.path == "landing/stream_c.tsv"] == [(5, "lost half", "unpaired")]


def test_every_staged_line_belongs_to_one_record(spark, sf01):
    lines = spark.read.parquet(f"{sf01}/staged_lines.parquet")
    out = rebuild_records(lines)
    starts = lines.where(F.col("Timestamp").rlike("^[0-9]{4}-")).select("path", "line_no").distinct()
    assert out.where("repair != 'unpaired'").count() == starts.count()
    assert out.where("repair = 'unpaired'").count() == 0 and out.where("repair = 'joined'").count() > 0
