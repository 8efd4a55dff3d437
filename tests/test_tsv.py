import csv
import glob
import io
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castwork.functions import tsv as T
from castwork.schemas import USER_COLUMNS, USER_SCHEMA, text_schema
from castwork.sources.tsv import read_tsv, write_tsv

EDGE_VALUES = [
    "tab\there", "line\nbreak", 'say "hi"', "  padded  ", "trailing\\", "\\N", "",
    "漢字 and emoji 🎮", '"starts with quote', "ends with quote\"", "crlf\r\ninside", "\t", "\n",
]


def python_records(text):
    # Python's reader ends a record at a lone CR; here it is part of the text.
    text = text.replace("\r\n", "\n").replace("\r", "\0")
    return [[v.replace("\0", "\r") for v in r] for r in csv.reader(io.StringIO(text, newline=""), delimiter="\t")]


def tokenise(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    out = df.select(F.transform(T.split_records(F.col("c")), T.split_fields).alias("r")).collect()
    return [[list(x) for x in row.r] for row in out]


def test_tokeniser_reads_the_edge_cases_like_python_csv(spark):
    samples = [
        "", "h\n", "h", "h\r\n\r\n", 'a\t"b\tc"\td\r\n', '"x""y"\t""\r\n', '"unterminated\nto end',
        '"closed"junk\tnext\n', 'mid"quote\tz\n', "a\t\tb\n", "\tlead\n", 'q"\t"a\r\nb"\n',
    ]
    assert tokenise(spark, samples) == [python_records(s) for s in samples]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=['a', '"', "\t", "\n", "\r", " ", "é", "\\"], max_size=30), min_size=1, max_size=8))
def test_tokeniser_agrees_with_python_csv(spark, texts):
    assert tokenise(spark, texts) == [python_records(t) for t in texts]


def test_written_files_read_back_exactly_by_python_csv(spark, tmp):
    # Values made up for the test, covering every character that needs quoting.
    rows = [(str(i), v, "x") for i, v in enumerate(EDGE_VALUES)]
    df = spark.createDataFrame(rows, "id string, v string, w string")
    path = os.path.join(tmp, "out")
    write_tsv(df.coalesce(1), path, header=True)
    parts = glob.glob(os.path.join(path, "*.tsv"))
    assert len(parts) == 1
    with open(parts[0], newline="", encoding="utf-8") as f:
        back = list(csv.reader(f, delimiter="\t"))
    assert back[0] == ["id", "v", "w"]
    assert sorted(tuple(r) for r in back[1:]) == sorted(rows)
    again = read_tsv(spark, path, text_schema(["id", "v", "w"]), header=True)
    assert sorted(tuple(r) for r in again.collect()) == sorted(rows)


def test_files_written_by_python_csv_read_back_exactly(spark, tmp):
    rows = [[str(i), v] for i, v in enumerate(EDGE_VALUES)]
    os.makedirs(os.path.join(tmp, "in"))
    with open(os.path.join(tmp, "in", "u.tsv"), "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, delimiter="\t")
        w.writerow(["id", "v"])
        w.writerows(rows)
    back = read_tsv(spark, os.path.join(tmp, "in"), text_schema(["id", "v"]), header=True, line_sep=None)
    exp = sorted((r[0], r[1].replace("\r\n", "\n")) for r in rows)
    assert sorted(tuple(r) for r in back.collect()) == exp


def test_headerless_file_keeps_its_first_row(spark, tmp):
    df = spark.createDataFrame([("first", "1")], "a string, b string")
    write_tsv(df, os.path.join(tmp, "h"), header=False)
    back = read_tsv(spark, os.path.join(tmp, "h"), text_schema(["a", "b"]), header=False)
    assert [tuple(r) for r in back.collect()] == [("first", "1")]


def test_missing_or_empty_paths_read_as_empty(spark, tmp):
    missing = os.path.join(tmp, "nope")
    assert read_tsv(spark, missing, USER_SCHEMA, missing_ok=True).count() == 0
    assert not os.path.exists(missing)
    os.makedirs(os.path.join(tmp, "empty"))
    open(os.path.join(tmp, "empty", "zero.tsv"), "w").close()
    assert read_tsv(spark, os.path.join(tmp, "empty"), USER_SCHEMA).count() == 0


def test_user_dimension_round_trip(spark, sf001, tmp):
    users = spark.read.parquet(f"{sf001}/user_profiles.parquet").select(*USER_COLUMNS)
    write_tsv(users, os.path.join(tmp, "users"), header=True)
    back = read_tsv(spark, os.path.join(tmp, "users"), USER_SCHEMA, header=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, users.collect()))


def test_raw_lines_split_like_a_text_table(spark):
    df = spark.createDataFrame([("a\r\nb\rc\nd\n",), ("",), ("x",), ("\n",)], "c string")
    got = [list(r[0]) for r in df.select(T.split_lines(F.col("c"))).collect()]
    assert got == [["a", "b", "c", "d"], [], ["x"], [""]]


def test_headerless_text_keeps_every_line_break(spark, tmp):
    rows = [(str(i), v) for i, v in enumerate(["first\r\nbreak", "cr\ronly", "lf\nonly", "plain", "ends\r"])]
    write_tsv(spark.createDataFrame(rows, "id string, v string").coalesce(1), os.path.join(tmp, "b"), header=False)
    back = read_tsv(spark, os.path.join(tmp, "b"), text_schema(["id", "v"]), header=False)
    assert sorted(map(tuple, back.collect())) == rows


def test_each_file_ends_records_as_its_header_does(spark, tmp):
    os.makedirs(f"{tmp}/in")
    for name, end in (("a", "\r\n"), ("b", "\n")):
        with open(f"{tmp}/in/{name}.tsv", "w", newline="", encoding="utf-8") as f:
            f.write(f'id\tv{end}{name}\t"one\ntwo"{end}{name}\tlast{end}')
    got = sorted(tuple(r) for r in read_tsv(spark, f"{tmp}/in", text_schema(["id", "v"])).collect())
    assert got == [("a", "last"), ("a", "one\ntwo"), ("b", "last"), ("b", "one\ntwo")]
