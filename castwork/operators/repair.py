"""Rebuilding snapshot records from staging rows damaged by an unquoted
tab-split load of quoted run files.

Three kinds of damage are recognised, each from the row alone:

- a title that was quoted in the file keeps its quotes, doubled inside
  (``"a ""b"" c"``): it is unquoted;
- a title holding a tab was split at it, shifting every later column right
  and dropping the last ones: the title's pieces are joined back with tabs and
  the columns shifted back; what the load dropped stays ''.
- a title holding a line break was split into two rows: the first ends in
  the open title followed by NULLs, the second starts with the rest of the
  title followed by the remaining fields. A first half is paired with the
  second half in the next row of the same file, if its thumbnail names the same
  broadcaster login. Halves without such a neighbour, or whose place isn't
  known, are paired when their login has exactly one of each left. Other halves
  are passed through unchanged and marked ``unpaired``.

Output: the 14 columns plus ``repair`` (``intact``, ``unquoted``,
``shifted``, ``joined``, ``unpaired``).

Where staging keeps each row's file and line number, ``rebuild_records`` needs no such
guesses: it puts the lines of a record back together and reads them with quoting.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions import tsv as T
from ..functions.text import CAPTURE_PATTERN
from ..schemas import SNAPSHOT_COLUMNS
from .staging import without_header_rows

TITLE = SNAPSHOT_COLUMNS.index("StreamerTitle")
# Possessive, so that long titles take no stack.
CLOSED = r'^"(?:[^"]++|"")*+"\z'
OPEN = r'^"(?:[^"]++|"")*+\z'
TAIL = r'^(?:[^"]++|"")*+"\z'
LOGIN_IN_THUMBNAIL = r"live_user_([^/]+?)-\{width\}"


def _unquote(c: Column) -> Column:
    inner = F.regexp_extract(c, r'(?s)^"(.*)"$', 1)
    return F.replace(inner, F.lit('""'), F.lit('"'))


def _columns(df: DataFrame) -> list:
    return [F.col(c) for c in SNAPSHOT_COLUMNS]


def _shift(cols: list) -> tuple[Column, list]:
    """The number of extra pieces a tab-split title was cut into (0 when
    none) and the repaired columns for that case."""
    after = cols[TITLE + 1:]
    k_expr = F.lit(0)
    # Built from large to small, so the smallest k whose pieces close the quote wins.
    for k in range(len(after), 0, -1):
        joined = F.concat_ws("\t", cols[TITLE], *after[:k])
        k_expr = F.when(joined.rlike(CLOSED) & ~F.coalesce(cols[TITLE].rlike(CLOSED), F.lit(False)),
                        F.lit(k)).otherwise(k_expr)
    repaired = []
    for i, _ in enumerate(SNAPSHOT_COLUMNS):
        if i < TITLE:
            repaired.append(cols[i])
        elif i == TITLE:
            choices = F.lit(None).cast("string")
            for k in range(len(after), 0, -1):
                choices = F.when(F.col("_k") == k, _unquote(F.concat_ws("\t", cols[TITLE], *after[:k]))) \
                    .otherwise(choices)
            repaired.append(choices)
        else:
            choices = F.lit(None).cast("string")
            for k in range(len(after), 0, -1):
                src = i + k
                value = cols[src] if src < len(cols) else F.lit(None).cast("string")
                choices = F.when(F.col("_k") == k, value).otherwise(choices)
            repaired.append(choices)
    return k_expr, repaired


def _pair_halves(halves: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The records joined from halves that are the only first and second one with
    their keys, and the halves that are left."""
    counts = halves.groupBy(*keys).agg(
        F.count_if(F.col("_kind") == "first").alias("_nf"), F.count_if(F.col("_kind") == "second").alias("_ns"))
    counted = halves.join(counts, keys)
    pairable = (F.col("_nf") == 1) & (F.col("_ns") == 1) & (F.col("_login") != "")
    firsts = counted.where(pairable & (F.col("_kind") == "first"))
    seconds = counted.where(pairable & (F.col("_kind") == "second")).select(
        *keys, *[F.col(c).alias(f"_s{i}") for i, c in enumerate(SNAPSHOT_COLUMNS)])
    title = _unquote(F.concat(F.col("StreamerTitle"), F.lit("\n"), F.col("_s0")))
    joined = firsts.join(seconds, keys).select(
        *SNAPSHOT_COLUMNS[:TITLE], title.alias("StreamerTitle"),
        *[F.col(f"_s{i}").alias(SNAPSHOT_COLUMNS[TITLE + i]) for i in range(1, len(SNAPSHOT_COLUMNS) - TITLE)])
    return joined, counted.where(~pairable).select(halves.columns)


def repair_split_rows(snapshots: DataFrame, file_col: str | None = None, row_col: str | None = None) -> DataFrame:
    """Rebuild the records; ``file_col`` and ``row_col`` name the columns that tell each
    row's file and its number in there, where these are known."""
    rows = without_header_rows(snapshots)
    cols = _columns(rows)
    rest_null = F.lit(True)
    for c in cols[TITLE + 1:]:
        rest_null = rest_null & c.isNull()
    first_half = cols[0].rlike(CAPTURE_PATTERN) & cols[TITLE].rlike(OPEN) & rest_null
    tail_null = F.lit(True)
    for c in cols[8:]:
        tail_null = tail_null & c.isNull()
    second_half = ~cols[0].rlike(CAPTURE_PATTERN) & cols[0].rlike(TAIL) & cols[7].isNotNull() & tail_null
    k_expr, shifted = _shift(cols)
    kind = F.when(first_half, F.lit("first")).when(second_half, F.lit("second")) \
        .when(cols[TITLE].rlike(CLOSED), F.lit("unquoted")).otherwise(F.lit("other"))
    # Every output branch reads the tagged rows once from here.
    tagged = rows.withColumn("_kind", kind).withColumn("_k", F.when(F.col("_kind") == "other", k_expr)) \
        .persist(StorageLevel.MEMORY_AND_DISK)

    def blanked(cs):
        return [F.coalesce(c, F.lit("")).alias(n) for c, n in zip(cs, SNAPSHOT_COLUMNS)]

    # Rows repaired on their own: one projection choosing per row.
    single = tagged.where(~F.col("_kind").isin("first", "second"))
    unq = [_unquote(c) if i == TITLE else c for i, c in enumerate(_columns(single))]
    is_unquoted = F.col("_kind") == "unquoted"
    is_shifted = (F.col("_kind") == "other") & (F.col("_k") > 0)
    chosen = [F.when(is_unquoted, u).when(is_shifted, sh).otherwise(c)
              for u, sh, c in zip(unq, shifted, _columns(single))]
    repair = F.when(is_unquoted, F.lit("unquoted")).when(is_shifted, F.lit("shifted")).otherwise(F.lit("intact"))
    rows_fixed = single.select(*blanked(chosen), repair.alias("repair"))

    halves = tagged.where(F.col("_kind").isin("first", "second")).select(
        "*", F.when(F.col("_kind") == "first", F.coalesce("StreamerLoginName", F.lit("")))
        .otherwise(F.regexp_extract(F.col(SNAPSHOT_COLUMNS[6]), LOGIN_IN_THUMBNAIL, 1)).alias("_login"))
    joined = []
    if file_col and row_col:
        # Both halves of a record count from the row of the first.
        halves = halves.withColumn("_at", F.col(row_col) - (F.col("_kind") == "second").cast("int"))
        neighbours, halves = _pair_halves(halves, [file_col, "_at", "_login"])
        joined.append(neighbours)
    others, left = _pair_halves(halves, ["_login"])
    for found in [*joined, others]:
        rows_fixed = rows_fixed.unionByName(found.select(*blanked(_columns(found)), F.lit("joined").alias("repair")))
    return rows_fixed.unionByName(left.select(*blanked(_columns(left)), F.lit("unpaired").alias("repair")))


def rebuild_records(lines: DataFrame, file_col: str = "path", line_col: str = "line_no") -> DataFrame:
    """The records of tab-split run files whose lines kept their place.

    A line that starts with a capture time starts a record; lines up to the next
    such line continue it. Each record's text is put together again and read with
    quoting. Returns the record's file and first line, the 14 columns, and ``repair``:
    ``intact``, ``reread`` (quotes or tabs in one line), ``joined`` (several lines),
    ``cut`` (fields are missing at the end, because the load dropped them or the file
    ends early; they are '') or ``unpaired`` (lines without a start). Lines stored twice
    count once. A break inside a title reads as LF, whichever it was.

    Only continuing lines, which are few, are put in order within their file.
    """
    cells = _columns(lines)
    filled = F.greatest(*(F.when(c.isNotNull(), i).otherwise(0) for i, c in enumerate(cells, 1)))
    text = F.concat_ws("\t", F.transform(F.slice(F.array(*cells), F.lit(1), filled), lambda c: F.coalesce(c, F.lit("\\N"))))
    is_header = F.coalesce((cells[0] == "Timestamp") & (cells[1] == "StreamID"), F.lit(False))
    placed = lines.dropDuplicates([file_col, line_col]).select(
        F.col(file_col).alias("file"), F.col(line_col).alias("line"), text.alias("text"),
        is_header.alias("header"), F.coalesce(is_header | cells[0].rlike(CAPTURE_PATTERN), F.lit(False)).alias("starts"))
    run = F.col("line") - F.row_number().over(Window.partitionBy("file").orderBy("line"))
    tails = placed.where(~F.col("starts")).withColumn("run", run).groupBy("file", "run").agg(
        (F.min("line") - 1).alias("line"), F.array_sort(F.collect_list(F.struct("line", "text"))).alias("tail"))
    tails = tails.select("file", "line", F.concat_ws("\n", F.col("tail.text")).alias("tail"))
    fields = placed.where("starts AND NOT header").join(tails, ["file", "line"], "full").withColumn(
        "fields", T.split_fields(F.concat_ws("\n", "text", "tail")))
    repair = F.when(F.col("text").isNull(), "unpaired").when(F.size("fields") < len(SNAPSHOT_COLUMNS), "cut") \
        .when(F.col("tail").isNotNull(), "joined").when(F.array_join("fields", "\t") != F.col("text"), "reread").otherwise("intact")
    return fields.select(
        F.col("file").alias(file_col), (F.col("line") + F.when(F.col("text").isNull(), 1).otherwise(0)).alias(line_col),
        *(F.coalesce(F.get("fields", F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(SNAPSHOT_COLUMNS)), repair.alias("repair"))
