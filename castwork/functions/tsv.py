"""Tokenising tab-separated text held in a column.

These expressions read the dialect the run files are written in: tab
separator, records ending in LF or CRLF, a field in double quotes may hold
tabs, line breaks and doubled quotes. Line ends are normalised to LF first,
so a CRLF inside a quoted field reads as LF; a lone CR is kept. Parsing follows the lenient
rules of Python's ``csv`` reader: an unterminated quoted field runs to the
end of the text, text after a closing quote is kept, and a quote inside an
unquoted field is an ordinary character. All matching uses possessive
quantifiers, so it is linear in the text and never backtracks.

Every file is one row, so files parse in parallel across tasks and no
whole landing directory passes through one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field (possibly unterminated, possibly followed by
# more text), an unquoted field, or nothing.
FIELD = r'(?:"(?:[^"]|"")*+(?:"[^\t\n]*+)?|[^\t\n"][^\t\n]*+)?'
# One record: fields joined by tabs, ended by LF or the end of the text.
RECORD = "(" + FIELD + r"(?:\t" + FIELD + r")*+)(?:\n|\z)"
DELIMITED_FIELD = r"\t(" + FIELD + ")"
QUOTED_BODY = r'^"((?:[^"]|"")*+)'
AFTER_QUOTE = r'(?s)^"(?:[^"]|"")*+"(.*)$'
LINE_END = r"\r\n|\r|\n"


def normalise_newlines(text: Column) -> Column:
    """CRLF becomes LF; a lone CR is an ordinary character."""
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def split_records(text: Column) -> Column:
    """The raw records of a whole file, as ``array<string>``.

    The pattern always yields one empty match at the very end of the text,
    which is not a record and is dropped.
    """
    found = F.regexp_extract_all(normalise_newlines(F.coalesce(text, F.lit(""))), F.lit(RECORD), 1)
    return F.slice(found, 1, F.size(found) - 1)


def unquote(field: Column) -> Column:
    """The value of one raw field."""
    inner = F.replace(F.regexp_extract(field, QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'),
                  F.concat(inner, F.regexp_extract(field, AFTER_QUOTE, 1))).otherwise(field)


def split_fields(record: Column) -> Column:
    """The field values of one raw record; a blank record has no fields."""
    raw = F.regexp_extract_all(F.concat(F.lit("\t"), record), F.lit(DELIMITED_FIELD), 1)
    return F.when(record == F.lit(""), F.array().cast("array<string>")) \
        .otherwise(F.transform(raw, unquote))


def split_lines(text: Column) -> Column:
    """Lines of text cut at LF, CR or CRLF with no quoting; the final line
    end adds no line and empty text has none."""
    body = F.regexp_replace(text, r"(?:\r\n|\r|\n)\z", "")
    return F.when(F.coalesce(text, F.lit("")) == F.lit(""), F.array().cast("array<string>")) \
        .otherwise(F.split(body, LINE_END, -1))
