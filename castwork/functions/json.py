"""Decoding of landed API responses.

Bodies are decoded with explicit schemas in PERMISSIVE mode, and a body that
is not valid JSON fills the corrupt-record column instead of failing the job.
Whether it is valid is judged apart from the schema: a valid body with other
fields or types than expected counts as one without them. The ``data``
array is decoded as raw JSON text per element, and each element is decoded
on its own, so a record with a wrongly typed field is rejected alone while
the rest of its page still flows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..schemas import CORRUPT, LISTING_RECORD, USER_RECORD

PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, schema: StructType) -> Column:
    """Decode JSON text into a struct carrying a ``_corrupt`` field."""
    return F.from_json(text, schema, PERMISSIVE)


def _with_mark(text: Column, schema: str) -> tuple[Column, Column]:
    """The text and a mark decoded as one array, and the mark that must come second.

    The parser stops after the first value it meets; text left over hides the mark or makes
    the array invalid. Names may repeat within an object, as JSON allows."""
    mark = F.xxhash64(text)
    tail = F.concat(F.lit('{"mark":'), mark.cast("string"), F.lit("}")) if "mark" in schema else mark.cast("string")
    return F.from_json(F.concat(F.lit("["), text, F.lit(","), tail, F.lit("]")), schema, STRICT), mark


def well_formed(text: Column) -> Column:
    """True when the whole text is one valid JSON value."""
    whole, mark = _with_mark(text, "array<string>")
    return F.coalesce(F.get(whole, 1) == mark.cast("string"), F.lit(False))


def parse_envelope(body: Column) -> Column:
    """A response body as ``struct<data: array<string>, pagination, _corrupt>``.

    ``_corrupt`` is set only when the body is not valid JSON. ``data`` is NULL
    when it is no array, and so is all of a valid body that is no object. One pass
    decodes and validates objects; only other bodies are looked at again."""
    whole, mark = _with_mark(body, "array<struct<data: array<string>, pagination: struct<cursor: string>, mark: bigint>>")

    def judged(found: Column) -> Column:
        bad = F.when(F.get(found, 1)["mark"] == mark, F.lit(None)).when(~well_formed(body), F.coalesce(body, F.lit("")))
        first = F.get(found, 0)
        return F.struct(first["data"].alias("data"), first["pagination"].alias("pagination"), bad.alias(CORRUPT))
    return F.get(F.transform(F.array(whole), judged), 0)


def _with_integer(record: Column, schema: StructType, field: str) -> Column:
    """A record whose ``field`` is an integer of any size, as text.

    Integers beyond 64 bits don't fit the schema; only then is the record read again with the
    field as text, which counts if it stands there without quotes."""
    wide = StructType([StructField(f.name, StringType()) if f.name == field else f for f in schema])

    def judged(found: Column) -> Column:
        again = parse_json(record, wide)
        bare = F.concat(F.lit(rf'"{field}"\s*:\s*'), again[field], F.lit(r"\s*[,}]"))
        exact = again[CORRUPT].isNull() & again[field].rlike("^-?[0-9]+$") & F.regexp_like(record, bare)
        text = found.withField(field, found[field].cast("string"))
        return F.when(found[CORRUPT].isNull(), text).when(exact, again).otherwise(text)
    return F.get(F.transform(F.array(parse_json(record, schema)), judged), 0)


def parse_listing_record(record: Column) -> Column:
    """One listing record; ``_corrupt`` is set when a typed field has the wrong JSON type."""
    return _with_integer(record, LISTING_RECORD, "viewer_count")


def parse_user_record(record: Column) -> Column:
    """One user-lookup record; ``_corrupt`` is set when view_count is not an integer."""
    return _with_integer(record, USER_RECORD, "view_count")


def is_valid(envelope: Column) -> Column:
    """True when the body was valid JSON."""
    return envelope.isNotNull() & envelope[CORRUPT].isNull()


def next_cursor(envelope: Column) -> Column:
    """The cursor naming the next page; NULL marks the last page of a run."""
    return envelope["pagination"]["cursor"]


def has_cursor(envelope: Column) -> Column:
    """True when the page names a next page."""
    cursor = next_cursor(envelope)
    return cursor.isNotNull() & (cursor != F.lit(""))


def first_record(envelope: Column) -> Column:
    """The first element of ``data`` as raw JSON, or NULL when there is none."""
    return F.get(envelope["data"], 0)
