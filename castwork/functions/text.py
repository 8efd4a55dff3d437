"""Formatting and text-normalising column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAPTURE_FORMAT = "yyyy-MM-dd HH:mm:ss"
RUN_ID_FORMAT = "yyyyMMddHHmmss"
# A capture time written exactly as yyyy-MM-dd HH:mm:ss.
CAPTURE_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def capture_time(ts: Column) -> Column:
    """A timestamp as capture-time text, fraction of a second dropped."""
    return F.date_format(ts, CAPTURE_FORMAT)


def run_id(ts: Column) -> Column:
    """A run's start time as its identifier."""
    return F.date_format(ts, RUN_ID_FORMAT)


def bool_to_text(c: Column) -> Column:
    """Boolean as ``True`` / ``False``; NULL stays NULL."""
    return F.initcap(c.cast("string"))


def int_to_text(c: Column) -> Column:
    """An integer of any size as decimal text."""
    return c.cast("string")


def blank(c: Column) -> Column:
    """NULL as empty text: stored layouts cannot tell them apart."""
    return F.coalesce(c.cast("string"), F.lit(""))


def parse_capture_time(text: Column) -> Column:
    """The timestamp of text that is exactly a valid capture time, else NULL."""
    return F.when(text.rlike(CAPTURE_PATTERN),
                  F.try_to_timestamp(text, F.lit(CAPTURE_FORMAT)).cast("timestamp_ntz"))


def capture_date(text: Column) -> Column:
    """The date of text that is exactly a valid capture time, else NULL."""
    return F.to_date(parse_capture_time(text))


def form_encode(text: Column) -> Column:
    """Form encoding of UTF-8 text: letters, digits and ``.-*_`` kept, space
    as ``+``, every other byte ``%XX`` with upper-case hex."""
    return F.url_encode(text)


EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a wall-clock timestamp, exact and
    independent of the session time zone."""
    delta = (ts.cast("timestamp_ntz") - F.expr(EPOCH_NTZ)).cast("interval second")
    return (delta.cast("decimal(24,6)") * F.lit(1000000)).cast("bigint")


def from_micros(us: Column) -> Column:
    """The wall-clock timestamp that many microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", us, F.expr(EPOCH_NTZ))
