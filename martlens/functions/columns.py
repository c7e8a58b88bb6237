"""Column expressions shared by the batch and streaming jobs.

All of them are built-in Spark expressions and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
# The last millisecond of the year 9999, the end of the date range.
LAST_MILLIS = 253_402_300_799_999
# Length of one arrival batch of the click stream, in microseconds (5 s).
BATCH_MICROS = 5_000_000


def split_ids(col: Column | str) -> Column:
    """Comma list to an array of id tokens: trimmed, empty tokens dropped, repeats kept.

    A NULL list gives an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    tokens = F.transform(F.split(F.coalesce(c, F.lit("")), ","), lambda t: F.trim(t))
    return F.filter(tokens, lambda t: t != F.lit(""))


def listed_ids(col: Column | str) -> Column:
    """Comma list to an array of numbers: tokens that aren't 64-bit integers are dropped, repeats kept."""
    return F.array_compact(F.transform(split_ids(col), lambda t: t.try_cast("long")))


def event_day(millis: Column | str) -> Column:
    """Epoch milliseconds to the UTC calendar day, independent of the session time zone; null past the year 9999."""
    m = F.col(millis) if isinstance(millis, str) else millis
    return F.date_from_unix_date(F.floor(F.when(m <= LAST_MILLIS, m) / F.lit(MILLIS_PER_DAY)).cast("int"))


def arrival_batch(ts: Column | str, batch_micros: int = BATCH_MICROS) -> Column:
    """Arrival batch number: floor(epoch microseconds / batch length), in exact integer steps."""
    t = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(t)
    return ((micros - F.pmod(micros, F.lit(batch_micros))) / F.lit(batch_micros)).cast("long")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MILLIS_PER_DAY * 1000)).cast("int"))


def ranked_json(pairs: Column, id_field: str = "ads_id", count_field: str = "click_count") -> Column:
    """Ranked (id, count) structs to ``[{"7":120},{"3":55}]``: one-key objects, no blanks."""
    return F.to_json(F.transform(pairs, lambda p: F.create_map(p[id_field], p[count_field])))


def normalized_text(col: Column | str) -> Column:
    """Trimmed and lower-cased text, for matching user-typed values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def utc_seconds(text: Column | str) -> Column:
    """Seconds since 1970 of a UTC time written ``yyyy-MM-dd HH:mm:ss``; null if it isn't a real time in that form."""
    t = F.col(text) if isinstance(text, str) else text
    time = F.when(t.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), t).try_cast("timestamp_ntz")
    days = F.unix_date(time.cast("date")).cast("long")
    return days * 86_400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def day_of_seconds(seconds: Column | str) -> Column:
    """The UTC calendar day of seconds since 1970."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / 86_400).cast("int"))
