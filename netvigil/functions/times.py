"""Time parsing and zone-independent time arithmetic.

Everything here gives the same instant whatever the session time zone is:
zoneless text is read as UTC by building the timestamp with an explicit zone,
and hour or day buckets are computed from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from netvigil.functions.text import strip_ws

# ISO 8601: date, 'T' or space, hours and minutes, optional seconds and
# fraction, optional 'Z' or +hh:mm / +hhmm / +hh offset.
ISO_PATTERN = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,9}))?)?"
    r"\s*(Z|z|UTC|[+-]\d{2}(?::?\d{2})?)?$"
)
# Slash dates: a/b/yyyy H:mm[:ss]; read month first, then day first.
SLASH_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})[T ](\d{1,2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,9}))?)?$"


def _seconds(sec: Column, frac: Column) -> Column:
    whole = F.when(sec == "", F.lit("0")).otherwise(sec)
    digits = F.when(frac == "", F.lit("0")).otherwise(F.substring(frac, 1, 6))
    return F.concat(whole, F.lit("."), digits).cast("decimal(16,6)")


def _zone(z: Column) -> Column:
    """Offset text as a zone id accepted by make_timestamp."""
    z = F.upper(z)
    hh_mm = F.regexp_replace(z, r"^([+-]\d{2})(\d{2})$", "$1:$2")
    return (
        F.when((z == "") | (z == "Z") | (z == "UTC"), F.lit("UTC"))
        .when(z.rlike(r"^[+-]\d{2}$"), F.concat(z, F.lit(":00")))
        .otherwise(hh_mm)
    )


def parse_free_time(text: Column) -> Column:
    """Parse ISO 8601, then month/day/year, then day/month/year text to a timestamp.

    A time without an offset is UTC; one with an offset is converted to UTC.
    Text without a date part or that matches none of the forms gives null.
    """
    s = strip_ws(text)

    def g(p: str, i: int) -> Column:
        return F.regexp_extract(s, p, i)

    iso = F.try_make_timestamp(
        g(ISO_PATTERN, 1).try_cast("int"),
        g(ISO_PATTERN, 2).try_cast("int"),
        g(ISO_PATTERN, 3).try_cast("int"),
        g(ISO_PATTERN, 4).try_cast("int"),
        g(ISO_PATTERN, 5).try_cast("int"),
        _seconds(g(ISO_PATTERN, 6), g(ISO_PATTERN, 7)),
        _zone(g(ISO_PATTERN, 8)),
    )
    a = g(SLASH_PATTERN, 1).try_cast("int")
    b = g(SLASH_PATTERN, 2).try_cast("int")
    y = g(SLASH_PATTERN, 3).try_cast("int")
    hh = g(SLASH_PATTERN, 4).try_cast("int")
    mi = g(SLASH_PATTERN, 5).try_cast("int")
    sec = _seconds(g(SLASH_PATTERN, 6), g(SLASH_PATTERN, 7))
    month_first = F.try_make_timestamp(y, a, b, hh, mi, sec, F.lit("UTC"))
    day_first = F.try_make_timestamp(y, b, a, hh, mi, sec, F.lit("UTC"))
    return (
        F.when(s.rlike(ISO_PATTERN), iso)
        .when(s.rlike(SLASH_PATTERN), F.coalesce(month_first, day_first))
    )


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp (truncated toward negative infinity)."""
    return F.floor(F.unix_micros(ts) / F.lit(1000)).cast("long")


def ms_to_timestamp(ms: Column) -> Column:
    return F.timestamp_millis(ms.cast("long"))


def hour_start(ts: Column) -> Column:
    """The UTC hour containing ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of ``ts`` as a date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds (truncated)."""
    return F.unix_seconds(ts)


def iso_utc(ts: Column) -> Column:
    """ISO 8601 text of an instant in UTC with microseconds, e.g. 2026-03-02T07:35:10.000000+00:00.

    Built from epoch arithmetic so the text does not depend on the session zone.
    """
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000))
    day = F.floor(secs / F.lit(86400))
    tod = secs - day * F.lit(86400)
    frac = micros - secs * F.lit(1_000_000)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"),
        two(F.floor(tod / 3600)),
        F.lit(":"),
        two(F.floor((tod % 3600) / 60)),
        F.lit(":"),
        two(tod % 60),
        F.lit("."),
        F.lpad(frac.cast("string"), 6, "0"),
        F.lit("+00:00"),
    )
