"""Event-time parsing for the date texts the feeds produce.

Accepted formats, all read as UTC whatever the session time zone:

* canonical ``yyyy-MM-dd HH:mm:ss``
* ISO ``yyyy-MM-ddTHH:mm:ssZ`` with optional fractional seconds (cut to micros)
* long form ``<English weekday> d <English month name> yyyy - HH:mm``

Impossible dates (31 February) and surrounding white space give null, never
an error: each format is guarded by a shape check and parsed with
``try_to_timestamp`` under Spark's strict resolver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CANONICAL_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Shapes of the three accepted date texts.
CANONICAL_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"
# English weekday and month names.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December")
LONG_SHAPE = (r"^(" + "|".join(WEEKDAYS) + r") (\d{1,2} (" + "|".join(MONTHS)
              + r") \d{4} - \d{2}:\d{2})\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_canonical(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as UTC, else null."""
    s = _col(c)
    return F.when(s.rlike(CANONICAL_SHAPE),
                  F.try_to_timestamp(F.concat(s, F.lit("+00:00")),
                                     F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def parse_iso_z(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.f]Z`` as UTC, else null."""
    s = _col(c)
    micros = F.regexp_replace(s, r"(\.\d{6})\d+", "$1")
    return F.when(s.rlike(ISO_SHAPE),
                  F.try_to_timestamp(micros, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X")))


def parse_long_form(c: Column | str) -> Column:
    """``Monday 4 March 2024 - 09:05`` as UTC, else null. The weekday is not
    checked against the date."""
    s = _col(c)
    rest = F.regexp_extract(s, LONG_SHAPE, 2)
    return F.when(s.rlike(LONG_SHAPE),
                  F.try_to_timestamp(F.concat(rest, F.lit(" +0000")),
                                     F.lit("d MMMM yyyy - HH:mm Z")))


def _zoned(parts: list[Column], zone: str) -> Column:
    year, month, day, hour, minute, second = parts
    return F.try_make_timestamp(year.cast("int"), month.cast("int"), day.cast("int"),
                                hour.cast("int"), minute.cast("int"),
                                second.cast("decimal(8,6)"), F.lit(zone))


# Seconds restricted to 00-59 so that a zoned parse is as strict as the UTC one.
_CANONICAL_FIELDS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z"


def _month_number() -> Column:
    return F.create_map(*[x for i, m in enumerate(MONTHS, 1) for x in (F.lit(m), F.lit(i))])


def parse_canonical_in(c: Column | str, zone: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as wall-clock time in ``zone``, else null."""
    s = _col(c)
    parts = [F.regexp_extract(s, _CANONICAL_FIELDS, i) for i in range(1, 7)]
    return F.when(s.rlike(_CANONICAL_FIELDS), _zoned(parts, zone))


def parse_long_form_in(c: Column | str, zone: str) -> Column:
    """``Monday 4 March 2024 - 09:05`` read as wall-clock time in ``zone``, else null."""
    s = _col(c)
    rest = F.regexp_extract(s, LONG_SHAPE, 2)
    fields = r"^(\d{1,2}) (\w+) (\d{4}) - (\d{2}):(\d{2})$"
    day, month, year, hour, minute = [F.regexp_extract(rest, fields, i) for i in range(1, 6)]
    parts = [year, _month_number()[month], day, hour, minute, F.lit(0)]
    return F.when(s.rlike(LONG_SHAPE), _zoned(parts, zone))


def parse_event_time(c: Column | str, zone: str = "UTC") -> Column:
    """Any accepted date text as a timestamp; null when none matches.

    Texts without a zone (canonical and long form) are read in ``zone``, UTC by
    default; ISO texts carry their own ``Z``. The result does not depend on the
    session time zone.
    """
    if zone == "UTC":
        return F.coalesce(parse_canonical(c), parse_iso_z(c), parse_long_form(c))
    return F.coalesce(parse_canonical_in(c, zone), parse_iso_z(c), parse_long_form_in(c, zone))


def format_utc(c: Column | str) -> Column:
    """A timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, fractions dropped."""
    return F.date_format(F.to_utc_timestamp(_col(c), F.current_timezone()), CANONICAL_FORMAT)


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def utc_trunc(unit: str, c: Column | str) -> Column:
    """Truncate a timestamp to ``unit`` on the UTC clock."""
    local = F.date_trunc(unit, F.to_utc_timestamp(_col(c), F.current_timezone()))
    return F.from_utc_timestamp(local, F.current_timezone())
