"""Reading text the source systems land: run ids, ISO times, numbers.

All functions are native Spark expressions, so they stay inside whole-stage
code generation.  None of them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date or date-time, with an optional zone (Z or +hh:mm / +hhmm).
_ISO_INSTANT = (r"^\d{4}-\d{2}-\d{2}"
                r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?"
                r"(Z|[+-]\d{2}(:?\d{2})?)?$")
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"
_BARE_DATE = r"^\d{4}-\d{2}-\d{2}$"
# Decimal number: sign, digits, optional point, optional exponent.
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Whole number: optional sign and digits only.
_INTEGER_TEXT = r"^[+-]?\d+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_of_path(path) -> Column:
    """Run id of a landed file: the text after ``run=`` up to the next ``/``.

    NULL when the path names no run.
    """
    return F.nullif(F.regexp_extract(_col(path), r"run=([^/]*)", 1), F.lit(""))


def run_time(run) -> Column:
    """A run id ``YYYYMMDDTHHMMSSZ`` read as a UTC instant."""
    r = _col(run)
    text = F.concat(F.substring(r, 1, 4), F.lit("-"), F.substring(r, 5, 2), F.lit("-"),
                    F.substring(r, 7, 2), F.lit("T"), F.substring(r, 10, 2), F.lit(":"),
                    F.substring(r, 12, 2), F.lit(":"), F.substring(r, 14, 2), F.lit("Z"))
    return F.when(r.rlike(r"^\d{8}T\d{6}Z$"), text.try_cast("timestamp"))


# The same reading as one SQL expression over a named column (character
# classes instead of backslash escapes, so no SQL-literal unescaping applies).
_ISO_INSTANT_SQL = (
    "CASE WHEN trim(`{c}`) RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ][0-9]{{2}}:[0-9]{{2}}"
    "(:[0-9]{{2}}([.][0-9]+)?)?)?(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)?$' "
    "THEN try_cast(CASE WHEN {wt} RLIKE '(Z|[+-][0-9]{{2}}(:?[0-9]{{2}})?)$' THEN {wt} "
    "ELSE concat({wt}, 'Z') END AS timestamp) END")
_WITH_TIME_SQL = ("(CASE WHEN trim(`{c}`) RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$' "
                  "THEN concat(trim(`{c}`), 'T00:00:00') ELSE trim(`{c}`) END)")


def iso_instant(text) -> Column:
    """ISO-8601 text as an absolute instant; text without a zone is UTC.

    A bare date is midnight UTC.  Anything that is not ISO-8601 shaped, or
    names an impossible date, gives NULL.
    """
    if isinstance(text, str) and "`" not in text:
        name = text.replace(".", "`.`")
        wt = _WITH_TIME_SQL.format(c=name)
        return F.expr(_ISO_INSTANT_SQL.format(c=name, wt=wt))
    t = F.trim(_col(text))
    with_time = F.when(t.rlike(_BARE_DATE), F.concat(t, F.lit("T00:00:00"))).otherwise(t)
    zoned = F.when(with_time.rlike(_HAS_ZONE), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    return F.when(t.rlike(_ISO_INSTANT), zoned.try_cast("timestamp"))


def wall_clock_close_time(text) -> Column:
    """The CRM deal filter's reading of a close time, as a wall-clock time.

    Text containing ``T`` is an ISO date-time read by its wall clock: any
    ``Z`` or offset is dropped, not converted.  Other text is a date taken
    from its first ten characters.  Missing, empty or unreadable gives NULL.
    """
    t = _col(text)
    clock = F.regexp_extract(t, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?)"
                                r"(Z|[+-]\d{2}(:?\d{2})?)?$", 1)
    first10 = F.substring(t, 1, 10)
    as_date = F.when(first10.rlike(_BARE_DATE), first10.try_cast("date"))
    return (F.when(t.contains("T"), F.nullif(clock, F.lit("")).try_cast("timestamp_ntz"))
             .otherwise(as_date.cast("timestamp_ntz")))


def decimal_text_to_double(text) -> Column:
    """Trimmed text that is a decimal number, as a double; otherwise NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def integer_text_to_long(text) -> Column:
    """Trimmed text of an optional sign and digits, as a long; otherwise NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("long"))


def iso_seconds(text) -> Column:
    """ISO text read to whole seconds in UTC.

    The first 19 characters are read as ``YYYY-MM-DDTHH:MM:SS`` (any fraction
    or zone after them is ignored); a bare ``YYYY-MM-DD`` is midnight.
    Anything else gives NULL.
    """
    t = _col(text)
    head = F.substring(t, 1, 19)
    full = F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"),
                  F.concat(head, F.lit("Z")).try_cast("timestamp"))
    bare = F.when(t.rlike(_BARE_DATE), F.concat(t, F.lit("T00:00:00Z")).try_cast("timestamp"))
    return F.coalesce(full, bare)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_day_diff(later, earlier) -> Column:
    """UTC calendar days from ``earlier`` to ``later`` as a long (may be negative)."""
    return F.datediff(utc_date(later), utc_date(earlier)).cast("long")


def week_start(day) -> Column:
    """Monday of the ISO week holding a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))



def _two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def run_id_of(ts) -> Column:
    """An instant as a run id ``YYYYMMDDTHHMMSSZ`` (UTC, whatever the session zone)."""
    c = _col(ts)
    day = utc_date(c)
    seconds = F.unix_seconds(c) - F.unix_date(day).cast("long") * F.lit(86400)
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lit("T"),
                    _two_digits(F.floor(seconds / 3600)), _two_digits(F.floor((seconds % 3600) / 60)),
                    _two_digits(seconds % 60), F.lit("Z"))


def run_partition_values(ts) -> tuple[Column, Column, Column]:
    """The ``dt``, ``hr`` and ``run`` folder values of a landing at instant ``ts``."""
    c = _col(ts)
    run = run_id_of(c)
    dt = F.concat_ws("-", F.substring(run, 1, 4), F.substring(run, 5, 2), F.substring(run, 7, 2))
    return dt, F.substring(run, 10, 2), run
